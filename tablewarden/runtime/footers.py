"""Row counts and decoded sizes from Parquet footers. Non-Parquet files are treated as empty."""

from __future__ import annotations

from urllib.parse import unquote

from py4j.java_gateway import JavaObject
from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession

# Maximum size of the slot that Spark allocates for each field or array element.
_SLOT_BYTES = 8


def row_count(spark: SparkSession, uri: str) -> int:
    return sum(row_group.getRowCount() for row_group in _read_row_groups(spark, uri))


def decoded_bytes(spark: SparkSession, uri: str) -> int:
    """Estimate the decoded size: one slot per value plus every string's length, including repeats.

    Older writers don't record string lengths, so the uncompressed page size is the fallback.
    """
    total_bytes = 0
    for row_group in _read_row_groups(spark, uri):
        for column in _to_python_list(row_group.getColumns()):
            total_bytes += _SLOT_BYTES * column.getValueCount()
            if (size_stats := column.getSizeStatistics()) is None:
                total_bytes += column.getTotalUncompressedSize()
            else:
                total_bytes += size_stats.getUnencodedByteArrayDataBytes().orElse(0)
    return total_bytes


def _read_row_groups(spark: SparkSession, uri: str) -> list[JavaObject]:
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(unquote(uri))
    reader_class = getattr(spark._jvm, "org.apache.parquet.hadoop.ParquetFileReader")
    try:
        reader = reader_class.open(spark._jsc.hadoopConfiguration(), hadoop_path)
    except Py4JJavaError as error:
        if "is not a Parquet file" in (error.java_exception.getMessage() or ""):
            return []
        raise
    try:
        return _to_python_list(reader.getRowGroups())
    finally:
        reader.close()


def _to_python_list(java_list: JavaObject) -> list[JavaObject]:
    """Copy a Java list by index, since exhausting a Java iterator raises a slow Py4J exception."""
    return [java_list.get(i) for i in range(java_list.size())]
