"""Read text files of any size in parallel as rows of numbered lines."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    length,
    lit,
    monotonically_increasing_id,
    regexp_replace,
)

from tablewarden.operators.joins import lookup_join
from tablewarden.operators.ordered import Ordering
from tablewarden.runtime.scratch import materialize

FILE_LINE_ORDERING = Ordering(("file",), "line_no")

_SPLIT_KEY = ["_path", "_split_start"]


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read the files at ``path`` as ``file``, ``line_no`` (1-based per file) and ``line``."""
    return _read_numbered_lines(spark, path, col("_path"))


def read_part_files(spark: SparkSession, folder: str) -> DataFrame:
    """Like ``read_lines``, but treat a folder of numbered part files as one logical file."""
    return _read_numbered_lines(spark, folder, regexp_replace("_path", r"/[^/]*\z", ""))


def _read_numbered_lines(spark: SparkSession, path: str, file_col: Column) -> DataFrame:
    """Number the lines within each split, then offset by the line count of preceding splits.

    The lines are materialized first because Spark may split a file differently on each read.
    """
    lines = materialize(
        spark.read.text(path).select(
            col("_metadata.file_path").alias("_path"),
            col("_metadata.file_block_start").alias("_split_start"),
            monotonically_increasing_id().alias("_tick"),
            col("value").alias("line"),
        )
    )
    # Part numbers can exceed their zero padding, so sort by path length first.
    preceding_splits = (
        Window.partitionBy("file")
        .orderBy(length("_path"), *_SPLIT_KEY)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    lines_before = coalesce(F.sum("_size").over(preceding_splits), lit(0))
    splits = (
        lines.groupBy(*_SPLIT_KEY)
        .agg(F.min("_tick").alias("_first_tick"), count("*").alias("_size"))
        .withColumn("file", file_col)
        .select(
            *_SPLIT_KEY, "file", (lines_before + 1 - col("_first_tick")).alias("_shift")
        )
    )
    line_no = (col("_tick") + col("_shift")).alias("line_no")
    return lookup_join(lines, materialize(splits), _SPLIT_KEY).select(
        "file", line_no, "line"
    )
