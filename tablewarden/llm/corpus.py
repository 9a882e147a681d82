"""Column expressions and helpers shared by the corpus operators."""

from __future__ import annotations

import math
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, crc32, lit, struct, xxhash64

from tablewarden.runtime.scratch import materialize

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def utf8(column: str = "text") -> Column:
    """Cast a text column to UTF-8 bytes, treating null as empty."""
    return coalesce(col(column), lit("")).cast("binary")


def identity() -> Column:
    """Build a composite key from the document id and text hash. It sorts by id, nulls last."""
    doc_id = col("doc_id").cast("long")
    return struct(
        doc_id.isNull().alias("unnamed"),
        doc_id.alias("doc_id"),
        xxhash64(utf8()).alias("text_hash"),
    ).alias("identity")


def with_identity(docs: DataFrame) -> DataFrame:
    """Add ``identity`` and nest the original columns under ``row`` to avoid name collisions."""
    return docs.select(identity(), struct("*").alias("row"))


def held_out(num_folds: int) -> Column:
    """Return whether a document is in the fold held out from training (false for null ids)."""
    fold = crc32(col("doc_id").cast("string").cast("binary")) % num_folds
    return coalesce(fold == 0, lit(False))


@contextmanager
def freeing_shuffle_files(spark: SparkSession) -> Iterator[None]:
    """Temporarily configure Spark to delete a query's shuffle files as soon as it finishes."""
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)


def stored(df: DataFrame) -> DataFrame:
    """Materialize ``df`` in the shared scratch directory and clean up its shuffle files."""
    with freeing_shuffle_files(df.sparkSession):
        return materialize(df)


def num_partitions_for(total: int, partition_size: int) -> int:
    """Return the number of partitions of ``partition_size`` needed for ``total`` (at least 1)."""
    return max(1, math.ceil(total / partition_size))
