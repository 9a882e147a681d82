"""Size checks for choosing a query plan, and helpers for getting accurate size statistics."""

from __future__ import annotations

from collections.abc import Callable
from functools import lru_cache

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DatetimeType,
    NumericType,
    StructType,
)

from tablewarden.runtime import footers
from tablewarden.runtime.scratch import materialize

# Below this input size, a task's startup overhead exceeds its run time.
_MIN_TASK_BYTES = 256 * 1024

# Decoded size limit as a multiple of the broadcast threshold, which is meant for on-disk sizes.
_DECODED_FACTOR = 10
_ROW_OVERHEAD = 8

_FileMetric = Callable[[SparkSession, str], int]


def is_small(rows: DataFrame) -> bool:
    """Return whether ``rows`` is safe to broadcast, without running a Spark job.

    Either Spark's size estimate or the total input size must be within
    ``spark.sql.autoBroadcastJoinThreshold``. Both measure compressed bytes, which can be tiny
    even for a hundred million identical rows. The row count from the Parquet footers times the
    row width is therefore capped too, as is the decoded size if there are strings or arrays.
    Joins in this library have at most one match per row, so they never output more rows than
    they read.
    """
    estimated_bytes = int(
        rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    )
    threshold = _get_sql_conf(rows).autoBroadcastJoinThreshold()
    input_bytes = _input_bytes(rows)
    if min(estimated_bytes, input_bytes) > threshold:
        return False
    decoded_limit = _DECODED_FACTOR * threshold
    row_width = _ROW_OVERHEAD + rows._jdf.schema().defaultSize()
    scan_args = rows.sparkSession, frozenset(rows.inputFiles()), input_bytes
    if _sum_over_files(footers.row_count, *scan_args) * row_width > decoded_limit:
        return False
    return (
        _is_fixed_width(rows.schema)
        or _sum_over_files(footers.decoded_bytes, *scan_args) <= decoded_limit
    )


def get_materialized_row_count(df: DataFrame) -> int:
    """Return the row count of a ``materialize`` result without running a Spark job."""
    return sum(footers.row_count(df.sparkSession, uri) for uri in df.inputFiles())


def with_size_stats(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` for accurate size statistics, unless it is already safe to broadcast.

    Intended for results that are usually much smaller than their input.
    """
    return rows if is_small(rows) else materialize(rows)


def build_key_set(keys_df: DataFrame) -> DataFrame:
    """Return the distinct non-null keys, with size statistics, for semi and anti joins."""
    return with_size_stats(keys_df.dropna().distinct())


def ensure_parallelism(
    rows: DataFrame, sized_like: DataFrame | None = None
) -> DataFrame:
    """Repartition a scan with too few splits across the cores, before expensive per-row work.

    An input with many files, or large enough for Spark to create one split per core, is returned
    unchanged. Streams have no size statistics, so pass a scan of the backlog as ``sized_like``.
    """
    scan_df = rows if sized_like is None else sized_like
    num_cores = rows.sparkSession.sparkContext.defaultParallelism
    input_bytes = _input_bytes(scan_df)
    if input_bytes >= _get_sql_conf(scan_df).filesOpenCostInBytes() * num_cores:
        return rows
    num_tasks = min(num_cores, input_bytes // _MIN_TASK_BYTES)
    return (
        rows.repartition(num_tasks)
        if 0 < 2 * len(scan_df.inputFiles()) <= num_tasks
        else rows
    )


def _input_bytes(rows: DataFrame) -> int:
    scans = rows._jdf.queryExecution().optimizedPlan().collectLeaves()
    return sum(int(scans.apply(i).stats().sizeInBytes()) for i in range(scans.size()))


@lru_cache(maxsize=256)
def _sum_over_files(
    metric: _FileMetric, spark: SparkSession, uris: frozenset[str], total_bytes: int
) -> int:
    """Sum ``metric`` over the files. ``total_bytes`` is only a cache key to detect rewrites."""
    return sum(metric(spark, uri) for uri in uris)


def _is_fixed_width(data_type: DataType) -> bool:
    if isinstance(data_type, StructType):
        return all(_is_fixed_width(field.dataType) for field in data_type)
    return isinstance(data_type, (BooleanType, DatetimeType, NumericType))


def _get_sql_conf(rows: DataFrame) -> JavaObject:
    return rows.sparkSession._jsparkSession.sessionState().conf()
