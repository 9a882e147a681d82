"""Distributed assignment of consecutive serial ids."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    monotonically_increasing_id,
    spark_partition_id,
)

from tablewarden.operators.relational import create_literal_df
from tablewarden.runtime.scratch import materialize

_MAX_ID = 2**63 - 1


class SerialAssignment(NamedTuple):
    """Rows with their assigned ids, and the high-water mark for the next assignment."""

    rows: DataFrame
    last_id: int


def assign_serial(
    df: DataFrame, column: str, order_by: Sequence[str], last_id: int = 0
) -> SerialAssignment:
    """Assign consecutive ids from ``last_id + 1``, in the total order defined by ``order_by``.

    Rows are range-partitioned, sorted and numbered within each partition, then offset by the row
    count of the preceding partitions. The partitions are materialized first, because their
    bounds are sampled and could change on recomputation.
    """
    partitioned_df = materialize(
        df.repartitionByRange(*order_by)
        .sortWithinPartitions(*order_by)
        .withColumns(
            {"_range": spark_partition_id(), "_tick": monotonically_increasing_id()}
        )
    )
    # Collects only one row per shuffle partition, regardless of input size.
    partition_stats = (
        partitioned_df.groupBy("_range").agg(F.min("_tick"), count("*")).collect()
    )
    offsets = []
    for partition_id, min_monotonic_id, row_count in sorted(partition_stats):
        offsets.append((partition_id, min_monotonic_id, last_id + 1))
        last_id += row_count
    if last_id > _MAX_ID:
        raise OverflowError(f"{column} has run out of ids")

    offsets_df = create_literal_df(
        df.sparkSession, offsets, "_range int, _start bigint, _first_id bigint"
    )
    numbered_df = partitioned_df.join(broadcast(offsets_df), "_range").withColumn(
        column, col("_tick") - col("_start") + col("_first_id")
    )
    return SerialAssignment(numbered_df.drop("_tick", *offsets_df.columns), last_id)
