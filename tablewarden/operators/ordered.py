"""Window-style operations over groups that may be too large for one task.

A window over a whole script or dump would put all its lines in one task. Instead, each group is
split into *chunks* of adjacent positions. Each chunk is aggregated to a single summary row, and
``add_prefix_aggregate`` computes its initial state. The chunks can then be processed
independently.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_min,
    array_repeat,
    arrays_zip,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    flatten,
    inline,
    isnotnull,
    lag,
    lead,
    lit,
    row_number,
    shiftright,
    size,
    sort_array,
    spark_partition_id,
    struct,
    when,
)

from tablewarden.runtime.scratch import materialize
from tablewarden.runtime.sizing import (
    is_small,
    with_size_stats,
    get_materialized_row_count,
)

_CHUNK = "_stretch"


@dataclass(frozen=True)
class Ordering:
    """Rows are grouped by ``group`` and ordered by ``position``, an integer unique in a group.

    Uniqueness limits a chunk, and any array collected from it, to ``2 ** stretch_bits`` rows.
    """

    group: Sequence[str]
    position: str
    stretch_bits: int = 12
    summaries_per_task: int = 1_000_000

    @property
    def stretch_key(self) -> list[str]:
        return [*self.group, _CHUNK]

    def cut(self, df: DataFrame) -> DataFrame:
        """Add a column with each row's chunk index."""
        return df.withColumn(_CHUNK, shiftright(self.position, self.stretch_bits))

    def stretches(self) -> WindowSpec:
        """Return a window over each group's chunk summaries, ordered by chunk index."""
        return Window.partitionBy(*self.group).orderBy(_CHUNK)


def add_prefix_aggregate(
    summaries: DataFrame,
    ordering: Ordering,
    output_column: str,
    value: Column,
    aggregate: Callable[[Column], Column] = F.max,
) -> DataFrame:
    """Add ``output_column`` with the max or sum of ``value`` over the group's preceding chunks.

    Sparse positions can produce one chunk per row. If there are too many summaries for one task,
    they are range-partitioned based on row count, and each partition gets a seed row holding the
    aggregate of all preceding partitions.

    ``summaries`` should map one-to-one to the rows of a ``with_size_stats`` result, since the
    row count is read from its files.
    """

    def aggregate_preceding(
        column: Column, partition_by: Sequence[str], order_by: str
    ) -> Column:
        window = Window.partitionBy(*partition_by).orderBy(order_by)
        return aggregate(column).over(window.rowsBetween(Window.unboundedPreceding, -1))

    num_partitions = 1
    if not is_small(summaries):
        num_partitions = math.ceil(
            get_materialized_row_count(summaries) / ordering.summaries_per_task
        )
    if num_partitions <= 1:
        return summaries.withColumn(
            output_column, aggregate_preceding(value, ordering.group, _CHUNK)
        )

    range_key = [*ordering.group, "_range"]
    agg_input = col("_carried")
    partitioned_df = summaries.repartitionByRange(num_partitions, *ordering.stretch_key)
    partitioned_df = materialize(
        partitioned_df.withColumns({"_range": spark_partition_id(), "_carried": value})
    )
    totals = partitioned_df.groupBy(*range_key).agg(
        aggregate(agg_input).alias("_carried")
    )
    seed_rows = totals.withColumn(
        "_carried", aggregate_preceding(agg_input, ordering.group, "_range")
    )
    return (
        partitioned_df.unionByName(seed_rows, allowMissingColumns=True)
        .withColumn(output_column, aggregate_preceding(agg_input, range_key, _CHUNK))
        .filter(isnotnull(_CHUNK))
        .drop("_range", "_carried")
    )


def add_row_number(df: DataFrame, ordering: Ordering, output_column: str) -> DataFrame:
    """Add ``output_column`` with the 1-based row number within each group, ordered by position."""
    df = ordering.cut(df)
    chunk_sizes = with_size_stats(df.groupBy(*ordering.stretch_key).count())
    offsets = add_prefix_aggregate(
        chunk_sizes, ordering, "_offset", col("count"), F.sum
    )
    offsets = offsets.drop("count").filter(isnotnull("_offset"))
    chunk_window = Window.partitionBy(*ordering.stretch_key).orderBy(ordering.position)
    return (
        df.withColumn(output_column, row_number().over(chunk_window))
        .join(offsets, ordering.stretch_key, "left")
        .withColumn(output_column, coalesce("_offset", lit(0)) + col(output_column))
        .drop(_CHUNK, "_offset")
    )


def get_adjacent_positions(df: DataFrame, ordering: Ordering) -> DataFrame:
    """Return each group's distinct positions with the ``previous`` and ``next`` one, if any."""
    position = ordering.position
    window = ordering.stretches()
    chunks = (
        ordering.cut(df.select(*ordering.group, position).distinct())
        .groupBy(*ordering.stretch_key)
        .agg(sort_array(collect_list(position)).alias(position))
    )
    prev_chunk_max = array(lag(array_max(position)).over(window))
    next_chunk_min = array(lead(array_min(position)).over(window))
    shifted_df = chunks.withColumns(
        {
            "previous": F.slice(concat(prev_chunk_max, position), 1, size(position)),
            "next": F.slice(concat(position, next_chunk_min), 2, size(position)),
        }
    )
    return shifted_df.select(
        *ordering.group, inline(arrays_zip(position, "previous", "next"))
    )


def collect_chunk_markers(
    df: DataFrame, ordering: Ordering, is_marker: Column, label: Column
) -> DataFrame:
    """Collect each chunk's markers into a sorted ``marks`` array of ``position`` and ``label``.

    Markers are rows that define the structure of a text, such as section headers; a chunk may
    have none. Collecting them takes a single scan and is enough to locate every section.
    """
    chunk_key = ordering.stretch_key
    position = col("_position")
    marked_df = ordering.cut(df).withColumn(
        "_position", when(is_marker, col(ordering.position))
    )
    marked_df = marked_df.withColumn("_label", when(isnotnull(position), label))
    # Pre-aggregate a chunk's non-marker rows into one. Collecting directly would sort them all.
    counts = marked_df.groupBy(*chunk_key, position, "_label").agg(
        count(position).alias("_copies")
    )
    marker = struct(position.alias("position"), col("_label").alias("label"))
    repeated_markers = array_repeat(marker, col("_copies").cast("int"))
    sorted_markers = sort_array(flatten(collect_list(repeated_markers)))
    return with_size_stats(
        counts.groupBy(*chunk_key).agg(sorted_markers.alias("marks"))
    )


def summarize_chunks(markers: DataFrame, **summary_columns: Column) -> DataFrame:
    """Replace the ``marks`` array from ``collect_chunk_markers`` with scalar summary columns."""
    return markers.withColumns(summary_columns).drop("marks")


def join_sections(
    df: DataFrame, ordering: Ordering, markers: DataFrame, initial_sections: DataFrame
) -> DataFrame:
    """Add the ``section_label`` and ``section_start`` of the section containing each row.

    A section runs from a labelled marker up to and including the next marker in its chunk.
    ``initial_sections`` supplies the section open at the start of a chunk, as a ``mark`` and a
    ``stop`` position. Rows are joined only to sections in their own chunk, and aren't shuffled
    if the sections are small enough to broadcast.
    """
    chunk_key = ordering.stretch_key
    position = col(ordering.position)
    end_positions = F.slice("marks.position", 2, size("marks")).alias("stop")
    spans = markers.select(
        *chunk_key, inline(arrays_zip(col("marks").alias("mark"), end_positions))
    )
    spans = spans.union(initial_sections.select(*chunk_key, "mark", "stop")).filter(
        isnotnull("mark.label")
    )
    sections = with_size_stats(
        spans.select(*chunk_key, "mark.label", "mark.position", "stop").toDF(
            *(f"_of_{name}" for name in chunk_key),
            "section_label",
            "section_start",
            "_stop",
        )
    )
    join_conditions = [col(name) == col(f"_of_{name}") for name in chunk_key]
    join_conditions.append(
        position.between(col("section_start"), coalesce("_stop", position))
    )
    sections = broadcast(sections) if is_small(sections) else sections
    joined_df = ordering.cut(df).join(sections, join_conditions, "left")
    return joined_df.select(*df.columns, "section_label", "section_start")
