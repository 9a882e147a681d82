r"""Parse table data from the lines of plain-text SQL dumps.

Outside a block, ``COPY public.<table> (<columns>) FROM stdin;`` opens one. The next line that is
exactly ``\.`` closes it, and every line in between is a data row, regardless of content. Whether
a line is a header therefore depends on the preceding lines, which may be in other partitions.
"""

from __future__ import annotations

import re
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    col,
    count_if,
    get,
    isnotnull,
    isnull,
    max_by,
    regexp_extract,
    size,
    when,
)

from tablewarden.functions import copy_text
from tablewarden.functions.coercion import ID_PATTERN
from tablewarden.operators.ordered import (
    Ordering,
    add_prefix_aggregate,
    join_sections,
    collect_chunk_markers,
    summarize_chunks,
)
from tablewarden.runtime.sizing import ensure_parallelism
from tablewarden.schema import Table
from tablewarden.sources.mixed_rows import with_parsed_columns, clear_parsed_lines

DUMP_LINE_ORDERING = Ordering(("db_id", "dump_no"), "line_no")

# Values of the ``role`` column.
HEADER = "header"
ROW = "row"
END = "end"
OUTSIDE = "outside"

_HEADER_PREFIX = "COPY public."
_HEADER_PATTERN = rf"(?s)\A{re.escape(_HEADER_PREFIX)}([^ ]++) \(.*\) FROM stdin;\z"
_SEQUENCE_PREFIX = "SELECT pg_catalog.setval('public."


def may_be_structural_line() -> Column:
    """Return a cheap prefilter that matches every header, end marker and sequence line.

    A few data rows may also match.
    """
    line = col("line")
    is_end = line == copy_text.END_MARKER
    return is_end | line.startswith(_HEADER_PREFIX) | line.startswith(_SEQUENCE_PREFIX)


def classify_lines(
    lines_df: DataFrame,
    ordering: Ordering = DUMP_LINE_ORDERING,
    label: Column | None = None,
) -> DataFrame:
    """Add each line's ``role``, and the ``table_name`` and ``header_line_no`` of its block.

    If given, ``label`` is evaluated on the block's header line and replaces the table name.
    """
    line = col("line")
    section_start = col("section_start")
    is_end = line == copy_text.END_MARKER
    is_marker = is_end | (line.startswith(_HEADER_PREFIX) & line.rlike(_HEADER_PATTERN))
    table_name = when(
        ~is_end, regexp_extract(line, _HEADER_PATTERN, 1) if label is None else label
    )
    markers_df = _drop_redundant_markers(
        collect_chunk_markers(lines_df, ordering, is_marker, table_name)
    )
    later_markers_df = markers_df.withColumn(
        "marks", F.slice("marks", 2, size("marks"))
    )
    leading_blocks_df = _resolve_leading_blocks(markers_df, ordering)
    role = (
        when(isnull(section_start), OUTSIDE)
        .when(col(ordering.position) == section_start, HEADER)
        .when(is_end, END)
        .otherwise(ROW)
    )
    return join_sections(
        ensure_parallelism(lines_df), ordering, later_markers_df, leading_blocks_df
    ).select(
        *lines_df.columns,
        role.alias("role"),
        col("section_label").alias("table_name"),
        section_start.alias("header_line_no"),
    )


def filter_data_rows(lines_df: DataFrame, tables: Iterable[Table]) -> DataFrame:
    """Apply ``classify_lines`` and return only the data rows of ``tables``."""
    is_target_table = col("table_name").isin([table.name for table in tables])
    return classify_lines(lines_df).filter((col("role") == ROW) & is_target_table)


def decode_lines(classified_df: DataFrame, tables: Iterable[Table]) -> DataFrame:
    """Decode the output of ``classify_lines`` into mixed rows.

    ``is_readable`` is set only for the data rows of ``tables``.
    """
    line, is_row = col("line"), col("role") == ROW
    fields_by_table = {table.name: table.fields for table in tables}
    decoded_df = with_parsed_columns(
        classified_df,
        is_readable={
            name: when(is_row, copy_text.is_readable(line, fields))
            for name, fields in fields_by_table.items()
        },
        parts=copy_text.split_cells(line),
        values={
            name: copy_text.decode_row(col("_parts"), fields)
            for name, fields in fields_by_table.items()
        },
    )
    return clear_parsed_lines(decoded_df)


def last_sequence_value(
    table: Table, position_col: str = "line_no", id_notation: str = ID_PATTERN
) -> Column:
    """Return an aggregate over ``classify_lines`` output for the table's last ``setval`` value."""
    line = col("line")
    prefix = f"{_SEQUENCE_PREFIX}{table.sequence}', "
    pattern = rf"\A{re.escape(prefix)}({id_notation}), true\);\z"
    is_sequence_line = (
        (col("role") == OUTSIDE) & line.startswith(prefix) & line.rlike(pattern)
    )
    value = regexp_extract(line, pattern, 1).try_cast("bigint")
    return max_by(
        when(is_sequence_line, value), when(is_sequence_line, col(position_col))
    )


def list_blocks(
    classified_df: DataFrame, ordering: Ordering = DUMP_LINE_ORDERING
) -> DataFrame:
    """Return the ``row_count`` and ``end_line_no`` of each block in ``classify_lines`` output.

    ``end_line_no`` is null for an unterminated block.
    """
    role = col("role")
    return (
        classified_df.filter(role != OUTSIDE)
        .groupBy(*ordering.group, "header_line_no", "table_name")
        .agg(
            count_if(role == ROW).alias("row_count"),
            F.max(when(role == END, col(ordering.position))).alias("end_line_no"),
        )
    )


def _is_header(marker: Column) -> Column:
    return isnotnull(marker["label"])


def _drop_redundant_markers(markers_df: DataFrame) -> DataFrame:
    """Keep only the first of consecutive headers or end markers. A repeated header is row data."""

    def is_transition(marker: Column, index: Column) -> Column:
        return (index == 0) | (
            _is_header(marker) != _is_header(get("marks", index - 1))
        )

    return markers_df.withColumn("marks", F.filter("marks", is_transition))


def _resolve_leading_blocks(markers_df: DataFrame, ordering: Ordering) -> DataFrame:
    """Find the block, if any, that extends to each chunk's first end marker.

    Only this block depends on earlier chunks. If the last preceding marker is a header, the chunk
    starts inside the most recently opened block. Otherwise its own first marker may open one.
    """
    first_marker = get("marks", 0)
    last_marker = col("last")
    first_end = when(_is_header(first_marker), get("marks", 1)).otherwise(first_marker)
    summaries_df = summarize_chunks(
        markers_df,
        first=first_marker,
        stop=first_end["position"],
        last=array_max("marks"),
    )
    starts_in_block = _is_header(col("mark_above"))
    unclosed_header = when(
        _is_header(last_marker) & (isnotnull("stop") | ~starts_in_block), last_marker
    )
    summaries_df = add_prefix_aggregate(
        summaries_df, ordering, "mark_above", last_marker
    )
    summaries_df = add_prefix_aggregate(
        summaries_df, ordering, "opened_last", unclosed_header
    )
    header = when(starts_in_block, col("opened_last")).otherwise(col("first"))
    return summaries_df.withColumn("mark", header)
