"""Parse rows from SQL insert scripts without executing them.

A line that starts with ``INSERT INTO <table> `` sets the target table for the rows that follow,
and each line that starts with ``(`` is a row. All other lines are ignored.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array_max, array_min, col, regexp_extract

from tablewarden.functions import sql_values
from tablewarden.operators.ordered import (
    Ordering,
    add_prefix_aggregate,
    join_sections,
    collect_chunk_markers,
    summarize_chunks,
)
from tablewarden.runtime.sizing import ensure_parallelism
from tablewarden.schema import Table
from tablewarden.sources.lines import read_lines
from tablewarden.sources.mixed_rows import with_parsed_columns, clear_parsed_lines

SCRIPT_LINE_ORDERING = Ordering(("script_id",), "line_no")

_STATEMENT_PREFIX = "INSERT INTO "
_STATEMENT_PATTERN = rf"\A{_STATEMENT_PREFIX}([^ ]++) "


def read_scripts(spark: SparkSession, path: str) -> DataFrame:
    """Read the scripts at ``path`` as numbered lines, using each file's path as ``script_id``."""
    return read_lines(spark, path).withColumnRenamed("file", "script_id")


def collect_statement_markers(
    lines: DataFrame, ordering: Ordering = SCRIPT_LINE_ORDERING
) -> DataFrame:
    """Return every script chunk, with a marker for each INSERT labeled with its target table."""
    return collect_chunk_markers(
        lines, ordering, _is_statement(), regexp_extract("line", _STATEMENT_PATTERN, 1)
    )


def script_rows(
    lines: DataFrame,
    tables: Iterable[Table],
    ordering: Ordering = SCRIPT_LINE_ORDERING,
    outline: DataFrame | None = None,
) -> DataFrame:
    """Parse the inserts into ``tables`` as mixed rows, flagging well-formed ones as readable.

    Pass the result of ``collect_statement_markers`` for these lines as ``outline`` to save a scan.
    """
    line = col("line")
    schemas = {table.name: table.offered_fields for table in tables}
    outline = collect_statement_markers(lines, ordering) if outline is None else outline
    candidates = ensure_parallelism(lines.filter(line.startswith("(")))
    rows = (
        join_statement_labels(candidates, outline, ordering, _is_statement())
        .select(*lines.columns, col("section_label").alias("table_name"))
        .filter(col("table_name").isin(*schemas))
    )
    parsed = with_parsed_columns(
        rows,
        is_readable={
            name: sql_values.is_well_formed(line, fields)
            for name, fields in schemas.items()
        },
        parts=sql_values.extract_literals(line),
        values={
            name: sql_values.parse_row_values(col("_parts"), fields)
            for name, fields in schemas.items()
        },
    )
    return clear_parsed_lines(parsed)


def join_statement_labels(
    rows: DataFrame, markers: DataFrame, ordering: Ordering, is_statement: Column
) -> DataFrame:
    """Add the ``section_label`` of the most recent statement in ``markers`` to each row."""
    summaries = summarize_chunks(
        markers, stop=array_min("marks.position"), last=array_max("marks")
    )
    entry_states = add_prefix_aggregate(summaries, ordering, "mark", col("last"))
    # A statement's first line also ends the previous section; keep it only in the one it starts.
    belongs_to_section = ~is_statement | (
        col(ordering.position) == col("section_start")
    )
    return join_sections(rows, ordering, markers, entry_states).filter(
        belongs_to_section
    )


def _is_statement() -> Column:
    line = col("line")
    return line.startswith(_STATEMENT_PREFIX) & line.rlike(_STATEMENT_PATTERN)
