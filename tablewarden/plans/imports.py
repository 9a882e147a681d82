"""Import a single table from hand-written SQL, mapping values to columns by statement header.

The input may mix ``COPY`` blocks with ``INSERT`` statements, whose rows may be indented, share a
line, or appear on the header line. No SQL is executed and no constraints are checked.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_distinct,
    array_except,
    array_position,
    array_size,
    col,
    explode,
    get,
    ifnull,
    isnotnull,
    isnull,
    lit,
    lower,
    regexp_extract,
    regexp_replace,
    size,
    split,
    struct,
    upper,
    when,
)
from pyspark.sql.types import StringType

from tablewarden.functions import copy_text, sql_values
from tablewarden.functions.coercion import safe_cast
from tablewarden.operators.ordered import collect_chunk_markers
from tablewarden.operators.relational import with_column_evaluated_once
from tablewarden.plans.loading import quarantine_table_name, append_and_advance_sequence
from tablewarden.runtime.scratch import materialize, scratch_scope
from tablewarden.schema import Table
from tablewarden.sources import dumps
from tablewarden.sources.dataset import Dataset
from tablewarden.sources.lines import FILE_LINE_ORDERING
from tablewarden.sources.scripts import join_statement_labels

BAD_HEADER = "bad_header"
UNKNOWN_COLUMN = "unknown_column"
UNREADABLE_ROW = "unreadable_row"

_INSERT_PATTERN = r"(?i)\A\s*+INSERT\s++INTO\s"
_INSERT_PREFIX_PATTERN = rf"{_INSERT_PATTERN}[^(]*?(?:\([^)]*+\)\s*+)?(?:\bVALUES\b|\z)"

# Matches a COPY or INSERT header, capturing the table name and the optional column list.
_HEADER_PATTERN = r'(?i)\A\s*+(?:COPY|INSERT\s++INTO)\s++(?:"?\w++"?\.)?"?(\w++)"?\s*+(?:\(([^)]*+)\))?'


@scratch_scope()
def import_table(dataset: Dataset, table: Table, lines: DataFrame) -> Dataset:
    """Append the rows for ``table`` found in ``lines`` from ``read_lines`` or ``read_part_files``.

    Omitted columns are null. A header with no column list implies all columns in declared order.
    A row is quarantined with its source location and ``problem`` if it can't be parsed, or if
    its header is missing, names an unknown column or contains a duplicate column.
    """
    parsed_rows = materialize(_parse_raw_rows(_extract_raw_rows(lines), table))
    invalid_rows = parsed_rows.filter(isnotnull("problem")).select(
        "file", "line_no", "row", "problem"
    )
    txn = dataset.change().append(import_quarantine_name(table), invalid_rows)
    valid_rows = parsed_rows.filter(isnull("problem")).select("values.*")
    return append_and_advance_sequence(dataset, txn, table, valid_rows).dataset


def import_quarantine_name(table: Table) -> str:
    """Return the name of the quarantine table holding the raw text of rows rejected on import."""
    return f"{quarantine_table_name(table)}_of_imports"


def _extract_raw_rows(lines: DataFrame) -> DataFrame:
    """Extract each raw ``row`` with its ``header`` and an ``in_block`` flag for ``COPY`` rows."""
    line, role = col("line"), col("role")
    classified = dumps.classify_lines(lines, FILE_LINE_ORDERING, label=line)
    classified = materialize(
        classified.withColumnRenamed("table_name", "header"), ["role"]
    )
    copy_rows = classified.filter(role == dumps.ROW).withColumn("row", line)

    non_copy_lines = classified.filter(role == dumps.OUTSIDE).drop("header")
    insert_lines = non_copy_lines.filter(
        line.rlike(rf"{_INSERT_PATTERN}|\A[\s,]*+(?:VALUES\s*+)?\(")
    )
    is_insert = line.rlike(_INSERT_PATTERN)
    header = regexp_extract(line, _HEADER_PATTERN, 0)
    markers = collect_chunk_markers(
        non_copy_lines, FILE_LINE_ORDERING, is_insert, header
    )
    insert_rows = join_statement_labels(
        insert_lines, markers, FILE_LINE_ORDERING, is_insert
    )
    value_tuples = sql_values.split_rows(
        regexp_replace(line, rf"{_INSERT_PREFIX_PATTERN}|\A\s*+VALUES", "")
    )
    insert_rows = insert_rows.withColumn("header", col("section_label"))
    insert_rows = insert_rows.withColumn("row", explode(value_tuples))

    columns = [
        "file",
        "line_no",
        "header",
        "row",
        (role == dumps.ROW).alias("in_block"),
    ]
    return copy_rows.select(*columns).union(insert_rows.select(*columns))


def _parse_raw_rows(rows: DataFrame, table: Table) -> DataFrame:
    """Parse each row into a ``values`` struct and any ``problem``, skipping other tables' rows."""
    row = col("row")
    in_block = col("in_block")
    column_names = col("names")
    header = lower(ifnull("header", lit("")))
    target_table, column_list = (
        regexp_extract(header, _HEADER_PATTERN, group) for group in (1, 2)
    )
    table_columns = lit([column.lower() for column in table.columns])
    header_columns = split(regexp_replace(column_list, r'[\s"]', ""), ",")
    rows = rows.filter(target_table.isin("", table.name.lower()))
    rows = rows.withColumn(
        "names", when(column_list == "", table_columns).otherwise(header_columns)
    )
    cells = when(in_block, copy_text.split_cells(row)).otherwise(
        sql_values.try_extract_literals(row)
    )
    rows = with_column_evaluated_once(rows, "cells", cells)

    values, parse_failures = [], []
    for field in table.fields:
        cell = get(
            "cells", (array_position(column_names, field.name.lower()) - 1).cast("int")
        )
        literal = safe_cast(sql_values.decode_literal(cell), StringType(), field.type)
        value = when(in_block, copy_text.decode_field(cell, field)).otherwise(literal)
        values.append(value.alias(field.name))
        has_value = when(in_block, cell != copy_text.NULL_MARKER).otherwise(
            upper(cell) != "NULL"
        )
        parse_failures.append(has_value & isnull(col("values")[field.name]))

    cell_count_matches = array_size("cells").eqNullSafe(size(column_names))
    problem = (
        when(
            (target_table == "") | (array_distinct(column_names) != column_names),
            BAD_HEADER,
        )
        .when(size(array_except(column_names, table_columns)) > 0, UNKNOWN_COLUMN)
        .when(
            reduce(
                lambda left, right: left | right, parse_failures, ~cell_count_matches
            ),
            UNREADABLE_ROW,
        )
    )
    validated = rows.withColumn("values", struct(*values)).withColumn(
        "problem", problem
    )
    return validated.select(
        "file", "line_no", _row_if_quarantined(row), "values", "problem"
    )


def _row_if_quarantined(row: Column) -> Column:
    return when(isnotnull("problem"), row).alias("row")
