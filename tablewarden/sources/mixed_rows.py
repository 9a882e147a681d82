"""Hold rows from multiple tables in one wide DataFrame so the input is parsed in a single pass.

``table_name`` identifies each row's table and ``is_readable`` flags whether the row could be
parsed. Each table has its own columns, which are null for rows from other tables.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, when

from tablewarden.schema import Table


def mixed_column_name(table_name: str, column: str) -> str:
    """Return the table-prefixed name of a column in the mixed DataFrame."""
    return f"{table_name}__{column}"


def with_parsed_columns(
    lines: DataFrame,
    is_readable: Mapping[str, Column],
    parts: Column,
    values: Mapping[str, Mapping[str, Column]],
) -> DataFrame:
    """Add ``is_readable`` and every table's columns to ``lines``, which must have ``table_name``.

    Both mappings are keyed by table name. ``parts`` splits each parseable line once, and the
    expressions in ``values`` read the result from the temporary ``_parts`` column.
    """
    in_table = {name: col("table_name") == name for name in is_readable}
    readable = coalesce(
        *(when(in_table[name], check) for name, check in is_readable.items())
    )
    columns = {
        mixed_column_name(name, column): when(in_table[name], value)
        for name, table_values in values.items()
        for column, value in table_values.items()
    }
    return (
        lines.withColumn("is_readable", readable)
        .withColumn("_parts", when(col("is_readable"), parts))
        .withColumns(columns)
        .drop("_parts")
    )


def select_readable_rows(
    mixed_df: DataFrame, table: Table, *id_columns: str
) -> DataFrame:
    """Return one table's parsed rows, with ``id_columns`` followed by its unprefixed columns."""
    aliases = {
        mixed_column_name(table.name, column): column for column in table.columns
    }
    values = [
        col(name).alias(aliases[name]) for name in mixed_df.columns if name in aliases
    ]
    is_parsed_table_row = (col("table_name") == table.name) & col("is_readable")
    return mixed_df.filter(is_parsed_table_row).select(*id_columns, *values)


def unreadable_rows(mixed_df: DataFrame, *id_columns: str) -> DataFrame:
    """Return ``id_columns``, ``table_name`` and ``line`` for the rows that failed to parse."""
    return mixed_df.filter(~col("is_readable")).select(
        *id_columns, "table_name", "line"
    )


def clear_parsed_lines(mixed_df: DataFrame) -> DataFrame:
    """Set the raw ``line`` to null on parsed rows to avoid storing their data twice."""
    return mixed_df.withColumn(
        "line", when(col("is_readable"), None).otherwise(col("line"))
    )
