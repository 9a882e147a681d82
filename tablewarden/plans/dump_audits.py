"""Audits that run on an archive of database dumps without restoring them.

The archive is a single DataFrame with columns ``db_id``, ``dump_no``, ``line_no`` and ``line``.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count_if,
    greatest,
    inline,
    inline_outer,
    isnotnull,
    isnull,
    lit,
    struct,
    substring_index,
    when,
)

from tablewarden.company import COMPANY, DEPARTMENTS, EMPLOYEES, SALARIES
from tablewarden.functions.coercion import TOO_LONG
from tablewarden.operators.constraints import (
    MISSING_PARENT,
    NULL_VALUE,
    DUPLICATE_KEY,
    VIOLATIONS,
    RowValidator,
    has_violation,
)
from tablewarden.operators.joins import lookup_join
from tablewarden.operators.ordered import Ordering, get_adjacent_positions
from tablewarden.operators.relational import merge_ranges, range_by_group, union_all
from tablewarden.runtime.scratch import materialize
from tablewarden.runtime.sizing import with_size_stats
from tablewarden.runtime.threads import run_concurrently
from tablewarden.schema import Schema, Table
from tablewarden.sources import dumps
from tablewarden.sources.mixed_rows import mixed_column_name, select_readable_rows

DUMP_KEY = ("db_id", "dump_no")

_VIOLATION_COUNTS = {
    "null_rows": NULL_VALUE,
    "long_rows": TOO_LONG,
    "repeated_rows": DUPLICATE_KEY,
    "orphan_rows": MISSING_PARENT,
}
ERROR_COUNT_COLUMNS = ("unreadable_rows", *_VIOLATION_COUNTS)


def list_dump_blocks(lines: DataFrame) -> DataFrame:
    """List each data block with its row count. An unclosed block indicates a truncated dump."""
    blocks = dumps.list_blocks(dumps.classify_lines(lines))
    return blocks.withColumn("is_closed", isnotnull("end_line_no")).drop("end_line_no")


def decode_archive(lines: DataFrame, schema: Schema) -> DataFrame:
    """Parse and materialize the archive for jobs that scan its rows multiple times."""
    decoded = dumps.decode_lines(dumps.classify_lines(lines), schema)
    # Null out table names that aren't in the schema to bound the number of partitions written.
    known_table_name = when(col("table_name").isin(schema.names), col("table_name"))
    decoded = decoded.withColumn("table_name", known_table_name).drop("header_line_no")
    return materialize(decoded, partition_by=["table_name"])


def validate_dumps(decoded: DataFrame, schema: Schema) -> DataFrame:
    """Check whether each dump from ``decode_archive`` can be restored under ``schema``.

    A dump ``is_complete`` if every table has a block and every block is closed. It ``is_sound``
    if, in addition, all ``ERROR_COUNT_COLUMNS`` are 0. ``sequences`` holds its sequence values.
    """
    rows_by_table = {
        table.name: select_readable_rows(decoded, table, *DUMP_KEY) for table in schema
    }
    # Deduplicate the keys, since a corrupt dump may repeat an id any number of times.
    keys_by_table = {
        table.name: rows_by_table[table.name]
        .select(*DUMP_KEY, *table.primary_key)
        .distinct()
        for table in schema
    }

    def find_invalid_rows(table: Table) -> DataFrame:
        validator = (
            RowValidator(rows_by_table[table.name], table, scope=DUMP_KEY)
            .values()
            .repeats()
            .parents(keys_by_table)
        )
        return validator.offenders().select(*DUMP_KEY, VIOLATIONS)

    invalid_dfs = run_concurrently(
        decoded.sparkSession, [partial(find_invalid_rows, table) for table in schema]
    )
    count_exprs = [
        count_if(has_violation(kind)).alias(name)
        for name, kind in _VIOLATION_COUNTS.items()
    ]
    violation_counts = union_all(invalid_dfs).groupBy(*DUMP_KEY).agg(*count_exprs)

    is_header = col("role") == dumps.HEADER
    is_complete = count_if(is_header) == count_if(col("role") == dumps.END)
    for name in schema.names:
        is_complete &= count_if(is_header & (col("table_name") == name)) > 0
    dump_summaries = decoded.groupBy(*DUMP_KEY).agg(
        is_complete.alias("is_complete"),
        count_if(~col("is_readable")).alias("unreadable_rows"),
        _aggregate_sequences(schema).alias("sequences"),
    )
    return (
        dump_summaries.join(violation_counts, list(DUMP_KEY), "left")
        .fillna(0, list(_VIOLATION_COUNTS))
        .withColumn(
            "is_sound", col("is_complete") & (greatest(*ERROR_COUNT_COLUMNS) == 0)
        )
    )


def check_integrity(lines: DataFrame, schema: Schema) -> DataFrame:
    """Return one row per dump with its completeness and validity; see ``validate_dumps``."""
    return validate_dumps(decode_archive(lines, schema), schema).drop("sequences")


def check_sequences(lines: DataFrame, schema: Schema) -> DataFrame:
    """Compare each saved sequence value with the maximum id in the same dump.

    After a restore, a sequence that is ``missing`` or ``behind`` would generate duplicate ids.
    """
    decoded = dumps.decode_lines(dumps.classify_lines(lines), schema.serial_tables)
    status = (
        when(isnull("last_issued"), "missing")
        .when(col("last_issued") < col("max_id"), "behind")
        .otherwise("ok")
    )
    sequences_by_dump = decoded.groupBy(*DUMP_KEY).agg(
        _aggregate_sequences(schema).alias("sequences")
    )
    return sequences_by_dump.select(*DUMP_KEY, inline_outer("sequences")).withColumn(
        "status", status
    )


def diff_dumps(lines: DataFrame, schema: Schema) -> DataFrame:
    """Return the keys of rows added, removed or changed between consecutive dumps.

    Rows are compared as raw text, so this also works on corrupt dumps. A row's key is its text
    up to the first tab. Exact duplicate rows are ignored.
    """
    rows = dumps.filter_data_rows(lines, schema).select(*DUMP_KEY, "table_name", "line")
    adjacent_dumps = with_size_stats(
        get_adjacent_positions(lines, Ordering(("db_id",), "dump_no"))
    )
    # Each row is compared twice: against the previous dump and against the next one.
    diff_sides = array(
        _diff_side("dump_no", "previous", is_newer=True),
        _diff_side("next", "dump_no", is_newer=False),
    )
    comparison_rows = (
        lookup_join(rows, adjacent_dumps, DUMP_KEY, keys_from=lines)
        .select("db_id", inline(diff_sides), "table_name", "line")
        .dropna(subset=["dump_no", "previous_dump_no"])
    )
    comparison_key = ["db_id", "dump_no", "previous_dump_no", "table_name"]
    distinct_lines = comparison_rows.groupBy(*comparison_key, "line").agg(
        bool_or("is_newer").alias("in_newer"),
        bool_or(~col("is_newer")).alias("in_older"),
    )
    change_type = (
        when(~bool_or("in_older"), "added")
        .when(~bool_or("in_newer"), "removed")
        .when(bool_or(col("in_older") != col("in_newer")), "changed")
    )
    return (
        distinct_lines.groupBy(
            *comparison_key, substring_index("line", "\t", 1).alias("row_key")
        )
        .agg(change_type.alias("change"))
        .filter(isnotnull("change"))
    )


def dump_salary_ranges(lines: DataFrame) -> DataFrame:
    """Compute the salary range per dump and department, skipping malformed rows.

    A dump may contain duplicate ids. Ranges are aggregated by id before each join to avoid
    many-to-many joins between duplicates.
    """
    rows = dumps.decode_lines(dumps.filter_data_rows(lines, COMPANY), COMPANY)
    name_columns = [
        mixed_column_name("employees", name) for name in ("first_name", "last_name")
    ]
    unused_columns = ("line_no", "line", "role", "header_line_no", *name_columns)
    rows = materialize(rows.drop(*unused_columns), partition_by=["table_name"])
    departments, employees, salaries = (
        select_readable_rows(rows, table, *DUMP_KEY).dropna()
        for table in (DEPARTMENTS, EMPLOYEES, SALARIES)
    )
    employee_key = [*DUMP_KEY, "employee_id"]
    department_key = [*DUMP_KEY, "department_id"]
    employee_ranges = lookup_join(
        employees, range_by_group(salaries, employee_key, "salary"), employee_key
    )
    department_ranges = lookup_join(
        departments,
        merge_ranges(employee_ranges, department_key, "salary"),
        department_key,
    )
    return merge_ranges(department_ranges, [*DUMP_KEY, "department_name"], "salary")


def _aggregate_sequences(schema: Schema) -> Column:
    """Build a per-dump aggregate of each serial table's saved sequence value and maximum id."""
    return array(
        *(
            struct(
                lit(table.name).alias("table_name"),
                dumps.last_sequence_value(table).alias("last_issued"),
                F.max(mixed_column_name(table.name, table.serial))
                .cast("bigint")
                .alias("max_id"),
            )
            for table in schema.serial_tables
        )
    )


def _diff_side(newer_column: str, older_column: str, is_newer: bool) -> Column:
    """Build a struct of the two dump numbers being compared and the side a row belongs to."""
    return struct(
        col(newer_column).alias("dump_no"),
        col(older_column).alias("previous_dump_no"),
        lit(is_newer).alias("is_newer"),
    )
