"""Bulk load branch databases, each from its own insert script.

A script's rows for one table form a statement, which succeeds or fails atomically. Later
statements still run after a failure. All branches share the same target tables and are
identified by ``script_id``.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    inline,
    lit,
    min_by,
    struct,
    when,
)

from tablewarden.operators.constraints import (
    MISSING_PARENT,
    RowValidator,
    cast_to_table_schema,
)
from tablewarden.operators.joins import lookup_join
from tablewarden.operators.ordered import add_row_number
from tablewarden.operators.relational import union_all
from tablewarden.runtime.scratch import materialize, scratch_scope
from tablewarden.runtime.sizing import with_size_stats
from tablewarden.schema import Schema, Table
from tablewarden.sources.dataset import Dataset
from tablewarden.sources.mixed_rows import (
    mixed_column_name,
    select_readable_rows,
    unreadable_rows,
)
from tablewarden.sources.scripts import (
    SCRIPT_LINE_ORDERING,
    collect_statement_markers,
    script_rows,
)

SCRIPT_ID = "script_id"

# One row per loaded branch, with input (``<table>_offered``) and stored (``<table>``) row counts.
BRANCHES = "branches"
STATEMENT_VIOLATIONS = "statement_violations"

MALFORMED_ROW = "malformed_row"

LINE_KEY = (SCRIPT_ID, "line_no")


class _TableInserts(NamedTuple):
    """One table's well-formed rows from all branches, and the violations found in isolation."""

    table: Table
    rows: DataFrame
    flaws: DataFrame


@scratch_scope()
def load_scripts(dataset: Dataset, schema: Schema, lines: DataFrame) -> Dataset:
    """Load the branches in ``lines`` that aren't already in the dataset.

    Serial ids are assigned from 1 in line order. The commit is atomic, so an interrupted load
    can be rerun without duplicating or skipping data.
    """
    foreign_keys = [fk for table in schema for fk in table.foreign_keys]
    if any(fk.parent_column != schema[fk.parent].serial for fk in foreign_keys):
        raise ValueError("a script can refer to a parent only by its serial id")
    if BRANCHES in dataset:
        script_ids = lines.select(SCRIPT_ID).distinct()
        script_ids = with_size_stats(
            script_ids.join(dataset[BRANCHES], SCRIPT_ID, "left_anti")
        )
        if script_ids.isEmpty():
            return dataset
        lines = lookup_join(lines, script_ids, [SCRIPT_ID], "left_semi")
        markers = collect_statement_markers(lines)
    else:
        markers = collect_statement_markers(lines)
        script_ids = markers.select(SCRIPT_ID)

    parsed_df = script_rows(lines, schema, outline=markers)
    parsed_df = materialize(parsed_df, partition_by=["table_name", "is_readable"])
    txn, inserts = dataset.change(), []
    for table in schema:
        df = select_readable_rows(parsed_df, table, *LINE_KEY)
        inserts.append(
            _TableInserts(
                table, df, with_size_stats(find_independent_violations(df, table))
            )
        )
    branches = _judge(script_ids, parsed_df, inserts)

    for table, df, _ in inserts:
        txn.append(table.name, stored_rows(df, table, branches, parsed_df))
    txn.append(STATEMENT_VIOLATIONS, _violations(parsed_df, inserts, branches))
    return txn.append(BRANCHES, branches).commit()


def count_statement_rows(dataset: Dataset, schema: Schema) -> DataFrame:
    """Return the input and stored row counts for each loaded branch and table."""
    statements = [
        struct(
            lit(name).alias("table_name"),
            col(f"{name}_offered").alias("offered_rows"),
            col(name).alias("stored_rows"),
        )
        for name in schema.names
    ]
    return dataset[BRANCHES].select(SCRIPT_ID, inline(array(*statements)))


def summarize_failures(dataset: Dataset) -> DataFrame:
    """Return the count, first line and first value per statement, column and violation type."""
    grouped = dataset[STATEMENT_VIOLATIONS].groupBy(
        SCRIPT_ID, "table_name", "column_name", "problem"
    )
    return grouped.agg(
        count("*").alias("row_count"),
        F.min("line_no").alias("first_line_no"),
        min_by("value", "line_no").alias("first_value"),
    )


def find_independent_violations(df: DataFrame, table: Table) -> DataFrame:
    """Return the violations that don't depend on the outcome of any other statement."""
    validator = RowValidator(df, table, scope=[SCRIPT_ID]).values().repeats()
    for fk in table.foreign_keys:
        validator.forbid(col(fk.column) < 1, MISSING_PARENT, [fk.column])
    return validator.violations(*LINE_KEY).withColumn("table_name", lit(table.name))


def _judge(
    script_ids: DataFrame, parsed_df: DataFrame, inserts: Sequence[_TableInserts]
) -> DataFrame:
    """Determine which statements succeed and return each branch's input and stored row counts.

    Parent ids run from 1 to the stored row count, so checking a foreign key's maximum validates
    all its values. One aggregation therefore validates every statement without joining tables.
    """
    foreign_keys = [(table, fk) for table, *_ in inserts for fk in table.foreign_keys]
    fk_columns = [
        mixed_column_name(table.name, fk.column) for table, fk in foreign_keys
    ]
    input_dfs = [
        script_ids,
        parsed_df.select(SCRIPT_ID, "table_name", "is_readable", *fk_columns),
    ]
    input_dfs += [
        violations.select(SCRIPT_ID, "table_name", "problem")
        for *_, violations in inserts
    ]
    agg_exprs = {
        "offered": count("is_readable"),
        "flaws": count("problem") + count_if(~col("is_readable")),
        **{f"max_{column}": F.max(column) for column in fk_columns},
    }

    table_names = [table.name for table, *_ in inserts]
    by_branch = union_all(input_dfs).groupBy(SCRIPT_ID).pivot("table_name", table_names)
    branch_stats = by_branch.agg(
        *(expr.alias(name) for name, expr in agg_exprs.items())
    ).fillna(0)
    for table, *_ in inserts:
        is_valid = col(f"{table.name}_flaws") == 0
        for fk in table.foreign_keys:
            max_fk_value = col(
                f"{table.name}_max_{mixed_column_name(table.name, fk.column)}"
            )
            is_valid &= max_fk_value <= col(fk.parent)
        stored_count = when(is_valid, col(f"{table.name}_offered")).otherwise(0)
        branch_stats = branch_stats.withColumn(table.name, stored_count)
    return materialize(
        branch_stats.select(
            SCRIPT_ID, *table_names, *(f"{name}_offered" for name in table_names)
        )
    )


def _violations(
    parsed_df: DataFrame, inserts: Sequence[_TableInserts], branches: DataFrame
) -> DataFrame:
    """Return all line-level violations in the failed statements."""
    malformed_columns = {"value": col("line"), "problem": lit(MALFORMED_ROW)}
    violation_dfs = [
        unreadable_rows(parsed_df, *LINE_KEY).withColumns(malformed_columns)
    ]
    for table, df, violations in inserts:
        violation_dfs.append(violations)
        for fk in table.foreign_keys:
            failed_branches = branches.filter(col(table.name) == 0).select(
                SCRIPT_ID, fk.parent
            )
            validator = RowValidator(
                lookup_join(df, failed_branches, [SCRIPT_ID], keys_from=parsed_df),
                table,
            )
            validator.forbid(
                col(fk.column) > col(fk.parent), MISSING_PARENT, [fk.column]
            )
            violation_dfs.append(
                validator.violations(*LINE_KEY).withColumn(
                    "table_name", lit(table.name)
                )
            )
    return union_all(violation_dfs).select(
        "table_name", *LINE_KEY, "column_name", "value", "problem"
    )


def stored_rows(
    df: DataFrame, table: Table, branches: DataFrame, lines: DataFrame
) -> DataFrame:
    """Return the rows from successful statements. ``lines`` is used for skew detection."""
    successful_ids = branches.filter(col(table.name) > 0).select(SCRIPT_ID)
    accepted_df = cast_to_table_schema(
        lookup_join(df, successful_ids, [SCRIPT_ID], "left_semi", lines), table
    )
    if table.serial:
        accepted_df = add_row_number(accepted_df, SCRIPT_LINE_ORDERING, table.serial)
    return accepted_df.select(SCRIPT_ID, *table.columns)
