"""Repair loaded branches by retrying a failed statement without its orphan rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import bool_and, coalesce, col, count, count_if, lit, when

from tablewarden.operators.joins import lookup_join
from tablewarden.operators.relational import union_all
from tablewarden.plans.branches import (
    BRANCHES,
    LINE_KEY,
    SCRIPT_ID,
    find_independent_violations,
    stored_rows,
)
from tablewarden.runtime.scratch import materialize, scratch_scope
from tablewarden.runtime.sizing import with_size_stats
from tablewarden.schema import Table
from tablewarden.sources.dataset import Dataset
from tablewarden.sources.mixed_rows import mixed_column_name, select_readable_rows
from tablewarden.sources.scripts import script_rows

NOT_NEEDED = "not_needed"
REPAIRED = "repaired"
FAILED = "failed"


def dropped_rows_table_name(table: Table) -> str:
    """Return the name of the table holding the rows that repairs dropped from ``table``."""
    return f"{table.name}_dropped"


def repair_log_name(table: Table) -> str:
    """Return the name of the log table holding each repair's ``outcome`` and ``dropped_rows``."""
    return f"{table.name}_repairs"


@scratch_scope()
def repair_branches(dataset: Dataset, table: Table, lines: DataFrame) -> Dataset:
    """Retry loading ``table`` for the loaded branches in ``lines`` where it was rejected.

    Well-formed rows with a null or unmatched foreign key are quarantined, and the rest are loaded
    all-or-nothing per branch. Other data tables are unaffected. Each branch gets one attempt,
    logged in the same commit, so reruns are idempotent.
    """
    log_name = repair_log_name(table)
    stored_count = col(table.name)
    rejected_branches = dataset[BRANCHES].filter(
        (col(f"{table.name}_offered") > 0) & (stored_count == 0)
    )
    if log_name in dataset:
        rejected_branches = with_size_stats(
            rejected_branches.join(dataset[log_name], SCRIPT_ID, "left_anti")
        )
        if rejected_branches.isEmpty():
            return dataset
    parsed_rows = lookup_join(
        script_rows(lines, [table]), rejected_branches, [SCRIPT_ID], keys_from=lines
    )
    parsed_rows = materialize(parsed_rows)

    has_parents = lit(True)
    for foreign_key in table.foreign_keys:
        parent_id = col(mixed_column_name(table.name, foreign_key.column))
        has_parents &= parent_id.between(1, col(foreign_key.parent)).eqNullSafe(True)
    matched_rows = select_readable_rows(
        parsed_rows.filter(has_parents), table, *LINE_KEY
    )
    orphan_rows = select_readable_rows(
        parsed_rows.filter(~has_parents), table, *LINE_KEY
    )

    is_matched = when(col("is_readable"), has_parents).alias("is_kept")
    validation_dfs = [
        parsed_rows.select(SCRIPT_ID, "is_readable", is_matched),
        find_independent_violations(matched_rows, table).select(SCRIPT_ID, "problem"),
    ]
    is_valid = bool_and("is_readable") & (count("problem") == 0)
    attempts = materialize(
        union_all(validation_dfs)
        .groupBy(SCRIPT_ID)
        .agg(
            when(is_valid, count_if("is_kept")).otherwise(0).alias(table.name),
            count_if(~col("is_kept")).alias("dropped_rows"),
        )
    )
    outcome = when(stored_count > 0, REPAIRED).otherwise(FAILED).alias("outcome")
    repaired_counts = attempts.select(SCRIPT_ID, stored_count.alias("_repaired"))
    branches = dataset[BRANCHES].join(repaired_counts, SCRIPT_ID, "left")
    branches = branches.withColumn(
        table.name, coalesce("_repaired", stored_count)
    ).drop("_repaired")
    return (
        dataset.change()
        .append(table.name, stored_rows(matched_rows, table, attempts, lines))
        .append(dropped_rows_table_name(table), orphan_rows)
        .append(log_name, attempts.select(SCRIPT_ID, outcome, "dropped_rows"))
        .replace(BRANCHES, branches)
        .commit()
    )


def get_repair_outcomes(dataset: Dataset, table: Table) -> DataFrame:
    """Return each branch's ``outcome`` and ``dropped_rows`` count after ``repair_branches``."""
    branches = dataset[BRANCHES].select(SCRIPT_ID)
    outcomes = branches.join(dataset[repair_log_name(table)], SCRIPT_ID, "left")
    return outcomes.fillna({"outcome": NOT_NEEDED, "dropped_rows": 0})
