"""Apply streaming changes to the stored tables.

Each micro-batch runs the corresponding batch job against the latest version of the dataset and
is committed atomically. Small deletes and merges are stored as deltas until enough accumulate
to compact, which avoids rewriting a table on every micro-batch.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tablewarden.company import SALARIES
from tablewarden.operators.constraints import (
    VIOLATIONS,
    RowValidator,
    cast_to_table_schema,
    has_no_violations,
)
from tablewarden.operators.joins import lookup_join
from tablewarden.plans.appends import append_rows
from tablewarden.plans.loading import quarantine_table_name
from tablewarden.plans.merges import prepare_merge
from tablewarden.plans.reports import department_ranges
from tablewarden.plans.staff import apply_delete_requests
from tablewarden.runtime.scratch import materialize
from tablewarden.runtime.sizing import with_size_stats
from tablewarden.schema import Table
from tablewarden.sources.dataset import Dataset
from tablewarden.streaming.control import commit_each_batch

SALARY_RANGES = "salary_ranges"


def get_validated_table_name(table: Table) -> str:
    """Return the name of the table that ``validate_incoming_rows`` appends valid rows to."""
    return f"{table.name}_checked"


def validate_incoming_rows(
    dataset: Dataset, table: Table, incoming_df: DataFrame, interval: str | None = None
) -> StreamingQuery:
    """Validate each row's values and foreign keys independently, without writing to ``table``.

    Valid rows are cast to the table's schema and appended to the validated table. Invalid rows
    are quarantined.
    """

    def validate_batch(dataset: Dataset, batch_df: DataFrame) -> Dataset:
        flagged_df = materialize(
            RowValidator(batch_df, table).values().parents(dataset).flagged()
        )
        valid_df = cast_to_table_schema(
            flagged_df.filter(has_no_violations()).drop(VIOLATIONS), table
        )
        change = dataset.change().append(get_validated_table_name(table), valid_df)
        return change.set_aside(
            quarantine_table_name(table), flagged_df.filter(~has_no_violations())
        ).commit()

    return commit_each_batch(
        dataset, f"{table.name}_checks", incoming_df, validate_batch, interval
    )


def append_incoming_rows(
    dataset: Dataset, table: Table, incoming_df: DataFrame, interval: str | None = None
) -> StreamingQuery:
    """Append valid rows to ``table`` as they arrive, and quarantine invalid rows.

    The id counter is committed with the rows, so ids stay consecutive across restarts.
    """

    def append_batch(dataset: Dataset, batch_df: DataFrame) -> Dataset:
        return append_rows(dataset, table, batch_df)

    return commit_each_batch(
        dataset, f"{table.name}_appends", incoming_df, append_batch, interval
    )


def apply_deletes(
    dataset: Dataset, requests: DataFrame, interval: str | None = None
) -> StreamingQuery:
    """Delete the requested departments and employees. Every commit keeps referential integrity."""
    delete_batch = partial(apply_delete_requests, defer=True)
    return commit_each_batch(dataset, "deletes", requests, delete_batch, interval)


def maintain_salary_ranges(
    dataset: Dataset, updates_df: DataFrame, interval: str | None = None
) -> StreamingQuery:
    """Upsert salary changes and keep the ``salary_ranges`` table in sync."""

    def merge_batch(dataset: Dataset, batch_df: DataFrame) -> Dataset:
        change, changed_salaries = prepare_merge(
            dataset, SALARIES, batch_df, defer=True
        )
        ranges = _recompute_salary_ranges(change.stage(), changed_salaries)
        return change.replace(SALARY_RANGES, ranges).commit()

    # Do a full refresh first: other jobs may have changed the tables while the stream was stopped.
    dataset = dataset.newest()
    dataset = (
        dataset.change().replace(SALARY_RANGES, department_ranges(dataset)).commit()
    )
    return commit_each_batch(
        dataset, "salary_merges", updates_df, merge_batch, interval
    )


def _recompute_salary_ranges(
    dataset: Dataset, changed_salaries: DataFrame
) -> DataFrame:
    """Return all salary ranges, recomputing only the departments where a salary changed.

    A running minimum would be incorrect, because an overwritten salary must no longer count.
    """
    employees = dataset["employees"].select("employee_id", "department_id")
    affected_employees = employees.join(changed_salaries, "employee_id", "left_semi")
    stale_departments = with_size_stats(
        affected_employees.select("department_id").distinct()
    )
    tables = {
        "departments": dataset["departments"],
        "employees": with_size_stats(
            lookup_join(employees, stale_departments, ["department_id"], "left_semi")
        ),
        "salaries": dataset["salaries"],
    }
    unchanged_ranges = dataset[SALARY_RANGES].join(
        stale_departments, "department_id", "left_anti"
    )
    return unchanged_ranges.unionByName(department_ranges(tables))
