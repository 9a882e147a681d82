"""Upserts by primary key that keep the latest record, even when records arrive out of order."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, struct, when

from tablewarden.operators.constraints import (
    RowValidator,
    cast_to_table_schema,
    has_no_violations,
)
from tablewarden.operators.deletes import DeleteEffect
from tablewarden.operators.joins import prefilter_for_join
from tablewarden.plans.loading import merge_log_name, quarantine_table_name
from tablewarden.runtime.scratch import materialize, scratch_scope
from tablewarden.schema import Table
from tablewarden.sources.dataset import Transaction, Dataset

INSERTED = "inserted"
UPDATED = "updated"
UNCHANGED = "unchanged"

# Order records by the sender's timestamp, breaking ties by arrival order.
SENT_ORDER = ("sent_at", "row_id")


class PreparedMerge(NamedTuple):
    """An uncommitted merge, and the rows that it inserts or updates."""

    change: Transaction
    changed_rows: DataFrame


@scratch_scope()
def merge_rows(
    dataset: Dataset,
    table: Table,
    source_rows: DataFrame,
    order_by: Sequence[str] = SENT_ORDER,
) -> Dataset:
    """Upsert the latest valid source row for each key, and quarantine invalid rows.

    Rows are ordered by ``order_by``, with nulls treated as oldest. A row that is no newer than
    one previously merged for its key is ignored, so the order of runs doesn't matter. Rows
    already in quarantine aren't added again.
    """
    return prepare_merge(dataset, table, source_rows, order_by).change.commit()


def prepare_merge(
    dataset: Dataset,
    table: Table,
    source_rows: DataFrame,
    order_by: Sequence[str] = SENT_ORDER,
    defer: bool = False,
) -> PreparedMerge:
    """Build the ``merge_rows`` transaction without committing, so the caller can add more writes.

    Frequent small merges should ``defer`` the table rewrite; see ``Transaction.delete``.
    """
    if table.serial or table.unique or not table.primary_key:
        raise ValueError(
            f"to merge into {table.name}, a supplied primary key must be its only key"
        )
    merge_key = list(table.primary_key)
    log_name = merge_log_name(table)
    value_columns = [column for column in table.columns if column not in merge_key]

    validated = materialize(
        RowValidator(source_rows, table).values().parents(dataset).flagged()
    )
    latest_rows = (
        cast_to_table_schema(validated.filter(has_no_violations()), table)
        .groupBy(*merge_key)
        .agg(F.max(struct(*order_by, *value_columns)).alias("_newest"))
        .select(*merge_key, "_newest.*")
    )
    if log_name in dataset:
        last_merged = prefilter_for_join(dataset[log_name], validated, merge_key)
        last_merged = last_merged.select(*merge_key, struct(*order_by).alias("_merged"))
        is_newer = isnull("_merged") | (struct(*order_by) > col("_merged"))
        latest_rows = (
            latest_rows.join(last_merged, merge_key, "left")
            .filter(is_newer)
            .drop("_merged")
        )

    target_rows = prefilter_for_join(dataset[table.name], validated, merge_key)
    target_rows = target_rows.select(
        *merge_key, struct(*value_columns).alias("_stored")
    )
    action = (
        when(isnull("_stored"), INSERTED)
        .when(struct(*value_columns) == col("_stored"), UNCHANGED)
        .otherwise(UPDATED)
    )
    log_entries = (
        latest_rows.join(target_rows, merge_key, "left")
        .withColumn("action", action)
        .drop("_stored")
    )
    log_entries = materialize(log_entries)
    changed_rows = log_entries.filter(col("action") != UNCHANGED).select(*table.columns)

    quarantine_name = quarantine_table_name(table)
    invalid_rows = validated.filter(~has_no_violations())
    if quarantine_name in dataset and set(invalid_rows.columns) <= set(
        dataset[quarantine_name].columns
    ):
        already_quarantined = prefilter_for_join(
            dataset[quarantine_name], invalid_rows, order_by[-1:]
        )
        invalid_rows = invalid_rows.subtract(
            already_quarantined.select(*invalid_rows.columns)
        )
    txn = dataset.change().set_aside(quarantine_name, invalid_rows)
    for name, rows in ((table.name, changed_rows), (log_name, log_entries)):
        if name in dataset:
            txn.delete(
                name,
                DeleteEffect(removed=[rows.select(*merge_key)], primary_key=merge_key),
                defer,
            )
        txn.append(name, rows)
    return PreparedMerge(txn, changed_rows)
