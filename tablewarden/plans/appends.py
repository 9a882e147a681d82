"""Append data to a table, enforcing its constraints per batch or per row.

Incoming rows must have a unique ``row_id`` in arrival order, plus a ``batch_id`` for batch
operations. They are scanned more than once, so they should be backed by stored files.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    lit,
    when,
)

from tablewarden.functions.coercion import TYPE_VIOLATIONS
from tablewarden.operators.claims import find_rejected_batches
from tablewarden.operators.constraints import (
    MISSING_PARENT,
    NULL_VALUE,
    DUPLICATE_KEY,
    EXISTING_KEY,
    VIOLATIONS,
    RowValidator,
    cast_to_table_schema,
    has_violation,
    has_no_violations,
)
from tablewarden.operators.joins import lookup_join
from tablewarden.operators.relational import union_all
from tablewarden.operators.serial import assign_serial
from tablewarden.plans.loading import quarantine_table_name
from tablewarden.runtime.scratch import materialize, scratch_scope
from tablewarden.runtime.sizing import build_key_set
from tablewarden.schema import Table
from tablewarden.sources.dataset import Transaction, Dataset

ROW_ID, BATCH_ID = "row_id", "batch_id"

ACCEPTED = "accepted"
KEY_TAKEN = "taken"

# Outcomes for a batch that fails validation in isolation. The first matching entry applies.
_REJECTION_REASONS = {
    "bad_value": (NULL_VALUE, *TYPE_VIOLATIONS),
    MISSING_PARENT: (MISSING_PARENT,),
    DUPLICATE_KEY: (DUPLICATE_KEY, EXISTING_KEY),
}

_AUDIT_COUNTS = {
    "null_rows": (NULL_VALUE,),
    "type_rows": TYPE_VIOLATIONS,
    "key_rows": (DUPLICATE_KEY, EXISTING_KEY),
    "orphan_rows": (MISSING_PARENT,),
}


def batch_log_name(table: Table) -> str:
    """Return the name of the table that logs each incoming batch's row count and outcome."""
    return f"{table.name}_batches"


def violation_log_name(table: Table) -> str:
    """Return the name of the table that logs every violation in rejected batches."""
    return f"{table.name}_violations"


def issued_ids_table_name(table: Table) -> str:
    """Return the name of the table that maps each appended ``row_id`` to its serial id."""
    return f"{table.name}_issued_ids"


def audit_batches(
    tables: Mapping[str, DataFrame], table: Table, incoming_df: DataFrame
) -> DataFrame:
    """Validate each batch independently against ``tables`` as a dry run.

    Returns row counts per batch by violation type. A row may count towards several types.
    """
    counts = [
        count_if(has_violation(*types)).alias(name)
        for name, types in _AUDIT_COUNTS.items()
    ]
    return (
        _build_batch_validator(tables, table, incoming_df)
        .flagged()
        .groupBy(BATCH_ID)
        .agg(
            count("*").alias("row_count"),
            *counts,
            bool_and(has_no_violations()).alias("acceptable"),
        )
    )


@scratch_scope()
def append_batches(dataset: Dataset, table: Table, incoming_df: DataFrame) -> Dataset:
    """Append batches in ascending order, accepting or rejecting each one atomically.

    A batch is rejected if it has any violation or a key conflict with an earlier accepted batch.
    Rejected batches reserve no keys and consume no ids. The rows, the id counter and both logs
    are committed in one transaction.
    """
    violations = materialize(
        _build_batch_validator(dataset, table, incoming_df).violations(BATCH_ID, ROW_ID)
    )
    rejected_batches = _get_rejected_batches(violations)
    accepted_df = cast_to_table_schema(_exclude_batches(incoming_df, violations), table)
    if table.offered_keys:
        conflicts = find_rejected_batches(accepted_df, BATCH_ID, table.offered_keys)
        rejected_batches = rejected_batches.unionByName(
            conflicts.withColumn("outcome", lit(KEY_TAKEN))
        )
        accepted_df = cast_to_table_schema(
            _exclude_batches(incoming_df, union_all([violations, conflicts])), table
        )

    batch_sizes = incoming_df.groupBy(BATCH_ID).agg(count("*").alias("row_count"))
    outcomes = batch_sizes.join(rejected_batches, BATCH_ID, "left").fillna(
        {"outcome": ACCEPTED}
    )
    return (
        _stage_append(dataset, table, accepted_df, [BATCH_ID, ROW_ID])
        .append(batch_log_name(table), outcomes)
        .append(violation_log_name(table), violations)
        .commit()
    )


@scratch_scope()
def append_rows(dataset: Dataset, table: Table, incoming_df: DataFrame) -> Dataset:
    """Append rows that satisfy the constraints, and quarantine the rest with their violations.

    If several valid rows share a key, the first to arrive is appended.
    """
    validator = RowValidator(incoming_df, table).values().parents(dataset)
    if table.offered_keys:
        validator.new_keys(dataset[table.name])
    flagged_df = materialize(validator.flagged())
    valid_df = flagged_df.filter(has_no_violations()).drop(VIOLATIONS)
    quarantine_df = flagged_df.filter(~has_no_violations())
    if table.offered_keys:
        conflicts = _find_conflicting_rows(cast_to_table_schema(valid_df, table), table)
        conflict_validator = RowValidator(
            valid_df.join(conflicts, ROW_ID, "left_semi"), table
        )
        key_columns = sorted({column for key in table.offered_keys for column in key})
        quarantine_df = quarantine_df.unionByName(
            conflict_validator.forbid(lit(True), KEY_TAKEN, key_columns).flagged()
        )
        valid_df = valid_df.join(conflicts, ROW_ID, "left_anti")
    txn = _stage_append(dataset, table, cast_to_table_schema(valid_df, table), [ROW_ID])
    return txn.set_aside(quarantine_table_name(table), quarantine_df).commit()


@scratch_scope()
def append_numbered(
    dataset: Dataset, table: Table, df: DataFrame, order_by: Sequence[str]
) -> Dataset:
    """Assign the next serial ids, append ``df`` without validation, and update the id counter."""
    numbered_df, last_id = assign_serial(
        df, table.serial, order_by, dataset.last_id(table)
    )
    return (
        dataset.change()
        .append(table.name, numbered_df)
        .set_last_id(table, last_id)
        .commit()
    )


def _build_batch_validator(
    tables: Mapping[str, DataFrame], table: Table, incoming_df: DataFrame
) -> RowValidator:
    validator = RowValidator(incoming_df, table).values().parents(tables)
    if table.offered_keys:
        validator.repeats(within=[BATCH_ID]).new_keys(tables[table.name])
    return validator


def _exclude_batches(incoming_df: DataFrame, rejected_df: DataFrame) -> DataFrame:
    return lookup_join(
        incoming_df,
        build_key_set(rejected_df.select(BATCH_ID)),
        [BATCH_ID],
        "left_anti",
    )


def _get_rejected_batches(violations: DataFrame) -> DataFrame:
    outcomes = [
        when(bool_or(col("problem").isin(*types)), outcome)
        for outcome, types in _REJECTION_REASONS.items()
    ]
    return violations.groupBy(BATCH_ID).agg(coalesce(*outcomes).alias("outcome"))


def _find_conflicting_rows(df: DataFrame, table: Table) -> DataFrame:
    """Return the ``row_id`` of each row that has a key conflict with an earlier accepted row."""
    if len(table.offered_keys) > 1:
        return find_rejected_batches(df, ROW_ID, table.offered_keys)
    # With a single unique key, conflicts can't chain, so keep the first row per key value.
    (key,) = table.offered_keys
    keyed_df = df.select(ROW_ID, *key).dropna()
    first_rows = keyed_df.groupBy(*key).agg(F.min(ROW_ID).alias(ROW_ID))
    return materialize(keyed_df.join(first_rows, ROW_ID, "left_anti").select(ROW_ID))


def _stage_append(
    dataset: Dataset, table: Table, df: DataFrame, order_by: Sequence[str]
) -> Transaction:
    """Begin a transaction appending valid rows, assigning ids if the table has a serial column."""
    txn = dataset.change()
    if table.serial:
        df, last_id = assign_serial(df, table.serial, order_by, dataset.last_id(table))
        txn.set_last_id(table, last_id)
        txn.append(issued_ids_table_name(table), df.select(ROW_ID, table.serial))
    return txn.append(table.name, df)
