"""Bulk loads that create and populate tables."""

from __future__ import annotations

import hashlib
import json
import logging
from collections.abc import Mapping
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit, struct, to_json

from tablewarden.operators.constraints import (
    RowValidator,
    cast_to_table_schema,
    has_no_violations,
    find_violating_ids,
)
from tablewarden.operators.relational import union_labelled
from tablewarden.runtime.scratch import scratch_scope
from tablewarden.runtime.threads import run_concurrently
from tablewarden.schema import Schema, Table
from tablewarden.sources.dataset import Transaction, Dataset

LOAD_VIOLATIONS = "load_violations"

_CHECKED_STATE = "checked state"

_log = logging.getLogger(__name__)


class LoadResult(NamedTuple):
    """The dataset after a load, and the number of rows written to each table."""

    dataset: Dataset
    rows_written: dict[str, int]


def quarantine_table_name(table: Table) -> str:
    """Return the name of the quarantine table holding the raw rows rejected from ``table``."""
    return f"{table.name}_quarantine"


def merge_log_name(table: Table) -> str:
    """Return the name of the log table holding each key's last merged row and its ``action``."""
    return f"{table.name}_merged"


def load_table(dataset: Dataset, table: Table, rows: DataFrame) -> Dataset:
    """Create ``table`` from raw rows, matching columns by name. Validates types but not keys.

    Invalid rows are quarantined with their violations.
    """
    validator = RowValidator(rows, table).types()
    txn = dataset.change().drop(table.name).drop(merge_log_name(table))
    txn.replace(quarantine_table_name(table), validator.offenders())
    valid_rows = cast_to_table_schema(
        validator.flagged().filter(has_no_violations()), table
    )
    return append_and_advance_sequence(dataset, txn, table, valid_rows).dataset


def load_once(
    dataset: Dataset, schema: Schema, sources: Mapping[str, DataFrame]
) -> LoadResult:
    """Run a full load of each table in ``schema`` that is missing from the dataset.

    Each table is committed separately, parents first. A rerun therefore resumes an interrupted
    load, and reads nothing once the dataset is complete.
    """
    rows_written = dict.fromkeys(schema.names, 0)
    for table in schema:
        if table.name not in dataset:
            result = append_and_advance_sequence(
                dataset, dataset.change(), table, sources[table.name]
            )
            dataset = result.dataset
            rows_written = rows_written | result.rows_written
    return LoadResult(dataset, rows_written)


def insert_select(dataset: Dataset, table: Table, query: DataFrame) -> Dataset:
    """Append a query's rows, matching columns by name and rounding to the table's types.

    An overflow fails the job and nothing is appended. Keys aren't validated; use ``append_rows``
    or ``append_batches`` for untrusted data.
    """
    return append_and_advance_sequence(dataset, dataset.change(), table, query).dataset


def append_and_advance_sequence(
    dataset: Dataset, txn: Transaction, table: Table, rows: DataFrame
) -> LoadResult:
    """Append rows with explicit ids to ``txn``, a transaction on ``dataset``, and commit it.

    The sequence advances to the maximum id written, so later inserts don't reuse an id.
    """
    metrics = Observation()
    max_id = F.max(table.serial) if table.serial else lit(None)
    rows = rows.select(*table.columns).to(table.struct)
    rows = rows.observe(metrics, count("*").alias("rows"), max_id.alias("highest_id"))
    txn.append(table.name, rows).stage()
    if table.serial:
        txn.set_last_id(
            table, max(dataset.last_id(table), metrics.get["highest_id"] or 0)
        )
    return LoadResult(txn.commit(), {table.name: metrics.get["rows"]})


def find_stored_violations(dataset: Dataset, schema: Schema) -> DataFrame:
    """Return all constraint violations in stored tables, with ``table_name`` and a JSON ``row``."""
    violating_ids = find_violating_ids(dataset, schema)

    def find_table_violations(table: Table) -> DataFrame:
        validator = RowValidator(
            dataset[table.name], table, offending=violating_ids[table.name]
        )
        violations = (
            validator.values().repeats().parents(dataset).violations(*table.columns)
        )
        row_json = to_json(struct(*table.columns)).alias("row")
        return violations.select(row_json, "column_name", "value", "problem")

    violation_dfs = run_concurrently(
        dataset.spark, [partial(find_table_violations, table) for table in schema]
    )
    return union_labelled(dict(zip(schema.names, violation_dfs)), "table_name")


@scratch_scope()
def record_violations(dataset: Dataset, schema: Schema) -> Dataset:
    """Store the tables' current constraint violations and log a warning if there are any.

    The results are committed with a hash of the tables' data paths, so the tables are only
    rescanned after a change.
    """
    paths_json = json.dumps({name: dataset.paths(name) for name in schema.names})
    fingerprint = hashlib.sha256(paths_json.encode()).hexdigest()
    validated = dataset
    if dataset.notes.get(_CHECKED_STATE) != fingerprint:
        txn = dataset.with_note(_CHECKED_STATE, fingerprint).change()
        validated = txn.replace(
            LOAD_VIOLATIONS, find_stored_violations(dataset, schema)
        ).commit()
    if violation_count := validated[LOAD_VIOLATIONS].count():
        _log.warning(
            "%d constraint violations; see %s in %s",
            violation_count,
            LOAD_VIOLATIONS,
            dataset.root,
        )
    return validated
