"""Delete rows from stored tables while preserving referential integrity."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame

from tablewarden.operators.deletes import compute_delete_effects
from tablewarden.runtime.scratch import scratch_scope
from tablewarden.schema import Schema
from tablewarden.sources.dataset import Dataset


@scratch_scope()
def delete_keys(
    dataset: Dataset,
    schema: Schema,
    targets: Mapping[str, DataFrame],
    defer: bool = False,
) -> Dataset:
    """Delete rows matching each table's keys in ``targets``, applying ON DELETE actions.

    All tables are updated in one commit. Id counters are saved at their pre-delete values, so
    deleted ids are never reused. For frequent small deletes, set ``defer`` to postpone rewriting
    the tables; see ``Transaction.delete``.
    """
    txn = dataset.change()
    for table_name, effect in compute_delete_effects(schema, dataset, targets).items():
        txn.delete(table_name, effect, defer)
        if effect.removed and schema[table_name].serial:
            txn.set_last_id(schema[table_name], dataset.last_id(schema[table_name]))
    return txn.commit()


def delete_where(
    dataset: Dataset, schema: Schema, table_name: str, condition: Column
) -> Dataset:
    """Delete a table's rows where ``condition`` is true. A null result is treated as false."""
    keys = dataset[table_name].filter(condition).select(*schema[table_name].primary_key)
    return delete_keys(dataset, schema, {table_name: keys})
