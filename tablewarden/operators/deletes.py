"""Propagate deletes to related tables: ON DELETE CASCADE and ON DELETE SET NULL."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnull, lit, when

from tablewarden.operators.joins import lookup_join
from tablewarden.operators.relational import union_all
from tablewarden.runtime.sizing import build_key_set, with_size_stats
from tablewarden.schema import OnDelete, Schema


@dataclass
class DeleteEffect:
    """The effect of a delete on one table, as key sets that use the table's column names.

    Rows matching a key set in ``removed`` are deleted. Rows matching a key set in ``detached``
    are kept, with that column set to null. Providing the table's ``primary_key`` skips skew
    detection for key sets that join on it.
    """

    removed: list[DataFrame] = field(default_factory=list)
    detached: list[DataFrame] = field(default_factory=list)
    primary_key: Sequence[str] = ()

    def apply(self, table: DataFrame) -> DataFrame:
        """Return ``table`` with the deletes and set-null updates applied."""
        result_df = table
        for keys in self.removed:
            result_df = self._match(result_df, keys, "left_anti", table)
        for keys in self.detached:
            (column,) = keys.columns
            deleted_keys = keys.withColumn("_gone", lit(True))
            result_df = lookup_join(
                result_df, deleted_keys, [column], "left", keys_from=table
            )
            result_df = result_df.withColumn(
                column, when(isnull("_gone"), col(column))
            ).drop("_gone")
        return result_df.select(*table.columns)

    def then(self, other: DeleteEffect) -> DeleteEffect:
        """Combine this effect with a later one, merging key sets that have the same columns."""
        removed = self.removed + other.removed
        detached = self.detached + other.detached
        return DeleteEffect(_merged(removed), _merged(detached), other.primary_key)

    @property
    def is_order_free(self) -> bool:
        """Whether the set-null columns are disjoint from the delete key columns."""
        delete_key_columns = {
            column for keys in self.removed for column in keys.columns
        }
        return all(
            delete_key_columns.isdisjoint(keys.columns) for keys in self.detached
        )

    def removed_values(self, table: DataFrame, column: str) -> DataFrame:
        """Return the values of the unique ``column`` for the rows deleted from ``table``."""
        matched_dfs = [
            self._match(
                table.select(*{column, *keys.columns}), keys, "left_semi", table
            )
            for keys in self.removed
        ]
        values = union_all(df.select(column) for df in matched_dfs)
        return values if len(matched_dfs) == 1 else values.distinct()

    def _match(
        self, df: DataFrame, keys: DataFrame, how: str, table: DataFrame
    ) -> DataFrame:
        is_primary_key = set(keys.columns) == set(self.primary_key)
        return lookup_join(
            df, keys, keys.columns, how, keys_from=table, by_primary_key=is_primary_key
        )


def compute_delete_effects(
    schema: Schema, tables: Mapping[str, DataFrame], targets: Mapping[str, DataFrame]
) -> dict[str, DeleteEffect]:
    """Propagate a delete through foreign keys and return its effect on each affected table.

    ``targets`` maps table names to the keys to delete, using each table's column names. Null,
    duplicate and unmatched keys are ignored. Only key columns are read, and only rows that are
    actually deleted propagate to child tables.
    """
    effects = {
        name: DeleteEffect(
            removed=[build_key_set(keys)], primary_key=schema[name].primary_key
        )
        for name, keys in targets.items()
    }
    deleted_parent_keys: dict[tuple[str, str], DataFrame] = {}
    for table in schema:
        for foreign_key in table.foreign_keys:
            parent = foreign_key.parent
            column = foreign_key.parent_column
            if parent not in effects or not effects[parent].removed:
                continue
            if (parent, column) not in deleted_parent_keys:
                deleted_keys = effects[parent].removed_values(tables[parent], column)
                deleted_parent_keys[parent, column] = with_size_stats(deleted_keys)
            effect = effects.setdefault(
                table.name, DeleteEffect(primary_key=table.primary_key)
            )
            is_cascade = foreign_key.on_delete is OnDelete.CASCADE
            key_sets = effect.removed if is_cascade else effect.detached
            key_sets.append(
                deleted_parent_keys[parent, column].toDF(foreign_key.column)
            )
    return effects


def _merged(key_sets: Sequence[DataFrame]) -> list[DataFrame]:
    by_columns = defaultdict(list)
    for keys in key_sets:
        by_columns[tuple(keys.columns)].append(keys)
    return [
        union_all(dfs).distinct() if len(dfs) > 1 else dfs[0]
        for dfs in by_columns.values()
    ]
