"""Set-based validation of the constraints that Parquet tables don't enforce.

``RowValidator`` reports row-level violations::

    RowValidator(incoming, EMPLOYEES).values().parents(dataset).violations("row_id")

Key constraints are evaluated on pre-aggregated key columns alone. Only the violating keys, which
are rare in healthy data, are joined back to the rows.

When one DataFrame holds several independent databases, ``scope`` lists the columns that identify
each database.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    arrays_overlap,
    broadcast,
    col,
    concat,
    count_if,
    inline_outer,
    isnotnull,
    isnull,
    lit,
    size,
    struct,
    when,
)

from tablewarden.functions.coercion import coerce_to_field, build_type_checks
from tablewarden.operators.joins import lookup_join, prefilter_for_join
from tablewarden.runtime.scratch import materialize
from tablewarden.runtime.sizing import (
    is_small,
    with_size_stats,
    get_materialized_row_count,
)
from tablewarden.schema import Field, ForeignKey, Schema, Table

VIOLATIONS = "violations"

NULL_VALUE = "null_value"
MISSING_PARENT = "missing_parent"
DUPLICATE_KEY = "repeated_key"
EXISTING_KEY = "stored_key"
NULL_KEY = "null_key"

# Maps a subset of a table's keys and foreign keys to their distinct violating values, or to None
# if there are no violations.
ViolatingKeys = Mapping[tuple[str, ...] | ForeignKey, DataFrame | None]


def cast_to_table_schema(rows: DataFrame, table: Table) -> DataFrame:
    """Cast the columns of ``table`` that are present in ``rows`` to their storage types."""
    return rows.withColumns(
        {field.name: _stored(rows, field) for field in _get_present_fields(rows, table)}
    )


class RowValidator:
    """Builder for checks that validate incoming ``rows`` against the ``table`` definition.

    If ``offending`` has precomputed violating keys for a check, they are reused to flag its rows.
    """

    def __init__(
        self,
        rows: DataFrame,
        table: Table,
        scope: Sequence[str] = (),
        offending: ViolatingKeys | None = None,
    ) -> None:
        self._rows = rows
        self._table = table
        self._scope = list(scope)
        self._offending = offending or {}
        self._joined = rows
        self._findings: list[Column] = []
        self._offends = lit(False)

    def nulls(self) -> RowValidator:
        """Check that required columns are not null. Empty strings are allowed."""
        for field in _get_present_fields(self._rows, self._table):
            if field.required:
                self.forbid(isnull(field.name), NULL_VALUE, [field.name])
        return self

    def types(self) -> RowValidator:
        """Check that values fit their declared type and length."""
        for field in _get_present_fields(self._rows, self._table):
            source_type = self._rows.schema[field.name].dataType
            for problem, condition in build_type_checks(
                col(field.name), source_type, field
            ).items():
                self.forbid(condition, problem, [field.name])
        return self

    def values(self) -> RowValidator:
        """Add all single-row checks: nullability, type and length."""
        return self.nulls().types()

    def parents(self, tables: Mapping[str, DataFrame]) -> RowValidator:
        """Check that every non-null foreign key exists in its parent table in ``tables``."""
        for foreign_key in self._table.foreign_keys:
            key = [foreign_key.column]
            if foreign_key in self._offending:
                self._forbid_given(self._offending[foreign_key], MISSING_PARENT, key)
                continue
            parent_keys = tables[foreign_key.parent].select(
                *self._scope, foreign_key.parent_column
            )
            self._compare_keys(key, parent_keys, MISSING_PARENT, must_match=True)
        return self

    def repeats(self, within: Sequence[str] = ()) -> RowValidator:
        """Check for duplicate keys in each ``within`` group. Nulls never conflict."""
        for key in self._keys_present():
            if key in self._offending and not within:
                self._forbid_given(self._offending[key], DUPLICATE_KEY, key)
                continue
            incoming = self._offered_keys(key, [*self._scope, *within])
            duplicates = (
                incoming.groupBy(*incoming.columns).count().filter(col("count") > 1)
            )
            self._forbid_keys(duplicates.drop("count"), DUPLICATE_KEY, key)
        return self

    def new_keys(self, stored: DataFrame) -> RowValidator:
        """Check that no incoming key already exists in ``stored``."""
        for key in self._keys_present():
            existing_keys = stored.select(*self._scope, *key)
            self._compare_keys(key, existing_keys, EXISTING_KEY, must_match=False)
        return self

    def forbid(
        self, condition: Column, problem: str, columns: Sequence[str]
    ) -> RowValidator:
        """Add a custom check that reports ``problem`` for rows matching ``condition``."""
        value = col(columns[0]) if len(columns) == 1 else struct(*columns)
        violation = struct(
            lit(",".join(columns)).alias("column_name"),
            value.cast("string").alias("value"),
            lit(problem).alias("problem"),
        )
        self._findings.append(when(condition, array(violation)).otherwise(array()))
        self._offends |= condition
        return self

    def flagged(self) -> DataFrame:
        """Return all input rows with an added ``violations`` array."""
        return self._with_findings(self._joined)

    def offenders(self) -> DataFrame:
        """Return the ``flagged`` rows with violations, using a filter that can be pushed down."""
        return self._with_findings(self._joined.filter(self._offends))

    def violations(self, *id_cols: str) -> DataFrame:
        """Return one row per violation: ``id_cols``, ``column_name``, ``value`` and ``problem``."""
        return self.offenders().select(*id_cols, inline_outer(VIOLATIONS))

    def _with_findings(self, rows: DataFrame) -> DataFrame:
        empty = array().cast(
            "array<struct<column_name:string,value:string,problem:string>>"
        )
        return rows.select(
            *self._rows.columns, concat(empty, *self._findings).alias(VIOLATIONS)
        )

    def _keys_present(self) -> list[tuple[str, ...]]:
        return [key for key in self._table.keys if set(key) <= set(self._rows.columns)]

    def _key_values(self, key: Sequence[str]) -> dict[str, Column]:
        """Return the key columns cast to their storage types, under temporary aliases."""
        return {
            f"_key_{name}": _stored(self._rows, self._table.field(name)) for name in key
        }

    def _offered_keys(self, key: Sequence[str], within: Sequence[str]) -> DataFrame:
        values = self._key_values(key)
        return (
            self._rows.withColumns(values)
            .select(*within, *values)
            .filter(~_any_null(values))
        )

    def _compare_keys(
        self, key: Sequence[str], reference: DataFrame, problem: str, must_match: bool
    ) -> None:
        """Check each non-null ``key`` against ``reference``, which is broadcast if it is small."""
        if not is_small(reference):
            incoming = self._offered_keys(key, self._scope).distinct()
            join_type = "left_anti" if must_match else "left_semi"
            reference = prefilter_for_join(
                reference.toDF(*incoming.columns), incoming, incoming.columns
            )
            self._forbid_keys(
                incoming.join(reference, incoming.columns, join_type), problem, key
            )
            return
        # A correlated subquery resolves its own columns first, so outer columns need distinct names.
        values = self._key_values(key)
        outer_cols = {**{f"_scope_{name}": col(name) for name in self._scope}, **values}
        matches = broadcast(reference)
        for inner_name, outer_name in zip(reference.columns, outer_cols):
            matches = matches.filter(col(inner_name) == col(outer_name).outer())
        self._joined = self._joined.withColumns(outer_cols)
        is_violation = (
            ~_any_null(values) & ~matches.exists() if must_match else matches.exists()
        )
        self.forbid(is_violation, problem, key)

    def _forbid_given(
        self, offending: DataFrame | None, problem: str, key: Sequence[str]
    ) -> None:
        """Flag precomputed keys. If there are none, skip the join so other checks can push down."""
        if offending is not None:
            self._forbid_keys(
                offending.toDF(*self._scope, *self._key_values(key)), problem, key
            )

    def _forbid_keys(
        self, offending: DataFrame, problem: str, key: Sequence[str]
    ) -> None:
        values = self._key_values(key)
        flag_col = f"_offends_{len(self._findings)}"
        self._joined = lookup_join(
            self._joined.withColumns(values),
            with_size_stats(offending).withColumn(flag_col, lit(True)),
            offending.columns,
            "left",
            keys_from=self._rows.withColumns(values),
        )
        self.forbid(col(flag_col), problem, key)


def has_no_violations() -> Column:
    """Return whether a row from ``RowValidator.flagged`` has no violations."""
    return size(VIOLATIONS) == 0


def has_violation(*problems: str) -> Column:
    """Return whether a row from ``RowValidator.flagged`` has any of the given violation types."""
    return arrays_overlap(f"{VIOLATIONS}.problem", lit(list(problems)))


def find_violating_ids(
    tables: Mapping[str, DataFrame], schema: Schema
) -> dict[str, ViolatingKeys]:
    """Find each table's violating IDs on either side of a foreign key to a large parent table.

    Counting a serial ID across the parent and child in one aggregation finds both duplicates and
    orphans, so each column is read and shuffled once for up to three constraints. Small parents
    are left to ``RowValidator``, which checks them without an extra pass over the child.
    """
    violations_by_table = {name: {} for name in schema.names}
    for child in schema:
        for foreign_key in child.foreign_keys:
            parent_ids = (
                tables[foreign_key.parent].select(foreign_key.parent_column).toDF("id")
            )
            if foreign_key.parent_column != schema[
                foreign_key.parent
            ].serial or is_small(parent_ids):
                continue
            referenced_ids = (
                cast_to_table_schema(tables[child.name], child)
                .select(foreign_key.column)
                .toDF("id")
            )
            conditions = {
                (foreign_key.parent, (foreign_key.parent_column,)): col("stored_rows")
                > 1,
                (child.name, foreign_key): col("stored_rows") == 0,
            }
            if (foreign_key.column,) in child.keys:
                conditions[child.name, (foreign_key.column,)] = col("offered_rows") > 1
            counts = _count_keys_by_source(
                referenced_ids.dropna(), ["id"], parent_ids.dropna()
            )
            violating_ids = materialize(counts.filter(reduce(or_, conditions.values())))
            is_valid = get_materialized_row_count(violating_ids) == 0
            for (name, constraint), is_violation in conditions.items():
                violations_by_table[name][constraint] = (
                    None
                    if is_valid
                    else violating_ids.filter(is_violation).select("id")
                )
    return violations_by_table


def check_primary_key(
    incoming: DataFrame, key: Sequence[str], stored: DataFrame | None = None
) -> DataFrame:
    """Find incoming keys that contain a null or are duplicated across incoming and stored rows.

    Returns one row per key, with ``problem``, ``offered_rows`` and ``stored_rows``.
    """
    problem = when(_any_null(key), NULL_KEY).when(_is_duplicate(), DUPLICATE_KEY)
    return (
        _count_incoming_keys(incoming, key, stored)
        .select(*key, problem.alias("problem"), "offered_rows", "stored_rows")
        .filter(isnotnull("problem"))
    )


def check_unique(
    incoming: DataFrame, key: Sequence[str], stored: DataFrame | None = None
) -> DataFrame:
    """Find duplicate keys like ``check_primary_key``, ignoring keys that contain a null."""
    return _count_incoming_keys(incoming, key, stored).filter(
        ~_any_null(key) & _is_duplicate()
    )


def _count_incoming_keys(
    incoming: DataFrame, key: Sequence[str], stored: DataFrame | None
) -> DataFrame:
    return _count_keys_by_source(incoming, key, stored).filter(col("offered_rows") > 0)


def _count_keys_by_source(
    incoming: DataFrame, key: Sequence[str], stored: DataFrame | None
) -> DataFrame:
    """Count both sides per key in one aggregation, whose map-side combine also limits hot-key skew."""
    keys = incoming.select(*key, lit(True).alias("_offered"))
    if stored is not None:
        keys = keys.unionByName(stored.select(*key, lit(False).alias("_offered")))
    return keys.groupBy(*key).agg(
        count_if("_offered").alias("offered_rows"),
        count_if(~col("_offered")).alias("stored_rows"),
    )


def _is_duplicate() -> Column:
    return col("offered_rows") + col("stored_rows") > 1


def _any_null(columns: Iterable[str]) -> Column:
    return reduce(lambda left, right: left | right, map(isnull, columns))


def _get_present_fields(rows: DataFrame, table: Table) -> list[Field]:
    """Return the table's fields, excluding the serial column if ``rows`` doesn't have it yet."""
    return list(table.fields) if table.serial in rows.columns else table.offered_fields


def _stored(rows: DataFrame, field: Field) -> Column:
    return coerce_to_field(col(field.name), rows.schema[field.name].dataType, field)
