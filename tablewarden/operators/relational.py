"""Projection, filter and aggregation helpers for building reports."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, explode, lit
from pyspark.sql.types import StructType


def project(df: DataFrame, column_mapping: Mapping[str, str]) -> DataFrame:
    """Select and rename the columns in ``column_mapping``. Duplicate rows are preserved."""
    return df.select(*(col(old).alias(new) for old, new in column_mapping.items()))


def filter_equals(df: DataFrame, column: str, value: Any) -> DataFrame:
    """Return rows where ``column`` equals the literal ``value``, which is never parsed as SQL."""
    return df.filter(col(column) == lit(value))


def filter_by_lookup(
    df: DataFrame, lookup: DataFrame, key: str, name_column: str, name: Any
) -> DataFrame:
    """Return rows whose ``key`` matches the ``lookup`` row where ``name_column`` equals ``name``.

    An unknown name returns no rows. An ambiguous name fails the scalar subquery, whereas a join
    would silently combine the rows for every match.
    """
    lookup_key = filter_equals(lookup, name_column, name).select(key).scalar()
    return df.filter(col(key) == lookup_key)


def count_rows(df: DataFrame, name: str) -> DataFrame:
    """Return a single-row DataFrame with the row count in a column called ``name``."""
    return df.agg(count("*").alias(name))


def range_by_group(df: DataFrame, keys: Sequence[str], column: str) -> DataFrame:
    """Return the min and max of ``column`` per group, as ``min_<column>`` and ``max_<column>``."""
    return df.groupBy(*keys).agg(
        F.min(column).alias(f"min_{column}"), F.max(column).alias(f"max_{column}")
    )


def merge_ranges(ranges: DataFrame, keys: Sequence[str], column: str) -> DataFrame:
    """Re-aggregate the output of ``range_by_group`` by different ``keys``."""
    min_column = f"min_{column}"
    max_column = f"max_{column}"
    return ranges.groupBy(*keys).agg(
        F.min(min_column).alias(min_column), F.max(max_column).alias(max_column)
    )


def create_literal_df(
    spark: SparkSession, rows: Sequence[Sequence[Any]], schema: str
) -> DataFrame:
    """Create a DataFrame from local ``rows`` and a DDL ``schema``.

    Using Arrow embeds the data in the query plan, with a known size and no Python workers.
    """
    struct = StructType.fromDDL(schema)
    columns = {
        name: [row[index] for row in rows] for index, name in enumerate(struct.names)
    }
    return spark.createDataFrame(pa.table(columns), struct)


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union ``dfs`` by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def union_labelled(dfs: Mapping[str, DataFrame], label_column: str) -> DataFrame:
    """Union ``dfs`` by column name, prepending a ``label_column`` that names each row's source."""
    return union_all(
        df.select(lit(name).alias(label_column), "*") for name, df in dfs.items()
    )


def with_column_evaluated_once(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add a column that is evaluated once per row, regardless of downstream filters.

    Spark inlines a regular column's expression into every predicate that references it. It
    can't inline the output of a generator.
    """
    return df.select("*", explode(array(expr)).alias(name))
