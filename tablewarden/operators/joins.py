"""Many-to-one joins that handle skewed join keys."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    desc,
    explode,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    xxhash64,
)
from pyspark.sql.types import IntegralType

from tablewarden.operators.relational import create_literal_df
from tablewarden.runtime.sizing import is_small

# Fraction of rows sampled to detect hot keys. Affects partitioning only, never results.
_SKEW_SAMPLE_FRACTION = 0.01

# Target size of a salt bucket, as a fraction of an average shuffle partition.
_SALT_BUCKET_SHARE = 0.25

# Hot keys by sampled DataFrame and join columns, cached for the lifetime of the DataFrame.
_skew_profile_cache: WeakKeyDictionary[
    DataFrame, dict[tuple[str, ...], dict[int, int]]
] = WeakKeyDictionary()


def lookup_join(
    rows: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    keys_from: DataFrame | None = None,
    by_primary_key: bool = False,
) -> DataFrame:
    """Join ``rows`` to a ``lookup`` that has at most one row per key.

    A lookup within the session's broadcast threshold is broadcast to avoid shuffling ``rows``.
    If only ``rows`` is that small, the lookup is first reduced with ``prefilter_for_join``.
    Otherwise both sides are shuffled, with each hot key salted across several tasks. Adaptive
    query execution isn't enough here, since it skips skew join optimization when an adjacent
    aggregate shares the join's partitioning.

    ``how`` is ``inner``, ``left``, ``left_semi`` or ``left_anti``. If ``rows`` is expensive to
    compute, pass a cheaper DataFrame with the same keys as ``keys_from`` for skew detection.
    Joins that pass the same DataFrame reuse one sample. Set ``by_primary_key`` to skip skew
    detection when joining on the primary key of ``rows``; the result is still correct if that
    key has duplicates.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"a lookup cannot be a {how} join")
    if is_small(lookup):
        return rows.join(broadcast(lookup), list(on), how)
    if is_small(rows):
        return rows.join(prefilter_for_join(lookup, rows, on), list(on), how)
    if by_primary_key:
        return rows.join(lookup, list(on), how)
    sample_source = rows if keys_from is None else keys_from
    skew_profile = _skew_profile_cache.setdefault(sample_source, {})
    join_key = tuple(on)
    if join_key not in skew_profile:
        skew_profile[join_key] = hot_key_pieces(sample_source, on)
    if not skew_profile[join_key]:
        return rows.join(lookup, list(on), how)
    return _salted_join(rows, lookup, on, how, skew_profile[join_key])


def prefilter_for_join(
    table: DataFrame, rows: DataFrame, on: Sequence[str]
) -> DataFrame:
    """Filter a large ``table`` to the join keys in ``rows``, if those keys can be broadcast.

    Spark can't broadcast the left side of an outer or anti join, so it would shuffle a huge
    table to join a small batch. A broadcast semi join filters the table without a shuffle.
    """
    keys = rows.select(*on)
    if is_small(table) or not is_small(keys):
        return table
    return table.join(broadcast(keys.distinct()), list(on), "left_semi")


def join_parent(rows: DataFrame, parent: DataFrame, key: str) -> DataFrame:
    """Inner join ``rows`` to ``parent`` on ``key``."""
    return lookup_join(rows, parent, [key])


def join_parent_chain(
    rows: DataFrame, parents: Sequence[tuple[DataFrame, str]]
) -> DataFrame:
    """Join ``rows`` to its ancestor tables along a chain of foreign keys.

    Each entry is a parent and the join key it shares with the preceding table. Rows with a null
    or unmatched key are dropped. Joins start from the end of the chain, so skew detection always
    samples a stored table rather than a join result.
    """
    if not parents:
        return rows
    (parent, key), *ancestors = parents
    return join_parent(rows, join_parent_chain(parent, ancestors), key)


def hot_key_pieces(rows: DataFrame, on: Sequence[str]) -> dict[int, int]:
    """Detect hot keys and return the number of salt buckets for each, by key hash.

    A key is hot if its rows exceed the target size of one bucket. This bounds the number of hot
    keys to a few per shuffle partition, regardless of table size.
    """
    num_buckets = int(
        int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        / _SALT_BUCKET_SHARE
    )
    hashes = rows.select(xxhash64(*on).alias("key_hash"))
    counts = (
        hashes.sample(fraction=_SKEW_SAMPLE_FRACTION, seed=0).rollup("key_hash").count()
    )
    # Hashes are never null, so the rollup's null key holds the total sample size.
    top_counts = dict(counts.orderBy(desc("count"), "key_hash").take(num_buckets + 1))
    total = top_counts.pop(None, 0)
    return {
        key: math.ceil(n * num_buckets / total)
        for key, n in top_counts.items()
        if n * num_buckets > total
    }


def _salted_join(
    rows: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    how: str,
    bucket_counts: Mapping[int, int],
) -> DataFrame:
    """Join with hot keys salted across buckets, replicating their lookup rows to each bucket."""
    hot_keys = create_literal_df(
        rows.sparkSession, list(bucket_counts.items()), "_hash bigint, _pieces int"
    )

    def with_bucket_count(df: DataFrame) -> DataFrame:
        joined_df = df.join(broadcast(hot_keys), xxhash64(*on) == col("_hash"), "left")
        return joined_df.fillna({"_pieces": 1})

    # Ids distinguish most rows, and the input partition id separates exact duplicates. Neither
    # depends on row order, so the salt is deterministic across task retries.
    id_columns = [
        field.name for field in rows.schema if isinstance(field.dataType, IntegralType)
    ]
    salt = pmod(F.hash(spark_partition_id(), *id_columns), col("_pieces"))
    all_salts = explode(sequence(lit(0), col("_pieces") - 1))
    salted_df = (
        with_bucket_count(rows).withColumn("_salt", salt).drop(*hot_keys.columns)
    )
    replicated_df = (
        with_bucket_count(lookup).withColumn("_salt", all_salts).drop(*hot_keys.columns)
    )
    return salted_df.join(replicated_df, [*on, "_salt"], how).drop("_salt")
