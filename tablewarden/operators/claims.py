"""Resolve unique key conflicts between batches that are each written atomically.

A batch is accepted unless an earlier *accepted* batch has one of its keys. Rejected batches block
nothing, so outcomes can form dependency chains of any length, and a join-only approach would need
one pass per link. Instead, only the claims (batch-key pairs) on conflicting keys are kept. They
are range-partitioned by batch into slices of bounded size, and each slice is replayed in order by
its own task. A slice resolves every batch that doesn't depend on earlier slices, so the first
slice resolves completely. Resolved claims are removed, and the pass repeats as long as it shrinks
the remainder by at least a quarter. Long chains stall this process, so they fall back to a single
sequential pass over the slices. Either way, the number of rows replayed is linear in the number
of claims.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Iterator, Sequence
from operator import attrgetter

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lead, spark_partition_id, struct, to_json

from tablewarden.operators.joins import lookup_join
from tablewarden.operators.relational import union_all
from tablewarden.runtime import files
from tablewarden.runtime.scratch import (
    materialize,
    create_scratch_folder,
    scratch_scope,
)
from tablewarden.runtime.sizing import with_size_stats

CLAIMS_PER_TASK = 500_000

# Stop the parallel passes once one leaves more than this fraction of its claims unresolved.
_STALLED = 0.75

# Ordered so that a batch spanning several slices takes the maximum of its per-slice verdicts.
_WON, _OPEN, _LOST = range(3)


def find_rejected_batches(
    rows: DataFrame,
    batch: str,
    keys: Sequence[Sequence[str]],
    claims_per_task: int = CLAIMS_PER_TASK,
) -> DataFrame:
    """Return the ``batch`` IDs that are rejected when batches are inserted in ascending order.

    ``keys`` lists the column sets that must stay unique. A batch must not contain duplicate keys
    itself. Keys containing a null never conflict.
    """
    claims = union_all(_find_key_conflicts(rows, batch, key) for key in keys)
    rejected_dfs = [claims.select("batch").limit(0)]
    previous_count = math.inf
    while unresolved_count := (claims := materialize(claims)).count():
        num_slices = math.ceil(unresolved_count / claims_per_task)
        if unresolved_count > _STALLED * previous_count:
            rejected_dfs.append(_resolve_slices_sequentially(claims, num_slices))
            break
        verdicts = materialize(_replay(claims, num_slices))
        rejected_dfs.append(_get_losing_batches(verdicts))
        if num_slices == 1:
            break
        blocked, claims = _propagate_winning_claims(claims, verdicts)
        rejected_dfs.append(blocked)
        previous_count = unresolved_count
    return union_all(rejected_dfs).toDF(batch)


def _find_key_conflicts(rows: DataFrame, batch: str, key: Sequence[str]) -> DataFrame:
    """Return one row per batch and conflicting key: ``batch``, JSON ``key`` and ``first_batch``."""
    conflicts = _get_contested_claims(rows.select(batch, *key).dropna(), batch, key)
    key_json = to_json(struct(*key)).alias("key")
    return conflicts.select(
        col(batch).cast("bigint").alias("batch"), key_json, "first_batch"
    )


def _get_contested_claims(
    claims: DataFrame, batch: str, key: Sequence[str]
) -> DataFrame:
    conflicting_keys = (
        claims.groupBy(*key)
        .agg(F.min(batch).alias("first_batch"), count("*").alias("claimants"))
        .where(col("claimants") > 1)
        .drop("claimants")
    )
    return lookup_join(claims, with_size_stats(conflicting_keys), key)


def _replay(claims: DataFrame, num_slices: int) -> DataFrame:
    """Replay each slice independently and return a verdict per batch, ``_OPEN`` if unresolved."""

    def replay_slice(chunks: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        claims = (claim for chunk in chunks for claim in chunk.itertuples(index=False))
        # For each key seen, the best possible verdict for the next batch that claims it.
        key_states: dict[str, int] = {}
        verdicts: dict[int, int] = {}
        for batch, group in itertools.groupby(claims, attrgetter("batch")):
            batch_claims = list(group)
            for claim in batch_claims:
                key_states.setdefault(
                    claim.key, _WON if claim.first_batch == batch else _OPEN
                )
            may_span_previous_slice = batch_claims[0].slice > 0 and not verdicts
            verdicts[batch] = max(key_states[claim.key] for claim in batch_claims)
            if verdicts[batch] != _LOST:
                is_accepted = verdicts[batch] == _WON and not may_span_previous_slice
                key_states.update(
                    (claim.key, _LOST if is_accepted else _OPEN)
                    for claim in batch_claims
                )
        if verdicts:
            yield pd.DataFrame(
                {"batch": list(verdicts), "verdict": list(verdicts.values())}
            )

    return (
        claims.repartitionByRange(num_slices, "batch", "key")
        .sortWithinPartitions("batch")
        .withColumn("slice", spark_partition_id())
        .mapInPandas(replay_slice, "batch bigint, verdict bigint")
        .groupBy("batch")
        .agg(F.max("verdict").alias("verdict"))
    )


def _propagate_winning_claims(
    claims: DataFrame, verdicts: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return pending batches blocked by another slice's accepted batches, and unresolved claims."""
    claim_verdicts = materialize(
        lookup_join(claims.select("batch", "key"), verdicts, ["batch"])
    )
    accepted_keys = claim_verdicts.where(col("verdict") == _WON).select("key")
    pending = claim_verdicts.where(col("verdict") == _OPEN).drop("verdict")
    blocked = (
        lookup_join(pending, accepted_keys, ["key"], "left_semi")
        .select("batch")
        .distinct()
    )
    blocked = materialize(blocked)
    unresolved = lookup_join(pending, blocked, ["batch"], "left_anti")
    return blocked, _get_contested_claims(unresolved, "batch", ["key"])


def _resolve_slices_sequentially(claims: DataFrame, num_slices: int) -> DataFrame:
    """Resolve slices of whole batches in order and return the rejected batches.

    Each accepted key is forwarded to the next slice that claims it, so a step reads only its own
    claims and the keys forwarded to it. For a batch larger than a slice, only the claims that
    conflict with other batches in its slice are replayed.
    """
    spark = claims.sparkSession
    scratch_dir = create_scratch_folder(claims.sparkSession)
    partitioned = claims.select("batch", "key").repartitionByRange(num_slices, "batch")
    partitioned = materialize(
        partitioned.withColumn("slice", spark_partition_id()), ["slice"]
    )
    next_slice = lead("slice").over(Window.partitionBy("key").orderBy("slice"))
    routes = (
        partitioned.select("key", "slice")
        .distinct()
        .withColumn("to", next_slice)
        .dropna()
    )
    routes = materialize(routes.repartition("slice"), ["slice"])

    for slice_id in range(num_slices):
        in_slice = col("slice") == slice_id
        slice_claims = partitioned.where(in_slice).drop("slice")
        slice_routes = routes.where(in_slice).drop("slice")
        keys_path = f"{scratch_dir}/taken/to={slice_id}"
        existing_keys = slice_claims.select("key").limit(0)
        if files.exists(spark, keys_path):
            existing_keys = spark.read.schema(existing_keys.schema).parquet(keys_path)
        with scratch_scope():
            blocked = (
                slice_claims.join(existing_keys, "key", "left_semi")
                .select("batch")
                .distinct()
            )
            conflicts = _get_contested_claims(
                lookup_join(slice_claims, blocked, ["batch"], "left_anti"),
                "batch",
                ["key"],
            )
            rejected = materialize(
                blocked.union(_get_losing_batches(_replay(conflicts, 1)))
            )
            accepted_keys = lookup_join(
                slice_claims, rejected, ["batch"], "left_anti"
            ).select("key")
            forwarded_keys = slice_routes.join(
                existing_keys.union(accepted_keys), "key", "left_semi"
            )
            forwarded_keys.write.parquet(
                f"{scratch_dir}/taken", mode="append", partitionBy="to"
            )
            rejected.write.parquet(f"{scratch_dir}/lost", mode="append")
    return spark.read.schema("batch bigint").parquet(f"{scratch_dir}/lost")


def _get_losing_batches(verdicts: DataFrame) -> DataFrame:
    return verdicts.where(col("verdict") == _LOST).select("batch")
