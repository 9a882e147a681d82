"""Find 64-bit fingerprints within a small Hamming distance using sharded BK-trees.

By the pigeonhole principle, two fingerprints within distance r match on at least one of any r + 1
disjoint bit blocks. Each fingerprint is therefore assigned to one bucket per block, each bucket is
indexed by a BK-tree, and a fingerprint only probes the trees of its own buckets. Oversized buckets
are split again on their unmasked bits, which bounds the tree size without losing any matches.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    collect_set,
    create_map,
    explode,
    lit,
    pmod,
    struct,
    xxhash64,
)

from tablewarden.llm.batches import (
    Batches,
    expand_ranges,
    list_array,
    map_batches,
    prepare_workers,
)
from tablewarden.llm.components import find_component_roots
from tablewarden.llm.corpus import num_partitions_for, stored
from tablewarden.operators.joins import lookup_join

_BITS = 64
_DISTANCES = _BITS + 1
_PROBE_BATCH_SIZE = 256

# Each node takes at most 32 bytes, so this caps the broadcast at 8 MB.
BROADCAST_NODES = 2**18


class BKForest(NamedTuple):
    """One BK-tree per bucket. Edges are encoded as ``parent * 65 + distance`` and kept sorted."""

    values: np.ndarray
    buckets: np.ndarray
    roots: np.ndarray
    edges: np.ndarray
    children: np.ndarray

    @classmethod
    def build(cls, values: np.ndarray, buckets: np.ndarray) -> BKForest:
        """Bulk-insert values level by level, giving each edge to the first value to reach it."""
        bucket_ids, roots, tree_idx = np.unique(
            buckets, return_index=True, return_inverse=True
        )
        pending = np.delete(np.arange(len(values)), roots)
        parents = roots[tree_idx[pending]]
        incoming_edges = np.full(len(values), -1)
        while len(pending):
            edge_keys = parents * _DISTANCES + _hamming_distance(
                values[pending], values[parents]
            )
            edges, first, edge_idx = np.unique(
                edge_keys, return_index=True, return_inverse=True
            )
            inserted = pending[first]
            incoming_edges[inserted] = edges
            pending = np.delete(pending, first)
            parents = np.delete(inserted[edge_idx], first)
        children = np.argsort(incoming_edges)[len(roots) :]
        return cls(values, bucket_ids, roots, incoming_edges[children], children)

    def search(
        self, values: np.ndarray, buckets: np.ndarray, radius: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield query values and their same-bucket matches within ``radius``, level by level.

        By the triangle inequality, only edges within ``radius`` of the distance to a node can
        lead to a match.
        """
        nodes = self.roots[np.searchsorted(self.buckets, buckets)]
        while len(nodes):
            distance = _hamming_distance(values, self.values[nodes])
            is_match = distance <= radius
            yield values[is_match], self.values[nodes[is_match]]
            min_edges = nodes * _DISTANCES + np.maximum(distance - radius, 0)
            max_edges = nodes * _DISTANCES + np.minimum(distance + radius, _BITS)
            edge_starts = np.searchsorted(self.edges, min_edges)
            edge_counts = np.searchsorted(self.edges, max_edges, "right") - edge_starts
            values = np.repeat(values, edge_counts)
            nodes = self.children[expand_ranges(edge_starts, edge_counts)]


def find_neighbor_edges(
    fingerprints: DataFrame,
    radius: int,
    shard_size: int = 8192,
    broadcast_nodes: int = BROADCAST_NODES,
) -> DataFrame:
    """Return edges (``left``, ``right``) connecting distinct fingerprints within ``radius``.

    Every matching pair of ``fingerprint`` values is found, but each shard emits only a spanning
    forest of its pairs. Trees are packed into shards of about ``shard_size`` nodes. Probes are
    joined to the shards with a broadcast join if there are at most ``broadcast_nodes`` nodes in
    total, and with a sort-merge join otherwise.
    """
    if not 0 <= radius < _BITS or shard_size < 2**radius:
        raise ValueError(
            "the radius must be from 0 to 63, and a shard must hold 2 ** radius nodes"
        )
    prepare_workers(fingerprints.sparkSession)
    members = stored(
        _assign_buckets(fingerprints.select("fingerprint"), radius, shard_size)
    )
    num_nodes = members.count()
    shard = pmod("bucket", lit(num_partitions_for(num_nodes, shard_size)))
    shards = members.withColumn("shard", shard).groupBy("shard")
    forest_columns = ", ".join(f"{name} array<long>" for name in BKForest._fields)
    forests = shards.applyInArrow(_build_shard, f"shard long, {forest_columns}")
    probes = shards.agg(collect_list(struct("fingerprint", "bucket")).alias("probes"))
    forests = (
        broadcast(forests) if num_nodes <= broadcast_nodes else forests.hint("merge")
    )
    search = partial(_search_shards, radius=radius)
    return map_batches(probes.join(forests, "shard"), search, "left long, right long")


def _assign_buckets(fingerprints: DataFrame, radius: int, limit: int) -> DataFrame:
    """Return (``fingerprint``, ``bucket``) rows with 2 to ``limit`` fingerprints per bucket."""
    pending = fingerprints.withColumn("mask", lit(0).cast("long"))
    masks = [0]
    results = []
    while masks:
        members = pending.select(
            "fingerprint", explode(_refine_masks(masks, radius)).alias("mask")
        )
        masked_bits = col("fingerprint").bitwiseAND(col("mask"))
        members = members.withColumn("bucket", xxhash64("mask", masked_bits))
        sizes = stored(
            members.groupBy("mask", "bucket").count().filter(col("count") > 1)
        )
        joined = lookup_join(members, sizes, ["mask", "bucket"])
        oversized = col("count") > limit
        masks = sizes.filter(oversized).agg(collect_set("mask")).first()[0]
        joined = stored(joined) if masks else joined
        results.append(joined.filter(~oversized).select("fingerprint", "bucket"))
        pending = joined.filter(oversized).select("fingerprint", "mask").distinct()
    return reduce(DataFrame.union, results)


def _refine_masks(masks: list[int], radius: int) -> Column:
    """Map each row's ``mask`` (one of ``masks``) to masks that each add a block of unset bits."""
    entries = []
    for mask in masks:
        bits = np.int64(1) << np.arange(_BITS)
        blocks = np.array_split(bits[bits & mask == 0], radius + 1)
        refined_masks = [lit(mask | int(block.sum())).cast("long") for block in blocks]
        entries += [lit(mask).cast("long"), F.array(*refined_masks)]
    return create_map(*entries)[col("mask")]


def _hamming_distance(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return np.bitwise_count((left ^ right).view(np.uint64)).astype(np.int64)


def _build_shard(members: pa.Table) -> pa.Table:
    forest = BKForest.build(
        members["fingerprint"].to_numpy(), members["bucket"].to_numpy()
    )
    arrays = {
        name: list_array([0, len(array)], array)
        for name, array in forest._asdict().items()
    }
    return pa.table({"shard": members["shard"][:1], **arrays})


def _search_shards(batches: Batches, radius: int) -> Batches:
    for batch in batches:
        for row in range(len(batch)):
            forest = BKForest(
                *(batch[name][row].values.to_numpy() for name in BKForest._fields)
            )
            values, buckets = (
                field.to_numpy() for field in batch["probes"][row].values.flatten()
            )
            yield _find_spanning_edges(forest, values, buckets, radius)


def _find_spanning_edges(
    forest: BKForest, values: np.ndarray, buckets: np.ndarray, radius: int
) -> pa.RecordBatch:
    nodes = np.unique(values)
    roots = np.arange(len(nodes))
    for start in range(0, len(values), _PROBE_BATCH_SIZE):
        probes = slice(start, start + _PROBE_BATCH_SIZE)
        endpoints = zip(*forest.search(values[probes], buckets[probes], radius))
        left, right = (
            roots[np.searchsorted(nodes, np.concatenate(side))] for side in endpoints
        )
        roots = find_component_roots(len(nodes), left, right)[roots]
    is_non_root = nodes != nodes[roots]
    return pa.record_batch(
        {"left": nodes[is_non_root], "right": nodes[roots][is_non_root]}
    )
