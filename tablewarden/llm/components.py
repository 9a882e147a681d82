"""Connected components for arbitrarily large graphs, using repeated local contraction."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, greatest, lit, min_by, pmod, xxhash64

from tablewarden.llm.batches import prepare_workers
from tablewarden.llm.corpus import num_partitions_for, stored
from tablewarden.operators.joins import lookup_join


def connected_components(edges: DataFrame, links_per_task: int = 500_000) -> DataFrame:
    """Assign a ``component`` label to each ``node`` in the long columns ``left`` and ``right``.

    The label is one of the component's nodes. Edges are split into partitions of bounded size, and
    each partition is contracted to its local components. When partitions share a node, its local
    roots are connected, and the resulting smaller graph is solved recursively. Nodes are ranked by
    hash, so each pass eliminates a steady fraction of the nodes even in a long chain.
    """
    prepare_workers(edges.sparkSession)
    edges = stored(edges.select("left", "right"))
    num_partitions = num_partitions_for(edges.count(), links_per_task)
    ranked = edges.withColumns(
        {f"{side}_rank": xxhash64(side) for side in ("left", "right")}
    )
    partitioned = ranked.withColumn(
        "part", pmod(greatest("left_rank", "right_rank"), lit(num_partitions))
    )
    roots = stored(
        partitioned.groupBy("part").applyInArrow(
            _contract_edges, "node long, root long"
        )
    )
    if num_partitions == 1:
        return roots.toDF("node", "component")

    min_root = min_by("root", xxhash64("root")).alias("parent")
    parents = stored(roots.groupBy("node").agg(min_root))
    root_edges = roots.join(parents, "node").filter(col("root") != col("parent"))
    root_edges = root_edges.select(
        col("root").alias("left"), col("parent").alias("right")
    )
    merged = connected_components(root_edges.distinct(), links_per_task).toDF(
        "parent", "component"
    )
    labeled = lookup_join(parents, merged, ["parent"], "left")
    return stored(
        labeled.select("node", coalesce("component", "parent").alias("component"))
    )


def find_component_roots(
    num_nodes: int, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the smallest node id in the component of each node from 0 to ``num_nodes`` - 1."""
    roots = np.arange(num_nodes)
    while len(left):
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(compressed := roots[roots], roots):
            roots = compressed
        unmerged = roots[left] != roots[right]
        left = roots[left[unmerged]]
        right = roots[right[unmerged]]
    return roots


def _contract_edges(edges: pa.Table) -> pa.Table:
    endpoints = np.concatenate((edges["left"], edges["right"]))
    ranks = np.concatenate((edges["left_rank"], edges["right_rank"]))
    _, first_idx, local_ids = np.unique(ranks, return_index=True, return_inverse=True)
    nodes = endpoints[first_idx]
    roots = find_component_roots(len(nodes), *np.split(local_ids, 2))
    return pa.table({"node": nodes, "root": nodes[roots]})
