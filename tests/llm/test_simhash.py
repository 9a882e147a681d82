import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from tablewarden.llm.bk_trees import BKForest, find_neighbor_edges
from tablewarden.llm.components import connected_components
from tablewarden.llm.simhash import (
    drop_near_duplicates,
    find_near_duplicate_groups,
    simhash,
)
from tests.llm.corpora import (
    CONFLICTING_COLUMN_NAMES,
    documents,
    make_edge_case_rows,
    generate_text,
    table,
)
from tests.llm.models import reference_simhash
from tests.support import to_multiset, get_physical_plan, collect_rows


def hamming_distance(left, right):
    return ((left ^ right) % 2**64).bit_count()


def find_connected_components(edges):
    component_by_node = {}
    for left, right in edges:
        merged = component_by_node.get(left, {left}) | component_by_node.get(
            right, {right}
        )
        component_by_node.update(dict.fromkeys(merged, merged))
    return {frozenset(component) for component in component_by_node.values()}


def find_close_pairs(fingerprints, radius):
    return [
        pair
        for pair in combinations(fingerprints, 2)
        if hamming_distance(*pair) <= radius
    ]


def generate_clustered_fingerprints(count):
    rng = random.Random(1)
    fingerprints = [0, -1, 2**62]
    while len(fingerprints) < count:
        flip_mask = sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 4)))
        fingerprints.append(
            (rng.choice(fingerprints[:40]) ^ flip_mask ^ 2**63) % 2**64 - 2**63
        )
    return sorted(set(fingerprints))


@pytest.mark.parametrize("radius", [0, 2, 5])
def test_bk_tree_radius_search_matches_brute_force(radius):
    fingerprints = np.array(generate_clustered_fingerprints(300))
    buckets = np.arange(len(fingerprints)) % 2
    levels = BKForest.build(fingerprints, buckets).search(fingerprints, buckets, radius)
    actual = [pair for level in levels for pair in zip(*level) if pair[0] < pair[1]]
    bucket_groups = (fingerprints[buckets == bucket].tolist() for bucket in (0, 1))
    assert sorted(actual) == sorted(
        pair for group in bucket_groups for pair in find_close_pairs(group, radius)
    )


@pytest.mark.parametrize("shard_size, broadcast_nodes", [(8192, 10**6), (60, 0)])
def test_splitting_oversized_buckets_preserves_connectivity(
    spark, shard_size, broadcast_nodes
):
    fingerprints = generate_clustered_fingerprints(500)
    fingerprints_df = table(spark, zip(fingerprints), fingerprint=pa.int64())
    edges_df = find_neighbor_edges(fingerprints_df, 2, shard_size, broadcast_nodes)
    assert ("BroadcastHashJoin" in get_physical_plan(edges_df)) == bool(broadcast_nodes)
    assert find_connected_components(
        collect_rows(edges_df)
    ) == find_connected_components(find_close_pairs(fingerprints, 2))


def test_components_are_merged_across_tasks(spark):
    edges = [(node, node + 1) for node in range(150) if node % 70] + [
        (-1, 200),
        (-1, 200),
    ]
    edges += [(1000, leaf) for leaf in range(900, 950)]
    edges_df = table(spark, edges, left=pa.int64(), right=pa.int64())
    labels = collect_rows(connected_components(edges_df, links_per_task=60))
    assert find_connected_components(labels) == find_connected_components(edges)
    assert len({label for _, label in labels}) == len(find_connected_components(edges))


def test_simhash_matches_reference():
    for _, text in make_edge_case_rows():
        assert simhash((text or "").encode()) == reference_simhash(text)


def test_near_duplicate_groups_match_brute_force(large_scale_spark):
    long_text = generate_text("long", 3000)
    rows = [
        *make_edge_case_rows(),
        *((100 + n, f"{long_text} {generate_text(n, n)}") for n in range(0, 60, 3)),
    ]
    doc_fingerprints = [(doc_id, reference_simhash(text)) for doc_id, text in rows]
    fingerprints = {fingerprint for _, fingerprint in doc_fingerprints}
    components = find_connected_components(
        [*find_close_pairs(fingerprints, 2), *zip(fingerprints, fingerprints)]
    )
    assert max(map(len, components)) > 2
    expected = [
        (
            doc_id,
            fingerprint,
            min(
                (d for d, fp in doc_fingerprints if fp in component and d is not None),
                default=None,
            ),
        )
        for component in components
        for doc_id, fingerprint in doc_fingerprints
        if fingerprint in component
    ]
    assert to_multiset(
        find_near_duplicate_groups(documents(large_scale_spark, rows))
    ) == to_multiset(expected)


def test_deduplication_keeps_one_row_per_group(spark):
    text_a, text_b, text_c = (generate_text(seed, 80) for seed in range(3))
    rows = [
        (5, text_a),
        (5, text_a),
        (6, text_a),
        (None, text_a),
        (5, text_b),
        (None, text_c),
        (8, None),
        (9, ""),
    ]
    deduped_df = drop_near_duplicates(documents(spark, rows))
    expected = [(5, text_a), (5, text_b), (None, text_c), (8, None)]
    assert to_multiset(deduped_df) == to_multiset(
        (*row, *CONFLICTING_COLUMN_NAMES) for row in expected
    )
