"""Near-duplicate detection based on the Hamming distance between SimHash fingerprints."""

from __future__ import annotations

from functools import partial
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, count
from xxhash import xxh64_intdigest

from tablewarden.llm.batches import make_chunked_udf
from tablewarden.llm.bk_trees import find_neighbor_edges
from tablewarden.llm.components import connected_components
from tablewarden.llm.corpus import with_identity, identity, stored, utf8
from tablewarden.operators.joins import lookup_join
from tablewarden.runtime.sizing import ensure_parallelism

SHINGLE_WORDS = 3
MAX_DISTANCE = 2

_HASH_SEED = 42

# Largest batch whose per-bit counts are guaranteed to fit in uint16.
_HASH_BATCH_SIZE = 2**16 - 1


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return each document's ``doc_id``, 64-bit ``fingerprint`` and ``component_id``.

    Documents are connected if their fingerprints differ in at most ``max_distance`` bits.
    ``component_id`` is the smallest ID in the connected component, or null if all its IDs are null.
    Texts without words have fingerprint 0 and are matched like any other.
    """
    groups = _assign_groups(docs, shingle_words, max_distance)
    component_id = col("leader.doc_id").alias("component_id")
    return groups.select("identity.doc_id", "fingerprint", component_id)


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one row per group, with the smallest ID, even if that ID is duplicated."""
    groups = _assign_groups(docs, shingle_words, max_distance)
    is_leader = bool_or(col("identity") == col("leader")).alias("leads")
    identity_stats = groups.groupBy("identity").agg(is_leader, count("*").alias("rows"))
    duplicates = stored(identity_stats.filter(~col("leads") | (col("rows") > 1)))
    keyed_docs = with_identity(docs)
    deduplicated = lookup_join(
        keyed_docs, duplicates.select("identity"), ["identity"], "left_anti"
    )
    duplicate_leaders = duplicates.filter("leads").select("identity")
    if not duplicate_leaders.isEmpty():
        leader_rows = lookup_join(
            keyed_docs, stored(duplicate_leaders), ["identity"], "left_semi"
        )
        deduplicated = deduplicated.unionByName(
            leader_rows.dropDuplicates(["identity"])
        )
    return deduplicated.select("row.*")


def simhash(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """Compute a signed 64-bit SimHash by bitwise majority vote over XXH64 word shingle hashes.

    Words are split on ASCII whitespace and only ASCII letters are lowercased. A text with fewer
    than ``shingle_words`` words forms a single shingle. Tied bits are 0.
    """
    words = text.lower().split()
    shifted_words = (
        islice(words, offset, None) for offset in range(min(shingle_words, len(words)))
    )
    hashes = map(
        xxh64_intdigest, map(b" ".join, zip(*shifted_words)), repeat(_HASH_SEED)
    )
    bit_counts, n_shingles = np.zeros(64, np.int64), 0
    while len(batch := np.fromiter(islice(hashes, _HASH_BATCH_SIZE), "<u8")):
        bit_counts += (
            np.unpackbits(batch.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.uint16)
        )
        n_shingles += len(batch)
    return int.from_bytes(
        np.packbits(2 * bit_counts > n_shingles).tobytes(), "little", signed=True
    )


def _assign_groups(docs: DataFrame, shingle_words: int, max_distance: int) -> DataFrame:
    """Return each row's ``identity``, ``fingerprint`` and group ``leader`` (smallest identity)."""
    simhash_udf = make_chunked_udf(
        docs.sparkSession, partial(_compute_simhashes, words=shingle_words), "long"
    )
    texts = ensure_parallelism(docs.select("doc_id", "text"))
    fingerprints = stored(
        texts.select(identity(), simhash_udf(utf8()).alias("fingerprint"))
    )

    # Deduplicate fingerprints first so exact duplicates add no cost to the neighbor search.
    distinct = stored(
        fingerprints.groupBy("fingerprint").agg(F.min("identity").alias("first"))
    )
    components = connected_components(find_neighbor_edges(distinct, max_distance))
    labelled = distinct.join(
        components.toDF("fingerprint", "component"), "fingerprint", "left"
    )
    labelled = stored(
        labelled.withColumn("component", coalesce("component", "fingerprint"))
    )
    leaders = labelled.groupBy("component").agg(F.min("first").alias("leader"))
    leader_lookup = lookup_join(labelled, leaders, ["component"]).select(
        "fingerprint", "leader"
    )
    return lookup_join(fingerprints, leader_lookup, ["fingerprint"])


def _compute_simhashes(texts: pa.Array, words: int) -> pa.Array:
    return pa.array([simhash(text, words) for text in texts.to_pylist()], pa.int64())
