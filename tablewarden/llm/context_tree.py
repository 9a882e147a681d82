"""Language-model scoring with context-tree weighting (Willems, Shtarkov and Tjalkens, 1995).

Bytes are predicted bit by bit. Each of the 255 bit prefixes has a context tree over the preceding
bytes, most recent first. A node's weighted probability is the average of the Krichevsky-Trofimov
(KT) estimate for its observed bits and the product of its children's weighted probabilities, which
gives a mixture over all prunings of the tree.

Weights depend only on counts, so Spark can train the model from the corpus's n-gram counts. Counts
are frozen during scoring, so each n-gram has a single code length. Subtrees below the two most
recent bytes are weighted in parallel; the levels above them have a fixed size of 65,536 nodes.
"""

from __future__ import annotations

import math
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, pmod, shiftright, xxhash64

from tablewarden.llm.batches import (
    flatten_binary,
    list_array,
    prepare_workers,
    find_run_starts,
    sliding_uint64,
)
from tablewarden.llm.corpus import num_partitions_for, stored
from tablewarden.llm.feature_sums import (
    MAX_FREQUENT_KEYS,
    FeatureExtractor,
    count_features,
    sum_feature_values,
)

DEPTH = 4

# This byte never occurs in UTF-8. It pads the initial context and is the end-of-text marker.
BOUNDARY = 0xFF

_SPLIT_DEPTH = 2
_GRAMS_PER_TASK = 2**18
_EXACT_LOG_GAMMA = np.array([math.inf, *(math.lgamma(n / 2) for n in range(1, 256))])


def context_tree_scores(
    docs: DataFrame,
    is_training: Column,
    depth: int = DEPTH,
    max_frequent_keys: int = MAX_FREQUENT_KEYS,
) -> DataFrame:
    """Train on ``is_training`` rows and score all ``docs`` with up to ``depth`` bytes of context.

    Returns each row's ``identity``, the ``log10_probability`` of its text and end-of-text marker,
    and the code length in ``bits_per_byte``, counting the marker as a byte. An empty text is scored
    on the marker alone. With no training data, every byte costs 8 bits.
    """
    if not _SPLIT_DEPTH <= depth <= 6:
        raise ValueError("the depth must be from 2 to 6")
    prepare_workers(docs.sparkSession)
    features = FeatureExtractor(partial(_extract_ngrams, depth=depth), "long")
    code_lengths = stored(
        _compute_code_lengths(count_features(docs, features, is_training), depth)
    )
    sums = sum_feature_values(docs, features, code_lengths, ["bits"], max_frequent_keys)
    return sums.select(
        "identity",
        (col("bits") * -math.log10(2)).alias("log10_probability"),
        (col("bits") / col("features")).alias("bits_per_byte"),
    )


def _extract_ngrams(texts: pa.Array, depth: int) -> pa.ListArray:
    """Pack each byte and end marker into an integer whose low ``depth`` bytes are its context."""
    data, offsets = flatten_binary(texts)
    padded = np.insert(
        data, np.concatenate((np.zeros(depth, int), offsets[1:])), BOUNDARY
    )
    ngrams = (sliding_uint64(padded)[:-depth] & 2 ** (8 * depth + 8) - 1).view(np.int64)
    offsets = offsets + np.arange(len(offsets))
    for context_len in range(depth - 1):
        positions = offsets[:-1] + context_len
        ngrams[positions[positions < offsets[1:]]] |= (
            2 ** (8 * (depth - context_len)) - 1
        )
    return list_array(offsets, ngrams)


def _compute_code_lengths(counts: DataFrame, depth: int) -> DataFrame:
    """Compute the code length in ``bits`` of each n-gram's last byte."""
    recent_bytes = shiftright("key", 8 * (depth - _SPLIT_DEPTH)).bitwiseAND(0xFFFF)
    partition_id = pmod(
        xxhash64(recent_bytes), lit(num_partitions_for(counts.count(), _GRAMS_PER_TASK))
    )
    subtrees = counts.withColumn("part", partition_id).groupBy("part")
    summaries = subtrees.applyInArrow(
        lambda ngrams: _summarize_subtrees(ngrams, depth),
        "node long, zeros long, ones long, log double",
    )
    totals = summaries.groupBy("node").sum("zeros", "ones", "log").toArrow()
    top_bc = counts.sparkSession.sparkContext.broadcast(_TopLevels.weigh(totals))
    return subtrees.applyInArrow(
        lambda ngrams: _finalize_code_lengths(ngrams, depth, top_bc.value),
        "key long, occurrences long, bits double",
    )


class _Subtrees:
    """Context trees for one bit position, weighted bottom-up from the leaves to the split depth.

    ``node`` is the id of an n-gram's depth-1 node: its bit prefix with a leading 1, times 256, plus
    its most recent context byte. ``chance`` is the subtree's probability for the n-gram's ``bit``.
    """

    def __init__(self, ngrams: pa.Table, depth: int, bit_pos: int) -> None:
        keys = ngrams["key"].to_numpy()
        training_counts = ngrams["training"].to_numpy()
        symbols, contexts = np.divmod(keys, 2 ** (8 * depth))
        paths = (symbols + 256) >> (8 - bit_pos) << (8 * depth) | contexts
        self.bit = symbols >> (7 - bit_pos) & 1
        self.node = paths >> (8 * depth - 8)

        paths, idx = np.unique(paths, return_inverse=True)
        counts = np.zeros((len(paths), 2), np.int64)
        np.add.at(counts.ravel(), 2 * idx + self.bit, training_counts)
        log_probs = _kt_log_probability(counts)
        self.chance = _kt_probabilities(counts)[idx, self.bit]
        for _ in range(depth - _SPLIT_DEPTH):
            starts = find_run_starts(paths >> 8)
            idx = np.repeat(np.arange(len(starts)), np.diff(starts, append=len(paths)))[
                idx
            ]
            paths = paths[starts] >> 8
            counts = np.add.reduceat(counts, starts)
            log_probs, weights = _compute_node_weights(
                counts, np.add.reduceat(log_probs, starts)
            )
            self.chance += weights[idx] * (
                _kt_probabilities(counts)[idx, self.bit] - self.chance
            )
        self.roots = {
            "node": paths >> 8,
            "zeros": counts[:, 0],
            "ones": counts[:, 1],
            "log": log_probs,
        }


class _TopLevels(NamedTuple):
    """Depths 0 and 1: a bit's probability is ``base[node, bit] + deeper[node] * chance``."""

    base: np.ndarray
    deeper: np.ndarray

    @classmethod
    def weigh(cls, totals: pa.Table) -> _TopLevels:
        nodes, zeros, ones, log_sums = (column.to_numpy() for column in totals.columns)
        counts = np.zeros((256, 256, 2), np.int64)
        log_children = np.zeros((256, 256))
        counts.reshape(-1, 2)[nodes] = np.column_stack((zeros, ones))
        log_children.ravel()[nodes] = log_sums
        log_probs, weights = _compute_node_weights(counts, log_children)
        root_counts = counts.sum(axis=1, keepdims=True)
        _, root_weights = _compute_node_weights(
            root_counts, log_probs.sum(axis=1, keepdims=True)
        )
        base = root_weights[..., None] * _kt_probabilities(root_counts)
        base = base + ((1 - root_weights) * weights)[..., None] * _kt_probabilities(
            counts
        )
        return cls(base.reshape(-1, 2), ((1 - root_weights) * (1 - weights)).ravel())


def _summarize_subtrees(ngrams: pa.Table, depth: int) -> pa.Table:
    return pa.concat_tables(
        pa.table(_Subtrees(ngrams, depth, bit_pos).roots) for bit_pos in range(8)
    )


def _finalize_code_lengths(ngrams: pa.Table, depth: int, top: _TopLevels) -> pa.Table:
    bits = np.zeros(len(ngrams))
    for bit_pos in range(8):
        trees = _Subtrees(ngrams, depth, bit_pos)
        bits -= np.log2(
            top.base[trees.node, trees.bit] + top.deeper[trees.node] * trees.chance
        )
    return ngrams.select(["key", "occurrences"]).append_column("bits", [bits])


def _compute_node_weights(
    counts: np.ndarray, log_children: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each node's log weighted probability and the mixture weight of its KT estimate."""
    log_kt = _kt_log_probability(counts)
    log_total = np.logaddexp(log_kt, log_children)
    return log_total - math.log(2), np.exp(-np.logaddexp(0, log_children - log_kt))


def _kt_probabilities(counts: np.ndarray) -> np.ndarray:
    """Return the Krichevsky-Trofimov probabilities of the next bit being 0 or 1."""
    return (counts + 0.5) / (counts[..., :1] + counts[..., 1:] + 1)


def _kt_log_probability(counts: np.ndarray) -> np.ndarray:
    """Return the Krichevsky-Trofimov log probability of a sequence with the given bit counts."""
    zeros, ones = counts[..., 0], counts[..., 1]
    log_numerator = _log_gamma_of_half(2 * zeros + 1) + _log_gamma_of_half(2 * ones + 1)
    return (
        log_numerator - _log_gamma_of_half(2 * (zeros + ones + 1)) - math.log(math.pi)
    )


def _log_gamma_of_half(n: np.ndarray) -> np.ndarray:
    """Compute ``lgamma(n / 2)`` by table lookup for small ``n`` and Stirling's series otherwise."""
    x = n / 2
    series = (
        (x - 0.5) * np.log(x)
        - x
        + math.log(2 * math.pi) / 2
        + (30 - 1 / (x * x)) / (360 * x)
    )
    in_table = n < len(_EXACT_LOG_GAMMA)
    return np.where(in_table, _EXACT_LOG_GAMMA.take(n, mode="clip"), series)
