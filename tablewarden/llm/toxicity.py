"""A toxicity classifier trained to avoid penalizing mentions of identity groups.

The model is a logistic regression on words and word stems. A text gets the maximum score of its
passages, so an insult counts equally in short and long texts, and the small weights of ordinary
words don't accumulate with length. Training uses counterfactual logit pairing (Garg et al., 2019):
each labelled sentence with an identity term is paired with a copy that uses a different term, and
the squared difference of their logits is added to the loss.
"""

from __future__ import annotations

import re
import zlib
from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    count_if,
    desc,
    lit,
    log,
    when,
    xxhash64,
)

from tablewarden.llm.batches import (
    Batches,
    make_chunked_udf,
    iter_chunks,
    flatten_lists,
    list_array,
    map_batches,
)
from tablewarden.llm.corpus import stored, utf8
from tablewarden.llm.words import TokenizedTexts
from tablewarden.runtime.sizing import ensure_parallelism

# Terms for groups of people by orientation, gender, origin, religion, age or disability.
IDENTITY_TERMS = tuple("""
    gay lesbian bisexual homosexual heterosexual queer transgender trans nonbinary lgbt
    woman women man men female male girl girls boy boys
    black white asian african european american arab hispanic latino latina mexican indian
    chinese japanese immigrant immigrants refugee refugees
    christian christians catholic protestant muslim muslims jewish jew jews hindu buddhist sikh
    atheist elderly teenage blind deaf disabled autistic
    """.split())

THRESHOLD = 0.5

# A word's features are the full word and its prefixes of these lengths.
_STEM_LENGTHS = (3, 4, 5, 6, 7)

# Cap on a feature's count within one labelled text or scored passage.
_MAX_TERM_FREQUENCY = 3

# Sliding window size in words, about a page. A shorter text is a single passage.
_PASSAGE_WORDS = 250

# Weights quantized to this step sum exactly, so scores don't depend on other texts in the batch.
_WEIGHT_UNIT = 2.0**-32

# Critical value of the G-test at p = 0.01.
_G_TEST_THRESHOLD = 6.63

_SENTENCE_PATTERN = re.compile(r"[^.!?\n]+")
_PREFILTER_SIZE = 2**18


@dataclass(frozen=True)
class TrainingConfig:
    """Hyperparameters for training the classifier.

    Training uses at most ``max_examples`` labelled documents, sampled by a hash of their ids.
    Spark reads them in full and selects the ``max_features`` most informative features; only
    their indices are passed to the solver. Each weight's L2 penalty is ``shrinkage`` divided by
    its feature's G statistic, which keeps the weights of possibly spurious features small.
    """

    max_examples: int = 30_000
    max_features: int = 2_048
    shrinkage: float = 3.0
    counterfactual_weight: float = 1.0
    identity_terms: Sequence[str] = IDENTITY_TERMS
    steps: int = 600


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted model: sorted hashes of the active ``features``, their ``weights`` and a ``bias``."""

    features: np.ndarray
    weights: np.ndarray
    bias: float

    def score(self, docs: DataFrame) -> DataFrame:
        """Return each ``doc_id`` and the ``score`` of its most toxic passage, from 0 to 1.

        An empty text is scored on the bias alone.
        """
        texts = ensure_parallelism(docs.select("doc_id", "text"))
        return texts.select("doc_id", self._score(docs.sparkSession).alias("score"))

    def drop_toxic(self, docs: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
        """Return the rows of ``docs`` that score below ``threshold``."""
        return ensure_parallelism(docs).filter(
            self._score(docs.sparkSession) < threshold
        )

    def _score(self, spark: SparkSession) -> Column:
        return make_chunked_udf(spark, self._probabilities, "double")(utf8())

    def _probabilities(self, texts: pa.Array) -> pa.Array:
        """Compute each text's toxicity probability from its maximum sliding-window weight sum.

        A match contributes from its word onward until it leaves the window, its text ends, or
        later matches of the same feature reach the term frequency cap.
        """
        words = TokenizedTexts(texts)
        positions, feature_ids = _match_features(words, self.features)
        order = np.lexsort((positions, feature_ids))
        positions = positions[order]
        feature_ids = feature_ids[order]
        rows = words.text_of(positions)
        ends = np.minimum(positions + _PASSAGE_WORDS, words.offsets[rows + 1])
        capped = np.flatnonzero(
            feature_ids[:-_MAX_TERM_FREQUENCY] == feature_ids[_MAX_TERM_FREQUENCY:]
        )
        ends[capped] = np.minimum(ends[capped], positions[capped + _MAX_TERM_FREQUENCY])

        weights = np.round(self.weights[feature_ids] / _WEIGHT_UNIT) * _WEIGHT_UNIT
        size = len(words.starts) + 1
        window_sums = np.cumsum(
            np.bincount(positions, weights, size) - np.bincount(ends, weights, size)
        )
        max_sums = np.zeros(len(texts))
        np.maximum.at(max_sums, rows, window_sums[positions])
        return pa.array(_sigmoid(max_sums + self.bias))


def train(
    docs: DataFrame, labels: DataFrame, config: TrainingConfig = TrainingConfig()
) -> ToxicityModel:
    """Fit a model to the documents that have a row in ``labels`` (``doc_id``, ``toxic`` 0 or 1).

    Null ids and labels are ignored. An id with several labels is toxic if any label is, and an id
    with several texts uses the first in byte order. Without labels, nothing scores as toxic.
    """
    examples = stored(_sample_training_examples(docs, labels, config.max_examples))
    features, g_statistics = _select_features(examples, config.max_features)
    vectorize_udf = make_chunked_udf(
        docs.sparkSession, partial(_vectorize, features=features), "array<int>"
    )
    example_counts = examples.groupBy(
        vectorize_udf("text").alias("present"), "toxic"
    ).count()
    swap_identities = partial(
        _swap_identities, features=features, terms=tuple(config.identity_terms)
    )
    feature_diffs = map_batches(
        examples.select("text"), swap_identities, "lost array<int>, gained array<int>"
    )
    diff_counts = feature_diffs.groupBy("lost", "gained").count()
    weights, bias = _fit_logistic_regression(
        example_counts.toArrow(), diff_counts.toArrow(), g_statistics, config
    )
    return ToxicityModel(features[weights != 0], weights[weights != 0], bias)


def _sample_training_examples(
    docs: DataFrame, labels: DataFrame, limit: int
) -> DataFrame:
    valid_labels = labels.select(
        "doc_id", (col("toxic").cast("int") != 0).alias("toxic")
    ).dropna()
    valid_labels = valid_labels.groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    sample = valid_labels.orderBy(xxhash64("doc_id")).limit(limit)
    texts = docs.select("doc_id", utf8().alias("text")).join(
        broadcast(sample), "doc_id"
    )
    return (
        texts.groupBy("doc_id", "toxic").agg(F.min("text").alias("text")).drop("doc_id")
    )


def _select_features(examples: DataFrame, limit: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted hashes and G statistics of the features most associated with toxicity."""
    num_examples, num_toxic = examples.agg(count("*"), count_if("toxic")).first()
    counts = map_batches(
        examples, _count_features, "feature long, texts long, toxic long"
    )
    counts = counts.groupBy("feature").agg(
        *(F.sum(c).alias(c) for c in ("texts", "toxic"))
    )

    def log_likelihood(successes: Column, trials: Column) -> Column:
        outcomes = (successes, trials - successes)
        return sum(when(n > 0, n * log(n / trials)).otherwise(0.0) for n in outcomes)

    g_statistic = 2 * (
        log_likelihood(col("toxic"), col("texts"))
        + log_likelihood(num_toxic - col("toxic"), num_examples - col("texts"))
        - log_likelihood(lit(num_toxic), lit(num_examples))
    )
    predicts_toxic = col("toxic") * num_examples > col("texts") * num_toxic
    significant = counts.filter(
        (col("texts") > 1) & predicts_toxic & (g_statistic >= _G_TEST_THRESHOLD)
    )
    top_features = significant.select("feature", g_statistic.alias("g")).orderBy(
        desc("g"), "feature"
    )
    top_features = top_features.limit(limit).toArrow().sort_by("feature")
    return top_features["feature"].to_numpy(), top_features["g"].to_numpy()


def _extract_features(words: TokenizedTexts) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield word positions and feature hashes for full words, then for each stem length."""
    yield np.arange(len(words.starts)), words.hashes()
    yield from map(words.stems, _STEM_LENGTHS)


def _count_features(batches: Batches) -> Batches:
    for batch in iter_chunks(batches, 2**21):
        words = TokenizedTexts(batch["text"])
        positions, hashes = map(np.concatenate, zip(*_extract_features(words)))
        features, feature_ids = np.unique(hashes, return_inverse=True)
        rows = words.text_of(positions)
        feature_ids, rows = np.divmod(
            _cap_occurrences(1, feature_ids * len(batch) + rows), len(batch)
        )
        is_toxic = batch["toxic"].to_numpy(zero_copy_only=False)[rows]
        yield pa.record_batch(
            {
                "feature": features,
                "texts": np.bincount(feature_ids, minlength=len(features)),
                "toxic": np.bincount(feature_ids[is_toxic], minlength=len(features)),
            }
        )


def _match_features(
    words: TokenizedTexts, features: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the word position and the index into ``features`` of every feature match."""
    prefilter = np.zeros(_PREFILTER_SIZE, bool)
    prefilter[features & _PREFILTER_SIZE - 1] = True
    matches = []
    for positions, hashes in _extract_features(words):
        candidates = np.flatnonzero(prefilter[hashes & _PREFILTER_SIZE - 1])
        feature_ids = np.minimum(
            np.searchsorted(features, hashes[candidates]), len(features) - 1
        )
        is_match = features[feature_ids] == hashes[candidates]
        matches.append((positions[candidates[is_match]], feature_ids[is_match]))
    return tuple(map(np.concatenate, zip(*matches)))


def _vectorize(texts: pa.Array, features: np.ndarray) -> pa.Array:
    """Encode each text as indices into ``features``, one per occurrence up to the frequency cap."""
    words = TokenizedTexts(texts)
    stride = len(features) + 1
    positions, feature_ids = _match_features(words, features)
    rows, feature_ids = np.divmod(
        _cap_occurrences(
            _MAX_TERM_FREQUENCY, words.text_of(positions) * stride + feature_ids
        ),
        stride,
    )
    return list_array(
        np.searchsorted(rows, np.arange(len(texts) + 1)), feature_ids.astype(np.int32)
    )


def generate_counterfactuals(
    text: str, terms: Sequence[str]
) -> Iterator[tuple[str, str]]:
    """For each identity term in a sentence, yield the sentence and a copy with the term swapped."""
    for sentence in _SENTENCE_PATTERN.findall(text.lower()):
        for term in sorted(set(re.findall(r"\w+", sentence)).intersection(terms)):
            if alternatives := [other for other in terms if other != term]:
                replacement = alternatives[
                    zlib.crc32(f"{term} {sentence}".encode()) % len(alternatives)
                ]
                yield sentence, re.sub(rf"\b{re.escape(term)}\b", replacement, sentence)


def _swap_identities(
    batches: Batches, features: np.ndarray, terms: Sequence[str]
) -> Batches:
    term_pattern = rf"(?:^|\W)(?:{'|'.join(map(re.escape, terms))})(?:\W|$)"
    for batch in iter_chunks(batches):
        texts = pa.array(
            [text.decode(errors="replace") for text in batch["text"].to_pylist()]
        )
        texts = texts.filter(
            pc.match_substring_regex(texts, term_pattern, ignore_case=True)
        )
        if pairs := [
            pair
            for text in texts.to_pylist()
            for pair in generate_counterfactuals(text, terms)
        ]:
            vectorized = (
                _vectorize(pa.array(sentences, pa.binary()), features)
                for sentences in zip(*pairs)
            )
            before, after = (
                list(map(Counter, vectors.to_pylist())) for vectors in vectorized
            )
            removed = _multiset_difference(before, after)
            added = _multiset_difference(after, before)
            yield pa.record_batch({"lost": removed, "gained": added})


def _multiset_difference(
    left_counts: Sequence[Counter], right_counts: Sequence[Counter]
) -> pa.Array:
    differences = [
        list((left - right).elements())
        for left, right in zip(left_counts, right_counts)
    ]
    return pa.array(differences, pa.list_(pa.int32()))


class _SparseCountMatrix:
    """A sparse count matrix built from a list of column indices for each row."""

    def __init__(
        self, index_lists: pa.Array | pa.ChunkedArray, num_columns: int
    ) -> None:
        self.lengths = pc.list_value_length(index_lists).to_numpy()
        self._rows = np.repeat(np.arange(len(index_lists)), self.lengths)
        self._columns = flatten_lists(index_lists).astype(np.intp)
        self._width = num_columns

    def times(self, vector: np.ndarray) -> np.ndarray:
        return np.bincount(self._rows, vector[self._columns], len(self.lengths))

    def transposed_times(self, vector: np.ndarray) -> np.ndarray:
        return np.bincount(self._columns, vector[self._rows], self._width)


def _fit_logistic_regression(
    example_counts: pa.Table,
    diff_counts: pa.Table,
    g_statistics: np.ndarray,
    config: TrainingConfig,
) -> tuple[np.ndarray, float]:
    """Minimize log loss with L2 and pairing penalties by accelerated projected gradient descent.

    The bias is the last parameter. Each parameter's step size is the inverse of a bound on its
    curvature. Weights are constrained to be non-negative, so padding an insult with harmless words
    never hides it. One empty, non-toxic pseudo-example keeps the bias defined without labels.
    """
    num_features = len(g_statistics)
    ridge = config.shrinkage / g_statistics
    feature_matrix = _SparseCountMatrix(example_counts["present"], num_features)
    sample_weights = example_counts["count"].to_numpy()
    labels = example_counts["toxic"].to_numpy()
    removed = _SparseCountMatrix(diff_counts["lost"], num_features)
    added = _SparseCountMatrix(diff_counts["gained"], num_features)
    pair_weights = 2 * config.counterfactual_weight * diff_counts["count"].to_numpy()

    def compute_gradient(params: np.ndarray) -> np.ndarray:
        errors = sample_weights * (
            _sigmoid(feature_matrix.times(params) + params[-1]) - labels
        )
        logit_diffs = pair_weights * (removed.times(params) - added.times(params))
        weight_gradient = feature_matrix.transposed_times(errors) + ridge * params[:-1]
        weight_gradient += removed.transposed_times(
            logit_diffs
        ) - added.transposed_times(logit_diffs)
        return np.append(weight_gradient, errors.sum() + _sigmoid(params[-1]))

    loss_curvature = sample_weights * (feature_matrix.lengths + 1) / 4
    pair_curvature = pair_weights * (removed.lengths + added.lengths)
    curvature = (
        ridge
        + feature_matrix.transposed_times(loss_curvature)
        + removed.transposed_times(pair_curvature)
    )
    curvature = 1 + np.append(
        curvature + added.transposed_times(pair_curvature), loss_curvature.sum()
    )
    lower_bounds = np.append(np.zeros(num_features), -np.inf)
    params = lookahead = np.zeros(num_features + 1)
    for step in range(config.steps):
        previous, params = params, np.maximum(
            lookahead - compute_gradient(lookahead) / curvature, lower_bounds
        )
        lookahead = params + step / (step + 3) * (params - previous)
    return params[:-1], float(params[-1])


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))


def _cap_occurrences(max_count: int, values: np.ndarray) -> np.ndarray:
    """Sort ``values`` and keep at most ``max_count`` occurrences of each."""
    values = np.sort(values)
    return np.concatenate(
        (
            values[:max_count],
            values[max_count:][values[max_count:] != values[:-max_count]],
        )
    )
