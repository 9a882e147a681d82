import math
from collections import Counter, defaultdict
from functools import cache

import pytest
from pyspark.sql.functions import col, lit

from tablewarden.llm.context_tree import BOUNDARY, context_tree_scores
from tablewarden.llm.unigrams import unigram_scores
from tests.llm.corpora import by_id, documents, make_edge_case_rows, generate_text
from tests.support import collect_rows


def iter_bit_contexts(text, depth):
    """Yield (context path, bit) for every bit of the text and its end marker.

    The path is the current byte's bit prefix, then the preceding bytes, most recent first.
    """
    data = bytes([BOUNDARY] * depth) + (text or "").encode() + bytes([BOUNDARY])
    for pos in range(depth, len(data)):
        bits = f"{data[pos]:08b}"
        for bit_index in range(8):
            yield (bits[:bit_index], *data[pos - depth : pos][::-1]), int(
                bits[bit_index]
            )


def reference_context_tree(training_texts, depth):
    """Return a log10 probability scorer that follows the definition of context tree weighting.

    Each bit is scored by the change in the tree's weighted probability when that bit is added.
    """
    counts = defaultdict(lambda: [0, 0])
    children = defaultdict(set)
    for text in training_texts:
        for path, bit in iter_bit_contexts(text, depth):
            for length in range(1, depth + 2):
                counts[path[:length]][bit] += 1
                children[path[: length - 1]].add(path[:length])

    @cache
    def log_weighted(node, path=None, bit=None):
        zeros, ones = (
            count + (value == bit) for value, count in enumerate(counts[node])
        )
        log_kt = (
            math.lgamma(zeros + 0.5)
            + math.lgamma(ones + 0.5)
            - math.lgamma(zeros + ones + 1)
        )
        log_kt -= math.log(math.pi)
        if len(node) > depth:
            return log_kt
        updated_child = path and path[: len(node) + 1]
        log_children = sum(
            log_weighted(child) for child in children[node] - {updated_child}
        )
        log_children += log_weighted(updated_child, path, bit) if path else 0
        return (
            max(log_kt, log_children)
            + math.log1p(math.exp(-abs(log_kt - log_children)))
            - math.log(2)
        )

    def score(text):
        contexts = iter_bit_contexts(text, depth)
        return sum(
            log_weighted(p[:1], p, bit) - log_weighted(p[:1]) for p, bit in contexts
        )

    return lambda text: score(text) / math.log(10)


def assert_close(df, expected):
    """Assert that the rows match, comparing the last column approximately.

    The reference context tree subtracts large logarithms for every bit, which limits its
    precision to 8 digits.
    """
    expected = [
        (*row, pytest.approx(score, rel=1e-7))
        for *row, score in sorted(expected, key=by_id)
    ]
    assert sorted(collect_rows(df), key=by_id) == expected


@pytest.mark.parametrize("depth, frequent_keys", [(2, 10**6), (4, 50)])
def test_context_tree_scores_match_reference(large_scale_spark, depth, frequent_keys):
    rows = [
        (doc_id, text)
        for doc_id, text in make_edge_case_rows()
        if len(text or "") < 10_000
    ]
    score = reference_context_tree(
        [text for doc_id, text in rows if (doc_id or 0) % 3], depth
    )
    docs_df = documents(large_scale_spark, rows)
    is_training = col("doc_id") % 3 != 0
    scores_df = context_tree_scores(docs_df, is_training, depth, frequent_keys)
    expected = [(doc_id, score(text)) for doc_id, text in rows]
    assert_close(scores_df.select("identity.doc_id", "log10_probability"), expected)


def test_held_out_text_has_fewer_bits_per_byte_than_noise(spark):
    rows = [
        (0, generate_text(0, 300)),
        (1, "".join(sorted(generate_text(1, 300))[::-1])),
        (2, generate_text(2, 700_000)),
    ]
    scores_df = context_tree_scores(documents(spark, rows), col("doc_id") == 2)
    bits = dict(collect_rows(scores_df.select("identity.doc_id", "bits_per_byte")))
    assert bits[0] == pytest.approx(bits[2], rel=0.05) and bits[2] < 2 and bits[1] > 6


def test_untrained_model_scores_eight_bits_per_byte(spark):
    scores_df = context_tree_scores(
        documents(spark, [(1, "abc"), (2, None)]), lit(False)
    )
    assert_close(scores_df.select("identity.doc_id", "bits_per_byte"), [(1, 8), (2, 8)])


def test_unigram_scores_match_reference(spark):
    tokenized_docs = [
        (doc_id, [*(text or "").encode().lower().split(), None])
        for doc_id, text in make_edge_case_rows()
    ]
    counts = Counter(
        token
        for doc_id, tokens in tokenized_docs
        if (doc_id or 0) % 2
        for token in tokens
    )
    total = counts.total()
    smoothed_total = total + 0.1 * (len(counts) + 1)
    expected = [
        (
            doc_id,
            len(tokens),
            sum(token in counts for token in tokens),
            total,
            sum(math.log10((counts[token] + 0.1) / smoothed_total) for token in tokens),
        )
        for doc_id, tokens in tokenized_docs
    ]
    scores_df = unigram_scores(
        documents(spark, make_edge_case_rows()), col("doc_id") % 2 != 0, 500
    )
    assert_close(scores_df.select("identity.doc_id", *scores_df.columns[1:]), expected)
