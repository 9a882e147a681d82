import zlib
from collections import Counter
from statistics import mean

from pyspark.sql.functions import crc32, lit

from tablewarden.llm.corpus import utf8
from tablewarden.llm.weighted_sampling import (
    SAMPLES,
    as_hex,
    compute_fingerprints,
    fingerprint_similarity,
)
from tests.llm.corpora import documents, make_edge_case_rows
from tests.support import to_multiset, get_physical_plan, collect_rows

# Term frequencies for pairs of texts. The first two pairs have an unweighted Jaccard similarity of 1.
WEIGHTS = [
    ([1, 1, 1, 1], [3, 3, 3, 3]),
    ([9, 1, 5, 2], [1, 9, 5, 3]),
    ([1] * 200 + [0] * 100, [0] * 100 + [1] * 200),
    ([300] + [1] * 200, [100] + [2] * 200),
    ([2, 0], [0, 2]),
]


def test_collision_rate_matches_weighted_jaccard_similarity(spark):
    def make_text(weights, trial):
        return " ".join(
            Counter({f"w{trial}-{n}": w for n, w in enumerate(weights)}).elements()
        )

    texts = [
        make_text(weights, trial)
        for pair in WEIGHTS
        for trial in range(100)
        for weights in pair
    ]
    fingerprints = [
        row[1]
        for row in sorted(
            collect_rows(compute_fingerprints(documents(spark, enumerate(texts))))
        )
    ]
    collision_rates = [
        mean(map(int.__eq__, *pair))
        for pair in zip(fingerprints[::2], fingerprints[1::2])
    ]
    for i, pair in enumerate(WEIGHTS):
        similarity = sum(map(min, *pair)) / sum(map(max, *pair))
        # The tolerance is four standard deviations for 6,400 samples.
        assert abs(mean(collision_rates[100 * i : 100 * i + 100]) - similarity) < 0.025


def test_computes_bag_of_words_fingerprint_per_row_without_python_udfs(spark):
    rows = [*make_edge_case_rows(), (50, "b A a"), (51, " a\nB  a")]
    text_by_checksum = {
        zlib.crc32((text or "").encode()): text or "" for _, text in rows
    }
    docs_df = documents(spark, rows).withColumn("total", crc32(utf8()))
    result_df = compute_fingerprints(docs_df, ["doc_id", "total", "place"])
    assert not any(
        keyword in get_physical_plan(result_df)
        for keyword in ("Python", "Pandas", "InArrow")
    )
    actual = [
        (doc_id, text_by_checksum[checksum], *rest)
        for doc_id, checksum, *rest in collect_rows(result_df)
    ]
    assert to_multiset(row[:3] for row in actual) == to_multiset(
        (doc_id, text or "", "place") for doc_id, text in rows
    )
    pairs = {
        (tuple(sorted(text.encode().lower().split())), tuple(fp))
        for _, text, _, fp in actual
    }
    assert (
        len(pairs) == len({words for words, _ in pairs}) == len({fp for _, fp in pairs})
    )
    assert {len(fp) for _, fp in pairs} == {SAMPLES}


def test_fingerprint_similarity_and_hex_encoding_are_elementwise(spark):
    left, right = (lit(values).cast("array<long>") for values in ([-1, 10], [-1, 11]))
    result_df = spark.range(1).select(fingerprint_similarity(left, right), as_hex(left))
    assert collect_rows(result_df) == [(0.5, "f" * 16 + "0" * 15 + "a")]
