import random

import numpy as np
import pyarrow as pa
import pytest

from tablewarden.llm.decontamination import (
    drop_contaminated,
    find_contamination,
    select_candidate_seeds,
)
from tablewarden.llm.tiling import find_greedy_tiles
from tablewarden.llm.words import TokenizedTexts
from tests.llm.corpora import (
    CONFLICTING_COLUMN_NAMES,
    binary,
    documents,
    make_edge_case_rows,
    generate_text,
    table,
)
from tests.support import to_multiset

BENCHMARK_PARTS = [
    " ".join(f"part{part}word{word}" for word in range(6 + part)) for part in range(4)
]
BENCHMARK_ITEMS = [
    (1, ". ".join(BENCHMARK_PARTS)),
    (1, ". ".join(BENCHMARK_PARTS)),
    (2, None),
    (3, "too short"),
    (None, ""),
]

CONTAMINATED_DOCS = [
    (101, f"{generate_text(1, 90_000)} {BENCHMARK_ITEMS[0][1]} {generate_text(2, 50)}"),
    (102, f" {generate_text(3, 9)} ".join(reversed(BENCHMARK_PARTS))),
    (103, BENCHMARK_ITEMS[0][1].upper().replace(" ", ",\n“")),
    (None, f"{BENCHMARK_PARTS[3]} {generate_text(4, 9)} {BENCHMARK_PARTS[0]}"),
    (106, "too short"),
]
CLEAN_DOCS = [
    *make_edge_case_rows(),
    (104, " and ".join([BENCHMARK_PARTS[3]] * 9)),
    (105, " ".join(reversed(BENCHMARK_ITEMS[0][1].split()))),
    (107, "short too"),
    (101, "another text under the id of a leaking one"),
]


def reference_greedy_tiling(pattern, text, min_match):
    pattern, text, tiles = list(pattern), list(text), []

    def match_length(p, t):
        pairs = [*zip(pattern[p:], text[t:]), (0, 1)]
        return next(i for i, (left, right) in enumerate(pairs) if left != right)

    while True:
        matches = [
            (p, t, match_length(p, t))
            for p in range(len(pattern))
            for t in range(len(text))
        ]
        p, t, size = max(matches, key=lambda match: match[2], default=(0, 0, 0))
        if size < min_match:
            return tiles
        pattern[p : p + size], text[t : t + size] = ["taken"] * size, ["used"] * size
        tiles.append((p, t, size))


def benchmark(spark, items=BENCHMARK_ITEMS):
    return table(spark, items, item_id=pa.int64(), text=pa.string())


@pytest.mark.parametrize("min_match", [1, 2, 4])
def test_greedy_tiles_match_reference(min_match):
    rng = random.Random(min_match)
    for _ in range(60):
        sequences = [
            rng.choices(range(3), [5, 2, 1], k=rng.randrange(30)) for _ in range(2)
        ]
        arrays = (np.array(sequence, np.int64) for sequence in sequences)
        assert find_greedy_tiles(*arrays, min_match) == reference_greedy_tiling(
            *sequences, min_match
        )


def test_tokenization_ignores_case_and_punctuation():
    words = TokenizedTexts(binary("Éa—b2, éA", None, "B2"))
    first, second, third, fourth = words.hashes()
    assert words.offsets.tolist() == [0, 3, 3, 4] and first == third != second == fourth


def test_detects_full_reordered_and_partial_matches(large_scale_spark):
    docs_df = documents(
        large_scale_spark, [*CONTAMINATED_DOCS, *CONTAMINATED_DOCS, *CLEAN_DOCS]
    )
    actual = find_contamination(docs_df, benchmark(large_scale_spark)).collect()
    expected = [
        (101, 1, 1.0),
        (102, 1, 1.0),
        (103, 1, 1.0),
        (None, 1, 0.5),
        (106, 3, 1.0),
    ]
    assert to_multiset(row[:3] for row in actual) == to_multiset(expected)
    tiles = next(row.tiles for row in actual if row.doc_id == 102)
    assert [
        CONTAMINATED_DOCS[1][1][start:end] for start, end in tiles
    ] == BENCHMARK_PARTS[::-1]


def test_detects_short_items_and_cjk_text(spark):
    # The benchmark items and documents are synthetic.
    chinese = "一列火车每小时行驶六十公里三小时行驶多远"
    japanese = "日本で一番高い山は何ですか"
    items = [
        (1, "Who wrote Winter Orchard?"),
        (2, "Zorblat"),
        (3, chinese),
        (4, japanese),
    ]
    texts = [
        "So WHO wrote winter-orchard, zorblat?",
        f"题目是{chinese}请回答",
        f"quiz{japanese}と聞いた",
        f"{chinese[13:]}如果{chinese[:13]}",
        "zorblats 一列火车 who wrote winter",
        "orchard",
    ]
    result_df = find_contamination(
        documents(spark, enumerate(texts)), benchmark(spark, items)
    )
    assert to_multiset(
        (doc_id, item_id, coverage, *(texts[doc_id][start:end] for start, end in tiles))
        for doc_id, item_id, coverage, tiles in result_df.collect()
    ) == to_multiset(
        [
            (0, 1, 1.0, "WHO wrote winter-orchard"),
            (0, 2, 1.0, "zorblat"),
            (1, 3, 1.0, chinese),
            (2, 4, 1.0, japanese),
            (3, 3, 1.0, chinese[:13], chinese[13:]),
        ]
    )


@pytest.mark.parametrize("min_coverage", [0.3, 0.5, 1.0])
def test_common_phrase_items_match_brute_force_tiling(spark, min_coverage):
    rng = random.Random(7)
    phrases = [
        [f"p{phrase}w{word}" for word in range(2 + phrase % 4)] for phrase in range(9)
    ]

    def generate_rows(count):
        samples = (
            rng.choices(phrases, range(9, 0, -1), k=1 + n % 4) for n in range(count)
        )
        return list(enumerate(" ".join(sum(sample, [])) for sample in samples))

    def compute_coverage(item, text):
        return sum(
            tile[2] for tile in reference_greedy_tiling(item, text, min(3, len(item)))
        ) / len(item)

    items, rows = generate_rows(20), generate_rows(40)
    pairs = [
        (d, i, compute_coverage(item.split(), text.split()))
        for d, text in rows
        for i, item in items
    ]
    result_df = find_contamination(
        documents(spark, rows), benchmark(spark, items), 3, min_coverage
    )
    expected = to_multiset(pair for pair in pairs if pair[2] >= min_coverage)
    assert expected and to_multiset(result_df.drop("tiles")) == expected


@pytest.mark.parametrize("stock_seeds, stock_words", [(2, 6), (5, 9), (6, 0)])
def test_common_seeds_are_pruned_unless_they_reach_min_coverage(
    spark, stock_seeds, stock_words
):
    seeds_df = spark.range(50 * 16).selectExpr(
        "id div 16 AS item",
        "20 AS length",
        "id % 16 AS place",
        f"if(id % 16 < {stock_seeds}, -1 - id % 16, id) AS seed",
    )
    candidates_df = select_candidate_seeds(seeds_df, 5, 0.5)
    expected_df = seeds_df.filter("seed >= 0") if stock_words else seeds_df
    assert to_multiset(candidates_df) == to_multiset(
        expected_df.selectExpr("item", "length", str(stock_words), "seed")
    )


def test_drops_only_contaminated_rows(spark):
    clean_df = drop_contaminated(
        documents(spark, [*CONTAMINATED_DOCS, *CLEAN_DOCS]), benchmark(spark)
    )
    assert to_multiset(clean_df) == to_multiset(
        (*row, *CONFLICTING_COLUMN_NAMES) for row in CLEAN_DOCS
    )


def test_empty_benchmark_drops_no_rows(spark):
    assert (
        drop_contaminated(
            documents(spark, CONTAMINATED_DOCS), benchmark(spark, [])
        ).count()
        == 5
    )
