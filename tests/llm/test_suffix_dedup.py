import os
import random
from unittest.mock import patch

import numpy as np
import pytest

from tablewarden.llm import suffix_dedup
from tablewarden.llm.anchors import find_anchor_runs
from tablewarden.llm.batches import expand_ranges, flatten_binary
from tablewarden.llm.bwt import build_lcp_array, build_suffix_array
from tablewarden.llm.suffix_dedup import find_duplicate_spans, remove_duplicate_spans
from tests.llm.corpora import (
    CONFLICTING_COLUMN_NAMES,
    binary,
    documents,
    make_edge_case_rows,
    generate_text,
)
from tests.llm.models import reference_duplicate_spans
from tests.support import to_multiset


def collect_duplicate_spans(docs_df, *args):
    rows = find_duplicate_spans(docs_df, *args).collect()
    return to_multiset(
        (*rest, tuple(map(tuple, spans)), bytes(retained))
        for *rest, spans, retained in rows
    )


def generate_overlapping_texts(count):
    """Generate rows with many uneven overlaps by concatenating random slices of a few passages."""
    rng = random.Random(5)
    passages = [generate_text(seed, 60) for seed in range(4)] + ["ab" * 90]

    def sample_fragment():
        passage = rng.choice(passages)
        return passage[rng.randrange(100) :][: rng.randrange(30, 300)] + rng.choice(
            "xyz"
        )

    return [
        (rng.randrange(count), "".join(sample_fragment() for _ in range(4)))
        for _ in range(count)
    ]


@pytest.mark.parametrize(
    "symbols, limit", [(1, 7), (2, 5), (3, 50), (200, 3), (2, 300)]
)
def test_lcp_array_matches_brute_force(symbols, limit):
    rng = random.Random(symbols)
    segment = bytes(rng.choices(range(1, symbols + 1), k=120))
    data = segment + b"\0" + segment[20:] + segment[:70] + b"\0" + segment + b"\0"
    text = np.frombuffer(data, np.uint8)
    suffix_array = build_suffix_array(text, limit)
    prefixes = [(data * 2)[start : start + limit] for start in suffix_array]
    assert prefixes == sorted(prefixes)
    expected = [
        0,
        *(len(os.path.commonprefix(pair)) for pair in zip(prefixes, prefixes[1:])),
    ]
    assert build_lcp_array(text[suffix_array - 1], limit).tolist() == expected


@pytest.mark.parametrize(
    "length, places", [(2, 1), (9, 1), (12, 3), (50, 1), (50, 22), (51, 22)]
)
def test_every_window_has_one_content_defined_anchor(length, places):
    texts = [
        "",
        generate_text(1, 12_000),
        "x",
        "a" * 200,
        "",
        generate_text(1, 12_000)[7:],
        "abc" * 70,
    ]
    data, offsets = flatten_binary(binary(*texts))
    runs = find_anchor_runs(data, offsets, length, places)
    starts = expand_ranges(runs.starts, runs.windows).tolist()
    assert starts == [
        start
        for a, b in zip(offsets, offsets[1:])
        for start in range(a, b - length + 1)
    ]
    anchors, data = {}, data.tobytes()
    for start, anchor in zip(starts, np.repeat(runs.hashes, runs.windows).tolist()):
        assert anchors.setdefault(data[start : start + length], anchor) == anchor


def test_duplicate_spans_match_reference_on_edge_cases(spark):
    base_text = generate_text("edge", 40).encode("ascii", "ignore").decode()
    rows = [
        *make_edge_case_rows(),
        (60, base_text),
        (61, f"<{base_text[:49]}>"),
        (62, f"<{base_text[5:55]}>"),
    ]
    rows += [(63, base_text[:50]), (64, base_text[100:130]), (65, base_text[130:160])]
    assert collect_duplicate_spans(documents(spark, rows)) == to_multiset(
        reference_duplicate_spans(rows, 50)
    )


@pytest.mark.parametrize("length, copies_per_shard", [(50, 8), (21, 1024)])
def test_multiple_blocks_and_salted_anchors_match_reference(
    large_scale_spark, length, copies_per_shard
):
    rows = generate_overlapping_texts(150) + [(0, "ab" * 3000)] * 2
    actual = collect_duplicate_spans(
        documents(large_scale_spark, rows), length, 8000, copies_per_shard
    )
    assert actual == to_multiset(reference_duplicate_spans(rows, length))


def test_duplicate_rows_are_searched_once_and_all_returned(spark):
    rows = [
        (1, generate_text(1, 40)),
        (3, generate_text(3, 40)),
        *[(2, f"{generate_text(1, 30)} {generate_text(3, 30)}")] * 500,
    ]
    with patch.object(suffix_dedup, "_judge", wraps=suffix_dedup._judge) as spy:
        assert collect_duplicate_spans(documents(spark, rows)) == to_multiset(
            reference_duplicate_spans(rows, 50)
        )
    assert spy.call_args_list[0].args[0].count() == 3


def test_removal_respects_utf8_boundaries_and_drops_emptied_documents(spark):
    passage = "0123456789" * 6
    rows = [
        (1, f"{passage}é"),
        (2, f"<{passage}è>"),
        (3, passage),
        (4, None),
        (5, ""),
        (5, ""),
    ]
    expected = [(1, f"{passage}é"), (2, "<>"), (4, None), (5, ""), (5, "")]
    assert to_multiset(remove_duplicate_spans(documents(spark, rows))) == to_multiset(
        (*r, *CONFLICTING_COLUMN_NAMES) for r in expected
    )
