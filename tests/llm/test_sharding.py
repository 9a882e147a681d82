from collections import Counter, defaultdict

import pytest

from tablewarden.llm.corpus import utf8
from tablewarden.llm.sharding import assign_shards, record_size, write_shards
from tests.llm.corpora import (
    CONFLICTING_COLUMN_NAMES,
    documents,
    make_edge_case_rows,
    generate_text,
)
from tests.support import to_multiset, collect_rows


def shard_and_verify(spark, rows, num_shards):
    """Return texts by shard, asserting that each row is assigned once and slots are contiguous."""
    sharded_df = assign_shards(
        documents(spark, rows), num_shards, record_size(), utf8()
    )
    assignments = sorted(
        collect_rows(sharded_df.select("shard", "slot", "row.doc_id", "row.text"))
    )
    assert to_multiset(row[2:] for row in assignments) == to_multiset(rows)
    shards = defaultdict(list)
    for shard, slot, _, text in assignments:
        assert slot == len(shards[shard]) and 0 <= shard < num_shards
        shards[shard].append(text or "")
    return list(shards.values())


def test_shards_are_balanced_despite_hot_key(spark):
    rows = [(n, generate_text(n // 2, n // 2 % 50)) for n in range(4000)] + [
        (7, generate_text("hot", 30))
    ] * 2000
    shards = shard_and_verify(spark, rows, 7)
    sizes = [sum(len(text.encode()) + 16 for text in texts) for texts in shards]
    assert sizes == pytest.approx([sum(sizes) / 7] * 7, rel=0.04)
    shards_per_text = Counter(text for texts in shards for text in set(texts))
    assert {text for text in shards_per_text if shards_per_text[text] > 1} <= {
        generate_text("hot", 30),
        "",
    }


def test_oversized_document_leaves_no_empty_shards(spark):
    assert len(shard_and_verify(spark, make_edge_case_rows(), 4)) == 4


def test_small_input_uses_one_shard_per_row(spark):
    assert len(shard_and_verify(spark, [(1, "a"), (2, "b")], 40)) == 2


def test_write_shards_preserves_all_rows_and_columns(spark, tmp_path):
    write_shards(documents(spark, make_edge_case_rows()), str(tmp_path / "out"), 3)
    assert len(list(tmp_path.glob("out/shard=*"))) == 3
    written_df = spark.read.parquet(str(tmp_path / "out")).select("row.*")
    assert to_multiset(written_df) == to_multiset(
        (*row, *CONFLICTING_COLUMN_NAMES) for row in make_edge_case_rows()
    )
