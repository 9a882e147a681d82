import hashlib
import struct
import zlib
from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, concat, lit

import corpus_pipeline
from tablewarden.llm import queries
from tablewarden.llm.corpus import stored
from tablewarden.llm.sharding import assign_shards
from tablewarden.llm.toxicity import train
from tablewarden.sources.folder import InputFolder
from tests.llm.models import reference_duplicate_spans, reference_simhash
from tests.support import (
    to_multiset,
    get_physical_plan,
    read_input,
    collect_rows,
    run_sql,
    get_sample_data_dir,
)

QUERIES = [
    queries.simhash_groups,
    queries.token_round_trip,
    queries.language_model_scores,
    queries.benchmark_leaks,
    queries.toxicity_scores,
    queries.license_findings,
    queries.repeated_passages,
    queries.balanced_shards,
    queries.archive_round_trip,
    corpus_pipeline.run,
]


def sha256(data):
    return hashlib.sha256(data).hexdigest()


def fold(doc_id, num_folds):
    return zlib.crc32(str(doc_id).encode()) % num_folds


@pytest.fixture(scope="module")
def texts(sample_dir):
    return dict(row[:2] for row in read_input(sample_dir, "documents"))


@pytest.fixture(scope="module")
def empty_corpus_dir(sample_dir, tmp_path_factory):
    corpus_dir = tmp_path_factory.mktemp("empty_corpus")
    for name in ("documents", "labels", "benchmark", "pages"):
        empty_table = pq.read_table(f"{sample_dir}/{name}.parquet")[:0]
        pq.write_table(empty_table, corpus_dir / f"{name}.parquet")
    return str(corpus_dir)


@pytest.mark.parametrize("query", QUERIES, ids=lambda query: query.__name__)
def test_empty_tables_give_empty_results(spark, empty_corpus_dir, query):
    assert query(spark, empty_corpus_dir).collect() == []


def test_fingerprints_are_unsigned_hex(spark, sample_dir, texts):
    result_df = queries.simhash_groups(spark, sample_dir).drop("component_id")
    assert to_multiset(result_df) == to_multiset(
        (d, f"{reference_simhash(t) % 2**64:016x}") for d, t in texts.items()
    )


def test_token_digests(spark, sample_dir, texts, expected_ids):
    encoded = [(doc_id, text, expected_ids(text)) for doc_id, text in texts.items()]
    result_df = queries.token_round_trip(spark, sample_dir)
    (python_eval_node,) = (
        line
        for line in get_physical_plan(result_df).splitlines()
        if "EvalPython" in line
    )
    assert python_eval_node.count("text#") == 1
    assert to_multiset(result_df) == to_multiset(
        (
            doc_id,
            len(ids),
            sha256(struct.pack(f"<{len(ids)}I", *ids)),
            sha256(text.encode()),
        )
        for doc_id, text, ids in encoded
    )


def test_language_models_hold_out_one_fold(spark, sample_dir, texts):
    token_counts = {
        doc_id: len(text.encode().split()) + 1 for doc_id, text in texts.items()
    }
    train_tokens = sum(
        count for doc_id, count in token_counts.items() if fold(doc_id, 10)
    )
    result_df = queries.language_model_scores(spark, sample_dir).filter(
        "score < 0 AND base_score < 0"
    )
    assert to_multiset(
        result_df.select("doc_id", "held_out", "n_tokens", "train_tokens")
    ) == to_multiset(
        (doc_id, not fold(doc_id, 10), count, train_tokens)
        for doc_id, count in token_counts.items()
    )


def test_classifier_is_accurate_on_held_out_labels(spark):
    data_dir = get_sample_data_dir("sf0.1")
    labels = dict(row[::2] for row in read_input(data_dir, "labels"))
    scores = collect_rows(queries.toxicity_scores(spark, data_dir))
    assert all(held_out == (fold(doc_id, 5) == 0) for doc_id, held_out, _, _ in scores)
    confusion_matrix = to_multiset(
        (labels[doc_id], prediction)
        for doc_id, held_out, _, prediction in scores
        if held_out and doc_id in labels
    )
    assert confusion_matrix[0, 1] <= 0.01 * confusion_matrix[0, 0]
    assert confusion_matrix[1, 1] >= 0.85 * (
        confusion_matrix[1, 1] + confusion_matrix[1, 0]
    )


def test_classifier_learns_from_small_training_set(spark, larger_sample_dir):
    """Pool results across all five folds, since a fold has as few as six toxic documents."""
    inputs = InputFolder(spark, larger_sample_dir)
    confusion_matrix = Counter()
    labels_df = inputs["labels"].selectExpr(
        "*", "crc32(binary(string(doc_id))) % 5 AS fold"
    )
    for test_fold in range(5):
        model = train(
            inputs["documents"], labels_df.filter(labels_df.fold != test_fold)
        )
        scored_df = model.score(inputs["documents"]).join(
            labels_df.filter(f"fold = {test_fold}"), "doc_id"
        )
        confusion_matrix += to_multiset(
            scored_df.selectExpr("toxic", "int(score >= 0.5)")
        )
    assert (
        confusion_matrix[0, 1] <= 0.03 * confusion_matrix[0, 0]
        and confusion_matrix[1, 1] >= 3 * confusion_matrix[1, 0]
    )


def test_repeated_passage_digests(spark, sample_dir, texts):
    assert to_multiset(queries.repeated_passages(spark, sample_dir)) == to_multiset(
        (doc_id, size, size - len(retained), len(spans), sha256(retained))
        for doc_id, size, spans, retained in reference_duplicate_spans(
            texts.items(), 50
        )
    )


def test_shard_digests(spark, sample_dir, texts):
    actual = collect_rows(queries.balanced_shards(spark, sample_dir))
    expected = [
        (d, len(t.encode()) + 16, zlib.crc32(t.encode())) for d, t in texts.items()
    ]
    assert to_multiset(row[:3] for row in actual) == to_multiset(expected)
    assert {row[4] for row in actual} == set(range(queries.SHARDS))


def test_shard_digests_are_computed_after_sharding(
    spark, sample_dir, texts, monkeypatch
):
    def assign_and_corrupt(*args):
        # Simulate data corruption during sharding.
        corrupted_row = col("row").withField("text", concat("row.text", lit("!")))
        return assign_shards(*args).withColumn("row", corrupted_row)

    monkeypatch.setattr(queries, "assign_shards", assign_and_corrupt)
    corrupted_docs = [(doc_id, f"{text}!".encode()) for doc_id, text in texts.items()]
    result_df = queries.balanced_shards(spark, sample_dir).select(
        "doc_id", "size", "text_crc32"
    )
    assert to_multiset(result_df) == to_multiset(
        (d, len(data) + 16, zlib.crc32(data)) for d, data in corrupted_docs
    )


def test_archived_pages_match_sql(spark, sample_dir):
    columns, expected = run_sql(sample_dir, queries.ARCHIVED_PAGES_SQL)
    result_df = queries.archive_round_trip(spark, sample_dir)
    assert result_df.columns == columns and to_multiset(result_df) == to_multiset(
        expected
    )


def test_every_pipeline_stage_takes_effect(spark, larger_sample_dir, expected_ids):
    docs_df = spark.read.parquet(f"{larger_sample_dir}/documents.parquet")
    results = [docs_df]
    for _, stage in corpus_pipeline.STAGES:
        assert results[-1].dtypes == docs_df.dtypes
        results.append(stored(stage(spark, results[-1], larger_sample_dir)))
    raw, non_toxic, doc_deduped, span_deduped, decontaminated, token_ids = (
        {r[0]: r[1] for r in collect_rows(df)} for df in results
    )

    labels = dict(row[::2] for row in read_input(larger_sample_dir, "labels"))
    assert sum(
        label == (doc_id in non_toxic) for doc_id, label in labels.items()
    ) < 0.03 * len(labels)
    assert (
        raw.keys()
        > non_toxic.keys()
        > doc_deduped.keys()
        >= span_deduped.keys()
        > decontaminated.keys()
    )
    assert len(set(doc_deduped.values())) == len(doc_deduped)
    for doc_id, _, spans, retained in reference_duplicate_spans(
        doc_deduped.items(), 50
    ):
        assert (
            0
            <= len(retained) - len(span_deduped.get(doc_id, "").encode())
            <= 6 * len(spans)
        )
    assert results[3].filter("n_chars <> length(text)").isEmpty()
    benchmark_items = [text for _, text in read_input(larger_sample_dir, "benchmark")]
    assert decontaminated == {
        d: text
        for d, text in span_deduped.items()
        if not any(item in text for item in benchmark_items)
    }
    assert token_ids == {
        doc_id: expected_ids(text) for doc_id, text in decontaminated.items()
    }
