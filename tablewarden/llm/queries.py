"""Predefined ``(spark, data_dir)`` queries that run each corpus operator on a full input table."""

from __future__ import annotations

import hashlib
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    crc32,
    length,
    lit,
    lower,
    lpad,
    sha2,
    size,
)

from tablewarden.llm import stages, toxicity, warc
from tablewarden.llm.bpe import Vocabulary
from tablewarden.llm.context_tree import context_tree_scores
from tablewarden.llm.corpus import held_out, stored, utf8
from tablewarden.llm.decontamination import find_contamination
from tablewarden.llm.licenses import scan_licenses
from tablewarden.llm.sharding import assign_shards, record_size
from tablewarden.llm.simhash import find_near_duplicate_groups
from tablewarden.llm.suffix_dedup import find_duplicate_spans
from tablewarden.llm.unigrams import unigram_scores
from tablewarden.operators.joins import lookup_join
from tablewarden.runtime.scratch import create_scratch_folder
from tablewarden.sources.folder import InputFolder

SHARDS = 40

# One in every TEXT_FOLDS documents is held out from language model training.
TEXT_FOLDS = 10


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash in hex and the smallest ID in its near-duplicate group."""
    groups = find_near_duplicate_groups(InputFolder(spark, data_dir)["documents"])
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's BPE token count and the SHA-256 of its token IDs and decoded text."""
    tokenizer = stages.load_multilingual_tokenizer(spark)
    vocabulary = tokenizer.vocabulary
    # Compute all digests in one UDF, since Spark would repeat the encoding for each additional UDF.
    digests_udf = arrow_udf(
        lambda id_lists: _token_digests(id_lists, vocabulary.value),
        "n_tokens long, ids_sha256 string, decoded_sha256 string",
    )
    encoded = tokenizer.encode(InputFolder(spark, data_dir)["documents"])
    return encoded.withColumn("digests", digests_udf("ids")).select(
        "doc_id", "digests.*"
    )


def _token_digests(id_lists: pa.Array, vocabulary: Vocabulary) -> pa.Array:
    def sha256(values: Iterable) -> pa.Array:
        return pa.array(
            [hashlib.sha256(value).hexdigest() for value in values], pa.string()
        )

    digests = {
        "n_tokens": id_lists.value_lengths().cast(pa.int64()),
        "ids_sha256": sha256(ids.values.to_numpy().astype("<u4") for ids in id_lists),
        "decoded_sha256": sha256(vocabulary.decode(id_lists).to_pylist()),
    }
    return pa.record_batch(digests).to_struct_array()


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's context-tree weighting log10 probability and a unigram baseline."""
    docs = InputFolder(spark, data_dir)["documents"]
    is_training = ~held_out(TEXT_FOLDS)
    baseline = unigram_scores(docs, is_training).withColumnRenamed(
        "log10_probability", "base_score"
    )
    baseline = stored(baseline.dropDuplicates(["identity"]))
    scores = lookup_join(
        stored(context_tree_scores(docs, is_training)), baseline, ["identity"]
    )
    return scores.withColumn("doc_id", col("identity.doc_id")).select(
        "doc_id",
        held_out(TEXT_FOLDS).alias("held_out"),
        "n_tokens",
        "n_known",
        "train_tokens",
        "base_score",
        col("log10_probability").alias("score"),
        "bits_per_byte",
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return contaminated documents with the matched benchmark item, overlap and location."""
    inputs = InputFolder(spark, data_dir)
    return find_contamination(inputs["documents"], inputs["benchmark"])


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score (0 to 1) and whether its label was held out."""
    model = stages.train_toxicity_classifier(spark, data_dir)
    return model.score(InputFolder(spark, data_dir)["documents"]).select(
        "doc_id",
        held_out(stages.LABEL_FOLDS).alias("held_out"),
        "score",
        (col("score") >= toxicity.THRESHOLD).cast("int").alias("predicted"),
    )


def license_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every license text, header or notice found, with its diff against the template."""
    return scan_licenses(InputFolder(spark, data_dir)["documents"])


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's overlap with earlier ones and the SHA-256 of its deduplicated text."""
    return find_duplicate_spans(InputFolder(spark, data_dir)["documents"]).select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - length("kept")).alias("n_removed"),
        size("removed").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a slot in one of 40 shards of nearly equal byte size.

    ``grown_shard`` is always null, since adding a shard would move rows between existing shards.
    """
    sharded = assign_shards(
        InputFolder(spark, data_dir)["documents"], SHARDS, record_size(), utf8()
    )
    return sharded.select("row.doc_id", "row.text", "shard", "slot").select(
        "doc_id",
        record_size().alias("size"),
        crc32(utf8()).alias("text_crc32"),
        lit("bytes").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def archive_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the pages to WARC archives, read them back and return the page index."""
    archive_dir = create_scratch_folder(spark)
    warc.write_archives(InputFolder(spark, data_dir)["pages"], archive_dir)
    return warc.build_page_index(warc.read_archives(spark, archive_dir))


ARCHIVED_PAGES_SQL = """
WITH payloads AS (
    SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes,
           sha1(coalesce(html, '')) AS payload_digest,
           max(page_id) OVER (PARTITION BY html) AS latest
    FROM pages
), judged AS (
    SELECT *, payload_bytes >= 1000 AND page_id IS DISTINCT FROM latest AS revisits FROM payloads
)
SELECT page_id, payload_bytes, payload_digest,
       CASE WHEN revisits THEN 'revisit' ELSE 'response' END AS record_type,
       CASE WHEN revisits THEN latest END AS refers_to
FROM judged
"""
