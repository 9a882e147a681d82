"""Pipeline stages that turn raw documents into training tokens.

Each stage takes a Spark session, the output of the previous stage and the input data directory.
All stages except the last preserve their input columns.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, length, size

from tablewarden.llm import toxicity
from tablewarden.llm.bpe import Tokenizer, Vocabulary
from tablewarden.llm.corpus import held_out
from tablewarden.llm.decontamination import drop_contaminated
from tablewarden.llm.simhash import drop_near_duplicates
from tablewarden.llm.suffix_dedup import remove_duplicate_spans
from tablewarden.sources.folder import InputFolder

VOCABULARY_FILE = "byte_bpe_multi_50k.tiktoken"

# One in every LABEL_FOLDS labelled documents is held out to evaluate the classifier.
LABEL_FOLDS = 5


def train_toxicity_classifier(
    spark: SparkSession, data_dir: str
) -> toxicity.ToxicityModel:
    """Train a toxicity model on ``documents`` and ``labels``, excluding held-out labels."""
    inputs = InputFolder(spark, data_dir)
    return toxicity.train(
        inputs["documents"], inputs["labels"].filter(~held_out(LABEL_FOLDS))
    )


def load_multilingual_tokenizer(
    spark: SparkSession, tokenizer_dir: str | None = None
) -> Tokenizer:
    """Load a tokenizer from ``VOCABULARY_FILE`` in ``tokenizer_dir`` (default ``$TOKENIZER_DIR``)."""
    vocabulary_dir = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return Tokenizer(
        spark, Vocabulary.read(os.path.join(vocabulary_dir, VOCABULARY_FILE))
    )


def without_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents classified as toxic."""
    return train_toxicity_classifier(spark, data_dir).drop_toxic(docs)


def without_near_duplicates(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Keep one document per SimHash near-duplicate group."""
    return drop_near_duplicates(docs)


def without_repeated_passages(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Remove spans duplicated from earlier documents and update ``n_chars`` if present."""
    deduplicated = remove_duplicate_spans(docs)
    if "n_chars" not in docs.columns:
        return deduplicated
    text_length = length("text").cast(docs.schema["n_chars"].dataType)
    return deduplicated.withColumn("n_chars", coalesce(text_length, "n_chars"))


def without_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Drop documents contaminated with items from the ``benchmark`` table."""
    return drop_contaminated(docs, InputFolder(spark, data_dir)["benchmark"])


def tokenized(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Return ``doc_id``, token ``ids`` and ``n_tokens`` per document. Null text has no tokens."""
    encoded = load_multilingual_tokenizer(spark).encode(docs)
    return encoded.withColumn("n_tokens", size("ids").cast("long"))
