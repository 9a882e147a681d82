"""A smoothed word unigram model, used as a baseline for other language models."""

from __future__ import annotations

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, log10

from tablewarden.llm.feature_sums import (
    MAX_FREQUENT_KEYS,
    FeatureExtractor,
    count_features,
    sum_feature_values,
)

SMOOTHING = 0.1


def unigram_scores(
    docs: DataFrame, is_training: Column, max_frequent_keys: int = MAX_FREQUENT_KEYS
) -> DataFrame:
    """Score all ``docs`` using word counts from the rows where ``is_training`` is true.

    Texts are ASCII-lowercased, split on ASCII whitespace and terminated with an end token.
    Returns each row's ``identity``, ``n_tokens``, ``n_known`` (tokens seen in training),
    ``train_tokens`` (total training tokens) and ``log10_probability``.
    """
    counts = count_features(docs, _TOKEN_EXTRACTOR, is_training)
    train_tokens, vocab_size = counts.agg(
        F.sum("training"), count_if(col("training") > 0)
    ).first()
    train_tokens = train_tokens or 0
    probability = (col("training") + SMOOTHING) / (
        train_tokens + SMOOTHING * (vocab_size + 1)
    )
    values = {
        "known": (col("training") > 0).cast("double"),
        "log10": log10(probability),
    }
    sums = sum_feature_values(
        docs,
        _TOKEN_EXTRACTOR,
        counts.withColumns(values),
        list(values),
        max_frequent_keys,
    )
    return sums.select(
        "identity",
        col("features").alias("n_tokens"),
        col("known").cast("long").alias("n_known"),
        lit(train_tokens).cast("long").alias("train_tokens"),
        col("log10").alias("log10_probability"),
    )


def _tokens(texts: pa.Array) -> pa.ListArray:
    """Split each text into words plus an empty end token, produced by appending a space."""
    trimmed = pc.ascii_trim_whitespace(
        pc.ascii_lower(texts.cast(pa.binary()).view(pa.string()))
    )
    separator = pc.if_else(pc.equal(trimmed, ""), "", " ")
    tokens = pc.ascii_split_whitespace(
        pc.binary_join_element_wise(trimmed, "", separator)
    )
    return tokens.cast(pa.list_(pa.binary()))


_TOKEN_EXTRACTOR = FeatureExtractor(_tokens, "binary")
