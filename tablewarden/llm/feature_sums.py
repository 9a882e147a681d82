"""Count features across a corpus and sum feature values per document.

The feature table grows with the corpus, so it can't be broadcast in full. Instead, only its most
frequent keys are broadcast, which covers nearly all occurrences. The remaining keys go through a
shuffle join, which also avoids skew from hot keys.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    floor,
    ifnull,
    lit,
    log2,
    monotonically_increasing_id,
    octet_length,
)

from tablewarden.llm.batches import Batches, iter_chunks, list_array, map_batches
from tablewarden.llm.corpus import identity, stored, utf8
from tablewarden.operators.joins import lookup_join
from tablewarden.runtime.sizing import ensure_parallelism

# Limits on the number and size of broadcast keys: about 30 MB in total, including values.
MAX_FREQUENT_KEYS = 2**19
_FREQUENT_KEY_BYTES = 32

_COUNTS_PER_MERGE = 2**19


class FeatureExtractor(NamedTuple):
    """``extract`` maps each binary text to a non-empty list of keys of SQL type ``key_type``."""

    extract: Callable[[pa.Array], pa.ListArray]
    key_type: str


def count_features(
    docs: DataFrame, features: FeatureExtractor, is_training: Column
) -> DataFrame:
    """Count each ``key`` across all texts (``occurrences``) and training texts (``training``)."""
    training_flag = coalesce(is_training, lit(False)).alias("training")
    texts = ensure_parallelism(docs.select(training_flag, utf8().alias("text")))
    schema = f"key {features.key_type}, occurrences long, training long"
    counts = map_batches(
        texts, partial(_count_keys, extract=features.extract), schema
    ).groupBy("key")
    return stored(
        counts.agg(*(F.sum(name).alias(name) for name in ("occurrences", "training")))
    )


def sum_feature_values(
    docs: DataFrame,
    features: FeatureExtractor,
    feature_table: DataFrame,
    value_cols: Sequence[str],
    max_frequent_keys: int = MAX_FREQUENT_KEYS,
) -> DataFrame:
    """Return each row's ``identity``, its ``features`` count, and the sums of ``value_cols``.

    ``feature_table`` must have exactly one row per feature ``key`` in ``docs``, with its
    ``occurrences`` and the ``value_cols`` as doubles.
    """
    frequent = (
        _select_frequent_keys(feature_table, max_frequent_keys)
        .select("key", *value_cols)
        .toArrow()
    )
    frequent_bc = docs.sparkSession.sparkContext.broadcast(frequent.combine_chunks())
    texts = ensure_parallelism(docs.select(identity(), utf8().alias("text")))
    columns = [
        f"identity {texts.schema['identity'].dataType.simpleString()}",
        "features long",
    ]
    columns += [
        *(f"{name} double" for name in value_cols),
        f"rare array<{features.key_type}>",
    ]
    sum_frequent = partial(
        _sum_frequent_values, extract=features.extract, frequent=frequent_bc
    )
    sums = map_batches(texts, sum_frequent, ", ".join(columns))
    sums = stored(sums.withColumn("row", monotonically_increasing_id()))

    rare = lookup_join(
        sums.select("row", explode("rare").alias("key")), feature_table, ["key"]
    )
    rare_sums = rare.groupBy("row").agg(
        *(F.sum(name).alias(f"rare_{name}") for name in value_cols)
    )
    totals = [
        (col(name) + ifnull(f"rare_{name}", lit(0.0))).alias(name)
        for name in value_cols
    ]
    return sums.join(rare_sums, "row", "left").select("identity", "features", *totals)


def _select_frequent_keys(table: DataFrame, limit: int) -> DataFrame:
    """Select at most ``limit`` frequent short keys, using a histogram to avoid a global sort."""
    short_keys = table.where(
        octet_length(col("key").cast("string")) <= _FREQUENT_KEY_BYTES
    )
    frequency_bin = floor(8 * log2("occurrences"))
    for bin_id, count in sorted(
        short_keys.groupBy(frequency_bin).count().collect(), reverse=True
    ):
        limit -= count
        if limit < 0:
            return short_keys.where(frequency_bin > bin_id)
    return short_keys


def _count_keys(
    batches: Batches, extract: Callable[[pa.Array], pa.ListArray]
) -> Batches:
    def merge_counts(tables: list[pa.Table]) -> pa.Table:
        by_key = pa.concat_tables(tables).group_by("key", use_threads=False)
        sums = by_key.aggregate([("occurrences", "sum"), ("training", "sum")])
        return sums.rename_columns(tables[0].column_names)

    pending: list[pa.Table] = []
    for batch in iter_chunks(batches):
        for is_training in (False, True):
            texts = batch["text"].filter(pc.equal(batch["training"], is_training))
            keys, counts = pc.value_counts(extract(texts).flatten()).flatten()
            train_counts = pc.multiply(counts, int(is_training))
            pending.append(
                pa.table({"key": keys, "occurrences": counts, "training": train_counts})
            )
        if sum(map(len, pending)) >= _COUNTS_PER_MERGE:
            pending = [merge_counts(pending)]
            if 2 * len(pending[0]) >= _COUNTS_PER_MERGE:
                yield from pending.pop().to_batches()
    if pending:
        yield from merge_counts(pending).to_batches()


def _sum_frequent_values(
    batches: Batches, extract: Callable[[pa.Array], pa.ListArray], frequent: Broadcast
) -> Batches:
    table = frequent.value
    keys = pd.Index(table["key"].to_numpy())
    # Missing keys get index -1, so append a zero to keep them from affecting the sums.
    values = {name: np.append(table[name], 0.0) for name in table.column_names[1:]}
    for batch in iter_chunks(batches):
        key_lists = extract(batch["text"])
        offsets = key_lists.offsets.to_numpy()
        encoded = key_lists.flatten().dictionary_encode()
        table_idx = keys.get_indexer(encoded.dictionary.to_numpy(zero_copy_only=False))
        codes = encoded.indices.to_numpy()
        sums = {
            "identity": batch["identity"],
            "features": np.diff(offsets).astype(np.int64),
        }
        for name, column_values in values.items():
            sums[name] = np.add.reduceat(column_values[table_idx][codes], offsets[:-1])
        rare_idx = np.flatnonzero((table_idx < 0)[codes])
        rare_keys = encoded.dictionary.take(codes[rare_idx])
        yield pa.record_batch(
            {**sums, "rare": list_array(rare_idx.searchsorted(offsets), rare_keys)}
        )
