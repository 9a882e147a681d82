"""Inexpensive data quality checks to run on very large loads before full validation."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    call_function,
    coalesce,
    col,
    count,
    count_if,
    hll_sketch_agg,
    hll_sketch_estimate,
    isnotnull,
    isnull,
    lit,
    pmod,
    shiftright,
    when,
    xxhash64,
)

from tablewarden.operators.joins import lookup_join
from tablewarden.runtime.sizing import with_size_stats

# 2 ** 15 registers: a standard error of 0.6% from a sketch of 32 kB.
_SKETCH_PRECISION = 15


def estimate_key_cardinality(df: DataFrame, column: str) -> DataFrame:
    """Return exact row and null counts and an approximate distinct count for ``column``.

    Requires one scan, and each task shuffles a single HyperLogLog sketch instead of its keys.
    """
    key_hash = when(isnotnull(column), xxhash64(column))
    sketch = hll_sketch_agg(key_hash, _SKETCH_PRECISION)
    return df.agg(
        lit(column).alias("column_name"),
        count("*").alias("row_count"),
        count_if(isnull(column)).alias("null_count"),
        hll_sketch_estimate(sketch).alias("distinct_estimate"),
    )


def find_orphans_by_bitmap(df: DataFrame, parent: DataFrame, key: str) -> DataFrame:
    """Return rows whose non-null integer ``key`` is missing from ``parent``.

    Parent ids are packed into a bitmap of 64-bit words, one bit per id. Serial ids are dense,
    so the bitmap has up to 64 times fewer rows and can be broadcast even when the ids are far
    too large. It is smaller than a Bloom filter and never misses an orphan.
    """
    word_index = shiftright(col(key).cast("bigint"), 6).alias("_word")
    bitmap = parent.groupBy(word_index).agg(bit_or(_bit_mask(key)).alias("_bits"))
    keyed_df = df.filter(isnotnull(key)).select("*", word_index)
    joined_df = lookup_join(keyed_df, with_size_stats(bitmap), ["_word"], "left")
    is_orphan = coalesce("_bits", lit(0)).bitwiseAND(_bit_mask(key)) == 0
    return joined_df.filter(is_orphan).select(*df.columns)


def _bit_mask(key: str) -> Column:
    return call_function("shiftleft", lit(1).cast("bigint"), pmod(key, 64).cast("int"))
