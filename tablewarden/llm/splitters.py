"""Compute balanced key ranges using size-weighted sampling."""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_contains,
    concat,
    count,
    get,
    lit,
    lpad,
    shiftrightunsigned,
    split,
    when,
    xxhash64,
)

# Limits query plan size and memory use, regardless of table size.
MAX_RANGES = 2**16

_SAMPLES_PER_RANGE = 16
_MAX_SKEW_FACTOR = 2.0


class KeyRange(NamedTuple):
    """Key count and total size of the range from ``first`` up to the start of the next range."""

    first: str
    keys: int
    size: int


def sortable_key(*cols: Column) -> Column:
    """Encode long columns as an order-preserving composite string key, 16 hex digits per column."""
    return concat(*(lpad(F.hex(col.bitwiseXOR(-(2**63))), 16, "0") for col in cols))


def compute_balanced_ranges(
    keys: DataFrame, n_ranges: int, prefix_len: int | None = None
) -> list[KeyRange]:
    """Partition distinct ``sortable_key`` values with positive ``size`` into about ``n_ranges``.

    Boundaries are quantiles of a size-weighted sample. Ranges are then measured exactly, and any
    range with multiple keys and over twice the target size is resampled and split again. If
    ``prefix_len`` is set, keys sharing a prefix of that length are separated only in those later
    passes. No range is empty.
    """
    ranges, attempt = _compute_range_stats(keys, [""]), 0
    target_size = sum(r.size for r in ranges) / min(n_ranges, MAX_RANGES)
    max_size = _MAX_SKEW_FACTOR * target_size
    while oversized := [
        i for i, r in enumerate(ranges) if r.keys > 1 and r.size > max_size
    ]:
        boundaries = {r.first for r in ranges}
        for sample in _sample_keys(
            keys, ranges, oversized, target_size / _SAMPLES_PER_RANGE, attempt
        ):
            boundaries.update(
                _weighted_quantiles(
                    sample, target_size, None if attempt else prefix_len
                )
            )
        ranges, attempt = _compute_range_stats(keys, sorted(boundaries)), attempt + 1
    return ranges


def find_range_index(key: Column, boundaries: Sequence[str]) -> Column:
    """Binary search the sorted ``boundaries`` for the index of the last one that is <= ``key``."""
    boundary_array = array_literal(boundaries, "string")
    steps = [2**power for power in reversed(range(len(boundaries).bit_length()))]
    return aggregate(
        array_literal(steps, "int"),
        lit(0),
        lambda index, step: when(
            get(boundary_array, index + step) <= key, index + step
        ).otherwise(index),
    )


def array_literal(values: Sequence[object], element_type: str) -> Column:
    """Build an array literal, sent to the JVM as one string. Values must not contain commas."""
    elements = split(lit(",".join(map(str, values))), ",") if values else array()
    return elements.cast(f"array<{element_type}>")


def _compute_range_stats(keys: DataFrame, boundaries: Sequence[str]) -> list[KeyRange]:
    by_range = keys.groupBy(find_range_index(F.col("key"), boundaries).alias("range"))
    stats = by_range.agg(F.min("key"), count("*"), F.sum("size")).drop("range")
    return sorted(KeyRange(*row) for row in stats.collect())


def _sample_keys(
    keys: DataFrame,
    ranges: Sequence[KeyRange],
    range_indices: Sequence[int],
    stride: float,
    seed: int,
) -> list[list[tuple[str, float]]]:
    """Sample sorted (key, weight) pairs per selected range, about one per ``stride`` units of size."""
    uniform = shiftrightunsigned(xxhash64("key", lit(seed)), 11) * 2.0**-53
    range_index = find_range_index(F.col("key"), [r.first for r in ranges]).alias(
        "range"
    )
    sampled = keys.filter(uniform * stride < F.col("size")).select(
        "key", "size", range_index
    )
    sampled = sampled.filter(
        array_contains(array_literal(range_indices, "int"), F.col("range"))
    )
    samples = defaultdict(list)
    for key, size, range_index in sorted(sampled.collect()):
        samples[range_index].append((key, max(size, stride)))
    return list(samples.values())


def _weighted_quantiles(
    sample: Sequence[tuple[str, float]], target_size: float, prefix_len: int | None
) -> Iterator[str]:
    """Yield boundary keys at equal steps of cumulative size, each step at most ``target_size``.

    A key at least one step in size gets a boundary on both sides; ``~`` sorts after all hex digits.
    """
    total_size = sum(size for _, size in sample)
    step = total_size / math.ceil(total_size / target_size)
    cumulative_size = 0.0
    last_quantile = 0
    for key, size in sample:
        if size >= step:
            yield from (key[:prefix_len], f"{key[:prefix_len]}~")
        elif cumulative_size // step > last_quantile:
            last_quantile = cumulative_size // step
            yield key[:prefix_len]
        cumulative_size += size
