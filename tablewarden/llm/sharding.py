"""Range-partition documents into shards of nearly equal byte size using sampled boundaries."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    col,
    get,
    greatest,
    length,
    lit,
    monotonically_increasing_id,
    row_number,
    struct,
    xxhash64,
)

from tablewarden.llm.corpus import stored, utf8
from tablewarden.llm.splitters import (
    MAX_RANGES,
    KeyRange,
    compute_balanced_ranges,
    array_literal,
    find_range_index,
    sortable_key,
)

RECORD_OVERHEAD = 16

_RANGES_PER_SHARD = 64
_GROUP_DIGITS = 16


def record_size() -> Column:
    """Return a document's byte size in a shard: its UTF-8 text plus a fixed header."""
    return length(utf8()).cast("long") + RECORD_OVERHEAD


def assign_shards(
    docs: DataFrame, n_shards: int, row_size: Column, group_key: Column
) -> DataFrame:
    """Return each ``row`` struct with a zero-based ``shard`` and contiguous zero-based ``slot``.

    Rows are sorted by a hash of ``group_key``, which randomizes the corpus order and keeps groups
    contiguous. They are split into many small ranges, and adjacent ranges are packed into shards,
    so a shard's total ``row_size`` is off target by at most a few percent plus one row. A group is
    split only if its range is oversized, in which case even identical rows can be separated. A
    null or zero size counts as 1, and null keys form a regular group. With fewer rows than shards,
    the trailing shards are empty.
    """
    if not 0 < n_shards <= MAX_RANGES // 8:
        raise ValueError(f"the number of shards must be from 1 to {MAX_RANGES // 8}")
    sort_key = sortable_key(
        xxhash64(group_key), xxhash64("doc_id"), monotonically_increasing_id()
    )
    # The row ID tiebreaker is nondeterministic, so materialize the keys to keep all passes consistent.
    keyed = docs.select(sort_key, greatest(row_size, lit(1)), struct("*"))
    keyed = stored(keyed.toDF("key", "size", "row"))
    ranges = compute_balanced_ranges(keyed, n_shards * _RANGES_PER_SHARD, _GROUP_DIGITS)

    shard_ids = list(_assign_shards(ranges, n_shards))
    with_range = keyed.withColumn(
        "range", find_range_index(col("key"), [r.first for r in ranges])
    )
    index_in_range = row_number().over(Window.partitionBy("range").orderBy("key")) - 1
    slot_offset = get(
        array_literal(list(_compute_slot_offsets(ranges, shard_ids)), "long"), "range"
    )
    shard = get(array_literal(shard_ids, "int"), "range")
    return with_range.select(
        "row", shard.alias("shard"), (slot_offset + index_in_range).alias("slot")
    )


def write_shards(docs: DataFrame, path: str, n_shards: int) -> None:
    """Write ``slot`` and ``row`` to a new Parquet directory, partitioned by ``shard``."""
    assign_shards(docs, n_shards, record_size(), utf8()).write.parquet(
        path, partitionBy="shard"
    )


def _assign_shards(ranges: Sequence[KeyRange], n_shards: int) -> Iterator[int]:
    """Assign each range to the shard containing its byte midpoint, without skipping any shard."""
    end_offsets = list(accumulate(r.size for r in ranges))
    shard = -1
    for key_range, end_offset in zip(ranges, end_offsets):
        shard = min(
            shard + 1,
            (2 * end_offset - key_range.size) * n_shards // (2 * end_offsets[-1]),
        )
        yield shard


def _compute_slot_offsets(
    ranges: Sequence[KeyRange], shard_ids: Sequence[int]
) -> Iterator[int]:
    next_slot = dict.fromkeys(shard_ids, 0)
    for key_range, shard in zip(ranges, shard_ids):
        yield next_slot[shard]
        next_slot[shard] += key_range.keys
