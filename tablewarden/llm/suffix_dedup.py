"""Exact substring deduplication: remove passages that appear in an earlier document.

A window of ``min_length`` bytes is a duplicate if it also occurs in a document with a smaller id.
A suffix array of the whole corpus would not fit on one machine, so the work is partitioned in a
way that preserves every match:

1. Equal windows have equal anchors. Anchors are counted across blocks of documents, and only
   windows whose anchor occurs more than once are duplicate candidates.
2. Each repeated anchor is assigned an owner: one of the short text segments that contain it.
   Windows are shuffled by owner, so a duplicated passage is sent as a few long pieces.
3. Each shard of pieces is suffix-sorted. Interval expansion on its Burrows-Wheeler transform
   groups the suffixes that share ``min_length`` bytes, giving each group's earliest document.
4. Hot anchors are salted across several shards. Their windows that come first within a shard are
   reprocessed in another pass, each as its own anchor and with far fewer copies.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    bool_or,
    coalesce,
    col,
    collect_set,
    isnotnull,
    isnull,
    lit,
    pmod,
    struct,
    when,
    xxhash64,
)

from tablewarden.llm.anchors import MAX_LENGTH, find_anchor_runs, max_anchor_positions
from tablewarden.llm.batches import (
    to_binary_array,
    expand_ranges,
    flatten_binary,
    flatten_lists,
    list_array,
    lengths_to_offsets,
    prepare_workers,
    find_run_starts,
    mix64,
    find_true_runs,
)
from tablewarden.llm.bwt import build_lcp_array, build_suffix_array
from tablewarden.llm.corpus import num_partitions_for, stored, utf8
from tablewarden.operators.joins import lookup_join
from tablewarden.operators.relational import union_all, with_column_evaluated_once

MIN_LENGTH = 50
BLOCK_BYTES = 16 * 2**20
COPIES_PER_SHARD = 1024

# Owner segments of this size pull at most about a megabyte each into their shard.
_SEGMENT_BYTES = 1024
_SHARDS_PER_BLOCK = 16

_MAX_DOC_ID = 2**63 - 1
_DOCUMENT_KEY_COLUMNS = ["doc", "text_hash"]
_SPANS_TYPE = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))


class _PassConfig(NamedTuple):
    """Settings for one pass: window length in bytes, anchor positions per window, block count."""

    length: int
    places: int
    blocks: int


def find_duplicate_spans(
    docs: DataFrame,
    min_length: int = MIN_LENGTH,
    block_bytes: int = BLOCK_BYTES,
    copies_per_shard: int = COPIES_PER_SHARD,
) -> DataFrame:
    """Return each document's ``doc_id``, ``n_bytes``, ``removed`` byte ranges and ``kept`` bytes.

    Ranges are maximal, sorted and end-exclusive. Windows are matched against the original input
    and never cross documents. Rows with the same id, including null, are not deduplicated against
    each other. ``block_bytes`` and ``copies_per_shard`` size the tasks and don't affect the result.
    """
    rows = _with_duplicate_spans(
        docs.select("doc_id", "text"), min_length, block_bytes, copies_per_shard
    )
    remove_spans = arrow_udf(
        _remove_byte_spans, "removed array<struct<start long, end long>>, kept binary"
    )
    text = utf8("row.text")
    rows = rows.select(
        "row.doc_id",
        F.length(text).alias("size"),
        remove_spans(text, "spans").alias("cut"),
    )
    return rows.select("doc_id", col("size").cast("long").alias("n_bytes"), "cut.*")


def remove_duplicate_spans(docs: DataFrame, min_length: int = MIN_LENGTH) -> DataFrame:
    """Return ``docs`` with duplicate spans removed from each text.

    Partially removed characters are dropped, as are documents that lose all of their text.
    Texts without duplicates, including null and empty ones, are unchanged.
    """
    rows = _with_duplicate_spans(docs, min_length, BLOCK_BYTES, COPIES_PER_SHARD)
    is_unchanged = col("spans").isNull()
    remaining_text = arrow_udf(_remove_text_spans, "string")(
        when(~is_unchanged, utf8("row.text")), "spans"
    )
    rows = with_column_evaluated_once(rows, "rest", remaining_text)
    text = when(is_unchanged, col("row.text")).otherwise(col("rest"))
    rows = rows.filter(is_unchanged | (col("rest") != ""))
    return rows.select(col("row").withField("text", text).alias("row")).select("row.*")


def _document_key() -> list[Column]:
    doc_id = coalesce(col("doc_id").cast("long"), lit(_MAX_DOC_ID))
    return [doc_id.alias("doc"), xxhash64(utf8()).alias("text_hash")]


def _with_duplicate_spans(
    docs: DataFrame, min_length: int, block_bytes: int, copies: int
) -> DataFrame:
    """Return each input ``row`` with its possibly overlapping duplicate ``spans``, null if none."""
    if not 2 <= min_length <= MAX_LENGTH:
        raise ValueError(f"the minimum length must be from 2 to {MAX_LENGTH}")
    prepare_workers(docs.sparkSession)
    texts = docs.select(*_document_key(), utf8().alias("text")).filter(
        F.length("text") >= min_length
    )
    duplicates = union_all(
        _run_dedup_passes(texts, min_length, block_bytes, copies)
    ).filter(isnull("text"))
    spans = collect_set(struct("start", "end")).alias("spans")
    spans_by_doc = stored(duplicates.groupBy(*_DOCUMENT_KEY_COLUMNS).agg(spans))
    rows = docs.select(*_document_key(), struct("*").alias("row"))
    return lookup_join(rows, spans_by_doc, _DOCUMENT_KEY_COLUMNS, "left")


def _run_dedup_passes(
    texts: DataFrame, min_length: int, block_bytes: int, copies: int
) -> Iterator[DataFrame]:
    """Yield the results of each pass: first over all texts, then over the unresolved spans."""

    def make_pass_config(total_bytes: int, num_positions: int) -> _PassConfig:
        """Size a pass. Fewer anchor positions produce more anchors, which need more blocks."""
        num_blocks = num_partitions_for(
            total_bytes * max_anchor_positions(min_length) // num_positions, block_bytes
        )
        parallelism = texts.sparkSession.sparkContext.defaultParallelism
        return _PassConfig(min_length, num_positions, max(num_blocks, parallelism))

    texts, total_bytes = _deduplicate_texts(texts)
    texts = texts.withColumn("start", lit(0).cast("long"))
    results = stored(
        _judge(
            texts,
            make_pass_config(total_bytes, max_anchor_positions(min_length)),
            copies,
        )
    )
    yield results
    previous_bytes = math.inf
    while total_bytes := results.agg(F.sum(F.length("text"))).first()[0]:
        # Salted passes never resolve copies that share an id, so stop salting once they dominate.
        copies_per_shard = copies if total_bytes < previous_bytes / 2 else math.inf
        unresolved = results.filter(isnotnull("text")).drop("end")
        results = stored(
            _judge(unresolved, make_pass_config(total_bytes, 1), copies_per_shard)
        )
        previous_bytes = total_bytes
        yield results


def _deduplicate_texts(texts: DataFrame) -> tuple[DataFrame, int]:
    """Return the distinct rows of ``texts`` and their total size in bytes.

    Duplicate rows would all land in one block and cause skew. They are detected by key alone,
    and only their texts go through ``distinct``, which combines them map-side first.
    """
    key_counts = texts.groupBy(
        *_DOCUMENT_KEY_COLUMNS, F.length("text").alias("size")
    ).count()
    is_duplicate = col("count") > 1
    total_bytes, has_duplicates = key_counts.agg(
        F.sum("size"), bool_or(is_duplicate)
    ).first()
    if has_duplicates:
        duplicate_keys = stored(
            key_counts.filter(is_duplicate).select(*_DOCUMENT_KEY_COLUMNS)
        )
        deduplicated = lookup_join(
            texts, duplicate_keys, _DOCUMENT_KEY_COLUMNS, "left_semi"
        ).distinct()
        texts = lookup_join(
            texts, duplicate_keys, _DOCUMENT_KEY_COLUMNS, "left_anti"
        ).unionByName(deduplicated)
    return texts, total_bytes or 0


def _judge(texts: DataFrame, config: _PassConfig, copies_per_shard: float) -> DataFrame:
    """Run one pass, returning duplicate spans (null ``text``) and unresolved spans (with it)."""
    block_id = pmod(xxhash64(*_DOCUMENT_KEY_COLUMNS, "start"), lit(config.blocks))
    blocks = texts.withColumn("block", block_id).groupBy("block")
    summaries = blocks.applyInArrow(
        lambda rows: _summarize_anchors(_Block(rows, config)),
        "bucket long, block long, keys array<int>, owners array<int>, copies array<int>",
    )
    repeated_anchors = summaries.groupBy("bucket").applyInArrow(
        lambda bucket: _find_repeated_anchors(bucket, copies_per_shard),
        "block long, anchors array<long>, owners array<int>, salts array<int>",
    )
    pieces = blocks.cogroup(repeated_anchors.groupBy("block")).applyInArrow(
        lambda rows, block_anchors: _extract_candidate_pieces(
            _Block(rows, config), block_anchors
        ),
        "shard long, doc long, text_hash long, start long, salted boolean, text binary",
    )
    return pieces.groupBy("shard").applyInArrow(
        lambda shard: _find_shard_duplicates(shard, config.length),
        "doc long, text_hash long, start long, end long, text binary",
    )


class _Block:
    """A block of documents, split into runs of windows that share an anchor.

    An anchor is identified by its bucket and 32 more bits of its hash. A collision only adds
    false-positive candidates and does not affect the result.
    """

    def __init__(self, rows: pa.Table, config: _PassConfig) -> None:
        length, self.places, num_buckets = config
        self.rows = rows
        self.length = length
        self.shards = num_buckets * _SHARDS_PER_BLOCK
        self.data, offsets = flatten_binary(rows["text"].combine_chunks())
        hashes, self.starts, self.windows = find_anchor_runs(
            self.data, offsets, length, self.places
        )
        self.anchors = (
            (hashes >> 33) % num_buckets << 32 | hashes >> 1 & 0xFFFFFFFF
        ).view(np.int64)
        self.row = np.repeat(
            np.arange(len(rows)), np.diff(np.searchsorted(self.starts, offsets))
        )
        self.start_in_text = (
            self.starts + (rows["start"].to_numpy() - offsets[:-1])[self.row]
        )
        seeds = (
            mix64(rows["doc"].to_numpy()).view(np.int64) ^ rows["text_hash"].to_numpy()
        )
        segment_ids = seeds[self.row] + self.start_in_text // _SEGMENT_BYTES
        self.stretches = mix64(segment_ids).astype(np.int32)


def _summarize_anchors(block: _Block) -> pa.Table:
    """Return each distinct anchor's minimum segment hash and copy count, one row per bucket."""
    order = np.argsort(block.anchors)
    group_starts = find_run_starts(block.anchors[order])
    anchors = block.anchors[order[group_starts]]
    copies = -(-block.windows[order] // block.places)
    bucket_starts = find_run_starts(anchors >> 32)
    group_by_bucket = partial(list_array, np.append(bucket_starts, len(anchors)))
    return pa.table(
        {
            "bucket": anchors[bucket_starts] >> 32,
            "block": np.full(len(bucket_starts), block.rows["block"][0].as_py()),
            "keys": group_by_bucket(anchors.astype(np.int32)),
            "owners": group_by_bucket(
                np.minimum.reduceat(block.stretches[order], group_starts)
            ),
            "copies": group_by_bucket(
                np.add.reduceat(copies, group_starts).astype(np.int32)
            ),
        }
    )


def _find_repeated_anchors(summaries: pa.Table, copies_per_shard: int) -> pa.Table:
    """Return each block's repeated anchors with their owners and salt counts."""
    keys = flatten_lists(summaries["keys"]).view(np.uint32)
    unique_keys, key_indices = np.unique(keys, return_inverse=True)
    copies = np.bincount(key_indices, flatten_lists(summaries["copies"]))[key_indices]
    owners = np.full(len(unique_keys), np.iinfo(np.int32).max, np.int32)
    np.minimum.at(owners, key_indices, flatten_lists(summaries["owners"]))

    repeated = np.flatnonzero(copies > 1)
    # Round up to a power of two so that a passage's anchors get the same salt count even when
    # their copy counts differ slightly.
    salt_counts = 2 ** np.ceil(
        np.log2(np.maximum(copies[repeated] / copies_per_shard, 1))
    )
    summary_offsets = lengths_to_offsets(
        pc.list_value_length(summaries["keys"]).to_numpy()
    )
    offsets = np.searchsorted(repeated, summary_offsets)
    bucket = np.int64(summaries["bucket"][0].as_py())
    columns = {
        "block": summaries["block"],
        "anchors": list_array(offsets, bucket << 32 | keys[repeated]),
        "owners": list_array(offsets, owners[key_indices[repeated]]),
        "salts": list_array(offsets, salt_counts.astype(np.int32)),
    }
    return pa.table(columns).filter(np.diff(offsets) > 0)


def _extract_candidate_pieces(block: _Block, repeated_anchors: pa.Table) -> pa.Table:
    """Merge adjacent runs of repeated anchors with the same shard key into pieces of text."""
    anchor_indices = pc.index_in(
        block.anchors, pa.array(flatten_lists(repeated_anchors["anchors"]), pa.int64())
    )
    runs = np.flatnonzero(anchor_indices.is_valid().to_numpy(zero_copy_only=False))
    anchor_indices = anchor_indices.drop_null().to_numpy()
    owners = flatten_lists(repeated_anchors["owners"])[anchor_indices].astype(np.int64)
    salt_counts = flatten_lists(repeated_anchors["salts"])[anchor_indices]
    shard_keys = mix64(owners << 32 | salt_counts + block.stretches[runs] % salt_counts)

    starts = block.starts[runs]
    ends = block.starts[runs] + block.windows[runs]
    is_piece_start = np.ones(len(runs), bool)
    is_piece_start[1:] = (shard_keys[1:] != shard_keys[:-1]) | (starts[1:] != ends[:-1])
    first_runs = np.flatnonzero(is_piece_start)
    last_runs = np.flatnonzero(np.roll(is_piece_start, -1))
    rows = block.row[runs[first_runs]]
    return pa.table(
        {
            "shard": (shard_keys[first_runs] % block.shards).view(np.int64),
            "doc": block.rows["doc"].take(rows),
            "text_hash": block.rows["text_hash"].take(rows),
            "start": block.start_in_text[runs[first_runs]],
            "salted": salt_counts[first_runs] > 1,
            "text": _slice_bytes(
                block.data, starts[first_runs], ends[last_runs] + block.length - 1
            ),
        }
    )


def _find_shard_duplicates(pieces: pa.Table, length: int) -> pa.Table:
    """Return a shard's duplicate spans, plus unresolved spans that may occur in other shards.

    Only unresolved spans include their text. Identical pieces are indexed once, and copies
    outside their earliest document are marked as duplicates in full.
    """
    encoded = pieces["text"].combine_chunks().dictionary_encode()
    content_ids = encoded.indices.to_numpy()
    doc_ids = pieces["doc"].to_numpy()
    min_doc_ids = np.full(len(encoded.dictionary), _MAX_DOC_ID)
    np.minimum.at(min_doc_ids, content_ids, doc_ids)

    data, offsets = flatten_binary(encoded.dictionary)
    text = np.insert(data.astype(np.uint16), offsets[1:], 256)
    offsets = offsets + np.arange(len(offsets))
    sizes = np.diff(offsets)
    doc_by_position = np.repeat(min_doc_ids, sizes)
    is_window = np.arange(len(text)) + length < np.repeat(offsets[1:], sizes)
    is_duplicate = _min_doc_per_window(text, doc_by_position, length) < doc_by_position

    def build_span_table(
        rows: np.ndarray, starts: np.ndarray, ends: np.ndarray, unresolved: bool
    ) -> pa.Table:
        shift = pieces["start"].to_numpy()[rows] - offsets[content_ids[rows]]
        table = pieces.select(_DOCUMENT_KEY_COLUMNS).take(rows)
        table = table.append_column("start", [starts + shift]).append_column(
            "end", [ends + shift]
        )
        if unresolved:
            return table.append_column(
                "text", _slice_bytes(text.astype(np.uint8), starts, ends)
            )
        return table.append_column("text", pa.nulls(len(rows), pa.binary()))

    def windows_to_spans(
        rows: np.ndarray, window_mask: np.ndarray, unresolved: bool
    ) -> pa.Table:
        starts, ends = find_true_runs(window_mask)
        run_offsets = np.searchsorted(starts, offsets)
        counts = np.diff(run_offsets)[content_ids[rows]]
        runs = expand_ranges(run_offsets[content_ids[rows]], counts)
        return build_span_table(
            np.repeat(rows, counts), starts[runs], ends[runs] + length - 1, unresolved
        )

    is_earliest = doc_ids == min_doc_ids[content_ids]
    duplicate_rows = np.flatnonzero(~is_earliest)
    salted_rows = np.flatnonzero(is_earliest & pieces["salted"].to_numpy())
    return pa.concat_tables(
        [
            build_span_table(
                duplicate_rows,
                offsets[content_ids[duplicate_rows]],
                offsets[content_ids[duplicate_rows] + 1] - 1,
                False,
            ),
            windows_to_spans(
                np.flatnonzero(is_earliest), is_window & is_duplicate, False
            ),
            windows_to_spans(salted_rows, is_window & ~is_duplicate, True),
        ]
    )


def _min_doc_per_window(
    text: np.ndarray, doc_ids: np.ndarray, length: int
) -> np.ndarray:
    """For each position, return the smallest document id with the same ``length``-symbol window."""
    suffixes = build_suffix_array(text, length)
    group_starts = np.flatnonzero(build_lcp_array(text[suffixes - 1], length) < length)
    group_minimums = np.minimum.reduceat(doc_ids[suffixes], group_starts)
    min_doc_ids = np.empty_like(doc_ids)
    min_doc_ids[suffixes] = np.repeat(
        group_minimums, np.diff(group_starts, append=len(text))
    )
    return min_doc_ids


def _slice_bytes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
    view = memoryview(data)
    joined = b"".join(
        [view[start:end] for start, end in zip(starts.tolist(), ends.tolist())]
    )
    return to_binary_array(
        lengths_to_offsets(ends - starts), np.frombuffer(joined, np.uint8)
    )


def _merged(spans: list[dict] | None) -> list[tuple[int, int]]:
    merged: list[tuple[int, int]] = []
    for start, end in sorted((span["start"], span["end"]) for span in spans or ()):
        if merged and start <= merged[-1][1]:
            merged[-1] = (merged[-1][0], max(merged[-1][1], end))
        else:
            merged.append((start, end))
    return merged


def _split_around_spans(text: bytes, removed: list[tuple[int, int]]) -> list[bytes]:
    boundaries = [0, *(offset for span in removed for offset in span), len(text)]
    return [text[start:end] for start, end in zip(boundaries[::2], boundaries[1::2])]


def _remove_byte_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
    removed = [_merged(doc_spans) for doc_spans in spans.to_pylist()]
    remaining = [
        b"".join(_split_around_spans(*row)) for row in zip(texts.to_pylist(), removed)
    ]
    columns = [pa.array(removed, _SPANS_TYPE), pa.array(remaining, pa.binary())]
    return pa.StructArray.from_arrays(columns, ["removed", "kept"])


def _remove_text_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
    rows = zip(texts.to_pylist(), spans.to_pylist())
    parts_by_doc = (
        _split_around_spans(text or b"", _merged(doc_spans)) for text, doc_spans in rows
    )
    remaining = [
        "".join(part.decode(errors="ignore") for part in parts)
        for parts in parts_by_doc
    ]
    return pa.array(remaining, pa.string())
