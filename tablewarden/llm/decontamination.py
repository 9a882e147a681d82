"""Detect documents that contain benchmark items, even if their passages are reordered.

A seed is the hash of ``min_match`` consecutive words. A single scan reduces each document to the
words covered by seeds that pass a fixed-size Bloom filter of the benchmark; no other word can be
part of a tile. These seeds are joined to the benchmark's seeds, so the benchmark can be any size,
and pairs that share enough seeds are scored with greedy string tiling. Boilerplate shared by many
items, such as a question template, is excluded from the join whenever it is too short to reach an
item's coverage threshold on its own.

An item with fewer than ``min_match`` words has a single seed, the hash of all its words. In scripts
written without spaces, each character counts as a word.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_max,
    col,
    collect_list,
    element_at,
    explode,
    expr,
    floor,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    posexplode,
    sequence,
    shiftright,
    size,
    sort_array,
    struct,
    transform,
)

from tablewarden.llm.batches import Batches, iter_chunks, list_array, map_batches
from tablewarden.llm.corpus import with_identity, identity, stored, utf8
from tablewarden.llm.tiling import find_greedy_tiles
from tablewarden.llm.words import RollingHash, TokenizedTexts
from tablewarden.operators.joins import lookup_join
from tablewarden.runtime.sizing import ensure_parallelism

MIN_MATCH = 5
MIN_COVERAGE = 0.5

# The Bloom filter has 2 ** 27 bits (16 MB). Each 32-bit half of a seed selects one bit to set.
_FILTER_BITS = 2**27
_FILTER_SHIFTS = (0, 32)

# Sentinel for words omitted from an excerpt, so that no tile spans the gap.
_GAP = 0

_SPANS_TYPE = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    min_match: int = MIN_MATCH,
    min_coverage: float = MIN_COVERAGE,
) -> DataFrame:
    """Find matching pairs of documents and ``benchmark`` items (``item_id``, ``text``).

    A pair matches when tiles of at least ``min_match`` words cover at least ``min_coverage`` of the
    item's words, ignoring case and punctuation. Returns ``doc_id``, ``item_id``, ``coverage`` and
    the ``tiles`` as code point ranges in the document, longest first. Duplicate input rows do not
    produce duplicate pairs. An item shorter than ``min_match`` matches wherever it appears in full,
    even if it is a single common word. Items with no words, including null texts, never match.
    """
    pairs = _find_contaminated_pairs(docs, benchmark, min_match, min_coverage)
    return pairs.select("identity.doc_id", "item_id", "coverage", "tiles")


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    min_match: int = MIN_MATCH,
    min_coverage: float = MIN_COVERAGE,
) -> DataFrame:
    """Return the rows of ``docs`` that ``find_contamination`` does not flag."""
    pairs = _find_contaminated_pairs(docs, benchmark, min_match, min_coverage)
    contaminated = stored(pairs.select("identity").distinct())
    return lookup_join(
        with_identity(docs), contaminated, ["identity"], "left_anti"
    ).select("row.*")


def _find_contaminated_pairs(
    docs: DataFrame, benchmark: DataFrame, min_match: int, min_coverage: float
) -> DataFrame:
    if min_match < 1 or not 0 < min_coverage <= 1:
        raise ValueError(
            "min_match must be positive, and min_coverage above 0 and at most 1"
        )
    texts = ensure_parallelism(docs.select("doc_id", "text")).select(
        identity(), utf8().alias("text")
    )
    identity_column = f"identity {texts.schema['identity'].dataType.simpleString()}"
    item_column = f"item_id {benchmark.schema['item_id'].dataType.simpleString()}"

    items = map_batches(
        benchmark.select("item_id", utf8().alias("text")).distinct(),
        partial(_tokenize_items, min_match=min_match),
        f"{item_column}, item_words array<long>, item_seeds array<long>",
    )
    items = stored(items.withColumn("item", monotonically_increasing_id()))
    length = size("item_words").alias("length")
    item_seeds = items.select(
        "item", length, posexplode("item_seeds").alias("place", "seed")
    )
    seed_widths = items.select(least(size("item_words"), lit(min_match))).distinct()
    widths = sorted(width for (width,) in seed_widths.collect() if width) or [min_match]
    excerpts = map_batches(
        texts,
        partial(
            _extract_excerpts,
            widths=widths,
            seed_filter=_build_bloom_filter(item_seeds),
        ),
        f"{identity_column}, seeds array<long>, words array<long>,"
        " starts array<long>, ends array<long>",
    )
    excerpts = stored(excerpts.distinct())

    seeds = excerpts.select("identity", explode(array_distinct("seeds")).alias("seed"))
    matches = seeds.join(
        select_candidate_seeds(item_seeds, min_match, min_coverage), "seed"
    )
    matches = matches.groupBy("identity", "item", "length", "stock_words").count()
    max_coverage = (col("stock_words") + col("count") * min_match) / col("length")
    candidates = stored(
        matches.filter(max_coverage >= min_coverage).select("identity", "item")
    )
    pairs = lookup_join(candidates, items.drop("item_seeds"), ["item"])
    pairs = lookup_join(
        pairs, excerpts.drop("seeds"), ["identity"], keys_from=candidates
    )
    tiled = map_batches(
        pairs.select("identity", "item_id", "item_words", "words", "starts", "ends"),
        partial(_tile_pairs, min_match=min_match),
        f"{identity_column}, {item_column}, coverage double,"
        " tiles array<struct<start long, end long>>",
    )
    return tiled.filter(col("coverage") >= min_coverage)


def select_candidate_seeds(
    item_seeds: DataFrame, min_match: int, min_coverage: float
) -> DataFrame:
    """Select seeds per ``item`` such that any document reaching ``min_coverage`` has one of them.

    ``item_seeds`` holds the ``seed`` at each position (``place``) of an item of ``length`` words.
    The benchmark's most frequent seeds are dropped as long as the words they cover
    (``stock_words``) stay below the coverage threshold. This loses no matching pairs and avoids
    generating candidates from boilerplate alone.
    """
    repeated_seeds = stored(item_seeds.groupBy("seed").count().filter(col("count") > 1))
    seed_counts = lookup_join(item_seeds, repeated_seeds, ["seed"], "left").fillna(
        {"count": 1}
    )
    sorted_seeds = sort_array(collect_list(struct("place", "seed", "count")))
    items = seed_counts.groupBy("item", "length").agg(sorted_seeds.alias("seeds"))

    def get_max_seed_count(pos: Column) -> Column:
        start = greatest(pos - min_match + 1, lit(1))
        width = least(pos, lit(min_match))
        return array_max(F.slice("seeds", start, width)["count"])

    max_counts = transform(sequence(lit(1), "length"), get_max_seed_count)
    min_words = greatest(floor(col("length") * min_coverage).cast("int"), lit(1))
    items = items.withColumn("by_word", sort_array(max_counts, asc=False))
    items = items.withColumn("cutoff", element_at("by_word", min_words))
    boilerplate_len = size(F.filter("by_word", lambda count: count > col("cutoff")))
    rare_seeds = F.filter("seeds", lambda seed: seed["count"] <= col("cutoff"))["seed"]
    items = items.select(
        "item", "length", boilerplate_len.alias("stock_words"), rare_seeds.alias("seed")
    )
    return items.withColumn("seed", explode("seed"))


def _build_bloom_filter(seeds: DataFrame) -> Broadcast:
    hashes = [
        shiftright("seed", shift).bitwiseAND(_FILTER_BITS - 1)
        for shift in _FILTER_SHIFTS
    ]
    bits = seeds.select(explode(array(*hashes)).alias("bit"))
    cells = bits.groupBy(shiftright("bit", 6).alias("cell"))
    cell_masks = cells.agg(
        expr("bit_or(shiftleft(1L, int(bit & 63))) AS bits")
    ).toArrow()
    bitmap = np.zeros(_FILTER_BITS // 64, np.int64)
    bitmap[cell_masks["cell"].to_numpy()] = cell_masks["bits"].to_numpy()
    return seeds.sparkSession.sparkContext.broadcast(bitmap)


def _probe_bloom_filter(
    words: TokenizedTexts, rolling_hash: RollingHash, width: int, bitmap: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and hash of each ``width``-word n-gram that passes the filter."""
    starts = np.arange(max(len(words.starts) - width + 1, 0))
    seeds = rolling_hash.of(starts, starts + width)
    for shift in _FILTER_SHIFTS:
        bit = seeds[starts] >> shift & _FILTER_BITS - 1
        starts = starts[bitmap[bit >> 6] >> (bit & 63) & 1 == 1]
    starts = starts[words.text_of(starts) == words.text_of(starts + width - 1)]
    return starts, seeds[starts]


def _tokenize_items(batches: Batches, min_match: int) -> Batches:
    for batch in iter_chunks(batches):
        words = TokenizedTexts(batch["text"], split_unspaced=True)
        hashes = words.hashes()
        lengths = np.diff(words.offsets)
        ends = np.arange(len(hashes)) + np.repeat(
            np.minimum(lengths, min_match), lengths
        )
        starts = np.flatnonzero(ends <= np.repeat(words.offsets[1:], lengths))
        seeds = RollingHash(hashes).of(starts, ends[starts])
        yield pa.record_batch(
            {
                "item_id": batch["item_id"],
                "item_words": list_array(words.offsets, hashes),
                "item_seeds": list_array(np.searchsorted(starts, words.offsets), seeds),
            }
        )


def _extract_excerpts(
    batches: Batches, widths: Sequence[int], seed_filter: Broadcast
) -> Batches:
    for batch in iter_chunks(batches):
        words = TokenizedTexts(batch["text"], split_unspaced=True)
        hashes = words.hashes()
        rolling_hash = RollingHash(hashes)
        covered = np.zeros(len(hashes), bool)
        hits = []
        for width in widths:
            seed_starts, seeds = _probe_bloom_filter(
                words, rolling_hash, width, seed_filter.value
            )
            covered[seed_starts[:, None] + np.arange(width)] = True
            hits.append((seed_starts, seeds))
        seed_starts, seeds = map(np.concatenate, zip(*hits))
        order = np.argsort(seed_starts, kind="stable")

        # Never start with a gap, so duplicate rows give equal excerpts regardless of the prior row.
        prev_covered = np.append(False, covered)
        prev_covered[words.offsets] = False
        word_idx = np.flatnonzero(covered | prev_covered[:-1])
        word_offsets = np.searchsorted(word_idx, words.offsets)
        seed_offsets = np.searchsorted(seed_starts[order], words.offsets)
        text_starts = words.text_starts[words.text_of(word_idx)]
        excerpts = {
            "identity": batch["identity"],
            "seeds": list_array(seed_offsets, seeds[order]),
            "words": list_array(
                word_offsets, np.where(covered[word_idx], hashes[word_idx], _GAP)
            ),
            "starts": list_array(word_offsets, words.starts[word_idx] - text_starts),
            "ends": list_array(word_offsets, words.ends[word_idx] - text_starts),
        }
        yield pa.record_batch(excerpts).filter(np.diff(seed_offsets) > 0)


def _tile_pairs(batches: Batches, min_match: int) -> Batches:
    for batch in batches:
        coverages, spans = [], []
        for pair in zip(
            batch["item_words"], batch["words"], batch["starts"], batch["ends"]
        ):
            item, excerpt, starts, ends = (column.values.to_numpy() for column in pair)
            tiles = find_greedy_tiles(item, excerpt, min(min_match, len(item)))
            coverages.append(sum(tile.length for tile in tiles) / len(item))
            spans.append(
                [(starts[pos], ends[pos + length - 1]) for _, pos, length in tiles]
            )
        tiled = batch.select(["identity", "item_id"])
        tiled = tiled.append_column("coverage", pa.array(coverages, pa.float64()))
        yield tiled.append_column("tiles", pa.array(spans, _SPANS_TYPE))
