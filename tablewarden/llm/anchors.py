"""Minimizer sampling of substrings, such that identical windows always select the same anchor.

A window is any ``length`` consecutive bytes of one text. Its anchor is a substring a little over
half as long, positioned by the window's smallest short n-gram: the mod-minimizer of Groot
Koerkamp and Pibiri (2024). Adjacent windows usually share an anchor, so 50-byte windows yield one
anchor per 15 bytes.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from tablewarden.llm.batches import (
    expand_ranges,
    find_run_starts,
    mix64,
    sliding_uint64,
)

MAX_LENGTH = 2**15

# A position within a chunk is packed into the low 16 bits of a sort key.
_BYTES_PER_PASS = 2**16
_NO_ANCHOR = np.uint32(2**32 - 1)


class AnchorRuns(NamedTuple):
    """Runs of consecutive windows sharing an anchor: anchor hash, start offset and window count."""

    hashes: np.ndarray
    starts: np.ndarray
    windows: np.ndarray


def max_anchor_positions(length: int) -> int:
    """Return the position count that minimizes anchor density, giving 7- or 8-byte n-grams."""
    return max((length - 6) // 2, 1)


def find_anchor_runs(
    data: np.ndarray, offsets: np.ndarray, length: int, num_positions: int
) -> AnchorRuns:
    """Group all windows of the texts in ``data``, delimited by ``offsets``, into anchor runs.

    An anchor can start at any of the first ``num_positions`` bytes of its window. If
    ``num_positions`` is 1, the anchor is the whole window.
    """
    stride = _BYTES_PER_PASS - length + 1
    text_ends = np.unique(offsets)
    chunk_runs = [
        AnchorRuns(np.empty(0, np.uint64), np.empty(0, np.int64), np.empty(0, np.int64))
    ]
    for chunk_start in range(0, len(data) - length + 1, stride):
        chunk = data[chunk_start : chunk_start + _BYTES_PER_PASS]
        low, high = np.searchsorted(
            text_ends, [chunk_start + 1, chunk_start + len(chunk)]
        )
        runs = _find_runs_in_chunk(
            chunk, text_ends[low:high] - chunk_start, length, num_positions
        )
        chunk_runs.append(runs._replace(starts=runs.starts + chunk_start))
    return AnchorRuns(*map(np.concatenate, zip(*chunk_runs)))


def _find_runs_in_chunk(
    data: np.ndarray, text_ends: np.ndarray, length: int, num_positions: int
) -> AnchorRuns:
    words = sliding_uint64(data)
    anchors = _anchor_positions(words, length, num_positions)
    cross_boundary_starts = np.maximum(text_ends - length + 1, 0)
    anchors[
        expand_ranges(
            cross_boundary_starts,
            np.minimum(text_ends, len(anchors)) - cross_boundary_starts,
        )
    ] = _NO_ANCHOR

    starts = find_run_starts(anchors)
    has_anchor = anchors[starts] != _NO_ANCHOR
    hashes = np.zeros(len(starts), np.uint64)
    hashes[has_anchor] = (
        _hash_strings(words, anchors[starts[has_anchor]], length - num_positions + 1)
        | 1
    )

    # Periodic text repeats the same anchor at successive positions; merge those into one run.
    run_indices = find_run_starts(hashes)
    window_counts = np.diff(starts[run_indices], append=len(anchors))
    return AnchorRuns(
        *(
            array[has_anchor[run_indices]]
            for array in (hashes[run_indices], starts[run_indices], window_counts)
        )
    )


def _anchor_positions(words: np.ndarray, length: int, num_positions: int) -> np.ndarray:
    """Return the start of each window's anchor. A window has ``2 * num_positions`` n-grams."""
    ngram_bytes = length - 2 * num_positions + 1
    ngrams = words[: len(words) - ngram_bytes + 1] << np.uint64(
        8 * max(8 - ngram_bytes, 0)
    )
    positions = np.arange(len(ngrams), dtype=np.uint32)
    ngram_hashes = (ngrams * np.uint64(0x9E3779B97F4A7C15) >> 48).astype(np.uint32)
    minimizers = ngram_hashes << 16 | positions
    span = 1
    while span < 2 * num_positions:
        shift = min(span, 2 * num_positions - span)
        minimizers = np.minimum(minimizers[:-shift], minimizers[shift:])
        span = span + shift
    minimizers &= 0xFFFF
    return minimizers - (
        minimizers - positions[: len(minimizers)] >= num_positions
    ) * np.uint32(num_positions)


def _hash_strings(words: np.ndarray, starts: np.ndarray, size: int) -> np.ndarray:
    hashes = np.zeros(len(starts), np.uint64)
    for offset in range(0, size, 8):
        excess_bits = 8 * max(offset + 8 - size, 0)
        hashes = mix64(hashes ^ words[starts + offset] << np.uint64(excess_bits))
    return hashes
