"""Greedy string tiling with running Karp-Rabin matching (Wise, 1993)."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from heapq import heapify, heappop, heappush
from typing import NamedTuple

import numpy as np

from tablewarden.llm.batches import lengths_to_offsets, find_true_runs
from tablewarden.llm.words import RollingHash


class Tile(NamedTuple):
    """A run of matching tokens, with its start offsets in the pattern and the text."""

    in_pattern: int
    in_text: int
    length: int


class _TokenSequence:
    """A token sequence with a ``free`` mask of the tokens not yet marked by a tile."""

    def __init__(self, tokens: np.ndarray) -> None:
        self.tokens = tokens
        # The trailing False is a sentinel. It is also index -1, so it stops matches at both ends.
        self.free = np.append(np.ones(len(tokens), bool), False)
        self._hash = RollingHash(tokens)

    def free_windows(self, length: int) -> Iterator[tuple[int, int]]:
        """Return the start offset and hash of every window of ``length`` unmarked tokens."""
        free_prefix_sums = lengths_to_offsets(self.free)
        starts = np.flatnonzero(
            free_prefix_sums[length:] - free_prefix_sums[:-length] == length
        )
        return zip(starts.tolist(), self._hash.of(starts, starts + length).tolist())


def find_greedy_tiles(
    pattern: np.ndarray, text: np.ndarray, min_match: int
) -> list[Tile]:
    """Repeatedly tile the longest match of unmarked tokens, down to ``min_match`` tokens.

    Ties are broken by the earliest position in the pattern, then in the text. Tiles never
    overlap in either sequence and may appear in any order.
    """
    sequences = (_TokenSequence(pattern), _TokenSequence(text))
    tiles = []
    search_length = max(len(pattern), min_match)
    while True:
        tiles += _mark_longest_first(*sequences, search_length)
        if search_length == min_match or sequences[0].free.sum() < min_match:
            return tiles
        search_length = max(search_length // 2, min_match)


def _mark_longest_first(
    pattern: _TokenSequence, text: _TokenSequence, search_length: int
) -> Iterator[Tile]:
    queue = [
        (-length, p, t)
        for p, t, length in _find_maximal_matches(pattern, text, search_length)
    ]
    heapify(queue)
    while queue and pattern.free.any():
        negated_length, p, t = heappop(queue)
        pattern_slice = slice(p, p - negated_length)
        text_slice = slice(t, t - negated_length)
        match_mask = pattern.free[pattern_slice] & text.free[text_slice]
        match_mask &= pattern.tokens[pattern_slice] == text.tokens[text_slice]
        if match_mask.all():
            pattern.free[pattern_slice] = text.free[text_slice] = False
            yield Tile(p, t, -negated_length)
            continue
        for start, end in np.transpose(find_true_runs(match_mask)).tolist():
            if end - start >= search_length:
                heappush(queue, (start - end, p + start, t + start))


def _find_maximal_matches(
    pattern: _TokenSequence, text: _TokenSequence, search_length: int
) -> Iterator[Tile]:
    """Yield window pairs with equal hashes, each extended while unmarked tokens match."""

    def is_unmarked_match(p: int, t: int) -> bool:
        return pattern.free[p] and text.free[t] and pattern.tokens[p] == text.tokens[t]

    starts_by_hash = defaultdict(list)
    for p, window_hash in pattern.free_windows(search_length):
        starts_by_hash[window_hash].append(p)
    for t, window_hash in text.free_windows(search_length):
        for p in starts_by_hash.get(window_hash, ()):
            if not is_unmarked_match(p - 1, t - 1):
                length = search_length
                while is_unmarked_match(p + length, t + length):
                    length += 1
                yield Tile(p, t, length)
