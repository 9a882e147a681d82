"""BPE merging with a bucket queue keyed by merge rank.

Tokens from many pre-tokens share one linked list, indexed by starting byte position. Each bucket
holds the positions whose token merges with the next at that rank, and a hierarchical bitmap finds
the lowest non-empty bucket. The input is never rescanned, so a 1 MB pre-token costs no more than
short pre-tokens of the same total length.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator, Mapping

import numpy as np

from tablewarden.llm.batches import find_run_starts

# Sentinel for the rank of an unmergeable pair and the ID at a position where no token starts.
NO_RANK = 2**31 - 1


class RankQueue:
    """Bucket queue of positions by rank, with a three-level bitmap tracking non-empty buckets."""

    def __init__(self) -> None:
        self._buckets: dict[int, list[np.ndarray]] = defaultdict(list)
        self._leaves: dict[int, int] = defaultdict(int)
        self._branches: dict[int, int] = defaultdict(int)
        self._root = 0

    def push(self, ranks: np.ndarray, positions: np.ndarray) -> None:
        """Add each position to the bucket for its rank, skipping ``NO_RANK``."""
        order = np.argsort(ranks)
        ranks, positions = ranks[order], positions[order]
        starts = find_run_starts(ranks).tolist()
        for rank, start, end in zip(
            ranks[starts].tolist(), starts, [*starts[1:], None]
        ):
            if rank == NO_RANK:
                break
            if rank not in self._buckets:
                self._leaves[rank >> 6] |= 1 << (rank & 63)
                self._branches[rank >> 12] |= 1 << (rank >> 6 & 63)
                self._root |= 1 << (rank >> 12)
            self._buckets[rank].append(positions[start:end])

    def drain(self) -> Iterator[tuple[int, np.ndarray]]:
        """Pop the lowest rank and its sorted positions until empty. Allows pushes while iterating."""
        while self._root:
            branch = _lowest_set_bit(self._root)
            leaf = branch << 6 | _lowest_set_bit(self._branches[branch])
            rank = leaf << 6 | _lowest_set_bit(self._leaves[leaf])
            self._leaves[leaf] ^= 1 << (rank & 63)
            if not self._leaves[leaf]:
                self._branches[branch] ^= 1 << (leaf & 63)
                if not self._branches[branch]:
                    self._root ^= 1 << branch
            yield rank, np.sort(np.concatenate(self._buckets.pop(rank)))


class MergeTable:
    """Lookup tables for single-byte token IDs and the rank of every mergeable token pair."""

    def __init__(self, ranks: Mapping[bytes, int]) -> None:
        self.byte_ids = np.array(
            [ranks[bytes([byte])] for byte in range(256)], np.int32
        )
        pair_ranks = {
            ranks[token[:split]] << 32 | ranks[token[split:]]: rank
            for token, rank in ranks.items()
            for split in range(1, len(token))
            if token[:split] in ranks and token[split:] in ranks
        }
        keys, merge_ranks = zip(
            *sorted(pair_ranks.items()), (NO_RANK << 32 | NO_RANK, NO_RANK)
        )
        self._keys = np.array(keys)
        self._ranks = np.array(merge_ranks, np.int32)

    def rank_of(self, left: np.ndarray | int, right: np.ndarray | int) -> np.ndarray:
        keys = np.int64(left) << 32 | right
        indices = self._keys.searchsorted(keys)
        return np.where(self._keys[indices] == keys, self._ranks[indices], NO_RANK)


def merge(table: MergeTable, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Merge the pre-tokens delimited by ``offsets`` and return the token ID starting at each byte.

    Equivalent to repeatedly merging the leftmost lowest-ranked pair in each pre-token. Queue
    entries whose rank no longer matches ``pending_ranks`` at their position are stale and skipped.
    """
    ids = np.insert(table.byte_ids[data], offsets, NO_RANK)
    separators = offsets + np.arange(len(offsets))
    positions = np.arange(len(ids), dtype=np.int32)
    next_pos, prev_pos = positions + 1, positions - 1
    pending_ranks = table.rank_of(ids, np.roll(ids, -1))
    queue = RankQueue()
    queue.push(pending_ranks, positions)

    for rank, entries in queue.drain():
        if not len(entries := entries[pending_ranks[entries] == rank]):
            continue
        merge_pos = _drop_overlapping_pairs(entries, next_pos)
        left_pos = prev_pos[merge_pos]
        right_pos = next_pos[next_pos[merge_pos]]
        left_ids = ids[left_pos]
        adjacent = np.flatnonzero(right_pos[:-1] == merge_pos[1:])
        left_pos[adjacent + 1], left_ids[adjacent + 1] = merge_pos[adjacent], rank
        left_ranks = table.rank_of(left_ids, rank)
        right_ranks = table.rank_of(rank, ids[right_pos])

        # A merge can create a lower-ranked pair, so defer the remaining merges in that pre-token.
        if (creates_lower_rank := np.minimum(left_ranks, right_ranks) < rank).any():
            is_ready = _mask_through_first_flag(
                creates_lower_rank, separators.searchsorted(merge_pos)
            )
            merge_pos = merge_pos[is_ready]
            left_pos = left_pos[is_ready]
            right_pos = right_pos[is_ready]
            left_ranks = left_ranks[is_ready]
            right_ranks = right_ranks[is_ready]
            queue.push(pending_ranks[entries], entries)

        ids[next_pos[merge_pos]] = pending_ranks[next_pos[merge_pos]] = NO_RANK
        ids[merge_pos], next_pos[merge_pos], prev_pos[right_pos] = (
            rank,
            right_pos,
            merge_pos,
        )
        pending_ranks[merge_pos] = right_ranks
        pending_ranks[left_pos] = left_ranks
        queue.push(
            np.concatenate((right_ranks, left_ranks)),
            np.concatenate((merge_pos, left_pos)),
        )
    return np.delete(ids, separators)


def _lowest_set_bit(bitmap: int) -> int:
    return (bitmap & -bitmap).bit_length() - 1


def _drop_overlapping_pairs(entries: np.ndarray, next_pos: np.ndarray) -> np.ndarray:
    """Keep every other pair, from the left, in runs that share tokens (e.g. a repeated letter)."""
    overlaps = next_pos[entries[:-1]] == entries[1:]
    if not overlaps.any():
        return entries
    indices = np.arange(len(entries))
    run_starts = np.maximum.accumulate(np.where(np.append(False, overlaps), 0, indices))
    return entries[(indices - run_starts) % 2 == 0]


def _mask_through_first_flag(flags: np.ndarray, group_ids: np.ndarray) -> np.ndarray:
    """Return a mask selecting each group's elements up to and including the first flagged one.

    ``group_ids`` must be positive and sorted in ascending order.
    """
    last_flagged_group = np.maximum.accumulate(np.where(flags, group_ids, 0))
    return np.append(0, last_flagged_group[:-1]) != group_ids
