"""Build a longest common prefix (LCP) array from a Burrows-Wheeler transform (BWT).

Implements the breadth-first interval expansion of Beller, Gog, Ohlebusch and Schnattinger (2013),
capped at a maximum length. The text is treated as cyclic, so it should end with a separator.
"""

from __future__ import annotations

import numpy as np

from tablewarden.llm.batches import expand_ranges, find_run_starts


def build_suffix_array(text: np.ndarray, depth: int) -> np.ndarray:
    """Return the suffix positions of ``text``, sorted by at least their first ``depth`` symbols.

    This ordering is sufficient for backward search of strings up to that length. Each pass packs
    as many ranks from the previous pass as fit into a 64-bit sort key.
    """
    ranks = (np.cumsum(np.bincount(text) > 0) - 1)[text]
    sorted_depth = 1
    while True:
        rank_bits = max(int(ranks.max()).bit_length(), 1)
        ranks_per_key = 63 // rank_bits
        keys = ranks.copy()
        for i in range(1, ranks_per_key):
            keys <<= rank_bits
            keys |= np.roll(ranks, -i * sorted_depth)
        suffixes = np.argsort(keys)
        sorted_depth = sorted_depth * ranks_per_key
        if sorted_depth >= depth:
            return suffixes
        keys = keys[suffixes]
        ranks[suffixes] = np.cumsum(np.diff(keys, prepend=keys[0]) != 0)


def build_lcp_array(bwt: np.ndarray, max_lcp: int) -> np.ndarray:
    """Return the LCP length of each BWT row and the previous row, capped at ``max_lcp``.

    Rows that share a prefix form an interval, and prepending a symbol (LF mapping) maps it to
    another interval. If the first interval to end at a row has a prefix of n + 1 symbols, that
    row's LCP is n. Only those intervals are extended further, so values are assigned in increasing
    order, and rows still unassigned at ``max_lcp`` have an LCP of at least that length.
    """
    size = len(bwt)
    sorted_rows = np.argsort(bwt, kind="stable").astype(np.int32)
    lf_mapping = np.empty(size, np.int32)
    lf_mapping[sorted_rows] = np.arange(size, dtype=np.int32)

    # A symbol's previous and next occurrences identify its first and last row within an interval.
    symbol_starts = find_run_starts(bwt[sorted_rows])
    prev_rows = np.roll(sorted_rows, 1)
    next_rows = np.roll(sorted_rows, -1)
    prev_rows[symbol_starts], next_rows[symbol_starts - 1] = -1, size
    prev_rows = prev_rows[lf_mapping]
    next_rows = next_rows[lf_mapping]

    lcp = np.full(size + 1, max_lcp, np.min_scalar_type(max_lcp))
    lcp[[0, size]] = 0
    starts = np.zeros(1, np.int32)
    ends = np.full(1, size, np.int32)
    for length in range(max_lcp):
        widths = ends - starts
        rows = expand_ranges(starts, widths)
        first_rows = rows[prev_rows[rows] < np.repeat(starts, widths)]
        last_rows = rows[next_rows[rows] >= np.repeat(ends, widths)]
        # Intervals for one prefix length are disjoint, so sorting pairs each start with its end.
        starts = np.sort(lf_mapping[first_rows])
        ends = np.sort(lf_mapping[last_rows]) + 1
        unassigned = lcp[ends] == max_lcp
        starts = starts[unassigned]
        ends = ends[unassigned]
        lcp[ends] = length
    return lcp[:size]
