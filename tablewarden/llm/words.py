"""Tokenize text into 64-bit word hashes, ignoring case and punctuation."""

from __future__ import annotations

import sys
import unicodedata
from functools import cache

import numpy as np
import pyarrow as pa
import regex

from tablewarden.llm.batches import lengths_to_offsets, mix64, find_true_runs

_BASE = 0x9E3779B97F4A7C15
_INVERSE_BASE = pow(_BASE, -1, 2**64)

# Scripts written without spaces: Chinese, Japanese, Yi, and Southeast Asian scripts such as Thai.
_UNSPACED_SCRIPT_PATTERN = regex.compile(
    r"[\p{Han}\p{Hiragana}\p{Katakana}\p{Bopomofo}\p{Yi}\p{lb=CJ}\p{lb=SA}]"
)
_MARK_PATTERN = regex.compile(r"\p{M}")
_FIRST_MARK_CODE_POINT = 0x300


class RollingHash:
    """Karp-Rabin hashes of arbitrary spans of an integer sequence, computed from prefix sums."""

    def __init__(self, values: np.ndarray) -> None:
        size = len(values)
        self._sums = np.zeros(size + 1, np.uint64)
        np.cumsum(values.astype(np.uint64) * _powers(_BASE, size), out=self._sums[1:])
        self._shifts = _powers(_INVERSE_BASE, size + 1)

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Return a signed hash of each span's values, independent of the span's position."""
        polynomial = (self._sums[ends] - self._sums[starts]) * self._shifts[starts]
        return mix64(polynomial).view(np.int64)


class TokenizedTexts:
    """A batch of binary texts tokenized into words: lowercased runs of letters, marks and digits.

    ``starts`` and ``ends`` are code point offsets into the concatenated texts, where text i begins
    at ``text_starts[i]``. Its word indices range from ``offsets[i]`` to ``offsets[i + 1]``. With
    ``split_unspaced``, each character of an unspaced script forms a word with its combining marks.
    """

    def __init__(self, texts: pa.Array, split_unspaced: bool = False) -> None:
        decoded = [text.decode(errors="replace") + " " for text in texts.to_pylist()]
        case_folded = _case_folding_table()[
            np.frombuffer("".join(decoded).encode("utf-32-le"), "<u4")
        ]
        self.starts, self.ends = find_true_runs(case_folded != 0)
        if split_unspaced and len(boundaries := _find_unspaced_boundaries(case_folded)):
            self.starts = np.sort(np.concatenate((self.starts, boundaries)))
            self.ends = np.sort(np.concatenate((self.ends, boundaries)))
        self.text_starts = lengths_to_offsets(
            np.array([len(text) for text in decoded], np.int64)
        )
        self.offsets = np.searchsorted(self.starts, self.text_starts)
        self._letters = RollingHash(case_folded)

    def hashes(self) -> np.ndarray:
        return self._letters.of(self.starts, self.ends)

    def stems(self, prefix_length: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices and prefix hashes of words longer than ``prefix_length``."""
        word_indices = np.flatnonzero(self.ends - self.starts > prefix_length)
        starts = self.starts[word_indices]
        return word_indices, self._letters.of(starts, starts + prefix_length)

    def text_of(self, words: np.ndarray) -> np.ndarray:
        """Map each word index in ``words`` to the index of the text that contains it."""
        return np.searchsorted(self.offsets, words, "right") - 1


def _find_unspaced_boundaries(case_folded: np.ndarray) -> np.ndarray:
    """Find the offsets within letter runs before and after each character of an unspaced script."""
    code_points = np.unique(case_folded[case_folded >= _FIRST_MARK_CODE_POINT]).tolist()
    unspaced, marks = (
        [p for p in code_points if pattern.match(chr(p))]
        for pattern in (_UNSPACED_SCRIPT_PATTERN, _MARK_PATTERN)
    )
    if not unspaced:
        return np.empty(0, np.intp)
    base_char_offsets = np.flatnonzero(~np.isin(case_folded, marks))
    is_unspaced = np.isin(case_folded[base_char_offsets], unspaced)
    boundaries = base_char_offsets[1:][is_unspaced[1:] | is_unspaced[:-1]]
    return boundaries[
        (case_folded[boundaries] != 0) & (case_folded[boundaries - 1] != 0)
    ]


def _powers(base: int, count: int) -> np.ndarray:
    return np.cumprod(np.full(count, base, np.uint64))


@cache
def _case_folding_table() -> np.ndarray:
    """Build a lookup table from code point to lowercase code point, or 0 for non-word characters."""
    characters = map(chr, range(sys.maxunicode + 1))
    case_folded = (
        ord(c.lower()[0]) if unicodedata.category(c)[0] in "LMN" else 0
        for c in characters
    )
    return np.fromiter(case_folded, np.uint32)
