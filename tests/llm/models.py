"""Simple, unoptimized reference implementations of the operators, shared across test modules."""

import math
from itertools import groupby

import numpy as np
import tiktoken
import xxhash


def build_tiktoken_encoder(vocabulary):
    kwargs = {"pat_str": vocabulary.pattern, "mergeable_ranks": vocabulary.ranks}
    return tiktoken.Encoding("test", special_tokens={}, **kwargs).encode_ordinary


def reference_simhash(text):
    words = (text or "").encode().lower().split()
    shingles = [words[i : i + 3] for i in range(max(len(words) - 2, bool(words)))]
    hashes = np.array(
        [xxhash.xxh64(b" ".join(s), seed=42).intdigest() for s in shingles], "u8"
    )
    fingerprint = sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )
    return fingerprint - (fingerprint >> 63 << 64)


def reference_duplicate_spans(rows, window_size):
    """Yield (doc_id, byte size, removed spans, retained bytes) per row by indexing all windows."""
    rows = [
        (doc_id, math.inf if doc_id is None else doc_id, (text or "").encode())
        for doc_id, text in rows
    ]
    first_seen = {}
    for doc_id, sort_key, data in sorted(rows, key=lambda row: row[1]):
        duplicate_mask = bytearray(len(data))
        for start in range(len(data) - window_size + 1):
            if (
                first_seen.setdefault(data[start : start + window_size], sort_key)
                < sort_key
            ):
                duplicate_mask[start : start + window_size] = b"\1" * window_size
        runs = [
            list(run)
            for is_duplicate, run in groupby(
                range(len(data)), duplicate_mask.__getitem__
            )
            if is_duplicate
        ]
        retained = bytes(
            byte for byte, is_duplicate in zip(data, duplicate_mask) if not is_duplicate
        )
        yield doc_id, len(data), tuple((run[0], run[-1] + 1) for run in runs), retained
