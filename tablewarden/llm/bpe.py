"""Byte-level BPE: encode texts to token ids and decode ids back to bytes.

Texts are pre-tokenized with a regex, and each pre-token is merged independently, lowest rank first
with ties broken left to right. The distinct pre-tokens in a batch share a single rank queue.
"""

from __future__ import annotations

import base64
from functools import cached_property, partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf

from tablewarden.llm.batches import (
    to_binary_array,
    make_chunked_udf,
    flatten_binary,
    list_array,
    lengths_to_offsets,
    prepare_workers,
)
from tablewarden.llm.corpus import utf8
from tablewarden.llm.rank_queue import NO_RANK, MergeTable, merge
from tablewarden.runtime.sizing import ensure_parallelism

# Matches contractions, letter/digit/punctuation runs with an optional leading space, or whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

MAX_VOCABULARY_BYTES = 64 * 2**20

# Each rank costs one iteration regardless of its pair count, so use larger chunks than elsewhere.
_CHUNK_BYTES = 2**24

_PIECES_TYPE = pa.list_(pa.string())


class Vocabulary:
    """Token ranks and the pre-tokenization pattern. A token's rank is also its id."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN) -> None:
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError(
                "a byte-level vocabulary needs a token for each of the 256 bytes"
            )
        self.ranks, self.pattern = ranks, pattern

    @classmethod
    def read(cls, path: str, pattern: str = SPLIT_PATTERN) -> Vocabulary:
        """Read a local ``.tiktoken`` file with one Base64-encoded token and its rank per line."""
        with open(path, "rb") as file:
            entries = [line.split() for line in file if line.strip()]
        return cls(
            {base64.b64decode(token): int(rank) for token, rank in entries}, pattern
        )

    def encode(self, texts: pa.Array) -> pa.Array:
        """Encode each binary text as a list of token ids, replacing invalid UTF-8 with U+FFFD."""
        split = partial(regex.compile(self.pattern).findall, concurrent=False)
        decoded = (text.decode(errors="replace") for text in texts.to_pylist())
        pieces = pa.concat_arrays(
            [pa.array([split(text)], _PIECES_TYPE) for text in decoded]
        )
        distinct = pieces.flatten().dictionary_encode()
        piece_ids = self._piece_ids(distinct.dictionary.cast(pa.binary())).take(
            distinct.indices
        )
        return list_array(piece_ids.offsets.take(pieces.offsets), piece_ids.values)

    def decode(self, id_lists: pa.Array) -> pa.Array:
        """Decode each id list to bytes (empty for a null list). Unknown ids raise an error."""
        tokens = self._tokens.take(id_lists.flatten())
        if tokens.null_count:
            raise IndexError("an id is null or has no token")
        data, token_offsets = flatten_binary(tokens)
        lengths = pc.list_value_length(id_lists).fill_null(0).to_numpy()
        return to_binary_array(token_offsets[lengths_to_offsets(lengths)], data)

    def _piece_ids(self, pieces: pa.Array) -> pa.ListArray:
        """Encode pre-tokens. An exact vocabulary match is one token even if no merges reach it."""
        data, offsets = flatten_binary(pieces)
        ids = merge(self._merges, data, offsets)
        exact_ids = pc.index_in(pieces, self._tokens).fill_null(NO_RANK).to_numpy()
        ids[np.repeat(exact_ids != NO_RANK, np.diff(offsets))] = NO_RANK
        ids[offsets[:-1][exact_ids != NO_RANK]] = exact_ids[exact_ids != NO_RANK]
        starts = np.flatnonzero(ids != NO_RANK)
        return list_array(starts.searchsorted(offsets), ids[starts])

    def __reduce__(self) -> tuple:
        return Vocabulary, (self.ranks, self.pattern)

    @cached_property
    def _merges(self) -> MergeTable:
        return MergeTable(self.ranks)

    @cached_property
    def _tokens(self) -> pa.Array:
        by_id = {rank: token for token, rank in self.ranks.items()}
        return pa.array(
            [by_id.get(rank) for rank in range(max(by_id) + 1)], pa.binary()
        )


class Tokenizer:
    """Encode and decode columns with a broadcast vocabulary of at most ``MAX_VOCABULARY_BYTES``."""

    def __init__(self, spark: SparkSession, vocabulary: Vocabulary) -> None:
        if sum(len(token) + 8 for token in vocabulary.ranks) > MAX_VOCABULARY_BYTES:
            raise ValueError("the vocabulary is too large to broadcast")
        prepare_workers(spark)
        self.vocabulary = spark.sparkContext.broadcast(vocabulary)

    def encode(self, docs: DataFrame) -> DataFrame:
        """Return each document's ``doc_id`` and token ``ids``, without special tokens.

        Null or empty text produces an empty list.
        """
        vocab_bc = self.vocabulary
        encode_udf = make_chunked_udf(
            docs.sparkSession,
            lambda texts: vocab_bc.value.encode(texts),
            "array<int>",
            _CHUNK_BYTES,
        )
        return ensure_parallelism(docs.select("doc_id", "text")).select(
            "doc_id", encode_udf(utf8()).alias("ids")
        )

    def decode(self, ids: Column) -> Column:
        """Decode lists of token ids to bytes. A complete text round-trips to its UTF-8 bytes."""
        vocab_bc = self.vocabulary
        return arrow_udf(lambda id_lists: vocab_bc.value.decode(id_lists), "binary")(
            ids
        )
