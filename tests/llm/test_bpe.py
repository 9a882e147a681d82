import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from tablewarden.llm.bpe import Tokenizer, Vocabulary
from tablewarden.llm.rank_queue import NO_RANK, RankQueue
from tests.llm.corpora import binary, documents, make_edge_case_rows, generate_text
from tests.llm.models import build_tiktoken_encoder
from tests.support import to_multiset

SINGLE_BYTES = [bytes([byte]) for byte in range(256)]


def test_rank_queue_drains_by_rank_then_position():
    rng, queue = random.Random(1), RankQueue()
    entries = [
        (rng.randrange(300_000) // 70 * 70, rng.randrange(9)) for _ in range(5000)
    ]
    for batch in (entries[:100], [(NO_RANK, 0)], entries[100:]):
        queue.push(*np.transpose(batch))
    assert [(rank, pos) for rank, bucket in queue.drain() for pos in bucket] == sorted(
        entries
    )
    assert not list(queue.drain())


@settings(deadline=None, database=None, max_examples=300)
@given(
    st.text(
        st.characters(exclude_categories=["Cs", "Cn"])
        | st.sampled_from(" \n\x1c\x85'st1")
    )
)
def test_encoding_matches_tiktoken_and_round_trips(vocabulary, expected_ids, text):
    ids = vocabulary.encode(binary(text))
    assert ids.to_pylist() == [expected_ids(text)]
    assert vocabulary.decode(ids) == binary(text)


@pytest.mark.parametrize(
    "unit", ["a", " ", "=-", "語", generate_text(1, 500).replace(" ", "")], ids=len
)
def test_long_pre_tokens_match_tiktoken(vocabulary, expected_ids, unit):
    text = unit * (30_000 // len(unit))
    assert vocabulary.encode(binary(text)).to_pylist() == [expected_ids(text)]


@pytest.mark.parametrize("seed", range(20))
def test_merge_can_enable_lower_rank_merge(seed):
    rng = random.Random(seed)
    tokens = dict.fromkeys(
        bytes(rng.choices(b"ab", k=rng.randint(2, 5))) for _ in range(40)
    )
    random_vocab = Vocabulary(
        {token: rank for rank, token in enumerate([*SINGLE_BYTES, *tokens])}
    )
    texts = ["".join(rng.choices("ab", k=length)) for length in range(80)]
    assert random_vocab.encode(binary(*texts)).to_pylist() == [
        *map(build_tiktoken_encoder(random_vocab), texts)
    ]


def test_rejects_unknown_ids_and_incomplete_vocabulary(vocabulary):
    assert vocabulary.decode(pa.array([None, []], pa.list_(pa.int32()))) == binary(
        "", ""
    )
    with pytest.raises(IndexError):
        vocabulary.decode(pa.array([[10**6]]))
    with pytest.raises(ValueError, match="256 bytes"):
        Vocabulary({b"a": 0})


def test_tokenizer_round_trips_every_row(spark, vocabulary, expected_ids):
    rows = [*make_edge_case_rows(), (99, "<|endoftext|>")]
    tokenizer = Tokenizer(spark, vocabulary)
    encoded_df = tokenizer.encode(documents(spark, rows))
    actual = encoded_df.withColumn("decoded", tokenizer.decode(col("ids"))).collect()
    assert to_multiset(
        (doc_id, tuple(ids), bytes(data)) for doc_id, ids, data in actual
    ) == to_multiset(
        (doc_id, tuple(expected_ids(text or "")), (text or "").encode())
        for doc_id, text in rows
    )
