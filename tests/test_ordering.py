"""Tests for order-dependent operations on groups that span many partitions."""

import random

import pytest
from pyspark.sql.functions import col, when

from tablewarden.company import COMPANY
from tablewarden.operators import claims
from tablewarden.operators.claims import find_rejected_batches
from tablewarden.operators.ordered import (
    Ordering,
    get_adjacent_positions,
    add_row_number,
)
from tablewarden.operators.serial import assign_serial
from tablewarden.sources.dumps import classify_lines
from tablewarden.sources.scripts import script_rows
from tests import models
from tests.support import to_multiset, create_df, get_physical_plan, collect_rows

SMALL_BUCKET_ORDERING = Ordering(("text_id",), "line_no", stretch_bits=2)


def generate_random_texts(choices):
    rng = random.Random(3)
    return {
        text_id: [
            (line_no, rng.choice(choices)) for line_no in rng.sample(range(-30, 60), 50)
        ]
        for text_id in range(200)
    }


def create_lines_df(spark, texts):
    rows = [(text_id, *line) for text_id, lines in texts.items() for line in lines]
    return create_df(spark, "text_id bigint, line_no bigint, line string", rows)


def test_copy_blocks_are_detected_across_buckets(spark):
    headers = [f"COPY public.{name} (x) FROM stdin;" for name in "abc"]
    texts = generate_random_texts([*headers, "\\.", "\\.", *["data"] * 8])
    expected = [
        (text_id, *line)
        for text_id, lines in texts.items()
        for line in models.classify_dump_lines(lines)
    ]
    assert to_multiset(
        classify_lines(create_lines_df(spark, texts), SMALL_BUCKET_ORDERING).drop(
            "line"
        )
    ) == to_multiset(expected)


def test_sparse_line_numbers_are_processed_in_ranges(large_scale_spark):
    choices = [
        "COPY public.a (x) FROM stdin;",
        "COPY public.b (x) FROM stdin;",
        "\\.",
        "data",
    ]
    lines = random.Random(6).choices(choices, [1, 1, 1, 60], k=900)
    texts = {
        1: [(index * 10**9, line) for index, line in enumerate(lines)],
        2: [(5, "data")],
    }
    df = create_lines_df(large_scale_spark, texts)
    ordering = Ordering(("text_id",), "line_no", summaries_per_task=70)
    expected = [
        (text_id, *line)
        for text_id, lines in texts.items()
        for line in models.classify_dump_lines(lines)
    ]
    assert to_multiset(classify_lines(df, ordering).drop("line")) == to_multiset(
        expected
    )

    numbered_df = add_row_number(df, ordering, "number")
    assert "_range" in get_physical_plan(numbered_df)
    assert numbered_df.filter("number = line_no div 1000000000 + 1").count() == 901


def test_insert_statements_are_detected_across_buckets(spark):
    texts = generate_random_texts(
        [*(f"INSERT INTO {name} x" for name in COMPANY.names), *["(1),"] * 20]
    )
    expected = []
    for text_id, lines in texts.items():
        table = None
        for line_no, line in sorted(lines):
            if line.startswith("INSERT"):
                table = line.split()[2]
            elif table:
                expected.append((text_id, line_no, table))
    df = script_rows(create_lines_df(spark, texts), COMPANY, SMALL_BUCKET_ORDERING)
    assert to_multiset(df.select("text_id", "line_no", "table_name")) == to_multiset(
        expected
    )


def test_row_numbers_and_adjacent_positions_are_correct_across_buckets(spark):
    texts = generate_random_texts([""])
    df = create_lines_df(spark, texts).drop("line")
    expected_numbers = []
    expected_adjacent = []
    for text_id, lines in texts.items():
        positions = sorted(line_no for line_no, _ in lines)
        expected_numbers += [
            (text_id, position, rank) for rank, position in enumerate(positions, 1)
        ]
        expected_adjacent += [
            (text_id, *adjacent)
            for adjacent in zip(positions, [None, *positions], [*positions[1:], None])
        ]
    assert to_multiset(
        add_row_number(df, SMALL_BUCKET_ORDERING, "number")
    ) == to_multiset(expected_numbers)
    assert to_multiset(
        get_adjacent_positions(df.union(df), SMALL_BUCKET_ORDERING)
    ) == to_multiset(expected_adjacent)


@pytest.mark.parametrize("partitions", [1, 13])
def test_serial_ids_are_independent_of_partitioning(spark, partitions):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    batch_id = when(col("id") % 3 == 0, 4).otherwise(col("id") % 10)
    df = session.range(5000).withColumn("batch", batch_id).repartition(partitions)
    numbered_df, last_id = assign_serial(df, "serial", ["batch", "id"], last_id=-7)
    sorted_rows = sorted(collect_rows(numbered_df.select("batch", "id", "serial")))
    assert [serial for *_, serial in sorted_rows] == list(range(-6, 4994))
    assert last_id == 4993


def test_serial_id_overflow_raises(spark):
    with pytest.raises(OverflowError):
        assign_serial(spark.range(3), "serial", ["id"], last_id=2**63 - 2)


def assert_same_rejected_batches(spark, rows, claims_per_task):
    accepted_keys, rejected_batches = set(), []
    for batch_id, batch_rows in models.group_by_batch(rows):
        keys = {
            key
            for row in batch_rows
            for key in enumerate(row[2:])
            if key[1] is not None
        }
        if keys & accepted_keys:
            rejected_batches.append((batch_id,))
        else:
            accepted_keys |= keys
    incoming_df = create_df(spark, "row bigint, batch bigint, a bigint, b bigint", rows)
    assert to_multiset(
        find_rejected_batches(incoming_df, "batch", [["a"], ["b"]], claims_per_task)
    ) == to_multiset(rejected_batches)


@pytest.mark.parametrize("claims_per_task", [10_000, 150])
def test_random_batch_rejections_match_sequential_replay(spark, claims_per_task):
    rng = random.Random(4)
    rows = [
        (0, batch_id, key, rng.choice([None, key + batch_id % 2]))
        for batch_id in range(-20, 250)
        for key in rng.sample(range(0, 900, 2), rng.randint(1, 4))
    ]
    assert_same_rejected_batches(spark, rows, claims_per_task)


def test_replayed_row_count_scales_linearly_with_conflict_chain_length(
    spark, monkeypatch
):
    original_replay = claims._replay
    replayed_counts = {}

    def counting_replay(df, slices):
        replayed_counts[chain_length] = (
            replayed_counts.get(chain_length, 0) + df.count()
        )
        return original_replay(df, slices)

    monkeypatch.setattr(claims, "_replay", counting_replay)
    for chain_length in (1250, 2500):
        rows = [
            (0, batch_id, batch_id + offset, None)
            for batch_id in range(chain_length)
            for offset in (0, 1)
        ]
        # One key also appears near both ends and in the middle, so it spans non-adjacent slices.
        rows += [
            (0, batch_id, -1, None)
            for batch_id in (300, chain_length // 2 + 1, chain_length - 2)
        ]
        assert_same_rejected_batches(spark, rows, claims_per_task=510)
    assert replayed_counts[2500] < 2.3 * replayed_counts[1250]


def test_batch_rejection_handles_hot_key_and_batch_larger_than_slice(spark):
    rows = [(0, 0, 0, None)]
    rows += [
        (0, batch_id, key, None)
        for batch_id in (1, 2, 3)
        for key in range(batch_id - 1, 500)
    ]
    rows += [(0, batch_id, -1, None) for batch_id in range(4, 600)]
    assert_same_rejected_batches(spark, rows, claims_per_task=200)
