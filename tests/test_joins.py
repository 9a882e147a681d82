from unittest.mock import patch

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.sql.functions import col, lit, spark_partition_id, when

from tablewarden.operators.joins import hot_key_pieces, lookup_join
from tablewarden.operators.relational import filter_by_lookup, filter_equals
from tablewarden.operators.screening import find_orphans_by_bitmap
from tablewarden.runtime.sizing import is_small, build_key_set
from tests.support import (
    to_multiset,
    list_data_files,
    create_df,
    get_physical_plan,
    collect_rows,
)

ROW_COUNT = 120_000


def make_skewed_df(spark, hot_key):
    """Build a DataFrame in which a third of the rows are exact duplicates with key `hot_key`."""
    is_duplicate = col("id") % 3 == 0
    return spark.range(0, ROW_COUNT, 1, 24).select(
        when(is_duplicate, lit(hot_key)).otherwise(col("id") % 5000).alias("key"),
        when(is_duplicate, 0).otherwise(col("id")).alias("row_id"),
    )


def labels(spark):
    return spark.range(4000).select(col("id").alias("key"), (-col("id")).alias("label"))


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(large_scale_spark, how):
    df = make_skewed_df(large_scale_spark, 7)
    lookup_df = labels(large_scale_spark)
    joined_df = lookup_join(df, lookup_df, ["key"], how)
    expected_df = df.join(lookup_df, "key", how)
    assert "_salt" in get_physical_plan(joined_df)
    assert joined_df.columns == expected_df.columns and to_multiset(
        joined_df
    ) == to_multiset(expected_df)


@pytest.mark.parametrize("hot_key", [7, None])
def test_hot_key_is_distributed_across_partitions(large_scale_spark, hot_key):
    session = large_scale_spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.enabled", "false")
    session.conf.set("spark.sql.shuffle.partitions", "32")
    joined_df = lookup_join(
        make_skewed_df(session, hot_key), labels(session), ["key"], "left"
    )
    partition_sizes = dict(
        collect_rows(joined_df.groupBy(spark_partition_id()).count())
    )
    assert max(partition_sizes.values()) < ROW_COUNT / 6


def test_only_high_frequency_keys_are_detected_as_hot(spark):
    assert len(hot_key_pieces(make_skewed_df(spark, 7), ["key"])) == 1
    assert hot_key_pieces(spark.range(ROW_COUNT), ["id"]) == {}
    assert hot_key_pieces(spark.range(0), ["id"]) == {}


def test_small_lookup_is_broadcast_without_shuffle(spark):
    plan = get_physical_plan(
        lookup_join(make_skewed_df(spark, 7), labels(spark), ["key"])
    )
    assert "BroadcastHashJoin" in plan and "hashpartitioning" not in plan


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_small_input_prefilters_large_lookup_before_shuffle(spark, how):
    df = create_df(spark, "id bigint", [(5,), (5,), (-1,), (None,)])
    lookup_df = spark.range(2_000_000).withColumn("label", -col("id"))
    joined_df = lookup_join(df, lookup_df, ["id"], how)
    assert "LeftSemi, BuildRight" in get_physical_plan(joined_df)
    assert to_multiset(joined_df) == to_multiset(
        df.join(lookup_df.filter("id < 10"), "id", how)
    )


def test_highly_compressed_keys_are_deduplicated_before_broadcast(spark, tmp_path):
    spark.range(20_000_000).selectExpr("7L AS key").write.parquet(f"{tmp_path}/t")
    duplicates_df = spark.read.parquet(f"{tmp_path}/t")
    assert sum(file.stat().st_size for file in list_data_files(tmp_path)) < 2**20
    assert not is_small(duplicates_df) and is_small(build_key_set(duplicates_df))
    assert (
        lookup_join(
            labels(spark), build_key_set(duplicates_df), ["key"], "left_anti"
        ).count()
        == 3999
    )


@pytest.mark.parametrize("value", ["repeat('x', 100000)", "array_repeat(7L, 10000)"])
def test_highly_compressed_wide_rows_are_not_considered_small(spark, tmp_path, value):
    spark.range(2000).selectExpr("id", f"{value} AS value").write.parquet(
        f"{tmp_path}/t"
    )
    wide_df = spark.read.parquet(f"{tmp_path}/t")
    assert sum(file.stat().st_size for file in list_data_files(tmp_path)) < 2**20
    assert not is_small(wide_df) and is_small(wide_df.select("id"))


def test_small_key_set_is_deduplicated_before_broadcast(spark):
    keys_df = build_key_set(create_df(spark, "key bigint", [(1,), (1,), (None,)]))
    plan = get_physical_plan(lookup_join(labels(spark), keys_df, ["key"], "left_anti"))
    assert "HashAggregate" in plan.partition("BroadcastExchange")[2] and collect_rows(
        keys_df
    ) == [(1,)]


def test_joins_reuse_hot_key_sample_for_same_source(large_scale_spark):
    df = make_skewed_df(large_scale_spark, 7)
    lookup_df = labels(large_scale_spark)
    with patch(
        "tablewarden.operators.joins.hot_key_pieces", wraps=hot_key_pieces
    ) as sample_spy:
        for subset_df in (df.filter("row_id > 5"), df.filter("row_id < 5")):
            lookup_join(subset_df, lookup_df, ["key"], keys_from=df)
    assert sample_spy.call_count == 1


def test_filter_value_is_not_interpreted_as_sql(spark):
    # Synthetic SQL injection payload.
    payload = "x' OR '1'='1"
    df = create_df(spark, "name string", [("x",), (payload,), (None,)])
    assert collect_rows(filter_equals(df, "name", payload)) == [(payload,)]


def test_filter_by_lookup_allows_at_most_one_match(spark):
    members_df = create_df(spark, "key bigint", [(1,), (2,), (3,), (None,)])
    groups_df = create_df(
        spark, "key bigint, name string", [(1, "one"), (2, "twice"), (3, "twice")]
    )
    assert collect_rows(
        filter_by_lookup(members_df, groups_df, "key", "name", "one")
    ) == [(1,)]
    assert (
        collect_rows(filter_by_lookup(members_df, groups_df, "key", "name", "One"))
        == []
    )
    with pytest.raises(Py4JJavaError, match="SCALAR_SUBQUERY_TOO_MANY_ROWS"):
        filter_by_lookup(members_df, groups_df, "key", "name", "twice").collect()


def test_bitmap_orphan_detection_is_exact_at_word_boundaries(spark):
    parent_keys = [-(2**63), -65, -64, -1, 0, 63, 128, 2**63 - 1]
    orphan_keys = [-(2**63) + 1, -63, -2, 1, 62, 64, 127, 2**63 - 2]
    child_df = create_df(
        spark, "key bigint", [(key,) for key in [*parent_keys, *orphan_keys, None]]
    )
    parent_df = create_df(spark, "key bigint", [(key,) for key in parent_keys])
    assert sorted(collect_rows(find_orphans_by_bitmap(child_df, parent_df, "key"))) == [
        (key,) for key in orphan_keys
    ]
