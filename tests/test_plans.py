"""Tests for physical plan properties that affect query scalability."""

import pytest

from tablewarden.queries import checks, dumps, hosts
from tablewarden.runtime.sizing import ensure_parallelism
from tests.support import get_physical_plan


@pytest.mark.parametrize(
    "query", [checks.check_not_null, checks.check_types, hosts.grep_lines]
)
def test_row_level_queries_do_not_shuffle(spark, sample_dir, query):
    assert "Exchange" not in get_physical_plan(query(spark, sample_dir))


def test_scan_is_repartitioned_only_when_it_has_too_few_splits(
    spark, larger_sample_dir
):
    path = f"{larger_sample_dir}/lineitem.parquet"
    assert "RoundRobin" in get_physical_plan(
        ensure_parallelism(spark.read.parquet(path))
    )
    small_split_session = spark.newSession()
    small_split_session.conf.set("spark.sql.files.openCostInBytes", "1k")
    assert "Exchange" not in get_physical_plan(
        ensure_parallelism(small_split_session.read.parquet(path))
    )
