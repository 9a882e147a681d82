"""Check that approximate results stay within their stated error bounds."""

from bisect import bisect_left, bisect_right
from collections import defaultdict

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from tablewarden.operators.screening import estimate_key_cardinality
from tablewarden.plans.reports import salary_quartiles
from tablewarden.queries import checks
from tests.support import collect_rows, run_sql


@pytest.fixture(params=["larger_sample_dir", "awkward_dir", "empty_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


def assert_quartiles(summaries, salary_rows):
    salaries_by_department = defaultdict(list)
    for department, salary in sorted(salary_rows):
        salaries_by_department[department].append(salary)
    assert sorted(summary[0] for summary in summaries) == list(salaries_by_department)
    for department, count, min_salary, *quartiles, max_salary in summaries:
        salaries = salaries_by_department[department]
        assert (count, min_salary, max_salary) == (
            len(salaries),
            salaries[0],
            salaries[-1],
        )
        assert quartiles == sorted(quartiles)
        for quantile, value in zip((0.25, 0.5, 0.75), quartiles):
            min_rank = bisect_left(salaries, value) + 1
            max_rank = bisect_right(salaries, value)
            tolerance = 1 + count / 100
            assert (
                min_rank <= max_rank
                and min_rank - tolerance <= quantile * count <= max_rank + tolerance
            )


def test_quartiles_for_department_spanning_many_partitions(spark):
    employees_df = spark.range(0, 200_000, 1, 16).withColumnRenamed("id", "employee_id")
    salary = (F.hash("employee_id") / 100).cast("decimal(10,2)")
    tables = {
        "departments": spark.sql("SELECT 1 AS department_id, 'All' AS department_name"),
        "employees": employees_df.withColumn("department_id", lit(1)),
        "salaries": employees_df.withColumn("salary", salary),
    }
    assert_quartiles(
        collect_rows(salary_quartiles(tables)),
        collect_rows(employees_df.select(lit("All"), salary)),
    )


def test_key_cardinality_estimates_are_within_tolerance(spark, folder):
    estimates = collect_rows(checks.key_cardinality_estimate(spark, folder))
    assert len(estimates) == 3
    for table, column, row_count, null_count, estimate in estimates:
        counts_sql = f"count(*), count(*) - count({column}), count(DISTINCT {column})"
        _, [(expected_rows, expected_nulls, expected_distinct)] = run_sql(
            folder, f"SELECT {counts_sql} FROM {table}"
        )
        assert (row_count, null_count) == (expected_rows, expected_nulls)
        assert estimate == pytest.approx(expected_distinct, rel=0.05, abs=2)


def test_key_cardinality_estimate_is_accurate_far_beyond_sketch_size(spark):
    [(*_, estimate)] = collect_rows(
        estimate_key_cardinality(spark.range(3_000_000), "id")
    )
    assert estimate == pytest.approx(3_000_000, rel=0.05)
