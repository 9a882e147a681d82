"""Tests for prefiltering employees before the salary join in duplicate detection. All data is synthetic."""

from decimal import Decimal

import duckdb
import pytest

from tablewarden.plans.staff import find_duplicate_employees
from tests.support import create_df, get_physical_plan

UNIQUE_EMPLOYEES = [(key, f"Given{key}", "Family", key % 7) for key in range(100, 1100)]
EDGE_CASE_EMPLOYEES = [
    *[(key, "Twice", "Family", None) for key in (1, 2)],
    *[(key, None, "Family", 1) for key in (3, 4, None)],
    *[(5, "Same", "Row", 1)] * 2,
    *[(None, None, None, None)] * 2,
    (1, "Same", "Id", 1),
    (6, "Family", None, 1),
    (7, "twice", "Family", None),
    (8, "Twice ", "Family", None),
    (9, "", "Family", 1),
]
HOT_KEY_EMPLOYEES = [(key, "Unknown", "Unknown", None) for key in range(2000, 2250)]
REIMPORTED_EMPLOYEES = [(-key, *attributes) for key, *attributes in UNIQUE_EMPLOYEES]
SALARIES = [
    (4, None),
    *((key, Decimal(10)) for key in (1, 3, 5, 99, 100, 2000, None, None)),
]

COMPANY_SCENARIOS = {
    "odd rows": (UNIQUE_EMPLOYEES + EDGE_CASE_EMPLOYEES, SALARIES),
    "one hot person": (
        UNIQUE_EMPLOYEES + EDGE_CASE_EMPLOYEES + HOT_KEY_EMPLOYEES,
        SALARIES,
    ),
    "everyone twice": (UNIQUE_EMPLOYEES + REIMPORTED_EMPLOYEES, SALARIES),
    "two salaries": (
        UNIQUE_EMPLOYEES + EDGE_CASE_EMPLOYEES,
        [*SALARIES, (100, None), (1, Decimal(11))],
    ),
    "no salaries": (UNIQUE_EMPLOYEES + EDGE_CASE_EMPLOYEES, []),
    "no employees": ([], SALARIES),
}


def create_tables(spark, employees, salaries):
    return {
        "employees": create_df(spark, "employees", employees),
        "salaries": create_df(spark, "salaries", salaries),
    }


def test_unique_employees_are_filtered_out_before_shuffle_join(large_scale_spark):
    plan = get_physical_plan(
        find_duplicate_employees(
            create_tables(large_scale_spark, *COMPANY_SCENARIOS["odd rows"])
        )
    )
    assert "Filter (_copies" in plan.partition("SortMergeJoin")[2]
    assert "Broadcast" not in plan and "salary#" not in plan


def test_hot_key_rows_bypass_window(large_scale_spark):
    duplicates_df = find_duplicate_employees(
        create_tables(large_scale_spark, *COMPANY_SCENARIOS["one hot person"])
    )
    leaves = duplicates_df._jdf.queryExecution().optimizedPlan().collectLeaves()
    windowed_count, bypassed_count = (
        leaves.apply(index).data().size() for index in (0, 1)
    )
    assert "Window" in get_physical_plan(duplicates_df).partition("Union")[2]
    assert bypassed_count >= len(HOT_KEY_EMPLOYEES) and len(
        UNIQUE_EMPLOYEES
    ) / 2 < windowed_count < len(UNIQUE_EMPLOYEES)


@pytest.mark.parametrize(
    "session, name", [("spark", "odd rows"), ("large_scale_spark", "everyone twice")]
)
def test_prefilter_is_skipped_when_it_would_increase_shuffle(request, session, name):
    tables = create_tables(request.getfixturevalue(session), *COMPANY_SCENARIOS[name])
    assert "Window" not in get_physical_plan(find_duplicate_employees(tables))
