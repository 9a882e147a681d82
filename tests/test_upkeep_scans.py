"""Tests for table scan counts and invalid row handling in maintenance jobs on a persistent dataset."""

from decimal import Decimal
from unittest.mock import patch

import pytest

from tablewarden import COMPANY, Dataset
from tablewarden.company import SALARIES
from tablewarden.operators.joins import hot_key_pieces
from tablewarden.plans.loading import find_stored_violations
from tablewarden.plans.merges import merge_rows
from tablewarden.plans.staff import apply_delete_requests
from tests.support import (
    to_multiset,
    company,
    create_df,
    get_physical_plan,
    planned_scans,
)


@pytest.fixture
def large_dataset(large_scale_spark, tmp_path):
    return Dataset.open(large_scale_spark, str(tmp_path / "large"))


def make_company_with_invalid_ids(dataset):
    """Build synthetic company tables with null keys, duplicate keys and orphaned foreign keys."""
    departments = [(1, "One"), (2, "Two"), (2, "Again"), (None, "None")]
    employee_keys = [(1, 1), (2, 1), (2, 2), (3, 9), (4, None), (None, 1), (None, 1)]
    salaries = [
        (1, 10),
        (1, 11),
        (2, 20),
        (4, 40),
        (7, 70),
        (7, 71),
        (8, 80),
        (None, 0),
        (None, 1),
    ]
    employees = [
        (employee_id, "Given", "Family", department_id)
        for employee_id, department_id in employee_keys
    ]
    return company(
        dataset, departments, [*employees, (5, None, "x" * 101, 1)], salaries
    )


def test_validating_clean_tables_scans_each_side_of_foreign_key_once(large_dataset):
    dataset = company(
        large_dataset, [(1, "One")], [(1, "Given", "Family", 1)], [(1, 10)]
    )
    with planned_scans() as scans:
        violations_df = find_stored_violations(dataset, COMPANY)
    assert [
        sum(name in path for path in scans) for name in ("/employees/", "/salaries/")
    ] == [2, 1]
    assert (
        "_key_employee_id" not in get_physical_plan(violations_df)
        and violations_df.isEmpty()
    )


def test_combined_key_checks_match_separate_checks(dataset, large_dataset):
    violations_df = find_stored_violations(
        make_company_with_invalid_ids(large_dataset), COMPANY
    )
    assert to_multiset(violations_df) == to_multiset(
        find_stored_violations(make_company_with_invalid_ids(dataset), COMPANY)
    )
    assert to_multiset(
        violations_df.filter("problem != 'too_long'").select(
            "table_name", "problem", "value"
        )
    ) == {
        ("departments", "null_value", None): 1,
        ("departments", "repeated_key", "2"): 2,
        ("employees", "null_value", None): 3,
        ("employees", "repeated_key", "2"): 2,
        ("employees", "missing_parent", "9"): 1,
        ("salaries", "null_value", None): 2,
        ("salaries", "repeated_key", "1"): 2,
        ("salaries", "repeated_key", "7"): 2,
        ("salaries", "missing_parent", "7"): 2,
        ("salaries", "missing_parent", "8"): 1,
    }


def test_merges_and_deletes_skip_hot_key_sampling_on_primary_keys(large_dataset):
    spark = large_dataset.spark
    dataset = make_company_with_invalid_ids(large_dataset)
    incoming_df = create_df(spark, "salary_inserts", [(1, 1, None, 4, "41")])
    delete_keys = [(1, None), (None, 2), (None, 2), (None, 7), (None, None)]
    delete_requests_df = create_df(
        spark, "department_id bigint, employee_id bigint", delete_keys
    )
    with patch(
        "tablewarden.operators.joins.hot_key_pieces", wraps=hot_key_pieces
    ) as hot_key_spy:
        updated = apply_delete_requests(
            merge_rows(dataset, SALARIES, incoming_df), delete_requests_df
        )

    # Only employee_id in the incoming rows and department_id in employees can be skewed.
    sampled_columns = [
        column for call in hot_key_spy.call_args_list for column in call.args[1]
    ]
    assert sampled_columns == ["_key_employee_id", "department_id"]
    expected_employees = [
        (1, None),
        (3, 9),
        (4, None),
        (5, None),
        (None, None),
        (None, None),
    ]
    assert to_multiset(
        updated["employees"].select("employee_id", "department_id")
    ) == to_multiset(expected_employees)
    expected_salaries = [
        (1, 10),
        (1, 11),
        (4, 41),
        (7, 70),
        (7, 71),
        (8, 80),
        (None, 0),
        (None, 1),
    ]
    assert to_multiset(updated["salaries"]) == to_multiset(
        (key, Decimal(salary)) for key, salary in expected_salaries
    )
