"""End-to-end tests on a small company: initial load, failed insert, repair and duplicate import."""

from decimal import Decimal

import pytest
from pyspark.sql.functions import col, when

from tablewarden import COMPANY, Dataset
from tablewarden.cli import main
from tablewarden.company import DEPARTMENTS, EMPLOYEES, SALARIES
from tablewarden.operators.joins import join_parent
from tablewarden.plans import appends, reports, staff
from tablewarden.plans.deletes import delete_where
from tablewarden.plans.loading import insert_select, find_stored_violations
from tablewarden.plans.repairs import dropped_rows_table_name
from tablewarden.plans.routine import open_latest_dataset
from tests.support import to_multiset, company, create_df, collect_rows

# (department name, headcount, minimum salary, maximum salary)
DEPARTMENT_SPECS = [
    ("HR", 5, 50000, 60000),
    ("IT", 10, 67000, 94000),
    ("Finance", 6, 62000, 76000),
    ("Marketing", 6, 78000, 91000),
    ("Sales", 8, 93000, 107000),
    ("Customer Support", 6, 109000, 119000),
    ("Operations", 6, 121000, 131000),
    ("Legal", 6, 91000, 143000),
]
EXPECTED_SALARY_RANGES = [
    (name, Decimal(min_salary), Decimal(max_salary))
    for name, _, min_salary, max_salary in DEPARTMENT_SPECS
]

# (department_id, salary) for each employee.
EMPLOYEE_SALARIES = [
    (department_id, salary)
    for department_id, (_, headcount, min_salary, max_salary) in enumerate(
        DEPARTMENT_SPECS, 1
    )
    for salary in [min_salary, *[min_salary + 500] * (headcount - 2), max_salary]
]


def append_departments(dataset):
    rows = [(row_id, 1, name) for row_id, (name, *_) in enumerate(DEPARTMENT_SPECS)]
    incoming_df = create_df(dataset.spark, "department_inserts", rows)
    return appends.append_batches(dataset, DEPARTMENTS, incoming_df)


def append_employees(dataset):
    rows = [
        (row_id, 1, f"Given{row_id}", f"Family{row_id}", employee[0])
        for row_id, employee in enumerate(EMPLOYEE_SALARIES)
    ]
    incoming_df = create_df(dataset.spark, "employee_inserts", rows)
    return appends.append_batches(dataset, EMPLOYEES, incoming_df)


def count_table_rows(dataset):
    return [dataset[name].count() for name in COMPANY.names]


def clone_dataset(dataset, root):
    """Copy the company tables to a new dataset so that tests can modify them independently."""
    transaction = Dataset.open(dataset.spark, str(root)).change()
    for name in COMPANY.names:
        transaction.replace(name, dataset[name])
    return transaction.commit()


@pytest.fixture(scope="module")
def salary_offers(spark):
    salaries = [salary for _, salary in EMPLOYEE_SALARIES] + [150000] * 23
    rows = [
        (employee_id, 1, employee_id, salary)
        for employee_id, salary in enumerate(salaries, 1)
    ]
    return create_df(
        spark, "row_id bigint, batch_id bigint, employee_id bigint, salary int", rows
    )


@pytest.fixture(scope="module")
def seeded(spark, salary_offers, tmp_path_factory):
    dataset = company(Dataset.open(spark, str(tmp_path_factory.mktemp("company"))))
    dataset = append_employees(append_departments(dataset))
    return appends.append_batches(dataset, SALARIES, salary_offers)


@pytest.fixture(scope="module")
def repaired(seeded, salary_offers):
    matched_df = join_parent(salary_offers, seeded["employees"], "employee_id")
    return insert_select(seeded, SALARIES, matched_df)


def test_orphan_salaries_fail_entire_batch_without_affecting_earlier_inserts(seeded):
    assert count_table_rows(seeded) == [8, 53, 0]
    violations_df = seeded[appends.violation_log_name(SALARIES)].select(
        "value", "problem"
    )
    assert to_multiset(violations_df) == to_multiset(
        (str(employee_id), "missing_parent") for employee_id in range(54, 77)
    )


def test_repair_keeps_salaries_of_existing_employees(repaired):
    assert count_table_rows(repaired) == [8, 53, 53]
    assert to_multiset(reports.salary_ranges(repaired)) == to_multiset(
        EXPECTED_SALARY_RANGES
    )
    assert (repaired.last_id(DEPARTMENTS), repaired.last_id(EMPLOYEES)) == (8, 53)


def test_reimport_duplicates_only_employees_and_can_be_reverted(repaired, tmp_path):
    reimported = append_employees(append_departments(clone_dataset(repaired, tmp_path)))
    assert count_table_rows(reimported) == [8, 106, 53]
    assert to_multiset(reports.salary_ranges(reimported)) == to_multiset(
        EXPECTED_SALARY_RANGES
    )
    assert (
        list(to_multiset(reports.department_members(reimported, "Sales")).values())
        == [2] * 8
    )

    reverted = staff.undo_repeated_load(reimported)
    assert to_multiset(reverted["employees"]) == to_multiset(repaired["employees"])
    assert reverted.last_id(EMPLOYEES) == 106


def test_deleting_department_sets_employee_foreign_keys_to_null(repaired, tmp_path):
    is_sales = col("department_name") == "Sales"
    after_delete = delete_where(
        clone_dataset(repaired, tmp_path), COMPANY, "departments", is_sales
    )
    assert count_table_rows(after_delete) == [7, 53, 53]
    assert after_delete["employees"].filter("department_id IS NULL").count() == 8
    assert collect_rows(find_stored_violations(after_delete, COMPANY)) == []


def test_deleting_employees_cascades_to_salaries(repaired, tmp_path):
    nullable_predicate = when(col("employee_id") <= 5, True)
    after_delete = delete_where(
        clone_dataset(repaired, tmp_path), COMPANY, "employees", nullable_predicate
    )
    assert count_table_rows(after_delete) == [8, 48, 48]
    assert to_multiset(reports.salary_ranges(after_delete)) == to_multiset(
        EXPECTED_SALARY_RANGES[1:]
    )


@pytest.mark.parametrize("runs", [[["--repair"]], [[], ["--repair"], ["--repair"]]])
def test_branches_command_repairs_script_with_orphan_salaries(spark, tmp_path, runs):
    salaries = [salary for _, salary in EMPLOYEE_SALARIES] + [150000] * 23
    values_by_table = {
        "departments": [f"('{name}')" for name, *_ in DEPARTMENT_SPECS],
        "employees": [
            f"('Given', 'Family', {department_id})"
            for department_id, _ in EMPLOYEE_SALARIES
        ],
        "salaries": [
            f"({employee_id}, {salary})"
            for employee_id, salary in enumerate(salaries, 1)
        ],
    }
    script_path = tmp_path / "seed.sql"
    root = str(tmp_path / "root")
    statements = [
        f"INSERT INTO {name} VALUES\n" + ",\n".join(rows)
        for name, rows in values_by_table.items()
    ]
    script_path.write_text(";\n".join([*statements, ""]))
    for flags in runs:
        main(
            [
                "branches",
                "--scripts",
                str(script_path),
                "--root",
                root,
                "--department",
                "IT",
                *flags,
            ]
        )

    dataset = open_latest_dataset(spark, root)
    assert count_table_rows(dataset) == [8, 53, 53] and dataset.version == 2
    assert to_multiset(reports.salary_ranges(dataset)) == to_multiset(
        EXPECTED_SALARY_RANGES
    )
    dropped_df = dataset[dropped_rows_table_name(SALARIES)].select(
        "employee_id", "salary"
    )
    assert to_multiset(dropped_df) == to_multiset(
        (employee_id, "150000") for employee_id in range(54, 77)
    )
