from dataclasses import replace
from datetime import datetime
from decimal import Decimal

import pytest
from pyspark.sql.types import StringType

from tablewarden import COMPANY, Dataset, Field, Schema, Table
from tablewarden.company import DEPARTMENTS, EMPLOYEES, SALARIES
from tablewarden.plans import appends, branches, loading, merges, routine
from tablewarden.plans.loading import quarantine_table_name
from tablewarden.queries import loads, scripts
from tablewarden.queries.workspace import create_working_copy
from tablewarden.sources.folder import InputFolder
from tests import models
from tests.support import (
    to_multiset,
    company,
    create_df,
    number_lines,
    read_input,
    collect_rows,
    run_sql,
)

EMPLOYEE_ROWS = [(key, "Given", "Family", None) for key in (1, 2, 3)]


@pytest.fixture(params=["larger_sample_dir", "awkward_dir", "empty_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


def replay_salary_inputs(folder):
    employee_ids = {employee[0] for employee in read_input(folder, "employees")}
    existing_rows = read_input(folder, "salaries")
    incoming_rows = read_input(folder, "salary_inserts")
    return models.replay_salaries(employee_ids, existing_rows, incoming_rows)


def get_quarantine_reasons(dataset, table):
    return dict(
        collect_rows(
            dataset[quarantine_table_name(table)].select("row_id", "violations.problem")
        )
    )


def test_department_batch_outcomes_match_sequential_replay(spark, folder):
    existing_rows = read_input(folder, "departments")
    incoming_rows = read_input(folder, "department_inserts")
    expected = models.replay_departments(existing_rows, incoming_rows)
    assert to_multiset(loads.append_department_batches(spark, folder)) == to_multiset(
        expected
    )


def test_salary_batch_outcomes_match_sequential_replay(spark, folder):
    outcomes, _ = replay_salary_inputs(folder)
    assert to_multiset(loads.append_salary_batches(spark, folder)) == to_multiset(
        outcomes
    )


def test_only_accepted_salary_batches_are_stored(large_scale_spark, awkward_dir):
    inputs = InputFolder(large_scale_spark, awkward_dir)
    dataset = create_working_copy(inputs, linked=COMPANY.names)
    appended = appends.append_batches(dataset, SALARIES, inputs["salary_inserts"])
    assert to_multiset(appended["salaries"]) == to_multiset(
        replay_salary_inputs(awkward_dir)[1]
    )
    assert appended.version == dataset.version + 1


def test_append_rows_records_violations_for_each_quarantined_row(spark, dataset):
    rows = [(1, "7"), (2, "x"), (2, "8.005"), (2, "9"), (9, "1e9"), (None, None)]
    incoming_df = create_df(
        spark, "salary_inserts", [(n, 0, None, *row) for n, row in enumerate(rows)]
    )
    dataset = appends.append_rows(
        company(dataset, [], EMPLOYEE_ROWS, [(1, 5)]), SALARIES, incoming_df
    )
    assert get_quarantine_reasons(dataset, SALARIES) == {
        0: ["stored_key"],
        1: ["not_a_number"],
        3: ["taken"],
        4: ["out_of_range", "missing_parent"],
        5: ["null_value", "null_value"],
    }
    rerun = appends.append_rows(dataset, SALARIES, incoming_df)
    assert (
        to_multiset(dataset["salaries"])
        == to_multiset(rerun["salaries"])
        == to_multiset([(1, 5), (2, Decimal("8.01"))])
    )


def test_row_rejected_on_one_unique_key_does_not_reserve_its_other_key(spark, dataset):
    fields = (Field("a", StringType()), Field("b", StringType()))
    table = Table("pairs", fields, unique=(("a",), ("b",)))
    rows = [
        (1, "p", "x"),
        (2, "p", "y"),
        (3, "q", "y"),
        (4, None, None),
        (5, None, None),
    ]
    incoming_df = create_df(spark, "row_id bigint, a string, b string", rows)
    dataset = loading.load_table(dataset, table, incoming_df.limit(0))
    dataset = appends.append_rows(dataset, table, incoming_df)
    assert get_quarantine_reasons(dataset, table) == {2: ["taken"]}
    assert dataset["pairs"].count() == 4


def test_merge_does_not_overwrite_newer_record_with_older(spark, dataset):
    def merge(dataset, *rows):
        return merges.merge_rows(
            dataset, SALARIES, create_df(spark, "salary_inserts", rows)
        )

    early = datetime(2024, 1, 1)
    late = datetime(2024, 1, 2)
    dataset = company(dataset, [], EMPLOYEE_ROWS, [(1, 5), (3, 5)])
    dataset = merge(
        dataset, (1, 0, late, 1, "5"), (2, 0, None, 2, "20"), (3, 0, late, 3, "x")
    )
    dataset = merge(
        dataset, (4, 0, early, 1, "11"), (0, 0, early, 2, "21"), (5, 0, None, 3, "31")
    )
    assert to_multiset(dataset["salaries"]) == to_multiset([(1, 5), (2, 21), (3, 31)])
    assert get_quarantine_reasons(dataset, SALARIES) == {3: ["not_a_number"]}


def test_small_append_and_merge_on_tables_above_broadcast_threshold(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "50k")
    employees_df = session.range(0, 100_000, 1, 4).withColumnRenamed(
        "id", "employee_id"
    )
    salaries_df = employees_df.filter("employee_id > 0").selectExpr(
        "*", "CAST(1 AS DECIMAL(10, 2)) AS salary"
    )
    change = Dataset.open(session, str(tmp_path)).change()
    before = (
        change.replace("employees", employees_df)
        .replace("salaries", salaries_df)
        .commit()
    )
    rows = [(0, 0, None, -1, "7"), (1, 0, None, 0, "8"), (2, 0, None, 1, "9")]
    incoming_df = create_df(session, "salary_inserts", rows)

    appended = appends.append_rows(before, SALARIES, incoming_df)
    assert get_quarantine_reasons(appended, SALARIES) == {
        0: ["missing_parent"],
        2: ["stored_key"],
    }
    merge = merges.prepare_merge(appended, SALARIES, incoming_df, defer=True)
    merged_df = merge.change.commit()["salaries"]
    assert (
        to_multiset(merged_df.filter("salary <> 1")) == to_multiset([(0, 8), (1, 9)])
        and merged_df.count() == 100_000
    )
    assert set(before["salaries"].inputFiles()) < set(merged_df.inputFiles())


def test_insert_select_appends_nothing_on_numeric_overflow(spark, dataset):
    dataset = company(dataset, [], EMPLOYEE_ROWS, [])
    query_df = create_df(spark, "salary bigint, employee_id int", [(5, 1), (10**8, 2)])
    with pytest.raises(Exception, match="NUMERIC_VALUE_OUT_OF_RANGE"):
        loading.insert_select(dataset, SALARIES, query_df)
    assert dataset.newest()["salaries"].count() == 0


def test_load_report_backup_resumes_interrupted_load_and_skips_loaded_sources(
    spark, tmp_path
):
    sources = {
        "departments": create_df(spark, "departments", [(1, "A"), (2, "B"), (3, "B")]),
        "employees": create_df(
            spark, "employees", [(4, "Ann", "Lee", 1), (9, "x" * 101, "Kim", 7)]
        ),
    }
    with pytest.raises(KeyError):
        routine.load_report_backup(spark, sources, str(tmp_path), "A")
    remaining_sources = {"salaries": create_df(spark, "salaries", [(4, Decimal(10))])}
    resumed = routine.load_report_backup(spark, remaining_sources, str(tmp_path), "A")
    assert resumed.report.count() == 3
    rerun = routine.load_report_backup(spark, {}, str(tmp_path), "unknown")

    assert rerun.dataset.version == resumed.dataset.version
    assert rerun.report.count() == 2
    assert to_multiset(rerun.backup.rows("employees")) == to_multiset(
        sources["employees"]
    )
    assert rerun.backup.schema == COMPANY and rerun.backup.files.last_id(EMPLOYEES) == 9
    assert to_multiset(
        rerun.dataset[loading.LOAD_VIOLATIONS].select("table_name", "problem")
    ) == {
        ("departments", "repeated_key"): 2,
        ("employees", "too_long"): 1,
        ("employees", "missing_parent"): 1,
    }


def test_load_scripts_loads_only_new_branches_on_rerun(spark, tmp_path):
    def build_script(script_id, department_id):
        lines = [
            "INSERT INTO departments x",
            "('A');",
            "INSERT INTO employees x",
            "('a', 'b', 1),",
        ]
        return number_lines([*lines, f"('c', 'd', {department_id});"], script_id)

    for lines in (
        build_script(1, 1),
        build_script(1, 1) + build_script(2, 2) + build_script(3, "two"),
    ):
        dataset = Dataset.open(spark, str(tmp_path))
        dataset = branches.load_scripts(
            dataset, COMPANY, create_df(spark, "script_lines", lines)
        )
    assert to_multiset(dataset["departments"]) == to_multiset(
        [(1, 1, "A"), (2, 1, "A"), (3, 1, "A")]
    )
    assert to_multiset(dataset["employees"]) == to_multiset(
        [(1, 1, "a", "b", 1), (1, 2, "c", "d", 1)]
    )
    assert to_multiset(dataset[branches.STATEMENT_VIOLATIONS]) == to_multiset(
        [
            ("employees", 2, 5, "department_id", "2", "missing_parent"),
            ("employees", 3, 5, None, "('c', 'd', two);", "malformed_row"),
        ]
    )


def test_load_scripts_rejects_foreign_key_to_table_without_serial_id(spark, dataset):
    schema = Schema((replace(DEPARTMENTS, serial=None), EMPLOYEES))
    with pytest.raises(ValueError, match="serial id"):
        branches.load_scripts(dataset, schema, create_df(spark, "script_lines", []))


def test_script_failures_reports_exactly_the_failed_statements(spark, awkward_dir):
    _, counts = run_sql(awkward_dir, scripts.STATEMENT_COUNTS_SQL)
    failures = collect_rows(scripts.script_failures(spark, awkward_dir))
    assert {row[:2] for row in failures} == {
        row[:2] for row in counts if row[2] != row[3]
    }
    lines = {row[:2]: row[2] for row in read_input(awkward_dir, "script_lines")}
    for script_id, *_, line_no, value in failures:
        assert (value if value is not None else "NULL") in lines[script_id, line_no]


def test_failure_summary_includes_count_and_first_line(spark, dataset):
    rows = [
        "('a', 'b', NULL),",
        "('c', NULL, 9),",
        "(oops),",
        "('d', NULL, 3),",
        "('e', 'f', 4);",
    ]
    lines = number_lines(["INSERT INTO employees x", *rows], 1)[::-1]
    dataset = branches.load_scripts(
        dataset, COMPANY, create_df(spark, "script_lines", lines)
    )
    assert to_multiset(
        branches.summarize_failures(dataset).drop("script_id", "table_name")
    ) == to_multiset(
        [
            ("last_name", "null_value", 2, 3, None),
            ("department_id", "missing_parent", 3, 3, "9"),
            (None, "malformed_row", 1, 4, "(oops),"),
        ]
    )


def test_load_table_quarantines_rows_that_fail_casting(spark, dataset):
    rows = [(1, 0, None, 1, "5.555"), (2, 0, None, 2, "five"), (3, 0, None, 3, "1e8")]
    dataset = loading.load_table(
        dataset, SALARIES, create_df(spark, "salary_inserts", rows)
    )
    assert collect_rows(dataset["salaries"]) == [(1, Decimal("5.56"))]
    assert to_multiset(
        dataset[quarantine_table_name(SALARIES)].drop("violations")
    ) == to_multiset(rows[1:])
    assert get_quarantine_reasons(dataset, SALARIES) == {
        2: ["not_a_number"],
        3: ["out_of_range"],
    }


def test_rejected_department_batches_are_logged_with_their_violations(spark, dataset):
    rows = [
        (1, 1, "B"),
        (2, 1, None),
        (3, 2, "A"),
        (4, 3, "B"),
        (5, 4, "C"),
        (6, 4, "B"),
    ]
    incoming_df = create_df(spark, "department_inserts", rows)
    dataset = appends.append_batches(
        company(dataset, [(1, "A")]), DEPARTMENTS, incoming_df
    )
    assert to_multiset(dataset[appends.batch_log_name(DEPARTMENTS)]) == to_multiset(
        [
            (1, 2, "bad_value"),
            (2, 1, "repeated_key"),
            (3, 1, "accepted"),
            (4, 2, "taken"),
        ]
    )
    violations_df = dataset[appends.violation_log_name(DEPARTMENTS)].select(
        "row_id", "problem"
    )
    assert to_multiset(violations_df) == to_multiset(
        [(2, "null_value"), (3, "stored_key")]
    )


def test_append_numbered_commits_rows_and_id_counter_atomically(spark, dataset):
    table = loads.NUMBERED_INSERTS
    incoming_df = create_df(spark, "row_id bigint, batch_id bigint", [(7, 1)])
    for _ in range(2):
        appends.append_numbered(dataset.newest(), table, incoming_df, ["row_id"])
    final = dataset.newest()
    assert (final.version, final.last_id(table)) == (2, 2)
    assert to_multiset(final[table.name]) == to_multiset([(7, 1, 1), (7, 1, 2)])


@pytest.mark.parametrize("store", [loading.insert_select, loading.load_table])
def test_append_rows_continues_sequence_after_explicitly_inserted_ids(
    spark, dataset, store
):
    dataset = (
        company(dataset, [], EMPLOYEE_ROWS).change().set_last_id(EMPLOYEES, 3).commit()
    )
    dataset = store(
        dataset, EMPLOYEES, create_df(spark, "employees", [(4, "Own", "Id", None)])
    )
    incoming_df = create_df(spark, "employee_inserts", [(1, 1, "New", "Hire", None)])
    inserted_df = appends.append_rows(dataset, EMPLOYEES, incoming_df)[
        "employees"
    ].filter("first_name = 'New'")
    assert collect_rows(inserted_df) == [(5, "New", "Hire", None)]


def test_load_report_backup_revalidates_after_dataset_changes(spark, tmp_path):
    company(routine.open_latest_dataset(spark, str(tmp_path)), [], EMPLOYEE_ROWS)
    first = routine.load_report_backup(spark, {}, str(tmp_path), "A").dataset
    loading.insert_select(
        first, EMPLOYEES, create_df(spark, "employees", EMPLOYEE_ROWS[:1])
    )
    second = routine.load_report_backup(spark, {}, str(tmp_path), "A").dataset
    assert [run[loading.LOAD_VIOLATIONS].count() for run in (first, second)] == [0, 2]
