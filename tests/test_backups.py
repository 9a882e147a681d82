"""Tests for backup and restore. The corrupt dumps are synthetic."""

from datetime import date, datetime
from pathlib import Path
from urllib.parse import urlparse

import pytest

from tablewarden import COMPANY, Dataset, Field, Schema, Table
from tablewarden.company import DEPARTMENTS, EMPLOYEES, SALARIES
from tablewarden.plans import restores, routine, scans
from tablewarden.plans.loading import quarantine_table_name
from tablewarden.plans.merges import merge_rows
from tablewarden.plans.reports import REPORT, write_report
from tablewarden.queries.backups import dump_script_export
from tablewarden.queries.workspace import create_working_copy
from tablewarden.sources.backups import Backup
from tablewarden.sources.folder import InputFolder
from tablewarden.sources.lines import read_lines, read_part_files
from tablewarden.sources.sql_dump import write_branch_backups, write_sql_backup
from tests.support import (
    to_multiset,
    company,
    list_data_files,
    create_df,
    number_lines,
    read_input,
    collect_rows,
)

VALID_DUMP = [
    "COPY public.salaries (employee_id, salary) FROM stdin;",
    "\\.",
    "COPY public.memos (body) FROM stdin;",
    "COPY public.employees (employee_id) FROM stdin;",
    "\\.",
    "COPY public.departments (department_id, department_name) FROM stdin;",
    "3\tA",
    "\\.",
    "COPY public.employees (employee_id, first_name, last_name, department_id) FROM stdin;",
    "5\tAnn\tLee\t3",
    "\\.",
    "SELECT pg_catalog.setval('public.employees_employee_id_seq', 8, true);",
]


@pytest.fixture
def splitting_spark(spark):
    """Return a session that reads even small files as many input splits."""
    session = spark.newSession()
    session.conf.set("spark.sql.files.minPartitionNum", "20")
    session.conf.set("spark.sql.files.openCostInBytes", "0")
    return session


def collect_tables(dataset):
    return {name: to_multiset(dataset[name]) for name in COMPANY.names}


def test_lines_are_numbered_across_splits_and_files(splitting_spark, tmp_path):
    expected = []
    for name, count in (("a", 1000), ("b", 2), ("c", 3)):
        lines = [name * (line_no % 7) for line_no in range(1, count)] + ["x" * 700]
        (tmp_path / name).write_text("\n".join(lines))
        expected += number_lines(lines, f"file:{tmp_path / name}")
    splits_df = splitting_spark.read.text(str(tmp_path)).select(
        "_metadata.file_block_start"
    )
    assert splits_df.distinct().count() > 10
    assert to_multiset(read_lines(splitting_spark, str(tmp_path))) == to_multiset(
        expected
    )


def test_sql_backup_round_trip_preserves_rows_and_sequences(
    splitting_spark, awkward_dir, tmp_path
):
    spark = splitting_spark
    original = create_working_copy(
        InputFolder(spark.newSession(), awkward_dir), linked=COMPANY.names
    )
    original = original.change().set_last_id(EMPLOYEES, 2**62 + 5).commit()
    backup_dir = write_sql_backup(original, COMPANY, str(tmp_path / "backup"))
    part_files = sorted(Path(urlparse(backup_dir).path).glob("part-*"))
    (tmp_path / "one.sql").write_bytes(
        b"".join(part.read_bytes() for part in part_files)
    )

    for lines_df in (
        read_part_files(spark, backup_dir),
        read_lines(spark, str(tmp_path / "one.sql")),
    ):
        restored = restores.restore_dump(
            Dataset.open(spark, str(tmp_path / "new")), COMPANY, lines_df
        )
        restored = Dataset.open(original.spark, restored.root)
        assert collect_tables(restored) == collect_tables(original)
        assert (restored.last_id(DEPARTMENTS), restored.last_id(EMPLOYEES)) == (
            2**40,
            2**62 + 5,
        )


def test_sql_backup_writes_schema_then_data_then_constraints(spark, sample_dir):
    lines = [
        line for _, line in sorted(collect_rows(dump_script_export(spark, sample_dir)))
    ]
    keywords = ["CREATE ", "COPY public.", "setval(", " ADD "]
    actual = [
        keyword
        for line in lines
        for keyword in keywords
        if keyword in line and "\t" not in line
    ]
    assert (
        actual
        == ["CREATE "] * 5 + ["COPY public."] * 3 + ["setval("] * 2 + [" ADD "] * 6
    )
    assert sum("\t" in line for line in lines) == sum(
        len(read_input(sample_dir, name)) for name in COMPANY.names
    )
    assert lines[-1].endswith(
        "REFERENCES public.employees (employee_id) ON DELETE CASCADE;"
    )


@pytest.mark.parametrize(
    ("lines", "complaint"),
    [
        (VALID_DUMP[:10], "ends inside a block"),
        (VALID_DUMP[2:], "0 blocks of salaries"),
        ([*VALID_DUMP[:9], "5\tAnn\tLee\tthree", "\\."], "damaged line"),
    ],
)
def test_restoring_corrupt_dump_fails_without_committing(
    spark, dataset, tmp_path, lines, complaint
):
    (tmp_path / "dump.sql").write_text("\n".join(lines))
    with pytest.raises(Exception, match=complaint):
        restores.restore_dump(
            dataset, COMPANY, read_lines(spark, str(tmp_path / "dump.sql"))
        )
    assert list(dataset.newest()) == []


def test_text_backup_round_trips_data_types_and_overwrites_previous_backup(
    spark, dataset, tmp_path
):
    df = create_df(
        spark,
        "note string, flag boolean, ratio double, day date, moment timestamp_ntz, small int",
        [
            (
                "\ufefffirst",
                True,
                0.1,
                date(2024, 2, 29),
                datetime(2024, 1, 1, 2, 3),
                -5,
            ),
            ("", None, float("nan"), None, None, None),
        ],
    ).coalesce(1)
    fields = tuple(Field(field.name, field.dataType) for field in df.schema)
    root = str(tmp_path / "backup")
    for name in ("old", "new"):
        dataset = dataset.change().replace(name, df).commit()
        Backup.write(dataset, Schema((Table(name, fields),)), root)
    backup = Backup.open(spark, root)
    assert list(backup.lines()) == ["new"] and to_multiset(
        backup.rows("new")
    ) == to_multiset(df)


def test_restores_latest_valid_dump_and_records_skip_reasons(spark, dataset):
    dump_with_orphan = [line.replace("Lee\t3", "Lee\t4") for line in VALID_DUMP]
    dumps = {1: VALID_DUMP, 4: VALID_DUMP, 6: dump_with_orphan, 9: VALID_DUMP[:10]}
    lines = [
        line
        for dump_no, dump in dumps.items()
        for line in number_lines(dump, 7, dump_no)
    ]
    restored = restores.restore_branches(
        dataset, COMPANY, create_df(spark, "dump_lines", lines)
    )
    assert collect_rows(restored["employees"]) == [(7, 4, 5, "Ann", "Lee", 3)]
    assert to_multiset(restored[restores.SKIPPED_DUMPS]) == to_multiset(
        [(7, 1, "superseded"), (7, 6, "orphan_rows"), (7, 9, "incomplete")]
    )
    sequences = restored[restores.RESTORED_SEQUENCES].select(
        "table_name", "last_issued", "last_id"
    )
    assert to_multiset(sequences) == to_multiset(
        [("departments", None, 3), ("employees", 8, 8)]
    )


def test_restored_branches_are_validated_and_can_be_backed_up_again(
    spark, dataset, tmp_path
):
    tables = company(dataset, [(1, "A")], [(2, "Ann", "Lee", 1)], [(2, 5), (7, 5)])
    tables = {
        name: tables[name].selectExpr("'north' AS script_id", "*")
        for name in COMPANY.names
    }
    sequences = [("north", 1, 9), ("empty", 0, 0)]
    sequences = create_df(
        spark, "script_id string, departments int, employees int", sequences
    )
    lines_df = write_branch_backups(
        tables, COMPANY, sequences, "script_id", f"{tmp_path}/first"
    )

    target = Dataset.open(spark, f"{tmp_path}/restored")
    restored = restores.restore_branch_backups(target, COMPANY, f"{tmp_path}/first")
    assert collect_tables(restored) == collect_tables(tables)
    invalid_df = restored[restores.INVALID_BRANCHES].select("script_id", "orphan_rows")
    assert collect_rows(invalid_df) == [("north", 1)]
    assert to_multiset(
        routine.back_up_branches(restored, f"{tmp_path}/second")
    ) == to_multiset(lines_df)


def test_rerun_replaces_previous_output_files_only_on_success(spark, tmp_path):
    root = str(tmp_path)
    dataset = company(
        routine.open_latest_dataset(spark, root), [(1, "A")], [(2, "Ann", "Lee", 1)]
    )
    table_files = list_data_files(dataset.root)

    def run_and_list_outputs(department_name):
        write_sql_backup(dataset, COMPANY, f"{root}/sql")
        routine.load_report_backup(spark, {}, root, department_name)
        return list_data_files(root) - list_data_files(dataset.root)

    first_outputs = run_and_list_outputs("A")
    with pytest.raises(Exception, match="made-up failure"):
        failing_df = spark.range(1).selectExpr(
            "id", "string(raise_error('made-up failure')) section"
        )
        write_report(failing_df, f"{root}/report")
    assert Dataset.open(spark, f"{root}/report")[REPORT].count() == 2

    assert first_outputs.isdisjoint(
        run_and_list_outputs("B")
    ) and table_files <= list_data_files(root)
    assert (
        spark.read.parquet(f"{root}/report/report", recursiveFileLookup=True).count()
        == 1
    )


@pytest.mark.parametrize("as_sql", [False, True])
def test_merge_can_be_reapplied_after_restore(spark, dataset, tmp_path, as_sql):
    incoming_df = create_df(
        spark, "salary_inserts", [(1, 0, None, 2, "9"), (2, 0, None, 2, "x")]
    )
    dataset = company(dataset, [], [(2, "Ann", "Lee", None)], [(2, 5)])
    root = f"{tmp_path}/backup"
    merged = merge_rows(dataset, SALARIES, incoming_df)
    if as_sql:
        lines_df = read_part_files(spark, write_sql_backup(dataset, COMPANY, root))
        restored = restores.restore_dump(merged, COMPANY, lines_df)
    else:
        restored = restores.restore_backup(merged, Backup.write(dataset, COMPANY, root))
    remerged = merge_rows(restored, SALARIES, incoming_df)
    assert [
        collect_rows(snapshot["salaries"]) for snapshot in (restored, remerged)
    ] == [[(2, 5)], [(2, 9)]]
    assert remerged[quarantine_table_name(SALARIES)].count() == 1


def test_scans_quarantine_malformed_rows(spark, dataset):
    dump_df = create_df(
        spark, "dump_lines", number_lines([*VALID_DUMP[:10], "6\tshort"], 1, 2)
    )
    extract = scans.scan_dumps(dataset, EMPLOYEES, dump_df)
    assert collect_rows(extract.quarantine) == [(1, 2, 11, "employees", "6\tshort")]

    script_df = create_df(
        spark,
        "script_lines",
        number_lines(["INSERT INTO employees x", "('short'),"], 1),
    )
    extract = scans.scan_scripts(dataset.newest(), EMPLOYEES, script_df)
    assert collect_rows(extract.quarantine) == [(1, 2, "employees", "('short'),")]
