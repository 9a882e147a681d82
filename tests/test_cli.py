from tablewarden import COMPANY, Dataset
from tablewarden.cli import main
from tablewarden.plans.reports import REPORT
from tablewarden.plans.routine import open_latest_dataset
from tablewarden.queries.hosts import FILES_AFTER_SETUP_SQL
from tablewarden.sources.sql_dump import read_branch_backups
from tests.support import (
    to_multiset,
    company,
    create_df,
    read_input,
    collect_rows,
    run_sql,
)

SCRIPT = """\
INSERT INTO departments (department_name) VALUES
('Sales');
INSERT INTO employees (first_name, last_name, department_id) VALUES
-- the only one
('Ann', 'O''Neil', 1);
"""


def test_company_can_be_restored_from_backup_or_sql_dump(
    spark, sample_dir, tmp_path, capsys
):
    root = str(tmp_path / "company")
    main(
        ["company", "--source", sample_dir, "--root", root, "--department", "Treasury"]
    )
    main(["export-sql", "--root", root])
    dump_path = capsys.readouterr().out.splitlines()[-1]
    for backup_type, source_path in (("backup", f"{root}/backup"), ("dump", dump_path)):
        main(
            [
                "restore",
                f"--{backup_type}",
                source_path,
                "--root",
                str(tmp_path / backup_type),
            ]
        )
        restored = Dataset.open(spark, str(tmp_path / backup_type / "tables"))
        for name in COMPANY.names:
            assert to_multiset(restored[name]) == to_multiset(
                read_input(sample_dir, name)
            )


def test_branches_load_from_script_files(spark, tmp_path):
    (tmp_path / "north.sql").write_text(SCRIPT)
    (tmp_path / "south.sql").write_text(SCRIPT, newline="\r\n")
    root = str(tmp_path / "root")
    main(
        [
            "branches",
            "--scripts",
            f"{tmp_path}/*.sql",
            "--root",
            root,
            "--department",
            "Sales",
        ]
    )
    branches = [f"file:{tmp_path}/{name}.sql" for name in ("north", "south")]
    members_df = Dataset.open(spark, f"{root}/report")[REPORT].filter(
        "section = 'department_members'"
    )
    assert sorted(collect_rows(members_df.select("script_id", "last_name"))) == [
        (branch, "O'Neil") for branch in branches
    ]
    assert {
        row[0] for row in collect_rows(read_branch_backups(spark, f"{root}/backup"))
    } == {*branches}

    main(
        ["restore-branches", "--backup", f"{root}/backup", "--root", f"{tmp_path}/copy"]
    )
    restored_df, loaded_df = (
        open_latest_dataset(spark, path)["employees"]
        for path in (f"{tmp_path}/copy", root)
    )
    assert to_multiset(restored_df) == to_multiset(loaded_df)


def test_successive_commands_update_same_dataset(spark, tmp_path, capsys):
    root = str(tmp_path / "root")
    company(open_latest_dataset(spark, root), [(1, "Sales")])
    (tmp_path / "own.sql").write_text(
        "INSERT INTO employees VALUES (7, 'Ann', 'Lee', 1);"
    )
    main(
        [
            "import",
            "--root",
            root,
            "--table",
            "employees",
            "--files",
            f"{tmp_path}/own.sql",
        ]
    )
    changes = [
        (
            ["append", "--table", "employees"],
            "employee_inserts",
            (1, 1, "Bo", "Kim", 1),
        ),
        (["merge"], "salary_inserts", (1, 1, None, 8, "12")),
        (["delete"], "delete_requests", (1, None, 1, 7)),
    ]
    for command, name, row in changes:
        create_df(spark, name, [row]).write.parquet(f"{tmp_path}/{name}")
        main([*command, "--root", root, "--rows", f"{tmp_path}/{name}"])
    latest = open_latest_dataset(spark, root)
    assert [collect_rows(latest[n]) for n in COMPANY.names] == [
        [],
        [(8, "Bo", "Kim", None)],
        [(8, 12)],
    ]

    capsys.readouterr()
    main(["list-obsolete", "--root", root])
    assert capsys.readouterr().out.split() == latest.obsolete_folders() != []


def test_host_setup_is_idempotent_per_run_id(spark, sample_dir, tmp_path):
    command = [
        "set-up-hosts",
        "--source",
        sample_dir,
        "--root",
        str(tmp_path),
        "--run-id",
        "one",
    ]
    command += [
        "--address",
        "8.8.8.8",
        "--name",
        "edge-dns",
        "--move-port",
        "80",
        "8080",
    ]
    for _ in range(2):
        main([*command, "--reword", "Welcome to the server!", "This site is ready"])
    _, expected = run_sql(sample_dir, FILES_AFTER_SETUP_SQL)
    assert to_multiset(
        open_latest_dataset(spark, str(tmp_path))["host_files"]
    ) == to_multiset(r[:4] for r in expected)
