"""Command-line interface. Run ``python -m tablewarden <command> --help`` for usage."""

from __future__ import annotations

import argparse
import importlib
import inspect
import signal
import threading
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from tablewarden.company import COMPANY, SALARIES
from tablewarden.plans import hosts, restores, routine
from tablewarden.plans.appends import append_batches
from tablewarden.plans.imports import import_table
from tablewarden.plans.loading import record_violations
from tablewarden.plans.merges import merge_rows
from tablewarden.plans.staff import apply_delete_requests
from tablewarden.runtime.session import build_session
from tablewarden.sources.backups import Backup
from tablewarden.sources.dataset import Dataset
from tablewarden.sources.folder import InputFolder
from tablewarden.sources.lines import read_lines, read_part_files
from tablewarden.sources.scripts import read_scripts
from tablewarden.sources.sql_dump import write_sql_backup
from tablewarden.streaming import control, requests

Command = Callable[[SparkSession, argparse.Namespace], None]

_QUERY_MODULES = (
    *("reports", "checks", "loads", "deletes", "scripts"),
    *("dumps", "backups", "calculator", "hosts", "streams", "upkeep"),
)

_HELP = {
    "--source": "folder of input tables, each called <name>.parquet",
    "--root": "folder under which the job keeps its tables and other output",
    "--department": "name of the department whose members the report lists",
    "--table": f"one of {', '.join(COMPANY.names)}",
    "--rows": "Parquet file or folder with the offered rows or requests",
    "--files": "file, folder or pattern of insert scripts and dumps",
    "--backup": "folder of a text backup",
    "--run-id": "name of this run; repeating it edits only the files that it hasn't seen",
    "--address": "address of the name server",
    "--name": "host name to map to that address",
}


def main(argv: Sequence[str] | None = None) -> None:
    args = _build_parser().parse_args(argv)
    args.command(build_session(args.master), args)


def _company(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load the company tables if they are absent, write the reports and take a backup."""
    sources = InputFolder(spark, args.source)
    result = routine.load_report_backup(spark, sources, args.root, args.department)
    result.report.groupBy("section").count().show()


def _branches(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load each new branch from its insert script, write the reports and take backups."""
    if args.scripts:
        lines_df = read_scripts(spark, args.scripts)
    else:
        lines_df = InputFolder(spark, args.source)["script_lines"]
    result = routine.branch_load_report_backup(
        lines_df, args.root, args.department, args.repair
    )
    result.report.groupBy("section").count().show()


def _append(spark: SparkSession, args: argparse.Namespace) -> None:
    """Append each batch atomically to a stored table, and log the rejected batches."""
    dataset = routine.open_latest_dataset(spark, args.root)
    table = COMPANY[args.table]
    _print_row_counts(append_batches(dataset, table, spark.read.parquet(args.rows)))


def _merge(spark: SparkSession, args: argparse.Namespace) -> None:
    """Upsert the latest salary for each employee, and quarantine invalid rows."""
    dataset = routine.open_latest_dataset(spark, args.root)
    _print_row_counts(merge_rows(dataset, SALARIES, spark.read.parquet(args.rows)))


def _delete(spark: SparkSession, args: argparse.Namespace) -> None:
    """Delete the requested departments and employees, preserving referential integrity."""
    dataset = routine.open_latest_dataset(spark, args.root)
    _print_row_counts(apply_delete_requests(dataset, spark.read.parquet(args.rows)))


def _import(spark: SparkSession, args: argparse.Namespace) -> None:
    """Append one table's rows from SQL files without validation, mapping columns by header."""
    dataset = routine.open_latest_dataset(spark, args.root)
    table = COMPANY[args.table]
    _print_row_counts(import_table(dataset, table, read_lines(spark, args.files)))


def _set_up_hosts(spark: SparkSession, args: argparse.Namespace) -> None:
    """Update the host mapping, name server, ports and page text, once per file and run id."""
    dataset = routine.open_latest_dataset(spark, args.root)
    if args.source:
        dataset = hosts.add_files(
            dataset, InputFolder(spark, args.source)[hosts.HOST_FILES]
        )
    rewrites = [hosts.build_port_rewrite(*ports) for ports in args.move_port]
    rewrites += [hosts.build_page_rewrite(*phrases) for phrases in args.reword]
    dataset = hosts.set_up_hosts(
        dataset, args.run_id, args.address, args.name, rewrites
    )
    hosts.get_edited_files(dataset, args.run_id).groupBy("changed").count().show()


def _list_obsolete(spark: SparkSession, args: argparse.Namespace) -> None:
    """Print the folders under a root that no current table, report or backup uses."""
    for subdir in ("tables", "report", "backup", "sql"):
        for folder in Dataset.open(spark, f"{args.root}/{subdir}").obsolete_folders():
            print(folder)


def _export_sql(spark: SparkSession, args: argparse.Namespace) -> None:
    """Export the loaded company tables as one SQL script, and print its part-file folder."""
    dataset = routine.open_latest_dataset(spark, args.root)
    print(write_sql_backup(dataset, COMPANY, f"{args.root}/sql"))


def _restore(spark: SparkSession, args: argparse.Namespace) -> None:
    """Restore the company tables from a text backup or an SQL dump, and validate them."""
    dataset = routine.open_latest_dataset(spark, args.root)
    if args.backup:
        dataset = restores.restore_backup(dataset, Backup.open(spark, args.backup))
    else:
        dataset = restores.restore_dump(
            dataset, COMPANY, read_part_files(spark, args.dump)
        )
    _print_row_counts(record_violations(dataset, COMPANY))


def _restore_branches(spark: SparkSession, args: argparse.Namespace) -> None:
    """Restore and validate every branch from the backups written by the branches command."""
    dataset = routine.open_latest_dataset(spark, args.root)
    _print_row_counts(restores.restore_branch_backups(dataset, COMPANY, args.backup))


def _answer(spark: SparkSession, args: argparse.Namespace) -> None:
    """Respond to each arithmetic request once. SIGTERM and SIGINT stop the stream gracefully."""
    stop_event = threading.Event()
    for signum in (signal.SIGTERM, signal.SIGINT):
        signal.signal(signum, lambda *_: stop_event.set())
    requests_df = InputFolder(spark, args.source).stream("calc_requests")
    dataset = routine.open_latest_dataset(spark, args.root)
    control.run_until_stopped(
        requests.write_deduplicated_responses(dataset, requests_df, args.interval),
        stop_event,
    )


def _query(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a built-in query, and show its first rows or write the full result."""
    result_df = _discover_queries()[args.name](spark, args.source)
    if args.output:
        result_df.write.parquet(args.output)
    else:
        result_df.show()


def _print_row_counts(dataset: Dataset) -> None:
    for name in dataset:
        print(f"{name}: {dataset[name].count()} rows")


def _discover_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    modules = [
        importlib.import_module(f"tablewarden.queries.{name}")
        for name in _QUERY_MODULES
    ]
    return {
        name: func
        for module in modules
        for name, func in inspect.getmembers(module, inspect.isfunction)
        if func.__module__ == module.__name__ and not name.startswith("_")
    }


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tablewarden")
    parser.add_argument("--master", help="Spark master, unless spark-submit sets it")
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, command: Command, *required_options: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        subparser.set_defaults(command=command)
        for option in required_options:
            subparser.add_argument(option, required=True, help=_HELP[option])
        return subparser

    add_command("company", _company, "--source", "--root", "--department")

    branches_parser = add_command("branches", _branches, "--root", "--department")
    source_group = branches_parser.add_mutually_exclusive_group(required=True)
    source_group.add_argument("--source", help=_HELP["--source"])
    source_group.add_argument(
        "--scripts", help="folder or pattern of script files, one per branch"
    )
    branches_parser.add_argument(
        "--repair", action="store_true", help="mend rejected salaries"
    )

    add_command("append", _append, "--root", "--table", "--rows")
    add_command("merge", _merge, "--root", "--rows")
    add_command("delete", _delete, "--root", "--rows")
    add_command("import", _import, "--root", "--table", "--files")
    add_command("export-sql", _export_sql, "--root")
    add_command("restore-branches", _restore_branches, "--root", "--backup")
    add_command("list-obsolete", _list_obsolete, "--root")

    hosts_parser = add_command(
        "set-up-hosts", _set_up_hosts, "--root", "--run-id", "--address", "--name"
    )
    hosts_parser.add_argument(
        "--source", help="folder whose new host_files are stored first"
    )
    pair_kwargs = {
        "nargs": 2,
        "action": "append",
        "default": [],
        "metavar": ("OLD", "NEW"),
    }
    hosts_parser.add_argument(
        "--move-port", type=int, help="move the sites to another port", **pair_kwargs
    )
    hosts_parser.add_argument(
        "--reword", help="replace a phrase in the pages", **pair_kwargs
    )

    source_group = add_command(
        "restore", _restore, "--root"
    ).add_mutually_exclusive_group(required=True)
    source_group.add_argument("--backup", help=_HELP["--backup"])
    source_group.add_argument(
        "--dump", help="an SQL dump: one file, or a folder of its parts"
    )

    answer_parser = add_command("answer", _answer, "--source", "--root")
    answer_parser.add_argument(
        "--interval", help="such as '10 seconds'; without it, stop when caught up"
    )

    query_parser = add_command("query", _query, "--source")
    query_parser.add_argument(
        "name", choices=sorted(_discover_queries()), metavar="name", help="%(choices)s"
    )
    query_parser.add_argument("--output", help="new folder for the result, as Parquet")
    return parser
