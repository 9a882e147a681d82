"""Pipeline entry points: load missing data, write the reports, and take a backup.

Both pipelines keep all output under one root and are safe to rerun. Between runs, other jobs may
append to, merge into or delete from the tables that ``open_latest_dataset`` returns for that root::

    <root>/tables    <root>/report    <root>/backup
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from tablewarden.company import COMPANY, SALARIES
from tablewarden.plans.branches import BRANCHES, SCRIPT_ID, load_scripts
from tablewarden.plans.loading import load_once, record_violations
from tablewarden.plans.repairs import repair_branches
from tablewarden.plans.reports import branch_report, company_report, write_report
from tablewarden.runtime.scratch import scratch_scope
from tablewarden.runtime.threads import run_concurrently
from tablewarden.sources.backups import Backup
from tablewarden.sources.dataset import Dataset
from tablewarden.sources.sql_dump import write_branch_backups


class CompanyRunResult(NamedTuple):
    """Outputs of a company pipeline run."""

    dataset: Dataset
    report: DataFrame
    backup: Backup


class BranchRunResult(NamedTuple):
    """Outputs of a branch pipeline run."""

    dataset: Dataset
    report: DataFrame
    backup_lines: DataFrame


def open_latest_dataset(spark: SparkSession, root: str) -> Dataset:
    """Open the latest version of the dataset under ``root``."""
    return Dataset.open(spark, f"{root}/tables")


@scratch_scope()
def load_report_backup(
    spark: SparkSession,
    sources: Mapping[str, DataFrame],
    root: str,
    department_name: str,
) -> CompanyRunResult:
    """Load the company tables from ``sources`` if not already loaded, then report and back up.

    Every row is loaded. Constraint violations are logged and recorded in ``load_violations``.
    Validation, reporting and backup run concurrently against the same version of the tables.
    """
    dataset = load_once(open_latest_dataset(spark, root), COMPANY, sources).dataset

    def run_validation() -> Dataset:
        return record_violations(dataset, COMPANY)

    def run_report() -> DataFrame:
        return write_report(company_report(dataset, department_name), f"{root}/report")

    def run_backup() -> Backup:
        return Backup.write(dataset, COMPANY, f"{root}/backup")

    return CompanyRunResult(
        *run_concurrently(spark, [run_validation, run_report, run_backup])
    )


@scratch_scope()
def branch_load_report_backup(
    lines: DataFrame, root: str, department_name: str, repair: bool = False
) -> BranchRunResult:
    """Load each new branch from its insert script, then report on and back up all branches.

    With ``repair``, reload the salaries of existing employees for each branch whose salaries
    were rejected in this or an earlier run.
    """
    spark = lines.sparkSession
    dataset = load_scripts(open_latest_dataset(spark, root), COMPANY, lines)
    if repair:
        dataset = repair_branches(dataset, SALARIES, lines)

    def run_report() -> DataFrame:
        sections = branch_report(
            dataset, dataset[BRANCHES].select(SCRIPT_ID), department_name
        )
        return write_report(sections, f"{root}/report")

    run_backup = partial(back_up_branches, dataset, root)
    return BranchRunResult(dataset, *run_concurrently(spark, [run_report, run_backup]))


def back_up_branches(dataset: Dataset, root: str) -> DataFrame:
    """Run only the backup step: overwrite the branch backups under ``root`` and read them back."""
    return write_branch_backups(
        dataset, COMPANY, dataset[BRANCHES], SCRIPT_ID, f"{root}/backup"
    )
