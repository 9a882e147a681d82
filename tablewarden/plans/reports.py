"""Reports on the company tables, given as a dataset or any mapping of names to DataFrames.

Employees may be heavily skewed toward one department, so each report aggregates by department
id before joining in the department names.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    isnotnull,
    lit,
    percentile_approx,
)

from tablewarden.operators.joins import lookup_join
from tablewarden.operators.relational import (
    count_rows,
    filter_by_lookup,
    filter_equals,
    merge_ranges,
    range_by_group,
    union_all,
    union_labelled,
)
from tablewarden.runtime.sizing import with_size_stats
from tablewarden.sources.dataset import Dataset

Tables = Mapping[str, DataFrame]

REPORT = "report"

# Accuracy for percentile_approx: a quartile's relative rank error is at most 1 / accuracy.
_QUARTILE_ACCURACY = 1000


def salaried_employees(tables: Tables, scope: Sequence[str] = ()) -> DataFrame:
    """Inner join employees to their salaries. The ``scope`` columns identify each database."""
    return tables["employees"].join(tables["salaries"], [*scope, "employee_id"])


def staff_list(tables: Tables, scope: Sequence[str] = ()) -> DataFrame:
    """Return every employee with their ``department_name`` and ``salary``, null if missing."""
    employees = tables["employees"]
    with_department = lookup_join(
        employees, tables["departments"], [*scope, "department_id"], "left"
    )
    with_salary = with_department.join(
        tables["salaries"], [*scope, "employee_id"], "left"
    )
    return with_salary.select(*employees.columns, "department_name", "salary")


def department_ranges(tables: Tables, scope: Sequence[str] = ()) -> DataFrame:
    """Return the minimum and maximum salary for each department with a salaried employee."""
    department_key = [*scope, "department_id"]
    ranges = range_by_group(salaried_employees(tables, scope), department_key, "salary")
    return tables["departments"].join(ranges, department_key)


def salary_ranges(tables: Tables, scope: Sequence[str] = ()) -> DataFrame:
    """Return the minimum and maximum salary grouped by department name."""
    return merge_ranges(
        department_ranges(tables, scope), [*scope, "department_name"], "salary"
    )


def department_members(tables: Tables, department_name: str) -> DataFrame:
    """Return the names of a department's employees. Fails if ``department_name`` is ambiguous."""
    members = filter_by_lookup(
        tables["employees"],
        tables["departments"],
        key="department_id",
        name_column="department_name",
        name=department_name,
    )
    return members.select("first_name", "last_name")


def department_overview(tables: Tables) -> DataFrame:
    """Return head counts and the salary range for every department, including empty ones.

    Employees with a null or unknown department are grouped in an extra row with null id and name.
    """
    employees = tables["employees"].join(tables["salaries"], "employee_id", "left")
    department_stats = employees.groupBy(col("department_id").alias("_referred")).agg(
        count("*").alias("employee_count"),
        count("salary").alias("salaried_count"),
        F.min("salary").alias("min_salary"),
        F.max("salary").alias("max_salary"),
    )
    join_condition = col("department_id") == col("_referred")
    return (
        tables["departments"]
        .join(department_stats, join_condition, "full")
        .groupBy("department_id", "department_name")
        .agg(
            coalesce(F.sum("employee_count"), lit(0)).alias("employee_count"),
            coalesce(F.sum("salaried_count"), lit(0)).alias("salaried_count"),
            F.min("min_salary").alias("min_salary"),
            F.max("max_salary").alias("max_salary"),
        )
    )


def salary_coverage(tables: Tables) -> DataFrame:
    """Count the employees included in and excluded from the salary ranges, by department."""
    salaried_count = col("salaried_count")
    return department_overview(tables).select(
        "department_id",
        "department_name",
        "employee_count",
        salaried_count,
        (col("employee_count") - salaried_count).alias("unsalaried_count"),
        (isnotnull("department_id") & (salaried_count > 0)).alias("in_report"),
    )


def min_max_earners(tables: Tables) -> DataFrame:
    """Return the employees earning their department's minimum or maximum salary, including ties."""
    with_salary_range = lookup_join(
        salaried_employees(tables),
        with_size_stats(department_ranges(tables)),
        ["department_id"],
        keys_from=tables["employees"],
    )
    return with_salary_range.select(
        "employee_id",
        "first_name",
        "last_name",
        "department_name",
        "salary",
        (col("salary") == col("min_salary")).alias("is_lowest"),
        (col("salary") == col("max_salary")).alias("is_highest"),
    ).filter(col("is_lowest") | col("is_highest"))


def salary_quartiles(tables: Tables) -> DataFrame:
    """Return each department's exact salary range and quartiles estimated by a mergeable sketch."""
    quartiles = percentile_approx("salary", [0.25, 0.5, 0.75], _QUARTILE_ACCURACY)
    by_department = salaried_employees(tables).groupBy("department_id")
    salary_stats = by_department.agg(
        count("*").alias("salaried_count"),
        F.min("salary").alias("min_salary"),
        quartiles[0].alias("lower_quartile"),
        quartiles[1].alias("median_salary"),
        quartiles[2].alias("upper_quartile"),
        F.max("salary").alias("max_salary"),
    )
    return (
        tables["departments"].join(salary_stats, "department_id").drop("department_id")
    )


def company_report(tables: Tables, department_name: str) -> DataFrame:
    """Return the head count, salary ranges and a department's members, labelled by ``section``."""
    members = department_members(tables, department_name)
    return _union_report_sections(
        count_rows(tables["employees"], "total_employees"),
        salary_ranges(tables),
        members.withColumn("department_name", lit(department_name)),
    )


def branch_report(
    tables: Tables, branches: DataFrame, department_name: str
) -> DataFrame:
    """Build ``company_report`` for multiple databases at once; ``branches`` holds their ids."""
    scope = branches.columns
    totals = (
        union_all([branches, tables["employees"].select(*scope, "employee_id")])
        .groupBy(*scope)
        .agg(count("employee_id").alias("total_employees"))
    )
    matching_departments = with_size_stats(
        filter_equals(tables["departments"], "department_name", department_name)
    )
    members = lookup_join(
        tables["employees"], matching_departments, [*scope, "department_id"]
    )
    members = members.select(*scope, "department_name", "first_name", "last_name")
    return _union_report_sections(totals, salary_ranges(tables, scope), members)


def write_report(report: DataFrame, root: str) -> DataFrame:
    """Write a report under ``root``, replacing the previous one, and return a scan of it."""
    txn = Dataset.open(report.sparkSession, root).change()
    return txn.replace(REPORT, report, partition_by=["section"]).supersede()[REPORT]


def _union_report_sections(
    totals: DataFrame, ranges: DataFrame, members: DataFrame
) -> DataFrame:
    sections = {
        "total_employees": totals,
        "salary_ranges": ranges,
        "department_members": members,
    }
    return union_labelled(sections, "section")
