"""Company table maintenance: delete requests, duplicate employees and missing salaries."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    isnotnull,
    lit,
    pmod,
    when,
    xxhash64,
)

from tablewarden.company import COMPANY, DEPARTMENTS, EMPLOYEES
from tablewarden.operators.constraints import check_unique
from tablewarden.operators.joins import lookup_join
from tablewarden.operators.relational import range_by_group, union_labelled
from tablewarden.plans.deletes import delete_keys
from tablewarden.plans.reports import salaried_employees
from tablewarden.runtime.scratch import materialize, scratch_scope
from tablewarden.runtime.sizing import is_small, with_size_stats
from tablewarden.schema import Table
from tablewarden.sources.dataset import Dataset

# Employees that match on these columns are treated as the same person.
PERSON_KEY = ("first_name", "last_name", "department_id")

# Prefiltering shuffles every name once and duplicates twice more, instead of every name twice.
# This pays off when at most half the rows are duplicated, which this distinct ratio guarantees.
_MIN_DISTINCT_RATIO = 0.75


def apply_delete_requests(
    dataset: Dataset,
    requests: DataFrame,
    tables: Sequence[Table] = (DEPARTMENTS, EMPLOYEES),
    defer: bool = False,
) -> Dataset:
    """Delete every row of ``tables`` whose primary key appears in ``requests``."""
    targets = {table.name: requests.select(*table.primary_key) for table in tables}
    return delete_keys(dataset, COMPANY, targets, defer)


def delete_impact(tables: Mapping[str, DataFrame], requests: DataFrame) -> DataFrame:
    """Dry-run ``apply_delete_requests``, counting the rows each delete would remove or detach."""

    def summarize_targets(table: Table) -> DataFrame:
        (key,) = table.primary_key
        requests_by_key = requests.dropna(subset=key).groupBy(key)
        request_counts = requests_by_key.agg(
            count_distinct("request_id").alias("requests")
        )
        stored_keys = tables[table.name].select(key, lit(True).alias("is_stored"))
        return request_counts.join(stored_keys, key, "left")

    ids_to_delete = requests.select("employee_id").distinct()
    remaining = tables["employees"].join(ids_to_delete, "employee_id", "left_anti")
    detached_counts = remaining.groupBy("department_id").agg(
        count("*").alias("employees_detached")
    )
    salary_counts = tables["salaries"].select(
        "employee_id", lit(1).alias("salaries_deleted")
    )
    impacts = {
        "departments": summarize_targets(DEPARTMENTS).join(
            detached_counts, "department_id", "left"
        ),
        "employees": summarize_targets(EMPLOYEES).join(
            salary_counts, "employee_id", "left"
        ),
    }
    count_columns = [
        coalesce(when(col("is_stored"), col(name)), lit(0)).cast("bigint").alias(name)
        for name in ("employees_detached", "salaries_deleted")
    ]
    return union_labelled(impacts, "table_name").select(
        "table_name",
        coalesce("department_id", "employee_id").alias("target_id"),
        "requests",
        isnotnull("is_stored").alias("is_stored"),
        *count_columns,
    )


def find_duplicate_employees(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Find employees stored under multiple IDs, for example after an import ran twice."""
    employees = tables["employees"]
    salary_flags = tables["salaries"].select(
        "employee_id", isnotnull("salary").alias("is_paid")
    )
    if not is_small(salary_flags):
        # IDs compress so well that AQE would coalesce too many rows into one task's memory.
        num_partitions = int(
            salary_flags.sparkSession.conf.get("spark.sql.shuffle.partitions")
        )
        salary_flags = salary_flags.repartition(num_partitions, "employee_id")
        employees = _find_duplicate_candidates(employees, salary_flags, num_partitions)
    joined = employees.join(salary_flags, "employee_id", "left")
    person_stats = joined.groupBy(*PERSON_KEY).agg(
        count("*").alias("copies"),
        count_if("is_paid").alias("salaried_copies"),
        F.min("employee_id").alias("first_id"),
        F.max("employee_id").alias("last_id"),
    )
    return person_stats.filter(col("copies") > 1)


def _find_duplicate_candidates(
    employees: DataFrame, salary_flags: DataFrame, num_buckets: int
) -> DataFrame:
    """Filter out employees with no duplicates, so their names are not shuffled for the join.

    Rows are hashed by ``PERSON_KEY`` into ``num_buckets`` buckets. Buckets with a high duplicate
    ratio, whether from one key or many, bypass the filter to avoid skewed tasks. The estimate
    that identifies those buckets affects only the query plan, never the result.
    """
    person_hash = xxhash64(*PERSON_KEY)
    bucket = pmod(person_hash, lit(num_buckets))
    distinct_ratios = (
        employees.groupBy(bucket)
        .agg(approx_count_distinct(person_hash) / count("*"))
        .collect()
    )
    bypass_buckets = [
        bucket_id for bucket_id, ratio in distinct_ratios if ratio < _MIN_DISTINCT_RATIO
    ]
    # An employee with two salary rows is counted twice after the join, even if stored once.
    if (
        len(bypass_buckets) == len(distinct_ratios)
        or not check_unique(salary_flags, ["employee_id"]).isEmpty()
    ):
        return employees
    # Put the department first so the sort compares integers before strings.
    rows_per_person = count("*").over(Window.partitionBy(*reversed(PERSON_KEY)))
    with_counts = employees.filter(~bucket.isin(bypass_buckets)).withColumn(
        "_copies", rows_per_person
    )
    duplicates = with_counts.filter(col("_copies") > 1).drop("_copies")
    return duplicates.union(employees.filter(bucket.isin(bypass_buckets)))


@scratch_scope()
def undo_repeated_load(dataset: Dataset) -> Dataset:
    """Deduplicate employees, keeping each person's lowest ID and any duplicate with a salary."""
    employees = dataset["employees"]
    first_ids = employees.groupBy(*PERSON_KEY).agg(
        F.min("employee_id").alias("employee_id")
    )
    ids_to_keep = first_ids.select("employee_id").union(
        dataset["salaries"].select("employee_id")
    )
    ids_to_delete = employees.select("employee_id").join(
        ids_to_keep, "employee_id", "left_anti"
    )
    return delete_keys(dataset, COMPANY, {"employees": materialize(ids_to_delete)})


def compute_starting_salaries(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the midpoint of the department's salary range for each employee without a salary."""
    ranges = with_size_stats(
        range_by_group(salaried_employees(tables), ["department_id"], "salary")
    )
    employees = tables["employees"].select("employee_id", "department_id")
    unsalaried = employees.join(tables["salaries"], "employee_id", "left_anti")
    midpoint = (col("min_salary") + col("max_salary")) / 2
    matched = lookup_join(unsalaried, ranges, ["department_id"], keys_from=employees)
    return matched.select("employee_id", midpoint.alias("salary"))
