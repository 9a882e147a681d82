"""Load, append and merge queries. Each reads back and returns the data it wrote."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_distinct, lit, when
from pyspark.sql.types import LongType

from tablewarden.company import COMPANY, DEPARTMENTS, EMPLOYEES, MONEY, SALARIES
from tablewarden.operators.constraints import MISSING_PARENT
from tablewarden.operators.relational import count_rows, union_all, union_labelled
from tablewarden.plans import appends, loading, merges, routine, staff
from tablewarden.queries.reports import DEPARTMENT_MEMBERS_SQL, SALARY_RANGES_SQL
from tablewarden.queries.sql_parts import (
    LAST_EMPLOYEE_ID_SQL,
    VALID_SALARY_INSERTS_SQL,
    VALID_EMPLOYEE_SQL,
    amount_sql,
)
from tablewarden.queries.workspace import create_empty_dataset, create_working_copy
from tablewarden.runtime.scratch import create_scratch_folder
from tablewarden.schema import Field, Schema, Table
from tablewarden.sources.dataset import Dataset
from tablewarden.sources.folder import InputFolder

# Salary inserts cast to their target types, before any key constraints are checked.
TYPED_INSERTS = Table(
    name="typed_offers",
    fields=(
        Field("row_id", LongType()),
        Field("employee_id", LongType()),
        Field("salary", MONEY),
    ),
)

# Maps each employee insert's position in the input to its assigned id.
NUMBERED_INSERTS = Table(
    name="numbered_offers",
    fields=tuple(
        Field(name, LongType()) for name in ("row_id", "batch_id", "employee_id")
    ),
    serial="employee_id",
)


def load_report_backup(
    spark: SparkSession, data_dir: str, department_name: str = "Field Service"
) -> DataFrame:
    """Run the company pipeline twice on one root and return its reports and backup row counts.

    The tables are already loaded on the second run, so the result matches a single run.
    """
    inputs = InputFolder(spark, data_dir)
    root = create_scratch_folder(spark)
    routine.load_report_backup(spark, inputs, root, department_name)
    run = routine.load_report_backup(spark, inputs, root, department_name)
    report = run.report.select(
        "section",
        when(col("section") == "salary_ranges", col("department_name")).alias("name"),
        "first_name",
        "last_name",
        "min_salary",
        "max_salary",
        col("total_employees").alias("row_count"),
    )
    counts = {
        name: count_rows(lines, "row_count")
        for name, lines in run.backup.lines().items()
    }
    return union_all(
        [report, union_labelled(counts, "name").withColumn("section", lit("backup"))]
    )


REPORTS_AND_BACKUP_SIZES_SQL = f"""
SELECT section, name, first_name, last_name, min_salary, max_salary, row_count FROM (
    SELECT 'total_employees' AS section, count(*) AS row_count FROM employees
    UNION ALL BY NAME
    SELECT 'salary_ranges' AS section, department_name AS name, * FROM ({SALARY_RANGES_SQL})
    UNION ALL BY NAME
    SELECT 'department_members' AS section, * FROM ({DEPARTMENT_MEMBERS_SQL})
    UNION ALL BY NAME
    SELECT 'backup' AS section, * FROM (
        SELECT 'departments' AS name, count(*) AS row_count FROM departments
        UNION ALL SELECT 'employees', count(*) FROM employees
        UNION ALL SELECT 'salaries', count(*) FROM salaries
    )
)
"""


def load_once(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the same dataset three times and return row counts per table.

    The first load omits salaries, the second adds them, and the third is a no-op.
    """
    inputs = InputFolder(spark, data_dir)
    root = create_scratch_folder(spark)
    for schema in (Schema((DEPARTMENTS, EMPLOYEES)), COMPANY, COMPANY):
        dataset, rows_written = loading.load_once(
            Dataset.open(spark, root), schema, inputs
        )
    counts = {
        table.name: dataset[table.name].agg(
            count("*").alias("row_count"),
            count_distinct(*table.primary_key).alias("key_count"),
            lit(rows_written[table.name]).cast("bigint").alias("last_run_rows"),
        )
        for table in COMPANY
    }
    return union_labelled(counts, "table_name")


LOADED_TABLE_SIZES_SQL = """
SELECT *, row_count AS key_count, 0::BIGINT AS last_run_rows FROM (
    SELECT 'departments' AS table_name, count(*) AS row_count FROM departments
    UNION ALL SELECT 'employees', count(*) FROM employees
    UNION ALL SELECT 'salaries', count(*) FROM salaries
)
"""


def load_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load salary inserts into a typed table, quarantining rows whose salary cannot be cast."""
    inserts = InputFolder(spark, data_dir)["salary_inserts"]
    return loading.load_table(create_empty_dataset(spark), TYPED_INSERTS, inserts)[
        TYPED_INSERTS.name
    ]


TYPED_INSERTS_SQL = f"""
SELECT row_id, employee_id, amount AS salary
FROM (SELECT *, {amount_sql("salary")} AS amount FROM salary_inserts) AS offers
WHERE offers.salary IS NULL OR amount IS NOT NULL
"""


def insert_select(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill missing salaries with the department's range midpoint and return all salaries."""
    dataset = create_working_copy(
        InputFolder(spark, data_dir), linked=["employees", "salaries"]
    )
    return loading.insert_select(
        dataset, SALARIES, staff.compute_starting_salaries(dataset)
    )["salaries"]


SALARIES_WITH_MIDPOINTS_SQL = """
SELECT * FROM salaries
UNION ALL
SELECT employee_id, midpoint
FROM employees ANTI JOIN salaries USING (employee_id)
JOIN (
    SELECT department_id, round((min(salary) + max(salary)) * 0.5, 2)::DECIMAL(10, 2) AS midpoint
    FROM employees JOIN salaries USING (employee_id)
    GROUP BY ALL
) USING (department_id)
"""


def assign_serial(spark: SparkSession, data_dir: str, last_id: int = 53) -> DataFrame:
    """Assign ids after ``last_id`` to employee inserts by batch and row, and save the sequence."""
    inserts = InputFolder(spark, data_dir)["employee_inserts"].select(
        "row_id", "batch_id"
    )
    dataset = (
        create_empty_dataset(spark)
        .change()
        .set_last_id(NUMBERED_INSERTS, last_id)
        .commit()
    )
    numbered = appends.append_numbered(
        dataset, NUMBERED_INSERTS, inserts, ["batch_id", "row_id"]
    )
    return numbered[NUMBERED_INSERTS.name]


NUMBERED_INSERTS_SQL = """
SELECT row_id, batch_id, 53 + row_number() OVER (ORDER BY batch_id, row_id) AS employee_id
FROM employee_inserts
"""


def append_checked(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append each batch atomically with new ids, or reject it, and return all employees."""
    inputs = InputFolder(spark, data_dir)
    dataset = create_working_copy(inputs, linked=["departments", "employees"])
    return appends.append_batches(dataset, EMPLOYEES, inputs["employee_inserts"])[
        "employees"
    ]


EMPLOYEES_AFTER_BATCHES_SQL = f"""
SELECT * FROM employees
UNION ALL
SELECT {LAST_EMPLOYEE_ID_SQL} + row_number() OVER (ORDER BY batch_id, row_id),
       left(first_name, 100), left(last_name, 100), department_id
FROM employee_inserts
WHERE batch_id NOT IN (SELECT batch_id FROM employee_inserts WHERE NOT {VALID_EMPLOYEE_SQL})
"""


def append_department_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay a backlog of batches, enforcing unique names, and return all departments."""
    inputs = InputFolder(spark, data_dir)
    dataset = create_working_copy(inputs, linked=["departments"])
    return appends.append_batches(dataset, DEPARTMENTS, inputs["department_inserts"])[
        "departments"
    ]


def append_salary_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay a backlog of salary batches in order and return each batch's size and outcome."""
    inputs = InputFolder(spark, data_dir)
    dataset = create_working_copy(inputs, linked=["employees", "salaries"])
    dataset = appends.append_batches(dataset, SALARIES, inputs["salary_inserts"])
    return dataset[appends.batch_log_name(SALARIES)].replace(
        MISSING_PARENT, "no_employee", "outcome"
    )


def salary_repair_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill missing salaries from each employee's first valid insert and return all salaries."""
    inputs = InputFolder(spark, data_dir)
    dataset = create_working_copy(inputs, linked=["employees", "salaries"])
    return appends.append_rows(dataset, SALARIES, inputs["salary_inserts"])["salaries"]


SALARIES_AFTER_REPAIR_SQL = f"""
SELECT * FROM salaries
UNION ALL
SELECT employee_id, arg_min(amount, row_id)
FROM ({VALID_SALARY_INSERTS_SQL}) ANTI JOIN salaries USING (employee_id)
GROUP BY ALL
"""


def salary_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert each employee's latest valid salary and return all salaries with the merge action."""
    inputs = InputFolder(spark, data_dir)
    dataset = create_working_copy(inputs, linked=["employees", "salaries"])
    dataset = merges.merge_rows(dataset, SALARIES, inputs["salary_inserts"])
    actions = dataset[merges.merge_log_name(SALARIES)].select("employee_id", "action")
    merged = dataset["salaries"].join(actions, "employee_id", "left")
    return merged.fillna({"action": merges.UNCHANGED})


MERGED_SALARIES_SQL = f"""
SELECT employee_id, coalesce(amount, stored.salary) AS salary,
       CASE WHEN stored.salary IS NULL THEN 'inserted'
            WHEN amount <> stored.salary THEN 'updated'
            ELSE 'unchanged' END AS action
FROM salaries AS stored
FULL JOIN (
    SELECT * FROM ({VALID_SALARY_INSERTS_SQL})
    QUALIFY 1 = row_number() OVER (
        PARTITION BY employee_id ORDER BY sent_at DESC NULLS LAST, row_id DESC)
) USING (employee_id)
"""
