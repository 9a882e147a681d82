"""Multi-job workflows on a persistent root. Each job locates its tables by the root path alone."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if

from tablewarden.company import COMPANY, EMPLOYEES, SALARIES
from tablewarden.operators.joins import lookup_join
from tablewarden.operators.relational import merge_ranges, union_labelled
from tablewarden.plans import repairs, restores, routine
from tablewarden.plans.appends import append_batches
from tablewarden.plans.branches import SCRIPT_ID, load_scripts
from tablewarden.plans.merges import merge_rows
from tablewarden.plans.staff import apply_delete_requests
from tablewarden.queries.loads import EMPLOYEES_AFTER_BATCHES_SQL
from tablewarden.queries.scripts import LOADED_BRANCHES_SQL
from tablewarden.queries.sql_parts import amount_sql
from tablewarden.queries.workspace import create_empty_dataset
from tablewarden.runtime.scratch import create_scratch_folder
from tablewarden.sources import dumps
from tablewarden.sources.folder import InputFolder
from tablewarden.sources.scripts import SCRIPT_LINE_ORDERING

# Singular form of each table name, used in output column names and section labels.
_ROW_NAMES = {
    "departments": "department",
    "employees": "employee",
    "salaries": "salary",
}


def dataset_maintenance(
    spark: SparkSession, data_dir: str, department_name: str = "Field Service"
) -> DataFrame:
    """Load the company, append new hires, upsert salaries, apply deletes and rerun the routine.

    Returns the employees in the final backup, with their salaries and their department's salary
    range from the final report.
    """
    inputs = InputFolder(spark, data_dir)
    root = create_scratch_folder(spark)
    routine.load_report_backup(spark, inputs, root, department_name)
    append_batches(
        routine.open_latest_dataset(spark, root), EMPLOYEES, inputs["employee_inserts"]
    )
    merge_rows(
        routine.open_latest_dataset(spark, root), SALARIES, inputs["salary_inserts"]
    )
    apply_delete_requests(
        routine.open_latest_dataset(spark, root), inputs["delete_requests"]
    )
    dataset, report_df, backup = routine.load_report_backup(
        spark, {}, root, department_name
    )

    ranges_df = _get_salary_ranges(report_df).select(
        "department_name", "min_salary", "max_salary"
    )
    ranges_df = backup.rows("departments").join(ranges_df, "department_name")
    employees_df = lookup_join(
        backup.rows("employees"),
        ranges_df,
        ["department_id"],
        "left",
        keys_from=dataset["employees"],
    )
    employee_salaries_df = employees_df.join(
        backup.rows("salaries"), "employee_id", "left"
    )
    return employee_salaries_df.select(
        *EMPLOYEES.columns, "salary", "min_salary", "max_salary"
    )


STAFF_AFTER_MAINTENANCE_SQL = f"""
WITH newest AS (
    FROM (SELECT *, {amount_sql("salary")} AS amount FROM salary_inserts) WHERE amount IS NOT NULL
    QUALIFY 1 = row_number() OVER (
        PARTITION BY employee_id ORDER BY sent_at DESC NULLS LAST, row_id DESC)
),
closed AS (FROM departments SEMI JOIN delete_requests USING (department_id)),
staff AS (
    SELECT employee_id, first_name, last_name,
           if(closed.department_id IS NULL, hired.department_id, NULL) AS department_id,
           coalesce(amount, salaries.salary) AS salary
    FROM ({EMPLOYEES_AFTER_BATCHES_SQL}) AS hired ANTI JOIN delete_requests USING (employee_id)
    LEFT JOIN closed ON closed.department_id = hired.department_id
    LEFT JOIN salaries USING (employee_id) LEFT JOIN newest USING (employee_id)
),
placed AS (FROM staff LEFT JOIN departments USING (department_id))
SELECT * EXCLUDE (department_name) FROM placed
LEFT JOIN (
    SELECT department_name, min(salary) AS min_salary, max(salary) AS max_salary
    FROM placed GROUP BY ALL
) USING (department_name)
"""


def branch_repair(
    spark: SparkSession, data_dir: str, department_name: str = "Dispatch"
) -> DataFrame:
    """Run the branch routine once with repair disabled, then twice with it enabled.

    Returns each branch's repair outcome, its row counts in the final backup and its salary range
    from the final report.
    """
    lines_df = InputFolder(spark, data_dir)["script_lines"]
    root = create_scratch_folder(spark)
    for repair in (False, True, True):
        run = routine.branch_load_report_backup(lines_df, root, department_name, repair)
    is_row = col("role") == dumps.ROW
    count_exprs = [
        count_if(is_row & (col("table_name") == table_name)).alias(f"{row_name}_rows")
        for table_name, row_name in _ROW_NAMES.items()
    ]
    counts_df = (
        dumps.classify_lines(run.backup_lines, SCRIPT_LINE_ORDERING)
        .groupBy(SCRIPT_ID)
        .agg(*count_exprs)
    )
    ranges_df = merge_ranges(_get_salary_ranges(run.report), [SCRIPT_ID], "salary")
    outcomes_df = repairs.get_repair_outcomes(run.dataset, SALARIES)
    return outcomes_df.join(counts_df, SCRIPT_ID).join(ranges_df, SCRIPT_ID, "left")


REPAIR_OUTCOMES_SQL = f"""{LOADED_BRANCHES_SQL},
offers AS (
    SELECT script_id, bool_and(ok IS TRUE) AS accepted, count(*) FILTER (is_surplus) AS dropped
    FROM offered_salaries GROUP BY ALL
),
final AS (
    SELECT script_id, count(*) AS n,
           min(salary) FILTER (department_name IS NOT NULL) AS min_salary,
           max(salary) FILTER (department_name IS NOT NULL) AS max_salary
    FROM repaired_salaries GROUP BY ALL
)
SELECT script_id,
       CASE WHEN accepted IS NOT FALSE THEN 'not_needed'
            WHEN n > 0 THEN 'repaired' ELSE 'failed' END AS outcome,
       coalesce(dropped, 0) AS dropped_rows,
       (SELECT count(*) FROM loaded_departments WHERE script_id = s.script_id) AS department_rows,
       (SELECT count(*) FROM loaded_employees WHERE script_id = s.script_id) AS employee_rows,
       coalesce(n, 0) AS salary_rows, min_salary, max_salary
FROM scripts s LEFT JOIN offers USING (script_id) LEFT JOIN final USING (script_id)
"""


def branch_backup_restore(spark: SparkSession, data_dir: str) -> DataFrame:
    """Back up the branches and return every row and id counter restored from the backups alone."""
    lines_df = InputFolder(spark, data_dir)["script_lines"]
    root = create_scratch_folder(spark)
    routine.back_up_branches(
        load_scripts(create_empty_dataset(spark), COMPANY, lines_df), root
    )
    restored = restores.restore_branch_backups(
        create_empty_dataset(spark), COMPANY, f"{root}/backup"
    )
    sections = {
        table.name: restored[table.name].withColumnRenamed(table.primary_key[0], "id")
        for table in COMPANY
    }
    for table in COMPANY.serial_tables:
        counters_df = restored[restores.RESTORED_SEQUENCES].filter(
            col("table_name") == table.name
        )
        last_ids_df = counters_df.select(SCRIPT_ID, col("last_id").alias("id"))
        sections[f"{_ROW_NAMES[table.name]}_counter"] = last_ids_df
    combined_df = union_labelled(sections, "section")
    return combined_df.select(SCRIPT_ID, *combined_df.drop(SCRIPT_ID).columns)


BRANCH_ROWS_AND_COUNTERS_SQL = f"""{LOADED_BRANCHES_SQL}
SELECT script_id, 'departments' AS section, department_id AS id, department_name
FROM loaded_departments
UNION ALL BY NAME
SELECT script_id, 'employees' AS section, employee_id AS id, first_name, last_name, department_id
FROM loaded_employees
UNION ALL BY NAME
SELECT script_id, 'salaries' AS section, employee_id AS id, salary FROM loaded_salaries
UNION ALL BY NAME
SELECT script_id, 'department_counter' AS section, count(department_id) AS id
FROM scripts LEFT JOIN loaded_departments USING (script_id) GROUP BY ALL
UNION ALL BY NAME
SELECT script_id, 'employee_counter' AS section, count(employee_id) AS id
FROM scripts LEFT JOIN loaded_employees USING (script_id) GROUP BY ALL
"""


def _get_salary_ranges(report_df: DataFrame) -> DataFrame:
    return report_df.filter(col("section") == "salary_ranges")
