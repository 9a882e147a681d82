"""Queries on the insert scripts of the branch databases."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tablewarden.company import COMPANY, EMPLOYEES, SALARIES
from tablewarden.plans import branches, routine
from tablewarden.plans.repairs import repair_branches
from tablewarden.plans.reports import salary_ranges
from tablewarden.plans.scans import scan_scripts
from tablewarden.queries.sql_parts import (
    NUMBER_SQL_PATTERN,
    amount_sql,
    fits_length_sql,
)
from tablewarden.queries.workspace import create_empty_dataset
from tablewarden.runtime.scratch import create_scratch_folder
from tablewarden.schema import Table
from tablewarden.sources.folder import InputFolder


def script_scan(
    spark: SparkSession, data_dir: str, table: Table = EMPLOYEES
) -> DataFrame:
    """Parse a table's rows in all scripts without constraint checks; quarantine malformed rows."""
    lines = InputFolder(spark, data_dir)["script_lines"]
    return scan_scripts(create_empty_dataset(spark), table, lines).rows


_TEXT_PATTERN = "(NULL|'(?:[^']|'')*')"
_ID_PATTERN = "(NULL|[0-9]{1,18})"

# Rows of the three tables. For well-formed rows, ``v`` holds the values as strings.
SCRIPT_ROWS_SQL = rf"""
WITH placed AS (
    SELECT *, arg_max(nullif(regexp_extract(line, '^INSERT INTO ([^ ]+) ', 1), ''), line_no)
              OVER (PARTITION BY script_id ORDER BY line_no) AS table_name
    FROM script_lines
),
shapes(table_name, literals) AS (
    VALUES ('departments', $${_TEXT_PATTERN}()()$$),
           ('employees', $${_TEXT_PATTERN} *, *{_TEXT_PATTERN} *, *{_ID_PATTERN}$$),
           ('salaries', $${_ID_PATTERN} *, *(NULL|{NUMBER_SQL_PATTERN})()$$)
),
script_rows AS (
    SELECT script_id, line_no, table_name, regexp_matches(line, shape) AS well_formed,
           list_transform(
               [regexp_extract(line, shape, 1), regexp_extract(line, shape, 2),
                regexp_extract(line, shape, 3)],
               lambda x: CASE WHEN x[1] = $$'$$ THEN replace(x[2:-2], $$''$$, $$'$$)
                              WHEN x NOT IN ('NULL', '') THEN x END) AS v
    FROM placed
    JOIN (SELECT table_name, '^\( *' || literals || ' *\)[,;] *$' AS shape FROM shapes)
        USING (table_name)
    WHERE line LIKE '(%'
)"""

SCRIPT_EMPLOYEES_SQL = f"""{SCRIPT_ROWS_SQL}
SELECT script_id, line_no, v[1] AS first_name, v[2] AS last_name, v[3]::BIGINT AS department_id
FROM script_rows
WHERE table_name = 'employees' AND well_formed
"""


def script_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load every script with constraints enforced; count input and stored rows per statement."""
    lines = InputFolder(spark, data_dir)["script_lines"]
    dataset = branches.load_scripts(create_empty_dataset(spark), COMPANY, lines)
    return branches.count_statement_rows(dataset, COMPANY)


# The rows each script loads, with salaries both before and after the repair.
LOADED_BRANCHES_SQL = f"""{SCRIPT_ROWS_SQL},
offered_departments AS (
    SELECT script_id, row_number() OVER (PARTITION BY script_id ORDER BY line_no) AS department_id,
           left(v[1], 255) AS department_name,
           {fits_length_sql("v[1]", 255)}
               AND count(*) OVER (PARTITION BY script_id, left(v[1], 255)) = 1 AS ok
    FROM script_rows WHERE table_name = 'departments'
),
loaded_departments AS (
    FROM offered_departments QUALIFY bool_and(ok IS TRUE) OVER (PARTITION BY script_id)
),
offered_employees AS (
    SELECT r.script_id,
           row_number() OVER (PARTITION BY r.script_id ORDER BY line_no) AS employee_id,
           left(v[1], 100) AS first_name, left(v[2], 100) AS last_name,
           department_id, department_name,
           {fits_length_sql("v[1]", 100)} AND {fits_length_sql("v[2]", 100)}
               AND (v[3] IS NULL OR department_id IS NOT NULL) AS ok
    FROM script_rows r
    LEFT JOIN loaded_departments d ON d.script_id = r.script_id AND department_id = v[3]::BIGINT
    WHERE table_name = 'employees'
),
loaded_employees AS (
    FROM offered_employees QUALIFY bool_and(ok IS TRUE) OVER (PARTITION BY script_id)
),
offered_salaries AS (
    SELECT r.script_id, employee_id, department_name, {amount_sql("v[2]")} AS salary,
           well_formed AND employee_id IS NULL AS is_surplus,
           salary IS NOT NULL
               AND count(employee_id) OVER (PARTITION BY r.script_id, employee_id) = 1 AS ok
    FROM script_rows r
    LEFT JOIN loaded_employees e
        ON e.script_id = r.script_id AND employee_id = try_cast(v[1] AS BIGINT)
    WHERE table_name = 'salaries'
),
loaded_salaries AS (
    FROM offered_salaries QUALIFY bool_and(ok IS TRUE) OVER (PARTITION BY script_id)
),
repaired_salaries AS (
    FROM offered_salaries WHERE NOT is_surplus
    QUALIFY bool_and(ok IS TRUE) OVER (PARTITION BY script_id)
),
scripts AS (SELECT DISTINCT script_id FROM script_lines)"""

STATEMENT_COUNTS_SQL = f"""{LOADED_BRANCHES_SQL},
loaded AS (
    SELECT script_id, 'departments' AS table_name FROM loaded_departments
    UNION ALL SELECT script_id, 'employees' FROM loaded_employees
    UNION ALL SELECT script_id, 'salaries' FROM loaded_salaries
)
SELECT script_id, table_name, coalesce(o.n, 0) AS offered_rows, coalesce(s.n, 0) AS stored_rows
FROM (SELECT script_id, unnest(['departments', 'employees', 'salaries']) AS table_name FROM scripts)
LEFT JOIN (SELECT script_id, table_name, count(*) AS n FROM script_rows GROUP BY ALL) o
    USING (script_id, table_name)
LEFT JOIN (SELECT script_id, table_name, count(*) AS n FROM loaded GROUP BY ALL) s
    USING (script_id, table_name)
"""


def script_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize failed statements by violation type, with the count and first line of each."""
    lines = InputFolder(spark, data_dir)["script_lines"]
    return branches.summarize_failures(
        branches.load_scripts(create_empty_dataset(spark), COMPANY, lines)
    )


def script_repair_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the scripts, dropping orphaned salary rows, and return each branch's salary ranges."""
    lines = InputFolder(spark, data_dir)["script_lines"]
    dataset = branches.load_scripts(create_empty_dataset(spark), COMPANY, lines)
    return salary_ranges(
        repair_branches(dataset, SALARIES, lines), [branches.SCRIPT_ID]
    )


REPAIRED_BRANCH_RANGES_SQL = f"""{LOADED_BRANCHES_SQL}
SELECT script_id, department_name, min(salary) AS min_salary, max(salary) AS max_salary
FROM repaired_salaries WHERE department_name IS NOT NULL
GROUP BY ALL
"""


def branch_load_report_backup(
    spark: SparkSession, data_dir: str, department_name: str = "Dispatch"
) -> DataFrame:
    """Run the branch pipeline twice on one root and return the three reports for each branch."""
    lines = InputFolder(spark, data_dir)["script_lines"]
    root = create_scratch_folder(spark)
    routine.branch_load_report_backup(lines, root, department_name)
    report = routine.branch_load_report_backup(lines, root, department_name).report
    return report.select(branches.SCRIPT_ID, *report.drop(branches.SCRIPT_ID).columns)


BRANCH_REPORTS_SQL = f"""{LOADED_BRANCHES_SQL}
SELECT script_id, 'total_employees' AS section, count(employee_id) AS total_employees
FROM scripts LEFT JOIN loaded_employees USING (script_id)
GROUP BY ALL
UNION ALL BY NAME
SELECT script_id, 'salary_ranges' AS section, department_name,
       min(salary) AS min_salary, max(salary) AS max_salary
FROM loaded_salaries WHERE department_name IS NOT NULL
GROUP BY ALL
UNION ALL BY NAME
SELECT script_id, 'department_members' AS section, department_name, first_name, last_name
FROM loaded_employees WHERE department_name = 'Dispatch'
"""
