"""Read-only queries that validate incoming rows against the company schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tablewarden.company import DEPARTMENTS, EMPLOYEES, SALARIES
from tablewarden.operators import constraints, screening
from tablewarden.operators.constraints import RowValidator
from tablewarden.operators.relational import union_labelled
from tablewarden.plans.appends import audit_batches
from tablewarden.queries.sql_parts import amount_sql, fits_length_sql, is_number_sql
from tablewarden.sources.folder import InputFolder

# Maps each table of incoming rows to its target table.
INSERT_TARGETS = {
    "department_inserts": DEPARTMENTS,
    "employee_inserts": EMPLOYEES,
    "salary_inserts": SALARIES,
}


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find NOT NULL violations in the incoming rows."""
    inputs = InputFolder(spark, data_dir)
    violations = {
        name: RowValidator(inputs[name], table).nulls().violations("row_id")
        for name, table in INSERT_TARGETS.items()
    }
    return union_labelled(violations, "table_name").drop("value", "problem")


INCOMING_VALUES_SQL = """
SELECT 'department_inserts' AS table_name, row_id, 'department_name' AS column_name,
       department_name AS value
FROM department_inserts
UNION ALL SELECT 'employee_inserts', row_id, 'first_name', first_name FROM employee_inserts
UNION ALL SELECT 'employee_inserts', row_id, 'last_name', last_name FROM employee_inserts
UNION ALL SELECT 'salary_inserts', row_id, 'employee_id', employee_id::TEXT FROM salary_inserts
UNION ALL SELECT 'salary_inserts', row_id, 'salary', salary FROM salary_inserts
"""

NULL_VIOLATIONS_SQL = (
    f"SELECT * EXCLUDE (value) FROM ({INCOMING_VALUES_SQL}) WHERE value IS NULL"
)


def check_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find incoming values that are too long, non-numeric, or out of range for their column."""
    inputs = InputFolder(spark, data_dir)
    violations = {
        name: RowValidator(inputs[name], table).types().violations("row_id")
        for name, table in INSERT_TARGETS.items()
    }
    return union_labelled(violations, "table_name")


TYPE_VIOLATIONS_SQL = f"""
SELECT *, CASE
    WHEN column_name = 'department_name' AND NOT {fits_length_sql("value", 255)} THEN 'too_long'
    WHEN table_name = 'employee_inserts' AND NOT {fits_length_sql("value", 100)} THEN 'too_long'
    WHEN column_name = 'salary' AND NOT {is_number_sql("value")} THEN 'not_a_number'
    WHEN column_name = 'salary' AND {amount_sql("value")} IS NULL THEN 'out_of_range'
END AS problem
FROM ({INCOMING_VALUES_SQL})
WHERE value IS NOT NULL AND problem IS NOT NULL
"""


def check_primary_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find incoming salary keys that are null, duplicated or already stored."""
    inputs = InputFolder(spark, data_dir)
    return constraints.check_primary_key(
        inputs["salary_inserts"], SALARIES.primary_key, stored=inputs["salaries"]
    )


SALARY_KEY_VIOLATIONS_SQL = """
SELECT employee_id, if(employee_id IS NULL, 'null_key', 'repeated_key') AS problem, offered_rows,
       coalesce(held, 0) AS stored_rows
FROM (SELECT employee_id, count(*) AS offered_rows FROM salary_inserts GROUP BY ALL)
LEFT JOIN (SELECT employee_id, count(*) AS held FROM salaries GROUP BY ALL) USING (employee_id)
WHERE employee_id IS NULL OR offered_rows + stored_rows > 1
"""


def check_composite_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find violations of a composite primary key on order and line number in ``lineitem``."""
    line_items = InputFolder(spark, data_dir)["lineitem"]
    violations = constraints.check_primary_key(
        line_items, ["l_orderkey", "l_linenumber"]
    )
    return violations.withColumnRenamed("offered_rows", "row_count").drop("stored_rows")


LINE_ITEM_KEY_VIOLATIONS_SQL = """
SELECT l_orderkey, l_linenumber,
       if(l_orderkey IS NULL OR l_linenumber IS NULL, 'null_key', 'repeated_key') AS problem,
       count(*) AS row_count
FROM lineitem
GROUP BY ALL HAVING row_count > 1 OR problem = 'null_key'
"""


def check_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find incoming department names that are duplicated or already stored, by exact match."""
    inputs = InputFolder(spark, data_dir)
    return constraints.check_unique(
        inputs["department_inserts"], ["department_name"], stored=inputs["departments"]
    )


DUPLICATE_DEPARTMENT_NAMES_SQL = """
SELECT department_name, offered_rows, coalesce(held, 0) AS stored_rows
FROM (SELECT department_name, count(*) AS offered_rows FROM department_inserts GROUP BY ALL)
LEFT JOIN (SELECT department_name, count(*) AS held FROM departments GROUP BY ALL)
    USING (department_name)
WHERE department_name IS NOT NULL AND offered_rows + stored_rows > 1
"""


def check_foreign_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find incoming rows that reference a missing department or employee."""
    inputs = InputFolder(spark, data_dir)
    violations = {
        name: RowValidator(inputs[name], table)
        .parents(inputs)
        .violations("row_id", "batch_id")
        for name, table in INSERT_TARGETS.items()
        if table.foreign_keys
    }
    missing_key = col("value").cast("bigint").alias("missing_key")
    orphans = union_labelled(violations, "table_name")
    return orphans.select("table_name", "row_id", "batch_id", missing_key)


ORPHAN_INSERTS_SQL = """
SELECT 'employee_inserts' AS table_name, row_id, batch_id, department_id AS missing_key
FROM employee_inserts ANTI JOIN departments USING (department_id)
WHERE department_id IS NOT NULL
UNION ALL
SELECT 'salary_inserts', row_id, batch_id, employee_id
FROM salary_inserts ANTI JOIN employees USING (employee_id)
WHERE employee_id IS NOT NULL
"""


def integrity_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run each incoming batch and count its rows by violation type."""
    inputs = InputFolder(spark, data_dir)
    audits = {
        name: audit_batches(inputs, table, inputs[name])
        for name, table in INSERT_TARGETS.items()
    }
    return union_labelled(audits, "table_name")


BATCH_AUDIT_SQL = f"""
WITH names AS (SELECT *, left(department_name, 255) AS cut FROM department_inserts),
judged AS (
    SELECT 'department_inserts' AS table_name, batch_id, cut IS NULL AS has_null,
           NOT {fits_length_sql("department_name", 255)} AS misfits,
           cut IN (SELECT department_name FROM departments)
               OR count(cut) OVER (PARTITION BY batch_id, cut) > 1 AS clashes,
           false AS is_orphan
    FROM names
    UNION ALL
    SELECT 'employee_inserts', batch_id, first_name IS NULL OR last_name IS NULL,
           NOT ({fits_length_sql("first_name", 100)} AND {fits_length_sql("last_name", 100)}), false,
           department_id IS NOT NULL
               AND department_id NOT IN (SELECT department_id FROM departments)
    FROM employee_inserts
    UNION ALL
    SELECT 'salary_inserts', batch_id, employee_id IS NULL OR salary IS NULL,
           salary IS NOT NULL AND {amount_sql("salary")} IS NULL,
           employee_id IN (SELECT employee_id FROM salaries)
               OR count(employee_id) OVER (PARTITION BY batch_id, employee_id) > 1,
           employee_id IS NOT NULL AND employee_id NOT IN (SELECT employee_id FROM employees)
    FROM salary_inserts
)
SELECT table_name, batch_id, count(*) AS row_count, count(*) FILTER (has_null) AS null_rows,
       count(*) FILTER (misfits) AS type_rows, count(*) FILTER (clashes) AS key_rows,
       count(*) FILTER (is_orphan) AS orphan_rows,
       null_rows + type_rows + key_rows + orphan_rows = 0 AS acceptable
FROM judged
GROUP BY table_name, batch_id
"""


def key_cardinality_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the cardinality of each incoming key column to gauge its duplicate rate."""
    inputs = InputFolder(spark, data_dir)
    keys = {
        "department_inserts": "department_name",
        "employee_inserts": "department_id",
        "salary_inserts": "employee_id",
    }
    estimates = {
        name: screening.estimate_key_cardinality(inputs[name], key)
        for name, key in keys.items()
    }
    return union_labelled(estimates, "table_name")


def orphan_screen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find incoming salaries that reference missing employees, using a bitmap of employee IDs."""
    inputs = InputFolder(spark, data_dir)
    incoming = inputs["salary_inserts"].select("row_id", "batch_id", "employee_id")
    return screening.find_orphans_by_bitmap(
        incoming, inputs["employees"], "employee_id"
    )


ORPHAN_SALARIES_SQL = """
SELECT row_id, batch_id, employee_id
FROM salary_inserts ANTI JOIN employees USING (employee_id)
WHERE employee_id IS NOT NULL
"""
