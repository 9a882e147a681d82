"""Deletes and their referential actions. Each runs on a working copy and reads its result back."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, lit
from pyspark.sql.types import LongType

from tablewarden.company import COMPANY, DEPARTMENTS, EMPLOYEES
from tablewarden.operators.relational import union_all, union_labelled
from tablewarden.plans import staff
from tablewarden.plans.appends import append_rows
from tablewarden.plans.deletes import delete_where
from tablewarden.plans.reports import department_overview
from tablewarden.queries.sql_parts import LAST_EMPLOYEE_ID_SQL, VALID_EMPLOYEE_SQL
from tablewarden.queries.workspace import create_working_copy
from tablewarden.schema import Field, ForeignKey, Schema, Table
from tablewarden.sources.folder import InputFolder


def _build_key_only_table(
    name: str, key: str | None, *foreign_keys: ForeignKey
) -> Table:
    """Build a table definition with only its key columns, which is all a delete needs."""
    primary_key = (key,) if key else ()
    fields = [Field(column, LongType(), required=True) for column in primary_key]
    fields += [Field(foreign_key.column, LongType()) for foreign_key in foreign_keys]
    return Table(name, tuple(fields), primary_key, foreign_keys=foreign_keys)


# Every foreign key is ON DELETE CASCADE. Deletes reach lineitem through both orders and supplier.
TPCH_SCHEMA = Schema(
    (
        _build_key_only_table("region", "r_regionkey"),
        _build_key_only_table(
            "nation", "n_nationkey", ForeignKey("n_regionkey", "region", "r_regionkey")
        ),
        _build_key_only_table(
            "customer", "c_custkey", ForeignKey("c_nationkey", "nation", "n_nationkey")
        ),
        _build_key_only_table(
            "supplier", "s_suppkey", ForeignKey("s_nationkey", "nation", "n_nationkey")
        ),
        _build_key_only_table(
            "orders", "o_orderkey", ForeignKey("o_custkey", "customer", "c_custkey")
        ),
        _build_key_only_table(
            "lineitem",
            None,
            ForeignKey("l_suppkey", "supplier", "s_suppkey"),
            ForeignKey("l_orderkey", "orders", "o_orderkey"),
        ),
    )
)

REMAINING_DEPARTMENTS_SQL = (
    "FROM departments ANTI JOIN delete_requests USING (department_id)"
)

REMAINING_EMPLOYEES_SQL = "FROM employees ANTI JOIN delete_requests USING (employee_id)"


def delete_set_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delete the requested departments with ON DELETE SET NULL and return the employees."""
    inputs = InputFolder(spark, data_dir)
    dataset = create_working_copy(inputs, linked=["departments", "employees"])
    dataset = staff.apply_delete_requests(
        dataset, inputs["delete_requests"], [DEPARTMENTS]
    )
    return dataset["employees"]


DETACHED_EMPLOYEES_SQL = """
SELECT employee_id, first_name, last_name,
       CASE WHEN deleted.department_id IS NULL THEN employees.department_id END AS department_id
FROM employees
LEFT JOIN (FROM departments SEMI JOIN delete_requests USING (department_id)) AS deleted
    ON deleted.department_id = employees.department_id
"""


def delete_cascade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cascade-delete the requested employees and return the remaining employees and salaries."""
    inputs = InputFolder(spark, data_dir)
    dataset = create_working_copy(inputs, linked=["employees", "salaries"])
    dataset = staff.apply_delete_requests(
        dataset, inputs["delete_requests"], [EMPLOYEES]
    )
    employee_ids = dataset["employees"].select("employee_id")
    return union_labelled(
        {"employees": employee_ids, "salaries": dataset["salaries"]}, "table_name"
    )


ROWS_AFTER_CASCADE_SQL = f"""
SELECT 'employees' AS table_name, employee_id, NULL AS salary FROM ({REMAINING_EMPLOYEES_SQL})
UNION ALL
SELECT 'salaries', employee_id, salary
FROM salaries
ANTI JOIN (FROM employees SEMI JOIN delete_requests USING (employee_id)) USING (employee_id)
"""


def delete_cascade_chain(
    spark: SparkSession, data_dir: str, region: str = "ASIA"
) -> DataFrame:
    """Cascade-delete a region and count the deleted and remaining rows in each table."""
    before = create_working_copy(InputFolder(spark, data_dir), linked=TPCH_SCHEMA.names)
    after = delete_where(before, TPCH_SCHEMA, "region", col("r_name") == region)
    is_kept = col("is_kept")
    aggregates = (
        (count_if(~is_kept) - count_if(is_kept)).alias("deleted_rows"),
        count_if(is_kept).alias("remaining_rows"),
    )
    before_flag = lit(False).alias("is_kept")
    after_flag = lit(True).alias("is_kept")
    counts = {
        name: union_all(
            [before[name].select(before_flag), after[name].select(after_flag)]
        ).agg(*aggregates)
        for name in TPCH_SCHEMA.names
    }
    return union_labelled(counts, "table_name")


REGION_CASCADE_COUNTS_SQL = """
WITH r AS (SELECT r_regionkey AS id, r_name = 'ASIA' AS gone FROM region),
n AS (SELECT n_nationkey AS id, n_regionkey IN (SELECT id FROM r WHERE gone) AS gone FROM nation),
c AS (SELECT c_custkey AS id, c_nationkey IN (SELECT id FROM n WHERE gone) AS gone FROM customer),
s AS (SELECT s_suppkey AS id, s_nationkey IN (SELECT id FROM n WHERE gone) AS gone FROM supplier),
o AS (SELECT o_orderkey AS id, o_custkey IN (SELECT id FROM c WHERE gone) AS gone FROM orders),
marked AS (
    SELECT 'region' AS table_name, gone FROM r
    UNION ALL SELECT 'nation', gone FROM n
    UNION ALL SELECT 'customer', gone FROM c
    UNION ALL SELECT 'supplier', gone FROM s
    UNION ALL SELECT 'orders', gone FROM o
    UNION ALL
    SELECT 'lineitem', l_orderkey IN (SELECT id FROM o WHERE gone)
                       OR l_suppkey IN (SELECT id FROM s WHERE gone)
    FROM lineitem
)
SELECT table_name, count(*) FILTER (gone) AS deleted_rows,
       count(marked.table_name) - deleted_rows AS remaining_rows
FROM unnest(['region', 'nation', 'customer', 'supplier', 'orders', 'lineitem']) AS t(table_name)
LEFT JOIN marked USING (table_name)
GROUP BY t.table_name
"""


def delete_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the dependent rows that deleting each requested target would remove or detach."""
    inputs = InputFolder(spark, data_dir)
    return staff.delete_impact(inputs, inputs["delete_requests"])


DELETE_IMPACT_SQL = f"""
WITH targets AS (
    SELECT 'departments' AS table_name, department_id AS target_id,
           count(DISTINCT request_id) AS requests,
           department_id IN (SELECT department_id FROM departments) AS is_stored
    FROM delete_requests WHERE department_id IS NOT NULL GROUP BY department_id
    UNION ALL
    SELECT 'employees', employee_id, count(DISTINCT request_id),
           employee_id IN (SELECT employee_id FROM employees)
    FROM delete_requests WHERE employee_id IS NOT NULL GROUP BY employee_id
)
SELECT *,
       (SELECT count(*) FROM ({REMAINING_EMPLOYEES_SQL})
        WHERE is_stored AND table_name = 'departments' AND department_id = target_id
       ) AS employees_detached,
       (SELECT count(*) FROM salaries
        WHERE is_stored AND table_name = 'employees' AND employee_id = target_id
       ) AS salaries_deleted
FROM targets
"""


def delete_then_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all delete requests at once, then return each department's headcount and salary range."""
    inputs = InputFolder(spark, data_dir)
    dataset = create_working_copy(inputs, linked=COMPANY.names)
    dataset = staff.apply_delete_requests(dataset, inputs["delete_requests"])
    return department_overview(dataset).drop("department_id", "salaried_count")


OVERVIEW_AFTER_DELETES_SQL = f"""
SELECT department_name, count(employee_id) AS employee_count,
       min(salary) AS min_salary, max(salary) AS max_salary
FROM ({REMAINING_EMPLOYEES_SQL}) LEFT JOIN salaries USING (employee_id)
FULL JOIN ({REMAINING_DEPARTMENTS_SQL}) USING (department_id)
GROUP BY ALL
"""


def delete_then_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the employees after applying deletes and then inserts. Deleted IDs are not reused."""
    inputs = InputFolder(spark, data_dir)
    dataset = create_working_copy(inputs, linked=COMPANY.names)
    dataset = staff.apply_delete_requests(
        dataset, inputs["delete_requests"], [EMPLOYEES]
    )
    return append_rows(dataset, EMPLOYEES, inputs["employee_inserts"])["employees"]


EMPLOYEES_AFTER_TURNOVER_SQL = f"""
{REMAINING_EMPLOYEES_SQL}
UNION ALL
SELECT {LAST_EMPLOYEE_ID_SQL} + row_number() OVER (ORDER BY row_id),
       left(first_name, 100), left(last_name, 100), department_id
FROM employee_inserts
WHERE {VALID_EMPLOYEE_SQL}
"""


def undo_repeated_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the employees after removing unsalaried duplicates created by a repeated import."""
    dataset = create_working_copy(
        InputFolder(spark, data_dir), linked=["employees", "salaries"]
    )
    return staff.undo_repeated_load(dataset)["employees"]


DEDUPLICATED_EMPLOYEES_SQL = """
SELECT employees.*
FROM employees LEFT JOIN salaries USING (employee_id)
QUALIFY salary IS NOT NULL
    OR employee_id = min(employee_id) OVER (PARTITION BY first_name, last_name, department_id)
"""
