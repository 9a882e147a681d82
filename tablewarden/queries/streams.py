"""Streaming jobs that process all available input and return the final written state."""

from __future__ import annotations

import threading

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_contains, lit, when

from tablewarden.company import COMPANY, EMPLOYEES, SALARIES
from tablewarden.operators.constraints import VIOLATIONS
from tablewarden.operators.relational import union_all
from tablewarden.plans.appends import issued_ids_table_name
from tablewarden.plans.loading import quarantine_table_name
from tablewarden.queries.deletes import DETACHED_EMPLOYEES_SQL
from tablewarden.queries.loads import MERGED_SALARIES_SQL
from tablewarden.queries.sql_parts import amount_sql
from tablewarden.queries.workspace import create_empty_dataset, create_working_copy
from tablewarden.runtime.scratch import create_scratch_folder
from tablewarden.runtime.sizing import ensure_parallelism
from tablewarden.sources.folder import InputFolder
from tablewarden.streaming import changes, control, requests


def evaluate_stream(
    spark: SparkSession, data_dir: str, stop_event: threading.Event | None = None
) -> DataFrame:
    """Return one response per request delivery, stopping early if ``stop_event`` is set."""
    root = create_scratch_folder(spark)
    stream = _read_request_stream(InputFolder(spark, data_dir))
    query = requests.write_responses(stream, f"{root}/responses", f"{root}/checkpoint")
    control.run_until_stopped(query, stop_event or threading.Event())
    return spark.read.parquet(f"{root}/responses").drop("response")


def evaluate_stream_once(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return exactly one response per request, regardless of duplicate or late deliveries."""
    dataset = create_empty_dataset(spark)
    stream = _read_request_stream(InputFolder(spark, data_dir))
    requests.write_deduplicated_responses(dataset, stream).awaitTermination()
    return dataset.newest()[requests.RESPONSES].drop("response")


def request_outcomes_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly counts of calculator results and errors."""
    dataset = create_empty_dataset(spark)
    stream = _read_request_stream(InputFolder(spark, data_dir))
    requests.count_outcomes(dataset, stream).awaitTermination()
    return dataset.newest()[requests.HOURLY_OUTCOMES]


def salary_check_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate streamed salary inserts; return each with its parsed amount or quarantine reason."""
    inputs = InputFolder(spark, data_dir)
    dataset = create_working_copy(inputs, linked=["employees"])
    changes.validate_incoming_rows(
        dataset, SALARIES, inputs.stream("salary_inserts")
    ).awaitTermination()
    dataset = dataset.newest()

    lacks_employee = array_contains(f"{VIOLATIONS}.column_name", "employee_id")
    reason = when(lacks_employee, "no_employee").otherwise("bad_salary")
    valid_df = dataset[changes.get_validated_table_name(SALARIES)].withColumn(
        "outcome", lit("accepted")
    )
    quarantined_df = (
        dataset[quarantine_table_name(SALARIES)]
        .withColumn("outcome", reason)
        .drop("salary")
    )
    return union_all([valid_df, quarantined_df]).select(
        "row_id", "employee_id", "salary", "outcome"
    )


SALARY_INSERT_OUTCOMES_SQL = f"""
SELECT row_id, employee_id, CASE WHEN is_known THEN amount END AS salary,
       CASE WHEN is_known IS NOT TRUE THEN 'no_employee'
            WHEN amount IS NULL THEN 'bad_salary' ELSE 'accepted' END AS outcome
FROM (
    SELECT row_id, employee_id, {amount_sql("salary")} AS amount,
           employee_id IN (SELECT employee_id FROM employees) AS is_known
    FROM salary_inserts
)
"""


def salary_ranges_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain department salary ranges while merging streamed salary changes."""
    inputs = InputFolder(spark, data_dir)
    dataset = create_working_copy(inputs, linked=COMPANY.names)
    changes.maintain_salary_ranges(
        dataset, inputs.stream("salary_inserts")
    ).awaitTermination()
    return dataset.newest()[changes.SALARY_RANGES].drop("department_id")


RANGES_AFTER_MERGE_SQL = f"""
SELECT department_name, min(salary) AS min_salary, max(salary) AS max_salary
FROM departments JOIN employees USING (department_id)
JOIN ({MERGED_SALARIES_SQL}) USING (employee_id)
GROUP BY ALL
"""


def employee_append_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append valid streamed employees and return the stored rows with their source ``row_id``."""
    inputs = InputFolder(spark, data_dir)
    dataset = create_working_copy(inputs, linked=["departments", "employees"])
    changes.append_incoming_rows(
        dataset, EMPLOYEES, inputs.stream("employee_inserts")
    ).awaitTermination()
    dataset = dataset.newest()
    inserted_df = dataset[issued_ids_table_name(EMPLOYEES)].join(
        dataset["employees"], "employee_id"
    )
    return inserted_df.select("row_id", *EMPLOYEES.columns)


def delete_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply streamed delete requests and return the remaining employees with their salaries."""
    inputs = InputFolder(spark, data_dir)
    dataset = create_working_copy(inputs, linked=COMPANY.names)
    changes.apply_deletes(dataset, inputs.stream("delete_requests")).awaitTermination()
    dataset = dataset.newest()
    return dataset["employees"].join(dataset["salaries"], "employee_id", "left")


STAFF_AFTER_DELETES_SQL = f"""
FROM ({DETACHED_EMPLOYEES_SQL}) ANTI JOIN delete_requests USING (employee_id)
LEFT JOIN salaries USING (employee_id)
"""


def _read_request_stream(inputs: InputFolder) -> DataFrame:
    return ensure_parallelism(
        inputs.stream("calc_requests"), sized_like=inputs["calc_requests"]
    )
