"""Queries on the calculator's requests and forms."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tablewarden.functions.arithmetic import ADD, MULTIPLY
from tablewarden.operators import calculator
from tablewarden.queries.workspace import create_empty_dataset
from tablewarden.runtime.sizing import ensure_parallelism
from tablewarden.sources.folder import InputFolder


def validate_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each request's payload shape, operation and operand count."""
    validated = calculator.validate_requests(_read_requests(spark, data_dir))
    return validated.select("request_id", "shape", "operation", "operand_count")


def evaluate_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a JSON response for each request and return its status with the result or error."""
    responses = calculator.evaluate_requests(_read_requests(spark, data_dir))
    dataset = (
        create_empty_dataset(spark).change().replace("responses", responses).commit()
    )
    return dataset["responses"].drop("response")


def array_sum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sum for each valid add request, using arbitrary precision for integers."""
    return calculator.evaluate_distinct_requests(_read_requests(spark, data_dir), ADD)


def array_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the product for each valid multiply request, using arbitrary precision for integers."""
    return calculator.evaluate_distinct_requests(
        _read_requests(spark, data_dir), MULTIPLY
    )


def request_outcomes_by_caller(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count request outcomes per caller to show who sends each kind of invalid request."""
    return calculator.count_outcomes_by_caller(
        _read_requests(spark, data_dir, "caller_id")
    )


def parse_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each comma-separated token in the forms as a number, or null if it is invalid."""
    forms = InputFolder(spark, data_dir)["calc_forms"].select("form_id", "numbers_text")
    return calculator.parse_numbers(ensure_parallelism(forms))


def evaluate_forms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each form's result or error, along with its display text."""
    return calculator.evaluate_forms(
        ensure_parallelism(InputFolder(spark, data_dir)["calc_forms"])
    )


def _read_requests(
    spark: SparkSession, data_dir: str, *extra_columns: str
) -> DataFrame:
    requests = InputFolder(spark, data_dir)["calc_requests"]
    return ensure_parallelism(requests.select("request_id", *extra_columns, "body"))
