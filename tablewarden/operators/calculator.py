"""Bulk evaluation of arithmetic requests.

A request is the JSON object ``{"operation": "add" | "multiply", "numbers": [...]}``, and a form
is an operation with comma-separated text. Invalid input produces an error row and never fails the
job. Unless noted otherwise, operators run row by row in the JVM and support both batch and
streaming DataFrames.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    count,
    count_if,
    forall,
    isnotnull,
    isnull,
    lit,
    posexplode,
    regexp_replace,
    replace,
    size,
    split,
    struct,
    substring_index,
    to_json,
    transform,
    when,
)

from tablewarden.functions import arithmetic, strict_json
from tablewarden.functions.arithmetic import ADD, MULTIPLY, OPERATIONS
from tablewarden.functions.number_text import parse_number
from tablewarden.functions.strict_json import NUMBER_PATTERN, WHITESPACE_PATTERN
from tablewarden.operators.relational import with_column_evaluated_once
from tablewarden.runtime.scratch import materialize

INVALID_INPUT = "Invalid input"
INVALID_OPERATION = "Invalid operation"
INVALID_NUMBERS = "Invalid numbers"

STATUS_OK = 200
STATUS_BAD_REQUEST = 400

# The columns that fully determine a response.
ANSWER_COLUMNS = ("result", "result_exact", "error")

# Fast path: most requests are valid and have no extra fields, so they can skip the JSON parser.
_SIMPLE_OPERATION_PATTERN = rf'{WHITESPACE_PATTERN}"operation"{WHITESPACE_PATTERN}:{WHITESPACE_PATTERN}"(?:{ADD}|{MULTIPLY})"{WHITESPACE_PATTERN}'
_SIMPLE_NUMBERS_PATTERN = rf'{WHITESPACE_PATTERN}"numbers"{WHITESPACE_PATTERN}:{WHITESPACE_PATTERN}\[{NUMBER_PATTERN}(?:, ?+{NUMBER_PATTERN})*+\]{WHITESPACE_PATTERN}'
_SIMPLE_REQUEST_PATTERN = rf"\A\{{(?:{_SIMPLE_OPERATION_PATTERN},{_SIMPLE_NUMBERS_PATTERN}|{_SIMPLE_NUMBERS_PATTERN},{_SIMPLE_OPERATION_PATTERN})\}}{WHITESPACE_PATTERN}\z"


def validate_requests(requests: DataFrame, body_col: str = "body") -> DataFrame:
    """Replace ``body_col`` with parsed fields and validation results, without evaluating it.

    ``shape`` is ``malformed``, ``not_object``, ``missing_key`` or ``complete``. For a complete
    request, ``operation`` is set if it is a string, and ``operand_count`` is set if the numbers
    are an array. ``operands`` holds the comma-separated literals if all are numbers or booleans.
    ``error`` is the message returned to the caller, or null for a valid request.
    """
    body = col(body_col)
    is_simple = col("_is_plain")
    members = col("_members")
    parsed = requests.withColumn("_is_plain", body.rlike(_SIMPLE_REQUEST_PATTERN))
    members_expr = strict_json.parse_members(body, ["operation", "numbers"])
    parsed = with_column_evaluated_once(
        parsed, "_members", when(~is_simple, members_expr)
    )
    operation = members["operation"]
    numbers = members["numbers"]
    has_keys = isnotnull(operation) & isnotnull(numbers)

    def choose_path(fast_path: Column, fallback: Column) -> Column:
        return when(is_simple, fast_path).when(has_keys, fallback)

    simple_operation = when(body.contains(f'"{ADD}"'), ADD).otherwise(MULTIPLY)
    simple_list = substring_index(substring_index(body, "]", 1), "[", -1)
    simple_count = size(split(simple_list, ","))
    fields = {
        "shape": when(is_simple | has_keys, "complete")
        .when(isnull(members), "malformed")
        .when(strict_json.starts_object(body), "missing_key")
        .otherwise("not_object"),
        "operation": choose_path(simple_operation, strict_json.as_string(operation)),
        "operand_count": choose_path(simple_count, strict_json.array_length(numbers)),
        "operands": choose_path(
            replace(simple_list, lit(" ")), strict_json.as_number_list(numbers)
        ),
        "_has_input": coalesce(is_simple | has_keys, lit(False)),
    }
    error = _first_error(col("_has_input"), col("operation"), isnotnull("operands"))
    validated = parsed.withColumns(fields).withColumn("error", error)
    return validated.drop(body_col, "_is_plain", "_members", "_has_input")


def evaluate_requests(requests: DataFrame, body_col: str = "body") -> DataFrame:
    """Replace ``body_col`` with ``status``, ``result``, ``result_exact``, ``error`` and ``response``.

    ``result_exact`` is set when the operands and the result are integers of up to 38 digits.
    ``result`` is that value as a double, falling back to left-to-right evaluation in doubles.
    ``response`` is the JSON string returned to the caller.
    """
    other_cols = [name for name in requests.columns if name != body_col]
    validated = validate_requests(requests, body_col).select(
        *other_cols, "operation", "operands", "error"
    )
    evaluated = _calculate(validated).withColumn(
        "result", coalesce(col("result_exact").cast("double"), "estimate")
    )
    return with_response(evaluated.select(*other_cols, *ANSWER_COLUMNS))


def with_response(results: DataFrame) -> DataFrame:
    """Add ``status`` before the ``ANSWER_COLUMNS`` and the JSON ``response`` after them."""
    response = (
        when(isnotnull("error"), to_json(struct("error")))
        .when(isnull("result_exact"), to_json(struct("result")))
        .otherwise(
            concat(lit('{"result":'), col("result_exact").cast("string"), lit("}"))
        )
    )
    other_cols = [name for name in results.columns if name not in ANSWER_COLUMNS]
    return results.select(
        *other_cols, _status(), *ANSWER_COLUMNS, response.alias("response")
    )


def evaluate_distinct_requests(
    requests: DataFrame,
    operation: str,
    key_col: str = "request_id",
    body_col: str = "body",
) -> DataFrame:
    """Evaluate each distinct valid request for ``operation`` with arbitrary-precision integers.

    Returns ``key_col``, ``operand_count``, and ``exact_digits`` for integer operands or
    ``float_result`` otherwise. Only requests whose results exceed 38 digits are sent to Python.
    """
    results = materialize(
        evaluate_bounded_requests(requests, operation, key_col, body_col)
    )
    oversized = col("oversized")
    digits = arithmetic.arbitrary_precision_result(operation, oversized)
    oversized_results = results.filter(isnotnull(oversized)).withColumn(
        "exact_digits", digits
    )
    return (
        results.filter(isnull(oversized))
        .unionByName(oversized_results)
        .drop("oversized")
    )


def evaluate_bounded_requests(
    requests: DataFrame, operation: str, key_col: str, body_col: str
) -> DataFrame:
    """Run the part of ``evaluate_distinct_requests`` that fits Spark's numeric types.

    On integer overflow, the operands are returned in ``oversized``. Bodies are parsed and evaluated
    map-side, so only the narrow result rows are shuffled to deduplicate redeliveries.
    """
    # Prefilter: the operation name appears either literally or with a Unicode escape.
    may_match = col(body_col).contains(f'"{operation}"') | col(body_col).contains("\\u")
    validated = validate_requests(
        requests.filter(may_match).select(key_col, body_col), body_col
    )
    operands = when(col("operation") == operation, col("operands"))
    matched = with_column_evaluated_once(validated, "wanted", operands).filter(
        isnotnull("wanted")
    )
    evaluated = _calculate(
        matched.select(key_col, "operation", col("wanted").alias("operands"))
    )
    evaluated = with_column_evaluated_once(
        evaluated, "exact_digits", col("result_exact").cast("string")
    )

    is_exact = arithmetic.all_integers(col("operands"))
    results = evaluated.select(
        key_col,
        size("values").alias("operand_count"),
        "exact_digits",
        # Cast to string, since grouping by a double would normalize -0.0 to 0.0.
        when(~is_exact, col("estimate")).cast("string").alias("float_result"),
        when(is_exact & isnull("exact_digits"), col("operands")).alias("oversized"),
    )
    return results.distinct().withColumn(
        "float_result", col("float_result").cast("double")
    )


def count_outcomes_by_caller(requests: DataFrame) -> DataFrame:
    """Count total deliveries and distinct requests by outcome for each ``caller_id``.

    Redeliveries are aggregated by request before grouping by caller, so neither a high-volume
    caller nor a frequently redelivered request causes skew.
    """
    delivery_counts = (
        validate_requests(requests).groupBy("request_id", "caller_id", "error").count()
    )
    error = col("error")
    return delivery_counts.groupBy("caller_id").agg(
        F.sum("count").alias("deliveries"),
        count("*").alias("requests"),
        count_if(error.isNull()).alias("answered"),
        count_if(error == INVALID_INPUT).alias("invalid_input"),
        count_if(error == INVALID_OPERATION).alias("invalid_operation"),
        count_if(error == INVALID_NUMBERS).alias("invalid_numbers"),
    )


def parse_numbers(forms: DataFrame, text_col: str = "numbers_text") -> DataFrame:
    """Explode ``text_col`` into one row per comma-separated token: ``token_no`` and ``value``."""
    other_cols = [name for name in forms.columns if name != text_col]
    tokens = forms.select(
        *other_cols, posexplode(split(text_col, ",")).alias("_index", "_token")
    )
    token_no = (col("_index") + 1).alias("token_no")
    return tokens.select(
        *other_cols, token_no, parse_number(col("_token")).alias("value")
    )


def evaluate_forms(
    forms: DataFrame, operation_col: str = "operation", text_col: str = "numbers_text"
) -> DataFrame:
    """Replace each form's fields with ``status``, ``result``, ``error`` and ``display`` text."""
    other_cols = [
        name for name in forms.columns if name not in (operation_col, text_col)
    ]
    values = col("_values")
    parsed = forms.withColumn("_values", transform(split(text_col, ","), parse_number))
    error = _first_error(
        isnotnull(values), col(operation_col), forall(values, isnotnull)
    )
    evaluated = parsed.withColumns(
        {"error": error, "result": arithmetic.float_result(col(operation_col), values)}
    )
    result_text = regexp_replace(col("result").cast("string"), r"\.0\z", "")
    display = coalesce(
        concat(lit("Error: "), "error"), concat(lit("Result: "), result_text)
    )
    return evaluated.select(
        *other_cols, _status(), "result", "error", display.alias("display")
    )


def _calculate(df: DataFrame) -> DataFrame:
    """Derive ``values``, ``estimate`` and ``result_exact`` from ``operation`` and ``operands``."""
    operation = col("operation")
    operands = col("operands")
    values = col("values")
    tokens = when(operands == "", array()).otherwise(split(operands, ","))
    exact_result = arithmetic.exact_result(operation, operands, values, col("estimate"))
    return (
        df.withColumn("values", tokens.cast("array<double>"))
        .withColumn("estimate", arithmetic.float_result(operation, values))
        .withColumn("result_exact", exact_result)
    )


def _first_error(has_input: Column, operation: Column, has_numbers: Column) -> Column:
    is_supported = isnotnull(operation) & operation.isin(*OPERATIONS)
    return (
        when(~has_input, INVALID_INPUT)
        .when(~is_supported, INVALID_OPERATION)
        .when(~has_numbers, INVALID_NUMBERS)
    )


def _status() -> Column:
    return (
        when(isnull("error"), STATUS_OK).otherwise(STATUS_BAD_REQUEST).alias("status")
    )
