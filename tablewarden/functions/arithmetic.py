"""Per-row sums and products of number lists, in floating-point or exact integer arithmetic."""

from __future__ import annotations

import decimal
from functools import reduce

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_max,
    array_min,
    greatest,
    isnan,
    lit,
    pandas_udf,
    signum,
    size,
    split,
    struct,
    try_add,
    try_multiply,
    when,
)

ADD = "add"
MULTIPLY = "multiply"
OPERATIONS = (ADD, MULTIPLY)

EXACT_TYPE = "decimal(38,0)"

# Doubles represent every integer below this bound exactly.
_SAFE_INTEGER_LIMIT = 2.0**53

# Splits 38 digits into two 19-digit halves, which can be summed without overflow.
_DECIMAL_SPLIT_BASE = decimal.Decimal(10**19)


def float_sum(values: Column) -> Column:
    """Sum an array of doubles from left to right; return 0 if it is empty."""
    return aggregate(values, lit(0.0), lambda acc, x: acc + x)


def float_product(values: Column) -> Column:
    """Multiply an array of doubles from left to right; return 1 if it is empty."""
    return aggregate(values, lit(1.0), lambda acc, x: acc * x)


def float_result(operation: Column, values: Column) -> Column:
    """Return the sum or product selected by ``operation``, or null for any other operation."""
    return when(operation == ADD, float_sum(values)).when(
        operation == MULTIPLY, float_product(values)
    )


def all_integers(operands: Column) -> Column:
    """Check that none of the comma-separated operands has a decimal point or exponent."""
    return ~operands.rlike("[.eE]")


def exact_result(
    operation: Column, operands: Column, values: Column, estimate: Column
) -> Column:
    """Return the exact result if it and all operands are integers of up to 38 digits, else null.

    ``operands`` is the comma-separated string, ``values`` the same numbers as doubles, and
    ``estimate`` their ``float_result``. The estimate is reused when no rounding can have
    occurred, so only lists with large numbers incur the cost of decimal arithmetic.
    """
    integers = split(operands, ",").cast(f"array<{EXACT_TYPE}>")
    max_abs = greatest(array_max(values), -array_min(values), lit(0.0))
    total = when(
        max_abs * size(values) < _SAFE_INTEGER_LIMIT, _to_exact_decimal(estimate)
    ).otherwise(_decimal_sum(integers))
    product = (
        when(F.abs(estimate) < _SAFE_INTEGER_LIMIT, _to_exact_decimal(estimate))
        .when(isnan(estimate), _to_exact_decimal(lit(0)))
        .otherwise(aggregate(integers, _to_exact_decimal(lit(1)), try_multiply))
    )
    return when(
        ~operands.rlike("[.eE]|[0-9]{39}"),
        when(operation == ADD, total).when(operation == MULTIPLY, product),
    )


def arbitrary_precision_result(operation: str, operands: Column) -> Column:
    """Return the exact result for comma-separated integers of any length, as a decimal string.

    Spark has no arbitrary-precision type, so this runs in a pandas UDF. Use it only on rows
    that ``exact_result`` can't compute.
    """

    def evaluate(text: str) -> str:
        context = decimal.Context(prec=decimal.MAX_PREC, Emax=decimal.MAX_EMAX)
        combine = context.add if operation == ADD else context.multiply
        terms = [decimal.Decimal(term) for term in text.split(",")]
        # Pairwise reduction keeps the factors similar in size, which keeps long products fast.
        while len(terms) > 1:
            terms = [reduce(combine, terms[i : i + 2]) for i in range(0, len(terms), 2)]
        return str(terms[0]) if terms[0] else "0"

    def evaluate_batch(texts: pd.Series) -> pd.Series:
        return texts.map(evaluate, na_action="ignore")

    return pandas_udf(evaluate_batch, "string")(operands)


def _to_exact_decimal(number: Column) -> Column:
    return number.cast("bigint").cast(EXACT_TYPE)


def _decimal_sum(integers: Column) -> Column:
    """Sum the upper and lower halves separately, so that only the final value can overflow."""
    base = lit(_DECIMAL_SPLIT_BASE)
    zero = _to_exact_decimal(lit(0))

    def get_upper_half(number: Column) -> Column:
        return ((number - number % base) / base).cast(EXACT_TYPE)

    def accumulate(acc: Column, number: Column) -> Column:
        upper = acc["upper"] + get_upper_half(number)
        lower = acc["lower"] + number % base
        return struct(upper.alias("upper"), lower.alias("lower"))

    def combine_halves(acc: Column) -> Column:
        upper = acc["upper"] + get_upper_half(acc["lower"])
        # Borrow one from the upper half, which alone may overflow even when the total fits.
        borrow = _to_exact_decimal(signum(upper))
        return try_add(
            try_multiply(upper - borrow, base), acc["lower"] % base + borrow * base
        )

    initial = struct(zero.alias("upper"), zero.alias("lower"))
    return aggregate(integers, initial, accumulate, combine_halves)
