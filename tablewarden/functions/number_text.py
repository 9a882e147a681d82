"""Parse numeric strings from web form input."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    call_function,
    get,
    left,
    length,
    lit,
    regexp_replace,
    substr,
    when,
)

from tablewarden.functions.coercion import DECIMAL_PATTERN
from tablewarden.functions.once import evaluate_once

# Whitespace trimmed by browsers: tab through carriage return, the BOM and Unicode separators.
_WHITESPACE_PATTERN = r"[\t-\r\uFEFF\p{Z}]"

# Hexadecimal, octal and binary integers.
_PREFIXED_INTEGER_PATTERN = "0(?:[xX][0-9a-fA-F]++|[oO][0-7]++|[bB][01]++)"

# A whole number of digits in each base that fits in a long and exceeds a double's 53 bits.
_LEADING_BITS = 60


def parse_number(token: Column) -> Column:
    """Parse a token as the nearest double. Return 0 if blank, or null if invalid or on overflow."""
    stripped = regexp_replace(token, f"{_WHITESPACE_PATTERN}++", "")
    value = (
        when(token.rlike(rf"\A *+{DECIMAL_PATTERN} *+\z"), token.cast("double"))
        .when(_matches_with_padding(token, DECIMAL_PATTERN), stripped.cast("double"))
        .when(_matches_with_padding(token, ""), 0.0)
        .when(
            _matches_with_padding(token, _PREFIXED_INTEGER_PATTERN),
            evaluate_once(stripped, _parse_prefixed_integer),
        )
    )
    # Comparing against infinity would reference the value twice, and so parse it twice.
    return get(array_remove(array_remove(array(value), math.inf), -math.inf), 0)


def _matches_with_padding(token: Column, pattern: str) -> Column:
    return token.rlike(rf"\A{_WHITESPACE_PATTERN}*+{pattern}{_WHITESPACE_PATTERN}*+\z")


def _parse_prefixed_integer(text: Column) -> Column:
    """Parse a hex, octal or binary integer of any length as a double, rounding only once.

    The leading digits determine the significand. The rest only break rounding ties, so they
    are collapsed into a sticky bit.
    """
    bits_per_digit = (
        when(text.rlike(r"\A0[xX]"), 4).when(text.rlike(r"\A0[oO]"), 3).otherwise(1)
    )
    base = F.pow(2, bits_per_digit).cast("int")
    num_leading_digits = (_LEADING_BITS / bits_per_digit).cast("int")
    digits = regexp_replace(text, r"\A0.0*(?=.)", "")
    leading_value = call_function(
        "conv", left(digits, num_leading_digits), base, lit(10)
    )
    trailing_digits = substr(digits, num_leading_digits + 1)
    rounded = (
        leading_value.cast("bigint")
        .bitwiseOR(trailing_digits.rlike("[^0]").cast("bigint"))
        .cast("double")
    )
    return rounded * F.pow(base, length(trailing_digits))
