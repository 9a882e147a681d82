"""Type validation and coercion of values to their declared column types."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import char_length, isnotnull, isnull, rtrim, substring, when
from pyspark.sql.types import (
    DataType,
    DecimalType,
    FractionalType,
    IntegralType,
    NumericType,
    StringType,
)

from tablewarden.schema import Field

TOO_LONG = "too_long"
NOT_A_NUMBER = "not_a_number"
OUT_OF_RANGE = "out_of_range"
WRONG_TYPE = "wrong_type"
TYPE_VIOLATIONS = (TOO_LONG, NOT_A_NUMBER, OUT_OF_RANGE, WRONG_TYPE)

# ASCII digits with an optional sign, point and exponent: "5", "-5.", ".5", "7.2e4".
DECIMAL_PATTERN = r"[+-]?+(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?+[0-9]++)?+"
INTEGER_PATTERN = r"[+-]?+[0-9]++"

# An id in a branch's script or dump. Eighteen digits always fit in 64 bits.
ID_PATTERN = "[0-9]{1,18}+"


def parse_decimal(text: Column, target_type: DecimalType) -> Column:
    """Parse a decimal string, rounding half away from zero; null if invalid or on overflow."""
    # Spark's cast rejects "0e50", and rounding "1e-999999999" needs a billion digits.
    underflows = F.abs(text.cast("double")) < 10.0 ** -(target_type.scale + 1)
    return when(
        _matches_numeric_format(text, target_type),
        when(underflows, "0").otherwise(text),
    ).try_cast(target_type)


def safe_cast(value: Column, source_type: DataType, target_type: DataType) -> Column:
    """Cast ``value`` to ``target_type``, returning null if the cast fails. Never raises."""
    if source_type == target_type:
        return value
    if isinstance(source_type, StringType) and isinstance(target_type, DecimalType):
        return parse_decimal(value, target_type)
    if isinstance(source_type, StringType) and isinstance(target_type, NumericType):
        return when(
            _matches_numeric_format(value, target_type), value.try_cast(target_type)
        )
    if isinstance(source_type, FractionalType) and isinstance(
        target_type, IntegralType
    ):
        return F.round(value).try_cast(target_type)
    return value.try_cast(target_type)


def coerce_to_field(value: Column, source_type: DataType, field: Field) -> Column:
    """Cast ``value`` to the type of ``field`` and truncate it to the declared length."""
    converted = safe_cast(value, source_type, field.type)
    if field.max_length is None:
        return converted
    return substring(converted, 1, field.max_length)


def build_type_checks(
    value: Column, source_type: DataType, field: Field
) -> dict[str, Column]:
    """Map each possible type violation of ``field`` to a condition that detects it in ``value``.

    At most one condition is true for a value, and none for a null. Excess trailing spaces and
    extra decimal places are not violations, because coercion removes both.
    """
    checks = {}
    if field.max_length is not None:
        text = safe_cast(value, source_type, field.type)
        checks[TOO_LONG] = char_length(rtrim(text)) > field.max_length
    if source_type == field.type or isinstance(field.type, StringType):
        return checks
    cast_failed = isnotnull(value) & isnull(safe_cast(value, source_type, field.type))
    if not isinstance(field.type, NumericType):
        checks[WRONG_TYPE] = cast_failed
    elif isinstance(source_type, StringType):
        is_number = _matches_numeric_format(value, field.type)
        checks[NOT_A_NUMBER] = ~is_number
        checks[OUT_OF_RANGE] = cast_failed & is_number
    else:
        checks[OUT_OF_RANGE] = cast_failed
    return checks


def _matches_numeric_format(text: Column, target_type: NumericType) -> Column:
    pattern = (
        INTEGER_PATTERN if isinstance(target_type, IntegralType) else DECIMAL_PATTERN
    )
    return text.rlike(rf"\A *+{pattern} *+\z")
