"""Parse single-line rows of an SQL ``VALUES`` list, such as ``('O''Hara', NULL, 7),``."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_remove,
    char_length,
    get,
    lit,
    regexp_extract_all,
    replace,
    substring,
    upper,
    when,
)
from pyspark.sql.types import IntegralType, NumericType

from tablewarden.functions.coercion import DECIMAL_PATTERN, ID_PATTERN
from tablewarden.schema import Field

_QUOTED_STRING_PATTERN = "'(?:[^']++|'')*+'"
_LITERAL_PATTERN = f"{_QUOTED_STRING_PATTERN}|[^ (),;']++"


def is_well_formed(line: Column, fields: Sequence[Field]) -> Column:
    """Check that the line is a row with one literal of the expected type, or NULL, per field."""
    values_pattern = ",".join(
        f" *+(?:NULL|{_field_pattern(field)}) *+" for field in fields
    )
    return line.rlike(rf"\A\({values_pattern}\)[,;] *+\z")


def extract_literals(line: Column) -> Column:
    """Extract the raw literals from a well-formed row."""
    return regexp_extract_all(line, lit(_LITERAL_PATTERN), 0)


def parse_row_values(literals: Column, fields: Sequence[Field]) -> dict[str, Column]:
    """Parse the output of ``extract_literals`` into a value for each field.

    Ids are cast to integers. Other numbers remain strings, so that constraint checks can
    report values that don't fit their column.
    """
    return {
        field.name: _parse_literal(get(literals, i), field)
        for i, field in enumerate(fields)
    }


def split_rows(line: Column) -> Column:
    """Split a line into parenthesized rows, skipping comments. Any unparsed tail is one element."""
    row_pattern = (
        rf"(?s)\G[\s,;]*+(?:--.*+|(\((?:{_QUOTED_STRING_PATTERN}|[^'()]++)*+\)|.++))"
    )
    return array_remove(regexp_extract_all(line, lit(row_pattern), 1), "")


def try_extract_literals(row: Column) -> Column:
    """Extract raw literals from a ``split_rows`` element; null if it isn't a list of literals."""
    literal_pattern = f"{_QUOTED_STRING_PATTERN}|(?i:NULL|TRUE|FALSE)|{DECIMAL_PATTERN}"
    is_list = row.rlike(
        rf"\A\(\s*+(?:{literal_pattern})\s*+(?:,\s*+(?:{literal_pattern})\s*+)*+\)\z"
    )
    return when(is_list, regexp_extract_all(row, lit(literal_pattern), 0))


def decode_literal(literal: Column) -> Column:
    """Return the unquoted text of a literal of any type, or null for NULL."""
    is_quoted = literal.startswith("'")
    return when(is_quoted, _unquote(literal)).when(upper(literal) != "NULL", literal)


def _unquote(literal: Column) -> Column:
    body = substring(literal, 2, char_length(literal) - 2)
    return replace(body, lit("''"), lit("'"))


def _field_pattern(field: Field) -> str:
    if isinstance(field.type, IntegralType):
        return ID_PATTERN
    return (
        DECIMAL_PATTERN
        if isinstance(field.type, NumericType)
        else _QUOTED_STRING_PATTERN
    )


def _parse_literal(literal: Column, field: Field) -> Column:
    if isinstance(field.type, IntegralType):
        value = literal.try_cast("bigint")
    elif isinstance(field.type, NumericType):
        value = literal
    else:
        value = _unquote(literal)
    return when(literal != "NULL", value)
