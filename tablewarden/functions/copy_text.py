"""Encode and decode the tab-separated row format of SQL ``COPY`` blocks.

Unlike CSV, nothing is quoted, an empty field is an empty string, and special characters are
escaped with a backslash.
"""

from __future__ import annotations

import json
import re
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    concat_ws,
    from_json,
    get,
    isnotnull,
    lit,
    regexp_replace,
    replace,
    split,
    when,
)
from pyspark.sql.types import (
    DecimalType,
    DoubleType,
    FloatType,
    IntegralType,
    LongType,
    NumericType,
    StringType,
)

from tablewarden.functions.coercion import ID_PATTERN, safe_cast
from tablewarden.schema import Field

NULL_MARKER = r"\N"
END_MARKER = r"\."

# Control characters and their escape sequences.
_ESCAPES = {
    "\b": r"\b",
    "\f": r"\f",
    "\n": r"\n",
    "\r": r"\r",
    "\t": r"\t",
    "\v": r"\v",
}

_ANY_CELL_PATTERN = r"[^\t]*+"


def escape(text: Column) -> Column:
    """Escape backslashes and control characters. Most strings have neither and are skipped."""
    escaped = _apply_replacements(text, {"\\": "\\\\", **_ESCAPES})
    return when(text.rlike(r"\A[^\\\x08-\r]*+\z"), text).otherwise(escaped)


def unescape(cell: Column) -> Column:
    """Reverse ``escape``. Unknown escapes lose their backslash; a trailing backslash is kept.

    A decoded backslash must not start another escape. Since a cell contains no raw tabs, tab-0
    and tab-1 serve as placeholders for backslashes and tabs until all other escapes are decoded.
    """
    unescape_map = {sequence: char for char, sequence in _ESCAPES.items()}
    with_placeholders = _apply_replacements(
        cell, {"\\\\": "\t0", **unescape_map, r"\t": "\t1"}
    )
    text = _apply_replacements(
        regexp_replace(with_placeholders, r"\\(?!\z)", ""), {"\t0": "\\", "\t1": "\t"}
    )
    return when(cell.contains("\\"), text).otherwise(cell)


def encode_row(fields: Sequence[Field]) -> Column:
    """Serialize the current row's ``fields`` as one line, without a line terminator."""

    def encode_field(field: Field) -> Column:
        text = col(field.name).cast("string")
        encoded = text if isinstance(field.type, NumericType) else escape(text)
        return coalesce(encoded, lit(NULL_MARKER))

    first, *rest = map(encode_field, fields)
    if isinstance(fields[0].type, StringType):
        # Readers drop a byte order mark at the start of a file, unless it is escaped.
        first = regexp_replace(first, r"\A(?=\uFEFF)", r"\\")
    return concat_ws("\t", first, *rest)


def decode_field(cell: Column, field: Field) -> Column:
    """Parse ``cell`` as the field's type; return null for the null marker or an invalid value."""
    if isinstance(field.type, StringType):
        return when(cell != NULL_MARKER, unescape(cell))
    if isinstance(field.type, (FloatType, DoubleType)):
        return cell.try_cast(field.type)
    return safe_cast(cell, StringType(), field.type)


def split_cells(line: Column) -> Column:
    return split(line, "\t")


def decode_row(cells: Column, fields: Sequence[Field]) -> dict[str, Column]:
    """Parse the output of ``split_cells`` into a typed value for each field."""
    return {
        field.name: decode_field(get(cells, i), field) for i, field in enumerate(fields)
    }


def is_readable(
    line: Column, fields: Sequence[Field], any_integer: bool = False
) -> Column:
    """Check that the line has one cell per field, each null or valid for the field's type.

    Integers must match ``ID_PATTERN``. Set ``any_integer`` to allow the type's full range.
    """

    def matches_cell_patterns(get_pattern: Callable[[Field], str]) -> Column:
        patterns = (
            f"(?:{get_pattern(field)}|{re.escape(NULL_MARKER)})" for field in fields
        )
        return line.rlike(r"\A" + r"\t".join(patterns) + r"\z")

    def get_required_pattern(field: Field) -> str:
        is_id = isinstance(field.type, IntegralType) and not any_integer
        return ID_PATTERN if is_id else _ANY_CELL_PATTERN

    is_valid = matches_cell_patterns(get_required_pattern)
    for i, field in enumerate(fields):
        if not isinstance(field.type, StringType):
            cell = get(split_cells(line), i)
            is_valid &= (cell == NULL_MARKER) | isnotnull(decode_field(cell, field))
    return when(matches_cell_patterns(_fast_path_pattern), True).otherwise(is_valid)


def _fast_path_pattern(field: Field) -> str:
    """Return a regex that matches only valid cells, so most lines validate in a single match."""
    if isinstance(field.type, StringType):
        return _ANY_CELL_PATTERN
    if isinstance(field.type, LongType):
        return ID_PATTERN
    if (
        isinstance(field.type, DecimalType)
        and 0 < field.type.scale < field.type.precision
    ):
        integer_digits = field.type.precision - field.type.scale
        return rf"[0-9]{{1,{integer_digits}}}+\.[0-9]{{{field.type.scale}}}"
    return re.escape(NULL_MARKER)


def _apply_replacements(text: Column, replacements: Mapping[str, str]) -> Column:
    """Apply replacements in order with a fold, as nested calls soon exceed JVM codegen limits."""
    pairs = from_json(
        lit(json.dumps(list(replacements.items()))), "array<array<string>>"
    )
    return aggregate(pairs, text, lambda acc, pair: replace(acc, pair[0], pair[1]))
