"""Strict JSON parsing that preserves numbers verbatim, at any nesting depth and length.

Spark's JSON reader ignores text after the first value, alters or rejects long numbers, can't
distinguish a null member from a missing one, and limits both key length and the depth of the
values that it returns as text. To work around this, each document is first rewritten so that
every value is an object, and every scalar a *tagged* string::

    "add"  ->  {"scalar": ":add"}      12.50  ->  {"scalar": "12.50:"}      []  ->  {"items": []}

A fixed-depth schema then selects the requested members, and anything nested deeper is only
validated. The document's own keys are prefixed with a colon to avoid collisions with the wrapper
keys. The document is parsed as the first item of an array that ends with a sentinel; finding the
sentinel in second position proves that the input contained exactly one value.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    array_size,
    concat,
    forall,
    from_json,
    get,
    isnotnull,
    isnull,
    lit,
    regexp_replace,
    replace,
    struct,
    substr,
    when,
)
from pyspark.sql.types import ArrayType, StringType, StructField, StructType

from tablewarden.functions.once import evaluate_once

WHITESPACE_PATTERN = r"[ \t\r\n]*+"
NUMBER_PATTERN = r"-?+(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?+(?:[eE][+-]?+[0-9]++)?+"

_STRING_BODY_PATTERN = r'(?:[^"\\]++|\\.)*+'
_STRING_PATTERN = f'"{_STRING_BODY_PATTERN}"'

# The longest encoding of a character is a surrogate pair of Unicode escapes.
_MAX_ESCAPED_CHAR_LENGTH = 12

_READER_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "corrupt",
    "maxNestingDepth": str(2**31 - 1),
    "maxStringLen": str(2**31 - 1),
}

_SCALAR_SCHEMA = StructType([StructField("scalar", StringType())])
_MEMBER_SCHEMA = StructType(
    [*_SCALAR_SCHEMA, StructField("items", ArrayType(_SCALAR_SCHEMA))]
)


def parse_members(text: Column, keys: Sequence[str]) -> Column:
    """Parse the top-level ``keys`` into a struct, or return null if ``text`` isn't strict JSON.

    Missing members are null, as are all members if the document isn't an object. Duplicate
    keys resolve to their last value.
    """
    item_schema = StructType(
        [StructField(f":{key}", _MEMBER_SCHEMA) for key in keys]
    ).add("end", StringType())
    schema = (
        StructType().add("items", ArrayType(item_schema)).add("corrupt", StringType())
    )
    wrapped = concat(lit('{"items":['), _rewrite_json(text, keys), lit(',{"end":""}]}'))

    def extract_members(parsed: Column) -> Column:
        document = get(parsed["items"], 0)
        sentinel = get(parsed["items"], 1)
        is_valid = isnull(parsed["corrupt"]) & isnotnull(sentinel["end"])
        return when(is_valid, struct(*(document[f":{key}"].alias(key) for key in keys)))

    return evaluate_once(from_json(wrapped, schema, _READER_OPTIONS), extract_members)


def starts_object(text: Column) -> Column:
    return text.rlike(rf"\A{WHITESPACE_PATTERN}\{{")


def as_string(member: Column) -> Column:
    """Return a member's decoded string value, or null if it isn't a string."""
    return when(member["scalar"].startswith(":"), substr(member["scalar"], lit(2)))


def array_length(member: Column) -> Column:
    """Return the number of items in a member, or null if it isn't an array."""
    return array_size(member["items"])


def as_number_list(member: Column) -> Column:
    """Return an array's numbers verbatim as a comma-separated string, with booleans as 1 and 0.

    Return null if the member isn't an array or contains any other type.
    """
    scalars = member["items"]["scalar"]
    all_numeric = forall(
        scalars, lambda item: ~item.startswith(":") & (item != "null:")
    )
    joined = array_join(scalars, ",")
    for old, new in ((":", ""), ("true", "1"), ("false", "0")):
        joined = replace(joined, lit(old), lit(new))
    return when(all_numeric, joined)


def _rewrite_json(text: Column, keys: Sequence[str]) -> Column:
    """Rewrite JSON into the tagged form, leaving invalid tokens for the reader to reject.

    Each step skips ahead to its next token and replaces it. A key too long to be in ``keys``
    becomes the value of an empty key, where it is still validated but has no length limit.
    """
    short_key_pattern = (
        rf'(?:[^"\\]|\\.){{0,{_MAX_ESCAPED_CHAR_LENGTH * max(map(len, keys))}}}+'
    )
    steps = [
        (
            rf'[^"]++|{_STRING_PATTERN}(?!{WHITESPACE_PATTERN}:)',
            rf'"(?:({short_key_pattern})"|({_STRING_BODY_PATTERN})"){WHITESPACE_PATTERN}:',
            '"":"$3",":$2":',
        ),
        (
            rf"[ \t\r\n{{}}\[\],]++|{_STRING_PATTERN}:",
            rf'(?:"({_STRING_BODY_PATTERN})"|({NUMBER_PATTERN}|true|false|null))',
            '{"scalar":"$3:$2"}',
        ),
        (rf'[^"\[]++|{_STRING_PATTERN}', r"\[", '{"items":['),
        (rf'[^"\]]++|{_STRING_PATTERN}', r"\]", "]}"),
    ]
    for skip_pattern, token_pattern, replacement in steps:
        text = regexp_replace(
            text, rf"(?s)\G((?:{skip_pattern})*+){token_pattern}", f"$1{replacement}"
        )
    return text
