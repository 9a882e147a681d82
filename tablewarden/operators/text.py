"""Literal search and replacement over a collection of text files, one file per row."""

from __future__ import annotations

import re
from collections.abc import Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    lit,
    octet_length,
    posexplode,
    replace,
    split,
    when,
)


class ReplacementRule(NamedTuple):
    """Replace every occurrence of ``old`` with ``new``, in a single left-to-right pass."""

    old: str
    new: str


def split_lines(files: DataFrame, column: str) -> DataFrame:
    """Explode ``column`` into one row per line, with a 1-based ``line_no`` and the ``line`` text.

    Splits on line feeds only; carriage returns are preserved.
    """
    other_columns = [name for name in files.columns if name != column]
    lines = files.select(
        *other_columns, posexplode(split(column, "\n")).alias("line_no", "line")
    )
    return lines.withColumn("line_no", col("line_no").cast("bigint") + 1)


def grep_lines(files: DataFrame, column: str, *search_terms: str) -> DataFrame:
    """Return lines containing any of ``search_terms``. Files with no match are never split."""

    def contains_any(text_column: str) -> Column:
        return reduce(
            lambda left, right: left | right,
            map(col(text_column).contains, search_terms),
        )

    return split_lines(files.filter(contains_any(column)), column).filter(
        contains_any("line")
    )


def replace_text(
    files: DataFrame,
    column: str,
    rules: Sequence[ReplacementRule],
    where: Column | None = None,
) -> DataFrame:
    """Apply ``rules`` sequentially, each to the output of the previous rule.

    Adds a ``replacements`` column with the match count. The text is left unchanged if it is
    null or the row doesn't satisfy ``where``.
    """
    if not all(rule.old for rule in rules):
        raise ValueError("a rule cannot replace the empty text")
    text = col(column)
    files = files.withColumns(
        {
            "_chosen": lit(True) if where is None else where,
            "replacements": lit(0).cast("long"),
        }
    )
    for old, new in rules:
        should_replace = col("_chosen") & text.contains(old)
        removed_bytes = octet_length(text) - octet_length(replace(text, lit(old)))
        match_count = (
            when(should_replace, removed_bytes / len(old.encode()))
            .otherwise(0)
            .cast("long")
        )
        new_text = when(should_replace, replace(text, lit(old), lit(new))).otherwise(
            text
        )
        files = files.withColumns(
            {column: new_text, "replacements": col("replacements") + match_count}
        )
    return files.drop("_chosen")


def preview_replacements(
    files: DataFrame, column: str, rules: Sequence[ReplacementRule]
) -> DataFrame:
    """Return ``line_no``, ``old_line`` and ``new_line`` for each line ``rules`` would change.

    ``spoiled`` flags lines where a match is followed by a digit, such as ``listen 80``
    partially matching ``listen 8080``.
    """
    if any("\n" in rule.old for rule in rules):
        raise ValueError("a rule that spans lines cannot be previewed line by line")
    lines = grep_lines(files, column, *(rule.old for rule in rules))
    lines = lines.withColumn("new_line", col("line")).withColumnRenamed(
        "line", "old_line"
    )
    partial_number_pattern = "|".join(f"{re.escape(rule.old)}[0-9]" for rule in rules)
    return (
        replace_text(lines, "new_line", rules)
        .drop("replacements")
        .filter(col("new_line") != col("old_line"))
        .withColumn("spoiled", col("old_line").rlike(partial_number_pattern))
    )
