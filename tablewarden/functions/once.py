"""A let binding for column expressions, to avoid repeated evaluation."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import array, get, transform


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once however often ``func`` references it.

    Spark's common subexpression elimination does not apply within a ``when`` branch.
    """
    return get(transform(array(value), func), 0)
