"""Temporary datasets that let a query modify tables without changing its input."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import SparkSession

from tablewarden.runtime.scratch import create_scratch_folder
from tablewarden.sources.dataset import Dataset
from tablewarden.sources.folder import InputFolder


def create_empty_dataset(spark: SparkSession) -> Dataset:
    """Create a dataset with no tables in a new scratch folder."""
    return Dataset.open(spark, create_scratch_folder(spark))


def create_working_copy(inputs: InputFolder, linked: Iterable[str]) -> Dataset:
    """Create a dataset with shallow clones of the input tables named in ``linked``.

    The tables are read from the original input files, and appends and rewrites go to new
    folders, so no data needs to be copied.
    """
    transaction = create_empty_dataset(inputs.spark).change()
    for name in linked:
        transaction.link(name, inputs.path(name), inputs[name].schema)
    return transaction.commit()
