"""Text backups: one folder of ``COPY`` rows per table, written and read in parallel.

Each backup is a self-contained dataset. Its manifest records the schema, constraints and id
counters, so nothing else is needed to restore it.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat, lit, raise_error, when

from tablewarden.functions import copy_text
from tablewarden.runtime.threads import run_concurrently
from tablewarden.schema import Schema, Table
from tablewarden.sources.dataset import Dataset


class Backup:
    """The latest complete backup under a root path."""

    def __init__(self, files: Dataset) -> None:
        if "schema" not in files.notes:
            raise FileNotFoundError(f"no complete backup under {files.root}")
        self.files = files
        self.schema = Schema.from_json(files.notes["schema"])

    @classmethod
    def open(cls, spark: SparkSession, root: str) -> Backup:
        return cls(Dataset.open(spark, root))

    @classmethod
    def write(cls, dataset: Dataset, schema: Schema, root: str) -> Backup:
        """Back up one version of ``dataset``, replacing the previous backup once complete."""
        previous = Dataset.open(dataset.spark, root)
        transaction = previous.with_note("schema", schema.to_json()).change()
        for table in Schema.from_json(previous.notes.get("schema", [])):
            transaction.drop(table.name)
        for table in schema:
            lines_df = dataset[table.name].select(
                copy_text.encode_row(table.fields).alias("line")
            )
            transaction.replace(table.name, lines_df, format="text")
        for name, last_id in last_ids(dataset, schema).items():
            transaction.set_last_id(schema[name], last_id)
        return cls(transaction.supersede())

    def lines(self) -> dict[str, DataFrame]:
        """Return each table's raw ``COPY`` rows in a ``line`` column."""
        return {name: self.files[name] for name in self.schema.names}

    def rows(self, name: str) -> DataFrame:
        """Return a table's rows, decoded to their declared types."""
        return decode_strictly(self.files[name], self.schema[name])


def decode_strictly(lines_df: DataFrame, table: Table) -> DataFrame:
    """Decode the ``line`` column to typed rows. Malformed lines raise instead of becoming nulls."""
    line = col("line")
    error_msg = concat(lit(f"damaged line in the backup of {table.name}: "), line)
    is_readable = copy_text.is_readable(line, table.fields, any_integer=True)
    cells = when(is_readable, copy_text.split_cells(line)).otherwise(
        raise_error(error_msg)
    )
    decoded_columns = copy_text.decode_row(col("_cells"), table.fields)
    return (
        lines_df.select(cells.alias("_cells"))
        .withColumns(decoded_columns)
        .drop("_cells")
    )


def last_ids(dataset: Dataset, schema: Schema) -> Mapping[str, int]:
    """Return the last id issued for each table in ``schema`` that has a serial column."""
    tables = schema.serial_tables
    ids = run_concurrently(
        dataset.spark, [partial(dataset.last_id, table) for table in tables]
    )
    return {table.name: last_id for table, last_id in zip(tables, ids)}
