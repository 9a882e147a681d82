"""Shared test helpers."""

import os
from collections import Counter
from contextlib import contextmanager
from decimal import Decimal
from pathlib import Path
from unittest.mock import patch
from urllib.parse import urlparse

import duckdb
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter

from tablewarden import COMPANY
from tablewarden.operators.relational import create_literal_df
from tablewarden.sources.folder import INPUT_SCHEMAS


def get_sample_data_dir(scale):
    if not os.environ.get("TEST_DATA_DIR"):
        pytest.exit(
            "set TEST_DATA_DIR to the folder with sf0.001, sf0.01 and sf0.1",
            returncode=4,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale)


def create_df(spark, schema, rows):
    """Create a DataFrame from ``rows``. ``schema`` is an input table name or a DDL string."""
    schema = INPUT_SCHEMAS.get(schema, schema)
    return create_literal_df(
        spark, list(rows), schema if isinstance(schema, str) else schema.toDDL()
    )


def arrow_to_tuples(table):
    return list(zip(*(column.to_pylist() for column in table.columns)))


def collect_rows(df):
    return arrow_to_tuples(df.toArrow())


def to_multiset(rows):
    """Count row occurrences for order-insensitive comparison, treating NaN values as equal."""
    rows = collect_rows(rows) if hasattr(rows, "toArrow") else rows
    return Counter(
        tuple("NaN" if value != value else value for value in row) for row in rows
    )


def read_input(folder, table_name):
    return arrow_to_tuples(pq.read_table(f"{folder}/{table_name}.parquet"))


def run_sql(folder, statement):
    """Run ``statement`` in DuckDB on the Parquet tables in ``folder``; return (column names, rows)."""
    with duckdb.connect() as conn:
        for path in Path(folder).glob("*.parquet"):
            conn.execute(f"CREATE VIEW {path.stem} AS FROM '{path}'")
        result = conn.sql(statement)
        return list(result.columns), result.fetchall()


def company(dataset, departments=(), employees=(), salaries=()):
    """Commit the three company tables to ``dataset``; salaries may be given as integers."""
    salaries = [(employee_id, Decimal(salary)) for employee_id, salary in salaries]
    transaction = dataset.change()
    for name, rows in zip(COMPANY.names, (departments, employees, salaries)):
        transaction.replace(name, create_df(dataset.spark, name, rows).coalesce(1))
    return transaction.commit()


def number_lines(lines, *document_key):
    return [(*document_key, line_no, line) for line_no, line in enumerate(lines, 1)]


def list_data_files(folder):
    return set(Path(urlparse(str(folder)).path).rglob("part-*"))


@contextmanager
def planned_scans():
    """Yield a list that records the path of each file scan planned for writes within the context."""
    paths = []
    original_init = DataFrameWriter.__init__

    def record_scans(writer, df):
        leaves = df._jdf.queryExecution().optimizedPlan().collectLeaves()
        for leaf in map(leaves.apply, range(leaves.size())):
            if leaf.nodeName() == "LogicalRelation":
                paths.append(leaf.relation().location().rootPaths().mkString(","))
        original_init(writer, df)

    with patch.object(DataFrameWriter, "__init__", record_scans):
        yield paths


def get_physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()
