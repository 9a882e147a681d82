"""Restorable SQL backups: table DDL, COPY blocks, sequence values, then constraints.

Constraints come last so that the database can bulk load the data and validate it once.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    concat,
    concat_ws,
    explode,
    lit,
    posexplode,
    split,
    when,
)
from pyspark.sql.types import DecimalType, StructField

from tablewarden.functions import copy_text
from tablewarden.operators.relational import union_all
from tablewarden.schema import Field, Schema, Table
from tablewarden.sources.backups import last_ids
from tablewarden.sources.dataset import Dataset

SCRIPT = "script"
BRANCH_SCRIPTS = "branch_scripts"

# Supported Spark types and their SQL equivalents. Decimals and varchars are handled separately.
_SQL_TYPES = {
    "boolean": "boolean",
    "smallint": "smallint",
    "int": "integer",
    "bigint": "bigint",
    "float": "real",
    "double": "double precision",
    "string": "text",
    "date": "date",
    "timestamp_ntz": "timestamp",
}

# Size of the line number range reserved for each section of a branch backup.
_SECTION_LINE_STRIDE = 10**15


def write_sql_backup(dataset: Dataset, schema: Schema, root: str) -> str:
    """Write ``dataset`` as one SQL script, replacing the previous one, and return its folder.

    The script consists of the folder's part files in numeric order. A union preserves the
    partition order of its inputs, so the parts are written in parallel without a shuffle.
    """
    spark = dataset.spark
    sequence_values = {
        name: lit(last_id) for name, last_id in last_ids(dataset, schema).items()
    }
    sections = [
        (
            dataset[section.name].select(
                copy_text.encode_row(section.fields).alias("line")
            )
            if isinstance(section, Table)
            else spark.range(0, 1, 1, 1).select(explode(section).alias("line"))
        )
        for section in _iter_backup_sections(schema, sequence_values)
    ]
    change = (
        Dataset.open(spark, root)
        .change()
        .replace(SCRIPT, union_all(sections), format="text")
    )
    (folder,) = change.supersede().paths(SCRIPT)
    return folder


def write_branch_backups(
    tables: Mapping[str, DataFrame],
    schema: Schema,
    branches: DataFrame,
    branch_key: str,
    root: str,
) -> DataFrame:
    """Write a full SQL backup of each branch, replacing the previous ones, and read them back.

    ``branches`` has one row per branch and one column per serial table, named after the table
    and holding its last issued id. Writing a file per branch would create many small files and
    leave the largest branch to a single task. Instead, branches share the same text files, and
    each line is prefixed with its branch id and line number. Data line numbers are derived from
    the primary key, which orders the rows without a sort.
    """
    sequence_values = {table.name: col(table.name) for table in schema.serial_tables}
    parts = []
    for index, section in enumerate(_iter_backup_sections(schema, sequence_values)):
        if isinstance(section, Table):
            (id_column,) = section.primary_key
            line = copy_text.encode_row(section.fields).alias("line")
            lines = tables[section.name].select(
                branch_key, col(id_column).alias("place"), line
            )
        else:
            lines = branches.select(
                branch_key, posexplode(section).alias("place", "line")
            )
        line_no = col("place").cast("bigint") + (index * _SECTION_LINE_STRIDE + 1)
        parts.append(
            lines.select(concat_ws("\t", branch_key, line_no, "line").alias("text"))
        )

    key_field = branches.schema[branch_key]
    backups = Dataset.open(branches.sparkSession, root).with_note(
        "branch_id", key_field.jsonValue()
    )
    backups.change().replace(
        BRANCH_SCRIPTS, union_all(parts), format="text"
    ).supersede()
    return read_branch_backups(branches.sparkSession, root)


def read_branch_backups(spark: SparkSession, root: str) -> DataFrame:
    """Read the output of ``write_branch_backups`` as the branch id, ``line_no`` and ``line``."""
    backups = Dataset.open(spark, root)
    key_field = StructField.fromJson(backups.notes["branch_id"])
    parts = split("text", "\t", 3)
    return backups[BRANCH_SCRIPTS].select(
        parts[0].cast(key_field.dataType).alias(key_field.name),
        parts[1].cast("bigint").alias("line_no"),
        parts[2].alias("line"),
    )


def _iter_backup_sections(
    schema: Schema, sequence_values: Mapping[str, Column]
) -> Iterator[Column | Table]:
    """Yield backup sections in order: arrays of SQL lines, and a ``Table`` for each data block."""
    lines = list(_generate_ddl_statements(schema))
    for table in schema:
        header = f"COPY public.{table.name} ({', '.join(table.columns)}) FROM stdin;"
        yield _build_line_array([*lines, "", f"-- Rows of {table.name}", header])
        yield table
        lines = [copy_text.END_MARKER]
    setvals = [
        _build_setval_statement(table, sequence_values[table.name])
        for table in schema.serial_tables
    ]
    yield concat(
        _build_line_array([*lines, "", "-- Last ids issued"]),
        array(*setvals),
        _build_line_array(
            ["", "-- Constraints", *_generate_constraint_statements(schema)]
        ),
    )


def _build_line_array(lines: Sequence[str]) -> Column:
    return split(lit("\n".join(lines)), "\n")


def _generate_ddl_statements(schema: Schema) -> Iterator[str]:
    yield "SET client_encoding = 'UTF8';"
    for table in schema:
        name = f"public.{table.name}"
        sequence = f"public.{table.sequence}"
        yield f"CREATE TABLE {name} ({', '.join(map(_format_column_definition, table.fields))});"
        if table.serial:
            yield f"CREATE SEQUENCE {sequence} OWNED BY {name}.{table.serial};"
            yield f"ALTER TABLE {name} ALTER {table.serial} SET DEFAULT nextval('{sequence}');"


def _format_column_definition(field: Field) -> str:
    if field.max_length is not None:
        sql_type = f"varchar({field.max_length})"
    elif isinstance(field.type, DecimalType):
        sql_type = f"numeric({field.type.precision},{field.type.scale})"
    else:
        sql_type = _SQL_TYPES[field.type.simpleString()]
    return f"{field.name} {sql_type}{' NOT NULL' if field.required else ''}"


def _build_setval_statement(table: Table, last_id: Column) -> Column:
    """Build the ``setval`` statement that restores the table's sequence.

    A sequence can't be set below 1, so an unused one is set to 1 with ``is_called`` false.
    """
    args = when(last_id > 0, concat(last_id.cast("string"), lit(", true")))
    prefix = f"SELECT pg_catalog.setval('public.{table.sequence}', "
    return concat(lit(prefix), args.otherwise("1, false"), lit(");"))


def _generate_constraint_statements(schema: Schema) -> Iterator[str]:
    for table in schema:
        prefix = f"ALTER TABLE public.{table.name} ADD"
        if table.primary_key:
            yield f"{prefix} PRIMARY KEY ({', '.join(table.primary_key)});"
        for key in table.unique:
            yield f"{prefix} UNIQUE ({', '.join(key)});"
        for fk in table.foreign_keys:
            yield (
                f"{prefix} FOREIGN KEY ({fk.column}) REFERENCES public.{fk.parent}"
                f" ({fk.parent_column}) ON DELETE {fk.on_delete.value};"
            )
