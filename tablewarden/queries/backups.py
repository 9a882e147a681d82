"""Queries that write plain-text backups and read them back from the written files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tablewarden.company import COMPANY
from tablewarden.operators.relational import union_labelled
from tablewarden.plans.reports import staff_list
from tablewarden.plans.restores import restore_backup
from tablewarden.queries.workspace import create_empty_dataset, create_working_copy
from tablewarden.runtime.scratch import create_scratch_folder
from tablewarden.schema import Field, Schema, Table
from tablewarden.sources.backups import Backup
from tablewarden.sources.folder import InputFolder
from tablewarden.sources.lines import read_part_files
from tablewarden.sources.sql_dump import write_sql_backup


def dump_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Back up the company tables as tab-separated text and return the raw lines."""
    dataset = create_working_copy(InputFolder(spark, data_dir), linked=COMPANY.names)
    return union_labelled(
        Backup.write(dataset, COMPANY, create_scratch_folder(spark)).lines(),
        "table_name",
    )


BACKUP_LINES_SQL = r"""
SELECT table_name, array_to_string(list_transform(cells, lambda c: coalesce(
    c.replace('\', '\\').replace(chr(8), '\b').replace(chr(9), '\t').replace(chr(10), '\n')
     .replace(chr(11), '\v').replace(chr(12), '\f').replace(chr(13), '\r'), '\N')), chr(9)) AS line
FROM (
    SELECT 'departments' AS table_name, [department_id::TEXT, department_name] AS cells
    FROM departments
    UNION ALL
    SELECT 'employees', [employee_id::TEXT, first_name, last_name, department_id::TEXT]
    FROM employees
    UNION ALL
    SELECT 'salaries', [employee_id::TEXT, salary::TEXT] FROM salaries
)
"""


def backup_restore(spark: SparkSession, data_dir: str) -> DataFrame:
    """Back up the company tables, restore them into an empty dataset, and return the staff list."""
    root = create_scratch_folder(spark)
    Backup.write(
        create_working_copy(InputFolder(spark, data_dir), linked=COMPANY.names),
        COMPANY,
        root,
    )
    return staff_list(
        restore_backup(create_empty_dataset(spark), Backup.open(spark, root))
    )


STAFF_LIST_SQL = """
SELECT employees.*, department_name, salary
FROM employees
LEFT JOIN departments USING (department_id) LEFT JOIN salaries USING (employee_id)
"""


def dump_script_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the company tables as one restorable SQL script and return its numbered lines."""
    dataset = create_working_copy(InputFolder(spark, data_dir), linked=COMPANY.names)
    return read_part_files(
        spark, write_sql_backup(dataset, COMPANY, create_scratch_folder(spark))
    ).drop("file")


def dump_round_trip(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Back up a table of long, multi-line text and restore it using only the backup files."""
    dataset = create_working_copy(InputFolder(spark, data_dir), linked=[name])
    root = create_scratch_folder(spark)
    fields = tuple(Field(field.name, field.dataType) for field in dataset[name].schema)
    Backup.write(dataset, Schema((Table(name, fields),)), root)
    return Backup.open(spark, root).rows(name)


DOCUMENTS_SQL = "SELECT doc_id, text, lang, source, n_chars FROM documents"
