"""Restore typed tables from text backups, a single large dump, or an archive of dumps.

Restoring a table drops its merge log, so rows merged since the backup can be
merged again.
"""

from __future__ import annotations

import logging
from functools import reduce

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    greatest,
    inline,
    lit,
    struct,
    when,
)

from tablewarden.functions.coercion import INTEGER_PATTERN
from tablewarden.operators.constraints import cast_to_table_schema
from tablewarden.operators.joins import lookup_join
from tablewarden.plans.branches import BRANCHES
from tablewarden.plans.dump_audits import (
    DUMP_KEY,
    ERROR_COUNT_COLUMNS,
    decode_archive,
    validate_dumps,
)
from tablewarden.plans.loading import merge_log_name
from tablewarden.runtime.scratch import materialize, scratch_scope
from tablewarden.schema import Schema, Table
from tablewarden.sources import dumps
from tablewarden.sources.backups import Backup, decode_strictly
from tablewarden.sources.dataset import Dataset
from tablewarden.sources.lines import FILE_LINE_ORDERING
from tablewarden.sources.mixed_rows import select_readable_rows
from tablewarden.sources.sql_dump import read_branch_backups

RESTORED_SEQUENCES = "restored_sequences"
SKIPPED_DUMPS = "passed_over_dumps"
INVALID_BRANCHES = "unsound_branches"

_log = logging.getLogger(__name__)


class CorruptDumpError(ValueError):
    """Raised when a dump is truncated, or a table's data block is missing or duplicated."""


def restore_backup(dataset: Dataset, backup: Backup) -> Dataset:
    """Restore the backup's tables and ID sequences into ``dataset`` in a single commit."""
    change = dataset.change()
    for table in backup.schema:
        change.replace(table.name, backup.rows(table.name)).drop(merge_log_name(table))
        if table.serial:
            change.set_last_id(table, backup.files.last_id(table))
    return change.commit()


@scratch_scope()
def restore_dump(dataset: Dataset, schema: Schema, lines: DataFrame) -> Dataset:
    """Restore from a single SQL dump of any size, read by ``read_lines`` or ``read_part_files``.

    Each table's block is located using only the few candidate header and terminator lines. Its
    rows are then selected by line number range and decoded without a shuffle. A corrupt dump
    fails the job and nothing is restored.
    """
    boundaries = _get_block_boundaries(lines, schema)
    change = dataset.change()
    for table in schema:
        block = boundaries[table.name]
        if block.headers != 1:
            raise CorruptDumpError(
                f"{boundaries.file} has {block.headers} blocks of {table.name}"
            )
        rows = lines.filter(col("line_no").between(block.header + 1, block.end - 1))
        change.replace(table.name, decode_strictly(rows, table)).drop(
            merge_log_name(table)
        )

    restored = change.stage()
    for table in schema.serial_tables:
        max_id = restored[table.name].agg(F.max(table.serial)).first()[0]
        candidate_ids = [
            value
            for value in (boundaries[table.name].last_issued, max_id)
            if value is not None
        ]
        change.set_last_id(table, max(candidate_ids, default=0))
    return change.commit()


@scratch_scope()
def restore_branches(dataset: Dataset, schema: Schema, lines: DataFrame) -> Dataset:
    """Restore each database in an archive from its latest valid dump, if it has one.

    The restored tables include ``db_id`` and ``dump_no``. ``restored_sequences`` lists each
    recorded sequence, with ``last_id`` as the value it can safely resume from.
    ``passed_over_dumps`` records why each unused dump was skipped.
    """
    decoded = decode_archive(lines, schema)
    audit = materialize(validate_dumps(decoded, schema))
    latest_valid = (
        audit.filter("is_sound").groupBy("db_id").agg(F.max("dump_no").alias("dump_no"))
    )

    change = dataset.change()
    for table in schema:
        rows = lookup_join(
            select_readable_rows(decoded, table, *DUMP_KEY),
            latest_valid,
            DUMP_KEY,
            "left_semi",
            decoded,
        )
        change.replace(table.name, cast_to_table_schema(rows, table))

    sequences = audit.join(latest_valid, list(DUMP_KEY)).select(
        *DUMP_KEY, inline("sequences")
    )
    last_id = greatest("last_issued", "max_id", lit(0))
    change.replace(RESTORED_SEQUENCES, sequences.withColumn("last_id", last_id))

    skipped = audit.join(latest_valid, list(DUMP_KEY), "left_anti")
    return change.replace(
        SKIPPED_DUMPS, skipped.select(*DUMP_KEY, _skip_reason().alias("reason"))
    ).commit()


@scratch_scope()
def restore_branch_backups(dataset: Dataset, schema: Schema, root: str) -> Dataset:
    """Restore every branch and its ID sequences from the branch pipeline's backups at ``root``.

    The pipeline can resume from the result. If a backup is truncated or has an unreadable row,
    the job fails and nothing is restored. A branch that only violates constraints is restored,
    logged, and listed with its violation counts in ``unsound_branches``.
    """
    lines = read_branch_backups(dataset.spark, root)
    branch_column = lines.columns[0]
    archive = lines.withColumnRenamed(branch_column, "db_id").withColumn(
        "dump_no", lit(1)
    )
    decoded = decode_archive(archive, schema)
    audit = materialize(validate_dumps(decoded, schema))
    is_corrupt = ~col("is_complete") | (col("unreadable_rows") > 0)
    corrupt_count, invalid_count = audit.agg(
        count_if(is_corrupt), count_if(~col("is_sound"))
    ).first()
    if corrupt_count:
        raise CorruptDumpError(
            f"the backups of {corrupt_count} branches in {root} are damaged"
        )
    if invalid_count:
        _log.warning(
            "%d branches break constraints; see %s", invalid_count, INVALID_BRANCHES
        )

    sequences = audit.select("db_id", inline("sequences"))
    sequences = sequences.withColumn(
        "last_id", greatest("last_issued", "max_id", lit(0))
    )
    tables = {
        table.name: select_readable_rows(decoded, table, "db_id") for table in schema
    }
    tables[RESTORED_SEQUENCES] = sequences
    tables[INVALID_BRANCHES] = audit.filter("NOT is_sound").select(
        "db_id", *ERROR_COUNT_COLUMNS
    )
    tables[BRANCHES] = _list_restored_branches(decoded, sequences, schema)
    change = dataset.change()
    for name, rows in tables.items():
        change.replace(name, rows.withColumnRenamed("db_id", branch_column))
    return change.commit()


def _list_restored_branches(
    decoded: DataFrame, sequences: DataFrame, schema: Schema
) -> DataFrame:
    """List restored branches as a load does: each table's last ID, falling back to its row count."""
    combined = decoded.select("db_id", "table_name", "is_readable")
    combined = combined.unionByName(sequences, allowMissingColumns=True)
    by_table = combined.groupBy("db_id").pivot("table_name", schema.names)
    sizes = by_table.agg(coalesce(F.max("last_id"), count("is_readable")))
    return sizes.withColumns({f"{name}_offered": col(name) for name in schema.names})


def _skip_reason() -> Column:
    failure_reason = reduce(
        lambda acc, count_column: acc.when(col(count_column) > 0, count_column),
        ERROR_COUNT_COLUMNS,
        when(~col("is_complete"), "incomplete"),
    )
    return failure_reason.otherwise("superseded")


def _get_block_boundaries(lines: DataFrame, schema: Schema) -> Row:
    """Return the start and end line of each table's block in the single dump in ``lines``."""
    is_header = col("role") == dumps.HEADER
    is_end = col("role") == dumps.END

    def summarize_block(table: Table) -> Column:
        matches_table = col("table_name") == table.name
        return struct(
            count_if(matches_table & is_header).alias("headers"),
            F.max(when(matches_table & is_header, col("line_no"))).alias("header"),
            F.max(when(matches_table & is_end, col("line_no"))).alias("end"),
            dumps.last_sequence_value(table, id_notation=INTEGER_PATTERN).alias(
                "last_issued"
            ),
        ).alias(table.name)

    classified = dumps.classify_lines(
        materialize(lines.filter(dumps.may_be_structural_line())), FILE_LINE_ORDERING
    )
    is_truncated = (count_if(is_header) > count_if(is_end)).alias("is_cut_off")
    file_summaries = (
        classified.groupBy("file")
        .agg(is_truncated, *map(summarize_block, schema))
        .take(2)
    )
    if len(file_summaries) != 1:
        raise CorruptDumpError("expected exactly one dump with data blocks")
    if file_summaries[0].is_cut_off:
        raise CorruptDumpError(f"{file_summaries[0].file} ends inside a block")
    return file_summaries[0]
