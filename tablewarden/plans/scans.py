"""Extract a single table from insert scripts or dumps without checking constraints.

The lines are parsed once. A single write splits the typed rows and the unreadable rows
into two partitions of the same stored table.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame

from tablewarden.operators.ordered import Ordering
from tablewarden.schema import Table
from tablewarden.sources.dataset import Dataset
from tablewarden.sources.dumps import DUMP_LINE_ORDERING, filter_data_rows, decode_lines
from tablewarden.sources.mixed_rows import select_readable_rows, unreadable_rows
from tablewarden.sources.scripts import SCRIPT_LINE_ORDERING, script_rows


class ScanResult(NamedTuple):
    """A table's typed rows and the quarantined lines that failed to parse."""

    rows: DataFrame
    quarantine: DataFrame


def scan_scripts(dataset: Dataset, table: Table, lines: DataFrame) -> ScanResult:
    """Extract the rows for ``table`` from insert scripts, quarantining malformed lines."""
    rows = script_rows(lines, [table])
    return _publish_scan(
        dataset, f"{table.name}_from_scripts", rows, table, SCRIPT_LINE_ORDERING
    )


def scan_dumps(dataset: Dataset, table: Table, lines: DataFrame) -> ScanResult:
    """Extract the rows for ``table`` from dumps, quarantining malformed lines."""
    rows = decode_lines(filter_data_rows(lines, [table]), [table]).drop(
        "role", "header_line_no"
    )
    return _publish_scan(
        dataset, f"{table.name}_from_dumps", rows, table, DUMP_LINE_ORDERING
    )


def _publish_scan(
    dataset: Dataset, name: str, rows: DataFrame, table: Table, ordering: Ordering
) -> ScanResult:
    stored = (
        dataset.change()
        .replace(name, rows, partition_by=["is_readable"])
        .commit()[name]
    )
    line_key = [*ordering.group, ordering.position]
    return ScanResult(
        select_readable_rows(stored, table, *line_key),
        unreadable_rows(stored, *line_key),
    )
