"""Tests for input scan counts and edge-case line handling in the branch jobs."""

from collections import Counter
from decimal import Decimal

import pytest

from tablewarden import COMPANY, Dataset
from tablewarden.company import SALARIES
from tablewarden.plans.branches import BRANCHES, STATEMENT_VIOLATIONS, load_scripts
from tablewarden.plans.repairs import (
    dropped_rows_table_name,
    repair_branches,
    get_repair_outcomes,
)
from tablewarden.runtime.scratch import materialize
from tablewarden.sources.dumps import classify_lines
from tablewarden.sources.scripts import SCRIPT_LINE_ORDERING, script_rows
from tests.support import to_multiset, create_df, number_lines, planned_scans

# Synthetic scripts, several of them intentionally malformed.
SCRIPT_PREFIX = [
    "INSERT INTO departments VALUES",
    "('Sales');",
    "INSERT INTO employees VALUES",
    "('Given', 'Family', 1);",
    "INSERT INTO salaries VALUES",
]
LINES = [
    *number_lines([*SCRIPT_PREFIX, "(1, 10);"], 1),
    *number_lines([*SCRIPT_PREFIX, "(1, 20),", None, "(2, 21),", "(NULL, 22);"], 2),
    *number_lines([*SCRIPT_PREFIX, "(1, 30),", "(9, junk),", "(8, 31);"], 3),
    *number_lines(["-- no statement"], 4),
    *number_lines([*SCRIPT_PREFIX, "(1, 50);"], None),
    (1, 5, SCRIPT_PREFIX[4]),
    (1, None, "(7, 70);"),
    (5, None, SCRIPT_PREFIX[4]),
    (5, 1, "(1, 60);"),
]


@pytest.fixture(params=["spark", "large_scale_spark"])
def lines(request):
    return materialize(
        create_df(request.getfixturevalue(request.param), "script_lines", LINES)
    )


def count_table_scans(df, scans):
    return Counter(scans)[df.inputFiles()[0].replace(":///", ":/").rpartition("/")[0]]


def test_load_and_repair_scan_scripts_once_for_structure_and_once_for_rows(dataset):
    # Pad the input with synthetic rows to exceed the size below which rescanning is considered free.
    padding_df = dataset.spark.range(10, 400_000).selectExpr(
        "1L", "id", "sha2(string(id), 256)"
    )
    lines_df = materialize(
        create_df(dataset.spark, "script_lines", LINES).union(padding_df)
    )
    with planned_scans() as scans:
        loaded = load_scripts(dataset, COMPANY, lines_df)
    assert count_table_scans(lines_df, scans) == 2
    with planned_scans() as scans:
        repair_branches(loaded, SALARIES, lines_df)
    assert count_table_scans(lines_df, scans) == 2


def test_dump_is_scanned_once_for_structure_and_once_for_lines(large_scale_spark):
    # Synthetic dump with a duplicate header and an end-of-data marker with a null line number.
    dump = number_lines(
        ["COPY public.a (x) FROM stdin;", "data", None, "\\.", "data"], 1
    )
    dump += [dump[0], (1, None, "\\.")]
    lines_df = materialize(create_df(large_scale_spark, "script_lines", dump))
    with planned_scans() as scans:
        classified_df = materialize(classify_lines(lines_df, SCRIPT_LINE_ORDERING))
    roles = enumerate(["header", "row", "row", "end", "outside"], 1)
    assert to_multiset(classified_df.select("line_no", "role")) == to_multiset(
        [*roles, (1, "header"), (None, "outside")]
    )
    assert count_table_scans(lines_df, scans) == 2


def test_row_matches_every_statement_with_same_line_number(spark):
    lines_df = create_df(
        spark,
        "script_lines",
        [(1, 1, SCRIPT_PREFIX[4]), (1, 1, SCRIPT_PREFIX[4]), (1, 1, "(1, 10);")],
    )
    assert to_multiset(script_rows(lines_df, COMPANY).select("table_name")) == {
        ("salaries",): 2
    }


def test_load_and_repair_handle_null_duplicate_and_malformed_lines(lines, tmp_path):
    loaded = load_scripts(
        Dataset.open(lines.sparkSession, str(tmp_path)), COMPANY, lines
    )
    counts_df = loaded[BRANCHES].select(
        "script_id", "employees", "salaries_offered", "salaries"
    )
    # Lines with a null script_id are reported as an empty branch with ID 0.
    empty_branch_ids = [0, 4, 5]
    expected = [
        (1, 1, 1, 1),
        (2, 1, 3, 0),
        (3, 1, 3, 0),
        *((script_id, 0, 0, 0) for script_id in empty_branch_ids),
    ]
    assert to_multiset(counts_df) == to_multiset(expected)
    assert to_multiset(
        loaded[STATEMENT_VIOLATIONS].select("script_id", "line_no", "problem")
    ) == {
        (2, 8, "missing_parent"): 1,
        (2, 9, "null_value"): 1,
        (3, 7, "malformed_row"): 1,
        (3, 8, "missing_parent"): 1,
    }

    repaired = repair_branches(loaded, SALARIES, lines)
    unchanged = [(script_id, "not_needed", 0) for script_id in (1, *empty_branch_ids)]
    expected_outcomes = [(2, "repaired", 2), (3, "failed", 1), *unchanged]
    assert to_multiset(get_repair_outcomes(repaired, SALARIES)) == to_multiset(
        expected_outcomes
    )
    assert to_multiset(repaired["salaries"]) == to_multiset(
        [(1, 1, Decimal(10)), (2, 1, Decimal(20))]
    )
    expected_dropped = [(2, 8, 2, "21"), (2, 9, None, "22"), (3, 8, 8, "31")]
    assert to_multiset(repaired[dropped_rows_table_name(SALARIES)]) == to_multiset(
        expected_dropped
    )
