"""Tests for header-based imports. The SQL is synthetic and contains deliberate errors."""

from tablewarden.company import EMPLOYEES
from tablewarden.plans.imports import import_quarantine_name, import_table
from tablewarden.sources.lines import read_lines
from tests.support import to_multiset

TEXT = """\
(0, 'before any header');
INSERT INTO employees (last_name, "First_Name", employee_id) VALUES
    ('O''Hara), (', '--;', 1), ('', NULL, -2),  -- two on a line
\t('NULL','a\\tb',3);
insert into public.employees values (4, 'on the', 'header', 7), (5, 'too few');
INSERT INTO departments (department_name) VALUES ('not an employee'),
('nor this');
COPY public.employees (first_name, employee_id) FROM stdin;
INSERT INTO departments (x) VALUES\t6
(\\N)\\n\t\\N
Bad\tseven
\\.
INSERT INTO employees (employee_id, nickname) VALUES (8, 'unknown');
INSERT INTO employees (employee_id, employee_id) VALUES (9, 9);
INSERT INTO employees (employee_id)
VALUES (10), (now()), (11);
"""


def test_import_maps_columns_by_header_and_quarantines_invalid_rows(
    spark, dataset, tmp_path
):
    (tmp_path / "own.sql").write_text(TEXT)
    dataset = import_table(
        dataset, EMPLOYEES, read_lines(spark, str(tmp_path / "own.sql"))
    )
    assert to_multiset(dataset["employees"]) == to_multiset(
        [
            (1, "--;", "O'Hara), (", None),
            (-2, None, "", None),
            (3, "a\\tb", "NULL", None),
            (4, "on the", "header", 7),
            (6, "INSERT INTO departments (x) VALUES", None, None),
            (None, "(N)\n", None, None),
            (10, None, None, None),
        ]
    )
    assert to_multiset(
        dataset[import_quarantine_name(EMPLOYEES)].drop("file")
    ) == to_multiset(
        [
            (1, "(0, 'before any header')", "bad_header"),
            (5, "(5, 'too few')", "unreadable_row"),
            (11, "Bad\tseven", "unreadable_row"),
            (13, "(8, 'unknown')", "unknown_column"),
            (14, "(9, 9)", "bad_header"),
            (16, "(now()), (11);", "unreadable_row"),
        ]
    )
    assert dataset.last_id(EMPLOYEES) == 10
