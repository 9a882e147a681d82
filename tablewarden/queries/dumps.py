"""Queries on the archived dumps of the branch databases."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tablewarden.company import COMPANY, EMPLOYEES
from tablewarden.plans import dump_audits
from tablewarden.plans.reports import staff_list
from tablewarden.plans.restores import restore_branches
from tablewarden.plans.scans import scan_dumps
from tablewarden.queries.sql_parts import amount_sql, fits_length_sql
from tablewarden.queries.workspace import create_empty_dataset
from tablewarden.schema import Table
from tablewarden.sources.folder import InputFolder


def dump_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each dump's COPY blocks with their row counts and whether they are terminated."""
    return dump_audits.list_dump_blocks(InputFolder(spark, data_dir)["dump_lines"])


# An end-of-data marker closes a segment. The first COPY header in a segment starts its block.
DUMP_BLOCKS_SQL = r"""
WITH segmented AS (
    SELECT *, line = '\.' AS is_end,
           nullif(regexp_extract(line, '^COPY public\.([^ ]+) \(.*\) FROM stdin;$', 1), '')
               AS named,
           sum(is_end::INT) OVER (PARTITION BY db_id, dump_no ORDER BY line_no) - is_end::INT
               AS segment
    FROM dump_lines
),
blocks AS (
    SELECT db_id, dump_no, segment, min(line_no) FILTER (named IS NOT NULL) AS header_line_no,
           arg_min(named, line_no) AS table_name, bool_or(is_end) AS is_closed
    FROM segmented
    GROUP BY ALL HAVING header_line_no IS NOT NULL
),
located AS (
    SELECT *, coalesce(line_no > header_line_no AND NOT is_end, false) AS is_row
    FROM segmented LEFT JOIN blocks USING (db_id, dump_no, segment)
),
dumps AS (SELECT DISTINCT db_id, dump_no FROM dump_lines)"""

BLOCK_INVENTORY_SQL = f"""{DUMP_BLOCKS_SQL}
SELECT db_id, dump_no, header_line_no, table_name, count(*) FILTER (is_row) AS row_count, is_closed
FROM located WHERE header_line_no IS NOT NULL
GROUP BY ALL
"""


def dump_scan(
    spark: SparkSession, data_dir: str, table: Table = EMPLOYEES
) -> DataFrame:
    """Parse a table's rows from all dumps without constraint checks; quarantine malformed rows."""
    lines = InputFolder(spark, data_dir)["dump_lines"]
    return scan_dumps(create_empty_dataset(spark), table, lines).rows


# Parseable rows, with their fields decoded as ids, names and amounts.
DUMP_ROWS_SQL = rf"""{DUMP_BLOCKS_SQL},
split AS (
    SELECT db_id, dump_no, line_no, table_name,
           list_transform(string_split(line, chr(9)), lambda c: nullif(c, '\N')) AS cells
    FROM located WHERE is_row AND table_name IN ('departments', 'employees', 'salaries')
),
typed AS (
    SELECT *, {amount_sql("cells[2]")} AS salary,
           list_transform(cells, lambda c:
               CASE WHEN regexp_full_match(c, '[0-9]{{1,18}}') THEN try_cast(c AS BIGINT) END
           ) AS ids,
           list_transform(cells, lambda c: array_to_string(list_transform(
               regexp_extract_all(c, '(?s)\\.|.'),
               lambda t: CASE t WHEN '\b' THEN chr(8) WHEN '\t' THEN chr(9) WHEN '\n' THEN chr(10)
                                WHEN '\v' THEN chr(11) WHEN '\f' THEN chr(12) WHEN '\r' THEN chr(13)
                                ELSE right(t, 1) END), '')) AS names
    FROM split
),
readable AS (
    FROM typed
    WHERE (cells[1] IS NULL OR ids[1] IS NOT NULL) AND CASE table_name
        WHEN 'departments' THEN len(cells) = 2
        WHEN 'employees' THEN len(cells) = 4 AND (cells[4] IS NULL OR ids[4] IS NOT NULL)
        ELSE len(cells) = 2 AND (cells[2] IS NULL OR salary IS NOT NULL) END
),
dumped_departments AS (
    SELECT db_id, dump_no, ids[1] AS department_id, names[2] AS department_name
    FROM readable WHERE table_name = 'departments'
),
dumped_employees AS (
    SELECT db_id, dump_no, line_no, ids[1] AS employee_id, names[2] AS first_name,
           names[3] AS last_name, ids[4] AS department_id
    FROM readable WHERE table_name = 'employees'
),
dumped_salaries AS (
    SELECT db_id, dump_no, ids[1] AS employee_id, salary FROM readable WHERE table_name = 'salaries'
)"""

DUMPED_EMPLOYEES_SQL = f"{DUMP_ROWS_SQL} FROM dumped_employees"


def dump_integrity_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each dump for completeness and count its invalid rows by violation type."""
    return dump_audits.check_integrity(
        InputFolder(spark, data_dir)["dump_lines"], COMPANY
    )


DUMP_VALIDATION_SQL = f"""{DUMP_ROWS_SQL},
judged AS (
    SELECT db_id, dump_no, department_id IS NULL OR department_name IS NULL AS has_null,
           NOT {fits_length_sql("department_name", 255)} AS is_long,
           count(department_id) OVER (PARTITION BY db_id, dump_no, department_id) > 1
               OR count(department_name) OVER (
                   PARTITION BY db_id, dump_no, left(department_name, 255)) > 1 AS is_repeated,
           false AS is_orphan
    FROM dumped_departments
    UNION ALL
    SELECT db_id, dump_no, employee_id IS NULL OR first_name IS NULL OR last_name IS NULL,
           NOT ({fits_length_sql("first_name", 100)} AND {fits_length_sql("last_name", 100)}),
           count(employee_id) OVER (PARTITION BY db_id, dump_no, employee_id) > 1,
           department_id IS NOT NULL AND NOT EXISTS (
               FROM dumped_departments d
               WHERE d.db_id = e.db_id AND d.dump_no = e.dump_no
                   AND d.department_id = e.department_id)
    FROM dumped_employees e
    UNION ALL
    SELECT db_id, dump_no, employee_id IS NULL OR salary IS NULL, false,
           count(employee_id) OVER (PARTITION BY db_id, dump_no, employee_id) > 1,
           employee_id IS NOT NULL AND NOT EXISTS (
               FROM dumped_employees e
               WHERE e.db_id = s.db_id AND e.dump_no = s.dump_no AND e.employee_id = s.employee_id)
    FROM dumped_salaries s
),
facts AS (
    FROM dumps
    UNION ALL BY NAME FROM judged
    UNION ALL BY NAME SELECT db_id, dump_no, table_name, is_closed FROM blocks
    UNION ALL BY NAME
    SELECT db_id, dump_no, true AS is_unreadable
    FROM split ANTI JOIN readable USING (db_id, dump_no, line_no)
),
verdicts AS (
    SELECT db_id, dump_no,
           count(DISTINCT table_name)
                   FILTER (table_name IN ('departments', 'employees', 'salaries')) = 3
               AND count(*) FILTER (NOT is_closed) = 0 AS is_complete,
           count(*) FILTER (is_unreadable) AS unreadable_rows,
           count(*) FILTER (has_null) AS null_rows, count(*) FILTER (is_long) AS long_rows,
           count(*) FILTER (is_repeated) AS repeated_rows,
           count(*) FILTER (is_orphan) AS orphan_rows,
           is_complete AND unreadable_rows + null_rows + long_rows + repeated_rows + orphan_rows = 0
               AS is_sound
    FROM facts
    GROUP BY db_id, dump_no
)"""

DUMP_INTEGRITY_SQL = f"{DUMP_VALIDATION_SQL} FROM verdicts"


def dump_restore(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restore each database from its latest valid dump and return the restored employees."""
    lines = InputFolder(spark, data_dir)["dump_lines"]
    restored = restore_branches(create_empty_dataset(spark), COMPANY, lines)
    return staff_list(restored, dump_audits.DUMP_KEY).drop("department_id")


RESTORED_EMPLOYEES_SQL = f"""{DUMP_VALIDATION_SQL}
SELECT db_id, dump_no, employee_id, left(first_name, 100) AS first_name,
       left(last_name, 100) AS last_name, left(department_name, 255) AS department_name, salary
FROM (SELECT db_id, max(dump_no) AS dump_no FROM verdicts WHERE is_sound GROUP BY ALL)
JOIN dumped_employees USING (db_id, dump_no)
LEFT JOIN dumped_departments USING (db_id, dump_no, department_id)
LEFT JOIN dumped_salaries USING (db_id, dump_no, employee_id)
"""


def dump_sequence_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each id sequence in each dump is missing, behind the maximum id, or ok."""
    return dump_audits.check_sequences(
        InputFolder(spark, data_dir)["dump_lines"], COMPANY
    )


SEQUENCE_STATUS_SQL = rf"""{DUMP_ROWS_SQL},
counters AS (
    SELECT db_id, dump_no, sequences.table_name,
           arg_max(regexp_extract(line, ' ([0-9]+),', 1), line_no)::BIGINT AS last_issued
    FROM (FROM located WHERE NOT is_row)
    JOIN (
        VALUES ('departments', 'departments_department_id_seq'),
               ('employees', 'employees_employee_id_seq')
    ) AS sequences(table_name, name) ON name = regexp_extract(
        line, '^SELECT pg_catalog\.setval\(''public\.(\w+)'', [0-9]{{1,18}}, true\);$', 1)
    GROUP BY ALL
)
SELECT db_id, dump_no, table_name, last_issued, max_id,
       CASE WHEN last_issued IS NULL THEN 'missing'
            WHEN last_issued < max_id THEN 'behind' ELSE 'ok' END AS status
FROM (SELECT *, unnest(['departments', 'employees']) AS table_name FROM dumps)
LEFT JOIN counters USING (db_id, dump_no, table_name)
LEFT JOIN (SELECT db_id, dump_no, table_name, max(ids[1]) AS max_id FROM readable GROUP BY ALL)
    USING (db_id, dump_no, table_name)
"""


def dump_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the keys added, removed or changed between consecutive dumps of each database."""
    return dump_audits.diff_dumps(InputFolder(spark, data_dir)["dump_lines"], COMPANY)


DUMP_DIFFERENCES_SQL = f"""{DUMP_BLOCKS_SQL},
pairs AS (
    SELECT *, lag(dump_no) OVER (PARTITION BY db_id ORDER BY dump_no) AS previous_dump_no
    FROM dumps QUALIFY previous_dump_no IS NOT NULL
),
keyed AS (
    SELECT db_id, dump_no, table_name, split_part(line, chr(9), 1) AS row_key,
           list(DISTINCT line ORDER BY line) AS lines
    FROM located WHERE is_row AND table_name IN ('departments', 'employees', 'salaries')
    GROUP BY ALL
),
newer AS (FROM pairs JOIN keyed USING (db_id, dump_no)),
older AS (
    FROM pairs JOIN (SELECT * RENAME (dump_no AS previous_dump_no) FROM keyed)
        USING (db_id, previous_dump_no)
)
SELECT db_id, dump_no, previous_dump_no, table_name, row_key,
       CASE WHEN older.lines IS NULL THEN 'added'
            WHEN newer.lines IS NULL THEN 'removed' ELSE 'changed' END AS change
FROM newer FULL JOIN older USING (db_id, dump_no, previous_dump_no, table_name, row_key)
WHERE newer.lines IS DISTINCT FROM older.lines
"""


def dump_salary_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return department salary ranges per dump, showing each branch's salaries over time."""
    return dump_audits.dump_salary_ranges(InputFolder(spark, data_dir)["dump_lines"])


DUMP_SALARY_RANGES_SQL = f"""{DUMP_ROWS_SQL}
SELECT db_id, dump_no, department_name, min(salary) AS min_salary, max(salary) AS max_salary
FROM dumped_salaries
JOIN dumped_employees USING (db_id, dump_no, employee_id)
JOIN dumped_departments USING (db_id, dump_no, department_id)
WHERE salary IS NOT NULL AND department_name IS NOT NULL
GROUP BY ALL
"""
