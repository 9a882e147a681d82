"""DuckDB SQL fragments shared by the reference SQL of several queries."""

NUMBER_SQL_PATTERN = r"[+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?"


def is_number_sql(expr: str) -> str:
    return f"regexp_full_match({expr}, ' *{NUMBER_SQL_PATTERN} *')"


def amount_sql(expr: str) -> str:
    """Build SQL that parses ``expr`` as DECIMAL(10, 2), yielding null if it is invalid."""
    return (
        f"CASE WHEN {is_number_sql(expr)} THEN try_cast({expr} AS DECIMAL(10, 2)) END"
    )


def fits_length_sql(expr: str, max_length: int) -> str:
    return f"(length(rtrim({expr}, ' ')) <= {max_length})"


VALID_EMPLOYEE_SQL = f"""coalesce(
    {fits_length_sql("first_name", 100)} AND {fits_length_sql("last_name", 100)}
    AND (department_id IS NULL OR department_id IN (SELECT department_id FROM departments)),
    false)"""

LAST_EMPLOYEE_ID_SQL = "(SELECT coalesce(max(employee_id), 0) FROM employees)"

VALID_SALARY_INSERTS_SQL = f"""
SELECT row_id, sent_at, employee_id, {amount_sql("salary")} AS amount
FROM salary_inserts
WHERE employee_id IN (SELECT employee_id FROM employees) AND amount IS NOT NULL
"""
