"""Row-by-row Python reference implementations used to verify the results of the Spark jobs."""

import json
import math
import operator
import re
import unicodedata
from collections import defaultdict
from decimal import ROUND_HALF_UP, Decimal
from functools import reduce

DECIMAL_PATTERN = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"
REDUCERS = {"add": (operator.add, 0), "multiply": (operator.mul, 1)}


def parse_amount(text):
    if (
        text is None
        or not re.fullmatch(f" *{DECIMAL_PATTERN} *", text)
        or abs(Decimal(text)) > 10**9
    ):
        return None
    amount = Decimal(text).quantize(Decimal("0.01"), ROUND_HALF_UP)
    return amount if abs(amount) < 10**8 else None


def fits_varchar(value, max_length):
    return value is not None and len(value.rstrip(" ")) <= max_length


def _reject_json_constant(constant):
    raise ValueError(constant)


def parse_request(body):
    """Return (shape, operation, numbers). The last two are None unless the request is complete."""
    try:
        payload = json.loads(
            body or "",
            parse_constant=_reject_json_constant,
            parse_int=lambda n: int(Decimal(n)),
        )
    except ValueError:
        return "malformed", None, None
    if not isinstance(payload, dict):
        return "not_object", None, None
    if not {"operation", "numbers"} <= payload.keys():
        return "missing_key", None, None
    return "complete", payload["operation"], payload["numbers"]


def get_request_error(body):
    shape, operation, numbers = parse_request(body)
    if shape != "complete":
        return "Invalid input"
    if operation not in list(REDUCERS):
        return "Invalid operation"
    if not isinstance(numbers, list) or not all(
        isinstance(n, (int, float)) for n in numbers
    ):
        return "Invalid numbers"
    return None


def reduce_floats(operation, numbers):
    reducer, identity = REDUCERS[operation]
    return reduce(
        reducer, (float(Decimal(number)) for number in numbers), float(identity)
    )


def reduce_integers(operation, numbers):
    reducer, identity = REDUCERS[operation]
    return (
        reduce(reducer, numbers, identity)
        if all(isinstance(n, int) for n in numbers)
        else None
    )


def response(body):
    """Return the expected (status, result, exact result, error) for a request body."""
    if error := get_request_error(body):
        return 400, None, None, error
    _, operation, numbers = parse_request(body)
    exact = reduce_integers(operation, numbers)
    if exact is None or any(abs(number) >= 10**38 for number in [exact, *numbers]):
        return 200, reduce_floats(operation, numbers), None, None
    return 200, float(exact), Decimal(exact), None


def parse_form_number(token):
    whitespace = {
        c for c in token if c in "\t\n\v\f\r\ufeff" or unicodedata.category(c)[0] == "Z"
    }
    token = token.strip("".join(whitespace)) or "0"
    if re.fullmatch(DECIMAL_PATTERN, token):
        value = float(token)
    elif re.fullmatch("0[xX][0-9a-fA-F]+|0[oO][0-7]+|0[bB][01]+", token):
        value = float(Decimal(int(token, 0)))
    else:
        return None
    return value if math.isfinite(value) else None


def compute_form_response(operation, text):
    """Return the expected (status, result, error) for a form submission."""
    if text is None:
        return 400, None, "Invalid input"
    if operation not in REDUCERS:
        return 400, None, "Invalid operation"
    numbers = [parse_form_number(token) for token in text.split(",")]
    if None in numbers:
        return 400, None, "Invalid numbers"
    return 200, reduce_floats(operation, numbers), None


def group_by_batch(rows):
    """Group (row_id, batch_id, ...) rows into (batch_id, rows) pairs, sorted by batch and row ID."""
    batches = defaultdict(list)
    for row in sorted(rows, key=lambda row: row[0]):
        batches[row[1]].append(row)
    return sorted(batches.items())


def replay_departments(existing_rows, incoming_rows):
    table = list(existing_rows)
    last_id = max((row[0] for row in existing_rows), default=0)
    for _, rows in group_by_batch(incoming_rows):
        if not all(fits_varchar(name, 255) for *_, name in rows):
            continue
        names = [name[:255] for *_, name in rows]
        if len(set(names)) == len(names) and not set(names) & {
            name for _, name in table
        }:
            table += enumerate(names, last_id + 1)
            last_id += len(names)
    return table


def replay_salaries(employee_ids, existing_rows, incoming_rows):
    """Apply salary batches in order and return each (batch_id, size, outcome) and the final table."""
    table = dict(existing_rows)
    existing_ids = dict(existing_rows).keys()
    outcomes = []
    for batch_id, rows in group_by_batch(incoming_rows):
        salaries = [
            (employee_id, parse_amount(salary)) for *_, employee_id, salary in rows
        ]
        incoming_ids = {employee_id for employee_id, _ in salaries}
        if any(None in row for row in salaries):
            outcome = "bad_value"
        elif not incoming_ids <= employee_ids:
            outcome = "no_employee"
        elif len(incoming_ids) < len(salaries) or incoming_ids & existing_ids:
            outcome = "repeated_key"
        elif incoming_ids & table.keys():
            outcome = "taken"
        else:
            outcome = "accepted"
            table.update(salaries)
        outcomes.append((batch_id, len(rows), outcome))
    return outcomes, list(table.items())


def classify_dump_lines(lines):
    """Yield (line_no, role, table, header line_no) for each (line_no, line) pair in a dump."""
    block = None
    for line_no, line in sorted(lines):
        header = re.fullmatch(r"COPY public\.(\S+) \(.*\) FROM stdin;", line)
        if block and line == "\\.":
            yield line_no, "end", *block
            block = None
        elif block:
            yield line_no, "row", *block
        elif header:
            block = header[1], line_no
            yield line_no, "header", *block
        else:
            yield line_no, "outside", None, None
