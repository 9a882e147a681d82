import json
import random
from collections import Counter

import pytest

from tablewarden.operators import calculator
from tablewarden.queries import calculator as queries
from tests import awkward, models
from tests.support import (
    to_multiset,
    create_df,
    get_physical_plan,
    read_input,
    collect_rows,
)


@pytest.fixture(params=["larger_sample_dir", "awkward_dir", "empty_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


def expected_validation(body):
    shape, operation, numbers = models.parse_request(body)
    operand_count = len(numbers) if isinstance(numbers, list) else None
    return shape, operation if isinstance(operation, str) else None, operand_count


def test_validate_requests_matches_reference(spark, folder):
    expected = [
        (request_id, *expected_validation(body))
        for request_id, *_, body in read_input(folder, "calc_requests")
    ]
    assert to_multiset(queries.validate_requests(spark, folder)) == to_multiset(
        expected
    )


def test_evaluate_requests_matches_reference(spark, folder):
    requests = read_input(folder, "calc_requests")
    expected = [
        (request_id, *models.response(body)) for request_id, *_, body in requests
    ]
    assert to_multiset(queries.evaluate_requests(spark, folder)) == to_multiset(
        expected
    )


@pytest.mark.parametrize(
    ("query", "wanted"),
    [(queries.array_sum, "add"), (queries.array_product, "multiply")],
)
def test_integer_results_have_arbitrary_precision(spark, folder, query, wanted):
    expected = []
    for request_id, *_, body in set(read_input(folder, "calc_requests")):
        _, operation, numbers = models.parse_request(body)
        if operation == wanted and not models.get_request_error(body):
            exact = models.reduce_integers(operation, numbers)
            digits = None if exact is None else str(models.Decimal(exact))
            float_result = (
                models.reduce_floats(operation, numbers) if exact is None else None
            )
            expected.append((request_id, len(numbers), digits, float_result))
    assert to_multiset(query(spark, folder)) == to_multiset(expected)


def test_outcome_counts_deduplicate_requests(spark, folder):
    requests = read_input(folder, "calc_requests")
    outcomes = Counter(
        (caller, models.get_request_error(body)) for *_, caller, body in set(requests)
    )
    expected = []
    for caller, delivery_count in Counter(request[2] for request in requests).items():
        errors = (None, "Invalid input", "Invalid operation", "Invalid numbers")
        counts = [outcomes[caller, error] for error in errors]
        expected.append((caller, delivery_count, sum(counts), *counts))
    assert to_multiset(
        queries.request_outcomes_by_caller(spark, folder)
    ) == to_multiset(expected)


def test_parse_numbers_matches_reference(spark, folder):
    expected = [
        (form_id, position, models.parse_form_number(token))
        for form_id, _, text in read_input(folder, "calc_forms")
        if text is not None
        for position, token in enumerate(text.split(","), 1)
    ]
    assert to_multiset(queries.parse_numbers(spark, folder)) == to_multiset(expected)


def test_evaluate_forms_returns_results_and_display_text(spark, folder):
    forms = read_input(folder, "calc_forms")
    actual = collect_rows(queries.evaluate_forms(spark, folder))
    expected = [
        (form_id, *models.compute_form_response(operation, text))
        for form_id, operation, text in forms
    ]
    assert to_multiset(row[:-1] for row in actual) == to_multiset(expected)
    for _, _, result, error, display_text in actual:
        label, value = display_text.split(": ")
        if error:
            assert (label, value) == ("Error", error)
        else:
            assert (label, repr(float(value))) == ("Result", repr(result))


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_fuzzed_request_results_match_strict_json_parser(spark, ansi):
    # Generate synthetic corruption by randomly mutating the request bodies.
    rng = random.Random(1)
    seed_bodies = [body for body in awkward.REQUEST_BODIES if body and len(body) < 200]
    fragments = [
        *'{}[],:" \\-+.0e1\n',
        "",
        "",
        "null",
        "true",
        '"end"',
        '"numbers":',
        "\\u00e9",
    ]
    bodies = list(seed_bodies)
    for _ in range(20_000):
        body = rng.choice(seed_bodies)
        for _ in range(rng.randint(1, 2)):
            offset = rng.randrange(len(body) + 1)
            body = (
                body[:offset]
                + rng.choice(fragments)
                + body[offset + rng.randint(0, 2) :]
            )
        bodies.append(body)
    session = spark.newSession()
    session.conf.set("spark.sql.ansi.enabled", ansi)
    requests_df = create_df(session, "sent string, body string", zip(bodies, bodies))

    validated_df = calculator.validate_requests(requests_df).drop("operands", "error")
    assert to_multiset(validated_df) == to_multiset(
        (body, *expected_validation(body)) for body in bodies
    )
    evaluated_df = calculator.evaluate_requests(requests_df).drop("response")
    assert to_multiset(evaluated_df) == to_multiset(
        (body, *models.response(body)) for body in bodies
    )


def test_handles_deeply_nested_and_very_large_json(spark):
    nested = "[" * 5000 + '{"a":' * 5000 + "1" + "}" * 5000 + "]" * 5000
    long_key = "k" * 100_000
    valid_fields = '"operation":"add","numbers":[1,2]'
    cases = [
        (f'{{{valid_fields},"x":{nested}}}', "complete", 2, None),
        (f'{{"{long_key}":{{"{long_key}":0}},{valid_fields}}}', "complete", 2, None),
        (f'{{{valid_fields},"x":"{"s" * 21_000_000}"}}', "complete", 2, None),
        (
            f'{{"operation":"add","numbers":[{nested},3]}}',
            "complete",
            2,
            "Invalid numbers",
        ),
        (f'{{"operation":{nested},"numbers":[]}}', "complete", 0, "Invalid operation"),
        (nested, "not_object", None, "Invalid input"),
        (
            f'{{{valid_fields},"x":{nested.replace("1", "01")}}}',
            "malformed",
            None,
            "Invalid input",
        ),
        (f'{{{valid_fields},"{long_key}\\q":0}}', "malformed", None, "Invalid input"),
    ]
    requests_df = create_df(
        spark, "number int, body string", enumerate(body for body, *_ in cases)
    )
    validated_df = calculator.validate_requests(requests_df).drop(
        "operation", "operands"
    )
    assert to_multiset(validated_df) == to_multiset(
        (i, *expected) for i, (_, *expected) in enumerate(cases)
    )
    sums_df = calculator.evaluate_distinct_requests(
        requests_df, "add", "number"
    ).select("number", "exact_digits")
    assert to_multiset(sums_df) == to_multiset((i, "3") for i in range(3))


def test_evaluation_avoids_shuffling_bodies_and_limits_python_udf_to_oversized_rows(
    spark, sample_dir
):
    requests_df = spark.read.parquet(f"{sample_dir}/calc_requests.parquet")
    plan = get_physical_plan(
        calculator.evaluate_bounded_requests(requests_df, "add", "request_id", "body")
    )
    post_shuffle, pre_shuffle = plan.split("Exchange")
    assert "Python" not in plan and "body" not in post_shuffle + "".join(
        pre_shuffle.splitlines()[:2]
    )
    _, udf_input_plan = get_physical_plan(
        calculator.evaluate_distinct_requests(requests_df, "add")
    ).split("EvalPython")
    assert "Filter isnotnull(oversized" in udf_input_plan


def test_integer_boundary_values_match_reference(spark):
    rng = random.Random(2)
    boundaries = [0, 3, 2**26, 2**53, 2**63, 10**19, 10**37, 5 * 10**37, 10**38]

    def generate_operand():
        return rng.choice([1, -1]) * rng.choice(boundaries) + rng.randint(-2, 2)

    bodies = [
        json.dumps(
            {
                "operation": operation,
                "numbers": [generate_operand() for _ in range(length)],
            }
        )
        for operation in models.REDUCERS
        for length in range(1, 6)
        for _ in range(800)
    ]
    requests_df = create_df(spark, "sent string, body string", zip(bodies, bodies))
    evaluated_df = calculator.evaluate_requests(requests_df).drop("response")
    assert to_multiset(evaluated_df) == to_multiset(
        (body, *models.response(body)) for body in bodies
    )


def test_response_json_contains_either_result_or_error(spark):
    expected = {
        '{"operation":"multiply","numbers":[4000000000,4000000000]}': {
            "result": 16 * 10**18
        },
        '{"operation":"add","numbers":[0.1,0.2,0.3]}': {"result": 0.6000000000000001},
        '{"operation":"add","numbers":[1e400]}': {"result": "Infinity"},
        '{"operation":"divide","numbers":[1]}': {"error": "Invalid operation"},
    }
    requests_df = create_df(spark, "sent string, body string", zip(expected, expected))
    evaluated_df = calculator.evaluate_requests(requests_df).select("sent", "response")
    assert {
        body: json.loads(response) for body, response in collect_rows(evaluated_df)
    } == expected


def test_evaluate_requests_uses_no_python_udf_or_shuffle(spark, sample_dir):
    requests_df = spark.read.parquet(f"{sample_dir}/calc_requests.parquet")
    plan = get_physical_plan(calculator.evaluate_requests(requests_df))
    assert "Python" not in plan and "Exchange" not in plan
