import random
from decimal import Decimal

import pytest
from pyspark.sql.functions import col
from pyspark.sql.types import DateType, IntegerType, StringType

from tablewarden import Field, Table
from tablewarden.company import MONEY
from tablewarden.functions import copy_text
from tablewarden.functions.coercion import parse_decimal
from tablewarden.operators.constraints import RowValidator, cast_to_table_schema
from tests import awkward, models
from tests.support import create_df, collect_rows


def apply_to_texts(spark, transform, texts):
    df = create_df(spark, "text string", [(text,) for text in texts])
    return dict(collect_rows(df.select("text", transform(col("text")))))


def generate_random_texts(alphabet, count, max_length):
    rng = random.Random(0)
    return [
        "".join(rng.choices(alphabet, k=rng.randint(0, max_length)))
        for _ in range(count)
    ]


def test_amounts_round_half_away_from_zero(spark):
    texts = [
        *awkward.VALID_AMOUNTS,
        *awkward.INVALID_AMOUNTS,
        *generate_random_texts("00459..e-+ ", 5000, 8),
    ]
    texts += [
        "0.00" + "4" + "9" * 60,
        "0" * 60 + "1.005",
        "0." + "0" * 60 + "1e62",
        "0e50",
    ]
    amounts = apply_to_texts(spark, lambda text: parse_decimal(text, MONEY), texts)
    assert amounts == {text: models.parse_amount(text) for text in texts}


def test_extreme_exponents_neither_fail_nor_hang(spark):
    expected = {
        "1e-999999999": 0,
        "0e99999999999": 0,
        "1e999999999": None,
        "1e99999999999": None,
    }
    assert (
        apply_to_texts(spark, lambda text: parse_decimal(text, MONEY), expected)
        == expected
    )


@pytest.mark.parametrize(
    ("source", "target", "value", "stored", "problem"),
    [
        ("double", IntegerType(), 1.5, 2, None),
        ("double", IntegerType(), 3e9, None, "out_of_range"),
        ("bigint", IntegerType(), 2**31, None, "out_of_range"),
        ("string", IntegerType(), " -7 ", -7, None),
        ("string", IntegerType(), "1.5", None, "not_a_number"),
        ("string", IntegerType(), "2147483648", None, "out_of_range"),
        ("bigint", MONEY, 50000, Decimal("50000.00"), None),
        ("decimal(12,3)", MONEY, Decimal("99999999.995"), None, "out_of_range"),
        ("string", DateType(), "soon", None, "wrong_type"),
        ("bigint", StringType(), 12, "12", None),
    ],
)
def test_values_are_cast_or_reported_as_violations(
    spark, source, target, value, stored, problem
):
    table = Table("sample", (Field("x", target),))
    df = create_df(spark, f"x {source}", [(value,), (None,)])
    assert collect_rows(cast_to_table_schema(df, table)) == [(stored,), (None,)]
    violations = collect_rows(
        RowValidator(df, table).values().violations().select("problem")
    )
    assert violations == ([(problem,)] if problem else [])


def test_escaping_round_trips_and_produces_single_line(spark):
    texts = [*awkward.NAMES, *generate_random_texts("\\\\\t\n\r\b\f\vtnN01.é", 5000, 8)]
    escaped = apply_to_texts(spark, copy_text.escape, texts)
    assert not set("".join(escaped.values())) & set("\t\n\r\b\f\v")
    decoded = apply_to_texts(spark, copy_text.unescape, escaped.values())
    assert all(decoded[escaped[text]] == text for text in texts)


def test_escape_sequences_are_decoded_left_to_right(spark):
    def decode(cell):
        characters = iter(cell)
        control_chars = dict(zip("bfnrtv", "\b\f\n\r\t\v"))
        for character in characters:
            if character == "\\":
                escaped = next(characters, "\\")
                yield control_chars.get(escaped, escaped)
            else:
                yield character

    cells = generate_random_texts("\\\\\\bfnrtvq01\u2028😀", 5000, 7)
    assert apply_to_texts(spark, copy_text.unescape, cells) == {
        c: "".join(decode(c)) for c in cells
    }
