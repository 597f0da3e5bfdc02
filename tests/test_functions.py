"""Tests for the money, text parsing, strict JSON and UTC date functions."""

from datetime import date
from decimal import ROUND_HALF_EVEN, ROUND_HALF_UP, Decimal
from fractions import Fraction
from random import Random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.rows import minutes_after_noon
from worthline.functions.money import (
    round_amount,
    sum_money,
    sum_money_or_null,
    to_cents,
)
from worthline.functions.strict_json import parse_json_sql
from worthline.functions.text import shift_decimal_point, to_number, without_accents
from worthline.functions.utc import utc_date


def apply_column_function(spark, column_fn, data_type: str, values) -> list:
    df = spark.createDataFrame([(value,) for value in values], f"x {data_type}")
    return [row[0] for row in df.select(column_fn(F.col("x"))).collect()]


def test_round_amount_uses_half_even_and_to_cents_uses_half_up(spark):
    assert apply_column_function(
        spark, lambda _: round_amount("x"), "double", [0.125, 0.135, -0.125]
    ) == [0.12, 0.14, -0.12]
    assert apply_column_function(
        spark, to_cents, "double", [0.125, -0.125, 1.105 - 0.1]
    ) == [13, -13, 101]


@settings(max_examples=15, deadline=None, database=None)
@given(st.lists(st.decimals(-(10**6), 10**6, places=3), min_size=1, max_size=40))
def test_sum_money_matches_decimal_arithmetic(spark, amounts):
    expected = float(sum(amounts).quantize(Decimal("0.01"), ROUND_HALF_UP))
    assert apply_column_function(
        spark, lambda _: sum_money("x"), "double", map(float, amounts)
    ) == [expected]


def test_round_amount_matches_decimal_rounding_near_ties_at_any_magnitude(spark):
    rng = Random(1)
    half_cent_multiples = [
        rng.randint(-(10**digits), 10**digits) / 200
        for digits in range(18)
        for _ in range(100)
    ]
    amounts = [
        base + offset
        for base in half_cent_multiples
        for offset in (0, 1e-12, -1e-7, 9e-6, -1.1e-5, 0.002)
    ]
    expected = [
        float(Decimal(repr(amount)).quantize(Decimal("0.01"), ROUND_HALF_EVEN)) + 0
        for amount in amounts
    ]
    assert list(
        map(
            repr,
            apply_column_function(
                spark, lambda _: round_amount("x"), "double", amounts
            ),
        )
    ) == list(map(repr, expected))


def test_sums_handle_extreme_balances_and_distinguish_null_from_zero(spark):
    assert apply_column_function(
        spark, lambda _: sum_money("x"), "double", [1e70, 5.0]
    ) == [pytest.approx(1e70)]
    assert apply_column_function(spark, lambda _: sum_money("x"), "double", [None]) == [
        0
    ]
    assert apply_column_function(
        spark, lambda _: sum_money_or_null("x"), "double", [None]
    ) == [None]


def test_to_number_parses_only_finite_decimal_numbers(spark):
    valid = {" 1.50 ": 1.5, "-.5": -0.5, "+2.": 2.0, "1E3": 1000.0, "9" * 78: 1e78}
    invalid = [
        None,
        "",
        " ",
        ".",
        "n/a",
        "NaN",
        "Infinity",
        "1e999",
        "1.234,56",
        "1d",
        "0x10",
        "1 2",
        "1\n",
        "١",
    ]
    assert apply_column_function(spark, to_number, "string", [*valid, *invalid]) == [
        *valid.values(),
        *[None] * len(invalid),
    ]


@settings(max_examples=10, deadline=None, database=None)
@given(
    st.lists(
        st.tuples(st.text("0019", min_size=1, max_size=78), st.integers(0, 255)),
        min_size=1,
    )
)
def test_shift_decimal_point_preserves_precision(spark, balances):
    df = spark.createDataFrame(balances, "digits string, places int")
    for digits, places, text in df.select(
        "*", shift_decimal_point(df.digits, df.places)
    ).collect():
        assert Fraction(text) == Fraction(int(digits), 10**places)
        integer_part, point, fraction = text.partition(".")
        assert (
            integer_part == str(int(integer_part))
            and not fraction.endswith("0")
            and bool(point) == bool(fraction)
        )


def test_json_parsing_requires_fully_valid_document(spark):
    # The malformed inputs are synthetic.
    malformed = [
        None,
        "",
        '{"n": 1',
        '{"n": 1}}',
        '{"n": 1} x',
        '{"n": 1},{"n": 1}',
        "{'n': 1}",
        '{"n": 1, "m": NaN}',
    ]
    valid = {' {"n": 1}\n': 1, '{"n": [1]}': -1, "[]": -1, '{"N": 1}': -1}
    parsed_col = F.expr(
        parse_json_sql("x", "struct<n: int>", "coalesce(document.n, -1)")
    )
    assert apply_column_function(
        spark, lambda _: parsed_col, "string", [*malformed, *valid]
    ) == [*[None] * len(malformed), *valid.values()]


def test_strips_accents_in_composed_and_decomposed_unicode(spark):
    assert apply_column_function(
        spark, without_accents, "string", ["Café", "Café", "貯金"]
    ) == ["Cafe", "Cafe", "貯金"]


def test_utc_date_ignores_session_time_zone(spark):
    auckland_session = spark.newSession()
    auckland_session.conf.set("spark.sql.session.timeZone", "Pacific/Auckland")
    assert apply_column_function(
        auckland_session,
        utc_date,
        "timestamp",
        [minutes_after_noon(719), minutes_after_noon(720)],
    ) == [date(2025, 4, 1), date(2025, 4, 2)]
