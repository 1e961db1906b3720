"""Tests for column expressions that handle timestamps, money and untrusted text."""

import random
from datetime import date
from decimal import ROUND_HALF_UP, Decimal, localcontext

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from tapehouse.functions import money, parsing, statistics, times
from tapehouse.sources.order_json import parse_order
from tests.awkward_market import INVALID_TIMESTAMPS, INFINITY, NAN
from tests.builders import at


def evaluate(spark: SparkSession, expression: Column, schema: str, inputs) -> list:
    """Evaluate the expression for each input, given as a single value or a tuple of values."""
    rows = [item if isinstance(item, tuple) else (item,) for item in inputs]
    return [
        value
        for (value,) in spark.createDataFrame(rows, schema).select(expression).collect()
    ]


def assert_evaluates_to(
    spark: SparkSession, expression: Column, schema: str, cases: dict
) -> None:
    assert dict(zip(cases, evaluate(spark, expression, schema, cases))) == cases


def test_parse_time_requires_valid_timestamp_in_exact_format(spark):
    valid = ["2024-02-29 23:59:59", "2024-03-10 02:30:00", "0001-01-01 00:00:00"]
    cases = {text: at(text) for text in valid} | dict.fromkeys(
        [*INVALID_TIMESTAMPS, "2024-10-01 10:00:60"]
    )
    assert_evaluates_to(spark, times.parse_time("text"), "text string", cases)


def test_hour_truncation_ignores_dst_in_session_time_zone(spark):
    cases = {
        at("2024-03-10 02:30:00"): at("2024-03-10 02:00:00"),
        at("2024-11-03 01:59:59.999999"): at("2024-11-03 01:00:00"),
        at("1969-12-31 23:59:59.5"): at("1969-12-31 23:00:00"),
    }
    assert_evaluates_to(spark, times.hour_start("time"), "time timestamp_ntz", cases)
    assert_evaluates_to(spark, times.time_bucket("time"), "time timestamp_ntz", cases)


def test_timestamp_label_formats(spark):
    formatters = (
        times.time_label,
        times.day_label,
        times.month_label,
        times.quarter_label,
    )
    expected = ["2023-12-31 23:00:05", "2023-12-31", "2023-12", "2023 Q4"]
    expression = F.array(*(formatter("time") for formatter in formatters))
    assert_evaluates_to(
        spark, expression, "time timestamp_ntz", {at("2023-12-31 23:00:05.7"): expected}
    )


def test_week_starts_on_monday_across_year_boundary(spark):
    periods = times.explode_periods(F.lit(date(2025, 1, 1)), "day", "week", "quarter")
    assert dict(spark.range(1).select(periods).collect()) == {
        "day": date(2025, 1, 1),
        "week": date(2024, 12, 30),
        "quarter": date(2025, 1, 1),
    }


def test_prices_and_values_are_exact_at_every_magnitude(spark):
    rng = random.Random(1)
    prices = [
        Decimal(rng.randrange(-(10**n), 10**n)).scaleb(-2) for n in range(1, 16)
    ] * 20
    prices += [Decimal(rng.randrange(10**n)).scaleb(-6) for n in range(1, 16)] * 20
    shares = [rng.choice([0, 1, -10, 990, 2**31 - 1, -(2**31)]) for _ in prices]
    rows = list(zip(shares, map(float, prices)))
    schema = "shares int, price double"
    assert evaluate(spark, money.exact_price("price"), schema, rows) == prices
    values = [count * price for count, price in zip(shares, prices)]
    assert evaluate(spark, money.exact_value(), schema, rows) == values


def test_exact_value_is_null_for_non_finite_price(spark):
    rows = [
        (shares, price)
        for shares in (0, 10)
        for price in (NAN, INFINITY, -INFINITY, None)
    ]
    assert set(
        evaluate(spark, money.exact_value(), "shares int, price double", rows)
    ) == {None}


def test_ratio_in_cents_rounds_once_half_away_from_zero(spark):
    amounts = [
        "20.10",
        "-20.10",
        "0.014999",
        "49999.999999",
        "0",
        "123456789012345.675",
    ]
    rows = [
        (Decimal(amount), count)
        for amount in amounts
        for count in (1, 3, 20, -20, 10**7)
    ]
    with localcontext(prec=60):
        expected = [
            (amount / n).quantize(Decimal("0.01"), ROUND_HALF_UP) for amount, n in rows
        ]
    cases = dict(zip(rows, expected)) | {(Decimal(5), 0): None, (None, 2): None}
    expression = money.ratio_in_cents("amount", "count")
    assert_evaluates_to(
        spark, expression, f"amount {money.AMOUNT_TYPE}, count bigint", cases
    )


def test_parse_numeral_rejects_exponents_units_and_whitespace(spark):
    valid = {"12": 12.0, "-0.5": -0.5, "+.25": 0.25, "7.": 7.0}
    invalid = dict.fromkeys(["1e3", "NaN", "12,5", " 1", "1d", "0x10", "", "-", "1\n"])
    assert_evaluates_to(
        spark, parsing.parse_numeral("text"), "text string", valid | invalid
    )


def test_parse_json_integer_truncates_toward_zero_and_rejects_int32_overflow(spark):
    cases = {
        "20.9": 20,
        '"-4.75"': -4,
        "1e3": 1000,
        "2147483647.9": 2**31 - 1,
        '"9.99999999999999999999"': 9,
        "2147483648": None,
        '"1e3"': None,
        '"250 sh"': None,
        "true": None,
        "[1]": None,
    }
    assert_evaluates_to(
        spark, parsing.parse_json_integer(F.parse_json("text")), "text string", cases
    )


def test_parse_order_requires_exactly_one_json_object(spark):
    # These payloads are intentionally malformed.
    malformed = [
        None,
        "",
        "null",
        "[{}]",
        '{"a": 1',
        "{} {}",
        '{"a": 1} x',
        "{'a': 1}",
        "{}, 1",
    ]
    cases = {"{}": True, ' {"memo": "}{"}\n': True} | dict.fromkeys(malformed, False)
    assert_evaluates_to(
        spark, parse_order(spark, "text").isNotNull(), "text string", cases
    )


def test_correlation_with_a_constant_is_null(spark):
    df = spark.createDataFrame(
        [(0.1, x, -2 * x) for x in (1.0, 2.0, 4.0)], ["flat", "x", "y"]
    )
    constant_corr, negative_corr = df.agg(
        *(statistics.correlation("x", y) for y in ("flat", "y"))
    ).first()
    assert constant_corr is None
    assert round(negative_corr, 12) == -1
