"""Test that high-precision and very large prices are handled exactly or raise a clear error."""

import pytest

from tapehouse.analytics.indicators import max_drawdown
from tapehouse.functions.money import exact_price, exact_value, holding_value
from tapehouse.plans.imports import order_files_import
from tapehouse.plans.pricing import equal_weighted_index
from tapehouse.plans.silver import silver_hourly_build
from tapehouse.quality.feeds import bad_quote_detection
from tests.builders import at, buy, order, tick, write_tables
from tests.comparison import assert_same_rows


def feed(**series: list[float]) -> list[tuple]:
    return [
        (at(f"2024-10-01 {9 + hour:02d}:00"), ticker, price)
        for ticker, prices in series.items()
        for hour, price in enumerate(prices)
    ]


def test_turnover_preserves_seventh_decimal_place_of_price(spark, tmp_path):
    content = '[{"transactions": [{"shares": 1000000, "price": 1.2345678}]}]'
    data_dir = write_tables(tmp_path, order_files=[(1, "a.json", content)])
    assert order_files_import(spark, data_dir).first().turnover == 1234567.8


def test_price_just_under_half_a_cent_rounds_down(spark, tmp_path):
    time = "2024-10-01 10:00:00"
    prices = {"FINE": 1.00499999999999, "HUGE": 2e16}
    data_dir = write_tables(
        tmp_path,
        order_docs=[
            order(time, buy(ticker, 30, price)) for ticker, price in prices.items()
        ],
        company_info=[(ticker, None) for ticker in prices],
        market_index=[tick(time)],
    )
    assert_same_rows(
        silver_hourly_build(spark, data_dir).select("avg_stock_price"),
        [(1.0,), (2e16,)],
    )


def test_max_drawdown_handles_tiny_prices(spark, tmp_path):
    prices = feed(
        A=[0.0123456, 0.0123444], B=[4e-7, 1e-7], C=[4e-300, 1e-300], D=[0.3, 0.1, 3, 1]
    )
    actual_df = max_drawdown(spark, write_tables(tmp_path, stock_prices=prices))
    drawdowns = {"A": 12 / 123456, "B": 0.75, "C": 0.75, "D": 2 / 3}
    expected = [(*item, at("2024-10-01 10:00")) for item in drawdowns.items()]
    assert_same_rows(
        actual_df.select("ticker", "max_drawdown", "trough_time"), expected
    )


def test_index_handles_huge_prices_without_overflow_or_dropped_values(spark, tmp_path):
    data_dir = write_tables(tmp_path, stock_prices=feed(A=[1e16, 2e15], B=[10.0]))
    index_df = equal_weighted_index(spark, data_dir).select(
        "index_value", "price_count"
    )
    assert_same_rows(index_df, [(50000000000000050.0, 2), (2e16, 1)])


def test_bad_quote_detection_handles_extreme_prices(spark, tmp_path):
    data_dir = write_tables(
        tmp_path, stock_prices=feed(A=[2e16] * 3, B=[1e-7, 3e-7, 1e-7])
    )
    assert_same_rows(
        bad_quote_detection(spark, data_dir).select("ticker", "price"), [("B", 3e-7)]
    )


def test_holding_value_supports_share_counts_over_ten_digits(spark):
    holding_df = spark.createDataFrame(
        [(-123_456_789_012_345, 0.25)], "shares bigint, price double"
    )
    assert holding_df.select(holding_value()).first()[0] * 4 == -123_456_789_012_345


@pytest.mark.parametrize("price", [1e20, 1e300, 1.5e-15])
def test_price_not_representable_as_decimal_raises(spark, price):
    line_df = spark.createDataFrame([(1, price)], "shares int, price double")
    for amount in (exact_price("price"), exact_value()):
        with pytest.raises(Exception, match="No decimal holds exactly the price"):
            line_df.select(amount).collect()
