"""Tests for account and price metrics on inputs small enough to verify by hand."""

from tapehouse.catalog import discover_jobs
from tests.builders import at, buy, order, sell, write_tables
from tests.comparison import assert_same_rows


def run(job_name: str, spark, data_dir, **tables):
    return discover_jobs()[job_name](spark, write_tables(data_dir, **tables))


def day(day_of_month: int):
    return at(f"2024-10-{day_of_month:02d} 10:00")


def feed(**prices_by_ticker: list[float]) -> list[tuple]:
    return [
        (day(day_of_month), ticker, float(price))
        for ticker, prices in prices_by_ticker.items()
        for day_of_month, price in enumerate(prices, 1)
    ]


TRADES = [
    order("2024-09-02 10:00:00", buy("ACME", 10, 1.0), buy("ACME", 30, 3.0)),
    order("2024-10-01 10:00:00", sell("ACME", 20, 5.0)),
    order("2024-11-01 10:00:00", sell("ACME", 30, 4.0)),
    order("2024-12-02 10:00:00", buy("ACME", 50, 6.0)),
]


def test_fifo_covers_short_sale_with_later_buy(spark, tmp_path):
    gains_df = run("fifo_realized_gains", spark, tmp_path, order_docs=TRADES).drop(
        "user_id", "ticker"
    )
    expected = [
        ("2024-10", 20, 100.0, 10 * 1.0 + 10 * 3.0, 60.0),
        ("2024-11", 20, 80.0, 60.0, 20.0),
        ("2024-12", 10, 40.0, 60.0, -20.0),
    ]
    assert_same_rows(gains_df, expected)


def test_average_cost_does_not_cover_short_sale_with_later_buy(spark, tmp_path):
    cost_basis_df = run("average_cost_basis", spark, tmp_path, order_docs=TRADES)
    assert_same_rows(
        cost_basis_df, [("ann", "ACME", 50, 6.0, 20 * 5.0 + 20 * 4.0, 40 * 2.5, 10)]
    )


def test_max_drawdown_returns_earliest_on_tie(spark, tmp_path):
    prices = feed(TWICE=[8, 10, 10, 6, 10, 20, 12], DOWN=[4, 3], UP=[1, 2])
    expected = [
        ("TWICE", 0.4, day(2), day(4), day(5)),
        ("DOWN", 0.25, day(1), day(2), None),
        ("UP", 0.0, None, None, None),
    ]
    assert_same_rows(
        run("max_drawdown", spark, tmp_path, stock_prices=prices), expected
    )


def test_ema_and_macd_after_single_price_jump(spark, tmp_path):
    indicators_df = run(
        "price_ema_macd", spark, tmp_path, stock_prices=feed(ACME=[100, 451])
    )
    # The price jumps by 351 = 13 * 27, and the EMA smoothing factors are 2/13 and 2/27.
    expected = [(100.0, 100.0, 0.0, 0.0), (154.0, 126.0, 28.0, 5.6)]
    assert_same_rows(indicators_df.select("ema12", "ema26", "macd", "signal"), expected)


def test_trade_ring_requires_two_matched_trades_per_edge(spark, tmp_path):
    buyer_seller_pairs = [
        ("bob", "ann"),
        ("ann", "bob"),
        ("bob", "cyd"),
        ("bob", "cyd"),
        ("cyd", "dee"),
    ]
    orders = [
        order(str(day(day_of_month)), side("ACME", 10, 2.0), user=user)
        for day_of_month, users in enumerate(buyer_seller_pairs, 1)
        for side, user in zip((buy, sell), users)
    ]
    expected = [("ann", "ann", 3, 1), ("bob", "ann", 3, 2), ("cyd", "ann", 3, 1)]
    assert_same_rows(
        run("matched_trade_rings", spark, tmp_path, order_docs=orders), expected
    )


def test_value_at_risk_with_long_and_short_positions(spark, tmp_path):
    orders = [order(str(day(1)), buy("LONG", 10, 1.0), sell("SHORT", 5, 1.0))]
    # The loss tail is the worst two of 21 returns: 400 * -50% - 300 * 20%, and 400 * -20%.
    prices = feed(LONG=[100, 50, *[40] * 20], SHORT=[50, *[60] * 21])
    risk_df = run(
        "portfolio_value_at_risk",
        spark,
        tmp_path,
        order_docs=orders,
        stock_prices=prices,
    )
    assert_same_rows(risk_df, [("ann", 700.0, 80.0, (260 + 80) / 2)])
