"""Account positions, portfolio valuation and risk."""

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tapehouse.functions.money import exact_value, holding_value
from tapehouse.functions.statistics import sum_or_zero
from tapehouse.functions.times import month_label, month_start
from tapehouse.market.orders import account_trades, signed_shares
from tapehouse.market.prices import (
    daily_closes,
    latest_value,
    filter_valid_prices,
    with_returns,
)
from tapehouse.operators.joins import skew_aware_join
from tapehouse.operators.vectors import daily_vectors, weighted_vector_sums
from tapehouse.sources.tables import read_tables
from tapehouse.workspace import checkpoint_dataframe


def compute_net_positions(trades: DataFrame) -> DataFrame:
    """Compute net shares (bought - sold) and net cash (received - paid) per account and ticker."""
    return trades.groupBy("user_id", "ticker").agg(
        F.sum(signed_shares()).alias("net_shares"),
        F.sum(exact_value(-signed_shares())).alias("net_cash"),
    )


def mark_to_market(trades: DataFrame, prices: DataFrame) -> DataFrame:
    """Return net positions with their profit at the latest quote; closed ones need no quote."""
    last_prices = (
        filter_valid_prices(prices)
        .groupBy("ticker")
        .agg(latest_value("price").alias("last_price"))
    )
    market_value = F.when(F.col("net_shares") == 0, 0).otherwise(
        holding_value("net_shares", "last_price")
    )
    return skew_aware_join(
        compute_net_positions(trades), last_prices, ["ticker"], "left"
    ).select(
        "user_id",
        "ticker",
        "net_shares",
        F.col("net_cash").cast("double").alias("net_cash"),
        "last_price",
        (F.col("net_cash") + market_value).cast("double").alias("profit"),
    )


def user_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report net position, cash flow and mark-to-market profit per account and ticker.

    Short positions are negative. Profit is null for open positions without a quote.
    """
    orders, prices = read_tables(spark, data_dir, "order_docs", "stock_prices")
    return mark_to_market(account_trades(orders), prices)


def _forward_fill_months(df: DataFrame, keys: list[str], months: Column) -> DataFrame:
    """Forward-fill each monthly row across ``months`` until the next row for the same key."""
    next_month = F.lead("month").over(Window.partitionBy(*keys).orderBy("month"))

    def is_in_fill_range(month: Column) -> Column:
        return (month >= F.col("month")) & F.coalesce(
            month < F.col("until"), F.lit(True)
        )

    intervals = df.withColumn("until", next_month)
    return intervals.withColumn(
        "month", F.explode(F.filter(months, is_in_fill_range))
    ).drop("until")


def compute_month_end_values(trades: DataFrame, prices: DataFrame) -> DataFrame:
    """Compute each account's long and short market value at the end of every month with quotes."""
    month = month_start("timestamp").alias("month")
    closes = checkpoint_dataframe(
        filter_valid_prices(prices)
        .groupBy("ticker", month)
        .agg(latest_value("price").alias("price"))
    )
    quoted_months = sorted(
        value for (value,) in closes.select("month").distinct().collect()
    )
    months = F.lit(quoted_months).cast("array<date>")
    position_keys = ["user_id", "ticker"]
    positions = (
        trades.groupBy(*position_keys, month)
        .agg(F.sum(signed_shares()).alias("change"))
        .withColumn(
            "shares",
            F.sum("change").over(Window.partitionBy(*position_keys).orderBy("month")),
        )
    )
    priced_positions = skew_aware_join(
        _forward_fill_months(positions, position_keys, months),
        _forward_fill_months(closes, ["ticker"], months),
        ["ticker", "month"],
        "left",
    )
    shares = F.col("shares")
    portfolio_values = priced_positions.groupBy("user_id", "month").agg(
        F.count_if(shares != 0).alias("open_positions"),
        F.count_if((shares != 0) & F.col("price").isNull()).alias("unpriced_positions"),
        sum_or_zero(holding_value(), where=shares > 0)
        .cast("double")
        .alias("long_value"),
        sum_or_zero(holding_value(), where=shares < 0)
        .cast("double")
        .alias("short_value"),
    )
    return portfolio_values.withColumn("month", month_label("month"))


def month_end_portfolio_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Value every account's holdings at each month end, including months without trades.

    Positions are priced at the latest quote as of month end, with no staleness limit. Those without
    a quote by then are counted as ``unpriced_positions``.
    """
    orders, prices = read_tables(spark, data_dir, "order_docs", "stock_prices")
    return compute_month_end_values(account_trades(orders), prices)


def compute_historical_risk(
    trades: DataFrame, prices: DataFrame, days_per_exceedance: int = 20
) -> DataFrame:
    """Compute tail risk for each account's final holdings by historical simulation.

    ``value_at_risk`` is the loss reached or exceeded on one in ``days_per_exceedance`` days, and
    ``expected_shortfall`` is the mean loss on those days. Missing daily returns count as zero.
    """
    closes = checkpoint_dataframe(with_returns(daily_closes(prices)))
    return_vectors, num_days = daily_vectors(
        closes.dropna(subset="daily_return"), "ticker", "daily_return"
    )
    last_closes = closes.groupBy("ticker").agg(F.max_by("close", "day").alias("close"))
    open_positions = compute_net_positions(trades).filter(F.col("net_shares") != 0)
    exposure = F.col("exposure")
    exposures = skew_aware_join(open_positions, last_closes, ["ticker"]).select(
        "user_id", "ticker", (F.col("net_shares") * F.col("close")).alias("exposure")
    )
    gross_exposures = exposures.groupBy("user_id").agg(
        F.sum(F.abs(exposure)).alias("gross_exposure")
    )
    exposures_with_returns = skew_aware_join(
        exposures, return_vectors, ["ticker"], "left"
    )
    losses = weighted_vector_sums(
        exposures_with_returns, ["user_id"], "vector", -exposure, num_days
    )

    tail_days = math.ceil(num_days / days_per_exceedance)
    tail_losses = losses.withColumn(
        "worst", F.slice(F.sort_array("vector", asc=False), 1, tail_days)
    )
    tail_total = F.aggregate("worst", F.lit(0.0), lambda acc, loss: acc + loss)
    return gross_exposures.join(tail_losses, "user_id").select(
        "user_id",
        "gross_exposure",
        F.array_min("worst").alias("value_at_risk"),
        F.try_divide(tail_total, F.lit(tail_days)).alias("expected_shortfall"),
    )


def portfolio_value_at_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the one-day 95% historical value at risk (VaR) of each account's final holdings.

    Losses are positive. No distribution is assumed: every observed day is one scenario.
    """
    orders, prices = read_tables(spark, data_dir, "order_docs", "stock_prices")
    return compute_historical_risk(account_trades(orders), prices)
