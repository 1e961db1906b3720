"""Quotes, daily closes and returns from the price feed and the index.

Timestamp ties are resolved by taking the highest value. Closes are aggregated to one row per
ticker and day, so a per-ticker window partition is bounded by the number of calendar days.
"""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tapehouse.functions.money import is_valid_price
from tapehouse.functions.times import HOUR, day_of
from tapehouse.operators.joins import asof_join

# The market index is ten times the mean share price.
INDEX_MULTIPLIER = 10
# Models clip returns to this magnitude, so that a misplaced decimal point doesn't dominate the fit.
MAX_MOVE = 0.2


def filter_valid_prices(prices: DataFrame) -> DataFrame:
    """Return rows with a ticker, a timestamp and a finite positive price, keeping duplicates."""
    return prices.filter(
        F.col("ticker").isNotNull()
        & F.col("timestamp").isNotNull()
        & is_valid_price("price")
    )


def quotes(prices: DataFrame) -> DataFrame:
    """Deduplicate valid prices, keeping the highest per ticker and timestamp."""
    return (
        filter_valid_prices(prices)
        .groupBy("ticker", "timestamp")
        .agg(F.max("price").alias("price"))
    )


def with_benchmark(
    trades: DataFrame, prices: DataFrame, max_age: int = 2 * HOUR
) -> DataFrame:
    """Add ``benchmark``, the latest quote as of each trade, if at most ``max_age`` seconds old."""
    benchmarks = filter_valid_prices(prices).select(
        "ticker",
        F.col("timestamp").alias("quoted_at"),
        F.col("price").alias("benchmark"),
    )
    return asof_join(trades, benchmarks, ["ticker"], "timestamp", "quoted_at", max_age)


def latest_value(value_col: str) -> Column:
    """Return an aggregate for the highest ``value_col`` at the group's latest ``timestamp``."""
    return F.max(F.struct("timestamp", value_col))[value_col]


def daily_closes(prices: DataFrame) -> DataFrame:
    """Return ``(ticker, day, close)`` using each ticker's last quote of each calendar day."""
    by_day = filter_valid_prices(prices).groupBy(
        "ticker", day_of("timestamp").alias("day")
    )
    return by_day.agg(latest_value("price").alias("close"))


def ticker_day_window() -> WindowSpec:
    """Return a window partitioned by ticker and ordered by day."""
    return Window.partitionBy("ticker").orderBy("day")


def with_returns(closes: DataFrame) -> DataFrame:
    """Add the ticker's previous close (regardless of age), its date, and the return since then."""
    previous_close = F.lag("close").over(ticker_day_window())
    return closes.withColumns(
        {
            "previous_day": F.lag("day").over(ticker_day_window()),
            "previous_close": previous_close,
            "daily_return": F.col("close") / previous_close - 1,
        }
    )


def daily_returns(prices: DataFrame) -> DataFrame:
    """Compute daily returns, dropping each ticker's first close because it has no return."""
    return with_returns(daily_closes(prices)).filter(F.col("daily_return").isNotNull())


def returns_with_min_history(prices: DataFrame, min_returns: int) -> DataFrame:
    """Compute `daily_returns` for the tickers that have at least ``min_returns`` returns."""
    return_count = F.count("*").over(Window.partitionBy("ticker"))
    returns = daily_returns(prices).withColumn("length", return_count)
    return returns.filter(F.col("length") >= min_returns).drop("length")


def index_closes(index: DataFrame) -> DataFrame:
    """Return ``(day, index_close)`` using each day's last positive index value."""
    ticks = index.filter(F.col("timestamp").isNotNull() & (F.col("index_value") > 0))
    by_day = ticks.groupBy(day_of("timestamp").alias("day"))
    return by_day.agg(latest_value("index_value").alias("index_close"))
