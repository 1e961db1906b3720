"""Daily ticker returns, both absolute and relative to the market index."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tapehouse.functions.money import ratio
from tapehouse.functions.statistics import correlation, has_variation
from tapehouse.market.prices import (
    daily_closes,
    daily_returns,
    index_closes,
    with_returns,
)
from tapehouse.operators.joins import skew_aware_join
from tapehouse.operators.ranking import top_k
from tapehouse.sources.tables import read_table, read_tables

BASE_LEVEL = 1000
# Round returns to this many decimals for ranking, so floating-point noise never breaks a tie.
_RANKING_DECIMALS = 8


def compute_returns_with_index(prices: DataFrame, market_index: DataFrame) -> DataFrame:
    """Return each daily close with its return and the index return between the same two days."""
    levels = index_closes(market_index)
    joined = skew_aware_join(
        with_returns(daily_closes(prices)), levels, ["day"], "left"
    )
    previous_levels = levels.toDF("previous_day", "previous_index_close")
    joined = skew_aware_join(joined, previous_levels, ["previous_day"], "left")
    index_return = ratio("index_close", "previous_index_close") - 1
    return joined.select(
        "ticker",
        "day",
        "close",
        "previous_day",
        "daily_return",
        index_return.alias("index_return"),
        (F.col("daily_return") - index_return).alias("excess_return"),
    )


def daily_returns_vs_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each ticker's daily close and return, with the index return for the same period.

    ``excess_return`` is the ticker's return minus the index return.
    """
    return compute_returns_with_index(
        *read_tables(spark, data_dir, "stock_prices", "market_index")
    )


def compute_betas(returns: DataFrame, min_pairs: int = 20) -> DataFrame:
    """Regress each ticker's returns on index returns (OLS), given `compute_returns_with_index` rows."""
    stock_col = "daily_return"
    index_col = "index_return"
    beta = F.when(
        has_variation(index_col),
        F.try_divide(F.covar_pop(stock_col, index_col), F.var_pop(index_col)),
    )
    return (
        returns.dropna(subset=[stock_col, index_col])
        .groupBy("ticker")
        .agg(
            F.count("*").alias("pair_count"),
            beta.alias("beta"),
            (F.avg(stock_col) - beta * F.avg(index_col)).alias("alpha"),
            correlation(stock_col, index_col).alias("correlation"),
        )
        .filter(F.col("pair_count") >= min_pairs)
    )


def ticker_beta(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each ticker's beta and alpha against the market index.

    With a ``beta`` of 2, a ticker tends to move twice as far as the index. ``alpha`` is the mean
    daily return not explained by the index.
    """
    return compute_betas(daily_returns_vs_index(spark, data_dir))


def rank_top_movers(
    prices: DataFrame, companies: DataFrame, top_n: int = 5
) -> DataFrame:
    """Rank each day's biggest gainers and losers among the registered tickers."""
    daily_return = F.col("daily_return")
    keys = ["day", "side"]
    movers = (
        daily_returns(prices)
        .filter(daily_return != 0)
        .join(companies, "ticker")
        .withColumn("side", F.when(daily_return > 0, "gainer").otherwise("loser"))
    )
    side_counts = movers.groupBy(*keys).agg(F.count("*").alias("side_count"))
    abs_return = F.round(F.abs(daily_return), _RANKING_DECIMALS)
    top_movers = top_k(movers, keys, [abs_return.desc(), "ticker"], top_n).join(
        side_counts, keys
    )
    return top_movers.select(
        *keys, "place", "ticker", "company_name", "daily_return", "side_count"
    )


def daily_top_movers(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each day's five biggest gainers and losers, with advancing and declining ticker counts.

    Feed errors are not filtered out, so they tend to show up here first.
    """
    return rank_top_movers(
        *read_tables(spark, data_dir, "stock_prices", "company_info")
    )


def compute_chain_index(prices: DataFrame) -> DataFrame:
    """Chain-link the daily geometric means of price ratios into one index level per day."""
    log_ratio = F.log(F.col("close") / F.col("previous_close"))
    by_day = with_returns(daily_closes(prices)).groupBy("day")
    day_stats = by_day.agg(
        F.count(log_ratio).alias("members"),
        F.coalesce(F.avg(log_ratio), F.lit(0.0)).alias("step"),
    )
    level = BASE_LEVEL * F.exp(F.sum("step").over(Window.orderBy("day")))
    return day_stats.select(
        "day", "members", F.exp("step").alias("factor"), level.alias("level")
    )


def chain_linked_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a daily equal-weighted index that stays continuous when its constituents change.

    It starts at 1000 and tracks relative price changes, so it is independent of price levels.
    """
    return compute_chain_index(read_table(spark, data_dir, "stock_prices"))
