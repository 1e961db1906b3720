"""Momentum strategy backtest that sorts all tickers into portfolios by trailing return."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tapehouse.functions import integer_divide
from tapehouse.market.prices import daily_closes
from tapehouse.operators.joins import skew_aware_join
from tapehouse.operators.series import with_row_index
from tapehouse.sources.tables import read_table
from tapehouse.workspace import materialize_as_parquet


def _get_rebalance_candidates(
    closes: DataFrame, look_back: int, holding_days: int
) -> DataFrame:
    """Return tickers with non-null ``momentum`` on each rebalance day, with forward returns."""
    days = with_row_index(closes.select("day").distinct(), ["day"], "day_no")
    ticker_window = Window.partitionBy("ticker").orderBy("day_no")
    day_no = F.col("day_no")
    look_back_close = F.last("close").over(
        ticker_window.rangeBetween(-look_back, -look_back)
    )
    exit_close = F.last("close").over(ticker_window.rangeBetween(0, holding_days))
    return (
        skew_aware_join(closes, days, ["day"])
        .withColumn("momentum", F.round(F.col("close") / look_back_close, 8))
        .withColumn("later_return", exit_close / F.col("close") - 1)
        .filter(
            ((day_no - look_back) % holding_days == 0) & (day_no < days.count() - 1)
        )
        .filter(F.col("momentum").isNotNull())
    )


def run_backtest(
    prices: DataFrame, look_back: int, holding_days: int, portfolios: int
) -> DataFrame:
    """Compute each portfolio's member and entrant counts, return and wealth per rebalance day.

    Only days with at least one close count as trading days. Tickers are ranked with a single
    distributed sort, so no task has to hold an entire day.
    """
    if min(look_back, holding_days, portfolios) < 1:
        raise ValueError(
            "The look-back, the holding period and the portfolios must be positive"
        )
    candidates = _get_rebalance_candidates(
        materialize_as_parquet(daily_closes(prices)), look_back, holding_days
    )
    ranked = with_row_index(candidates, ["day_no", "momentum", "ticker"])
    day_stats = ranked.groupBy("day").agg(
        F.min("row_index").alias("first"), F.count("*").alias("n")
    )
    rank = F.col("row_index") - F.col("first") + 1
    num_tickers = F.col("n")
    previous_assignment = F.lag(
        F.struct((F.col("day_no") + holding_days).alias("day_no"), "quintile")
    )
    is_retained = previous_assignment.over(
        Window.partitionBy("ticker").orderBy("day_no")
    ).eqNullSafe(F.struct("day_no", "quintile"))
    cumulative_window = Window.partitionBy("quintile").orderBy("day")
    return (
        skew_aware_join(ranked, day_stats, ["day"])
        .withColumn(
            "quintile",
            integer_divide(portfolios * rank + num_tickers - 1, num_tickers).cast(
                "int"
            ),
        )
        .withColumn("enters", ~is_retained)
        .groupBy("day", "quintile")
        .agg(
            F.count("*").alias("members"),
            F.count_if("enters").alias("entrants"),
            F.avg("later_return").alias("period_return"),
        )
        .withColumn(
            "wealth", F.product(1 + F.col("period_return")).over(cumulative_window)
        )
    )


def momentum_backtest(
    spark: SparkSession,
    data_dir: str,
    look_back: int = 20,
    holding_days: int = 5,
    portfolios: int = 5,
) -> DataFrame:
    """Rebalance portfolios by trailing return and track their forward returns, turnover and wealth.

    ``quintile`` 1 has the lowest trailing returns. The strategy works if the top quintile
    outperforms it.
    """
    return run_backtest(
        read_table(spark, data_dir, "stock_prices"), look_back, holding_days, portfolios
    )
