"""Trading volume breakdowns by hour of day, side, ticker and account."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tapehouse.functions.money import exact_value, ratio
from tapehouse.functions.statistics import sum_or_zero
from tapehouse.functions.times import time_bucket, day_of, month_label, month_start
from tapehouse.market.calendar import FIRST_HOUR, LAST_HOUR, in_market_hours
from tapehouse.market.orders import BUY, LINE_FIELDS, SELL, trades
from tapehouse.operators.joins import skew_aware_join
from tapehouse.operators.ranking import top_k
from tapehouse.sources.tables import read_table, read_tables
from tapehouse.workspace import checkpoint_dataframe

_TOP_ACCOUNT_COUNT = 5


def aggregate_hourly_volumes(trades_df: DataFrame) -> DataFrame:
    """Return ``(ticker, datetime, volume)`` for each hour with trades.

    The row count per ticker is bounded by the number of hours covered.
    """
    by_hour = trades_df.groupBy("ticker", time_bucket("timestamp").alias("datetime"))
    return by_hour.agg(F.sum("shares").alias("volume"))


def compute_volume_profile(trades_df: DataFrame) -> DataFrame:
    """Compute the fraction of each ticker's volume in each market hour and outside market hours."""

    def volume_fraction(condition: Column) -> Column:
        return sum_or_zero("volume", where=condition) / F.sum("volume")

    market_hours = range(FIRST_HOUR, LAST_HOUR + 1)
    by_ticker = aggregate_hourly_volumes(trades_df).groupBy("ticker")
    return by_ticker.agg(
        F.sum("volume").alias("volume"),
        F.size(F.collect_set(day_of("datetime"))).cast("bigint").alias("active_days"),
        *(
            volume_fraction(F.hour("datetime") == hour).alias(f"h{hour:02}")
            for hour in market_hours
        ),
        volume_fraction(~in_market_hours("datetime")).alias("off_hours"),
    )


def intraday_volume_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each ticker's volume distribution by hour of day.

    The profile is used to schedule large orders. A ticker's fractions sum to 1.
    """
    return compute_volume_profile(trades(read_table(spark, data_dir, "order_docs")))


def compute_flow_imbalance(trades_df: DataFrame) -> DataFrame:
    """Compute volume and account counts by side, and cumulative net flow, per day and ticker."""
    per_account = trades_df.groupBy(
        day_of("timestamp").alias("day"), "ticker", "user_id"
    ).agg(
        sum_or_zero("shares", where=F.col("action") == BUY).alias("bought"),
        sum_or_zero("shares", where=F.col("action") == SELL).alias("sold"),
        F.sum("shares").alias("volume"),
    )
    bought = F.col("bought")
    sold = F.col("sold")
    has_account = F.col("user_id").isNotNull()
    daily_totals = per_account.groupBy("day", "ticker").agg(
        F.sum(bought).alias("buy_volume"),
        F.sum(sold).alias("sell_volume"),
        F.sum(F.col("volume") - bought - sold).alias("other_volume"),
        F.count_if(has_account & (bought > 0)).alias("buyers"),
        F.count_if(has_account & (sold > 0)).alias("sellers"),
    )
    net_volume = F.col("buy_volume") - F.col("sell_volume")
    return daily_totals.withColumns(
        {
            "imbalance": ratio(net_volume, F.col("buy_volume") + F.col("sell_volume")),
            "cumulative_net": F.sum(net_volume).over(
                Window.partitionBy("ticker").orderBy("day")
            ),
        }
    )


def order_flow_imbalance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare buying and selling pressure per ticker and day.

    ``imbalance`` ranges from -1 (only sells) to 1 (only buys) and excludes other actions.
    """
    return compute_flow_imbalance(
        trades(read_table(spark, data_dir, "order_docs"), LINE_FIELDS)
    )


def detect_volume_spikes(
    trades_df: DataFrame, window_hours: int = 40, factor: int = 5
) -> DataFrame:
    """Return hours in which a ticker's volume exceeds ``factor`` times its baseline.

    The baseline is the mean volume of the preceding ``window_hours`` hours with trades.
    """
    window = (
        Window.partitionBy("ticker").orderBy("datetime").rowsBetween(-window_hours, -1)
    )
    volume = F.col("volume")
    baseline = F.col("recent_volume") / window_hours
    return (
        aggregate_hourly_volumes(trades_df)
        .withColumn("recent_hours", F.count("*").over(window))
        .withColumn("recent_volume", F.sum(volume).over(window))
        .filter(F.col("recent_hours") == window_hours)
        .filter(volume * window_hours > F.col("recent_volume") * factor)
        .withColumns({"baseline": baseline, "ratio": volume / baseline})
        .drop("recent_hours", "recent_volume")
    )


def volume_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag the hours in which a ticker traded over five times its trailing average hourly volume.

    Spikes suggest news or errors. A ticker needs 40 prior hours with trades to be flagged.
    """
    return detect_volume_spikes(trades(read_table(spark, data_dir, "order_docs")))


def rank_most_traded(
    trades_df: DataFrame, companies: DataFrame, top_n: int = 10
) -> DataFrame:
    """Return each month's ``top_n`` registered tickers by turnover.

    A ticker's previous-month rank is one plus the number of tickers ahead of it in that month.
    Counting those avoids ranking an entire month in a single task.
    """
    turnovers = trades_df.groupBy(
        month_start("timestamp").alias("month"), "ticker"
    ).agg(F.sum(exact_value()).alias("turnover"))
    sort_key = F.struct((-F.col("turnover")).alias("lead"), "ticker")
    candidates = checkpoint_dataframe(
        turnovers.join(companies, "ticker").withColumn("standing", sort_key)
    )
    previous_month = candidates.select(
        F.add_months("month", 1).alias("month"),
        "ticker",
        F.col("standing").alias("before"),
    )
    top_tickers = top_k(candidates, ["month"], ["standing"], top_n)
    top_previous_keys = top_tickers.join(previous_month, ["month", "ticker"]).select(
        "month", "place", "before"
    )
    all_previous_keys = previous_month.select("month", F.col("before").alias("rival"))
    previous_ranks = (
        skew_aware_join(all_previous_keys, top_previous_keys, ["month"])
        .groupBy("month", "place")
        .agg(
            F.count_if(F.col("rival") <= F.col("before"))
            .cast("int")
            .alias("previous_place")
        )
    )
    market_totals = candidates.groupBy("month").agg(
        F.sum("turnover").alias("market_turnover")
    )
    return (
        top_tickers.join(market_totals, "month")
        .join(previous_ranks, ["month", "place"], "left")
        .select(
            month_label("month").alias("month"),
            "place",
            "ticker",
            "company_name",
            F.col("turnover").cast("double").alias("turnover"),
            ratio("turnover", "market_turnover").alias("market_share"),
            "previous_place",
        )
    )


def monthly_most_traded(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each month's ten most traded tickers, with market share and previous-month rank.

    Tickers are ranked by turnover (traded value). Unregistered tickers are excluded.
    """
    orders, companies = read_tables(spark, data_dir, "order_docs", "company_info")
    return rank_most_traded(trades(orders), companies)


def concentration(trades_df: DataFrame) -> DataFrame:
    """Compute the top accounts' volume share and the Herfindahl index per month and ticker."""
    keys = ["month", "ticker"]
    per_account = (
        trades_df.filter(F.col("user_id").isNotNull())
        .groupBy(month_start("timestamp").alias("month"), "ticker", "user_id")
        .agg(F.sum("shares").alias("shares"))
    )
    totals = per_account.groupBy(*keys).agg(
        F.sum("shares").alias("volume"),
        F.count("*").alias("traders"),
        F.sum(F.pow("shares", 2)).alias("squares"),
    )
    top_accounts = (
        top_k(per_account, keys, [F.desc("shares"), "user_id"], _TOP_ACCOUNT_COUNT)
        .groupBy(*keys)
        .agg(
            F.min_by("user_id", "place").alias("top_user"),
            F.sum("shares").alias("top_volume"),
        )
    )
    return totals.join(top_accounts, keys).select(
        month_label("month").alias("month"),
        "ticker",
        "volume",
        "traders",
        "top_user",
        ratio("top_volume", "volume").alias(f"top{_TOP_ACCOUNT_COUNT}_share"),
        ratio("squares", F.pow("volume", 2)).alias("concentration"),
    )


def trader_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how concentrated each ticker's monthly volume is across accounts.

    ``concentration`` is the Herfindahl index: 1 for a single account, near 0 for many small ones.
    """
    return concentration(trades(read_table(spark, data_dir, "order_docs")))
