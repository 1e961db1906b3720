"""Time-based trade aggregations: bars, running totals and volume-weighted average price (VWAP)."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tapehouse.functions import ColumnOrName
from tapehouse.functions.money import exact_value, ratio, weighted_mean
from tapehouse.functions.times import (
    MINUTE,
    time_bucket,
    day_of,
    explode_periods,
    month_label,
)
from tapehouse.market.listings import listing_changes
from tapehouse.market.orders import TRADE_SORT_KEYS, trades
from tapehouse.operators.joins import asof_join, skew_aware_join
from tapehouse.operators.series import SlicedSeries
from tapehouse.sinks.tables import write_table
from tapehouse.sources.tables import read_table, read_tables
from tapehouse.workspace import (
    checkpoint_dataframe,
    materialize_as_parquet,
    resolve_output_dir,
)

ROLLUP_GRAINS = ("day", "week", "month", "quarter", "year")
BAR_TOTALS = ("trade_count", "volume", "turnover")


def aggregate_trades(trades_df: DataFrame, *keys: ColumnOrName) -> DataFrame:
    """Compute trade count, share volume and exact turnover for each group."""
    return trades_df.groupBy(*keys).agg(
        F.count("*").alias("trade_count"),
        F.sum("shares").alias("volume"),
        F.sum(exact_value()).alias("turnover"),
    )


def merge_bars(bars: DataFrame, *keys: ColumnOrName) -> DataFrame:
    """Roll up the output of `aggregate_trades` to a coarser grain."""
    return bars.groupBy(*keys).agg(*(F.sum(name).alias(name) for name in BAR_TOTALS))


def vwap() -> Column:
    """Return the unrounded VWAP expression for rows produced by `aggregate_trades`."""
    return ratio("turnover", "volume").alias("vwap")


def build_period_rollup(trades_df: DataFrame) -> DataFrame:
    """Aggregate trades at every time grain, both per ticker and market-wide (null ticker).

    Trades are scanned once; all ten grouping sets are rolled up from the daily totals.
    """
    daily_totals = aggregate_trades(
        trades_df, "ticker", day_of("timestamp").alias("day")
    )
    exploded = daily_totals.select(
        "*", explode_periods("day", *ROLLUP_GRAINS)
    ).withColumn("ticker", F.explode(F.array("ticker", F.lit(None))))
    totals = merge_bars(exploded, "grain", "period_start", "ticker")
    return totals.withColumns(
        {"turnover": F.col("turnover").cast("double"), "vwap": vwap()}
    )


def period_vwap_rollup(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write VWAP per day, week, month, quarter and year for dashboards.

    Unlike the reports, which average hourly prices, this weights every share equally. Rows with a
    null ticker hold market-wide totals.
    """
    summary = build_period_rollup(trades(read_table(spark, data_dir, "order_docs")))
    return write_table(
        summary, resolve_output_dir(spark, out_dir), "vwap_summary", "grain"
    )


def build_ohlcv_bars(trades_df: DataFrame, interval_seconds: int = MINUTE) -> DataFrame:
    """Build an OHLCV bar for each ticker and time bucket that has trades."""
    sort_key = F.struct(*TRADE_SORT_KEYS)
    bar_start = time_bucket("timestamp", interval_seconds).alias("bar_start")
    return trades_df.groupBy("ticker", bar_start).agg(
        F.min_by("price", sort_key).alias("open"),
        F.max("price").alias("high"),
        F.min("price").alias("low"),
        F.max_by("price", sort_key).alias("close"),
        F.sum("shares").alias("volume"),
        F.count("*").alias("trade_count"),
        weighted_mean("price", "shares").alias("vwap"),
    )


def minute_ohlcv_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one-minute open, high, low, close and volume bars per ticker.

    The bars feed candlestick charts. Minutes without trades are omitted.
    """
    return build_ohlcv_bars(trades(read_table(spark, data_dir, "order_docs")))


def build_gap_filled_bars(trades_df: DataFrame, market_index: DataFrame) -> DataFrame:
    """Build a bar for every market index hour between a ticker's first and last traded hour.

    Each bar is exploded to fill the gap that follows it, so a ticker is never joined to hours
    outside its traded range. Both windows have at most one row per hour in each partition.
    """
    time_spine = (
        market_index.select(time_bucket("timestamp").alias("datetime"))
        .distinct()
        .withColumn(
            "hour_no", F.row_number().over(Window.orderBy("datetime")).cast("bigint")
        )
    )
    hourly_bars = trades_df.groupBy(
        "ticker", time_bucket("timestamp").alias("datetime")
    ).agg(
        weighted_mean("price", "shares").alias("price"), F.sum("shares").alias("volume")
    )
    hour_no = F.col("hour_no")
    stale_hours = F.col("stale_hours")
    next_traded_hour = F.lead(hour_no).over(
        Window.partitionBy("ticker").orderBy(hour_no)
    )
    filled_bars = (
        skew_aware_join(hourly_bars, time_spine, ["datetime"])
        .withColumn(
            "silent_hours", F.coalesce(next_traded_hour - hour_no - 1, F.lit(0))
        )
        .withColumn("stale_hours", F.explode(F.sequence(F.lit(0), "silent_hours")))
        .withColumn("hour_no", hour_no + stale_hours)
        .withColumn("volume", F.when(stale_hours == 0, F.col("volume")).otherwise(0))
        .drop("datetime")
    )
    timestamped_bars = skew_aware_join(filled_bars, time_spine, ["hour_no"])
    return timestamped_bars.select(
        "ticker", "datetime", "price", "volume", "stale_hours"
    )


def hourly_bars_gap_filled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an hourly series per ticker, forward-filling prices for hours without trades.

    Charts and models need evenly spaced points. ``stale_hours`` counts the index hours since the
    ticker last traded.
    """
    orders, market_index = read_tables(spark, data_dir, "order_docs", "market_index")
    return build_gap_filled_bars(trades(orders), market_index)


def running_vwap(trades_df: DataFrame) -> DataFrame:
    """Return each trade with its ticker's cumulative intraday volume and VWAP."""
    columns = ["doc_id", "line_no", "ticker", "timestamp", "price"]
    trades_with_day = trades_df.select(
        *columns, "shares", day_of("timestamp").alias("day")
    )
    running_totals = SlicedSeries(
        trades_with_day, ["ticker", "day"], TRADE_SORT_KEYS
    ).running_sums(
        running_volume=F.col("shares"),
        running_turnover=F.col("shares") * F.col("price"),
    )
    vwap_col = ratio("running_turnover", "running_volume").alias("running_vwap")
    return running_totals.select(*columns, "running_volume", vwap_col)


def intraday_running_vwap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each trade with its ticker's running volume and VWAP for the day.

    Traders use this VWAP as an execution benchmark. Both metrics reset at midnight.
    """
    return running_vwap(trades(read_table(spark, data_dir, "order_docs")))


def aggregate_volume_by_historic_name(
    trades_df: DataFrame, notices: DataFrame
) -> DataFrame:
    """Compute monthly totals by ticker and the listing status and company name as of each trade.

    Exact timestamps matter only on days with a listing notice. All other trades are pre-aggregated
    by day to minimise the input to the as-of join.
    """
    changes = listing_changes(notices)
    notice_days = changes.select(
        "ticker", day_of("effective_at").alias("day"), F.lit(True).alias("has_notice")
    )
    trades_with_day = trades_df.withColumn("day", day_of("timestamp"))
    flagged_trades = skew_aware_join(
        trades_with_day,
        materialize_as_parquet(notice_days.distinct()),
        ["ticker", "day"],
        "left",
    )
    midnight = F.col("day").cast("timestamp_ntz")
    asof_time = F.when(F.col("has_notice"), F.col("timestamp")).otherwise(midnight)
    totals = checkpoint_dataframe(
        aggregate_trades(flagged_trades, "ticker", asof_time.alias("moment"))
    )
    enriched_totals = asof_join(
        totals, changes, ["ticker"], "moment", "effective_at"
    ).withColumns(
        {"month": month_label("moment"), "listed": F.coalesce("listed", F.lit(False))}
    )
    keys = ["month", "ticker", "listed", "company_name"]
    return merge_bars(enriched_totals, *keys).select(
        *keys, "trade_count", "volume", vwap()
    )


def monthly_volume_by_historic_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report monthly trading under the company name in effect at the time of each trade.

    A month with a name change has one row per name. Trades made while a ticker was not ``listed``
    are reported in a separate row.
    """
    orders, notices = read_tables(spark, data_dir, "order_docs", "listing_changes")
    return aggregate_volume_by_historic_name(trades(orders), notices)
