"""Detect outages and anomalies in the price feed and the published index."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tapehouse.functions.money import exact_price, is_valid_price, ratio
from tapehouse.functions.times import time_bucket
from tapehouse.market.calendar import observed_date_range, trading_hours
from tapehouse.market.prices import INDEX_MULTIPLIER, quotes, filter_valid_prices
from tapehouse.operators.joins import skew_aware_join
from tapehouse.operators.series import apply_row_window
from tapehouse.plans.silver import index_totals
from tapehouse.sinks.tables import write_table
from tapehouse.sources.tables import read_table, read_tables
from tapehouse.workspace import (
    materialize_as_parquet,
    resolve_output_dir,
    run_concurrently,
)

DRIFT_PERCENT = 1
# Quotes on each side of the rolling median window. Windows below the minimum size are not checked.
QUOTE_NEIGHBOURS = 3
MIN_NEIGHBOURHOOD_SIZE = 3
OUTLIER_FACTOR = 2


def find_feed_gaps(prices: DataFrame, holidays: DataFrame) -> DataFrame:
    """Find runs of trading hours without a valid price, bounded by hours that have one.

    Trading hours are numbered consecutively, so nights, weekends and holidays neither extend nor
    split a gap, and the missing hours never have to be enumerated.
    """
    priced_hours = filter_valid_prices(prices).select(
        "ticker", time_bucket("timestamp").alias("datetime")
    )
    hours = materialize_as_parquet(
        trading_hours(observed_date_range(filter_valid_prices(prices)), holidays)
    )
    ticker_window = Window.partitionBy("ticker").orderBy("hour_no")
    missing_hours = F.col("hour_no") - F.lag("hour_no").over(ticker_window) - 1
    gaps = (
        skew_aware_join(priced_hours.distinct(), hours, ["datetime"])
        .select(
            "ticker",
            (F.col("hour_no") - missing_hours).alias("first_no"),
            (F.col("hour_no") - 1).alias("last_no"),
            missing_hours.cast("bigint").alias("missing_hours"),
        )
        .filter(F.col("missing_hours") > 0)
    )
    gaps = skew_aware_join(gaps, hours.toDF("gap_start", "first_no"), ["first_no"])
    gaps = skew_aware_join(gaps, hours.toDF("gap_end", "last_no"), ["last_no"])
    return gaps.select("ticker", "gap_start", "gap_end", "missing_hours")


def price_feed_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps in each ticker's price feed during trading hours.

    Each row is one outage, from its first to its last missing hour. Hours before a ticker's first
    price or after its last do not count as an outage.
    """
    return find_feed_gaps(
        *read_tables(spark, data_dir, "stock_prices", "market_holidays")
    )


def audit_index(index: DataFrame, prices: DataFrame, holidays: DataFrame) -> DataFrame:
    """Compare published and implied index levels for each trading hour in the feed's date range."""
    implied_totals = (
        prices.filter(is_valid_price("price"))
        .groupBy(time_bucket("timestamp").alias("datetime"))
        .agg(
            (F.sum(exact_price("price")) * INDEX_MULTIPLIER).alias("implied_sum"),
            F.count("*").alias("price_count"),
        )
    )
    hourly_totals = (
        trading_hours(observed_date_range(prices), holidays)
        .join(index_totals(index), "datetime", "left")
        .join(implied_totals, "datetime", "left")
        .fillna({"tick_count": 0})
    )
    # Cross-multiply to compare the two means without division.
    scaled_published = F.col("index_sum") * F.col("price_count")
    scaled_implied = F.col("implied_sum") * F.col("tick_count")
    has_drift = (
        F.abs(scaled_published - scaled_implied) * 100 > scaled_implied * DRIFT_PERCENT
    )
    status = (
        F.when(F.col("tick_count") == 0, "missing")
        .when(F.col("price_count").isNull(), "unchecked")
        .when(has_drift, "drift")
        .otherwise("ok")
    )
    return hourly_totals.select(
        "datetime",
        "tick_count",
        ratio("index_sum", "tick_count").alias("published"),
        ratio("implied_sum", "price_count").alias("implied"),
        status.alias("status"),
    )


def index_feed_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each trading hour of the index for outages and for drift from the price feed.

    The status is ``missing`` without index values, ``unchecked`` without prices, ``drift`` if the
    two levels differ by more than 1%, and ``ok`` otherwise.
    """
    tables = read_tables(
        spark, data_dir, "market_index", "stock_prices", "market_holidays"
    )
    return audit_index(*tables)


def flag_outlier_quotes(prices: DataFrame) -> DataFrame:
    """Return each quote with its rolling ``local_median`` and an ``is_outlier`` flag."""
    radius = QUOTE_NEIGHBOURS
    windowed_quotes = apply_row_window(
        quotes(prices),
        ["ticker"],
        ["timestamp"],
        lambda window: {
            "nearby": F.sort_array(
                F.collect_list("price").over(window.rowsBetween(-radius, radius))
            )
        },
        before=radius,
        after=radius,
    )
    window_size = F.size("nearby")
    median_low, median_high = (
        F.col("nearby")[F.shiftright(n, 1)] for n in (window_size - 1, window_size)
    )
    twice_median = exact_price(median_low) + exact_price(median_high)
    twice_price = exact_price("price") * 2
    is_out_of_range = (twice_price > twice_median * OUTLIER_FACTOR) | (
        twice_price * OUTLIER_FACTOR < twice_median
    )
    return windowed_quotes.select(
        "ticker",
        "timestamp",
        "price",
        ((median_low + median_high) / 2).alias("local_median"),
        ((window_size >= MIN_NEIGHBOURHOOD_SIZE) & is_out_of_range).alias("is_outlier"),
    )


def bad_quote_detection(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Quarantine and return quotes above twice or below half their rolling median.

    The remaining quotes are written to ``clean_quotes``.
    """
    checked_quotes = materialize_as_parquet(
        flag_outlier_quotes(read_table(spark, data_dir, "stock_prices"))
    )
    folder = resolve_output_dir(spark, out_dir)
    clean_quotes = checked_quotes.filter(~F.col("is_outlier")).select(
        "timestamp", "ticker", "price"
    )
    outliers = checked_quotes.filter(F.col("is_outlier")).drop("is_outlier")
    _, quarantined_quotes = run_concurrently(
        spark,
        [
            partial(write_table, clean_quotes, folder, "clean_quotes"),
            partial(write_table, outliers, folder, "quarantined_quotes"),
        ],
    )
    return quarantined_quotes
