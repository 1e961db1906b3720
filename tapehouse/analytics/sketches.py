"""Approximate aggregations using fixed-size sketches, built per partition and then merged."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tapehouse.functions.times import day_of, explode_periods, month_label, month_start
from tapehouse.market.orders import filter_account_orders, trades
from tapehouse.sinks.tables import write_table
from tapehouse.sources.tables import read_table
from tapehouse.workspace import resolve_output_dir

# A HyperLogLog sketch with 2^14 registers takes 8 KB at most and has a standard error of 0.8%.
SKETCH_BITS = 14
# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1000
VALUE_PERCENTILES = (50, 90, 99)


def build_daily_trader_sketches(trades_df: DataFrame) -> DataFrame:
    """Count trades and build an HLL sketch of accounts per day and ticker, skipping null accounts."""
    return (
        trades_df.filter(F.col("user_id").isNotNull())
        .groupBy(day_of("timestamp").alias("day"), "ticker")
        .agg(
            F.count("*").alias("trade_count"),
            # Hash first: the sketch would skip an empty string, which is a valid account ID.
            F.hll_sketch_agg(F.xxhash64("user_id"), SKETCH_BITS).alias("accounts"),
        )
    )


def estimate_distinct_traders(sketches: DataFrame) -> DataFrame:
    """Merge `build_daily_trader_sketches` output into daily, monthly and quarterly estimates."""
    return (
        sketches.select("*", explode_periods("day", "day", "month", "quarter"))
        .groupBy("grain", "period_start", "ticker")
        .agg(
            F.sum("trade_count").alias("trade_count"),
            F.hll_sketch_estimate(F.hll_union_agg("accounts")).alias("traders"),
        )
    )


def approx_distinct_traders(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Estimate each ticker's distinct accounts per day, month and quarter from stored sketches.

    Distinct counts are not additive, but sketches are mergeable, so rollups to longer periods do
    not rescan the orders.
    """
    sketches = build_daily_trader_sketches(
        trades(read_table(spark, data_dir, "order_docs"))
    )
    return estimate_distinct_traders(
        write_table(sketches, resolve_output_dir(spark, out_dir), "trader_sketches")
    )


def estimate_value_quantiles(trades_df: DataFrame) -> DataFrame:
    """Compute approximate percentiles and the exact maximum of trade value per month and ticker."""
    trade_value = F.col("shares") * F.col("price")
    estimates = F.percentile_approx(
        trade_value, [p / 100 for p in VALUE_PERCENTILES], QUANTILE_ACCURACY
    )
    return (
        trades_df.groupBy(month_start("timestamp").alias("month"), "ticker")
        .agg(
            F.count("*").alias("trade_count"),
            *(estimates[i].alias(f"p{p}") for i, p in enumerate(VALUE_PERCENTILES)),
            F.max(trade_value).alias("max_value"),
        )
        .withColumn("month", month_label("month"))
    )


def approx_trade_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper percentiles of trade value per ticker and month.

    The upper percentiles help to set order size limits. The count and the maximum are exact.
    """
    return estimate_value_quantiles(trades(read_table(spark, data_dir, "order_docs")))


def find_heavy_traders(orders: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Find all accounts with at least ``min_share`` of a month's orders, and none below half that.

    A frequent-items sketch with ``k`` counters has an error of at most ``3.5 / k`` of all orders.
    With ``20 / min_share`` counters that is under a quarter of ``min_share``, so the cutoff is
    ``0.75 * min_share``.
    """
    heavy_hitters = F.call_function(
        "approx_top_k",
        F.col("user_id"),
        F.lit(math.ceil(2 / min_share)),
        F.lit(math.ceil(20 / min_share)),
    )
    return (
        filter_account_orders(orders)
        .groupBy(month_start("timestamp").alias("month"))
        .agg(heavy_hitters.alias("leaders"), F.count("*").alias("month_orders"))
        .select(
            month_label("month").alias("month"),
            F.inline("leaders").alias("user_id", "estimated_orders"),
            "month_orders",
        )
        .filter(F.col("estimated_orders") >= F.col("month_orders") * (0.75 * min_share))
    )


def approx_heavy_traders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the accounts that send at least 1% of a month's orders, with estimated counts.

    Each task shuffles only one small sketch per month, regardless of account cardinality.
    """
    return find_heavy_traders(read_table(spark, data_dir, "order_docs"))
