"""Account order activity: burst detection and monthly cohort retention."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tapehouse.functions.times import (
    DAY,
    MINUTE,
    day_of,
    month_label,
    month_start,
    to_seconds_since_origin,
)
from tapehouse.market.orders import filter_account_orders
from tapehouse.operators.blocks import apply_blocked_window
from tapehouse.sources.tables import read_table


def find_order_bursts(
    orders: DataFrame, min_orders: int = 10, window_seconds: int = MINUTE
) -> DataFrame:
    """Return account-days with at least ``min_orders`` orders within any ``window_seconds`` span.

    Orders are pre-aggregated per second, which bounds each window to a day of per-second rows.
    """
    orders_per_second = (
        filter_account_orders(orders)
        .groupBy("user_id", "timestamp")
        .agg(F.count("*").alias("orders"))
        .withColumn("second", to_seconds_since_origin("timestamp"))
    )
    rolling_counts = apply_blocked_window(
        orders_per_second,
        ["user_id"],
        "second",
        lambda window: {
            "load": F.sum("orders").over(window.rangeBetween(1 - window_seconds, 0))
        },
        before=window_seconds - 1,
        block_length=DAY,
    )
    return (
        rolling_counts.groupBy("user_id", day_of("timestamp").alias("day"))
        .agg(
            F.max("load").alias("peak_orders"),
            F.max_by("timestamp", F.struct("load", -F.col("second"))).alias(
                "peak_time"
            ),
            F.sum("orders").alias("day_orders"),
        )
        .filter(F.col("peak_orders") >= min_orders)
    )


def order_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the accounts and days with ten or more orders within one minute.

    Bursts indicate automated or runaway clients. The window is sliding, not tumbling.
    """
    return find_order_bursts(read_table(spark, data_dir, "order_docs"))


def compute_cohort_retention(orders: DataFrame) -> DataFrame:
    """Compute monthly active accounts and retention, with cohorts defined by first order month."""
    active_months = F.collect_set(month_start("timestamp"))
    cohort_activity = (
        filter_account_orders(orders)
        .groupBy("user_id")
        .agg(active_months.alias("months"))
        .select(
            F.array_min("months").alias("cohort"), F.explode("months").alias("month")
        )
        .groupBy("cohort", "month")
        .agg(F.count("*").alias("active_users"))
    )
    # Every member is active in the cohort's first month, so the maximum equals the cohort size.
    cohort_size = F.max("active_users").over(Window.partitionBy("cohort"))
    return cohort_activity.withColumn("cohort_size", cohort_size).select(
        month_label("cohort").alias("cohort"),
        F.months_between("month", "cohort").cast("int").alias("months_since"),
        "active_users",
        "cohort_size",
        (F.col("active_users") / F.col("cohort_size")).alias("retention"),
    )


def trader_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track how many accounts keep ordering in the months after their first order.

    A cohort groups accounts by first order month. Inactive accounts count again if they return.
    """
    return compute_cohort_retention(read_table(spark, data_dir, "order_docs"))
