"""Order ingestion latency metrics."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tapehouse.functions.statistics import sum_or_zero
from tapehouse.functions.times import (
    HOUR,
    add_seconds,
    day_of,
    hour_start,
    seconds_between,
)
from tapehouse.market.orders import timed_orders
from tapehouse.operators.joins import skew_aware_join
from tapehouse.operators.series import SlicedSeries
from tapehouse.sources.tables import read_table

PERCENTILES = (50, 99)


def arrival_delay_stats(orders: DataFrame) -> DataFrame:
    """Compute early and late counts and exact nearest-rank delay percentiles per order date.

    An order is late if it arrives once its clock hour has ended. Ranks come from a distributed
    running count over the distinct delays, so a high-volume day is never sorted in a single task.
    """
    delay = seconds_between("timestamp", "received_at")
    is_late = F.col("received_at") >= add_seconds(hour_start("timestamp"), HOUR)
    histogram = (
        timed_orders(orders)
        .groupBy(day_of("timestamp").alias("day"), delay.alias("delay"))
        .agg(F.count("*").alias("orders"), F.count_if(is_late).alias("late"))
    )
    series = SlicedSeries(histogram, ["day"], ["delay"])
    daily_counts = series.rows.groupBy("day").agg(F.sum("orders").alias("order_count"))
    ranked = skew_aware_join(
        series.running_sums(rank=F.col("orders")), daily_counts, ["day"]
    )
    percentiles = (
        F.min(
            F.when(F.col("rank") * 100 >= F.col("order_count") * p, F.col("delay"))
        ).alias(f"p{p}_delay")
        for p in PERCENTILES
    )
    return ranked.groupBy("day", "order_count").agg(
        sum_or_zero("orders", where=F.col("delay") < 0).alias("early_count"),
        F.sum("late").alias("late_count"),
        *percentiles,
        F.max("delay").alias("max_delay"),
    )


def order_arrival_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure daily order arrival delays in seconds, to determine when an hour's data is complete.

    A negative delay indicates clock skew: the sender's clock is ahead.
    """
    return arrival_delay_stats(read_table(spark, data_dir, "order_docs"))
