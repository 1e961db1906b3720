"""Sessionization of each account's orders by inactivity gap."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tapehouse.functions.times import (
    MINUTE,
    add_seconds,
    time_bucket,
    day_label,
    timestamp_ntz_literal,
)
from tapehouse.market.orders import filter_account_orders, order_volume
from tapehouse.sinks.tables import MergeTable, get_partition_values
from tapehouse.streaming.runner import LiveJob
from tapehouse.workspace import cached

# Inclusive: a gap of exactly this length still continues the session.
SESSION_GAP = 30 * MINUTE


def _aggregate_partial_sessions(orders: DataFrame) -> DataFrame:
    """Pre-aggregate orders per user and `SESSION_GAP` time bucket, which always share a session."""
    return (
        orders.groupBy(
            "user_id", time_bucket("timestamp", SESSION_GAP).alias("interval")
        )
        .agg(
            F.min("timestamp").alias("session_start"),
            F.max("timestamp").alias("session_end"),
            F.count("*").alias("order_count"),
            F.sum("volume").alias("volume"),
        )
        .withColumn("day", day_label("session_start"))
        .drop("interval")
    )


def _merge_session_fragments(fragments: DataFrame) -> DataFrame:
    """Merge session fragments that overlap or are at most `SESSION_GAP` apart.

    Even a hot account has only dozens of fragments per day.
    """
    user_window = Window.partitionBy("user_id").orderBy("session_start")
    prev_end = F.max("session_end").over(
        user_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        fragments.withColumn(
            "is_new", F.col("session_start") > add_seconds(prev_end, SESSION_GAP)
        )
        .withColumn("session_no", F.count_if("is_new").over(user_window))
        .groupBy("user_id", "session_no")
        .agg(
            F.min("session_start").alias("session_start"),
            F.max("session_end").alias("session_end"),
            F.sum("order_count").alias("order_count"),
            F.sum("volume").alias("volume"),
        )
        .withColumn("day", day_label("session_start"))
    )


class UserSessions(LiveJob):
    """Maintains user sessions partitioned by start day. A late order may merge two sessions."""

    name = "user_sessions"
    sources = {"order_docs": ("timestamp", "user_id", "transactions")}

    def __init__(self, orders: DataFrame, folder: str):
        volume = order_volume(
            F.filter("transactions.shares", lambda shares: shares > 0)
        )
        stream = filter_account_orders(
            orders.select("user_id", "timestamp", volume.alias("volume"))
        )
        super().__init__(stream, folder)
        self.sessions = MergeTable(
            self.spark,
            folder,
            self.name,
            _aggregate_partial_sessions(stream).schema,
            "day",
        )

    def take_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        with cached(_aggregate_partial_sessions(batch_df)) as fragments:
            self.sessions.rewrite(
                batch_id,
                self._days_affected(fragments),
                lambda stored: self.sessions.filed(
                    _merge_session_fragments(stored.unionByName(fragments))
                ),
            )

    def _days_affected(self, fragments: DataFrame) -> list[str]:
        """Return the day partitions of the fragments and of stored sessions they may merge with."""
        days, earliest_start = fragments.agg(
            F.collect_set("day"), F.min("session_start")
        ).first()
        if not days:
            return []
        first_day = day_label(add_seconds("session_start", -SESSION_GAP))
        last_day = day_label(add_seconds("session_end", SESSION_GAP))
        merge_candidates = self.sessions.read().filter(
            ~F.col("day").isin(days)
            & (
                F.col("session_end")
                >= add_seconds(timestamp_ntz_literal(earliest_start), -SESSION_GAP)
            )
            & F.exists(F.lit(days), lambda day: day.between(first_day, last_day))
        )
        return sorted(days + get_partition_values(merge_candidates, "day"))

    def result(self) -> DataFrame:
        return self.sessions.read().drop("day")


def stream_user_sessions(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Sessionize each account's streamed orders using a 30-minute inactivity gap.

    A session runs from its first to its last order. Sessions bridged by a late order are merged.
    """
    return UserSessions.replay(spark, data_dir, out_dir)
