"""Streaming bars: continuously updated sliding windows and append-only hourly bars."""

from datetime import datetime
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tapehouse.analytics.bars import merge_bars, aggregate_trades, vwap
from tapehouse.functions.times import (
    HOUR,
    MINUTE,
    add_seconds,
    time_bucket,
    day_label,
    day_of,
    hour_start,
    month_label,
    timestamp_ntz_literal,
)
from tapehouse.market.orders import PRICED_FIELDS, trades
from tapehouse.operators.joins import skew_aware_join
from tapehouse.sinks.tables import (
    AppendTable,
    MergeTable,
    get_partition_values,
    with_day,
)
from tapehouse.streaming.replay import Replay
from tapehouse.streaming.runner import LiveJob
from tapehouse.workspace import (
    cached,
    materialize_as_parquet,
    resolve_output_dir,
    run_concurrently,
)

WINDOW_LENGTH = 15 * MINUTE
WINDOW_SLIDE = 5 * MINUTE
GRACE_PERIOD = HOUR


def _window_starts() -> list[Column]:
    """Return the start times of the windows that contain a ``slide`` interval."""
    return [
        add_seconds("slide", -offset)
        for offset in range(0, WINDOW_LENGTH, WINDOW_SLIDE)
    ]


def _slide_totals(trades_df: DataFrame) -> DataFrame:
    """Aggregate trades per ticker and slide, with one row for each day its windows start on."""
    slide = time_bucket("timestamp", WINDOW_SLIDE).alias("slide")
    days = F.array_distinct(F.array(*map(day_of, _window_starts())))
    slides = aggregate_trades(trades_df, "ticker", slide).withColumn(
        "day", F.explode(days)
    )
    return with_day(slides, "day").withColumn(
        "window_start", F.lit(None).cast("timestamp_ntz")
    )


def _merge_window_totals(totals: DataFrame) -> DataFrame:
    """Merge stored windows with new slides, which are not exploded into windows until this step."""
    starts = F.when(F.isnull("slide"), F.array("window_start")).otherwise(
        F.array(_window_starts())
    )
    exploded = totals.withColumn("window_start", F.explode(starts))
    exploded = exploded.filter(day_label("window_start") == F.col("day"))
    return merge_bars(exploded, "ticker", "window_start", "day").select("*", vwap())


class SlidingVwap(LiveJob):
    """Maintains volume and VWAP per ticker over sliding windows."""

    name = "live_sliding_vwap"
    sources = {"order_docs": ("timestamp", "transactions")}

    def __init__(self, orders: DataFrame, folder: str):
        super().__init__(trades(orders).select("timestamp", *PRICED_FIELDS), folder)
        schema = _merge_window_totals(_slide_totals(self.stream)).schema
        self.windows = MergeTable(self.spark, folder, self.name, schema, "day")

    def take_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        self.windows.merge(
            batch_id, _slide_totals(batch_df), _merge_window_totals, ["ticker"]
        )

    def result(self) -> DataFrame:
        return self.windows.read().drop("day", "turnover")


def stream_sliding_vwap(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Maintain volume and VWAP per ticker over 15-minute windows that slide every five minutes.

    Each trade belongs to three windows and updates them no matter how late it arrives.
    """
    return SlidingVwap.replay(spark, data_dir, out_dir)


def _is_closed_at(as_of: Column) -> Column:
    return F.col("datetime") <= add_seconds(as_of, -(HOUR + GRACE_PERIOD))


class ClosedHourBars(LiveJob):
    """Publishes each hourly bar once, after its hour and a grace period have elapsed.

    Bars close based on the latest ``received_at`` seen rather than event time, so a future-dated
    order cannot close a bar early. Only open bars are kept as state between batches. A trade
    received after its hour closed, or after its bar was published, is routed to ``late_trades``.
    """

    name = "closed_hour_bars"
    sources = {"order_docs": ("doc_id", "received_at", "timestamp", "transactions")}

    _KEYS = ("datetime", "ticker", "month")

    def __init__(self, orders: DataFrame, folder: str):
        columns = ("doc_id", "line_no", "received_at", "timestamp", *PRICED_FIELDS)
        trades_df = trades(orders).select(
            *columns, hour_start("timestamp").alias("datetime")
        )
        super().__init__(trades_df.withColumn("month", month_label("datetime")), folder)
        totals = aggregate_trades(self.stream, *self._KEYS)
        published = totals.select("*", vwap()).drop("turnover", "month")
        self.open_bars = MergeTable(self.spark, folder, "open_hour_bars", totals.schema)
        self.bars = AppendTable(self.spark, folder, self.name, published.schema)
        self.late = AppendTable(self.spark, folder, "late_trades", trades_df.schema)

    def take_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        # Odd table batch IDs are reserved for `finish`.
        commit_id = 2 * batch_id
        if self.open_bars.is_done(commit_id):
            return
        with cached(batch_df):
            min_received_at, max_received_at = batch_df.agg(
                F.min("received_at"), F.max("received_at")
            ).first()
            if max_received_at is None:
                return
            flagged = self._mark_late(batch_df, commit_id, min_received_at)
            on_time = aggregate_trades(flagged.filter(~F.col("is_late")), *self._KEYS)
            append_late = partial(
                self.late.append, commit_id, flagged.filter(F.col("is_late"))
            )
            pending = merge_bars(
                self.open_bars.read().unionByName(on_time), *self._KEYS
            )
            self._publish(
                commit_id,
                pending,
                _is_closed_at(timestamp_ntz_literal(max_received_at)),
                append_late,
            )

    def finish(self) -> None:
        """Close and publish all bars that are still open."""
        commit_id = max(self.open_bars.done_batches(), default=-1) | 1
        if not self.open_bars.is_done(commit_id):
            self._publish(commit_id, self.open_bars.read(), F.lit(True))

    def _mark_late(
        self, batch_df: DataFrame, commit_id: int, min_received_at: datetime
    ) -> DataFrame:
        """Flag trades received after their hour closed or their bar was published.

        `finish` may have published bars that were not yet due to close at ``min_received_at``.
        """
        recent = self.bars.read(before=commit_id).filter(
            ~_is_closed_at(timestamp_ntz_literal(min_received_at))
        )
        published = recent.select(
            "datetime", "ticker", F.lit(True).alias("is_published")
        )
        is_late = F.coalesce("is_published", _is_closed_at(F.col("received_at")))
        joined = skew_aware_join(
            batch_df, materialize_as_parquet(published), ["datetime", "ticker"], "left"
        )
        return joined.withColumn("is_late", is_late)

    def _publish(
        self, commit_id: int, pending: DataFrame, is_closed: Column, *other_writes
    ) -> None:
        """Append the closed bars, then commit the batch by storing the remaining open bars."""
        with cached(pending):
            months = get_partition_values(pending)
            append = partial(
                self.bars.append,
                commit_id,
                pending.filter(is_closed).select("*", vwap()),
            )
            run_concurrently(self.spark, [append, *other_writes])
            self.open_bars.rewrite(
                commit_id, months, lambda _: pending.filter(~is_closed)
            )

    def result(self) -> DataFrame:
        return self.bars.read()

    @classmethod
    def replay(
        cls, spark: SparkSession, data_dir: str, out_dir: str | None
    ) -> DataFrame:
        """Replay the orders in arrival order, then close any bars that are still open."""
        folder = resolve_output_dir(spark, out_dir)
        orders = Replay(
            spark, data_dir, folder, "order_docs", cls.sources["order_docs"]
        )
        job = cls(orders.inbox.read_stream(), folder)
        orders.in_arrival_order(job.start)
        job.finish()
        return job.result()


def stream_closed_hour_bars(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish each hourly bar once after a one-hour grace period, storing late trades separately.

    Intended for consumers that cannot handle updates to published bars.
    """
    return ClosedHourBars.replay(spark, data_dir, out_dir)
