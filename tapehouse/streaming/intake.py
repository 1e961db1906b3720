"""Order ingestion with deduplication, no matter how late a duplicate arrives.

A duplicate falls in the same day partition as its original. Each batch is therefore checked against
the key columns of the partitions it touches, with no need to hold every seen key in memory.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tapehouse.functions.times import parse_time
from tapehouse.market.orders import LINE_FIELDS, line_count, order_volume
from tapehouse.operators.joins import DuplicateCandidates, anti_join_history
from tapehouse.schemas import TABLE_SCHEMAS
from tapehouse.sinks.tables import AppendTable, DailyLog, get_partition_values, with_day
from tapehouse.sources.order_json import parse_order
from tapehouse.streaming.runner import LiveJob
from tapehouse.workspace import cached, run_concurrently

_HEADER_COLUMNS = ("timestamp", "transaction_id", "user_id")


def _append_new_rows(
    table: DailyLog, batch_id: int, df: DataFrame, key: str
) -> DataFrame:
    """Append and return rows whose key no earlier batch stored. ``df`` must be unique by key."""
    with cached(df):
        days = get_partition_values(df, "day")
        return table.append(
            batch_id, days, anti_join_history(df, table.history(days, batch_id), [key])
        )


def _with_fingerprint(orders: DataFrame) -> DataFrame:
    fallback_id = F.when(F.col("transaction_id").isNull(), F.col("doc_id")).alias(
        "doc_id"
    )
    content = F.to_json(F.struct(*_HEADER_COLUMNS, "transactions", fallback_id))
    return orders.withColumn("fingerprint", F.unhex(F.sha2(content, 256)))


class _OrderLog(DailyLog):
    def filed(self, df: DataFrame) -> DataFrame:
        """Compute fingerprints after the shuffle, because they don't compress."""
        return _with_fingerprint(super().filed(df.drop("fingerprint")))


class OrderDedup(LiveJob):
    """Drops exact duplicate orders, keeping amended orders and those without a transaction ID."""

    name = "unique_orders"
    sources = {"order_docs": TABLE_SCHEMAS["order_docs"].names}

    def __init__(self, orders: DataFrame, folder: str):
        super().__init__(with_day(orders, parse_time("timestamp")), folder)
        fingerprinted = with_day(_with_fingerprint(orders), parse_time("timestamp"))
        self.orders = _OrderLog(self.spark, folder, self.name, fingerprinted.schema)

    def take_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        """Deduplicate orders with a repeated ID. The rest are unique and are appended directly."""
        earliest = F.min_by(
            F.struct(*batch_df.columns), F.struct("received_at", "doc_id")
        )
        order_key = F.coalesce(
            "transaction_id", F.col("doc_id").cast("string"), F.lit("")
        )
        with cached(batch_df):
            days = get_partition_values(batch_df, "day")
            history = self.orders.history(days, batch_id)
            candidates = DuplicateCandidates(batch_df, history, order_key)
            deduplicated = (
                _with_fingerprint(candidates.suspects(batch_df))
                .groupBy("fingerprint")
                .agg(earliest.alias("earliest"))
                .select("fingerprint", "earliest.*")
                .join(candidates.suspects(history), "fingerprint", "left_anti")
            )
            new_orders = _with_fingerprint(candidates.others(batch_df)).unionByName(
                deduplicated
            )
            self.orders.append(batch_id, days, new_orders)

    def result(self) -> DataFrame:
        return self.orders.read().select(
            "transaction_id",
            "timestamp",
            "user_id",
            line_count().alias("line_count"),
            order_volume().alias("volume"),
        )


def stream_order_dedup(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Drop exact duplicates from the order stream while keeping amended orders.

    The first occurrence is stored in full in ``unique_orders``; the result summarizes each order.
    """
    return OrderDedup.replay(spark, data_dir, out_dir)


def parse_feed_lines(messages: DataFrame) -> DataFrame:
    """Parse each message into an ``ok`` row per line, or one ``malformed`` or ``no_lines`` row.

    Only the rows that are not ``ok`` keep the ``payload``.
    """
    order = F.col("order")
    has_lines = F.array_size(order["transactions"]) > 0
    status = (
        F.when(order.isNull(), "malformed").when(has_lines, "ok").otherwise("no_lines")
    )
    return (
        messages.withColumn("order", parse_order(messages.sparkSession, "payload"))
        .withColumns({"status": status, "order": F.when(has_lines, order)})
        .select(
            "message_id",
            "status",
            parse_time(order["timestamp"]).alias("timestamp"),
            "order.transaction_id",
            "order.user_id",
            F.when(order.isNull(), F.col("payload")).alias("payload"),
            F.posexplode_outer(order["transactions"]).alias("position", "line"),
        )
        .withColumn("line_no", F.coalesce(F.col("position") + 1, F.lit(0)))
        .select(
            "message_id", "line_no", "status", *_HEADER_COLUMNS, "line.*", "payload"
        )
    )


class FeedIngest(LiveJob):
    """Ingests raw JSON messages into bronze, then parses them into trade and quarantine tables."""

    name = "feed_trades"
    sources = {"order_feed": TABLE_SCHEMAS["order_feed"].names}

    def __init__(self, messages: DataFrame, folder: str):
        super().__init__(with_day(messages, "received_at"), folder)
        lines = parse_feed_lines(messages)
        rejected = lines.drop(*_HEADER_COLUMNS, *LINE_FIELDS)
        self.bronze = DailyLog(self.spark, folder, "feed_bronze", self.stream.schema)
        self.trades = AppendTable(
            self.spark, folder, self.name, lines.drop("payload").schema
        )
        self.quarantine = AppendTable(
            self.spark, folder, "feed_quarantine", rejected.schema
        )

    def take_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        new_messages = _append_new_rows(
            self.bronze, batch_id, batch_df.distinct(), "message_id"
        )
        is_ok = F.col("status") == "ok"
        with cached(parse_feed_lines(new_messages)) as lines:
            writes = [
                partial(self.trades.append, batch_id, lines.filter(is_ok)),
                partial(self.quarantine.append, batch_id, lines.filter(~is_ok)),
            ]
            run_concurrently(self.spark, writes)

    def result(self) -> DataFrame:
        rejected = self.quarantine.read().drop("payload")
        return self.trades.read().unionByName(rejected, allowMissingColumns=True)


def stream_order_feed_ingest(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Deduplicate the raw JSON feed, parse it into typed trade lines and quarantine bad messages.

    A message that yields no lines appears as a single row with the reason in ``status``.
    """
    return FeedIngest.replay(spark, data_dir, out_dir)
