"""Flatten, nest, filter by trading session and upsert orders for downstream systems."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tapehouse.functions.times import day_of, month_label, time_label, within_days
from tapehouse.market.calendar import (
    REPORT_END,
    REPORT_START,
    fixed_date_range,
    in_market_hours,
    trading_days,
)
from tapehouse.market.orders import (
    LINE_FIELDS,
    PRICED_FIELDS,
    line_count,
    order_volume,
    timed_orders,
    explode_lines,
    with_order_time,
)
from tapehouse.operators.joins import DuplicateCandidates, skew_aware_join
from tapehouse.schemas import TABLE_SCHEMAS
from tapehouse.sinks.tables import (
    AppendTable,
    MergeTable,
    get_partition_values,
    with_day,
    write_table,
)
from tapehouse.sources.arrivals import BatchPlanner
from tapehouse.sources.tables import read_table, read_tables
from tapehouse.workspace import resolve_output_dir, scratch_space

_DOCUMENT_COLUMNS = TABLE_SCHEMAS["order_docs"].names


def flat_trades(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Flatten order documents into a table with one row per order line, without filtering.

    The table is partitioned by month and intended for tools that cannot read nested arrays.
    """
    orders = with_order_time(read_table(spark, data_dir, "order_docs"))
    lines = explode_lines(
        orders.withColumn("month", month_label("timestamp")), PRICED_FIELDS
    )
    flat = lines.select("doc_id", "line_no", "timestamp", *PRICED_FIELDS, "month")
    return write_table(
        flat, resolve_output_dir(spark, out_dir), "flat_trades", "month"
    ).drop("month")


def nest_lines(lines: DataFrame) -> DataFrame:
    """Deduplicate flat lines and nest them into one order document per ``transaction_id``.

    Each document takes the minimum ``timestamp`` and ``user_id`` of its lines. Lines are sorted by
    ``line_no`` and then by value, nulls last, so the result is independent of input row order.
    """
    sort_key = [
        part
        for name in ("line_no", *LINE_FIELDS)
        for part in (F.isnull(name).alias(f"{name}_is_null"), F.col(name))
    ]
    sorted_lines = F.sort_array(F.collect_list(F.struct(*sort_key)))
    transactions = F.transform(
        sorted_lines, lambda line: F.struct(*(line[n].alias(n) for n in LINE_FIELDS))
    )
    return (
        lines.distinct()
        .groupBy("transaction_id")
        .agg(
            time_label(F.min("timestamp")).alias("timestamp"),
            F.min("user_id").alias("user_id"),
            transactions.alias("transactions"),
        )
    )


def nest_orders(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Nest flat broker lines into order documents, export them as JSON Lines and return them.

    Lines without a ``transaction_id`` are written to ``unassigned_broker_lines``.
    """
    lines = read_table(spark, data_dir, "broker_lines")
    base_dir = resolve_output_dir(spark, out_dir)
    has_id = F.col("transaction_id").isNotNull()
    write_table(lines.filter(~has_id), base_dir, "unassigned_broker_lines")
    documents = nest_lines(lines.filter(has_id))
    export_path = f"{base_dir}/broker_orders"
    documents.write.mode("overwrite").json(export_path, ignoreNullFields=False)
    return spark.read.schema(documents.schema).json(export_path)


def filter_orders_in_session(
    orders: DataFrame, holidays: DataFrame, first_day: date, last_day: date
) -> DataFrame:
    """Return orders placed in market hours on the range's trading days, with ``trading_day_no``."""
    in_range = orders.filter(within_days("timestamp", first_day, last_day))
    in_hours = timed_orders(in_range).filter(in_market_hours("timestamp"))
    calendar = trading_days(
        fixed_date_range(orders.sparkSession, first_day, last_day), holidays
    )
    return skew_aware_join(
        in_hours.withColumn("day", day_of("timestamp")), calendar, ["day"]
    ).drop("day")


def session_orders(
    spark: SparkSession,
    data_dir: str,
    first_day: date = REPORT_START,
    last_day: date = REPORT_END,
) -> DataFrame:
    """Select the orders placed during trading sessions in the reporting range.

    Weekends, holidays and orders outside market hours are excluded. ``trading_day_no`` numbers the
    range's trading days consecutively, so days can be compared across holidays.
    """
    orders, holidays = read_tables(spark, data_dir, "order_docs", "market_holidays")
    in_session = filter_orders_in_session(orders, holidays, first_day, last_day)
    return in_session.select(
        "doc_id", "timestamp", "transaction_id", "user_id", "trading_day_no"
    )


def get_latest_versions(documents: DataFrame) -> DataFrame:
    """Return the last received document per ``transaction_id``; the highest ``doc_id`` breaks ties.

    ``versions`` is the document count, or the sum of that column if the input already has it.
    """
    versions = F.col("versions") if "versions" in documents.columns else F.lit(1)
    content = F.struct(
        *(name for name in _DOCUMENT_COLUMNS if name != "transaction_id")
    )
    latest = (
        documents.filter(F.col("transaction_id").isNotNull())
        .groupBy("transaction_id")
        .agg(
            F.max_by(content, F.struct("received_at", "doc_id")).alias("winner"),
            F.sum(versions).alias("versions"),
        )
        .select("transaction_id", "winner.*", "versions")
    )
    return with_day(latest, "received_at")


class CurrentOrders:
    """A table of the latest version of each order, partitioned by the day it was received."""

    def __init__(self, spark: SparkSession, base_dir: str):
        schema = TABLE_SCHEMAS["order_docs"]
        versioned_schema = get_latest_versions(spark.createDataFrame([], schema)).schema
        self.table = MergeTable(
            spark, base_dir, "current_orders", versioned_schema, "day"
        )
        self.unidentified = AppendTable(spark, base_dir, "unidentified_orders", schema)

    def upsert(self, batch_id: int, documents: DataFrame) -> None:
        """Upsert a batch of documents. Batches may arrive in any order; each is applied only once.

        Stored IDs are scanned for duplicate candidates, and only those are compared. A day
        partition is rewritten only if it contains a candidate; new orders are appended.
        """
        if self.table.is_done(batch_id):
            return
        has_id = F.col("transaction_id").isNotNull()
        self.unidentified.append(batch_id, documents.filter(~has_id))
        incoming = with_day(documents.filter(has_id), "received_at").withColumn(
            "versions", F.lit(1)
        )
        incoming = incoming.select(*self.table.schema.names)
        stored = self.table.read()
        with scratch_space(self.table.spark):
            duplicates = DuplicateCandidates(incoming, stored, "transaction_id")
            stale_days = get_partition_values(duplicates.suspects(stored), "day")
            candidates = duplicates.suspects(incoming).unionByName(
                duplicates.suspects(self.table.read(stale_days))
            )
            current = duplicates.others(incoming).unionByName(
                get_latest_versions(candidates)
            )
            affected_days = sorted(
                {*get_partition_values(incoming, "day"), *stale_days}
            )
            self.table.amend(
                batch_id, affected_days, current, stale_days, duplicates.others
            )


def order_upsert_latest(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Maintain the latest version of each order by upserting resent and amended documents.

    Stores full documents in ``current_orders`` and returns one summary row per order. Documents
    without a ``transaction_id`` cannot be matched and are written to ``unidentified_orders``.
    """
    current = CurrentOrders(spark, resolve_output_dir(spark, out_dir))
    for batch in BatchPlanner(current.table, data_dir, "order_docs").pending():
        current.upsert(*batch)
    return current.table.read().select(
        "transaction_id",
        "doc_id",
        "user_id",
        "timestamp",
        line_count().alias("line_count"),
        order_volume().alias("volume"),
        "versions",
    )
