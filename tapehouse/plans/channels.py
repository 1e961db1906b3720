"""Consolidate orders from all ingestion channels into one table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tapehouse.functions import evaluate_once
from tapehouse.functions.times import month_label, parse_time
from tapehouse.market.orders import line_count
from tapehouse.operators.joins import skew_aware_join
from tapehouse.operators.unions import union_by_name
from tapehouse.plans.orders import nest_lines
from tapehouse.sinks.tables import write_table
from tapehouse.sources.order_json import parse_order, parse_order_array
from tapehouse.sources.tables import read_tables
from tapehouse.workspace import resolve_output_dir

# Ordered from lowest to highest priority.
CHANNELS = ("broker", "file", "feed", "store")

_CONTENT_COLUMNS = (
    "doc_id",
    "channel",
    "received_at",
    "timestamp",
    "user_id",
    "transactions",
)
_PRECEDENCE_COLUMNS = (
    "trust",
    "received_at",
    "message_id",
    "file_id",
    "position",
    "doc_id",
)


def union_channel_orders(
    documents: DataFrame, messages: DataFrame, files: DataFrame, broker_lines: DataFrame
) -> DataFrame:
    """Union all parseable order versions into a common schema, tagged with their ``channel``."""
    spark = documents.sparkSession
    feed_df = messages.distinct().withColumn(
        "order", evaluate_once(parse_order(spark, "payload"))
    )
    exploded_orders = F.posexplode(parse_order_array(spark, "content"))
    file_df = files.select("*", exploded_orders.alias("position", "order"))
    # Stored orders take precedence, so their broker versions are counted but never nested.
    valid_lines = broker_lines.dropna(subset="transaction_id")
    join_keys = ["transaction_id"]
    superseded = (
        documents.select(*join_keys)
        .join(valid_lines, join_keys, "left_semi")
        .distinct()
    )
    candidates = nest_lines(
        skew_aware_join(valid_lines, superseded, join_keys, "left_anti")
    )
    by_channel = {
        "broker": union_by_name([candidates, superseded]),
        "file": file_df.select("file_id", "position", "order.*"),
        "feed": feed_df.dropna(subset="order").select(
            "message_id", "received_at", "order.*"
        ),
        "store": documents,
    }
    return union_by_name(
        by_channel[channel].withColumns(
            {"channel": F.lit(channel), "trust": F.lit(priority)}
        )
        for priority, channel in enumerate(CHANNELS)
    )


def consolidate_orders(order_versions: DataFrame) -> DataFrame:
    """Deduplicate orders, keeping the latest version from each one's highest-priority channel.

    ``versions`` counts the versions seen. Orders without a ``transaction_id`` cannot be matched,
    so all of them are kept. Versions from outside the store get a negative ``doc_id``, hashed from
    their source metadata so that it is stable across runs.
    """
    precedence = F.struct(*_PRECEDENCE_COLUMNS)
    synthetic_id = F.xxhash64("transaction_id", precedence).bitwiseOR(F.lit(-(1 << 63)))
    return (
        order_versions.withColumn("doc_id", F.coalesce("doc_id", synthetic_id))
        .groupBy("transaction_id", F.when(F.col("transaction_id").isNull(), precedence))
        .agg(
            F.max_by(F.struct(*_CONTENT_COLUMNS), precedence).alias("winner"),
            F.count("*").alias("versions"),
        )
        .select("transaction_id", "winner.*", "versions")
    )


def consolidated_orders(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write deduplicated orders from the order store, live feed, export files and brokers.

    The output table can be used in place of ``order_docs`` to build the silver table.
    """
    tables = read_tables(
        spark, data_dir, "order_docs", "order_feed", "order_files", "broker_lines"
    )
    orders = consolidate_orders(union_channel_orders(*tables))
    with_month = orders.withColumn("month", month_label(parse_time("timestamp")))
    stored = write_table(
        with_month, resolve_output_dir(spark, out_dir), "consolidated_orders", "month"
    )
    num_lines = line_count().alias("line_count")
    return stored.select(
        "transaction_id", "channel", "timestamp", "user_id", num_lines, "versions"
    )
