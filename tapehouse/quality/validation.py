"""Validate order lines and audit the rows dropped by the warehouse joins."""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tapehouse.functions.money import is_valid_price
from tapehouse.functions.statistics import sum_or_zero
from tapehouse.functions.times import hour_start, month_label
from tapehouse.market.orders import (
    BUY,
    LINE_FIELDS,
    SELL,
    explode_lines,
    with_order_time,
)
from tapehouse.operators.joins import skew_aware_join
from tapehouse.plans.silver import index_totals
from tapehouse.sinks.tables import write_table
from tapehouse.sources.tables import read_tables
from tapehouse.workspace import (
    materialize_as_parquet,
    resolve_output_dir,
    run_concurrently,
)


def _first_failure(**checks: Column) -> Column:
    """Return the name of the first check that is false or null, or null if all checks pass."""
    return F.coalesce(
        *(F.when(~check.eqNullSafe(True), name) for name, check in checks.items())
    )


def _with_registration(lines: DataFrame, companies: DataFrame) -> DataFrame:
    registered_tickers = companies.select("ticker", F.lit(True).alias("is_registered"))
    return skew_aware_join(lines, registered_tickers, ["ticker"], "left")


def validate_lines(orders: DataFrame, companies: DataFrame) -> DataFrame:
    """Return every order line with its failure ``reason``, which is null for valid lines.

    An order with no lines produces one invalid row with ``line_no`` 0.
    """
    header_cols = ["doc_id", "transaction_id", "user_id", "timestamp", "raw_timestamp"]
    lines = (
        with_order_time(orders.withColumn("raw_timestamp", F.col("timestamp")))
        .select(
            *header_cols, F.posexplode_outer("transactions").alias("position", "line")
        )
        .select(
            *header_cols,
            F.coalesce(F.col("position") + 1, F.lit(0)).alias("line_no"),
            "line.*"
        )
    )
    reason = _first_failure(
        no_lines=F.col("line_no") > 0,
        bad_time=F.col("timestamp").isNotNull(),
        no_ticker=F.col("ticker") != "",
        unknown_ticker=F.col("is_registered"),
        bad_action=F.col("action").isin(BUY, SELL),
        bad_shares=F.col("shares") > 0,
        bad_price=is_valid_price("price"),
    )
    enriched_df = _with_registration(lines, companies)
    return enriched_df.select(
        *header_cols, "line_no", *LINE_FIELDS, reason.alias("reason")
    )


def trade_validation(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Split order lines into clean trades and quarantined lines, and return the latter.

    Line counts per failure reason are printed and written to ``quarantine_counts``.
    """
    validated_df = validate_lines(
        *read_tables(spark, data_dir, "order_docs", "company_info")
    )
    folder = resolve_output_dir(spark, out_dir)
    is_valid = F.col("reason").isNull()
    valid_df = validated_df.filter(is_valid).drop("raw_timestamp", "reason")
    invalid_df = validated_df.filter(~is_valid).drop("timestamp")
    _, quarantine_df = run_concurrently(
        spark,
        [
            partial(write_table, valid_df, folder, "clean_trades"),
            partial(write_table, invalid_df, folder, "quarantined_lines"),
        ],
    )
    counts = write_table(
        quarantine_df.groupBy("reason").count(), folder, "quarantine_counts"
    )
    counts.orderBy("reason").show()
    return quarantine_df.select("doc_id", "line_no", "ticker", "reason")


def join_losses(orders: DataFrame, companies: DataFrame, index: DataFrame) -> DataFrame:
    """Aggregate line, order and ticker counts and volume by month and silver join ``outcome``."""
    dated_orders = with_order_time(orders).withColumns(
        {"datetime": hour_start("timestamp"), "month": month_label("timestamp")}
    )
    lines = _with_registration(
        explode_lines(dated_orders, ["ticker", "shares"]), companies
    )
    index_hours = index_totals(index).select("datetime", F.lit(True).alias("has_index"))
    lines = skew_aware_join(
        lines, materialize_as_parquet(index_hours), ["datetime"], "left"
    )
    drop_reason = _first_failure(
        bad_time=F.col("datetime").isNotNull(),
        unknown_ticker=F.col("is_registered"),
        no_index_hour=F.col("has_index"),
    )
    return lines.groupBy(
        "month", F.coalesce(drop_reason, F.lit("kept")).alias("outcome")
    ).agg(
        F.count("*").alias("line_count"),
        F.count_distinct("doc_id").alias("order_count"),
        F.count_distinct("ticker").alias("ticker_count"),
        sum_or_zero("shares").alias("volume"),
    )


def join_loss_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Account for every order line that the silver table keeps or drops, by month and cause.

    The joins behind the reports drop unmatched rows silently; this audit quantifies the loss.
    The ``kept`` volume equals the volume in the silver table.
    """
    return join_losses(
        *read_tables(spark, data_dir, "order_docs", "company_info", "market_index")
    )
