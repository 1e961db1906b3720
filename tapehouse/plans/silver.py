"""The silver layer: volume, weighted price, company name and index level per hour and ticker.

Orders and ticks are pre-aggregated into additive hourly totals before any join. This avoids join
skew and lets the incremental and streaming jobs merge batches while matching the batch result
exactly.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tapehouse.functions.money import (
    CENTS_TYPE,
    cast_decimals_to_doubles,
    exact_value,
    ratio,
    ratio_in_cents,
)
from tapehouse.functions.times import time_bucket, month_label
from tapehouse.market.orders import explode_lines_with_valid_time
from tapehouse.operators.joins import skew_aware_join
from tapehouse.sinks.tables import with_day, write_table
from tapehouse.sources.tables import read_table, read_tables
from tapehouse.workspace import resolve_output_dir

SILVER_SOURCES = ("order_docs", "company_info", "market_index")
SILVER_TABLE = "silver_hourly"
SILVER_COLUMNS = (
    "datetime",
    "ticker",
    "company_name",
    "avg_stock_price",
    "volume",
    "market_index",
)


def trade_totals(orders: DataFrame) -> DataFrame:
    """Aggregate all order lines with a valid timestamp by hour and ticker.

    Lines count regardless of action or sign. Unpriced shares add to ``volume``, not ``turnover``.
    """
    return (
        explode_lines_with_valid_time(orders)
        .groupBy(time_bucket("timestamp").alias("datetime"), "ticker")
        .agg(
            F.sum("shares").alias("volume"),
            F.sum(exact_value()).alias("turnover"),
            F.count("*").alias("line_count"),
            F.max("received_at").alias("last_received_at"),
        )
    )


def trade_totals_with_day(orders: DataFrame) -> DataFrame:
    """Return `trade_totals` with the ``day`` partition column used by incremental tables."""
    return with_day(trade_totals(orders), "datetime")


def add_trade_totals(totals: DataFrame) -> DataFrame:
    """Combine the `trade_totals_with_day` results of multiple batches."""
    return totals.groupBy("datetime", "ticker", "day").agg(
        *(F.sum(name).alias(name) for name in ("volume", "turnover", "line_count")),
        F.max("last_received_at").alias("last_received_at"),
    )


def index_totals(index: DataFrame) -> DataFrame:
    """Sum and count the index values per hour. An hour with only nulls still has a row."""
    return index.groupBy(time_bucket("timestamp").alias("datetime")).agg(
        F.sum("index_value").alias("index_sum"),
        F.count("index_value").alias("tick_count"),
    )


def enrich(
    totals: DataFrame, companies: DataFrame, hourly_index_totals: DataFrame
) -> DataFrame:
    """Join `trade_totals` to the company register and `index_totals` to add the silver columns.

    Unregistered tickers and hours without index rows are dropped; `join_loss_audit` counts them.
    """
    index_levels = hourly_index_totals.select(
        "datetime", ratio_in_cents("index_sum", "tick_count").alias("market_index")
    )
    totals_with_company = skew_aware_join(
        totals, companies.select("ticker", "company_name"), ["ticker"]
    )
    return skew_aware_join(totals_with_company, index_levels, ["datetime"]).withColumns(
        {
            "avg_stock_price": ratio_in_cents("turnover", "volume"),
            "volume": F.coalesce("volume", F.lit(0)),
        }
    )


def build_silver(
    orders: DataFrame, companies: DataFrame, index: DataFrame
) -> DataFrame:
    """Build the silver rows with their ``month``. Price and index are decimals rounded to cents."""
    enriched = enrich(trade_totals(orders), companies, index_totals(index))
    return enriched.select(*SILVER_COLUMNS, month_label("datetime").alias("month"))


def write_silver(silver: DataFrame, folder: str) -> DataFrame:
    """Overwrite the silver table, rebalancing for evenly sized files in each month partition."""
    return write_table(silver.hint("rebalance", "month"), folder, SILVER_TABLE, "month")


def read_silver(spark: SparkSession, folder: str) -> DataFrame:
    """Read the silver table that a previous run wrote to ``folder``."""
    schema = f"""datetime timestamp_ntz, ticker string, company_name string,
        avg_stock_price {CENTS_TYPE}, volume bigint, market_index {CENTS_TYPE}, month string"""
    return spark.read.schema(schema).parquet(f"{folder}/{SILVER_TABLE}")


def unrounded_hourly_metrics(totals: DataFrame) -> DataFrame:
    """Derive volume, unrounded volume-weighted price and line count from `trade_totals`."""
    vwap = ratio("turnover", "volume").alias("avg_stock_price")
    return totals.select("datetime", "ticker", "volume", vwap, "line_count")


def hourly_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return volume and volume-weighted price per hour and ticker, before any join or rounding.

    Unlike silver, this includes unregistered tickers and hours without an index value.
    """
    return unrounded_hourly_metrics(
        trade_totals(read_table(spark, data_dir, "order_docs"))
    )


def hourly_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the unrounded mean index level and the tick count per hour."""
    totals = index_totals(read_table(spark, data_dir, "market_index"))
    mean_level = ratio("index_sum", "tick_count").alias("market_index")
    return totals.select("datetime", mean_level, "tick_count")


def silver_hourly_build(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build the silver table, partitioned by month, and return its rows as stored.

    All reports can then be built from this table without rereading the orders. A rerun overwrites
    it.
    """
    silver = build_silver(*read_tables(spark, data_dir, *SILVER_SOURCES))
    stored = write_silver(silver, resolve_output_dir(spark, out_dir))
    return cast_decimals_to_doubles(stored.select(*SILVER_COLUMNS))
