"""Diagnose tickers that appear in orders but are missing from the company register."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tapehouse.functions.statistics import sum_or_zero
from tapehouse.market.listings import listing_changes
from tapehouse.market.orders import explode_lines
from tapehouse.plans.register import resolve_final_symbols
from tapehouse.sources.tables import read_tables


def suggest_symbol_repairs(
    orders: DataFrame, companies: DataFrame, notices: DataFrame
) -> DataFrame:
    """Return each unregistered ticker with its line count, volume, ``cause`` and suggested symbol.

    The ticker is trimmed and uppercased, then assigned the first matching cause: the normalized
    ticker is registered (``misspelled``), was replaced by another symbol (``retired``), or appears
    in a listing notice (``not_in_register``). Otherwise the cause is ``unknown`` and the suggested
    symbol (``meant``) is null.
    """
    unregistered = (
        explode_lines(orders, ["ticker", "shares"])
        .dropna(subset="ticker")
        .groupBy("ticker")
        .agg(F.count("*").alias("line_count"), sum_or_zero("shares").alias("volume"))
        .join(companies, "ticker", "left_anti")
        .withColumn("tidy", F.upper(F.trim("ticker")))
    )
    lookups_by_cause = {
        "misspelled": companies.select("ticker", "ticker"),
        "retired": resolve_final_symbols(notices).select("ticker", "final_ticker"),
        "not_in_register": listing_changes(notices)
        .filter("listed")
        .select("ticker", "ticker"),
    }
    for cause, lookup_df in lookups_by_cause.items():
        unregistered = unregistered.join(
            lookup_df.toDF("tidy", cause).distinct(), "tidy", "left"
        )
    cause_exprs = (
        F.when(F.col(cause).isNotNull(), cause) for cause in lookups_by_cause
    )
    return unregistered.select(
        "ticker",
        "line_count",
        "volume",
        F.coalesce(*cause_exprs, F.lit("unknown")).alias("cause"),
        F.coalesce(*lookups_by_cause).alias("meant"),
    )


def unknown_ticker_repairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each ticker that the reports drop as unregistered and suggest the correct symbol.

    Sort by ``volume`` to see which correction would recover the most volume.
    """
    tables = read_tables(
        spark, data_dir, "order_docs", "company_info", "listing_changes"
    )
    return suggest_symbol_repairs(*tables)
