"""Build a month-to-date and quarter-to-date dashboard table through bronze, silver and gold.

Each stage reads only persisted upstream output, so it can also run on its own against the output
directory of an earlier run.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tapehouse.functions.times import day_of
from tapehouse.market.prices import daily_closes
from tapehouse.plans.bronze import BRONZE_TABLES, extract_to_bronze
from tapehouse.plans.silver import (
    SILVER_SOURCES,
    build_silver,
    read_silver,
    write_silver,
)
from tapehouse.sinks.tables import write_table
from tapehouse.sources.connectors import FileSource
from tapehouse.sources.tables import locate_table, read_table, read_tables
from tapehouse.workspace import resolve_output_dir

# Pad every month to this many days so the same day of the prior month is at a fixed range offset.
_MONTH_STEP = 32


def build_dashboard(silver: DataFrame, prices: DataFrame) -> DataFrame:
    """Compute MTD, QTD and prior MTD volumes and the closing price per ticker and traded day."""
    daily_volumes = silver.groupBy(
        "ticker", day_of("datetime").alias("day"), "company_name"
    ).agg(F.sum("volume").alias("volume"))
    running_totals = {
        f"{period}_volume": F.sum("volume").over(
            Window.partitionBy("ticker", F.trunc("day", period)).orderBy("day")
        )
        for period in ("month", "quarter")
    }
    month_no = F.year("day") * 12 + F.month("day")
    prior_window = (
        Window.partitionBy("ticker")
        .orderBy(month_no * _MONTH_STEP + F.dayofmonth("day"))
        .rangeBetween(Window.unboundedPreceding, -_MONTH_STEP)
    )
    prev = F.last(F.struct(month_no.alias("month_no"), "month_volume")).over(
        prior_window
    )
    prior_volume = F.col("prior_month_volume")
    return (
        daily_volumes.withColumns(running_totals)
        .withColumn(
            "prior_month_volume",
            F.when(prev.month_no == month_no - 1, prev.month_volume),
        )
        .withColumn(
            "growth", F.when(prior_volume > 0, F.col("month_volume") / prior_volume - 1)
        )
        .join(daily_closes(prices), ["ticker", "day"], "left")
    )


def rebuild_silver_from_bronze(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rebuild the silver table in ``base_dir`` from its bronze layer and return it."""
    return write_silver(
        build_silver(*read_tables(spark, f"{base_dir}/bronze", *SILVER_SOURCES)),
        base_dir,
    )


def publish_dashboard(spark: SparkSession, base_dir: str) -> DataFrame:
    """Overwrite ``gold/period_to_date`` from the silver table and bronze prices in ``base_dir``."""
    prices = read_table(spark, f"{base_dir}/bronze", "stock_prices")
    dashboard = build_dashboard(read_silver(spark, base_dir), prices)
    return write_table(dashboard, f"{base_dir}/gold", "period_to_date")


def period_to_date_dashboard(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load bronze and silver, then publish daily month- and quarter-to-date volumes per ticker.

    ``growth`` compares the month-to-date volume with the same period of the prior month.
    """
    base_dir = resolve_output_dir(spark, out_dir)
    sources = {
        table: FileSource(locate_table(spark, data_dir, table))
        for table in BRONZE_TABLES
    }
    extract_to_bronze(spark, sources, base_dir)
    rebuild_silver_from_bronze(spark, base_dir)
    return publish_dashboard(spark, base_dir)
