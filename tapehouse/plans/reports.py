"""The gold layer: hourly, daily, monthly and fourth-quarter reports per ticker.

Every report is built from the hourly silver rows. Longer periods report total volume and the
unweighted means of the already rounded hourly prices and index levels, over the hours in which the
ticker traded. For a price weighted over the whole period, see `period_vwap_rollup`.
"""

from collections.abc import Callable
from dataclasses import dataclass
from datetime import MAXYEAR, MINYEAR, date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tapehouse.functions import any_of
from tapehouse.functions.money import cast_decimals_to_doubles, mean_in_cents
from tapehouse.functions.times import day_label, quarter_label, time_label, within_days
from tapehouse.plans.silver import SILVER_SOURCES, build_silver
from tapehouse.sinks.csv_files import read_written_csv, write_csv_file, write_csv_folder
from tapehouse.sinks.tables import get_partition_values
from tapehouse.sources.tables import read_tables
from tapehouse.workspace import resolve_output_dir

PREVIEW_ROWS = 5
FOURTH_QUARTER_MONTHS = ("10", "11", "12")


def roll_up(silver: DataFrame, period: Column) -> DataFrame:
    """Aggregate the report metrics by ticker and the named ``period`` column."""
    return silver.groupBy(period, "ticker", "company_name").agg(
        mean_in_cents("avg_stock_price").alias("avg_price"),
        F.sum("volume").alias("volume"),
        mean_in_cents("market_index").alias("market_index"),
    )


def hourly_rows(silver: DataFrame) -> DataFrame:
    return silver.select(
        time_label("datetime").alias("datetime"),
        "ticker",
        "company_name",
        F.col("avg_stock_price").alias("avg_price"),
        "volume",
        "market_index",
    )


def daily_rows(silver: DataFrame) -> DataFrame:
    return roll_up(silver, day_label("datetime").alias("date"))


def monthly_rows(silver: DataFrame) -> DataFrame:
    return roll_up(silver, F.col("month"))


def fourth_quarter_rows(silver: DataFrame) -> DataFrame:
    """Aggregate Q4 of each year. On a stored table, the other month partitions are pruned."""
    q4_rows = silver.filter(F.substring("month", 6, 2).isin(*FOURTH_QUARTER_MONTHS))
    return roll_up(q4_rows, quarter_label("datetime").alias("quarter"))


@dataclass(frozen=True)
class Report:
    """A report definition: its name, its period column and the function that builds its rows."""

    name: str
    period: str
    build: Callable[[DataFrame], DataFrame]

    @property
    def file_name(self) -> str:
        return f"{self.name}_stock_data.csv"

    def sorted_rows(self, silver: DataFrame) -> DataFrame:
        return self.build(silver).orderBy(self.period, "ticker")

    def preview(self, silver: DataFrame, num_rows: int = PREVIEW_ROWS) -> DataFrame:
        """Return the first ``num_rows`` rows, which Spark computes without a full sort."""
        return cast_decimals_to_doubles(self.sorted_rows(silver).limit(num_rows))

    def write(
        self,
        silver: DataFrame,
        folder: str,
        in_parts: bool = False,
        spans_lines: bool = True,
    ) -> DataFrame:
        """Write the report as CSV and return its rows.

        Prices are formatted as ``149.7``, the index as ``22.80``. Set ``in_parts`` to write a large
        report as a folder of sorted part files. ``spans_lines`` is the result of `has_line_breaks`.
        """
        rows = self.sorted_rows(silver).withColumn(
            "avg_price", F.col("avg_price").cast("double")
        )
        if not in_parts:
            return cast_decimals_to_doubles(
                write_csv_file(rows, folder, self.file_name, spans_lines)
            )
        path = write_csv_folder(rows, folder, self.file_name.removesuffix(".csv"))
        report_rows = read_written_csv(
            rows.sparkSession, path, rows.schema, spans_lines
        )
        return cast_decimals_to_doubles(report_rows)

    def show(self, report_rows: DataFrame, from_parts: bool = False) -> None:
        """Print the first rows. A single file is read in order, but part files need sorting."""
        print(f"\nFirst rows of the {self.name} report:")
        (
            report_rows.orderBy(self.period, "ticker") if from_parts else report_rows
        ).show(PREVIEW_ROWS)


HOURLY = Report("hourly", "datetime", hourly_rows)
DAILY = Report("daily", "date", daily_rows)
MONTHLY = Report("monthly", "month", monthly_rows)
FOURTH_QUARTER = Report("quarterly", "quarter", fourth_quarter_rows)
REPORTS = (HOURLY, DAILY, MONTHLY, FOURTH_QUARTER)


def has_line_breaks(companies: DataFrame) -> bool:
    """Check for multiline values in the register, the only source of free text in reports."""
    text = F.concat_ws("", "ticker", "company_name")
    return not companies.filter(text.rlike(r"[\r\n]")).isEmpty()


def fourth_quarter_silver(
    orders: DataFrame, companies: DataFrame, index: DataFrame
) -> DataFrame:
    """Build the Q4 silver rows, with timestamp filters pushed down to the raw files.

    Every silver row needs a matching index hour, so the years are taken from the index.
    """
    tick_year = F.year("timestamp")
    q4_ticks = index.filter(
        (F.quarter("timestamp") == 4) & tick_year.between(MINYEAR, MAXYEAR)
    )
    years = get_partition_values(q4_ticks, tick_year)
    date_filters = [
        within_days("timestamp", date(year, 10, 1), date(year, 12, 31))
        for year in years
    ]
    is_q4 = any_of(date_filters)
    return build_silver(orders.filter(is_q4), companies, index.filter(is_q4))


def _publish(
    report: Report,
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None,
    silver_builder: Callable[..., DataFrame] = build_silver,
) -> DataFrame:
    orders, companies, index = read_tables(spark, data_dir, *SILVER_SOURCES)
    silver = silver_builder(orders, companies, index)
    spans_lines = has_line_breaks(companies)
    report_rows = report.write(
        silver, resolve_output_dir(spark, out_dir), spans_lines=spans_lines
    )
    report.show(report_rows, from_parts=spans_lines)
    return report_rows


def hourly_report(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write ``hourly_stock_data.csv`` from the raw tables and return the file's rows.

    These are the silver rows themselves, sorted by hour and ticker, with the hour as text.
    """
    return _publish(HOURLY, spark, data_dir, out_dir)


def daily_report(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write ``daily_stock_data.csv`` from the raw tables and return the file's rows.

    A row is one ticker's day. Its price is the plain mean of that day's hourly prices, so a quiet
    hour weighs as much as a busy one.
    """
    return _publish(DAILY, spark, data_dir, out_dir)


def monthly_report(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write ``monthly_stock_data.csv`` from the raw tables and return the file's rows.

    A row is one ticker's month, averaged over its traded hours rather than over its days.
    """
    return _publish(MONTHLY, spark, data_dir, out_dir)


def q4_report(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write each year's fourth quarter to ``quarterly_stock_data.csv`` and return its rows.

    A row covers one ticker from October to December, for the year-end close.
    """
    return _publish(FOURTH_QUARTER, spark, data_dir, out_dir, fourth_quarter_silver)


def monthly_report_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first five rows of the monthly report without writing it."""
    return MONTHLY.preview(build_silver(*read_tables(spark, data_dir, *SILVER_SOURCES)))
