"""Control totals: verify that all booked volume is either reported or accounted for as dropped."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tapehouse.functions.statistics import sum_or_zero
from tapehouse.functions.times import UNKNOWN_MONTH, quarter_label
from tapehouse.operators.unions import union_by_name
from tapehouse.plans.reports import FOURTH_QUARTER, REPORTS
from tapehouse.plans.silver import SILVER_SOURCES
from tapehouse.plans.warehouse import warehouse_full_run
from tapehouse.quality.validation import join_losses
from tapehouse.sources.tables import read_tables


def _report_volume(report_name: str) -> Column:
    return sum_or_zero("volume", where=F.col("report") == report_name).alias(
        f"{report_name}_volume"
    )


def control_totals(losses: DataFrame, reports: DataFrame) -> DataFrame:
    """Reconcile the `join_losses` volume against each published report, per quarter.

    The losses are counted line by line from the raw orders, independently of the silver table. A
    quarter is ``balanced`` if every report that covers it shows booked minus dropped volume.
    Volume without a valid timestamp counts as booked and dropped in the quarter ``unknown``.
    """
    booked = losses.withColumnRenamed("month", "period")
    is_quarter_label = (F.col("report") == FOURTH_QUARTER.name) | (
        F.col("period") == UNKNOWN_MONTH
    )
    quarter = F.when(is_quarter_label, F.col("period")).otherwise(
        quarter_label("period")
    )
    by_quarter = union_by_name([booked, reports]).groupBy(quarter.alias("quarter"))
    totals = by_quarter.agg(
        sum_or_zero("volume", where=F.col("outcome").isNotNull()).alias(
            "booked_volume"
        ),
        sum_or_zero("volume", where=F.col("outcome") != "kept").alias("dropped_volume"),
        *(_report_volume(report.name) for report in REPORTS),
    )
    retained_volume = F.col("booked_volume") - F.col("dropped_volume")
    retained_q4_volume = F.when(
        F.col("quarter").endswith("Q4"), retained_volume
    ).otherwise(0)
    expected = F.array(
        *(
            retained_q4_volume if report is FOURTH_QUARTER else retained_volume
            for report in REPORTS
        )
    )
    published = F.array(*(f"{report.name}_volume" for report in REPORTS))
    return totals.withColumn("balanced", published == expected)


def warehouse_control_totals(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Run the warehouse, then check that the four report files account for all booked volume."""
    losses = join_losses(*read_tables(spark, data_dir, *SILVER_SOURCES))
    return control_totals(losses, warehouse_full_run(spark, data_dir, out_dir))
