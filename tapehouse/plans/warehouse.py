"""The end-to-end warehouse pipeline: sources to bronze to silver to the four report files."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tapehouse.operators.unions import union_by_name
from tapehouse.plans.bronze import extract_to_bronze
from tapehouse.plans.config import WarehouseConfig
from tapehouse.plans.reports import REPORTS, has_line_breaks
from tapehouse.plans.silver import SILVER_SOURCES, build_silver, write_silver
from tapehouse.sources.tables import table_path
from tapehouse.workspace import resolve_output_dir, run_concurrently


def run_warehouse(spark: SparkSession, config: WarehouseConfig) -> DataFrame:
    """Run the pipeline and return the union of all reports, labelled by ``report`` and ``period``.

    Each source is read once, and all reports are built from the same stored silver table. Every
    step overwrites its output, so an interrupted run is safe to rerun. Afterwards, `read_silver`
    returns the silver rows, and ``<output folder>/bronze`` can be used as any job's ``data_dir``.
    """
    folder = config.output_path
    bronze = extract_to_bronze(spark, config.sources, folder)
    silver = write_silver(
        build_silver(*(bronze[table] for table in SILVER_SOURCES)), folder
    )
    in_parts = config.reports_in_parts
    spans_lines = has_line_breaks(bronze["company_info"])
    write_tasks = (
        partial(report.write, silver, folder, in_parts, spans_lines)
        for report in REPORTS
    )
    labelled_reports = []
    for report, report_rows in zip(REPORTS, run_concurrently(spark, write_tasks)):
        report.show(report_rows, from_parts=in_parts or spans_lines)
        rows = report_rows.withColumnRenamed(report.period, "period")
        labelled_reports.append(rows.select(F.lit(report.name).alias("report"), "*"))
    return union_by_name(labelled_reports)


def warehouse_full_run(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Run the full pipeline on the raw Parquet tables and return the rows of all four reports.

    This wraps `run_warehouse` for sources that are already stored in a single folder.
    """
    settings = {
        "output_path": resolve_output_dir(spark, out_dir),
        **{
            name: {"kind": "files", "path": table_path(data_dir, name)}
            for name in SILVER_SOURCES
        },
    }
    return run_warehouse(spark, WarehouseConfig.from_mapping(settings))
