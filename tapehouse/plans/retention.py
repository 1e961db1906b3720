"""Erase the identifiers of dormant accounts from stored rows while preserving traded volume."""

from collections.abc import Mapping
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tapehouse.functions.statistics import sum_or_zero
from tapehouse.functions.times import month_label
from tapehouse.market.orders import order_volume
from tapehouse.operators.joins import skew_aware_join
from tapehouse.operators.unions import union_by_name
from tapehouse.sinks.tables import MergeTable, get_partition_values, write_table
from tapehouse.sources.tables import read_table
from tapehouse.workspace import (
    materialize_as_parquet,
    resolve_output_dir,
    scratch_space,
)

CUTOFF = date(2024, 12, 1)
# Tables that contain account identifiers, mapped to their activity timestamp column.
ACTIVITY_TIME_COLUMNS = {"order_docs": "received_at", "broker_lines": "timestamp"}

_IDENTIFIER_COLUMNS = ("user_id", "transaction_id")


def erase_dormant_accounts(tables: Mapping[str, MergeTable], cutoff: date) -> None:
    """Null out the identifiers of accounts with no activity in any table on or after ``cutoff``.

    Affected rows are flagged ``erased``, and only their month partitions are rewritten. The only
    intermediate table lists the active accounts, so erased identifiers are never copied.
    """
    recent_user_ids = (
        table.read()
        .filter(F.col(ACTIVITY_TIME_COLUMNS[name]) >= str(cutoff))
        .select("user_id")
        for name, table in tables.items()
    )
    active_user_ids = union_by_name(recent_user_ids).distinct()
    with scratch_space(active_user_ids.sparkSession):
        active_accounts = materialize_as_parquet(
            active_user_ids.withColumn("is_active", F.lit(True))
        )
        is_dormant = F.col("user_id").isNotNull() & F.col("is_active").isNull()
        erasure_columns = {
            name: F.when(~is_dormant, F.col(name)) for name in _IDENTIFIER_COLUMNS
        }
        erasure_columns["erased"] = F.col("erased") | is_dormant

        def with_active_flag(rows: DataFrame) -> DataFrame:
            return skew_aware_join(rows, active_accounts, ["user_id"], "left")

        for table in tables.values():
            affected_months = get_partition_values(
                with_active_flag(table.read()).filter(is_dormant)
            )
            table.rewrite(
                table.next_batch(),
                affected_months,
                lambda rows: with_active_flag(rows).withColumns(erasure_columns),
            )


def dormant_account_erasure(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    cutoff: date = CUTOFF,
) -> DataFrame:
    """Store orders and broker lines, then erase accounts with no activity since ``cutoff``.

    Returns a summary of the resulting tables by source, month and account. ``erasure_log``
    records the number of erased rows per source.
    """
    folder = resolve_output_dir(spark, out_dir)
    tables = {}
    for name, time_column in ACTIVITY_TIME_COLUMNS.items():
        metadata_columns = {"erased": F.lit(False), "month": month_label(time_column)}
        stored = write_table(
            read_table(spark, data_dir, name).withColumns(metadata_columns),
            folder,
            name,
            "month",
        )
        tables[name] = MergeTable(spark, folder, name, stored.schema)
    erase_dormant_accounts(tables, cutoff)

    rows = union_by_name(
        table.read().withColumn("source", F.lit(name)) for name, table in tables.items()
    )
    erasure_log = rows.groupBy("source").agg(F.count_if("erased").alias("erased_rows"))
    write_table(erasure_log, folder, "erasure_log")
    return rows.groupBy("source", "month", "user_id", "erased").agg(
        F.count("*").alias("row_count"),
        F.count_distinct("transaction_id").alias("order_ids"),
        sum_or_zero(F.coalesce("shares", order_volume())).alias("volume"),
    )
