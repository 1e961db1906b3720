"""Apply late-arriving orders to published tables by incremental merge, backfill or restatement."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tapehouse.functions.money import cast_decimals_to_doubles
from tapehouse.functions.times import (
    day_of,
    month_start,
    to_month_labels,
    parse_time,
    within_days,
)
from tapehouse.market.calendar import REPORT_END, REPORT_START
from tapehouse.plans.reports import monthly_rows
from tapehouse.plans.silver import (
    SILVER_COLUMNS,
    SILVER_SOURCES,
    SILVER_TABLE,
    add_trade_totals,
    build_silver,
    enrich,
    trade_totals_with_day,
    index_totals,
    write_silver,
)
from tapehouse.schemas import TABLE_SCHEMAS
from tapehouse.sinks.tables import MergeTable, get_partition_values, write_table
from tapehouse.sources.arrivals import BatchPlanner
from tapehouse.sources.tables import read_tables
from tapehouse.workspace import (
    materialize_as_parquet,
    resolve_output_dir,
    scratch_space,
)

_MONTHLY_KEY = ["month", "ticker"]
_MONTHLY_FIGURES = ("volume", "avg_price")


class IncrementalSilver:
    """A silver table updated from order batches, given the full company and market index tables.

    Exact hourly totals are stored alongside the rounded price, so past hours can be updated
    without rereading their orders. Only the day partitions affected by a batch are rewritten.
    """

    def __init__(self, companies: DataFrame, index: DataFrame, base_dir: str):
        spark = companies.sparkSession
        self.companies = companies
        self.hourly_ticks = materialize_as_parquet(index_totals(index))
        empty_orders = spark.createDataFrame([], TABLE_SCHEMAS["order_docs"])
        schema = self._silver_rows(trade_totals_with_day(empty_orders)).schema
        self.table = MergeTable(spark, base_dir, "silver_incremental", schema, "day")

    def _silver_rows(self, totals: DataFrame) -> DataFrame:
        return enrich(add_trade_totals(totals), self.companies, self.hourly_ticks)

    def merge(self, batch_id: int, orders: DataFrame) -> None:
        """Merge a batch of orders. Batches may arrive in any order; each is applied only once."""
        self.table.merge(batch_id, trade_totals_with_day(orders), self._silver_rows)


def silver_incremental_refresh(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Incrementally merge newly received orders into a silver table, however late they arrive.

    Each run processes the order files that have landed since the previous run.
    ``last_received_at`` indicates how recently an hour was updated.
    """
    reference_tables = read_tables(spark, data_dir, "company_info", "market_index")
    with scratch_space(spark):
        silver = IncrementalSilver(
            *reference_tables, resolve_output_dir(spark, out_dir)
        )
        for batch in BatchPlanner(silver.table, data_dir, "order_docs").pending():
            silver.merge(*batch)
    return cast_decimals_to_doubles(
        silver.table.read().select(*SILVER_COLUMNS, "last_received_at")
    )


def backfill_silver(
    orders: DataFrame,
    companies: DataFrame,
    index: DataFrame,
    base_dir: str,
    first_day: date,
    last_day: date,
) -> DataFrame:
    """Rebuild a date range of silver, flag its rows as ``backfilled``, and return the table."""
    if last_day < first_day:
        raise ValueError(f"The range from {first_day} to {last_day} is empty")
    in_range = within_days("timestamp", first_day, last_day)
    rebuilt = build_silver(orders.filter(in_range), companies, index.filter(in_range))
    rebuilt = rebuilt.withColumn("backfilled", F.lit(True))
    days = (
        str(first_day + timedelta(days=n))
        for n in range((last_day - first_day).days + 1)
    )

    table = MergeTable(orders.sparkSession, base_dir, SILVER_TABLE, rebuilt.schema)
    replace_condition = within_days("datetime", first_day, last_day)
    table.replace_where(
        table.next_batch(), to_month_labels(days), replace_condition, rebuilt
    )
    return table.read().fillna({"backfilled": False})


def silver_range_backfill(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    first_day: date = REPORT_START,
    last_day: date = REPORT_END,
) -> DataFrame:
    """Publish silver as of the end of each day, then backfill one date range from all orders.

    Days outside the range keep their published values. To correct an existing table, call
    `backfill_silver`.
    """
    orders, companies, index = read_tables(spark, data_dir, *SILVER_SOURCES)
    base_dir = resolve_output_dir(spark, out_dir)
    on_time_orders = orders.filter(
        day_of("received_at") <= day_of(parse_time("timestamp"))
    )
    write_silver(build_silver(on_time_orders, companies, index), base_dir)
    stored = backfill_silver(orders, companies, index, base_dir, first_day, last_day)
    return cast_decimals_to_doubles(stored.select(*SILVER_COLUMNS, "backfilled"))


def restate(published: MergeTable, current: DataFrame) -> DataFrame:
    """Upsert new or changed monthly metrics from ``current`` and return the change log.

    The log is written first, so a failure never leaves a correction unlogged.
    """

    def pack_metrics(df: DataFrame, name: str) -> DataFrame:
        return df.select(*_MONTHLY_KEY, F.struct(*_MONTHLY_FIGURES).alias(name))

    old, new = F.col("old"), F.col("new")
    changes = (
        pack_metrics(current, "new")
        .join(pack_metrics(published.read(), "old"), _MONTHLY_KEY, "left")
        .filter(~new.eqNullSafe(old))
        .select(
            *_MONTHLY_KEY,
            F.when(old.isNull(), "added").otherwise("revised").alias("change"),
            *(
                F.col(side)[metric].alias(f"{side}_{metric}")
                for metric in _MONTHLY_FIGURES
                for side in ("old", "new")
            ),
        )
    )
    log = write_table(changes, published.folder, f"{published.name}_changes")
    updates = log.select(
        *_MONTHLY_KEY, *(F.col(f"new_{m}").alias(m) for m in _MONTHLY_FIGURES)
    )
    published.upsert(
        published.next_batch(), get_partition_values(log), updates, _MONTHLY_KEY
    )
    return log


def monthly_report_restatement(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Restate month-end metrics to include late-arriving orders, and return the changes.

    Returns one row per ``added`` or ``revised`` month and ticker, with old and new values for
    consumers of the original report.
    """
    orders, companies, index = read_tables(spark, data_dir, *SILVER_SOURCES)
    base_dir = resolve_output_dir(spark, out_dir)

    def compute_metrics(orders_df: DataFrame) -> DataFrame:
        monthly = monthly_rows(build_silver(orders_df, companies, index))
        return monthly.select(*_MONTHLY_KEY, *_MONTHLY_FIGURES)

    on_time_orders = orders.filter(
        month_start("received_at") <= month_start(parse_time("timestamp"))
    )
    original = write_table(
        compute_metrics(on_time_orders), base_dir, "monthly_figures", "month"
    )
    published = MergeTable(spark, base_dir, "monthly_figures", original.schema)
    return cast_decimals_to_doubles(restate(published, compute_metrics(orders)))
