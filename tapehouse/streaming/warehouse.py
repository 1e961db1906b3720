"""Streaming hourly and daily warehouse aggregates. Each matches its batch counterpart."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tapehouse.functions.money import cast_decimals_to_doubles, ratio
from tapehouse.plans.reports import daily_rows
from tapehouse.plans.silver import (
    SILVER_COLUMNS,
    add_trade_totals,
    enrich,
    trade_totals_with_day,
    index_totals,
)
from tapehouse.sinks.tables import MergeTable, with_day
from tapehouse.streaming.runner import LiveJob
from tapehouse.workspace import materialize_as_parquet, run_concurrently

_ORDER_COLUMNS = ("timestamp", "received_at", "transactions")


def _create_totals_table(orders: DataFrame, folder: str, name: str) -> MergeTable:
    return MergeTable(
        orders.sparkSession, folder, name, trade_totals_with_day(orders).schema, "day"
    )


def _sum_totals_with_avg_price(totals: DataFrame) -> DataFrame:
    return add_trade_totals(totals).withColumn(
        "avg_stock_price", ratio("turnover", "volume")
    )


class HourlyTrades(LiveJob):
    """Maintains volume and VWAP per hour and ticker, along with the exact underlying totals."""

    name = "live_hourly_trades"
    sources = {"order_docs": _ORDER_COLUMNS}

    def __init__(self, orders: DataFrame, folder: str):
        super().__init__(orders.select(*_ORDER_COLUMNS), folder)
        schema = _sum_totals_with_avg_price(trade_totals_with_day(orders)).schema
        self.hours = MergeTable(self.spark, folder, self.name, schema, "day")

    def take_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        self.hours.merge(
            batch_id,
            trade_totals_with_day(batch_df),
            _sum_totals_with_avg_price,
            ["ticker"],
        )

    def result(self) -> DataFrame:
        stored = self.hours.read()
        return stored.select(
            "datetime", "ticker", "volume", "avg_stock_price", "line_count"
        )


def stream_hourly_trades(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Maintain hourly volume and VWAP per ticker from the order stream.

    At any time the table equals `hourly_trades` over the orders seen so far.
    """
    return HourlyTrades.replay(spark, data_dir, out_dir)


class DailyReport(LiveJob):
    """Maintains the daily report from streamed orders and static company and index tables.

    The daily price is a mean of rounded hourly prices and cannot be updated incrementally. The
    hourly totals are therefore stored too, and used to recompute the days that a batch touches.
    """

    name = "live_daily_report"
    sources = {"order_docs": _ORDER_COLUMNS}
    fixed_tables = ("company_info", "market_index")

    def __init__(
        self, orders: DataFrame, folder: str, companies: DataFrame, index: DataFrame
    ):
        super().__init__(orders.select(*_ORDER_COLUMNS), folder)
        self.companies = companies
        self.hourly_ticks = materialize_as_parquet(index_totals(index))
        self.totals = _create_totals_table(orders, folder, f"{self.name}_totals")
        schema = self._report_rows(self.totals.read()).schema
        self.report = MergeTable(self.spark, folder, self.name, schema, "day")

    def _report_rows(self, totals: DataFrame) -> DataFrame:
        daily_df = daily_rows(enrich(totals, self.companies, self.hourly_ticks))
        return with_day(daily_df, "date")

    def take_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        days = self.totals.merge(
            batch_id, trade_totals_with_day(batch_df), add_trade_totals, ["ticker"]
        )
        updated = self.report.filed(self._report_rows(self.totals.read(days)))
        self.report.rewrite(batch_id, days, lambda _: updated)

    def result(self) -> DataFrame:
        return cast_decimals_to_doubles(self.report.read().drop("day"))


def stream_daily_report(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Keep the daily report up to date for dashboards as orders stream in.

    At any time the table equals `daily_report` over the orders seen so far.
    """
    return DailyReport.replay(spark, data_dir, out_dir)


def _compute_tick_totals(ticks: DataFrame) -> DataFrame:
    return with_day(index_totals(ticks), "datetime")


def _sum_tick_totals(totals: DataFrame) -> DataFrame:
    sums = (F.sum(name).alias(name) for name in ("index_sum", "tick_count"))
    return totals.groupBy("datetime", "day").agg(*sums)


class SilverHourly(LiveJob):
    """Maintains the silver table from order and index tick streams and a static company table.

    Both streams feed one query, so the table has a single writer. Each stream has its own totals
    table, which buffers an hour until the other stream also has data for it.
    """

    name = "live_silver_hourly"
    sources = {
        "order_docs": _ORDER_COLUMNS,
        "market_index": ("timestamp", "index_value"),
    }
    fixed_tables = ("company_info",)

    def __init__(
        self, orders: DataFrame, ticks: DataFrame, folder: str, companies: DataFrame
    ):
        orders = orders.select(*_ORDER_COLUMNS)
        renamed_ticks = ticks.withColumnRenamed("timestamp", "tick_time")
        super().__init__(
            orders.unionByName(renamed_ticks, allowMissingColumns=True), folder
        )
        self.companies = companies
        self.trades = _create_totals_table(orders, folder, f"{self.name}_trades")
        tick_schema = _compute_tick_totals(ticks).schema
        self.ticks = MergeTable(
            self.spark, folder, f"{self.name}_ticks", tick_schema, "day"
        )
        schema = self._silver_rows(self.trades.read(), self.ticks.read()).schema
        self.silver = MergeTable(self.spark, folder, self.name, schema, "day")

    def _silver_rows(self, totals: DataFrame, hourly_ticks: DataFrame) -> DataFrame:
        return enrich(totals, self.companies, hourly_ticks).select(
            *SILVER_COLUMNS, "day"
        )

    def take_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        ticks = batch_df.select(F.col("tick_time").alias("timestamp"), "index_value")
        trade_totals = trade_totals_with_day(batch_df)
        merges = [
            partial(
                self.trades.merge, batch_id, trade_totals, add_trade_totals, ["ticker"]
            ),
            partial(
                self.ticks.merge,
                batch_id,
                _compute_tick_totals(ticks),
                _sum_tick_totals,
            ),
        ]
        days = sorted(set().union(*run_concurrently(self.spark, merges)))
        updated = self.silver.filed(
            self._silver_rows(self.trades.read(days), self.ticks.read(days))
        )
        self.silver.rewrite(batch_id, days, lambda _: updated)

    def result(self) -> DataFrame:
        return cast_decimals_to_doubles(self.silver.read().drop("day"))


def stream_silver_hourly(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Maintain the silver table from the order stream, the index stream and the company table.

    An hour appears once both streams have data for it, and is updated by late rows from either.
    """
    return SilverHourly.replay(spark, data_dir, out_dir)
