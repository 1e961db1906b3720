"""Realised gains and trading costs.

FIFO and average cost basis are defined sequentially over an account's trades. Both are expressed
here as running sums, so even the largest account's history is processed in parallel.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tapehouse.functions.money import exact_value, ratio
from tapehouse.functions.statistics import sum_or_zero
from tapehouse.functions.times import month_label, month_start
from tapehouse.market.orders import (
    TRADE_SORT_KEYS,
    account_trades,
    is_buy,
    signed_shares,
)
from tapehouse.market.prices import with_benchmark
from tapehouse.operators.joins import skew_aware_join
from tapehouse.operators.series import SlicedSeries
from tapehouse.sources.tables import read_table, read_tables

BASIS_POINTS = 10_000

_POSITION_KEYS = ["user_id", "ticker"]
_TRADE_COLUMNS = [*_POSITION_KEYS, *TRADE_SORT_KEYS, "action", "shares", "price"]
_CUMULATIVE_FRAME = (Window.unboundedPreceding, 0)
_PRECEDING_FRAME = (Window.unboundedPreceding, -1)


def compute_fifo_gains(trades: DataFrame) -> DataFrame:
    """Compute realised gains per account, ticker and month using FIFO lot matching.

    The k-th share bought is matched with the k-th share sold, so the quantity matched by month end
    is the lesser of cumulative shares bought and sold. Each month therefore realises a range of
    share indices, and each trade contributes its overlap with that range.
    """
    series = SlicedSeries(
        trades.select(*_TRADE_COLUMNS),
        [*_POSITION_KEYS, "action"],
        TRADE_SORT_KEYS,
        ["doc_id", "line_no"],
    )
    month_window = Window.partitionBy(*_POSITION_KEYS).orderBy("month")
    realised_ranges = (
        series.rows.groupBy(*_POSITION_KEYS, month_start("timestamp").alias("month"))
        .agg(
            sum_or_zero("shares", is_buy()).alias("bought"),
            sum_or_zero("shares", ~is_buy()).alias("sold"),
        )
        .withColumn(
            "range_end",
            F.least(
                F.sum("bought").over(month_window), F.sum("sold").over(month_window)
            ),
        )
        .withColumn("range_start", F.lag("range_end", default=0).over(month_window))
        .filter(F.col("range_end") > F.col("range_start"))
    )
    lots = series.running_sums(lot_end=F.col("shares"))
    lot_start = F.col("lot_end") - F.col("shares")
    overlap = F.least("lot_end", "range_end") - F.greatest(lot_start, "range_start")
    proceeds = sum_or_zero(exact_value(overlap), ~is_buy())
    cost = sum_or_zero(exact_value(overlap), is_buy())
    return (
        skew_aware_join(lots, realised_ranges, _POSITION_KEYS)
        .filter(overlap > 0)
        .groupBy(*_POSITION_KEYS, "month")
        .agg(
            sum_or_zero(overlap, is_buy()).alias("matched_shares"),
            proceeds.cast("double").alias("proceeds"),
            cost.cast("double").alias("cost"),
            (proceeds - cost).cast("double").alias("gain"),
        )
        .withColumn("month", month_label("month"))
    )


def fifo_realized_gains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report realised gains per account, ticker and month, matching shares first in, first out.

    Gains are attributed to the month of the closing trade. Short sales are closed by later buys.
    """
    return compute_fifo_gains(account_trades(read_table(spark, data_dir, "order_docs")))


def _with_holdings(series: SlicedSeries) -> DataFrame:
    """Add ``held`` (shares held after each trade) and ``removed`` (shares removed by a sell).

    Holdings are floored at zero by adding the largest deficit so far to the running net shares.
    """
    cumulative_window = series.within.rowsBetween(*_CUMULATIVE_FRAME)
    prior_slices_window = series.across.rowsBetween(*_PRECEDING_FRAME)
    running_net = F.sum(signed_shares()).over(cumulative_window)
    net_before = F.coalesce(F.sum("net").over(prior_slices_window), F.lit(0))
    deficit = F.least(
        F.min(F.col("net_before") + F.col("low")).over(prior_slices_window), F.lit(0)
    )
    opening_balances = (
        series.border_rows()
        .repartition(series.tasks, *series.slice_keys)
        .withColumn("net", running_net)
        .groupBy(*series.slice_keys)
        .agg(F.sum(signed_shares()).alias("net"), F.min("net").alias("low"))
        .withColumn("net_before", net_before)
        .select(*series.slice_keys, (F.col("net_before") - deficit).alias("opening"))
    )
    held_before = F.coalesce(F.lag("held").over(series.within), "opening")
    return (
        series.with_carry(opening_balances)
        .withColumns({"opening": F.coalesce("opening", F.lit(0)), "net": running_net})
        .withColumn(
            "held",
            F.col("net") + F.greatest("opening", -F.min("net").over(cumulative_window)),
        )
        .withColumn("removed", F.greatest(held_before - F.col("held"), F.lit(0)))
    )


def _remaining_cost(cost: Column) -> Column:
    return cost * F.exp("later")


def _sold_cost(cost: Column) -> Column:
    return cost * -F.expm1("later")


def compute_average_costs(trades: DataFrame) -> DataFrame:
    """Compute holdings and cost of sales using the moving-average cost method.

    A sell removes the same fraction of every earlier buy's cost, leaving the average unchanged.
    A buy's remaining cost is thus its original cost times the fractions retained by all later
    sells. That product is computed as a reverse cumulative sum of logarithms.
    """
    projected = trades.select(*_TRADE_COLUMNS)
    series = SlicedSeries(
        projected,
        _POSITION_KEYS,
        TRADE_SORT_KEYS,
        drop=TRADE_SORT_KEYS,
        row_count=projected.count(),
    )
    shares, price, held, removed = map(F.col, ("shares", "price", "held", "removed"))
    log_retained_fraction = F.when(held == 0, float("-inf")).otherwise(
        -F.log1p(removed / held)
    )
    slice_totals = (
        _with_holdings(series)
        .withColumn("log_kept", log_retained_fraction)
        .withColumn(
            "later",
            F.sum("log_kept").over(
                series.within_backwards.rowsBetween(*_CUMULATIVE_FRAME)
            ),
        )
        .groupBy(*series.slice_keys)
        .agg(
            F.sum(F.when(is_buy(), shares).otherwise(-removed)).alias("added"),
            F.sum(removed * price).alias("proceeds"),
            sum_or_zero(shares - removed, ~is_buy()).alias("uncovered"),
            sum_or_zero(_remaining_cost(shares * price), is_buy()).alias("kept_cost"),
            sum_or_zero(_sold_cost(shares * price), is_buy()).alias("sold_cost"),
            F.sum("log_kept").alias("log_kept"),
        )
    )
    later_slices_log_sum = F.sum("log_kept").over(
        series.across_backwards.rowsBetween(*_PRECEDING_FRAME)
    )
    return (
        slice_totals.repartition(series.tasks, *_POSITION_KEYS)
        .withColumn("later", F.coalesce(later_slices_log_sum, F.lit(0.0)))
        .groupBy(*_POSITION_KEYS)
        .agg(
            F.sum("added").alias("held_shares"),
            ratio(F.sum(_remaining_cost(F.col("kept_cost"))), F.sum("added")).alias(
                "average_cost"
            ),
            F.sum("proceeds").alias("proceeds"),
            F.sum(F.col("sold_cost") + _sold_cost(F.col("kept_cost"))).alias(
                "cost_of_sold"
            ),
            F.sum("uncovered").alias("uncovered_shares"),
        )
    )


def average_cost_basis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report holdings and cost of sales per account and ticker at moving-average cost.

    A sell removes at most the shares held; the excess is reported as uncovered.
    """
    return compute_average_costs(
        account_trades(read_table(spark, data_dir, "order_docs"))
    )


def slippage(trades: DataFrame, prices: DataFrame) -> DataFrame:
    """Compute each account's slippage: the cost of buying above or selling below the benchmark."""
    benchmarked_trades = with_benchmark(trades, prices)
    slippage_cost = F.sum(
        exact_value(signed_shares()) - exact_value(signed_shares(), "benchmark")
    )
    benchmark_notional = F.sum(exact_value("shares", "benchmark"))
    return benchmarked_trades.groupBy("user_id").agg(
        F.count("*").alias("trade_count"),
        F.count("benchmark").alias("quoted_trades"),
        slippage_cost.cast("double").alias("slippage"),
        (BASIS_POINTS * ratio(slippage_cost, benchmark_notional)).alias("slippage_bps"),
    )


def execution_slippage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each account's slippage against the feed price as of each trade.

    Positive slippage is a cost for both buys and sells. Trades without a quote in the preceding two
    hours are counted but excluded from the slippage calculation.
    """
    orders, prices = read_tables(spark, data_dir, "order_docs", "stock_prices")
    return slippage(account_trades(orders), prices)
