"""Streaming jobs on the price feed: a quote board and trade price deviation alerts."""

from collections.abc import Sequence
from fractions import Fraction
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tapehouse.functions.money import exact_price
from tapehouse.functions.times import (
    HOUR,
    add_seconds,
    time_bucket,
    day_label,
    day_of,
    hour_start,
)
from tapehouse.market.orders import trades
from tapehouse.market.prices import quotes, ticker_day_window, filter_valid_prices
from tapehouse.operators.joins import skew_aware_join, anti_join_history
from tapehouse.operators.ranking import top_k
from tapehouse.operators.tiles import tiled_join
from tapehouse.sinks.tables import (
    AppendTable,
    DailyLog,
    MergeTable,
    get_partition_values,
    with_bucket,
)
from tapehouse.streaming.runner import LiveJob
from tapehouse.workspace import cached, materialize_as_parquet, run_concurrently

# Alert when a trade deviates from a feed price by more than this fraction of the feed price.
ALERT_THRESHOLD = Fraction(5, 100)
# Feed prices are grouped into bands that are about 2% wide.
_BANDS_PER_LOG_UNIT = 50
# Well above floating-point error, so comparing doubles never misses an alert.
_ROUNDING_TOLERANCE = 1e-9
_FEED_COLUMNS = ("timestamp", "ticker", "price")
_ALERT_SCHEMA = """
    doc_id bigint, line_no int, feed_time timestamp_ntz, feed_price double, ticker string,
    price double
"""


def _prune_old_quotes(prices: DataFrame) -> DataFrame:
    """Keep each ticker's quotes from its previous close onward; older ones are no longer needed."""
    day_ends = prices.groupBy("ticker", day_of("timestamp")).agg(
        F.max("timestamp").alias("since")
    )
    prev_close = top_k(day_ends, ["ticker"], [F.desc("since")], 2).filter(
        F.col("place") == 2
    )
    joined = skew_aware_join(
        prices, prev_close.select("ticker", "since"), ["ticker"], "left"
    )
    recent = joined.filter(
        F.col("since").isNull() | (F.col("timestamp") >= F.col("since"))
    )
    return with_bucket(quotes(recent), "ticker")


def _build_board_rows(quotes_df: DataFrame) -> DataFrame:
    daily_bars = quotes_df.groupBy(
        "ticker", "bucket", day_of("timestamp").alias("day")
    ).agg(
        F.max("timestamp").alias("last_time"),
        F.max_by("price", "timestamp").alias("last_price"),
        F.min_by("price", "timestamp").alias("day_open"),
        F.max("price").alias("day_high"),
        F.min("price").alias("day_low"),
    )
    return (
        daily_bars.withColumn(
            "previous_close", F.lag("last_price").over(ticker_day_window())
        )
        .withColumn("next_day", F.lead("day").over(ticker_day_window()))
        .filter(F.col("next_day").isNull())
        .drop("day", "next_day")
    )


class QuoteBoard(LiveJob):
    """Maintains each ticker's latest price by event time, that day's range and the previous close.

    A higher price for the same timestamp can arrive late and supersede the day's low, so all of
    the current day's quotes are kept as state rather than just their min and max.
    """

    name = "quote_board"
    sources = {"stock_prices": _FEED_COLUMNS}

    def __init__(self, prices: DataFrame, folder: str):
        super().__init__(with_bucket(filter_valid_prices(prices), "ticker"), folder)
        board_schema = _build_board_rows(self.stream).schema
        self.quotes = MergeTable(
            self.spark, folder, "board_quotes", self.stream.schema, "bucket"
        )
        self.board = MergeTable(self.spark, folder, self.name, board_schema, "bucket")

    def take_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        buckets = self.quotes.merge(batch_id, batch_df, _prune_old_quotes)
        self.board.rewrite(
            batch_id, buckets, lambda _: _build_board_rows(self.quotes.read(buckets))
        )

    def result(self) -> DataFrame:
        return self.board.read().drop("bucket")


def stream_quote_board(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Maintain a live board with each ticker's latest price, day range and previous close.

    A late-arriving quote never overwrites a newer one.
    """
    return QuoteBoard.replay(spark, data_dir, out_dir)


def _find_alert_candidates(
    trades_df: DataFrame, feed: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the ``keys`` whose min/max trade and feed prices differ enough to allow an alert."""
    prices = trades_df.select(*keys, "price").unionByName(
        feed.select(*keys, "feed_price"), allowMissingColumns=True
    )
    threshold = float(ALERT_THRESHOLD) - _ROUNDING_TOLERANCE
    too_high = F.max("price") > F.min("feed_price") * (1 + threshold)
    too_low = F.min("price") < F.max("feed_price") * (1 - threshold)
    flagged = prices.groupBy(*keys).agg((too_high | too_low).alias("is_disputed"))
    return materialize_as_parquet(
        flagged.filter("is_disputed").select(*keys).hint("rebalance")
    )


def price_alerts(trades_df: DataFrame, feed: DataFrame, *extra_keys: str) -> DataFrame:
    """Join each trade to the preceding hour's feed prices where the deviation exceeds the threshold.

    Most ticker-hours are pruned up front using only their min and max prices. Each feed price
    defines an allowed range from ``floor`` to ``ceiling``. A trade is first compared with the
    tightest bounds of each price band, and is joined to individual prices only in bands whose
    bounds it violates, so the cost scales with the number of alerts. That join is tiled because
    a busy ticker-hour can produce a very large number of alerts from few input rows.

    Any ``extra_keys`` are used as additional join keys.
    """
    hour_keys = [*extra_keys, "ticker", "hour"]
    band_keys = [*hour_keys, "band"]
    hour = hour_start("feed_time")
    # A price timestamped exactly on the hour has expired by the start of the next hour.
    valid_hours = F.when(
        F.col("feed_time") > hour, F.array(hour, add_seconds(hour, HOUR))
    )
    feed = feed.withColumn("hour", F.explode(valid_hours.otherwise(F.array(hour))))
    feed = feed.select(*hour_keys, "feed_time", "feed_price")
    trades_df = trades_df.withColumn("hour", time_bucket("timestamp"))
    candidate_hours = _find_alert_candidates(trades_df, feed, hour_keys)

    # Scale prices by the threshold's denominator to keep the bounds exact.
    numerator, denominator = ALERT_THRESHOLD.as_integer_ratio()
    feed_price = exact_price("feed_price")
    banded = materialize_as_parquet(
        feed.join(candidate_hours, hour_keys, "left_semi")
    ).withColumns(
        {
            "floor": feed_price * (denominator - numerator),
            "ceiling": feed_price * (denominator + numerator),
            "band": F.floor(F.log("feed_price") * _BANDS_PER_LOG_UNIT),
        }
    )
    bands = banded.groupBy(*band_keys).agg(
        F.max("floor").alias("floor"),
        F.min("ceiling").alias("ceiling"),
        F.count("*").alias("quotes"),
    )
    is_out_of_range = ~F.col("scaled_price").between(F.col("floor"), F.col("ceiling"))
    pruned_trades = trades_df.join(candidate_hours, hour_keys, "left_semi")
    pruned_trades = pruned_trades.withColumn(
        "scaled_price", exact_price("price") * denominator
    )
    candidate_trades = skew_aware_join(pruned_trades, bands, hour_keys).filter(
        is_out_of_range
    )
    candidate_trades = materialize_as_parquet(candidate_trades.drop("floor", "ceiling"))
    band_sizes = candidate_trades.groupBy(*band_keys).agg(
        F.greatest(F.count("*"), F.max("quotes")).alias("size")
    )
    sides = (
        skew_aware_join(side, band_sizes, band_keys)
        for side in (candidate_trades, banded)
    )
    traded_at = F.col("timestamp")
    return (
        tiled_join(*sides, band_keys, "size", keep_apart=True)
        .filter(
            (traded_at >= F.col("feed_time"))
            & (traded_at < add_seconds("feed_time", HOUR))
        )
        .filter(is_out_of_range)
        .select(*StructType.fromDDL(_ALERT_SCHEMA).names)
    )


class PriceAlerts(LiveJob):
    """A stream-stream join that keeps its state in tables, so either side can be arbitrarily late.

    An alert is emitted in the batch where the second of its two matching rows arrives.
    """

    name = "price_alerts"
    sources = {
        "order_docs": ("doc_id", "timestamp", "transactions"),
        "stock_prices": _FEED_COLUMNS,
    }

    def __init__(self, orders: DataFrame, prices: DataFrame, folder: str):
        day = day_label("timestamp").alias("day")
        trades_df = trades(orders).select(
            "doc_id", "line_no", "ticker", "timestamp", "price", day
        )
        quotes_df = filter_valid_prices(prices).select(*_FEED_COLUMNS, day)
        feed = quotes_df.withColumnsRenamed(
            {"timestamp": "feed_time", "price": "feed_price"}
        )
        super().__init__(trades_df.unionByName(feed, allowMissingColumns=True), folder)
        self.trades = DailyLog(self.spark, folder, "alert_trades", trades_df.schema)
        self.feed = DailyLog(self.spark, folder, "alert_feed", feed.schema)
        self.alerts = AppendTable(
            self.spark, folder, self.name, StructType.fromDDL(_ALERT_SCHEMA)
        )

    def take_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        is_trade = F.col("feed_time").isNull()
        with cached(batch_df):
            trades_df, quotes_df = batch_df.filter(is_trade), batch_df.filter(~is_trade)
            trade_days, feed_days = map(self._days_within_reach, (trades_df, quotes_df))
            history = self.feed.history(feed_days, batch_id)
            feed = anti_join_history(
                quotes_df.select(*history.columns).distinct(), history, history.columns
            )
            writes = [
                partial(self.trades.append, batch_id, trade_days, trades_df),
                partial(self.feed.append, batch_id, feed_days, feed),
            ]
            new_trades, new_feed = run_concurrently(self.spark, writes)
        # Join new trades to all feed prices, and previously seen trades to new prices only.
        trades_df = self._by_trade_age(
            new_trades, self.trades.history(feed_days, batch_id)
        )
        quotes_df = self._by_trade_age(
            self.feed.history(trade_days, batch_id + 1), new_feed
        )
        self.alerts.append(batch_id, price_alerts(trades_df, quotes_df, "is_new_trade"))

    @staticmethod
    def _by_trade_age(
        new_trade_side: DataFrame, old_trade_side: DataFrame
    ) -> DataFrame:
        flagged = new_trade_side.withColumn("is_new_trade", F.lit(True))
        return flagged.unionByName(
            old_trade_side.withColumn("is_new_trade", F.lit(False))
        ).drop("day")

    @staticmethod
    def _days_within_reach(df: DataFrame) -> list[str]:
        join_bound = F.coalesce(
            add_seconds("feed_time", HOUR), add_seconds("timestamp", -HOUR)
        )
        return get_partition_values(
            df, F.explode(F.array("day", day_label(join_bound)))
        )

    def result(self) -> DataFrame:
        return self.alerts.read()


def stream_trade_price_alerts(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Alert on each trade that deviates more than 5% from a feed price in the preceding hour.

    Either price may be the incorrect one. A trade gets one alert for each such feed price.
    """
    return PriceAlerts.replay(spark, data_dir, out_dir)
