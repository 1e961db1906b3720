"""Per-ticker technical indicators computed from daily closes or quotes."""

import math

from pyspark.sql import Column, DataFrame, SparkSession, WindowSpec
from pyspark.sql import functions as F

from tapehouse.functions.money import exact_price, ratio
from tapehouse.market.prices import (
    daily_closes,
    quotes,
    ticker_day_window,
    with_returns,
)
from tapehouse.operators.blocks import with_decayed_changes
from tapehouse.operators.series import SlicedSeries, with_row_index
from tapehouse.sources.tables import read_table

TRADING_DAYS_PER_YEAR = 252


def _trailing_window(num_rows: int) -> WindowSpec:
    return ticker_day_window().rowsBetween(1 - num_rows, 0)


def find_moving_average_crossovers(
    closes: DataFrame, short_period: int = 5, long_period: int = 20
) -> DataFrame:
    """Return closes where the short moving average starts or stops exceeding the long one."""
    short_sum = F.col("short_sum")
    long_sum = F.col("long_sum")
    is_above = F.col("above")
    return (
        closes.withColumn("exact_close", exact_price("close"))
        .withColumns(
            {
                "short_sum": F.sum("exact_close").over(_trailing_window(short_period)),
                "long_sum": F.sum("exact_close").over(_trailing_window(long_period)),
                "close_no": F.row_number().over(ticker_day_window()),
            }
        )
        .filter(F.col("close_no") >= long_period)
        .withColumn("above", short_sum * long_period > long_sum * short_period)
        .withColumn("was_above", F.lag(is_above).over(ticker_day_window()))
        .filter(is_above != F.col("was_above"))
        .select(
            "ticker",
            "day",
            F.when(is_above, "up").otherwise("down").alias("signal"),
            "close",
            ratio(short_sum, F.lit(short_period)).alias("short_avg"),
            ratio(long_sum, F.lit(long_period)).alias("long_avg"),
        )
    )


def moving_average_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the days on which a ticker's 5-day moving average crosses its 20-day moving average.

    A crossover signals a trend change, ``up`` or ``down``. Days without a close are skipped.
    """
    return find_moving_average_crossovers(
        daily_closes(read_table(spark, data_dir, "stock_prices"))
    )


def compute_volatility_bands(closes: DataFrame, window_days: int = 20) -> DataFrame:
    """Compute annualised log-return volatility and Bollinger Bands at two standard deviations."""
    window = _trailing_window(window_days)

    def when_window_full(column: str, metric: Column) -> Column:
        return F.when(F.count(column).over(window) == window_days, metric)

    volatility = F.stddev_samp("log_return").over(window) * math.sqrt(
        TRADING_DAYS_PER_YEAR
    )
    moving_avg = F.avg("close").over(window)
    band_offset = 2 * F.stddev_pop("close").over(window)
    return (
        with_returns(closes)
        .withColumn("log_return", F.log(F.col("close") / F.col("previous_close")))
        .select(
            "ticker",
            "day",
            "close",
            when_window_full("log_return", volatility).alias("volatility"),
            when_window_full("close", moving_avg - band_offset).alias("lower_band"),
            when_window_full("close", moving_avg + band_offset).alias("upper_band"),
        )
    )


def rolling_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute annualised 20-day volatility and Bollinger Bands per ticker and day.

    The bands are two standard deviations from the mean close. Each metric is null until its window
    has 20 observations.
    """
    return compute_volatility_bands(
        daily_closes(read_table(spark, data_dir, "stock_prices"))
    )


def _drawdown_ratio(high: Column, low: Column) -> Column:
    """Compute 1 - low / high so that equal ratios of decimal prices give identical results.

    Both prices are scaled to integers of up to 15 digits, which doubles represent exactly.
    Prices with more significant digits fall back to unscaled division.
    """
    scale = F.pow(F.lit(10.0), 14 - F.floor(F.log10(high)))
    scaled_high = F.rint(high * scale)
    scaled_low = F.rint(low * scale)
    is_lossless = (scaled_high / scale == high) & (scaled_low / scale == low)
    return F.when(is_lossless, (scaled_high - scaled_low) / scaled_high).otherwise(
        (high - low) / high
    )


def compute_max_drawdowns(quotes_df: DataFrame) -> DataFrame:
    """Compute each ticker's maximum drawdown, with its peak, trough and recovery times.

    An *episode* runs from one quote at the running maximum to the next, which marks its recovery.
    Every quote is labelled with the latest preceding peak, so episodes reduce to a ``groupBy``.
    """
    price, time = F.col("price"), F.col("timestamp")
    reverse_time = F.lit("9999-12-31").cast("timestamp_ntz") - time
    labelled = SlicedSeries(quotes_df, ["ticker"], ["timestamp"]).earlier_maxima(
        first_touch=F.struct(price, reverse_time.alias("earliness"), time),
        last_touch=F.struct(price, time),
    )
    peak_price = F.col("last_touch.price")
    episodes = labelled.groupBy("ticker", "first_touch", "last_touch").agg(
        F.min(F.when(price < peak_price, F.struct(price, time))).alias("trough"),
        F.min(F.when(price >= peak_price, time)).alias("recovery_time"),
    )
    episodes = episodes.withColumn(
        "depth", _drawdown_ratio(peak_price, F.col("trough.price"))
    )
    depth = F.col("depth")
    drawdown = F.struct(
        (-depth).alias("change"),
        F.col("trough.timestamp").alias("trough_time"),
        F.col("first_touch.timestamp").alias("peak_time"),
        "recovery_time",
    )
    max_drawdowns = episodes.groupBy("ticker").agg(
        F.min(F.when(depth > 0, drawdown)).alias("fall")
    )
    return max_drawdowns.select(
        "ticker",
        F.coalesce(-F.col("fall.change"), F.lit(0.0)).alias("max_drawdown"),
        "fall.peak_time",
        "fall.trough_time",
        "fall.recovery_time",
    )


def max_drawdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each ticker's maximum drawdown and when it recovered.

    Maximum drawdown is the largest peak-to-trough loss. ``recovery_time`` is null while the price
    stays below that peak.
    """
    return compute_max_drawdowns(quotes(read_table(spark, data_dir, "stock_prices")))


def macd(
    quotes_df: DataFrame, fast: int = 12, slow: int = 26, signal: int = 9
) -> DataFrame:
    """Compute the fast and slow price EMAs, the MACD line and the signal line.

    Let ``y(d)`` be the running sum of price changes with decay ``d``. The EMA with decay ``d``
    lags the price by ``d * y(d)``. Smoothing ``y(d)`` again, with decay ``e``, gives
    ``(1 - e) * (d * y(d) - e * y(e)) / (d - e)``, so a single pass yields all four metrics.
    """
    if len({fast, slow, signal}) < 3 or min(fast, slow, signal) < 2:
        raise ValueError("The three spans must differ and be at least 2")
    decay = {span: (span - 1) / (span + 1) for span in (fast, slow, signal)}

    def ema_offset(span: int) -> Column:
        return F.col(f"_changes_{span}") * decay[span]

    def smoothed_offset(span: int) -> Column:
        weight = decay[span] * (1 - decay[signal]) / (decay[span] - decay[signal])
        return (ema_offset(span) - ema_offset(signal)) * weight

    indexed = with_row_index(quotes_df, ["ticker", "timestamp"])
    decay_by_column = {f"_changes_{span}": value for span, value in decay.items()}
    return with_decayed_changes(
        indexed, ["ticker"], "row_index", "price", decay_by_column
    ).select(
        "ticker",
        "timestamp",
        "price",
        *(
            (F.col("price") - ema_offset(span)).alias(f"ema{span}")
            for span in (fast, slow)
        ),
        (ema_offset(slow) - ema_offset(fast)).alias("macd"),
        (smoothed_offset(slow) - smoothed_offset(fast)).alias("signal"),
    )


def price_ema_macd(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exponential moving averages (EMAs) and MACD over each ticker's full history.

    MACD, a momentum indicator, is the 12-quote EMA minus the 26-quote EMA; ``signal`` is the
    9-quote EMA of the MACD.
    """
    return macd(quotes(read_table(spark, data_dir, "stock_prices")))
