"""Pairwise ticker return correlations, computed over the days on which both have a return."""

import math
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tapehouse.functions.statistics import correlation
from tapehouse.market.orders import explode_lines
from tapehouse.market.prices import daily_returns, returns_with_min_history
from tapehouse.operators.joins import skew_aware_join
from tapehouse.operators.tiles import tile_count
from tapehouse.operators.vectors import daily_vectors
from tapehouse.sources.tables import read_table, read_tables
from tapehouse.workspace import checkpoint_dataframe, register_module_by_value

register_module_by_value(__name__)

# LSH targets: tickers per bucket, and the false negative rate for pairs right at the threshold.
BUCKET_SIZE = 64
MISS_RATE = 0.02
MARKET_SAMPLE_SIZE = 2_000

_PAIR_SCHEMA = (
    "ticker_a string, ticker_b string, common_days bigint, correlation double"
)
_SEED = 0
_BUCKET_KEYS = ["band", "bucket"]
# Bits for splitting oversized buckets. Any more would separate too many near-threshold pairs.
_EXTRA_BITS = 3
_MAX_COMMON_SHARE = 0.8


def compute_liquid_correlations(
    orders: DataFrame,
    companies: DataFrame,
    prices: DataFrame,
    count: int = 100,
    min_days: int = 20,
) -> DataFrame:
    """Compute pairwise correlations for the ``count`` registered tickers with the most order lines.

    Prices are filtered to those tickers first, so ``count`` bounds the broadcast and the self-join.
    """
    line_counts = explode_lines(orders, ["ticker"]).groupBy("ticker").count()
    ranked = companies.join(line_counts, "ticker", "left").orderBy(
        F.desc_nulls_last("count"), "ticker"
    )
    liquid_tickers = F.broadcast(ranked.limit(count).select("ticker"))
    returns = checkpoint_dataframe(
        daily_returns(prices.join(liquid_tickers, "ticker")).select(
            "day", "ticker", "daily_return"
        )
    )
    return (
        returns.toDF("day", "ticker_a", "a")
        .join(returns.toDF("day", "ticker_b", "b"), "day")
        .where(F.col("ticker_a") < F.col("ticker_b"))
        .groupBy("ticker_a", "ticker_b")
        .agg(
            F.count("*").alias("common_days"),
            correlation("a", "b").alias("correlation"),
        )
        .where(F.col("common_days") >= min_days)
    )


def liquid_ticker_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate the daily returns of the 100 most traded tickers.

    The matrix is an input to hedging. Pairs with fewer than 20 overlapping days are excluded.
    """
    tables = read_tables(spark, data_dir, "order_docs", "company_info", "stock_prices")
    return compute_liquid_correlations(*tables)


def choose_lsh_parameters(num_tickers: int, threshold: float) -> tuple[int, int]:
    """Return the bits per band and number of bands for the target bucket size and miss rate."""
    bits = math.ceil(math.log2(max(num_tickers / BUCKET_SIZE, 1)))
    if bits == 0:
        return 0, 1
    collision_probability = (1 - math.acos(threshold) / math.pi) ** bits
    return bits, math.ceil(-math.log(MISS_RATE) / collision_probability)


def _normalize_series(vectors: Sequence) -> np.ndarray:
    """Return raw and winsorized variants of each series as centred unit vectors.

    An outlier can dominate a series, yet has no effect on a pair whose other ticker lacks that day.
    """
    returns = np.array(list(vectors), dtype=float)
    clip_limit = np.nanquantile(np.abs(returns), 0.95, axis=1, keepdims=True)
    variants = np.stack([returns, np.clip(returns, -clip_limit, clip_limit)])
    centred = np.nan_to_num(variants - np.nanmean(variants, axis=2, keepdims=True))
    norms = np.linalg.norm(centred, axis=2, keepdims=True)
    return centred / np.where(norms > 0, norms, 1)


def _compute_signatures(
    vectors: pd.Series, market_mean: np.ndarray, bits: int, bands: int
) -> pd.Series:
    """Hash each series per variant and band, using random hyperplanes through ``market_mean``."""
    residuals = _normalize_series(vectors) - market_mean
    planes = np.random.default_rng(_SEED).standard_normal(
        (2, residuals.shape[2], bands * bits)
    )
    sign_bits = (residuals @ planes > 0).reshape(2, len(vectors), bands, bits)
    return pd.Series(list(np.hstack(sign_bits @ (1 << np.arange(bits)))))


def assign_lsh_buckets(vectors: DataFrame, threshold: float) -> DataFrame:
    """Return ``(ticker, band, bucket, count)`` for LSH buckets with more than one ticker.

    Returns share a market component, so hyperplanes through the origin would leave most series on
    one side. The market mean, estimated from `MARKET_SAMPLE_SIZE` series, is therefore subtracted
    first, and the bands are tuned to the residual correlation. Buckets that are still oversized
    are split using extra signature bits.
    """
    sample = vectors.orderBy(F.xxhash64("ticker")).limit(MARKET_SAMPLE_SIZE).collect()
    market_mean = _normalize_series([row.vector for row in sample] or [[0.0]]).mean(
        axis=1, keepdims=True
    )
    common_share = min(
        (market_mean**2).sum(axis=2).max(), _MAX_COMMON_SHARE * threshold
    )
    bits, bands = choose_lsh_parameters(
        vectors.count(), (threshold - common_share) / (1 - common_share)
    )

    @F.pandas_udf("array<bigint>")
    def signatures_udf(batch: pd.Series) -> pd.Series:
        return _compute_signatures(batch, market_mean, bits + _EXTRA_BITS, bands)

    def with_bucket_counts(df: DataFrame, unused_bits: Column) -> DataFrame:
        bucket_width = F.call_function("shiftleft", F.lit(1), unused_bits)
        bucketed = df.withColumn(
            "bucket", F.col("signature") - F.col("signature") % bucket_width
        )
        counts = bucketed.groupBy(*_BUCKET_KEYS).count().where(F.col("count") > 1)
        return skew_aware_join(bucketed.drop("count"), counts, _BUCKET_KEYS)

    hashed = checkpoint_dataframe(
        vectors.select("ticker", signatures_udf("vector").alias("signatures"))
    )
    band_signatures = hashed.select(
        "ticker", F.posexplode("signatures").alias("band", "signature")
    )
    coarse_buckets = with_bucket_counts(band_signatures, F.lit(_EXTRA_BITS))
    split_bits = F.ceil(F.log2(F.col("count") / (2 * BUCKET_SIZE))).cast("int")
    remaining_bits = _EXTRA_BITS - F.least(
        F.greatest(split_bits, F.lit(0)), F.lit(_EXTRA_BITS)
    )
    return with_bucket_counts(coarse_buckets, remaining_bits).drop("signature")


def _find_correlated_pairs_in_tile(
    tile: pd.DataFrame, threshold: float, min_days: int
) -> pd.DataFrame:
    """Return pairs whose exact correlation meets ``threshold``, using masked matrix products."""
    left, right = (
        tile[tile["part"] == tile[side]] for side in ("tile_row", "tile_column")
    )
    x, y = (np.array(list(side["vector"]), dtype=float) for side in (left, right))
    if not len(x) or not len(y):
        return pd.DataFrame()
    mask_x = np.isfinite(x).astype(float)
    mask_y = np.isfinite(y).astype(float)
    x, y = (
        np.nan_to_num(side - np.nanmedian(side, axis=1, keepdims=True))
        for side in (x, y)
    )
    num_days = mask_x @ mask_y.T
    sum_x = x @ mask_y.T
    sum_y = mask_x @ y.T
    squares_x = num_days * (x**2 @ mask_y.T)
    squares_y = num_days * (mask_x @ y.T**2)
    scaled_var_x = squares_x - sum_x**2
    scaled_var_y = squares_y - sum_y**2
    is_valid = (
        (num_days >= min_days)
        & (scaled_var_x > 1e-12 * squares_x)
        & (scaled_var_y > 1e-12 * squares_y)
    )
    scaled_cov = num_days * (x @ y.T) - sum_x * sum_y
    pearson = scaled_cov / np.sqrt(np.where(is_valid, scaled_var_x * scaled_var_y, 1))
    rows, columns = np.nonzero(is_valid & (pearson >= threshold))
    return pd.DataFrame(
        {
            "ticker_a": left["ticker"].to_numpy()[rows],
            "ticker_b": right["ticker"].to_numpy()[columns],
            "common_days": num_days[rows, columns].astype("int64"),
            "correlation": pearson[rows, columns],
        }
    )


def find_correlated_pairs(
    prices: DataFrame, threshold: float = 0.9, min_days: int = 60
) -> DataFrame:
    """Find nearly all pairs with a correlation of at least ``threshold``, with no false positives.

    Random-hyperplane LSH (Charikar, 2002) puts similar series into the same bucket, and series are
    only compared within a bucket. Oversized buckets are split into tiles rather than truncated.
    """
    series, _ = daily_vectors(
        returns_with_min_history(prices, min_days), "ticker", "daily_return"
    )
    # Constant series have undefined correlation and would all hash to the same bucket.
    vectors = series.where(F.array_min("vector") < F.array_max("vector"))
    num_parts = tile_count(F.col("count"))
    part_cols = ("part", "other_part")
    pair_cols = ("ticker_a", "ticker_b")
    return (
        skew_aware_join(assign_lsh_buckets(vectors, threshold), vectors, ["ticker"])
        .withColumn("part", F.pmod(F.hash("ticker"), num_parts))
        .withColumn("other_part", F.explode(F.sequence(F.lit(0), num_parts - 1)))
        .withColumns(
            {"tile_row": F.least(*part_cols), "tile_column": F.greatest(*part_cols)}
        )
        .groupBy(*_BUCKET_KEYS, "tile_row", "tile_column")
        .applyInPandas(
            lambda tile: _find_correlated_pairs_in_tile(tile, threshold, min_days),
            _PAIR_SCHEMA,
        )
        .where(F.col("ticker_a") != F.col("ticker_b"))
        .groupBy(
            F.least(*pair_cols).alias("ticker_a"),
            F.greatest(*pair_cols).alias("ticker_b"),
        )
        .agg(
            F.max("common_days").alias("common_days"),
            F.max("correlation").alias("correlation"),
        )
    )


def approx_twin_tickers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search all tickers for pairs with highly correlated daily returns.

    These are candidates for pair trading, or one security listed under two symbols. A few pairs
    may be missed, but every reported value is exact.
    """
    return find_correlated_pairs(read_table(spark, data_dir, "stock_prices"))
