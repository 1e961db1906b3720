"""A GARCH(1,1) variance model per ticker (Bollerslev, 1986), with variance targeting.

The variance is initialised to the mean square ``v`` of the ticker's log returns. Each return ``r``
updates it from ``s`` to ``v * (1 - alpha - beta) + alpha * r^2 + beta * s``.
"""

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tapehouse.functions.statistics import clamp
from tapehouse.market.prices import MAX_MOVE, quotes
from tapehouse.operators.blocks import BLOCK, IS_CORE_ROW, assign_overlapping_blocks
from tapehouse.operators.joins import skew_aware_join
from tapehouse.operators.series import apply_row_window
from tapehouse.sources.tables import read_table
from tapehouse.workspace import register_module_by_value

register_module_by_value(__name__)

MAX_PERSISTENCE = 0.99
# A weight this small is far below double precision and cannot affect the variance.
_NEGLIGIBLE_WEIGHT = 1e-32
_BLOCKS_PER_WARM_UP = 8

_TICKER_COLUMNS = ["ticker", "return_count", "base_variance"]
_BLOCK_SCHEMA = (
    "ticker string, return_count bigint, base_variance double, last_row bigint, "
    "alpha double, beta double, loss_sum double, next_variance double"
)


def _decayed_sums(values: np.ndarray, decays: np.ndarray) -> np.ndarray:
    """Compute ``out[k, t] = values[t] + decays[k] * out[k, t - 1]`` by recursive doubling."""
    sums, span = np.tile(values, (len(decays), 1)), 1
    while span < len(values):
        sums[:, span:] += decays[:, None] ** span * sums[:, :-span]
        span *= 2
    return sums


def _score_block(block: pd.DataFrame, grid_values: np.ndarray) -> pd.DataFrame:
    """Compute the block's loss and next-step variance for each valid pair of ``grid_values``."""
    block = block.sort_values("row_index")
    squared_returns = block["square"].to_numpy()
    is_core = block[IS_CORE_ROW].to_numpy()
    if not is_core.any():
        return pd.DataFrame()
    last_row = block.iloc[-1]
    base_variance = last_row["base_variance"]
    shocks = _decayed_sums(np.append(0.0, squared_returns - base_variance), grid_values)
    alpha_idx, beta_idx = np.nonzero(
        grid_values[:, None] + grid_values <= MAX_PERSISTENCE
    )
    variances = (
        base_variance
        + grid_values[alpha_idx, None] * shocks[:, np.append(is_core, True)][beta_idx]
    )
    predicted = variances[:, :-1]
    return pd.DataFrame(
        {
            **last_row[_TICKER_COLUMNS],
            "last_row": last_row["row_index"],
            "alpha": grid_values[alpha_idx],
            "beta": grid_values[beta_idx],
            "loss_sum": (np.log(predicted) + squared_returns[is_core] / predicted).sum(
                axis=1
            ),
            "next_variance": variances[:, -1],
        }
    )


def fit_garch(
    quotes_df: DataFrame, min_returns: int = 100, grid: int = 20
) -> DataFrame:
    """Grid-search each ticker's maximum-likelihood ``alpha`` and ``beta`` in steps of ``1 / grid``.

    The loss is a sum over returns, so blocks of a long series are scored in parallel. Each
    block is warmed up on enough earlier returns to reach the exact variance at its start.
    """
    grid_values = np.arange(grid) / grid
    warm_up_rows = math.ceil(math.log(_NEGLIGIBLE_WEIGHT) / math.log(grid_values[-1]))
    squared_returns = apply_row_window(
        quotes_df,
        ["ticker"],
        ["timestamp"],
        lambda window: {"move": F.log(F.col("price") / F.lag("price").over(window))},
        before=1,
    ).select("ticker", "row_index", (clamp("move", MAX_MOVE) ** 2).alias("square"))
    ticker_stats = (
        squared_returns.groupBy("ticker")
        .agg(
            F.count("square").alias("return_count"),
            F.avg("square").alias("base_variance"),
        )
        .where((F.col("return_count") >= min_returns) & (F.col("base_variance") > 0))
    )
    series = skew_aware_join(squared_returns.dropna(), ticker_stats, ["ticker"])
    candidates = (
        assign_overlapping_blocks(
            series, "row_index", warm_up_rows * _BLOCKS_PER_WARM_UP, before=warm_up_rows
        )
        .groupBy("ticker", BLOCK)
        .applyInPandas(lambda block: _score_block(block, grid_values), _BLOCK_SCHEMA)
        .groupBy(*_TICKER_COLUMNS, "alpha", "beta")
        .agg(
            (F.sum("loss_sum") / F.col("return_count")).alias("loss"),
            F.sqrt(F.max_by("next_variance", "last_row")).alias("forecast"),
        )
    )
    best_fit = F.min(F.struct("loss", "alpha", "beta", "forecast")).alias("best")
    fitted = candidates.groupBy(*_TICKER_COLUMNS).agg(best_fit)
    return fitted.select(
        *_TICKER_COLUMNS, "best.alpha", "best.beta", "best.loss", "best.forecast"
    )


def volatility_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a GARCH(1,1) model to each ticker and forecast the volatility of its next return.

    ``alpha`` weights the latest squared return and ``beta`` the previous variance. A ticker
    needs at least 100 returns.
    """
    return fit_garch(quotes(read_table(spark, data_dir, "stock_prices")))
