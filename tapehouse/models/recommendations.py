"""Recommend tickers that an account is likely to trade next.

A ticker's score is its popularity (the fraction of accounts that trade it) plus the account's
predicted preference. Preferences are learned from all holdings by implicit-feedback alternating
least squares (Hu, Koren and Volinsky 2008), with confidence increasing with the trade count.
"""

from datetime import datetime

import numpy as np
import pandas as pd
from pyspark.ml.recommendation import ALS
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tapehouse.functions.times import timestamp_ntz_literal
from tapehouse.market.listings import registered
from tapehouse.market.orders import account_trades
from tapehouse.models import TRAINING_END
from tapehouse.operators.joins import skew_aware_join
from tapehouse.operators.ranking import top_k
from tapehouse.operators.series import with_row_index
from tapehouse.sources.tables import read_tables
from tapehouse.workspace import materialize_as_parquet, register_module_by_value

register_module_by_value(__name__)

LATENT_FACTORS = 8
# The score matrix is computed in tiles of TILE_SIZE accounts by TILE_SIZE tickers.
TILE_SIZE = 2048

_HOLDING_KEY = ["user_id", "ticker"]
_HOLDINGS_PER_BLOCK = 1_000_000
_SCORES = "user_id string, ticker string, score double"


def _index_keys(history: DataFrame, key: str, index_col: str) -> DataFrame:
    """Return each distinct ``key`` with its ``count`` of holdings and a 0-based ``index_col``."""
    indexed = with_row_index(history.groupBy(key).count(), [key], index_col)
    return indexed.withColumn(index_col, F.col(index_col).cast("int"))


def _top_k_in_tile(
    accounts: pd.DataFrame, tickers: pd.DataFrame, k: int
) -> pd.DataFrame:
    """Return each account's top ``k`` tickers in one tile, excluding those it already holds."""
    tickers = tickers.sort_values("item")
    preferences = (
        np.stack(accounts["features"]).astype(float) @ np.stack(tickers["features"]).T
    )
    scores = preferences + tickers["popularity"].to_numpy()
    for account_scores, held_items in zip(scores, accounts["held"]):
        account_scores[held_items - tickers["item"].iloc[0]] = -np.inf
    top_indices = np.argsort(-scores, axis=1, kind="stable")[:, :k]
    candidates = pd.DataFrame(
        {
            "user_id": accounts["user_id"].to_numpy().repeat(top_indices.shape[1]),
            "ticker": tickers["ticker"].to_numpy()[top_indices.ravel()],
            "score": np.take_along_axis(scores, top_indices, axis=1).ravel(),
        }
    )
    return candidates[np.isfinite(candidates["score"])]


def _score_candidates(history: DataFrame, k: int) -> DataFrame:
    accounts = _index_keys(history, "user_id", "user")
    tickers = _index_keys(history, "ticker", "item")
    indexed = skew_aware_join(
        skew_aware_join(history, accounts, ["user_id"]), tickers, ["ticker"]
    )
    ratings = materialize_as_parquet(
        indexed.select("user", "item", F.col("trades").alias("rating"))
    )
    als = ALS(rank=LATENT_FACTORS, regParam=0.1, implicitPrefs=True, seed=0)
    model = als.setNumBlocks(ratings.count() // _HOLDINGS_PER_BLOCK + 2).fit(ratings)

    account_count = accounts.count()
    ticker_count = tickers.count()
    held_items = ratings.groupBy("user").agg(F.collect_list("item").alias("held"))
    held_in_tile = F.filter(
        "held", lambda item: F.floor(item / TILE_SIZE) == F.col("column")
    )

    def assign_tiles(
        df: DataFrame, index_col: str, axis: str, other_axis: str, other_count: int
    ) -> DataFrame:
        tile_ids = F.sequence(
            F.lit(0), F.lit((other_count - 1) // TILE_SIZE).cast("bigint")
        )
        tiled_df = df.withColumn(axis, F.floor(F.col(index_col) / TILE_SIZE))
        return tiled_df.withColumn(other_axis, F.explode(tile_ids))

    accounts = accounts.join(model.userFactors.toDF("user", "features"), "user").join(
        held_items, "user"
    )
    tickers = tickers.join(model.itemFactors.toDF("item", "features"), "item")
    tickers = tickers.withColumn("popularity", F.col("count") / account_count)
    return (
        assign_tiles(accounts, "user", "row", "column", ticker_count)
        .withColumn("held", held_in_tile)
        .groupBy("row", "column")
        .cogroup(
            assign_tiles(tickers, "item", "column", "row", account_count).groupBy(
                "row", "column"
            )
        )
        .applyInPandas(lambda left, right: _top_k_in_tile(left, right, k), _SCORES)
    )


def recommend(history: DataFrame, k: int = 5) -> DataFrame:
    """Return each account's exact top ``k`` new tickers from ``(user_id, ticker, trades)`` rows."""
    if history.isEmpty():
        scores = history.sparkSession.createDataFrame([], _SCORES)
    else:
        scores = _score_candidates(history, k)
    recommendations = top_k(scores, ["user_id"], [F.desc("score"), "ticker"], k)
    return recommendations.select("user_id", "place", "ticker", "score")


def backtest_recommendations(
    trades: DataFrame, companies: DataFrame, training_end: datetime = TRAINING_END
) -> DataFrame:
    """Recommend from trades before ``training_end``; ``hit`` flags those traded from then on."""
    is_training = F.col("timestamp") < timestamp_ntz_literal(training_end)
    trade_counts = trades.groupBy(*_HOLDING_KEY).agg(
        F.count_if(is_training).alias("trades"), F.bool_or(~is_training).alias("hit")
    )
    holdings = materialize_as_parquet(registered(trade_counts, companies))
    holdout_df = holdings.where(F.col("trades") == 0).drop("trades")
    recommendations = recommend(holdings.where(F.col("trades") > 0))
    return recommendations.join(holdout_df, _HOLDING_KEY, "left").select(
        *recommendations.columns, F.col("hit").isNotNull().alias("hit")
    )


def ticker_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend five new tickers to each account and flag those it later traded.

    The model is trained only on trades before `TRAINING_END`, so the hit rate is out-of-sample.
    """
    orders, companies = read_tables(spark, data_dir, "order_docs", "company_info")
    return backtest_recommendations(account_trades(orders), companies)
