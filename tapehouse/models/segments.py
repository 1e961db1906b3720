"""Segment accounts by trading behaviour."""

from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tapehouse.market.orders import account_trades, is_buy
from tapehouse.sources.tables import read_table
from tapehouse.workspace import checkpoint_dataframe, run_concurrently

FEATURE_COLUMNS = ("log_trades", "log_value", "buy_share")
# A feature with a standard deviation this small is constant up to floating-point error.
_MIN_STDDEV = 1e-12


def build_trading_features(trades: DataFrame) -> DataFrame:
    """Compute each account's log trade count, log mean trade value and fraction of buys."""
    return trades.groupBy("user_id").agg(
        F.log(F.count("*")).alias("log_trades"),
        F.log(F.avg(F.col("shares") * F.col("price"))).alias("log_value"),
        F.avg(is_buy().cast("double")).alias("buy_share"),
    )


def _standardise(feature_col: str, mean: float, stddev: float) -> Column:
    return (F.col(feature_col) - mean) / stddev if stddev > _MIN_STDDEV else F.lit(0.0)


def segment_accounts(
    trades: DataFrame, num_segments: int = 4, num_runs: int = 3
) -> DataFrame:
    """Cluster accounts with k-means on the standardised output of `build_trading_features`.

    K-means can converge to a poor local optimum, so the lowest-cost of several seeded runs is used.
    """
    features_df = checkpoint_dataframe(build_trading_features(trades))
    stat_exprs = (F.struct(F.avg(name), F.stddev_pop(name)) for name in FEATURE_COLUMNS)
    account_count, *feature_stats = features_df.agg(F.count("*"), *stat_exprs).first()
    if account_count < 2:
        return features_df.withColumn("segment", F.lit(0))
    z_scores = F.array(
        *(
            _standardise(name, *stats)
            for name, stats in zip(FEATURE_COLUMNS, feature_stats)
        )
    )
    scaled_df = features_df.withColumn("features", array_to_vector(z_scores))
    estimators = (
        KMeans(k=num_segments, seed=seed, maxIter=50, tol=0.01, predictionCol="segment")
        for seed in range(num_runs)
    )
    models = run_concurrently(
        trades.sparkSession, (partial(kmeans.fit, scaled_df) for kmeans in estimators)
    )
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    return best_model.transform(scaled_df).drop("features")


def trader_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster accounts into four segments by trade frequency, size and side.

    Segment IDs are arbitrary; interpret a segment by its mean feature values.
    """
    return segment_accounts(account_trades(read_table(spark, data_dir, "order_docs")))
