"""Forecast each ticker's hourly volume one traded hour ahead."""

from datetime import datetime

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tapehouse.analytics.volume import aggregate_hourly_volumes
from tapehouse.functions.times import timestamp_ntz_literal
from tapehouse.market.calendar import FIRST_HOUR, LAST_HOUR
from tapehouse.market.orders import trades
from tapehouse.models import TRAINING_END
from tapehouse.sources.tables import read_table
from tapehouse.workspace import materialize_as_parquet

# Lookback windows in traded hours: about an hour, a day and a week.
LOOKBACKS = (1, 8, 40)
_RIDGE_PENALTY = 1e-4


def _with_lookback_means(volumes: DataFrame, is_training: Column) -> DataFrame:
    """Add each ticker's mean log volume over the training set and over each preceding lookback."""
    ticker_window = Window.partitionBy("ticker")
    ordered_window = ticker_window.orderBy("datetime")
    rolling_means = {
        f"recent_{hours}": F.avg("log_volume").over(
            ordered_window.rowsBetween(-hours, -1)
        )
        for hours in LOOKBACKS
    }
    baseline = F.avg(F.when(is_training, F.col("log_volume"))).over(ticker_window)
    log_volumes = volumes.select(
        "ticker", "datetime", F.log("volume").alias("log_volume")
    )
    return log_volumes.withColumns({**rolling_means, "baseline": baseline})


def _build_features() -> Column:
    """Build features with hour-baseline interactions, as the hour matters more for busy tickers."""
    baseline = F.col("baseline")
    hour_flags = [
        (F.hour("datetime") == h).cast("double")
        for h in range(FIRST_HOUR, LAST_HOUR + 1)
    ]
    deviations = [
        F.coalesce(F.col(f"recent_{n}") - baseline, F.lit(0.0)) for n in LOOKBACKS
    ]
    return array_to_vector(
        F.array(baseline, *deviations, *hour_flags, *(h * baseline for h in hour_flags))
    )


def forecast_volumes(
    trades_df: DataFrame, training_end: datetime = TRAINING_END
) -> DataFrame:
    """Fit one ridge regression on the hours before ``training_end`` and forecast the rest.

    The target is the deviation of log volume from ``baseline``, the ticker's training mean.
    Tickers not seen in training use the global mean as their baseline.
    """
    is_training = F.col("datetime") < timestamp_ntz_literal(training_end)
    hourly_df = materialize_as_parquet(
        _with_lookback_means(aggregate_hourly_volumes(trades_df), is_training)
    )
    label = F.col("log_volume") - F.col("baseline")
    global_mean, label_variance = (
        hourly_df.filter(is_training).agg(F.avg("log_volume"), F.var_pop(label)).first()
    )
    features_df = hourly_df.fillna({"baseline": global_mean or 0.0}).withColumn(
        "features", _build_features()
    )
    if label_variance:
        regression = LinearRegression(solver="normal", regParam=_RIDGE_PENALTY)
        model = regression.fit(
            features_df.filter(is_training).withColumn("label", label)
        )
        scored_df = model.transform(features_df.filter(~is_training))
    else:
        scored_df = features_df.filter(~is_training).withColumn(
            "prediction", F.lit(0.0)
        )
    predicted = (F.col("baseline") + F.col("prediction")).alias("predicted")
    return scored_df.select("ticker", "datetime", "log_volume", "baseline", predicted)


def forecast_errors(forecast: DataFrame) -> DataFrame:
    """Return one row with the RMSE of the forecast and of the baseline."""
    rmse_exprs = (
        F.sqrt(F.avg((F.col(name) - F.col("log_volume")) ** 2)).alias(f"{name}_rmse")
        for name in ("predicted", "baseline")
    )
    return forecast.agg(F.count("*").alias("hours"), *rmse_exprs)


def hourly_volume_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each ticker's hourly log volume on held-out hours and print the error metrics.

    The model is trained on the hours before `TRAINING_END`. Each forecast uses only earlier hours.
    """
    forecast = forecast_volumes(trades(read_table(spark, data_dir, "order_docs")))
    forecast_errors(forecast).show()
    return forecast
