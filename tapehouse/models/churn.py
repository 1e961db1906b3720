"""Predict which accounts will place no orders next month.

Features are computed per account as of the start of each recent month and labelled by whether the
account ordered in that month. A logistic regression trained on these scores the current snapshot.
"""

from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tapehouse.functions.statistics import sum_or_zero
from tapehouse.functions.times import day_of
from tapehouse.market.orders import filter_account_orders
from tapehouse.models import TRAINING_END
from tapehouse.sinks.tables import write_table
from tapehouse.sources.tables import read_table
from tapehouse.workspace import (
    materialize_as_parquet,
    resolve_output_dir,
    scratch_space,
)

TRAINING_MONTHS = 3

_RECENT_DAYS = (7, 14, 30)


def _build_monthly_snapshots(orders: DataFrame, month: date) -> DataFrame:
    """Build point-in-time features and the ``churned`` label per account and month ``start``."""
    daily_counts = (
        filter_account_orders(orders)
        .groupBy("user_id", day_of("timestamp").alias("day"))
        .count()
    )
    month_starts = (
        F.add_months(F.lit(month), -offset) for offset in range(TRAINING_MONTHS + 1)
    )
    days_ago = F.datediff("start", "day")
    snapshots = (
        daily_counts.withColumn("start", F.explode(F.array(*month_starts)))
        .groupBy("user_id", "start")
        .agg(
            sum_or_zero("count", where=days_ago > 0).alias("order_count"),
            F.min(F.when(days_ago > 0, days_ago)).alias("idle_days"),
            F.max(days_ago).alias("known_days"),
            F.count_if(days_ago > 0).alias("active_days"),
            F.array(*(F.count_if(days_ago.between(1, n)) for n in _RECENT_DAYS)).alias(
                "recent"
            ),
            (~F.bool_or(F.trunc("day", "month") == F.col("start"))).alias("churned"),
        )
        .filter(F.col("order_count") > 0)
    )
    # The account's activity rate gives the expected number of active days in its idle period.
    rate = F.col("active_days") / (
        F.col("known_days") - F.col("idle_days") + _RECENT_DAYS[0]
    )
    features = [F.col("idle_days"), rate * _RECENT_DAYS[-1], rate * F.col("idle_days")]
    features += [F.col("recent")[i] for i in range(len(_RECENT_DAYS))]
    return snapshots.withColumn(
        "features", array_to_vector(F.array(*map(F.log1p, features)))
    )


def churn_risks(orders: DataFrame, month: date = TRAINING_END.date()) -> DataFrame:
    """Predict each existing account's ``risk`` of not ordering in the month starting on ``month``.

    Only the ``churned`` label depends on orders from that date onward. If the training data is
    empty or has a single class, every account gets the Laplace-smoothed historical churn rate.
    """
    snapshots = materialize_as_parquet(_build_monthly_snapshots(orders, month))
    label = F.col("churned").cast("double")
    train_df = snapshots.filter(F.col("start") < month).withColumn("label", label)
    train_count, churned_count = train_df.agg(
        F.count("*"), F.count_if("churned")
    ).first()
    current_df = snapshots.filter(F.col("start") == month)
    if 0 < churned_count < train_count:
        current_df = (
            LogisticRegression(regParam=0.002).fit(train_df).transform(current_df)
        )
        # Round so that the result does not depend on the order in which Spark sums the gradients.
        risk = F.round(vector_to_array("probability")[1], 4)
    else:
        risk = F.lit((churned_count + 1) / (train_count + 2))
    return current_df.select(
        "user_id", "order_count", "idle_days", "churned", risk.alias("risk")
    )


def churn_errors(risks: DataFrame) -> DataFrame:
    """Compute the mean squared error of the predicted risks and of the best constant baseline."""
    label = F.col("churned").cast("double")
    return risks.agg(
        F.avg((F.col("risk") - label) ** 2).alias("model_error"),
        F.var_pop(label).alias("constant_error"),
    )


def account_churn_prediction(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Predict account churn for the month after training and include the actual outcomes.

    Writes the predictions to ``churn_risks`` and the evaluation metrics to ``churn_errors``.
    """
    output_path = resolve_output_dir(spark, out_dir)
    with scratch_space(spark):
        risks = churn_risks(read_table(spark, data_dir, "order_docs"))
        saved_risks = write_table(risks, output_path, "churn_risks")
    write_table(churn_errors(saved_risks), output_path, "churn_errors")
    return saved_risks
