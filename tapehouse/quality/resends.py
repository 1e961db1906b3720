"""Track changes between resends of an order. The reports count every resend as a new order."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tapehouse.functions.times import seconds_between
from tapehouse.market.orders import order_volume
from tapehouse.operators.joins import skew_aware_join
from tapehouse.operators.series import apply_row_window
from tapehouse.sources.tables import read_table

_CHANGE_FLAGS = {
    "timestamp": "time_changed",
    "user_id": "account_changed",
    "transactions": "lines_changed",
}


def build_resend_log(orders: DataFrame) -> DataFrame:
    """Compare each document with the previous one received for the same ``transaction_id``.

    Resends are rare, so filter to resent orders before the window sort.
    """
    resent_ids = orders.groupBy("transaction_id").count().filter(F.col("count") > 1)
    version = F.struct(
        "doc_id", "received_at", order_volume().alias("volume"), *_CHANGE_FLAGS
    )
    with_previous = apply_row_window(
        skew_aware_join(orders, resent_ids, ["transaction_id"], "left_semi"),
        ["transaction_id"],
        ["received_at", "doc_id"],
        lambda window: {"previous": F.lag(version).over(window)},
        before=1,
    )
    previous = F.col("previous")
    return with_previous.filter(previous.isNotNull()).select(
        "doc_id",
        "transaction_id",
        previous["doc_id"].alias("previous_doc_id"),
        seconds_between(previous["received_at"], "received_at").alias("seconds_later"),
        *(
            (~previous[name].eqNullSafe(F.col(name))).alias(flag)
            for name, flag in _CHANGE_FLAGS.items()
        ),
        (order_volume() - previous["volume"]).alias("volume_change"),
    )


def order_resend_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every order resend with the time since the previous version and the changed fields.

    A row with no changes is an exact duplicate.
    """
    return build_resend_log(read_table(spark, data_dir, "order_docs"))
