"""Reconcile broker-reported trades against the order store."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tapehouse.market.orders import LINE_FIELDS
from tapehouse.operators.joins import skew_aware_join
from tapehouse.plans.orders import get_latest_versions
from tapehouse.sources.tables import read_tables


def reconcile(broker_lines: DataFrame, orders: DataFrame) -> DataFrame:
    """Compare each reported order with its latest stored version, as multisets of lines.

    Equal lines are counted on each side rather than joined, so nulls match and there is no fan-out.
    """
    reported_lines = broker_lines.filter(F.col("transaction_id").isNotNull()).distinct()
    reported_ids = broker_lines.select("transaction_id").distinct()
    matching_orders = skew_aware_join(
        orders, reported_ids, ["transaction_id"], "left_semi"
    )
    stored_lines = (
        get_latest_versions(matching_orders)
        .select(
            "transaction_id",
            F.posexplode_outer("transactions").alias("stored_at", "line"),
        )
        .select("transaction_id", "line.*", "stored_at", F.lit(True).alias("is_stored"))
    )
    line_counts = (
        reported_lines.unionByName(stored_lines, allowMissingColumns=True)
        .groupBy("transaction_id", *LINE_FIELDS)
        .agg(
            F.count_if(F.col("is_stored").isNull()).alias("at_broker"),
            F.count("stored_at").alias("in_store"),
            F.bool_or("is_stored").alias("is_stored"),
        )
    )
    matched_count = F.least("at_broker", "in_store")
    order_totals = line_counts.groupBy("transaction_id").agg(
        F.bool_or("is_stored").alias("is_stored"),
        F.sum(matched_count).alias("matched_lines"),
        F.sum(F.col("at_broker") - matched_count).alias("broker_only"),
        F.sum(F.col("in_store") - matched_count).alias("store_only"),
    )
    status = (
        F.when(F.col("is_stored").isNull(), "missing")
        .when(F.col("broker_only") + F.col("store_only") == 0, "matched")
        .otherwise("differs")
    )
    return order_totals.select(
        "transaction_id",
        status.alias("status"),
        "matched_lines",
        "broker_only",
        "store_only",
    )


def broker_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each broker-reported order matches, differs from or is missing from the store.

    ``broker_only`` and ``store_only`` count the unmatched lines that the back office must resolve.
    """
    return reconcile(*read_tables(spark, data_dir, "broker_lines", "order_docs"))
