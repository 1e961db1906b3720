"""Market basket analysis of co-traded tickers. A basket is the set of tickers in an order."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tapehouse.market.listings import registered
from tapehouse.operators.joins import skew_aware_join
from tapehouse.operators.ranking import top_k
from tapehouse.operators.tiles import tiled_join
from tapehouse.sources.tables import read_tables
from tapehouse.workspace import materialize_as_parquet

# Baskets up to this size are expanded within their partition; larger ones use a distributed join.
MAX_SMALL_BASKET_SIZE = 32

_PAIR_KEYS = ["ticker_a", "ticker_b"]


def _deduplicate_baskets(orders: DataFrame) -> DataFrame:
    tickers = F.sort_array(F.array_distinct(F.array_compact("transactions.ticker")))
    return (
        orders.groupBy(tickers.alias("tickers"))
        .agg(F.min("doc_id").alias("basket"), F.count("*").alias("copies"))
        .withColumn("size", F.array_size("tickers"))
    )


def _generate_small_basket_pairs(baskets: DataFrame) -> DataFrame:
    remaining_tickers = F.slice("tickers", F.col("position") + 2, F.col("size"))
    return (
        baskets.filter(F.col("size").between(2, MAX_SMALL_BASKET_SIZE))
        .select("*", F.posexplode("tickers").alias("position", "ticker_a"))
        .select("ticker_a", F.explode(remaining_tickers).alias("ticker_b"), "copies")
    )


def _select_deferred_baskets(
    basket_items: DataFrame, min_support_count: int
) -> DataFrame:
    """Select each ticker's largest baskets, totalling fewer than ``min_support_count`` orders."""
    largest_baskets = top_k(
        basket_items, ["ticker"], [F.desc("size"), "basket"], min_support_count - 1
    )
    cumulative_orders = F.sum("copies").over(
        Window.partitionBy("ticker").orderBy("place")
    )
    return (
        largest_baskets.withColumn("orders_so_far", cumulative_orders)
        .filter(F.col("orders_so_far") < min_support_count)
        .groupBy("ticker")
        .agg(F.collect_list(F.struct("basket", "copies")).alias("deferred"))
    )


def _generate_large_basket_pairs(
    basket_items: DataFrame, deferred_baskets: DataFrame
) -> DataFrame:
    """Generate pairs from large baskets, skipping those where both tickers defer the basket."""
    is_deferred = F.coalesce(
        F.array_contains("deferred.basket", F.col("basket")), F.lit(False)
    )
    flagged_items = skew_aware_join(
        basket_items, deferred_baskets, ["ticker"], "left"
    ).select("basket", "size", "copies", "ticker", is_deferred.alias("defers"))
    non_deferred_items = flagged_items.filter(~F.col("defers")).drop("defers")
    partner_items = flagged_items.select(
        "basket", "size", F.col("ticker").alias("partner"), "defers"
    )
    return (
        tiled_join(non_deferred_items, partner_items, ["basket"], "size")
        .filter(F.col("defers") | (F.col("ticker") < F.col("partner")))
        .select(
            F.least("ticker", "partner").alias("ticker_a"),
            F.greatest("ticker", "partner").alias("ticker_b"),
            "copies",
        )
    )


def find_frequent_pairs(
    orders: DataFrame, companies: DataFrame, min_support_count: int = 3
) -> DataFrame:
    """Compute exact co-occurrence counts and lift for frequent pairs of registered tickers.

    A pair is frequent if it appears in at least ``min_support_count`` orders. Identical baskets are
    deduplicated and weighted by order count. Each ticker defers its largest baskets as long as they
    cannot reach minimum support on their own. This avoids exploding oversized baskets into pairs;
    their counts are added afterwards, only to candidate pairs found in other baskets.
    """
    baskets = materialize_as_parquet(_deduplicate_baskets(orders))
    basket_items = registered(
        baskets.select(
            "basket", "size", "copies", F.explode("tickers").alias("ticker")
        ),
        companies,
    )
    large_basket_items = basket_items.filter(F.col("size") > MAX_SMALL_BASKET_SIZE)
    frequent_tickers = materialize_as_parquet(
        basket_items.groupBy("ticker")
        .agg(F.sum("copies").alias("count"))
        .filter(F.col("count") >= min_support_count)
        .join(
            _select_deferred_baskets(large_basket_items, min_support_count),
            "ticker",
            "left",
        )
    )
    frequent_large_basket_items = skew_aware_join(
        large_basket_items, frequent_tickers, ["ticker"], "left_semi"
    )
    pairs = (
        _generate_small_basket_pairs(baskets)
        .unionByName(
            _generate_large_basket_pairs(frequent_large_basket_items, frequent_tickers)
        )
        .groupBy(*_PAIR_KEYS)
        .agg(F.sum("copies").alias("seen"))
    )
    for side in "ab":
        ticker_stats = frequent_tickers.toDF(
            *(f"{name}_{side}" for name in frequent_tickers.columns)
        )
        pairs = skew_aware_join(pairs, ticker_stats, [f"ticker_{side}"])

    deferred_counts = F.array_intersect("deferred_a", "deferred_b")["copies"]
    support_count = F.coalesce(
        F.aggregate(deferred_counts, "seen", lambda acc, count: acc + count), "seen"
    )
    basket_count = (
        basket_items.select("basket", "copies").distinct().agg(F.sum("copies")).scalar()
    )
    lift = F.col("together") / F.col("count_a") * basket_count / F.col("count_b")
    return (
        pairs.withColumn("together", support_count)
        .filter(F.col("together") >= min_support_count)
        .select(*_PAIR_KEYS, "together", "count_a", "count_b", lift.alias("lift"))
    )


def co_traded_tickers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the pairs of tickers that appear together in at least three orders.

    A ``lift`` above 1 means the tickers co-occur more often than expected under independence.
    """
    return find_frequent_pairs(
        *read_tables(spark, data_dir, "order_docs", "company_info")
    )
