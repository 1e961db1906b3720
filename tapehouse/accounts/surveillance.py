"""Wash trading detection: single-account round trips and multi-account trading rings."""

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from tapehouse.functions.times import MINUTE, to_seconds_since_origin
from tapehouse.market.orders import account_trades, is_buy
from tapehouse.operators.blocks import apply_blocked_window
from tapehouse.operators.graph import connected_components
from tapehouse.operators.joins import skew_aware_join
from tapehouse.operators.tiles import tiled_join
from tapehouse.sources.tables import read_table
from tapehouse.workspace import checkpoint_dataframe, materialize_as_parquet

# A buy and a sell that match on all these columns are treated as two sides of the same trade.
_TRADE_MATCH_KEYS = ["timestamp", "ticker", "shares", "price"]


def find_round_trip_sells(
    trades: DataFrame, window_seconds: int = 5 * MINUTE
) -> DataFrame:
    """Return sells within ``window_seconds`` of a buy with the same account, ticker and quantity.

    Buys are counted with a window over per-second aggregates, avoiding a pairwise buy-sell join.
    """
    keys = ["user_id", "ticker", "shares"]
    trades_with_seconds = trades.withColumn(
        "second", to_seconds_since_origin("timestamp")
    )
    activity_per_second = trades_with_seconds.groupBy(*keys, "second").agg(
        F.count_if(is_buy()).alias("buys"), F.bool_or(~is_buy()).alias("has_sell")
    )

    def compute_nearby_buy_stats(window: WindowSpec) -> dict[str, Column]:
        second = F.col("second")
        buy_second = F.when(F.col("buys") > 0, second)
        last_buy = F.max(buy_second).over(
            window.rowsBetween(Window.unboundedPreceding, 0)
        )
        next_buy = F.min(buy_second).over(window.rangeBetween(0, window_seconds))
        return {
            "mirror_count": F.sum("buys").over(
                window.rangeBetween(-window_seconds, window_seconds)
            ),
            "nearest_seconds": F.least(second - last_buy, next_buy - second),
        }

    matched_seconds = apply_blocked_window(
        activity_per_second,
        keys,
        "second",
        compute_nearby_buy_stats,
        before=window_seconds,
        after=window_seconds,
    ).filter(F.col("has_sell") & (F.col("mirror_count") > 0))
    sells = skew_aware_join(
        trades_with_seconds.filter(~is_buy()), matched_seconds, [*keys, "second"]
    )
    return sells.select("doc_id", "line_no", *keys, "mirror_count", "nearest_seconds")


def round_trip_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag sells that the same account offsets with an equal buy within five minutes.

    These round trips inflate reported volume without changing the net position.
    """
    return find_round_trip_sells(
        account_trades(read_table(spark, data_dir, "order_docs"))
    )


def _get_matched_trade_sides(trades: DataFrame) -> DataFrame:
    """Return distinct (account, side) rows per two-sided match key, with their count as ``crowd``."""
    has_both_sides = F.bool_or(is_buy()) & F.bool_or(~is_buy())
    match_groups = trades.groupBy(*_TRADE_MATCH_KEYS).agg(
        has_both_sides.alias("is_contested")
    )
    matched_trades = skew_aware_join(
        trades,
        materialize_as_parquet(match_groups.filter("is_contested")),
        _TRADE_MATCH_KEYS,
        "left_semi",
    )
    sides = matched_trades.select(
        *_TRADE_MATCH_KEYS, "user_id", is_buy().alias("buys")
    ).distinct()
    return skew_aware_join(
        sides,
        sides.groupBy(*_TRADE_MATCH_KEYS).agg(F.count("*").alias("crowd")),
        _TRADE_MATCH_KEYS,
    )


def build_cross_trade_edges(trades: DataFrame) -> DataFrame:
    """Build ``(node, neighbour)`` edges between accounts on opposite sides of matching trades.

    An edge requires matches at two or more distinct timestamps. Each account can therefore defer
    the timestamp of its largest match group, and candidate generation skips matches deferred by
    both accounts. This avoids a join explosion on hot keys from bursts of identical orders.
    Deferred matches are checked only for pairs that also matched at another timestamp.
    """
    sides = materialize_as_parquet(_get_matched_trade_sides(trades))
    largest_groups = sides.groupBy("user_id").agg(
        F.max(F.struct("crowd", "timestamp")).alias("busiest")
    )
    sides = skew_aware_join(sides, largest_groups, ["user_id"]).select(
        *sides.columns,
        (F.col("timestamp") == F.col("busiest.timestamp")).alias("defers")
    )
    is_deferred = F.col("defers")
    counterparties = sides.select(
        *_TRADE_MATCH_KEYS,
        "crowd",
        (~F.col("buys")).alias("buys"),
        F.col("user_id").alias("partner"),
        is_deferred
    )
    pair_keys = ("user_id", "partner")
    candidate_pairs = checkpoint_dataframe(
        tiled_join(
            sides.filter(~is_deferred),
            counterparties.drop("defers"),
            [*_TRADE_MATCH_KEYS, "buys"],
            "crowd",
        )
        .filter(F.col("user_id") != F.col("partner"))
        .groupBy(
            F.least(*pair_keys).alias("user_id"),
            F.greatest(*pair_keys).alias("partner"),
        )
        .agg(
            F.min("timestamp").alias("first_met"), F.max("timestamp").alias("last_met")
        )
    )
    has_repeat_match = F.col("first_met") < F.col("last_met")
    deferred_candidates = skew_aware_join(
        candidate_pairs.filter(~has_repeat_match),
        sides.filter(is_deferred),
        ["user_id"],
    )
    deferred_matches = skew_aware_join(
        deferred_candidates.filter(F.col("timestamp") != F.col("first_met")),
        counterparties.filter(is_deferred),
        [*_TRADE_MATCH_KEYS, "buys", "partner"],
        "left_semi",
    )
    edges = (
        candidate_pairs.filter(has_repeat_match)
        .select(*pair_keys)
        .union(deferred_matches.select(*pair_keys).distinct())
    )
    return edges.toDF("node", "neighbour")


def find_trading_rings(trades: DataFrame) -> DataFrame:
    """Return each linked account's ring (connected component), ring size and counterparty count."""
    edges = checkpoint_dataframe(build_cross_trade_edges(trades))
    members = connected_components(edges).toDF("user_id", "ring_id")
    ring_sizes = members.groupBy("ring_id").agg(F.count("*").alias("ring_size"))
    endpoints = edges.select(F.explode(F.array("node", "neighbour")).alias("user_id"))
    degrees = endpoints.groupBy("user_id").agg(F.count("*").alias("partners"))
    enriched_members = skew_aware_join(
        members.join(degrees, "user_id"), ring_sizes, ["ring_id"]
    )
    return enriched_members.select("user_id", "ring_id", "ring_size", "partners")


def matched_trade_rings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find rings of accounts that repeatedly take opposite sides of identical trades.

    These trades create artificial activity in a ticker. A ring's ID is its lowest account ID.
    """
    return find_trading_rings(account_trades(read_table(spark, data_dir, "order_docs")))
