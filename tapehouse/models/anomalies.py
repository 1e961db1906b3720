"""Anomaly scores for orders, relative to each account's history.

Each order feature gets a *surprisal*: how much less likely it is than the account's typical
behaviour, in nats. Account profiles are leave-one-out, so an observation cannot mask its own
anomaly. They are shrunk towards a market-wide prior, which dominates when history is short.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tapehouse.functions.times import time_bucket, hour_start
from tapehouse.market.orders import is_trade, with_order_time
from tapehouse.market.prices import filter_valid_prices
from tapehouse.operators.joins import skew_aware_join
from tapehouse.operators.tiles import tile_count
from tapehouse.sources.tables import read_tables
from tapehouse.workspace import materialize_as_parquet, estimate_num_partitions

NUMERIC_FEATURES = ("size", "price_gap")
CATEGORICAL_FEATURES = ("hour", "ticker")
# Weight of the market-wide prior, as an equivalent number of account observations.
PRIOR_WEIGHT = 10
# Sizes and gaps have heavy tails, so they are scored by Student's t with few degrees of freedom.
_DEGREES_OF_FREEDOM = 4
_MIN_VARIANCE = 1e-8
# High-volume accounts are salted into buckets of about this many order lines.
LINES_PER_PART = 50_000
_SALTED_KEY = ["account", "part"]


def _extract_line_features(orders: DataFrame, prices: DataFrame) -> DataFrame:
    """Extract features for each order line, null where unavailable. Every order is retained."""
    hourly_prices = (
        filter_valid_prices(prices)
        .groupBy("ticker", time_bucket("timestamp").alias("datetime"))
        .agg(F.avg(F.log("price")).alias("log_going_price"))
    )
    lines = (
        with_order_time(orders)
        .withColumn("datetime", hour_start("timestamp"))
        .select("*", F.posexplode_outer("transactions").alias("position", "line"))
        .select("doc_id", "user_id", "datetime", "position", "line.*")
    )
    is_valid_trade = is_trade() & F.col("datetime").isNotNull()
    price_gap = F.abs(F.log("price") - F.col("log_going_price"))
    return skew_aware_join(lines, hourly_prices, ["ticker", "datetime"], "left").select(
        "doc_id",
        "user_id",
        F.coalesce(F.col("position") == 0, F.lit(True)).alias("opens_order"),
        F.hour("datetime").alias("hour"),
        F.when(is_valid_trade, F.col("ticker")).alias("ticker"),
        F.when(is_valid_trade, F.log("shares") + F.log("price")).alias("size"),
        F.when(is_valid_trade, price_gap).alias("price_gap"),
    )


def _moments(amount: str) -> Column:
    """Return an aggregate for the count, sum and sum of squares of the column named ``amount``."""
    value = F.col(amount)
    return F.struct(
        F.count(value).alias("seen"),
        F.sum(value).alias("sum"),
        F.sum(value**2).alias("squares"),
    ).alias(f"{amount}_moments")


def _numeric_surprisal(amount: str, profiles: DataFrame) -> Column:
    """Return the surprisal of a numeric feature. Each row must include its account's `_moments`."""
    value = F.col(amount)
    account_moments = F.col(f"{amount}_moments")

    def smooth_moment(moment: str, held_out: Column) -> Column:
        prior = profiles.agg(
            F.sum(account_moments[moment]) / F.sum(account_moments["seen"])
        ).scalar()
        total_weight = account_moments["seen"] - 1 + PRIOR_WEIGHT
        return (
            account_moments[moment] - held_out + prior * PRIOR_WEIGHT
        ) / total_weight

    mean = smooth_moment("sum", value)
    variance = F.greatest(
        smooth_moment("squares", value**2) - mean**2, F.lit(_MIN_VARIANCE)
    )
    scaled_squared_error = (value - mean) ** 2 / (variance * _DEGREES_OF_FREEDOM)
    return F.log1p(scaled_squared_error) * ((_DEGREES_OF_FREEDOM + 1) / 2)


def _categorical_surprisals(df: DataFrame, feature: str) -> DataFrame:
    """Compute each feature value's surprisal per account, in excess of the account's entropy.

    The result has a row for every salt bucket (``part``) of the account in which the value occurs.
    """
    salted_counts = (
        df.dropna(subset=feature)
        .groupBy(*_SALTED_KEY, feature)
        .agg(F.count("*").alias("in_part"))
    )
    account_value_count = F.sum("in_part").over(Window.partitionBy("account", feature))
    counts = materialize_as_parquet(
        salted_counts.withColumn("count", account_value_count)
    )
    total_count = counts.agg(F.sum("in_part")).scalar()
    market_counts = materialize_as_parquet(
        counts.groupBy(feature).agg(F.sum("in_part").alias("in_market"))
    )
    weighted_log_sum = F.sum(F.col("in_part") * F.log("count")).alias("focus")
    account_stats = counts.groupBy("account").agg(
        F.sum("in_part").alias("seen"), weighted_log_sum
    )
    prior = F.col("in_market") / total_count * PRIOR_WEIGHT
    probability = (F.col("count") - 1 + prior) / (F.col("seen") - 1 + PRIOR_WEIGHT)
    entropy = F.log("seen") - F.col("focus") / F.col("seen")
    surprisal = F.greatest(-F.log(probability) - entropy, F.lit(0.0)).alias(
        f"{feature}_surprise"
    )
    joined = skew_aware_join(
        skew_aware_join(counts, market_counts, [feature]), account_stats, ["account"]
    )
    return joined.select(*_SALTED_KEY, feature, surprisal)


def _with_salt(lines: DataFrame, profiles: DataFrame) -> DataFrame:
    """Add the salt column ``part`` to split skewed accounts, keeping an order's lines together."""
    skewed_accounts = materialize_as_parquet(
        profiles.filter(F.col("parts") > 1).select("account", "parts")
    )
    salt = F.coalesce(F.pmod(F.hash("doc_id"), F.col("parts")), F.lit(0))
    return (
        lines.join(skewed_accounts, "account", "left")
        .withColumn("part", salt)
        .drop("parts")
    )


def _with_categorical_surprisals(lines: DataFrame, num_partitions: int) -> DataFrame:
    """Add categorical surprisals with a union and one shuffle; a join per feature would need two."""
    combined = lines
    for df, feature in ((lines.filter("opens_order"), "hour"), (lines, "ticker")):
        combined = combined.unionByName(
            _categorical_surprisals(df, feature), allowMissingColumns=True
        )
    surprisal_cols = {
        f"{feature}_surprise": F.max(f"{feature}_surprise").over(
            Window.partitionBy(*_SALTED_KEY, feature)
        )
        for feature in CATEGORICAL_FEATURES
    }
    is_line = F.col("opens_order").isNotNull()
    return (
        combined.repartition(num_partitions, *_SALTED_KEY)
        .withColumns(surprisal_cols)
        .filter(is_line)
    )


def score_orders(orders: DataFrame, prices: DataFrame) -> DataFrame:
    """Return each order's maximum surprisal per feature, their sum, and the main ``reason``.

    The price gap is measured against the feed prices in the order's hour. A surprisal is null when
    a required input is missing, such as a valid timestamp or a feed price. Orders without a
    ``user_id`` are treated as one account.
    """
    lines = materialize_as_parquet(_extract_line_features(orders, prices))
    lines = lines.withColumn("account", F.coalesce("user_id", F.lit("")))
    num_salts = tile_count(F.count("*"), LINES_PER_PART).alias("parts")
    profiles = materialize_as_parquet(
        lines.groupBy("account").agg(*map(_moments, NUMERIC_FEATURES), num_salts)
    )
    salted_profiles = profiles.withColumn(
        "part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1))
    )
    num_partitions = estimate_num_partitions(orders.sparkSession, lines.count())
    scored = _with_categorical_surprisals(_with_salt(lines, profiles), num_partitions)
    scored = scored.join(salted_profiles, _SALTED_KEY, "left").withColumns(
        {
            f"{feature}_surprise": _numeric_surprisal(feature, profiles)
            for feature in NUMERIC_FEATURES
        }
    )

    surprisal_cols = {
        feature: f"{feature}_surprise"
        for feature in (*NUMERIC_FEATURES, *CATEGORICAL_FEATURES)
    }
    max_per_feature = (F.max(name).alias(name) for name in surprisal_cols.values())
    top_surprisal = F.nullif(F.greatest(*surprisal_cols.values()), F.lit(0.0))
    reasons = (
        F.when(F.col(name) == top_surprisal, feature)
        for feature, name in surprisal_cols.items()
    )
    return (
        scored.groupBy(*_SALTED_KEY, "doc_id", "user_id")
        .agg(*max_per_feature)
        .drop(*_SALTED_KEY)
        .withColumn(
            "score",
            sum(F.coalesce(name, F.lit(0.0)) for name in surprisal_cols.values()),
        )
        .withColumn("reason", F.coalesce(*reasons))
    )


def order_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score how far each order's size, hour, tickers and prices deviate from its account profile.

    Sort by ``score`` to prioritise orders for review; ``reason`` names the most anomalous feature.
    """
    return score_orders(*read_tables(spark, data_dir, "order_docs", "stock_prices"))
