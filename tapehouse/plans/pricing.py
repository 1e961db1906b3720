"""Order pricing: the index implied by the price feed, and market data lookups at trade time."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tapehouse.functions.money import (
    CENTS_TYPE,
    cast_decimals_to_doubles,
    exact_price,
    is_finite,
    rounded_ratio,
)
from tapehouse.functions.times import HOUR, hour_start
from tapehouse.market.orders import (
    PRICED_FIELDS,
    is_trade,
    timed_orders,
    explode_lines,
    select_line_fields,
    with_order_time,
)
from tapehouse.market.prices import INDEX_MULTIPLIER, quotes
from tapehouse.operators.joins import asof_join, skew_aware_join
from tapehouse.sinks.csv_files import write_csv_folder
from tapehouse.sources.tables import read_table, read_tables
from tapehouse.workspace import checkpoint_dataframe, resolve_output_dir


def index_from_prices(prices: DataFrame) -> DataFrame:
    """Return ten times the mean finite price, rounded to cents, and the count per timestamp."""
    price_count = F.count_if(is_finite("price"))
    # Round the mean to three decimals so that multiplying by ten gives cent precision.
    index_value = (
        rounded_ratio(F.sum(exact_price("price")), price_count, 3) * INDEX_MULTIPLIER
    ).cast(CENTS_TYPE)
    by_timestamp = prices.filter(F.col("timestamp").isNotNull()).groupBy("timestamp")
    return by_timestamp.agg(
        index_value.alias("index_value"), price_count.alias("price_count")
    )


def equal_weighted_index(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Compute the equal-weighted index from the price feed and write it as CSV.

    This is the level the published index should match: ten times the mean price per timestamp.
    """
    index = checkpoint_dataframe(
        index_from_prices(read_table(spark, data_dir, "stock_prices"))
    )
    # Cast to string so fractional seconds are written only when nonzero.
    csv_rows = index.select(F.col("timestamp").cast("string"), "index_value")
    write_csv_folder(
        csv_rows, resolve_output_dir(spark, out_dir), "equal_weighted_index"
    )
    return cast_decimals_to_doubles(index)


def with_feed_prices(orders: DataFrame, prices: DataFrame) -> DataFrame:
    """Left join each order line to the quote timestamped at the start of its hour."""
    orders_with_hour = with_order_time(orders).withColumn(
        "datetime", hour_start("timestamp")
    )
    hourly_quotes = quotes(prices.filter(F.col("timestamp") == hour_start("timestamp")))
    feed_prices = hourly_quotes.withColumnsRenamed(
        {"timestamp": "datetime", "price": "feed_price"}
    )
    priced_lines = skew_aware_join(
        explode_lines(orders_with_hour, PRICED_FIELDS),
        feed_prices,
        ["ticker", "datetime"],
        "left",
    )
    feed_value = (F.col("shares") * F.col("feed_price")).alias("feed_value")
    return priced_lines.select(
        "doc_id", "line_no", "datetime", *PRICED_FIELDS, "feed_price", feed_value
    )


def trade_price_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each order line with its ticker's hourly feed price and its value at that price.

    Lines are never dropped or duplicated. Both columns are null if there is no quote on the hour.
    """
    return with_feed_prices(*read_tables(spark, data_dir, "order_docs", "stock_prices"))


def with_index_levels(
    orders: DataFrame, index: DataFrame, max_age: int = HOUR
) -> DataFrame:
    """Join each trade to the latest tick at or before it, if at most ``max_age`` seconds old.

    All lines of an order share its timestamp, so the as-of join runs before they are exploded.
    """
    ticks = cast_decimals_to_doubles(index.dropna()).withColumnRenamed(
        "timestamp", "index_time"
    )
    timestamped_orders = timed_orders(select_line_fields(orders, PRICED_FIELDS))
    orders_with_index = asof_join(
        timestamped_orders, ticks, [], "timestamp", "index_time", max_age
    )
    trades = explode_lines(orders_with_index).filter(is_trade())
    return trades.select(
        "doc_id", "line_no", "ticker", "timestamp", "index_time", "index_value"
    )


def trade_index_asof(
    spark: SparkSession, data_dir: str, max_age: int = HOUR
) -> DataFrame:
    """Enrich each trade with the latest index tick at or before it, unless that tick is stale.

    This gives the point-in-time index level, whereas silver only has the hourly mean.
    """
    orders, index = read_tables(spark, data_dir, "order_docs", "market_index")
    return with_index_levels(orders, index, max_age)
