"""Transformations from order documents to order lines and trades.

All transformations are stateless, so they also work on streams. Strings are never trimmed or
case-folded, and resent orders are not deduplicated unless a job does so itself.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tapehouse.functions import evaluate_once
from tapehouse.functions.money import is_valid_price
from tapehouse.functions.times import parse_time

BUY, SELL = "buy", "sell"
LINE_FIELDS = ("ticker", "action", "shares", "price")
PRICED_FIELDS = ("ticker", "shares", "price")
# Sorts trades chronologically, with deterministic tie-breaking.
TRADE_SORT_KEYS = ("timestamp", "doc_id", "line_no")


def with_order_time(orders: DataFrame) -> DataFrame:
    """Replace the ``timestamp`` string with its parsed value, or null if it is invalid."""
    return orders.withColumn("timestamp", parse_time("timestamp"))


def timed_orders(orders: DataFrame) -> DataFrame:
    """Parse ``timestamp`` and return the orders where it is valid."""
    parsed = orders.withColumn("timestamp", evaluate_once(parse_time("timestamp")))
    return parsed.filter(F.col("timestamp").isNotNull())


def filter_account_orders(orders: DataFrame) -> DataFrame:
    """Return the orders that have a valid timestamp and a ``user_id``."""
    return timed_orders(orders.filter(F.col("user_id").isNotNull()))


def select_line_fields(orders: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Select only ``fields`` in each line, so Spark can prune the other nested columns on read."""
    field_cols = (F.col(f"transactions.{name}").alias(name) for name in fields)
    return orders.withColumn("transactions", F.arrays_zip(*field_cols))


def _explode_numbered_lines(orders: DataFrame) -> DataFrame:
    header_cols = [name for name in orders.columns if name != "transactions"]
    # With a bare column, Spark would infer filters that build each array two more times.
    lines = F.coalesce("transactions", F.array())
    return orders.select(
        *header_cols, F.posexplode(lines).alias("position", "line")
    ).select(*header_cols, (F.col("position") + 1).alias("line_no"), "line.*")


def explode_lines(
    orders: DataFrame, fields: Sequence[str] = PRICED_FIELDS
) -> DataFrame:
    """Explode ``transactions`` into one row per element, with a 1-based ``line_no``.

    Null and empty arrays produce no rows; a null element produces null ``fields``.
    """
    return _explode_numbered_lines(select_line_fields(orders, fields))


def explode_lines_with_valid_time(
    orders: DataFrame, fields: Sequence[str] = PRICED_FIELDS
) -> DataFrame:
    """Explode the orders that have a valid timestamp, without validating their lines."""
    return _explode_numbered_lines(timed_orders(select_line_fields(orders, fields)))


def is_trade() -> Column:
    """Return whether a line has a ticker, positive shares and a finite positive price."""
    return F.col("ticker").isNotNull() & (F.col("shares") > 0) & is_valid_price("price")


def trades(orders: DataFrame, fields: Sequence[str] = PRICED_FIELDS) -> DataFrame:
    """Return the trade lines of orders that have a valid timestamp."""
    return explode_lines_with_valid_time(orders, fields).filter(is_trade())


def account_trades(orders: DataFrame) -> DataFrame:
    """Return the trades that change an account's position: buys and sells with a ``user_id``."""
    account_orders = orders.filter(F.col("user_id").isNotNull())
    return trades(account_orders, LINE_FIELDS).filter(F.col("action").isin(BUY, SELL))


def is_buy() -> Column:
    return F.col("action") == BUY


def signed_shares() -> Column:
    """Return an account trade's position change: positive for a buy, negative for a sell."""
    shares = F.col("shares").cast("bigint")
    return F.when(is_buy(), shares).otherwise(-shares)


def line_count(lines: Column | None = None) -> Column:
    """Count an order's lines, including null elements. Return 0 for a null array."""
    return F.coalesce(
        F.array_size(F.col("transactions") if lines is None else lines), F.lit(0)
    )


def order_volume(shares: Column | None = None) -> Column:
    """Sum the non-null shares across an order's lines. Return 0 if there are none."""
    shares = F.col("transactions.shares") if shares is None else shares
    zero = F.lit(0).cast("bigint")
    return F.coalesce(
        F.aggregate(shares, zero, lambda acc, x: acc + F.coalesce(x, zero)), zero
    )
