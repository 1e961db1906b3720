"""Lenient parsing of orders from JSON text.

Unknown keys are ignored and missing keys become null. Shares and prices may be numbers or numeric
strings. An invalid value becomes null without affecting the rest of the order.
"""

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from tapehouse.functions import ColumnOrName, with_value
from tapehouse.functions.parsing import (
    parse_json_double,
    parse_json_integer,
    parse_json_document,
)

_RAW_LINE_SCHEMA = "struct<ticker:string, action:string, shares:variant, price:variant>"
_RAW_ORDER_SCHEMA = (
    "struct<timestamp:string, transaction_id:string, user_id:string, "
    f"transactions:array<{_RAW_LINE_SCHEMA}>>"
)


def _cast_line(line: Column) -> Column:
    with_shares = line.withField("shares", parse_json_integer(line["shares"]))
    return with_shares.withField("price", parse_json_double(line["price"]))


def _cast_order(order: Column) -> Column:
    return order.withField(
        "transactions", F.transform(order["transactions"], _cast_line)
    )


def _cast_orders(orders: Column) -> Column:
    return F.when(F.forall(orders, F.isnotnull), F.transform(orders, _cast_order))


def parse_order(spark: SparkSession, text: ColumnOrName) -> Column:
    """Parse a message into an order, or null if it is not a single well-formed JSON object."""
    return with_value(parse_json_document(spark, text, _RAW_ORDER_SCHEMA), _cast_order)


def parse_order_array(spark: SparkSession, text: ColumnOrName) -> Column:
    """Parse a file into orders, or null if it is not a single well-formed JSON array of objects."""
    return with_value(
        parse_json_document(spark, text, f"array<{_RAW_ORDER_SCHEMA}>"), _cast_orders
    )
