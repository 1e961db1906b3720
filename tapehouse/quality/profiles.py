"""Source data profiling: monthly column statistics and schema drift in the raw JSON feed."""

import json
from collections import Counter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tapehouse.functions.money import is_finite
from tapehouse.functions.statistics import sum_or_zero
from tapehouse.functions.times import month_label, parse_time
from tapehouse.market.orders import LINE_FIELDS, explode_lines
from tapehouse.operators.unions import union_by_name
from tapehouse.plans.bronze import TIMELESS_MONTH
from tapehouse.sources.tables import read_table, read_tables
from tapehouse.workspace import register_module_by_value

register_module_by_value(__name__)

# The JSON type that the order schema expects at each path.
DECLARED_TYPES = {
    "$": "object",
    "$.timestamp": "string",
    "$.transaction_id": "string",
    "$.user_id": "string",
    "$.transactions": "array",
    "$.transactions[]": "object",
    "$.transactions[].ticker": "string",
    "$.transactions[].action": "string",
    "$.transactions[].shares": "number",
    "$.transactions[].price": "number",
}

_JSON_TYPES = {
    dict: "object",
    list: "array",
    str: "string",
    float: "number",
    bool: "boolean",
    type(None): "null",
}


def _unpivot_columns(source: str, rows: DataFrame, *columns: str) -> DataFrame:
    """Unpivot ``columns`` to one row per cell, with the value in either ``text`` or ``number``."""

    def build_cell_struct(name: str) -> Column:
        text = F.lit(None).cast("string")
        number = F.lit(None).cast("double")
        if dict(rows.dtypes)[name] == "string":
            text = F.col(name)
        else:
            number = F.when(
                is_finite(F.col(name).cast("double")), F.col(name).cast("double")
            )
        return F.struct(
            F.lit(name).alias("column_name"), text.alias("text"), number.alias("number")
        )

    return rows.select(
        F.lit(source).alias("source"),
        "month",
        F.inline(F.array(*map(build_cell_struct, columns))),
    )


def profile_cells(cells: DataFrame) -> DataFrame:
    """Compute statistics per column and month. Equal values are pre-aggregated on the map side."""
    group_keys = ["source", "month", "column_name"]
    value_count = F.col("count")
    measure = F.coalesce("number", F.length("text").cast("double"))
    non_null_count = F.when(measure.isNotNull(), value_count)
    return (
        cells.groupBy(*group_keys, "text", "number")
        .count()
        .groupBy(*group_keys)
        .agg(
            F.sum(value_count).alias("row_count"),
            sum_or_zero(value_count, where=measure.isNull()).alias("null_count"),
            F.count(measure).alias("distinct_count"),
            F.coalesce(F.max(non_null_count), F.lit(0)).alias("top_count"),
            F.min(measure).alias("min_value"),
            F.max(measure).alias("max_value"),
            (F.sum(measure * value_count) / F.sum(non_null_count)).alias("mean_value"),
        )
    )


def source_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile source columns by month to catch missing values, skew and data drift early.

    For string columns, the minimum, maximum and mean are computed on the string length.
    """
    table_names = "order_docs", "stock_prices", "market_index", "company_info"
    orders, prices, index, companies = read_tables(spark, data_dir, *table_names)
    orders = orders.withColumn("month", month_label(parse_time("timestamp")))
    prices, index = (
        rows.withColumn("month", month_label("timestamp")) for rows in (prices, index)
    )
    companies = companies.withColumn("month", F.lit(TIMELESS_MONTH))
    cells = [
        _unpivot_columns("order_docs", orders, "transaction_id", "user_id"),
        _unpivot_columns(
            "order_lines", explode_lines(orders, LINE_FIELDS), *LINE_FIELDS
        ),
        _unpivot_columns("stock_prices", prices, "ticker", "price"),
        _unpivot_columns("market_index", index, "index_value"),
        _unpivot_columns("company_info", companies, "ticker", "company_name"),
    ]
    return profile_cells(union_by_name(cells))


def _reject_json_constant(name: str) -> None:
    raise ValueError(f"{name} is not JSON")


def payload_shape(payload: str | None) -> list[tuple[str, str, int]]:
    """Count the values in a JSON object by path and type."""
    try:
        root = json.loads(
            payload or "", parse_int=float, parse_constant=_reject_json_constant
        )
    except ValueError:
        root = None
    if not isinstance(root, dict):
        return [("$", "malformed", 1)]
    counts, stack = Counter(), [("$", root)]
    while stack:
        path, value = stack.pop()
        counts[path.encode(errors="replace").decode(), _JSON_TYPES[type(value)]] += 1
        if isinstance(value, dict):
            stack += ((f"{path}.{key}", member) for key, member in value.items())
        elif isinstance(value, list):
            stack += ((f"{path}[]", element) for element in value)
    return [(*path_and_type, count) for path_and_type, count in counts.items()]


def profile_feed_fields(messages: DataFrame) -> DataFrame:
    """Deduplicate messages, then report the observed and declared types at each JSON path."""
    entry_type = pa.struct(
        [("path", pa.string()), ("kind", pa.string()), ("count", pa.int64())]
    )

    @F.arrow_udf("array<struct<path: string, kind: string, count: bigint>>")
    def count_field_types(payloads: pa.Array) -> pa.Array:
        return pa.array(map(payload_shape, payloads.to_pylist()), pa.list_(entry_type))

    declared_type_map = F.create_map(
        *(F.lit(text) for pair in DECLARED_TYPES.items() for text in pair)
    )
    return (
        messages.distinct()
        .select("received_at", F.inline(count_field_types("payload")))
        .groupBy(
            "path",
            "kind",
            F.try_element_at(declared_type_map, "path").alias("declared_kind"),
        )
        .agg(
            F.sum("count").alias("value_count"),
            F.count("*").alias("message_count"),
            F.min("received_at").alias("first_seen"),
            F.max("received_at").alias("last_seen"),
        )
    )


def order_feed_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the fields and types observed in the raw JSON orders, and when each first appeared.

    A ``kind`` that differs from ``declared_kind`` indicates that a producer changed its schema.
    """
    return profile_feed_fields(read_table(spark, data_dir, "order_feed"))
