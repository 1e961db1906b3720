"""Test source parsing edge cases, schema validation and reads between layers."""

from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from tapehouse.plans.imports import market_csv_import, order_files_import
from tapehouse.plans.silver import build_silver, read_silver
from tapehouse.plans.warehouse import warehouse_full_run
from tapehouse.sources.order_json import parse_order_array
from tapehouse.sources.tables import SchemaError, read_table, read_tables
from tapehouse.streaming.intake import stream_order_feed_ingest
from tests.builders import at, create_table_df, write_tables
from tests.comparison import assert_same_rows

TIME = "2024-10-01 10:00:00"


def test_duplicate_json_keys_are_accepted_in_unconfigured_session(spark, tmp_path):
    text = '{"memo": 1, "memo": 2, "transactions": [{"shares": 10, "shares": 20}]}'
    tables = {
        "order_files": [(1, "a.json", f"[{text}]")],
        "order_feed": [(1, at(TIME), text)],
    }
    data_dir = write_tables(tmp_path, **tables)
    assert order_files_import(spark.newSession(), data_dir).first().volume == 20
    assert stream_order_feed_ingest(spark.newSession(), data_dir).first().shares == 20


def test_oversized_valid_json_raises_instead_of_being_treated_as_malformed(spark):
    memo = F.repeat(F.col("id").cast("string"), 130 << 20)
    files_df = spark.range(1).select(
        F.concat(F.lit('[{"memo": "'), memo, F.lit('"}]')).alias("text")
    )
    with pytest.raises(Exception, match="too large for Spark to parse"):
        files_df.select(parse_order_array(spark, "text")).collect()


def test_csv_import_handles_quoted_commas_and_stores_index_as_decimal(
    spark, tmp_path, out_dir
):
    name = ',"' * 30_000
    escaped_name = name.replace('"', '""')
    files = [
        (1, "a.csv", "company_info", f'ticker,company_name\nACME,"{escaped_name}"'),
        (2, "b.csv", "market_index", f"timestamp,index_value\n{TIME},12.345"),
    ]
    imported_df = market_csv_import(
        spark, write_tables(tmp_path / "raw", market_files=files), out_dir
    )
    assert_same_rows(
        imported_df.select("company_name", "value"), [(name, None), (None, 12.345)]
    )
    stored_df = spark.read.parquet(f"{out_dir}/imported_market_index")
    assert_same_rows(stored_df.select("index_value"), [(Decimal("12.35"),)])


def test_missing_column_or_nested_field_raises_schema_error(spark, tmp_path):
    without_price = F.transform("transactions", lambda line: line.dropFields("price"))
    orders_df = create_table_df(spark, "order_docs", []).withColumn(
        "transactions", without_price
    )
    orders_df.drop("user_id").write.parquet(str(tmp_path / "order_docs.parquet"))
    with pytest.raises(SchemaError, match=r"user_id, transactions\.price"):
        read_table(spark, str(tmp_path), "order_docs")


def test_silver_table_from_full_run_can_be_read_back(spark, awkward_dir, out_dir):
    warehouse_full_run(spark, awkward_dir, out_dir)
    sources = read_tables(
        spark, awkward_dir, "order_docs", "company_info", "market_index"
    )
    assert_same_rows(read_silver(spark, out_dir), build_silver(*sources))
