"""Tests for the trade mart, compaction, erasure, schema drift detection and churn prediction."""

import math
from datetime import date
from itertools import groupby

import pytest
from pyspark.sql import functions as F

from tapehouse.models.churn import account_churn_prediction, churn_risks
from tapehouse.plans import compaction
from tapehouse.plans.compaction import CompactionError, bronze_compaction
from tapehouse.plans.mart import trade_star_schema
from tapehouse.plans.retention import dormant_account_erasure, erase_dormant_accounts
from tapehouse.quality.profiles import order_feed_schema_drift
from tapehouse.sinks.tables import MergeTable
from tapehouse.sources.tables import read_table
from tests.awkward_market import EdgeCaseMarketGenerator
from tests.builders import (
    at,
    buy,
    list_data_files,
    append_data_file,
    order,
    write_tables,
)
from tests.comparison import query_rows, assert_same_rows

FACTS_SQL = """
    SELECT doc_id, line_no, coalesce(strftime(ts, '%Y%m%d')::INTEGER, -1), ts::DATE,
        ts NOTNULL AND isodow(ts) < 6
            AND ts::DATE NOT IN (SELECT holiday_date FROM market_holidays),
        ticker, company_info.ticker IS NOT NULL, company_name, user_id, action, shares, price
    FROM lines LEFT JOIN company_info USING (ticker)
"""


def test_incremental_load_adds_facts_and_preserves_surrogate_keys(
    spark, tmp_path, out_dir
):
    for table, rows in EdgeCaseMarketGenerator(seed=4).tables().items():
        append_data_file(tmp_path, table, rows)

    def collect_key_mappings(df) -> list[set]:
        key_col_pairs = ("ticker", "ticker_key"), ("user_id", "account_key")
        return [set(map(tuple, df.select(*pair).collect())) for pair in key_col_pairs]

    keys_before = collect_key_mappings(trade_star_schema(spark, str(tmp_path), out_dir))
    append_data_file(
        tmp_path,
        "order_docs",
        [order("2020-01-01 10:00:00", buy("!", 1, 1.0), user="!")],
    )
    facts_df = trade_star_schema(spark, str(tmp_path), out_dir)
    assert_same_rows(
        facts_df.drop("ticker_key", "account_key"), query_rows(str(tmp_path), FACTS_SQL)
    )
    for old, new in zip(keys_before, collect_key_mappings(facts_df)):
        assert old < new and len(dict(new)) == len({key for _, key in new}) == len(new)
        assert all(
            key == -1 if natural_key is None else key > 0 for natural_key, key in new
        )


def test_compaction_writes_sorted_bounded_files_and_is_idempotent(
    spark, awkward_dir, out_dir
):
    compacted_df = bronze_compaction(spark, awkward_dir, out_dir, rows_per_file=50)
    assert_same_rows(
        compacted_df.drop("month", "file_no"),
        read_table(spark, awkward_dir, "order_docs"),
    )
    sorted_rows = compacted_df.orderBy("month", "timestamp", "doc_id").collect()
    for _, month_rows in groupby(sorted_rows, lambda row: row.month):
        file_nos = [row.file_no for row in month_rows]
        assert file_nos == sorted(file_nos) and set(file_nos) == set(
            range(1, file_nos[-1] + 1)
        )
        assert file_nos[-1] <= math.ceil(len(file_nos) / 50)
        assert max(map(file_nos.count, file_nos)) <= 100
    files = list_data_files(f"{out_dir}/bronze/order_docs")
    assert len(files) == len({(row.month, row.file_no) for row in sorted_rows})
    bronze_compaction(spark, awkward_dir, out_dir, rows_per_file=50)
    assert list_data_files(f"{out_dir}/bronze/order_docs") == files


def test_compaction_aborts_on_data_loss(spark, awkward_dir, out_dir, monkeypatch):
    monkeypatch.setattr(compaction, "_in_files", lambda df, *_: df.offset(1))
    with pytest.raises(CompactionError):
        bronze_compaction(spark, awkward_dir, out_dir)
    stored_df = read_table(spark, f"{out_dir}/bronze", "order_docs")
    assert_same_rows(stored_df, read_table(spark, awkward_dir, "order_docs"))


def test_erasure_rewrites_only_partitions_with_dormant_accounts(
    spark, tmp_path, out_dir
):
    activity = [("2024-09-02", "ann"), ("2024-10-01", "bob"), ("2024-12-01", "ann")]
    orders = [
        order(f"{day} 00:00:00", buy("ACME", 10, 1.0), user=user)
        for day, user in activity
    ]
    data_dir = write_tables(tmp_path / "raw", order_docs=orders)
    dormant_account_erasure(spark, data_dir, out_dir, cutoff=date(2024, 1, 1))
    name = "order_docs"
    table = MergeTable(
        spark, out_dir, name, spark.read.parquet(f"{out_dir}/{name}").schema
    )
    files_before = list_data_files(table.path)
    for _ in range(2):
        erase_dormant_accounts({name: table}, date(2024, 12, 1))
    expected = [("ann", False), (None, True), ("ann", False)]
    assert_same_rows(table.read().select("user_id", "erased"), expected)
    assert (
        len(files_before - list_data_files(table.path)) == 1
        and len(list_data_files(table.path)) == 3
    )


def test_schema_drift_counts_each_message_value_once(spark, tmp_path):
    first_ts = at("2024-10-01 10:00")
    second_ts = at("2024-10-02 10:00")
    payload = '{"user_id":1, "user_id":null, "transactions":[{"price":"1"}, {"price":"2"}, [true]]}'
    # These payloads are intentionally malformed.
    malformed_payloads = [None, "[]", '{"a": NaN}', "{} {}"]
    messages = [
        (0, first_ts, payload),
        (0, first_ts, payload),
        (1, second_ts, '{"\\u00e9": 1e999}'),
    ]
    messages += [(2 + n, second_ts, text) for n, text in enumerate(malformed_payloads)]
    expected = [
        ("$", "object", "object", 2, 2, first_ts, second_ts),
        ("$", "malformed", "object", 4, 4, second_ts, second_ts),
        ("$.é", "number", None, 1, 1, second_ts, second_ts),
        ("$.user_id", "null", "string", 1, 1, first_ts, first_ts),
        ("$.transactions", "array", "array", 1, 1, first_ts, first_ts),
        ("$.transactions[]", "object", "object", 2, 1, first_ts, first_ts),
        ("$.transactions[]", "array", "object", 1, 1, first_ts, first_ts),
        ("$.transactions[][]", "boolean", None, 1, 1, first_ts, first_ts),
        ("$.transactions[].price", "string", "number", 2, 1, first_ts, first_ts),
    ]
    data_dir = write_tables(tmp_path, order_feed=messages)
    assert_same_rows(order_feed_schema_drift(spark, data_dir), expected)


@pytest.mark.parametrize("tables", ["sample_dir", "large_sample_dir"])
def test_churn_model_outperforms_constant_baseline(request, spark, out_dir, tables):
    data_dir = request.getfixturevalue(tables)
    account_history_sql = """
        SELECT user_id, count(*) FILTER (ts < '2025-01-01') AS orders,
            DATE '2025-01-01' - max(ts::DATE) FILTER (ts < '2025-01-01'),
            NOT bool_or(strftime(ts, '%Y-%m') = '2025-01')
        FROM dated_orders WHERE user_id NOTNULL AND ts NOTNULL GROUP BY ALL HAVING orders > 0"""
    risks_df = account_churn_prediction(spark, data_dir, out_dir)
    assert_same_rows(risks_df.drop("risk"), query_rows(data_dir, account_history_sql))
    model_error, baseline_error = spark.read.parquet(f"{out_dir}/churn_errors").first()
    assert model_error < 0.85 * baseline_error


def test_churn_risks_have_no_future_data_leakage(spark, sample_dir):
    orders_df = read_table(spark, sample_dir, "order_docs")
    past_df = orders_df.filter(F.col("timestamp") < "2025-01-01")
    assert_same_rows(
        churn_risks(orders_df).drop("churned"), churn_risks(past_df).drop("churned")
    )
