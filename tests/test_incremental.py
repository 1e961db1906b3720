"""Tests for incremental loads of new, late and duplicate data, and for quarantined records."""

from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tapehouse.plans.imports import import_market_files, import_order_files
from tapehouse.plans.late_orders import (
    IncrementalSilver,
    backfill_silver,
    monthly_report_restatement,
)
from tapehouse.plans.orders import CurrentOrders, nest_orders
from tapehouse.plans.register import (
    company_register_merge,
    merge_name_history,
    merge_register,
)
from tapehouse.plans.silver import build_silver, write_silver
from tapehouse.quality.feeds import bad_quote_detection
from tapehouse.quality.validation import trade_validation
from tapehouse.sources.tables import read_tables
from tapehouse.sql_definitions import load_sql_definitions
from tapehouse.streaming.intake import FeedIngest
from tests.builders import (
    at,
    buy,
    list_data_files,
    create_table_df,
    append_data_file,
    order,
    tick,
    write_tables,
)
from tests.comparison import query_rows, assert_matches_sql, assert_same_rows

SEPTEMBER = "2024-09-30 10:00:00"
OCTOBER = "2024-10-01 10:00:00"
NEXT_DAY = "2024-10-02 10:00:00"
HOURS = (SEPTEMBER, OCTOBER, NEXT_DAY)
FUTURE_TIMESTAMP = "2025-03-01 00:00:00"
COMPANIES = [("ACME", "Acme")]
INDEX_TICKS = [tick(hour) for hour in HOURS]


@pytest.fixture
def sources(spark):
    """Return a factory that builds the three silver source DataFrames for the given orders."""
    static_dfs = create_table_df(spark, "company_info", COMPANIES), create_table_df(
        spark, "market_index", INDEX_TICKS
    )
    return lambda orders: (create_table_df(spark, "order_docs", orders), *static_dfs)


def build_on_time_orders() -> list[tuple]:
    return [order(hour, buy("ACME", 10, 1.0)) for hour in HOURS]


def late(*hours: str) -> list[tuple]:
    return [
        order(hour, buy("ACME", 10, 1.01), received=FUTURE_TIMESTAMP) for hour in hours
    ]


def test_late_order_updates_its_hour_and_rewrites_only_its_partition(sources, out_dir):
    orders_df, *static_dfs = sources(build_on_time_orders())
    silver = IncrementalSilver(*static_dfs, out_dir)
    silver.merge(0, orders_df)
    files_before = list_data_files(silver.table.path)
    silver.merge(1, sources(late(OCTOBER))[0])
    updated_df = silver.table.read(["2024-10-01"]).select(
        "avg_stock_price", "last_received_at"
    )
    assert_same_rows(updated_df, [(Decimal("1.01"), at(FUTURE_TIMESTAMP))])
    new_files = list_data_files(silver.table.path) - files_before
    assert len(files_before) == 3 and new_files == list_data_files(
        f"{silver.table.path}/day=2024-10-01"
    )


def test_backfill_overwrites_only_requested_date_range(sources, out_dir):
    write_silver(build_silver(*sources(build_on_time_orders())), out_dir)
    september_files = list_data_files(f"{out_dir}/silver_hourly/month=2024-09")
    day = date(2024, 10, 1)
    for _ in range(2):
        silver_df = backfill_silver(
            *sources(build_on_time_orders() + late(*HOURS)), out_dir, day, day
        )
    expected = [
        (at(SEPTEMBER), 10, False),
        (at(OCTOBER), 20, True),
        (at(NEXT_DAY), 10, False),
    ]
    assert_same_rows(silver_df.select("datetime", "volume", "backfilled"), expected)
    assert (
        september_files
        == list_data_files(f"{out_dir}/silver_hourly/month=2024-09")
        != set()
    )


def test_backfill_rejects_empty_date_range(sources, out_dir):
    with pytest.raises(ValueError, match="empty"):
        backfill_silver(*sources([]), out_dir, date(2024, 10, 2), date(2024, 10, 1))


def test_restatement_updates_stored_report_and_logs_changes(spark, tmp_path, out_dir):
    orders = [order(SEPTEMBER, buy("ACME", 10, 1.0)), *late(SEPTEMBER, OCTOBER)]
    tables = {
        "order_docs": orders,
        "company_info": COMPANIES,
        "market_index": INDEX_TICKS,
    }
    monthly_report_restatement(spark, write_tables(tmp_path, **tables), out_dir)
    change_log_df = spark.read.parquet(f"{out_dir}/monthly_figures_changes")
    expected = [("2024-09", "revised", 10), ("2024-10", "added", None)]
    assert_same_rows(change_log_df.select("month", "change", "old_volume"), expected)
    report_df = spark.read.parquet(f"{out_dir}/monthly_figures")
    assert_same_rows(
        report_df.select("month", "volume"), [("2024-09", 20), ("2024-10", 10)]
    )


def test_upsert_handles_replayed_and_out_of_order_batches(spark, out_dir):
    original = order(SEPTEMBER, buy("ACME", 10, 1.0), order_id="x")
    amended = order(
        SEPTEMBER, buy("ACME", 20, 1.0), order_id="x", received=FUTURE_TIMESTAMP
    )
    null_id_order = order(OCTOBER, order_id=None)
    current_orders = CurrentOrders(spark, out_dir)
    for batch_id, documents in [
        (2, [amended, null_id_order]),
        (1, [original]),
        (2, [amended, null_id_order]),
    ]:
        current_orders.upsert(batch_id, create_table_df(spark, "order_docs", documents))
    stored_df = current_orders.table.read().select("doc_id", "transactions", "versions")
    assert_same_rows(stored_df, [(amended[0], [buy("ACME", 20, 1.0)], 2)])
    assert_same_rows(current_orders.unidentified.read(), [null_id_order])


def test_merges_handle_out_of_order_listing_changes(spark, awkward_dir, out_dir):
    companies_df, changes_df = read_tables(
        spark, awkward_dir, "company_info", "listing_changes"
    )
    for remainder in (1, 0):
        batch_df = changes_df.filter(F.col("change_id") % 2 == remainder)
        register_df = merge_register(companies_df, batch_df, out_dir)
        history_df = merge_name_history(batch_df, out_dir)
    assert_matches_sql(
        register_df, awkward_dir, load_sql_definitions()["company_register_merge"]
    )
    assert_matches_sql(
        history_df, awkward_dir, load_sql_definitions()["company_name_history"]
    )


def test_order_import_is_idempotent_and_quarantines_malformed_files(spark, out_dir):
    valid_file = (
        1,
        "a.json",
        '[{"user_id": "ann", "transactions": [{"shares": "10", "price": 1.5}]}]',
    )
    # This file is intentionally truncated.
    malformed_file = (2, "b.json", '[{"user_id": "bob"}')
    for batch in (
        [valid_file, malformed_file],
        [valid_file, malformed_file, (3, "copy.json", valid_file[2])],
    ):
        import_order_files(create_table_df(spark, "order_files", batch), out_dir)
    orders_df = spark.read.parquet(f"{out_dir}/imported_orders")
    expected = [(file_id, "ann", [(None, None, 10, 1.5)]) for file_id in (1, 3)]
    assert_same_rows(orders_df.select("file_id", "user_id", "transactions"), expected)
    assert_same_rows(
        spark.read.parquet(f"{out_dir}/rejected_order_files").drop("batch"),
        [malformed_file],
    )


def test_market_import_is_idempotent_and_quarantines_malformed_lines(spark, out_dir):
    bad_lines = {3: ",ACME,n/a", 4: "," * 30_000}
    content = "\r\n".join(
        ["timestamp,ticker,price", f"{OCTOBER},ACME,1.5", *bad_lines.values()]
    )
    file = (7, "prices.csv", "stock_prices", content)
    for _ in range(2):
        import_market_files(create_table_df(spark, "market_files", [file]), out_dir)
    prices_df = spark.read.parquet(f"{out_dir}/imported_stock_prices")
    assert_same_rows(
        prices_df.select("timestamp", "ticker", "price"), [(at(OCTOBER), "ACME", 1.5)]
    )
    rejected_df = spark.read.parquet(f"{out_dir}/rejected_market_lines")
    assert_same_rows(
        rejected_df.filter("file_id = 7").select("line_no", "line"), bad_lines.items()
    )


def test_nested_orders_round_trip_to_broker_lines(spark, awkward_dir, out_dir):
    orders_df = nest_orders(spark, awkward_dir, out_dir)
    lines_df = orders_df.select("transaction_id", F.inline("transactions"))
    unassigned_df = spark.read.parquet(f"{out_dir}/unassigned_broker_lines").distinct()
    query = f"SELECT {', '.join(lines_df.columns)} FROM (SELECT DISTINCT * FROM broker_lines)"
    assert_same_rows(
        lines_df.union(unassigned_df.select(lines_df.columns)),
        query_rows(awkward_dir, query),
    )


def test_every_line_is_either_clean_or_quarantined(spark, awkward_dir, out_dir):
    invalid_df = trade_validation(spark, awkward_dir, out_dir).filter("line_no > 0")
    clean_df = spark.read.parquet(f"{out_dir}/clean_trades")
    combined_df = clean_df.select("doc_id", "line_no").union(
        invalid_df.select("doc_id", "line_no")
    )
    assert_same_rows(
        combined_df, query_rows(awkward_dir, "SELECT doc_id, line_no FROM lines")
    )


def test_every_quote_is_either_clean_or_quarantined(spark, awkward_dir, out_dir):
    flagged_df = bad_quote_detection(spark, awkward_dir, out_dir).drop("local_median")
    combined_df = spark.read.parquet(f"{out_dir}/clean_quotes").unionByName(flagged_df)
    assert_same_rows(
        combined_df, query_rows(awkward_dir, "SELECT ts, ticker, price FROM quotes")
    )


def test_invalid_listing_changes_are_quarantined(spark, tmp_path, out_dir):
    listing = (1, at(OCTOBER), "NEW", "list", "New Ltd", None)
    invalid_changes = [
        (2, at(NEXT_DAY), "NEW", "review", None, None),
        (3, None, "NEW", "delist", None, None),
    ]
    data_dir = write_tables(tmp_path, listing_changes=[listing, *invalid_changes])
    register_df = company_register_merge(spark, data_dir, out_dir)
    assert_same_rows(register_df, [("NEW", "New Ltd", 1, "inserted")])
    assert_same_rows(spark.read.parquet(f"{out_dir}/unusable_notices"), invalid_changes)


def test_feed_ingest_stores_raw_messages_and_quarantines_malformed_payloads(
    spark, tmp_path, out_dir
):
    # The second payload is intentionally truncated.
    messages = [
        (1, at(OCTOBER), '{"transactions": [{"shares": 10}]}'),
        (2, at(OCTOBER), '{"tra'),
    ]
    append_data_file(tmp_path, "order_feed", messages * 2)
    job = FeedIngest.following(spark, str(tmp_path), out_dir)
    job.start().awaitTermination()
    assert_same_rows(job.bronze.read().drop("day", "batch"), messages)
    assert_same_rows(job.trades.read().select("message_id", "shares"), [(1, 10)])
    assert_same_rows(
        job.quarantine.read().select("status", "payload"), [("malformed", '{"tra')]
    )
