"""Test the silver table and report files on inputs small enough to verify by hand."""

from datetime import timedelta
from decimal import Decimal
from pathlib import Path

import pytest

from tapehouse import filesystem
from tapehouse.plans.reports import (
    DAILY,
    daily_report,
    hourly_report,
    monthly_report,
    q4_report,
)
from tapehouse.plans.silver import SILVER_SOURCES, build_silver, silver_hourly_build
from tapehouse.plans.warehouse import warehouse_full_run
from tapehouse.quality.balances import control_totals
from tapehouse.quality.validation import join_loss_audit
from tapehouse.sinks.csv_files import read_written_csv, write_csv_file
from tapehouse.sources.tables import read_tables
from tapehouse.workspace import get_shared_dir
from tests.awkward_market import COMPANY_NAMES, NAN
from tests.builders import (
    at,
    buy,
    create_table_df,
    order,
    sell,
    session_settings,
    tick,
    write_tables,
)
from tests.comparison import assert_same_rows

MORNING = "2024-10-01 09:15:00"
ACME = ("ACME", "Acme")

# Per ticker: one hour's (shares, price) order lines, then the expected average price and volume.
HOURLY_CASES = {
    "weighted": ([(10, 1.0), (30, 2.0)], "1.75", 40),
    "half a cent": ([(10, 1.0), (10, 1.01)], "1.01", 20),
    "negative half": ([(10, -1.0), (10, -1.01)], "-1.01", 20),
    "unpriced shares": ([(10, 1.0), (5, None), (5, NAN)], "0.50", 20),
    "zero volume": ([(10, 5.0), (-10, 4.0)], None, 0),
    "no shares": ([(None, 5.0)], None, 0),
    "beyond 32 bits": ([(2_000_000_000, 9999.99)] * 2, "9999.99", 4_000_000_000),
}


def test_hourly_price_and_volume(spark):
    orders = [
        order(MORNING, sell(name, *line))
        for name, case in HOURLY_CASES.items()
        for line in case[0]
    ]
    silver_df = build_silver(
        create_table_df(spark, "order_docs", orders),
        create_table_df(spark, "company_info", [(name, None) for name in HOURLY_CASES]),
        create_table_df(spark, "market_index", [tick(MORNING)]),
    )
    expected = [
        (name, price and Decimal(price), n)
        for name, (_, price, n) in HOURLY_CASES.items()
    ]
    assert_same_rows(silver_df.select("ticker", "avg_stock_price", "volume"), expected)


def test_silver_requires_valid_timestamp_registered_ticker_and_index_hour(
    spark, tmp_path, out_dir
):
    orders = [
        order(MORNING, buy("ACME", 10, 2.0), buy("acme", 10, 9.0), None),
        order(MORNING),
        order("soon", buy("ACME", 10, 9.0), received=MORNING),
        order("2024-10-01 10:00:00", buy("ACME", 10, 9.0)),
        order("2024-11-01 11:00:00", buy("ACME", 10, 3.0)),
    ]
    index = [
        tick(MORNING, "10.00"),
        tick(MORNING, "10.01"),
        tick("2024-11-01 11:59:59", None),
    ]
    data_dir = write_tables(
        tmp_path, order_docs=orders, company_info=[ACME], market_index=index
    )
    expected = [
        (at("2024-10-01 09:00"), *ACME, 2.0, 10, 10.01),
        (at("2024-11-01 11:00"), *ACME, 3.0, 10, None),
    ]
    assert_same_rows(silver_hourly_build(spark, data_dir, out_dir), expected)
    assert spark.read.parquet(f"{out_dir}/silver_hourly/month=2024-11").count() == 1


@pytest.fixture(scope="module")
def two_autumns(tmp_path_factory) -> str:
    hours = [
        ("2023-12-29 10:00:00", 10, 149.7, "2277.80"),
        ("2024-01-02 10:00:00", 10, 7.0, "70.00"),
        ("2024-10-01 09:00:00", 10, 1.0, "10.00"),
        ("2024-10-01 10:00:00", 990, 3.0, "20.00"),
        ("2024-10-02 09:00:00", 10, 8.0, "60.00"),
        ("2024-11-01 09:00:00", 10, 12.0, "10.00"),
    ]
    return write_tables(
        tmp_path_factory.mktemp("autumns"),
        order_docs=[
            order(time, buy("ACME", shares, price)) for time, shares, price, _ in hours
        ],
        company_info=[ACME],
        market_index=[
            tick("2024-10-01 11:00", "999"),
            *(tick(row[0], row[3]) for row in hours),
        ],
    )


def test_daily_report_uses_unweighted_mean_of_ticker_hours(spark, two_autumns):
    daily_df = daily_report(spark, two_autumns).filter("date = '2024-10-01'")
    assert_same_rows(daily_df, [("2024-10-01", *ACME, 2.0, 1000, 15.0)])


def test_monthly_report_averages_hours_rather_than_days(spark, two_autumns):
    monthly_df = monthly_report(spark, two_autumns).filter("month = '2024-10'")
    assert_same_rows(monthly_df, [("2024-10", *ACME, 4.0, 1010, 30.0)])


def test_q4_report_includes_fourth_quarter_of_each_year(
    spark, two_autumns, out_dir, capsys
):
    q4_report(spark, two_autumns, out_dir)
    assert Path(out_dir, "quarterly_stock_data.csv").read_bytes() == (
        b"quarter,ticker,company_name,avg_price,volume,market_index\n"
        b"2023 Q4,ACME,Acme,149.7,10,2277.80\n"
        b"2024 Q4,ACME,Acme,6.0,1020,25.00\n"
    )
    assert "2023 Q4" in capsys.readouterr().out


def test_rerun_overwrites_report_and_leaves_no_temp_files(
    spark, two_autumns, empty_dir, out_dir
):
    initial_paths = set(Path(get_shared_dir(spark)).iterdir())
    hourly_report(spark, two_autumns, out_dir)
    assert hourly_report(spark, empty_dir, out_dir).collect() == []
    (file,) = Path(out_dir).iterdir()
    assert file.name == "hourly_stock_data.csv"
    assert (
        file.read_text()
        == "datetime,ticker,company_name,avg_price,volume,market_index\n"
    )
    assert set(Path(get_shared_dir(spark)).iterdir()) == initial_paths


def test_multipart_report_matches_single_file_report(spark, awkward_dir, out_dir):
    silver_df = build_silver(*read_tables(spark, awkward_dir, *SILVER_SOURCES))
    assert_same_rows(
        DAILY.write(silver_df, out_dir, in_parts=True), DAILY.write(silver_df, out_dir)
    )
    assert Path(out_dir, "daily_stock_data").is_dir()


def test_control_totals_detect_missing_report_row(spark, two_autumns):
    losses_df = join_loss_audit(spark, two_autumns)
    incomplete_df = warehouse_full_run(spark, two_autumns).filter(
        "period <> '2024-10-02'"
    )
    actual_df = control_totals(losses_df, incomplete_df).select("quarter", "balanced")
    assert_same_rows(
        actual_df, [("2023 Q4", True), ("2024 Q1", True), ("2024 Q4", False)]
    )


@pytest.mark.parametrize("can_relink", [True, False])
def test_csv_from_many_tasks_preserves_order_and_values(
    spark, out_dir, monkeypatch, can_relink
):
    monkeypatch.setattr(filesystem, "_can_relink", lambda *_: can_relink)
    names = [*COMPANY_NAMES, "\x00", "a\rb", "a\r\nb", '""', "\t"] * 20
    rows = [
        (str(at(MORNING) + timedelta(hours=n)), name) for n, name in enumerate(names)
    ]
    unsorted_df = spark.createDataFrame(rows[::-1], "time string, name string")
    multi_partition_conf = {
        "spark.sql.shuffle.partitions": "12",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with session_settings(spark, multi_partition_conf):
        written_df = write_csv_file(unsorted_df.orderBy("time"), out_dir, "names.csv")
        write_csv_file(
            unsorted_df.orderBy("time"), out_dir, "names.csv", spans_lines=False
        )
    assert_same_rows(written_df, rows)
    assert written_df.rdd.getNumPartitions() > 1
    file = f"{out_dir}/names.csv"
    assert (
        list(map(tuple, read_written_csv(spark, file, unsorted_df.schema).collect()))
        == rows
    )
    assert [path.name for path in Path(out_dir).iterdir()] == ["names.csv"]
