"""Test that a resumed job ingests every new file, regardless of the event times it contains."""

from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tapehouse.catalog import discover_jobs
from tapehouse.sql_definitions import load_sql_definitions
from tapehouse.streaming.prices import price_alerts
from tapehouse.workspace import get_shared_dir
from tests.awkward_market import EdgeCaseMarketGenerator
from tests.builders import at, buy, append_data_file, order, session_settings
from tests.comparison import assert_matches_sql, assert_same_rows
from tests.concurrency import started_ahead

SQL_DEFINITIONS = load_sql_definitions()
GROWING_TABLES = ("order_docs", "order_feed", "market_index", "stock_prices")
RESUMABLE_JOBS = [
    *(
        name
        for name in SQL_DEFINITIONS
        if name.startswith("stream_") and "closed_hour" not in name
    ),
    "silver_incremental_refresh",
    "order_upsert_latest",
]


@pytest.fixture(scope="module")
def resumed_runs(request, spark, tmp_path_factory):
    """Run each job on one file per table, then append more rows and resume it.

    Every fifth row of a growing table arrives late, so most of the appended timestamps are older
    than or equal to ones already processed.
    """
    root = tmp_path_factory.mktemp("resumed")
    tables = EdgeCaseMarketGenerator(seed=3).tables()

    def run(name: str) -> None:
        data_dir = root / name / "raw data+"
        out_dir = str(root / name / "out")
        has_static_index = name != "stream_silver_hourly"
        growing = set(GROWING_TABLES) - (
            {"market_index"} if has_static_index else set()
        )
        for table, rows in tables.items():
            append_data_file(
                data_dir,
                table,
                [r for n, r in enumerate(rows) if n % 5 or table not in growing],
            )
        discover_jobs()[name](spark, str(data_dir), out_dir)
        for table in growing:
            append_data_file(data_dir, table, tables[table][::5])
        latest_order = max(tables["order_docs"], key=lambda row: row[1])
        append_data_file(data_dir, "order_docs", [(10**9, *latest_order[1:])])
        assert_matches_sql(
            discover_jobs()[name](spark, str(data_dir), out_dir),
            str(data_dir),
            SQL_DEFINITIONS[name],
        )

    with started_ahead(request, run) as futures:
        yield futures


@pytest.mark.parametrize("name", RESUMABLE_JOBS)
def test_resumed_job_matches_full_recompute(request, resumed_runs, name):
    resumed_runs[request.node.nodeid].result()


def test_trades_for_published_bars_are_routed_to_late_trades(spark, tmp_path, out_dir):
    earliest = "2024-10-01 09:30:00"
    latest = "2024-10-01 15:30:00"
    initial_paths = set(Path(get_shared_dir(spark)).iterdir())
    for shares in (10, 30):
        orders = [order(time, buy("ACME", shares, 2.0)) for time in (earliest, latest)]
        append_data_file(tmp_path, "order_docs", orders)
        bars_df = discover_jobs()["stream_closed_hour_bars"](
            spark, str(tmp_path), out_dir
        )
    assert_same_rows(bars_df.select("volume"), [(10,), (10,)])
    late_df = spark.read.parquet(f"{out_dir}/late_trades").select("timestamp", "shares")
    assert_same_rows(late_df, [(at(earliest), 30), (at(latest), 30)])
    assert set(Path(get_shared_dir(spark)).iterdir()) == initial_paths


def test_alerts_for_skewed_hour_are_spread_across_partitions(spark):
    hot_key = {
        "ticker": F.lit("ACME"),
        "time": F.lit("2024-10-01 10:00:00").cast("timestamp_ntz"),
    }
    trades_df = spark.range(3_000).withColumns(hot_key)
    trades_df = trades_df.selectExpr(
        "id doc_id", "1 line_no", "ticker", "time timestamp", "20D price"
    )
    feed_df = spark.range(600).withColumns(hot_key)
    feed_df = feed_df.selectExpr(
        "ticker", "time feed_time", "(100000 + id) / 1e4 feed_price"
    )
    with session_settings(spark, {"spark.sql.shuffle.partitions": "16"}):
        partition_sizes = dict(
            price_alerts(trades_df, feed_df)
            .groupBy(F.spark_partition_id())
            .count()
            .collect()
        )
    assert sum(partition_sizes.values()) == 3_000 * 600
    assert max(partition_sizes.values()) < 3_000 * 600 / 4
