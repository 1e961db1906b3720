"""Tests that jobs avoid unnecessary shuffles and file rewrites. All data is synthetic."""

import random
from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from tapehouse import workspace
from tapehouse.accounts.gains import compute_average_costs
from tapehouse.market.orders import account_trades
from tapehouse.models import anomalies
from tapehouse.operators import series
from tapehouse.plans.compaction import compact, get_file_stats
from tapehouse.plans.orders import CurrentOrders
from tapehouse.sinks import tables
from tapehouse.streaming.bars import SlidingVwap
from tapehouse.streaming.intake import OrderDedup
from tapehouse.streaming.prices import price_alerts
from tests.builders import (
    at,
    buy,
    list_data_files,
    create_table_df,
    order,
    sell,
    session_settings,
)
from tests.comparison import assert_same_rows
from tests.traffic import measured_traffic

START = at("2024-10-01 10:00:00")
LOW_BROADCAST_THRESHOLD_CONF = {"spark.sql.autoBroadcastJoinThreshold": "8k"}
ORDER_BYTES = 2_000


def generate_large_orders(count: int) -> list[tuple]:
    """Generate orders with random account names that dominate row size and do not compress."""
    rng = random.Random(count)
    users = (rng.randbytes(ORDER_BYTES // 2).hex() for _ in range(count))
    timestamps = (str(START + timedelta(seconds=n)) for n in range(count))
    return [
        order(ts, buy("ACME", 10, 1.0), user=user)
        for ts, user in zip(timestamps, users)
    ]


def test_price_alerts_filter_out_trades_near_feed_price_before_shuffle(spark, tmp_path):
    prices = {"CALM": [10.0] * 5_000, "EDGE": [9.5, 10.5], "WILD": [9.49, 10.0, 10.51]}
    lines = [
        (ticker, price)
        for ticker, trade_prices in prices.items()
        for price in trade_prices
    ]
    trades_df = spark.createDataFrame(
        [(n, 1, START + timedelta(minutes=5), *line) for n, line in enumerate(lines)],
        "doc_id bigint, line_no int, timestamp timestamp_ntz, ticker string, price double",
    )
    feed_df = spark.createDataFrame(
        [
            (ticker, START + timedelta(hours=n), 10.0)
            for ticker in prices
            for n in range(200)
        ],
        "ticker string, feed_time timestamp_ntz, feed_price double",
    )
    with session_settings(spark, LOW_BROADCAST_THRESHOLD_CONF), measured_traffic(
        spark, tmp_path
    ) as metrics:
        alerts = price_alerts(trades_df, feed_df).select("ticker", "price").collect()
    assert_same_rows(alerts, [("WILD", 9.49), ("WILD", 10.51)])
    assert 0 < metrics.shuffled_rows < len(lines) / 4


def test_upsert_shuffles_each_order_once(spark, tmp_path, out_dir):
    orders = generate_large_orders(600)
    current_orders = CurrentOrders(spark, out_dir)
    amended = order("2024-10-02 10:00:00", order_id=orders[0][3])
    with measured_traffic(spark, tmp_path) as metrics:
        for batch_id, docs in enumerate([orders[:300], [*orders[300:], amended]]):
            current_orders.upsert(batch_id, create_table_df(spark, "order_docs", docs))
    expected = [(amended[0], 2), *((doc[0], 1) for doc in orders[1:])]
    assert_same_rows(current_orders.table.read().select("doc_id", "versions"), expected)
    assert 0 < metrics.shuffled_bytes < 1.3 * len(orders) * ORDER_BYTES


def test_inserts_keep_existing_files_until_partition_hits_file_limit(
    spark, out_dir, monkeypatch
):
    monkeypatch.setattr(tables, "CROWDED_FILES", 2)
    orders = generate_large_orders(3)
    current_orders = CurrentOrders(spark, out_dir)
    file_sets = []
    for batch_id, doc in enumerate(orders):
        current_orders.upsert(batch_id, create_table_df(spark, "order_docs", [doc]))
        file_sets.append(list_data_files(current_orders.table.path))
    assert file_sets[0] < file_sets[1] and len(file_sets[2]) == 1
    assert_same_rows(
        current_orders.table.read().select("doc_id"), [doc[:1] for doc in orders]
    )


def generate_varied_orders(count: int) -> list[tuple]:
    rng = random.Random(count)
    timestamps = (
        str(START + timedelta(minutes=rng.randrange(180))) for _ in range(count)
    )
    lines = (
        buy(rng.choice("AAABC"), rng.randint(1, 99), 5.0) for _ in range(2 * count)
    )
    users = (rng.choice(["ann", "ann", "bob", "", None]) for _ in range(count))
    return [
        order(ts, next(lines), next(lines), user=user)
        for ts, user in zip(timestamps, users)
    ]


def test_anomaly_scoring_shuffles_each_line_twice(spark, tmp_path):
    orders_df = create_table_df(spark, "order_docs", generate_varied_orders(3_000))
    feed_df = create_table_df(spark, "stock_prices", [(START, "A", 5.1)])
    broadcast_conf = {"spark.sql.autoBroadcastJoinThreshold": "500"}
    with session_settings(spark, broadcast_conf), measured_traffic(
        spark, tmp_path
    ) as metrics:
        assert len(anomalies.score_orders(orders_df, feed_df).collect()) == 3_000
    assert 0 < metrics.shuffled_rows < 2.3 * 6_000


def test_splitting_skewed_accounts_preserves_anomaly_scores(spark, monkeypatch):
    orders_df = create_table_df(spark, "order_docs", generate_varied_orders(200))
    feed_df = create_table_df(
        spark, "stock_prices", [(START, "A", 5.1), (START, "B", 5.5)]
    )
    expected = sorted(anomalies.score_orders(orders_df, feed_df).collect())
    monkeypatch.setattr(anomalies, "LINES_PER_PART", 20)
    actual = sorted(anomalies.score_orders(orders_df, feed_df).collect())
    assert [tuple(row) for row in actual] == [
        pytest.approx(tuple(row)) for row in expected
    ]


def test_sliding_windows_are_written_without_extra_shuffle(spark, tmp_path, out_dir):
    midnight = at("2024-10-02 00:00:00")
    tickers = [f"T{n}" for n in range(200)]
    orders = [order(str(midnight), buy(ticker, 10, 2.0)) for ticker in tickers]
    job = SlidingVwap(create_table_df(spark, "order_docs", orders), out_dir)
    with measured_traffic(spark, tmp_path) as metrics:
        for batch_id in range(2):
            job.take_batch(job.stream, batch_id)
    window_starts = [midnight - timedelta(minutes=offset) for offset in (0, 5, 10)]
    expected = [
        (ticker, start, 2, 20, 2.0) for ticker in tickers for start in window_starts
    ]
    assert_same_rows(job.result(), expected)
    assert 0 < metrics.shuffled_rows < 3.5 * len(expected)


def create_fragmented_month_table(
    spark, out_dir: str, orders: list[tuple]
) -> tables.MergeTable:
    df = create_table_df(spark, "order_docs", orders).withColumn(
        "month", F.lit("2024-10")
    )
    table = tables.MergeTable(spark, out_dir, "orders", df.schema)
    table.add(0, df.repartition(12))
    return table


def test_compaction_shuffles_full_rows_once(spark, tmp_path, out_dir):
    orders = generate_large_orders(650)
    sort_cols = ["timestamp", "doc_id"]
    orders[:150] = [(*doc[:2], None, *doc[3:]) for doc in orders[:150]]
    table = create_fragmented_month_table(spark, out_dir, orders)
    with measured_traffic(spark, tmp_path) as metrics:
        compact(table, sort_cols, rows_per_file=100)
    file_stats = get_file_stats(table, sort_cols).orderBy("file_no").collect()
    assert [stats.rows for stats in file_stats] == [100] * 6 + [50]
    assert not any(stats.overlaps for stats in file_stats)
    assert 0 < metrics.shuffled_bytes < 1.3 * len(orders) * ORDER_BYTES


def test_compaction_splits_rows_with_equal_sort_keys_across_files(spark, out_dir):
    table = create_fragmented_month_table(
        spark, out_dir, [order(str(START)) for _ in range(50)]
    )
    compact(table, ["timestamp"], rows_per_file=10)
    assert_same_rows(get_file_stats(table, ["timestamp"]).select("rows"), [(10,)] * 5)


def test_average_cost_bounds_task_size_for_long_trade_history(
    spark, tmp_path, monkeypatch
):
    rng = random.Random(1)
    sides = rng.choices([buy, sell], k=4_000)
    lines = [side("ACME", rng.randint(1, 99), rng.randint(1, 9) / 2) for side in sides]
    orders = [
        order(str(START + timedelta(seconds=n)), line) for n, line in enumerate(lines)
    ]
    trades_df = account_trades(create_table_df(spark, "order_docs", orders))
    expected = tuple(compute_average_costs(trades_df).first())
    monkeypatch.setattr(workspace, "ROWS_PER_TASK", 200, raising=False)
    monkeypatch.setattr(series, "ROWS_PER_SLICE", 50, raising=False)
    with measured_traffic(spark, tmp_path) as metrics:
        assert [tuple(row) for row in compute_average_costs(trades_df).collect()] == [
            pytest.approx(expected)
        ]
    assert 0 < metrics.most_rows_in_a_task < 3 * 200


def test_deduplication_shuffles_each_order_once(spark, tmp_path, out_dir):
    orders = generate_large_orders(600)
    duplicates = [(10**9 + n, *orders[n][1:]) for n in (0, 400)]
    amended = (10**9 + 1, *orders[1][1:5], [buy("ACME", 20, 1.0)])
    with measured_traffic(spark, tmp_path) as metrics:
        for batch_id, docs in enumerate(
            [orders[:300], [*orders[300:], *duplicates, amended]]
        ):
            job = OrderDedup(create_table_df(spark, "order_docs", docs), out_dir)
            job.take_batch(job.stream, batch_id)
    expected = [doc[:1] for doc in (*orders, amended)]
    assert_same_rows(job.orders.read().select("doc_id"), expected)
    assert 0 < metrics.shuffled_bytes < 1.3 * len(orders) * ORDER_BYTES
