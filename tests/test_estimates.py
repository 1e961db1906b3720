"""Tests that compare approximate jobs with exact results on realistic and edge-case data."""

import math
from collections import Counter
from datetime import timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from tapehouse.analytics import correlations
from tapehouse.analytics.correlations import (
    approx_twin_tickers,
    assign_lsh_buckets,
    choose_lsh_parameters,
)
from tapehouse.analytics.sketches import (
    approx_distinct_traders,
    approx_heavy_traders,
    approx_trade_value_quantiles,
)
from tapehouse.operators.tiles import tile_count
from tapehouse.workspace import materialize_as_parquet
from tests.awkward_market import NAN
from tests.builders import at, write_tables
from tests.comparison import query_rows


@pytest.fixture(params=["large_sample_dir", "awkward_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def index_by_key(rows, key_length: int) -> dict[tuple, tuple]:
    by_key = {tuple(row[:key_length]): tuple(row[key_length:]) for row in rows}
    assert len(by_key) == len(rows)
    return by_key


def test_approx_distinct_traders_are_within_tolerance(spark, data_dir):
    query = """
        SELECT grain, date_trunc(grain, ts)::DATE, ticker, count(*), count(DISTINCT user_id)
        FROM (SELECT *, unnest(['day', 'month', 'quarter']) AS grain FROM trades)
        WHERE user_id IS NOT NULL GROUP BY ALL"""
    exact = index_by_key(query_rows(data_dir, query), 3)
    actual = index_by_key(approx_distinct_traders(spark, data_dir).collect(), 3)
    assert actual.keys() == exact.keys()
    for key, (trade_count, trader_count) in exact.items():
        assert actual[key] == (
            trade_count,
            pytest.approx(trader_count, rel=0.05, abs=1),
        )


def test_quantile_rank_error_is_within_half_a_percent(spark, data_dir):
    query = """
        SELECT strftime(ts, '%Y-%m'), ticker, list(shares * price ORDER BY shares * price)
        FROM trades GROUP BY ALL"""
    exact = index_by_key(query_rows(data_dir, query), 2)
    actual = index_by_key(approx_trade_value_quantiles(spark, data_dir).collect(), 2)
    assert actual.keys() == exact.keys()
    for key, (values,) in exact.items():
        count, *estimates, max_value = actual[key]
        assert (count, max_value) == (len(values), values[-1])
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates):
            min_rank = max(math.floor((quantile - 0.005) * count), 1)
            max_rank = min(math.ceil((quantile + 0.005) * count), count)
            assert values[min_rank - 1] <= estimate <= values[max_rank - 1]


def test_finds_all_heavy_hitters_and_excludes_infrequent_traders(spark, data_dir):
    query = """
        SELECT strftime(ts, '%Y-%m'), user_id FROM dated_orders
        WHERE ts IS NOT NULL AND user_id IS NOT NULL"""
    order_counts = Counter(query_rows(data_dir, query))
    monthly_totals = Counter(month for month, _ in order_counts.elements())
    actual = index_by_key(approx_heavy_traders(spark, data_dir).collect(), 2)
    assert actual.keys() >= {
        key
        for key, count in order_counts.items()
        if count * 100 >= monthly_totals[key[0]]
    }
    for key, (estimate, month_orders) in actual.items():
        assert month_orders == monthly_totals[key[0]] <= order_counts[key] * 200
        assert abs(estimate - order_counts[key]) <= month_orders / 400


def assert_similar_pair_recall(spark, data_dir: str, at_least: int) -> None:
    query = "SELECT * FROM return_pairs WHERE common_days >= 60 AND correlation >= 0.9"
    exact = index_by_key(query_rows(data_dir, query), 2)
    actual = index_by_key(approx_twin_tickers(spark, data_dir).collect(), 2)
    assert actual == {pair: pytest.approx(exact.get(pair), abs=1e-9) for pair in actual}
    assert len(actual) >= 0.9 * len(exact) >= at_least


def test_similar_pair_recall_on_realistic_data(spark, large_sample_dir):
    assert_similar_pair_recall(spark, large_sample_dir, at_least=5)


def test_similar_pair_recall_with_gaps_constant_series_and_skewed_buckets(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(
        correlations, "tile_count", lambda size: tile_count(size, side=16)
    )
    rng = np.random.default_rng(6)
    cluster_ids = [0] * 50 + [1 + i // 2 for i in range(100)]
    log_returns = rng.normal(0, 0.02, (51, 80))[cluster_ids] + rng.normal(
        0, 0.006, (len(cluster_ids), 80)
    )
    prices = np.where(
        rng.random(log_returns.shape) < 0.01,
        NAN,
        100 * np.exp(log_returns.cumsum(axis=1)),
    )
    price_rows = [
        (at("2024-10-01 16:00") + timedelta(days=day), f"T{i}", float(price))
        for i, series in enumerate([*prices, [5] * 80, [5] * 80, prices[0, :60]])
        for day, price in enumerate(series)
    ]
    assert_similar_pair_recall(
        spark, write_tables(tmp_path, stock_prices=price_rows), at_least=100
    )


def test_lsh_needs_far_fewer_comparisons_than_brute_force():
    num_tickers = 10_000_000
    bits, bands = choose_lsh_parameters(num_tickers, 0.9)
    assert bands * num_tickers / 2**bits < num_tickers / 1000


def test_market_factor_does_not_skew_lsh_buckets(spark):
    rng = np.random.default_rng(7)
    num_pairs = 200
    comparisons = {}
    market = rng.normal(size=100)
    sectors = rng.normal(size=(10, 100))
    for size in (2_000, 16_000):
        factors = 0.8 * market + 0.4 * sectors[np.arange(size) % 10]
        series = factors + rng.normal(size=factors.shape)
        series[num_pairs : 2 * num_pairs] = series[:num_pairs] + rng.normal(
            0, 0.6, (num_pairs, 100)
        )
        vectors_df = spark.createDataFrame(
            enumerate(series.tolist()), "ticker int, vector array<double>"
        )
        bucketed_df = materialize_as_parquet(assign_lsh_buckets(vectors_df, 0.9))
        comparisons[size] = bucketed_df.agg(F.sum(F.col("count") - 1)).first()[0] / 2
        correlated_df = bucketed_df.filter(F.col("ticker") < 2 * num_pairs)
        bucket_counts_df = correlated_df.groupBy(
            (F.col("ticker") % num_pairs).alias("pair"), "band", "bucket"
        ).count()
        assert (
            bucket_counts_df.filter("count = 2").select("pair").distinct().count()
            > 0.9 * num_pairs
        )
    assert comparisons[16_000] / comparisons[2_000] < 8**1.5
