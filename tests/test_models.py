"""Test the models against reference implementations, held-out data and synthetic patterns."""

import math
import random
from collections import Counter, defaultdict
from datetime import timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tapehouse.market.orders import trades
from tapehouse.market.prices import quotes
from tapehouse.models.anomalies import order_anomaly_scores, score_orders
from tapehouse.models.factors import factor_loadings, return_factors
from tapehouse.models.recommendations import ticker_recommendations
from tapehouse.models.segments import FEATURE_COLUMNS, trader_segments
from tapehouse.models.volatility import fit_garch, volatility_forecast
from tapehouse.models.volume_forecast import (
    forecast_errors,
    forecast_volumes,
    hourly_volume_forecast,
)
from tapehouse.sources.tables import read_table
from tests.builders import at, buy, create_table_df, order, write_tables
from tests.comparison import query_rows, assert_same_rows

START = at("2024-10-01 10:00")


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def test_factors_match_numpy_svd(spark, data_dir):
    rows = query_rows(
        data_dir,
        "SELECT ticker, day, daily_return FROM closes WHERE daily_return NOTNULL",
    )
    by_ticker_and_day = pd.DataFrame(rows).pivot(index=0, columns=1, values=2)
    returns = by_ticker_and_day.dropna(thresh=20).clip(-0.2, 0.2)
    u, singular_values, _ = np.linalg.svd(
        returns.sub(returns.mean(axis=1), axis=0).fillna(0)
    )
    loadings = u[:, :3] * singular_values[:3] * np.sign(u[:, :3].sum(axis=0))
    expected = [
        (
            ticker,
            factor + 1,
            float(loading),
            float(singular_values[factor] ** 2 / (singular_values**2).sum()),
        )
        for ticker, row in zip(returns.index, loadings)
        for factor, loading in enumerate(row)
    ]
    assert_same_rows(return_factors(spark, data_dir), expected)


def test_factors_with_zero_explained_variance_are_dropped(spark):
    series = {"ZIGZAG": [10.0, 11.0] * 15, "FLAT": [5.0] * 30}
    feed = [
        (START + timedelta(days=day), ticker, price)
        for ticker, prices in series.items()
        for day, price in enumerate(prices)
    ]
    actual_df = factor_loadings(create_table_df(spark, "stock_prices", feed)).drop(
        "loading"
    )
    assert_same_rows(actual_df, [("ZIGZAG", 1, 1.0), ("FLAT", 1, 1.0)])


def assert_best_on_grid(fit, prices: list[float], grid: int = 20) -> None:
    squared_returns = np.diff(np.log(prices)).clip(-0.2, 0.2) ** 2
    param_grid = [(a / grid, b / grid) for a in range(grid) for b in range(grid - a)]
    (alpha, beta), base_variance = np.array(param_grid).T, squared_returns.mean()
    variance, loss = base_variance, 0
    for squared_return in squared_returns:
        loss += (np.log(variance) + squared_return / variance) / len(squared_returns)
        variance = (
            base_variance * (1 - alpha - beta)
            + alpha * squared_return
            + beta * variance
        )
    fit_idx = param_grid.index((fit.alpha, fit.beta))
    expected = (
        len(squared_returns),
        base_variance,
        loss[fit_idx],
        loss.min(),
        math.sqrt(variance[fit_idx]),
    )
    actual = (fit.return_count, fit.base_variance, fit.loss, fit.loss, fit.forecast)
    assert actual == pytest.approx(expected, rel=1e-9)


def test_garch_fits_match_reference_implementation(spark, data_dir):
    query = """
        SELECT ticker, list(price ORDER BY ts) FROM quotes
        GROUP BY ticker HAVING count(*) > 100 AND min(price) < max(price)"""
    series = dict(query_rows(data_dir, query))
    fits = volatility_forecast(spark, data_dir).collect()
    assert sorted(fit.ticker for fit in fits) == sorted(series) != []
    for fit in fits:
        assert_best_on_grid(fit, series[fit.ticker])


def test_garch_fit_matches_reference_when_series_spans_multiple_tasks(spark):
    log_returns = np.repeat([0.001, 0.03] * 150, 20) * np.random.default_rng(7).normal(
        size=6000
    )
    prices = (100 * np.exp(log_returns.cumsum())).tolist()
    feed = [
        (START + timedelta(seconds=n), "LONG", price) for n, price in enumerate(prices)
    ]
    (fit,) = fit_garch(
        quotes(create_table_df(spark, "stock_prices", feed)), grid=5
    ).collect()
    assert fit.beta > 0
    assert_best_on_grid(fit, prices, grid=5)


def test_volume_forecast_covers_every_held_out_hour(spark, awkward_dir):
    query = """
        SELECT *, coalesce(
            avg(log_volume) FILTER (datetime < '2025-01-01') OVER (PARTITION BY ticker),
            avg(log_volume) FILTER (datetime < '2025-01-01') OVER ())
        FROM (
            SELECT ticker, date_trunc('hour', ts) AS datetime, ln(sum(shares)) AS log_volume
            FROM trades GROUP BY ALL)
        QUALIFY datetime >= '2025-01-01'"""
    forecast = hourly_volume_forecast(spark, awkward_dir).collect()
    assert_same_rows([row[:-1] for row in forecast], query_rows(awkward_dir, query))
    assert all(math.isfinite(row.predicted) for row in forecast)


def test_volume_forecast_beats_baseline(spark, large_sample_dir):
    errors = forecast_errors(hourly_volume_forecast(spark, large_sample_dir)).first()
    assert errors.predicted_rmse < 0.98 * errors.baseline_rmse


def test_volume_forecast_has_no_leakage_from_current_or_future_hours(spark, sample_dir):
    cutoff = F.lit("2025-01-15 10:00:00").cast("timestamp_ntz")
    original_df = trades(read_table(spark, sample_dir, "order_docs"))
    perturbed_shares = F.when(F.col("timestamp") < cutoff, F.col("shares")).otherwise(7)
    perturbed_df = original_df.withColumn("shares", perturbed_shares)
    original_forecast_df, perturbed_forecast_df = (
        forecast_volumes(df).where(F.col("datetime") <= cutoff).drop("log_volume")
        for df in (original_df, perturbed_df)
    )
    assert_same_rows(original_forecast_df, perturbed_forecast_df)


def test_segments_are_compact_and_assign_accounts_to_nearest_centroid(
    spark, sample_dir
):
    accounts = trader_segments(spark, sample_dir).toPandas()
    features = accounts[list(FEATURE_COLUMNS)]
    scaled_features = (features - features.mean()) / features.std(ddof=0)
    centroids = scaled_features.groupby(accounts["segment"]).mean()
    distances = ((scaled_features.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(
        axis=2
    )
    assert list(centroids.index) == [0, 1, 2, 3]
    assert (distances.argmin(axis=1) == accounts["segment"]).mean() >= 0.95
    assert (
        distances[accounts.index, accounts["segment"]].sum() <= scaled_features.size / 2
    )


def test_segments_include_features_for_every_trading_account(spark, awkward_dir):
    query = """
        SELECT user_id, ln(count(*)), ln(avg(shares * price)), avg((action = 'buy')::INT)
        FROM account_trades GROUP BY user_id"""
    accounts_df = trader_segments(spark, awkward_dir)
    assert_same_rows(accounts_df.drop("segment"), query_rows(awkward_dir, query))


def test_accounts_with_identical_features_share_one_segment(spark, tmp_path):
    orders = [order(str(START), buy("ACME", 10, 0.1), user=user) for user in "abc"]
    actual_df = trader_segments(spark, write_tables(tmp_path, order_docs=orders))
    assert [row.segment for row in actual_df.collect()] == [0, 0, 0]


def check_recommendations(spark, data_dir: str) -> tuple[int, int]:
    """Validate each account's recommendations; return model and popularity-baseline hit counts."""
    query = """
        SELECT DISTINCT user_id, ticker, ts < '2025-01-01'
        FROM account_trades JOIN company_info USING (ticker)"""
    train_tickers = defaultdict(set)
    holdout_pairs = set()
    recs_by_user = defaultdict(list)
    for user, ticker, is_training in query_rows(data_dir, query):
        if is_training:
            train_tickers[user].add(ticker)
        else:
            holdout_pairs.add((user, ticker))
    user_counts = Counter(
        ticker for tickers in train_tickers.values() for ticker in tickers
    )
    popular_tickers = sorted(
        user_counts, key=lambda ticker: (-user_counts[ticker], ticker)
    )
    recs = ticker_recommendations(spark, data_dir).collect()
    for rec in sorted(recs):
        recs_by_user[rec.user_id].append(rec)
        assert rec.hit == ((rec.user_id, rec.ticker) in holdout_pairs)
    assert recs_by_user.keys() <= train_tickers.keys()

    baseline_hits = 0
    for user, tickers in train_tickers.items():
        candidates = [ticker for ticker in popular_tickers if ticker not in tickers]
        baseline_hits += sum(
            (user, ticker) in holdout_pairs for ticker in candidates[:5]
        )
        user_recs, scores = recs_by_user[user], [
            rec.score for rec in recs_by_user[user]
        ]
        assert [rec.place for rec in user_recs] == list(
            range(1, len(candidates[:5]) + 1)
        )
        assert len({rec.ticker for rec in user_recs} & set(candidates)) == len(
            user_recs
        )
        assert scores == sorted(filter(math.isfinite, scores), reverse=True)
    return sum(rec.hit for rec in recs), baseline_hits


def test_recommendations_are_unseen_tickers_in_descending_score_order(
    spark, awkward_dir
):
    check_recommendations(spark, awkward_dir)


def test_recommendations_beat_popularity_baseline(spark, large_sample_dir):
    hits, baseline_hits = check_recommendations(spark, large_sample_dir)
    assert hits > baseline_hits


def test_injected_anomalies_score_highest_with_expected_reason(spark):
    rng = random.Random(8)
    profiles = {"ann": (10, "AAA", 100), "bob": (15, "BBB", 100_000)}

    def make_order(
        user: str, day: int, hour: int, ticker: str, shares: int, price=50.0
    ) -> tuple:
        line = buy(
            ticker, round(shares * rng.uniform(0.8, 1.2)), price + rng.random() / 10
        )
        return order(
            str((START + timedelta(days=day)).replace(hour=hour)), line, user=user
        )

    normal_orders = [
        make_order(user, day, *profile)
        for user, profile in profiles.items()
        for day in range(150)
    ]
    anomalies = {
        "size": make_order("ann", 3, 10, "AAA", 100_000),
        "hour": make_order("ann", 4, 15, "AAA", 100),
        "ticker": make_order("ann", 5, 10, "BBB", 100),
        "price_gap": make_order("ann", 6, 10, "AAA", 100, price=60.0),
    }
    orders = [*normal_orders, *anomalies.values()]
    feed = [(at(time), lines[0][0], 50.0) for _, _, time, _, _, lines in orders]
    scores_df = score_orders(
        create_table_df(spark, "order_docs", orders),
        create_table_df(spark, "stock_prices", feed),
    )
    top_df = (
        scores_df.orderBy(F.desc("score"))
        .limit(len(anomalies))
        .select("doc_id", "reason")
    )
    assert_same_rows(
        top_df, [(document[0], reason) for reason, document in anomalies.items()]
    )


def test_every_order_gets_a_finite_anomaly_score(spark, awkward_dir):
    scores = order_anomaly_scores(spark, awkward_dir).collect()
    all_orders = query_rows(awkward_dir, "SELECT doc_id, user_id FROM order_docs")
    assert_same_rows([row[:2] for row in scores], all_orders)
    assert all(0 <= row.score < math.inf for row in scores)
