"""Tests that time-series jobs return the same result when a hot key spans many partitions."""

import pytest

from tapehouse.catalog import discover_jobs
from tapehouse.sql_definitions import load_sql_definitions
from tests.comparison import assert_matches_sql
from tests.concurrency import started_ahead

SERIES_JOBS = [
    "average_cost_basis",
    "fifo_realized_gains",
    "intraday_running_vwap",
    "max_drawdown",
    "price_ema_macd",
    "bad_quote_detection",
    "order_arrival_delays",
    "order_resend_log",
    "company_name_history",
]


@pytest.fixture(scope="module")
def spread_runs(request, spark, awkward_dir, many_partitions):
    def assert_job_matches_sql(name: str) -> None:
        assert_matches_sql(
            discover_jobs()[name](spark, awkward_dir),
            awkward_dir,
            load_sql_definitions()[name],
        )

    with started_ahead(request, assert_job_matches_sql) as futures:
        yield futures


@pytest.mark.parametrize("name", SERIES_JOBS)
def test_result_is_independent_of_partitioning(request, spread_runs, name):
    spread_runs[request.node.nodeid].result()
