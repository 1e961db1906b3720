"""Test streaming jobs on out-of-order files, and the rules for finalizing hourly bars."""

import os
import random

import pytest

from tapehouse.catalog import discover_jobs
from tapehouse.cli import main
from tapehouse.functions.times import DAY
from tapehouse.sql_definitions import load_sql_definitions
from tapehouse.streaming.bars import ClosedHourBars
from tapehouse.streaming.sessions import UserSessions
from tests.awkward_market import EdgeCaseMarketGenerator
from tests.builders import at, buy, list_data_files, append_data_file, order
from tests.comparison import assert_matches_sql, assert_same_rows
from tests.concurrency import started_ahead

SQL_DEFINITIONS = load_sql_definitions()
ORDER_INDEPENDENT_JOBS = [
    name
    for name in SQL_DEFINITIONS
    if name.startswith("stream_") and name != "stream_closed_hour_bars"
]


@pytest.fixture(scope="module")
def shuffled_runs(request, spark, tmp_path_factory):
    """Run jobs on tables split randomly into three files, so most rows are months out of order."""
    root = tmp_path_factory.mktemp("shuffled")
    for table, rows in EdgeCaseMarketGenerator(seed=2).tables().items():
        random.Random(2).shuffle(rows)
        for offset in range(3):
            append_data_file(root, table, rows[offset::3])

    def run(name: str) -> None:
        actual_df = discover_jobs()[name](spark, str(root), str(root / name))
        assert_matches_sql(actual_df, str(root), SQL_DEFINITIONS[name])
        assert len(list((root / name).glob("checkpoints/*/commits/[0-9]"))) == 3
        assert not list_data_files(root / name / "inbox")

    with started_ahead(request, run) as futures:
        yield futures


@pytest.mark.parametrize("name", ORDER_INDEPENDENT_JOBS)
def test_job_streams_files_in_place_and_is_order_independent(
    request, shuffled_runs, name
):
    shuffled_runs[request.node.nodeid].result()


def test_bar_is_emitted_once_and_only_after_grace_period(spark, tmp_path, out_dir):
    def ingest_order(time: str, received: str) -> ClosedHourBars:
        time = f"2024-10-01 {time}"
        received = f"2024-10-01 {received}"
        append_data_file(
            tmp_path,
            "order_docs",
            [order(time, buy("ACME", 10, 2.0), received=received)],
        )
        job = ClosedHourBars.following(spark, str(tmp_path), out_dir)
        job.start().awaitTermination()
        return job

    morning_bar, evening_bar = (
        (at(f"2024-10-01 {hour}"), "ACME", 1, 10, 2.0) for hour in ("09:00", "20:00")
    )
    assert_same_rows(ingest_order("09:30:00", received="10:59:59").result(), [])
    assert_same_rows(
        ingest_order("20:00:00", received="11:00:00").result(), [morning_bar]
    )
    job = ingest_order("09:59:59", received="11:00:00")
    assert_same_rows(
        job.late.read().select("timestamp"), [(at("2024-10-01 09:59:59"),)]
    )
    job.finish()
    assert_same_rows(job.result(), [morning_bar, evening_bar])


def test_late_file_merges_two_sessions_across_month_boundary(spark, tmp_path, out_dir):
    before = "2024-09-30 23:40:00"
    between = "2024-10-01 00:10:00"
    after = "2024-10-01 00:40:00"
    for times, mtime in [([before, after], 100 * DAY), ([between], DAY)]:
        orders = [order(time, buy("ACME", 10, 1.0)) for time in times]
        os.utime(append_data_file(tmp_path, "order_docs", orders), (mtime, mtime))
        main(["follow", str(tmp_path), out_dir, UserSessions.name])
    stored_df = spark.read.parquet(f"{out_dir}/{UserSessions.name}").drop("day")
    assert_same_rows(stored_df, [("ann", at(before), at(after), 3, 30)])
