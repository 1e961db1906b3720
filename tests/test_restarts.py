"""Jobs that work in batches reach the right result when they are stopped again and again."""

from collections import Counter

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame

from tapehouse import filesystem
from tapehouse.catalog import discover_jobs
from tapehouse.sql_definitions import load_sql_definitions
from tests.comparison import assert_matches_sql
from tests.concurrency import started_ahead

JOBS = discover_jobs()
SQL_DEFINITIONS = load_sql_definitions()
BATCHED_JOBS = [
    *(name for name in SQL_DEFINITIONS if name.startswith("stream_")),
    "silver_incremental_refresh",
    "order_upsert_latest",
    "order_files_import",
    "market_csv_import",
    "silver_range_backfill",
    "monthly_report_restatement",
    "company_register_merge",
    "company_name_history",
    "dormant_account_erasure",
]
# A run is lost when it is about to note a batch as done for the first, fourth and eighth time.
CRASH_POINTS = (1, 4, 8)


class Stopped(Exception):
    """Stands for the loss of the application."""


@pytest.fixture(scope="module")
def interrupted_runs(request, spark, awkward_dir, tmp_path_factory):
    root = tmp_path_factory.mktemp("restarts")
    write_text = filesystem.write_text
    notes = Counter()

    def stopping(spark, path: str, text: str = "") -> None:
        name = path.removeprefix(f"{root}/").split("/")[0]
        if "/_done/" in path:
            notes[name] += 1
            if notes[name] in CRASH_POINTS:
                raise Stopped
        write_text(spark, path, text)

    def run_to_the_end(name: str, restarts_left: int = len(CRASH_POINTS)) -> DataFrame:
        try:
            return JOBS[name](spark, awkward_dir, f"{root}/{name}")
        except (Stopped, StreamingQueryException) as error:
            if not restarts_left or Stopped.__name__ not in f"{error!r} {error}":
                raise
        return run_to_the_end(name, restarts_left - 1)

    def run(name: str) -> None:
        assert_matches_sql(run_to_the_end(name), awkward_dir, SQL_DEFINITIONS[name])
        assert notes[name] > CRASH_POINTS[0]
        assert_matches_sql(run_to_the_end(name), awkward_dir, SQL_DEFINITIONS[name])

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(filesystem, "write_text", stopping)
        with started_ahead(request, run) as running:
            yield running


@pytest.mark.parametrize("name", BATCHED_JOBS)
def test_job_resumes_without_losing_or_repeating_input(request, interrupted_runs, name):
    interrupted_runs[request.node.nodeid].result()
