"""Test that every job with a SQL definition matches that query's result row for row."""

import pytest

from tapehouse.catalog import discover_jobs
from tapehouse.sql_definitions import load_sql_definitions
from tests.comparison import assert_matches_sql
from tests.concurrency import started_ahead

JOBS = discover_jobs()
SQL_DEFINITIONS = load_sql_definitions()


@pytest.fixture(scope="module")
def comparisons(request, spark, sample_dir, awkward_dir, empty_dir):
    data_dirs = {"sample": sample_dir, "awkward": awkward_dir, "empty": empty_dir}

    def compare(name: str, tables: str) -> None:
        assert_matches_sql(
            JOBS[name](spark, data_dirs[tables]),
            data_dirs[tables],
            SQL_DEFINITIONS[name],
        )

    with started_ahead(request, compare) as futures:
        yield futures


@pytest.mark.parametrize("tables", ["sample", "awkward", "empty"])
@pytest.mark.parametrize("name", SQL_DEFINITIONS)
def test_job_matches_sql_definition(request, comparisons, name, tables):
    comparisons[request.node.nodeid].result()


@pytest.mark.parametrize("name", sorted(JOBS.keys() - SQL_DEFINITIONS.keys()))
def test_job_without_sql_definition_returns_no_rows_for_empty_tables(
    spark, empty_dir, name
):
    assert JOBS[name](spark, empty_dir).collect() == []
