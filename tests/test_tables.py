"""Tests that batched tables apply each batch exactly once, wherever a run is interrupted."""

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tapehouse import filesystem
from tapehouse.schemas import TABLE_SCHEMAS
from tapehouse.sinks import tables
from tapehouse.sinks.tables import AppendTable, DailyLog, MergeTable
from tapehouse.sources import arrivals
from tapehouse.sources.arrivals import BatchPlanner, ChangedFileError
from tests.builders import list_data_files, append_data_file, tick
from tests.comparison import assert_same_rows


class SimulatedCrash(Exception):
    """Raised to simulate an application crash."""


@pytest.fixture
def counts(spark):
    return lambda *rows: spark.createDataFrame(
        list(rows), "key string, n bigint, month string"
    )


@pytest.fixture
def totals(spark, counts, out_dir) -> MergeTable:
    table = MergeTable(spark, out_dir, "totals", counts().schema)
    table.merge(0, counts(("a", 1, "2024-09"), ("a", 2, "2024-10")), add_up)
    return table


def add_up(rows: DataFrame) -> DataFrame:
    return rows.groupBy("key", "month").agg(F.sum("n").alias("n"))


def test_merge_is_idempotent_and_preserves_other_partitions(totals, counts):
    september_files = list_data_files(f"{totals.path}/month=2024-09")
    for _ in range(2):
        totals.merge(1, counts(("a", 5, "2024-10")), add_up)
    assert_same_rows(totals.read(), [("a", 1, "2024-09"), ("a", 7, "2024-10")])
    assert list_data_files(f"{totals.path}/month=2024-09") == september_files
    assert not list_data_files(f"{totals.path}/_staged")


@pytest.mark.parametrize(
    "moves_before_stop",
    range(4),
    ids=["staging", "ready", "half published", "published"],
)
def test_merge_retried_after_crash_applies_once(
    totals, counts, monkeypatch, moves_before_stop
):
    move_files = filesystem.move_files
    allowed_moves = iter(range(moves_before_stop))

    def move_then_crash(spark, source, target, moves):
        for name, new_name in moves.items():
            if next(allowed_moves, None) is None:
                raise SimulatedCrash
            move_files(spark, source, target, {name: new_name})
        if len(moves) > 1:
            raise SimulatedCrash

    changes_df = counts(("a", 3, "2024-09"), ("a", 5, "2024-10"))
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(filesystem, "move_files", move_then_crash)
        totals.merge(1, changes_df, add_up)
    totals.merge(1, changes_df, add_up)
    totals.merge(2, counts(("a", 10, "2024-10")), add_up)
    assert_same_rows(totals.read(), [("a", 4, "2024-09"), ("a", 17, "2024-10")])
    assert not list_data_files(f"{totals.path}/_staged")


def test_read_during_merge_has_no_side_effects_and_rows_are_written_once(
    totals, counts, monkeypatch
):
    move_files = filesystem.move_files
    observed_totals = set()
    staged_mtimes = set()

    def read_then_move(*args):
        observed_totals.add(totals.read().agg(F.sum("n")).first()[0])
        staged_mtimes.update(
            mtime for _, mtime in list_data_files(f"{totals.path}/_staged")
        )
        move_files(*args)

    monkeypatch.setattr(filesystem, "move_files", read_then_move)
    totals.merge(1, counts(("a", 5, "2024-10")), add_up)
    assert observed_totals == {3}
    assert staged_mtimes == {
        mtime for _, mtime in list_data_files(f"{totals.path}/month=2024-10")
    }


def test_rewrite_can_empty_a_partition(spark, totals):
    totals.rewrite(1, ["2024-09", "2024-10"], lambda rows: rows.filter(F.col("n") > 1))
    assert_same_rows(spark.read.parquet(totals.path), [("a", 2, "2024-10")])


def test_append_overwrites_batch_with_same_id(spark, counts, out_dir):
    table = AppendTable(spark, out_dir, "log", counts().schema, ["month"])
    assert table.read().collect() == []
    for batch_id, key, month in [
        (0, "a", "2024-09"),
        (1, "b", "2024-09"),
        (1, "c", "2024-10"),
    ]:
        table.append(batch_id, counts((key, 1, month)))
    assert_same_rows(table.read().select("key"), [("a",), ("c",)])
    assert_same_rows(table.read(before=1).select("key"), [("a",)])


def test_daily_log_compacts_files_and_appends_idempotently(spark, out_dir, monkeypatch):
    monkeypatch.setattr(tables, "CROWDED_FILES", 3)
    days = ["2024-10-01"]
    df = spark.range(7).withColumn("day", F.lit(days[0]))
    log = DailyLog(spark, out_dir, "log", df.schema)
    for batch_id in (0, 1, 2, 3, 3, 4, 5, 6):
        stored_df = log.append(batch_id, days, df.filter(F.col("id") == batch_id))
        assert_same_rows(stored_df, [(batch_id, days[0])])
        assert len(list_data_files(log.path)) <= 3
    assert_same_rows(log.history(days, before=5), df.filter("id < 5"))


@pytest.fixture
def inbox(spark, out_dir) -> AppendTable:
    return AppendTable(spark, out_dir, "inbox", TABLE_SCHEMAS["market_index"])


def test_late_arriving_data_does_not_change_planned_batches(inbox, tmp_path):
    initial_rows = [(None, None), *(tick(f"2024-10-0{day}") for day in range(1, 8))]
    late_rows = [
        tick("2024-12-24"),
        tick("2024-10-07"),
        tick("2020-01-01"),
        (None, None),
    ]
    append_data_file(tmp_path, "market_index", initial_rows)
    planned_batches = BatchPlanner(inbox, str(tmp_path), "market_index").pending()
    assert [batch_id for batch_id, _ in planned_batches] == [0, 1, 2]
    inbox.append(*planned_batches[0])

    append_data_file(tmp_path, "market_index", late_rows)
    resumed_batches = BatchPlanner(inbox, str(tmp_path), "market_index").pending()
    assert [batch_id for batch_id, _ in resumed_batches[:3]] == [1, 2, 3]
    for batch in resumed_batches:
        inbox.append(*batch)
    assert_same_rows(inbox.read(), initial_rows + late_rows)


def test_batches_respect_byte_limit(inbox, tmp_path, monkeypatch):
    files = [
        append_data_file(tmp_path, "market_index", [tick("2024-10-01")])
        for _ in range(12)
    ]
    monkeypatch.setattr(arrivals, "BATCH_BYTES", 2 * files[0].stat().st_size)
    batches = BatchPlanner(inbox, str(tmp_path), "market_index").pending()
    assert [batch_df.count() for _, batch_df in batches] == [2] * 6


def test_file_modified_after_planning_raises_error(inbox, tmp_path):
    file = append_data_file(tmp_path, "market_index", [tick("2024-10-01")])
    BatchPlanner(inbox, str(tmp_path), "market_index")
    file.write_bytes(file.read_bytes() * 2)
    with pytest.raises(ChangedFileError, match=file.name):
        BatchPlanner(inbox, str(tmp_path), "market_index")
