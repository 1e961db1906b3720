"""Test the query plan properties that let jobs scale to very large tables."""

import re
from contextlib import nullcontext
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tapehouse.catalog import discover_jobs
from tapehouse.operators.joins import skew_aware_join, anti_join_history
from tapehouse.operators.ranking import top_k
from tapehouse.plans.reports import fourth_quarter_rows, fourth_quarter_silver
from tapehouse.plans.silver import SILVER_SOURCES, build_silver, write_silver
from tapehouse.sources.tables import read_tables
from tapehouse.workspace import (
    CHECKPOINT_DIR_KEY,
    cached,
    checkpoint_dataframe,
    materialize_as_parquet,
    get_shared_dir,
)
from tests.builders import list_data_files, session_settings

NO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


@pytest.fixture
def plan_of(capsys):
    def explain(df: DataFrame, mode: str = "formatted") -> str:
        capsys.readouterr()
        df.explain(mode)
        return capsys.readouterr().out

    return explain


@pytest.fixture
def silver(spark, sample_dir) -> DataFrame:
    return build_silver(*read_tables(spark, sample_dir, *SILVER_SOURCES))


def test_silver_prunes_nested_fields_and_parses_timestamps_once(silver, plan_of):
    plan = plan_of(silver)
    lines_schema = "array<struct<ticker:string,shares:int,price:double>>"
    assert f"ReadSchema: struct<timestamp:string,transactions:{lines_schema}>" in plan
    assert plan.count("RLIKE") == 1
    assert "partial_sum(shares" in plan
    assert "rangepartitioning" not in plan


def test_q4_filter_prunes_month_partitions(silver, out_dir, plan_of):
    plan = plan_of(fourth_quarter_rows(write_silver(silver, out_dir)))
    assert re.search(r"PartitionFilters: .*IN \(10,11,12\)", plan)


def test_q4_filters_for_every_year_are_pushed_down_to_both_raw_sources(
    spark, sample_dir, plan_of
):
    with session_settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        plan = plan_of(
            fourth_quarter_silver(*read_tables(spark, sample_dir, *SILVER_SOURCES))
        )
    bounds = ".*".join(
        rf"GreaterThanOrEqual\(timestamp,{year}-10-01.*LessThan\(timestamp,{year + 1}-01-01"
        for year in (2023, 2024)
    )
    assert len(re.findall(f"PushedFilters: .*{bounds}", plan)) == 2


def test_date_range_filter_is_pushed_down_to_order_scan(spark, sample_dir, plan_of):
    plan = plan_of(discover_jobs()["session_orders"](spark, sample_dir))
    assert (
        "GreaterThanOrEqual(timestamp,2024-10-01), LessThan(timestamp,2025-01-01)"
        in plan
    )
    assert "transactions" not in plan


def test_skew_join_splits_hot_key_with_aggregated_lookup(spark, plan_of):
    skewed_key = F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id") % 1000)
    df = spark.range(0, 30_000, 1, 12).withColumn("key", skewed_key)
    small_partition_conf = {
        "spark.sql.shuffle.partitions": "40",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
    }
    with session_settings(spark, NO_BROADCAST_CONF | small_partition_conf):
        joined_df = skew_aware_join(df, df.groupBy("key").count(), ["key"])
        assert len(joined_df.collect()) == 30_000
        assert "skew=true" in plan_of(joined_df)


@pytest.mark.parametrize(("limit", "is_broadcast"), [("100k", True), ("1k", False)])
def test_lookup_is_broadcast_only_below_size_threshold(
    spark, plan_of, limit, is_broadcast
):
    df = spark.range(100_000).withColumn("key", F.col("id") % 1000)
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": limit}):
        plan = plan_of(
            skew_aware_join(
                df, materialize_as_parquet(df.groupBy("key").count()), ["key"]
            )
        )
    assert ("BroadcastHashJoin" in plan) == is_broadcast
    assert ("hashpartitioning" in plan) != is_broadcast


def test_anti_join_of_small_batch_does_not_shuffle_history(spark, plan_of):
    plan = plan_of(
        anti_join_history(spark.range(10), spark.range(10**12), ["id"]), "simple"
    )
    assert re.search(
        r"BroadcastHashJoin .* LeftSemi.*\n.*Range \(0, 1000000000000", plan
    )


def test_top_k_limits_each_group_before_the_shuffle(spark, plan_of):
    df = spark.range(100).withColumn("key", F.col("id") % 2)
    plan = plan_of(top_k(df, ["key"], ["id"], 3), "simple")
    assert re.search(r"WindowGroupLimit .* Partial", plan)


def test_small_cached_batch_is_written_as_one_file(spark, out_dir):
    totals_df = spark.range(1000).groupBy((F.col("id") % 500).alias("key")).count()
    with session_settings(spark, {"spark.sql.shuffle.partitions": "200"}), cached(
        totals_df
    ):
        totals_df.write.parquet(out_dir)
    assert len(list_data_files(out_dir)) == 1


def test_checkpoints_are_written_to_configured_shared_dir(spark):
    checkpoint_dir = Path(spark.conf.get(CHECKPOINT_DIR_KEY))
    initial_paths = set(checkpoint_dir.glob("*/rdd-*"))
    df = checkpoint_dataframe(spark.range(10))
    assert set(checkpoint_dir.glob("*/rdd-*")) - initial_paths
    assert df.count() == 10


@pytest.mark.parametrize("setting", [None, "hdfs:///shared"])
def test_cluster_never_falls_back_to_local_dir(setting):
    checkpoint_dirs = []
    mock_context = SimpleNamespace(
        master="yarn",
        getCheckpointDir=lambda: None,
        setCheckpointDir=checkpoint_dirs.append,
    )
    mock_spark = SimpleNamespace(
        sparkContext=mock_context, conf={CHECKPOINT_DIR_KEY: setting}
    )
    with (
        nullcontext()
        if setting
        else pytest.raises(RuntimeError, match=CHECKPOINT_DIR_KEY)
    ):
        assert get_shared_dir(mock_spark) == setting
    assert checkpoint_dirs == ([setting] if setting else [])
