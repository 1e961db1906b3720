"""Joins between a large, possibly skewed table and its lookup tables."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tapehouse.functions import ColumnOrName, integer_divide
from tapehouse.functions.times import DAY, to_seconds_since_origin
from tapehouse.operators.blocks import BLOCK, assign_overlapping_blocks
from tapehouse.workspace import materialize_as_parquet


def skew_aware_join(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Equi-join on ``keys`` so that adaptive query execution (AQE) can always split hot keys.

    Spark broadcasts ``lookup`` if it is small enough. Otherwise AQE splits skewed partitions,
    but only if both sides were shuffled for this join and nothing downstream relies on its
    partitioning; a lookup that was just aggregated by ``keys`` silently disables this.
    Adding one bit of the key hash as a join key forces a dedicated partitioning; the full
    hash would add eight incompressible bytes to every shuffled row.
    """
    key_hash = {"_key_hash": F.xxhash64(*keys).bitwiseAND(1)}
    key_casts = {key: F.col(key).cast(dict(df.dtypes)[key]) for key in keys}
    hashed_lookup = lookup.withColumns(key_casts).withColumns(key_hash)
    return (
        df.withColumns(key_hash)
        .join(hashed_lookup, [*keys, *key_hash], how)
        .drop(*key_hash)
    )


def anti_join_history(df: DataFrame, history: DataFrame, keys: list[str]) -> DataFrame:
    """Return the rows of ``df`` (unique by key) whose keys are not in a much larger ``history``.

    A plain anti join could only broadcast the history. Finding the existing keys first lets Spark
    broadcast a small batch instead, so the history is scanned but not shuffled.
    """
    existing_keys = history.select(*keys).join(df, keys, "left_semi")
    return df.join(existing_keys, keys, "left_anti")


class DuplicateCandidates:
    """Non-null ``key`` values that may be duplicated in ``df`` or already exist in ``history``.

    Candidates are detected by hash, which avoids shuffling wide rows just to confirm that their
    keys are unique. Hashes can collide, so rows from `suspects` still need an exact comparison.
    """

    def __init__(self, df: DataFrame, history: DataFrame, key: ColumnOrName):
        key_hash = F.xxhash64(key)
        batch_hashes, history_hashes = (
            source_df.filter(F.isnotnull(key)).select(key_hash.alias("_repeat"))
            for source_df in (df, history)
        )
        duplicates = (
            batch_hashes.groupBy("_repeat")
            .count()
            .filter(F.col("count") > 1)
            .drop("count")
        )
        self._hashes = materialize_as_parquet(
            duplicates.union(
                history_hashes.join(batch_hashes, "_repeat", "left_semi")
            ).distinct()
        )
        self._matches = key_hash == F.col("_repeat")

    def suspects(self, df: DataFrame) -> DataFrame:
        return df.join(self._hashes, self._matches, "left_semi")

    def others(self, df: DataFrame) -> DataFrame:
        return df.join(self._hashes, self._matches, "left_anti")


def asof_join(
    df: DataFrame,
    events: DataFrame,
    keys: Sequence[str],
    row_time_col: str,
    event_time_col: str,
    max_age: int | None = None,
) -> DataFrame:
    """Left-join each row to the latest event with the same key at or before its timestamp.

    Row timestamps are whole seconds; event timestamps may be finer. Events expire after ``max_age``
    seconds, if set. Timestamp ties resolve to the greatest event, compared column by column.

    Both sides are first deduplicated to one row per key and second, then matched with a window
    partitioned by key and day. The full input rows take part in only one equi-join.
    """
    payload_cols = [
        name for name in events.columns if name not in (*keys, event_time_col)
    ]
    event_time = F.col(event_time_col)
    effective_second = to_seconds_since_origin(
        event_time + F.expr("INTERVAL '0.999999' SECOND")
    )
    latest_events = (
        events.dropna(subset=[*keys, event_time_col])
        .groupBy(*keys, effective_second.alias("_second"))
        .agg(F.max(F.struct(event_time_col, *payload_cols)).alias("_event"))
    )
    left_df = df.withColumn("_second", to_seconds_since_origin(row_time_col))
    probes = (
        left_df.select(*keys, "_second")
        .distinct()
        .withColumns(
            {BLOCK: integer_divide(F.col("_second"), DAY), "_asked": F.lit(True)}
        )
    )
    if max_age is None:
        candidate_events = _carry_forward_events(latest_events, probes, keys)
    else:
        candidate_events = assign_overlapping_blocks(
            latest_events, "_second", DAY, before=max_age
        )

    running_window = (
        Window.partitionBy(*keys, BLOCK)
        .orderBy("_second", F.col("_asked").asc_nulls_first())
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    matches = (
        candidate_events.unionByName(probes, allowMissingColumns=True)
        .withColumn("_event", F.last("_event", ignorenulls=True).over(running_window))
        .filter(F.col("_asked"))
        .select(*keys, "_second", "_event.*")
    )
    if max_age is not None:
        matches = matches.filter(
            F.col("_second") - to_seconds_since_origin(event_time) <= max_age
        )
    if not keys:
        # With at most one match per second, Spark can often broadcast these and not shuffle df.
        matches = materialize_as_parquet(matches)
    return skew_aware_join(left_df, matches, [*keys, "_second"], "left").drop("_second")


def _carry_forward_events(
    events: DataFrame, probes: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Bucket events by day, seeding each day with the latest earlier event regardless of age."""
    events_by_day = events.withColumn(BLOCK, integer_divide(F.col("_second"), DAY))
    prior_days_window = (
        Window.partitionBy(*keys)
        .orderBy(BLOCK)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    seed_events = (
        events_by_day.unionByName(probes, allowMissingColumns=True)
        .groupBy(*keys, BLOCK)
        .agg(F.max("_event").alias("_event"))
        .withColumn(
            "_event", F.last("_event", ignorenulls=True).over(prior_days_window)
        )
        .withColumn("_second", F.col(BLOCK) * DAY - 1)
    )
    return events_by_day.unionByName(seed_events)
