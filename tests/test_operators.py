"""Test the skew-safe operators against plain Python implementations on data with a hot key."""

import random
from collections import Counter, defaultdict
from datetime import timedelta
from itertools import pairwise

import pytest
from pyspark.sql import functions as F

from tapehouse.functions.times import DAY, HOUR
from tapehouse.operators.blocks import with_decayed_changes, apply_blocked_window
from tapehouse.operators.graph import resolve_chains, connected_components
from tapehouse.operators.joins import asof_join, skew_aware_join
from tapehouse.operators.ranking import top_k
from tapehouse.operators.series import SLICE, SlicedSeries, with_row_index
from tapehouse.operators.tiles import tiled_join
from tapehouse.operators.vectors import weighted_vector_sums
from tests.builders import at
from tests.comparison import assert_same_rows

pytestmark = pytest.mark.usefixtures("many_partitions")

SERIES_SCHEMA = "key string, position bigint, value bigint"


@pytest.fixture(scope="module")
def series() -> list[tuple]:
    """Return sorted ``(key, position, value)`` rows with position gaps and some null values."""
    rng = random.Random(2)
    keys = rng.choices(["a", "hot", "x", "y", "z"], weights=[1, 12, 1, 0.1, 2], k=400)
    values = rng.choices([None, *range(-5, 9)], k=len(keys))
    return sorted(zip(keys, range(len(keys)), values))


def non_null_values_in_range(
    series: list[tuple], key: str, first: int, last: int
) -> list[int]:
    return [
        v for k, pos, v in series if k == key and first <= pos <= last and v is not None
    ]


def test_sliced_series_splits_hot_key_and_preserves_running_aggregates(spark, series):
    sliced = SlicedSeries(
        spark.createDataFrame(series, SERIES_SCHEMA), ["key"], ["position"]
    )
    slice_sizes = Counter(
        slice_id for (slice_id,) in sliced.rows.select(SLICE).collect()
    )
    assert max(slice_sizes.values()) < len(series) / 5

    prefixes = [
        non_null_values_in_range(series, key, 0, position)
        for key, position, _ in series
    ]
    sums = [
        (*row, sum(values) if values else None) for row, values in zip(series, prefixes)
    ]
    assert_same_rows(sliced.running_sums(total=F.col("value")), sums)

    preceding = [
        non_null_values_in_range(series, key, 0, position - 1)
        for key, position, _ in series
    ]
    maxima = [
        (*row, max(values, default=None)) for row, values in zip(series, preceding)
    ]
    assert_same_rows(sliced.earlier_maxima(high=F.col("value")), maxima)


def test_row_index_is_contiguous_in_sort_order(spark, series):
    df = spark.createDataFrame(series[::-1], SERIES_SCHEMA)
    expected = [(*row, index) for index, row in enumerate(series)]
    assert_same_rows(with_row_index(df, ["key", "position"]), expected)


@pytest.mark.parametrize("block_length", [3, 16])
def test_windows_span_block_boundaries(spark, series, block_length):
    actual_df = apply_blocked_window(
        spark.createDataFrame(series, SERIES_SCHEMA),
        ["key"],
        "position",
        lambda window: {"nearby": F.count("value").over(window.rangeBetween(-7, 4))},
        before=7,
        after=4,
        block_length=block_length,
    )
    expected = [
        (k, p, v, len(non_null_values_in_range(series, k, p - 7, p + 4)))
        for k, p, v in series
    ]
    assert_same_rows(actual_df, expected)


def test_decayed_changes_include_full_history(spark):
    rng = random.Random(3)
    decays = {"quick": 0.3, "slow": 0.995}
    rows = [
        ("a" if index < 50 else "hot", index, rng.uniform(1, 99))
        for index in range(1200)
    ]
    expected, state = [], {}
    for key, index, value in rows:
        previous, *sums = state.get(key, (value, 0.0, 0.0))
        state[key] = (
            value,
            *(d * y + value - previous for d, y in zip(decays.values(), sums)),
        )
        expected.append((key, index, *state[key]))
    df = spark.createDataFrame(rows, "key string, index bigint, value double")
    assert_same_rows(
        with_decayed_changes(df, ["key"], "index", "value", decays), expected
    )


@pytest.mark.parametrize("max_age", [None, HOUR, 2 * DAY])
def test_asof_join_matches_latest_event_within_max_age(spark, max_age):
    rng = random.Random(4)

    def sample_timestamp(*offsets: float):
        near_midnight = rng.randrange(6) * DAY + rng.choice([-HOUR, 0, HOUR])
        return at("2024-10-01") + timedelta(seconds=near_midnight + rng.choice(offsets))

    rows = [
        (rng.choice(["hot", "hot", "b", "c", None]), sample_timestamp(-1, 0, 1))
        for _ in range(200)
    ]
    events = [
        (rng.choice(["hot", "b", None]), sample_timestamp(-0.5, 0, 0, 0.5), n)
        for n in range(25)
    ]

    def find_latest_event(key, time) -> tuple:
        earlier = [
            event[1:]
            for event in events
            if key and event[0] == key and event[1] <= time
        ]
        fresh = [
            e
            for e in earlier
            if not max_age or time - e[0] <= timedelta(seconds=max_age)
        ]
        return max(fresh, default=(None, None))

    actual_df = asof_join(
        spark.createDataFrame(rows, "key string, time timestamp_ntz"),
        spark.createDataFrame(
            [*events, ("hot", None, 99)], "key string, at timestamp_ntz, n int"
        ),
        ["key"],
        "time",
        "at",
        max_age,
    )
    assert_same_rows(actual_df, [(*row, *find_latest_event(*row)) for row in rows])


def test_skew_aware_join_matches_mixed_integer_types_but_not_null_keys(spark):
    df = spark.createDataFrame([(1,), (1,), (2,), (None,)], "key bigint")
    lookup_df = spark.createDataFrame(
        [(1, "one"), (None, "none")], "key int, name string"
    )
    expected = [(1, "one"), (1, "one"), (2, None), (None, None)]
    assert_same_rows(skew_aware_join(df, lookup_df, ["key"], "left"), expected)


def test_tiled_join_returns_each_pair_once(spark):
    members = [
        (group, size, n)
        for group, size in (("big", 30), ("one", 1))
        for n in range(size)
    ]
    left_df, right_df = (
        spark.createDataFrame(members, f"group string, size int, {side} int")
        for side in "ab"
    )
    actual_df = tiled_join(left_df, right_df, ["group"], "size", side=4).select(
        "group", "a", "b"
    )
    expected = [
        (g, a, b) for g, _, a in members for other, _, b in members if g == other
    ]
    assert_same_rows(actual_df, expected)


def test_top_k_ranks_first_rows_of_each_group(spark, series):
    actual_df = top_k(
        spark.createDataFrame(series, SERIES_SCHEMA), ["key"], [F.desc("position")], 2
    )
    latest_first = defaultdict(list)
    for row in reversed(series):
        latest_first[row[0]].append(row)
    expected = [
        (*row, n) for rows in latest_first.values() for n, row in enumerate(rows[:2], 1)
    ]
    assert_same_rows(actual_df, expected)


@pytest.mark.parametrize("length", [32, 70])
def test_weighted_vector_sums_treat_nulls_as_zero(spark, length):
    vector = [float(n) for n in range(length)]
    rows = [("a", 2.0, vector), ("a", 3.0, [None, *vector[1:]]), ("b", 1.0, None)]
    df = spark.createDataFrame(rows, "key string, weight double, vector array<double>")
    actual_df = weighted_vector_sums(df, ["key"], "vector", F.col("weight"), length)
    assert_same_rows(actual_df, [("a", [5 * x for x in vector]), ("b", [0.0] * length)])


def test_chains_resolve_to_terminal_node_and_cycles_to_null(spark):
    chain = [(node, node + 1) for node in range(21)]
    cyclic_edges = [(30, 31), (31, 32), (32, 33), (33, 31), (40, 40)]
    actual_df = resolve_chains(
        spark.createDataFrame(chain + cyclic_edges, "node int, target int")
    )
    expected = [(node, 21, 21 - node) for node, _ in chain] + [
        (n, None, None) for n, _ in cyclic_edges
    ]
    assert_same_rows(actual_df, expected)


def test_components_are_labelled_by_their_smallest_node(spark):
    path = random.Random(5).sample(range(40), 40)
    star_edges = [(199, leaf) for leaf in range(100, 160)]
    edges = [*pairwise(path), *star_edges, (301, 300), (300, 301)]
    actual_df = connected_components(
        spark.createDataFrame(edges, "node int, neighbour int")
    )
    nodes = {node for edge in edges for node in edge}
    assert_same_rows(actual_df, [(node, node // 100 * 100) for node in nodes])
