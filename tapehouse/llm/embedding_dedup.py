"""Exact near-duplicate detection for embeddings using dual-tree traversal of a cover tree.

Spark builds the upper levels: oversized nodes are split around well-separated centres until each
leaf (*cell*) fits in a task. Node pairs are then traversed level by level. Based on the covering
radii, a pair is pruned, accepted as fully matched, or kept as a candidate. Candidate cell pairs are
compared using per-cell trees. This resolves large duplicate clusters without enumerating pairs.

The result is exact for any data, but pruning is only effective when the vectors are clustered. For
uniformly distributed high-dimensional vectors, every cell pair within a label remains a candidate.
"""

import math
from collections.abc import Iterable, Iterator
from functools import partial, reduce
from itertools import groupby
from operator import itemgetter
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tapehouse.llm.components import linked_classes
from tapehouse.llm.cover_tree import (
    TOLERANCE,
    CoverTree,
    cosine_to_distance,
    pairwise_distances,
    cluster_farthest_first,
)
from tapehouse.llm.tasks import map_rows
from tapehouse.operators.joins import skew_aware_join
from tapehouse.operators.tiles import tile_count
from tapehouse.operators.unions import union_by_name
from tapehouse.workspace import materialize_as_parquet

THRESHOLD = 0.93
MAX_VECTORS_PER_CELL = 1_024

_FAN_OUT = 16
_SPLIT_SAMPLE_SIZE = 256
_CELLS_PER_BUNDLE = 8
_TREE_SCHEMA = (
    "struct<rows: binary, ids: binary, points: binary, centres: binary, radii: binary>"
)


class _Cell(NamedTuple):
    rows: np.ndarray
    ids: np.ndarray
    tree: CoverTree


def find_embedding_components(
    embeddings: DataFrame,
    threshold: float = THRESHOLD,
    cell_vectors: int = MAX_VECTORS_PER_CELL,
) -> DataFrame:
    """Find connected components of near-duplicate ``(vec_id, embedding, label)`` rows.

    Rows match if they share a label and their cosine similarity is at least ``threshold``.
    Returns, for each row, ``vec_id``, ``n_links`` (number of direct matches), ``component_id``
    (minimum id in its component) and ``kept`` (whether the row has that id).

    A row never matches if its id or label is null, or if its vector is null, empty, zero or
    contains a null or non-finite element. Vectors of different dimensions never match. Duplicate
    rows match each other, and rows with the same id share a component. Other columns are ignored,
    and empty input produces empty output.
    """
    if not -1 < threshold < 1:
        raise ValueError("The cosine threshold must lie between -1 and 1")
    vectors = materialize_as_parquet(_normalize_embeddings(embeddings))
    points, levels = _build_upper_levels(vectors.dropna(), cell_vectors)
    matched_pairs, candidate_pairs = _traverse_node_pairs(
        levels, cosine_to_distance(threshold)
    )
    matches = materialize_as_parquet(
        _link_fully_matched_pairs(matched_pairs, points).unionByName(
            _link_candidate_cells(candidate_pairs, points, threshold)
        )
    )
    degrees = matches.groupBy("row").agg(F.sum("links").alias("n_links"))
    edges = matches.select(F.col("vec_id").alias("node"), "neighbour")
    components = linked_classes(edges).toDF("vec_id", "component")
    component = F.coalesce("component", "vec_id")
    return skew_aware_join(
        vectors.join(degrees, "row", "left"), components, ["vec_id"], "left"
    ).select(
        "vec_id",
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
        component.alias("component_id"),
        component.eqNullSafe(F.col("vec_id")).alias("kept"),
    )


def _l2_norm(vector: Column) -> Column:
    return F.sqrt(
        F.aggregate(vector, F.lit(0.0), lambda total, value: total + value * value)
    )


def _euclidean_distance(vector: Column | str, other: Column | str) -> Column:
    return _l2_norm(F.zip_with(vector, other, lambda left, right: left - right))


def _normalize_embeddings(embeddings: DataFrame) -> DataFrame:
    """L2-normalize vectors and assign a row id and root ``node``. Invalid vectors become null."""
    vector = F.col("embedding").cast("array<double>")
    root = F.md5(F.concat(F.col("label").cast("string"), F.lit("/"), F.size(vector)))
    raw = embeddings.select(
        F.monotonically_increasing_id().alias("row"),
        F.col("vec_id").cast("bigint").alias("vec_id"),
        root.alias("node"),
        vector.alias("vector"),
    )

    def divide_vectors(df: DataFrame, divisor: Column) -> DataFrame:
        # Spark orders NaN above infinity, and a null element makes the norm null.
        is_valid = (F.col("divisor") > 0) & (F.col("divisor") < math.inf)
        quotient = F.transform("vector", lambda value: value / F.col("divisor"))
        return df.withColumn("divisor", divisor).withColumn(
            "vector", F.when(is_valid, quotient)
        )

    # Scale by the maximum absolute value first to avoid overflow or underflow when squaring.
    scaled = divide_vectors(
        raw, F.array_max(F.transform("vector", lambda value: F.abs(value)))
    )
    return divide_vectors(scaled, _l2_norm(F.col("vector"))).drop("divisor")


def _build_upper_levels(
    points: DataFrame, cell_vectors: int
) -> tuple[DataFrame, list[DataFrame]]:
    """Return the points with their assigned cell in ``node``, and the nodes of each level.

    A node's id is its path from the root. A cell propagates to deeper levels as its own only child.
    """
    points = points.withColumns(
        {"parent": "node", "centre": "vector", "gap": F.lit(2.0)}
    )
    levels = [_aggregate_nodes(points)]
    while not (oversized := levels[-1].filter(F.col("count") > cell_vectors)).isEmpty():
        points = materialize_as_parquet(
            _split_oversized_nodes(points, oversized, cell_vectors)
        )
        levels.append(_aggregate_nodes(points))
    return points, levels


def _aggregate_nodes(points: DataFrame) -> DataFrame:
    return materialize_as_parquet(
        points.groupBy("parent", "node").agg(
            F.first("centre").alias("centre"),
            F.max("gap").alias("radius"),
            F.count("*").alias("count"),
            F.min("vec_id").alias("least"),
        )
    )


def _split_oversized_nodes(
    points: DataFrame, oversized: DataFrame, cell_vectors: int
) -> DataFrame:
    """Pick centres from a sample of each oversized node and assign its points to the nearest."""
    sample_key = F.pmod(F.xxhash64("row", "node"), F.col("count"))
    samples = (
        skew_aware_join(points, oversized.select("node", "count"), ["node"])
        .filter(sample_key < _SPLIT_SAMPLE_SIZE)
        .groupBy("node", "count")
        .agg(
            F.sort_array(F.collect_list(F.struct(sample_key, "vector")))[
                "vector"
            ].alias("sample")
        )
    )
    centres = map_rows(
        samples,
        partial(_pick_centres, cell_vectors),
        "node string, centres array<array<double>>",
    )
    # Break distance ties by hash to distribute exact duplicates across the child nodes.
    candidates = F.transform(
        "centres",
        lambda centre, child: F.struct(
            _euclidean_distance("vector", centre).alias("gap"),
            F.xxhash64("row", "node", child),
            child.alias("child"),
        ),
    )
    with_centres = skew_aware_join(
        points, materialize_as_parquet(centres), ["node"], "left"
    )
    return with_centres.withColumn("choice", F.array_min(candidates)).select(
        "row",
        "vec_id",
        "vector",
        F.col("node").alias("parent"),
        F.concat_ws("/", "node", "choice.child").alias("node"),
        F.coalesce(F.get("centres", F.col("choice.child")), "centre").alias("centre"),
        F.coalesce("choice.gap", "gap").alias("gap"),
    )


def _pick_centres(cell_vectors: int, nodes: Iterable[tuple]) -> Iterator[tuple]:
    """Pick centres that halve each sample's covering radius, subject to the fan-out limit."""
    for node, count, sample in nodes:
        points = np.array(sample)
        fan_out = min(_FAN_OUT, 2 * count // cell_vectors + 1)
        target_radius = max(pairwise_distances(points, points[0]).max() / 2, TOLERANCE)
        centres = np.unique(cluster_farthest_first(points, target_radius, fan_out))
        yield node, list(points[centres if len(centres) > 1 else [0] * fan_out])


def _traverse_node_pairs(
    levels: list[DataFrame], max_distance: float
) -> tuple[DataFrame, DataFrame]:
    """Return the fully matched node pairs ``(one, two)`` and the remaining candidate cell pairs."""
    pairs = levels[0].select(
        F.col("node").alias("first"), F.col("node").alias("second")
    )
    summary = F.struct("node", "centre", "radius", "count", "least")
    centre_distance = _euclidean_distance("one.centre", "two.centre")
    radius_sum = F.col("one.radius") + F.col("two.radius") + TOLERANCE
    matched_pairs = []
    for nodes in levels:
        children = nodes.select("parent", summary)
        pairs = skew_aware_join(pairs, children.toDF("first", "one"), ["first"])
        pairs = skew_aware_join(pairs, children.toDF("second", "two"), ["second"])
        is_canonical = (F.col("first") != F.col("second")) | (
            F.col("one.node") <= F.col("two.node")
        )
        candidates = materialize_as_parquet(
            pairs.filter(
                is_canonical & (centre_distance - radius_sum <= max_distance)
            ).select(
                (centre_distance + radius_sum <= max_distance).alias("whole"),
                *(
                    F.col(side).dropFields("centre").alias(side)
                    for side in ("one", "two")
                ),
            )
        )
        matched_pairs.append(candidates.filter("whole").select("one", "two"))
        pairs = (
            candidates.filter(~F.col("whole"))
            .select("one.node", "two.node")
            .toDF("first", "second")
        )
    return reduce(DataFrame.union, matched_pairs), pairs


def _link_fully_matched_pairs(pairs: DataFrame, points: DataFrame) -> DataFrame:
    """Propagate match counts and edges from fully matched nodes to their descendant points."""
    is_self_pair = F.col("one.node") == F.col("two.node")
    node_matches = (
        pairs.union(pairs.filter(~is_self_pair).select("two", "one"))
        .groupBy(F.col("one.node").alias("node"))
        .agg(
            F.sum(F.col("two.count") - is_self_pair.cast("int")).alias("links"),
            F.min("one.least").alias("neighbour"),
        )
    )
    depths = F.sequence(F.lit(1), F.size(F.split("node", "/")))
    path = F.transform(
        depths, lambda n: F.call_function("substring_index", "node", F.lit("/"), n)
    )
    ancestors = points.select("row", "vec_id", F.explode(path).alias("node"))
    node_edges = pairs.select(
        F.col("one.least").alias("vec_id"), F.col("two.least").alias("neighbour")
    )
    point_matches = skew_aware_join(ancestors, node_matches, ["node"]).drop("node")
    return point_matches.unionByName(node_edges, allowMissingColumns=True)


def _link_candidate_cells(
    pairs: DataFrame, points: DataFrame, threshold: float
) -> DataFrame:
    members = F.sort_array(F.collect_list(F.struct("row", "vec_id", "vector"))).alias(
        "members"
    )
    cells = points.groupBy("node").agg(members)
    # At this depth, leaf radii are small enough for nearby leaves to be accepted as fully matched.
    depth = math.ceil(math.log2(8 / cosine_to_distance(threshold)))
    trees = materialize_as_parquet(
        map_rows(
            cells.select("node", "members.row", "members.vec_id", "members.vector"),
            partial(_build_trees, depth),
            f"node string, tree {_TREE_SCHEMA}",
            rows_per_batch=8,
        )
    )
    tiled = _assign_tiles(pairs, trees.select("node"))
    tile_cells = tiled.select(
        "tile", F.explode(F.array("first", "second")).alias("node")
    ).distinct()
    work = union_by_name([skew_aware_join(tile_cells, trees, ["node"]), tiled])
    trees_first = work.repartition("tile").sortWithinPartitions(
        "tile", F.col("node").isNull()
    )
    return map_rows(
        trees_first.select("tile", "node", "tree", "first", "second"),
        partial(_compare_tiles, threshold),
        "row bigint, vec_id bigint, links bigint, neighbour bigint",
        rows_per_batch=10_000,
    )


def _assign_tiles(pairs: DataFrame, cells: DataFrame) -> DataFrame:
    """Bucket each root's cells so that a cell is shuffled once per ``tile``, not once per pair."""
    bucket_counts = cells.groupBy(F.substring_index("node", "/", 1).alias("root")).agg(
        tile_count(F.count("*"), _CELLS_PER_BUNDLE).alias("bundles")
    )
    with_root = pairs.withColumn("root", F.substring_index("first", "/", 1))
    buckets = [F.pmod(F.hash(side), F.col("bundles")) for side in ("first", "second")]
    tile = F.xxhash64("root", F.least(*buckets), F.greatest(*buckets))
    return skew_aware_join(with_root, bucket_counts, ["root"]).select(
        tile.alias("tile"), "first", "second"
    )


def _build_trees(depth: int, cells: Iterable[tuple]) -> Iterator[tuple]:
    for node, rows, ids, vectors in cells:
        arrays = (
            np.array(rows),
            np.array(ids),
            *CoverTree.build(np.array(vectors), depth),
        )
        yield node, tuple(array.tobytes() for array in arrays)


def _unpack_cell(cell: dict) -> _Cell:
    rows = np.frombuffer(cell["rows"], np.int64)
    ids = np.frombuffer(cell["ids"], np.int64)
    tree = CoverTree(
        np.frombuffer(cell["points"]).reshape(len(rows), -1),
        np.frombuffer(cell["centres"], np.int64).reshape(-1, len(rows)),
        np.frombuffer(cell["radii"]).reshape(-1, len(rows)),
    )
    return _Cell(rows, ids, tree)


def _compare_tiles(threshold: float, work: Iterable[tuple]) -> Iterator[list[int]]:
    for _, tile in groupby(work, itemgetter(0)):
        cells = {}
        for _, node, tree, first, second in tile:
            if node:
                cells[node] = _unpack_cell(tree)
            else:
                yield from _compare_cells(cells[first], cells[second], threshold)


def _compare_cells(left: _Cell, right: _Cell, threshold: float) -> Iterator[list[int]]:
    """Yield each matched vector's match count and minimum reachable id within this cell pair."""
    adjacency = left.tree.links(right.tree, threshold)
    if left is right:
        adjacency |= adjacency.T | np.eye(len(adjacency), dtype=bool)
    left_min, right_min = _min_reachable_ids(adjacency, left.ids, right.ids)
    if left is right:
        sides = [(left, adjacency.sum(axis=1) - 1, left_min)]
    else:
        sides = [
            (left, adjacency.sum(axis=1), left_min),
            (right, adjacency.sum(axis=0), right_min),
        ]
    for cell, degrees, min_ids in sides:
        yield from np.stack([cell.rows, cell.ids, degrees, min_ids], axis=1)[
            degrees > 0
        ].tolist()


def _min_reachable_ids(
    adjacency: np.ndarray, left_ids: np.ndarray, right_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    rows, columns = np.nonzero(adjacency)
    left_min = left_ids.copy()
    right_min = right_ids.copy()
    while (left_min[rows] != right_min[columns]).any():
        np.minimum.at(left_min, rows, right_min[columns])
        np.minimum.at(right_min, columns, left_min[rows])
    return left_min, right_min
