"""Graph traversal by iterative joins, with an iteration count logarithmic in the path length."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tapehouse.operators.joins import skew_aware_join
from tapehouse.workspace import checkpoint_dataframe


def resolve_chains(edges: DataFrame) -> DataFrame:
    """Follow ``(node, target)`` edges, one per node, until a target has no outgoing edge.

    Returns ``(node, target, hops)`` with the final target; ``target`` and ``hops`` are null if the
    path enters a cycle. Uses pointer jumping, which doubles the distance covered per iteration.
    """
    initial_state = {"hops": F.lit(1).cast("bigint"), "ended": F.lit(False)}
    paths = checkpoint_dataframe(
        edges.select("node", "target").withColumns(initial_state)
    )
    unresolved_count = paths.count()
    while unresolved_count:
        paths = checkpoint_dataframe(_double_paths(paths))
        previous_count = unresolved_count
        unresolved_count = paths.filter(~F.col("ended")).count()
        # A finite path has nodes at every distance from its end, so if an iteration resolves
        # none, all remaining paths lead into cycles.
        if unresolved_count == previous_count:
            break
    is_resolved = F.col("ended")
    return paths.select(
        "node",
        *(F.when(is_resolved, F.col(name)).alias(name) for name in ("target", "hops"))
    )


def _double_paths(paths: DataFrame) -> DataFrame:
    next_paths = paths.select(
        F.col("node").alias("target"),
        F.struct("target", "hops", "ended").alias("onward"),
    )
    extended = skew_aware_join(
        paths.filter(~F.col("ended")), next_paths, ["target"], "left"
    ).select(
        "node",
        F.coalesce("onward.target", "target").alias("target"),
        (F.col("hops") + F.coalesce("onward.hops", F.lit(0))).alias("hops"),
        F.coalesce("onward.ended", F.lit(True)).alias("ended"),
    )
    # Rebalancing keeps the number of partitions from doubling with every union.
    return paths.filter(F.col("ended")).unionByName(extended).hint("rebalance")


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each node of the undirected ``(node, neighbour)`` edges with its ``component``.

    The label is the component's smallest node. This is the alternating star algorithm of Kiveris
    et al., "Connected Components in MapReduce and Beyond" (2014). It needs only a minimum per
    node, so no single task has to process all of a hub's neighbours or an entire giant component.
    """
    endpoints = ("node", "neighbour")
    descending_edges = edges.select(
        F.greatest(*endpoints).alias("node"), F.least(*endpoints).alias("neighbour")
    )
    while True:
        descending_edges = checkpoint_dataframe(
            descending_edges.filter(F.col("node") != F.col("neighbour")).distinct()
        )
        symmetric_edges = descending_edges.unionByName(
            descending_edges.toDF("neighbour", "node")
        )
        if _is_star_forest(symmetric_edges):
            break
        descending_edges = _small_star(_large_star(symmetric_edges))
    return _min_neighbour(symmetric_edges).withColumnRenamed("least", "component")


def _min_neighbour(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(
        F.least(F.min("neighbour"), F.col("node")).alias("least")
    )


def _large_star(symmetric_edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    ascending_edges = symmetric_edges.filter(F.col("neighbour") > F.col("node"))
    joined_df = skew_aware_join(
        ascending_edges, _min_neighbour(symmetric_edges), ["node"]
    )
    return joined_df.select(
        F.col("neighbour").alias("node"), F.col("least").alias("neighbour")
    )


def _small_star(descending_edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum among them."""
    joined_df = skew_aware_join(
        descending_edges, _min_neighbour(descending_edges), ["node"]
    )
    return joined_df.select(
        F.explode(F.array("node", "neighbour")).alias("node"),
        F.col("least").alias("neighbour"),
    )


def _is_star_forest(symmetric_edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    degrees = symmetric_edges.groupBy("node").agg(
        F.count("*").alias("degree"),
        F.bool_or(F.col("neighbour") < F.col("node")).alias("is_leaf"),
    )
    return degrees.filter(F.col("is_leaf") & (F.col("degree") > 1)).isEmpty()
