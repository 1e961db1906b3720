"""Cluster near duplicates by finding the connected components of their similarity graph."""

from collections.abc import Iterable, Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tapehouse.llm.tasks import map_rows
from tapehouse.operators.graph import connected_components
from tapehouse.workspace import materialize_as_parquet

LINKS_PER_TASK = 200_000


def linked_classes(links: DataFrame) -> DataFrame:
    """Return ``(node, component)`` for ``(node, neighbour)`` edges, labelled by minimum node id.

    Each task first runs union-find on a bounded partition of the edges, compressing paths into
    star graphs. This eliminates most of the distributed iterations in `connected_components`.
    """
    links = materialize_as_parquet(links.filter(F.col("node") != F.col("neighbour")))
    num_partitions = links.count() // LINKS_PER_TASK + 1
    partitioned_df = links.repartitionById(num_partitions, F.hash("node", "neighbour"))
    return connected_components(
        map_rows(
            partitioned_df, _compress_paths, "node bigint, neighbour bigint", 10_000
        )
    )


def _compress_paths(links: Iterable[tuple[int, int]]) -> Iterator[tuple[int, int]]:
    parents: dict[int, int] = {}

    def find_root(node: int) -> int:
        while (parent := parents.get(node, node)) != node:
            parents[node] = parents.get(parent, parent)
            node = parents[node]
        return node

    for link in links:
        min_root, max_root = sorted(map(find_root, link))
        if min_root != max_root:
            parents[max_root] = min_root
    return ((node, find_root(node)) for node in parents)
