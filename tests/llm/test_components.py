import random

from tapehouse.llm import components
from tests.comparison import assert_same_rows
from tests.llm.graphs import reference_connected_components


def test_components_are_merged_when_edges_span_multiple_tasks(spark, monkeypatch):
    monkeypatch.setattr(components, "LINKS_PER_TASK", 100)
    rng = random.Random(18)
    edges = [tuple(rng.sample(range(1_200), 2)) for _ in range(700)]
    expected = reference_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    edges_df = spark.createDataFrame(
        [*edges, (5_000, 5_000)], "node bigint, neighbour bigint"
    )
    assert_same_rows(components.linked_classes(edges_df), expected.items())
