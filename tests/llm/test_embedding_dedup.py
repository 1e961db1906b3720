import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from tapehouse.llm.cover_tree import CoverTree
from tapehouse.llm.embedding_dedup import find_embedding_components
from tests.comparison import assert_same_rows
from tests.llm.graphs import reference_connected_components

EMBEDDINGS_SCHEMA = "vec_id bigint, embedding array<double>, label int"


def normalize_vectors(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def generate_clustered_vectors(dimensions: int) -> np.ndarray:
    """Generate random vectors, exact duplicates, and clusters with spreads up to the threshold."""
    rng = np.random.default_rng(dimensions)

    def sample_unit_vectors(count: int) -> np.ndarray:
        return normalize_vectors(rng.normal(size=(count, dimensions)))

    clusters = [
        sample_unit_vectors(1) + radius * sample_unit_vectors(150)
        for radius in (0, 0.01, 0.2, 0.29, 0.4)
    ]
    return rng.permutation(np.concatenate([sample_unit_vectors(250), *clusters]))


@pytest.mark.parametrize("dimensions", [2, 6, 64])
def test_cover_tree_levels_are_nested_with_halving_radii(dimensions):
    points = normalize_vectors(generate_clustered_vectors(dimensions))
    tree = CoverTree.build(points[:600], 5)
    other_tree = CoverTree.build(points[600:], 5)
    for level in range(5):
        assert tree.radii[level].max() <= 0.5**level + 1e-7
    for parent_centres, child_centres in zip(tree.centres, tree.centres[1:]):
        assert (
            set(parent_centres) <= set(child_centres)
            and (parent_centres[child_centres] == parent_centres).all()
        )
    assert (
        tree.links(other_tree, 0.93) == (points[:600] @ points[600:].T >= 0.93)
    ).all()


@pytest.mark.parametrize("dimensions, cell_vectors", [(6, 40), (64, 60), (64, 1_024)])
def test_components_and_link_counts_match_brute_force(spark, dimensions, cell_vectors):
    vectors = generate_clustered_vectors(dimensions) * np.arange(1, 1_001)[:, None]
    labels = np.arange(len(vectors)) % 5 // 4
    adjacency = (normalize_vectors(vectors) @ normalize_vectors(vectors).T >= 0.93) & (
        labels[:, None] == labels
    )
    component_by_id = reference_connected_components(
        range(len(vectors)), np.argwhere(adjacency).tolist()
    )
    expected = [
        (n, int(adjacency[n].sum()) - 1, root_id, root_id == n)
        for n, root_id in component_by_id.items()
    ]
    embeddings_df = spark.createDataFrame(
        zip(component_by_id, vectors.tolist(), labels.tolist()), EMBEDDINGS_SCHEMA
    )
    assert_same_rows(
        find_embedding_components(embeddings_df, cell_vectors=cell_vectors), expected
    )


def test_edge_case_rows_get_expected_components_and_link_counts(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
    ]
    cases = [
        *(
            (10 + n, vector, 1, 0, 10 + n)
            for n, vector in enumerate(invalid_vectors * 2)
        ),
        (1, [1.0, 0.0], None, 0, 1),
        (2, [1.0, 0.0], None, 0, 2),
        (3, [1e300, 0.0], 1, 3, 3),
        *[(4, [1e-300, 0.0], 1, 3, 3)] * 2,
        (5, [0.93001, math.sqrt(1 - 0.93001**2)], 1, 3, 3),
        (6, [0.92999, -math.sqrt(1 - 0.92999**2)], 1, 0, 6),
        (7, [1.0, 0.0, 0.0], 1, 0, 7),
        (8, [1.0, 0.0], 2, 0, 8),
        (None, [1.0, 0.0], 1, 0, None),
    ]
    extra_columns = {name: F.lit(1) for name in ("node", "row", "n_links")}
    embeddings_df = spark.createDataFrame(
        [case[:3] for case in cases], EMBEDDINGS_SCHEMA
    ).withColumns(extra_columns)
    expected = [(case[0], *case[3:], case[0] == case[4]) for case in cases]
    assert_same_rows(find_embedding_components(embeddings_df), expected)


def test_empty_input_returns_no_components(spark):
    assert (
        find_embedding_components(
            spark.createDataFrame([], EMBEDDINGS_SCHEMA)
        ).collect()
        == []
    )
