from itertools import combinations

import pytest
from pyspark.sql import functions as F

from tapehouse.llm import jaccard, token_matrix
from tapehouse.llm.jaccard import (
    drop_near_duplicates,
    find_jaccard_components,
    find_jaccard_pairs,
)
from tapehouse.llm.shingles import Similarity
from tests.comparison import assert_same_rows
from tests.llm.graphs import reference_connected_components
from tests.llm.texts import DOCUMENTS_SCHEMA, TextGenerator, create_corpus_df


def build_shingle_sets(texts: list[str], similarity: Similarity) -> list[set]:
    def extract_shingles(text: str) -> set:
        words = text.encode().lower().split()
        starts = range(max(len(words) - similarity.words + 1, bool(words)))
        return {tuple(words[start : start + similarity.words]) for start in starts}

    return list(map(extract_shingles, texts))


def brute_force_similar_pairs(
    shingle_sets: list[set], similarity: Similarity
) -> dict[tuple[int, int], float]:
    return {
        (left_id, right_id): len(a & b) / len(a | b)
        for (left_id, a), (right_id, b) in combinations(enumerate(shingle_sets), 2)
        if not a.isdisjoint(b) and 100 * len(a & b) >= similarity.percent * len(a | b)
    }


def brute_force_clusters(
    texts: list[str], similarity: Similarity = Similarity()
) -> list[tuple]:
    shingle_sets = build_shingle_sets(texts, similarity)
    component_by_id = reference_connected_components(
        range(len(texts)), brute_force_similar_pairs(shingle_sets, similarity)
    )
    return [
        (doc_id, len(shingles), component_by_id[doc_id])
        for doc_id, shingles in enumerate(shingle_sets)
    ]


def generate_near_duplicate_corpus() -> list[str]:
    """Generate loose clusters, edit chains and shared passages, with many pairs near the threshold."""
    generator = TextGenerator(13)
    rng = generator.random
    shared_passage = generator.text(60)
    texts = [generator.text(rng.randint(1, 80)) for _ in range(100)]
    for cluster_size in (2, 3, 10, 120):
        base_text = generator.text(rng.randint(60, 150))
        texts += [
            generator.altered(base_text, rng.randint(0, 5)) for _ in range(cluster_size)
        ]
    for _ in range(40):
        texts.append(generator.altered(texts[-1], rng.randint(1, 4)))
    texts += [
        f"{generator.text(rng.randint(2, 30))} {shared_passage}" for _ in range(80)
    ]
    lines = [generator.text(25) for _ in range(9)]
    texts += [" ".join(rng.sample(lines, rng.randint(3, 6))) for _ in range(150)]
    rng.shuffle(texts)
    return texts


@pytest.mark.parametrize("similarity", [Similarity(), Similarity(words=2, percent=90)])
def test_components_match_brute_force(spark, monkeypatch, either_join, similarity):
    monkeypatch.setattr(jaccard, "PART_SHINGLES", 3_000)
    monkeypatch.setattr(token_matrix, "CELLS_PER_BUCKET", 9_000)
    monkeypatch.setattr(token_matrix, "FAN_OUT", 2)
    monkeypatch.setattr(token_matrix, "COMMON_HOLDERS", 60)
    texts = generate_near_duplicate_corpus()
    components_df = find_jaccard_components(
        create_corpus_df(spark, texts).coalesce(5), similarity
    )
    assert_same_rows(components_df, brute_force_clusters(texts, similarity))


def test_pairs_cover_all_similar_distinct_sets_and_each_duplicate_once(spark):
    texts = [*generate_near_duplicate_corpus(), "", ""]
    shingle_sets = build_shingle_sets(texts, Similarity())
    expected = [
        (left, right, score)
        for (left, right), score in brute_force_similar_pairs(
            shingle_sets, Similarity()
        ).items()
        if shingle_sets.index(shingle_sets[left]) == left
        and shingle_sets.index(shingle_sets[right]) in (left, right)
    ]
    documents_df = create_corpus_df(spark, texts)
    assert_same_rows(
        find_jaccard_pairs(documents_df.union(documents_df.filter("doc_id < 50"))),
        expected,
    )


def test_large_cluster_avoids_pairwise_comparison(spark, monkeypatch):
    pair_counts, original_open = [], jaccard._open

    def spy_open(pairs_df, *args):
        pair_counts.append(pairs_df.count())
        return original_open(pairs_df, *args)

    monkeypatch.setattr(jaccard, "_open", spy_open)
    generator = TextGenerator(14)
    base_text = generator.text(120)
    texts = [generator.altered(base_text, n % 4) for n in range(4_000)]
    components_df = (
        find_jaccard_components(create_corpus_df(spark, texts))
        .select("component_id")
        .distinct()
    )
    assert_same_rows(components_df, [(0,)])
    assert sum(pair_counts) < len(texts)


def test_edge_case_rows_get_expected_components(spark):
    long_text = TextGenerator(15).text(80_000)
    cases = [
        (1, None, 0, 1),
        (2, " \t\n", 0, 2),
        (3, "", 0, 3),
        *[(4, "Two words", 1, 4)] * 2,
        (5, "two\x0bWORDS\r\n", 1, 4),
        (6, "É\xa0b", 1, 6),
        (7, "é\xa0b", 1, 7),
        (8, "a b c d e f g", 3, 8),
        *[(9, "a b c d e f g h", 4, 8)] * 2,
        (9, "same id", 1, 8),
        (10, "same id", 1, 8),
        (None, "two words", 1, None),
        (11, long_text, 79_996, 11),
        (12, f"{long_text} more", 79_997, 11),
    ]
    extra_columns = {
        name: F.lit(1) for name in ("component_id", "group", "part", "row")
    }
    documents_df = spark.createDataFrame(
        [case[:2] for case in cases], DOCUMENTS_SCHEMA
    ).withColumns(extra_columns)
    assert_same_rows(
        find_jaccard_components(documents_df), [(case[0], *case[2:]) for case in cases]
    )
    expected_deduplicated = [
        (*case[:2], 1, 1, 1, 1) for case in set(cases) if case[0] == case[3]
    ]
    assert_same_rows(drop_near_duplicates(documents_df), expected_deduplicated)


def test_empty_input_returns_no_components(spark):
    assert find_jaccard_components(create_corpus_df(spark, [])).collect() == []
