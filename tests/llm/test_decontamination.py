import re

import pytest
from pyspark.sql import functions as F

from tapehouse.llm.decontamination import (
    SpacedSeeds,
    decontaminate,
    find_overlaps,
    flag_contaminated,
)
from tests.comparison import assert_same_rows
from tests.llm.texts import (
    DOCUMENTS_SCHEMA,
    TextGenerator,
    create_corpus_df,
    uses_python_udf,
)

ITEMS_SCHEMA = "item_id bigint, text string"


def overlaps(text: str, item: str, seeds: SpacedSeeds) -> bool:
    """Return whether ``text`` overlaps ``item``, by brute force over all alignments and windows."""
    doc_words, item_words = (
        re.findall(r"[^\W_]+", source.lower()) for source in (text, item)
    )
    min_matches = min(len(item_words), seeds.window - seeds.substitutions)
    for offset in range(-len(item_words), len(doc_words)):
        matches = [
            0 <= offset + i < len(doc_words) and doc_words[offset + i] == w
            for i, w in enumerate(item_words)
        ]
        if any(
            sum(matches[i : i + seeds.window]) >= min_matches
            for i in range(len(matches))
        ):
            return len(item_words) >= seeds.shortest_item
    return False


@pytest.mark.parametrize("seeds", [SpacedSeeds(), SpacedSeeds(("1101",), 11, 3, 4)])
def test_spaced_seed_overlaps_match_brute_force(spark, either_join, seeds):
    generator = TextGenerator(9, vocabulary=40)
    items = [generator.text(length) for length in (3, 6, 9, 11, 12, 13, 20, 35)]
    texts = []
    for _ in range(250):
        words = generator.random.choice(items).split()[generator.random.randint(0, 1) :]
        excerpt = generator.altered(
            " ".join(words), generator.random.randint(0, len(words) // 3)
        )
        texts.append(
            f"{generator.text(generator.random.randint(0, 9))} {excerpt} {generator.text(len(texts) % 3)}"
        )
    expected = [
        (doc_id, item_id)
        for doc_id, text in enumerate(texts)
        for item_id, item in enumerate(items)
        if overlaps(text, item, seeds)
    ]
    overlaps_df = find_overlaps(
        create_corpus_df(spark, texts),
        spark.createDataFrame(enumerate(items), ITEMS_SCHEMA),
        seeds,
    )
    assert 60 < len(expected) < 200
    assert_same_rows(overlaps_df.select("doc_id", "item_id"), expected)
    assert not uses_python_udf(overlaps_df)


def test_edge_case_rows_are_flagged_by_text_regardless_of_id(spark, either_join):
    generator = TextGenerator(10)
    item = generator.text(30)
    reformatted_item = item.upper().replace(" ", ",\n ")
    clean_rows = [
        (1, None),
        (2, ""),
        (None, generator.text(50)),
        (4, "shares its id"),
        (6, "x"),
        (6, "x"),
    ]
    contaminated_rows = [
        (None, item),
        (4, reformatted_item),
        (5, item),
        (5, item),
        (7, f"{generator.text(60_000)} {item}"),
    ]
    extra_columns = {
        name: F.lit(1) for name in ("seed", "row", "item_id", "_document", "words")
    }
    documents_df = spark.createDataFrame(
        clean_rows + contaminated_rows, DOCUMENTS_SCHEMA
    ).withColumns(extra_columns)
    benchmark_df = spark.createDataFrame(
        [(8, item), (8, item), (None, item), (1, None), (2, "")], ITEMS_SCHEMA
    )

    expected = [(row[0], False, []) for row in clean_rows] + [
        (row[0], True, [None, 8]) for row in contaminated_rows
    ]
    assert_same_rows(flag_contaminated(documents_df, benchmark_df), expected)
    decontaminated_df = decontaminate(documents_df, benchmark_df)
    assert decontaminated_df.columns == documents_df.columns
    assert_same_rows(decontaminated_df.select("doc_id", "text"), clean_rows)


def test_empty_tables_flag_nothing(spark):
    text = TextGenerator(11).text(20)
    assert (
        decontaminate(
            create_corpus_df(spark, [text]), spark.createDataFrame([], ITEMS_SCHEMA)
        ).count()
        == 1
    )
    assert flag_contaminated(
        create_corpus_df(spark, []), spark.createDataFrame([(0, text)], ITEMS_SCHEMA)
    ).isEmpty()


def test_rejects_masks_that_could_miss_an_overlap():
    with pytest.raises(ValueError, match="miss an overlap"):
        SpacedSeeds(masks=("111111",))
