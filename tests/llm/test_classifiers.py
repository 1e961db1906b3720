"""Tests for the label model and classifiers. All low-quality and toxic texts are synthetic."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from tapehouse.llm.label_model import fit_label_model, pack_votes
from tapehouse.llm.quality import fit_quality_classifier
from tapehouse.llm.toxicity import fit_toxicity_classifier
from tapehouse.llm.toxicity_voters import LabellingFunctions, tokenize
from tests.llm.texts import (
    DOCUMENTS_SCHEMA,
    TextGenerator,
    collect_column_by_id,
    create_corpus_df,
)

LABELS_SCHEMA = "doc_id bigint, toxic int"


def fit_model_from_votes(spark, votes: np.ndarray, correlated: bool):
    votes_df = spark.createDataFrame(
        [(pack_votes(row), None) for row in votes], "votes int, label int"
    )
    return fit_label_model(votes_df, "abcde"[: votes.shape[1]], correlated)


def simulate_votes(accuracies: list[float]) -> np.ndarray:
    rng = np.random.default_rng(0)
    true_labels = rng.random((20_000, 1)) < 0.3
    return true_labels == (rng.random((20_000, len(accuracies))) < accuracies)


def test_label_model_estimates_accuracies_without_labels(spark):
    accuracies = [0.95, 0.85, 0.75, 0.6]
    model = fit_model_from_votes(spark, simulate_votes(accuracies), correlated=False)
    assert list(model.accuracies.values()) == pytest.approx(accuracies, abs=0.02)
    assert model.prior == pytest.approx(0.3, abs=0.02)


def test_duplicate_labelling_function_is_not_double_counted(spark):
    votes = simulate_votes([0.92, 0.9, 0.9, 0.7])
    baseline = fit_model_from_votes(spark, votes, correlated=True)
    with_duplicate = fit_model_from_votes(
        spark, votes[:, [0, 1, 2, 3, 3]], correlated=True
    )
    assert baseline.dependencies == [] and {"d", "e"} in map(
        set, with_duplicate.dependencies
    )
    assert with_duplicate.posteriors([0b11001]) == pytest.approx(
        baseline.posteriors([0b1001]), abs=0.05
    )


def generate_low_quality_text(generator: TextGenerator) -> str:
    words = generator.words(generator.random.randint(40, 200))
    return generator.random.choice(
        [
            " | ".join(words),
            " ".join(f"{word.upper()}!!" for word in words[:10] * 6),
            " ".join(f"{word}$$$" for word in words),
            " ".join(word for word in words[:4] for _ in range(20)),
        ]
    )


@pytest.fixture(scope="module")
def quality(spark):
    generator = TextGenerator(4)
    texts = [
        (
            generate_low_quality_text(generator)
            if n % 6 == 0
            else generator.prose(2 + n % 30)
        )
        for n in range(900)
    ]
    return fit_quality_classifier(
        create_corpus_df(spark, [*texts, None, "", texts[0]]), training_documents=600
    )


def test_quality_classifier_generalizes_to_unseen_texts(spark, quality):
    generator = TextGenerator(5)
    texts = [generate_low_quality_text(generator) for _ in range(100)] + [
        generator.prose(2 + n) for n in range(100)
    ]
    keep_flags = collect_column_by_id(
        quality.score(create_corpus_df(spark, texts)), "keep"
    )
    assert sum(keep_flags[:100]) <= 2 and sum(keep_flags[100:]) >= 98


def test_quality_classifier_scores_edge_case_rows(spark, quality):
    long_text = TextGenerator(4).prose(10_000)
    rows = [(None, None), (1, ""), (2, long_text), (2, long_text)]
    documents_df = spark.createDataFrame(rows, DOCUMENTS_SCHEMA).withColumn(
        "score", F.lit("clash")
    )
    null_row, empty_row, long_row, duplicate_row = quality.score(documents_df).collect()
    assert (
        null_row.score
        == empty_row.score
        < 0.5
        < long_row.score
        == duplicate_row.score
        <= 1
    )


SLURS = [f"grawl{suffix}" for suffix in "ix ox ub ent ara ist ong umm".split()]


def generate_toxic_text(generator: TextGenerator, toxic_words: list[str]) -> str:
    num_sentences = generator.random.randint(3, 20)
    return generator.sprinkled(
        generator.prose(num_sentences),
        generator.random.choices(toxic_words, k=2 + num_sentences // 6),
    )


@pytest.fixture(scope="module")
def toxicity(spark):
    generator = TextGenerator(6)
    lexicons = {0: SLURS, 5: ["idiot", "scum", "pathetic", "moron"]}
    doc_lexicons = [lexicons.get(n % 14) for n in range(1_200)]
    texts = [
        generate_toxic_text(generator, words) if words else generator.prose(12)
        for words in doc_lexicons
    ]
    labels = [(n, int(n % 14 in lexicons)) for n in range(500)]
    labels += [(None, 1), (3, None), (4, 1), (0, 1)]
    documents_df = create_corpus_df(spark, [*texts, None]).withColumn("label", F.lit(1))
    return fit_toxicity_classifier(
        documents_df, spark.createDataFrame(labels, LABELS_SCHEMA)
    )


def test_toxicity_classifier_generalizes_to_unseen_texts_and_word_forms(
    spark, toxicity
):
    generator = TextGenerator(6)
    generator.random.seed(7)
    toxic_texts = [
        generate_toxic_text(generator, words)
        for words in (SLURS, ["grawlette"], ["Idiot,"])
        for _ in range(30)
    ]
    clean_texts = [generator.prose(1 + n) for n in range(200)]
    scores = np.array(
        collect_column_by_id(
            toxicity.score(create_corpus_df(spark, toxic_texts + clean_texts)), "score"
        )
    )
    assert (scores[:90] >= 0.5).all() and (scores[90:] < 0.5).all()
    assert toxicity.voters.learnt_stems == (b"graw",)


def test_toxicity_filter_preserves_clean_edge_case_rows(spark, toxicity):
    clean_rows = [
        (None, None, 1, 2),
        (1, "", 3, 4),
        (2, TextGenerator(6).prose(10_000), 5, 6),
    ] * 2
    rows = [*clean_rows, (3, "You are a pathetic idiot, scum.", 7, 8)]
    documents_df = spark.createDataFrame(
        rows, f"{DOCUMENTS_SCHEMA}, score int, row int"
    )
    assert list(map(tuple, toxicity.keep_clean(documents_df).collect())) == clean_rows


def test_toxicity_classifier_trains_on_builtin_labelling_functions_only(spark):
    generator = TextGenerator(8)
    texts = [
        (
            generate_toxic_text(generator, ["moron", "scum"])
            if n < 40
            else generator.prose(9)
        )
        for n in range(400)
    ]
    documents_df = create_corpus_df(spark, texts)
    classifier = fit_toxicity_classifier(
        documents_df, spark.createDataFrame([], LABELS_SCHEMA)
    )
    assert collect_column_by_id(classifier.keep_clean(documents_df), "doc_id") == list(
        range(40, 400)
    )


@pytest.mark.parametrize(
    "text, voter",
    [
        ("You're such a joke", "personal_attack"),
        ("I’ll hurt you", "threat"),
        ("Oh, shut up!", "silencing"),
        ("¡IMBÉCIL!", "name_calling"),
    ],
)
def test_labelling_function_ignores_case_and_punctuation(text, voter):
    labelling_functions = LabellingFunctions()
    words = tokenize(text.encode())
    assert dict(
        zip(labelling_functions.names, labelling_functions.vote(words, set(words)))
    )[voter]


def test_classifiers_trained_on_empty_corpus_keep_all_documents(spark):
    empty_df = create_corpus_df(spark, [])
    documents_df = create_corpus_df(spark, ["Any text."])
    quality = fit_quality_classifier(empty_df)
    toxicity = fit_toxicity_classifier(
        empty_df, spark.createDataFrame([], LABELS_SCHEMA)
    )
    assert quality.score(empty_df).collect() == toxicity.score(empty_df).collect() == []
    assert (
        quality.score(documents_df).first().keep
        and toxicity.keep_clean(documents_df).count() == 1
    )
