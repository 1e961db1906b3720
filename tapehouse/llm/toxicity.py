"""A toxicity classifier trained by weak supervision.

Lexicon and regex labelling functions vote on every document. A generative label model estimates
their accuracies and correlations, and its posterior labels train a linear classifier. Ground-truth
labels, if available, add two learnt lexicons as labelling functions and anchor the label model.
"""

from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace
from functools import partial
from itertools import islice

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tapehouse.llm.label_model import LabelModel, fit_label_model, pack_votes
from tapehouse.llm.linear import (
    Features,
    LinearScorer,
    bounded_sample,
    hash_features,
    train_scorer,
)
from tapehouse.llm.selection import sparse_join
from tapehouse.llm.tasks import map_rows, map_text, text_bytes
from tapehouse.llm.toxicity_voters import STEM_LENGTHS, LabellingFunctions, tokenize
from tapehouse.operators.joins import skew_aware_join
from tapehouse.workspace import materialize_as_parquet

TRAINING_DOCUMENTS = 20_000
LEXICON_SIZE = 2_000

_MIN_PRECISION = 0.8
_MIN_STEM_FORMS = 3
_DOCUMENTS_PER_CHUNK = 2_000


@dataclass(frozen=True)
class ToxicityClassifier:
    voters: LabellingFunctions
    label_model: LabelModel
    scorer: LinearScorer

    def score(self, documents: DataFrame) -> DataFrame:
        """Add ``score``, the probability that the document is toxic. Null text is treated as empty.

        The score depends only on the text. All rows and other columns are preserved, and an
        existing ``score`` column is overwritten.
        """
        return self.scorer.score(documents)

    def keep_clean(self, documents: DataFrame, threshold: float = 0.5) -> DataFrame:
        """Return the rows that score below ``threshold``, with their columns unchanged."""
        scored = self.score(documents.select("text", F.struct("*").alias("row")))
        return scored.filter(F.col("score") < threshold).select("row.*")


def fit_toxicity_classifier(
    documents: DataFrame,
    labels: DataFrame,
    voters: LabellingFunctions = LabellingFunctions(),
    training_documents: int = TRAINING_DOCUMENTS,
    lexicon_size: int = LEXICON_SIZE,
) -> ToxicityClassifier:
    """Fit a classifier to ``(doc_id, text)`` rows and ``(doc_id, toxic)`` labels, if any.

    The label model is fitted to the votes on all documents. Up to ``lexicon_size`` terms are learnt
    from about ``training_documents`` labelled documents, and the classifier is fitted to a sample
    of that size from all documents. Null labels and IDs with conflicting labels are treated as
    unlabelled. If ``documents`` is empty, the classifier predicts clean for every input.
    """
    known_labels = materialize_as_parquet(
        labels.dropna(subset=["doc_id", "toxic"])
        .groupBy("doc_id")
        .agg(F.avg((F.col("toxic") != 0).cast("int")).alias("label"))
        .filter(F.col("label").isin(0, 1))
    )
    texts = documents.select("doc_id", "text")
    voters = _with_learnt_terms(
        voters,
        _sample_labelled_documents(texts, known_labels, training_documents),
        lexicon_size,
    )

    def compute_votes(text: bytes) -> int:
        words = tokenize(text)
        return pack_votes(voters.vote(words, set(words)))

    votes = texts.select("doc_id", map_text(compute_votes, "int").alias("votes"))
    label_model = fit_label_model(
        skew_aware_join(votes, known_labels, ["doc_id"], "left"), voters.names, True
    )
    posterior = map_text(
        lambda text: label_model.posteriors([compute_votes(text)])[0], "double"
    )
    sample = skew_aware_join(
        bounded_sample(texts, training_documents), known_labels, ["doc_id"], "left"
    )
    sample = sample.groupBy("text").agg(F.avg("label").alias("label"))
    examples = materialize_as_parquet(
        sample.select("text", F.coalesce("label", posterior).alias("target"))
    )
    scorer = train_scorer(examples, partial(_extract_features, voters), untrained=0.1)
    return ToxicityClassifier(voters, label_model, scorer)


def _extract_features(voters: LabellingFunctions, text: bytes) -> Features:
    words = tokenize(text)
    distinct_words = set(words)
    return hash_features(voters.vote(words, distinct_words), distinct_words)


def _sample_labelled_documents(
    texts: DataFrame, labels: DataFrame, sample_size: int
) -> DataFrame:
    sampled_labels = labels.filter(
        F.pmod(F.xxhash64("doc_id"), F.lit(max(labels.count(), 1))) < sample_size
    )
    labelled = sparse_join(texts, sampled_labels, "doc_id")
    return materialize_as_parquet(
        labelled.select(text_bytes().alias("text"), "label").distinct()
    )


def _with_learnt_terms(
    voters: LabellingFunctions, labelled: DataFrame, lexicon_size: int
) -> LabellingFunctions:
    """Add the words and stems that occur predominantly in toxic documents.

    A word's toxic count is the minimum of its toxic document frequency and its number of distinct
    preceding words, so near-duplicates of one toxic text do not mark its benign words as toxic.
    """
    occurrences = map_rows(
        labelled.filter(F.col("label") == 1).select("text", F.xxhash64("text")),
        _tokenize_with_context,
        "document bigint, word array<binary>, before array<binary>",
    ).select("document", F.inline(F.arrays_zip("word", "before")))
    toxic_counts = occurrences.groupBy("word").agg(
        F.least(F.count_distinct("document"), F.count_distinct("before")).alias("toxic")
    )
    clean_counts = map_rows(
        labelled.filter(F.col("label") == 0).select("text"),
        _document_frequencies,
        "word binary, clean bigint",
        rows_per_batch=10_000,
    )
    word_counts = materialize_as_parquet(
        toxic_counts.unionByName(clean_counts, allowMissingColumns=True)
        .groupBy("word")
        .agg(
            *(
                F.coalesce(F.sum(name), F.lit(0)).alias(name)
                for name in ("toxic", "clean")
            )
        )
    )
    prefixes = F.array_distinct(
        F.array(*(F.substring("word", 1, n) for n in STEM_LENGTHS))
    )
    stem_counts = (
        word_counts.withColumn("word", F.explode(prefixes))
        .groupBy("word")
        .agg(
            F.sum("toxic").alias("toxic"),
            F.sum("clean").alias("clean"),
            F.count_if(F.col("toxic") > 0).alias("forms"),
        )
        .filter(F.col("forms") >= _MIN_STEM_FORMS)
    )
    stems = set(_select_discriminative_terms(stem_counts, lexicon_size))
    shortest_stems = [
        stem for stem in stems if stems.isdisjoint(stem[:n] for n in range(len(stem)))
    ]
    return replace(
        voters,
        learnt_words=frozenset(_select_discriminative_terms(word_counts, lexicon_size)),
        learnt_stems=tuple(sorted(shortest_stems)),
    )


def _tokenize_with_context(documents: Iterable[tuple]) -> Iterator[tuple]:
    for text, text_hash in documents:
        words = tokenize(text)
        yield text_hash, words, [b"", *words][:-1]


def _document_frequencies(documents: Iterator[tuple]) -> Iterator[tuple]:
    while chunk := list(islice(documents, _DOCUMENTS_PER_CHUNK)):
        yield from Counter(
            word for (text,) in chunk for word in set(tokenize(text))
        ).items()


def _select_discriminative_terms(counts: DataFrame, lexicon_size: int) -> list[bytes]:
    precision = F.col("toxic") / (F.col("toxic") + F.col("clean") + 1)
    ranked_terms = counts.filter(precision >= _MIN_PRECISION).orderBy(
        F.desc("toxic"), "word"
    )
    return [bytes(row.word) for row in ranked_terms.limit(lexicon_size).collect()]
