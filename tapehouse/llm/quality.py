"""A weakly supervised quality classifier that needs no manual labels.

Overlapping heuristics vote on every document. Expectation-maximisation estimates the accuracy of
each heuristic, and the resulting posterior labels train a linear scorer over hashed features.
"""

import string
from collections import Counter
from collections.abc import Callable, Mapping
from dataclasses import dataclass
from operator import eq
from typing import NamedTuple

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
from tapehouse.llm.tasks import map_text
from tapehouse.workspace import materialize_as_parquet

TRAINING_DOCUMENTS = 20_000

_SYMBOLS = b"!#$%&*+<=>@\\^_`{|}~"
_CAPITALS = string.ascii_uppercase.encode()
_LETTERS = string.ascii_letters.encode() + bytes(range(128, 256))
# Smoothing terms added to the word and byte counts to stabilise the ratios on short texts.
_SPARE_WORDS, _SPARE_BYTES = 5, 30


class TextShape(NamedTuple):
    """Language-independent text statistics, as ratios from 0 to 1."""

    symbols: float
    non_letters: float
    capitals: float
    stutter: float
    repeated_pairs: float
    repeated_lines: float
    top_word: float
    unpunctuated: float
    brevity: float

    @classmethod
    def of(cls, text: bytes) -> "TextShape":
        words = text.split()
        lines = [line for line in text.splitlines() if line.strip()]
        word_denom = len(words) + _SPARE_WORDS
        byte_denom = len(text) + _SPARE_BYTES
        num_sentences = 1 + len(text) - len(text.translate(None, b".?!\n"))
        return cls(
            symbols=(len(text) - len(text.translate(None, _SYMBOLS))) / byte_denom,
            non_letters=len(text.translate(None, _LETTERS + b" \n")) / byte_denom,
            capitals=(len(text) - len(text.translate(None, _CAPITALS))) / byte_denom,
            stutter=sum(map(eq, words, words[1:])) / word_denom,
            repeated_pairs=(len(words[1:]) - len(set(zip(words, words[1:]))))
            / word_denom,
            repeated_lines=(sum(map(len, lines)) - sum(map(len, set(lines))))
            / byte_denom,
            top_word=max(Counter(words).values(), default=0) / word_denom,
            unpunctuated=min(len(words) / num_sentences / 100, 1),
            brevity=_SPARE_WORDS / word_denom,
        )


Labellers = Mapping[str, Callable[[TextShape], bool]]

# Each labelling function returns True for low-quality text.
LABELLERS: Labellers = {
    "symbol_noise": lambda stats: stats.symbols > 0.03,
    "few_letters": lambda stats: stats.non_letters > 0.09,
    "mostly_markup": lambda stats: stats.non_letters > 0.2,
    "shouting": lambda stats: stats.capitals > 0.25,
    "stuttering": lambda stats: stats.stutter > 0.2,
    "repeated_phrases": lambda stats: stats.repeated_pairs > 0.3,
    "repeated_lines": lambda stats: stats.repeated_lines > 0.3,
    "keyword_stuffing": lambda stats: stats.top_word > 0.2,
    "no_sentences": lambda stats: stats.unpunctuated > 0.4,
    "nearly_empty": lambda stats: stats.brevity > 0.6,
    "not_prose": lambda stats: (
        max(4 * stats.symbols, stats.capitals, stats.stutter, stats.brevity - 0.4)
        > 0.25
    ),
}


def _extract_features(text: bytes) -> Features:
    sqrt_ratios = [ratio**0.5 for ratio in TextShape.of(text)]
    return hash_features(sqrt_ratios, set(text.split()))


@dataclass(frozen=True)
class QualityClassifier:
    label_model: LabelModel
    scorer: LinearScorer

    def score(self, documents: DataFrame, threshold: float = 0.5) -> DataFrame:
        """Add a ``score`` from 0 (low quality) to 1 (prose) and a ``keep`` flag to each document.

        The full text is scored, and null is treated as empty. ``keep`` is true for scores at or
        above ``threshold``. All rows and other columns are preserved; existing columns with either
        output name are overwritten.
        """
        return self.scorer.score(documents).withColumn(
            "keep", F.col("score") >= threshold
        )


def fit_quality_classifier(
    documents: DataFrame,
    labellers: Labellers = LABELLERS,
    training_documents: int = TRAINING_DOCUMENTS,
) -> QualityClassifier:
    """Fit a quality classifier using only the ``text`` column.

    The label model is fitted to the votes on all documents. The scorer is trained on a sample of
    about ``training_documents`` rows, deduplicated after sampling. If the input is empty, the
    resulting classifier keeps every document.
    """

    def compute_votes(text: bytes) -> int:
        stats = TextShape.of(text)
        return pack_votes(labeller(stats) for labeller in labellers.values())

    votes_df = documents.select(
        map_text(compute_votes, "int").alias("votes"), F.lit(None).alias("label")
    )
    low_quality_model = fit_label_model(votes_df, list(labellers), correlated=False)
    target = map_text(
        lambda text: 1 - low_quality_model.posteriors([compute_votes(text)])[0],
        "double",
    )
    sample_df = bounded_sample(documents.select("text"), training_documents).distinct()
    examples_df = materialize_as_parquet(sample_df.withColumn("target", target))
    return QualityClassifier(
        low_quality_model, train_scorer(examples_df, _extract_features, untrained=0.9)
    )
