"""Logistic regression over hashed features, trained on soft labels.

Shards of the training data are fitted in parallel with AdaGrad. Their weights are then averaged
per feature, weighted by each shard's accumulated squared gradient (Agarwal et al. 2014).
"""

import math
from collections.abc import Callable, Collection, Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import groupby
from operator import itemgetter

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from tapehouse.llm.tasks import broadcast_model, map_rows, map_text, text_bytes

DIMENSIONS = 1 << 20

Features = tuple[np.ndarray, np.ndarray]

_DENSE_SLOTS = 64
_EXAMPLES_PER_SHARD = 2_000
_STEPS = 12_000
_MAX_EPOCHS = 40
_LEARNING_RATE = 1.0
# Initial AdaGrad accumulator value, which stops a feature seen once from taking a full step.
_DAMPING = 0.1


def hash_features(dense: Sequence[float], terms: Collection[bytes]) -> Features:
    """Return indices and values for the bias, ``dense`` features and unit-norm hashed ``terms``."""
    hashes = np.sort(np.fromiter(map(xxh3_64_intdigest, terms), np.uint64, len(terms)))
    indices = (hashes % np.uint64(DIMENSIONS - _DENSE_SLOTS)).astype(
        np.int64
    ) + _DENSE_SLOTS
    values = np.full(len(terms), 1 / math.sqrt(len(terms) or 1))
    return np.concatenate([np.arange(len(dense) + 1), indices]), np.concatenate(
        [[1], dense, values]
    )


def _sigmoid(margin: float) -> float:
    return 0.5 + 0.5 * math.tanh(margin / 2)


@dataclass(frozen=True)
class LinearScorer:
    features: Callable[[bytes], Features]
    weights: np.ndarray

    def probability(self, text: bytes) -> float:
        indices, values = self.features(text)
        return _sigmoid(self.weights[indices] @ values)

    def score(self, documents: DataFrame, output_col: str = "score") -> DataFrame:
        """Add or overwrite ``output_col`` with the positive-class probability of each full text."""
        scorer = broadcast_model(documents.sparkSession, self)
        return documents.withColumn(
            output_col, map_text(lambda text: scorer.value.probability(text), "double")
        )


def bounded_sample(rows: DataFrame, sample_size: int) -> DataFrame:
    """Sample about ``sample_size`` rows by text hash, or return all rows if there are fewer."""
    hash_bucket = F.pmod(F.xxhash64("text"), F.lit(max(rows.count(), 1)))
    return rows.filter(hash_bucket < sample_size)


def train_scorer(
    examples_df: DataFrame, features: Callable[[bytes], Features], untrained: float
) -> LinearScorer:
    """Train a scorer on materialized ``(text, target)`` examples.

    If there are no examples, every text scores ``untrained``.
    """
    bias = math.log(untrained / (1 - untrained))
    num_shards = examples_df.count() // _EXAMPLES_PER_SHARD + 1
    sharded_df = (
        examples_df.select(
            F.pmod(F.hash("text"), F.lit(num_shards)).alias("shard"), "text", "target"
        )
        .repartition(num_shards, "shard")
        .sortWithinPartitions("shard", F.xxhash64("text"), "target")
        .withColumn("text", text_bytes())
    )
    shard_updates_df = map_rows(
        sharded_df,
        partial(_fit_shards, features, bias),
        "slot array<bigint>, change array<double>, evidence array<double>",
    )
    mean_delta = F.sum(F.col("change") * F.col("evidence")) / F.sum("evidence")
    deltas = (
        shard_updates_df.select(F.inline(F.arrays_zip("slot", "change", "evidence")))
        .groupBy("slot")
        .agg(mean_delta.alias("change"))
        .toArrow()
    )
    weights = np.zeros(DIMENSIONS, np.float32)
    weights[deltas["slot"].to_numpy()] = deltas["change"].to_numpy()
    weights[0] += bias
    return LinearScorer(features, weights)


def _fit_shards(
    features: Callable, bias: float, rows: Iterable[tuple]
) -> Iterator[tuple]:
    for _, shard in groupby(rows, itemgetter(0)):
        examples = [(*features(text), target) for _, text, target in shard]
        deltas = np.zeros(DIMENSIONS)
        grad_sq_sum = np.zeros(DIMENSIONS)
        for _ in range(min(math.ceil(_STEPS / len(examples)), _MAX_EPOCHS)):
            for indices, values, target in examples:
                gradient = (_sigmoid(bias + deltas[indices] @ values) - target) * values
                grad_sq_sum[indices] += gradient**2
                deltas[indices] -= (
                    _LEARNING_RATE * gradient / np.sqrt(grad_sq_sum[indices] + _DAMPING)
                )
        updated_indices = np.flatnonzero(grad_sq_sum)
        yield updated_indices, deltas[updated_indices], grad_sq_sum[updated_indices]
