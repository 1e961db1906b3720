"""A generative label model for noisy voters, fitted by expectation-maximisation (EM).

Based on Dawid and Skene (1979). Dependencies between voters can be modelled with a Chow-Liu forest,
so that near-identical rules are not counted as independent evidence. Spark aggregates the corpus
to one count per vote pattern, and these counts are sufficient to fit the model.
"""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MAX_VOTERS = 18

_ITERATIONS = 100
# The initial posterior grows linearly with the number of positive votes, reaching 1 at this count.
_DECISIVE_VOTES = 3
# Smoothing prior: firing rates for the negative and positive class, with two pseudo-rows each.
_PRIOR_RATES = np.array([0.02, 0.5])
_PRIOR_ROWS = 2.0
_DEPENDENCY_THRESHOLD = 0.25


def pack_votes(votes: Iterable[bool]) -> int:
    """Pack votes into a bitmask with one bit per voter, set for a positive vote."""
    return sum(1 << voter for voter, vote in enumerate(votes) if vote)


def _unpack_votes(patterns: Sequence[int], voter_count: int) -> np.ndarray:
    return np.array(patterns, np.int64).reshape(-1, 1) >> np.arange(voter_count) & 1


@dataclass(frozen=True)
class LabelModel:
    """A fitted label model. ``rates[y, v, p]`` is P(voter v fires | class y, parent vote p)."""

    voters: tuple[str, ...]
    parents: tuple[int | None, ...]
    prior: float
    rates: np.ndarray
    accuracies: dict[str, float]
    correlations: np.ndarray

    @property
    def dependencies(self) -> list[tuple[str, str]]:
        """The ``(parent, child)`` pairs of voters that are modelled as correlated."""
        pairs = zip(self.voters, self.parents)
        return [
            (self.voters[parent], voter)
            for voter, parent in pairs
            if parent is not None
        ]

    def posteriors(self, patterns: Sequence[int]) -> np.ndarray:
        """Return the positive-class probability for each packed vote pattern."""
        votes = _unpack_votes(patterns, len(self.voters))
        rates = self.rates[
            :, np.arange(len(self.voters)), _get_parent_votes(votes, self.parents)
        ]
        loglik_neg, loglik_pos = np.log(np.where(votes, rates, 1 - rates)).sum(axis=2)
        return 1 / (1 + np.exp(loglik_neg - loglik_pos) * (1 - self.prior) / self.prior)


def fit_label_model(
    votes_df: DataFrame, voters: Sequence[str], correlated: bool
) -> LabelModel:
    """Fit a model to the packed ``votes`` of all rows; a non-null ``label`` fixes a row's class.

    At most 3 * 2^`MAX_VOTERS` counts are collected to the driver, regardless of corpus size.
    """
    if len(voters) > MAX_VOTERS:
        raise ValueError(f"A label model takes at most {MAX_VOTERS} voters")
    label = F.coalesce(F.col("label").cast("int"), F.lit(-1))
    pattern_counts = np.array(
        sorted(votes_df.groupBy("votes", label).count().collect()), np.int64
    )
    patterns, labels, counts = pattern_counts.reshape(-1, 3).T
    votes = _unpack_votes(patterns, len(voters))
    posteriors = np.minimum(votes.sum(axis=1) / _DECISIVE_VOTES, 1)
    for _ in range(_ITERATIONS):
        posteriors = np.where(labels < 0, posteriors, labels)
        model = _run_m_step(
            tuple(voters), votes, counts * [1 - posteriors, posteriors], correlated
        )
        posteriors = model.posteriors(patterns)
    return model


def _get_parent_votes(votes: np.ndarray, parents: Sequence[int | None]) -> np.ndarray:
    zeros = np.zeros(len(votes), np.int64)
    return np.stack(
        [zeros if parent is None else votes[:, parent] for parent in parents], axis=1
    )


def _run_m_step(
    voters: tuple, votes: np.ndarray, expected_counts: np.ndarray, correlated: bool
) -> LabelModel:
    """Estimate the model parameters, given ``expected_counts[y, n]`` for class y and pattern n."""
    correlations = _compute_correlations(votes, expected_counts)
    parents = (
        _build_dependency_forest(correlations) if correlated else (None,) * len(voters)
    )
    parent_mask = _get_parent_votes(votes, parents)[:, :, None] == np.arange(2)
    support = np.tensordot(expected_counts, parent_mask, 1)
    hits = np.tensordot(expected_counts, parent_mask * votes[:, :, None], 1)
    rates = (hits + _PRIOR_ROWS * _PRIOR_RATES[:, None, None]) / (support + _PRIOR_ROWS)
    total = expected_counts.sum() + 2
    agreement_rates = (
        expected_counts[1] @ votes + expected_counts[0] @ (1 - votes) + 1
    ) / total
    accuracies = dict(zip(voters, agreement_rates.tolist()))
    prior = (expected_counts[1].sum() + 1) / total
    return LabelModel(voters, parents, prior, rates, accuracies, correlations)


def _compute_correlations(votes: np.ndarray, expected_counts: np.ndarray) -> np.ndarray:
    """Return the maximum within-class correlation for each pair of voters."""

    def compute_class_correlations(weights: np.ndarray) -> np.ndarray:
        centred = votes - weights @ votes / (weights.sum() + 1)
        covariance = centred.T * weights @ centred + np.eye(votes.shape[1])
        stddev = np.sqrt(covariance.diagonal())
        return covariance / np.outer(stddev, stddev)

    return np.maximum(*map(compute_class_correlations, expected_counts))


def _build_dependency_forest(correlations: np.ndarray) -> tuple[int | None, ...]:
    """Return each voter's parent in the maximum spanning tree, with weak edges pruned."""
    parents: dict[int, int | None] = {0: None}
    while unvisited := [
        voter for voter in range(len(correlations)) if voter not in parents
    ]:
        max_corr, parent, child = max(
            (correlations[a, b], a, b) for a in parents for b in unvisited
        )
        parents[child] = parent if max_corr >= _DEPENDENCY_THRESHOLD else None
    return tuple(parents[voter] for voter in range(len(correlations)))
