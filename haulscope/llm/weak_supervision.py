"""Weak supervision: train a classifier from noisy labeler votes, without ground-truth labels.

Expectation-maximisation estimates each labeler's accuracy (Dawid and Skene, 1979), which gives
every example a probabilistic label. A logistic classifier is then trained on these labels
(Ratner et al., VLDB 2017). The training data is augmented by masking one vote at a time, so the
classifier learns to rely on an example's other features when a labeler abstains.

Spark aggregates the examples into counts per combination of group, votes and features. The number
of combinations depends on the column count, not the row count, and fitting iterates only over them.

When all labelers abstain, the classifier falls back on hashed categorical features, such as the
word before a span. Their weights are learned from the examples that received votes.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    exp,
    get,
    least,
    lit,
    split,
    zeroifnull,
)

# Prior on labeler accuracy, and the strength of that prior as a pseudo-count of votes.
PRIOR_ACCURACY = 0.8
PRIOR_VOTES = 20
# Clipping bounds: labelers are assumed better than chance, and no estimate may reach 0 or 1.
ACCURACY_RANGE = (0.55, 0.98)
BASE_RATE_RANGE = (0.1, 0.5)
# Upper bound on the log-odds of an example with no votes and no evidence from its categories.
UNVOTED_LOG_ODDS = -1.0
EM_STEPS = 100
NEWTON_STEPS = 50


@dataclass(frozen=True)
class VoteClassifier:
    """Estimated labeler accuracies, with the classifier's intercepts and column weights."""

    accuracies: dict[str, float]
    intercepts: list[float]
    weights: dict[str, float]

    def probability(self, group_col: str) -> Column:
        return 1 / (1 + exp(-self._log_odds(group_col)))

    def probability_without_votes(
        self, group_col: str, category_shift: Column
    ) -> Column:
        prior = least(self._log_odds(group_col), lit(UNVOTED_LOG_ODDS))
        return 1 / (1 + exp(-prior - category_shift))

    def _log_odds(self, group_col: str) -> Column:
        terms = (
            col(name).cast("int") * weight for name, weight in self.weights.items()
        )
        return sum(terms, lit(self.intercepts)[col(group_col)])


def fit_vote_classifier(
    examples: DataFrame,
    group_col: str,
    n_groups: int,
    vote_cols: Sequence[str],
    feature_cols: Sequence[str],
) -> VoteClassifier:
    """Fit the classifier on all rows. If the input is empty, labelers keep their prior accuracy.

    Args:
        group_col: Column of group indices below ``n_groups``; each group has its own base rate.
        vote_cols: Columns with values 1 (positive), -1 (negative) or 0 (abstain).
        feature_cols: Boolean columns used only by the classifier, not to estimate accuracies.
    """
    columns = [group_col, *vote_cols, *feature_cols]
    count_rows = sorted(examples.groupBy(*columns).count().collect())
    patterns = np.array(count_rows, float).reshape(len(count_rows), len(columns) + 1)
    patterns = patterns[patterns[:, 1 : 1 + len(vote_cols)].any(axis=1)]
    group_one_hot = np.eye(n_groups)[patterns[:, 0].astype(int)]
    counts = patterns[:, -1]
    accuracies, posteriors = _estimate_accuracies(
        group_one_hot, patterns[:, 1 : 1 + len(vote_cols)], counts
    )

    features = np.hstack([group_one_hot, patterns[:, 1:-1]])
    masks = 1 - np.eye(features.shape[1])[n_groups : n_groups + len(vote_cols)]
    augmented = np.vstack([features, *(features * mask for mask in masks)])
    sample_weights = np.concatenate(
        [counts, np.tile(counts / len(vote_cols), len(vote_cols))]
    )
    prior = np.concatenate(
        [np.zeros(n_groups), _logit(accuracies), np.zeros(len(feature_cols))]
    )
    coefs = _fit_logistic_regression(
        augmented, np.tile(posteriors, 1 + len(vote_cols)), sample_weights, prior
    ).tolist()
    return VoteClassifier(
        dict(zip(vote_cols, accuracies.tolist())),
        coefs[:n_groups],
        dict(zip(columns[1:], coefs[n_groups:])),
    )


def category_log_odds(
    examples: DataFrame, group_col: str, category_col: str, n_buckets: int
) -> Column:
    """Return the naive Bayes log-odds shift of each row's category bucket, relative to its group.

    An example counts as positive if its ``probability`` exceeds 0.5. Each bucket is smoothed toward
    its group's base rate with a pseudo-count of ``PRIOR_VOTES``, so rare buckets have little effect.
    """
    positive_count = count_if(col("probability") > 0.5)
    bucket_stats = examples.groupBy(group_col, category_col).agg(
        positive_count, count("*")
    )
    groups, buckets, positive_counts, counts = (
        np.array(bucket_stats.collect(), np.int64).reshape(-1, 4).T
    )
    positives, totals = np.zeros((2, groups.max(initial=0) + 1, n_buckets))
    positives[groups, buckets], totals[groups, buckets] = positive_counts, counts
    base_rates = (positives.sum(axis=1, keepdims=True) + 1) / (
        totals.sum(axis=1, keepdims=True) + 2
    )
    shifts = _logit(
        (positives + PRIOR_VOTES * base_rates) / (totals + PRIOR_VOTES)
    ) - _logit(base_rates)
    shift_lookup = split(lit(" ".join(f"{shift:.3f}" for shift in shifts.ravel())), " ")
    index = col(group_col) * n_buckets + col(category_col)
    return zeroifnull(get(shift_lookup.cast("array<double>"), index))


def _estimate_accuracies(
    group_one_hot: np.ndarray, votes: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Estimate labeler accuracies and each pattern's posterior probability of being positive."""
    accuracies = np.full(votes.shape[1], PRIOR_ACCURACY)
    base_rates = np.full(group_one_hot.shape[1], 0.5)
    for _ in range(EM_STEPS):
        posteriors = _sigmoid(
            group_one_hot @ _logit(base_rates) + votes @ _logit(accuracies)
        )
        correct_votes = (counts * posteriors) @ (votes > 0) + (
            counts * (1 - posteriors)
        ) @ (votes < 0)
        total_votes = counts @ (votes != 0)
        accuracies = (correct_votes + PRIOR_VOTES * PRIOR_ACCURACY) / (
            total_votes + PRIOR_VOTES
        )
        accuracies = accuracies.clip(*ACCURACY_RANGE)
        base_rates = ((counts * posteriors) @ group_one_hot + 1) / (
            counts @ group_one_hot + 2
        )
        base_rates = base_rates.clip(*BASE_RATE_RANGE)
    return accuracies, posteriors


def _fit_logistic_regression(
    features: np.ndarray,
    targets: np.ndarray,
    sample_weights: np.ndarray,
    prior: np.ndarray,
) -> np.ndarray:
    """Fit to soft targets using damped Newton steps, with L2 regularisation toward ``prior``."""
    coefs = np.zeros_like(prior)
    for _ in range(NEWTON_STEPS):
        predicted = _sigmoid(features @ coefs)
        gradient = features.T @ (sample_weights * (predicted - targets)) + coefs - prior
        hessian = (features.T * sample_weights * predicted * (1 - predicted)) @ features
        step = np.linalg.solve(hessian + np.eye(len(prior)), gradient)
        coefs -= step / max(1.0, np.abs(step).max())
    return coefs


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(log_odds / 2)) / 2


def _logit(probabilities: np.ndarray) -> np.ndarray:
    return np.log(probabilities / (1 - probabilities))
