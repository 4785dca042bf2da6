"""Aggregation of votes from noisy labelers without ground truth (Dawid and Skene, 1979).

A labeler votes 1 or -1, or abstains with 0. Spark counts how often each combination of votes occurs in the dataset.
That table has at most 3 ** labelers rows and is the only input that expectation-maximisation needs.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import exp, lit, when

# Prior accuracy of a labeler, and the strength of that prior as a pseudo-count of votes per class.
_PRIOR_ACCURACY, _PRIOR_VOTES = 0.8, 10
# Labelers are assumed better than chance, which also makes the classes identifiable, and never perfectly accurate.
_ACCURACY_RANGE = (0.55, 0.999)
_MAX_ITERATIONS, _TOLERANCE = 500, 1e-9


def vote(positive: Column | None = None, negative: Column | None = None) -> Column:
    """Return -1 where `negative` is true, else 1 where `positive` is true, else 0. Null is treated as false."""
    default = lit(False)
    is_negative = default if negative is None else negative
    is_positive = default if positive is None else positive
    return when(is_negative, -1).when(is_positive, 1).otherwise(0)


def logistic(log_odds: Column) -> Column:
    return 1 / (1 + exp(-log_odds))


class LabelModel(NamedTuple):
    """The positive class prior and each labeler's sensitivity and specificity, excluding abstentions."""

    positive_share: float
    sensitivity: np.ndarray
    specificity: np.ndarray

    def posteriors(self, votes: np.ndarray) -> np.ndarray:
        """Return the posterior probability of the positive class for each row of votes."""
        bias, pos_weights, neg_weights = self._log_odds()
        return 1 / (
            1 + np.exp(-(bias + (votes > 0) @ pos_weights + (votes < 0) @ neg_weights))
        )

    def posterior(self, votes: Sequence[Column]) -> Column:
        """Return the posterior probability of the positive class as a column expression."""
        bias, pos_weights, neg_weights = self._log_odds()
        weights = zip(votes, neg_weights.tolist(), pos_weights.tolist(), strict=True)
        return logistic(
            sum(
                (lit([neg, 0.0, pos])[vote_col + 1] for vote_col, neg, pos in weights),
                lit(bias),
            )
        )

    def _log_odds(self) -> tuple[float, np.ndarray, np.ndarray]:
        return (
            float(np.log(self.positive_share / (1 - self.positive_share))),
            np.log(self.sensitivity / (1 - self.specificity)),
            np.log((1 - self.sensitivity) / self.specificity),
        )


def fit_label_model(
    votes: np.ndarray, counts: np.ndarray, positive_share: float | None = None
) -> LabelModel:
    """Estimate labeler accuracies, and the class prior unless given, from rows of `votes` weighted by `counts`."""
    initial_accuracy = np.full(votes.shape[1], _PRIOR_ACCURACY)
    model = LabelModel(positive_share or 0.5, initial_accuracy, initial_accuracy)

    def estimate_accuracy(class_counts: np.ndarray, correct_vote: int) -> np.ndarray:
        num_correct = (
            class_counts @ (votes == correct_vote) + _PRIOR_ACCURACY * _PRIOR_VOTES
        )
        return np.clip(
            num_correct / (class_counts @ (votes != 0) + _PRIOR_VOTES), *_ACCURACY_RANGE
        )

    for _ in range(_MAX_ITERATIONS):
        positives = counts * model.posteriors(votes)
        prior = positive_share or float((positives.sum() + 1) / (counts.sum() + 2))
        model, previous = (
            LabelModel(
                prior,
                estimate_accuracy(positives, 1),
                estimate_accuracy(counts - positives, -1),
            ),
            model,
        )
        if np.abs(np.hstack(model) - np.hstack(previous)).max() < _TOLERANCE:
            break
    return model
