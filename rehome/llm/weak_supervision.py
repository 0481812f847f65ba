"""Weak supervision: learn from noisy labelers using only the count of each vote pattern."""

from collections.abc import Sequence
from math import exp, log

# Prior labeler accuracy, and the strength of that prior as a pseudo-count of votes.
PRIOR_RELIABILITY, PRIOR_VOTES = 0.85, 20

# Bounds on estimated accuracy: labelers are designed to beat chance, but none is perfect.
LEAST_RELIABLE, MOST_RELIABLE = 0.7, 0.99

# Prior probability that a candidate is positive, and the probability used when every labeler abstains.
BASE_RATE, UNVOTED_RATE = 0.4, 0.2


def estimate_reliabilities(
    votes: Sequence[Sequence[int]],
    counts: Sequence[int],
    num_labelers: int,
    iterations: int = 50,
) -> list[float]:
    """Estimate each labeler's accuracy when it votes 1 or -1, by expectation-maximisation (Dawid and Skene, 1979).

    Only candidates with at least two votes are used, since a single vote would only confirm itself.
    """
    reliabilities = [PRIOR_RELIABILITY] * num_labelers
    multi_vote_rows = [
        (row, count)
        for row, count in zip(votes, counts, strict=True)
        if sum(map(abs, row)) > 1
    ]
    for _ in range(iterations):
        correct, total = [PRIOR_RELIABILITY * PRIOR_VOTES] * num_labelers, [
            PRIOR_VOTES
        ] * num_labelers
        for row, count in multi_vote_rows:
            p_positive = posterior(row, reliabilities)
            for labeler, vote in enumerate(row):
                if vote:
                    correct[labeler] += count * (
                        p_positive if vote > 0 else 1 - p_positive
                    )
                    total[labeler] += count
        reliabilities = [
            min(max(c / n, LEAST_RELIABLE), MOST_RELIABLE)
            for c, n in zip(correct, total, strict=True)
        ]
    return reliabilities


def posterior(votes: Sequence[int], reliabilities: Sequence[float]) -> float:
    """Return the probability that a candidate is positive given its votes."""
    if not any(votes):
        return UNVOTED_RATE
    return _sigmoid(
        logit(BASE_RATE)
        + _dot(votes, [logit(reliability) for reliability in reliabilities])
    )


def fit_logistic(
    rows: Sequence[Sequence[int]],
    targets: Sequence[float],
    weights: Sequence[float],
    prior_mean: Sequence[float],
    iterations: int = 60,
) -> list[float]:
    """Fit logistic regression to soft targets by coordinate descent, with a unit Gaussian prior at ``prior_mean``."""
    coefficients = list(prior_mean)
    margins = [_dot(row, coefficients) for row in rows]
    columns = [
        [(i, row[feature]) for i, row in enumerate(rows) if row[feature]]
        for feature in range(len(prior_mean))
    ]
    for _ in range(iterations):
        for feature, column in enumerate(columns):
            gradient = sum(
                weights[i] * value * (targets[i] - _sigmoid(margins[i]))
                for i, value in column
            )
            hessian_bound = sum(weights[i] * value**2 for i, value in column) / 4
            delta = (gradient + prior_mean[feature] - coefficients[feature]) / (
                hessian_bound + 1
            )
            coefficients[feature] += delta
            for i, value in column:
                margins[i] += delta * value
    return coefficients


def logit(probability: float) -> float:
    return log(probability / (1 - probability))


def _sigmoid(margin: float) -> float:
    return 1 / (1 + exp(-margin))


def _dot(left: Sequence[float], right: Sequence[float]) -> float:
    return sum(a * b for a, b in zip(left, right, strict=True))
