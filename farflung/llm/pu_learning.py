"""Positive-unlabelled (PU) learning of linear classifiers.

The last column of every design matrix is the intercept term, a constant 1.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np

from farflung.llm.row_blocks import BlockFunction, RowBlocks

_NUM_STEPS = 300
_LEARNING_RATE = 0.05
_MIN_L2_PENALTY = 1e-3

Matrix = np.ndarray | RowBlocks


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Compute the logistic function in a form that cannot overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * logits)


def fit_selection_model(
    positive: np.ndarray | list[np.ndarray], unlabelled: Matrix
) -> np.ndarray:
    """Fit a logistic regression that separates positive from unlabelled examples.

    It ranks rows as a model trained on the true labels would. Given a list of positive samples,
    return one row of weights per sample. The fits share a single pass over ``unlabelled`` per step.
    """
    if not isinstance(positive, list):
        return fit_selection_model([positive], unlabelled)[0]

    def positive_gradient(sample: np.ndarray, weights: np.ndarray) -> np.ndarray:
        return (sigmoid(sample @ weights) - 1) @ sample / len(sample)

    def compute_gradient(weight_matrix: np.ndarray) -> np.ndarray:
        def unlabelled_gradients(block: np.ndarray) -> np.ndarray:
            return np.array(
                [sigmoid(block @ weights) @ block for weights in weight_matrix]
            )

        return (
            np.array(list(map(positive_gradient, positive, weight_matrix)))
            + _mean_over_blocks(unlabelled, unlabelled_gradients)
        ) / 2

    initial_weights = np.zeros((len(positive), positive[0].shape[1]), positive[0].dtype)
    return _minimise_with_adam(
        compute_gradient,
        initial_weights,
        np.array([[len(sample)] for sample in positive]),
    )


def estimate_prior(positive_counts: np.ndarray, unlabelled_counts: np.ndarray) -> float:
    """Estimate the fraction of positives among unlabelled rows from histograms of the same score.

    Above a threshold that no negative reaches, the unlabelled fraction equals the prior times the
    positive fraction. The threshold with the lowest upper confidence bound is used (Garg et al.,
    2021). Overestimating the prior causes false positives, while a slight underestimate is
    harmless, so one standard error is subtracted from the estimate.
    """
    positive = np.cumsum(positive_counts[::-1])
    unlabelled = np.cumsum(unlabelled_counts[::-1])
    n_positive = positive[-1]
    n_unlabelled = unlabelled[-1]
    positive, unlabelled = positive[positive > 0], unlabelled[positive > 0]
    ratios = (unlabelled / n_unlabelled) / (positive / n_positive)
    confidence_margin = sum(
        np.sqrt(np.log(40) / (2 * n)) for n in (n_positive, n_unlabelled)
    )
    best_index = np.argmin(ratios + confidence_margin * n_positive / positive)
    relative_error = np.sqrt(1 / positive[best_index] - 1 / (n_positive + 1))
    return float(np.clip(ratios[best_index] * (1 - relative_error), 0.01, 1))


def fit_non_negative_risk(
    positive: np.ndarray,
    unlabelled: Matrix,
    prior: float,
    initial_weights: np.ndarray | None = None,
) -> np.ndarray:
    """Minimise prior * R+(P) + max(0, R-(U) - prior * R-(P)) with sigmoid loss (Kiryo et al., 2017).

    The second term is an unbiased estimate of the risk on negatives. It only drops below zero when
    the model overfits, in which case a gradient ascent step is taken on it instead. Pass the result
    of ``fit_selection_model`` on the same samples as ``initial_weights`` if already computed.
    """

    def mean_score_and_gradient(
        rows: Matrix, weights: np.ndarray
    ) -> tuple[float, np.ndarray]:
        def sum_scores_and_gradients(block: np.ndarray) -> np.ndarray:
            scores = sigmoid(block @ weights)
            return np.append(scores.sum(), scores * (1 - scores) @ block)

        means = _mean_over_blocks(rows, sum_scores_and_gradients)
        return means[0], means[1:]

    def compute_gradient(weights: np.ndarray) -> np.ndarray:
        positive_score, positive_grad = mean_score_and_gradient(positive, weights)
        unlabelled_score, unlabelled_grad = mean_score_and_gradient(unlabelled, weights)
        negative_risk_grad = unlabelled_grad - prior * positive_grad
        if unlabelled_score < prior * positive_score:
            return -negative_risk_grad
        return negative_risk_grad - prior * positive_grad

    if initial_weights is None:
        initial_weights = fit_selection_model(positive, unlabelled)
    return _minimise_with_adam(compute_gradient, initial_weights, len(positive))


def _mean_over_blocks(rows: Matrix, sum_fn: BlockFunction) -> np.ndarray:
    """Compute a mean over all rows from the per-block sums returned by ``sum_fn``."""
    if isinstance(rows, RowBlocks):
        return rows.total(sum_fn) / rows.n_rows
    return sum_fn(rows) / len(rows)


def _minimise_with_adam(
    gradient_fn: Callable, weights: np.ndarray, n_positive: int | np.ndarray
) -> np.ndarray:
    """Run full-batch Adam with learning rate decay and an L2 penalty on all but the intercept.

    The penalty is higher with fewer positives, to prevent overfitting. Multiple rows of
    ``weights`` are optimised independently, each with its own row of ``n_positive``.
    """
    penalty = np.zeros_like(weights)
    penalty[..., :-1] = _MIN_L2_PENALTY + 1 / n_positive
    first_moment = np.zeros_like(weights)
    second_moment = np.zeros_like(weights)
    for step in range(1, _NUM_STEPS + 1):
        grad = gradient_fn(weights) + penalty * weights
        first_moment += 0.1 * (grad - first_moment)
        second_moment += 0.001 * (grad**2 - second_moment)
        direction = (
            first_moment
            / (1 - 0.9**step)
            / (np.sqrt(second_moment / (1 - 0.999**step)) + 1e-8)
        )
        weights = weights - _LEARNING_RATE * (1 - step / _NUM_STEPS) * direction
    return weights
