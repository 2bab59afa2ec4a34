"""Logistic regression over many binary features, with a pass count nearly independent of the number of examples.

Each pass sends the driver one gradient, with one value per feature. Common features are nearly collinear (e.g. a
department and its shelves), and only the L2 penalty makes their weights identifiable. The penalty gets relatively
weaker with more examples, so plain L-BFGS needs hundreds of passes. This solver preconditions L-BFGS with a Hessian
estimated from the data: a dense block for the common features and a diagonal for the rest.
"""

from __future__ import annotations

import sys
from collections import deque
from collections.abc import Callable, Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg

NUM_COMMON_FEATURES = 256
LBFGS_HISTORY_SIZE = 30
SUFFICIENT_DECREASE = 1e-4

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def fit(
    examples: DataFrame, num_features: int, penalty: float, tolerance: float
) -> tuple[float, list[float]]:
    """Return the intercept and weights that minimise total log loss plus ``penalty`` times half the squared weights.

    ``examples`` is read once per pass. It has a ``label`` (0 or 1) and the active feature indices in ``present``,
    numbered from 0 by descending frequency. Both labels must occur. Training stops when no weight would change by
    more than ``tolerance``.
    """
    positive_rate = examples.agg(avg("label")).first()[0]
    weights = np.r_[np.log(positive_rate / (1 - positive_rate)), np.zeros(num_features)]
    penalties = np.r_[0, np.full(num_features, float(penalty))]
    preconditioner = _build_preconditioner(
        examples, positive_rate * (1 - positive_rate), penalties
    )

    def evaluate_objective(point: np.ndarray) -> tuple[float, np.ndarray]:
        sums = _sum_over_batches(
            examples, partial(_compute_loss_and_gradient, point), 1 + len(point)
        )
        return sums[0] + penalties @ point**2 / 2, sums[1:] + penalties * point

    history = deque(maxlen=LBFGS_HISTORY_SIZE)
    loss, gradient = evaluate_objective(weights)
    step = -preconditioner(gradient)
    while np.abs(step).max() > tolerance:
        next_loss, next_gradient = evaluate_objective(weights + step)
        if step @ (next_gradient - gradient) > 0:
            history.append((step, next_gradient - gradient))
        # A step that fails the Armijo condition is rejected. It still provides curvature information, and the next
        # step is capped at half its size.
        max_step = np.abs(step).max() / 2
        if next_loss < loss + SUFFICIENT_DECREASE * (gradient @ step):
            weights = weights + step
            loss = next_loss
            gradient = next_gradient
            max_step = np.inf
        step = -_compute_lbfgs_direction(gradient, list(history), preconditioner)
        step /= max(1, np.abs(step).max() / max_step)
    return float(weights[0]), weights[1:].tolist()


def _compute_lbfgs_direction(
    gradient: np.ndarray, history: Sequence[tuple], preconditioner: Callable
) -> np.ndarray:
    """Compute the L-BFGS direction from ``history``, with ``preconditioner`` as the initial inverse Hessian."""
    if not history:
        return preconditioner(gradient)
    step, gradient_delta = history[-1]
    alpha = step @ gradient / (step @ gradient_delta)
    direction = _compute_lbfgs_direction(
        gradient - alpha * gradient_delta, history[:-1], preconditioner
    )
    return direction + step * (
        alpha - gradient_delta @ direction / (step @ gradient_delta)
    )


def _build_preconditioner(
    examples: DataFrame, variance: float, penalties: np.ndarray
) -> Callable:
    """Return a function that applies an approximate inverse Hessian to a gradient, assuming constant ``variance``."""
    size = len(penalties)
    common = min(len(penalties), NUM_COMMON_FEATURES)
    sums = variance * _sum_over_batches(
        examples, partial(_count_feature_occurrences, size, common), size + common**2
    )
    diagonal = (sums[:size] + penalties)[common:]
    block_inverse = np.linalg.inv(
        sums[size:].reshape(common, common) + np.diag(penalties[:common])
    )
    return lambda gradient: np.r_[
        block_inverse @ gradient[:common], gradient[common:] / diagonal
    ]


def _sum_over_batches(
    examples: DataFrame, batch_fn: Callable[[pa.RecordBatch], np.ndarray], size: int
) -> np.ndarray:
    """Sum ``batch_fn`` over all batches on the executors, so the driver gets one vector regardless of task count."""

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = sum(map(batch_fn, batches), np.zeros(size))
        indices = np.flatnonzero(sums)
        yield pa.record_batch(
            {"place": indices.astype(np.int32), "value": sums[indices]}
        )

    partial_sums = examples.mapInArrow(sum_partition, "place int, value double")
    totals = partial_sums.groupBy("place").agg(F.sum("value").alias("value")).toArrow()
    return np.bincount(totals["place"].to_numpy(), totals["value"].to_numpy(), size)


def _get_nonzero_indices(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """Return the nonzero row and column indices of a batch's design matrix. Column 0 (the intercept) is all ones."""
    active_features = batch["present"]
    row_indices = np.arange(len(batch))
    rows = np.r_[
        row_indices, np.repeat(row_indices, active_features.value_lengths().to_numpy())
    ]
    return (
        rows,
        np.r_[np.zeros_like(row_indices), active_features.flatten().to_numpy() + 1],
    )


def _count_feature_occurrences(
    size: int, common: int, batch: pa.RecordBatch
) -> np.ndarray:
    """Return per-column occurrence counts, followed by co-occurrence counts for the first ``common`` columns."""
    rows, columns = _get_nonzero_indices(batch)
    indicators = np.zeros((len(batch), common))
    indicators[rows[columns < common], columns[columns < common]] = 1
    return np.r_[
        np.bincount(columns, minlength=size), (indicators.T @ indicators).ravel()
    ]


def _compute_loss_and_gradient(
    weights: np.ndarray, batch: pa.RecordBatch
) -> np.ndarray:
    rows, columns = _get_nonzero_indices(batch)
    labels = batch["label"].to_numpy()
    log_odds = np.bincount(rows, weights[columns], len(batch))
    log_normalizer = np.logaddexp(0, log_odds)
    errors = np.exp(log_odds - log_normalizer) - labels
    return np.r_[
        (log_normalizer - labels * log_odds).sum(),
        np.bincount(columns, errors[rows], len(weights)),
    ]
