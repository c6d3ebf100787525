"""Shared training utilities for the classifiers: bounded sampling, sparse feature matrices and an L-BFGS optimiser."""

from collections import deque
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from itertools import chain

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gaugeworks.llm.arrays import sigmoid


def bounded_sample(df: DataFrame, max_rows: int, total_rows: int) -> DataFrame:
    """Sample at most ``max_rows`` distinct rows out of ``total_rows``, deterministically by hash.

    A pre-filter keeps about twice ``max_rows`` rows, so the sort stays small regardless of table size.
    """
    hash_range = 1 << 52
    sample_hash = F.pmod(F.xxhash64(*df.columns), F.lit(hash_range))
    candidates = df.filter(
        sample_hash < min(1.0, 2 * max_rows / max(total_rows, 1)) * hash_range
    )
    return candidates.distinct().orderBy(sample_hash).limit(max_rows)


@dataclass(frozen=True)
class SparseRows:
    """A sparse matrix in coordinate (COO) format."""

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    shape: tuple[int, int]

    @classmethod
    def of_indicators(
        cls, columns_by_row: Sequence[Sequence[int]], num_columns: int
    ) -> "SparseRows":
        """Build an indicator matrix with a one in each listed column of each row."""
        rows = np.repeat(
            np.arange(len(columns_by_row)),
            np.fromiter(map(len, columns_by_row), np.intp),
        )
        columns = np.fromiter(chain.from_iterable(columns_by_row), np.intp)
        return cls(
            rows, columns, np.ones(len(rows)), (len(columns_by_row), num_columns)
        )

    def times(self, vector: np.ndarray) -> np.ndarray:
        """Multiply the matrix by ``vector``, returning one weighted sum per row."""
        return np.bincount(
            self.rows, self.values * vector[self.columns], self.shape[0]
        ).astype(float)

    def transposed_times(self, vector: np.ndarray) -> np.ndarray:
        """Multiply the transposed matrix by ``vector``, returning one weighted sum per column."""
        return np.bincount(
            self.columns, self.values * vector[self.rows], self.shape[1]
        ).astype(float)


def fit_logistic(
    features: SparseRows,
    targets: np.ndarray,
    sample_weights: np.ndarray,
    l2_penalty: float,
) -> np.ndarray:
    """Fit a weighted, L2-regularised logistic regression on targets in [0, 1] and return its coefficients."""

    def compute_loss(weights: np.ndarray) -> tuple[float, np.ndarray]:
        logits = features.times(weights)
        loss = (
            sample_weights @ (np.logaddexp(0, logits) - targets * logits)
            + l2_penalty / 2 * weights @ weights
        )
        return (
            loss,
            features.transposed_times(sample_weights * (sigmoid(logits) - targets))
            + l2_penalty * weights,
        )

    return minimise(compute_loss, np.zeros(features.shape[1]))


def minimise(
    loss_fn: Callable[[np.ndarray], tuple[float, np.ndarray]],
    initial_params: np.ndarray,
    lower: np.ndarray | float = -np.inf,
    steps: int = 300,
) -> np.ndarray:
    """Minimise ``loss_fn``, which returns the loss and its gradient, using L-BFGS projected onto lower bounds."""
    params, (loss, gradient) = initial_params, loss_fn(initial_params)
    history: deque[tuple[np.ndarray, np.ndarray]] = deque(maxlen=10)
    for _ in range(steps):
        is_free = (params > lower) | (gradient < 0)
        direction = -_apply_inverse_hessian(
            gradient * is_free,
            [(step * is_free, grad_delta * is_free) for step, grad_delta in history],
        )
        for backtracks in range(30):
            trial_params = np.maximum(params + direction / 2**backtracks, lower)
            trial_loss, trial_gradient = loss_fn(trial_params)
            if trial_loss <= loss + 1e-4 * min(gradient @ (trial_params - params), 0):
                break
        if not loss - trial_loss > 1e-8 * max(abs(loss), 1):
            if not history:
                break
            history.clear()
            continue
        history.append((trial_params - params, trial_gradient - gradient))
        params = trial_params
        loss = trial_loss
        gradient = trial_gradient
    return params


def _apply_inverse_hessian(
    gradient: np.ndarray, history: list[tuple[np.ndarray, np.ndarray]]
) -> np.ndarray:
    """Apply the L-BFGS two-loop recursion to ``gradient`` using recent (step, gradient change) pairs."""
    history = [
        (step, grad_delta) for step, grad_delta in history if step @ grad_delta > 1e-12
    ]
    if not history:
        return gradient / max(np.linalg.norm(gradient), 1)
    result, alphas = gradient.copy(), []
    for step, grad_delta in reversed(history):
        alphas.append(step @ result / (step @ grad_delta))
        result -= alphas[-1] * grad_delta
    step, grad_delta = history[-1]
    result *= step @ grad_delta / (grad_delta @ grad_delta)
    for step, grad_delta in history:
        result += (alphas.pop() - grad_delta @ result / (step @ grad_delta)) * step
    return result
