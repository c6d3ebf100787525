"""Shared NumPy helpers that operators run on executors."""

from collections.abc import Iterator

import numpy as np


def expand_ranges(
    starts: np.ndarray, ends: np.ndarray, batch_size: int = 1 << 19
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Expand half-open ranges into (range index, position) arrays, yielding at most ``batch_size`` pairs at a time."""
    end_offsets = np.cumsum(ends - starts)
    total = int(end_offsets[-1]) if len(end_offsets) else 0
    for batch_start in range(0, total, batch_size):
        flat_indices = np.arange(batch_start, min(batch_start + batch_size, total))
        range_indices = np.searchsorted(end_offsets, flat_indices, side="right")
        yield range_indices, ends[range_indices] - (
            end_offsets[range_indices] - flat_indices
        )


def sigmoid(values: np.ndarray) -> np.ndarray:
    """Compute a numerically stable logistic function."""
    return np.exp(-np.logaddexp(0, -values))


def log_sum_exp(values: np.ndarray, axis: int = -1) -> np.ndarray:
    """Compute a numerically stable log-sum-exp along ``axis``."""
    max_values = values.max(axis, keepdims=True)
    return np.log(np.exp(values - max_values).sum(axis)) + max_values.squeeze(axis)
