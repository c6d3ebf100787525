"""Huber regression, which is robust to outliers in the labels.

The Huber loss is quadratic for small residuals and linear for large ones. It is minimised by damped Newton
steps, each of which takes one aggregation over the rows.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import combinations_with_replacement
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame

from gaugeworks.functions import literal, named, quoted
from gaugeworks.models.linear import LinearModel
from gaugeworks.models.moments import total_moments
from gaugeworks.operators.features import filter_finite_rows
from gaugeworks.workspace import scratch_scope, stage

_MIN_DAMPING = 1e-6
# A mean gradient below this is rounding noise, which would prevent convergence with nearly collinear features.
_GRADIENT_TOLERANCE = 1e-13


@dataclass(frozen=True)
class HuberFit:
    """A fitted model on the unscaled features, with its mean loss and iteration count."""

    model: LinearModel
    training_rows: int
    mean_loss: float
    iterations: int


class _LossSurface(NamedTuple):
    """The total loss, negative gradient and curvature at one set of coefficients."""

    loss: float
    downhill: np.ndarray
    inlier_curvature: np.ndarray
    outlier_curvature: np.ndarray

    def step(self, damping: float) -> np.ndarray:
        """Compute the update: a Newton step at damping 0, or an IRLS step (which never increases the loss) at 1."""
        curvature = self.inlier_curvature + damping * self.outlier_curvature
        return np.linalg.lstsq(curvature, self.downhill, rcond=1e-13)[0]


def fit_huber(
    df: DataFrame,
    features: Sequence[str],
    label: str,
    threshold: float = 5.0,
    tolerance: float = 1e-11,
    max_iterations: int = 500,
) -> HuberFit | None:
    """Minimise the mean Huber loss over rows with finite features and label. Return None if there are no such rows."""
    columns = [*features, label]
    with scratch_scope(df.sparkSession):
        train_df = stage(filter_finite_rows(df, columns).select(*map(quoted, columns)))
        return _minimise_loss(
            train_df, features, label, threshold, tolerance, max_iterations
        )


def _minimise_loss(
    train_df: DataFrame,
    features: Sequence[str],
    label: str,
    threshold: float,
    tolerance: float,
    max_iterations: int,
) -> HuberFit | None:
    moments = total_moments(train_df, [*features, label])
    if moments is None:
        return None

    # Optimise on standardised features, starting from the ordinary least-squares solution.
    means = moments.means[:-1]
    stddevs = np.sqrt(np.diag(moments.covariances)[:-1])
    stddevs[stddevs == 0] = 1.0
    input_exprs = [
        "1D",
        *(
            f"(({quoted(f)} - {literal(m)}) / {literal(s)})"
            for f, m, s in zip(features, means, stddevs)
        ),
    ]
    coefficients = np.append(moments.means[-1], moments.solve()[0] * stddevs)
    surface = _evaluate_loss(train_df, input_exprs, label, coefficients, threshold)

    damping, iterations = _MIN_DAMPING, 1
    while True:
        step = surface.step(damping)
        step_converged = np.abs(step).max() <= tolerance * max(
            np.abs(coefficients).max(), threshold
        )
        gradient_converged = (
            np.abs(surface.downhill).max()
            <= _GRADIENT_TOLERANCE * threshold * moments.row_count
        )
        if step_converged or gradient_converged:
            break
        if iterations >= max_iterations:
            raise RuntimeError(
                f"the Huber fit did not settle within {max_iterations} iterations"
            )
        iterations += 1
        candidate = _evaluate_loss(
            train_df, input_exprs, label, coefficients + step, threshold
        )
        if damping >= 1 or candidate.loss <= surface.loss * (1 + tolerance):
            coefficients = coefficients + step
            surface = candidate
            damping = max(damping / 4, _MIN_DAMPING)
        else:
            damping = min(max(damping * 8, 0.05), 1.0)

    coefficients = coefficients + step
    weights = coefficients[1:] / stddevs
    identity_scaling = [0.0] * len(features), [1.0] * len(features)
    model = LinearModel(
        list(features),
        *identity_scaling,
        weights.tolist(),
        float(coefficients[0] - weights @ means),
    )
    return HuberFit(
        model, moments.row_count, surface.loss / moments.row_count, iterations
    )


def _evaluate_loss(
    train_df: DataFrame,
    input_exprs: Sequence[str],
    label: str,
    coefficients: np.ndarray,
    threshold: float,
) -> _LossSurface:
    delta = literal(float(threshold))
    prediction_expr = " + ".join(
        f"{literal(c)} * {expr}" for c, expr in zip(coefficients, input_exprs)
    )
    weight_expr = f"{delta} / greatest(abs(_residual), {delta})"
    curvature_exprs = [
        f"sum(_weight * {a} * {b})"
        for a, b in combinations_with_replacement(input_exprs, 2)
    ]
    groups = (
        train_df.select("*", *named(_residual=f"{quoted(label)} - ({prediction_expr})"))
        .select(
            "*", *named(is_outlier=f"abs(_residual) > {delta}", _weight=weight_expr)
        )
        .groupBy("is_outlier")
        .agg(
            *named(
                loss=f"sum(if(is_outlier, {delta} * (abs(_residual) - {delta} / 2), _residual * _residual / 2))",
                downhill=f"array({', '.join(f'sum(_weight * _residual * {expr})' for expr in input_exprs)})",
                curvature=f"array({', '.join(curvature_exprs)})",
            )
        )
        .collect()
    )
    curvatures = np.zeros((2, len(input_exprs), len(input_exprs)))
    upper_indices = np.triu_indices(len(input_exprs))
    for row in groups:
        matrix = curvatures[int(row.is_outlier)]
        matrix[upper_indices] = matrix.T[upper_indices] = row.curvature
    return _LossSurface(
        sum(row.loss for row in groups),
        np.sum([row.downhill for row in groups], axis=0),
        *curvatures,
    )
