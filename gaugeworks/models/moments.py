"""Sufficient statistics for least squares: counts, means and covariances.

Spark aggregates them in one pass. They are centred, so features of very different magnitude keep their
precision, and they merge exactly, so folds, days and micro-batches can be combined without rereading rows.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema

from gaugeworks.functions import named, quoted

MOMENTS_SCHEMA = (
    "row_count bigint, means array<double>, covariances array<array<double>>"
)

# Features count as linearly dependent when their correlation matrix has an eigenvalue below this.
_DEPENDENCE_TOLERANCE = 1e-12
_NEGLIGIBLE_SHARE = 1e-9


@dataclass(frozen=True, eq=False)
class Moments:
    """Row count, means and covariances of the features and the label, with the label at the last index."""

    row_count: int
    means: np.ndarray
    covariances: np.ndarray

    @classmethod
    def from_row(cls, row) -> "Moments":
        """Create an instance from a ``group_moments`` output row."""
        return cls(
            row["row_count"], np.array(row["means"]), np.array(row["covariances"])
        )

    def to_row(self) -> dict:
        """Convert to a dict keyed by the ``group_moments`` column names."""
        return {
            "row_count": self.row_count,
            "means": self.means.tolist(),
            "covariances": self.covariances.tolist(),
        }

    def merge(self, other: "Moments") -> "Moments":
        """Return the combined moments of both sets of rows."""
        row_count = self.row_count + other.row_count
        self_weight = self.row_count / row_count
        other_weight = other.row_count / row_count
        delta = other.means - self.means
        covariances = (
            self_weight * self.covariances
            + other_weight * other.covariances
            + self_weight * other_weight * np.outer(delta, delta)
        )
        return Moments(row_count, self.means + other_weight * delta, covariances)

    def select(self, feature_indices: Sequence[int]) -> "Moments":
        """Return the moments of the selected features and the label."""
        indices = [*feature_indices, -1]
        return Moments(
            self.row_count,
            self.means[indices],
            self.covariances[np.ix_(indices, indices)],
        )

    def solve(self, scales: Sequence[float] | None = None) -> tuple[np.ndarray, float]:
        """Solve for the least-squares weights, in the original feature units, and the intercept.

        If the system is rank-deficient, return the minimum-norm solution, measured by the weights on the features
        divided by ``scales``.
        """
        stddevs = np.sqrt(np.diag(self.covariances)[:-1])
        weights = np.zeros(len(stddevs))
        nonconstant = np.flatnonzero(stddevs > 0)
        feature_scales = (
            np.ones(len(nonconstant))
            if scales is None
            else np.asarray(scales)[nonconstant]
        )
        stddevs = stddevs[nonconstant]

        eigvals, eigvecs = np.linalg.eigh(
            self.covariances[np.ix_(nonconstant, nonconstant)]
            / np.outer(stddevs, stddevs)
        )
        is_nonzero = eigvals > _DEPENDENCE_TOLERANCE
        component_weights = (
            eigvecs[:, is_nonzero].T
            @ (self.covariances[nonconstant, -1] / stddevs)
            / eigvals[is_nonzero]
        )
        solution = eigvecs[:, is_nonzero] @ component_weights / stddevs
        if not is_nonzero.all():
            # Adjust only the collinear features; otherwise rounding errors in large weights would swamp tiny weights.
            is_collinear = (
                np.linalg.norm(eigvecs[:, ~is_nonzero], axis=1) > _NEGLIGIBLE_SHARE
            )
            null_basis = (eigvecs[:, ~is_nonzero] / stddevs[:, None])[is_collinear]
            null_coefficients = np.linalg.lstsq(
                null_basis * feature_scales[is_collinear, None],
                (solution * feature_scales)[is_collinear],
                rcond=None,
            )[0]
            solution[is_collinear] -= null_basis @ null_coefficients

        weights[nonconstant] = solution
        return weights, float(self.means[-1] - weights @ self.means[:-1])

    def error(
        self, weights: np.ndarray, intercept: float
    ) -> tuple[float, float | None]:
        """Return a model's mean squared error and R-squared (None for a constant label) on the summarised rows."""
        residual_weights = np.append(-weights, 1.0)
        mse = float(
            max(residual_weights @ self.covariances @ residual_weights, 0.0)
            + (residual_weights @ self.means - intercept) ** 2
        )
        label_variance = float(self.covariances[-1, -1])
        return mse, 1 - mse / label_variance if label_variance > 0 else None


def group_moments(
    df: DataFrame, keys: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Compute ``row_count``, ``means`` and ``covariances`` for each group. Values in ``columns`` must be finite.

    Each row of the covariance matrix is aggregated as a separate group. This keeps the number of aggregates linear
    in the number of columns, so the aggregation stays within whole-stage codegen. The matrix is symmetric, so each
    row covers only half of the columns, starting at the diagonal and wrapping around.
    """
    num_cols = len(columns)
    value_cols = [f"_value{offset}" for offset in range(num_cols // 2 + 1)]
    value_exprs = [f"double({quoted(name)})" for name in columns] * 2
    stack_args = ", ".join(
        f"{i}, {', '.join(value_exprs[i : i + len(value_cols)])}"
        for i in range(num_cols)
    )
    # Detect constant columns with min = max, since merging floating-point sums can leave a tiny non-zero variance.
    matrix_row_expr = f"""named_struct(
        'place', _place,
        'is_constant', min(_value0) = max(_value0),
        'mean', least(greatest(avg(_value0), min(_value0)), max(_value0)),
        'covariances', array({", ".join(f"covar_pop(_value0, {value_col})" for value_col in value_cols)}))"""
    covariances_expr = f"""transform(_lines, one -> transform(_lines, other -> if(one.is_constant OR other.is_constant, 0D,
        coalesce(get(one.covariances, pmod(other.place - one.place, {num_cols})),
            get(other.covariances, pmod(one.place - other.place, {num_cols}))))))"""
    return (
        df.selectExpr(
            *map(quoted, keys),
            f"stack({num_cols}, {stack_args}) AS (_place, {', '.join(value_cols)})",
        )
        .groupBy(*keys, "_place")
        .agg(*named(row_count="count(*)", _line=matrix_row_expr))
        .groupBy(*keys, "row_count")
        .agg(*named(_lines="sort_array(collect_list(_line))"))
        .select(
            *keys,
            "row_count",
            *named(means="_lines.mean", covariances=covariances_expr),
        )
    )


def collect_moments(
    df: DataFrame, group_expr: str, columns: Sequence[str]
) -> dict[object, Moments]:
    """Collect the moments for each value of a low-cardinality ``group_expr``, such as a fold or split."""
    moments_df = group_moments(
        df.select("*", *named(_group=group_expr)), ["_group"], columns
    )
    return {row["_group"]: Moments.from_row(row) for row in moments_df.collect()}


def total_moments(df: DataFrame, columns: Sequence[str]) -> Moments | None:
    """Return the moments of all rows, or None if the DataFrame is empty."""
    return collect_moments(df, "true", columns).get(True)


def merge_group_moments(
    left_df: DataFrame, right_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Merge two ``group_moments`` results computed from disjoint sets of rows."""
    combined_df = left_df.unionByName(right_df)
    arrow_schema = to_arrow_schema(combined_df.schema)

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            groups = batch.to_pylist()
            merged = [
                group
                | reduce(Moments.merge, map(Moments.from_row, group["_pair"])).to_row()
                for group in groups
            ]
            yield pa.RecordBatch.from_pylist(merged, arrow_schema)

    pairs_df = combined_df.groupBy(*keys).agg(
        *named(_pair="collect_list(struct(row_count, means, covariances))")
    )
    return pairs_df.mapInArrow(merge, combined_df.schema)
