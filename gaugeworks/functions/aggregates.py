"""Aggregate expressions. All support partial aggregation before the shuffle."""

from collections.abc import Sequence


def newest(order_by: Sequence[str], *values: str, where: str = "true") -> str:
    """Return the latest row by ``order_by`` matching ``where``, as a struct of the ordering columns and ``values``.

    All fields come from the same row, so nulls are preserved rather than filled from an older row.
    """
    return f"max(if({where}, struct({', '.join([*order_by, *values])}), NULL))"


def mean_squared_error(label: str, prediction: str) -> str:
    """Compute the mean squared error between the label and the prediction."""
    return f"avg(power(({label}) - ({prediction}), 2))"


def r_squared(label: str, prediction: str) -> str:
    """Compute the coefficient of determination (R-squared), or null if the label is constant.

    Rows without a prediction must be filtered out first, or their labels count towards the variance.
    """
    unexplained_ratio = (
        f"try_divide({mean_squared_error(label, prediction)}, var_pop({label}))"
    )
    return f"if(min({label}) < max({label}), 1 - {unexplained_ratio}, NULL)"
