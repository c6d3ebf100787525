"""Prepare feature tables for training."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.types import NumericType

from gaugeworks.functions import (
    is_finite,
    is_present,
    literal,
    named,
    quoted,
    random_integer,
)


def require_numeric(df: DataFrame, columns: Sequence[str]) -> None:
    """Raise ``TypeError`` if any column is missing or non-numeric. Checks the schema without reading data."""
    numeric_cols = {
        field.name for field in df.schema if isinstance(field.dataType, NumericType)
    }
    invalid_cols = [name for name in columns if name not in numeric_cols]
    if invalid_cols:
        raise TypeError(f"not numeric columns of the table: {', '.join(invalid_cols)}")


def complete_rows(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Drop rows with a null in any of ``columns``. Unlike ``dropna``, this keeps NaN."""
    return df.filter(is_present(*map(quoted, columns)))


def filter_finite_rows(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Drop rows with a null, NaN or infinite value in any of ``columns``, since regression cannot use them."""
    require_numeric(df, columns)
    return df.filter(is_finite(*map(quoted, columns)))


def unpivot_features(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Unpivot the feature columns into rows of ``feature_index``, ``feature`` and ``value``."""
    require_numeric(df, features)
    stack_args = ", ".join(
        f"{index}, {literal(name)}, double({quoted(name)})"
        for index, name in enumerate(features)
    )
    other_cols = [
        quoted(name)
        for name in df.columns
        if name not in (*features, "feature_index", "feature", "value")
    ]
    return df.selectExpr(
        *other_cols,
        f"stack({len(features)}, {stack_args}) AS (feature_index, feature, value)",
    )


def with_placeholder_label(
    df: DataFrame, id_col: str, label_col: str, seed: int = 0, bound: int = 100
) -> DataFrame:
    """Add a random integer label in [0, bound) for training dry runs, deterministic for a given seed and id."""
    return df.select(
        "*", *named(**{label_col: random_integer(quoted(id_col), bound, seed)})
    )
