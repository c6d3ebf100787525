"""Helpers for escaping SQL identifiers and literals and converting SQL expressions to columns."""

from collections.abc import Iterable
from datetime import date, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier, escaping any backticks."""
    return "`" + name.replace("`", "``") + "`"


def listed(names: Iterable[str]) -> str:
    """Format column names as a comma-separated list of quoted identifiers."""
    return ", ".join(map(quoted, names))


def unused_name(df: DataFrame, candidate: str, *other_dfs: DataFrame) -> str:
    """Return a temporary column name that does not collide with any column in ``df`` or ``other_dfs``."""
    existing_names = {
        name.lower() for input_df in (df, *other_dfs) for name in input_df.columns
    }
    while candidate in existing_names:
        candidate += "_"
    return candidate


def literal(value: str | bool | int | float | date | datetime | None) -> str:
    """Format a Python value as a typed SQL literal. Floats keep full precision; datetimes become ``timestamp_ntz``."""
    match value:
        case None:
            return "NULL"
        case str():
            return (
                "'"
                + value.replace("\\", "\\\\")
                .replace("'", "\\'")
                .replace("$", "\\u0024")
                + "'"
            )
        case bool():
            return str(value).lower()
        case int():
            return f"{value}L"
        case float():
            return f"double('{float(value)!r}')"
        case datetime() if value.tzinfo is None:
            return f"TIMESTAMP_NTZ'{value.isoformat()}'"
        case datetime():
            return literal(value.replace(tzinfo=None) - value.utcoffset())
        case date():
            return f"DATE'{value.isoformat()}'"
    raise TypeError(f"no literal for a value of type {type(value).__name__}")


def named(**expressions: str) -> list[Column]:
    """Convert SQL expressions to columns aliased by keyword, for use in ``select``, ``groupBy`` and ``agg``."""
    return [
        F.expr(f"{expression} AS {quoted(name)}")
        for name, expression in expressions.items()
    ]
