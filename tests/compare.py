"""Helpers for comparing results regardless of row order."""

import json
import math
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from gaugeworks import schemas


def collect_rows(df: DataFrame) -> list[tuple]:
    """Collect a small DataFrame as plain tuples."""
    return list(zip(*(column.to_pylist() for column in df.toArrow().columns)))


def assert_same_rows(
    actual: DataFrame | Iterable[Sequence], expected: Iterable[Sequence], tolerance=1e-9
) -> None:
    """Assert that rows match in any order, including duplicates. Floats use a relative tolerance; NaN equals NaN."""
    actual_rows = sorted(
        map(tuple, collect_rows(actual) if isinstance(actual, DataFrame) else actual),
        key=_sort_key,
    )
    expected_rows = sorted(map(tuple, expected), key=_sort_key)
    for left, right in zip(actual_rows, expected_rows):
        assert len(left) == len(right) and all(
            _values_match(a, b, tolerance) for a, b in zip(left, right)
        ), (left, right)
    assert len(actual_rows) == len(expected_rows)


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str | Path) -> None:
    """Assert that ``df`` has the same columns and rows as DuckDB's result for ``sql`` over ``data_dir``."""
    expected = run_sql(sql, data_dir)
    assert df.columns == expected.columns
    assert_same_rows(
        _normalize_json(collect_rows(df), df.columns),
        _normalize_json(expected.fetchall(), df.columns),
    )


def run_sql(sql: str, data_dir: str | Path) -> duckdb.DuckDBPyRelation:
    """Run a DuckDB query with the tables in ``data_dir`` registered as views."""
    connection = duckdb.connect()
    for name in schemas.TABLE_SCHEMAS:
        path = Path(data_dir) / f"{name}.parquet"
        if path.exists():
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(name)
    return connection.sql(sql)


def _normalize_json(rows: list[tuple], columns: Sequence[str]) -> list[tuple]:
    """Canonicalize the ``member_json`` column so that comparisons ignore JSON formatting."""
    if "member_json" not in columns:
        return rows
    json_index = columns.index("member_json")
    normalized = (
        json.dumps(json.loads(row[json_index], parse_int=float), sort_keys=True)
        for row in rows
    )
    return [
        (*row[:json_index], text, *row[json_index + 1 :])
        for row, text in zip(rows, normalized)
    ]


def _sort_key(row: tuple) -> tuple:
    exact_keys = [
        repr(value)
        for value in row
        if value is not None and not isinstance(value, float)
    ]
    float_keys = [
        (
            (1, value)
            if isinstance(value, float) and value == value
            else (0, value is None)
        )
        for value in row
    ]
    return exact_keys, float_keys


def _values_match(left, right, tolerance: float) -> bool:
    if isinstance(left, float) and isinstance(right, (float, int)):
        return math.isclose(left, right, rel_tol=tolerance, abs_tol=1e-12) or (
            math.isnan(left) and math.isnan(right)
        )
    return left == right
