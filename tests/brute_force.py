"""Single-machine reference implementations of the library's Spark computations."""

import json
import math
import re
from collections.abc import Mapping, Sequence
from datetime import UTC, datetime
from functools import cache

import numpy as np
import onnxruntime
import pyarrow.parquet as pq

from gaugeworks.schemas import TAG_FEATURES, TRACKED_TAGS


def load(data_dir: str, table: str) -> list[dict]:
    """Read all rows of a table as dicts."""
    return pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()


def key(name: str | None) -> str | None:
    """Normalize a name for comparison by trimming trailing spaces and lowercasing."""
    return name and name.rstrip(" ").lower()


def all_finite(*values: float | None) -> bool:
    """Return whether all values are non-null and finite."""
    return all(value is not None and math.isfinite(value) for value in values)


def parse_json(text: str | None) -> list:
    """Parse JSON into a one-element list, keeping numbers as strings. Return an empty list for null or invalid input."""
    try:
        return [json.loads(text, parse_int=str, parse_float=str, parse_constant=int)]
    except (TypeError, ValueError):
        return []


def parse_records(payload: str | None, fields: Mapping) -> list[dict]:
    """Parse a JSON payload into typed records."""
    items = [
        item
        for value in parse_json(payload)
        for item in (value if isinstance(value, list) else [value])
    ]
    return [
        {"record_index": index}
        | {name: _extract_field(item, *field) for name, field in fields.items()}
        for index, item in enumerate(items)
        if isinstance(item, dict)
    ]


def _extract_field(value: object, path: str, field_type: str) -> object:
    for segment in path.split("."):
        value = value.get(segment) if isinstance(value, dict) else None
    if isinstance(value, bool):
        value = json.dumps(value)
    if not isinstance(value, str) or field_type == "text":
        return value if isinstance(value, str) else None
    if field_type == "number":
        is_number = re.fullmatch(
            r"-?(0|[1-9]\d*)(\.\d+)?([eE][+-]?\d+)?", value, re.ASCII
        )
        return float(value) if is_number and all_finite(float(value)) else None
    if not re.fullmatch(
        r"\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d+)?(Z|[+-]\d\d:[0-5]\d)?", value, re.ASCII
    ):
        return None
    try:
        timestamp = datetime.fromisoformat(value)
    except ValueError:
        return None
    return (
        timestamp.astimezone(UTC).replace(tzinfo=None)
        if timestamp.tzinfo
        else timestamp
    )


def widen_readings(
    readings: Sequence[dict],
    timestamp_col: str,
    tags: Mapping = TRACKED_TAGS,
    horizon_seconds: int = 180,
) -> list[dict]:
    """Add each tracked tag's previous value from the same device to each reading. The input must be sorted."""
    latest_readings, wide_rows = {}, []
    for reading in readings:
        device = key(reading["application_uri"])
        values = {}
        for tag, column in tags.items():
            previous = latest_readings.get((device, key(tag)))
            is_recent = (
                previous
                and device is not None
                and (reading[timestamp_col] - previous[timestamp_col]).total_seconds()
                <= horizon_seconds
            )
            values[column] = previous["tag_value"] if is_recent else None
        latest_readings[device, key(reading["display_name"])] = reading
        wide_rows.append(reading | values)
    return wide_rows


def current_models(data_dir: str) -> dict[str, dict]:
    """Return the latest model registry row for each device."""
    models = sorted(load(data_dir, "device_models"), key=lambda model: model["id"])
    return {
        key(model["application_uri"]): model
        for model in models
        if model["application_uri"] is not None
    }


def model_inputs(
    model: dict | None, features: Sequence[str] = TAG_FEATURES
) -> list[str] | None:
    """Return a stored model's input names, or None if the model is unusable."""
    loaded_model = model and _open(model["model_format"], model["model_data"])
    input_names = loaded_model and (
        loaded_model["features"]
        if isinstance(loaded_model, dict)
        else [i.name for i in loaded_model.get_inputs()]
    )
    return (
        input_names
        if input_names is not None and set(input_names) <= set(features)
        else None
    )


def predict(
    model: dict | None, row: Mapping, features: Sequence[str] = TAG_FEATURES
) -> float | None:
    """Return a stored model's prediction for one row."""
    input_names = model_inputs(model, features)
    if input_names is None or not all_finite(*(row[name] for name in input_names)):
        return None
    loaded_model = _open(model["model_format"], model["model_data"])
    if isinstance(loaded_model, dict):
        terms = zip(
            input_names,
            loaded_model["medians"],
            loaded_model["scales"],
            loaded_model["weights"],
        )
        return loaded_model["intercept"] + sum(
            weight * (row[name] - median) / scale
            for name, median, scale, weight in terms
        )
    dtypes = {"tensor(double)": "f8", "tensor(float)": "f4", "tensor(int64)": "i8"}
    inputs = {
        i.name: np.array([[row[i.name]]]).astype(dtypes[i.type])
        for i in loaded_model.get_inputs()
    }
    return loaded_model.run(["variable1"], inputs)[0].item()


@cache
def _open(model_format: str | None, data: bytes | None):
    try:
        if model_format == "onnx":
            return onnxruntime.InferenceSession(data)
        model = json.loads(data.decode())
        terms = list(
            zip(
                model["medians"],
                model["scales"],
                model["weights"],
                model["features"],
                strict=True,
            )
        )
        is_valid = all_finite(model["intercept"]) and all(
            all_finite(*term[:3]) and term[1] != 0 for term in terms
        )
        return model if model_format == "linear" and is_valid else None
    except Exception:
        return None


def build_training_arrays(
    rows: Sequence[Mapping], features: Sequence[str], label: str = "medv"
) -> tuple[np.ndarray, np.ndarray]:
    """Return the feature matrix and label vector, dropping rows with a null or non-finite value in either."""
    values = np.array(
        [[row.get(name) for name in (*features, label)] for row in rows], dtype=float
    )
    values = values.reshape(-1, len(features) + 1)
    values = values[np.isfinite(values).all(axis=1)]
    return values[:, :-1], values[:, -1]


def load_labelled_rows(data_dir: str) -> list[dict]:
    """Return all wide rows sorted by id and left-joined to their labels."""
    labels = {row["id"]: row["medv"] for row in load(data_dir, "tag_labels")}
    rows = sorted(load(data_dir, "tag_features"), key=lambda row: row["id"])
    return [row | {"medv": labels.get(row["id"])} for row in rows]


def fit_least_squares(x: np.ndarray, y: np.ndarray) -> tuple[np.ndarray, float]:
    """Return the least-squares weights and intercept, assuming a unique solution."""
    weights = np.linalg.lstsq((x - x.mean(axis=0)) / x.std(axis=0), y - y.mean())[
        0
    ] / x.std(axis=0)
    return weights, y.mean() - x.mean(axis=0) @ weights


def errors(
    x: np.ndarray, y: np.ndarray, weights: np.ndarray, intercept: float
) -> tuple[float, float]:
    """Return the mean squared error and R-squared of a linear model."""
    mse = np.mean((y - x @ weights - intercept) ** 2)
    return mse, 1 - mse / y.var()


def scaled_fit_report(
    x: np.ndarray, y: np.ndarray, features: Sequence[str]
) -> list[tuple]:
    """Fit on robust-scaled features and return (name, median, scale, weight, intercept, row count, MSE, R-squared) for each."""
    q1, medians, q3 = np.quantile(x, [0.25, 0.5, 0.75], axis=0)
    scales = np.where(q3 == q1, 1.0, q3 - q1)
    weights, intercept = fit_least_squares((x - medians) / scales, y)
    fit_stats = (
        intercept,
        len(y),
        *errors((x - medians) / scales, y, weights, intercept),
    )
    return [(*term, *fit_stats) for term in zip(features, medians, scales, weights)]
