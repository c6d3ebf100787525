"""Score DataFrames with stored models.

Rows are never dropped. A prediction is null if the model is missing or unusable, or if a feature it requires
is not finite; there is no fallback to an older model. Linear models are evaluated as native column expressions,
and only ONNX models run in Python.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from gaugeworks.concurrency import run_concurrently
from gaugeworks.functions import literal, named, quoted
from gaugeworks.models.linear import LinearModel, build_prediction_expr, with_parameters
from gaugeworks.models.onnx import GRAPH_ID_EXPR, Graphs, predict_with_graph
from gaugeworks.models.registry import (
    get_all_versions,
    get_current_models,
    filter_linear_models,
)
from gaugeworks.operators.features import require_numeric
from gaugeworks.operators.lookup import LookupTable
from gaugeworks.operators.readings import with_normalised_keys
from gaugeworks.schemas import TAG_FEATURES

_JOIN_KEYS = ("device", "_has_device")


def score_with_model(
    df: DataFrame,
    model_df: DataFrame,
    features: Sequence[str],
    output_col: str = "score",
) -> DataFrame:
    """Add ``model_id`` and a single model's prediction. ``model_df`` must contain at most one stored model."""
    require_numeric(df, features)
    models = (
        with_parameters(model_df.limit(2), features)
        .select("id", "model_format", "model_data", "parameters")
        .collect()
    )
    if len(models) > 1:
        raise ValueError("expected at most one model")
    model_id, model_format, model_data, parameters = (
        models[0] if models else (None, None, None, None)
    )

    input_df = df.select("*", *named(model_id=f"bigint({literal(model_id)})"))
    if model_format == "onnx":
        return predict_with_graph(input_df, model_data, features, output_col)
    prediction_expr = (
        _to_linear_model(parameters, features).prediction()
        if parameters
        else "double(NULL)"
    )
    return input_df.select("*", *named(**{output_col: prediction_expr}))


class DeviceModels:
    """The current linear or ONNX model for each device, decoded once and reusable across DataFrames.

    With ``all_versions``, older models are included and each row is scored once per version.
    """

    def __init__(
        self,
        registry: DataFrame,
        features: Sequence[str] = TAG_FEATURES,
        all_versions: bool = False,
    ):
        models_df = (
            get_all_versions(registry) if all_versions else get_current_models(registry)
        )
        columns = "device", "model_id", "parameters", *named(graph_id=GRAPH_ID_EXPR)
        self._features = features
        self._models, self._graphs = run_concurrently(
            registry.sparkSession,
            lambda: LookupTable(
                _with_join_keys(with_parameters(models_df, features).select(*columns)),
                _JOIN_KEYS,
            ),
            lambda: Graphs(models_df, features),
        )

    def score(
        self, df: DataFrame, device_counts_df: DataFrame | None = None
    ) -> DataFrame:
        """Add ``model_id`` and ``score`` using the model for each row's device.

        Pass ``device_counts_df`` (``row_count`` per ``device``) to avoid a scan when the models are too large
        to broadcast.
        """
        require_numeric(df, self._features)
        output_cols = [*map(quoted, df.columns), "model_id"]
        counts_df = (
            None if device_counts_df is None else _with_join_keys(device_counts_df)
        )
        joined_df = self._models.join(
            _with_join_keys(with_normalised_keys(df)), counts=counts_df
        )
        joined_df = joined_df.withColumn(
            "device", F.expr("if(_has_device, device, NULL)")
        )
        joined_df = joined_df.select(
            *output_cols,
            "graph_id",
            *named(_linear_score=build_prediction_expr("parameters", self._features)),
        )
        scored_df = self._graphs.predict(joined_df, "_graph_score")
        return scored_df.select(
            *output_cols, *named(score="coalesce(_linear_score, _graph_score)")
        )

    def problems(self, devices: DataFrame) -> DataFrame:
        """Return the devices whose model is missing or unusable, with the reason in ``problem``.

        ``devices`` must have one row per ``device``.
        """
        usable_graphs_df = self._graphs.inputs().filter("input_names IS NOT NULL")
        usable_onnx_devices_df = self._models.rows.join(
            usable_graphs_df, "graph_id"
        ).select("device")
        return (
            devices.join(self._models.rows, "device", "left")
            .filter("parameters IS NULL")
            .join(usable_onnx_devices_df, "device", "left_anti")
            .select(
                *devices.columns,
                "model_id",
                *named(problem="if(model_id IS NULL, 'missing', 'unusable')"),
            )
        )


def score_by_device(
    df: DataFrame, registry: DataFrame, features: Sequence[str] = TAG_FEATURES
) -> DataFrame:
    """Add ``model_id`` and ``score`` using the current linear or ONNX model for each row's device."""
    return DeviceModels(registry, features).score(df)


def get_latest_linear_models(
    registry: DataFrame, features: Sequence[str] = TAG_FEATURES
) -> DataFrame:
    """Return the ``model_id`` and ``parameters`` of each device's latest linear model, ignoring other formats."""
    return with_parameters(
        get_current_models(filter_linear_models(registry)), features
    ).select("device", "model_id", "parameters")


def score_with_linear_models(
    df: DataFrame, registry: DataFrame, features: Sequence[str] = TAG_FEATURES
) -> DataFrame:
    """Add ``model_id`` and ``score`` using the latest linear model for each row's device."""
    require_numeric(df, features)
    joined_df = LookupTable(
        get_latest_linear_models(registry, features), ["device"]
    ).join(with_normalised_keys(df))
    return joined_df.select(
        *map(quoted, df.columns),
        "model_id",
        *named(score=build_prediction_expr("parameters", features)),
    )


def score_with_each_graph(
    df: DataFrame, models_df: DataFrame, features: Sequence[str]
) -> DataFrame:
    """Cross join ``df`` with every ONNX model, adding ``model_id`` and ``prediction``.

    The model list is broadcast if its measured size is small enough; otherwise a shuffle join is used.
    """
    require_numeric(df, features)
    onnx_models_df = models_df.filter("model_format = 'onnx'")
    lookup = LookupTable(
        onnx_models_df.select(
            *named(_all="true", model_id="id", graph_id=GRAPH_ID_EXPR)
        ),
        ["_all"],
    )
    joined_df = lookup.join(df.select("*", *named(_all="true")), "inner")
    joined_df = joined_df.select(
        *map(quoted, df.columns), "model_id", *named(graph_id="coalesce(graph_id, '')")
    )
    return (
        Graphs(onnx_models_df, features)
        .predict(joined_df, "prediction")
        .drop("graph_id")
    )


def _with_join_keys(df: DataFrame) -> DataFrame:
    """Encode the nullable ``device`` column as two non-null join keys.

    After the join, the plan branches into rows with and without an ONNX graph. Spark would filter null keys
    from only one branch, preventing the two from reusing the same scan and shuffle.
    """
    return df.withColumns(
        {"device": F.expr("coalesce(device, '')"), "_has_device": F.isnotnull("device")}
    )


def _to_linear_model(parameters: Row, features: Sequence[str]) -> LinearModel:
    terms = {
        feature: term
        for feature, term in zip(features, parameters.terms)
        if term is not None
    }
    medians, scales, weights = (
        [term[field] for term in terms.values()]
        for field in ("median", "scale", "weight")
    )
    return LinearModel(list(terms), medians, scales, weights, parameters.intercept)
