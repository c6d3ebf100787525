"""The model registry: an append-only table where each device's current model is the one with the highest id."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gaugeworks.functions import has_name, named
from gaugeworks.models.linear import with_parameters
from gaugeworks.models.onnx import graph_inputs
from gaugeworks.operators.loading import append_with_ids
from gaugeworks.operators.lookup import LookupTable
from gaugeworks.operators.readings import with_normalised_keys
from gaugeworks.sources.database import AnyTable


def filter_linear_models(registry: DataFrame) -> DataFrame:
    """Return only the linear models in the registry."""
    return registry.filter("model_format = 'linear'")


def get_current_models(registry: DataFrame) -> DataFrame:
    """Return each device's ``model_count`` and latest model, usable or not, with ``id`` renamed to ``model_id``."""
    latest_model_expr = (
        "max_by(struct(id AS model_id, model_format, description, model_data), id)"
    )
    return (
        with_normalised_keys(registry.filter("application_uri IS NOT NULL"))
        .groupBy("device")
        .agg(*named(model_count="count(*)", _newest=latest_model_expr))
        .select("device", "model_count", "_newest.*")
    )


def get_all_versions(registry: DataFrame) -> DataFrame:
    """Return every model version for each device, whereas ``get_current_models`` returns only the latest."""
    return with_normalised_keys(
        registry.filter("application_uri IS NOT NULL")
    ).withColumnRenamed("id", "model_id")


def get_device_model(registry: DataFrame, device: str) -> DataFrame:
    """Return the registry row for a device's current model, or an empty DataFrame if it has none."""
    return (
        registry.filter(has_name("application_uri", device))
        .orderBy(F.desc("id"))
        .limit(1)
    )


def get_distinct_devices(df: DataFrame) -> DataFrame:
    """Return the distinct devices in ``df``."""
    return (
        with_normalised_keys(df.filter("application_uri IS NOT NULL"))
        .select("device")
        .distinct()
    )


def register_for_devices(
    registry: AnyTable,
    devices: DataFrame,
    model_data: bytes | None,
    model_format: str | None,
    description: str | None,
) -> DataFrame:
    """Register a model as current for all ``devices``, keeping older versions. Return the new rows as stored."""
    new_models_df = devices.select(
        F.col("device").alias("application_uri"),
        F.lit(model_data).cast("binary").alias("model_data"),
        F.lit(model_format).cast("string").alias("model_format"),
        F.lit(description).cast("string").alias("description"),
    )
    return append_with_ids(registry, new_models_df, ["application_uri"])


def with_model_checks(models_df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Add ``usable``, ``input_names`` (null if unusable) and ``copy_count`` (number of rows with the same payload).

    Each distinct payload is decoded once, regardless of how many devices share it.
    """
    payloads_df = (
        models_df.filter("model_data IS NOT NULL")
        .groupBy("model_data")
        .agg(
            *named(
                copy_count="count(*)",
                _is_graph="bool_or(model_format = 'onnx')",
                model_format="'linear'",
            )
        )
    )
    digest = named(_digest="sha2(model_data, 256)")
    decoded_df = with_parameters(payloads_df, features).select(
        *digest,
        "copy_count",
        *named(_linear_inputs="input_names"),
        graph_inputs("if(_is_graph, model_data, NULL)", features).alias(
            "_graph_inputs"
        ),
    )
    inputs_expr = "CASE model_format WHEN 'linear' THEN _linear_inputs WHEN 'onnx' THEN _graph_inputs END"
    return (
        LookupTable(decoded_df, ["_digest"])
        .join(models_df.select("*", *digest))
        .select(
            *models_df.columns,
            "copy_count",
            *named(usable=f"{inputs_expr} IS NOT NULL", input_names=inputs_expr),
        )
    )
