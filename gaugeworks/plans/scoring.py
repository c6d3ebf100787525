"""Batch scoring and model registry queries."""

from pyspark.sql import DataFrame, SparkSession

from gaugeworks.functions import floor_time, named
from gaugeworks.jobs.scoring import score_with_device_model, score_with_model_id
from gaugeworks.models import scoring
from gaugeworks.models.registry import (
    get_current_models,
    get_distinct_devices,
    get_device_model,
    register_for_devices,
    with_model_checks,
)
from gaugeworks.operators.lookback import with_previous_tags
from gaugeworks.operators.pivot import pivot_by_device
from gaugeworks.operators.readings import filter_valid_readings, with_normalised_keys
from gaugeworks.plans.readings import MAIN_DEVICE
from gaugeworks.plans.stored import get_or_create_table_copy
from gaugeworks.schemas import (
    DEVICE_MODELS_SCHEMA,
    HOUSING_FEATURES,
    LABEL,
    TAG_FEATURES,
)
from gaugeworks.sources.dataset import create_local_df, read_table


def tag_scoring_job(
    spark: SparkSession, data_dir: str, device: str = MAIN_DEVICE
) -> DataFrame:
    """Score every wide row with the given device's current model."""
    registry_df = read_table(spark, data_dir, "device_models")
    features_df = read_table(spark, data_dir, "tag_features")
    return score_with_device_model(features_df, registry_df, device).select(
        "id", "model_id", LABEL
    )


def scoring_preview(
    spark: SparkSession, data_dir: str, device: str = MAIN_DEVICE, row_limit: int = 1000
) -> DataFrame:
    """Score the first ``row_limit`` wide rows with a device's model to preview a full run."""
    registry_df = read_table(spark, data_dir, "device_models")
    preview_df = (
        read_table(spark, data_dir, "tag_features")
        .select("id", *TAG_FEATURES)
        .orderBy("id")
        .limit(row_limit)
    )
    return score_with_device_model(preview_df, registry_df, device).drop("model_id")


def housing_scoring_job(
    spark: SparkSession, data_dir: str, model_id: int = 3
) -> DataFrame:
    """Score every housing row with the stored model identified by ``model_id``."""
    models_df = read_table(spark, data_dir, "housing_models")
    housing_df = read_table(spark, data_dir, "housing_tracts", spread=True)
    scored_df = score_with_model_id(
        housing_df, models_df, model_id, HOUSING_FEATURES, "predicted_medv"
    )
    return scored_df.select("tract_id", "predicted_medv")


def score_by_device(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each wide row with its own device's current model."""
    features_df = read_table(spark, data_dir, "tag_features")
    return scoring.score_by_device(
        features_df, read_table(spark, data_dir, "device_models")
    )


def score_with_onnx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every housing row with each supplied ONNX model, returning one row per tract and model."""
    housing_df = read_table(spark, data_dir, "housing_tracts", spread=True)
    models_df = read_table(spark, data_dir, "housing_models")
    return scoring.score_with_each_graph(
        housing_df, models_df, HOUSING_FEATURES
    ).select("tract_id", "model_id", "prediction")


def hourly_device_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert readings to wide format, score them with each device's linear model and aggregate the scores by hour."""
    wide_df = with_previous_tags(
        filter_valid_readings(read_table(spark, data_dir, "tag_readings"))
    )
    wide_df = wide_df.select("seq", "device", "source_timestamp", *TAG_FEATURES)
    return (
        scoring.score_with_linear_models(
            wide_df, read_table(spark, data_dir, "device_models")
        )
        .groupBy("device", *named(hour_start=floor_time("source_timestamp", 3600)))
        .agg(
            *named(
                reading_count="count(*)",
                scored_count="count(score)",
                mean_score="avg(score)",
                min_score="min(score)",
                max_score="max(score)",
            )
        )
    )


def minute_pivot_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot readings to one row per device and minute, then score each with the device's linear model."""
    pivoted_df = pivot_by_device(
        read_table(spark, data_dir, "tag_readings"), bucket_seconds=60
    )
    pivoted_df = pivoted_df.withColumnRenamed("relative_timestamp", "minute_start")
    return scoring.score_with_linear_models(
        pivoted_df, read_table(spark, data_dir, "device_models")
    )


def current_model_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each active device with its current model, if it has one."""
    return (
        with_normalised_keys(
            read_table(spark, data_dir, "tag_features").filter(
                "application_uri IS NOT NULL"
            )
        )
        .groupBy("device")
        .agg(*named(row_count="count(*)"))
        .join(
            get_current_models(read_table(spark, data_dir, "device_models")),
            "device",
            "left",
        )
        .fillna({"model_count": 0})
        .select(
            "device",
            "row_count",
            "model_count",
            "model_id",
            "model_format",
            "description",
        )
    )


def register_model_per_device(
    spark: SparkSession,
    data_dir: str,
    source_device: str = MAIN_DEVICE,
    job_dir: str | None = None,
) -> DataFrame:
    """Register the source device's current model for every device in a copy of the registry. Return the new rows."""
    registry = get_or_create_table_copy(spark, data_dir, "device_models", job_dir)
    model = get_device_model(registry.read(), source_device).first()
    if model is None:
        added_df = create_local_df(spark, [], DEVICE_MODELS_SCHEMA)
    else:
        devices_df = get_distinct_devices(read_table(spark, data_dir, "tag_features"))
        added_df = register_for_devices(
            registry,
            devices_df,
            model.model_data,
            model.model_format,
            model.description,
        )
    return added_df.selectExpr(
        "id",
        "application_uri AS device",
        "description",
        "model_format",
        "sha2(model_data, 256) AS model_sha256",
    )


def model_registry_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each stored model's required inputs, whether it is usable and whether it is current for its device."""
    registry_df = read_table(spark, data_dir, "device_models")
    current_models_df = get_current_models(registry_df).select(
        *named(id="model_id", is_current="true")
    )
    input_names = named(input_names="array_join(input_names, ',')")
    return (
        with_model_checks(with_normalised_keys(registry_df), TAG_FEATURES)
        .select("*", *named(byte_count="bigint(length(model_data))"))
        .join(current_models_df, "id", "left")
        .fillna({"is_current": False})
        .select(
            "id",
            "device",
            "is_current",
            "byte_count",
            "copy_count",
            "usable",
            *input_names
        )
    )
