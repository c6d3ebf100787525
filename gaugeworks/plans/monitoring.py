"""Queries that monitor accuracy and feature drift for each device's latest linear model."""

from pyspark.sql import DataFrame, SparkSession

from gaugeworks.functions import (
    is_finite,
    literal,
    mean_squared_error,
    named,
    r_squared,
)
from gaugeworks.jobs.training import labelled_rows
from gaugeworks.models.evaluation import ERROR_TIE
from gaugeworks.models.linear import build_prediction_expr, with_parameters
from gaugeworks.models.registry import filter_linear_models
from gaugeworks.models.scoring import (
    get_latest_linear_models,
    score_by_device,
    score_with_linear_models,
)
from gaugeworks.operators.features import unpivot_features
from gaugeworks.operators.lookup import LookupTable
from gaugeworks.operators.quantiles import QUARTILES, exact_quantiles
from gaugeworks.operators.readings import filter_valid_readings, with_normalised_keys
from gaugeworks.schemas import LABEL, TAG_FEATURES
from gaugeworks.sources.dataset import read_table


def model_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean squared error and R-squared of each device's model on that device's labelled rows."""
    return (
        _get_labelled_scores(spark, data_dir)
        .groupBy("device", "model_id")
        .agg(
            *named(
                scored_rows="count(*)",
                mse=mean_squared_error(LABEL, "score"),
                r2=r_squared(LABEL, "score"),
            )
        )
    )


def current_model_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the ``model_accuracy`` metrics for the model used in live scoring (the latest in either format)."""
    scored_rows = score_by_device(
        _read_wide_rows(spark, data_dir), read_table(spark, data_dir, "device_models")
    )
    label_expr = f"if(score IS NULL, NULL, {LABEL})"
    metrics = named(
        scored_rows="count(score)",
        mse=mean_squared_error(label_expr, "score"),
        r2=r_squared(label_expr, "score"),
    )
    return (
        labelled_rows(
            scored_rows.filter("device IS NOT NULL"), _read_labels(spark, data_dir)
        )
        .groupBy("device", "model_id")
        .agg(*named(labelled_rows="count(*)"), *metrics)
    )


def largest_errors(
    spark: SparkSession, data_dir: str, per_device: int = 5
) -> DataFrame:
    """Return each device's top rows by absolute residual. Spark applies the limit per task before the shuffle."""
    return (
        _get_labelled_scores(spark, data_dir)
        .select("*", *named(residual=f"{LABEL} - score"))
        .select(
            "*",
            *named(
                error_rank="row_number() OVER (PARTITION BY device ORDER BY abs(residual) DESC, id)"
            ),
        )
        .filter(f"error_rank <= {per_device:d}")
        .select("device", "error_rank", "id", LABEL, "score", "residual")
    )


def model_rollback_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each device's current and previous linear models on the labelled rows that both can score."""
    latest_two_models = (
        with_normalised_keys(
            filter_linear_models(read_table(spark, data_dir, "device_models")).filter(
                "application_uri IS NOT NULL"
            )
        )
        .select(
            "*", *named(age="row_number() OVER (PARTITION BY device ORDER BY id DESC)")
        )
        .filter("age <= 2")
    )
    model_pairs = (
        with_parameters(latest_two_models, TAG_FEATURES)
        .groupBy("device")
        .agg(
            *named(current_id="max(id)", newer="max_by(parameters, id)"),
            *named(previous_id="min(id)", older="min_by(parameters, id)"),
        )
        .filter("current_id > previous_id AND newer IS NOT NULL AND older IS NOT NULL")
    )
    prediction_exprs = {
        name: build_prediction_expr(name, TAG_FEATURES) for name in ("newer", "older")
    }
    scores = (
        LookupTable(model_pairs, ["device"])
        .join(_read_wide_rows(spark, data_dir), "inner")
        .select("id", "device", "current_id", "previous_id", *named(**prediction_exprs))
        .filter("newer IS NOT NULL AND older IS NOT NULL")
    )
    return (
        labelled_rows(scores, _read_labels(spark, data_dir))
        .groupBy("device", "current_id", "previous_id")
        .agg(
            *named(
                compared_rows="count(*)",
                current_mse=mean_squared_error(LABEL, "newer"),
                previous_mse=mean_squared_error(LABEL, "older"),
            )
        )
        .select(
            "*",
            *named(
                previous_better=f"previous_mse < current_mse * {literal(1 - ERROR_TIE)}"
            ),
        )
    )


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure feature drift per device and day, relative to the median and scale stored in the device's model."""
    wide_rows = filter_valid_readings(read_table(spark, data_dir, "tag_features"))
    wide_rows = wide_rows.select(
        "id", "device", *named(reading_date="date(source_timestamp)"), *TAG_FEATURES
    )
    group_keys = ["device", "reading_date", "feature_index"]
    feature_name_expr = f"array({', '.join(map(literal, TAG_FEATURES))})[feature_index]"
    return (
        exact_quantiles(
            unpivot_features(wide_rows, TAG_FEATURES), group_keys, "value", QUARTILES
        )
        .join(
            get_latest_linear_models(read_table(spark, data_dir, "device_models")),
            "device",
        )
        .select(
            "*",
            *named(feature=feature_name_expr, term="parameters.terms[feature_index]"),
        )
        .filter("term IS NOT NULL")
        .select(
            "device",
            "reading_date",
            "feature",
            "model_id",
            "value_count",
            *named(
                observed_median="median",
                median_shift="(median - term.median) / term.scale",
                spread_ratio="(q3 - q1) / term.scale",
            ),
        )
    )


def _read_wide_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return with_normalised_keys(read_table(spark, data_dir, "tag_features")).select(
        "id", "device", *TAG_FEATURES
    )


def _read_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "tag_labels").filter(is_finite(LABEL))


def _get_labelled_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    scored_rows = score_with_linear_models(
        _read_wide_rows(spark, data_dir), read_table(spark, data_dir, "device_models")
    )
    return labelled_rows(
        scored_rows.filter("score IS NOT NULL"), _read_labels(spark, data_dir)
    )
