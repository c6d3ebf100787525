"""Queries that fit and evaluate regression models."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from gaugeworks.functions import is_finite, literal, named
from gaugeworks.jobs.training import (
    labelled_rows,
    model_row,
    train_and_score,
    train_device_models,
    train_fleet_model,
    train_table_model,
)
from gaugeworks.models.evaluation import (
    PARITY,
    compare_with_stored,
    cross_validate,
    evaluate_holdout,
    select_forward,
)
from gaugeworks.models.huber import fit_huber
from gaugeworks.models.linear import LinearModel
from gaugeworks.models.regression import Fit, fit_linear, fit_scaled_linear
from gaugeworks.operators.features import with_placeholder_label
from gaugeworks.operators.readings import with_normalised_keys
from gaugeworks.operators.records import SENSOR_FIELDS, explode_distinct_records
from gaugeworks.plans.stored import job_path, get_or_create_table_copy
from gaugeworks.schemas import (
    HOUSING_FEATURES,
    LABEL,
    MODELS_SCHEMA,
    SENSOR_MEASURES,
    TAG_FEATURES,
)
from gaugeworks.sources.dataset import create_local_df, read_table
from gaugeworks.sources.tables import Table
from gaugeworks.workspace import stage

# Expressions that unpack the weights array into one column per tag feature.
TAG_WEIGHTS = {
    "dip_weight": "weights[0]",
    "spike_weight": "weights[1]",
    "random_weight": "weights[2]",
}


def tag_training_job(
    spark: SparkSession, data_dir: str, job_dir: str | None = None
) -> DataFrame:
    """Train one robust-scaled regression on the wide rows, evaluate it and register it for every device."""
    registry = get_or_create_table_copy(spark, data_dir, "device_models", job_dir)
    result = train_fleet_model(
        *_read_features_and_labels(spark, data_dir),
        registry,
        job_path(spark, job_dir, "training_data"),
    )
    device_count = literal(result.stored_models if result else 0)
    return _build_fit_report(spark, result and result.fit).select(
        "*", *named(registered_devices=device_count)
    )


def placeholder_training_job(
    spark: SparkSession, data_dir: str, seed: int = 0
) -> DataFrame:
    """Train on random labels as a dry run. Nothing is registered, and R-squared should be close to zero."""
    labelled_df = with_placeholder_label(
        read_table(spark, data_dir, "tag_features"), "id", LABEL, seed
    )
    return _build_fit_report(spark, fit_scaled_linear(labelled_df, TAG_FEATURES, LABEL))


def housing_training_job(
    spark: SparkSession, data_dir: str, job_dir: str | None = None
) -> DataFrame:
    """Train a robust-scaled regression on the housing rows and rebuild its model, features and target tables."""
    housing_df = read_table(spark, data_dir, "housing_tracts")
    result = train_table_model(
        housing_df, "tract_id", LABEL, job_path(spark, job_dir, "housing_model")
    )
    return _build_fit_report(spark, result and result.fit)


def train_to_score_job(
    spark: SparkSession, data_dir: str, job_dir: str | None = None
) -> DataFrame:
    """Run the batch pipeline end to end: train on the wide rows, register the model and score from the registry."""
    registry = get_or_create_table_copy(spark, data_dir, "device_models", job_dir)
    scored_df = train_and_score(*_read_features_and_labels(spark, data_dir), registry)
    return with_normalised_keys(scored_df).select("id", "device", "score")


def per_device_fit(
    spark: SparkSession, data_dir: str, job_dir: str | None = None
) -> DataFrame:
    """Train and register a separate regression for every device with enough labelled rows."""
    registry = get_or_create_table_copy(spark, data_dir, "device_models", job_dir)
    fits_df = train_device_models(*_read_features_and_labels(spark, data_dir), registry)
    return fits_df.select(
        "device", "training_rows", "mse", "r2", "intercept", *named(**TAG_WEIGHTS)
    )


def linear_fit_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit ordinary least squares on the unscaled wide rows and return the weights in the original feature units."""
    fit = fit_linear(
        labelled_rows(*_read_features_and_labels(spark, data_dir)), TAG_FEATURES, LABEL
    )
    terms = (
        [(*term, fit.training_rows) for term in _get_coefficients(fit.model)]
        if fit
        else []
    )
    return create_local_df(
        spark, terms, "term string, weight double, training_rows bigint"
    )


def outlier_resistant_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a regression on the wide rows using Huber loss, which is robust to label outliers."""
    fit = fit_huber(
        labelled_rows(*_read_features_and_labels(spark, data_dir)),
        TAG_FEATURES,
        LABEL,
        threshold=5.0,
    )
    terms = _get_coefficients(fit.model) if fit else []
    schema = "term string, weight double, training_rows bigint, mean_loss double, iterations int"
    return create_local_df(
        spark,
        [(*term, fit.training_rows, fit.mean_loss, fit.iterations) for term in terms],
        schema,
    )


def fit_and_predict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the scaler and regression on the labelled housing rows, then predict every row."""
    housing_df = read_table(spark, data_dir, "housing_tracts")
    fit = fit_scaled_linear(housing_df, HOUSING_FEATURES, LABEL)
    prediction = fit.model.prediction() if fit else "double(NULL)"
    return housing_df.select(
        "tract_id",
        *named(
            in_training=is_finite(*HOUSING_FEATURES, LABEL), predicted_medv=prediction
        ),
    )


def model_parity(
    spark: SparkSession, data_dir: str, job_dir: str | None = None
) -> DataFrame:
    """Compare the fitted housing model with a saved and reloaded copy that has single-precision output."""
    housing_df = read_table(spark, data_dir, "housing_tracts")
    fit = fit_scaled_linear(housing_df, HOUSING_FEATURES, LABEL)
    if fit is None:
        return create_local_df(spark, [(0, None, None, None, None, None, None)], PARITY)
    model_table = Table(
        spark, job_path(spark, job_dir, "model"), MODELS_SCHEMA
    ).replace(model_row(spark, fit.model))
    return compare_with_stored(housing_df, LABEL, fit.model, model_table.read()).drop(
        "largest_prediction"
    )


def time_holdout_evaluation(
    spark: SparkSession, data_dir: str, cutoff: datetime = datetime(2024, 3, 3)
) -> DataFrame:
    """Train on the wide rows before ``cutoff`` and evaluate on those at or after it."""
    labelled_df = labelled_rows(*_read_features_and_labels(spark, data_dir)).filter(
        "source_timestamp IS NOT NULL"
    )
    return evaluate_holdout(
        labelled_df, TAG_FEATURES, LABEL, f"source_timestamp < {literal(cutoff)}"
    )


def housing_cross_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the housing regression's out-of-sample error with five-fold cross-validation."""
    return cross_validate(
        read_table(spark, data_dir, "housing_tracts"),
        HOUSING_FEATURES,
        LABEL,
        "tract_id",
        folds=5,
    )


def forward_feature_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the housing features by forward selection, adding the one that reduces the error most at each step."""
    return select_forward(
        read_table(spark, data_dir, "housing_tracts"), HOUSING_FEATURES, LABEL
    )


def sensor_temperature_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse raw sensor messages and regress machine temperature on pressure, ambient temperature and humidity."""
    label, *features = SENSOR_MEASURES
    messages_df = read_table(spark, data_dir, "sensor_messages", spread=True).select(
        "message_id", "payload"
    )
    records_df = stage(
        explode_distinct_records(
            messages_df, {name: SENSOR_FIELDS[name] for name in SENSOR_MEASURES}
        )
    )
    return _build_fit_report(spark, fit_scaled_linear(records_df, features, label))


def _read_features_and_labels(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "tag_features"), read_table(
        spark, data_dir, "tag_labels"
    )


def _get_coefficients(model: LinearModel) -> list[tuple[str, float]]:
    return [("intercept", model.intercept), *zip(model.features, model.weights)]


def _build_fit_report(spark: SparkSession, fit: Fit | None) -> DataFrame:
    """Return one row per feature with the model-level metrics repeated on each, or no rows if ``fit`` is None."""
    terms = fit.model.terms() if fit else []
    rows = [
        (*term, fit.model.intercept, fit.training_rows, fit.mse, fit.r2)
        for term in terms
    ]
    schema = (
        "feature string, median double, scale double, weight double, intercept double, training_rows bigint, "
        "mse double, r2 double"
    )
    return create_local_df(spark, rows, schema)
