"""Tests comparing model training and evaluation with a NumPy reference on the same rows."""

import json

import numpy as np
import pytest

from gaugeworks import schemas
from gaugeworks.models.huber import fit_huber
from gaugeworks.operators.records import SENSOR_FIELDS
from gaugeworks.plans import training
from gaugeworks.plans.stored import get_or_create_table_copy
from gaugeworks.schemas import HOUSING_FEATURES, TAG_FEATURES
from gaugeworks.sources.dataset import create_local_df, read_table
from tests import brute_force as plain
from tests import fleet
from tests.compare import assert_same_rows, collect_rows


@pytest.fixture(scope="module")
def housing(awkward_dir):
    return plain.load(awkward_dir, "housing_tracts")


@pytest.fixture(scope="module")
def wide(awkward_dir):
    return plain.load_labelled_rows(awkward_dir)


@pytest.fixture
def inputs(spark, awkward_dir):
    tables = read_table(spark, awkward_dir, "tag_features"), read_table(
        spark, awkward_dir, "tag_labels"
    )
    return *tables, get_or_create_table_copy(spark, awkward_dir, "device_models")


def create_doubles_df(spark, **columns):
    return create_local_df(
        spark,
        zip(*(map(float, values) for values in columns.values())),
        schemas.double_columns_ddl(*columns),
    )


def prediction(row, features, weights, intercept):
    values = [row[name] for name in features]
    return intercept + weights @ values if plain.all_finite(*values) else None


def test_tag_training_job(spark, sample_dir):
    rows = plain.load_labelled_rows(sample_dir)
    devices = {plain.key(row["application_uri"]) for row in rows} - {None}
    report = plain.scaled_fit_report(
        *plain.build_training_arrays(rows, TAG_FEATURES), TAG_FEATURES
    )
    assert_same_rows(
        training.tag_training_job(spark, sample_dir),
        [(*row, len(devices)) for row in report],
    )


def test_housing_training_job(spark, awkward_dir, housing):
    report = plain.scaled_fit_report(
        *plain.build_training_arrays(housing, HOUSING_FEATURES), HOUSING_FEATURES
    )
    assert_same_rows(training.housing_training_job(spark, awkward_dir), report)


def test_train_to_score_job(spark, awkward_dir, wide):
    model = plain.fit_least_squares(*plain.build_training_arrays(wide, TAG_FEATURES))
    keyed_rows = [(row, plain.key(row["application_uri"])) for row in wide]
    expected = [
        (row["id"], key, None if key is None else prediction(row, TAG_FEATURES, *model))
        for row, key in keyed_rows
    ]
    assert_same_rows(training.train_to_score_job(spark, awkward_dir), expected)


def test_per_device_fit(spark, awkward_dir, wide):
    expected = []
    for device in {plain.key(row["application_uri"]) for row in wide} - {None}:
        x, y = plain.build_training_arrays(
            [row for row in wide if plain.key(row["application_uri"]) == device],
            TAG_FEATURES,
        )
        if len(y) >= 30:
            weights, intercept = plain.fit_least_squares(x, y)
            expected.append(
                (
                    device,
                    len(y),
                    *plain.errors(x, y, weights, intercept),
                    intercept,
                    *weights,
                )
            )
    assert_same_rows(training.per_device_fit(spark, awkward_dir), expected)


def test_linear_fit_is_accurate_for_very_small_weights(spark, awkward_dir, wide):
    x, y = plain.build_training_arrays(wide, TAG_FEATURES)
    weights, intercept = plain.fit_least_squares(x, y)
    terms, actual_weights, row_counts = zip(
        *collect_rows(training.linear_fit_weights(spark, awkward_dir))
    )
    assert terms == ("intercept", *TAG_FEATURES) and set(row_counts) == {len(y)}
    assert actual_weights == pytest.approx([intercept, *weights], rel=1e-10, abs=0)


def assert_minimises_huber_loss(x, y, weights, intercept, mean_loss):
    """Check the mean loss and assert a near-zero gradient, which implies a minimum because Huber loss is convex."""
    residuals = y - x @ weights - intercept
    standardised = np.column_stack(
        [np.ones(len(y)), (x - x.mean(axis=0)) / np.maximum(x.std(axis=0), 1)]
    )
    assert np.abs(np.clip(residuals, -5, 5) @ standardised / len(y)).max() < 1e-8
    assert mean_loss == pytest.approx(
        np.where(
            abs(residuals) <= 5, residuals**2 / 2, 5 * (abs(residuals) - 2.5)
        ).mean()
    )


def test_outlier_resistant_fit(spark, awkward_dir, wide):
    intercept, *terms = training.outlier_resistant_fit(spark, awkward_dir).collect()
    weights = [term.weight for term in terms]
    assert_minimises_huber_loss(
        *plain.build_training_arrays(wide, TAG_FEATURES),
        weights,
        intercept.weight,
        intercept.mean_loss,
    )


def test_huber_fit_is_robust_to_extreme_label_outlier(spark):
    x = np.column_stack([np.arange(60.0), np.ones(60)])
    y = 2 * x[:, 0] + np.sin(x[:, 0]) + np.eye(60)[55] * 1e9
    fit = fit_huber(
        create_doubles_df(spark, a=x[:, 0], constant=x[:, 1], y=y),
        ["a", "constant"],
        "y",
    )
    assert_minimises_huber_loss(
        x, y, fit.model.weights, fit.model.intercept, fit.mean_loss
    )
    assert fit.model.weights == pytest.approx([2, 0], abs=0.05)


def test_huber_fit_converges_on_nearly_collinear_features(spark):
    a, perturbation, noise = np.random.default_rng(6).standard_t(2, (3, 200))
    x = np.column_stack([a, a + 1e-5 * perturbation])
    y = 3 * a + 4 * noise
    fit = fit_huber(
        create_doubles_df(spark, a=x[:, 0], b=x[:, 1], y=y),
        ["a", "b"],
        "y",
        max_iterations=20,
    )
    assert_minimises_huber_loss(
        x, y, fit.model.weights, fit.model.intercept, fit.mean_loss
    )


def test_fit_and_predict(spark, awkward_dir, housing):
    model = plain.fit_least_squares(
        *plain.build_training_arrays(housing, HOUSING_FEATURES)
    )
    predictions = [(row, prediction(row, HOUSING_FEATURES, *model)) for row in housing]
    expected = [
        (row["tract_id"], plain.all_finite(row["medv"], value), value)
        for row, value in predictions
    ]
    assert_same_rows(training.fit_and_predict(spark, awkward_dir), expected)


def test_model_parity(spark, awkward_dir, housing):
    x, y = plain.build_training_arrays(housing, HOUSING_FEATURES)
    weights, intercept = plain.fit_least_squares(x, y)
    mse, r2 = plain.errors(x, y, weights, intercept)
    stored_mse = np.mean((y - np.float32(x @ weights + intercept)) ** 2)
    expected = (
        len(y),
        mse,
        stored_mse,
        r2,
        1 - stored_mse / y.var(),
        abs(mse - stored_mse),
        abs(mse - stored_mse) / y.var(),
    )
    assert_same_rows(training.model_parity(spark, awkward_dir), [expected])


def test_time_holdout_evaluation(spark, awkward_dir, wide):
    timestamped_rows = [row for row in wide if row["source_timestamp"]]
    splits = {
        "train": plain.build_training_arrays(
            [
                row
                for row in timestamped_rows
                if str(row["source_timestamp"]) < "2024-03-03"
            ],
            TAG_FEATURES,
        ),
        "test": plain.build_training_arrays(
            [
                row
                for row in timestamped_rows
                if str(row["source_timestamp"]) >= "2024-03-03"
            ],
            TAG_FEATURES,
        ),
    }
    model = plain.fit_least_squares(*splits["train"])
    train_mean = splits["train"][1].mean()
    expected = [
        (name, len(y), *plain.errors(x, y, *model), np.mean((y - train_mean) ** 2))
        for name, (x, y) in splits.items()
    ]
    assert_same_rows(training.time_holdout_evaluation(spark, awkward_dir), expected)


def test_housing_cross_validation(spark, awkward_dir, housing):
    expected = []
    for fold in range(5):
        train = plain.build_training_arrays(
            [row for row in housing if row["tract_id"] % 5 != fold], HOUSING_FEATURES
        )
        test = plain.build_training_arrays(
            [row for row in housing if row["tract_id"] % 5 == fold], HOUSING_FEATURES
        )
        expected.append(
            (
                fold,
                len(train[1]),
                len(test[1]),
                *plain.errors(*test, *plain.fit_least_squares(*train)),
            )
        )
    assert_same_rows(training.housing_cross_validation(spark, awkward_dir), expected)


def test_forward_feature_selection(spark, awkward_dir, housing):
    x, y = plain.build_training_arrays(housing, HOUSING_FEATURES)
    selected, expected = [], []
    for step in range(1, 14):
        candidates = {
            index: x[:, [*selected, index]]
            for index in range(13)
            if index not in selected
        }
        errors = {
            index: plain.errors(x_subset, y, *plain.fit_least_squares(x_subset, y))
            for index, x_subset in candidates.items()
        }
        selected.append(min(errors, key=errors.get))
        expected.append((step, HOUSING_FEATURES[selected[-1]], *errors[selected[-1]]))
    assert_same_rows(training.forward_feature_selection(spark, awkward_dir), expected)


def test_sensor_temperature_fit(spark, awkward_dir):
    payloads = {
        row["message_id"]: row["payload"]
        for row in plain.load(awkward_dir, "sensor_messages")
    }
    records = [
        record
        for payload in payloads.values()
        for record in plain.parse_records(payload, SENSOR_FIELDS)
    ]
    label, *features = schemas.SENSOR_MEASURES
    report = plain.scaled_fit_report(
        *plain.build_training_arrays(records, features, label), features
    )
    assert_same_rows(training.sensor_temperature_fit(spark, awkward_dir), report)


def test_empty_training_set_produces_no_model(spark, tmp_path):
    tables = fleet.awkward_tables()
    data_dir = fleet.write_dataset(
        tmp_path, {name: tables[name] for name in ("tag_features", "device_models")}
    )
    queries = (
        training.train_to_score_job,
        training.housing_training_job,
        training.outlier_resistant_fit,
        training.forward_feature_selection,
        training.time_holdout_evaluation,
    )
    assert [query(spark, data_dir).count() for query in queries] == [0] * len(queries)
    assert collect_rows(training.model_parity(spark, data_dir)) == [(0, *[None] * 6)]
