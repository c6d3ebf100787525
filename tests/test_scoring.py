"""Tests for scoring with stored models, checked against row-by-row Python and ONNX Runtime predictions."""

from collections import Counter, defaultdict

import numpy as np
import pytest

from gaugeworks import schemas
from gaugeworks.models.onnx_graph import load_graph
from gaugeworks.models.registry import with_model_checks
from gaugeworks.models.scoring import score_by_device, score_with_model
from gaugeworks.plans import monitoring, scoring
from gaugeworks.schemas import HOUSING_FEATURES, TAG_FEATURES
from gaugeworks.session import with_settings
from gaugeworks.sources.dataset import create_local_df, read_table
from tests import brute_force as plain
from tests import fleet
from tests.compare import assert_same_rows, collect_rows
from tests.stored_models import FLOAT64, make_linear_model_bytes, make_onnx_sum_graph


def expected_scores(data_dir):
    models = plain.current_models(data_dir)
    row_model_pairs = [
        (row, models.get(plain.key(row["application_uri"])))
        for row in plain.load(data_dir, "tag_features")
    ]
    return [
        (*row.values(), model and model["id"], plain.predict(model, row))
        for row, model in row_model_pairs
    ]


def expected_onnx_scores(data_dir):
    onnx_models = [
        model
        for model in plain.load(data_dir, "housing_models")
        if model["model_format"] == "onnx"
    ]
    rows = plain.load(data_dir, "housing_tracts")
    return [
        (row["tract_id"], model["id"], plain.predict(model, row, HOUSING_FEATURES))
        for row in rows
        for model in onnx_models
    ]


@pytest.fixture
def small_arrow_batches(spark):
    with with_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}):
        yield


@pytest.mark.parametrize("folder", ["sample_dir", "awkward_dir"])
def test_scoring_with_broadcast_models(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    assert_same_rows(
        scoring.score_by_device(spark, data_dir),
        expected_scores(data_dir),
        tolerance=1e-6,
    )
    assert_same_rows(
        scoring.score_with_onnx(spark, data_dir),
        expected_onnx_scores(data_dir),
        tolerance=1e-6,
    )


@pytest.mark.usefixtures("no_broadcast", "small_arrow_batches")
def test_scoring_with_models_too_large_to_broadcast(spark, awkward_dir):
    assert_same_rows(
        scoring.score_by_device(spark, awkward_dir), expected_scores(awkward_dir)
    )
    assert_same_rows(
        scoring.score_with_onnx(spark, awkward_dir), expected_onnx_scores(awkward_dir)
    )


@pytest.mark.parametrize(
    "device",
    [
        fleet.MAIN_DEVICE,
        "urn:opcplc:kühler-2 ",
        "urn:OpcPlc:pump-3",
        "urn:OpcPlc:kiln-5",
        "it's unknown",
    ],
    ids=["linear", "onnx", "unusable linear", "unusable onnx", "missing"],
)
def test_tag_scoring_job(spark, awkward_dir, device):
    model = plain.current_models(awkward_dir).get(plain.key(device))
    rows = plain.load(awkward_dir, "tag_features")
    expected = [
        (row["id"], model and model["id"], plain.predict(model, row)) for row in rows
    ]
    assert_same_rows(scoring.tag_scoring_job(spark, awkward_dir, device), expected)


def test_scoring_preview(spark, awkward_dir):
    model = plain.current_models(awkward_dir)[plain.key(fleet.MAIN_DEVICE)]
    preview_rows = sorted(
        plain.load(awkward_dir, "tag_features"), key=lambda row: row["id"]
    )[:1000]
    expected = [
        (*(row[name] for name in ("id", *TAG_FEATURES)), plain.predict(model, row))
        for row in preview_rows
    ]
    assert_same_rows(scoring.scoring_preview(spark, awkward_dir), expected)


@pytest.mark.parametrize("model_id", [1, 3, 4, 5, 99])
def test_housing_scoring_job(spark, awkward_dir, model_id):
    model = {
        model["id"]: model for model in plain.load(awkward_dir, "housing_models")
    }.get(model_id)
    rows = plain.load(awkward_dir, "housing_tracts")
    expected = [
        (row["tract_id"], plain.predict(model, row, HOUSING_FEATURES)) for row in rows
    ]
    assert_same_rows(
        scoring.housing_scoring_job(spark, awkward_dir, model_id), expected
    )


@pytest.mark.parametrize("mixes_rows", [False, True])
def test_single_row_graph_is_batched_only_if_predictions_are_unchanged(mixes_rows):
    graph = load_graph(
        make_onnx_sum_graph({"x": FLOAT64}, batched=False, mixes_rows=mixes_rows), ["x"]
    )
    assert graph.one_row_only == mixes_rows
    assert graph.predict({"x": np.arange(50.0)}, 50).tolist() == [
        x * (1 + mixes_rows) for x in range(50)
    ]


def test_sample_single_row_graph_supports_batch_inference(sample_dir):
    (model,) = (
        model for model in plain.load(sample_dir, "housing_models") if model["id"] == 3
    )
    features, _ = plain.build_training_arrays(
        plain.load(sample_dir, "housing_tracts"), HOUSING_FEATURES
    )
    graph = load_graph(model["model_data"], HOUSING_FEATURES)
    expected = [
        plain.predict(model, dict(zip(HOUSING_FEATURES, row)), HOUSING_FEATURES)
        for row in features
    ]
    assert not graph.one_row_only
    assert (
        graph.predict(dict(zip(HOUSING_FEATURES, features.T)), len(features)).tolist()
        == expected
    )


def test_score_with_model_rejects_multiple_models(spark, awkward_dir):
    features_df = read_table(spark, awkward_dir, "tag_features")
    registry_df = read_table(spark, awkward_dir, "device_models")
    with pytest.raises(ValueError, match="at most one model"):
        score_with_model(features_df, registry_df, TAG_FEATURES)


@pytest.mark.parametrize("folder", ["sample_dir", "awkward_dir"])
def test_model_registry_audit(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    models = plain.load(data_dir, "device_models")
    current_ids = {model["id"] for model in plain.current_models(data_dir).values()}
    copy_counts = Counter(model["model_data"] for model in models)
    expected = []
    for model in models:
        model_data = model["model_data"]
        input_names = plain.model_inputs(model)
        storage_stats = (
            (None, None)
            if model_data is None
            else (len(model_data), copy_counts[model_data])
        )
        checks = input_names is not None, input_names and ",".join(input_names)
        expected.append(
            (
                model["id"],
                plain.key(model["application_uri"]),
                model["id"] in current_ids,
                *storage_stats,
                *checks,
            )
        )
    assert_same_rows(scoring.model_registry_audit(spark, data_dir), expected)


def test_invalid_models_are_marked_unusable(spark):
    # These synthetic models are intentionally invalid.
    weights = {"dip_data": 1, "spike_data": 2}
    overrides = [
        {"intercept": None},
        {"medians": None},
        {"medians": [1]},
        {"scales": [1, 0]},
        {"scales": [1, None]},
    ]
    overrides += [
        {"medians": [1, True]},
        {"features": ["dip_data", None]},
        {"features": ["dip_data", "SPIKE_DATA"]},
    ]
    invalid_models = [
        (make_linear_model_bytes(weights, **override), "linear")
        for override in overrides
    ]
    invalid_models += [
        (data, "linear")
        for data in (
            b"",
            b"{}",
            b"[]",
            b"\xff",
            make_linear_model_bytes(weights) + b"x",
            None,
        )
    ]
    invalid_models += [
        (make_linear_model_bytes(weights), "Linear"),
        (b"", "onnx"),
        (make_onnx_sum_graph({"dip_data": FLOAT64}, True)[:50], "onnx"),
    ]
    invalid_models += [
        (
            make_onnx_sum_graph({"dip_data": FLOAT64}, batched=True, output="other"),
            "onnx",
        )
    ]
    validated_df = with_model_checks(
        create_local_df(
            spark, invalid_models, "model_data binary, model_format string"
        ),
        TAG_FEATURES,
    )
    assert collect_rows(validated_df.select("usable", "input_names")) == [
        (False, None)
    ] * len(invalid_models)


def test_linear_model_allows_duplicate_or_empty_features(spark):
    duplicate_feature_model = make_linear_model_bytes(
        {"a": 3, "b": 5}, features=["dip_data"] * 2, medians=[1, 2], scales=[2, 4]
    )
    models = [
        (1, duplicate_feature_model, None, "a", "linear"),
        (2, make_linear_model_bytes({}), None, "b", "linear"),
    ]
    features_df = create_local_df(
        spark,
        [(1, None, None, "a", 10, None, None), (2, None, None, "b", *[None] * 3)],
        schemas.WIDE_ROWS_SCHEMA,
    )
    scored_df = score_by_device(
        features_df, create_local_df(spark, models, schemas.DEVICE_MODELS_SCHEMA)
    )
    assert_same_rows(
        scored_df.select("id", "score"), [(1, 10 + 3 * 9 / 2 + 5 * 8 / 4), (2, 10.0)]
    )


def test_registering_missing_model_returns_no_rows(spark, awkward_dir):
    assert scoring.register_model_per_device(spark, awkward_dir, "unknown").isEmpty()


def test_current_model_accuracy(spark, awkward_dir):
    models = plain.current_models(awkward_dir)
    rows_by_device = defaultdict(list)
    for row in plain.load_labelled_rows(awkward_dir):
        device = plain.key(row["application_uri"])
        if device is not None and plain.all_finite(row["medv"]):
            rows_by_device[device].append(
                row | {"score": plain.predict(models.get(device), row)}
            )
    expected = []
    for device, rows in rows_by_device.items():
        scores, labels = plain.build_training_arrays(rows, ["score"])
        metrics = plain.errors(scores, labels, [1], 0) if len(labels) else (None, None)
        expected.append(
            (device, models.get(device, {}).get("id"), len(rows), len(labels), *metrics)
        )
    assert_same_rows(monitoring.current_model_accuracy(spark, awkward_dir), expected)
