"""Continuous retraining: score streaming rows, monitor per-device error, and replace degraded models."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from gaugeworks.concurrency import run_concurrently
from gaugeworks.functions import literal, named, quoted
from gaugeworks.models.linear import build_prediction_expr, with_parameters
from gaugeworks.models.moments import MOMENTS_SCHEMA, group_moments, merge_group_moments
from gaugeworks.models.registry import get_current_models
from gaugeworks.models.regression import fit_groups
from gaugeworks.operators.features import filter_finite_rows
from gaugeworks.operators.loading import get_next_id, stage_with_ids
from gaugeworks.operators.lookup import LookupTable
from gaugeworks.operators.quantiles import QUARTILES, approximate_quantiles
from gaugeworks.operators.readings import with_normalised_keys
from gaugeworks.schemas import LABEL, TAG_FEATURES
from gaugeworks.sources.database import AnyTable
from gaugeworks.sources.tables import Table
from gaugeworks.streaming.labels import (
    union_rows_and_labels,
    join_batch_by_id,
    split_rows_and_labels,
    filter_valid_labels,
)
from gaugeworks.streaming.runner import MicroBatch, StreamJob, start_foreach_batch
from gaugeworks.streaming.scoring import SCORES, FollowedRegistry
from gaugeworks.workspace import stage_with_metrics

DEVICE_ERRORS_SCHEMA = (
    "device string, model_id bigint, labelled_rows bigint, scored_rows bigint, squared_error double, "
    "suspect_rows bigint"
)


@dataclass(frozen=True)
class RetrainingPolicy:
    """Thresholds that determine when a device's model is replaced.

    A model is evaluated once it has accumulated ``rows_per_coefficient`` labelled rows per fitted coefficient. It
    is replaced by a least-squares refit if it scored none of them, or if its mean squared error exceeds
    ``error_ratio`` times the refit's expected error. Every labelled row has full weight in both errors.

    A label whose residual lies more than ``outlier_ranges`` interquartile ranges outside its device's quartiles in a
    batch is reported as suspect. A few such outliers can inflate both errors and mask a stale model. A model that
    passes is therefore still replaced if the refit wins a sign test on the batch's absolute errors, with a z-score
    above ``lead_deviations``. In that case one Huber step is first applied to the refit to limit outlier influence.
    """

    rows_per_coefficient: int = 20
    error_ratio: float = 1.5
    outlier_ranges: float = 3.0
    lead_deviations: float = 4.0


def start_retraining(
    rows: DataFrame,
    labels: DataFrame,
    registry: AnyTable,
    output_dir: str,
    checkpoint: str,
    every: str | None = None,
    policy: RetrainingPolicy = RetrainingPolicy(),
    feature_cols: Sequence[str] = TAG_FEATURES,
    label_col: str = LABEL,
) -> StreamJob:
    """Score incoming rows (output ``scores``) and retrain per-device models as labels arrive.

    A refit uses all of the device's labelled rows so far, stored as one set of moments per device. It is appended
    to ``registry`` and scores subsequent batches; existing scores are not recomputed. The ``errors`` output holds
    error totals, over all labelled rows, for the models that were current in the last batch.
    """
    spark = rows.sparkSession
    scores_table = Table(
        spark, f"{output_dir}/scores", f"{SCORES}, batch_number bigint"
    ).ensure()
    errors_table = Table(spark, f"{output_dir}/errors", DEVICE_ERRORS_SCHEMA).ensure()
    registry_watcher = FollowedRegistry(registry.ensure(), feature_cols)

    def update_moments(batch: MicroBatch, labelled_df: DataFrame) -> DataFrame:
        previous_moments = batch.recall("moments", f"device string, {MOMENTS_SCHEMA}")
        return merge_group_moments(
            previous_moments,
            group_moments(labelled_df, ["device"], [*feature_cols, label_col]),
            ["device"],
        )

    def update_errors(batch: MicroBatch, labelled_df: DataFrame) -> DataFrame:
        clipped_df = _with_clipped_residuals(labelled_df, label_col, policy)
        return _update_device_errors(
            batch.recall("errors", DEVICE_ERRORS_SCHEMA),
            clipped_df,
            registry.read(),
            label_col,
        )

    def process_batch(batch: MicroBatch) -> None:
        new_rows, new_labels = split_rows_and_labels(batch)
        scored_df = batch.remember(
            "scored", lambda: registry_watcher.current().score(new_rows)
        )
        labelled_df = join_batch_by_id(
            batch,
            filter_finite_rows(scored_df.filter("device IS NOT NULL"), feature_cols),
            new_labels,
        )
        moments, device_errors, next_model_id, _ = run_concurrently(
            spark,
            lambda: batch.remember(
                "moments", lambda: update_moments(batch, labelled_df)
            ),
            lambda: batch.remember("errors", lambda: update_errors(batch, labelled_df)),
            lambda: get_next_id(registry),
            lambda: scores_table.append_once(
                scored_df.select("*", *named(batch_number=literal(batch.number))),
                batch.load,
            ),
        )

        def build_replacements() -> DataFrame:
            return stage_with_ids(
                _select_replacement_models(
                    device_errors, moments, labelled_df, feature_cols, label_col, policy
                ),
                next_model_id,
            )[0]

        new_models, _ = run_concurrently(
            spark,
            lambda: batch.remember("replacements", build_replacements),
            lambda: errors_table.replace(device_errors),
        )
        # Update the registry last, so on replay either all prior steps are checkpointed or the registry is unchanged.
        registry.append_once(new_models, batch.load)

    combined_df = union_rows_and_labels(
        with_normalised_keys(rows).select("id", "device", *map(quoted, feature_cols)),
        filter_valid_labels(labels, label_col),
    )
    query = start_foreach_batch(combined_df, process_batch, checkpoint, every)
    return StreamJob(
        [query],
        {"scores": scores_table, "errors": errors_table, "registry": registry},
        registry_watcher.release,
    )


def _with_clipped_residuals(
    labelled_df: DataFrame, label_col: str, policy: RetrainingPolicy
) -> DataFrame:
    """Add ``_residual`` and ``_fenced``, the residual clipped to the IQR outlier bounds for its device and model."""
    keys = ["device", "_model"]
    labelled_df = labelled_df.select(
        "*",
        *named(
            _model="coalesce(string(model_id), '')",
            _residual=f"{quoted(label_col)} - coalesce(score, 0)",
        ),
    )
    quartiles = approximate_quantiles(
        labelled_df, keys, "_residual", QUARTILES, rank_error=0.01
    )
    margin_expr = f"{literal(float(policy.outlier_ranges))} * (q3 - q1)"
    clipped_expr = f"least(greatest(_residual, q1 - {margin_expr}), q3 + {margin_expr})"
    return (
        LookupTable(quartiles, keys)
        .join(labelled_df)
        .select("*", *named(_fenced=clipped_expr))
    )


def _update_device_errors(
    previous_errors: DataFrame,
    labelled_df: DataFrame,
    registry: DataFrame,
    label_col: str,
) -> DataFrame:
    """Update each device's error totals, keeping those for its current model (a null model id if it has none)."""
    sum_inputs = {
        "labelled_rows": "1L",
        "scored_rows": "bigint(score IS NOT NULL)",
        "squared_error": f"power({quoted(label_col)} - score, 2)",
        "suspect_rows": "bigint(_fenced != _residual)",
    }
    return (
        labelled_df.select("device", "model_id", *named(**sum_inputs))
        .unionByName(previous_errors)
        .groupBy("device", "model_id")
        .agg(*named(**{name: f"sum({name})" for name in sum_inputs}))
        .join(
            get_current_models(registry).selectExpr("device", "model_id AS current_id"),
            "device",
            "left",
        )
        .filter("model_id <=> current_id")
        .drop("current_id")
    )


def _select_replacement_models(
    device_errors: DataFrame,
    moments: DataFrame,
    labelled_df: DataFrame,
    feature_cols: Sequence[str],
    label_col: str,
    policy: RetrainingPolicy,
) -> DataFrame:
    """Return registry rows, without ids, for the refits that meet the policy's replacement criteria."""
    num_coefficients = len(feature_cols) + 1
    eligible_df = device_errors.filter(
        f"labelled_rows >= {max(policy.rows_per_coefficient, 2) * num_coefficients}"
    )
    refits = fit_groups(
        moments.join(eligible_df, "device", "left_semi"), ["device"], feature_cols
    ).join(eligible_df, "device")
    # Akaike's final prediction error: the training error, corrected for the number of fitted coefficients.
    expected_mse = f"mse * (training_rows + {num_coefficients}) / (training_rows - {num_coefficients})"
    fails_error_check = f"scored_rows = 0 OR squared_error > scored_rows * {literal(float(policy.error_ratio))} * {expected_mse}"
    decision_cols = named(
        fails=fails_error_check,
        in_doubt=f"NOT ({fails_error_check}) AND suspect_rows > 0",
        model_format="'linear'",
    )
    refits, metrics = stage_with_metrics(
        refits.select("*", *decision_cols), in_doubt="count_if(in_doubt)"
    )
    replacements = refits.filter("fails")
    if metrics["in_doubt"]:
        huber_refits = _compute_huber_refits(
            refits.filter("in_doubt"), labelled_df, feature_cols, label_col, policy
        )
        replacements = replacements.unionByName(
            refits.drop("model_data").join(huber_refits, "device")
        )
    description = "concat('Retrained on ', training_rows, ' live rows')"
    return replacements.select(
        "model_data",
        "model_format",
        *named(application_uri="device", description=description),
    )


def _compute_huber_refits(
    refits: DataFrame,
    labelled_df: DataFrame,
    feature_cols: Sequence[str],
    label_col: str,
    policy: RetrainingPolicy,
) -> DataFrame:
    """Return ``model_data`` after one Huber step for each ``device`` whose refit wins the sign test on this batch."""
    join_keys = ["device", "model_id"]
    target = quoted(label_col)
    challengers = LookupTable(
        with_parameters(refits, feature_cols).select(*join_keys, "parameters"),
        join_keys,
    )
    score_cols = named(
        _current="score", score=build_prediction_expr("parameters", feature_cols)
    )
    comparison_df = challengers.join(labelled_df, "inner").select(
        "id", *join_keys, *map(quoted, feature_cols), target, *score_cols
    )
    z_score_expr = (
        f"sum(sign(abs({target} - _current) - abs({target} - score))) / sqrt(count(*))"
    )
    improved_devices = (
        comparison_df.groupBy("device")
        .agg(*named(lead=z_score_expr))
        .filter(f"lead > {literal(policy.lead_deviations)}")
    )
    clipped_df = _with_clipped_residuals(comparison_df, label_col, policy).select(
        "*", *named(_tempered="score + _fenced")
    )
    moments = group_moments(clipped_df, ["device"], [*feature_cols, "_tempered"]).join(
        improved_devices, "device", "left_semi"
    )
    return fit_groups(moments, ["device"], feature_cols).select("device", "model_data")
