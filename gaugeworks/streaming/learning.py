"""Streaming model monitoring and incremental training. Past rows are kept as summary statistics and never reread."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import DataFrame

from gaugeworks.functions import floor_time, named, quoted
from gaugeworks.models.moments import MOMENTS_SCHEMA, Moments, collect_moments
from gaugeworks.models.regression import FEWEST_TRAINING_ROWS, fit_moments
from gaugeworks.models.scoring import score_with_linear_models
from gaugeworks.operators.features import filter_finite_rows
from gaugeworks.operators.loading import compute_covering_ranges, build_range_predicate
from gaugeworks.operators.readings import with_normalised_keys
from gaugeworks.schemas import LABEL, TAG_FEATURES
from gaugeworks.sources.database import AnyTable
from gaugeworks.sources.dataset import create_local_df
from gaugeworks.sources.tables import Table
from gaugeworks.streaming.labels import (
    union_rows_and_labels,
    join_batch_by_id,
    split_rows_and_labels,
    filter_valid_labels,
)
from gaugeworks.streaming.runner import MicroBatch, StreamJob, start_foreach_batch

HOURLY_ERRORS_SCHEMA = (
    "hour_start timestamp_ntz, scored_rows bigint, mse double, r2 double"
)
DAILY_MODELS_SCHEMA = "through_date date, training_rows bigint, intercept double, weights array<double>, model_data binary"


def start_error_tracking(
    rows: DataFrame,
    labels: DataFrame,
    registry: AnyTable,
    path: str,
    checkpoint: str,
    every: str | None = None,
    feature_cols: Sequence[str] = TAG_FEATURES,
    label_col: str = LABEL,
) -> StreamJob:
    """Maintain hourly error metrics for the fleet's linear models as rows and labels arrive (output ``errors``)."""
    errors_table = Table(rows.sparkSession, path, HOURLY_ERRORS_SCHEMA).ensure()
    hour_start = named(hour_start=floor_time("source_timestamp", 3600))

    def process_batch(batch: MicroBatch) -> None:
        def compute_totals() -> DataFrame:
            new_rows, new_labels = split_rows_and_labels(batch)
            scored_df = score_with_linear_models(
                new_rows, registry.read(), feature_cols
            ).filter("score IS NOT NULL")
            batch_totals = _aggregate_error_totals(
                join_batch_by_id(
                    batch, scored_df.select("id", *hour_start, "score"), new_labels
                ),
                label_col,
            )
            return _merge_error_totals(
                batch_totals, batch.recall("error_totals", batch_totals.schema)
            )

        r2_expr = "if(lowest_label < highest_label, 1 - try_divide(squared_error, label_spread), NULL)"
        metric_cols = named(mse="squared_error / scored_rows", r2=r2_expr)
        errors_table.replace(
            batch.remember("error_totals", compute_totals).select("*", *metric_cols)
        )

    valid_df = with_normalised_keys(rows.filter("source_timestamp IS NOT NULL"))
    features_df = valid_df.select(
        "id", "device", "source_timestamp", *map(quoted, feature_cols)
    )
    combined_df = union_rows_and_labels(
        features_df, filter_valid_labels(labels, label_col)
    )
    return StreamJob(
        [start_foreach_batch(combined_df, process_batch, checkpoint, every)],
        {"errors": errors_table},
    )


def start_incremental_fit(
    rows: DataFrame,
    labels: AnyTable,
    path: str,
    checkpoint: str,
    every: str | None = None,
    feature_cols: Sequence[str] = TAG_FEATURES,
    label_col: str = LABEL,
) -> StreamJob:
    """Maintain one fleet model per day, each fitted to all rows up to and including that day (output ``models``).

    A row's label is looked up when the row arrives. The state is one small set of moments per calendar day, so a
    late row updates the model for its own day and all later days.
    """
    spark = rows.sparkSession
    models_table = Table(spark, path, DAILY_MODELS_SCHEMA).ensure()
    columns = [*feature_cols, label_col]
    state_schema = f"day date, {MOMENTS_SCHEMA}"

    def update_daily_moments(batch: MicroBatch) -> DataFrame:
        candidate_labels = filter_valid_labels(labels.read(), label_col).filter(
            build_range_predicate("id", compute_covering_ranges(batch.rows, "id"))
        )
        moments_by_day = collect_moments(
            batch.rows.join(candidate_labels, "id"), "date(source_timestamp)", columns
        )
        for row in batch.recall("daily_moments", state_schema).collect():
            previous = Moments.from_row(row)
            moments_by_day[row.day] = (
                previous.merge(moments_by_day[row.day])
                if row.day in moments_by_day
                else previous
            )
        return create_local_df(
            spark,
            [
                (day, *moments.to_row().values())
                for day, moments in moments_by_day.items()
            ],
            state_schema,
        )

    def process_batch(batch: MicroBatch) -> None:
        state_rows = sorted(
            batch.remember(
                "daily_moments", lambda: update_daily_moments(batch)
            ).collect()
        )
        fits = [
            fit_moments(moments, feature_cols)
            for moments in accumulate(map(Moments.from_row, state_rows), Moments.merge)
        ]
        model_rows = [
            (
                row.day,
                fit.training_rows,
                fit.model.intercept,
                fit.model.weights,
                fit.model.to_bytes(),
            )
            for row, fit in zip(state_rows, fits)
            if fit.training_rows >= FEWEST_TRAINING_ROWS
        ]
        models_table.replace(create_local_df(spark, model_rows, DAILY_MODELS_SCHEMA))

    valid_df = filter_finite_rows(
        rows.filter("source_timestamp IS NOT NULL"), feature_cols
    )
    query = start_foreach_batch(
        valid_df.select("id", "source_timestamp", *map(quoted, feature_cols)),
        process_batch,
        checkpoint,
        every,
    )
    return StreamJob([query], {"models": models_table})


def _aggregate_error_totals(labelled_df: DataFrame, label_col: str) -> DataFrame:
    label_col = quoted(label_col)
    return labelled_df.groupBy("hour_start").agg(
        *named(
            scored_rows="count(*)",
            squared_error=f"sum(power({label_col} - score, 2))",
            label_mean=f"avg({label_col})",
            label_spread=f"var_pop({label_col}) * count(*)",
            lowest_label=f"min({label_col})",
            highest_label=f"max({label_col})",
        )
    )


def _merge_error_totals(left_df: DataFrame, right_df: DataFrame) -> DataFrame:
    """Merge two sets of hourly totals, correcting the sum of squared deviations for the difference in label means."""
    weight_expr = "double(min(scored_rows)) * max(scored_rows) / sum(scored_rows)"
    aggs = named(
        scored_rows="sum(scored_rows)",
        squared_error="sum(squared_error)",
        label_mean="sum(label_mean * scored_rows) / sum(scored_rows)",
        label_spread=f"sum(label_spread) + {weight_expr} * power(max(label_mean) - min(label_mean), 2)",
        lowest_label="min(lowest_label)",
        highest_label="max(highest_label)",
    )
    return left_df.unionByName(right_df).groupBy("hour_start").agg(*aggs)
