"""Pivot a stream of readings to wide format using each device's event time.

Readings arrive in ``seq`` order and the output is append-only. A reading is *late* if an earlier arrival from the
same device has a later event time. Its tag columns are null, but it still serves as history for subsequent readings.
The history is a state table stored with the checkpoint, with one row per device and tag.
"""

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gaugeworks.concurrency import run_concurrently
from gaugeworks.functions import is_present, literal, named, seconds
from gaugeworks.operators.lookback import last_per_tag, recent_value, tag_entries
from gaugeworks.operators.ordered import with_preceding_aggregates
from gaugeworks.operators.readings import READING_ORDER, with_normalised_keys
from gaugeworks.schemas import LOOKBACK_SECONDS, TRACKED_TAGS, double_columns_ddl
from gaugeworks.sources.tables import Table
from gaugeworks.streaming.runner import MicroBatch, StreamJob, start_foreach_batch
from gaugeworks.workspace import stage

_READING_FIELDS = "seq bigint, device string, source_timestamp timestamp_ntz"


def start_event_time_snapshot(
    readings: DataFrame,
    path: str,
    checkpoint: str,
    every: str | None = None,
    tags: Mapping[str, str] = TRACKED_TAGS,
    horizon_seconds: int = LOOKBACK_SECONDS,
) -> StreamJob:
    """Append one row per reading to the ``wide`` output, flagging late readings. Device state is never evicted."""
    wide_table = _ensure_wide_table(readings, path, tags)

    def process_batch(batch: MicroBatch) -> None:
        combined_df = _with_history(batch)
        run_concurrently(
            combined_df.sparkSession,
            lambda: batch.remember(
                "tag_history", lambda: last_per_tag(combined_df, READING_ORDER, tags)
            ),
            lambda: wide_table.append_once(
                _widen_readings(combined_df, tags, horizon_seconds), batch.load
            ),
        )

    return StreamJob(
        [
            start_foreach_batch(
                _select_keyed_readings(readings), process_batch, checkpoint, every
            )
        ],
        {"wide": wide_table},
    )


def start_bounded_snapshot(
    readings: DataFrame,
    output_dir: str,
    checkpoint: str,
    every: str | None = None,
    lateness_seconds: int = 3600,
    lead_seconds: int = 86_400,
    tags: Mapping[str, str] = TRACKED_TAGS,
    horizon_seconds: int = LOOKBACK_SECONDS,
) -> StreamJob:
    """Like ``start_event_time_snapshot``, but retain state for active devices only.

    Readings more than ``lateness_seconds`` behind their device's latest event time or the fleet clock go to the
    ``too_late`` output, and the rest go to ``wide``. State is evicted once no reading within the allowed lateness
    could use it, so the wide rows exactly match those of the unbounded job.

    The fleet clock drives the global watermark. It is an event time that more than half of the devices in state,
    and at least two, had reached by the previous batch, so a single device or small batch cannot move it. It moves
    backwards only if that majority turns out to be more than ``lead_seconds`` behind it.

    The only deviation from the unbounded job is for readings dated more than ``lead_seconds`` ahead of the majority.
    These are excluded from the history of their device's on-time readings, which would otherwise all be too late.
    """
    spark = readings.sparkSession
    wide_table = _ensure_wide_table(readings, f"{output_dir}/wide", tags)
    too_late_table = Table(
        spark,
        f"{output_dir}/too_late",
        f"{_READING_FIELDS}, tag string, tag_value double",
    ).ensure()

    def compute_history(combined_df: DataFrame, clock: str, cutoff: str) -> DataFrame:
        active_df = combined_df.filter(
            f"NOT {_is_late(clock, lateness_seconds + horizon_seconds)}"
        )
        on_time_df = last_per_tag(
            active_df.filter(f"NOT {_exceeds_cutoff(cutoff)}"), READING_ORDER, tags
        )
        # Future-dated readings never fall behind the clock, so evict them once all earlier arrivals have been evicted.
        future_df = active_df.filter(_exceeds_cutoff(cutoff)).filter(
            F.col("seq") > on_time_df.selectExpr("min(seq)").scalar()
        )
        return on_time_df.union(last_per_tag(future_df, READING_ORDER, tags))

    def write_outputs(
        batch: MicroBatch,
        combined_df: DataFrame,
        clock: str,
        cutoff: str,
        has_future_readings: bool,
    ) -> None:
        wide_df = _widen_readings(
            combined_df.filter(f"NOT {_exceeds_cutoff(cutoff, lateness_seconds)}"),
            tags,
            horizon_seconds,
        )
        if has_future_readings:
            future_df = _widen_readings(
                combined_df.filter(_exceeds_cutoff(cutoff, -horizon_seconds)),
                tags,
                horizon_seconds,
            )
            wide_df = wide_df.filter(f"NOT {_exceeds_cutoff(cutoff)}").union(
                future_df.filter(_exceeds_cutoff(cutoff))
            )
        wide_df = stage(wide_df)
        is_too_late = _is_late(f"greatest({clock}, device_clock)", lateness_seconds)
        wide_table.append_once(wide_df.filter(f"NOT {is_too_late}"), batch.load)
        too_late_table.append_once(wide_df.filter(is_too_late), batch.load)

    def process_batch(batch: MicroBatch) -> None:
        combined_df = _with_history(batch)
        previous_state = batch.recall("fleet_clock", "clock timestamp_ntz").first()
        clocks_df = batch.remember(
            "fleet_clock",
            lambda: _compute_fleet_clocks(
                combined_df, previous_state and previous_state.clock, lead_seconds
            ),
        )
        *timestamps, has_future_readings = clocks_df.select(
            "clock_before", "clock", "edge", "any_ahead"
        ).first()
        clock_before, clock_after, cutoff = map(_time, timestamps)
        run_concurrently(
            spark,
            lambda: batch.remember(
                "tag_history", lambda: compute_history(combined_df, clock_after, cutoff)
            ),
            lambda: write_outputs(
                batch, combined_df, clock_before, cutoff, has_future_readings
            ),
        )

    query = start_foreach_batch(
        _select_keyed_readings(readings), process_batch, checkpoint, every
    )
    return StreamJob([query], {"wide": wide_table, "too_late": too_late_table})


def _compute_fleet_clocks(
    combined_df: DataFrame, previous_clock: datetime | None, lead_seconds: int
) -> DataFrame:
    """Return one row with the fleet clock before and after a batch, and ``edge``, the cutoff for future-dated readings."""
    # Use the event time of each device's latest arrival, capped at its 99th percentile to suppress outliers.
    device_clock_expr = "least(max_by(source_timestamp, struct(is_new, seq)), percentile_approx(source_timestamp, 0.99))"
    return (
        combined_df.filter(is_present("device", "source_timestamp"))
        .groupBy("device")
        .agg(*named(own_clock=device_clock_expr))
        .agg(*named(majority="percentile_approx(own_clock, 0.5)", devices="count(*)"))
        .withColumn(
            "newest",
            combined_df.filter("is_new").selectExpr("max(source_timestamp)").scalar(),
        )
        .select(
            "*",
            *named(
                edge=f"least(majority + {seconds(lead_seconds)}, {_time(datetime.max)})"
            ),
        )
        .select(
            "*",
            *named(
                clock_before=f"if({_time(previous_clock)} > edge, NULL, {_time(previous_clock)})",
                any_ahead="newest > edge",
            ),
        )
        .select(
            "*", *named(clock="greatest(clock_before, if(devices > 1, majority, NULL))")
        )
    )


def _ensure_wide_table(
    readings: DataFrame, path: str, tags: Mapping[str, str]
) -> Table:
    return Table(
        readings.sparkSession,
        path,
        f"{_READING_FIELDS}, late boolean, {double_columns_ddl(*tags.values())}",
    ).ensure()


def _select_keyed_readings(readings: DataFrame) -> DataFrame:
    return with_normalised_keys(readings).select(
        "seq", "device", "tag", "source_timestamp", "tag_value"
    )


def _with_history(batch: MicroBatch) -> DataFrame:
    history_df = batch.recall("tag_history", batch.rows.schema).select(
        "*", *named(is_new="false")
    )
    return batch.rows.select("*", *named(is_new="true")).unionByName(history_df)


def _widen_readings(
    combined_df: DataFrame, tags: Mapping[str, str], horizon_seconds: int
) -> DataFrame:
    """Return new readings with ``late``, one column per tag, and ``device_clock`` (the device's max prior event time)."""
    max_exprs = tag_entries(READING_ORDER, tags) | {
        "device_clock": "if(device IS NULL, NULL, source_timestamp)"
    }
    is_late = _is_late("device_clock", 0)
    tag_exprs = {
        column: f"if({is_late}, NULL, {recent_value(column, 'source_timestamp', horizon_seconds)})"
        for column in tags.values()
    }
    return (
        with_preceding_aggregates(
            combined_df, ["device"], ["is_new", "seq"], greatest=max_exprs
        )
        .filter("is_new")
        .select(*combined_df.columns, "device_clock", *named(late=is_late, **tag_exprs))
    )


def _is_late(clock: str, lateness_seconds: int) -> str:
    return f"coalesce(source_timestamp < {clock} - {seconds(lateness_seconds)}, false)"


def _exceeds_cutoff(cutoff: str, margin_seconds: int = 0) -> str:
    return f"coalesce(source_timestamp > {cutoff} + {seconds(margin_seconds)}, false)"


def _time(value: datetime | None) -> str:
    return f"cast({literal(value)} AS timestamp_ntz)"
