"""Incrementally maintained streaming aggregates: pivots, sessions, windows and latest state.

Each is a ``SummaryTable``, so arbitrarily late data is included without watermarks or a state store.
"""

import math
from collections.abc import Mapping

from pyspark.sql import DataFrame

from gaugeworks.concurrency import run_concurrently
from gaugeworks.functions import floor_time, named, newest, quoted, seconds
from gaugeworks.operators.activity import activity_spans, merge_spans
from gaugeworks.operators.pivot import summarise_buckets
from gaugeworks.operators.readings import filter_valid_readings
from gaugeworks.operators.records import (
    SENSOR_FIELDS,
    explode_distinct_records,
    explode_records,
)
from gaugeworks.schemas import LOOKBACK_SECONDS, SENSOR_MEASURES, TRACKED_TAGS
from gaugeworks.sources.dataset import union_feeds
from gaugeworks.sources.tables import Table, by_day, partition_by_hash
from gaugeworks.streaming.redeliveries import new_messages
from gaugeworks.streaming.runner import MicroBatch, StreamJob, start_foreach_batch
from gaugeworks.streaming.summaries import SummaryTable
from gaugeworks.workspace import stage

# Maps each mean column in the sensor window output to the measure it averages.
_WINDOW_MEANS = {
    "mean_temperature": "machine_temperature",
    "mean_pressure": "machine_pressure",
    "mean_ambient": "ambient_temperature",
}


def start_live_pivot(
    readings: DataFrame,
    path: str,
    checkpoint: str,
    every: str | None = None,
    bucket_seconds: int = 1,
    tags: Mapping[str, str] = TRACKED_TAGS,
) -> StreamJob:
    """Maintain one wide row per device and time bucket, including arbitrarily late readings (output ``pivot``).

    Each tag value is stored with its source reading so that later corrections can be compared against it.
    """
    group_keys = ["relative_timestamp", "device"]
    latest_aggs = named(
        **{column: f"max({quoted(column)})" for column in tags.values()}
    )
    value_cols = named(
        **{column: f"{quoted(column)}.tag_value" for column in tags.values()}
    )
    pivot_table = SummaryTable(
        summarise_buckets(readings, bucket_seconds, tags),
        path,
        by_day("relative_timestamp"),
        lambda partials: partials.groupBy(*group_keys).agg(
            *named(reading_count="sum(reading_count)"), *latest_aggs
        ),
        lambda merged_df: merged_df.select(*group_keys, "reading_count", *value_cols),
    ).ensure()

    def process_batch(batch: MicroBatch) -> None:
        pivot_table.add(batch, summarise_buckets(batch.rows, bucket_seconds, tags))

    return StreamJob(
        [start_foreach_batch(readings, process_batch, checkpoint, every)],
        {"pivot": pivot_table},
    )


def start_device_sessions(
    readings: DataFrame,
    path: str,
    checkpoint: str,
    every: str | None = None,
    gap_seconds: int = LOOKBACK_SECONDS,
) -> StreamJob:
    """Maintain each device's activity sessions, including open ones (output ``sessions``).

    An inactivity gap longer than ``gap_seconds`` ends a session. Late readings are included and may merge sessions.
    """

    def compute_spans(df: DataFrame) -> DataFrame:
        return activity_spans(df, ["device"], "source_timestamp", gap_seconds)

    def merge(spans: DataFrame) -> DataFrame:
        return merge_spans(spans, ["device"], gap_seconds)

    events = filter_valid_readings(readings).select("device", "source_timestamp")
    sessions = SummaryTable(
        compute_spans(events), path, by_day("session_end"), merge
    ).ensure()
    query = start_foreach_batch(
        events,
        lambda batch: sessions.add(batch, merge(compute_spans(batch.rows))),
        checkpoint,
        every,
    )
    return StreamJob([query], {"sessions": sessions})


def start_gateway_state(
    messages: DataFrame,
    path: str,
    checkpoint: str,
    every: str | None = None,
    buckets: int = 4,
) -> StreamJob:
    """Maintain the latest sensor record per gateway (output ``state``). Older records never overwrite newer ones."""
    latest_aggs = named(
        latest=newest(["time_created", "message_id", "record_index"], *SENSOR_MEASURES)
    )

    def get_latest(df: DataFrame) -> DataFrame:
        return (
            df.groupBy("gateway_id").agg(*latest_aggs).select("gateway_id", "latest.*")
        )

    def select_output(merged_df: DataFrame) -> DataFrame:
        return merged_df.select(
            "gateway_id", "message_id", "time_created", *SENSOR_MEASURES
        )

    records = explode_records(
        messages.select("message_id", "gateway_id", "payload"), SENSOR_FIELDS
    )
    records = records.filter("time_created IS NOT NULL")
    state = SummaryTable(
        get_latest(records),
        path,
        partition_by_hash("gateway_id", buckets),
        get_latest,
        select_output,
    ).ensure()
    query = start_foreach_batch(
        records,
        lambda batch: state.add(batch, get_latest(batch.rows)),
        checkpoint,
        every,
    )
    return StreamJob([query], {"state": state})


def start_sensor_windows(
    messages: DataFrame,
    output_dir: str,
    checkpoint: str,
    every: str | None = None,
    window_seconds: int = 600,
    slide_seconds: int = 300,
    skew_seconds: int = 600,
) -> StreamJob:
    """Maintain sliding-window temperature and pressure statistics per gateway (output ``windows``).

    Records whose event time is unparseable, or more than ``skew_seconds`` from their enqueue time, are quarantined
    in the ``set_aside`` output. Redeliveries are deduplicated, and batches may arrive in any order.
    """
    spark = messages.sparkSession
    max_skew = seconds(skew_seconds)
    has_valid_time = f"coalesce(time_created BETWEEN enqueued_at - {max_skew} AND enqueued_at + {max_skew}, false)"
    sum_inputs = {"record_count": "1L"}
    for mean_col, measure in _WINDOW_MEANS.items():
        sum_inputs |= {
            f"{mean_col}_sum": measure,
            f"{mean_col}_count": f"bigint({measure} IS NOT NULL)",
        }

    def merge(partials: DataFrame) -> DataFrame:
        aggs = named(
            **{name: f"sum({name})" for name in sum_inputs},
            max_temperature="max(max_temperature)",
        )
        return partials.groupBy("gateway_id", "window_start").agg(*aggs)

    def aggregate_windows(records: DataFrame) -> DataFrame:
        start_expr = f"{floor_time('time_created', slide_seconds)} - slides * {seconds(slide_seconds)}"
        return merge(
            records.selectExpr(
                "*",
                f"explode(sequence(0, {math.ceil(window_seconds / slide_seconds) - 1})) AS slides",
            )
            .select(
                "*",
                *named(
                    window_start=start_expr,
                    max_temperature="machine_temperature",
                    **sum_inputs,
                ),
            )
            .filter(f"time_created < window_start + {seconds(window_seconds)}")
        )

    def select_output(merged_df: DataFrame) -> DataFrame:
        mean_temperature, *other_means = named(
            **{name: f"try_divide({name}_sum, {name}_count)" for name in _WINDOW_MEANS}
        )
        return merged_df.select(
            "gateway_id",
            "window_start",
            "record_count",
            mean_temperature,
            "max_temperature",
            *other_means,
        )

    messages = messages.drop("origin")
    template_df = explode_records(messages, SENSOR_FIELDS)
    windows = SummaryTable(
        aggregate_windows(template_df),
        f"{output_dir}/windows",
        by_day("window_start"),
        merge,
        select_output,
    ).ensure()
    quarantine_table = Table(
        spark, f"{output_dir}/set_aside", template_df.schema
    ).ensure()

    def process_batch(batch: MicroBatch) -> None:
        records = stage(
            explode_distinct_records(new_messages(batch, batch.rows), SENSOR_FIELDS)
        )
        run_concurrently(
            spark,
            lambda: windows.add(
                batch, aggregate_windows(records.filter(has_valid_time))
            ),
            lambda: quarantine_table.append_once(
                records.filter(f"NOT {has_valid_time}"), batch.load
            ),
        )

    query = start_foreach_batch(messages, process_batch, checkpoint, every)
    return StreamJob([query], {"windows": windows, "set_aside": quarantine_table})


def start_feed_balance(
    tag_messages: DataFrame,
    sensor_messages: DataFrame,
    path: str,
    checkpoint: str,
    every: str | None = None,
    window_seconds: int = LOOKBACK_SECONDS,
) -> StreamJob:
    """Maintain each feed's message count and delivery status per gateway and window (output ``balance``).

    Redeliveries are deduplicated. The result is independent of batch order and of any lag between the feeds.
    """
    feeds = {"tag": tag_messages, "sensor": sensor_messages}
    status_expr = "CASE WHEN tag_count = 0 THEN 'sensor_only' WHEN sensor_count = 0 THEN 'tag_only' ELSE 'both' END"

    def merge(partials: DataFrame) -> DataFrame:
        aggs = named(tag_count="sum(tag_count)", sensor_count="sum(sensor_count)")
        return partials.groupBy("gateway_id", "window_start").agg(*aggs)

    def count_messages(messages: DataFrame) -> DataFrame:
        indicator_cols = named(
            tag_count="bigint(feed = 'tag')", sensor_count="bigint(feed = 'sensor')"
        )
        return merge(
            messages.select(
                "*",
                *named(window_start=floor_time("enqueued_at", window_seconds)),
                *indicator_cols,
            )
        )

    combined_df = union_feeds(
        {
            feed: df.select("message_id", "gateway_id", "enqueued_at")
            for feed, df in feeds.items()
        }
    )
    balance_table = SummaryTable(
        count_messages(combined_df),
        path,
        by_day("window_start"),
        merge,
        lambda df: df.select("*", *named(status=status_expr)),
    ).ensure()

    def process_batch(batch: MicroBatch) -> None:
        tag_df, sensor_df = (
            new_messages(batch, batch.rows.filter(f"feed = '{feed}'"), feed)
            for feed in feeds
        )
        balance_table.add(
            batch, count_messages(tag_df.unionByName(sensor_df).distinct())
        )

    return StreamJob(
        [start_foreach_batch(combined_df, process_batch, checkpoint, every)],
        {"balance": balance_table},
    )
