"""Queries that run a streaming job until all available input is processed and return its output."""

from pyspark.sql import DataFrame, SparkSession

from gaugeworks.functions import named
from gaugeworks.plans.messages import FEEDS
from gaugeworks.plans.stored import job_path, get_source_table
from gaugeworks.plans.training import TAG_WEIGHTS
from gaugeworks.schemas import TAG_FEATURES
from gaugeworks.sources.dataset import read_table, stream_table
from gaugeworks.sources.tables import Table
from gaugeworks.streaming import aggregates, ingest, learning, messaging
from gaugeworks.streaming.runner import start_table_sink
from gaugeworks.streaming.scoring import start_scoring
from gaugeworks.streaming.snapshot import start_event_time_snapshot


def sensor_ingest_job(
    spark: SparkSession, data_dir: str, job_dir: str | None = None
) -> DataFrame:
    """Forward the sensor feed unchanged and flatten it into a typed table."""
    messages = stream_table(spark, data_dir, "sensor_messages", spread=True)
    job = ingest.start_sensor_ingest(
        messages, *_job_paths(spark, job_dir, "forwarded", "readings")
    )
    return job.wait().read("readings")


def tag_ingest_job(
    spark: SparkSession, data_dir: str, job_dir: str | None = None
) -> DataFrame:
    """Forward the tag feed unchanged and write one wide row per record."""
    messages = stream_table(spark, data_dir, "tag_messages", spread=True)
    job = ingest.start_tag_ingest(
        messages, *_job_paths(spark, job_dir, "forwarded", "wide")
    )
    return job.wait().read("wide").drop("id")


def ingest_to_score_job(
    spark: SparkSession, data_dir: str, job_dir: str | None = None
) -> DataFrame:
    """Run the end-to-end pipeline: convert raw tag messages to wide rows and emit score messages."""
    messages = stream_table(spark, data_dir, "tag_messages", spread=True)
    registry = get_source_table(spark, data_dir, "device_models")
    job = ingest.start_ingest_and_score(
        messages, registry, *_job_paths(spark, job_dir, "outputs")
    )
    return job.wait().read("scores")


def stream_scoring_job(
    spark: SparkSession, data_dir: str, job_dir: str | None = None
) -> DataFrame:
    """Score each incoming wide row with its device's model and emit the score as a JSON message."""
    wide_rows = stream_table(spark, data_dir, "tag_features")
    registry = get_source_table(spark, data_dir, "device_models")
    job = start_scoring(wide_rows, registry, *_job_paths(spark, job_dir, "outputs"))
    return job.wait().read("scores")


def message_routing_job(
    spark: SparkSession, data_dir: str, job_dir: str | None = None
) -> DataFrame:
    """Route messages from both feeds to their destinations using origin-based rules."""
    rules = read_table(spark, data_dir, "hub_routes")
    job = messaging.start_routing(
        _stream_feeds(spark, data_dir), rules, *_job_paths(spark, job_dir, "deliveries")
    )
    return (
        job.wait()
        .read("deliveries")
        .select("feed", "message_id", "origin", "route_name", "destination", "payload")
    )


def forward_messages(
    spark: SparkSession, data_dir: str, job_dir: str | None = None
) -> DataFrame:
    """Forward every message from both feeds, unchanged, to a single JSON output directory."""
    job = messaging.start_forwarding(
        _stream_feeds(spark, data_dir), *_job_paths(spark, job_dir, "upstream")
    )
    return job.wait().read("forwarded")


def readings_to_messages(
    spark: SparkSession, data_dir: str, job_dir: str | None = None
) -> DataFrame:
    """Replay the stored readings as JSON tag messages and stream them back into a table."""
    message_dir, checkpoint = _job_paths(spark, job_dir, "messages")
    messaging.start_replay(
        stream_table(spark, data_dir, "tag_readings"), message_dir, checkpoint
    ).awaitTermination()
    replayed_readings = messaging.stream_replayed_readings(spark, message_dir)
    table_path, checkpoint = _job_paths(spark, job_dir, "replayed")
    return (
        start_table_sink(
            replayed_readings,
            Table(spark, table_path, replayed_readings.schema),
            checkpoint,
        )
        .wait()
        .read("table")
    )


def stream_drop_redeliveries(
    spark: SparkSession, data_dir: str, job_dir: str | None = None
) -> DataFrame:
    """Deduplicate the at-least-once tag feed into a table with one row per message."""
    messages = stream_table(spark, data_dir, "tag_messages")
    job = messaging.start_deduplication(
        messages, *_job_paths(spark, job_dir, "messages")
    )
    return job.wait().read("messages")


def stream_event_time_snapshot(
    spark: SparkSession, data_dir: str, job_dir: str | None = None
) -> DataFrame:
    """Build wide rows from the reading stream by event time, flagging out-of-order readings."""
    readings = stream_table(spark, data_dir, "tag_readings")
    job = start_event_time_snapshot(readings, *_job_paths(spark, job_dir, "wide"))
    return job.wait().read("wide")


def stream_second_pivot(
    spark: SparkSession, data_dir: str, job_dir: str | None = None
) -> DataFrame:
    """Pivot to one wide row per device and second, updating it as readings and corrections arrive."""
    job = aggregates.start_live_pivot(
        stream_table(spark, data_dir, "tag_readings"),
        *_job_paths(spark, job_dir, "pivot"),
    )
    return (
        job.wait()
        .read("pivot")
        .select("device", "relative_timestamp", "reading_count", *TAG_FEATURES)
    )


def stream_device_sessions(
    spark: SparkSession, data_dir: str, job_dir: str | None = None
) -> DataFrame:
    """Sessionise each device's readings into periods of continuous reporting."""
    readings = stream_table(spark, data_dir, "tag_readings")
    job = aggregates.start_device_sessions(
        readings, *_job_paths(spark, job_dir, "sessions")
    )
    return job.wait().read("sessions")


def stream_gateway_state(
    spark: SparkSession, data_dir: str, job_dir: str | None = None
) -> DataFrame:
    """Track the latest sensor reading for each gateway."""
    messages = stream_table(spark, data_dir, "sensor_messages", spread=True)
    job = aggregates.start_gateway_state(messages, *_job_paths(spark, job_dir, "state"))
    return job.wait().read("state")


def stream_sensor_windows(
    spark: SparkSession, data_dir: str, job_dir: str | None = None
) -> DataFrame:
    """Compute sliding-window temperature and pressure statistics per gateway, quarantining very late records."""
    messages = stream_table(spark, data_dir, "sensor_messages", spread=True)
    job = aggregates.start_sensor_windows(
        messages, *_job_paths(spark, job_dir, "outputs")
    )
    return job.wait().read("windows")


def stream_feed_balance(
    spark: SparkSession, data_dir: str, job_dir: str | None = None
) -> DataFrame:
    """Report whether one or both feeds delivered messages, per gateway and three-minute window."""
    feeds = _stream_feeds(spark, data_dir)
    job = aggregates.start_feed_balance(
        feeds["tag"], feeds["sensor"], *_job_paths(spark, job_dir, "balance")
    )
    return job.wait().read("balance")


def stream_model_error(
    spark: SparkSession, data_dir: str, job_dir: str | None = None
) -> DataFrame:
    """Compute the fleet's hourly prediction error from separate streams of wide rows and labels."""
    wide_rows = stream_table(spark, data_dir, "tag_features")
    labels = stream_table(spark, data_dir, "tag_labels")
    registry = get_source_table(spark, data_dir, "device_models")
    job = learning.start_error_tracking(
        wide_rows, labels, registry, *_job_paths(spark, job_dir, "errors")
    )
    return job.wait().read("errors")


def stream_incremental_fit(
    spark: SparkSession, data_dir: str, job_dir: str | None = None
) -> DataFrame:
    """Incrementally fit the fleet regression on streaming wide rows, producing one model version per day."""
    wide_rows = stream_table(spark, data_dir, "tag_features")
    labels = get_source_table(spark, data_dir, "tag_labels")
    job = learning.start_incremental_fit(
        wide_rows, labels, *_job_paths(spark, job_dir, "models")
    )
    return (
        job.wait()
        .read("models")
        .select("through_date", "training_rows", "intercept", *named(**TAG_WEIGHTS))
    )


def _stream_feeds(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    return {feed: stream_table(spark, data_dir, table) for feed, table in FEEDS.items()}


def _job_paths(spark: SparkSession, job_dir: str | None, *outputs: str) -> list[str]:
    """Return a job's output paths followed by its checkpoint path."""
    return [
        job_path(spark, job_dir, name)
        for name in (*outputs, f"{outputs[-1]}_checkpoint")
    ]
