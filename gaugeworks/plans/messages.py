"""Queries on the raw message feeds."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from gaugeworks.functions import is_present, name_key, named, newest, seconds_between
from gaugeworks.jobs.loading import load_tag_messages, quarantine_messages
from gaugeworks.operators.documents import explode_members, with_path_values
from gaugeworks.operators.lookback import asof_join
from gaugeworks.operators.quantiles import exact_quantiles
from gaugeworks.operators.readings import with_normalised_keys
from gaugeworks.operators.records import (
    SENSOR_FIELDS,
    TAG_FIELDS,
    explode_distinct_records,
    explode_record_members,
    explode_records,
)
from gaugeworks.operators.routing import route_messages
from gaugeworks.operators.states import compute_state_periods
from gaugeworks.operators.validation import with_record_flag
from gaugeworks.plans.stored import job_path
from gaugeworks.schemas import LOOKBACK_SECONDS, SENSOR_MEASURES
from gaugeworks.sources.dataset import union_feeds, read_table
from gaugeworks.workspace import stage

FEEDS = {"tag": "tag_messages", "sensor": "sensor_messages"}


def tag_message_load(
    spark: SparkSession,
    data_dir: str,
    loaded_at: datetime = datetime(2024, 3, 12),
    job_dir: str | None = None,
) -> DataFrame:
    """Load the tag messages into a typed table with one row per reading and a load timestamp."""
    messages = read_table(spark, data_dir, "tag_messages", spread=True)
    return load_tag_messages(
        messages, job_path(spark, job_dir, "loaded_readings"), loaded_at
    ).read()


def rejected_messages(
    spark: SparkSession, data_dir: str, job_dir: str | None = None
) -> DataFrame:
    """Quarantine messages from either feed that cannot be fully loaded, recording the rejection reason."""
    feeds = (
        read_table(spark, data_dir, table, spread=True) for table in FEEDS.values()
    )
    validated_table = quarantine_messages(
        *feeds, job_path(spark, job_dir, "validated_messages")
    )
    return validated_table.read_partitions(["rejected"]).select(
        "feed", "message_id", "gateway_id", "reason", "payload"
    )


def flatten_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten deduplicated sensor messages into typed records, for rebuilding the sensor table from the archive."""
    messages = read_table(spark, data_dir, "sensor_messages", spread=True)
    return explode_distinct_records(
        messages.select("message_id", "gateway_id", "payload"), SENSOR_FIELDS
    )


def merge_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the records from both feeds into one typed table, including redeliveries."""
    tag_records = explode_records(
        read_table(spark, data_dir, "tag_messages", spread=True), TAG_FIELDS
    )
    sensor_records = explode_records(
        read_table(spark, data_dir, "sensor_messages", spread=True), SENSOR_FIELDS
    )
    all_records = union_feeds(
        {
            "tag": tag_records.withColumnRenamed("source_timestamp", "event_time"),
            "sensor": sensor_records.withColumnRenamed("time_created", "event_time"),
        }
    )
    common_columns = "feed", "message_id", "record_index", "gateway_id", "event_time"
    return all_records.select(
        *common_columns,
        "application_uri",
        "display_name",
        "tag_value",
        *SENSOR_MEASURES,
    )


def json_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each sensor payload into one row per top-level JSON member, with its name and type."""
    messages = read_table(spark, data_dir, "sensor_messages", spread=True).select(
        "message_id", "payload"
    )
    return explode_members(messages.distinct(), "payload")


def json_path_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract values from each tag payload by JSON path, without an explicit schema."""
    json_paths = {
        "application_uri": "$.ApplicationUri",
        "status_text": "$.Value.Status",
        "status_code": "$.Value.Status.Code",
        "first_tag": "$[0].DisplayName",
        "second_time": "$[1].Value.SourceTimestamp",
    }
    messages = read_table(spark, data_dir, "tag_messages", spread=True)
    return (
        with_path_values(messages, "payload", json_paths)
        .select("message_id", *json_paths)
        .distinct()
    )


def payload_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the JSON members and types observed in each feed, with gateway counts and first/last seen times."""
    messages = _read_feeds(spark, data_dir).drop("origin").distinct()
    return (
        explode_record_members(messages)
        .groupBy("feed", "member_name", "child_name", "json_type")
        .agg(
            *named(
                record_count="count(*)",
                gateway_count="count(DISTINCT gateway_id)",
                first_seen="min(enqueued_at)",
                last_seen="max(enqueued_at)",
            )
        )
    )


def arrival_delay_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each device's latency to the hub in seconds and count readings delayed beyond the lookback window."""
    messages = read_table(spark, data_dir, "tag_messages", spread=True).select(
        "message_id", "enqueued_at", "payload"
    )
    records = explode_distinct_records(
        messages,
        {name: TAG_FIELDS[name] for name in ("application_uri", "source_timestamp")},
    )
    delay_expr = f"double({seconds_between('source_timestamp', 'enqueued_at')})"
    delays = stage(
        records.select(
            "message_id", *named(device=name_key("application_uri"), delay=delay_expr)
        )
    ).dropna()
    delay_stats = delays.groupBy("device").agg(
        *named(
            record_count="count(*)",
            max_delay="max(delay)",
            late_count=f"count_if(delay > {LOOKBACK_SECONDS})",
            ahead_count="count_if(delay < 0)",
        )
    )
    quantiles = exact_quantiles(
        delays, ["device"], "delay", {"median_delay": 0.5, "p95_delay": 0.95}
    )
    return delay_stats.join(quantiles, "device").select(
        "device",
        "record_count",
        "median_delay",
        "p95_delay",
        "max_delay",
        "late_count",
        "ahead_count",
    )


def sensor_context(spark: SparkSession, data_dir: str) -> DataFrame:
    """As-of join each tag message to its gateway's latest sensor record within the lookback window, if any."""
    messages = read_table(spark, data_dir, "tag_messages").select(
        "message_id", "gateway_id", "enqueued_at"
    )
    sensor_records = explode_records(
        read_table(spark, data_dir, "sensor_messages", spread=True), SENSOR_FIELDS
    ).select(
        "gateway_id",
        "enqueued_at",
        *named(sensor_message_id="message_id"),
        "record_index",
        *SENSOR_MEASURES,
    )
    enriched_messages = asof_join(
        messages.distinct(),
        sensor_records.distinct(),
        ["gateway_id"],
        "enqueued_at",
        LOOKBACK_SECONDS,
    )
    return enriched_messages.drop("record_index")


def messages_by_schema_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count daily messages, and those with no records, by feed and the gateway's schema version at arrival time."""
    messages = with_record_flag(_read_feeds(spark, data_dir).drop("origin")).distinct()
    versions = read_table(spark, data_dir, "version_log").select(
        "gateway_id",
        *named(enqueued_at="applied_on", schema_version=name_key("schema_version")),
    )
    return (
        asof_join(messages, versions.distinct(), ["gateway_id"], "enqueued_at")
        .groupBy("feed", *named(arrival_date="date(enqueued_at)"), "schema_version")
        .agg(
            *named(
                message_count="count(*)",
                gateway_count="count(DISTINCT gateway_id)",
                no_record_count="count_if(NOT has_record)",
            )
        )
    )


def boolean_state_periods(
    spark: SparkSession, data_dir: str, gap_seconds: int = LOOKBACK_SECONDS
) -> DataFrame:
    """Group the boolean signals in the tag messages into periods of constant state per device and node."""
    fields = {
        name: TAG_FIELDS[name]
        for name in ("application_uri", "node_id", "source_timestamp")
    }
    fields["state"] = TAG_FIELDS["tag_value"]._replace(kind="boolean")
    messages = read_table(spark, data_dir, "tag_messages", spread=True).select(
        "message_id", "payload"
    )
    # Pre-filter to avoid parsing payloads that contain no boolean literal.
    records = explode_records(
        messages.filter("contains(payload, 'true') OR contains(payload, 'false')"),
        fields,
    )
    signals = (
        with_normalised_keys(
            records.filter(
                is_present("state", "source_timestamp", "application_uri", "node_id")
            )
        )
        .groupBy("source_timestamp", "device", "node")
        .agg(*named(state=f"{newest(['message_id', 'record_index'], 'state')}.state"))
    )
    return compute_state_periods(
        signals, ["device", "node"], "source_timestamp", "state", gap_seconds
    )


def route_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count deliveries per routing rule, with 0 for unused rules and one row for unmatched deliveries."""
    origin_stats = (
        union_feeds(
            {feed: read_table(spark, data_dir, table) for feed, table in FEEDS.items()}
        )
        .groupBy("origin")
        .agg(*named(deliveries="count(*)", last_seen="max(enqueued_at)"))
    )
    rules = read_table(spark, data_dir, "hub_routes")
    return (
        route_messages(stage(origin_stats), rules)
        .unionByName(
            rules.select("route_name", "destination", *named(deliveries="0L")),
            allowMissingColumns=True,
        )
        .groupBy("route_name", "destination")
        .agg(
            *named(
                delivery_count="sum(deliveries)",
                origin_count="count(origin)",
                last_seen="max(last_seen)",
            )
        )
    )


def _read_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    return union_feeds(
        {
            feed: read_table(spark, data_dir, table, spread=True)
            for feed, table in FEEDS.items()
        }
    )
