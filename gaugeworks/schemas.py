"""Table schemas and fleet-wide constants for the telemetry data model."""

from collections.abc import Mapping

# How long a tag's previous value remains valid for its device.
LOOKBACK_SECONDS = 180

# Maps each tracked tag to its column name in a wide row.
TRACKED_TAGS = {
    "DipData": "dip_data",
    "SpikeData": "spike_data",
    "RandomSignedInt32": "random_signed_int32",
}
TAG_FEATURES = tuple(TRACKED_TAGS.values())

# Feature columns of the housing dataset, and the label shared by the tag and housing regressions.
HOUSING_FEATURES = (
    "crim",
    "zn",
    "indus",
    "chas",
    "nox",
    "rm",
    "age",
    "dis",
    "rad",
    "tax",
    "ptratio",
    "b",
    "lstat",
)
LABEL = "medv"

SENSOR_MEASURES = (
    "machine_temperature",
    "machine_pressure",
    "ambient_temperature",
    "ambient_humidity",
)


def double_columns_ddl(*names: str) -> str:
    """Return a DDL schema string that declares each name as a double column."""
    return ", ".join(f"`{name}` double" for name in names)


_READING_SOURCE_FIELDS = (
    "source_timestamp timestamp_ntz, node_id string, application_uri string"
)

MESSAGES_SCHEMA = "message_id bigint, enqueued_at timestamp_ntz, gateway_id bigint, origin string, payload string"
READINGS_SCHEMA = (
    f"seq bigint, {_READING_SOURCE_FIELDS}, display_name string, tag_value double"
)
WIDE_ROWS_SCHEMA = (
    f"id bigint, {_READING_SOURCE_FIELDS}, {double_columns_ddl(*TAG_FEATURES)}"
)
SENSOR_ROWS_SCHEMA = (
    "message_id bigint, record_index int, gateway_id bigint, time_created timestamp_ntz, "
    + double_columns_ddl(*SENSOR_MEASURES)
)
LABELS_SCHEMA = f"id bigint, {double_columns_ddl(LABEL)}"
MODELS_SCHEMA = "id bigint, model_data binary, description string, model_format string"
DEVICE_MODELS_SCHEMA = "id bigint, model_data binary, description string, application_uri string, model_format string"
VERSION_LOG_SCHEMA = (
    "gateway_id bigint, schema_version string, applied_on timestamp_ntz"
)

# Schemas by table name. Each table is stored in the data directory as <name>.parquet.
TABLE_SCHEMAS = {
    "tag_messages": MESSAGES_SCHEMA,
    "sensor_messages": MESSAGES_SCHEMA,
    "hub_routes": "route_name string, origin_pattern string, destination string",
    "tag_readings": READINGS_SCHEMA,
    "tag_features": WIDE_ROWS_SCHEMA,
    "tag_labels": LABELS_SCHEMA,
    "housing_tracts": f"tract_id bigint, {double_columns_ddl(*HOUSING_FEATURES, LABEL)}",
    "device_models": DEVICE_MODELS_SCHEMA,
    "housing_models": MODELS_SCHEMA,
    "publisher_configs": "file_path string, gateway_id bigint, file_text string",
    "version_log": VERSION_LOG_SCHEMA,
    "setup_runs": "gateway_id bigint, schema_version string, started_at timestamp_ntz",
}


def ingested_wide_rows_schema(tags: Mapping[str, str] = TRACKED_TAGS) -> str:
    """Return the schema of wide rows ingested from streaming messages, including the source record's key."""
    return f"id bigint, message_id bigint, record_index int, {_READING_SOURCE_FIELDS}, {double_columns_ddl(*tags.values())}"
