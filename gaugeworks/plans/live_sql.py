"""DuckDB SQL for the expected output of each streaming job after all available input is processed."""

from gaugeworks.plans.common_sql import (
    DELIVERIES,
    DISTINCT_MESSAGES,
    DISTINCT_SENSOR_MESSAGES,
    ERROR_METRICS,
    FEATURES,
    LABELLED_SCORES,
    MEASURES,
    VALID_READINGS,
    READINGS,
    ROUTED_DELIVERIES,
    render_per_tag,
    pivot,
    sensor_records_sql,
    tag_records_sql,
)

SENSOR_INGEST_JOB = f"""
    SELECT message_id, record_index, gateway_id, time_created, {MEASURES} FROM {sensor_records_sql("sensor_messages")}"""

TAG_INGEST_JOB = f"""
    WITH arrivals AS MATERIALIZED (
        SELECT *, lower(rtrim(application_uri, ' ')) AS device, lower(rtrim(display_name, ' ')) AS tag,
            row_number() OVER (ORDER BY enqueued_at, message_id, copy, record_index) AS place
        FROM {tag_records_sql("(SELECT *, row_number() OVER (PARTITION BY message_id) AS copy FROM tag_messages)")})
    SELECT * EXCLUDE (place) FROM (
        SELECT r.place, r.message_id, r.record_index, r.source_timestamp, r.node_id, r.application_uri,
            {render_per_tag("last(p.tag_value ORDER BY p.place) FILTER (p.tag = '{tag}') AS {column}")}
        FROM arrivals r LEFT JOIN arrivals p
            ON p.device = r.device AND p.place < r.place AND p.enqueued_at >= r.enqueued_at - INTERVAL 180 SECOND
        GROUP BY ALL)"""

MESSAGE_ROUTING_JOB = f"SELECT feed, message_id, origin, route_name, destination, payload FROM {ROUTED_DELIVERIES}"

FORWARD_MESSAGES = f"SELECT * FROM {DELIVERIES}"

STREAM_DROP_REDELIVERIES = "SELECT DISTINCT * FROM tag_messages"

_LATEST_PRIOR_READING = """max(struct_pack(source_timestamp, seq, tag_value))
    FILTER (tag = '{tag}' AND device IS NOT NULL AND source_timestamp IS NOT NULL) OVER earlier AS last_{column}"""
_VALUE_WITHIN_LOOKBACK = """CASE WHEN NOT late AND last_{column}.source_timestamp >= source_timestamp - INTERVAL 180 SECOND
    THEN last_{column}.tag_value END AS {column}"""
STREAM_EVENT_TIME_SNAPSHOT = f"""
    SELECT seq, device, source_timestamp, late, {render_per_tag(_VALUE_WITHIN_LOOKBACK)}
    FROM (
        SELECT *, {render_per_tag(_LATEST_PRIOR_READING)},
            device IS NOT NULL AND (max(source_timestamp) OVER earlier > source_timestamp) IS TRUE AS late
        FROM {READINGS}
        WINDOW earlier AS (PARTITION BY device ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING))"""

STREAM_SECOND_PIVOT = f"SELECT device, bucket AS relative_timestamp, reading_count, {FEATURES} FROM {pivot('second')}"

STREAM_DEVICE_SESSIONS = f"""
    SELECT device, min(source_timestamp) AS session_start, max(source_timestamp) AS session_end,
        count(*) AS reading_count
    FROM (
        SELECT *, count(*) FILTER (source_timestamp > previous + INTERVAL 180 SECOND)
            OVER (PARTITION BY device ORDER BY source_timestamp) AS session
        FROM (
            SELECT *, lag(source_timestamp) OVER (PARTITION BY device ORDER BY source_timestamp) AS previous
            FROM {VALID_READINGS}))
    GROUP BY device, session"""

STREAM_GATEWAY_STATE = f"""
    SELECT gateway_id, message_id, time_created, {MEASURES}
    FROM {sensor_records_sql("sensor_messages")} WHERE time_created IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY gateway_id ORDER BY time_created DESC, message_id DESC, record_index DESC) = 1"""

STREAM_SENSOR_WINDOWS = f"""
    SELECT gateway_id, time_bucket(INTERVAL 5 MINUTE, time_created) - to_minutes(earlier) AS window_start,
        count(*) AS record_count, avg(machine_temperature) AS mean_temperature,
        max(machine_temperature) AS max_temperature, avg(machine_pressure) AS mean_pressure,
        avg(ambient_temperature) AS mean_ambient
    FROM (SELECT *, unnest([0, 5]) AS earlier FROM {sensor_records_sql(DISTINCT_SENSOR_MESSAGES)})
    WHERE abs(epoch_us(time_created) - epoch_us(enqueued_at)) <= 600 * 1000000 GROUP BY ALL"""

STREAM_FEED_BALANCE = f"""
    SELECT gateway_id, time_bucket(INTERVAL 3 MINUTE, enqueued_at) AS window_start,
        count(*) FILTER (feed = 'tag') AS tag_count, count(*) FILTER (feed = 'sensor') AS sensor_count,
        if(count(DISTINCT feed) = 2, 'both', min(feed) || '_only') AS status
    FROM {DISTINCT_MESSAGES} GROUP BY ALL"""

STREAM_MODEL_ERROR = f"""
    SELECT date_trunc('hour', source_timestamp) AS hour_start, {ERROR_METRICS}
    FROM {LABELLED_SCORES} WHERE source_timestamp IS NOT NULL GROUP BY ALL"""
