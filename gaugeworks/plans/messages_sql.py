"""DuckDB SQL equivalents of the queries on the raw message feeds."""

from gaugeworks.plans.common_sql import (
    DISTINCT_MESSAGES,
    DISTINCT_SENSOR_MESSAGES,
    DISTINCT_TAG_MESSAGES,
    MEASURES,
    ROUTED_DELIVERIES,
    explode_records_sql,
    sensor_records_sql,
    tag_records_sql,
    extract_text,
)

_TYPE_NAME = """CASE WHEN type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
    WHEN type = 'VARCHAR' THEN 'string' ELSE lower(type) END"""

TAG_MESSAGE_LOAD = f"""
    SELECT message_id, record_index, source_timestamp, node_id, application_uri, display_name, tag_value,
        TIMESTAMP '2024-03-12' AS loaded_at
    FROM {tag_records_sql(DISTINCT_TAG_MESSAGES)}"""

REJECTED_MESSAGES = rf"""
    WITH faults AS (
        SELECT 'tag' AS feed, message_id, bool_or(source_timestamp IS NULL) AS bad_time,
            bool_or(coalesce(trim(application_uri, ' ') = '' OR trim(display_name, ' ') = '', true)) AS bad_key,
            bool_or(tag_value IS NULL AND json_type(record, '$.Value.Value') IS DISTINCT FROM 'BOOLEAN') AS bad_value
        FROM {tag_records_sql("tag_messages")} GROUP BY ALL
        UNION ALL
        SELECT 'sensor', message_id, bool_or(time_created IS NULL), false, bool_or(list_count([{MEASURES}]) < 4)
        FROM {sensor_records_sql("sensor_messages")} GROUP BY ALL)
    SELECT feed, message_id, gateway_id, CASE
            WHEN regexp_full_match(coalesce(payload, ''), '[ \t\r\n]*') THEN 'empty'
            WHEN NOT json_valid(payload) THEN 'invalid_json'
            WHEN bad_time IS NULL THEN 'no_record'
            WHEN bad_time THEN 'bad_time' WHEN bad_key THEN 'bad_key' WHEN bad_value THEN 'bad_value'
        END AS reason, payload
    FROM {DISTINCT_MESSAGES} LEFT JOIN faults USING (feed, message_id)
    WHERE reason IS NOT NULL"""

MERGE_FEEDS = f"""
    SELECT 'tag' AS feed, message_id, record_index, gateway_id, source_timestamp AS event_time,
        application_uri, display_name, tag_value
    FROM {tag_records_sql("tag_messages")}
    UNION ALL BY NAME
    SELECT 'sensor' AS feed, message_id, record_index, gateway_id, time_created AS event_time, {MEASURES}
    FROM {sensor_records_sql("sensor_messages")}"""

JSON_MEMBERS = f"""
    SELECT message_id, key AS member_name, {_TYPE_NAME} AS member_type,
        CASE WHEN type = 'VARCHAR' THEN value ->> '$' END AS string_value,
        (CASE type WHEN 'OBJECT' THEN len(list_distinct(json_keys(value)))
            WHEN 'ARRAY' THEN json_array_length(value) END)::INT AS child_count,
        coalesce(value::VARCHAR, 'null') AS member_json
    FROM (SELECT message_id, if(json_valid(payload), payload, NULL) AS document FROM {DISTINCT_SENSOR_MESSAGES}),
        json_each(document)
    WHERE key IS NOT NULL
    QUALIFY id = max(id) OVER (PARTITION BY message_id, key)"""

JSON_PATH_VALUES = f"""
    SELECT message_id, {extract_text("$.ApplicationUri", "document")} AS application_uri,
        {extract_text("$.Value.Status", "document")} AS status_text,
        {extract_text("$.Value.Status.Code", "document")} AS status_code,
        {extract_text("$[0].DisplayName", "document")} AS first_tag,
        {extract_text("$[1].Value.SourceTimestamp", "document")} AS second_time
    FROM (SELECT message_id, if(json_valid(payload), payload, NULL) AS document FROM {DISTINCT_TAG_MESSAGES})"""

PAYLOAD_SCHEMA_DRIFT = f"""
    WITH members AS (
        SELECT feed, gateway_id, enqueued_at, key AS member_name, value AS member, type AS member_type
        FROM {explode_records_sql(DISTINCT_MESSAGES)}, json_each(record)),
    occurrences AS (
        SELECT *, NULL AS child_name, member_type AS type FROM members
        UNION ALL
        SELECT members.*, key, type FROM members, json_each(member) WHERE member_type = 'OBJECT')
    SELECT feed, member_name, child_name, {_TYPE_NAME} AS json_type, count(*) AS record_count,
        count(DISTINCT gateway_id) AS gateway_count, min(enqueued_at) AS first_seen, max(enqueued_at) AS last_seen
    FROM occurrences GROUP BY ALL"""

ARRIVAL_DELAY_REPORT = f"""
    SELECT device, count(*) AS record_count, quantile_cont(delay, 0.5) AS median_delay,
        quantile_cont(delay, 0.95) AS p95_delay, max(delay) AS max_delay,
        count(*) FILTER (delay > 180) AS late_count, count(*) FILTER (delay < 0) AS ahead_count
    FROM (
        SELECT lower(rtrim(application_uri, ' ')) AS device,
            (epoch_us(enqueued_at) - epoch_us(source_timestamp)) / 1e6 AS delay
        FROM {tag_records_sql(DISTINCT_TAG_MESSAGES)})
    WHERE device IS NOT NULL AND delay IS NOT NULL
    GROUP BY ALL"""

SENSOR_CONTEXT = f"""
    SELECT t.message_id, t.gateway_id, t.enqueued_at, s.message_id AS sensor_message_id, {MEASURES}
    FROM {DISTINCT_TAG_MESSAGES} t LEFT JOIN {sensor_records_sql("sensor_messages")} s
        ON s.gateway_id = t.gateway_id AND s.enqueued_at BETWEEN t.enqueued_at - INTERVAL 180 SECOND AND t.enqueued_at
    QUALIFY row_number() OVER (
        PARTITION BY t.message_id ORDER BY s.enqueued_at DESC, s.message_id DESC, s.record_index DESC) = 1"""

MESSAGES_BY_SCHEMA_VERSION = f"""
    SELECT feed, enqueued_at::DATE AS arrival_date, schema_version, count(*) AS message_count,
        count(DISTINCT gateway_id) AS gateway_count, count(*) FILTER (has_record IS NULL) AS no_record_count
    FROM (
        SELECT *, (
            SELECT lower(rtrim(v.schema_version, ' ')) AS version FROM version_log v
            WHERE v.gateway_id = m.gateway_id AND v.applied_on <= m.enqueued_at
            ORDER BY v.applied_on DESC, version DESC LIMIT 1) AS schema_version
        FROM {DISTINCT_MESSAGES} m)
    LEFT JOIN (SELECT DISTINCT feed, message_id, true AS has_record FROM {explode_records_sql(DISTINCT_MESSAGES)})
        USING (feed, message_id)
    GROUP BY ALL"""

FLATTEN_READINGS = f"""
    SELECT message_id, gateway_id, record_index, time_created, {MEASURES}
    FROM {sensor_records_sql(DISTINCT_SENSOR_MESSAGES)}"""

ROUTE_TRAFFIC = f"""
    SELECT route_name, destination, count(message_id) AS delivery_count, count(DISTINCT origin) AS origin_count,
        max(enqueued_at) AS last_seen
    FROM {ROUTED_DELIVERIES} FULL JOIN hub_routes USING (route_name, destination) GROUP BY ALL"""

BOOLEAN_STATE_PERIODS = f"""
    WITH signals AS (
        SELECT lower(rtrim(application_uri, ' ')) AS device, lower(rtrim(node_id, ' ')) AS node, source_timestamp AS t,
            last((record ->> '$.Value.Value') = 'true' ORDER BY message_id, record_index) AS state
        FROM {tag_records_sql(DISTINCT_TAG_MESSAGES)}
        WHERE json_type(record, '$.Value.Value') = 'BOOLEAN' AND application_uri || node_id || t IS NOT NULL
        GROUP BY ALL
    ), marked AS (
        SELECT *, coalesce(state != lag(state) OVER w OR t > lag(t) OVER w + INTERVAL 180 SECOND, true) AS starts
        FROM signals WINDOW w AS (PARTITION BY device, node ORDER BY t)
    ), periods AS (
        SELECT device, node, period, state, min(t) AS period_start, max(t) AS last_time, count(*) AS reading_count
        FROM (SELECT *, sum(starts::INT) OVER (PARTITION BY device, node ORDER BY t) AS period FROM marked)
        GROUP BY ALL
    )
    SELECT device, node, period_start,
        if(next_start <= last_time + INTERVAL 180 SECOND, next_start, last_time) AS period_end, state, reading_count,
        (epoch_us(period_end) - epoch_us(period_start)) / 1e6 AS duration_seconds
    FROM (
        SELECT *, lead(period_start) OVER (PARTITION BY device, node ORDER BY period) AS next_start FROM periods)"""
