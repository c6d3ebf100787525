"""DuckDB reference SQL for the schema version and subscription queries."""

from gaugeworks.plans.common_sql import VALID_READINGS, READINGS

SCHEMA_SETUP_JOB = """
    WITH added AS (
        SELECT gateway_id, schema_version, started_at FROM setup_runs r
        WHERE schema_version IS NOT NULL AND NOT EXISTS (
            SELECT 1 FROM version_log v WHERE v.gateway_id = r.gateway_id
                AND lower(rtrim(v.schema_version, ' ')) = lower(rtrim(r.schema_version, ' ')))
        QUALIFY row_number() OVER (
            PARTITION BY gateway_id, lower(rtrim(schema_version, ' ')) ORDER BY started_at, schema_version) = 1)
    SELECT gateway_id, last(schema_version ORDER BY applied_on, schema_version) AS schema_version,
        max(applied_on) AS applied_on, count(*) FILTER (is_added) AS versions_added, count(*) AS log_rows
    FROM (SELECT *, false AS is_added FROM version_log UNION ALL SELECT *, true FROM added)
    GROUP BY ALL"""

SUBSCRIPTION_CATALOG = """
    WITH endpoints AS (
        SELECT file_path, gateway_id, generate_subscripts(items, 1) - 1 AS endpoint_index, unnest(items) AS endpoint
        FROM (SELECT *, if(json_valid(file_text), file_text, NULL) -> '$[*]' AS items FROM publisher_configs)),
    nodes AS (
        SELECT *, generate_subscripts(items, 1) - 1 AS node_index, unnest(items) AS node
        FROM (SELECT *, endpoint -> '$.OpcNodes[*]' AS items FROM endpoints))
    SELECT file_path, endpoint_index::INT AS endpoint_index, node_index::INT AS node_index, gateway_id,
        if(json_type(endpoint, '$.EndpointUrl') = 'VARCHAR', endpoint ->> '$.EndpointUrl', NULL) AS endpoint_url,
        if(json_type(endpoint, '$.UseSecurity') = 'BOOLEAN', (endpoint ->> '$.UseSecurity') = 'true', NULL)
            AS use_security,
        if(json_type(node, '$.Id') = 'VARCHAR', node ->> '$.Id', NULL) AS node_id,
        if(json_type(node, '$.DisplayName') = 'VARCHAR', node ->> '$.DisplayName', NULL) AS display_name,
        CASE WHEN regexp_full_match(json_extract(node, '$.OpcPublishingInterval'), '-?[0-9]+|"[0-9]+"')
            THEN try_cast(node ->> '$.OpcPublishingInterval' AS BIGINT) END AS interval_ms
    FROM nodes WHERE json_type(node) = 'OBJECT'"""

SUBSCRIBED_NODES = f"""(
    SELECT lower(rtrim('urn:opcplc:' || split_part(split_part(endpoint_url[11:], '/', 1), ':', 1), ' ')) AS device,
        lower(rtrim(node_id, ' ')) AS node, min(interval_ms) FILTER (interval_ms > 0) AS interval_ms
    FROM ({SUBSCRIPTION_CATALOG}) WHERE node_id IS NOT NULL AND starts_with(endpoint_url, 'opc.tcp://')
    GROUP BY ALL)"""

SUBSCRIPTION_COVERAGE = f"""
    SELECT device, node,
        CASE WHEN count(seq) = 0 THEN 'silent' WHEN count(s.node) = 0 THEN 'unlisted' ELSE 'reporting' END AS status,
        count(seq) AS reading_count, max(source_timestamp) AS last_seen
    FROM {SUBSCRIBED_NODES} s FULL JOIN {READINGS} USING (device, node)
    WHERE device IS NOT NULL AND node IS NOT NULL GROUP BY ALL"""

PUBLISHING_INTERVAL_AUDIT = f"""
    SELECT device, node, interval_ms, count(*) AS gap_count, quantile_cont(gap, 0.5) AS median_gap_ms,
        count(*) FILTER (gap > 2 * interval_ms) AS slow_gaps
    FROM (
        SELECT device, node, (moment - lag(moment) OVER (PARTITION BY device, node ORDER BY moment)) / 1e3 AS gap
        FROM (SELECT DISTINCT device, node, epoch_us(source_timestamp) AS moment FROM {VALID_READINGS}))
    JOIN {SUBSCRIBED_NODES} USING (device, node)
    WHERE gap IS NOT NULL AND interval_ms IS NOT NULL GROUP BY ALL"""
