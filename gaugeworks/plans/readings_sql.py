"""DuckDB SQL equivalents of the queries on stored readings."""

from gaugeworks.plans.common_sql import (
    FEATURES,
    VALID_READINGS,
    READINGS,
    SNAPSHOTS,
    render_per_tag,
    pivot,
)

_IS_TRACKED = f"""tag IN ({render_per_tag("'{tag}'")})"""

TAG_SNAPSHOT = f"SELECT * EXCLUDE (device) FROM {SNAPSHOTS}"

TAG_PIVOT_JOB = f"""
    SELECT bucket AS relative_timestamp, device, node, {FEATURES}
    FROM (SELECT DISTINCT date_trunc('second', source_timestamp) AS bucket, device, node FROM {READINGS})
    LEFT JOIN {pivot("second")} USING (device, bucket)"""

TAG_HISTORY_LOOKUP = f"""
    SELECT * EXCLUDE (device, node, tag) FROM {READINGS}
    WHERE device = 'urn:opcplc:mainline-1' AND tag = 'dipdata'
        AND source_timestamp BETWEEN TIMESTAMP '2024-03-05' AND TIMESTAMP '2024-03-06'"""

READING_TIME_BUCKETS = """
    SELECT seq, (millisecond(source_timestamp) % 1000)::INT AS millisecond_part,
        date_trunc('second', source_timestamp) AS bucket_start,
        bucket_start + INTERVAL 999 MILLISECOND AS last_millisecond
    FROM tag_readings"""

DEVICE_INVENTORY = f"""
    SELECT device, count(*) AS reading_count, count(DISTINCT node) AS node_count, count(DISTINCT tag) AS tag_count,
        min(source_timestamp) AS first_seen, max(source_timestamp) AS last_seen
    FROM {READINGS} GROUP BY ALL"""

LATEST_TAG_VALUES = f"""
    SELECT device, tag, seq, source_timestamp, tag_value FROM {VALID_READINGS} WHERE tag IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY device, tag ORDER BY source_timestamp DESC, seq DESC) = 1"""

PIVOT_CONFLICTS = f"""
    SELECT device, tag, date_trunc('second', source_timestamp) AS relative_timestamp, count(*) AS reading_count,
        count(DISTINCT tag_value) FILTER (isfinite(tag_value)) AS distinct_values,
        min(seq) AS first_seq, max(seq) AS last_seq
    FROM {VALID_READINGS} WHERE {_IS_TRACKED} GROUP BY ALL HAVING count(*) > 1"""

APPEND_NEW_READINGS = f"""
    SELECT device, node, source_timestamp, seq, display_name, tag_value,
        if(source_timestamp < TIMESTAMP '2024-03-06', 1, 2) AS load_number
    FROM {VALID_READINGS} WHERE node IS NOT NULL
    QUALIFY seq = min(seq) OVER (PARTITION BY device, node, source_timestamp)"""

IDENTITY_APPEND = f"""
    SELECT * FROM tag_features
    UNION ALL
    SELECT (SELECT coalesce(max(id), 0) FROM tag_features) + row_number() OVER (ORDER BY bucket, device),
        bucket, NULL, device, {FEATURES}
    FROM {pivot("second")}"""

SNAPSHOT_BACKFILL = f"""
    SELECT seq, source_timestamp, application_uri, {FEATURES}
    FROM {SNAPSHOTS} WHERE source_timestamp::DATE = DATE '2024-03-05'"""

TAG_HOURLY_ROLLUP = f"""
    SELECT device, tag, date_trunc('hour', source_timestamp) AS hour_start, count(*) AS reading_count,
        count(value) AS value_count, min(value) AS min_value, max(value) AS max_value, avg(value) AS mean_value,
        last(value ORDER BY source_timestamp, seq) FILTER (value IS NOT NULL) AS closing_value
    FROM (SELECT *, if(isfinite(tag_value), tag_value, NULL) AS value FROM {VALID_READINGS})
    WHERE tag IS NOT NULL GROUP BY ALL"""

TAG_OUTAGES = f"""
    SELECT *, (
        SELECT count(*) FROM {VALID_READINGS} r
        WHERE r.device = gaps.device AND r.source_timestamp > gap_start AND r.source_timestamp < gap_end
    ) AS other_readings
    FROM (
        SELECT device, tag,
            lag(source_timestamp) OVER (PARTITION BY device, tag ORDER BY source_timestamp) AS gap_start,
            source_timestamp AS gap_end, (epoch_us(gap_end) - epoch_us(gap_start)) / 1e6 AS gap_seconds
        FROM {VALID_READINGS} WHERE {_IS_TRACKED} QUALIFY gap_seconds > 180) gaps"""

ROBUST_OUTLIERS = f"""
    SELECT seq, device, tag, source_timestamp, tag_value,
        (tag_value - q[2]) / coalesce(nullif(q[3] - q[1], 0), 1) AS scaled_value
    FROM (
        SELECT *, quantile_cont(tag_value, [0.25, 0.5, 0.75]) OVER (PARTITION BY device, tag) AS q
        FROM {READINGS} WHERE device IS NOT NULL AND tag IN ('dipdata', 'spikedata') AND isfinite(tag_value))
    WHERE abs(scaled_value) > 3"""

BUCKET_SPINE = f"""
    SELECT date_trunc('second', source_timestamp) AS relative_timestamp, device, node FROM {READINGS} GROUP BY ALL"""

INTERVAL_LOOKUP = f"""
    SELECT seq, r.device, tag, source_timestamp, {FEATURES}
    FROM {READINGS} r LEFT JOIN {pivot("minute")} p
        ON p.device = r.device AND source_timestamp >= bucket AND source_timestamp < bucket + INTERVAL 1 MINUTE
    WHERE NOT {_IS_TRACKED}"""

_LAST_SEEN = "max(source_timestamp) FILTER (tag = '{tag}') OVER earlier AS {column}"
LOOKBACK_HORIZON_SWEEP = f"""
    SELECT device, horizon_seconds,
        count(*) FILTER ({render_per_tag("{column} + to_seconds(horizon_seconds) >= source_timestamp", " AND ")})
            AS covered_readings,
        count(*) AS reading_count
    FROM (
        SELECT *, {render_per_tag(_LAST_SEEN)}, unnest([5, 10, 30, 60, 180, 600, 3600]) AS horizon_seconds
        FROM {VALID_READINGS}
        WINDOW earlier AS (
            PARTITION BY device ORDER BY source_timestamp, seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING))
    GROUP BY ALL"""

TAG_GRID_RESAMPLE = f"""
    SELECT device, grid_time,
        {render_per_tag("last(tag_value ORDER BY source_timestamp, seq) FILTER (tag = '{tag}') AS {column}")}
    FROM (
        SELECT *, unnest(generate_series(
            time_bucket(INTERVAL 5 SECOND, source_timestamp), source_timestamp + INTERVAL 180 SECOND, INTERVAL 5 SECOND
        )) AS grid_time
        FROM {VALID_READINGS} WHERE {_IS_TRACKED})
    WHERE grid_time >= source_timestamp GROUP BY ALL"""
