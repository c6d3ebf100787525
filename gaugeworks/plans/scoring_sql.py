"""DuckDB SQL equivalents of the scoring and registry queries that do not use ONNX graphs."""

from gaugeworks.plans.common_sql import (
    FEATURES,
    LATEST_LINEAR_MODELS,
    SNAPSHOTS,
    WIDE_ROWS,
    pivot,
    prediction,
)

_REGISTRY = (
    "(SELECT *, lower(rtrim(application_uri, ' ')) AS device FROM device_models)"
)

HOURLY_DEVICE_SCORES = f"""
    SELECT device, date_trunc('hour', source_timestamp) AS hour_start, count(*) AS reading_count,
        count(score) AS scored_count, avg(score) AS mean_score, min(score) AS min_score, max(score) AS max_score
    FROM (SELECT *, {prediction("m")} AS score FROM {SNAPSHOTS} LEFT JOIN {LATEST_LINEAR_MODELS} m USING (device))
    WHERE device IS NOT NULL AND source_timestamp IS NOT NULL GROUP BY ALL"""

MINUTE_PIVOT_SCORES = f"""
    SELECT device, bucket AS minute_start, {FEATURES}, model_id, {prediction("m")} AS score
    FROM {pivot("minute")} LEFT JOIN {LATEST_LINEAR_MODELS} m USING (device)"""

CURRENT_MODEL_LOOKUP = f"""
    SELECT device, row_count, count(id) AS model_count, max(id) AS model_id,
        last(model_format ORDER BY id) AS model_format, last(description ORDER BY id) AS description
    FROM (SELECT device, count(*) AS row_count FROM {WIDE_ROWS} WHERE device IS NOT NULL GROUP BY ALL)
    LEFT JOIN {_REGISTRY} USING (device) GROUP BY ALL"""

REGISTER_MODEL_PER_DEVICE = f"""
    SELECT (SELECT max(id) FROM device_models) + row_number() OVER (ORDER BY fleet.device) AS id, fleet.device,
        description, model_format, sha256(model_data) AS model_sha256
    FROM (SELECT DISTINCT device FROM {WIDE_ROWS} WHERE device IS NOT NULL) fleet,
        (SELECT * FROM {_REGISTRY} WHERE device = 'urn:opcplc:mainline-1' ORDER BY id DESC LIMIT 1)"""
