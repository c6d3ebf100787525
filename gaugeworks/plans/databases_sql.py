"""DuckDB reference SQL for the output of the SQL database jobs once all input is processed."""

from gaugeworks.plans.common_sql import FEATURES, MEASURES
from gaugeworks.plans.live_sql import SENSOR_INGEST_JOB, TAG_INGEST_JOB

DATABASE_INGEST_JOB = f"""
    SELECT feed, message_id, record_index, event_time, node_id, application_uri, {FEATURES}, {MEASURES}
    FROM (
        SELECT *, 'sensor' AS feed, time_created AS event_time FROM ({SENSOR_INGEST_JOB})
        UNION ALL BY NAME
        SELECT *, 'tag' AS feed, source_timestamp AS event_time FROM ({TAG_INGEST_JOB}))"""
