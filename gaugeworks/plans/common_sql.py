"""DuckDB SQL fragments shared by the ``*_sql`` modules."""

from gaugeworks.schemas import TAG_FEATURES, TRACKED_TAGS


def render_per_tag(template: str, separator: str = ", ") -> str:
    """Render the template for each tracked tag, substituting its key for ``{tag}`` and its column for ``{column}``."""
    return separator.join(
        template.format(tag=tag.lower(), column=column)
        for tag, column in TRACKED_TAGS.items()
    )


def explode_records_sql(messages: str) -> str:
    """Build a subquery that explodes messages into one row per record, adding ``record_index`` and ``record``."""
    return f"""(
        SELECT * FROM (
            SELECT * EXCLUDE (items), (generate_subscripts(items, 1) - 1)::INT AS record_index, unnest(items) AS record
            FROM (
                SELECT *, CASE WHEN json_valid(payload) THEN
                    CASE json_type(payload) WHEN 'ARRAY' THEN payload -> '$[*]' ELSE [payload::JSON] END
                END AS items
                FROM {messages}))
        WHERE json_type(record) = 'OBJECT')"""


def extract_text(path: str, document: str = "record") -> str:
    """Build an expression that extracts the scalar at a JSON path as text."""
    return f"CASE WHEN json_type({document}, '{path}') NOT IN ('OBJECT', 'ARRAY') THEN {document} ->> '{path}' END"


def extract_number(path: str) -> str:
    """Build an expression that extracts the finite number at a JSON path in ``record``."""
    text = f"(record ->> '{path}')"
    return rf"""CASE WHEN regexp_full_match({text}, '-?(0|[1-9]\d*)(\.\d+)?([eE][+-]?\d+)?')
        AND isfinite(try_cast({text} AS DOUBLE)) THEN try_cast({text} AS DOUBLE) END"""


def extract_timestamp(path: str) -> str:
    """Build an expression that extracts the ISO 8601 timestamp at a JSON path in ``record``, converted to UTC."""
    text = f"(record ->> '{path}')"
    pattern = r"\d{4}-\d\d-\d\dT([01]\d|2[0-3]):\d\d:\d\d(\.\d+)?(Z|[+-]\d\d:\d\d)?"
    timestamp_tz = f"try_cast(if(regexp_matches({text}, 'T.*[Z+-]'), {text}, {text} || 'Z') AS TIMESTAMPTZ)"
    return f"CASE WHEN regexp_full_match({text}, '{pattern}') THEN timezone('UTC', {timestamp_tz}) END"


def tag_records_sql(messages: str) -> str:
    """Extend ``explode_records_sql`` with the parsed fields of a tag record."""
    return f"""(
        SELECT *, {extract_timestamp("$.Value.SourceTimestamp")} AS source_timestamp, {extract_text("$.NodeId")} AS node_id,
            {extract_text("$.ApplicationUri")} AS application_uri, {extract_text("$.DisplayName")} AS display_name,
            {extract_number("$.Value.Value")} AS tag_value
        FROM {explode_records_sql(messages)})"""


def sensor_records_sql(messages: str) -> str:
    """Extend ``explode_records_sql`` with the parsed fields of a sensor record."""
    return f"""(
        SELECT *, {extract_timestamp("$.timeCreated")} AS time_created,
            {extract_number("$.machine.temperature")} AS machine_temperature,
            {extract_number("$.machine.pressure")} AS machine_pressure,
            {extract_number("$.ambient.temperature")} AS ambient_temperature,
            {extract_number("$.ambient.humidity")} AS ambient_humidity
        FROM {explode_records_sql(messages)})"""


def pivot(unit: str) -> str:
    """Build a subquery with ``reading_count`` and each tracked tag's latest value per device and time ``bucket``."""
    latest_value = "last(tag_value ORDER BY source_timestamp, seq) FILTER (tag = '{tag}') AS {column}"
    return f"""(
        SELECT device, date_trunc('{unit}', source_timestamp) AS bucket, count(*) AS reading_count, {render_per_tag(latest_value)}
        FROM {VALID_READINGS} GROUP BY ALL)"""


def prediction(model_alias: str) -> str:
    """Build an expression that scores the feature columns in scope using the ``LINEAR_MODELS`` row ``model_alias``."""
    terms = render_per_tag(
        """CASE WHEN NOT list_contains(MODEL.features, '{column}') THEN 0 WHEN isfinite({column}) THEN
            MODEL.weights[list_position(MODEL.features, '{column}')]
            * ({column} - MODEL.medians[list_position(MODEL.features, '{column}')])
            / MODEL.scales[list_position(MODEL.features, '{column}')] END""",
        " + ",
    )
    return f"CASE WHEN MODEL.usable THEN MODEL.intercept + {terms} END".replace(
        "MODEL", model_alias
    )


FEATURES = ", ".join(TAG_FEATURES)
MEASURES = (
    "machine_temperature, machine_pressure, ambient_temperature, ambient_humidity"
)
DISTINCT_TAG_MESSAGES = "(SELECT DISTINCT * FROM tag_messages)"
DISTINCT_SENSOR_MESSAGES = "(SELECT DISTINCT * FROM sensor_messages)"
DELIVERIES = "(SELECT 'tag' AS feed, * FROM tag_messages UNION ALL SELECT 'sensor', * FROM sensor_messages)"
DISTINCT_MESSAGES = f"(SELECT DISTINCT * FROM {DELIVERIES})"
ROUTED_DELIVERIES = f"""(
    SELECT * FROM {DELIVERIES} LEFT JOIN hub_routes
        ON if(ends_with(origin_pattern, '*'), starts_with(origin, origin_pattern[:-2]), origin = origin_pattern))"""

READINGS = """(
    SELECT *, lower(rtrim(application_uri, ' ')) AS device, lower(rtrim(node_id, ' ')) AS node,
        lower(rtrim(display_name, ' ')) AS tag
    FROM tag_readings)"""
VALID_READINGS = f"(SELECT * FROM {READINGS} WHERE device IS NOT NULL AND source_timestamp IS NOT NULL)"
WIDE_ROWS = "(SELECT *, lower(rtrim(application_uri, ' ')) AS device FROM tag_features)"

_PREVIOUS_VALUE = "last(p.tag_value ORDER BY p.source_timestamp, p.seq) FILTER (p.tag = '{tag}') AS {column}"
SNAPSHOTS = f"""(
    SELECT r.seq, r.source_timestamp, r.node_id, r.application_uri, r.device, {render_per_tag(_PREVIOUS_VALUE)}
    FROM {READINGS} r LEFT JOIN {READINGS} p
        ON p.device = r.device
        AND p.source_timestamp BETWEEN r.source_timestamp - INTERVAL 180 SECOND AND r.source_timestamp
        AND (p.source_timestamp, p.seq) < (r.source_timestamp, r.seq)
    GROUP BY ALL)"""

LINEAR_MODELS = f"""(
    SELECT *, row_number() OVER (PARTITION BY device ORDER BY model_id DESC) AS recency, coalesce(
        intercept IS NOT NULL AND NOT list_contains(scales, 0)
        AND list_has_all([{render_per_tag("'{column}'")}], features)
        AND list_distinct([len(features), len(medians), len(scales), len(weights)]) = [list_count(features)]
        AND list_count(medians || scales || weights) = 3 * len(features), false) AS usable
    FROM (
        SELECT id AS model_id, lower(rtrim(application_uri, ' ')) AS device, unnest(try(from_json(decode(model_data),
            '{{"features": ["VARCHAR"], "medians": ["DOUBLE"], "scales": ["DOUBLE"], "weights": ["DOUBLE"],
              "intercept": "DOUBLE"}}')))
        FROM device_models WHERE model_format = 'linear' AND application_uri IS NOT NULL))"""
LATEST_LINEAR_MODELS = f"(SELECT * FROM {LINEAR_MODELS} WHERE recency = 1)"

LABELLED_SCORES = f"""(
    SELECT id, device, source_timestamp, model_id, medv, {prediction("m")} AS score
    FROM {WIDE_ROWS} JOIN tag_labels USING (id) JOIN {LATEST_LINEAR_MODELS} m USING (device)
    WHERE isfinite(medv) AND score IS NOT NULL)"""
ERROR_METRICS = """count(*) AS scored_rows, avg((medv - score) ** 2) AS mse,
    CASE WHEN count(DISTINCT medv) > 1 THEN 1 - avg((medv - score) ** 2) / var_pop(medv) END AS r2"""
