"""DuckDB reference SQL for the feature table queries."""

from gaugeworks.plans.common_sql import FEATURES, WIDE_ROWS, render_per_tag
from gaugeworks.schemas import HOUSING_FEATURES

_IS_COMPLETE = render_per_tag("isfinite({column})", " AND ")

FEATURE_COMPLETENESS = f"""
    SELECT device, source_timestamp::DATE AS reading_date, count(*) AS row_count,
        count(*) FILTER (isfinite(dip_data) IS NOT TRUE) AS missing_dip,
        count(*) FILTER (isfinite(spike_data) IS NOT TRUE) AS missing_spike,
        count(*) FILTER (isfinite(random_signed_int32) IS NOT TRUE) AS missing_random,
        count(*) FILTER ({_IS_COMPLETE}) AS complete_rows, complete_rows / row_count AS complete_share
    FROM {WIDE_ROWS} GROUP BY device, reading_date"""

DATABASE_TABLE_TRANSFER = f"SELECT * FROM tag_features WHERE {_IS_COMPLETE}"

FEATURE_TARGET_TABLES = f"""
    SELECT row_number() OVER (ORDER BY id) AS row_id, id, {FEATURES}, medv
    FROM tag_features JOIN tag_labels USING (id) WHERE list_count([{FEATURES}, medv]) = 4"""

ROBUST_SCALE_STATS = " UNION ALL ".join(
    f"""SELECT '{feature}' AS feature, count(*) AS value_count, quantile_cont({feature}, 0.25) AS q1,
        quantile_cont({feature}, 0.5) AS median, quantile_cont({feature}, 0.75) AS q3, if(q3 = q1, 1, q3 - q1) AS scale
    FROM housing_tracts WHERE isfinite({feature})"""
    for feature in HOUSING_FEATURES
)

_QUARTILES = "quantile_cont({column}, [0.25, 0.5, 0.75]) FILTER (isfinite({column})) OVER () AS q_{column}"
_SCALED = """CASE WHEN isfinite({column}) THEN
    ({column} - q_{column}[2]) / coalesce(nullif(q_{column}[3] - q_{column}[1], 0), 1) END AS scaled_{column}"""
ROBUST_SCALE_FEATURES = f"""
    SELECT id, application_uri, {render_per_tag(_SCALED)} FROM (SELECT *, {render_per_tag(_QUARTILES)} FROM tag_features)"""
