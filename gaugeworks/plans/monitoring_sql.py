"""DuckDB SQL equivalents of the model monitoring queries."""

from gaugeworks.plans.common_sql import (
    ERROR_METRICS,
    FEATURES,
    LABELLED_SCORES,
    LINEAR_MODELS,
    LATEST_LINEAR_MODELS,
    WIDE_ROWS,
    prediction,
)

MODEL_ACCURACY = (
    f"SELECT device, model_id, {ERROR_METRICS} FROM {LABELLED_SCORES} GROUP BY ALL"
)

LARGEST_ERRORS = f"""
    SELECT device, (row_number() OVER (PARTITION BY device ORDER BY abs(medv - score) DESC, id))::INT AS error_rank,
        id, medv, score, medv - score AS residual
    FROM {LABELLED_SCORES} QUALIFY error_rank <= 5"""

MODEL_ROLLBACK_CHECK = f"""
    SELECT device, current_id, previous_id, count(*) AS compared_rows, avg(current_miss ** 2) AS current_mse,
        avg(previous_miss ** 2) AS previous_mse, current_mse - previous_mse > 1e-9 * current_mse AS previous_better
    FROM (
        SELECT w.device, c.model_id AS current_id, p.model_id AS previous_id,
            medv - {prediction("c")} AS current_miss, medv - {prediction("p")} AS previous_miss
        FROM {WIDE_ROWS} w JOIN tag_labels USING (id)
        JOIN {LINEAR_MODELS} c ON c.device = w.device AND c.recency = 1
        JOIN {LINEAR_MODELS} p ON p.device = w.device AND p.recency = 2
        WHERE isfinite(medv))
    WHERE current_miss IS NOT NULL AND previous_miss IS NOT NULL GROUP BY device, current_id, previous_id"""

FEATURE_DRIFT = f"""
    SELECT device, reading_date, feature, model_id, value_count, q[2] AS observed_median,
        (q[2] - medians[list_position(features, feature)]) / scales[list_position(features, feature)] AS median_shift,
        (q[3] - q[1]) / scales[list_position(features, feature)] AS spread_ratio
    FROM (
        SELECT device, source_timestamp::DATE AS reading_date, feature, count(*) AS value_count,
            quantile_cont(value, [0.25, 0.5, 0.75]) AS q
        FROM {WIDE_ROWS} UNPIVOT (value FOR feature IN ({FEATURES}))
        WHERE isfinite(value) AND source_timestamp IS NOT NULL GROUP BY ALL)
    JOIN {LATEST_LINEAR_MODELS} USING (device)
    WHERE usable AND list_contains(features, feature)"""
