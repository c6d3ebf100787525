"""Resample tags that publish at different rates onto a regular time grid."""

from collections.abc import Mapping

from pyspark.sql import DataFrame

from gaugeworks.functions import (
    floor_time,
    named,
    newest,
    quoted,
    seconds,
    seconds_between,
)
from gaugeworks.operators.readings import READING_ORDER, is_tag, filter_valid_readings
from gaugeworks.schemas import LOOKBACK_SECONDS, TRACKED_TAGS

_HORIZONS_PER_BLOCK = 40


def resample_tags(
    readings: DataFrame,
    tags: Mapping[str, str] = TRACKED_TAGS,
    step_seconds: int = 5,
    horizon_seconds: int = LOOKBACK_SECONDS,
) -> DataFrame:
    """Return one row per device and ``grid_time`` up to ``horizon_seconds`` after a reading, with one column per tag.

    Each tag's latest value, even if null, is forward-filled up to the horizon without interpolation. Readings are
    pre-aggregated to one row per grid time before the shuffle. Each window partition sorts one time block for one
    device, plus the preceding horizon.
    """
    if step_seconds < 1 or horizon_seconds < 0:
        raise ValueError(
            "the step must be positive and the horizon must not be negative"
        )
    step = seconds(step_seconds)
    horizon = seconds(horizon_seconds)
    block_seconds = (
        _HORIZONS_PER_BLOCK * (horizon_seconds // step_seconds + 1) * step_seconds
    )
    columns = list(tags.values())

    slot = f"{floor_time('source_timestamp - INTERVAL 1 MICROSECOND', step_seconds)} + {step}"
    latest_values = {
        column: newest(READING_ORDER, "tag_value", where=is_tag(tag))
        for tag, column in tags.items()
    }
    slots = (
        filter_valid_readings(readings)
        .filter(is_tag(tags))
        .groupBy("device", *named(_slot=slot))
    )
    slots = slots.agg(
        *named(**latest_values, _expiry=f"max(source_timestamp) + {horizon}")
    )

    blocks = f"array_distinct(array({floor_time('_slot', block_seconds)}, {floor_time('_expiry', block_seconds)}))"
    window = "OVER (PARTITION BY _block, device ORDER BY _slot)"
    start = "greatest(_slot, _block)"
    end = f"least(_expiry, lead(_slot) {window} - {step}, _block + {seconds(block_seconds - step_seconds)})"
    filled_df = slots.selectExpr("*", f"explode({blocks}) AS _block").select(
        "device",
        *named(
            **{column: f"max({quoted(column)}) {window}" for column in columns},
            _first=start,
            _end=end,
        ),
    )
    value_exprs = {
        column: f"if(grid_time <= {quoted(column)}.source_timestamp + {horizon}, {quoted(column)}.tag_value, NULL)"
        for column in columns
    }
    return (
        filled_df.filter("_first <= _end")
        .selectExpr(
            "*",
            f"explode(sequence(0, {seconds_between('_first', '_end')} div {step_seconds:d})) AS _steps",
        )
        .select("*", *named(grid_time=f"_first + _steps * {step}"))
        .select("device", "grid_time", *named(**value_exprs))
    )
