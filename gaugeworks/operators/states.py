"""Collapse repeated state readings into periods of constant state (gaps and islands)."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from gaugeworks.functions import named, quoted, seconds, seconds_between
from gaugeworks.operators.ordered import with_preceding_aggregates
from gaugeworks.workspace import stage


def compute_state_periods(
    df: DataFrame, keys: Sequence[str], time_col: str, state_col: str, gap_seconds: int
) -> DataFrame:
    """Return ``period_start``, ``period_end``, state, ``reading_count`` and ``duration_seconds`` per key and period.

    The input must have at most one row per key and timestamp. A new period starts on a state change or after a gap
    longer than ``gap_seconds``. A period ends when the next one starts, or at its own last reading if a gap follows.
    Periods are derived from consecutive boundary rows, so no task has to hold all rows of a key or period.
    """
    signals_df = stage(
        df.select(*keys, *named(_time=quoted(time_col), _state=quoted(state_col)))
    )
    lagged_df = with_preceding_aggregates(
        signals_df,
        keys,
        ["_time"],
        {"_last": "struct(_time, _state)"},
        {"_before": "1"},
    )
    is_contiguous = f"coalesce(_time - _last._time <= {seconds(gap_seconds)}, false)"
    starts_df = lagged_df.filter(
        f"NOT {is_contiguous} OR NOT _state <=> _last._state"
    ).select(
        *keys,
        "_time",
        "_state",
        "_before",
        *named(_previous_end=f"if({is_contiguous}, _time, _last._time)"),
    )
    ends_df = signals_df.groupBy(*keys).agg(
        *named(_before="count(*)", _previous_end="max(_time)")
    )
    boundaries_df = stage(starts_df.unionByName(ends_df, allowMissingColumns=True))
    periods_df = with_preceding_aggregates(
        boundaries_df, keys, ["_before"], {"_start": "struct(_before, _time, _state)"}
    )
    return periods_df.filter("_start IS NOT NULL").select(
        *keys,
        *named(
            period_start="_start._time",
            period_end="_previous_end",
            **{state_col: "_start._state"},
        ),
        *named(
            reading_count="_before - _start._before",
            duration_seconds=f"double({seconds_between('_start._time', '_previous_end')})",
        ),
    )
