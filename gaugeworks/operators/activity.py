"""Sessionisation and gap detection for device and tag readings.

Readings are first aggregated into one span per time bucket. Buckets are as wide as the gap threshold, so no gap
can fall entirely within one. The amount of data a task sorts per key therefore depends on the time range covered,
not on the number of readings.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from gaugeworks.functions import floor_time, listed, named, quoted, seconds
from gaugeworks.operators.lookup import LookupTable
from gaugeworks.workspace import stage


def activity_spans(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    gap_seconds: int,
    drop_nulls: bool = False,
) -> DataFrame:
    """Return one span per key and time bucket, with ``session_start``, ``session_end`` and ``reading_count``.

    Rows with a null timestamp form one span per key with null bounds. ``drop_nulls`` excludes them, which is cheaper.
    """
    time_expr = quoted(time_col)
    return (
        df.groupBy(*keys, *named(_block=floor_time(time_expr, gap_seconds, drop_nulls)))
        .agg(
            *named(
                session_start=f"min({time_expr})",
                session_end=f"max({time_expr})",
                reading_count="count(*)",
            )
        )
        .drop("_block")
    )


def merge_spans(
    spans_df: DataFrame, keys: Sequence[str], gap_seconds: int
) -> DataFrame:
    """Merge each key's spans into sessions when they overlap or are at most ``gap_seconds`` apart."""
    new_session_flag = (
        f"if(session_start - _previous_end <= {seconds(gap_seconds)}, 0, 1)"
    )
    return (
        _with_previous_end(spans_df, keys)
        .select(
            "*",
            *named(
                _session=f"sum({new_session_flag}) OVER ({_build_window_spec(keys)})"
            ),
        )
        .groupBy(*keys, "_session")
        .agg(
            *named(
                session_start="min(session_start)",
                session_end="max(session_end)",
                reading_count="sum(reading_count)",
            )
        )
        .drop("_session")
    )


def find_gaps(
    df: DataFrame, keys: Sequence[str], time_col: str, gap_seconds: int
) -> DataFrame:
    """Return ``gap_start`` and ``gap_end`` where a key's consecutive timestamps are over ``gap_seconds`` apart."""
    return (
        _with_previous_end(
            activity_spans(df, keys, time_col, gap_seconds, drop_nulls=True), keys
        )
        .filter(f"session_start - _previous_end > {seconds(gap_seconds)}")
        .select(*keys, *named(gap_start="_previous_end", gap_end="session_start"))
    )


def count_inside_gaps(
    gaps_df: DataFrame,
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    output_col: str,
    bucket_seconds: int = 900,
) -> DataFrame:
    """For each distinct gap, count the rows of ``df`` that match its keys and fall strictly inside it.

    The result is the difference between running counts at the gap's boundaries, which avoids a range join.
    Rows in the same time bucket with no boundary between them are pre-aggregated before the shuffle.
    """
    time_expr = quoted(time_col)
    # Shift the exclusive start by one microsecond so that both boundaries count rows strictly before a timestamp.
    boundaries_expr = "stack(2, gap_start + INTERVAL '0.000001' SECOND, 1, gap_end, -1) AS (_time, _side)"
    boundaries_df = stage(gaps_df).selectExpr(
        *keys, "struct(*) AS _gap", boundaries_expr
    )
    grouped_boundaries = boundaries_df.groupBy(
        *keys, *named(_block=floor_time("_time", bucket_seconds))
    )
    bucket_boundaries_df = grouped_boundaries.agg(*named(_marks="collect_set(_time)"))
    last_boundary_expr = (
        f"coalesce(array_max(filter(_marks, mark -> mark <= {time_expr})), _block)"
    )
    # Put the timestamp first so that repetitive columns are adjacent, which improves shuffle compression.
    other_cols = (quoted(column) for column in df.drop(time_col).columns)
    counts_df = (
        LookupTable(bucket_boundaries_df, [*keys, "_block"])
        .join(
            df.select(
                time_expr,
                *named(_block=floor_time(time_expr, bucket_seconds, drop_nulls=True)),
                *other_cols,
            )
        )
        .select(*keys, *named(_time=last_boundary_expr))
        .groupBy("_time", *keys)
        .agg(*named(_rows="count(*)"))
    )
    running_count = f"coalesce(sum(_rows) OVER (PARTITION BY {listed(keys)} ORDER BY _time, _side NULLS LAST), 0)"
    return (
        counts_df.unionByName(boundaries_df, allowMissingColumns=True)
        .select("_gap", "_side", *named(_before=running_count))
        .filter("_gap IS NOT NULL")
        .groupBy("_gap")
        .agg(*named(**{output_col: "sum(-_side * _before)"}))
        .select("_gap.*", output_col)
    )


def _with_previous_end(spans_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    preceding_window = (
        f"{_build_window_spec(keys)} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    )
    return spans_df.select(
        "*", *named(_previous_end=f"max(session_end) OVER ({preceding_window})")
    )


def _build_window_spec(keys: Sequence[str]) -> str:
    return f"PARTITION BY {listed(keys)} ORDER BY session_start"
