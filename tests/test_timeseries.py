"""Tests for lookback, pivot, as-of join and sessionisation on hand-written rows."""

from datetime import datetime, timedelta
from itertools import combinations

import pytest
from hypothesis import strategies as st
from pyspark.errors import PySparkException

from gaugeworks import schemas
from gaugeworks.operators.activity import (
    activity_spans,
    count_inside_gaps,
    merge_spans,
    find_gaps,
)
from gaugeworks.operators.pivot import pivot_by_node
from gaugeworks.session import with_settings
from gaugeworks.sources.dataset import create_local_df
from tests.compare import assert_same_rows


def at(offset_seconds: float | None) -> datetime | None:
    return (
        None
        if offset_seconds is None
        else datetime(2024, 3, 10, 1, 59) + timedelta(seconds=offset_seconds)
    )


def create_readings_df(spark, rows):
    """Build a readings DataFrame from (device, offset_seconds, tag, value) tuples, using the tag as the node name."""
    readings = [
        (seq, at(offset_seconds), tag, device, tag, value)
        for seq, (device, offset_seconds, tag, value) in enumerate(rows)
    ]
    return create_local_df(spark, readings, schemas.READINGS_SCHEMA)


READING_STRATEGY = st.tuples(
    st.sampled_from(["A", "A", "a ", "B", None]),
    st.sampled_from([0, 0.5, 1, 179, 180, 181, 360, 361, 900]),
    st.sampled_from([*schemas.TRACKED_TAGS, "dipdata", "Other", None]),
    st.none() | st.floats(),
)


def test_pivot_shares_values_across_nodes_and_strict_mode_rejects_duplicates(spark):
    rows = [
        ("A", 0.1, "DipData", 1),
        ("A", 0.999999, "SpikeData", 10),
        ("A", 1, "DipData", 2),
        ("A", 2.5, "B", None),
    ]
    rows += [(None, 0, "DipData", 8), (None, 0, "DipData", 9), ("A", 2.6, "B", None)]
    expected = [
        (at(0), "a", "dipdata", 1.0, 10.0, None),
        (at(0), "a", "spikedata", 1.0, 10.0, None),
        (at(1), "a", "dipdata", 2.0, None, None),
        (at(2), "a", "b", None, None, None),
        (at(0), None, "dipdata", None, None, None),
    ]
    assert_same_rows(
        pivot_by_node(create_readings_df(spark, rows), strict=True), expected
    )

    duplicate_tag_df = create_readings_df(spark, [("A", 1.4, "DipData", 3), *rows])
    assert pivot_by_node(duplicate_tag_df).filter("dip_data = 3").count() == 1
    with pytest.raises(PySparkException, match="DipData occurs more than once on a"):
        pivot_by_node(duplicate_tag_df, strict=True).count()


def test_interval_equal_to_threshold_is_not_a_gap(spark):
    events_df = create_local_df(
        spark,
        [("a", at(s)) for s in (0, 180, 180, 360.000001, 400)],
        "k string, t timestamp_ntz",
    )
    sessions_df = merge_spans(activity_spans(events_df, ["k"], "t", 180), ["k"], 180)
    assert_same_rows(
        sessions_df, [("a", at(0), at(180), 3), ("a", at(360.000001), at(400), 2)]
    )

    all_events_df = create_local_df(
        spark, [("a", at(200)), ("a", at(200)), ("b", at(200))], events_df.schema
    ).union(events_df)
    gaps_df = count_inside_gaps(
        find_gaps(events_df, ["k"], "t", 180), all_events_df, ["k"], "t", "inside"
    )
    assert_same_rows(gaps_df, [("a", at(180), at(360.000001), 2)])


@pytest.mark.parametrize(
    "threshold", ["64m", "-1"], ids=["gap ends broadcast", "rows shuffled"]
)
def test_count_inside_gaps_is_exact_at_gap_and_bucket_boundaries(spark, threshold):
    # Time buckets start at offsets of 60 and 960 seconds.
    timestamps = [
        at(s)
        for s in (0, 0.000001, 59.999999, 60, 60.000001, 500, 959.999999, 960, 5000)
    ]
    events = [
        (key, timestamp)
        for key in ("a", "a", "", None)
        for timestamp in (*timestamps, None)
    ]
    gaps = [
        (key, *bounds)
        for key in ("a", "", "silent")
        for bounds in combinations(timestamps, 2)
    ]
    expected = [
        (k, start, end, sum(start < t < end for key, t in events if key == k and t))
        for k, start, end in gaps
    ]
    events = create_local_df(spark, events, "k string, t timestamp_ntz")
    gaps = create_local_df(
        spark, gaps, "k string, gap_start timestamp_ntz, gap_end timestamp_ntz"
    )
    with with_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": threshold}):
        assert_same_rows(
            count_inside_gaps(gaps, events, ["k"], "t", "inside"), expected
        )
        assert_same_rows(
            count_inside_gaps(gaps.limit(0), events, ["k"], "t", "inside"), []
        )
