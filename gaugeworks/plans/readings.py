"""Queries on the stored readings in long format (one tag per row)."""

from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from gaugeworks.functions import (
    add_milliseconds,
    finite_or_null,
    floor_time,
    has_name,
    is_finite,
    is_present,
    listed,
    literal,
    millisecond_part,
    named,
    newest,
    seconds,
    seconds_between,
)
from gaugeworks.jobs.loading import append_pivoted_readings, load_new_readings
from gaugeworks.jobs.maintenance import backfill_day, rebuild_hourly_rollup
from gaugeworks.operators import pivot
from gaugeworks.operators.activity import count_inside_gaps, find_gaps
from gaugeworks.operators.lookback import with_previous_tags
from gaugeworks.operators.lookup import LookupTable
from gaugeworks.operators.ordered import with_preceding_aggregates
from gaugeworks.operators.quantiles import (
    QUARTILES,
    approximate_quantiles,
    exact_quantiles,
)
from gaugeworks.operators.readings import (
    READING_ORDER,
    is_tag,
    filter_valid_readings,
    with_normalised_keys,
)
from gaugeworks.operators.resampling import resample_tags
from gaugeworks.plans.stored import job_path, get_or_create_table_copy
from gaugeworks.schemas import LOOKBACK_SECONDS, TRACKED_TAGS
from gaugeworks.sources.dataset import read_table
from gaugeworks.sources.tables import Table

MAIN_DEVICE = "urn:OpcPlc:mainline-1"


def tag_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each reading with its device's previous value of every tracked tag, within a three-minute lookback."""
    return with_previous_tags(read_table(spark, data_dir, "tag_readings")).drop(
        "display_name", "tag_value"
    )


def tag_pivot_job(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Pivot the readings into tag columns, with one row per second, device and node."""
    return pivot.pivot_by_node(
        read_table(spark, data_dir, "tag_readings"), tags=TRACKED_TAGS, strict=strict
    )


def bucket_spine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the one-second buckets that contain readings, per device and node."""
    return pivot.bucket_spine(read_table(spark, data_dir, "tag_readings"))


def interval_lookup(
    spark: SparkSession, data_dir: str, bucket_seconds: int = 60
) -> DataFrame:
    """Join each untracked tag reading, such as a fault, to its device's tracked values in the same time bucket."""
    readings = read_table(spark, data_dir, "tag_readings")
    untracked_readings = (
        with_normalised_keys(readings)
        .filter(f"NOT {is_tag(TRACKED_TAGS)}")
        .select("seq", "device", "tag", "source_timestamp")
    )
    return pivot.with_bucket_values(
        untracked_readings, "source_timestamp", readings, bucket_seconds
    )


def lookback_horizon_sweep(
    spark: SparkSession,
    data_dir: str,
    horizons: Sequence[int] = (5, 10, 30, 60, 180, 600, 3600),
) -> DataFrame:
    """Count, per device, the readings with a prior reading of every tracked tag within each candidate horizon."""
    readings = filter_valid_readings(read_table(spark, data_dir, "tag_readings"))
    last_seen_exprs = {
        column: f"if({is_tag(tag)}, source_timestamp, NULL)"
        for tag, column in TRACKED_TAGS.items()
    }
    required_lookback_expr = f"if({is_present(*last_seen_exprs)}, source_timestamp - least({listed(last_seen_exprs)}), NULL)"
    coverage_entries = ", ".join(
        f"{horizon:d}, count_if(needed <= {seconds(horizon)})" for horizon in horizons
    )
    return (
        with_preceding_aggregates(
            readings, ["device"], READING_ORDER, greatest=last_seen_exprs
        )
        .select("device", *named(needed=required_lookback_expr))
        .groupBy("device")
        .agg(*named(reading_count="count(*)", covered=f"map({coverage_entries})"))
        .selectExpr(
            "device",
            "explode(covered) AS (horizon_seconds, covered_readings)",
            "reading_count",
        )
    )


def tag_history_lookup(
    spark: SparkSession,
    data_dir: str,
    device: str = MAIN_DEVICE,
    tag: str = "DipData",
    start: datetime = datetime(2024, 3, 5),
    end: datetime = datetime(2024, 3, 6),
) -> DataFrame:
    """Return the readings for one device and tag between ``start`` and ``end``, inclusive."""
    return (
        read_table(spark, data_dir, "tag_readings")
        .filter(f"source_timestamp BETWEEN {literal(start)} AND {literal(end)}")
        .filter(
            f"{has_name('application_uri', device)} AND {has_name('display_name', tag)}"
        )
    )


def reading_time_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each reading's millisecond offset and the bounds of its one-second bucket."""
    time_column = "source_timestamp"
    return (
        read_table(spark, data_dir, "tag_readings")
        .select(
            "seq",
            *named(
                millisecond_part=millisecond_part(time_column),
                bucket_start=floor_time(time_column),
            ),
        )
        .select("*", *named(last_millisecond=add_milliseconds("bucket_start", 999)))
    )


def device_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every device with its reading, node and tag counts and its first/last seen times."""
    # Pre-aggregate per signal so the two distinct counts do not expand every reading into multiple rows.
    signal_stats = (
        with_normalised_keys(read_table(spark, data_dir, "tag_readings"))
        .groupBy("device", "node", "tag")
        .agg(
            *named(
                readings="count(*)",
                first_seen="min(source_timestamp)",
                last_seen="max(source_timestamp)",
            )
        )
    )
    return signal_stats.groupBy("device").agg(
        *named(
            reading_count="sum(readings)",
            node_count="count(DISTINCT node)",
            tag_count="count(DISTINCT tag)",
            first_seen="min(first_seen)",
            last_seen="max(last_seen)",
        )
    )


def latest_tag_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest reading for each device and tag."""
    return (
        filter_valid_readings(
            read_table(spark, data_dir, "tag_readings").filter(
                "display_name IS NOT NULL"
            )
        )
        .groupBy("device", "tag")
        .agg(*named(latest=newest(READING_ORDER, "tag_value")))
        .select(
            "device", "tag", "latest.seq", "latest.source_timestamp", "latest.tag_value"
        )
    )


def pivot_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find one-second buckets with multiple readings for a device and tracked tag, which a strict pivot rejects."""
    return (
        filter_valid_readings(read_table(spark, data_dir, "tag_readings"))
        .filter(is_tag(TRACKED_TAGS))
        .groupBy(
            "device", "tag", *named(relative_timestamp=floor_time("source_timestamp"))
        )
        .agg(
            *named(
                reading_count="count(*)",
                distinct_values=f"count(DISTINCT {finite_or_null('tag_value')})",
                first_seq="min(seq)",
                last_seq="max(seq)",
            )
        )
        .filter("reading_count > 1")
    )


def append_new_readings(
    spark: SparkSession,
    data_dir: str,
    first_ends: datetime = datetime(2024, 3, 6),
    second_starts: datetime = datetime(2024, 3, 5),
    job_dir: str | None = None,
) -> DataFrame:
    """Incrementally load two overlapping extracts of the readings into one deduplicated table."""
    readings = read_table(spark, data_dir, "tag_readings")
    paths = job_path(spark, job_dir, "readings"), job_path(spark, job_dir, "set_aside")
    load_new_readings(
        readings.filter(f"source_timestamp < {literal(first_ends)}"),
        *paths,
        load_number=1,
    )
    second_extract = readings.filter(
        f"source_timestamp >= {literal(second_starts)} OR source_timestamp IS NULL"
    )
    return load_new_readings(second_extract, *paths, load_number=2).read()


def identity_append(
    spark: SparkSession, data_dir: str, job_dir: str | None = None
) -> DataFrame:
    """Append the pivoted readings to a copy of the wide table with new, gapless ids and return the result."""
    wide_table = get_or_create_table_copy(spark, data_dir, "tag_features", job_dir)
    append_pivoted_readings(read_table(spark, data_dir, "tag_readings"), wide_table)
    return wide_table.read()


def snapshot_backfill(
    spark: SparkSession,
    data_dir: str,
    day: date = date(2024, 3, 5),
    job_dir: str | None = None,
) -> DataFrame:
    """Backfill one day of the wide table from that day's readings and the lookback window before midnight."""
    return backfill_day(
        read_table(spark, data_dir, "tag_readings"),
        job_path(spark, job_dir, "snapshots"),
        day,
    )


def tag_hourly_rollup(
    spark: SparkSession, data_dir: str, job_dir: str | None = None
) -> DataFrame:
    """Compute hourly statistics per device and tag for dashboards and long-term storage."""
    return rebuild_hourly_rollup(
        read_table(spark, data_dir, "tag_readings"), job_path(spark, job_dir, "rollup")
    ).read()


def tag_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps in tracked tags that exceed the lookback window and count the device's readings during each gap."""
    readings = filter_valid_readings(read_table(spark, data_dir, "tag_readings"))
    gaps = find_gaps(
        readings.filter(is_tag(TRACKED_TAGS)),
        ["device", "tag"],
        "source_timestamp",
        LOOKBACK_SECONDS,
    )
    reading_times = readings.select("seq", "device", "source_timestamp")
    gaps_with_counts = count_inside_gaps(
        gaps, reading_times, ["device"], "source_timestamp", "other_readings"
    )
    gap_duration = named(
        gap_seconds=f"double({seconds_between('gap_start', 'gap_end')})"
    )
    return gaps_with_counts.select(*gaps.columns, *gap_duration, "other_readings")


def robust_outliers(
    spark: SparkSession, data_dir: str, threshold: float = 3.0
) -> DataFrame:
    """Find DipData and SpikeData readings more than ``threshold`` IQRs from the median for their device and tag."""
    readings = (
        with_normalised_keys(read_table(spark, data_dir, "tag_readings"))
        .filter(
            f"application_uri IS NOT NULL AND {is_finite('tag_value')} AND {is_tag(['DipData', 'SpikeData'])}"
        )
        .select("seq", "device", "tag", "source_timestamp", "tag_value")
    )
    quartiles = exact_quantiles(readings, ["device", "tag"], "tag_value", QUARTILES)
    return (
        LookupTable(quartiles, ["device", "tag"])
        .join(readings, "inner")
        .select(
            *readings.columns,
            *named(scaled_value="(tag_value - median) / if(q3 = q1, 1, q3 - q1)"),
        )
        .filter(f"abs(scaled_value) > {literal(threshold)}")
    )


def approx_tag_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the normal operating range (p05, p50, p95) per device and tag, with at most 1% rank error."""
    readings = with_normalised_keys(read_table(spark, data_dir, "tag_readings")).dropna(
        subset=["device", "tag"]
    )
    percentiles = {"p05": 0.05, "p50": 0.5, "p95": 0.95}
    return approximate_quantiles(
        readings, ["device", "tag"], "tag_value", percentiles, rank_error=0.01
    )


def approx_active_devices(
    spark: SparkSession, data_dir: str, job_dir: str | None = None
) -> DataFrame:
    """Estimate active device counts per hour, per day and overall by merging stored hourly HyperLogLog sketches."""
    # HLL sketches ignore the empty string, which is a valid device name here, so hash names before counting.
    sketches = (
        filter_valid_readings(read_table(spark, data_dir, "tag_readings"))
        .groupBy(*named(hour_start=floor_time("source_timestamp", 3600)))
        .agg(
            *named(
                reading_count="count(*)", devices="hll_sketch_agg(xxhash64(device), 14)"
            )
        )
    )
    stored_sketches = (
        Table(spark, job_path(spark, job_dir, "device_sketches"), sketches.schema)
        .replace(sketches)
        .read()
    )
    grain_expr = "CASE WHEN hour_start IS NOT NULL THEN 'hour' WHEN day_start IS NOT NULL THEN 'day' ELSE 'all' END"
    return (
        stored_sketches.select("*", *named(day_start=floor_time("hour_start", 86_400)))
        .rollup("day_start", "hour_start")
        .agg(
            *named(
                reading_count="sum(reading_count)",
                device_estimate="hll_sketch_estimate(hll_union_agg(devices))",
            )
        )
        .filter("reading_count > 0")
        .select(
            *named(grain=grain_expr, period_start="coalesce(hour_start, day_start)"),
            "reading_count",
            "device_estimate",
        )
    )


def tag_grid_resample(
    spark: SparkSession,
    data_dir: str,
    step_seconds: int = 5,
    horizon_seconds: int = LOOKBACK_SECONDS,
) -> DataFrame:
    """Resample the tracked tags to a regular time grid per device, forward-filling for at most ``horizon_seconds``."""
    return resample_tags(
        read_table(spark, data_dir, "tag_readings"),
        TRACKED_TAGS,
        step_seconds,
        horizon_seconds,
    )
