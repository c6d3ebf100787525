"""Jobs that rebuild tables derived from the stored readings."""

from datetime import date, datetime, time, timedelta

from pyspark.sql import DataFrame

from gaugeworks.functions import finite_or_null, floor_time, literal, named, newest
from gaugeworks.operators.lookback import with_previous_tags
from gaugeworks.operators.readings import READING_ORDER, filter_valid_readings
from gaugeworks.schemas import LOOKBACK_SECONDS, TAG_FEATURES, double_columns_ddl
from gaugeworks.sources.tables import Table, by_day

SNAPSHOTS_SCHEMA = f"seq bigint, source_timestamp timestamp_ntz, application_uri string, {double_columns_ddl(*TAG_FEATURES)}"


def backfill_day(
    readings_df: DataFrame,
    path: str,
    day: date,
    horizon_seconds: int = LOOKBACK_SECONDS,
) -> DataFrame:
    """Overwrite one day partition of a wide table and return its stored rows. Other partitions are unchanged.

    Only that day's readings and those in the ``horizon_seconds`` lookback window before midnight are read.
    """
    table = Table(
        readings_df.sparkSession, path, SNAPSHOTS_SCHEMA, by_day("source_timestamp")
    )
    midnight = datetime.combine(day, time())
    start = midnight - timedelta(seconds=horizon_seconds)
    end = midnight + timedelta(days=1)
    df = readings_df.filter(
        f"source_timestamp >= {literal(start)} AND source_timestamp < {literal(end)}"
    )
    wide_df = with_previous_tags(df, horizon_seconds=horizon_seconds).filter(
        f"source_timestamp >= {literal(midnight)}"
    )
    partitions = [midnight.date().isoformat()]
    return table.replace_partitions(wide_df, partitions).read_partitions(partitions)


def rebuild_hourly_rollup(readings_df: DataFrame, path: str) -> Table:
    """Overwrite the table of hourly statistics per device and tag. Value statistics include only finite values."""
    closing_expr = newest(READING_ORDER, "value", where="value IS NOT NULL")
    rollup_df = (
        filter_valid_readings(readings_df.filter("display_name IS NOT NULL"))
        .select(
            "*",
            *named(
                hour_start=floor_time("source_timestamp", 3600),
                value=finite_or_null("tag_value"),
            ),
        )
        .groupBy("hour_start", "device", "tag")
        .agg(
            *named(
                reading_count="count(*)",
                value_count="count(value)",
                min_value="min(value)",
                max_value="max(value)",
                mean_value="avg(value)",
                closing_value=f"{closing_expr}.value",
            )
        )
    )
    rollup_df = rollup_df.select(
        "device", "tag", *rollup_df.drop("device", "tag").columns
    )
    return Table(
        readings_df.sparkSession, path, rollup_df.schema, by_day("hour_start")
    ).replace(rollup_df)
