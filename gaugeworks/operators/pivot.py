"""Pivot long-format readings into one column per tag, grouped by time bucket.

Each tag takes its latest reading in the bucket, even if the value is null or NaN. Tags without a reading are null.
Values are not forward-filled, and empty buckets produce no rows.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame

from gaugeworks.functions import floor_time, is_present, literal, named, newest, quoted
from gaugeworks.operators.lookup import LookupTable
from gaugeworks.operators.readings import (
    READING_ORDER,
    is_tag,
    filter_valid_readings,
    with_normalised_keys,
)
from gaugeworks.schemas import TRACKED_TAGS


def summarise_buckets(
    readings: DataFrame, bucket_seconds: int = 1, tags: Mapping[str, str] = TRACKED_TAGS
) -> DataFrame:
    """Return ``reading_count`` and each tag's latest reading (time, seq, value) per bucket and device.

    Partial summaries can be merged by summing the counts and taking the maximum of each tag column.
    """
    latest_exprs = {
        column: newest(READING_ORDER, "tag_value", where=is_tag(tag))
        for tag, column in tags.items()
    }
    return (
        filter_valid_readings(readings)
        .groupBy(
            *named(relative_timestamp=floor_time("source_timestamp", bucket_seconds)),
            "device",
        )
        .agg(*named(reading_count="count(*)", **latest_exprs))
    )


def pivot_by_device(
    readings: DataFrame, bucket_seconds: int = 1, tags: Mapping[str, str] = TRACKED_TAGS
) -> DataFrame:
    """Pivot to one row per device and bucket in a single shuffle, dropping readings with no device or timestamp."""
    value_exprs = {column: f"{quoted(column)}.tag_value" for column in tags.values()}
    return summarise_buckets(readings, bucket_seconds, tags).select(
        "device", "relative_timestamp", *named(**value_exprs)
    )


def bucket_spine(readings: DataFrame, bucket_seconds: int = 1) -> DataFrame:
    """Return the distinct (bucket, device, node) combinations in ``readings``, including those with nulls."""
    bucket = named(relative_timestamp=floor_time("source_timestamp", bucket_seconds))
    return with_normalised_keys(readings).select(*bucket, "device", "node").distinct()


def with_bucket_values(
    df: DataFrame,
    time_col: str,
    readings: DataFrame,
    bucket_seconds: int = 1,
    tags: Mapping[str, str] = TRACKED_TAGS,
) -> DataFrame:
    """Enrich each row with the tag values its device reported in the bucket containing ``time_col``.

    The time range is exactly one bucket, so the lookup is an equi-join on the bucket start.
    """
    pivoted_df = pivot_by_device(
        with_normalised_keys(readings).filter(is_tag(tags)), bucket_seconds, tags
    )
    bucketed_df = with_normalised_keys(df).select(
        "*", *named(_bucket=floor_time(quoted(time_col), bucket_seconds))
    )
    lookup = LookupTable(
        pivoted_df.withColumnRenamed("relative_timestamp", "_bucket"),
        ["_bucket", "device"],
    )
    return lookup.join(bucketed_df).select(*map(quoted, [*df.columns, *tags.values()]))


def pivot_by_node(
    readings: DataFrame,
    bucket_seconds: int = 1,
    tags: Mapping[str, str] = TRACKED_TAGS,
    strict: bool = False,
) -> DataFrame:
    """Pivot to one row per bucket, device and reporting node, with tag values from all of the device's nodes.

    Null grouping keys are kept, but rows with no device or timestamp get null tag values. With ``strict``, the job
    fails if a tag occurs more than once for the same device and bucket.
    """
    has_keys = is_present("device", "relative_timestamp")
    tag_filters = {
        column: f"{is_tag(tag)} AND {has_keys}" for tag, column in tags.items()
    }
    latest_exprs = {
        column: f"{newest(READING_ORDER, 'tag_value', where=predicate)}.tag_value"
        for column, predicate in tag_filters.items()
    }
    duplicate_checks = (
        f"if(count_if({tag_filters[column]}) > 1, {literal(tag)}, NULL)"
        for tag, column in tags.items()
    )
    pivoted_df = (
        with_normalised_keys(readings)
        .select(
            "*",
            *named(relative_timestamp=floor_time("source_timestamp", bucket_seconds)),
        )
        # Rows with no device or timestamp share no values, so group them by node to reduce null-key skew.
        .groupBy(
            "relative_timestamp", "device", *named(_apart=f"if({has_keys}, NULL, node)")
        )
        # The set is bounded by one device's nodes. Wrapping the node in a struct preserves nulls.
        .agg(
            *named(
                **latest_exprs,
                _nodes="collect_set(struct(node))",
                _repeated=f"coalesce({', '.join(duplicate_checks)})",
            )
        )
        .selectExpr(
            "relative_timestamp",
            "device",
            "inline_outer(_nodes)",
            *map(quoted, latest_exprs),
            "_repeated",
        )
    )
    if strict:
        error_message = "concat('tag ', _repeated, ' occurs more than once on ', device, ' at ', relative_timestamp)"
        pivoted_df = pivoted_df.filter(
            f"assert_true(_repeated IS NULL, {error_message}) IS NULL"
        )
    return pivoted_df.drop("_repeated")
