"""Gateway configuration queries: schema versions and subscriptions."""

import uuid

from pyspark.sql import DataFrame, SparkSession

from gaugeworks.functions import named, seconds_between
from gaugeworks.jobs.loading import catalog_subscriptions
from gaugeworks.jobs.setup import run_setup
from gaugeworks.operators.lookup import LookupTable
from gaugeworks.operators.ordered import with_preceding_aggregates
from gaugeworks.operators.quantiles import exact_quantiles
from gaugeworks.operators.readings import filter_valid_readings, with_normalised_keys
from gaugeworks.operators.subscriptions import get_subscribed_nodes
from gaugeworks.plans.stored import job_path, get_or_create_table_copy
from gaugeworks.sources.dataset import read_table
from gaugeworks.sources.files import list_empty_documents, read_documents
from gaugeworks.workspace import stage

_NODE = ["device", "node"]


def schema_setup_job(
    spark: SparkSession, data_dir: str, job_dir: str | None = None
) -> DataFrame:
    """Apply the setup runs to a copy of the version log and report each gateway's current version."""
    location = job_path(spark, job_dir, "database")
    get_or_create_table_copy(spark, data_dir, "version_log", location)
    database = f"telemetry_{uuid.uuid5(uuid.NAMESPACE_URL, location).hex}"
    return run_setup(read_table(spark, data_dir, "setup_runs"), location, database)


def subscription_catalog(
    spark: SparkSession,
    data_dir: str,
    folder: str | None = None,
    job_dir: str | None = None,
) -> DataFrame:
    """List each endpoint's configured nodes, from the stored subscription files or from those in ``folder``."""
    if folder:
        files_df = read_documents(spark, folder).select(
            "*", *named(gateway_id="bigint(NULL)")
        )
    else:
        files_df = read_table(spark, data_dir, "publisher_configs")
    empty_files = list_empty_documents(spark, folder) if folder else None
    nodes_df = catalog_subscriptions(
        files_df, job_path(spark, job_dir, "unreadable_files"), empty_files
    )
    key_cols = "file_path", "endpoint_index", "node_index"
    return nodes_df.select(*key_cols, *nodes_df.drop(*key_cols).columns)


def subscription_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each node as reporting, silent (subscribed but no readings) or unlisted (no subscription)."""
    subscribed_df = get_subscribed_nodes(
        read_table(spark, data_dir, "publisher_configs")
    )
    reading_stats_df = (
        with_normalised_keys(read_table(spark, data_dir, "tag_readings"))
        .filter("application_uri IS NOT NULL AND node_id IS NOT NULL")
        .groupBy(*_NODE)
        .agg(*named(readings="count(*)", last_seen="max(source_timestamp)"))
    )
    status = "CASE WHEN readings IS NULL THEN 'silent' WHEN is_listed THEN 'reporting' ELSE 'unlisted' END"
    return (
        subscribed_df.select(*_NODE, *named(is_listed="true"))
        .join(reading_stats_df, _NODE, "full")
        .select(
            *_NODE,
            *named(status=status, reading_count="coalesce(readings, 0)"),
            "last_seen",
        )
    )


def publishing_interval_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each subscribed node's configured publishing interval with the gaps between its stored readings."""
    intervals_df = get_subscribed_nodes(
        read_table(spark, data_dir, "publisher_configs")
    ).filter("interval_ms IS NOT NULL")
    readings_df = filter_valid_readings(
        read_table(spark, data_dir, "tag_readings").filter("node_id IS NOT NULL")
    )
    gap_ms = f"double({seconds_between('previous', 'source_timestamp')} * 1000)"
    gaps_df = stage(
        with_preceding_aggregates(
            readings_df,
            _NODE,
            ["source_timestamp", "seq"],
            greatest={"previous": "source_timestamp"},
        )
        .filter("source_timestamp > previous")
        .select(*_NODE, "seq", *named(gap_ms=gap_ms))
    )
    return (
        LookupTable(intervals_df, _NODE)
        .join(gaps_df, "inner")
        .groupBy(*_NODE, "interval_ms")
        .agg(
            *named(
                gap_count="count(*)", slow_gaps="count_if(gap_ms > 2D * interval_ms)"
            )
        )
        .join(exact_quantiles(gaps_df, _NODE, "gap_ms", {"median_gap_ms": 0.5}), _NODE)
        .select(*_NODE, "interval_ms", "gap_count", "median_gap_ms", "slow_gaps")
    )
