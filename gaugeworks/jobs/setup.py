"""Jobs that create the telemetry database and log the schema versions installed by gateways."""

from pyspark.sql import DataFrame, SparkSession

from gaugeworks import schemas
from gaugeworks.functions import literal, name_key, named, newest, quoted
from gaugeworks.operators.loading import find_new_rows
from gaugeworks.sources.tables import Table
from gaugeworks.workspace import stage

TABLES = {
    "sensor_readings": schemas.SENSOR_ROWS_SCHEMA,
    "wide_rows": schemas.ingested_wide_rows_schema(),
    "models": schemas.DEVICE_MODELS_SCHEMA,
    "version_log": schemas.VERSION_LOG_SCHEMA,
}


def ensure_database(
    spark: SparkSession, location: str, database: str
) -> dict[str, Table]:
    """Create the catalog database and its tables, each in a subfolder of ``location``, preserving existing rows."""
    spark.sql(
        f"CREATE DATABASE IF NOT EXISTS {quoted(database)} LOCATION {literal(str(location))}"
    )
    return {
        name: Table(spark, f"{location}/{name}", schema).register(
            f"{quoted(database)}.{name}"
        )
        for name, schema in TABLES.items()
    }


def log_versions(log_table: Table, runs_df: DataFrame) -> DataFrame:
    """Append the earliest run of each (gateway, version) pair not yet logged, and return the appended rows."""
    version_key = named(version=name_key("schema_version"))
    incoming_df = runs_df.filter("schema_version IS NOT NULL").withColumnRenamed(
        "started_at", "applied_on"
    )
    keys = ["gateway_id", "version"]
    order_by = ["applied_on", "schema_version"]
    new_df = find_new_rows(
        incoming_df.select("*", *version_key),
        log_table.read().select("*", *version_key),
        keys,
        order_by,
    )
    new_df = stage(new_df.select(*log_table.schema.names))
    log_table.append(new_df)
    return new_df


def current_versions(log_df: DataFrame) -> DataFrame:
    """Return each gateway's most recently applied version (not necessarily the highest) and ``log_rows`` count."""
    return (
        log_df.groupBy("gateway_id")
        .agg(
            *named(latest=newest(["applied_on", "schema_version"]), log_rows="count(*)")
        )
        .select("gateway_id", "latest.schema_version", "latest.applied_on", "log_rows")
    )


def run_setup(
    runs_df: DataFrame, location: str, database: str = "telemetry"
) -> DataFrame:
    """Create the database if needed, log new versions from ``runs_df``, and report each gateway's current version."""
    spark = runs_df.sparkSession
    log_table = ensure_database(spark, location, database)["version_log"]
    added_counts_df = (
        log_versions(log_table, runs_df)
        .groupBy("gateway_id")
        .agg(*named(versions_added="count(*)"))
    )
    spark.catalog.refreshTable(f"{quoted(database)}.version_log")
    return (
        current_versions(log_table.read())
        .join(added_counts_df, "gateway_id", "left")
        .fillna({"versions_added": 0})
        .select(
            "gateway_id", "schema_version", "applied_on", "versions_added", "log_rows"
        )
    )
