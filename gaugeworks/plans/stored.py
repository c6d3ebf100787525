"""Helpers that expose a data directory's tables as ``Table`` objects for jobs."""

from pyspark.sql import SparkSession

from gaugeworks.schemas import TABLE_SCHEMAS
from gaugeworks.sources.dataset import read_table
from gaugeworks.sources.tables import Table
from gaugeworks.workspace import new_temp_path


def get_source_table(spark: SparkSession, data_dir: str, table_name: str) -> Table:
    """Return the source table without copying it, for jobs that only read it."""
    return Table(spark, f"{data_dir}/{table_name}.parquet", TABLE_SCHEMAS[table_name])


def job_path(spark: SparkSession, job_dir: str | None, name: str) -> str:
    """Return the output path for ``name``: under ``job_dir`` if given, else a new temp path in the shared directory."""
    return f"{job_dir}/{name}" if job_dir else new_temp_path(spark, name)


def get_or_create_table_copy(
    spark: SparkSession, data_dir: str, table_name: str, job_dir: str | None = None
) -> Table:
    """Return a writable copy of the table in the job directory. An existing copy is left unchanged."""
    table_copy = Table(
        spark, job_path(spark, job_dir, table_name), TABLE_SCHEMAS[table_name]
    )
    return table_copy.append_once(
        read_table(spark, data_dir, table_name), "initial-copy"
    )
