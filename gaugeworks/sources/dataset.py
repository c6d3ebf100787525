"""Batch and streaming readers for the tables in a data directory, using their declared schemas."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from gaugeworks import filesystem, schemas
from gaugeworks.functions import literal, named
from gaugeworks.session import allow_duplicate_json_keys, get_batch_options


def read_table(
    spark: SparkSession, data_dir: str, table_name: str, spread: bool = False
) -> DataFrame:
    """Read a table from a data directory. ``<table_name>.parquet`` may be a file or a directory of files.

    Set ``spread`` before expensive per-row work, such as parsing JSON. A table with so few partitions that many cores
    would be idle is then repartitioned across all cores; large tables are never shuffled for this.
    """
    allow_duplicate_json_keys(spark)
    df = spark.read.schema(schemas.TABLE_SCHEMAS[table_name]).parquet(
        f"{data_dir}/{table_name}.parquet"
    )
    return _repartition_by_id(df) if spread and _is_underpartitioned(df) else df


def stream_table(
    spark: SparkSession,
    data_dir: str,
    table_name: str,
    spread: bool = False,
    batch_bytes: int | None = None,
) -> DataFrame:
    """Read a table like ``read_table``, but as a stream that also picks up files added later.

    A backlog is processed in arrival order, in micro-batches of whole files totalling up to ``batch_bytes``.
    """
    allow_duplicate_json_keys(spark)
    path = f"{data_dir}/{table_name}.parquet"
    if filesystem.is_file(spark, path):
        # File streams require a directory or glob pattern, so use a glob that matches only this file.
        path = f"{data_dir}/{{{table_name}.parquet}}"
    df = (
        spark.readStream.schema(schemas.TABLE_SCHEMAS[table_name])
        .options(**get_batch_options(spark, batch_bytes))
        .parquet(path)
    )
    return (
        _repartition_by_id(df)
        if spread and _is_underpartitioned(read_table(spark, data_dir, table_name))
        else df
    )


def union_feeds(feeds: Mapping[str, DataFrame]) -> DataFrame:
    """Union feeds by column name, keeping duplicates and adding a leading ``feed`` column.

    Columns missing from a feed are filled with null. Supports batch and streaming DataFrames.
    """
    feed_dfs = (
        df.select(*named(feed=literal(feed_name)), "*")
        for feed_name, df in feeds.items()
    )
    return reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), feed_dfs
    )


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str | StructType
) -> DataFrame:
    """Create a small DataFrame from tuples, such as fitted parameters, without requiring a Python worker."""
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def _is_underpartitioned(df: DataFrame) -> bool:
    return (
        df.rdd.getNumPartitions()
        <= 0.75 * df.sparkSession.sparkContext.defaultParallelism
    )


def _repartition_by_id(df: DataFrame) -> DataFrame:
    """Hash-partition on the first (ID) column into one partition per core."""
    return df.repartition(
        df.sparkSession.sparkContext.defaultParallelism, df.columns[0]
    )
