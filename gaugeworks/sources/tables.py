"""Typed tables stored as plain directories of Parquet or JSON Lines files, readable by any other tool."""

from collections.abc import Collection
from typing import NamedTuple
from urllib.parse import unquote

from pyspark.sql import DataFrame, DataFrameWriter, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from gaugeworks import filesystem
from gaugeworks.functions import named, quoted
from gaugeworks.sources.dataset import create_local_df

# Spark's JSON writer would otherwise truncate timestamps to milliseconds.
FORMAT_OPTIONS = {
    "parquet": {},
    "json": {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"},
}

# Name prefixes of the files and subdirectories that Spark and this module create in a table directory.
_MANAGED_PREFIXES = (
    "part-",
    "part=",
    "_SUCCESS",
    "_temporary",
    "_loads",
    ".spark-staging",
)


def by_day(timestamp_col: str) -> str:
    """Return a daily partition expression."""
    return f"string(date({timestamp_col}))"


def partition_by_hour(timestamp_col: str) -> str:
    """Return an hourly partition expression, for tables whose daily partitions are too large to rewrite."""
    return f"replace(substring(string({timestamp_col}), 1, 13), ' ', 'T')"


def partition_by_hash(key: str, num_buckets: int) -> str:
    """Return a hash partition expression with a fixed number of buckets, for tables without a timestamp."""
    return f"string(pmod(hash({key}), {num_buckets:d}))"


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Select the schema's columns in order and cast them to its types. Values that fail to cast become null."""
    actual_types = dict(df.dtypes)
    fields_to_cast = [
        field
        for field in schema
        if actual_types.get(field.name) != field.dataType.simpleString()
    ]
    if fields_to_cast:
        df = df.withColumns(
            {
                field.name: F.col(quoted(field.name)).try_cast(field.dataType)
                for field in fields_to_cast
            }
        )
    return df.selectExpr(*map(quoted, schema.names))


class Load(NamedTuple):
    """Idempotency key for one of the sequential appends made by a writer, such as a stream.

    Only a writer's latest load can be safely retried.
    """

    writer: str
    number: int = 0

    @classmethod
    def of(cls, load: "str | Load") -> "Load":
        """Coerce ``load`` to a ``Load``. A string is treated as the name of a writer with a single load."""
        return cls(load) if isinstance(load, str) else load


class Table:
    """A directory of data files with a declared schema. Concurrent writers are not supported.

    ``partitioning`` is a SQL expression over the table's columns that gives each row's partition value, such as
    ``by_day("source_timestamp")``. Rows for which it is null are written to the ``none`` partition.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str | StructType,
        partitioning: str | None = None,
        file_format: str = "parquet",
    ):
        self.spark = spark
        self.path = str(path)
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self.partitioning = partitioning and f"coalesce({partitioning}, 'none')"
        self.file_format = file_format
        self.options = FORMAT_OPTIONS[file_format]

    def ensure(self) -> "Table":
        """Create the table if it does not exist, preserving any existing data."""
        if self.partitioning or self.file_format != "parquet":
            filesystem.make_folder(self.spark, self.path)
        elif not filesystem.exists(self.spark, self.path):
            # Write an empty file so that other readers can infer the schema.
            self._empty().write.parquet(self.path, mode="ignore")
        return self

    def register(self, name: str) -> "Table":
        """Create the table if it does not exist and register it in the session catalog as ``name``."""
        self.ensure()
        if self.spark.catalog.tableExists(name):
            self.spark.catalog.refreshTable(name)
        else:
            self.spark.catalog.createTable(
                name,
                self.path,
                self.file_format,
                self.schema,
                recursiveFileLookup="true",
                **self.options,
            )
        return self

    def read(self) -> DataFrame:
        """Read the table's current contents."""
        return self._load([self.path])

    def read_partitions(self, partitions: Collection[str]) -> DataFrame:
        """Read the given partitions without listing files in the others."""
        paths = [self._folder(partition) for partition in partitions]
        return self._load(
            [path for path in paths if filesystem.exists(self.spark, path)]
        )

    def read_files(self, relative_paths: Collection[str]) -> DataFrame:
        """Read the files at the given paths, relative to the table root."""
        return self._load(
            [f"{self.path}/{relative_path}" for relative_path in relative_paths]
        )

    def read_stream(self, **options: str) -> DataFrame:
        """Stream existing and newly appended rows. Options such as ``maxBytesPerTrigger`` control the batch size."""
        options = {
            "recursiveFileLookup": bool(self.partitioning),
            **self.options,
            **options,
        }
        return self.spark.readStream.load(
            self.path, self.file_format, self.schema, **options
        )

    def partitions(self) -> list[str]:
        """List the table's existing partition values in sorted order."""
        names = filesystem.list_names(self.spark, self.path)
        return sorted(
            unquote(name.removeprefix("part="))
            for name in names
            if name.startswith("part=")
        )

    def file_sizes(self, partition: str) -> dict[str, int]:
        """Return the size in bytes of each data file in a partition, keyed by path relative to the table root."""
        partition_dir = self._folder(partition)
        sizes = filesystem.get_data_file_sizes(self.spark, partition_dir)
        return {
            f"{partition_dir.rpartition('/')[2]}/{name}": size
            for name, size in sizes.items()
        }

    def highest(self, column: str) -> int:
        """Return the maximum of an integer column, or 0 if it has no non-null values."""
        return self.read().selectExpr(f"coalesce(max({quoted(column)}), 0)").first()[0]

    def version(self) -> object:
        """Return a version token that changes whenever the table's data changes."""
        return set(self.read().inputFiles())

    def partitions_of(self, df: DataFrame) -> list[str]:
        """Return the distinct partition values of ``df`` in sorted order."""
        return sorted(
            row.part
            for row in df.select(*self._partition_column()).distinct().collect()
        )

    def append(self, df: DataFrame) -> "Table":
        """Append ``df`` without modifying existing files."""
        self._writer(df).mode("append").save(self.path)
        return self

    def append_once(self, df: DataFrame, load: str | Load) -> "Table":
        """Append ``df`` idempotently. Retrying a completed or interrupted ``load`` creates no duplicates.

        Files are fully written to a hidden staging directory and then moved into the table, so readers never see
        a file that is later rolled back. All loads from the same writer share that staging directory.
        """
        writer_id, load_number = Load.of(load)
        staging_dir = f"{self.path}/_loads/{writer_id}"
        if not filesystem.exists(self.spark, f"{staging_dir}/_complete-{load_number}"):
            self._writer(df).mode("overwrite").option(
                "partitionOverwriteMode", "static"
            ).save(staging_dir)
            filesystem.touch(self.spark, f"{staging_dir}/_complete-{load_number}")
        filesystem.move_data_files(self.spark, staging_dir, self.path)
        return self

    def replace(self, df: DataFrame) -> "Table":
        """Overwrite the whole table with ``df``. Raise ``FileExistsError`` if the path contains unmanaged entries."""
        names = filesystem.list_names(self.spark, self.path)
        unmanaged_names = [
            name for name in names if not name.startswith(_MANAGED_PREFIXES)
        ]
        if unmanaged_names:
            raise FileExistsError(
                f"{self.path} is not a table folder: it holds {unmanaged_names[0]}"
            )
        self._writer(df).mode("overwrite").option(
            "partitionOverwriteMode", "static"
        ).save(self.path)
        return self

    def replace_partitions(self, df: DataFrame, partitions: Collection[str]) -> "Table":
        """Overwrite the partitions present in ``df`` and truncate the rest of ``partitions``. Others are unchanged."""
        observation = Observation()
        observed_df = df.observe(
            observation,
            *named(partitions=f"collect_set({self._required_partitioning()})"),
        )
        self._writer(observed_df).mode("overwrite").option(
            "partitionOverwriteMode", "dynamic"
        ).save(self.path)
        for partition in set(partitions) - set(observation.get["partitions"]):
            self._empty().write.save(
                self._folder(partition), self.file_format, "overwrite"
            )
        return self

    def _required_partitioning(self) -> str:
        if not self.partitioning:
            raise ValueError(f"the table at {self.path} has no partitioning")
        return self.partitioning

    def _partition_column(self) -> list:
        return named(part=self._required_partitioning())

    def _folder(self, partition: str) -> str:
        escaped = self.spark._jvm.org.apache.spark.sql.catalyst.catalog.ExternalCatalogUtils.escapePathName(
            partition
        )
        return f"{self.path}/part={escaped}"

    def _empty(self) -> DataFrame:
        return create_local_df(self.spark, [], self.schema)

    def _load(self, paths: list[str]) -> DataFrame:
        if not paths:
            return self._empty()
        recursive = bool(self.partitioning)
        return self.spark.read.load(
            paths,
            self.file_format,
            self.schema,
            recursiveFileLookup=recursive,
            **self.options,
        )

    def _writer(self, df: DataFrame) -> DataFrameWriter:
        df = conform_to_schema(df, self.schema)
        if self.partitioning:
            writer = df.select("*", *self._partition_column()).write.partitionBy("part")
        else:
            writer = df.write
        return writer.format(self.file_format).options(**self.options)
