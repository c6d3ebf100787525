"""Tables in a SQL database, written and read in parallel over JDBC."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, DataFrameWriter, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType, IntegralType, StructType

from gaugeworks.functions import finite_or_null, quoted
from gaugeworks.sources.dataset import create_local_df
from gaugeworks.sources.tables import Load, Table, conform_to_schema
from gaugeworks.workspace import scratch_scope, stage

URL_SETTING = "spark.gaugeworks.jdbc.url"

_MAX_LOAD_ATTEMPTS = 3


@dataclass(frozen=True)
class Database:
    """A JDBC database client. ``properties``, such as user and password, are passed through unchanged.

    ``connections`` is the maximum number of tasks that access the database concurrently.
    """

    url: str = field(repr=False)
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)
    connections: int = 8

    @classmethod
    def of_session(cls, spark: SparkSession) -> "Database":
        """Return the database configured by ``spark.gaugeworks.jdbc.url``.

        If unset, a local session falls back to an embedded database that is visible only to its own process.
        """
        url = spark.conf.get(URL_SETTING, None)
        if not url and spark.sparkContext.master.split("[")[0] != "local":
            raise RuntimeError(
                f"set {URL_SETTING} to a database that every executor can reach"
            )
        return cls(url or "jdbc:derby:memory:gaugeworks;create=true")

    def replace_table(self, df: DataFrame, table: str) -> None:
        """Drop and recreate the table with the DataFrame's schema, then load its rows.

        A task that fails just after committing writes duplicates when retried. A row count check detects this and
        restarts the load.
        """
        expected_count = df.count()
        for _ in range(_MAX_LOAD_ATTEMPTS):
            self._writer(df).jdbc(self.url, table, "overwrite", dict(self.properties))
            if (
                self.first(df.sparkSession, f"SELECT COUNT(*) AS stored FROM {table}")[
                    0
                ]
                == expected_count
            ):
                return
        raise RuntimeError(
            f"the table {table} does not hold the {expected_count} rows that were loaded"
        )

    def append(
        self, df: DataFrame, table: str, column_types: str | None = None
    ) -> None:
        """Append rows to the table. A missing table is created, using ``column_types`` if given."""
        writer = self._writer(df)
        if column_types:
            writer = writer.option("createTableColumnTypes", column_types)
        writer.jdbc(self.url, table, "append", dict(self.properties))

    def read_table(
        self, spark: SparkSession, table: str, partition_column: str | None = None
    ) -> DataFrame:
        """Read the table with predicate pushdown, range-partitioned on the integer ``partition_column`` if given."""
        properties = {
            "preferTimestampNTZ": "true",
            "fetchsize": "10000",
            **self.properties,
        }
        if partition_column is None:
            return spark.read.jdbc(self.url, table, properties=properties)
        bounds = self.extremes(spark, table, partition_column)
        return spark.read.jdbc(
            self.url,
            table,
            partition_column,
            *bounds,
            self.connections,
            properties=properties,
        )

    def extremes(self, spark: SparkSession, table: str, column: str) -> list[int]:
        """Return the minimum and maximum of an integer column, or zeros if it has no values.

        The aggregation runs in the database because Spark would fetch the whole column.
        """
        column = self.identifier(spark, column)
        bounds = self.first(
            spark,
            f"SELECT MIN({column}) AS lowest, MAX({column}) AS highest FROM {table}",
        )
        return [int(bound or 0) for bound in bounds]

    def first(self, spark: SparkSession, query: str) -> Row:
        """Run a query in the database and return its first row."""
        return spark.read.jdbc(
            self.url, f"({query}) answer", properties=dict(self.properties)
        ).first()

    def identifier(self, spark: SparkSession, name: str) -> str:
        """Quote a column name for this database's SQL dialect."""
        return self._dialect(spark).quoteIdentifier(name)

    def execute(self, spark: SparkSession, *statements: str) -> None:
        """Run statements in one transaction."""
        with self._connection(spark) as connection:
            jdbc_statement = connection.createStatement()
            for statement in statements:
                jdbc_statement.executeUpdate(statement)
            connection.commit()

    @contextmanager
    def _connection(self, spark: SparkSession) -> Iterator:
        scala_properties = spark._jvm.PythonUtils.toScalaMap(dict(self.properties))
        options = (
            spark._jvm.org.apache.spark.sql.execution.datasources.jdbc.JDBCOptions(
                self.url, "none", scala_properties
            )
        )
        connection = self._dialect(spark).createConnectionFactory(options).apply(-1)
        connection.setAutoCommit(False)
        try:
            yield connection
        finally:
            connection.rollback()
            connection.close()

    def _dialect(self, spark: SparkSession):
        return spark._jvm.org.apache.spark.sql.jdbc.JdbcDialects.get(self.url)

    def _writer(self, df: DataFrame) -> DataFrameWriter:
        return nullify_non_finite(df).write.options(
            numPartitions=self.connections, batchsize=10_000
        )


class DatabaseTable:
    """A SQL database table that jobs can use in place of a ``Table``. Concurrent writers are not supported.

    Rows are written in parallel to the staging table ``<name>_incoming``, then inserted into the target in one
    transaction that also records the load in ``<name>_loads``. Loads are therefore atomic for readers.
    """

    def __init__(
        self,
        spark: SparkSession,
        database: Database,
        name: str,
        schema: str | StructType,
    ):
        self.spark = spark
        self.database = database
        self.name = name
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema

    def ensure(self) -> "DatabaseTable":
        """Create the table and its load log if they do not exist, preserving any existing rows."""
        self.database.append(create_local_df(self.spark, [], self.schema), self.name)
        loads_df = create_local_df(self.spark, [], "writer string, number bigint")
        self.database.append(loads_df, f"{self.name}_loads", "writer VARCHAR(200)")
        return self

    def read(self) -> DataFrame:
        """Read the current rows, range-partitioned on the first integer column."""
        partition_column = next(
            (
                column.name
                for column in self.schema
                if isinstance(column.dataType, IntegralType)
            ),
            None,
        )
        return conform_to_schema(
            self.database.read_table(self.spark, self.name, partition_column),
            self.schema,
        )

    def highest(self, column: str) -> int:
        """Return the maximum of an integer column, or 0 if it has no values."""
        return self.database.extremes(self.spark, self.name, column)[1]

    def version(self) -> object:
        """Return a version token that changes when rows are added or removed. Requires an ``id`` column."""
        return self.database.first(
            self.spark, f"SELECT COUNT(*) AS stored FROM {self.name}"
        )[0], self.highest("id")

    def append(self, df: DataFrame) -> "DatabaseTable":
        """Append rows atomically."""
        return self._insert(df)

    def append_once(self, df: DataFrame, load: str | Load) -> "DatabaseTable":
        """Append rows idempotently, keyed by ``load``. Retrying a completed or interrupted load adds no duplicates."""
        writer, load_number = Load.of(load)
        loads_table = f"{self.name}_loads"
        writer = "'" + writer.replace("'", "''") + "'"
        writer_column, number_column = (
            self.database.identifier(self.spark, name) for name in ("writer", "number")
        )
        from_clause = f"FROM {loads_table} WHERE {writer_column} = {writer}"
        if self.database.first(
            self.spark,
            f"SELECT COUNT(*) AS noted {from_clause} AND {number_column} >= {load_number}",
        )[0]:
            return self
        return self._insert(
            df,
            f"DELETE {from_clause}",
            f"INSERT INTO {loads_table} VALUES ({writer}, {load_number})",
        )

    def _insert(self, df: DataFrame, *load_log_statements: str) -> "DatabaseTable":
        staging_table = f"{self.name}_incoming"
        with scratch_scope(self.spark):
            self.database.replace_table(
                stage(conform_to_schema(df, self.schema)), staging_table
            )
        columns = ", ".join(
            self.database.identifier(self.spark, name) for name in self.schema.names
        )
        self.database.execute(
            self.spark,
            f"INSERT INTO {self.name} ({columns}) SELECT * FROM {staging_table}",
            *load_log_statements,
        )
        self.database.execute(self.spark, f"DROP TABLE {staging_table}")
        return self


# A file-based or database table, and its location: a directory path or a (database, table name) pair.
AnyTable = Table | DatabaseTable
TableLocation = str | tuple[Database, str]


def resolve_table(
    spark: SparkSession,
    location: TableLocation,
    schema: str | StructType,
    partitioning: str | None = None,
) -> AnyTable:
    """Return the table at ``location``. ``partitioning`` applies only to file-based tables."""
    if isinstance(location, tuple):
        return DatabaseTable(spark, *location, schema)
    return Table(spark, location, schema, partitioning)


def nullify_non_finite(df: DataFrame) -> DataFrame:
    """Replace NaN and infinity with null, since most databases support neither."""
    float_columns = [
        column.name
        for column in df.schema
        if isinstance(column.dataType, (DoubleType, FloatType))
    ]
    return df.withColumns(
        {name: F.expr(finite_or_null(quoted(name))) for name in float_columns}
    )
