"""Helpers for starting streaming jobs and processing micro-batches idempotently."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from gaugeworks import filesystem
from gaugeworks.sources.database import AnyTable
from gaugeworks.sources.dataset import create_local_df
from gaugeworks.sources.tables import FORMAT_OPTIONS, Load
from gaugeworks.workspace import scratch_scope


@dataclass(frozen=True)
class StreamJob:
    """A job's streaming queries and their output tables."""

    queries: Sequence[StreamingQuery]
    outputs: Mapping[str, AnyTable]
    on_stop: Callable[[], None] | None = None

    def wait(self) -> "StreamJob":
        """Block until the job terminates. If one of its queries fails, stop the others and raise its error."""
        try:
            while not all([query.awaitTermination(1) for query in self.queries]):
                pass
        finally:
            self.stop()
        return self

    def catch_up(self) -> "StreamJob":
        """Block until all available data is processed, leaving the job running."""
        for query in self.queries:
            query.processAllAvailable()
        return self

    def stop(self) -> None:
        """Stop the job. It can be resumed by restarting from the same checkpoint."""
        for query in self.queries:
            query.stop()
        if self.on_stop:
            self.on_stop()

    def read(self, output_name: str) -> DataFrame:
        """Read the current contents of the named output table."""
        return self.outputs[output_name].read()


@dataclass(frozen=True)
class MicroBatch:
    """A streaming micro-batch. After a failure, Spark replays the same rows with the same batch number."""

    rows: DataFrame
    number: int
    stream_id: str
    checkpoint: str

    @property
    def load(self) -> Load:
        """The idempotency key for appending this batch to a table: unique per batch and stable across replays."""
        return Load(self.stream_id, self.number)

    def remember(self, state_name: str, compute: Callable[[], DataFrame]) -> DataFrame:
        """Compute and checkpoint state for the next batch. On replay, return the saved state without recomputing."""
        spark = self.rows.sparkSession
        state_dir, marker_path = self._place(state_name, self.number)
        if filesystem.exists(spark, marker_path):
            return spark.read.parquet(state_dir)
        state_df = compute()
        state_df.write.parquet(state_dir, mode="overwrite")
        filesystem.touch(spark, marker_path)
        return spark.read.schema(state_df.schema).parquet(state_dir)

    def recall(self, state_name: str, schema: str | StructType) -> DataFrame:
        """Load the state saved by the previous batch, or return an empty DataFrame for the first batch."""
        spark = self.rows.sparkSession
        if self.number == 0:
            return create_local_df(spark, [], schema)
        state_dir, marker_path = self._place(state_name, self.number - 1)
        if not filesystem.exists(spark, marker_path):
            raise RuntimeError(
                f"the checkpoint lacks the state '{state_name}' of batch {self.number - 1}"
            )
        return spark.read.schema(schema).parquet(state_dir)

    def _place(self, state_name: str, batch_id: int) -> tuple[str, str]:
        # A batch starts only after the previous one commits, so two alternating directories are enough.
        state_dir = f"{self.checkpoint}/carried/{state_name}/{'odd' if batch_id % 2 else 'even'}"
        return state_dir, f"{state_dir}/_batch-{self.stream_id}-{batch_id}"


def start_foreach_batch(
    stream_df: DataFrame,
    process_batch: Callable[[MicroBatch], object],
    checkpoint: str,
    every: str | None = None,
) -> StreamingQuery:
    """Start a query that calls ``process_batch`` on each micro-batch and then cleans up its intermediate tables."""

    def run_batch(batch_df: DataFrame, batch_id: int) -> None:
        spark = batch_df.sparkSession
        stream_id = spark.sparkContext.getLocalProperty("sql.streaming.queryId")
        with scratch_scope(spark):
            process_batch(MicroBatch(batch_df, batch_id, stream_id, str(checkpoint)))

    return _writer(stream_df, checkpoint, every).foreachBatch(run_batch).start()


def start_file_sink(
    stream_df: DataFrame,
    path: str,
    file_format: str,
    checkpoint: str,
    every: str | None = None,
) -> StreamingQuery:
    """Write a stream using Spark's built-in exactly-once file sink. The directory must have no other writers."""
    return _writer(stream_df, checkpoint, every).start(
        str(path), file_format, **FORMAT_OPTIONS.get(file_format, {})
    )


def start_table_sink(
    stream_df: DataFrame, table: AnyTable, checkpoint: str, every: str | None = None
) -> StreamJob:
    """Append a stream exactly once to a file-based or database table that may contain other rows (output ``table``)."""
    table.ensure()
    query = start_foreach_batch(
        stream_df,
        lambda batch: table.append_once(batch.rows, batch.load),
        checkpoint,
        every,
    )
    return StreamJob([query], {"table": table})


def _writer(
    stream_df: DataFrame, checkpoint: str, every: str | None
) -> DataStreamWriter:
    writer = stream_df.writeStream.option("checkpointLocation", str(checkpoint))
    return (
        writer.trigger(processingTime=every)
        if every
        else writer.trigger(availableNow=True)
    )
