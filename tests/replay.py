"""Replay synthetic fleet data through a streaming job in multiple deliveries, with restarts and a simulated crash."""

import os
from collections.abc import Callable, Mapping, Sequence
from pathlib import Path
from unittest.mock import patch

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from gaugeworks import schemas
from gaugeworks.streaming.runner import StreamJob
from tests import fleet


class Replay:
    """Streaming test harness that writes input files under ``folder``, one delivery at a time."""

    def __init__(self, spark: SparkSession, folder: Path):
        self.spark = spark
        self.data_dir = folder / "inbox"
        self.output = str(folder / "output")
        self.checkpoint = str(folder / "checkpoint")
        self._deliveries = 0

    def stream(self, table_name: str) -> DataFrame:
        """Read a table's input directory as a stream with one micro-batch per delivery."""
        input_dir = self.data_dir / f"{table_name}.parquet"
        input_dir.mkdir(parents=True, exist_ok=True)
        return (
            self.spark.readStream.schema(schemas.TABLE_SCHEMAS[table_name])
            .option("maxFilesPerTrigger", 1)
            .parquet(str(input_dir))
        )

    def deliver(self, **tables: Sequence[tuple]) -> None:
        """Write one Parquet file to each table's input directory."""
        self._deliveries += 1
        for table_name, rows in tables.items():
            path = (
                self.data_dir / f"{table_name}.parquet" / f"{self._deliveries}.parquet"
            )
            fleet.write_rows(path, table_name, rows)
            # The file source orders files by modification time, so these must be unique.
            mtime = path.stat().st_mtime + self._deliveries
            os.utime(path, (mtime, mtime))

    def run(
        self,
        start_job: Callable[[], StreamJob],
        *deliveries: Mapping[str, Sequence[tuple]],
    ) -> StreamJob:
        """Run the job on the first delivery, then on the rest, crashing once between a micro-batch's writes and commit."""
        first, *remaining = deliveries
        self.deliver(**first)
        start_job().wait()
        for tables in remaining:
            self.deliver(**tables)
        _crash_before_commit(start_job)
        return start_job().wait()


def split_into_deliveries(
    table_name: str, num_deliveries: int = 2, rows: Sequence[tuple] | None = None
) -> list[dict[str, Sequence[tuple]]]:
    """Split a synthetic fleet table into consecutive deliveries, with boundaries between duplicate rows where possible."""
    rows = fleet.awkward_tables()[table_name] if rows is None else rows
    even_offsets = (
        len(rows) * part // num_deliveries for part in range(1, num_deliveries)
    )
    boundaries = [
        next((i for i in range(offset, len(rows)) if rows[i] == rows[i - 1]), offset)
        for offset in even_offsets
    ]
    return [
        {table_name: rows[start:end]}
        for start, end in zip([0, *boundaries], [*boundaries, len(rows)])
    ]


def split_into_uneven_deliveries(
    table_name: str, rows: Sequence[tuple] | None = None
) -> list[dict[str, Sequence[tuple]]]:
    """Like ``split_into_deliveries``, but return four deliveries of very different sizes. The third is a single row."""
    first, second = (
        delivery[table_name] for delivery in split_into_deliveries(table_name, 2, rows)
    )
    return [
        {table_name: chunk}
        for chunk in (
            first[: len(first) // 4],
            first[len(first) // 4 :],
            second[:1],
            second[1:],
        )
    ]


def _crash_before_commit(start_job: Callable[[], StreamJob]) -> None:
    original_foreach_batch = DataStreamWriter.foreachBatch

    def foreach_batch_with_crash(writer, process_batch):
        def process_then_crash(batch_df, batch_id):
            process_batch(batch_df, batch_id)
            raise RuntimeError("simulated crash")

        return original_foreach_batch(writer, process_then_crash)

    with patch.object(DataStreamWriter, "foreachBatch", foreach_batch_with_crash):
        with pytest.raises(StreamingQueryException, match="simulated crash"):
            start_job().wait()
