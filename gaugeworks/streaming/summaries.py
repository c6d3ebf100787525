"""Incremental streaming aggregates whose update cost depends on batch size rather than table size.

Each batch appends its partial aggregates without reading the table. They are merged on read, and the stream
periodically compacts partitions that have accumulated many small files.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame

from gaugeworks.functions import named
from gaugeworks.sources.dataset import create_local_df
from gaugeworks.sources.tables import Table
from gaugeworks.streaming.runner import MicroBatch

_COMPACT_EVERY_BATCHES = 64
# Compact a partition only once it has at least this many more files than its size requires.
_SPARE_FILES = 32
_FILE_BYTES = 64 << 20


class SummaryTable(Table):
    """A merge-on-read table of partial aggregates with the schema of ``partials_df``.

    ``merge`` reduces partial aggregates to one row per key, preserving the schema. ``finalize`` converts the merged
    rows to the result returned by ``read``.
    """

    def __init__(
        self,
        partials_df: DataFrame,
        path: str,
        partitioning: str,
        merge: Callable[[DataFrame], DataFrame],
        finalize: Callable[[DataFrame], DataFrame] = lambda df: df,
    ):
        super().__init__(
            partials_df.sparkSession, path, partials_df.schema, partitioning
        )
        self._merge = merge
        self._present = finalize

    def read(self) -> DataFrame:
        """Return the current aggregates. Filters on the grouping keys are pushed down below the merge."""
        return self._present(self._merge(super().read()))

    def add(self, batch: MicroBatch, partials_df: DataFrame) -> None:
        """Append a batch's partial aggregates exactly once, compacting periodically."""
        self.append_once(partials_df, batch.load)
        if (batch.number + 1) % _COMPACT_EVERY_BATCHES == 0:
            self._compact(batch)

    def _compact(self, batch: MicroBatch) -> None:
        """Compact fragmented partitions, first checkpointing their names and merged rows so a replay can reuse them."""
        fragmented_df = batch.remember(
            "fragmented",
            lambda: create_local_df(self.spark, zip(self._fragmented()), "part string"),
        )
        if partitions := [row.part for row in fragmented_df.collect()]:
            merged_df = batch.remember(
                "compacted", lambda: self._merge(self.read_partitions(partitions))
            )
            rebalanced_df = merged_df.select("*", *named(_part=self.partitioning)).hint(
                "rebalance", "_part"
            )
            self.replace_partitions(rebalanced_df, partitions)

    def _fragmented(self) -> list[str]:
        sizes_by_partition = {
            name: self.file_sizes(name).values() for name in self.partitions()
        }
        return [
            name
            for name, sizes in sizes_by_partition.items()
            if len(sizes) >= _SPARE_FILES + sum(sizes) / _FILE_BYTES
        ]
