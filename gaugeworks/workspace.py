"""Stage intermediate tables in the cluster's shared storage.

Results used by several downstream steps are materialized once instead of being recomputed or cached on
executors. If an executor is lost, only its running tasks need to be retried.
"""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from typing import Any

from pyspark.sql import DataFrame, Observation, SparkSession

from gaugeworks import filesystem
from gaugeworks.functions import named

_scoped_folders: ContextVar[list[str] | None] = ContextVar(
    "scoped_folders", default=None
)


def get_shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may leave that setting unset."""
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if folder:
        return folder.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="gaugeworks-"))
    return sc.getCheckpointDir()


def new_temp_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique, unused path in the shared folder."""
    path = f"{get_shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"
    tracked_paths = _scoped_folders.get()
    if tracked_paths is not None:
        tracked_paths.append(path)
    return path


class TempFolderScope:
    """Tracks the folders allocated by ``new_temp_path`` during a unit of work for later cleanup."""

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._made: list[str] = []

    @contextmanager
    def collecting(self) -> Iterator[None]:
        """Track every temporary folder allocated inside the block."""
        token = _scoped_folders.set(self._made)
        try:
            yield
        finally:
            _scoped_folders.reset(token)

    def clear(self) -> None:
        """Delete only the folders tracked by this scope."""
        while self._made:
            fs, path = filesystem.resolve_path(self._spark, self._made.pop())
            fs.delete(path, True)


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Track the folders allocated by ``new_temp_path`` inside the block and delete them on exit."""
    scope = TempFolderScope(spark)
    try:
        with scope.collecting():
            yield
    finally:
        scope.clear()


def stage(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` as Parquet in the shared folder and return a DataFrame that reads it back."""
    spark = rows.sparkSession
    path = new_temp_path(spark, "stage")
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def stage_with_metrics(
    rows: DataFrame, **metrics: str
) -> tuple[DataFrame, dict[str, Any]]:
    """Like ``stage``, but also evaluate the aggregate expressions in ``metrics`` in the same pass."""
    observation = Observation()
    staged_df = stage(rows.observe(observation, *named(**metrics)))
    return staged_df, observation.get
