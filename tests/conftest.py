"""Fixtures shared by all tests."""

import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from gaugeworks.session import build_session, with_settings
from tests import fleet


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> Iterator[SparkSession]:
    """Provide a local session with task retries. Its time zone observes DST to expose time-zone-dependent bugs."""
    temp_dir = tmp_path_factory.mktemp("spark")
    session = build_session(
        "gaugeworks-tests",
        {
            "spark.master": "local[*, 2]",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "America/New_York",
            "spark.checkpoint.dir": str(temp_dir / "shared"),
            "spark.sql.warehouse.dir": str(temp_dir / "warehouse"),
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": (
                f"-XX:+UseParallelGC -Xmn1g -XX:ReservedCodeCacheSize=512m -Dderby.stream.error.file={temp_dir}/derby.log"
            ),
            # Disable checksum files: without Hadoop's native library, every local file spawns a subprocess.
            "spark.hadoop.fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
            "spark.sql.streaming.checkpoint.fileChecksum.enabled": "false",
            "spark.sql.streaming.checkpointFileManagerClass": (
                "org.apache.spark.sql.execution.streaming.checkpointing.FileSystemBasedCheckpointFileManager"
            ),
            "spark.ui.showConsoleProgress": "false",
            "spark.log.level": "OFF",
        },
    )
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Return the directory containing the sample tables."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    """Write a small edge-case dataset with ties, nulls, duplicates and malformed input, skewed towards one device."""
    return fleet.write_dataset(
        tmp_path_factory.mktemp("awkward"), fleet.awkward_tables()
    )


@pytest.fixture
def no_broadcast(spark) -> Iterator[None]:
    """Disable automatic broadcast joins."""
    with with_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield
