"""Tests for exactly-once writes to SQL database tables, run against the embedded database."""

import hashlib
import json

import numpy as np
import pytest
from py4j.protocol import Py4JJavaError

from gaugeworks import schemas
from gaugeworks.schemas import TAG_FEATURES, TRACKED_TAGS
from gaugeworks.sources.database import Database, DatabaseTable
from gaugeworks.streaming.runner import start_table_sink
from tests import brute_force as plain
from tests import fleet
from tests.compare import assert_same_rows
from tests.replay import Replay, split_into_deliveries

SETTINGS = {
    "tags": {"Heat": "heat"},
    "horizon_seconds": 60,
    "connection": {"url": "jdbc:derby:memory:gaugeworks;create=true"},
    "wide_table": "heat_rows",
    "registry_table": "heat_models",
    "device_column": "machine",
}


@pytest.fixture
def replay(spark, tmp_path):
    return Replay(spark, tmp_path)


@pytest.fixture
def database(spark):
    return Database.of_session(spark)


def test_sink_does_not_duplicate_replayed_batch(spark, replay, database):
    table = DatabaseTable(spark, database, "runs", schemas.TABLE_SCHEMAS["setup_runs"])
    replay.run(
        lambda: start_table_sink(replay.stream("setup_runs"), table, replay.checkpoint),
        *split_into_deliveries("setup_runs")
    )
    assert_same_rows(
        database.read_table(spark, "runs"), fleet.awkward_tables()["setup_runs"]
    )


def test_failed_load_rolls_back_and_retry_is_idempotent(spark, database, monkeypatch):
    table = DatabaseTable(spark, database, "numbers", "id long").ensure()
    original_execute = Database.execute
    with monkeypatch.context() as patch, pytest.raises(Py4JJavaError):
        patch.setattr(
            Database,
            "execute",
            lambda *args: original_execute(*args, "NOT A STATEMENT"),
        )
        table.append_once(spark.range(5), "first")
    assert table.read().isEmpty()
    table.append_once(spark.range(5), "first").append_once(spark.range(5), "first")
    assert_same_rows(table.read(), zip(range(5)))


def test_load_retries_after_duplicate_task_write(spark, database, monkeypatch):
    original_writer = Database._writer
    duplicate_dfs = iter([spark.range(2), spark.range(0)])
    monkeypatch.setattr(
        Database,
        "_writer",
        lambda self, df: original_writer(self, df.union(next(duplicate_dfs))),
    )
    database.replace_table(spark.range(5), "reloaded")
    assert_same_rows(database.read_table(spark, "reloaded"), zip(range(5)))
