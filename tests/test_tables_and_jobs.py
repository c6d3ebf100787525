"""Tests for table storage and for the idempotency and failure recovery of batch jobs."""

import json
import math
import subprocess
import sys
from contextlib import suppress
from datetime import UTC, date, datetime, timedelta
from pathlib import Path
from types import SimpleNamespace

import pytest

from gaugeworks import filesystem, schemas
from gaugeworks.concurrency import run_concurrently
from gaugeworks.jobs.loading import (
    append_pivoted_readings,
    load_new_readings,
    load_tag_messages,
    quarantine_messages,
)
from gaugeworks.jobs.maintenance import (
    SNAPSHOTS_SCHEMA,
    backfill_day,
    rebuild_hourly_rollup,
)
from gaugeworks.jobs.retention import apply_retention
from gaugeworks.jobs.setup import TABLES, run_setup
from gaugeworks.session import get_broadcast_threshold, build_session
from gaugeworks.sources.database import Database
from gaugeworks.sources.dataset import create_local_df, read_table
from gaugeworks.sources.tables import Table, by_day, partition_by_hour
from gaugeworks.workspace import scratch_scope, get_shared_folder, stage
from tests import fleet
from tests.compare import assert_same_rows, collect_rows

NOON = datetime(2024, 3, 5, 12)


def list_data_files(directory) -> set[Path]:
    return set(Path(directory).rglob("part-*"))


def test_ensure_preserves_rows_and_append_casts_to_schema(spark, tmp_path):
    table = Table(spark, tmp_path / "t", "a bigint, b double").ensure()
    assert spark.read.parquet(table.path).dtypes == [("a", "bigint"), ("b", "double")]
    table.append(
        create_local_df(
            spark, [("1.5", "7", 0), ("warm", "8", 0)], "b string, a string, other int"
        )
    )
    assert_same_rows(table.ensure().read(), [(7, 1.5), (8, None)])
    assert_same_rows(
        table.replace(create_local_df(spark, [(1, 2.0)], table.schema)).read(),
        [(1, 2.0)],
    )


def test_replace_rejects_non_table_directory(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("keep me")
    with pytest.raises(FileExistsError, match="notes.txt"):
        Table(spark, tmp_path, "id bigint").replace(spark.range(1))
    assert (tmp_path / "notes.txt").exists()


def test_append_once_resumes_interrupted_commit_without_duplicates(
    spark, tmp_path, monkeypatch
):
    table = Table(spark, tmp_path / "t", "id bigint", "string(id % 3)").ensure()
    original_move = filesystem._move

    def fail_after_one_partition(*args):
        if not args[-1].startswith("part=0"):
            raise OSError("lost the connection")
        original_move(*args)

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(filesystem, "_move", fail_after_one_partition)
        table.append_once(spark.range(9), "first")
    assert table.read().count() == 3
    table.append_once(spark.range(9), "first").append_once(spark.range(99), "first")
    table.append_once(spark.range(1), "second")
    assert_same_rows(table.read(), [(0,), *((i,) for i in range(9))])


def test_replace_partitions_overwrites_only_listed_partitions(spark, tmp_path):
    table = Table(
        spark, tmp_path / "t", "t timestamp_ntz, v int", partition_by_hour("t")
    )
    hours = [NOON + timedelta(hours=i) for i in range(3)]
    table.append(
        create_local_df(
            spark, [(timestamp, 1) for timestamp in (*hours, None)], table.schema
        )
    )
    assert table.partitions_of(table.read()) == [
        "2024-03-05T12",
        "2024-03-05T13",
        "2024-03-05T14",
        "none",
    ]
    table.replace_partitions(
        create_local_df(spark, [(hours[0], 2)], table.schema),
        ["2024-03-05T12", "2024-03-05T13"],
    )
    assert_same_rows(table.read(), [(hours[0], 2), (hours[2], 1), (None, 1)])
    assert_same_rows(
        table.read_partitions(["none", "2024-03-05T12", "1999-01-01T00"]),
        [(hours[0], 2), (None, 1)],
    )


def test_scratch_scope_cleans_up_only_data_staged_in_scope(spark):
    outer_df = stage(spark.range(3))
    paths_before = set(Path(get_shared_folder(spark)).iterdir())
    with scratch_scope(spark):
        assert run_concurrently(
            spark,
            lambda: stage(spark.range(4)).count(),
            lambda: stage(spark.range(5)).count(),
        ) == [4, 5]
    assert (
        set(Path(get_shared_folder(spark)).iterdir()) == paths_before
        and outer_df.count() == 3
    )


def test_explicit_settings_override_session_defaults(spark):
    assert build_session().conf.get("spark.sql.session.timeZone") == "America/New_York"
    assert get_broadcast_threshold(spark) == 64 << 20


def test_cluster_requires_checkpoint_dir_and_jdbc_url():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(cluster_session)
    with pytest.raises(RuntimeError, match="jdbc.url"):
        Database.of_session(cluster_session)


def test_database_table_is_recreated_and_values_round_trip(spark):
    database = Database.of_session(spark)
    rows = [
        (
            1,
            datetime(2024, 3, 10, 2, 30, 0, 123456),
            "",
            " Kühler 温度" * 5000 + " ",
            1e-300,
            -2.5,
            None,
        )
    ]
    rows += [(2, None, None, "a  ", float("nan"), float("inf"), 0.1 + 0.2)]
    database.replace_table(spark.range(5), "wide_rows")
    database.replace_table(
        create_local_df(spark, rows[:1], schemas.WIDE_ROWS_SCHEMA), "wide_rows"
    )
    database.append(
        create_local_df(spark, rows[1:], schemas.WIDE_ROWS_SCHEMA), "wide_rows"
    )
    expected = [rows[0], (2, None, None, "a  ", None, None, 0.1 + 0.2)]
    assert_same_rows(
        database.read_table(spark, "wide_rows", "id"), expected, tolerance=0
    )


def test_setup_creates_the_database_and_logs_each_version_once(spark, tmp_path):
    runs = [
        (1, "1.0 ", NOON),
        (1, "1.0", NOON),
        (1, "0.9", NOON + timedelta(1)),
        (2, None, NOON),
    ]
    runs = create_local_df(spark, runs, schemas.TABLE_SCHEMAS["setup_runs"])
    assert collect_rows(run_setup(runs, tmp_path / "db", "plant")) == [
        (1, "0.9", NOON + timedelta(1), 2, 2)
    ]
    Table(spark, tmp_path / "db/models", schemas.DEVICE_MODELS_SCHEMA).append(
        create_local_df(
            spark, [(1, b"", "kept", "a", "onnx")], schemas.DEVICE_MODELS_SCHEMA
        )
    )
    assert collect_rows(run_setup(runs, tmp_path / "db", "plant")) == [
        (1, "0.9", NOON + timedelta(1), 0, 2)
    ]
    assert {table.name for table in spark.catalog.listTables("plant")} == set(TABLES)
    assert collect_rows(spark.sql("SELECT description FROM plant.models")) == [
        ("kept",)
    ]
    assert_same_rows(
        spark.table("plant.version_log"),
        [(1, "1.0", NOON), (1, "0.9", NOON + timedelta(1))],
    )


def test_message_load_sets_loaded_at_and_skips_loaded_messages(spark, tmp_path):
    messages_df = create_local_df(
        spark,
        [(1, "[{}, {}]"), (1, "[{}, {}]"), (2, "{}")],
        "message_id bigint, payload string",
    )
    load_tag_messages(messages_df.filter("message_id = 1"), tmp_path / "t", NOON)
    *earlier, latest = sorted(
        collect_rows(
            load_tag_messages(messages_df, tmp_path / "t")
            .read()
            .select("message_id", "loaded_at")
        )
    )
    assert earlier == [(1, NOON), (1, NOON)]
    assert latest[0] == 2 and abs(
        latest[1].replace(tzinfo=UTC) - datetime.now(UTC)
    ) < timedelta(minutes=5)


def test_quarantine_accepts_or_rejects_each_message_exactly_once(
    spark, awkward_dir, tmp_path
):
    feeds = {feed: f"{feed}_messages" for feed in ("tag", "sensor")}
    quarantine_messages(
        *(read_table(spark, awkward_dir, table_name) for table_name in feeds.values()),
        tmp_path / "t",
    )
    accepted_df, rejected_df = (
        spark.read.parquet(f"{tmp_path}/t/part={name}")
        for name in ("accepted", "rejected")
    )
    distinct_rows = {
        (feed, *row)
        for feed, table_name in feeds.items()
        for row in fleet.awkward_tables()[table_name]
    }
    assert_same_rows(accepted_df.union(rejected_df).drop("reason"), distinct_rows)
    assert (
        accepted_df.filter("reason IS NOT NULL").isEmpty()
        and rejected_df.filter("reason IS NULL").isEmpty()
    )


def test_load_new_readings_is_idempotent(spark, tmp_path):
    rows = [
        (5, NOON, "n", "A", "t", 1.0),
        (6, NOON, "N ", "a", "t", 2.0),
        (7, NOON, None, "a", "t", 3.0),
    ]
    paths = tmp_path / "readings", tmp_path / "aside"
    for _ in range(2):
        load_new_readings(
            create_local_df(spark, rows, schemas.READINGS_SCHEMA), *paths, load_number=1
        )
    second_load_df = create_local_df(
        spark,
        [(1, NOON, "n", "a", "t", 4.0), (2, NOON, "m", "a", "t", 5.0)],
        schemas.READINGS_SCHEMA,
    )
    stored_df = load_new_readings(second_load_df, *paths, load_number=2).read()
    assert_same_rows(
        stored_df, [("a", "n", NOON, 5, "t", 1.0, 1), ("a", "m", NOON, 2, "t", 5.0, 2)]
    )
    assert collect_rows(spark.read.parquet(str(paths[1]))) == [(*rows[2], 1)]


def test_append_continues_id_sequence_without_rewriting_table(spark, tmp_path):
    wide_table = Table(spark, tmp_path / "wide", schemas.WIDE_ROWS_SCHEMA)
    readings_df = create_local_df(
        spark,
        [(1, NOON, "n", device, "DipData", 1.0) for device in ("é", "Z")],
        schemas.READINGS_SCHEMA,
    )
    assert_same_rows(
        append_pivoted_readings(readings_df, wide_table).select(
            "id", "application_uri"
        ),
        [(1, "z"), (2, "é")],
    )
    files_before = list_data_files(wide_table.path)
    assert_same_rows(
        append_pivoted_readings(readings_df, wide_table).select(
            "id", "application_uri"
        ),
        [(3, "z"), (4, "é")],
    )
    assert files_before < list_data_files(wide_table.path)


def test_backfill_overwrites_only_target_day_partition(spark, tmp_path):
    table = Table(
        spark, tmp_path / "wide", SNAPSHOTS_SCHEMA, by_day("source_timestamp")
    )
    stale_rows = [
        (day, datetime(2024, 3, day, 12), "a", 9.0, 9.0, 9.0) for day in (4, 5, 6)
    ]
    table.append(create_local_df(spark, stale_rows, SNAPSHOTS_SCHEMA))
    files_before = list_data_files(tmp_path / "wide/part=2024-03-04")
    timestamps = datetime(2024, 3, 4, 23, 57), datetime(2024, 3, 5)
    readings_df = create_local_df(
        spark,
        [(10 + i, t, "n", "a", "DipData", 1.0) for i, t in enumerate(timestamps)],
        schemas.READINGS_SCHEMA,
    )
    for day in (5, 5, 6):
        backfill_day(readings_df, table.path, date(2024, 3, day))
    assert_same_rows(
        table.read(), [stale_rows[0], (11, timestamps[1], "a", 1.0, None, None)]
    )
    assert list_data_files(tmp_path / "wide/part=2024-03-04") == files_before


def test_rollup_rerun_overwrites_table(spark, tmp_path):
    for timestamp in (NOON - timedelta(3), NOON):
        table = rebuild_hourly_rollup(
            create_local_df(
                spark, [(1, timestamp, "n", "a", "t", 2.0)], schemas.READINGS_SCHEMA
            ),
            tmp_path / "t",
        )
    assert collect_rows(table.read()) == [("a", "t", NOON, 1, 1, 2.0, 2.0, 2.0, 2.0)]


@pytest.fixture
def tiers(spark, tmp_path):
    """Return a live table (three days plus null timestamps, written in three appends) and an empty archive."""
    live, archive = (
        Table(spark, tmp_path / name, "seq long, t timestamp_ntz", by_day("t"))
        for name in "ab"
    )
    timestamps = (
        datetime(2000, 1, 1),
        datetime(2024, 3, 4, 23, 59, 59),
        datetime(2024, 3, 5),
        None,
    )
    for batch_index in range(3):
        live.append(
            create_local_df(
                spark,
                [
                    (10 * n + batch_index, timestamp)
                    for n, timestamp in enumerate(timestamps)
                ],
                live.schema,
            )
        )
    return live, archive


def read_sequence_numbers(*tables) -> list[list[int]]:
    return [sorted(row.seq for row in table.read().collect()) for table in tables]


def test_retention_archives_compacts_and_is_idempotent(spark, tiers, tmp_path):
    live, archive = tiers
    assert collect_rows(apply_retention(*tiers, date(2024, 3, 5))) == [
        ("archive", "2000-01-01", 0, 0, 3, 1),
        ("archive", "2024-03-04", 0, 0, 3, 1),
        ("live", "2000-01-01", 3, 3, 0, 0),
        ("live", "2024-03-04", 3, 3, 0, 0),
        ("live", "2024-03-05", 3, 3, 3, 1),
        ("live", "none", 3, 3, 3, 1),
    ]
    files_before = list_data_files(tmp_path)
    apply_retention(*tiers, date(2024, 3, 5))
    assert list_data_files(tmp_path) == files_before
    live.append(create_local_df(spark, [(13, datetime(2024, 3, 4))], live.schema))
    assert ("archive", "2024-03-04", 3, 1, 4, 1) in collect_rows(
        apply_retention(*tiers, date(2024, 3, 5))
    )
    assert read_sequence_numbers(*tiers) == [
        [20, 21, 22, 30, 31, 32],
        [0, 1, 2, 10, 11, 12, 13],
    ]


def test_retention_recovers_from_failure_after_each_step(tiers, monkeypatch):
    def inject_failure_after(step):
        def wrapper(spark, path, *args):
            step(spark, path, *args)
            if (path, *args[:1]) not in failed_calls:
                failed_calls.add((path, *args[:1]))
                raise OSError("stopped")

        return wrapper

    failed_calls, report = set(), None
    for name in ("touch", "move_files"):
        monkeypatch.setattr(
            filesystem, name, inject_failure_after(getattr(filesystem, name))
        )
    while report is None:
        with suppress(OSError):
            report = apply_retention(*tiers, date(2024, 3, 5))
    assert len(failed_calls) >= 7 and read_sequence_numbers(*tiers) == [
        [20, 21, 22, 30, 31, 32],
        [0, 1, 2, 10, 11, 12],
    ]


def test_retention_splits_large_partitions_into_evenly_sized_files(spark, tmp_path):
    live, archive = (
        Table(spark, tmp_path / name, "seq long, t timestamp_ntz", by_day("t"))
        for name in "ab"
    )
    timestamp_expr = "make_timestamp_ntz(2024, 3, if(id % 3 = 0, 4, 5), 0, 0, 0) AS t"
    live.append(spark.range(0, 60_000, 1, 64).selectExpr("id AS seq", timestamp_expr))
    partition_bytes = {
        day: sum(live.file_sizes(day).values()) for day in live.partitions()
    }
    target_bytes = partition_bytes["2024-03-05"] // 20
    settings_before = spark.conf.getAll
    apply_retention(live, archive, date(2024, 3, 5), target_bytes)
    for table, day in ((archive, "2024-03-04"), (live, "2024-03-05")):
        row_counts = [
            count
            for _, count in table.read()
            .groupBy("_metadata.file_path")
            .count()
            .collect()
        ]
        assert len(row_counts) == math.ceil(
            partition_bytes[day] / target_bytes
        ) and max(row_counts) < 1.25 * min(row_counts)
    assert read_sequence_numbers(live, archive) == [
        [n for n in range(60_000) if n % 3],
        list(range(0, 60_000, 3)),
    ]
    assert spark.conf.getAll == settings_before


def test_retention_writes_file_without_buffering_all_rows(tmp_path):
    """Run in a subprocess: task memory metrics come from the event log, which must be enabled at session startup."""
    script = """import sys
from datetime import date
from gaugeworks.jobs.retention import apply_retention
from gaugeworks.session import build_session
from gaugeworks.sources.tables import Table, by_day
log = {"enabled": "true", "dir": sys.argv[1], "compress": "false", "rolling.enabled": "false"}
spark = build_session(settings={"spark.master": "local[2]"} | {f"spark.eventLog.{key}": log[key] for key in log})
live, archive = (Table(spark, f"{sys.argv[1]}/{name}", "id long, t timestamp_ntz", by_day("t")) for name in "ab")
live.append(spark.range(200_000).selectExpr("id", "TIMESTAMP_NTZ'2024-03-04' AS t"))
apply_retention(live, archive, date(2024, 3, 5))
spark.stop()"""
    subprocess.run(
        [sys.executable, "-c", script, tmp_path],
        cwd=Path(__file__).parents[1],
        check=True,
        timeout=300,
    )
    events = map(json.loads, next(tmp_path.glob("local-*")).read_text().splitlines())
    task_metrics = [
        event["Task Metrics"]
        for event in events
        if event["Event"] == "SparkListenerTaskEnd"
    ]
    (writer_metrics,) = (
        metrics
        for metrics in task_metrics
        if metrics["Output Metrics"]["Records Written"] == 200_000
    )
    assert (
        writer_metrics["Peak Execution Memory"]
        < writer_metrics["Output Metrics"]["Bytes Written"]
    )
