"""Streaming jobs match the batch results regardless of micro-batch boundaries, restarts or a crash."""

import json
import os
import random
from datetime import datetime, timedelta
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest

from gaugeworks import schemas
from gaugeworks.operators.records import TAG_FIELDS
from gaugeworks.plans import live, live_sql
from gaugeworks.plans.stored import get_source_table
from gaugeworks.schemas import TAG_FEATURES
from gaugeworks.session import with_settings
from gaugeworks.sources.dataset import create_local_df, read_table, stream_table
from gaugeworks.sources.files import stream_json_lines
from gaugeworks.sources.tables import Table
from gaugeworks.streaming import (
    aggregates,
    learning,
    messaging,
    retraining,
    snapshot,
    summaries,
)
from gaugeworks.streaming.runner import start_file_sink
from tests import brute_force as plain
from tests import fleet
from tests.compare import assert_matches_sql, assert_same_rows, collect_rows, run_sql
from tests.replay import Replay, split_into_deliveries, split_into_uneven_deliveries
from tests.stored_models import make_linear_model_bytes

EDGE_CASE_TABLES = fleet.awkward_tables()


@pytest.fixture
def replay(spark, tmp_path):
    return Replay(spark, tmp_path)


@pytest.fixture
def eager_compaction(monkeypatch):
    """Compact summary tables every second micro-batch, including the one that crashes."""
    monkeypatch.setattr(summaries, "_COMPACT_EVERY_BATCHES", 2)
    monkeypatch.setattr(summaries, "_SPARE_FILES", 1)


def make_shuffled_batches(table_name):
    return split_into_uneven_deliveries(
        table_name,
        random.Random(5).sample(
            EDGE_CASE_TABLES[table_name], len(EDGE_CASE_TABLES[table_name])
        ),
    )


def create_feed_streams(replay):
    return {feed: replay.stream(f"{feed}_messages") for feed in ("tag", "sensor")}


def make_skewed_feeds():
    """Return two batches in which the sensor feed lags far behind the tag feed."""
    tag_batches = split_into_deliveries("tag_messages")
    sensor_rows = EDGE_CASE_TABLES["sensor_messages"]
    return tag_batches[0] | {"sensor_messages": sensor_rows[:3]}, tag_batches[1] | {
        "sensor_messages": sensor_rows[3:]
    }


def expected_record_scores(data_dir):
    models = plain.current_models(data_dir)
    messages = {
        (row["enqueued_at"], row["message_id"]): row
        for row in plain.load(data_dir, "tag_messages")
    }
    records = [
        row | record
        for _, row in sorted(messages.items())
        for record in plain.parse_records(row["payload"], TAG_FIELDS)
    ]
    for row in plain.widen_readings(records, "enqueued_at"):
        device = plain.key(row["application_uri"])
        model = models.get(device)
        record_key = row["message_id"], row["record_index"]
        yield *record_key, device, row["source_timestamp"], model and model[
            "id"
        ], plain.predict(model, row)


def test_ingest_to_score_job_on_sample_tables(spark, sample_dir):
    assert_same_rows(
        live.ingest_to_score_job(spark, sample_dir),
        expected_record_scores(sample_dir),
        tolerance=1e-6,
    )


def make_dip_message(message_id, enqueued_at, device, value):
    record = {
        "ApplicationUri": device,
        "DisplayName": "DipData",
        "Value": {"Value": value},
    }
    return message_id, enqueued_at, 1, "hub", json.dumps(record)


def expected_tag_feature_scores(data_dir):
    models = plain.current_models(data_dir)
    for row in plain.load(data_dir, "tag_features"):
        device = plain.key(row["application_uri"])
        yield row["id"], device, models.get(device, {}).get("id"), plain.predict(
            models.get(device), row
        )


def test_scoring_on_sample_tables(spark, sample_dir):
    assert_same_rows(
        live.stream_scoring_job(spark, sample_dir),
        expected_tag_feature_scores(sample_dir),
        tolerance=1e-6,
    )


def test_routing_partitions_output_by_destination(spark, replay, awkward_dir):
    rules_df = read_table(spark, awkward_dir, "hub_routes")
    job = replay.run(
        lambda: messaging.start_routing(
            create_feed_streams(replay), rules_df, replay.output, replay.checkpoint
        ),
        *make_skewed_feeds(),
    )
    routed_df = job.read("deliveries").select(
        "feed", "message_id", "origin", "route_name", "destination", "payload"
    )
    assert_matches_sql(routed_df, live_sql.MESSAGE_ROUTING_JOB, awkward_dir)
    for partition, destination in {"to-store": "store", "unrouted": None}.items():
        partition_df = spark.read.parquet(f"{replay.output}/part={partition}").select(
            *routed_df.columns
        )
        assert_same_rows(
            partition_df,
            [row for row in collect_rows(routed_df) if row[4] == destination],
        )


@pytest.mark.parametrize("unused_rules", [0, 40], ids=["few rules", "many rules"])
def test_read_destination_handles_special_characters_and_null(
    spark, replay, unused_rules
):
    names = ["$upstream", "a/b", "50% *", "x=y%2F"]
    rules = [(name, f"{name}*", name) for name in names] + [
        ("unused", "other", "other")
    ] * unused_rules
    replay.deliver(
        tag_messages=[
            (i, datetime(2024, 3, 5), 1, name, "{}")
            for i, name in enumerate([*names, None])
        ]
    )
    feeds = {"tag": replay.stream("tag_messages")}
    rules = create_local_df(spark, rules, schemas.TABLE_SCHEMAS["hub_routes"])
    table = (
        messaging.start_routing(feeds, rules, replay.output, replay.checkpoint)
        .wait()
        .outputs["deliveries"]
    )
    assert table.partitions() == table.partitions_of(table.read())
    for message_id, name in enumerate([*names, None]):
        assert collect_rows(
            messaging.read_destination(table, name).select("message_id", "route_name")
        ) == [(message_id, name)]


def test_forwarding_resumes_from_checkpoint(replay):
    for batch in make_skewed_feeds():
        replay.deliver(**batch)
        job = messaging.start_forwarding(
            create_feed_streams(replay), replay.output, replay.checkpoint
        ).wait()
    assert_matches_sql(
        job.read("forwarded"), live_sql.FORWARD_MESSAGES, replay.data_dir
    )


def test_replayed_readings_are_valid_tag_messages(spark, awkward_dir):
    actual = collect_rows(live.readings_to_messages(spark, awkward_dir))
    expected = [
        (*row[:-1], row[-1] if plain.all_finite(row[-1]) else None)
        for row in EDGE_CASE_TABLES["tag_readings"]
    ]
    assert_same_rows([row[:-1] for row in actual], expected, tolerance=0)
    for seq, *fields, message in actual:
        (record,) = plain.parse_records(message, TAG_FIELDS)
        assert (
            "\n" not in message
            and json.loads(message)["seq"] == seq
            and list(record.values()) == [0, *fields]
        )


def test_json_lines_file_is_split_across_tasks_and_preserves_line_order(spark, replay):
    payloads = [
        *[""] * 600,
        *(json.dumps({"é": value // 3}, ensure_ascii=False) for value in range(300)),
    ]
    line_endings = ["\n"] * 600 + ["\r\n", "\n", "\r"] * 99 + ["\n", "\n", ""]
    replay.data_dir.mkdir()
    (replay.data_dir / "large.json").write_bytes(
        "".join(map(str.__add__, payloads, line_endings)).encode()
    )
    (replay.data_dir / "small.json").write_bytes("1\n2\n".encode("utf-8-sig"))
    messages_df = stream_json_lines(spark, replay.data_dir).selectExpr(
        "*", "spark_partition_id() AS task"
    )
    settings = {
        "spark.sql.files.maxPartitionBytes": "500",
        "spark.sql.execution.arrow.maxRecordsPerBatch": "7",
    }
    with with_settings(spark, settings):
        start_file_sink(
            messages_df, replay.output, "parquet", replay.checkpoint
        ).awaitTermination()
    rows = spark.read.parquet(str(replay.output)).orderBy("message_id").collect()
    large_file_rows, small_file_rows = (
        [row for row in rows if row.origin.endswith(name)]
        for name in ("large.json", "small.json")
    )
    assert [row.payload for row in large_file_rows] == payloads and [
        row.payload for row in small_file_rows
    ] == ["1", "2"]
    assert len({row.message_id for row in rows}) == len(rows)
    assert len({row.task for row in large_file_rows}) > 1


def test_backlog_is_processed_in_order_in_bounded_batches(spark, replay):
    for batch in split_into_uneven_deliveries("tag_readings"):
        replay.deliver(**batch)
    readings_df = stream_table(spark, replay.data_dir, "tag_readings", batch_bytes=1)
    job = snapshot.start_event_time_snapshot(
        readings_df, replay.output, replay.checkpoint
    ).wait()
    assert (
        job.queries[0].lastProgress["batchId"] == 3
        and len(os.listdir(f"{replay.output}/_loads")) == 1
    )
    assert_matches_sql(
        job.read("wide"), live_sql.STREAM_EVENT_TIME_SNAPSHOT, replay.data_dir
    )


@pytest.mark.parametrize(
    ("start", "deliveries", "sql"),
    [
        (
            messaging.start_deduplication,
            make_shuffled_batches("tag_messages"),
            live_sql.STREAM_DROP_REDELIVERIES,
        ),
        (
            snapshot.start_event_time_snapshot,
            split_into_uneven_deliveries("tag_readings"),
            live_sql.STREAM_EVENT_TIME_SNAPSHOT,
        ),
        (
            aggregates.start_live_pivot,
            make_shuffled_batches("tag_readings"),
            live_sql.STREAM_SECOND_PIVOT,
        ),
        (
            aggregates.start_device_sessions,
            make_shuffled_batches("tag_readings"),
            live_sql.STREAM_DEVICE_SESSIONS,
        ),
        (
            aggregates.start_gateway_state,
            make_shuffled_batches("sensor_messages"),
            live_sql.STREAM_GATEWAY_STATE,
        ),
    ],
    ids=["redeliveries", "event-time snapshot", "pivot", "sessions", "gateway state"],
)
def test_single_output_job_matches_reference_sql(
    replay, start, deliveries, sql, eager_compaction
):
    (table_name,) = deliveries[0]
    job = replay.run(
        lambda: start(replay.stream(table_name), replay.output, replay.checkpoint),
        *deliveries,
    )
    (output_name,) = job.outputs
    assert_matches_sql(
        job.read(output_name).select(run_sql(sql, replay.data_dir).columns),
        sql,
        replay.data_dir,
    )


@pytest.mark.parametrize(
    "start", [aggregates.start_live_pivot, aggregates.start_device_sessions]
)
def test_small_batch_does_not_rewrite_large_day_partition(replay, start, tmp_path):
    def run_batch(device_ids):
        replay.deliver(
            tag_readings=[
                (n, datetime(2024, 3, 5), "n", f"device {n}", "DipData", 1)
                for n in device_ids
            ]
        )
        start(replay.stream("tag_readings"), replay.output, replay.checkpoint).wait()
        return set(tmp_path.rglob("part-*.parquet"))

    files_before = run_batch(range(5000))
    files_after = run_batch(range(4998, 5001))
    assert (
        files_before < files_after
        and sum(pq.read_metadata(path).num_rows for path in files_after - files_before)
        == 3
    )


def test_compaction_leaves_one_stored_row_per_key(replay, eager_compaction):
    batch = {"tag_readings": [(1, datetime(2024, 3, 5), "n", "a", "DipData", 1)]}
    job = replay.run(
        lambda: aggregates.start_live_pivot(
            replay.stream("tag_readings"), replay.output, replay.checkpoint
        ),
        *[batch] * 4,
    )
    assert [
        pq.read_metadata(path).num_rows
        for path in Path(replay.output).rglob("part-*.parquet")
    ] == [1]
    assert collect_rows(job.read("pivot").select("reading_count", "dip_data")) == [
        (4, 1.0)
    ]


def test_late_reading_merges_two_sessions_across_midnight(replay):
    def make_batch(*minutes):
        return {
            "tag_readings": [
                (m, datetime(2024, 3, 5) + timedelta(minutes=m), "n", "a", "t", 0)
                for m in minutes
            ]
        }

    job = replay.run(
        lambda: aggregates.start_device_sessions(
            replay.stream("tag_readings"), replay.output, replay.checkpoint
        ),
        make_batch(-3, 3),
        make_batch(0),
        make_batch(),
    )
    assert collect_rows(job.read("sessions")) == [
        ("a", datetime(2024, 3, 4, 23, 57), datetime(2024, 3, 5, 0, 3), 3)
    ]


def make_late_message(message_id):
    """Build a message much older than all others, with one on-time record and one without a timestamp."""
    return (
        message_id,
        datetime(2024, 3, 1),
        1,
        None,
        '[{"timeCreated": "2024-03-01T00:00:00Z"}, {}]',
    )


def test_sensor_windows_account_for_every_record_in_any_order(replay, eager_compaction):
    job = replay.run(
        lambda: aggregates.start_sensor_windows(
            replay.stream("sensor_messages"), replay.output, replay.checkpoint
        ),
        *split_into_uneven_deliveries("sensor_messages")[::-1],
        {
            "sensor_messages": [
                make_late_message(message_id) for message_id in (-1, -2, -1)
            ]
        },
    )
    assert_matches_sql(
        job.read("windows"), live_sql.STREAM_SENSOR_WINDOWS, replay.data_dir
    )
    total_count = (
        sum(
            len(plain.parse_records(row[-1], {}))
            for row in set(EDGE_CASE_TABLES["sensor_messages"])
        )
        + 4
    )
    windowed_count = (
        job.read("windows").selectExpr("sum(record_count) div 2").first()[0]
    )
    assert job.read("set_aside").count() == total_count - windowed_count > 0


def test_feed_balance_counts_lagging_feed_and_late_file(replay):
    job = replay.run(
        lambda: aggregates.start_feed_balance(
            *create_feed_streams(replay).values(), replay.output, replay.checkpoint
        ),
        *make_skewed_feeds(),
        {"sensor_messages": [make_late_message(-1)]},
        {
            "tag_messages": [
                make_late_message(-1),
                *EDGE_CASE_TABLES["tag_messages"][:9],
            ],
            "sensor_messages": [make_late_message(-1)],
        },
    )
    assert_matches_sql(
        job.read("balance"), live_sql.STREAM_FEED_BALANCE, replay.data_dir
    )


def test_bounded_snapshot_evicts_idle_devices_without_changing_output(spark, replay):
    batches = split_into_deliveries("tag_readings", 3)
    batches[0] = {
        "tag_readings": [(0, datetime(2024, 3, 4, 23), "n", "retired", "DipData", 1)]
        + batches[0]["tag_readings"]
    }
    job = replay.run(
        lambda: snapshot.start_bounded_snapshot(
            replay.stream("tag_readings"), replay.output, replay.checkpoint
        ),
        *batches,
    )
    unbounded_rows = run_sql(
        live_sql.STREAM_EVENT_TIME_SNAPSHOT, replay.data_dir
    ).fetchall()
    too_late_seqs = [row.seq for row in job.read("too_late").collect()]
    assert 0 < len(too_late_seqs) == len(set(too_late_seqs)) < len(unbounded_rows) / 20
    assert_same_rows(
        job.read("wide"), [row for row in unbounded_rows if row[0] not in too_late_seqs]
    )
    devices_in_state = {
        row.device
        for row in spark.read.parquet(
            f"{replay.checkpoint}/carried/tag_history/even"
        ).collect()
    }
    assert (
        plain.key(fleet.MAIN_DEVICE) in devices_in_state
        and "retired" not in devices_in_state
    )


def test_bounded_snapshot_recovers_from_forward_clock_jump(replay):
    rows = [
        (seq, datetime(2024, 3, 5) + timedelta(seconds=seq), "n", "a", "DipData", seq)
        for seq in range(203)
    ]
    rows[200] = (200, datetime(2099, 1, 1), *rows[200][2:])
    replay.deliver(tag_readings=rows[:201])
    replay.deliver(tag_readings=rows[201:])
    job = snapshot.start_bounded_snapshot(
        replay.stream("tag_readings"), replay.output, replay.checkpoint
    ).wait()
    after_jump_df = (
        job.read("wide").filter("seq > 200").select("seq", "late", "dip_data")
    )
    assert_same_rows(after_jump_df, [(201, False, 199.0), (202, False, 201.0)])


def test_single_future_reading_does_not_advance_global_watermark(spark, replay):
    def make_batch(hour, device_ids):
        timestamp = datetime(2024, 3, 5, hour)
        return {
            "tag_readings": [
                (100 * hour + n, timestamp, "n", f"d{n}", "DipData", hour)
                for n in device_ids
            ]
        }

    def make_future_batch(seq):
        return {
            "tag_readings": [(seq, datetime(2099, 1, 1), "n", "stray", "DipData", 0)]
        }

    job = replay.run(
        lambda: snapshot.start_bounded_snapshot(
            replay.stream("tag_readings"), replay.output, replay.checkpoint
        ),
        make_future_batch(0),
        make_batch(1, range(20)),
        make_future_batch(150),
        make_batch(2, range(15)),
        make_batch(5, range(12)),
    )
    assert (
        job.read("too_late").isEmpty()
        and job.read("wide").filter("NOT late").count() == 49
    )
    state_df = spark.read.parquet(f"{replay.checkpoint}/carried/tag_history/even")
    assert_same_rows(state_df.select("device"), [(f"d{n}",) for n in range(12)])


def test_only_unmatched_features_and_labels_remain_in_state(spark, replay):
    registry = Table(spark, f"{replay.output}/registry", schemas.DEVICE_MODELS_SCHEMA)
    registry.append(
        create_local_df(
            spark,
            [(1, make_linear_model_bytes({}), None, "a", "linear")],
            schemas.DEVICE_MODELS_SCHEMA,
        )
    )

    def make_batch(row_ids, label_ids):
        rows = [
            (row_id, datetime(2024, 3, 5), None, "a", 0, 0, 0) for row_id in row_ids
        ]
        return {
            "tag_features": rows,
            "tag_labels": [(label_id, 1.0) for label_id in label_ids],
        }

    def start_job():
        streams = replay.stream("tag_features"), replay.stream("tag_labels")
        return learning.start_error_tracking(
            *streams, registry, f"{replay.output}/errors", replay.checkpoint
        )

    large_id = 10**9
    job = replay.run(
        start_job,
        make_batch([1, 2, 3], []),
        make_batch([large_id], [2]),
        make_batch([], [large_id]),
        make_batch([large_id + 1], [1, large_id + 2]),
    )
    assert collect_rows(job.read("errors").select("scored_rows")) == [(3,)]
    assert_same_rows(
        spark.read.parquet(f"{replay.checkpoint}/unpaired").select("id"),
        [(3,), (large_id + 1,), (large_id + 2,)],
    )


def test_error_tracking_joins_features_and_labels_in_any_order(
    spark, replay, awkward_dir
):
    registry = get_source_table(spark, awkward_dir, "device_models")

    def start_job():
        streams = replay.stream("tag_features"), replay.stream("tag_labels")
        return learning.start_error_tracking(
            *streams, registry, replay.output, replay.checkpoint
        )

    batches = [
        features | labels
        for features, labels in zip(
            make_shuffled_batches("tag_features"),
            split_into_deliveries("tag_labels", 4),
        )
    ]
    assert_matches_sql(
        replay.run(start_job, *batches).read("errors"),
        live_sql.STREAM_MODEL_ERROR,
        awkward_dir,
    )


def expected_daily_models(data_dir):
    rows = [
        row for row in plain.load_labelled_rows(data_dir) if row["source_timestamp"]
    ]
    rows = [
        row
        for row in rows
        if plain.all_finite(row["medv"], *(row[name] for name in TAG_FEATURES))
    ]
    for day in {row["source_timestamp"].date() for row in rows}:
        x, y = plain.build_training_arrays(
            [row for row in rows if row["source_timestamp"].date() <= day], TAG_FEATURES
        )
        if len(y) >= 30:
            weights, intercept = plain.fit_least_squares(x, y)
            yield day, len(y), intercept, *weights


def test_incremental_fit_counts_late_rows_once(spark, replay, awkward_dir):
    labels = get_source_table(spark, awkward_dir, "tag_labels")
    job = replay.run(
        lambda: learning.start_incremental_fit(
            replay.stream("tag_features"), labels, replay.output, replay.checkpoint
        ),
        *make_shuffled_batches("tag_features"),
    )
    assert_same_rows(
        [(*row[:3], *row.weights) for row in job.read("models").collect()],
        expected_daily_models(awkward_dir),
    )


def test_incremental_fit_on_sample_tables(spark, sample_dir):
    assert_same_rows(
        live.stream_incremental_fit(spark, sample_dir),
        expected_daily_models(sample_dir),
    )


def test_retraining_replaces_only_underperforming_models(spark, replay):
    rng = np.random.default_rng(4)
    true_model = {
        "model_format": "linear",
        "model_data": make_linear_model_bytes({"dip_data": 4, "spike_data": -2}),
    }
    models = [
        (1, true_model["model_data"], None, "good", "linear"),
        (2, make_linear_model_bytes({"dip_data": 9}), None, "stale", "linear"),
    ]
    registry = Table(spark, f"{replay.output}/registry", schemas.DEVICE_MODELS_SCHEMA)
    registry.append(create_local_df(spark, models, schemas.DEVICE_MODELS_SCHEMA))
    rows = [
        (i, None, None, ("good", "stale", "new")[i % 3], *rng.normal(0, 10, 3))
        for i in range(900)
    ]
    labels = [
        (
            row[0],
            plain.predict(true_model, dict(zip(TAG_FEATURES, row[4:]))) + rng.normal(),
        )
        for row in rows
    ]

    def start_job():
        streams = replay.stream("tag_features"), replay.stream("tag_labels")
        return retraining.start_retraining(
            *streams, registry, replay.output, replay.checkpoint
        )

    # Labels lag by one batch, so the last rows are scored by models that were not trained on them.
    job = replay.run(
        start_job,
        {"tag_features": rows[:300]},
        {"tag_features": rows[300:600], "tag_labels": labels[:300]},
        {"tag_features": rows[600:], "tag_labels": labels[300:]},
    )
    model_ids, devices = zip(
        *sorted(collect_rows(registry.read().select("id", "application_uri")))
    )
    assert model_ids == (1, 2, 3, 4) and set(devices[2:]) == {"stale", "new"}
    scores = sorted(collect_rows(job.read("scores")))
    assert [row[0] for row in scores] == list(range(900))
    assert {row[1:3] for row in scores[:600]} == {
        ("good", 1),
        ("stale", 2),
        ("new", None),
    }
    assert (
        np.mean(
            [
                (row[3] - label) ** 2
                for row, (_, label) in zip(scores[600:], labels[600:])
            ]
        )
        < 1.4
    )


def test_retraining_reports_and_replaces_model_with_errors_on_20_percent_of_rows(
    spark, replay
):
    registry = Table(spark, f"{replay.output}/registry", schemas.DEVICE_MODELS_SCHEMA)
    registry.append(
        create_local_df(
            spark,
            [(1, make_linear_model_bytes({}, intercept=0), None, "a", "linear")],
            schemas.DEVICE_MODELS_SCHEMA,
        )
    )
    spikes = 200.0 * (np.arange(1000) % 5 == 0)
    labels = spikes + np.random.default_rng(6).normal(size=1000)
    rows = [
        (row_id, None, None, "a", 0, spike, 0) for row_id, spike in enumerate(spikes)
    ]
    replay.deliver(tag_features=rows, tag_labels=list(enumerate(labels)))
    streams = replay.stream("tag_features"), replay.stream("tag_labels")
    job = retraining.start_retraining(
        *streams, registry, replay.output, replay.checkpoint
    ).wait()
    (error_stats,) = job.read("errors").collect()
    assert (
        error_stats[2:] == pytest.approx((1000, 1000, labels @ labels, 200))
        and registry.read().count() == 2
    )
