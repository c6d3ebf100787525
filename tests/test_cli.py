"""Tests for the command-line interface."""

import pytest

from gaugeworks import cli
from gaugeworks.plans.live_sql import SENSOR_INGEST_JOB
from tests.compare import assert_matches_sql
from tests.replay import Replay, split_into_deliveries


def test_help_lists_every_query(capsys):
    with pytest.raises(SystemExit):
        cli.main(["--help"])
    help_text = capsys.readouterr().out
    assert "tag_snapshot" in help_text and all(
        name in help_text for name in cli.discover_queries()
    )


def test_applies_query_specific_options(spark, awkward_dir, tmp_path):
    options = [
        "--device",
        "urn:OpcPlc:PUMP-3",
        "--start",
        "2024-03-06",
        "--end",
        "2024-03-07T12:00",
    ]
    cli.main(
        [
            "tag_history_lookup",
            awkward_dir,
            *options,
            "--output",
            str(tmp_path / "found"),
        ]
    )
    rows = spark.read.parquet(str(tmp_path / "found")).collect()
    assert rows and all(
        row.source_timestamp.day == 6 and "pump-3" in row.application_uri.lower()
        for row in rows
    )


def test_streaming_query_resumes_from_job_dir(spark, tmp_path):
    replay = Replay(spark, tmp_path)
    for delivery in split_into_deliveries("sensor_messages"):
        replay.deliver(**delivery)
        cli.main(
            ["sensor_ingest_job", str(replay.data_dir), "--job-dir", replay.output]
        )
    assert_matches_sql(
        spark.read.parquet(f"{replay.output}/readings"),
        SENSOR_INGEST_JOB,
        replay.data_dir,
    )
