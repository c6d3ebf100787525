"""Tests for the physical plan properties that determine query scalability."""

import os
import re
from gaugeworks.models.scoring import DeviceModels
from gaugeworks.operators.activity import find_gaps
from gaugeworks.operators.readings import with_normalised_keys
from gaugeworks.operators.routing import route_messages
from gaugeworks.plans import messages, monitoring, readings, scoring, training
from gaugeworks.schemas import DEVICE_MODELS_SCHEMA
from gaugeworks.session import with_settings
from gaugeworks.sources.dataset import create_local_df, read_table
from gaugeworks.workspace import get_shared_folder
from tests import fleet
from tests.compare import assert_same_rows, collect_rows
from tests.stored_models import FLOAT64, make_linear_model_bytes, make_onnx_sum_graph


def get_physical_plan(df, capsys) -> str:
    df.explain("formatted")
    return capsys.readouterr().out


def extract_operators(plan: str) -> list[str]:
    return re.findall(r"^\(\d+\) (\w+)", plan, re.MULTILINE)


def test_time_range_filter_is_pushed_down(spark, sample_dir, capsys):
    plan = get_physical_plan(readings.tag_history_lookup(spark, sample_dir), capsys)
    assert re.search(r"PushedFilters: .*GreaterThanOrEqual\(source_timestamp", plan)
    assert "Exchange" not in extract_operators(plan)


def test_unused_columns_are_pruned(spark, sample_dir, capsys):
    plan = get_physical_plan(readings.reading_time_buckets(spark, sample_dir), capsys)
    assert "ReadSchema: struct<seq:bigint,source_timestamp:timestamp_ntz>" in plan


def test_each_payload_is_parsed_once_without_python_udfs(spark, sample_dir, capsys):
    plan = get_physical_plan(messages.merge_feeds(spark, sample_dir), capsys)
    assert len(re.findall(r"parseJson\(concat\(", plan)) == 2
    assert not any(
        "Python" in name or "Arrow" in name for name in extract_operators(plan)
    )


def test_tag_snapshot_uses_one_window_for_all_tags(spark, sample_dir, capsys):
    plan = get_physical_plan(readings.tag_snapshot(spark, sample_dir), capsys)
    assert len(re.findall(r"hashpartitioning\(_key_hash#\d+L, _slice", plan)) == 1
    assert "SinglePartition" not in plan


def test_linear_scoring_shuffles_once_without_python_udfs(spark, sample_dir, capsys):
    operators = extract_operators(
        get_physical_plan(scoring.minute_pivot_scores(spark, sample_dir), capsys)
    )
    assert operators.count("Exchange") == 1 and "BroadcastHashJoin" in operators
    assert not any("Python" in name or "Arrow" in name for name in operators)


def test_largest_errors_applies_group_limit_before_shuffle(spark, sample_dir, capsys):
    assert (
        extract_operators(
            get_physical_plan(monitoring.largest_errors(spark, sample_dir), capsys)
        ).count("WindowGroupLimit")
        == 2
    )


def test_pivot_shuffles_once_without_sort_or_window(spark, sample_dir, capsys):
    operators = extract_operators(
        get_physical_plan(readings.tag_pivot_job(spark, sample_dir), capsys)
    )
    assert operators.count("Exchange") == 1 and not {"Sort", "Window"} & set(operators)


def test_outages_shuffle_one_count_per_interval_and_prune_gap_seconds(
    spark, awkward_dir, capsys
):
    plan = get_physical_plan(readings.tag_outages(spark, awkward_dir), capsys)
    assert re.search(r"hashpartitioning\(_time#\d+, device#\d+, \d+\)", plan)
    assert not re.search(r"ReadSchema: .*gap_seconds", plan)


def test_outages_bucket_readings_without_calendar_arithmetic(
    spark, awkward_dir, capsys
):
    gaps_df = find_gaps(
        read_table(spark, awkward_dir, "tag_readings"),
        ["node_id"],
        "source_timestamp",
        180,
    )
    for df in (gaps_df, readings.tag_outages(spark, awkward_dir)):
        assert not re.search(r"source_timestamp#\d+ - ", get_physical_plan(df, capsys))


def test_routing_with_few_rules_scans_once_without_exchange(spark, sample_dir, capsys):
    routed_df = route_messages(
        *(
            read_table(spark, sample_dir, name)
            for name in ("tag_messages", "hub_routes")
        )
    )
    operators = extract_operators(get_physical_plan(routed_df, capsys))
    assert operators.count("Scan") == 1 and not any(
        "Exchange" in name for name in operators
    )


def test_only_onnx_rows_use_python_udf(spark, sample_dir, capsys):
    plan = get_physical_plan(scoring.score_by_device(spark, sample_dir), capsys)
    assert (
        extract_operators(plan).count("ArrowEvalPython") == 1
        and "isnotnull(graph_id" in plan
        and "Union" in plan
    )


def test_onnx_and_non_onnx_rows_share_one_scan(spark, awkward_dir):
    rows_scanned = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_scanned.add(batch.num_rows)
            yield batch

    features_df = with_normalised_keys(read_table(spark, awkward_dir, "tag_features"))
    instrumented_df = features_df.mapInArrow(count_rows, features_df.schema)
    row_count = features_df.count()
    registry_rows = [
        (
            0,
            make_onnx_sum_graph({"dip_data": FLOAT64}, batched=True),
            None,
            fleet.MAIN_DEVICE,
            "onnx",
        )
    ]
    registry_rows += [
        (model_id, make_linear_model_bytes({}), None, f"device-{model_id}", "linear")
        for model_id in range(1, 200)
    ]
    # The single ONNX graph fits within the broadcast threshold, but the models table does not.
    with with_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "4k"}):
        models = DeviceModels(
            create_local_df(spark, registry_rows, DEVICE_MODELS_SCHEMA)
        )

    # One scan detects hot device keys (skipped when row counts are supplied), and one feeds the join.
    scores = collect_rows(models.score(instrumented_df))
    assert rows_scanned.value == 2 * row_count
    rows_scanned.value = 0
    assert_same_rows(
        models.score(
            instrumented_df,
            features_df.groupBy("device").count().toDF("device", "row_count"),
        ),
        scores,
    )
    assert rows_scanned.value == row_count


def test_training_cleans_up_intermediate_tables(spark, awkward_dir, tmp_path):
    os.makedirs(get_shared_folder(spark), exist_ok=True)
    entries_before = set(os.listdir(get_shared_folder(spark)))
    training.tag_training_job(spark, awkward_dir, str(tmp_path))
    assert set(os.listdir(get_shared_folder(spark))) == entries_before
