"""Tests that shard assignment is balanced, stable and runs without Python UDFs or a shuffle."""

from collections import Counter

import pytest
from xxhash import xxh64_intdigest

from gaugeworks.llm import queries
from gaugeworks.llm.sharding import assign_shards, build_slot_table, write_shards
from tests.compare import assert_same_rows, collect_rows
from tests.llm.corpus import (
    documents,
    load,
    edge_case_rows,
    get_physical_plan,
    with_conflicting_columns,
)


def test_slots_are_allocated_in_proportion_to_weight():
    assert set(Counter(build_slot_table(64)).values()) == {1024, 1025}
    slot_counts = Counter(build_slot_table({3: 1, 7: 2, 9: 5}, 8009))
    assert [slot_counts[shard] for shard in (3, 7, 9)] == pytest.approx(
        [1001, 2002, 5006], abs=3
    )


def test_removing_a_shard_reassigns_few_other_slots():
    before = build_slot_table(20)
    after = build_slot_table({shard: 1 for shard in range(20) if shard != 7})
    assert (
        sum(old not in (7, new) for old, new in zip(before, after)) < len(before) / 100
    )


@pytest.mark.parametrize(
    ("shards", "slots"), [(0, None), ({1: 0}, None), (4, 100), (20, 7), (4, 2**31 - 1)]
)
def test_rejects_invalid_slot_table_arguments(shards, slots):
    with pytest.raises(ValueError):
        build_slot_table(shards, slots)


def test_sample_documents_are_sharded_by_hash_slot(spark, sample_dir):
    def expected_shard(doc_id):
        id_hash = xxh64_intdigest(doc_id.to_bytes(8, "little", signed=True), 42)
        return slot_table[
            int.from_bytes(id_hash.to_bytes(8), signed=True) % len(slot_table)
        ]

    slot_table = build_slot_table()
    sharded_df = queries.sharded_documents(spark, sample_dir)
    expected = [
        (doc_id, text, expected_shard(doc_id))
        for doc_id, text in load(sample_dir, "documents", "doc_id", "text")
    ]
    assert_same_rows(sharded_df.select("doc_id", "text", "shard"), expected)
    plan = get_physical_plan(sharded_df)
    assert "BroadcastHashJoin" in plan and not any(
        keyword in plan for keyword in ("Python", "Arrow", "hashpartitioning")
    )


def test_edge_case_rows_round_trip_through_parquet(spark, tmp_path):
    docs = with_conflicting_columns(documents(spark, edge_case_rows()))
    sharded_df = assign_shards(docs, shards=3, slots=101)
    assert sharded_df.columns == docs.columns
    assert_same_rows(sharded_df.drop("shard"), collect_rows(docs.drop("shard")))
    manifest = write_shards(sharded_df, str(tmp_path / "shards"))
    expected = collect_rows(sharded_df.select("shard", "doc_id", "text"))
    assert_same_rows(
        spark.read.parquet(str(tmp_path / "shards")).select("shard", "doc_id", "text"),
        expected,
    )
    assert_same_rows(
        manifest.groupBy("shard").sum("row_count"),
        Counter(row[0] for row in expected).items(),
    )


def test_empty_table(spark, tmp_path):
    assert (
        write_shards(
            assign_shards(documents(spark, [])), str(tmp_path / "shards")
        ).count()
        == 0
    )
