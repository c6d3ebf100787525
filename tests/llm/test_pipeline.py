"""Tests that each corpus pipeline stage is applied to the output of the previous stage."""

import os
from collections import Counter

import pytest

import corpus_pipeline
from gaugeworks.llm import folder, queries
from gaugeworks.workspace import get_shared_folder, stage
from tests.compare import collect_rows
from tests.llm.corpus import (
    documents,
    load,
    edge_case_rows,
    make_text,
    with_conflicting_columns,
)


@pytest.fixture(scope="module")
def severity_model(spark, sample_dir):
    return folder.severity_model(spark, sample_dir)


def test_stages_handle_injected_and_edge_case_rows(
    spark, sample_dir, severity_model, monkeypatch
):
    monkeypatch.setattr(corpus_pipeline, "severity_model", lambda *_: severity_model)
    (benchmark_text,), *_ = load(sample_dir, "benchmark", "text")
    # The insults are synthetic test data.
    injected_rows = [
        (20, "You worthless idiot, scum and clown"),
        (21, make_text(21, 800)),
        (22, make_text(21, 801)),
        (23, benchmark_text),
    ]
    docs = with_conflicting_columns(documents(spark, edge_case_rows() + injected_rows))
    columns = docs.columns
    expected_ids = Counter(row[0] for row in edge_case_rows() + injected_rows)
    filters, (mix, shard) = corpus_pipeline.STAGES[:3], (
        step for _, step in corpus_pipeline.STAGES[3:]
    )
    for (_, step), dropped_ids in zip(filters, ([20], [2, 3, 5, 22], [23])):
        docs, expected_ids = stage(
            step(spark, docs, sample_dir)
        ), expected_ids - Counter(dropped_ids)
        assert (
            docs.columns == columns
            and Counter(row.doc_id for row in docs.select("doc_id").collect())
            == expected_ids
        )
    mixed_df = stage(mix(spark, docs, sample_dir))
    assert mixed_df.columns == columns and set(collect_rows(mixed_df)) <= set(
        collect_rows(docs)
    )
    assert (
        shard(spark, mixed_df, sample_dir).filter("shard BETWEEN 0 AND 63").count()
        == mixed_df.count()
        > 0
    )


def test_all_stages_handle_empty_input(spark, sample_dir, severity_model, monkeypatch):
    monkeypatch.setattr(corpus_pipeline, "severity_model", lambda *_: severity_model)
    docs = documents(spark, [])
    for _, step in corpus_pipeline.STAGES:
        docs = stage(step(spark, docs, sample_dir))
    assert docs.count() == 0


def test_full_run_filters_documents_and_cleans_up_intermediate_output(
    spark, sample_dir
):
    flagged = (
        queries.benchmark_overlap(spark, sample_dir)
        .filter("contaminated")
        .select("doc_id")
    )
    flagged = flagged.union(
        queries.toxicity_grades(spark, sample_dir).filter("toxic").select("doc_id")
    )
    flagged, initial_folder_count = {row.doc_id for row in flagged.collect()}, len(
        os.listdir(get_shared_folder(spark))
    )
    rows = corpus_pipeline.run(spark, sample_dir).collect()
    copies = Counter(row.doc_id for row in rows)
    assert set(copies.values()) == {1, 2} and flagged and not flagged & set(copies)
    assert (
        len({row.text for row in rows})
        == len({(row.doc_id, row.shard) for row in rows})
        == len(copies)
    )
    assert len(os.listdir(get_shared_folder(spark))) == initial_folder_count + 1
