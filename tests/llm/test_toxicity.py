"""Tests that the toxicity severity model accurately grades held-out documents."""

import random
from pathlib import Path

import numpy as np
import pytest

from gaugeworks.llm import folder, queries, toxicity
from gaugeworks.llm.fitting import SparseRows
from gaugeworks.llm.toxicity import drop_toxic, fit_severity, score_toxicity
from gaugeworks.sources.dataset import create_local_df
from tests.compare import assert_same_rows, collect_rows
from tests.llm.corpus import (
    documents,
    load,
    edge_case_rows,
    get_physical_plan,
    make_text,
    with_conflicting_columns,
)

LABELS_SCHEMA = "doc_id long, grade int"

# Synthetic insult prefixes, indexed by grade from non-toxic to most severe.
STEMS = ("", "qusty", "wrux", "zytz")


def make_graded_text(seed):
    rng = random.Random(seed)
    insults = [
        STEMS[seed % 4] + make_text(rng.random(), 1) for _ in range(rng.randint(3, 4))
    ]
    return " ".join([make_text(seed, rng.randint(20, 80)), *insults])


@pytest.fixture(scope="module")
def model(spark):
    docs = documents(
        spark,
        [(doc_id, make_graded_text(doc_id)) for doc_id in range(100, 700)]
        + edge_case_rows(),
    )
    labels = [(doc_id, doc_id % 4) for doc_id in range(100, 700)] + [
        (1, 0),
        (2, None),
        (None, 3),
        (5, 0),
        (5, 0),
    ]
    return fit_severity(
        with_conflicting_columns(docs),
        create_local_df(spark, labels, LABELS_SCHEMA),
        max_examples=480,
    )


def test_predicts_four_grades_on_unseen_documents(spark, model):
    docs = documents(
        spark, [(doc_id, make_graded_text(doc_id)) for doc_id in range(1000, 1200)]
    )
    scored = score_toxicity(docs, model).collect()
    assert len(model.thresholds) == 3 and (np.diff(model.thresholds) > 0).all()
    assert np.mean([row.grade == row.doc_id % 4 for row in scored]) > 0.95
    assert np.mean([abs(row.severity - row.doc_id % 4) for row in scored]) < 0.15
    assert all(row.toxic == (row.grade > 0) for row in scored)


def test_toxic_near_duplicates_do_not_dominate_term_selection(spark):
    rows = [
        (doc_id, make_graded_text(doc_id), doc_id % 4 // 3)
        for doc_id in range(800)
        if doc_id % 4 in (0, 3)
    ]
    rows += [
        (doc_id, f"{make_text(-1, 300)} wrux {doc_id}", 1)
        for doc_id in range(1000, 1600)
    ]
    labels = create_local_df(
        spark, [(doc_id, grade) for doc_id, _, grade in rows], LABELS_SCHEMA
    )
    model = fit_severity(
        documents(spark, [row[:2] for row in rows]), labels, max_terms=100
    )
    assert model.assess([make_graded_text(2000), make_graded_text(2003)])[
        "grade"
    ].tolist() == [0, 1]


def test_known_weights_and_thresholds_are_recovered():
    rng = np.random.default_rng(0)
    x = rng.integers(0, 2, (20_000, 3))
    weights = [2.0, 0.0, 1.0]
    thresholds = [0.5, 1.5, 3.0]
    ranks = np.searchsorted(thresholds, x @ weights + rng.logistic(size=len(x)))
    features = SparseRows.of_indicators([np.flatnonzero(row) for row in x], 3)
    fitted_params = toxicity._fit_cumulative_link(features, ranks, np.ones(len(x)), 0.5)
    assert np.concatenate(fitted_params) == pytest.approx(weights + thresholds, abs=0.1)


def test_recall_and_false_positive_rate_on_held_out_labels(spark, sample_dir):
    docs, labels = (
        folder.read_corpus(spark, sample_dir, name) for name in ("documents", "labels")
    )
    model = fit_severity(docs, labels.filter("doc_id % 3 != 0"), grade_col="toxic")
    predictions = dict(
        collect_rows(score_toxicity(docs, model).select("doc_id", "toxic"))
    )
    held_out = [
        (label, predictions[i])
        for i, label in load(sample_dir, "labels", "doc_id", "toxic")
        if i % 3 == 0
    ]
    assert np.mean([prediction for label, prediction in held_out if label]) > 0.8
    assert np.mean([prediction for label, prediction in held_out if not label]) < 0.03


@pytest.fixture(scope="module")
def large_sample(spark, sample_dir):
    """Return the severity model for the largest sample and the words of its distinct non-toxic texts."""
    data_dir = str(Path(sample_dir).with_name("sf0.1"))
    clean_ids = {
        i for i, label in load(data_dir, "labels", "doc_id", "toxic") if label == 0
    }
    texts = dict.fromkeys(
        text
        for i, text in load(data_dir, "documents", "doc_id", "text")
        if i in clean_ids and text
    )
    return folder.severity_model(spark, data_dir), " ".join(texts).split()


@pytest.mark.parametrize("length", [5_000, 20_000, 450_000])
def test_detects_short_toxic_passage_anywhere_in_long_text(spark, large_sample, length):
    model, clean_words = large_sample
    # The insults are synthetic test data.
    passage = "You worthless idiot, scum and clown"
    rows = []
    for words in (clean_words[:length], make_text(length, length).split()):
        assert len(words) == length
        rows += [(0, " ".join(words))]
        rows += [
            (1, " ".join([*words[:offset], passage, *words[offset:]]))
            for offset in (0, length // 2 - 3, length)
        ]
    assert collect_rows(drop_toxic(documents(spark, rows), model).select("doc_id")) == [
        (0,),
        (0,),
    ]


@pytest.mark.parametrize("length", [5_000, 20_000, 450_000])
def test_toxicity_accumulates_across_distant_insults(large_sample, length):
    model, clean_words = large_sample
    words = clean_words[:length]
    # The insults are synthetic test data.
    words[0], words[length // 2], words[-1] = "idiot", "moron", "scum"
    assert model.assess([" ".join(words)])["grade"].tolist() == [1]


def test_prefix_matched_insults_keep_their_grade_in_long_text(model):
    words = make_text(0, 20_000).split()
    insults = make_graded_text(1003).split()[-3:]
    texts = [
        " ".join([*words[:offset], *insults, *words[offset:]])
        for offset in (0, 199, 399, 20_000)
    ]
    assert model.assess([" ".join(words), *texts])["grade"].tolist() == [0, 3, 3, 3, 3]


def test_query_grades_every_document_without_a_shuffle(spark, sample_dir):
    result = queries.toxicity_grades(spark, sample_dir)
    assert_same_rows(
        result.filter("severity BETWEEN 0 AND 1").select("doc_id"),
        load(sample_dir, "documents", "doc_id"),
    )
    assert (
        "Exchange" not in get_physical_plan(result)
        and get_physical_plan(result.filter("toxic")).count("ArrowEvalPython") == 1
    )


def test_keeps_edge_case_rows_and_drops_long_text_with_toxic_suffix(spark, model):
    docs = with_conflicting_columns(
        documents(
            spark, [*edge_case_rows(), (99, "ab " * 800_000 + make_graded_text(3))]
        )
    )
    assert_same_rows(
        drop_toxic(docs, model), [row for row in collect_rows(docs) if row[0] != 99]
    )
    empty_text_scores = (
        score_toxicity(docs, model)
        .filter("doc_id IN (1, 2, 3)")
        .select("severity", "grade", "toxic")
    )
    assert collect_rows(empty_text_scores) == [(0.0, 0, False)] * 3
    assert score_toxicity(documents(spark, []), model).count() == 0


@pytest.mark.parametrize(
    "labels",
    [[], [(1, 0), (2, 0)], [(1, 1), (2, 1)]],
    ids=["none", "all clean", "all toxic"],
)
def test_drops_nothing_when_trained_on_fewer_than_two_grades(spark, labels):
    docs = documents(spark, [(1, "a b"), (2, "a c")])
    assert (
        drop_toxic(
            docs, fit_severity(docs, create_local_df(spark, labels, LABELS_SCHEMA))
        ).count()
        == 2
    )
