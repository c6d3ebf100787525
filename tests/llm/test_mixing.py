"""Tests that histogram thresholds select exactly the same documents as sorting by hash."""

import random
from collections import Counter, defaultdict
from fractions import Fraction
from itertools import cycle

from gaugeworks.llm import mixing, queries
from gaugeworks.llm.mixing import Mixture
from tests.compare import assert_same_rows, collect_rows
from tests.llm.corpus import (
    documents,
    load,
    edge_case_rows,
    get_physical_plan,
    with_conflicting_columns,
)


def count_words(text):
    return len((text or "").encode().split())


def expected_targets(sizes, weights, budget):
    targets, remaining = dict.fromkeys(sizes, 0), Fraction(budget) * sum(sizes.values())
    uncapped = {source for source in sizes if weights.get(source)}
    while uncapped:
        targets |= {
            source: remaining
            * weights[source]
            / sum(weights[other] for other in uncapped)
            for source in uncapped
        }
        if not (
            capped := {
                source for source in uncapped if targets[source] > 2 * sizes[source]
            }
        ):
            break
        targets |= {source: 2 * sizes[source] for source in capped}
        uncapped, remaining = uncapped - capped, remaining - sum(
            targets[source] for source in capped
        )
    return targets


def assert_meets_targets(report, rows, weights=None, budget=1.5):
    word_counts_by_source = defaultdict(list)
    for _, text, source in rows:
        word_counts_by_source[source].append(count_words(text))
    sizes = {
        source: sum(word_counts)
        for source, word_counts in word_counts_by_source.items()
    }
    weights = weights or dict(
        zip(sorted(sizes, key=lambda name: (name is None, name)), cycle([5, 2, 1]))
    )
    targets = expected_targets(sizes, weights, budget)
    expected = [
        (doc_id, count_words(text), sizes[source], float(targets[source]))
        for doc_id, text, source in rows
    ]
    assert_same_rows([row[:4] for row in report], expected)
    assert all(
        row.copies in (0, 1, 2) and row.taken == row.copies * row.size for row in report
    )
    for source, target in targets.items():
        sampled_words = sum(row.taken for row in report if row.source == source)
        assert (
            abs(sampled_words - target) <= (max(word_counts_by_source[source]) + 1) / 2
        )


def test_sample_documents_meet_source_targets(spark, sample_dir):
    result = queries.source_mix(spark, sample_dir)
    assert_meets_targets(
        result.collect(), load(sample_dir, "documents", "doc_id", "text", "source")
    )
    assert not any(
        keyword in get_physical_plan(result)
        for keyword in ("Python", "Arrow", "Sort", "hashpartitioning")
    )


def test_increasing_budgets_give_nested_lowest_hash_samples_on_skewed_sources(
    spark, monkeypatch
):
    monkeypatch.setattr(mixing, "_BUCKET_BITS", 4)
    rng = random.Random(1)
    rows = [
        (doc_id, "w " * rng.randint(1, 40), rng.choice("aaaabbcd"))
        for doc_id in range(3000)
    ]
    docs = documents(spark, [(i, text, None, source) for i, text, source in rows])
    weights = {"a": 1, "b": 1, "c": 3}
    mixture = Mixture(docs, weights, budgets=[0.1, 0.7, 1.5])
    hash_by_id = dict(
        collect_rows(
            docs.selectExpr(
                "doc_id", "shiftrightunsigned(xxhash64(0L, doc_id, text), 4)"
            )
        )
    )
    previous_copies = Counter()
    for budget in (0.1, 0.7, 1.5):
        report = sorted(
            mixture.report(budget).collect(),
            key=lambda row: (row.source, hash_by_id[row.doc_id]),
        )
        assert_meets_targets(report, rows, weights, budget)
        assert all(
            0 <= a.copies - b.copies <= 1
            for a, b in zip(report, report[1:])
            if a.source == b.source
        )
        copies = Counter({row.doc_id: row.copies for row in report})
        assert previous_copies <= copies
        previous_copies = copies
    assert Counter(row.doc_id for row in mixture.rows(1.5).collect()) == previous_copies


def test_handles_edge_case_rows(spark, no_broadcast):
    rows = edge_case_rows() + [(10, None, None, "without words")]
    docs = with_conflicting_columns(documents(spark, rows))
    mixture = Mixture(docs)
    report = mixture.report().collect()
    mixed_df = mixture.rows()
    assert_meets_targets(report, [(row[0], row[1], row[3]) for row in rows])
    assert mixed_df.columns == docs.columns
    copies = {row.doc_id: row.copies for row in report}
    assert_same_rows(
        mixed_df, [row for row in collect_rows(docs) for _ in range(copies[row[0]])]
    )


def test_empty_table(spark):
    mixture = Mixture(documents(spark, []))
    assert mixture.report().count() == mixture.rows().count() == 0
