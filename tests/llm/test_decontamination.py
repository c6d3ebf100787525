"""Test automaton-based contamination detection against brute-force n-gram matching."""

import hashlib
import random
import re
import string

import pytest

from gaugeworks.llm import queries
from gaugeworks.llm.decontamination import drop_contaminated, find_contamination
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

ITEMS_SCHEMA = "item_id long, text string"
ASCII_LOWERCASE_MAP = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def tokenize(text):
    return list(
        re.finditer(
            r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+",
            (text or "").translate(ASCII_LOWERCASE_MAP),
        )
    )


def expected_overlap(rows, items, ngram_size=13):
    ngram_index = {}
    for item_id, text in items:
        words = [token[0] for token in tokenize(text)]
        for start in range(max(len(words) - ngram_size + 1, bool(words))):
            ngram_index.setdefault(tuple(words[start : start + ngram_size]), set()).add(
                item_id
            )
    for doc_id, text, *_ in rows:
        tokens = tokenize(text)
        words, hit_positions, item_ids = [token[0] for token in tokens], set(), set()
        for length in set(map(len, ngram_index)):
            for start in range(len(words) - length + 1):
                if matched_ids := ngram_index.get(tuple(words[start : start + length])):
                    hit_positions.update(range(start, start + length))
                    item_ids |= matched_ids - {None}
        starts = [
            tokens[pos].start()
            for pos in sorted(hit_positions)
            if pos - 1 not in hit_positions
        ]
        ends = [
            tokens[pos].end()
            for pos in sorted(hit_positions)
            if pos + 1 not in hit_positions
        ]
        spans = [{"start": start, "end": end} for start, end in zip(starts, ends)]
        yield doc_id, len(words), len(hit_positions), sorted(
            map(str, item_ids)
        ), spans, 0 < len(hit_positions) and 20 * len(hit_positions) >= len(words)


def get_contamination_results(docs_df, benchmark_df, **options):
    result_df = find_contamination(docs_df, benchmark_df, **options)
    return result_df.select(
        "doc_id", "n_words", "n_hit", "item_ids", "spans", "contaminated"
    )


def test_sample_overlap_matches_reference_without_shuffle(spark, sample_dir):
    rows = load(sample_dir, "documents", "doc_id", "text")
    items = load(sample_dir, "benchmark", "item_id", "text")
    expected = [
        (
            *counts,
            len(item_ids),
            hashlib.sha256(",".join(item_ids).encode()).hexdigest(),
            contaminated,
        )
        for *counts, item_ids, _, contaminated in expected_overlap(rows, items)
    ]
    result_df = queries.benchmark_overlap(spark, sample_dir)
    assert_same_rows(result_df.drop("spans"), expected)
    assert any(row[-1] for row in expected) and "Exchange" not in get_physical_plan(
        result_df
    )


@pytest.mark.parametrize(
    "automaton_words", [1000, 25], ids=["one automaton", "in parts"]
)
def test_finds_overlapping_ngrams_with_small_vocabulary(spark, automaton_words):
    rng = random.Random(2)

    def make_random_text(num_words):
        vocabulary = ["a", "A", "ab", "b", "é", "É", "😀", "7"]
        separators = [" ", "_", ",\n", "--"]
        return "".join(
            rng.choice(vocabulary) + rng.choice(separators) for _ in range(num_words)
        )

    items = [
        (item_id, make_random_text(rng.randint(2, 7))) for item_id in range(5, 15)
    ] + [(1, None), (2, "?!"), (None, "7 7")]
    rows = [(doc_id, make_random_text(rng.randint(0, 80))) for doc_id in range(60)]
    docs_df = documents(spark, rows * 2)
    benchmark_df = create_local_df(spark, items * 2, ITEMS_SCHEMA)
    result_df = get_contamination_results(
        with_conflicting_columns(docs_df),
        benchmark_df,
        window_words=3,
        automaton_words=automaton_words,
    )
    assert_same_rows(result_df, expected_overlap(rows * 2, items, 3))


def test_ngrams_do_not_span_question_and_answer(spark):
    benchmark_df = create_local_df(
        spark,
        [("q1", "What is 6 times 7?", "Forty-two")],
        "item_id string, q string, a string",
    )
    docs_df = documents(spark, [(1, "Ça fait FORTY two!"), (2, "times 7 forty")])
    expected = [
        (1, 4, 2, ["q1"], [{"start": 8, "end": 17}], True),
        (2, 3, 0, [], [], False),
    ]
    assert_same_rows(
        get_contamination_results(docs_df, benchmark_df, item_text_cols=["q", "a"]),
        expected,
    )


def test_edge_case_rows_and_contamination_threshold(spark):
    items = [(1, make_text(5, 13)), (2, " ".join(edge_case_rows()[8][1].split()[-13:]))]
    rows = edge_case_rows() + [
        (20, make_text(5, 13) + " x" * 247),
        (21, make_text(5, 13) + " x" * 248),
    ]
    docs_df = with_conflicting_columns(documents(spark, rows))
    benchmark_df = create_local_df(spark, items, ITEMS_SCHEMA)
    assert_same_rows(
        get_contamination_results(docs_df, benchmark_df), expected_overlap(rows, items)
    )
    assert_same_rows(
        drop_contaminated(docs_df, benchmark_df),
        [row for row in collect_rows(docs_df) if row[0] not in (5, 20)],
    )


def test_empty_tables(spark):
    assert (
        get_contamination_results(
            documents(spark, []), create_local_df(spark, [(1, "a")], ITEMS_SCHEMA)
        ).count()
        == 0
    )
    assert collect_rows(
        get_contamination_results(
            documents(spark, [(1, "a b")]), create_local_df(spark, [], ITEMS_SCHEMA)
        )
    ) == [(1, 2, 0, [], [], False)]
