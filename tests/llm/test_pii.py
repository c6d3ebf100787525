"""Tests that strict PII patterns match reference regexes and weak supervision detects the spans they miss.

All names, numbers and credentials in this file are synthetic.
"""

import hashlib
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from gaugeworks.llm import queries
from gaugeworks.llm.pii import (
    estimate_reliabilities,
    find_personal_data,
    fit_span_model,
    redact,
)
from gaugeworks.llm.pii_candidates import find_base_spans
from tests.compare import assert_same_rows, collect_rows
from tests.llm.corpus import (
    documents,
    load,
    edge_case_rows,
    get_physical_plan,
    make_text,
    with_conflicting_columns,
)

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
REDACTION_CASES = {
    "Write to é.j.doe@example.org from 10.0.0.1.": "Write to é[EMAIL] from [IP].",
    "+1 (202) 555-0143 4111111111111111": "[CONTACT] [ACCOUNT]",
    "Call (202) 555-0143 or jo [at] example [dot] com": "Call [CONTACT] or [CONTACT]",
    "ssn 078-05-1120, IBAN GB82 WEST 1234 5698 7654 32": "ssn [ACCOUNT], IBAN [ACCOUNT]",
    'password=hunter2x9 and token = "9f8e7d6c5b4a39281706f5e4"': 'password=[SECRET] and token = "[SECRET]"',
    "Ask Dr. Okonkwo or Mary Smith, born 1980-02-29.": "Ask Dr. [NAME] or [NAME], born [BIRTHDATE].",
    "They live at 12 Maple Street, mac 00:1a:2b:3c:4d:5e": "They live at [ADDRESS], mac [DEVICE]",
}
NON_PII_TEXTS = (
    "Licensed under the Apache License, Version 2.0 on 2024-01-31 at 12:30:45.",
    "Order 58213377 of 104857600 bytes, commit 9f8e7d6c5b4a39281706f5e4aa, see 300.1.2.3",
    "The password: required. The Quick Fox won 3 Gold Medals.",
)


def is_valid_match(kind, value):
    digits = [int(char) for char in value if char in "0123456789"]
    luhn = sum(digits[::-2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in digits[-2::-2]
    )
    if kind == "ip":
        return all(int(octet) <= 255 for octet in value.split("."))
    return {
        "email": True,
        "card": 12 <= len(digits) <= 19 and luhn % 10 == 0,
        "phone": 9 <= len(digits) <= 15,
    }[kind]


def expected_base_spans(text):
    matches = [
        (kind, match)
        for kind, pattern in PATTERNS.items()
        for match in re.finditer(pattern, text or "")
    ]
    return sorted(
        (
            (kind, *match.span())
            for kind, match in matches
            if is_valid_match(kind, match[0])
        ),
        key=lambda s: s[1],
    )


@pytest.fixture(scope="module")
def model(spark):
    texts = [
        f"{make_text(seed, 4)} {text}\n{make_text(-seed, 4)}"
        for seed in range(10)
        for text in (*REDACTION_CASES, *NON_PII_TEXTS)
    ]
    return fit_span_model(
        with_conflicting_columns(
            documents(spark, [*enumerate(texts), *edge_case_rows()])
        )
    )


@settings(max_examples=1500, deadline=None)
@given(
    st.lists(
        st.sampled_from(
            [
                *"a@.+-_ (\né٣",
                "a@b.c",
                "1.",
                "255",
                "256",
                "007",
                "+1 ",
                "4111",
                "11111111",
            ]
        )
    )
)
def test_base_spans_match_reference_regexes(fragments):
    text = "".join(fragments)
    assert sorted(find_base_spans(text)) == sorted(expected_base_spans(text))


def test_detects_pii_in_sample_documents(spark, sample_dir):
    result = queries.personal_data(spark, sample_dir)
    rows_by_id = {row.doc_id: row for row in result.collect()}
    texts = load(sample_dir, "documents", "doc_id", "text")
    assert len(rows_by_id) == len(texts) and "Exchange" not in get_physical_plan(result)
    for doc_id, text in texts:
        base_spans, row = expected_base_spans(text), rows_by_id[doc_id]
        formatted_spans = [":".join(map(str, span)) for span in base_spans]
        counts = [sum(span[0] == kind for span in base_spans) for kind in PATTERNS]
        assert row[1:6] == (
            *counts,
            hashlib.sha256(",".join(formatted_spans).encode()).hexdigest(),
        )
        assert set(formatted_spans) <= set(row.spans.split(","))
        assert all(
            f":{match.end()}," in f"{row.spans},"
            for match in re.finditer(r"\b[0-9]{16}\b", text)
        )
        assert not row.spans or re.search("[0-9]", text)


def test_reliabilities_are_recovered_without_labels():
    rng = np.random.default_rng(1)
    true_reliabilities = np.array([0.95, 0.85, 0.7, 0.55])
    labels = rng.choice([-1, 1], (50_000, 1))
    votes = np.where(rng.random((50_000, 4)) < true_reliabilities, labels, -labels) * (
        rng.random((50_000, 4)) < 0.7
    )
    assert estimate_reliabilities(
        *np.unique(votes, axis=0, return_counts=True)
    ) == pytest.approx(true_reliabilities, abs=0.02)


def test_redacts_pii_without_false_positives(spark, model):
    expected = {
        **REDACTION_CASES,
        **{text: text for text in (*NON_PII_TEXTS, None, "")},
    }
    docs = documents(spark, [(1, text, text) for text in expected])
    assert_same_rows(redact(docs, model).select("lang", "text"), expected.items())
    assert_same_rows(
        redact(docs, fit_span_model(docs.limit(0))).select("lang", "text"),
        expected.items(),
    )


def test_fully_redacts_each_name_in_consecutive_capitalised_words(spark, model):
    expected = {
        "Juan Carlos García López": "[NAME]",
        "José Luis Miguel Okonkwo García López Pérez": "[NAME]",
        "Interview With Mary Smith And John Brown": "Interview With [NAME] And [NAME]",
        "Ask Dr. Okonkwo And Prof. Dr. Xavier Thomas": "Ask Dr. [NAME] And Prof. Dr. [NAME]",
        "Mary Smith Okonkwo Visits Central Park With Anna Herr": "[NAME] Visits Central Park With [NAME]",
        "Mary Smith John Brown " * 50: "[NAME] " * 100,
    }
    docs = documents(spark, [(1, text, text) for text in expected])
    for span_model in (model, fit_span_model(docs)):
        assert_same_rows(
            redact(docs, span_model).select("lang", "text"), expected.items()
        )


def test_applies_custom_labeler(spark):
    docs = documents(spark, [(1, "badge 58213377"), (2, "about 58213377")])
    model = fit_span_model(
        docs,
        more_labelers={"context: badge": lambda candidate: "badge" in candidate.before},
    )
    assert_same_rows(
        redact(docs, model).select("text"), [("badge [ACCOUNT]",), ("about 58213377",)]
    )


def test_handles_edge_case_rows(spark, model):
    repetitive_rows = [
        (20, fragment * 100_000 + "\na@b.co")
        for fragment in ("a", "1", "1.", "a@", "+1", "Ab ", "f:", "a-1", "key=")
    ]
    docs = with_conflicting_columns(
        documents(spark, edge_case_rows() + repetitive_rows)
    )
    actual = collect_rows(
        find_personal_data(docs, model).selectExpr(
            "doc_id", "length(text)", "try_element_at(spans, -1)"
        )
    )
    assert len(actual) == docs.count()
    assert all(
        (
            (last_span["kind"], last_span["end"]) == ("email", end)
            if doc_id == 20
            else not last_span
        )
        for doc_id, end, last_span in actual
    )
    assert find_personal_data(docs.limit(0), model).count() == 0
