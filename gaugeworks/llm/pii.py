"""Detect personally identifiable information (PII) using weak supervision, without hand-labelled spans.

Pattern, gazetteer and context labelers vote on every candidate span in the corpus. Expectation-maximisation estimates
each labeler's reliability from the counts of their voting patterns (following Dawid and Skene, 1979), which maps each
pattern to a probability. A span classifier is trained on these soft labels and makes the final predictions. Its
features include a span's shape and context as well as the votes.
"""

import re
from collections import Counter
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from gaugeworks.functions import named, quoted
from gaugeworks.llm.arrays import sigmoid
from gaugeworks.llm.columns import (
    iter_chunk_slices,
    build_struct_column,
    text_of,
    with_struct_fields,
)
from gaugeworks.llm.fitting import SparseRows, fit_logistic
from gaugeworks.llm.pii_candidates import (
    BASE_KINDS,
    CLASSIFIED_KINDS,
    Span,
    find_base_spans,
    find_candidate_spans,
)
from gaugeworks.llm.pii_labelers import Candidate, Gazetteer, Labeler, default_labelers
from gaugeworks.workspace import stage

KINDS = BASE_KINDS + CLASSIFIED_KINDS

# The prior on each labeler's reliability is equivalent to 16 correct votes out of 20.
_PRIOR_RELIABILITY, _PRIOR_VOTES = 0.8, 20
# Feature name and log-odds for a candidate on which every labeler abstains.
_NO_VOTES, _UNSUPPORTED = "no votes", -3.0
# Minimum total sample weight per voting pattern, so that the classifier does not ignore rare patterns.
_PATTERN_WEIGHT = 30
_L2_PENALTY = 1.0

_SPANS_TYPE = "array<struct<kind: string, start: long, end: long, probability: double, base: boolean>>"
_FREE, _BASE, _ADDED = range(3)


class DetectedSpan(NamedTuple):
    """A span identified as PII."""

    kind: str
    start: int
    end: int
    probability: float
    base: bool


@dataclass(frozen=True)
class LabelerEnsemble:
    """The labelers and the gazetteer used to generate name candidates."""

    labelers: Mapping[str, Labeler]
    gazetteer: Gazetteer

    def examine(self, text: str) -> Iterator[tuple[Span, tuple[int, ...], list[str]]]:
        """Yield each candidate span in ``text`` with its labeler votes and features."""
        for span in find_base_spans(text) + find_candidate_spans(
            text, self.gazetteer.given_names, self.gazetteer.surnames
        ):
            candidate = Candidate.of(span, text)
            votes = tuple(int(labeler(candidate)) for labeler in self.labelers.values())
            vote_features = [
                _format_vote_feature(name, vote)
                for name, vote in zip(self.labelers, votes)
                if vote
            ]
            yield span, votes, _features(candidate) + (vote_features or [_NO_VOTES])


@dataclass(frozen=True)
class SpanModel:
    """The estimated labeler reliabilities and the span classifier's feature weights."""

    panel: LabelerEnsemble
    reliabilities: Mapping[str, float]
    weights: Mapping[str, float]

    def find(self, text: str, threshold: float = 0.5) -> list[DetectedSpan]:
        """Return the base spans and any accepted spans that cover additional text, sorted by start and then kind.

        Overlaps between accepted spans are resolved by highest probability, then earliest start, then longest span.
        """
        scored_spans = []
        for span, _, features in self.panel.examine(text):
            probability = float(
                sigmoid(sum(self.weights.get(name, 0.0) for name in features))
            )
            if span.kind in BASE_KINDS or probability > threshold:
                scored_spans.append(
                    DetectedSpan(*span, probability, span.kind in BASE_KINDS)
                )

        selected_spans = []
        coverage = bytearray(len(text) if scored_spans else 0)
        for detected in sorted(
            scored_spans, key=lambda s: (not s.base, -s.probability, s.start, -s.end)
        ):
            span_coverage = coverage[detected.start : detected.end]
            if detected.base or _FREE in span_coverage and _ADDED not in span_coverage:
                coverage[detected.start : detected.end] = bytes(
                    [_BASE if detected.base else _ADDED]
                ) * len(span_coverage)
                selected_spans.append(detected)
        return sorted(selected_spans, key=lambda s: (s.start, KINDS.index(s.kind)))


def fit_span_model(
    docs: DataFrame,
    text_col: str = "text",
    gazetteer: Gazetteer = Gazetteer(),
    more_labelers: Mapping[str, Labeler] | None = None,
    examples_per_pattern: int = 128,
    max_examples: int = 50_000,
) -> SpanModel:
    """Fit a span model on an unlabelled corpus, using ``more_labelers`` in addition to the built-in labelers.

    Votes are counted over all candidates in all texts, including duplicates. The classifier is trained on a hash-based
    sample of at most ``examples_per_pattern`` candidates per kind and voting pattern, and ``max_examples`` in total.
    If the corpus has no candidates, all labelers get the same reliability.
    """
    ensemble = LabelerEnsemble(
        default_labelers(gazetteer) | dict(more_labelers or {}), gazetteer
    )

    def count_and_sample(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in iter_chunk_slices(batch["text"]):
                counts, samples = Counter(), {}
                for span, votes, features in chain.from_iterable(
                    map(ensemble.examine, batch["text"][chunk].to_pylist())
                ):
                    example = "\n".join(features)
                    example_hash = xxh64_intdigest(example.encode())
                    key = span.kind, votes, example_hash % examples_per_pattern
                    counts[key] += 1
                    samples[key] = min(
                        samples.get(key, "g"), f"{example_hash:016x}\n{example}"
                    )
                if counts:
                    kinds, votes, buckets = zip(*counts)
                    columns = [
                        kinds,
                        votes,
                        buckets,
                        list(counts.values()),
                        [samples[key] for key in counts],
                    ]
                    yield pa.record_batch(
                        list(map(pa.array, columns)),
                        ["kind", "votes", "slot", "size", "example"],
                    )

    votes_df = docs.select(text_of(text_col).alias("text")).mapInArrow(
        count_and_sample,
        "kind string, votes array<long>, slot long, size long, example string",
    )
    buckets_df = stage(
        votes_df.groupBy("kind", "votes", "slot").agg(
            *named(size="sum(size)", example="min(example)")
        )
    )
    # Safe to collect: the number of possible patterns depends on the labelers, not on the corpus size.
    patterns = sorted(
        buckets_df.groupBy("votes").agg(*named(size="sum(size)")).collect()
    )
    rank_sql = "row_number() OVER (PARTITION BY kind, votes ORDER BY example)"
    weight_sql = (
        f"greatest({_PATTERN_WEIGHT} / count(*) OVER (PARTITION BY kind, votes), 1)"
    )
    examples = buckets_df.select(
        "votes", "example", *named(place=rank_sql, weight=weight_sql)
    )
    examples = examples.orderBy("place", "example").limit(max_examples).collect()

    def to_vote_matrix(rows: Sequence) -> np.ndarray:
        return np.array([row.votes for row in rows], float).reshape(
            -1, len(ensemble.labelers)
        )

    reliabilities = estimate_reliabilities(
        to_vote_matrix(patterns), np.array([row.size for row in patterns], float)
    )
    log_odds = np.log(reliabilities / (1 - reliabilities))
    votes = to_vote_matrix(examples)
    targets = sigmoid(np.where(votes.any(axis=1), votes @ log_odds, _UNSUPPORTED))
    feature_lists = [row.example.split("\n")[1:] for row in examples]
    # Votes never observed in this corpus keep the default weight derived from their labeler's reliability.
    weights = {
        _format_vote_feature(name, vote): vote * logit
        for name, logit in zip(ensemble.labelers, log_odds)
        for vote in (1, -1)
    }
    weights[_NO_VOTES] = _UNSUPPORTED
    weights |= _fit_classifier(
        feature_lists, targets, np.array([row.weight for row in examples])
    )
    return SpanModel(
        ensemble, dict(zip(ensemble.labelers, reliabilities.tolist())), weights
    )


def find_personal_data(
    docs: DataFrame, model: SpanModel, text_col: str = "text", threshold: float = 0.5
) -> DataFrame:
    """Add or replace a ``spans`` column with the PII detected in each row's full text, without a shuffle.

    A span has a ``kind``, a ``start`` and an exclusive ``end`` in code points, and the classifier's ``probability``.
    ``base`` marks the e-mail addresses, IP addresses, cards and phone numbers that match the strict patterns; these
    are kept regardless of the classifier's score. Spans with the same start follow the order of ``KINDS``. Null and
    empty texts have no spans, duplicate rows get identical spans, and empty input gives an empty result.
    """

    def detect_spans(texts: list[str]) -> dict[str, list]:
        return {"spans": [model.find(text, threshold) for text in texts]}

    return with_struct_fields(
        docs,
        build_struct_column(detect_spans, f"spans {_SPANS_TYPE}", text_of(text_col)),
    )


def redact(
    docs: DataFrame, model: SpanModel, text_col: str = "text", threshold: float = 0.5
) -> DataFrame:
    """Replace each PII span with its kind, such as ``[EMAIL]``. Null texts and other columns are unchanged."""

    def redact_text(text: str) -> str:
        parts, position = [], 0
        for kind, start, end, _, _ in model.find(text, threshold):
            if start >= position:
                parts += text[position:start], f"[{kind.upper()}]"
            position = max(position, end)
        return "".join(parts) + text[position:]

    fields = build_struct_column(
        lambda texts: {"text": list(map(redact_text, texts))},
        "text string",
        text_of(text_col),
    )
    return docs.withColumn(
        text_col, F.when(F.col(quoted(text_col)).isNotNull(), fields["text"])
    )


def estimate_reliabilities(
    patterns: np.ndarray, counts: np.ndarray, num_iterations: int = 200
) -> np.ndarray:
    """Estimate each labeler's accuracy when it does not abstain, given the voting patterns and their counts.

    Assumes that labelers make independent errors and are no worse than chance.
    """
    reliabilities = np.full(patterns.shape[1], _PRIOR_RELIABILITY)
    for _ in range(num_iterations):
        pii_probs = sigmoid(patterns @ np.log(reliabilities / (1 - reliabilities)))
        correct_votes = (counts * pii_probs) @ (patterns > 0) + (
            counts * (1 - pii_probs)
        ) @ (patterns < 0)
        total_votes = counts @ (patterns != 0)
        reliabilities = (
            (correct_votes + _PRIOR_RELIABILITY * _PRIOR_VOTES)
            / (total_votes + _PRIOR_VOTES)
        ).clip(0.5, 0.99)
    return reliabilities


def _features(candidate: Candidate) -> list[str]:
    shape = re.sub(r"[^\W\d]+", "a", re.sub(r"\d+", "9", candidate.value))
    return [
        f"{candidate.kind} shape {shape if len(shape) <= 16 else 'irregular'}",
        f"{candidate.kind} length {min(len(candidate.value), 41)}",
        *(f"{candidate.kind} after {word}" for word in candidate.before),
        *(f"{candidate.kind} before {word}" for word in candidate.after[:1]),
        *(
            f"{candidate.kind} holds {word}"
            for word in (
                candidate.words if candidate.kind in ("name", "address") else ()
            )
        ),
    ]


def _format_vote_feature(labeler: str, vote: int) -> str:
    return f"{labeler} votes {vote:+d}"


def _fit_classifier(
    feature_lists: Sequence[Sequence[str]],
    targets: np.ndarray,
    sample_weights: np.ndarray,
) -> dict[str, float]:
    """Fit a logistic regression on soft labels and return the weight of each feature."""
    feature_index = {
        name: idx
        for idx, name in enumerate(sorted(set(chain.from_iterable(feature_lists))))
    }
    features = SparseRows.of_indicators(
        [[feature_index[name] for name in row] for row in feature_lists],
        len(feature_index),
    )
    return dict(
        zip(
            feature_index,
            fit_logistic(features, targets, sample_weights, _L2_PENALTY).tolist(),
        )
    )
