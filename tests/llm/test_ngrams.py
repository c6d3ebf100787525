"""Tests that character n-gram models match reference implementations of the smoothing formulas."""

import math
from collections import Counter

import numpy as np
import pytest

from gaugeworks.llm import ngrams
from gaugeworks.llm.ngrams import (
    ALPHABET_SIZE,
    collect_models,
    count_ngrams,
    kneser_ney,
    compute_witten_bell_weights,
)
from gaugeworks.sources.dataset import create_local_df
from tests.llm.corpus import make_text

TEXTS = [make_text(seed, 12, "aabcdé😀") for seed in range(20)]
PROBE_TEXTS = ["abc dé", "unseen", "", make_text(99, 30, "abcé😀")]


def trigrams(text):
    padded = f"  {text} "
    return [padded[start : start + 3] for start in range(len(text) + 1)]


def plain_kneser_ney(gram):
    counts_by_order = [Counter(gram for text in TEXTS for gram in trigrams(text))]
    while len(counts_by_order) < 3:
        counts_by_order.insert(
            0,
            Counter(higher_order_gram[1:] for higher_order_gram in counts_by_order[0]),
        )
    probability = 1 / ALPHABET_SIZE
    for order, counts in enumerate(counts_by_order, 1):
        n1, n2 = (list(counts.values()).count(frequency) + 1 for frequency in (1, 2))
        discount = n1 / (n1 + 2 * n2)
        if context_counts := [
            count for other, count in counts.items() if other[:-1] == gram[-order:-1]
        ]:
            probability = (
                max(counts[gram[-order:]] - discount, 0)
                + discount * len(context_counts) * probability
            ) / sum(context_counts)
    return probability


def plain_witten_bell(gram):
    probability = 1 / ALPHABET_SIZE
    for order in (1, 2, 3):
        counts = Counter(other[-order:] for text in TEXTS for other in trigrams(text))
        if (
            sum(
                context_counts := [
                    count
                    for other, count in counts.items()
                    if other[:-1] == gram[-order:-1]
                ]
            )
            >= 30
        ):
            probability = (
                counts[gram[-order:]] + len(context_counts) * probability
            ) / (sum(context_counts) + len(context_counts))
    return probability


@pytest.fixture(scope="module")
def counts(spark):
    return count_ngrams(
        create_local_df(
            spark, [("x", text) for text in TEXTS], "label string, text string"
        ),
        3,
    )


@pytest.mark.parametrize(
    ("smooth", "plain"),
    [
        (kneser_ney, plain_kneser_ney),
        (lambda df: compute_witten_bell_weights(df, 30), plain_witten_bell),
    ],
)
def test_cross_entropies_match_reference_regardless_of_chunk_size(
    counts, smooth, plain, monkeypatch
):
    _, models = collect_models(smooth(counts), 3, 10_000)
    expected = [
        -sum(math.log2(plain(gram)) for gram in trigrams(text)) / (len(text) + 1)
        for text in PROBE_TEXTS
    ]
    assert models.cross_entropies(PROBE_TEXTS)[:, 0] == pytest.approx(expected)
    monkeypatch.setattr(ngrams, "_CHARACTERS_AT_ONCE", 7)
    assert models.cross_entropies(PROBE_TEXTS)[:, 0] == pytest.approx(expected)


def test_pruned_model_respects_size_limit_and_sums_to_one(counts):
    _, models = collect_models(kneser_ney(counts), 3, 60)
    assert 0 < len(models.weights[0].keys) <= 60
    alphabet = [*range(1, ALPHABET_SIZE), ord("😀")]
    for context in ("aa", " b", "zz"):
        (probabilities,) = models.probabilities(
            np.array(
                [[*map(ord, context), code_point] for code_point in alphabet], np.uint32
            )
        )
        assert probabilities.sum() == pytest.approx(1)
