"""Language identification with an interpolated Kneser-Ney character model per language.

Each text is normalised to lower-case words and assigned the language with the lowest cross-entropy in bits per
character. Held-out examples calibrate each language's rejection threshold and the sharpness (inverse temperature)
that converts cross-entropy differences into probabilities.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gaugeworks.functions import named, quoted
from gaugeworks.llm.arrays import log_sum_exp
from gaugeworks.llm.columns import text_of
from gaugeworks.llm.ngram_scoring import with_scores
from gaugeworks.llm.ngrams import (
    ALPHABET_SIZE,
    HELD_OUT,
    CharacterModels,
    collect_models,
    count_ngrams,
    kneser_ney,
)
from gaugeworks.llm.words import normalise_texts
from gaugeworks.operators.lookup import row_hash

UNDETERMINED = "und"

_SHARPNESS_CHOICES = tuple(2.0**power for power in range(-5, 2))
_BINS_PER_BIT = 50


@dataclass(frozen=True)
class LanguageModel:
    """Per-language character models, their cross-entropy rejection thresholds, and the softmax inverse temperature."""

    models: CharacterModels
    limits: np.ndarray
    sharpness: float


def fit_languages(
    docs: DataFrame,
    text_col: str = "text",
    lang_col: str = "lang",
    order: int = 4,
    false_rejection_rate: float = 0.005,
    max_ngrams: int = 2_000_000,
) -> LanguageModel:
    """Fit a model per language on all labelled rows whose text contains a letter. Rows are not deduplicated.

    About ``false_rejection_rate`` of a language's own texts will be rejected, fewer if it has few examples.
    At most ``max_ngrams`` n-grams are broadcast. The rest are looked up with a join, which gives the same results.
    """
    # The origin hash distinguishes rows with the same text, so a join can spread them across partitions.
    metadata_cols = named(label=f"string({quoted(lang_col)})", origin=row_hash(docs))
    examples = docs.select(*metadata_cols, text_of(text_col).alias("text"))
    examples = examples.filter("label IS NOT NULL")
    calibration_models, final_models = collect_models(
        kneser_ney(count_ngrams(examples, order, _normalise_texts)), order, max_ngrams
    )

    stats = (
        _collect_calibration_stats(examples.filter(HELD_OUT), calibration_models)
        if calibration_models.labels
        else []
    )
    limits = [
        _compute_rejection_threshold(
            sorted(
                (row.step, row.size)
                for row in stats
                if row.label == label and row.right
            ),
            false_rejection_rate,
        )
        for label in final_models.labels
    ]
    losses = [
        math.fsum(row.losses[i] for row in stats)
        for i in range(len(_SHARPNESS_CHOICES))
    ]
    sharpness = _SHARPNESS_CHOICES[np.argmin(np.round(losses, 6))] if stats else 1.0
    return LanguageModel(final_models, np.array(limits), sharpness)


def identify_language(
    docs: DataFrame, model: LanguageModel, text_col: str = "text"
) -> DataFrame:
    """Add language prediction columns based only on each row's full text, replacing any with the same names.

    - ``lang_pred``: the trained language with the lowest cross-entropy, with ties going to the first by name;
    - ``score``: the probability that the prediction is correct;
    - ``cross_entropy``: in bits per character;
    - ``rejected``: whether the cross-entropy exceeds the predicted language's rejection threshold.

    A text that is null or has no letters is rejected as ``und``, with score 0 and a null cross-entropy. So is every
    text if the model has no languages. Duplicate rows get the same result, and empty input returns an empty result.
    No shuffle is needed if the whole model was broadcast.
    """
    schema = "lang_pred string, score double, cross_entropy double, rejected boolean"
    predict = partial(
        _predict_languages, model.models.labels, model.limits, model.sharpness
    )
    return with_scores(
        docs, model.models, predict, schema, text_of(text_col), prepare=_normalise_texts
    )


def _predict_languages(
    languages: list[str],
    limits: np.ndarray,
    sharpness: float,
    lengths: np.ndarray,
    entropies: np.ndarray,
) -> dict[str, Sequence]:
    """Compute the output columns of ``identify_language`` for a batch of texts."""
    is_scorable = (lengths > 0) & bool(languages)
    predictions = np.full(len(lengths), UNDETERMINED, object)
    scores = np.zeros(len(lengths))
    min_entropies = np.zeros(len(lengths))
    rejected = ~is_scorable
    if is_scorable.any():
        entropies = entropies[is_scorable]
        best_indices = entropies.argmin(axis=1)
        # Treat "unknown language" as an extra class whose cross-entropy is the rejection threshold.
        log_probs = _compute_log_probabilities(
            np.column_stack([entropies, limits[best_indices]]),
            lengths[is_scorable],
            sharpness,
        )
        predictions[is_scorable] = np.array(languages, object)[best_indices]
        scores[is_scorable] = np.exp(
            log_probs[np.arange(len(best_indices)), best_indices]
        )
        min_entropies[is_scorable] = entropies.min(axis=1)
        rejected[is_scorable] = min_entropies[is_scorable] > limits[best_indices]
    min_entropies = np.ma.array(min_entropies, mask=~is_scorable)
    return {
        "lang_pred": predictions,
        "score": scores,
        "cross_entropy": min_entropies,
        "rejected": rejected,
    }


def _normalise_texts(texts: Sequence[str]) -> list[str]:
    """Normalise each text to words separated by single spaces, or to an empty string if it has no letters.

    Unicode marks are kept because many scripts use them for vowels.
    """
    return [
        " ".join(text.split()) if any(map(str.isalpha, text)) else ""
        for text in normalise_texts(texts, "LM")
    ]


def _compute_log_probabilities(
    entropies: np.ndarray, lengths: np.ndarray, sharpness: float
) -> np.ndarray:
    """Return per-class log-probabilities. Logits scale with sqrt(length) because characters are highly correlated."""
    logits = -sharpness * np.sqrt(lengths + 1)[:, None] * entropies
    return logits - log_sum_exp(logits)[:, None]


def _collect_calibration_stats(held_out: DataFrame, models: CharacterModels) -> list:
    """Collect a histogram of held-out cross-entropies, with the log loss for each candidate sharpness."""
    label_index = {label: i for i, label in enumerate(models.labels)}

    def evaluate_batch(
        lengths: np.ndarray, entropies: np.ndarray, labels: list[str]
    ) -> dict[str, Sequence]:
        true_indices = np.arange(len(labels)), [label_index[label] for label in labels]
        log_probs = np.column_stack(
            [
                _compute_log_probabilities(entropies, lengths, sharpness)[true_indices]
                for sharpness in _SHARPNESS_CHOICES
            ]
        )
        return {
            "usable": lengths > 0,
            "right": entropies[true_indices] == entropies.min(axis=1),
            "step": np.ceil(entropies[true_indices] * _BINS_PER_BIT).astype(np.int32),
            # Clip the loss so that mislabelled examples do not flatten every score.
            "losses": np.minimum(-log_probs, 5).tolist(),
        }

    schema = "usable boolean, right boolean, step int, losses array<double>"
    examples = held_out.filter(F.col("label").isin(models.labels))
    scored = with_scores(
        examples,
        models,
        evaluate_batch,
        schema,
        F.col("text"),
        F.col("label"),
        prepare=_normalise_texts,
    )
    losses = F.array(
        *(F.sum(F.col("losses")[i]) for i in range(len(_SHARPNESS_CHOICES)))
    )
    bins = scored.filter("usable").groupBy("label", "right", "step")
    return bins.agg(F.count("*").alias("size"), losses.alias("losses")).collect()


def _compute_rejection_threshold(
    histogram: list[tuple[int, int]], false_rejection_rate: float
) -> float:
    """Return an upper quantile of a language's own cross-entropies, plus a margin that shrinks with sample size."""
    if not histogram:
        return math.log2(ALPHABET_SIZE)
    bins, counts = np.array(histogram).T
    quantile = (
        bins[
            np.searchsorted(
                np.cumsum(counts), (1 - false_rejection_rate) * counts.sum()
            )
        ]
        / _BINS_PER_BIT
    )
    return quantile * (1 + 1 / math.sqrt(counts.sum()))
