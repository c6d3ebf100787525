"""Rule-based URL filtering that falls back to the likelihood ratio of two character language models.

One smoothed variable-order Markov model is trained on allowed URLs and another on blocked URLs. The difference between
a URL's per-character log-likelihoods is converted to a probability, calibrated on held-out URLs.
"""

import string
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gaugeworks.functions import literal, named
from gaugeworks.llm.arrays import sigmoid
from gaugeworks.llm.columns import text_of
from gaugeworks.llm.fitting import minimise
from gaugeworks.llm.ngram_scoring import with_scores
from gaugeworks.llm.ngrams import (
    HELD_OUT,
    CharacterModels,
    collect_models,
    count_ngrams,
    compute_witten_bell_weights,
)
from gaugeworks.operators.lookup import row_hash

ALLOW, BLOCK = "allow", "block"

_HOST_AND_PATH = "://([^/?#]*)([^?#]*)"
_BINS_PER_BIT = 100


@dataclass(frozen=True)
class Rule:
    """An allow or block rule matching a lower-case ``host``, including its subdomains, and a ``path`` prefix."""

    verdict: str
    host: str
    path: str = "/"

    def __post_init__(self):
        if self.verdict not in (ALLOW, BLOCK):
            raise ValueError(
                f"a verdict is {ALLOW!r} or {BLOCK!r}, not {self.verdict!r}"
            )


@dataclass(frozen=True)
class UrlModel:
    """Language models for allowed and blocked URLs, with a linear calibration from log ratio to log-odds."""

    models: CharacterModels
    slope: float = 1.0
    intercept: float = 0.0


def apply_rules(
    df: DataFrame, rules: Sequence[Rule], url_col: str = "url"
) -> DataFrame:
    """Add or replace the columns ``host``, ``path``, ``rule`` (the longest match) and its ``verdict``.

    The host follows the first ``://`` and has A-Z lower-cased; the path ends at the query or fragment, if any. Both
    are empty if the URL is null or has no ``://``. Ties between rules of equal length go to the longer host, then to
    the block rule. If no rule matches, ``rule`` and ``verdict`` are null.
    """
    host, path = (
        F.regexp_extract(text_of(url_col), _HOST_AND_PATH, group) for group in (1, 2)
    )
    df = df.withColumns(
        {
            "host": F.translate(host, string.ascii_uppercase, string.ascii_lowercase),
            "path": path,
        }
    )
    ranked = sorted(
        rules,
        key=lambda rule: (len(rule.host + rule.path), len(rule.host), rule.verdict),
        reverse=True,
    )
    rules_expr = ", ".join(
        f"({literal(rule.host)}, {literal(rule.path)}, {literal(rule.verdict)})"
        for rule in ranked
    )
    rules_expr = f"cast(array({rules_expr}) AS array<struct<host: string, path: string, verdict: string>>)"
    is_match = (
        "endswith('.' || host, '.' || _rule.host) AND startswith(path, _rule.path)"
    )
    best_match = F.expr(f"get(filter({rules_expr}, _rule -> {is_match}), 0)")
    return df.withColumns(
        {
            "rule": F.concat(best_match["host"], best_match["path"]),
            "verdict": best_match["verdict"],
        }
    )


def fit_url_model(
    df: DataFrame, order: int = 6, min_context: int = 5, max_ngrams: int = 2_000_000
) -> UrlModel:
    """Fit a model to the ``host``, ``path`` and ``verdict`` of all rows with a verdict, including duplicates.

    Each character is predicted from a context of up to ``order`` - 1 characters seen at least ``min_context`` times.
    At most ``max_ngrams`` n-grams are broadcast. The rest are looked up with a join, which gives the same results.
    """
    examples_df = df.filter(F.col("verdict").isin(ALLOW, BLOCK))
    # The origin hash distinguishes duplicate URLs so that a join can spread them across partitions.
    examples_df = examples_df.select(
        *named(label="verdict", text="concat_ws('', host, path)", origin=row_hash(df))
    )
    calibration_models, final_models = collect_models(
        compute_witten_bell_weights(count_ngrams(examples_df, order), min_context),
        order,
        max_ngrams,
    )

    scored_df = _with_url_scores(
        examples_df.filter(HELD_OUT), UrlModel(calibration_models), F.col("text")
    )
    bins = scored_df.filter("log_ratio IS NOT NULL").groupBy(
        *named(step=f"round(log_ratio * {_BINS_PER_BIT})")
    )
    histogram = bins.agg(
        *named(size="count(*)", blocked=f"count_if(label = '{BLOCK}')")
    ).collect()
    return UrlModel(
        final_models, *_calibrate(*np.array(sorted(histogram), float).reshape(-1, 3).T)
    )


def classify_urls(
    df: DataFrame,
    rules: Sequence[Rule],
    model: UrlModel | None = None,
    url_col: str = "url",
    threshold: float = 0.5,
) -> DataFrame:
    """Run ``apply_rules``, add the model's ``log_ratio`` and ``block_probability``, and fill in any null ``verdict``.

    A URL that matches no rule is blocked if its probability exceeds ``threshold``. By default, the model is trained on
    the rows labelled by the rules. If a URL has neither host nor path, or the model has not seen both verdicts, the
    probability is null and the URL is allowed. A probability equal to the threshold is also allowed. Long URLs are not
    truncated, duplicate rows get identical results, and empty input gives an empty result. Scoring needs no shuffle
    if the whole model was broadcast.
    """
    labelled_df = apply_rules(df, rules, url_col)
    scored_df = _with_url_scores(
        labelled_df, model or fit_url_model(labelled_df), F.concat("host", "path")
    )
    model_verdict = F.when(F.col("block_probability") > threshold, BLOCK).otherwise(
        ALLOW
    )
    return scored_df.withColumn("verdict", F.coalesce("verdict", model_verdict))


def _with_url_scores(df: DataFrame, model: UrlModel, url: Column) -> DataFrame:
    """Add ``log_ratio``, in bits per character in favour of blocking, and the calibrated ``block_probability``."""
    has_both_labels = model.models.labels == [ALLOW, BLOCK]
    slope = model.slope
    intercept = model.intercept

    def score_batch(
        lengths: np.ndarray, entropies: np.ndarray
    ) -> dict[str, np.ndarray]:
        log_ratios = (
            entropies[:, 0] - entropies[:, 1]
            if has_both_labels
            else np.zeros(len(lengths))
        )
        is_scorable = (lengths > 0) & has_both_labels
        return {
            "log_ratio": np.ma.array(log_ratios, mask=~is_scorable),
            "block_probability": np.ma.array(
                sigmoid(slope * log_ratios + intercept), mask=~is_scorable
            ),
        }

    return with_scores(
        df, model.models, score_batch, "log_ratio double, block_probability double", url
    )


def _calibrate(
    bins: np.ndarray, counts: np.ndarray, blocked: np.ndarray
) -> tuple[float, float]:
    """Fit Platt scaling to a histogram of log ratios. Return the identity mapping if either verdict is missing."""
    allowed = counts - blocked
    if not (blocked.any() and allowed.any()):
        return 1.0, 0.0
    targets = blocked * (blocked.sum() + 1) / (blocked.sum() + 2) + allowed / (
        allowed.sum() + 2
    )
    features = np.column_stack([bins / _BINS_PER_BIT, np.ones(len(bins))])

    def compute_loss_and_gradient(params: np.ndarray) -> tuple[float, np.ndarray]:
        logits = features @ params
        return counts @ np.logaddexp(0, logits) - targets @ logits, features.T @ (
            counts * sigmoid(logits) - targets
        )

    slope, intercept = minimise(
        compute_loss_and_gradient, np.array([1.0, 0.0]), lower=np.array([0, -np.inf])
    )
    return float(slope), float(intercept)
