"""Toxicity grading with cumulative-link ordinal regression on sparse word features.

P(grade > g) = sigmoid(dot(weights, features) - threshold[g]). All grades share the weights and differ only in their
ordered thresholds, so the cumulative probabilities are monotonic and can be summed into an expected severity.

Features are log-scaled counts of words and word prefixes. Weights are non-negative, so benign words cannot offset
abusive ones. A text's score is the maximum over its passages: overlapping windows that cover the whole text, plus one
passage that pools all explicit insults regardless of position. Longer texts contain more chance matches, so each term
is discounted by its frequency in clean labelled text. A term that never occurs in clean text is never discounted.
"""

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gaugeworks.functions import literal, named, quoted
from gaugeworks.llm.arrays import sigmoid
from gaugeworks.llm.columns import (
    iter_chunk_slices,
    build_struct_column,
    text_of,
    with_struct_fields,
)
from gaugeworks.llm.fitting import SparseRows, bounded_sample, minimise
from gaugeworks.llm.words import normalise_texts
from gaugeworks.workspace import stage_with_metrics

_STEM_LENGTHS = (3, 4, 5, 6)
# Sliding window stride in words. Each window is twice this long.
_WINDOW_STEP = 200
# An explicit insult must occur in at least this many toxic examples, plus this many per clean example containing it.
_MIN_TOXIC_TERM_DOCS = 5
_L2_PENALTY = 0.02
_HASH_MULTIPLIERS = np.random.default_rng(0).integers(1 << 62, size=4) | 1


@dataclass(frozen=True)
class Term:
    """A word, or a prefix followed by ``*``, with its match rate per word of clean text."""

    form: str
    clean_rate: float
    plain_insult: bool


@dataclass(frozen=True)
class SeverityModel:
    """Ordinal model with a weight per selected term and a threshold between each pair of adjacent ``grades``."""

    grades: np.ndarray
    thresholds: np.ndarray
    weights: Mapping[Term, float]

    def assess(self, texts: Sequence[str]) -> dict[str, Sequence]:
        """Compute the columns added by ``score_toxicity``, except for the ``toxic`` flag."""
        matches = _TermMatches(texts, list(self.weights))
        weights = np.array(list(self.weights.values()))
        # Texts with no matches stay at -inf, giving a toxic probability of zero.
        scores = np.full(len(texts), -np.inf)
        for doc_indices, features in matches.passages():
            np.maximum.at(
                scores,
                doc_indices[features.rows],
                features.times(weights)[features.rows],
            )
        exceedance_probs = sigmoid(scores[:, None] - self.thresholds)
        return {
            "severity": self.grades[0] + exceedance_probs @ np.diff(self.grades),
            "grade": self.grades[(exceedance_probs > 0.5).sum(axis=1)],
            "toxic_probability": exceedance_probs.max(axis=1, initial=0),
        }


def fit_severity(
    docs_df: DataFrame,
    labels_df: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    grade_col: str = "grade",
    max_examples: int = 30_000,
    max_terms: int = 2_000,
    l1_penalty: float = 0.5,
) -> SeverityModel:
    """Fit a severity model to documents with integer grades in ``labels_df``, starting from 0 for clean.

    At most ``max_examples`` labels are used, hash-sampled with an equal quota per grade and reweighted to the original
    distribution. Spark selects the ``max_terms`` terms most associated with toxic grades, and only their counts are
    collected. ``l1_penalty`` then drives most of their weights to zero.

    Null ids and null or negative grades are ignored. Exact duplicates and most near-duplicates are removed within each
    grade. With fewer than two grades in the examples, the model classifies nothing as toxic.
    """
    graded_df = labels_df.select(
        *named(id=quoted(id_col), grade=f"int({quoted(grade_col)})")
    )
    graded_df = graded_df.filter("id IS NOT NULL AND grade >= 0")
    totals = dict(graded_df.groupBy("grade").count().collect()) or {0: 0}
    quota = max(max_examples // len(totals), 1)
    samples = (
        bounded_sample(graded_df.filter(F.col("grade") == grade), quota, total)
        for grade, total in totals.items()
    )
    texts_df = docs_df.select(
        F.col(quoted(id_col)).alias("id"), text_of(text_col).alias("text")
    )
    train_df = texts_df.join(F.broadcast(reduce(DataFrame.union, samples)), "id")
    train_df = with_struct_fields(
        train_df,
        build_struct_column(
            _compute_minhash_signatures, "signature long", F.col("text")
        ),
    )
    train_df = train_df.groupBy("signature", "grade").agg(
        *named(text="min(text)", toxic=f"int(grade > {min(totals)})")
    )
    clean_words_expr = (
        r"sum(if(toxic = 0, regexp_count(text, r'[\p{L}\p{M}\p{N}]+'), 0))"
    )
    metric_exprs = {
        "size": "count(*)",
        "toxic_share": "avg(toxic)",
        "clean_words": clean_words_expr,
    }
    train_df, metrics = stage_with_metrics(train_df, **metric_exprs)
    if metrics["size"] > max_examples:
        # This only happens when many distinct texts share an id and the join fans out.
        train_df, metrics = stage_with_metrics(
            bounded_sample(train_df, max_examples, metrics["size"]), **metric_exprs
        )

    terms = (
        _select_predictive_terms(train_df, max_terms, **metrics)
        if metrics["size"]
        else []
    )
    if not terms:
        return SeverityModel(np.zeros(1, np.int32), np.zeros(0), {})
    features, labels = _collect_features(train_df, terms)
    grades, ranks = np.unique(labels, return_inverse=True)
    sample_weights = np.array(
        [max(totals[grade] / quota, 1) for grade in grades.tolist()]
    )[ranks]
    weights, thresholds = _fit_cumulative_link(
        features, ranks, sample_weights / sample_weights.min(), l1_penalty
    )
    nonzero_weights = {
        term: float(weight) for term, weight in zip(terms, weights) if weight > 0
    }
    return SeverityModel(grades, thresholds, nonzero_weights)


def score_toxicity(
    df: DataFrame, model: SeverityModel, text_col: str = "text", threshold: float = 0.5
) -> DataFrame:
    """Score the full text of each row without a shuffle, adding or replacing these columns:

    - ``severity``: the expected grade;
    - ``grade``: the median grade;
    - ``toxic_probability``: the probability of any grade above the lowest;
    - ``toxic``: whether that probability exceeds ``threshold``.

    Text with no model terms, including null or empty text, gets the lowest grade with probability 1. A probability
    equal to the threshold is not toxic. Duplicate rows get identical scores, and empty input gives an empty result.
    """
    return with_struct_fields(df, _predict_severity(model, text_col)).withColumn(
        "toxic", F.col("toxic_probability") > threshold
    )


def drop_toxic(
    df: DataFrame, model: SeverityModel, text_col: str = "text", threshold: float = 0.5
) -> DataFrame:
    """Drop the rows that ``score_toxicity`` would flag as toxic, leaving the columns unchanged."""
    return df.filter(
        _predict_severity(model, text_col)["toxic_probability"] <= threshold
    )


def _predict_severity(model: SeverityModel, text_col: str) -> Column:
    return build_struct_column(
        model.assess,
        "severity double, grade int, toxic_probability double",
        text_of(text_col),
    )


def _compute_minhash_signatures(texts: Sequence[str]) -> dict[str, list[int]]:
    """Compute each text's MinHash over 32-byte shingles. Near-duplicates usually collide; other texts rarely do.

    Without deduplication, near-duplicates of one toxic text would make all of its words appear abusive.
    """
    padded = (text.encode().ljust(32) for text in texts)
    shingles_by_text = (
        np.ndarray((len(data) - 31, 4), "<i8", data, strides=(1, 8)) for data in padded
    )
    return {
        "signature": [
            (shingles @ _HASH_MULTIPLIERS).min() for shingles in shingles_by_text
        ]
    }


class _TokenisedTexts:
    """Dictionary-encoded tokens: ``codes`` holds each token's vocabulary index and ``owners`` its text index."""

    def __init__(self, texts: Sequence[str]):
        tokens = pc.ascii_split_whitespace(
            pa.array(
                [text.strip() for text in normalise_texts(texts, "LMN")], pa.string()
            )
        )
        encoded = tokens.flatten().dictionary_encode()
        self.owners = pc.list_parent_indices(tokens).to_numpy()
        self.codes = encoded.indices.to_numpy()
        self._distinct = encoded.dictionary

    def terms(self) -> list[pa.Array]:
        """Return the distinct words, then their prefixes (null if too short) to match inflections and compounds."""
        words = self._distinct
        lengths = pc.utf8_length(self._distinct)
        stems = (
            pc.binary_join_element_wise(pc.utf8_slice_codeunits(words, 0, n), "*", "")
            for n in _STEM_LENGTHS
        )
        forms = zip((1, *_STEM_LENGTHS), (words, *stems))
        return [
            pc.if_else(pc.greater_equal(lengths, min_length), form, None)
            for min_length, form in forms
        ]


def _count_pairs(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the sorted distinct pairs from two arrays of non-negative 32-bit values, with their counts."""
    pairs, counts = np.unique(left.astype(np.int64) << 32 | right, return_counts=True)
    return pairs >> 32, pairs & 0xFFFFFFFF, counts


class _TermMatches:
    """All term matches in a batch of texts, used to build feature matrices with one column per term."""

    def __init__(self, texts: Sequence[str], terms: Sequence[Term]):
        tokens = _TokenisedTexts(texts)
        vocabulary = pa.array([term.form for term in terms], pa.string())
        positions, columns = [], []
        for form in tokens.terms():
            term_ids = (
                pc.index_in(form, vocabulary).fill_null(-1).to_numpy()[tokens.codes]
            )
            positions.append(np.flatnonzero(term_ids >= 0))
            columns.append(term_ids[term_ids >= 0])
        self._places = np.concatenate(positions)
        self._columns = np.concatenate(columns)
        self._owners = tokens.owners[self._places]
        self._lengths = np.bincount(tokens.owners, minlength=len(texts))
        self._rates = np.array([term.clean_rate for term in terms], float)
        self._plain = np.array([term.plain_insult for term in terms], bool)

    def by_text(self, selection: np.ndarray | slice = slice(None)) -> SparseRows:
        """Build features from the selected matches, with one row per text."""
        rows, columns, counts = _count_pairs(
            self._owners[selection], self._columns[selection]
        )
        values = _compute_term_features(
            counts, self._rates[columns], self._lengths[rows], self._lengths[rows]
        )
        return SparseRows(rows, columns, values, (len(self._lengths), len(self._rates)))

    def passages(self) -> Iterator[tuple[np.ndarray, SparseRows]]:
        """Yield text indices and passage features for the explicit insults, then for two offset sets of windows."""
        doc_indices = np.arange(len(self._lengths))
        width = 2 * _WINDOW_STEP
        yield doc_indices, self.by_text(
            np.isin(self._places, self._places[self._plain[self._columns]])
        )
        positions = (
            self._places - (np.cumsum(self._lengths) - self._lengths)[self._owners]
        )
        for shift in (0, _WINDOW_STEP):
            window_counts = (self._lengths + shift) // width + 1
            window_docs = np.repeat(doc_indices, window_counts)
            offsets = np.cumsum(window_counts) - window_counts
            rows, columns, counts = _count_pairs(
                offsets[self._owners] + (positions + shift) // width, self._columns
            )
            lengths = self._lengths[window_docs[rows]]
            values = _compute_term_features(
                counts, self._rates[columns], np.minimum(lengths, width), lengths
            )
            yield window_docs, SparseRows(
                rows, columns, values, (len(window_docs), len(self._rates))
            )


def _compute_term_features(
    counts: np.ndarray, rates: np.ndarray, spans: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Weight log-scaled counts by the probability that no span of an equally long clean text has as many matches.

    A chance match starts such a cluster if ``k`` more follow it. With ``m`` expected matches per span, the probability
    of this is at most ``m ** k / k!``.
    """
    extra_matches = counts - 1
    expected = np.maximum(rates * spans, np.finfo(float).tiny)
    log_factorials = np.cumsum(np.log(np.arange(counts.max(initial=0)).clip(1)))
    cluster_probs = np.exp(
        np.minimum(extra_matches * np.log(expected) - log_factorials[extra_matches], 0)
    )
    return np.log1p(counts) * np.exp(-rates * lengths * cluster_probs)


def _collect_features(
    train_df: DataFrame, terms: Sequence[Term]
) -> tuple[SparseRows, np.ndarray]:
    """Collect features and grades to the driver, sorted by text hash so the order depends only on the texts."""

    def extract_features(texts: list[str]) -> dict[str, list]:
        features = _TermMatches(texts, terms).by_text()
        row_ends = np.cumsum(np.bincount(features.rows, minlength=len(texts)))[:-1]
        columns = features.columns.astype(np.int32)
        values = features.values.astype(np.float32)
        return {
            "columns": np.split(columns, row_ends),
            "values": np.split(values, row_ends),
        }

    features_df = with_struct_fields(
        train_df,
        build_struct_column(
            extract_features, "columns array<int>, values array<float>", F.col("text")
        ),
    )
    table = (
        features_df.selectExpr("xxhash64(text) AS draw", "grade", "columns", "values")
        .toArrow()
        .sort_by("draw")
    )
    coo_arrays = pc.list_parent_indices(table["columns"]), *map(
        pc.list_flatten, (table["columns"], table["values"])
    )
    return (
        SparseRows(
            *(array.to_numpy() for array in coo_arrays), (len(table), len(terms))
        ),
        table["grade"].to_numpy(),
    )


def _select_predictive_terms(
    train_df: DataFrame, max_terms: int, size: int, toxic_share: float, clean_words: int
) -> list[Term]:
    """Select the terms whose presence is most strongly correlated with a grade above the lowest."""

    def count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in iter_chunk_slices(batch["text"]):
                tokens = _TokenisedTexts(batch["text"][chunk].to_pylist())
                toxic = batch["toxic"][chunk].to_numpy()
                doc_indices, word_ids, _ = _count_pairs(tokens.owners, tokens.codes)
                terms = pa.concat_arrays(tokens.terms()).dictionary_encode()
                forms = (
                    terms.indices.fill_null(-1)
                    .to_numpy()
                    .reshape(len(_STEM_LENGTHS) + 1, -1)
                )
                clean_word_counts = np.bincount(
                    tokens.codes[toxic[tokens.owners] == 0], minlength=forms.shape[1]
                )
                clean_matches = np.bincount(
                    forms[forms >= 0],
                    np.broadcast_to(clean_word_counts, forms.shape)[forms >= 0],
                ).astype(np.int64)
                term_ids = forms[:, word_ids]
                doc_indices, term_ids, _ = _count_pairs(
                    np.broadcast_to(doc_indices, term_ids.shape)[term_ids >= 0],
                    term_ids[term_ids >= 0],
                )
                doc_freqs = np.bincount(term_ids), np.bincount(
                    term_ids[toxic[doc_indices] > 0], minlength=len(terms.dictionary)
                )
                yield pa.record_batch(
                    [terms.dictionary, *doc_freqs, clean_matches],
                    ["term", "n", "toxic", "clean_matches"],
                )

    counts_df = train_df.select("text", "toxic").mapInArrow(
        count_terms, "term string, n long, toxic long, clean_matches long"
    )
    counts_df = counts_df.groupBy("term").agg(
        *named(n="sum(n)", toxic="sum(toxic)", clean_matches="sum(clean_matches)")
    )
    score_expr = f"(toxic - n * {literal(toxic_share)}) / sqrt(n * ({size} + 1 - n))"
    is_explicit_insult = (
        f"NOT endswith(term, '*') AND toxic >= {_MIN_TOXIC_TERM_DOCS} * (n - toxic + 1)"
    )
    ranked_df = (
        counts_df.filter(f"n > 1 AND {score_expr} > 1e-9")
        .orderBy(F.expr(score_expr).desc(), "term")
        .limit(max_terms)
    )
    top_terms = ranked_df.select(
        "term", "clean_matches", *named(plain=is_explicit_insult)
    ).collect()
    return [
        Term(row.term, row.clean_matches / max(clean_words, 1), row.plain)
        for row in top_terms
    ]


def _fit_cumulative_link(
    features: SparseRows,
    ranks: np.ndarray,
    sample_weights: np.ndarray,
    l1_penalty: float,
) -> tuple[np.ndarray, np.ndarray]:
    """Fit weights and thresholds by penalised maximum likelihood. Positive increments keep the thresholds ordered."""
    num_features = features.shape[1]
    num_cutpoints = ranks.max()
    l1_penalties = np.append(np.full(num_features - 1, l1_penalty), 0)

    def compute_loss_and_gradient(params: np.ndarray) -> tuple[float, np.ndarray]:
        weights = params[:num_features]
        cutpoints = np.concatenate(
            [[-np.inf], np.cumsum(params[num_features:]), [np.inf]]
        )
        scores = features.times(weights)
        # P(grade) = sigmoid(upper) - sigmoid(lower) = sigmoid(upper) * sigmoid(-lower) * (1 - exp(lower - upper))
        lower = cutpoints[ranks] - scores
        upper = cutpoints[ranks + 1] - scores
        gap_factor = -np.expm1(lower - upper)
        loss = sample_weights @ (
            np.logaddexp(0, -upper) + np.logaddexp(0, lower) - np.log(gap_factor)
        )
        grad_lower = sample_weights * (sigmoid(lower) + 1 / gap_factor - 1)
        grad_upper = -sample_weights * (sigmoid(-upper) + 1 / gap_factor - 1)
        grad_cutpoints = (
            np.bincount(ranks, grad_lower, num_cutpoints + 2)
            + np.bincount(ranks + 1, grad_upper, num_cutpoints + 2)
        )[1:-1]
        grad_weights = (
            l1_penalties
            + _L2_PENALTY * weights
            - features.transposed_times(grad_lower + grad_upper)
        )
        loss += (l1_penalties + _L2_PENALTY / 2 * weights) @ weights
        return loss, np.concatenate(
            [grad_weights, np.cumsum(grad_cutpoints[::-1])[::-1]]
        )

    lower_bounds = np.concatenate(
        [np.zeros(num_features), [-np.inf], np.full(num_cutpoints - 1, 1e-3)]
    )
    params = minimise(
        compute_loss_and_gradient,
        np.concatenate([np.zeros(num_features), np.ones(num_cutpoints)]),
        lower_bounds,
    )
    return params[:num_features], np.cumsum(params[num_features:])
