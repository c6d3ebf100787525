"""Character n-gram language models, counted and smoothed in Spark and stored as sorted arrays of hashes.

Each label, such as a language, has two models. The *final* model is trained on all of the label's examples. The
*trial* model excludes the held-out examples, so its scores on them can be used for calibration.
"""

from collections import defaultdict
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass, replace
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gaugeworks.functions import named
from gaugeworks.llm.columns import iter_chunk_slices
from gaugeworks.llm.words import to_code_points
from gaugeworks.workspace import stage

# Hold out one example in eight. Hashing the text keeps duplicates in the same split.
HELD_OUT = "pmod(xxhash64(text), 8) = 0"

# Below unigrams, every model backs off to a uniform distribution over this many characters.
ALPHABET_SIZE = 1 << 16

CONTEXT = "left(gram, length(gram) - 1)"

_CHARACTERS_AT_ONCE = 1 << 20
_SAME_CONTEXT = f"(PARTITION BY label, final, {CONTEXT})"


@dataclass(frozen=True)
class SortedTable:
    """A mapping from 64-bit hashes to values that uses binary search for lookups."""

    keys: np.ndarray
    values: np.ndarray

    def get(self, keys: np.ndarray, default: float) -> np.ndarray:
        if not len(self.keys):
            return np.full(len(keys), float(default))
        indices = np.searchsorted(self.keys, keys).clip(max=len(self.keys) - 1)
        return np.where(self.keys[indices] == keys, self.values[indices], default)


@dataclass(frozen=True)
class CharacterModels:
    """One interpolated character n-gram model per label.

    P(character | context) = weight(context + character) + backoff(context) * P(character | shorter context)

    For models too large for task memory, ``table`` holds all n-grams and the arrays hold only the most frequent
    contexts. ``ngram_scoring.with_scores`` combines the two; the methods of this class use only the arrays.
    """

    order: int
    labels: list[str]
    weights: list[SortedTable]
    backoffs: list[SortedTable]
    table: DataFrame | None = None

    def cross_entropies(self, texts: Sequence[str]) -> np.ndarray:
        """Return bits per character, with a row per text and a column per label. End of text counts as a character."""
        bits = np.zeros((len(texts), len(self.labels)))
        for batch in iter_ngram_batches(texts, self.order):
            for label_idx, probs in enumerate(self.probabilities(batch.grams)):
                np.subtract.at(
                    bits[:, label_idx], batch.owners, batch.sums(np.log2(probs))
                )
        return bits / np.array([len(text) + 1 for text in texts])[:, None]

    def probabilities(self, grams: np.ndarray) -> Iterator[np.ndarray]:
        """Yield, for each model, the probability of each row's last code point given the preceding ones."""
        hashes_by_order = [
            [
                np.unique(_hash_ngrams(part), return_inverse=True)
                for part in (grams[:, -size:], grams[:, -size:-1])
            ]
            for size in range(1, self.order + 1)
        ]
        for weights, backoffs in zip(self.weights, self.backoffs):
            probs = 1 / ALPHABET_SIZE
            for (keys, key_indices), (contexts, context_indices) in hashes_by_order:
                probs = (
                    weights.get(keys, 0)[key_indices]
                    + backoffs.get(contexts, 1)[context_indices] * probs
                )
            yield probs

    def has_contexts(self, grams: np.ndarray) -> np.ndarray:
        """Return whether each row's context is in memory. If so, it and its suffixes are loaded for every label."""
        contexts = _hash_ngrams(grams[:, :-1])
        return np.any(
            [backoffs.get(contexts, 0) > 0 for backoffs in self.backoffs], axis=0
        )


def count_ngrams(
    examples_df: DataFrame, order: int, prepare: Callable[[list[str]], list[str]] = list
) -> DataFrame:
    """Return the ``count`` of each ``gram`` of ``order`` characters per label and model.

    ``examples_df`` must have ``label`` and ``text`` columns. Each text is counted in full after ``prepare``; texts
    that end up empty are skipped. Counts are pre-aggregated within tasks, so only distinct n-grams are shuffled.
    """

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            partial_counts = []
            for chunk in iter_chunk_slices(batch["text"]):
                groups = defaultdict(list)
                columns = batch[chunk].to_pydict()
                for label, held_out, text in zip(
                    columns["label"], columns["held_out"], prepare(columns["text"])
                ):
                    if text:
                        groups[label, held_out].append(text)
                for (label, held_out), texts in groups.items():
                    for ngram_batch in iter_ngram_batches(texts, order):
                        grams = ngram_batch.spelled()
                        keys = [
                            pa.repeat(label, len(grams)),
                            pa.repeat(held_out, len(grams)),
                            grams,
                        ]
                        partial_counts.append(
                            pa.table(
                                [*keys, np.bincount(ngram_batch.codes)],
                                ["label", "held_out", "gram", "n"],
                            )
                        )
            if partial_counts:
                grouped = pa.concat_tables(partial_counts).group_by(
                    ["label", "held_out", "gram"], use_threads=False
                )
                yield from grouped.aggregate([("n", "sum")]).to_batches()

    counts_df = examples_df.selectExpr(
        "label", f"{HELD_OUT} AS held_out", "text"
    ).mapInArrow(
        count_partition, "label string, held_out boolean, gram string, n_sum long"
    )
    model_counts_df = counts_df.selectExpr(
        "*", "explode(if(held_out, array(true), array(true, false))) AS final"
    )
    return stage(
        model_counts_df.groupBy("label", "final", "gram").agg(
            *named(count="sum(n_sum)")
        )
    )


def kneser_ney(counts: DataFrame) -> DataFrame:
    """Compute the interpolated Kneser-Ney ``weight`` of each n-gram and its suffixes, and each context's ``backoff``.

    Suffixes use continuation counts: the number of distinct characters that precede them. Each n-gram length has its
    own discount, estimated from the numbers of n-grams seen once and twice.
    """
    distinct_df = (
        _explode_suffixes(counts)
        .filter("length(gram) > 1")
        .select("label", "final", "gram")
        .distinct()
    )
    continuations_df = distinct_df.groupBy(
        "label", "final", *named(gram="substring(gram, 2)")
    ).count()
    ngrams_df = stage(
        counts.unionByName(continuations_df).select("*", *named(size="length(gram)"))
    )
    n1 = "(count_if(count = 1) + 1)"
    n2 = "(count_if(count = 2) + 1)"
    discounts_df = ngrams_df.groupBy("label", "final", "size").agg(
        *named(discount=f"{n1} / ({n1} + 2 * {n2})")
    )
    # Safe to broadcast: there is only one discount per model and n-gram length.
    joined_df = ngrams_df.join(F.broadcast(discounts_df), ["label", "final", "size"])
    weight_cols = named(
        weight="(count - discount) / seen", backoff="discount * kinds / seen"
    )
    return _with_context_totals(joined_df).select(*counts.columns, *weight_cols)


def compute_witten_bell_weights(counts: DataFrame, min_context_count: int) -> DataFrame:
    """Compute the Witten-Bell ``weight`` and ``backoff`` of n-grams whose context count reaches ``min_context_count``.

    This gives a variable-order model: each character is predicted from the longest context with enough support.
    """
    ngrams_df = (
        _explode_suffixes(counts)
        .groupBy("label", "final", "gram")
        .agg(*named(count="sum(count)"))
    )
    return (
        _with_context_totals(ngrams_df)
        .filter(f"seen >= {min_context_count} OR length(gram) = 1")
        .select(
            *counts.columns,
            *named(weight="count / (seen + kinds)", backoff="kinds / (seen + kinds)"),
        )
    )


def collect_models(
    weights: DataFrame, order: int, max_ngrams: int
) -> tuple[CharacterModels, CharacterModels]:
    """Return the trial and final models, collecting at most ``max_ngrams`` n-grams of each set to the driver.

    No n-grams are dropped: a larger set remains a staged table in the shared directory, and only its most frequent
    contexts are collected.
    """
    weights = stage(weights)
    sizes = weights.groupBy("label", "final").agg(*named(size="count(*)")).collect()

    def collect_model_set(final: bool) -> CharacterModels:
        table = weights.filter(F.col("final") == final)
        label_sizes = [row for row in sizes if row.final == final]
        labels = sorted(row.label for row in label_sizes)
        if sum(row.size for row in label_sizes) <= max_ngrams:
            return _models(table, labels, order)
        return replace(
            _models(_select_frequent_contexts(table, order, max_ngrams), labels, order),
            table=table,
        )

    return collect_model_set(False), collect_model_set(True)


def _select_frequent_contexts(
    table: DataFrame, order: int, max_ngrams: int
) -> DataFrame:
    """Return all rows for the most frequent contexts across labels. A context never ranks above its own suffixes."""
    suffixes_sql = (
        f"explode(transform(sequence(0, {order - 1}), size -> right({CONTEXT}, size)))"
    )
    contexts_df = table.filter(f"length(gram) = {order}").select(
        "count", *named(context=suffixes_sql)
    )
    levels_df = contexts_df.groupBy("context").agg(
        *named(level="int(8 * log2(sum(count)))")
    )
    ranked_df = stage(
        table.select("*", *named(context=CONTEXT)).join(levels_df, "context")
    )
    histogram = sorted(ranked_df.groupBy("level").count().collect(), reverse=True)
    running_totals = accumulate(size for _, size in histogram)
    selected_levels = [
        level
        for (level, _), total in zip(histogram, running_totals)
        if total <= max_ngrams
    ]
    return ranked_df.filter(F.col("level").isin(selected_levels))


def _with_context_totals(df: DataFrame) -> DataFrame:
    """Add each context's total count (``seen``) and number of distinct following characters (``kinds``)."""
    return df.select(
        "*",
        *named(
            seen=f"sum(count) OVER {_SAME_CONTEXT}",
            kinds=f"count(*) OVER {_SAME_CONTEXT}",
        ),
    )


def _explode_suffixes(counts: DataFrame) -> DataFrame:
    exploded_df = counts.selectExpr("*", "explode(sequence(1, length(gram))) AS start")
    return exploded_df.selectExpr(
        "label", "final", "substring(gram, start) AS gram", "count"
    )


def _models(ngrams_df: DataFrame, labels: list[str], order: int) -> CharacterModels:
    table = ngrams_df.select("label", "gram", "weight", "backoff").toArrow()
    models = CharacterModels(order, labels, [], [])
    for label in labels:
        rows = table.filter(pc.equal(table["label"], label))
        # Leading zeros do not change a hash, so n-grams of all lengths can be left-padded into one matrix.
        grams = to_code_points(
            "".join(gram.rjust(order, "\0") for gram in rows["gram"].to_pylist())
        ).reshape(-1, order)
        for tables, code_points, column in (
            (models.weights, grams, "weight"),
            (models.backoffs, grams[:, :-1], "backoff"),
        ):
            keys, indices = np.unique(_hash_ngrams(code_points), return_index=True)
            tables.append(SortedTable(keys, rows[column].to_numpy()[indices]))
    return models


def _hash_ngrams(grams: np.ndarray) -> np.ndarray:
    hashes = np.zeros(len(grams), np.uint64)
    for code_points in grams.T:
        hashes += code_points
        hashes *= np.uint64(0x9E3779B97F4A7C15)
    return hashes


class NgramBatch:
    """Dictionary-encoded n-grams of text chunks. ``codes`` lists them in order as indices of the distinct ``grams``."""

    def __init__(self, text_indices: list[int], chunks: list[str], order: int):
        lengths = np.array([len(chunk) - order + 1 for chunk in chunks])
        self.owners = text_indices
        self.starts = np.cumsum(lengths) - lengths
        windows = sliding_window_view(to_code_points("".join(chunks)), order)
        valid_positions = np.arange(lengths.sum()) + np.repeat(
            np.arange(len(chunks)) * (order - 1), lengths
        )
        encoded = pa.array(_hash_ngrams(windows)[valid_positions]).dictionary_encode()
        self.codes = encoded.indices.to_numpy()
        position_by_code = np.empty(len(encoded.dictionary), np.intp)
        position_by_code[self.codes] = valid_positions
        self.grams = np.ascontiguousarray(windows[position_by_code])

    def sums(self, values: np.ndarray) -> np.ndarray:
        """Sum ``values``, given per distinct n-gram, over the n-grams of each chunk."""
        return np.add.reduceat(values[self.codes], self.starts)

    def spelled(self) -> pa.Array:
        """Return the distinct n-grams as strings."""
        return pa.array(
            self.grams.view(f"U{self.grams.shape[1]}").ravel().tolist(), pa.string()
        )


def iter_ngram_batches(texts: Sequence[str], order: int) -> Iterator[NgramBatch]:
    """Yield all n-grams of the space-padded texts. Long texts are split into overlapping chunks to bound memory."""
    text_indices, chunks, batch_chars = [], [], 0
    for text_idx, text in enumerate(texts):
        padded = " " * (order - 1) + text.replace("\0", " ") + " "
        for start in range(0, len(text) + 1, _CHARACTERS_AT_ONCE):
            text_indices.append(text_idx)
            chunks.append(padded[start : start + _CHARACTERS_AT_ONCE + order - 1])
            batch_chars += len(chunks[-1])
            if batch_chars >= _CHARACTERS_AT_ONCE:
                yield NgramBatch(text_indices, chunks, order)
                text_indices, chunks, batch_chars = [], [], 0
    if chunks:
        yield NgramBatch(text_indices, chunks, order)
