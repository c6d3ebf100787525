"""Score a text column with character n-gram models. Results do not depend on how much of a model fits in memory.

Models that fit in task memory score each text without a shuffle. For larger models, tasks hold the most frequent
contexts, which cover most characters. Only n-grams with rarer contexts are shuffled and joined to the full model table.
"""

from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gaugeworks.functions import named, unused_name
from gaugeworks.llm.columns import (
    iter_chunk_slices,
    build_struct_column,
    with_struct_fields,
)
from gaugeworks.llm.ngrams import (
    ALPHABET_SIZE,
    CONTEXT,
    CharacterModels,
    iter_ngram_batches,
)
from gaugeworks.operators.lookup import LookupTable
from gaugeworks.workspace import stage

Preprocessor = Callable[[list[str]], list[str]]

# A partial score covers ``n`` characters of a text and holds either their ``bits`` per label or a ``gram`` to look up.
_PARTIAL_SCORES_SCHEMA = (
    "digest binary, length long, n long, gram string, bits array<double>"
)
_PARTIAL_SCORES_COLUMNS = [
    field.split()[0] for field in _PARTIAL_SCORES_SCHEMA.split(", ")
]
_BITS_TYPE = pa.list_(pa.float64())


def with_scores(
    df: DataFrame,
    models: CharacterModels,
    score_fn: Callable[..., Mapping[str, Sequence]],
    schema: str,
    text: Column,
    *extra_cols: Column,
    prepare: Preprocessor = list,
) -> DataFrame:
    """Add the fields of ``schema`` as columns, replacing any with the same names. ``text`` must not be null.

    ``score_fn`` receives the lengths of a batch of texts after ``prepare``, their cross-entropies with one column per
    label, and one list for each of ``extra_cols``. It returns one sequence per field.
    """
    if models.table is None:

        def score_texts(
            texts: list[str], *extra_values: list
        ) -> Mapping[str, Sequence]:
            texts = prepare(texts)
            return score_fn(
                _lengths(texts), models.cross_entropies(texts), *extra_values
            )

        return with_struct_fields(
            df, build_struct_column(score_texts, schema, text, *extra_cols)
        )

    def score_totals(
        _digests: list, lengths: list, entropies: list, *extra_values: list
    ) -> Mapping[str, Sequence]:
        return score_fn(np.array(lengths), np.array(entropies), *extra_values)

    digest_col = unused_name(df, "_digest")
    total_col = unused_name(df, "_total")
    df = df.withColumn(digest_col, F.unhex(F.sha2(text, 256)))
    totals_df = _compute_cross_entropies(
        df.select(F.col(digest_col).alias("digest"), text.alias("text")),
        models,
        prepare,
    )
    totals_df = totals_df.select(
        *named(**{digest_col: "digest", total_col: "struct(length, entropies)"})
    )
    fields = build_struct_column(
        score_totals,
        schema,
        F.col(digest_col),
        F.col(total_col)["length"],
        F.col(total_col)["entropies"],
        *extra_cols,
    )
    return with_struct_fields(
        LookupTable(totals_df, [digest_col]).join(df), fields
    ).drop(digest_col, total_col)


def _lengths(texts: Sequence[str]) -> np.ndarray:
    return np.fromiter(map(len, texts), np.int64)


def _compute_cross_entropies(
    texts_df: DataFrame, models: CharacterModels, prepare: Preprocessor
) -> DataFrame:
    """Return the ``length`` and ``entropies`` for each ``digest``.

    Duplicate texts scale the bit and character totals equally, so they do not affect the result.
    """
    in_memory_models = replace(models, table=None)

    def score_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in iter_chunk_slices(batch["text"]):
                yield from _compute_partial_scores(
                    in_memory_models,
                    batch["digest"][chunk],
                    prepare(batch["text"][chunk].to_pylist()),
                )

    # The row ID lets the join spread the identical rows of a heavily duplicated text across partitions, avoiding skew.
    partials_df = stage(
        texts_df.mapInArrow(score_partition, _PARTIAL_SCORES_SCHEMA).withColumn(
            "row", F.monotonically_increasing_id()
        )
    )
    unscored_df = partials_df.filter("gram IS NOT NULL").drop("bits")
    cost_lookup = LookupTable(
        _compute_ngram_costs(unscored_df.select("gram").distinct(), models), ["gram"]
    )
    joined_df = cost_lookup.join(unscored_df, "inner").withColumn(
        "bits", F.expr("transform(bits, each -> each * n)")
    )
    entropies_sql = ", ".join(
        f"sum(bits[{label_idx}]) / sum(n)" for label_idx in range(len(models.labels))
    )
    scored_df = partials_df.filter("gram IS NULL").unionByName(joined_df)
    return scored_df.groupBy("digest").agg(
        *named(length="max(length)", entropies=f"array({entropies_sql})")
    )


def _compute_partial_scores(
    models: CharacterModels, digests: pa.Array, texts: list[str]
) -> Iterator[pa.RecordBatch]:
    """Yield, per text, the total bits of characters whose context is in memory and the count of each other n-gram."""
    lengths = _lengths(texts)

    def build_batch(
        text_indices: np.ndarray, counts: np.ndarray, grams: pa.Array, bits: pa.Array
    ) -> pa.RecordBatch:
        return pa.record_batch(
            [digests.take(text_indices), lengths[text_indices], counts, grams, bits],
            _PARTIAL_SCORES_COLUMNS,
        )

    for batch in iter_ngram_batches(texts, models.order):
        text_indices, has_context = np.array(batch.owners), models.has_contexts(
            batch.grams
        )
        bits = np.column_stack(
            [
                batch.sums(-np.log2(probs) * has_context)
                for probs in models.probabilities(batch.grams)
            ]
        )
        counts = batch.sums(has_context.astype(np.int64))
        yield build_batch(
            text_indices,
            counts,
            pa.nulls(len(text_indices), pa.string()),
            pa.array(bits.tolist(), _BITS_TYPE),
        )

        if len(unscored_positions := np.flatnonzero(~has_context[batch.codes])):
            unscored_text_indices = text_indices[
                np.searchsorted(batch.starts, unscored_positions, "right") - 1
            ]
            pairs, counts = np.unique(
                unscored_text_indices << 32 | batch.codes[unscored_positions],
                return_counts=True,
            )
            yield build_batch(
                pairs >> 32,
                counts,
                batch.spelled().take(pairs & 0xFFFFFFFF),
                pa.nulls(len(pairs), _BITS_TYPE),
            )


def _compute_ngram_costs(ngrams_df: DataFrame, models: CharacterModels) -> DataFrame:
    """Return the ``bits`` per label of each distinct ``gram``, interpolated from the full table, shortest suffix first.

    Every model contains the empty context, so no label is missing from the result.
    """
    suffixes_df = (
        ngrams_df.selectExpr(
            "gram AS whole", f"explode(sequence(1, {models.order})) AS size"
        )
        .selectExpr("*", "right(whole, size) AS gram")
        .select("*", *named(context=CONTEXT))
    )
    backoff_lookup = LookupTable(
        models.table.select("label", "backoff", *named(context=CONTEXT)).distinct(),
        ["context"],
    )
    weight_lookup = LookupTable(
        models.table.select("label", "gram", "weight"), ["label", "gram"]
    )
    terms_df = weight_lookup.join(
        stage(backoff_lookup.join(stage(suffixes_df), "inner"))
    )
    steps_sql = "sort_array(collect_list(struct(size, coalesce(weight, 0D) AS weight, backoff)))"
    probability_sql = f"aggregate({steps_sql}, 1D / {ALPHABET_SIZE}, (shorter, step) -> step.weight + step.backoff * shorter)"
    label_bits_df = terms_df.groupBy("whole", "label").agg(
        *named(bits=f"-log2({probability_sql})")
    )
    ordered_bits_sql = "sort_array(collect_list(struct(label, bits))).bits"
    return label_bits_df.groupBy(*named(gram="whole")).agg(
        *named(bits=ordered_bits_sql)
    )
