"""Mixing sources to target weights with hash-threshold histograms.

Each document gets a deterministic hash. A source contributes all its documents once per full epoch in its target,
plus one extra copy of those whose hash is below a threshold. Word counts are aggregated by source and hash bucket to
find the bucket in which the target is reached, and only that bucket is refined. Documents are never sorted or
shuffled. The hash order is the same for every budget, so a smaller mixture is always a subset of a larger one.
"""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gaugeworks.functions import literal, named, quoted
from gaugeworks.operators.lookup import LookupTable
from gaugeworks.workspace import stage, stage_with_metrics

WEIGHTS = (5, 2, 1)
BUDGET = 1.5
MAX_EPOCHS = 2

_WORD = r"[^\x20\x09-\x0D]+"
_HASH_BITS = 60
_BUCKET_BITS = 10
_COPIES = "epochs + int(draw < threshold)"


class Mixture:
    """A sampling plan that gives the number of copies of each document for one or more budgets.

    ``weights`` is either a mapping from source to weight (0 if unlisted) or a sequence assigned round-robin to the
    sources in code point order, nulls last. Each of ``budgets`` is a mixture size relative to the total word count. A
    source's target is capped at ``max_epochs`` times its size, and the excess is redistributed to the other sources by
    weight. Documents are sampled whole, so a source misses its target by at most half a document. ``size_col``
    optionally names a column of token counts to use instead of word counts.

    A null source is treated as a separate source. Null and empty texts have size 0, long texts are never truncated,
    and a source with no words contributes nothing. Rows with the same ID and text, including null IDs, share a hash:
    each is counted, and they are included or excluded together. Other columns do not affect sampling, and empty input
    produces an empty mixture.
    """

    def __init__(
        self,
        docs: DataFrame,
        weights: Mapping[str | None, float] | Sequence[float] = WEIGHTS,
        budgets: Sequence[float] = (BUDGET,),
        max_epochs: float = MAX_EPOCHS,
        id_col: str = "doc_id",
        text_col: str = "text",
        source_col: str = "source",
        size_col: str | None = None,
        seed: int = 0,
    ):
        numeric_args = [
            *(weights.values() if isinstance(weights, Mapping) else weights),
            *budgets,
            max_epochs,
        ]
        if not (
            weights and budgets and all(0 <= value < math.inf for value in numeric_args)
        ):
            raise ValueError(
                "give weights and budgets; they and max_epochs must be finite and not negative"
            )
        self._docs = docs
        self._id_col = id_col
        self._budgets = list(budgets)
        # Wrap the source in a struct to make the join key null-safe.
        self._source = f"struct(string({quoted(source_col)}) AS name)"
        self._draw = f"shiftrightunsigned(xxhash64({seed}L, {quoted(id_col)}, {quoted(text_col)}), {64 - _HASH_BITS})"
        size_expr = (
            quoted(size_col)
            if size_col
            else f"regexp_count({quoted(text_col)}, {literal(_WORD)})"
        )
        columns = named(
            id=quoted(id_col),
            source=self._source,
            draw=self._draw,
            size=f"greatest(bigint({size_expr}), 0)",
        )
        self._sized = stage(docs.select(*columns))

        sources = _with_weights(
            self._sized.groupBy("source").agg(*named(source_size="sum(size)")), weights
        )
        self._plan = _find_thresholds(
            self._sized, _compute_source_targets(sources, self._budgets, max_epochs)
        )

    def report(self, budget: float | None = None) -> DataFrame:
        """Return each input row's ID, ``size``, ``source_size``, ``target``, words ``taken``, ``copies`` and ``source``."""
        docs_with_plan = LookupTable(self._plan_for(budget), ["source"]).join(
            self._sized
        )
        return docs_with_plan.select(
            F.col("id").alias(self._id_col),
            "size",
            "source_size",
            "target",
            *named(taken=f"size * ({_COPIES})", copies=_COPIES, source="source.name"),
        )

    def rows(self, budget: float | None = None) -> DataFrame:
        """Return the sampled documents, one row per copy, with their columns unchanged."""
        packed = self._docs.select(
            *named(row="struct(*)", source=self._source, draw=self._draw)
        )
        docs_with_plan = LookupTable(self._plan_for(budget), ["source"]).join(packed)
        return docs_with_plan.selectExpr(
            "row", f"explode(array_repeat(0, {_COPIES}))"
        ).select("row.*")

    def _plan_for(self, budget: float | None) -> DataFrame:
        """Return the sampling plan for ``budget``, defaulting to the first budget."""
        return self._plan.filter(
            F.col("budget") == (0 if budget is None else self._budgets.index(budget))
        )


def _with_weights(
    sources: DataFrame, weights: Mapping[str | None, float] | Sequence[float]
) -> DataFrame:
    if isinstance(weights, Mapping):
        cases = (
            f"WHEN source.name <=> {literal(name)} THEN {literal(float(w))}"
            for name, w in weights.items()
        )
        return sources.select("*", *named(weight=f"CASE {' '.join(cases)} ELSE 0D END"))
    # Number the sources within range partitions to avoid sending potentially millions of them to a single task.
    partitioned = stage(
        sources.orderBy(F.asc_nulls_last("source.name")).withColumn(
            "part", F.spark_partition_id()
        )
    )
    offsets = (
        partitioned.groupBy("part")
        .count()
        .select("part", *named(earlier="sum(count) OVER (ORDER BY part) - count"))
    )
    index_expr = "earlier + row_number() OVER (PARTITION BY part ORDER BY source.name NULLS LAST) - 1"
    weight_literals = ", ".join(literal(float(weight)) for weight in weights)
    with_offsets = partitioned.join(F.broadcast(offsets), "part")
    return with_offsets.select(
        "source",
        "source_size",
        *named(
            weight=f"array({weight_literals})[int(({index_expr}) % {len(weights)})]"
        ),
    )


def _compute_source_targets(
    sources: DataFrame, budgets: Sequence[float], max_epochs: float
) -> DataFrame:
    """Compute each source's ``target`` size per budget. The ``budget`` column is an index into ``budgets``."""
    sources = sources.select(
        "*", *named(cap=f"source_size * {literal(float(max_epochs))}")
    )
    sources, totals = stage_with_metrics(
        sources,
        words="coalesce(sum(source_size), 0)",
        weight="coalesce(sum(weight), 0)",
    )

    def compute_words_per_weight(budget_words: float) -> float:
        rate = budget_words / (totals["weight"] or 1)
        prev_capped_count = 0
        while True:
            exceeds_cap = f"weight * {literal(rate)} > cap"
            capped_count, capped_words, uncapped_weight = sources.selectExpr(
                f"count_if({exceeds_cap})",
                f"sum(cap) FILTER (WHERE {exceeds_cap})",
                f"sum(weight) FILTER (WHERE NOT {exceeds_cap})",
            ).first()
            if capped_count == prev_capped_count or not uncapped_weight:
                return rate
            rate = max(rate, (budget_words - capped_words) / uncapped_weight)
            prev_capped_count = capped_count

    rate_literals = ", ".join(
        literal(compute_words_per_weight(float(budget * totals["words"])))
        for budget in budgets
    )
    with_rates = sources.selectExpr(
        "*", f"posexplode(array({rate_literals})) AS (budget, rate)"
    )
    return with_rates.select(
        "source", "budget", "source_size", *named(target="least(weight * rate, cap)")
    )


def _find_thresholds(doc_sizes: DataFrame, targets: DataFrame) -> DataFrame:
    """Add each target's number of full ``epochs`` and the hash ``threshold`` that samples the remainder.

    While ``open`` is true, the threshold is unresolved and identifies the boundary bucket, from which ``wanted``
    words remain to be sampled.
    """
    fixed_cols = [*targets.columns, "epochs"]
    target_expr = "bigint(round(target))"
    size_expr = "greatest(source_size, 1)"
    plan = targets.select(
        "*",
        *named(
            epochs=f"int({target_expr} div {size_expr})",
            wanted=f"{target_expr} % {size_expr}",
            threshold="0L",
        ),
    )
    plan = plan.select("*", *named(open="wanted > 0"))
    for shift in range(_HASH_BITS, -1, -_BUCKET_BITS):
        plan_lookup = LookupTable(plan, ["source"], open="count_if(open)")
        if not plan_lookup.figures["open"]:
            break
        histogram = (
            plan_lookup.join(doc_sizes.filter("size > 0").drop("id"), "inner")
            .filter(
                f"open AND shiftright(draw, {shift}) = shiftright(threshold, {shift})"
            )
            .groupBy(
                *fixed_cols,
                "wanted",
                *named(bucket=f"shiftright(draw, {shift - _BUCKET_BITS})"),
            )
            .agg(*named(words="sum(size)", low="min(draw)", high="max(draw)"))
        )
        preceding_words = (
            "sum(words) OVER (PARTITION BY source, budget ORDER BY bucket) - words"
        )
        # A single-document bucket needs no refinement. Include the document if that gets closer to the target.
        threshold_expr = "low + int(low = high AND 2 * wanted >= words)"
        boundary_buckets = (
            histogram.withColumn("wanted", F.expr(f"wanted - ({preceding_words})"))
            .filter("0 <= wanted AND wanted < words")
            .select(
                *fixed_cols,
                "wanted",
                *named(threshold=threshold_expr, open="low < high"),
            )
        )
        plan = plan_lookup.rows.filter("NOT open").unionByName(boundary_buckets)
    return plan_lookup.rows.select(*fixed_cols, "threshold")
