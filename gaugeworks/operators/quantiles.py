"""Exact and approximate quantiles per group.

Spark's exact ``percentile`` holds every distinct value of a group in one task's memory. This module uses counts
instead: a histogram locates the bins that contain the target ranks, oversized bins are subdivided, and only the
values in the few remaining bins are ranked individually.
"""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from gaugeworks.functions import is_finite, listed, literal, named, quoted
from gaugeworks.operators.lookup import LookupTable

QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}

# Log-scale bins, 16 per power of two. The offset keeps positive and negative bins from overlapping.
_MAGNITUDE_BIN_EXPR = "if(_value = 0, 0, bigint(signum(_value)) * (floor(log2(abs(_value)) * 16) + 20000))"
_REFINED_BIN_EXPR = (
    "if(_high > _low, floor((_value - _low) / (_high - _low) * 4096), 0)"
)


def exact_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    probabilities: Mapping[str, float],
    max_bin_rows: int = 1_000_000,
) -> DataFrame:
    """Return one row per group with finite values: the keys, ``value_count`` and one column per probability.

    Quantiles are linearly interpolated at rank p * (n - 1). Keys must not be null. ``df`` is scanned twice,
    plus once for every factor of 4096 by which a target bin exceeds ``max_bin_rows``.
    """
    binned_df = (
        df.filter(is_finite(quoted(value_col)))
        .select("*", *named(_value=f"double({quoted(value_col)})"))
        .select("*", *named(_cell=_MAGNITUDE_BIN_EXPR))
    )
    keys_sql = listed(keys)
    ranks = {
        name: f"({literal(float(p))} * (value_count - 1))"
        for name, p in probabilities.items()
    }
    contains_target_rank = " OR ".join(
        f"(ceil({rank}) >= _before AND floor({rank}) < _before + _count)"
        for rank in ranks.values()
    )

    def select_target_bins(
        bins_df: DataFrame, partition_by: str, rank_offset: str, value_count: str
    ) -> DataFrame:
        preceding = f"sum(_count) OVER (PARTITION BY {partition_by} ORDER BY _least ROWS UNBOUNDED PRECEDING) - _count"
        rank_cols = named(
            value_count=value_count,
            _before=f"{rank_offset} + {preceding}",
            _low="_least",
            _high="_most",
        )
        return bins_df.select(*keys, "_cell", "_count", *rank_cols).filter(
            contains_target_rank
        )

    bin_stats = named(_count="count(*)", _least="min(_value)", _most="max(_value)")
    histogram_df = binned_df.groupBy(*keys, "_cell").agg(*bin_stats)
    target_bins_df = select_target_bins(
        histogram_df, keys_sql, "0", f"sum(_count) OVER (PARTITION BY {keys_sql})"
    )
    needs_refinement = True
    while needs_refinement:
        lookup = LookupTable(
            target_bins_df,
            [*keys, "_cell"],
            largest="coalesce(max(if(_high > _low, _count, 0)), 0)",
        )
        needs_refinement = lookup.figures["largest"] > max_bin_rows
        sub_bin = named(_part=_REFINED_BIN_EXPR if needs_refinement else "_value")
        candidates_df = lookup.join(binned_df, "inner").filter(
            "_value BETWEEN _low AND _high"
        )
        sub_bins_df = candidates_df.groupBy(
            *keys, "_cell", "value_count", "_before", *sub_bin
        ).agg(*bin_stats)
        target_bins_df = select_target_bins(
            sub_bins_df, f"_before, {keys_sql}", "_before", "value_count"
        )

    quantiles = {name: _build_interpolation_expr(rank) for name, rank in ranks.items()}
    return target_bins_df.groupBy(*keys, "value_count").agg(*named(**quantiles))


def approximate_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    probabilities: Mapping[str, float],
    rank_error: float,
) -> DataFrame:
    """Approximate ``exact_quantiles`` in one scan and bounded memory, with relative rank error up to ``rank_error``."""
    probabilities_sql = ", ".join(literal(float(p)) for p in probabilities.values())
    estimates = f"percentile_approx(double({quoted(value_col)}), array({probabilities_sql}), {int(4 / rank_error)})"
    return (
        df.filter(is_finite(quoted(value_col)))
        .groupBy(*keys)
        .agg(*named(value_count="count(*)", _estimates=estimates))
        .select(
            *keys,
            "value_count",
            *named(
                **{name: f"_estimates[{i}]" for i, name in enumerate(probabilities)}
            ),
        )
    )


def two_stage_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    probabilities: Mapping[str, float],
    rank_error: float,
    num_buckets: int = 256,
) -> DataFrame:
    """Like ``approximate_quantiles``, for a few groups too large to merge all their sketches in a single task.

    The scan keeps its full parallelism. Sketches are merged into ``num_buckets`` salt buckets per group, and each
    bucket is summarised by evenly spaced quantiles weighted by its row count. This adds at most half of ``rank_error``.
    """
    num_points = math.ceil(1 / rank_error)
    grid_sql = ", ".join(f"{(i + 0.5) / num_points}D" for i in range(num_points))
    estimates = f"percentile_approx(double({quoted(value_col)}), array({grid_sql}), {int(4 / rank_error)})"
    probabilities_sql = ", ".join(literal(float(p)) for p in probabilities.values())
    # Clamp the estimates: rounding can push an interpolation between equal points slightly out of range.
    quantiles = {
        name: f"least(greatest(_estimates[{i}], _low), _high)"
        for i, name in enumerate(probabilities)
    }
    return (
        df.filter(is_finite(quoted(value_col)))
        .select("*", *named(_pool=f"spark_partition_id() % {num_buckets}"))
        .groupBy(*keys, "_pool")
        .agg(*named(_count="count(*)", _points=estimates))
        .select(*keys, "_count", *named(_point="explode(_points)"))
        .groupBy(*keys)
        .agg(
            *named(
                value_count=f"sum(_count) div {num_points}",
                _low="min(_point)",
                _high="max(_point)",
            ),
            *named(
                _estimates=f"percentile(_point, array({probabilities_sql}), _count)"
            ),
        )
        .select(*keys, "value_count", *named(**quantiles))
    )


def _build_interpolation_expr(rank: str) -> str:
    """Build an aggregate over single-valued bins that interpolates the value at a fractional rank."""
    lower = f"max(if(_before <= floor({rank}), _low, NULL))"
    upper = f"max(if(_before <= ceil({rank}), _low, NULL))"
    return f"{lower} + ({upper} - {lower}) * ({rank} - floor({rank}))"
