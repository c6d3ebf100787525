"""Skew-resistant running aggregates and row numbering.

A window function sends all rows for a key to one task. To avoid that, each hot key is range-partitioned into
slices of similar size. The window runs within each slice, and one summary row per slice supplies the aggregates
of the preceding slices. Range boundaries come from a sample and affect only load balancing: every row is
processed, and the result is the same for any choice of boundaries.
"""

import json
from collections.abc import Mapping, Sequence
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from gaugeworks.functions import listed, literal, named, quoted
from gaugeworks.session import get_slice_count

_SAMPLES_PER_SLICE = 24
# Up to this size, numbering rows in a single task is faster than sampling and counting them per slice.
_SINGLE_SLICE_MAX_ROWS = 10_000


def with_preceding_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    greatest: Mapping[str, str] | None = None,
    total: Mapping[str, str] | None = None,
    row_count: int | None = None,
) -> DataFrame:
    """Add running aggregates per key, ordered by ``order_by`` and excluding the current row.

    ``greatest`` maps output columns to expressions for a running maximum (null if there is no preceding value),
    and ``total`` does the same for a running sum (0 if there is none). ``order_by`` should be unique within a key.
    ``df`` is scanned several times and shuffled once, so stage it first if it is expensive to compute. Pass
    ``row_count``, even an estimate, to avoid one scan.
    """
    aggs = {name: ("max", expr) for name, expr in (greatest or {}).items()}
    aggs |= {name: ("sum", expr) for name, expr in (total or {}).items()}
    sliced_df, boundary_count = _slice(
        df, f"xxhash64({listed(keys)})", order_by, row_count or df.count()
    )
    if boundary_count:
        sliced_df = _with_prior_slice_aggregates(sliced_df, keys, aggs)

    # Device names share a long prefix, so sort by the hash first to distinguish them with one numeric comparison.
    window_spec = _build_preceding_window(["_key_hash", "_slice", *keys], order_by)
    output_exprs = {}
    for name, (func, expr) in aggs.items():
        slice_agg = f"{func}({expr}) OVER {window_spec}"
        prior_agg = f"_carried.{quoted(name)}" if boundary_count else "NULL"
        if func == "max":
            output_exprs[name] = f"greatest({slice_agg}, {prior_agg})"
        else:
            output_exprs[name] = f"coalesce({slice_agg}, 0) + coalesce({prior_agg}, 0)"
    return sliced_df.select(*map(quoted, df.columns), *named(**output_exprs))


def number_rows(
    df: DataFrame,
    order_by: Sequence[str],
    output_col: str,
    first: int = 1,
    row_count: int | None = None,
) -> DataFrame:
    """Prepend ``output_col`` with consecutive row numbers starting at ``first``, ordered by ``order_by``.

    Pass ``row_count``, if known, to avoid a scan.
    """
    row_count = df.count() if row_count is None else row_count
    sliced_df, boundary_count = _slice(
        df, "0L", order_by, row_count if row_count > _SINGLE_SLICE_MAX_ROWS else 0
    )
    slice_sizes = (
        dict(sliced_df.groupBy("_slice").count().collect()) if boundary_count else {}
    )
    offsets = accumulate(
        (slice_sizes.get(index, 0) for index in range(boundary_count)),
        initial=first - 1,
    )
    local_row_number = (
        f"row_number() OVER (PARTITION BY _slice ORDER BY {listed(order_by)})"
    )
    global_row_number = (
        f"array({', '.join(map(literal, offsets))})[_slice] + {local_row_number}"
    )
    return sliced_df.select(
        *named(**{output_col: global_row_number}), *map(quoted, df.columns)
    )


def _slice(
    df: DataFrame, key_hash: str, order_by: Sequence[str], row_count: int
) -> tuple[DataFrame, int]:
    """Add ``_key_hash``, ``_is_cut`` and ``_slice``, and return the result with the number of range boundaries.

    For a key that is split, a row's slice is the number of boundaries at or before it. Other keys use slice 0.
    A ``row_count`` of 0 produces no boundaries.
    """
    sort_cols = ["_key_hash", *order_by]
    hashed_df = df.select("*", *named(_key_hash=key_hash))
    sort_keys_df = hashed_df.selectExpr(*map(quoted, sort_cols))
    boundaries = _sample_range_boundaries(sort_keys_df, row_count) if row_count else []

    hot_key_hashes = ", ".join(
        map(literal, sorted({boundary["_key_hash"] for boundary in boundaries}))
    )
    is_hot_key = f"_key_hash IN ({hot_key_hashes})" if boundaries else "false"
    steps = ", ".join(
        str(1 << power) for power in reversed(range(len(boundaries).bit_length() or 1))
    )
    binary_search = f"""aggregate(array({steps}), 0, (passed, step) ->
        passed + if(get(_cuts, passed + step - 1) <= _place, step, 0))"""
    boundary_array = F.sort_array(
        F.from_json(
            F.lit(json.dumps(boundaries, default=str)), ArrayType(sort_keys_df.schema)
        )
    )
    sliced_df = hashed_df.select(
        "*",
        boundary_array.alias("_cuts"),
        *named(_place=f"struct({listed(sort_cols)})"),
    ).select(
        "*", *named(_is_cut=is_hot_key, _slice=f"if({is_hot_key}, {binary_search}, 0)")
    )
    return sliced_df, len(boundaries)


def _sample_range_boundaries(sort_keys_df: DataFrame, row_count: int) -> list[dict]:
    """Sample evenly spaced range boundaries within keys large enough to fill at least one slice.

    The sample size depends on the number of slices, not the number of rows.
    """
    step = _SAMPLES_PER_SLICE
    fraction = min(1.0, step * get_slice_count(sort_keys_df.sparkSession) / row_count)
    sample = sort_keys_df.sample(fraction, seed=0).toArrow()
    sorted_sample = sample.sort_by(
        [(name, "ascending") for name in sample.column_names], null_placement="at_start"
    )
    candidates = [
        sorted_sample.slice(index, 1).to_pylist()[0]
        for index in range(0, len(sorted_sample), step)
    ]
    return [
        curr
        for prev, curr in zip(candidates, candidates[1:])
        if prev["_key_hash"] == curr["_key_hash"]
    ]


def _with_prior_slice_aggregates(
    sliced_df: DataFrame, keys: Sequence[str], aggs: Mapping[str, tuple[str, str]]
) -> DataFrame:
    """Add a ``_carried`` struct holding each aggregate over the preceding slices of the row's key."""
    sliced_df = sliced_df.select("*", *named(_key=f"struct({listed(keys)})"))
    summaries_df = (
        sliced_df.filter("_is_cut")
        .groupBy("_slice", "_key")
        .agg(*named(**{name: f"{func}({expr})" for name, (func, expr) in aggs.items()}))
    )
    window_spec = _build_preceding_window(["_key"], ["_slice"])
    prior_exprs = (
        f"{func}({quoted(name)}) OVER {window_spec} AS {quoted(name)}"
        for name, (func, _) in aggs.items()
    )
    prior_aggs_df = summaries_df.selectExpr(
        "_slice", "_key", f"struct({', '.join(prior_exprs)}) AS _carried"
    )
    # Safe to broadcast: there are at most two summary rows per boundary, regardless of table size.
    return sliced_df.join(F.broadcast(prior_aggs_df), ["_slice", "_key"], "left")


def _build_preceding_window(
    partition_by: Sequence[str], order_by: Sequence[str]
) -> str:
    frame = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    return f"(PARTITION BY {listed(partition_by)} ORDER BY {listed(order_by)} {frame})"
