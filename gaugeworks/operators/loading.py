"""Incremental load helpers for idempotent appends and sequential id assignment."""

from collections.abc import Sequence
from heapq import nlargest
from itertools import accumulate, batched, chain, pairwise

from pyspark.sql import DataFrame

from gaugeworks.functions import listed, literal, named, quoted
from gaugeworks.operators.ordered import number_rows
from gaugeworks.sources.database import AnyTable
from gaugeworks.workspace import scratch_scope, stage, stage_with_metrics

_RANGE_BUCKETS = 4096
_MAX_RANGES = 16


def find_new_rows(
    source_df: DataFrame,
    target_df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
) -> DataFrame:
    """Return the first source row by ``order_by`` for each key not already in ``target_df``. Keys must not be null.

    Appending the result never creates duplicate keys, even if the load is rerun or interrupted.
    """
    sort_cols = [
        *order_by,
        *(name for name in source_df.columns if name not in (*keys, *order_by)),
    ]
    return (
        source_df.groupBy(*keys)
        .agg(*named(_first=f"min(struct({listed(sort_cols)}))"))
        .join(target_df, list(keys), "left_anti")
        .select(*keys, "_first.*")
    )


def compute_covering_ranges(df: DataFrame, column: str) -> list[tuple[int, int]]:
    """Return up to ``_MAX_RANGES`` ranges covering every value of an integer column, split at the widest gaps.

    A single old outlier therefore adds one narrow range instead of widening the range to everything after it.
    """
    min_max_aggs = named(
        lowest=f"min({quoted(column)})", highest=f"max({quoted(column)})"
    )
    min_value, max_value = df.agg(*min_max_aggs).first()
    if min_value is None:
        return []
    bucket_key = named(
        cell=f"{quoted(column)} div {(max_value - min_value) // _RANGE_BUCKETS + 1}"
    )
    buckets = sorted(
        df.groupBy(*bucket_key).agg(*min_max_aggs).filter("cell IS NOT NULL").collect()
    )
    gaps = (
        (prev.highest, curr.lowest)
        for prev, curr in pairwise(buckets)
        if curr.cell > prev.cell + 1
    )
    widest_gaps = sorted(
        nlargest(_MAX_RANGES - 1, gaps, key=lambda gap: gap[1] - gap[0])
    )
    return list(batched([min_value, *chain.from_iterable(widest_gaps), max_value], 2))


def build_range_predicate(column: str, ranges: Sequence[tuple]) -> str:
    """Build a predicate that matches ``column`` against any of the ranges, in a form that allows file skipping."""
    predicates = (
        f"{quoted(column)} BETWEEN {literal(lower)} AND {literal(upper)}"
        for lower, upper in ranges
    )
    return f"({' OR '.join(predicates) or 'false'})"


def filter_to_key_range(
    target_df: DataFrame, source_df: DataFrame, column: str
) -> DataFrame:
    """Filter ``target_df`` to the min/max range of ``column`` in ``source_df``, so a join can skip other files."""
    min_value, max_value = source_df.selectExpr(
        f"min({quoted(column)})", f"max({quoted(column)})"
    ).first()
    return target_df.filter(build_range_predicate(column, [(min_value, max_value)]))


def get_next_id(table: AnyTable) -> int:
    """Return the table's maximum ``id`` plus one, or 1 if the table is empty."""
    return table.highest("id") + 1


def append_with_ids(
    table: AnyTable, df: DataFrame, order_by: Sequence[str]
) -> DataFrame:
    """Append rows with the table's next consecutive ids, ordered by ``order_by``. Return the new rows as stored."""
    start_id = get_next_id(table.ensure())
    with scratch_scope(df.sparkSession):
        staged_df, metrics = stage_with_metrics(df, size="count(*)")
        table.append(number_rows(staged_df, order_by, "id", start_id, metrics["size"]))
    return table.read().filter(f"id >= {start_id}")


def stage_with_ids(df: DataFrame, start_id: int) -> tuple[DataFrame, int]:
    """Stage rows with consecutive ids from ``start_id``, in their current order and without a shuffle.

    Also return the next available id. Row positions are materialised first, so task retries cannot change them.
    """
    staged_df = stage(
        df.select(
            "*",
            *named(
                _task="spark_partition_id()", _place="monotonically_increasing_id()"
            ),
        )
    )
    # Collect one row per partition: its row count and the first of its consecutive generated ids.
    partition_stats = (
        staged_df.groupBy("_task")
        .agg(*named(size="count(*)", start="min(_place)"))
        .collect()
    )
    partitions = {row["_task"]: (row["size"], row["start"]) for row in partition_stats}
    sizes, starts = zip(
        *(
            partitions.get(index, (0, 0))
            for index in range(max(partitions, default=0) + 1)
        )
    )
    offsets = (
        first_id - start
        for first_id, start in zip(accumulate(sizes, initial=start_id), starts)
    )
    id_expr = f"_place + array({', '.join(map(literal, offsets))})[_task]"
    return staged_df.select(
        *named(id=id_expr), *map(quoted, df.columns)
    ), start_id + sum(sizes)
