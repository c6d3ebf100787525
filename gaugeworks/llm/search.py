"""Exact top-k inner-product search over vectors bucketed by norm (LEMP; Teflioudi, Gemulla and Mykytiuk, 2015).

Dividing a query's current k-th best score by its norm and by a bucket's maximum norm gives the minimum cosine
similarity a candidate in that bucket must have. If this threshold exceeds 1, the bucket is skipped. If it is close
to 1, candidates are pruned by per-coordinate bounds. Otherwise they are pruned by norm only. The remaining candidates
are verified with exact integer arithmetic.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gaugeworks.functions import is_finite, literal, named, quoted
from gaugeworks.llm.arrays import expand_ranges
from gaugeworks.workspace import stage, stage_with_metrics

_LOWEST, _HIGHEST = -(1 << 63), (1 << 63) - 1

# Norms within a band differ by at most this factor, so 64-bit vectors fall into a few hundred bands at most.
_BAND_RATIO = 1.1
_SEED_ROWS = 256
_MAX_BUCKET_ROWS = 1024
_PAIR_BATCH_SIZE = 1 << 13

# Minimum local cosine threshold at which coordinate pruning is worthwhile. It uses the query's largest coordinates.
_COORDINATE_COSINE = 0.95
_FOCUS_COORDINATES = 4

# Floating-point bounds are widened by this tolerance so that rounding never prunes a true top-k result.
_TOLERANCE = 1e-9


def top_inner_products(
    queries: DataFrame,
    candidates: DataFrame,
    k: int = 5,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    scale: int = 256,
    exclude_own: bool = True,
    block_rows: int = 1 << 15,
) -> DataFrame:
    """Return up to ``k`` top candidates per query as ``query_id``, ``rank``, the id column and ``score``.

    Each component x is quantised to floor(scale * x), so scores are integers and independent of summation order.
    Ties are broken by ascending id. With ``exclude_own``, candidates that have the query's id are excluded.

    Rows with a null id, a null vector, or a null or non-finite component are dropped. Vectors with fewer dimensions
    are zero-padded, and values that overflow 64 bits saturate. Queries are deduplicated, while duplicate candidates
    are ranked separately. Other columns are ignored. If either input is empty, the result is empty. Both inputs may
    be of any size: a task holds about ``block_rows`` vectors from each.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    routing_cols = named(
        band=f"int(log({_BAND_RATIO}D, length + 1))",
        row="monotonically_increasing_id()",
    )
    candidates = stage(
        _quantise_vectors(candidates, id_col, vector_col, scale).select(
            "*", *routing_cols
        )
    )
    bands = (
        candidates.groupBy("band")
        .agg(*named(size="count(*)", longest="max(length)"))
        .collect()
    )
    seeds = (
        candidates.orderBy(F.desc("length"), "id")
        .limit(max(_SEED_ROWS, k + 1))
        .select("id", "vector")
        .toArrow()
    )

    @F.arrow_udf("long")
    def init_thresholds(ids: pa.Array, vectors: pa.Array) -> pa.Array:
        query_batch = pa.table(
            {"id": ids, "vector": vectors, "floor": np.full(len(ids), _LOWEST)}
        )
        return pa.array(
            np.concatenate(
                [top_k.floors for top_k in _search(query_batch, seeds, k, exclude_own)]
            )
        )

    def search_block(query_block: pa.Table, candidate_block: pa.Table) -> pa.Table:
        results = [
            top_k.table()
            for top_k in _search(query_block, candidate_block, k, exclude_own)
        ]
        return pa.concat_tables(
            results
            or [pa.table([pa.array([], pa.int64())] * 3, ["query_id", "id", "score"])]
        )

    queries = _quantise_vectors(queries, id_col, vector_col, scale).distinct()
    queries, metrics = stage_with_metrics(
        queries.withColumn("floor", init_thresholds("id", "vector")), count="count(*)"
    )
    n_query_blocks = max(1, math.ceil(metrics["count"] / block_rows))
    rows_per_core = (
        sum(band.size for band in bands)
        / candidates.sparkSession.sparkContext.defaultParallelism
    )
    rows_per_block = min(block_rows, max(rows_per_core, _MAX_BUCKET_ROWS))
    layout = [
        (band.band, band.longest, math.ceil(band.size / rows_per_block))
        for band in bands
    ] or [(0, 0.0, 1)]

    bands_sql = ", ".join(
        f"({band} AS band, {literal(norm)} AS top, {count}L AS blocks)"
        for band, norm, count in layout
    )
    query_df = (
        queries.selectExpr(
            "*",
            f"pmod(xxhash64(id, vector), {n_query_blocks}) AS part",
            f"inline(array({bands_sql}))",
        )
        .filter(f"length * top * {1 + _TOLERANCE}D >= floor")
        .selectExpr(
            "band",
            "explode(sequence(0L, blocks - 1)) AS block",
            "part",
            "id",
            "vector",
            "floor",
        )
    )
    blocks_sql = (
        f"map({', '.join(f'{band}, {count}L' for band, _, count in layout)})[band]"
    )
    parts_sql = f"explode(sequence(0L, {n_query_blocks - 1}L))"
    index_df = candidates.select(
        "band",
        *named(block=f"pmod(xxhash64(row), {blocks_sql})", part=parts_sql),
        "id",
        "vector",
    )
    cogrouped = query_df.groupBy("band", "block", "part").cogroup(
        index_df.groupBy("band", "block", "part")
    )
    rank_sql = "row_number() OVER (PARTITION BY query_id ORDER BY score DESC, id)"
    return (
        cogrouped.applyInArrow(search_block, "query_id long, id long, score long")
        .select("query_id", *named(rank=rank_sql), F.col("id").alias(id_col), "score")
        .filter(f"rank <= {k}")
    )


def _quantise_vectors(
    df: DataFrame, id_col: str, vector_col: str, scale: int
) -> DataFrame:
    """Drop invalid rows and return ``id``, the quantised integer ``vector`` and its L2 norm as ``length``."""
    return (
        df.select(
            *named(
                id=f"bigint({quoted(id_col)})",
                vector=f"cast({quoted(vector_col)} AS array<double>)",
            )
        )
        .filter(f"id IS NOT NULL AND forall(vector, x -> {is_finite('x')})")
        .select("id", *named(vector=f"transform(vector, x -> floor({scale} * x))"))
        .select(
            "*",
            *named(
                length="sqrt(aggregate(vector, 0D, (total, x) -> total + double(x) * x))"
            ),
        )
    )


def _search(
    queries: pa.Table, candidates: pa.Table, k: int, exclude_own: bool
) -> Iterator["_Best"]:
    """Yield the top-k results for each query batch, scanning candidate buckets in descending norm order."""
    n_dims = max(
        pc.max(pc.list_value_length(table["vector"])).as_py() or 1
        for table in (queries, candidates)
    )
    ids = candidates["id"].to_numpy()
    vectors = _to_matrix(candidates["vector"], n_dims)
    order = np.lexsort((ids, -np.linalg.norm(vectors, axis=1)))
    bucket_indices = (
        order[start : start + _MAX_BUCKET_ROWS]
        for start in range(0, len(order), _MAX_BUCKET_ROWS)
    )
    buckets = [_Bucket(ids[indices], vectors[indices]) for indices in bucket_indices]
    for start in range(0, len(queries), _MAX_BUCKET_ROWS):
        batch = queries.slice(start, _MAX_BUCKET_ROWS)
        top_k = _Best(
            batch["id"].to_numpy(),
            _to_matrix(batch["vector"], n_dims),
            batch["floor"].to_numpy(),
            k,
        )
        for bucket in buckets:
            for query_idx, candidate_idx in bucket.survivors(top_k):
                if exclude_own:
                    not_self = top_k.ids[query_idx] != bucket.ids[candidate_idx]
                    query_idx = query_idx[not_self]
                    candidate_idx = candidate_idx[not_self]
                top_k.offer(
                    query_idx,
                    bucket.ids[candidate_idx],
                    _compute_exact_products(top_k, query_idx, bucket, candidate_idx),
                )
        yield top_k


def _to_matrix(vectors: pa.ChunkedArray, n_dims: int) -> np.ndarray:
    matrix = np.zeros((len(vectors), n_dims), np.int64)
    matrix[np.arange(n_dims) < pc.list_value_length(vectors).to_numpy()[:, None]] = (
        pc.list_flatten(vectors).to_numpy()
    )
    return matrix


class _Vectors:
    """Integer vectors with their L2 norms (``lengths``) and unit vectors (``directions``)."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        self.ids, self.vectors = ids, vectors
        self.lengths = np.linalg.norm(vectors, axis=1)
        self.directions = vectors / np.maximum(self.lengths, 1)[:, None]


class _Best(_Vectors):
    """Running top-k results for a query batch. ``floors`` holds each query's minimum qualifying score."""

    def __init__(
        self, ids: np.ndarray, vectors: np.ndarray, thresholds: np.ndarray, k: int
    ):
        super().__init__(ids, vectors)
        self.floors, self._k = thresholds.copy(), k
        self._last_ids = np.full(len(ids), _HIGHEST)
        self._found = np.empty((3, 0), np.int64)

    def offer(self, query_idx: np.ndarray, ids: np.ndarray, scores: np.ndarray) -> None:
        """Merge exact scores into the top-k results of the queries at ``query_idx`` and update their thresholds."""
        qualifies = (scores > self.floors[query_idx]) | (
            scores == self.floors[query_idx]
        ) & (ids <= self._last_ids[query_idx])
        if not qualifies.any():
            return
        merged = np.hstack(
            [self._found, np.stack([query_idx, ids, scores])[:, qualifies]]
        )
        merged = merged[:, np.lexsort((merged[1], ~merged[2], merged[0]))]
        ranks = np.arange(merged.shape[1]) - np.searchsorted(merged[0], merged[0])
        self._found = merged[:, ranks < self._k]
        filled_idx, kth_ids, kth_scores = merged[:, ranks == self._k - 1]
        self.floors[filled_idx], self._last_ids[filled_idx] = kth_scores, kth_ids

    def table(self) -> pa.Table:
        query_idx, ids, scores = self._found
        return pa.table({"query_id": self.ids[query_idx], "id": ids, "score": scores})


class _Bucket(_Vectors):
    """Candidates with similar norms, sorted by descending norm."""

    _sorted_lists = None

    def survivors(self, queries: _Best) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of the (query index, candidate index) pairs that remain after pruning."""
        upper_bounds = queries.lengths * self.lengths[0]
        min_scores = np.where(
            queries.floors == _LOWEST,
            -np.inf,
            queries.floors - _TOLERANCE * upper_bounds,
        )
        min_cosines = min_scores / np.maximum(upper_bounds, 1)
        feasible = min_scores <= upper_bounds
        use_coordinates = feasible & (min_cosines >= _COORDINATE_COSINE)
        if len(query_idx := np.flatnonzero(feasible & ~use_coordinates)):
            yield from self._prune_by_length(queries, query_idx, min_scores[query_idx])
        if len(query_idx := np.flatnonzero(use_coordinates)):
            yield from self._prune_by_coordinates(
                queries, query_idx, min_cosines[query_idx]
            )

    def _prune_by_length(
        self, queries: _Best, query_idx: np.ndarray, min_scores: np.ndarray
    ):
        """Skip candidates whose norm is too small, then yield pairs whose estimated score meets the threshold."""
        n_eligible = np.count_nonzero(
            self.lengths
            >= (min_scores / np.maximum(queries.lengths[query_idx], 1)).min()
        )
        estimates = (
            queries.vectors[query_idx].astype(float)
            @ self.vectors[:n_eligible].astype(float).T
        )
        row_idx, candidate_idx = np.nonzero(estimates >= min_scores[:, None])
        for start in range(0, len(row_idx), _PAIR_BATCH_SIZE):
            yield query_idx[row_idx[start : start + _PAIR_BATCH_SIZE]], candidate_idx[
                start : start + _PAIR_BATCH_SIZE
            ]

    def _prune_by_coordinates(
        self, queries: _Best, query_idx: np.ndarray, min_cosines: np.ndarray
    ):
        """Range-scan on each query's largest coordinate, then filter the matches on its next largest coordinates."""
        if self._sorted_lists is None:
            # Coordinates lie in [-1, 1], so an offset of 4 * dimension index keeps the sorted lists from overlapping.
            order = np.argsort(self.directions.T, axis=1)
            values = (
                np.take_along_axis(self.directions.T, order, 1)
                + 4 * np.arange(len(order))[:, None]
            )
            self._sorted_lists = order.ravel(), values.ravel()
        order, values = self._sorted_lists
        focus_dims = np.argsort(-np.abs(queries.directions[query_idx]), axis=1)[
            :, :_FOCUS_COORDINATES
        ]
        angles = np.arccos(
            np.take_along_axis(queries.directions[query_idx], focus_dims, 1).clip(-1, 1)
        )
        margin = np.arccos(min_cosines)[:, None] + math.sqrt(_TOLERANCE)
        low = np.cos(np.minimum(angles + margin, np.pi)) - _TOLERANCE
        high = np.cos(np.maximum(angles - margin, 0)) + _TOLERANCE
        starts, ends = (
            np.searchsorted(values, 4 * focus_dims[:, 0] + bound[:, 0])
            for bound in (low, high)
        )
        for range_idx, positions in expand_ranges(starts, ends, _PAIR_BATCH_SIZE):
            candidate_idx = order[positions]
            coordinates = self.directions[candidate_idx[:, None], focus_dims[range_idx]]
            feasible = (
                (low[range_idx] <= coordinates) & (coordinates <= high[range_idx])
            ).all(axis=1)
            yield query_idx[range_idx[feasible]], candidate_idx[feasible]


def _compute_exact_products(
    queries: _Vectors,
    query_idx: np.ndarray,
    bucket: _Vectors,
    candidate_idx: np.ndarray,
) -> np.ndarray:
    left = queries.vectors[query_idx]
    right = bucket.vectors[candidate_idx]
    if (
        queries.lengths[query_idx].max(initial=0)
        * bucket.lengths[candidate_idx].max(initial=0)
        < 2.0**62
    ):
        return np.einsum("ij,ij->i", left, right)
    return (
        (left.astype(object) * right.astype(object))
        .sum(axis=1)
        .clip(_LOWEST, _HIGHEST)
        .astype(np.int64)
    )
