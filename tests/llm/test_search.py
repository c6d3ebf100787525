"""Tests that pruned top-k inner product search exactly matches brute-force search."""

import math

import numpy as np
import pytest

from gaugeworks.llm import queries, queries_sql, search
from gaugeworks.llm.search import top_inner_products
from gaugeworks.sources.dataset import create_local_df
from tests.compare import assert_matches_sql, assert_same_rows
from tests.llm.corpus import with_conflicting_columns

VECTORS_SCHEMA = "vec_id long, embedding array<double>"


def expected_neighbours(query_rows, candidate_rows, k):
    def quantise_valid_rows(rows):
        valid_rows = (
            row
            for row in rows
            if None not in row
            and all(x is not None and math.isfinite(x) for x in row[1])
        )
        return [
            (vec_id, tuple(math.floor(256 * x) for x in vector))
            for vec_id, vector in valid_rows
        ]

    candidates = quantise_valid_rows(candidate_rows)
    for query_id, query in set(quantise_valid_rows(query_rows)):
        scores = [
            (sum(a * b for a, b in zip(query, vector)), i)
            for i, vector in candidates
            if i != query_id
        ]
        ranked = sorted(
            (-min(max(score, -(2**63)), 2**63 - 1), i) for score, i in scores
        )
        yield from (
            (query_id, rank, i, -score) for rank, (score, i) in enumerate(ranked[:k], 1)
        )


def test_sample_embeddings_match_reference_sql(spark, sample_dir):
    table = f"read_parquet('{sample_dir}/embeddings.parquet')"
    sql = queries_sql.NEAREST_VECTORS.replace("FROM embeddings", f"FROM {table}")
    assert_matches_sql(queries.nearest_vectors(spark, sample_dir), sql, sample_dir)


@pytest.mark.parametrize(
    "length_spread", [0, 1.5], ids=["equal lengths", "very different lengths"]
)
def test_multi_block_search_with_duplicate_vectors(spark, length_spread):
    rng = np.random.default_rng(3)
    vectors = rng.normal(size=(3000, 4))
    vectors *= (
        rng.lognormal(0, length_spread, 3000) / np.linalg.norm(vectors, axis=1)
    )[:, None]
    vectors[::3] = vectors[0]
    rows = list(enumerate(vectors.tolist()))
    vectors_df = create_local_df(spark, rows, VECTORS_SCHEMA)
    result = top_inner_products(
        vectors_df.filter("vec_id % 20 = 0"), vectors_df, k=7, block_rows=100
    )
    assert_same_rows(result, expected_neighbours(rows[::20], rows, 7))


def test_pruning_rules_reduce_candidates_without_false_negatives():
    rng = np.random.default_rng(5)
    vectors = rng.normal(size=(1000, 6))
    vectors = np.floor(
        1000 * vectors / np.linalg.norm(vectors, axis=1)[:, None]
    ).astype(np.int64)
    vectors = vectors[np.argsort(-np.linalg.norm(vectors, axis=1))]
    ids = np.arange(1000)
    scores = vectors[:50] @ vectors.T
    for min_score in (600_000, 960_000, 1_100_000):
        top_k = search._Best(ids[:50], vectors[:50], np.full(50, min_score), 5)
        pairs = {
            pair
            for batch in search._Bucket(ids, vectors).survivors(top_k)
            for pair in zip(*batch)
        }
        assert (
            set(zip(*np.nonzero(scores >= min_score))) <= pairs
            and len(pairs) < scores.size / 10
        )


@pytest.mark.parametrize("k", [2, 30])
def test_handles_edge_case_rows(spark, k):
    rows = [
        (0, [0.0, 0.0]),
        (1, None),
        (2, [1.0, None]),
        (3, [math.nan, 1.0]),
        (4, [-math.inf, 1.0]),
        (None, [9.0, 9.0]),
        (5, []),
        (6, [1.0]),
        (7, [-0.001, 2.0, 3.0]),
        (7, [-0.001, 2.0, 3.0]),
        (-8, [-1.0, -1.0]),
        (9, [3e7 + 0.25, 1.0]),
        (10, [1e6 + 0.5, -1.0]),
        (11, [-4e9, 0.0]),
        (12, [1.0, 0.0]),
    ]
    vectors_df = with_conflicting_columns(create_local_df(spark, rows, VECTORS_SCHEMA))
    assert_same_rows(
        top_inner_products(vectors_df, vectors_df, k),
        expected_neighbours(rows, rows, k),
    )


def test_empty_tables(spark):
    empty_df = create_local_df(spark, [], VECTORS_SCHEMA)
    single_row_df = create_local_df(spark, [(1, [1.0])], VECTORS_SCHEMA)
    for queries_df, candidates_df in (
        (empty_df, single_row_df),
        (single_row_df, empty_df),
        (single_row_df, single_row_df),
    ):
        assert top_inner_products(queries_df, candidates_df).count() == 0
    assert_same_rows(
        top_inner_products(single_row_df, single_row_df, exclude_own=False),
        [(1, 1, 1, 65536)],
    )
