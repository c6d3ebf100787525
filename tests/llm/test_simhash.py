"""Tests that SimHash near-duplicate groups match brute-force pairwise comparison."""

import random
from collections import Counter

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from gaugeworks.llm import queries
from gaugeworks.llm.components import EDGES_SCHEMA, connected_components
from gaugeworks.llm.simhash import (
    drop_near_duplicates,
    link_fingerprints,
    near_duplicate_groups,
)
from gaugeworks.sources.dataset import create_local_df
from tests.compare import assert_same_rows, collect_rows
from tests.llm.corpus import (
    documents,
    load,
    edge_case_rows,
    get_physical_plan,
    make_text,
    with_conflicting_columns,
)


def reference_fingerprint(text):
    words = (text or "").encode().lower().split()
    shingles = [
        b" ".join(words[start : start + 4])
        for start in range(max(len(words) - 3, bool(words)))
    ]
    hashes = np.array([xxh64_intdigest(shingle, 42) for shingle in shingles], np.uint64)
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def reference_connected_components(nodes, edges):
    parents = {node: node for node in nodes}

    def find(node):
        while parents[node] != node:
            node = parents[node]
        return node

    for edge in edges:
        low, high = sorted(map(find, edge))
        parents[high] = low
    return {node: find(node) for node in nodes}


def brute_force_edges(fingerprints, max_distance):
    return [
        (a, b)
        for a in fingerprints
        for b in fingerprints
        if a < b and ((a ^ b) % 2**64).bit_count() <= max_distance
    ]


def expected_groups(rows):
    fingerprints = [(row[0], reference_fingerprint(row[1])) for row in rows]
    distinct_fingerprints = {fingerprint for _, fingerprint in fingerprints}
    roots = reference_connected_components(
        distinct_fingerprints, brute_force_edges(distinct_fingerprints, 4)
    )
    for doc_id, fingerprint in fingerprints:
        members = [
            other_id
            for other_id, other_fingerprint in fingerprints
            if roots[other_fingerprint] == roots[fingerprint]
        ]
        yield doc_id, fingerprint, min(
            (member for member in members if member is not None), default=None
        ), len(members)


def test_sample_document_groups_match_brute_force(spark, sample_dir):
    expected = expected_groups(load(sample_dir, "documents", "doc_id", "text"))
    expected = [
        (doc_id, f"{fingerprint:016x}", *group)
        for doc_id, fingerprint, *group in expected
    ]
    assert_same_rows(queries.near_duplicates(spark, sample_dir), expected)


def test_handles_edge_case_rows(spark, no_broadcast):
    groups = near_duplicate_groups(
        with_conflicting_columns(documents(spark, edge_case_rows()))
    )
    actual = [
        (doc_id, fingerprint % 2**64, *group)
        for doc_id, fingerprint, *group in collect_rows(groups)
    ]
    assert_same_rows(actual, expected_groups(edge_case_rows()))


@pytest.mark.parametrize(
    ("distance", "segments", "block_rows"),
    [(4, 3, 10_000), (4, 2, 150), (7, 3, 150), (0, 2, 50)],
)
def test_preserves_connectivity_in_dense_near_duplicate_cluster(
    spark, distance, segments, block_rows
):
    rng = random.Random(distance)

    def flip_bits(bits, count, width=64):
        return bits ^ sum(1 << bit for bit in rng.sample(range(width), count))

    centre = rng.getrandbits(64)
    originals = [rng.getrandbits(64) for _ in range(300)]
    cluster = [flip_bits(centre, rng.randint(1, 9), 30) for _ in range(600)]
    fingerprints = {
        bits - 2**63
        for bits in [
            *cluster,
            *originals,
            *(flip_bits(bits, distance + bits % 2) for bits in originals),
        ]
    }
    nodes = create_local_df(spark, [(bits,) for bits in fingerprints], "node long")
    edges = collect_rows(link_fingerprints(nodes, distance, segments, block_rows))
    assert reference_connected_components(
        fingerprints, edges
    ) == reference_connected_components(
        fingerprints, brute_force_edges(fingerprints, distance)
    )
    assert len(edges) < 12 * len(fingerprints)


def test_connected_components_on_chain_and_star_graphs(spark, no_broadcast):
    chain = random.Random(1).sample(range(1000, 1100), 100)
    edges = [(max(pair), min(pair)) for pair in zip(chain, chain[1:])] + [
        (node, -5) for node in range(500)
    ]
    expected = reference_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    roots = connected_components(create_local_df(spark, edges, EDGES_SCHEMA))
    assert_same_rows(
        roots, [(node, root) for node, root in expected.items() if node != root]
    )


def test_deduplication_keeps_one_row_per_group(spark, no_broadcast):
    near_duplicate_rows = [
        (20, make_text(20, 900)),
        (21, make_text(20, 900).upper() + " more"),
        (None, make_text(20, 900)),
    ]
    duplicate_id_rows = [
        (30, make_text(30, 50)),
        (30, make_text(31, 50)),
        (None, make_text(6, 60), "fr"),
    ]
    docs = with_conflicting_columns(
        documents(spark, edge_case_rows() + near_duplicate_rows + duplicate_id_rows)
    )
    deduplicated = drop_near_duplicates(docs)
    assert (
        deduplicated.columns == docs.columns
        and get_physical_plan(deduplicated).count("Exchange") == 2
    )
    deduplicated = collect_rows(deduplicated)
    assert Counter(row[0] for row in deduplicated) == Counter(
        [1, 4, 5, None, -7, 8, 9, 20, 30, 30]
    )
    assert set(deduplicated) <= set(collect_rows(docs))


def test_empty_table(spark):
    assert near_duplicate_groups(documents(spark, [])).count() == 0
