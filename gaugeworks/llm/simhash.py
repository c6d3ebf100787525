"""Near-duplicate detection using SimHash fingerprints and multi-index hashing.

The 64 bits are split into segments, each with a search radius. The radii are chosen so that two fingerprints within
the maximum distance are within the radius in at least one segment (Norouzi, Punjani and Fleet, 2012). Probing the
Hamming ball around each segment therefore finds every match, and the full Hamming distance removes false positives.

Each segment's index is partitioned into cells by the segment's leading bits. A fingerprint is shuffled only to the
cells that intersect its Hamming ball, and the rest of the ball is enumerated within each cell. Tasks return spanning
forests rather than all matching pairs.
"""

import math
from dataclasses import dataclass
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from gaugeworks.functions import named, quoted, unused_name
from gaugeworks.llm.arrays import expand_ranges
from gaugeworks.llm.columns import build_struct_column, text_of
from gaugeworks.llm.components import EDGES_SCHEMA, DisjointSets, connected_components
from gaugeworks.operators.lookup import LookupTable, row_hash
from gaugeworks.workspace import stage

SHINGLE_WORDS = 4
MAX_DISTANCE = 4

_HASH_SEED = 42
_SHINGLE_BATCH_SIZE = 1 << 15
_BLOCK_ROWS = 1 << 18
_NEIGHBOURS = 16


def near_duplicate_groups(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return the id, ``fingerprint``, ``component_id`` and ``component_size`` of each input row.

    Fingerprints match if their Hamming distance is at most ``max_distance``. ``component_id`` is the smallest non-null
    id in the row's connected component, including its own. Null and empty texts have fingerprint 0 and are matched
    normally. Duplicate rows are counted separately, other columns are ignored, and empty input returns an empty
    result. Texts are read once, without truncation, and are never shuffled.
    """
    hashes = stage(
        docs.select(
            F.col(quoted(id_col)).alias("id"),
            fingerprint(text_col, shingle_words).alias("node"),
        )
    )
    nodes = stage(
        hashes.groupBy("node").agg(*named(first_id="min(id)", copies="count(*)"))
    )
    roots = connected_components(link_fingerprints(nodes.select("node"), max_distance))
    members = stage(
        nodes.join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    )
    groups = members.groupBy("root").agg(
        *named(component_id="min(first_id)", component_size="sum(copies)")
    )
    duplicates = LookupTable(groups.filter("component_size > 1"), ["root"]).join(
        members.select("node", "root"), "inner"
    )
    return (
        LookupTable(duplicates.drop("root"), ["node"])
        .join(hashes)
        .select(
            F.col("id").alias(id_col),
            *named(
                fingerprint="node",
                component_id="coalesce(component_id, id)",
                component_size="coalesce(component_size, 1)",
            ),
        )
    )


def drop_near_duplicates(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep only the row with the smallest id in each near-duplicate group, with all its columns unchanged.

    Null ids sort last, ties on id are broken by a row hash, and exact duplicates are reduced to one row. All texts
    without words form a single group.
    """
    key_col = unused_name(docs, "_row")
    doc_id = quoted(id_col)
    sort_key = F.expr(
        f"struct({doc_id} IS NULL AS late, {doc_id} AS id, {row_hash(docs)} AS tie)"
    )
    # Match the staged struct's nullable fields so the join needs no cast and dropDuplicates can reuse its shuffle.
    keyed_df = docs.withColumn(
        key_col, sort_key.cast(docs.select(sort_key).dtypes[0][1])
    )
    groups = near_duplicate_groups(
        keyed_df, key_col, text_col, shingle_words, max_distance
    )
    canonical_keys = stage(
        groups.filter(F.col(key_col) == F.col("component_id"))
        .select(key_col)
        .distinct()
    )
    return (
        keyed_df.join(canonical_keys, key_col, "left_semi")
        .dropDuplicates([key_col])
        .drop(key_col)
    )


def fingerprint(text_col: str, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute a text's SimHash as a long. A bit is set if it is set in over half of the shingles' XXH64 hashes.

    Text is tokenised on ASCII whitespace, and only A-Z are lowercased. Every occurrence of a shingle is counted. A
    text with fewer than ``shingle_words`` words is a single shingle, and a text without words has fingerprint 0.
    """

    def compute_simhash(text: bytes) -> int:
        words = text.lower().split()
        shingle_size = min(shingle_words, len(words))
        n_shingles = len(words) - shingle_size + 1 if words else 0
        bit_counts = np.zeros(64, np.int64)
        for start in range(0, n_shingles, _SHINGLE_BATCH_SIZE):
            batch_words = words[start : start + _SHINGLE_BATCH_SIZE + shingle_size - 1]
            shingles = map(
                b" ".join,
                zip(*(batch_words[offset:] for offset in range(shingle_size))),
            )
            hashes = np.fromiter(
                map(xxh64_intdigest, shingles, repeat(_HASH_SEED)), "<u8"
            )
            bit_counts += (
                np.unpackbits(hashes.view(np.uint8))
                .reshape(-1, 64)
                .sum(axis=0, dtype=np.uint16)
            )
        return int.from_bytes(
            np.packbits(2 * bit_counts > n_shingles).tobytes(), "little", signed=True
        )

    texts = text_of(text_col).cast("binary")
    return build_struct_column(
        lambda batch: {"bits": list(map(compute_simhash, batch))}, "bits long", texts
    )["bits"]


def link_fingerprints(
    nodes: DataFrame,
    max_distance: int = MAX_DISTANCE,
    segment_count: int | None = None,
    block_rows: int = _BLOCK_ROWS,
) -> DataFrame:
    """Return edges between the distinct fingerprints in ``node`` that give the same components as all matching pairs.

    By default the segment width is about log2 of the row count, which keeps buckets small. A skewed cell is split
    into a grid of tasks, each with about ``block_rows`` index entries and ``block_rows`` queries.
    """
    if not 0 <= max_distance < 64:
        raise ValueError("max_distance must be from 0 to 63")
    n_nodes = max(nodes.count(), 2)
    segment_count = segment_count or min(
        round(64 / math.log2(n_nodes)), max_distance // 2 + 1
    )
    segments = _build_segments(max_distance, max(segment_count, 2))
    target_cells = max(
        2 * n_nodes / block_rows, nodes.sparkSession.sparkContext.defaultParallelism, 2
    )
    cell_bits = min(math.ceil(math.log2(target_cells)), segments[-1].width)

    masks_sql = ", ".join(
        f"({segment_idx} AS segment, {segment.offset} AS skipped, {flip_mask}L AS flips)"
        for segment_idx, segment in enumerate(segments)
        for flip_mask in _enumerate_hamming_ball(cell_bits, segment.radius)
    )
    probes = (
        nodes.selectExpr("node", f"inline(array({masks_sql}))")
        .selectExpr(
            "*",
            f"shiftrightunsigned(shiftleft(node, skipped), {64 - cell_bits}) AS home",
        )
        .selectExpr("node", "segment", "home", "home ^ flips AS cell")
        # Matches are symmetric, so probe each pair of neighbouring cells in one direction, chosen by the pair's hash.
        .filter(
            "home = cell OR (xxhash64(least(home, cell), greatest(home, cell)) < 0) = (home < cell)"
        )
    )
    grid_sizes = probes.groupBy("segment", "cell").agg(
        *named(
            height=f"ceil(count_if(home = cell) / {block_rows})",
            width=f"ceil(count(*) / {block_rows})",
        )
    )
    # Replicate each query to every block of index entries, and each index entry to every block of queries.
    query_blocks_sql = "sequence(across, across + (height - 1) * width, width)"
    entry_blocks_sql = (
        "if(home = cell, sequence(down * width, (down + 1) * width - 1), array())"
    )
    block_assignments = (
        LookupTable(grid_sizes.filter("height > 0"), ["segment", "cell"])
        .join(probes, "inner")
        .selectExpr(
            "*",
            "pmod(xxhash64(node), height) AS down",
            "pmod(xxhash64(node, 1), width) AS across",
        )
        .selectExpr(
            "*",
            f"explode(array_union({query_blocks_sql}, {entry_blocks_sql})) AS block",
        )
        .select(
            "segment",
            "cell",
            "block",
            "node",
            *named(
                is_entry="home = cell AND block div width = down",
                is_query="block % width = across",
            ),
        )
    )

    def link_block(key: tuple[pa.Scalar, ...], block: pa.Table) -> pa.Table:
        entries, queries = (
            block["node"].filter(block[flag_col]).to_numpy()
            for flag_col in ("is_entry", "is_query")
        )
        return _link_cell(
            entries,
            queries,
            segments[key[0].as_py()],
            key[1].as_py(),
            cell_bits,
            max_distance,
        )

    return block_assignments.groupBy("segment", "cell", "block").applyInArrow(
        link_block, EDGES_SCHEMA
    )


@dataclass(frozen=True)
class _Segment:
    """A range of ``width`` bits at ``offset`` from the most significant bit, searched within Hamming ``radius``."""

    offset: int
    width: int
    radius: int

    def to_front(self, fingerprints: np.ndarray) -> np.ndarray:
        """Rotate fingerprints so this segment occupies the leading bits. Hamming distances are preserved."""
        bits = fingerprints.view(np.uint64)
        return bits << self.offset | bits >> (-self.offset % 64)


def _build_segments(max_distance: int, segment_count: int) -> list[_Segment]:
    """Build segments such that the sum of (radius + 1) over all segments exceeds ``max_distance``."""
    widths = [
        (64 + segment_count - 1 - i) // segment_count for i in range(segment_count)
    ]
    radii = [
        (max_distance - i) // segment_count
        for i in range(min(segment_count, max_distance + 1))
    ]
    return [
        _Segment(sum(widths[:i]), widths[i], radius) for i, radius in enumerate(radii)
    ]


def _enumerate_hamming_ball(n_bits: int, radius: int) -> list[int]:
    """Return all masks of width ``n_bits`` with at most ``radius`` bits set."""
    return [
        sum(1 << bit for bit in bits)
        for size in range(radius + 1)
        for bits in combinations(range(n_bits), size)
    ]


def _link_cell(
    entries: np.ndarray,
    queries: np.ndarray,
    segment: _Segment,
    cell: int,
    cell_bits: int,
    max_distance: int,
) -> pa.Table:
    """Return a spanning forest of the matches between ``queries`` and ``entries`` in one cell of a segment's index."""
    union_find = DisjointSets(entries, queries)
    entries, queries = union_find.places
    rotated = segment.to_front(union_find.nodes)
    entries = entries[np.argsort(rotated[entries])]
    index_keys = rotated[entries]
    suffix_bits = 64 - segment.width
    buckets = index_keys >> suffix_bits
    base_probes = rotated[queries] << cell_bits >> cell_bits | np.uint64(
        cell << (64 - cell_bits)
    )
    prefix_distances = np.bitwise_count(base_probes ^ rotated[queries])

    def union_matches(
        query_idx: np.ndarray,
        starts: np.ndarray,
        ends: np.ndarray,
        entry_idx: np.ndarray,
    ) -> None:
        for range_idx, positions in expand_ranges(starts, ends):
            left = query_idx[range_idx]
            right = entry_idx[positions]
            is_match = np.bitwise_count(rotated[left] ^ rotated[right]) <= max_distance
            union_find.join(left[is_match], right[is_match])

    for flip_mask in _enumerate_hamming_ball(segment.width - cell_bits, segment.radius):
        in_radius = prefix_distances + flip_mask.bit_count() <= segment.radius
        query_idx, probes = queries[in_radius], base_probes[in_radius] ^ np.uint64(
            flip_mask << suffix_bits
        )
        starts, ends = (
            np.searchsorted(buckets, probes >> suffix_bits, side)
            for side in ("left", "right")
        )
        probe_pos = np.searchsorted(index_keys, probes)
        near_starts = np.maximum(starts, probe_pos - _NEIGHBOURS)
        near_ends = np.minimum(ends, probe_pos + _NEIGHBOURS)
        union_matches(query_idx, near_starts, near_ends, entries)

        # Neighbours in sort order connect most of a bucket of near duplicates. Only entries in other components
        # can add an edge, so sort the bucket by component and skip each query's own component.
        has_unchecked = near_ends - near_starts < ends - starts
        if has_unchecked.any():
            query_idx, roots = query_idx[has_unchecked], union_find.roots.astype(
                np.uint64
            )
            order = np.lexsort((roots[entries], buckets))
            entry_keys = (buckets << 32 | roots[entries])[order]
            query_keys = probes[has_unchecked] >> suffix_bits << 32 | roots[query_idx]
            union_matches(
                query_idx,
                starts[has_unchecked],
                np.searchsorted(entry_keys, query_keys, "left"),
                entries[order],
            )
            union_matches(
                query_idx,
                np.searchsorted(entry_keys, query_keys, "right"),
                ends[has_unchecked],
                entries[order],
            )
    return union_find.edges()
