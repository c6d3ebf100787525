"""Assign rows to shards with Maglev consistent hashing (Eisenbud et al., 2016).

Each shard has its own permutation of the slots in a prime-sized lookup table. The table is filled round-robin, with
each shard taking the next free slot in its permutation. Slot counts of equally weighted shards differ by at most one,
and adding or removing a shard remaps few other slots. A row's key hashes to a slot, so assignment needs one lookup
and no shuffle.
"""

import hashlib
import math
from collections.abc import Iterator, Mapping
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gaugeworks.functions import named, quoted, unused_name

DEFAULT_NUM_SHARDS = 64

_MIN_SLOTS = 65_537
_SLOTS_PER_SHARD = 100
# Size limit for the broadcast lookup table, whose size depends only on the number of shards.
_MAX_SLOTS = 1 << 22


def build_slot_table(
    shards: int | Mapping[int, float] = DEFAULT_NUM_SHARDS, slots: int | None = None
) -> list[int]:
    """Build the lookup table that maps each slot to a shard id.

    ``shards`` is either a count of equally weighted shards, numbered from 0, or a mapping of shard id to weight.
    ``slots`` must be prime and defaults to at least 100 per shard. Keep it fixed so that assignments stay stable when
    shards change.
    """
    weights = (
        dict.fromkeys(range(shards), 1.0)
        if isinstance(shards, int)
        else dict(sorted(shards.items()))
    )
    if not weights or not all(0 < weight < math.inf for weight in weights.values()):
        raise ValueError("there must be a shard, and every weight must be positive")
    slots = slots or next(
        filter(_is_prime, count(max(_MIN_SLOTS, _SLOTS_PER_SHARD * len(weights))))
    )
    if not (len(weights) <= slots <= _MAX_SLOTS and _is_prime(slots)):
        raise ValueError(
            f"slots must be a prime from the number of shards to {_MAX_SLOTS}"
        )

    permutations = {shard: _iter_slot_permutation(shard, slots) for shard in weights}
    max_weight = max(weights.values())
    fill_order = (
        shard
        for round_idx in count()
        for shard, weight in weights.items()
        if math.ceil((round_idx + 1) * (weight / max_weight))
        > math.ceil(round_idx * (weight / max_weight))
    )
    slot_table: list[int | None] = [None] * slots
    for _, shard in zip(range(slots), fill_order):
        slot_table[
            next(slot for slot in permutations[shard] if slot_table[slot] is None)
        ] = shard
    return slot_table


def assign_shards(
    df: DataFrame,
    key_col: str = "doc_id",
    shards: int | Mapping[int, float] = DEFAULT_NUM_SHARDS,
    slots: int | None = None,
) -> DataFrame:
    """Add a ``shard`` column, replacing any existing one. All other columns are unchanged.

    The shard depends only on the key, not on the text, so duplicate rows share a shard, as do all rows with a null
    key. Empty input returns an empty result.
    """
    slot_table = build_slot_table(shards, slots)
    slot_col = unused_name(df, "_slot")
    shard_col = unused_name(df, "_owner")
    shard_ids = F.split(F.lit(",".join(map(str, slot_table))), ",").cast("array<int>")
    lookup_df = df.sparkSession.range(0, 1, numPartitions=1).select(
        F.posexplode(shard_ids).alias(slot_col, shard_col)
    )
    join_key = F.pmod(F.xxhash64(quoted(key_col)), F.lit(len(slot_table))).cast("int")
    joined_df = df.join(F.broadcast(lookup_df), join_key == F.col(slot_col), "left")
    return joined_df.withColumn("shard", F.col(shard_col)).drop(slot_col, shard_col)


def rebalance_by_shard(sharded_df: DataFrame) -> DataFrame:
    """Repartition and sort rows by shard for writing. Spark splits any shard that is too large for one task."""
    return sharded_df.hint("rebalance", "shard").sortWithinPartitions("shard")


def write_shards(sharded_df: DataFrame, output_dir: str) -> DataFrame:
    """Write shard-partitioned Parquet to a new directory. Return a manifest: ``shard``, ``file`` and ``row_count``."""
    rebalance_by_shard(sharded_df).write.partitionBy("shard").parquet(output_dir)
    written_df = sharded_df.sparkSession.read.schema("shard int").parquet(output_dir)
    return written_df.groupBy("shard", *named(file="_metadata.file_path")).agg(
        *named(row_count="count(*)")
    )


def _iter_slot_permutation(shard: int, slots: int) -> Iterator[int]:
    """Iterate over the shard's slot permutation. Any stride visits each slot once because ``slots`` is prime."""
    digest = hashlib.sha256(str(shard).encode()).digest()
    offset = int.from_bytes(digest[:16]) % slots
    stride = int.from_bytes(digest[16:]) % (slots - 1) + 1
    return ((offset + step * stride) % slots for step in range(slots))


def _is_prime(number: int) -> bool:
    return number > 1 and all(
        number % divisor for divisor in range(2, math.isqrt(number) + 1)
    )
