"""Join a lookup table, such as per-key models or statistics, to a large fact table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, DataType, StringType, StructType

from gaugeworks.functions import listed, named, quoted, unused_name
from gaugeworks.session import get_broadcast_threshold, get_slice_count
from gaugeworks.workspace import stage_with_metrics

SALT_COLUMN = "_salt"


class LookupTable:
    """A lookup table with a few rows per key, materialised once along with its size.

    The table grows with the number of devices, so it is broadcast only if its measured size is within the
    session's broadcast threshold. Otherwise a shuffle join is used, with hot keys salted across tasks.
    ``metrics`` are additional aggregate expressions to evaluate during staging.
    """

    def __init__(self, rows: DataFrame, keys: Sequence[str], **metrics: str):
        row_bytes = " + ".join(
            _build_byte_size_expr(quoted(field.name), field.dataType)
            for field in rows.schema
        )
        self.keys = list(keys)
        self.rows, self.figures = stage_with_metrics(
            rows, byte_count=f"coalesce(sum({row_bytes}), 0)", **metrics
        )
        self.is_empty = self.figures["byte_count"] == 0
        self.fits_broadcast = self.figures["byte_count"] <= get_broadcast_threshold(
            rows.sparkSession
        )

    def join(
        self, facts_df: DataFrame, how: str = "left", counts: DataFrame | None = None
    ) -> DataFrame:
        """Join the lookup table to ``facts_df``.

        Include an id column in ``facts_df`` so that otherwise identical rows can get different salts.
        Pass ``counts`` (the facts' ``row_count`` per key) to avoid a scan. It affects only load balancing.
        """
        if self.fits_broadcast:
            return facts_df.join(F.broadcast(self.rows), self.keys, how)
        salt_col = unused_name(facts_df, SALT_COLUMN, self.rows)
        salted_facts_df, replicated_df = self.salt(facts_df, salt_col, counts)
        return salted_facts_df.join(
            replicated_df.hint("merge"), [salt_col, *self.keys], how
        ).drop(salt_col)

    def salt(
        self,
        facts_df: DataFrame,
        salt_col: str = SALT_COLUMN,
        counts: DataFrame | None = None,
    ) -> tuple[DataFrame, DataFrame]:
        """Return ``facts_df`` and the lookup table, each with a non-null salt column to use as an extra join key.

        The number of salts for a key is proportional to its fact row count. Each fact row gets one salt, and
        the key's lookup rows are replicated for every salt.
        """
        hash_col, num_salts_col = (
            unused_name(facts_df, name, self.rows) for name in ("_key_hash", "_salts")
        )
        key_hash = F.xxhash64(*self.keys).alias(hash_col)
        source_df, count_expr = (
            (facts_df, "count(*)") if counts is None else (counts, "sum(row_count)")
        )
        key_counts_df = source_df.groupBy(key_hash).agg(*named(count=count_expr))
        key_counts_df, metrics = stage_with_metrics(
            key_counts_df, total="coalesce(sum(count), 0)"
        )
        slice_size = metrics["total"] // get_slice_count(facts_df.sparkSession) + 1
        # Safe to broadcast: there are always fewer hot keys than slices.
        hot_keys_df = key_counts_df.filter(f"count > {slice_size}").select(
            hash_col, *named(**{num_salts_col: f"ceil(count / {slice_size})"})
        )

        def add_salt(rows: DataFrame, salt_expr: str) -> DataFrame:
            joined_df = rows.select("*", key_hash).join(
                F.broadcast(hot_keys_df), hash_col, "left"
            )
            return joined_df.select(
                *map(quoted, rows.columns), *named(**{salt_col: salt_expr})
            )

        return (
            add_salt(
                facts_df, f"coalesce(pmod({row_hash(facts_df)}, {num_salts_col}), 0)"
            ),
            add_salt(
                self.rows, f"explode(sequence(0L, coalesce({num_salts_col}, 1) - 1))"
            ),
        )


def row_hash(rows: DataFrame) -> str:
    """Build a hash expression for distributing rows. Unlike a random number, it is stable across task retries."""
    hashable_cols = [
        name
        for name, data_type in rows.dtypes
        if "map<" not in data_type and "variant" not in data_type
    ]
    return f"xxhash64({listed(hashable_cols)})"


def _build_byte_size_expr(expr: str, data_type: DataType) -> str:
    """Build an expression that estimates the uncompressed size of a value in bytes."""
    if isinstance(data_type, (StringType, BinaryType)):
        return f"16L + coalesce(octet_length({expr}), 0)"
    if isinstance(data_type, StructType):
        return " + ".join(
            [
                "16L",
                *(
                    _build_byte_size_expr(f"{expr}.{quoted(f.name)}", f.dataType)
                    for f in data_type
                ),
            ]
        )
    if isinstance(data_type, ArrayType):
        element_size = _build_byte_size_expr("element", data_type.elementType)
        return f"16L + coalesce(aggregate({expr}, 0L, (bytes, element) -> bytes + {element_size}), 0)"
    return "8L"
