"""Join streaming rows to labels that arrive on a separate stream, arbitrarily early or late.

An unbounded stream-stream join would keep every row of both streams in executor state indefinitely. Instead, only
unmatched records are buffered, in a table partitioned by id range. Each batch reads and rewrites only the
partitions that its own unmatched records map to. Ids must be unique on each side of the join.
"""

from pyspark.sql import DataFrame

from gaugeworks.functions import is_finite, named, quoted
from gaugeworks.sources.dataset import union_feeds
from gaugeworks.sources.tables import Table
from gaugeworks.streaming.runner import MicroBatch
from gaugeworks.workspace import stage, stage_with_metrics

_IS_MATCHED = "(_row IS NOT NULL AND _label IS NOT NULL)"
# Partition by ranges of about a million ids. The modulo bounds the partition count even when ids are sparse.
_ID_RANGE_PARTITIONING = "string(pmod(shiftright(id, 20), 1024))"


def filter_valid_labels(labels: DataFrame, label_col: str) -> DataFrame:
    """Return the id and label of each row with a finite label."""
    return labels.filter(is_finite(quoted(label_col))).select("id", quoted(label_col))


def union_rows_and_labels(rows: DataFrame, labels: DataFrame) -> DataFrame:
    """Union the row and label streams so that they share micro-batches and a checkpoint."""
    return union_feeds(
        {
            "rows": rows.selectExpr("struct(*) AS _row"),
            "labels": labels.selectExpr("struct(*) AS _label"),
        }
    )


def split_rows_and_labels(batch: MicroBatch) -> tuple[DataFrame, DataFrame]:
    """Split a micro-batch from ``union_rows_and_labels`` back into rows and labels."""
    return batch.rows.filter("feed = 'rows'").select("_row.*"), batch.rows.filter(
        "feed = 'labels'"
    ).select("_label.*")


def join_batch_by_id(
    batch: MicroBatch, rows: DataFrame, labels: DataFrame
) -> DataFrame:
    """Return newly matched row-label pairs with the columns of both sides, buffering unmatched records."""
    joined_df = _pack_join_side(rows, "_row").join(
        _pack_join_side(labels, "_label"), "id", "full"
    )
    joined_df, metrics = stage_with_metrics(
        joined_df,
        ranges=f"collect_set(if({_IS_MATCHED}, NULL, {_ID_RANGE_PARTITIONING}))",
    )
    matched_df = joined_df.filter(_IS_MATCHED)
    if metrics["ranges"]:
        unmatched_table = Table(
            batch.rows.sparkSession,
            f"{batch.checkpoint}/unpaired",
            joined_df.schema,
            _ID_RANGE_PARTITIONING,
        )
        # Snapshot the partitions so that a replay is unaffected by writes from the interrupted attempt.
        buffered_df = batch.remember(
            "unpaired", lambda: unmatched_table.read_partitions(metrics["ranges"])
        )
        merged_df = (
            joined_df.filter(f"NOT {_IS_MATCHED}")
            .alias("new")
            .join(buffered_df.alias("old"), "id", "full")
        )
        coalesced_cols = named(
            _row="coalesce(new._row, old._row)",
            _label="coalesce(new._label, old._label)",
        )
        merged_df = stage(merged_df.select("id", *coalesced_cols))
        unmatched_table.replace_partitions(
            merged_df.filter(f"NOT {_IS_MATCHED}"), metrics["ranges"]
        )
        matched_df = matched_df.unionByName(merged_df.filter(_IS_MATCHED))
    return matched_df.select("id", "_row.*", "_label.*")


def _pack_join_side(df: DataFrame, struct_col: str) -> DataFrame:
    struct_fields = ", ".join(quoted(column) for column in df.columns if column != "id")
    return df.filter("id IS NOT NULL").select(
        "id", *named(**{struct_col: f"struct({struct_fields})"})
    )
