"""Streaming jobs that forward, route and deduplicate messages, and replay readings as messages."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from gaugeworks.functions import finite_or_null, named
from gaugeworks.operators.routing import route_messages
from gaugeworks.sources.dataset import union_feeds
from gaugeworks.sources.tables import Table, by_day
from gaugeworks.streaming.runner import (
    MicroBatch,
    StreamJob,
    start_foreach_batch,
    start_file_sink,
)

TAG_MESSAGE_SCHEMA = (
    "seq bigint, NodeId string, ApplicationUri string, DisplayName string, "
    "Value struct<Value: double, SourceTimestamp: timestamp_ntz>"
)
_UTC_TIMESTAMP_OPTIONS = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'Z'"}

# Each destination has its own ``to-<destination>`` partition; messages with no destination go to ``unrouted``.
_DESTINATION_PARTITIONING = "coalesce(concat('to-', destination), 'unrouted')"


def start_forwarding(
    feeds: Mapping[str, DataFrame], path: str, checkpoint: str, every: str | None = None
) -> StreamJob:
    """Forward every delivery unchanged as a JSON line tagged with its source feed (output ``forwarded``)."""
    messages = union_feeds(feeds)
    query = start_file_sink(messages, path, "json", checkpoint, every)
    return StreamJob(
        [query],
        {
            "forwarded": Table(
                messages.sparkSession, path, messages.schema, file_format="json"
            )
        },
    )


def start_routing(
    feeds: Mapping[str, DataFrame],
    rules: DataFrame,
    path: str,
    checkpoint: str,
    every: str | None = None,
) -> StreamJob:
    """Deliver each message once per rule that matches its origin (output ``deliveries``).

    Each destination can be read independently, with ``read_destination`` or directly from its partition directory.
    """
    messages = union_feeds(feeds)
    schema = messages.select(
        "*", *named(route_name="string(NULL)", destination="string(NULL)")
    ).schema
    deliveries = Table(
        messages.sparkSession, path, schema, _DESTINATION_PARTITIONING
    ).ensure()

    def process_batch(batch: MicroBatch) -> None:
        deliveries.append_once(route_messages(batch.rows, rules), batch.load)

    return StreamJob(
        [start_foreach_batch(messages, process_batch, checkpoint, every)],
        {"deliveries": deliveries},
    )


def read_destination(deliveries: Table, destination: str | None) -> DataFrame:
    """Read the messages routed to ``destination``, as named in the rules. Pass None to read unrouted messages."""
    return deliveries.read_partitions(
        ["unrouted" if destination is None else f"to-{destination}"]
    )


def start_deduplication(
    messages: DataFrame, path: str, checkpoint: str, every: str | None = None
) -> StreamJob:
    """Deduplicate an at-least-once feed, regardless of how late duplicates arrive (output ``messages``).

    Batches are anti-joined against the output table, which avoids unbounded streaming state. Duplicates are
    identical in every column, so only stored rows in the batch's date partitions and id range are checked.
    """
    output_table = Table(
        messages.sparkSession, path, messages.schema, by_day("enqueued_at")
    ).ensure()

    def process_batch(batch: MicroBatch) -> None:
        pruning_aggs = (
            f"collect_set({output_table.partitioning})",
            "min(message_id)",
            "max(message_id)",
        )
        partitions, min_id, max_id = batch.rows.selectExpr(*pruning_aggs).first()
        existing_df = output_table.read_partitions(partitions).filter(
            F.col("message_id").between(min_id, max_id)
        )
        new_df = batch.rows.dropDuplicates(["message_id"]).join(
            existing_df, "message_id", "left_anti"
        )
        output_table.append_once(new_df, batch.load)

    return StreamJob(
        [start_foreach_batch(messages, process_batch, checkpoint, every)],
        {"messages": output_table},
    )


def to_tag_messages(readings: DataFrame) -> DataFrame:
    """Serialise each reading as a line of nested JSON in the ``value`` column.

    Non-finite values become null because JSON cannot represent them.
    """
    message_expr = f"""named_struct(
        'seq', seq, 'NodeId', node_id, 'ApplicationUri', application_uri, 'DisplayName', display_name,
        'Value', named_struct('Value', {finite_or_null("tag_value")}, 'SourceTimestamp', source_timestamp))"""
    return readings.select(
        F.to_json(
            F.expr(message_expr), _UTC_TIMESTAMP_OPTIONS | {"ignoreNullFields": "false"}
        ).alias("value")
    )


def start_replay(
    readings: DataFrame, path: str, checkpoint: str, every: str | None = None
) -> StreamingQuery:
    """Write a stream of stored readings to a directory as tag messages, one per line."""
    return start_file_sink(to_tag_messages(readings), path, "text", checkpoint, every)


def stream_replayed_readings(spark: SparkSession, path: str) -> DataFrame:
    """Parse a directory of replayed tag messages into a stream of readings, keeping the raw JSON in ``message``."""
    return (
        spark.readStream.text(str(path))
        .select(
            F.col("value").alias("message"),
            F.from_json("value", TAG_MESSAGE_SCHEMA, _UTC_TIMESTAMP_OPTIONS).alias(
                "parsed"
            ),
        )
        .select(
            *named(
                seq="parsed.seq",
                source_timestamp="parsed.Value.SourceTimestamp",
                node_id="parsed.NodeId",
                application_uri="parsed.ApplicationUri",
                display_name="parsed.DisplayName",
                tag_value="parsed.Value.Value",
            ),
            "message",
        )
    )
