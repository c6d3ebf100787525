"""Jobs that load messages, readings and subscription files into tables."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame

from gaugeworks.concurrency import run_concurrently
from gaugeworks.functions import is_present, literal, named
from gaugeworks.operators.loading import (
    find_new_rows,
    append_with_ids,
    filter_to_key_range,
)
from gaugeworks.operators.pivot import pivot_by_device
from gaugeworks.operators.readings import with_normalised_keys
from gaugeworks.operators.records import TAG_FIELDS, explode_distinct_records
from gaugeworks.operators.subscriptions import explode_subscriptions, unreadable_files
from gaugeworks.operators.validation import (
    validate_sensor_messages,
    validate_tag_messages,
)
from gaugeworks.schemas import READINGS_SCHEMA
from gaugeworks.sources.dataset import union_feeds
from gaugeworks.sources.tables import Table, by_day

LOADED_RECORDS_SCHEMA = (
    "message_id bigint, record_index int, source_timestamp timestamp_ntz, node_id string, application_uri string, "
    "display_name string, tag_value double, loaded_at timestamp_ntz"
)
UNIQUE_READINGS_SCHEMA = (
    "device string, node string, source_timestamp timestamp_ntz, seq bigint, display_name string, "
    "tag_value double, load_number int"
)


def load_tag_messages(
    messages_df: DataFrame, path: str, loaded_at: datetime | None = None
) -> Table:
    """Append one typed row per record of each message not yet loaded, all with the same ``loaded_at`` timestamp."""
    table = Table(messages_df.sparkSession, path, LOADED_RECORDS_SCHEMA).ensure()
    records_df = explode_distinct_records(
        messages_df.select("message_id", "payload"), TAG_FIELDS
    )
    audit_columns = named(loaded_at=literal(loaded_at or datetime.now(UTC)))
    existing_df = filter_to_key_range(table.read(), messages_df, "message_id")
    return table.append(
        records_df.join(existing_df, "message_id", "left_anti").select(
            "*", *audit_columns
        )
    )


def quarantine_messages(
    tag_messages_df: DataFrame, sensor_messages_df: DataFrame, path: str
) -> Table:
    """Deduplicate and validate messages, partitioning them into ``accepted`` and ``rejected`` (with a ``reason``).

    Both subfolders are written in one pass and overwrite earlier output. Each can be read as a separate table.
    """
    validated_df = union_feeds(
        {
            "tag": validate_tag_messages(
                tag_messages_df.dropDuplicates(["message_id"])
            ),
            "sensor": validate_sensor_messages(
                sensor_messages_df.dropDuplicates(["message_id"])
            ),
        }
    )
    partition_expr = "if(reason IS NULL, 'accepted', 'rejected')"
    return Table(
        validated_df.sparkSession, path, validated_df.schema, partition_expr
    ).replace(validated_df)


def load_new_readings(
    extract_df: DataFrame, path: str, quarantine_path: str, load_number: int
) -> Table:
    """Append readings with a new (device, node, timestamp) key, keeping the lowest ``seq`` among duplicates.

    Existing rows are never updated, and only the day partitions present in the extract are scanned. Readings with
    an incomplete key go to the table at ``quarantine_path``. The load is idempotent for both tables.
    """
    spark = extract_df.sparkSession
    table = Table(
        spark, path, UNIQUE_READINGS_SCHEMA, by_day("source_timestamp")
    ).ensure()
    quarantine = Table(spark, quarantine_path, f"{READINGS_SCHEMA}, load_number int")
    batch_df = extract_df.select("*", *named(load_number=literal(load_number)))
    has_key = is_present("application_uri", "node_id", "source_timestamp")

    def load_valid_rows() -> Table:
        incoming_df = with_normalised_keys(batch_df.filter(has_key)).select(
            *table.schema.names
        )
        existing_df = table.read_partitions(table.partitions_of(extract_df))
        return table.append(
            find_new_rows(
                incoming_df,
                existing_df,
                ["source_timestamp", "device", "node"],
                ["seq"],
            )
        )

    def quarantine_invalid_rows() -> Table:
        return quarantine.append(
            batch_df.filter(f"NOT {has_key}").join(
                quarantine.ensure().read(), "seq", "left_anti"
            )
        )

    return run_concurrently(spark, load_valid_rows, quarantine_invalid_rows)[0]


def append_pivoted_readings(
    readings_df: DataFrame, wide_table: Table, bucket_seconds: int = 1
) -> DataFrame:
    """Append and return one wide row per device and bucket, with ids continuing from the table's maximum id."""
    pivoted_df = (
        pivot_by_device(readings_df, bucket_seconds)
        .withColumnsRenamed(
            {"relative_timestamp": "source_timestamp", "device": "application_uri"}
        )
        .select("*", *named(node_id="string(NULL)"))
    )
    return append_with_ids(
        wide_table, pivoted_df, ["source_timestamp", "application_uri"]
    )


def catalog_subscriptions(
    files_df: DataFrame, report_path: str, empty_files_df: DataFrame | None = None
) -> DataFrame:
    """Return all configured nodes and overwrite the report of unreadable files at ``report_path``.

    ``files_df`` contains ``file_path`` and ``file_text``, from a table or from ``read_documents`` on a folder.
    ``empty_files_df``, from ``list_empty_documents`` on the same folder, is used only for the report.
    """
    input_df = (
        files_df
        if empty_files_df is None
        else files_df.unionByName(empty_files_df, allowMissingColumns=True)
    )
    report_df = unreadable_files(input_df).drop("file_text")
    Table(files_df.sparkSession, report_path, report_df.schema).replace(report_df)
    return explode_subscriptions(files_df)
