"""Validate messages and assign a rejection reason to those that cannot be fully loaded."""

from collections.abc import Mapping

from pyspark.sql import DataFrame

from gaugeworks.functions import literal, named, quoted
from gaugeworks.operators.records import SENSOR_FIELDS, TAG_FIELDS, Records
from gaugeworks.schemas import SENSOR_MEASURES

_HAS_RECORD = "coalesce(exists(_records, record -> record IS NOT NULL), false)"


def validate_tag_messages(messages: DataFrame) -> DataFrame:
    """Add ``reason`` (null if valid). Every record requires a timestamp, device, tag and numeric or boolean value."""
    records = Records(messages, TAG_FIELDS)
    keys = (
        records.value(column, "record", "place")
        for column in ("application_uri", "display_name")
    )
    checks = {
        "bad_time": _is_invalid_field(records, "source_timestamp"),
        "bad_key": " OR ".join(f"coalesce(rtrim({key}), '') = ''" for key in keys),
        "bad_value": f"{_is_invalid_field(records, 'tag_value')} AND NOT {records.is_boolean('tag_value', 'place')}",
    }
    return records.rows.select(
        *map(quoted, messages.columns),
        *named(reason=_rejection_reason_expr(records, checks)),
    )


def validate_sensor_messages(messages: DataFrame) -> DataFrame:
    """Add ``reason`` (null if valid). Every record requires a timestamp and all four measures."""
    records = Records(messages, SENSOR_FIELDS)
    checks = {
        "bad_time": _is_invalid_field(records, "time_created"),
        "bad_value": " OR ".join(
            _is_invalid_field(records, measure) for measure in SENSOR_MEASURES
        ),
    }
    return records.rows.select(
        *map(quoted, messages.columns),
        *named(reason=_rejection_reason_expr(records, checks)),
    )


def with_record_flag(messages: DataFrame) -> DataFrame:
    """Replace ``payload`` with ``has_record``, true if it contains at least one record, regardless of schema."""
    other_cols = [quoted(name) for name in messages.columns if name != "payload"]
    return Records(messages, {}).rows.select(
        *other_cols, *named(has_record=_HAS_RECORD)
    )


def _is_invalid_field(records: Records, column: str) -> str:
    return f"{records.value(column, 'record', 'place')} IS NULL"


def _rejection_reason_expr(records: Records, checks: Mapping[str, str]) -> str:
    """Build a CASE expression for the first applicable rejection reason.

    Payload-level errors take precedence. ``checks`` maps each remaining reason to a predicate that rejects the
    message if any record matches it.
    """
    when_clauses = " ".join(
        f"WHEN array_contains(transform(_records, (record, place) -> record IS NOT NULL AND ({is_invalid})), true) "
        f"THEN {literal(reason)}"
        for reason, is_invalid in checks.items()
    )
    return f"""CASE
        WHEN NOT {_HAS_RECORD} THEN CASE
            WHEN {records.documents.is_blank} THEN 'empty'
            WHEN NOT {records.documents.is_valid} THEN 'invalid_json'
            ELSE 'no_record'
        END
        {when_clauses}
    END"""
