"""Parse raw message payloads into typed records. Supports batch and streaming input without a shuffle.

A JSON object payload is a single record; a JSON array payload has one record per object element.
A missing or unparseable field becomes null without affecting the rest of the record.
"""

from collections.abc import Iterable, Mapping
from typing import Literal, NamedTuple

from pyspark.sql import DataFrame

from gaugeworks.functions import literal, named, quoted
from gaugeworks.functions.json_values import (
    json_type,
    json_string_or_boolean,
    parse_number,
    parse_time,
)
from gaugeworks.operators.documents import JsonDocuments


class Field(NamedTuple):
    """A record field's dot-separated JSON path and the type to parse it as."""

    path: str
    kind: Literal["text", "number", "time", "boolean"]

    def inside(self, record: str) -> str:
        """Build an expression that selects this field from a struct or an array of structs."""
        return ".".join([record, *map(quoted, self.path.split("."))])


# Field definitions for the two message types, keyed by output column.
TAG_FIELDS = {
    "source_timestamp": Field("Value.SourceTimestamp", "time"),
    "node_id": Field("NodeId", "text"),
    "application_uri": Field("ApplicationUri", "text"),
    "display_name": Field("DisplayName", "text"),
    "tag_value": Field("Value.Value", "number"),
}
SENSOR_FIELDS = {
    "time_created": Field("timeCreated", "time"),
    "machine_temperature": Field("machine.temperature", "number"),
    "machine_pressure": Field("machine.pressure", "number"),
    "ambient_temperature": Field("ambient.temperature", "number"),
    "ambient_humidity": Field("ambient.humidity", "number"),
}


class Records:
    """Parser that extracts the given fields from the ``payload`` column of messages.

    ``rows`` adds the ``_records`` array, which contains each record's fields as strings. Elements that are not
    records are null.
    """

    def __init__(self, messages: DataFrame, fields: Mapping[str, Field]):
        self.fields = fields
        self.documents = JsonDocuments(messages, "payload")
        records_expr = record_array_expr(
            self.documents,
            _struct_type((field.path for field in fields.values()), "string"),
        )
        self.rows = self.documents.rows.select("*", *named(_records=records_expr))

        text_fields = [field for field in fields.values() if field.kind == "text"]
        if text_fields:
            variant_schema = _struct_type(
                (field.path for field in text_fields), "variant"
            )
            as_array = (
                f"if({self.documents.is_array}, payload, concat('[', payload, ']'))"
            )
            reparsed = self.documents.respelled(
                [field.inside("_records") for field in text_fields], as_array
            )
            self.rows = self.rows.select(
                "*",
                *named(_respelled=f"try_cast({reparsed} AS array<{variant_schema}>)"),
            )

    def value(self, name: str, record: str, index: str) -> str:
        """Build an expression for a field's typed value in ``record``, the element of ``_records`` at ``index``."""
        field = self.fields[name]
        text = field.inside(record)
        if field.kind == "text":
            return f"if(_respelled IS NULL, {text}, {json_string_or_boolean(field.inside(f'get(_respelled, {index})'))})"
        if field.kind == "boolean":
            return f"if({text} IN ('true', 'false') AND {self.is_boolean(name, index)}, {text} = 'true', NULL)"
        return parse_number(text) if field.kind == "number" else parse_time(text)

    def is_boolean(self, name: str, index: str) -> str:
        """Build a predicate that checks whether a field of the record at ``index`` is a JSON boolean."""
        path_suffix = literal(f".{self.fields[name].path}")
        object_path = f"concat('$[0]', {path_suffix})"
        array_path = f"concat('$[0][', {index}, ']', {path_suffix})"
        variant = f"coalesce(try_variant_get(_parsed, {object_path}), try_variant_get(_parsed, {array_path}))"
        return f"(schema_of_variant({variant}) <=> 'BOOLEAN')"


def explode_records(messages: DataFrame, fields: Mapping[str, Field]) -> DataFrame:
    """Replace ``payload`` with one row per record, adding ``record_index`` and one column per field."""
    records = Records(messages, fields)
    other_cols = [quoted(name) for name in messages.columns if name != "payload"]
    field_exprs = {
        name: records.value(name, "_record", "record_index") for name in fields
    }
    return _explode_record_array(records.rows, "_records").select(
        *other_cols, "record_index", *named(**field_exprs)
    )


def explode_distinct_records(
    messages: DataFrame, fields: Mapping[str, Field]
) -> DataFrame:
    """Like ``explode_records``, but deduplicate redelivered messages. Payloads are parsed before the shuffle."""
    return explode_records(messages, fields).distinct()


def explode_record_members(messages: DataFrame) -> DataFrame:
    """Replace ``payload`` with one row per JSON member of each record, including object members nested one level deep.

    Adds ``record_index``, ``member_name``, ``child_name`` (null for the top-level member) and ``json_type``.
    """
    documents = JsonDocuments(messages, "payload")
    other_cols = [
        *(quoted(name) for name in messages.columns if name != "payload"),
        "record_index",
    ]
    parent_entry = "array(named_struct('key', string(NULL), 'value', member))"
    children = (
        "coalesce(map_entries(try_cast(member AS map<string, variant>)), array())"
    )
    return (
        _explode_record_array(
            documents.rows, record_array_expr(documents, "map<string, variant>")
        )
        .selectExpr(*other_cols, "explode(_record) AS (member_name, member)")
        .selectExpr(
            *other_cols,
            "member_name",
            f"inline(concat({parent_entry}, {children})) AS (child_name, child)",
        )
        .select(
            *other_cols,
            "member_name",
            "child_name",
            *named(json_type=json_type("child")),
        )
    )


def record_array_expr(documents: JsonDocuments, data_type: str) -> str:
    """Build an array expression of a payload's records as ``data_type``, with null for non-record elements."""
    return f"if({documents.is_array}, {documents.get(f'array<{data_type}>')}, array({documents.get(data_type)}))"


def _explode_record_array(df: DataFrame, records: str) -> DataFrame:
    # With an inner explode, Spark would infer a filter on the array size and re-parse every payload to evaluate it.
    return df.selectExpr(
        "*", f"posexplode_outer({records}) AS (record_index, _record)"
    ).filter("_record IS NOT NULL")


def _struct_type(paths: Iterable[str], leaf_type: str) -> str:
    """Build the DDL for a nested struct with a ``leaf_type`` field at each dot-separated path."""
    subpaths: dict[str, list[str]] = {}
    for path in paths:
        first, _, rest = path.partition(".")
        subpaths.setdefault(first, []).append(rest)
    types = {
        name: _struct_type(rest, leaf_type) if all(rest) else leaf_type
        for name, rest in subpaths.items()
    }
    return f"struct<{', '.join(f'{quoted(name)}: {data_type}' for name, data_type in types.items())}>"
