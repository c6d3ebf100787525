"""Parse publisher subscription files, which list each endpoint's collected nodes and their publishing intervals."""

from pyspark.sql import DataFrame

from gaugeworks.functions import literal, name_key, named, quoted
from gaugeworks.functions.json_values import json_boolean, json_integer, json_string
from gaugeworks.operators.documents import JsonDocuments

# Schema of a subscription file.
_ENDPOINTS_SCHEMA = (
    "array<struct<EndpointUrl: variant, UseSecurity: variant, "
    "OpcNodes: array<struct<Id: variant, OpcPublishingInterval: variant, DisplayName: variant>>>>"
)

# The endpoint opc.tcp://<host>:<port>/ maps to the device urn:OpcPlc:<host>.
_ENDPOINT_SCHEME = "opc.tcp://"
_DEVICE_PREFIX = "urn:OpcPlc:"


def explode_subscriptions(files: DataFrame) -> DataFrame:
    """Replace ``file_text`` with one row per endpoint and configured node. Unparseable fields become null."""
    documents = JsonDocuments(files, "file_text")
    other_cols = [quoted(name) for name in files.columns if name != "file_text"]
    parsed_cols = named(
        endpoint_url=json_string("endpoint.EndpointUrl"),
        use_security=json_boolean("endpoint.UseSecurity"),
        node_id=json_string("node.Id"),
        display_name=json_string("node.DisplayName"),
        interval_ms=json_integer("node.OpcPublishingInterval"),
    )
    return (
        documents.rows.selectExpr(
            *other_cols,
            f"posexplode({documents.get(_ENDPOINTS_SCHEMA)}) AS (endpoint_index, endpoint)",
        )
        .selectExpr("*", "posexplode(endpoint.OpcNodes) AS (node_index, node)")
        .filter("node IS NOT NULL")
        .select(*other_cols, "endpoint_index", "node_index", *parsed_cols)
    )


def unreadable_files(files: DataFrame) -> DataFrame:
    """Return files that are not valid JSON arrays, with ``problem`` set to empty, invalid_json or not_an_array."""
    documents = JsonDocuments(files, "file_text")
    problem = f"""CASE
        WHEN {documents.is_blank} THEN 'empty'
        WHEN NOT {documents.is_valid} THEN 'invalid_json'
        WHEN NOT {documents.is_array} THEN 'not_an_array'
    END"""
    return documents.rows.select(
        *map(quoted, files.columns), *named(problem=problem)
    ).filter("problem IS NOT NULL")


def get_subscribed_nodes(files: DataFrame) -> DataFrame:
    """Return one row per subscribed ``device`` and ``node``, with its minimum positive ``interval_ms`` or null."""
    host = f"regexp_extract(substring(endpoint_url, {len(_ENDPOINT_SCHEME) + 1}), '^[^:/]*', 0)"
    return (
        explode_subscriptions(files.select("file_text"))
        .filter(
            f"node_id IS NOT NULL AND startswith(endpoint_url, {literal(_ENDPOINT_SCHEME)})"
        )
        .groupBy(
            *named(
                device=name_key(f"concat({literal(_DEVICE_PREFIX)}, {host})"),
                node=name_key("node_id"),
            )
        )
        .agg(*named(interval_ms="min(if(interval_ms > 0, interval_ms, NULL))"))
    )
