"""Ordering, key normalisation and filters shared by the tag reading operators."""

from collections.abc import Iterable

from pyspark.sql import DataFrame

from gaugeworks.functions import literal, name_key, named

# Readings are ordered by device timestamp, with the insertion sequence number as the tiebreaker.
READING_ORDER = ("source_timestamp", "seq")

_KEY_SOURCE_COLUMNS = {
    "device": "application_uri",
    "node": "node_id",
    "tag": "display_name",
}


def with_normalised_keys(df: DataFrame) -> DataFrame:
    """Add the normalised ``device``, ``node`` and ``tag`` keys for whichever source columns are present.

    Existing key columns are assumed to be normalised and are left unchanged.
    """
    columns = df.columns
    keys = {
        key: name_key(source)
        for key, source in _KEY_SOURCE_COLUMNS.items()
        if source in columns and key not in columns
    }
    return df.select("*", *named(**keys))


def filter_valid_readings(readings: DataFrame) -> DataFrame:
    """Keep readings with a non-null device and timestamp, and add their normalised keys."""
    return with_normalised_keys(
        readings.filter("application_uri IS NOT NULL AND source_timestamp IS NOT NULL")
    )


def is_tag(tags: str | Iterable[str]) -> str:
    """Build a SQL predicate that matches the ``tag`` key against one or more tag names."""
    tag_names = [tags] if isinstance(tags, str) else tags
    return f"tag IN ({', '.join(name_key(literal(tag)) for tag in tag_names)})"
