"""Spark session defaults and the configuration that operators use to size their work."""

import re
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

# Static configuration that cannot change after the session starts.
_STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    # Capturing the Python call site for every column makes plan construction several times slower.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # A micro-batch runs more distinct plans than the default codegen cache holds.
    "spark.sql.codegen.cache.maxEntries": "2000",
}

# Applied only when neither the caller nor the cluster has set a value.
_DEFAULT_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.autoBroadcastJoinThreshold": "64m",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

BATCH_BYTES_SETTING = "spark.gaugeworks.stream.batchBytes"
_DEFAULT_BATCH_BYTES = "64g"

_BYTE_UNITS = {
    "": 1,
    "k": 1 << 10,
    "m": 1 << 20,
    "g": 1 << 30,
    "t": 1 << 40,
    "p": 1 << 50,
}
_MIN_SLICES = 32
_MAX_SLICES = 32_768


def build_session(
    app_name: str = "gaugeworks", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession with the library's defaults, overridden by ``settings``."""
    spark = (
        SparkSession.builder.appName(app_name)
        .config(map={**_STARTUP_SETTINGS, **(settings or {})})
        .getOrCreate()
    )
    existing_settings = spark.conf.getAll
    for key, value in _DEFAULT_SETTINGS.items():
        if key not in existing_settings:
            spark.conf.set(key, value)
    allow_duplicate_json_keys(spark)
    return spark


def allow_duplicate_json_keys(spark: SparkSession) -> None:
    """Configure Spark to keep the last value of a duplicate JSON key instead of rejecting the document.

    This is only available as a session setting and must be enabled when the plan executes. ``build_session`` and all
    of the library's source readers enable it. Call this explicitly before parsing JSON from other sources.
    """
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def get_batch_options(
    spark: SparkSession, batch_bytes: int | None = None
) -> dict[str, int]:
    """Return file stream options that cap micro-batch size (oldest files first), defaulting to the session's limit."""
    return {
        "maxBytesPerTrigger": batch_bytes
        or _parse_bytes(spark.conf.get(BATCH_BYTES_SETTING, _DEFAULT_BATCH_BYTES))
    }


@contextmanager
def with_settings(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override session settings. Streaming queries started inside the block keep the overrides."""
    original_settings = spark.conf.getAll
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key in settings:
            if key in original_settings:
                spark.conf.set(key, original_settings[key])
            else:
                spark.conf.unset(key)


def get_broadcast_threshold(spark: SparkSession) -> int:
    """Return the broadcast join threshold in bytes. A negative value means broadcasting is disabled."""
    return _parse_bytes(spark.conf.get("spark.sql.autoBroadcastJoinThreshold"))


def get_slice_count(spark: SparkSession) -> int:
    """Return the number of equal-sized slices per table. Skewed keys larger than one slice are split."""
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return min(max(2 * shuffle_partitions, _MIN_SLICES), _MAX_SLICES)


def _parse_bytes(size: str) -> int:
    amount, unit = re.fullmatch(r"(-?\d+)([kmgtp]?)b?", size.strip().lower()).groups()
    return int(amount) * _BYTE_UNITS[unit]
