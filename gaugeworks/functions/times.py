"""Arithmetic on UTC ``timestamp_ntz`` values.

``date_trunc``, ``date_format`` and ``timestampdiff`` convert a ``timestamp_ntz`` using the session time zone and
give incorrect results near daylight-saving transitions. These functions are independent of the session time zone.
"""

_EPOCH = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"

# Offsets from this origin are never negative, so integer division always rounds down.
_FIRST_MIDNIGHT = "TIMESTAMP_NTZ'0000-01-01 00:00:00'"
_FIRST_MIDNIGHT_EPOCH_SECONDS = -719_528 * 86_400


def seconds(amount: int) -> str:
    """Return an interval literal of ``amount`` whole seconds."""
    return f"INTERVAL '{amount:d}' SECOND"


def floor_time(
    timestamp: str, bucket_seconds: int = 1, drop_nulls: bool = False
) -> str:
    """Round ``timestamp`` down to the start of its bucket. Buckets that evenly divide a day align to midnight.

    With ``drop_nulls``, the same buckets are computed with Spark's tumbling window, which is much cheaper per row.
    This drops rows with a null timestamp, and only one such window is allowed per ``select``.
    """
    if drop_nulls:
        duration = f"'{bucket_seconds:d} seconds'"
        offset = _FIRST_MIDNIGHT_EPOCH_SECONDS % bucket_seconds
        return f"window({timestamp}, {duration}, {duration}, '{offset} seconds').start"
    elapsed = f"bigint({timestamp} - {_FIRST_MIDNIGHT}) div {bucket_seconds:d} * {bucket_seconds:d}"
    return f"({_FIRST_MIDNIGHT} + cast({elapsed} AS INTERVAL SECOND))"


def seconds_between(start: str, end: str) -> str:
    """Return ``end`` minus ``start`` in seconds, as an exact decimal."""
    return f"cast({end} - {start} AS decimal(18, 6))"


def millisecond_part(timestamp: str) -> str:
    """Extract the millisecond component (0 to 999) of ``timestamp``."""
    return f"(int(extract(SECOND FROM {timestamp} - {_FIRST_MIDNIGHT}) * 1000) % 1000)"


def add_milliseconds(timestamp: str, amount: str | int) -> str:
    """Add a signed number of milliseconds to ``timestamp``."""
    return f"({timestamp} + ({amount}) * INTERVAL '0.001' SECOND)"


def to_instant(timestamp: str) -> str:
    """Convert a UTC ``timestamp_ntz`` to a ``timestamp``, the only type that watermarks accept."""
    return f"timestamp_seconds({seconds_between(_EPOCH, timestamp)})"


def from_instant(instant: str) -> str:
    """Convert a ``timestamp`` to a UTC ``timestamp_ntz``."""
    return f"timestampadd(MICROSECOND, unix_micros({instant}), {_EPOCH})"
