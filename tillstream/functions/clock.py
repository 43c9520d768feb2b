"""Date keys and time buckets for epoch milliseconds.

All functions use epoch arithmetic, so results do not depend on the session or system time zone.
"""

import re
from datetime import UTC, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

SECOND_MS = 1_000
MINUTE_MS = 60 * SECOND_MS
HOUR_MS = 60 * MINUTE_MS
DAY_MS = 24 * HOUR_MS
WEEK_MS = 7 * DAY_MS

# The end of 9999-12-30 UTC: the last day that has a four-digit year in every time zone.
MAX_TS_MS = 253_402_214_399_999

# The epoch fell on a Thursday, three days after a Monday.
_EPOCH = datetime(1970, 1, 1, tzinfo=UTC)
_EPOCH_SINCE_MONDAY_MS = 3 * DAY_MS


def to_epoch_ms(timestamp: datetime) -> int:
    """Convert a timezone-aware datetime to epoch milliseconds."""
    if timestamp.tzinfo is None:
        raise ValueError(f"{timestamp} names no time zone")
    return (timestamp - _EPOCH) // timedelta(milliseconds=1)


def is_valid_time(ms: str) -> Column:
    """Return whether ``ms`` is in the valid range for order timestamps, or null if it is null."""
    return F.expr(f"({ms}) >= 0 AND ({ms}) <= {MAX_TS_MS}")


def floor_to_interval(ms: str, interval_ms: int, zone: str = "UTC") -> Column:
    """Convert ``ms`` to local time in ``zone`` and round down to a multiple of ``interval_ms``."""
    ms = _local_time_sql(ms, zone)
    return F.expr(f"{ms} - pmod({ms}, {interval_ms})")


def week_start(ms: str) -> Column:
    """Return UTC midnight of the Monday on or before ``ms``."""
    return F.expr(f"({ms}) - pmod(({ms}) + {_EPOCH_SINCE_MONDAY_MS}, {WEEK_MS})")


def to_epoch_minute(timestamp: str) -> Column:
    """Convert a timestamp to whole minutes since the epoch."""
    return F.expr(f"floor(unix_millis({timestamp}) / {MINUTE_MS})")


def hour_of_day(ms: str) -> Column:
    """Return the UTC hour, from 0 to 23."""
    return F.expr(_hour_sql(ms))


def day_key(ms: str, zone: str = "UTC") -> Column:
    """Format ``ms`` as ``yyyyMMdd``."""
    return _zero_pad(_date_sql(_local_time_sql(ms, zone)), 8)


def day_key_or_unknown(ms: str) -> Column:
    """Format ``ms`` as ``yyyyMMdd`` in UTC, or return ``unknown`` if it is null or out of range."""
    return F.when(is_valid_time(ms), day_key(ms)).otherwise("unknown")


def hour_key(ms: str, zone: str = "UTC") -> Column:
    """Format ``ms`` as ``yyyyMMddHH``."""
    ms = _local_time_sql(ms, zone)
    return _zero_pad(f"{_date_sql(ms)} * 100 + {_hour_sql(ms)}", 10)


def minute_key(ms: str, zone: str = "UTC") -> Column:
    """Format ``ms`` as ``yyyyMMddHHmm``."""
    ms = _local_time_sql(ms, zone)
    minute = f"pmod({ms}, {HOUR_MS}) div {MINUTE_MS}"
    return _zero_pad(f"{_date_sql(ms)} * 10000 + {_hour_sql(ms)} * 100 + {minute}", 12)


def _local_time_sql(ms: str, zone: str) -> str:
    """Return SQL that shifts ``ms`` by the UTC offset of ``zone`` to get local wall-clock time."""
    if zone == "UTC":
        return f"({ms})"
    if not re.fullmatch(r"[\w/+:-]+", zone):
        raise ValueError(f"{zone!r} is not the name of a time zone")
    return f"unix_millis(from_utc_timestamp(timestamp_millis({ms}), '{zone}'))"


def _date_sql(ms: str) -> str:
    date = f"date_from_unix_date(int(floor({ms} / {DAY_MS})))"
    return f"(year({date}) * 10000L + month({date}) * 100 + day({date}))"


def _hour_sql(ms: str) -> str:
    return f"(pmod({ms}, {DAY_MS}) div {HOUR_MS})"


def _zero_pad(number: str, width: int) -> Column:
    return F.expr(f"lpad(string({number}), {width}, '0')")
