"""Time column expressions that do not depend on the session time zone.

Labels are computed on ``TIMESTAMP_NTZ`` wall-clock values: an epoch
millisecond count is placed on the UTC wall clock, converted to the target
zone, and cast to text. Casting an NTZ value to string involves no zone, so
the labels are the same whatever ``spark.sql.session.timeZone`` is.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Epoch milliseconds of 0001-01-01 00:00:00 UTC and 9999-12-31 23:59:59.999 UTC,
# the instants a TIMESTAMP can hold.
MIN_TIMESTAMP_MS = -62_135_596_800_000
MAX_TIMESTAMP_MS = 253_402_300_799_999


def _epoch_ntz() -> Column:
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def in_timestamp_range(ms: Column | str) -> Column:
    """Whether epoch milliseconds ``ms`` fall within years 1-9999."""
    m = _col(ms)
    return m.between(MIN_TIMESTAMP_MS, MAX_TIMESTAMP_MS)


def millis_to_timestamp(ms: Column | str) -> Column:
    """Instant ``ms`` milliseconds after the epoch; null outside years 1-9999."""
    m = _col(ms)
    return F.when(in_timestamp_range(m), F.timestamp_millis(m))


def timestamp_to_millis(ts: Column | str) -> Column:
    """Epoch milliseconds of a ``TIMESTAMP`` instant (truncating sub-ms digits)."""
    return F.unix_millis(_col(ts))


def wall_clock(ms: Column | str, tz: str = "UTC") -> Column:
    """Wall-clock text ``yyyy-MM-dd HH:mm:ss[.fff]`` of instant ``ms`` in ``tz``."""
    m = _col(ms)
    utc_wall = F.timestamp_add("MILLISECOND", m, _epoch_ntz())
    local = utc_wall if tz == "UTC" else F.convert_timezone(F.lit("UTC"), F.lit(tz), utc_wall)
    return F.when(in_timestamp_range(m), local.cast("string"))


def day_label(ms: Column | str, tz: str = "UTC") -> Column:
    """``yyyy-MM-dd`` of instant ``ms`` in ``tz``."""
    return F.substring(wall_clock(ms, tz), 1, 10)


def minute_label(ms: Column | str, tz: str = "UTC") -> Column:
    """``yyyy-MM-dd HH:mm`` of instant ``ms`` in ``tz``."""
    return F.substring(wall_clock(ms, tz), 1, 16)


def hm_label(ms: Column | str, tz: str = "UTC") -> Column:
    """``HH:mm`` of instant ``ms`` in ``tz``."""
    return F.substring(wall_clock(ms, tz), 12, 5)


def windows_fit(ms: Column | str, length_ms: int, slide_ms: int) -> Column:
    """Whether all sliding windows around ``ms`` begin and end within BIGINT.

    False only for times within a few windows of either end of that range.
    """
    margin = 2 * (length_ms + slide_ms)
    return _col(ms).between(-(2**63) + margin, 2**63 - 1 - margin)


def ceil_to(ms: Column | str, step_ms: int) -> Column:
    """Smallest multiple of ``step_ms`` not below ``ms`` (epoch aligned)."""
    m = _col(ms).cast("bigint")
    return m + F.pmod(-m, F.lit(step_ms).cast("bigint"))


def floor_to(ms: Column | str, step_ms: int) -> Column:
    """Largest multiple of ``step_ms`` not above ``ms`` (epoch aligned)."""
    m = _col(ms).cast("bigint")
    return m - F.pmod(m, F.lit(step_ms).cast("bigint"))
