"""Epoch arithmetic for days, clock labels and aligned buckets.

Everything is computed from epoch milliseconds and a fixed UTC offset, so the
results do not depend on the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MS_PER_DAY = 86_400_000
UTC_PLUS_8_MS = 8 * 3_600_000
# Epoch milliseconds of the years 1 to 9999, which a DATE can hold; other times have no day and are in no window.
FIRST_MS, LAST_MS = -62_135_596_800_000, 253_402_300_799_999


def epoch_ms(ts: Column) -> Column:
    """Milliseconds since the epoch of a TIMESTAMP."""
    return F.unix_millis(ts)


def epoch_us(ts: Column) -> Column:
    """Microseconds since the epoch of a TIMESTAMP."""
    return F.unix_micros(ts)


def is_datable(ms: Column) -> Column:
    """Whether an epoch-ms instant lies in the years 1 to 9999."""
    return ms.between(FIRST_MS, LAST_MS)


def local_date(ms: Column, offset_ms: int = UTC_PLUS_8_MS) -> Column:
    """DATE of an epoch-ms instant at a fixed UTC offset; null outside the years 1 to 9999."""
    day = F.floor((F.when(is_datable(ms), ms) + F.lit(offset_ms)) / F.lit(MS_PER_DAY))
    return F.date_from_unix_date(day.cast("int"))


def local_day(ms: Column, offset_ms: int = UTC_PLUS_8_MS) -> Column:
    """``yyyy-MM-dd`` of an epoch-ms instant at a fixed UTC offset."""
    return F.date_format(local_date(ms, offset_ms), "yyyy-MM-dd")


def floor_to(ms: Column, size_ms: int) -> Column:
    """Start of the epoch-aligned interval of ``size_ms`` holding ``ms``."""
    return ms - F.pmod(ms, F.lit(size_ms))


def clock_label(ms: Column, offset_ms: int = UTC_PLUS_8_MS) -> Column:
    """``HH:mm:ss`` of an epoch-ms instant at a fixed offset; hours carry past midnight."""
    sec = F.pmod(F.floor((ms + F.lit(offset_ms)) / F.lit(1000)), F.lit(86_400))
    return F.format_string("%02d:%02d:%02d", (sec / 3600).cast("int"),
                           (F.pmod(sec, F.lit(3600)) / 60).cast("int"), F.pmod(sec, F.lit(60)).cast("int"))


def bucket_end(ms: Column, size_ms: int = 10_000) -> Column:
    """End of the epoch-aligned bucket holding ``ms``: second :09 maps to :10, :10 to :20."""
    return floor_to(ms, size_ms) + F.lit(size_ms)


def local_day_window(ts: Column, offset_hours: int = 8) -> Column:
    """One-day event-time window starting at local midnight of a fixed UTC offset
    (a ``window`` struct, usable on streams with a watermark)."""
    return F.window(ts, "1 day", "1 day", f"{-offset_hours} hours")
