"""Epoch-millisecond time helpers.

Event times travel as BIGINT epoch milliseconds.  Windows are computed with
integer arithmetic on those milliseconds, so results never depend on the
session time zone; timestamps are produced only at the edge.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Epoch milliseconds of 0001-01-01 00:00:00.000 UTC and 9999-12-31 23:59:59.999 UTC,
# the range a rendered timestamp may take.
MIN_TIMESTAMP_MS = -62135596800000
MAX_TIMESTAMP_MS = 253402300799999

MS_PER_SECOND = 1000
SECONDS_PER_DAY = 86400


def to_timestamp(ms: Column) -> Column:
    """Epoch milliseconds to a TIMESTAMP; null outside years 1 to 9999."""
    return F.when(ms.between(MIN_TIMESTAMP_MS, MAX_TIMESTAMP_MS), F.timestamp_millis(ms))


def window_start(ms: Column, size_ms: int, slide_ms: int | None = None) -> Column:
    """Start of the epoch-aligned window of ``size_ms`` holding ``ms``.

    Rounds toward minus infinity, so negative times fall in the right window.
    Null where the start lies below the 64-bit range.  With ``slide_ms``, the latest sliding window start at or before ``ms``.
    """
    step = slide_ms or size_ms
    return F.try_subtract(ms, F.pmod(ms, F.lit(step)))


def window_end(ms: Column, size_ms: int) -> Column:
    """Exclusive end of the tumbling window of ``size_ms`` holding ``ms``."""
    return F.try_add(window_start(ms, size_ms), F.lit(size_ms))


def format_utc_seconds(ms: Column) -> Column:
    """'yyyy-MM-dd HH:mm:ss' in UTC, milliseconds dropped toward the earlier second.

    Built from whole days and seconds of the day, so no time zone is involved.
    Null outside years 1 to 9999.
    """
    ms = F.when(ms.between(MIN_TIMESTAMP_MS, MAX_TIMESTAMP_MS), ms)
    seconds = (ms - F.pmod(ms, F.lit(MS_PER_SECOND))) / MS_PER_SECOND
    seconds = seconds.cast("bigint")
    of_day = F.pmod(seconds, F.lit(SECONDS_PER_DAY))
    days = ((seconds - of_day) / SECONDS_PER_DAY).cast("int")
    clock = F.format_string(
        "%02d:%02d:%02d",
        (of_day / 3600).cast("int"),
        F.pmod((of_day / 60).cast("int"), F.lit(60)),
        F.pmod(of_day, F.lit(60)).cast("int"),
    )
    text = F.concat_ws(" ", F.date_from_unix_date(days).cast("string"), clock)
    return F.when(ms.between(MIN_TIMESTAMP_MS, MAX_TIMESTAMP_MS), text)
