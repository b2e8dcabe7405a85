"""Time conversions that do not depend on the session time zone.

Feed times are epoch milliseconds in UTC. Stored event times are
``timestamp_ntz`` values holding UTC wall-clock time, and days are UTC days.
"""

from __future__ import annotations

from pyspark.sql import Column, functions as F



def epoch_ntz() -> Column:
    """1970-01-01 00:00:00 as ``timestamp_ntz``."""
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")

_MICROS_PER_HOUR = 3_600_000_000
_MICROS_PER_DAY = 86_400_000_000


def epoch_millis_to_ntz(millis: Column | str) -> Column:
    """UTC wall-clock ``timestamp_ntz`` of epoch milliseconds, keeping the milliseconds."""
    return F.timestamp_add("MILLISECOND", F.col(millis) if isinstance(millis, str) else millis, epoch_ntz())


def instant_to_utc_ntz(ts: Column | str) -> Column:
    """UTC wall-clock ``timestamp_ntz`` of an instant (``timestamp``), whatever the session zone."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.timestamp_add("MICROSECOND", F.unix_micros(c), epoch_ntz())


def utc_date_of_instant(ts: Column | str) -> Column:
    """UTC calendar day of an instant."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.date_from_unix_date(F.floor(F.unix_micros(c) / _MICROS_PER_DAY).cast("int"))


def utc_hour_start(ts: Column | str) -> Column:
    """Start of the UTC hour holding an instant, as an instant."""
    c = F.col(ts) if isinstance(ts, str) else ts
    micros = F.unix_micros(c)
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(_MICROS_PER_HOUR)))


def month_start(day_or_ntz: Column | str) -> Column:
    """First day of the month of a date or ``timestamp_ntz``."""
    c = F.col(day_or_ntz) if isinstance(day_or_ntz, str) else day_or_ntz
    return F.trunc(c.cast("date"), "month")
