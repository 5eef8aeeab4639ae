"""Calendar parts of instants, always in UTC.

``year(ts)`` and ``to_date(ts)`` render an instant in the session time zone. Raw-layer partitions
must not move when a job runs with another zone, so these helpers work from the instant's epoch
microseconds instead: whole-day division gives the UTC date, which has no zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_MICROS_PER_DAY = 86_400_000_000
_MICROS_PER_HOUR = 3_600_000_000


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utc_date(ts: Column | str) -> Column:
    """The UTC calendar date of an instant (``TIMESTAMP``)."""
    micros = _epoch_micros(ts)
    return F.date_from_unix_date(F.floor(micros / F.lit(_MICROS_PER_DAY)).cast("int"))


def _epoch_micros(ts: Column | str) -> Column:
    return F.unix_micros(_col(ts))


def utc_year(ts: Column | str) -> Column:
    return F.year(utc_date(ts)).cast("int")


def utc_month(ts: Column | str) -> Column:
    return F.month(utc_date(ts)).cast("int")


def utc_month_start(ts: Column | str) -> Column:
    """First day of the UTC month of an instant, as a date."""
    return F.trunc(utc_date(ts), "MM")


def utc_month_label(ts: Column | str) -> Column:
    """``YYYY-MM`` of the UTC month of an instant."""
    return F.date_format(utc_date(ts), "yyyy-MM")


def utc_hour_start(ts: Column | str) -> Column:
    """Start of the UTC hour containing an instant, as an instant."""
    micros = _epoch_micros(ts)
    return F.timestamp_micros(F.floor(micros / F.lit(_MICROS_PER_HOUR)) * F.lit(_MICROS_PER_HOUR))


def seconds_between(later: Column | str, earlier: Column | str) -> Column:
    """``later - earlier`` in seconds, fractions kept, as a double."""
    return (_epoch_micros(later) - _epoch_micros(earlier)) / F.lit(1_000_000.0)
