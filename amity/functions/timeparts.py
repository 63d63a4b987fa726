"""UTC calendar parts of a timestamp, independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from amity.functions.text import ColumnLike, _col

_MICROS_PER_DAY = 86_400_000_000


def utc_date(ts: ColumnLike) -> Column:
    """The UTC calendar date of an instant (a DATE)."""
    return F.date_from_unix_date(F.floor(F.unix_micros(_col(ts)) / _MICROS_PER_DAY).cast("int"))


def utc_month(ts: ColumnLike) -> Column:
    """First day of the UTC month of an instant (a DATE)."""
    return F.trunc(utc_date(ts), "month")


def hours_between(later: ColumnLike, earlier: ColumnLike) -> Column:
    """Elapsed hours between two instants as a fraction, exact to the microsecond."""
    return (F.unix_micros(_col(later)) - F.unix_micros(_col(earlier))) / 3_600_000_000.0
