"""Calendar fields of a wall-clock timestamp.

Readings carry ``timestamp_ntz`` values, so every field here is independent of
the session time zone.  Weekdays follow Spark's numbering, Sunday = 1 to
Saturday = 7, because the peak model consumes the number as a feature.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def hour_of(ts: str | Column) -> Column:
    """Hour of day, 0-23."""
    return F.hour(_col(ts)).cast("int")


def date_of(ts: str | Column) -> Column:
    """Calendar date of the timestamp."""
    return F.to_date(_col(ts))


def is_among(d: str | Column, dates: list) -> Column:
    """Whether the date is one of ``dates``; a null date is if they hold None."""
    return F.when(_col(d).isNull(), F.lit(None in dates)).otherwise(_col(d).isin([x for x in dates if x]))


def day_of_week(d: str | Column) -> Column:
    """Sunday = 1 to Saturday = 7."""
    return F.dayofweek(_col(d)).cast("int")


def month_of(d: str | Column) -> Column:
    """Month, 1-12."""
    return F.month(_col(d)).cast("int")


def is_weekend(d: str | Column) -> Column:
    """1 on Saturday or Sunday, otherwise 0 (also for a null date)."""
    return F.when(F.dayofweek(_col(d)).isin(1, 7), F.lit(1)).otherwise(F.lit(0))


def day_of_year0(d: str | Column) -> Column:
    """Zero-based day of year: 0 on January 1st."""
    return (F.dayofyear(_col(d)) - 1).cast("int")


def yyyymmdd(d: str | Column) -> Column:
    """The date as the number yyyymmdd, e.g. 20250103, as a bigint."""
    c = _col(d)
    return (F.year(c) * 10000 + F.month(c) * 100 + F.dayofmonth(c)).cast("long")


def micros_between(start: str | Column, end: str | Column) -> Column:
    """Signed difference end - start of wall-clock values in microseconds.

    It is taken from their interval: ``timestamp_diff`` would read both in the
    session's zone and be off by an hour across a clock change.
    """
    between = _col(end) - _col(start)

    def part(unit: str) -> Column:
        return F.extract(F.lit(unit), between)

    minutes = (part("DAY").cast("long") * 24 + part("HOUR")) * 60 + part("MINUTE")
    return minutes * 60_000_000 + (part("SECOND") * 1_000_000).cast("long")


def hours_between(start: str | Column, end: str | Column) -> Column:
    """Signed difference end - start in hours, as a double, on wall-clock values."""
    return micros_between(start, end).cast("double") / F.lit(3_600_000_000.0)
