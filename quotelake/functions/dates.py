"""Date parts and the text labels used in partition paths and batch names."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def date_parts(c="date") -> dict[str, Column]:
    """Integer year, month and day of a date."""
    c = _col(c)
    return {"year": F.year(c), "month": F.month(c), "day": F.dayofmonth(c)}


def partition_labels(c="date") -> dict[str, Column]:
    """Partition values: four-digit year, two-digit month and day."""
    c = _col(c)
    return {
        "year": F.date_format(c, "yyyy"),
        "month": F.date_format(c, "MM"),
        "day": F.date_format(c, "dd"),
    }


def month_label(c="date") -> Column:
    """The ``YYYY-MM`` month of a date, as Silver snapshots are stored."""
    return F.date_format(_col(c), "yyyy-MM")


def batch_label(c) -> Column:
    """The YYYYMMDD stamp that names a Bronze batch or a day's run."""
    return F.date_format(_col(c), "yyyyMMdd")


def utc_date(c) -> Column:
    """Calendar date of a timestamp in UTC, whatever the session time zone."""
    micros_per_day = 86_400_000_000
    return F.date_from_unix_date(F.floor(F.unix_micros(_col(c)) / micros_per_day).cast("int"))


def utc_midnight_after(c) -> Column:
    """Midnight UTC of the day after a timestamp's UTC date."""
    return F.timestamp_seconds((F.unix_date(utc_date(c)) + 1).cast("bigint") * 86_400)
