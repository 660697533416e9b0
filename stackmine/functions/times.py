"""Strict parsing of crawl timestamps and calendar quarters in UTC."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, TimestampNTZType

# YYYY-MM-DD HH:MM:SS with T or a space, optionally followed by Z or +00:00.
TIME_PATTERN = r"\A\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(Z|\+00:00)?\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_utc_time(c: Column | str) -> Column:
    """Timestamp of text in the accepted forms, read as UTC; null otherwise.

    Impossible calendar values (such as February 30) also give null.  The
    result is an absolute instant, independent of the session time zone.
    """
    c = _col(c)
    canonical = F.concat(F.substring(c, 1, 10), F.lit(" "), F.substring(c, 12, 8), F.lit("Z"))
    return F.when(c.rlike(TIME_PATTERN),
                  F.try_to_timestamp(canonical, F.lit("yyyy-MM-dd HH:mm:ssX")))


def utc_wall_clock(c: Column | str, dtype: DataType | None = None) -> Column:
    """The UTC wall-clock time of a timestamp as ``timestamp_ntz``.

    ``timestamp_ntz`` input is taken to be UTC wall-clock time already.
    """
    c = _col(c)
    if isinstance(dtype, TimestampNTZType):
        return c
    return F.convert_timezone(F.current_timezone(), F.lit("UTC"), c.cast("timestamp_ntz"))


def quarter_start(c: Column | str, dtype: DataType | None = None) -> Column:
    """First day of the UTC calendar quarter of a timestamp, as a date."""
    return F.date_trunc("quarter", utc_wall_clock(c, dtype)).cast("date")


def quarter_label(start: Column | str) -> Column:
    """Label such as ``2020Q1`` for a quarter's first day."""
    start = _col(start)
    return F.concat(F.year(start).cast("string"), F.lit("Q"), F.quarter(start).cast("string"))


def ntz_as_utc(c: Column | str) -> Column:
    """A ``timestamp_ntz`` holding UTC wall-clock time, as an absolute timestamp."""
    c = _col(c)
    return F.to_utc_timestamp(c.cast("timestamp"), F.current_timezone())
