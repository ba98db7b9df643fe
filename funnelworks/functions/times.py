"""Dates and instants.

Sessions run with the UTC zone, so ``timestamp`` values and ``to_date`` are UTC.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from funnelworks.functions.numbers import strip_text

MICROS_PER_DAY = 86_400_000_000

# ISO 8601 date and time with 'T' or a space, optional seconds, fraction and zone.
ISO_INSTANT_PATTERN = (
    r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]{1,9})?)?"
    r"(Z|[+-][0-9]{2}(:?[0-9]{2})?)?$"
)
ISO_DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def yyyymmdd_to_date(c: Column | str) -> Column:
    """A compact ``yyyyMMdd`` day text as a date; NULL when it is not one."""
    c = F.col(c) if isinstance(c, str) else c
    return F.when(c.rlike(r"^[0-9]{8}$"), F.try_to_date(c, "yyyyMMdd"))


def micros_to_utc_date(c: Column | str) -> Column:
    """The UTC calendar date of an epoch-microsecond instant."""
    c = F.col(c) if isinstance(c, str) else c
    return F.to_date(F.timestamp_micros(c))


def iso_date_prefix(c: Column) -> Column:
    """The first ten characters of a text as a date, NULL unless they form one."""
    head = F.substring(c, 1, 10)
    return F.when(head.rlike(ISO_DATE_PATTERN), head.try_cast("date"))


def loose_timestamp(c: Column | str) -> Column:
    """Read a loosely formatted instant.

    The text is cut at its first '(' (dropping suffixes such as '(58d ago)'),
    trimmed and read as ISO 8601; a text with no zone is UTC. Failing that its
    first ten characters are read as a date at midnight UTC. Anything else,
    including NULL, '' and '(never)', gives NULL.
    """
    c = F.col(c) if isinstance(c, str) else c
    s = strip_text(F.substring_index(c, "(", 1))
    iso = F.when(s.rlike(ISO_INSTANT_PATTERN), s.try_cast("timestamp"))
    day = iso_date_prefix(s).cast("timestamp")
    return F.coalesce(iso, day)


def days_between(later: Column, earlier: Column) -> Column:
    """Whole elapsed days from ``earlier`` to ``later``, floored (not calendar days)."""
    diff = F.unix_micros(later) - F.unix_micros(earlier)
    return F.floor(diff / F.lit(MICROS_PER_DAY)).cast("bigint")


def as_date(value: str | dt.date) -> dt.date:
    """Accept a date or its ISO text."""
    return value if isinstance(value, dt.date) else dt.date.fromisoformat(value)


def utc_instant(value: str | dt.datetime | dt.date) -> dt.datetime:
    """A UTC instant from a datetime, a date (midnight) or ISO text."""
    if isinstance(value, str):
        value = dt.datetime.fromisoformat(value)
    if isinstance(value, dt.datetime):
        if value.tzinfo is None:
            value = value.replace(tzinfo=dt.timezone.utc)
        return value.astimezone(dt.timezone.utc)
    return dt.datetime(value.year, value.month, value.day, tzinfo=dt.timezone.utc)
