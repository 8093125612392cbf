"""Strict parsing of the mixed date formats found in exported posts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Month/day/year with a 24-hour time, and year-month-day; whole text only.
US_DATETIME = r"^(\d{2})/(\d{2})/(\d{4}) ([01]\d|2[0-3]):([0-5]\d):([0-5]\d)\z"
ISO_DATE = r"^(\d{4})-(\d{2})-(\d{2})\z"


def _part(c: Column, pattern: str, idx: int) -> Column:
    return F.regexp_extract(c, pattern, idx).cast("int")


def parse_post_date(c: Column | str) -> Column:
    """UTC timestamp of ``MM/dd/yyyy HH:mm:ss``, else of ``yyyy-MM-dd`` at midnight.

    Anything else (surrounding spaces, trailing text, 30 February, month 13,
    ``n/a``) and null give null. The calendar check is the one of
    ``make_timestamp``; the zone is fixed to UTC, whatever the session's.
    """
    c = F.col(c) if isinstance(c, str) else c
    us = F.try_make_timestamp(
        _part(c, US_DATETIME, 3),
        _part(c, US_DATETIME, 1),
        _part(c, US_DATETIME, 2),
        _part(c, US_DATETIME, 4),
        _part(c, US_DATETIME, 5),
        _part(c, US_DATETIME, 6),
        F.lit("UTC"),
    )
    iso = F.try_make_timestamp(
        _part(c, ISO_DATE, 1),
        _part(c, ISO_DATE, 2),
        _part(c, ISO_DATE, 3),
        F.lit(0),
        F.lit(0),
        F.lit(0),
        F.lit("UTC"),
    )
    return F.when(c.rlike(US_DATETIME), us).when(c.rlike(ISO_DATE), iso)


def days_between(end: Column, start: Column) -> Column:
    """Signed fractional days from ``start`` to ``end``: milliseconds / 86,400,000."""
    millis = (F.unix_micros(end) - F.unix_micros(start)) / 1000.0
    return millis / 86_400_000.0
