"""Feed stamps and file names.

Feed files are named ``<yyyyMMddHHmmss>.gkg.csv`` for the English stream and
``<yyyyMMddHHmmss>.translation.gkg.csv`` for the translated stream. The stamp of a
file decides its stream and day in the lake; the record's own date never does.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

FEED_SUFFIX = ".gkg.csv"
TRANSLATED_SUFFIX = ".translation.gkg.csv"
ARCHIVE_SUFFIX = ".gkg.csv.zip"

ENGLISH = "eng"
TRANSLATED = "translingual"

# Batch key length in stamp digits for each load period.
PERIOD_DIGITS = {"15min": 12, "hourly": 10, "daily": 8}


def period_digits(period: str) -> int:
    if period not in PERIOD_DIGITS:
        raise ValueError(f"period must be one of {sorted(PERIOD_DIGITS)}, got {period!r}")
    return PERIOD_DIGITS[period]


def parse_stamp(text: Column) -> Column:
    """Read ``yyyyMMddHHmmss`` as a UTC time whatever the session time zone; NULL if invalid."""
    return F.try_to_timestamp(F.concat(text, F.lit("+0000")), F.lit("yyyyMMddHHmmssZ"))


def utc_time(value: dt.datetime) -> Column:
    """A literal instant; a naive datetime is taken as UTC."""
    if value.tzinfo is None:
        value = value.replace(tzinfo=dt.timezone.utc)
    delta = value - dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)
    micros = (delta.days * 86_400 + delta.seconds) * 1_000_000 + delta.microseconds
    return F.timestamp_micros(F.lit(micros))


def utc_day(value: dt.date) -> Column:
    """The UTC midnight that starts a date."""
    return utc_time(dt.datetime(value.year, value.month, value.day))


def stamp_digits(name: Column) -> Column:
    """The first 14 characters of a file base name: its stamp as text."""
    return F.substring(name, 1, 14)


def is_feed_file(name: Column) -> Column:
    return name.endswith(FEED_SUFFIX)


def is_translated(name: Column) -> Column:
    return name.endswith(TRANSLATED_SUFFIX)


def stream_of(name: Column) -> Column:
    """``translingual`` for translated feed files, else ``eng``."""
    return F.when(is_translated(name), F.lit(TRANSLATED)).otherwise(F.lit(ENGLISH))


def day_of(name: Column) -> Column:
    """The date of a feed file's stamp (UTC)."""
    return F.try_to_date(F.substring(name, 1, 8), "yyyyMMdd")
