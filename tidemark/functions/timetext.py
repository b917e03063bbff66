"""Checks and conversions for ISO-8601 local date-time text such as ``2025-12-08T13:58:08.989544``."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# ISO-8601 local date-time: date, 'T', time to the second, optional fraction of 1 to 6 digits, no zone.
ISO_LOCAL_DATETIME = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?$"


def to_local_timestamp(text: Column) -> Column:
    """``timestamp_ntz`` keeping the written wall time, or NULL unless the text is an ISO local date-time."""
    return F.when(text.rlike(ISO_LOCAL_DATETIME), text.try_cast("timestamp_ntz"))


def event_day(text: Column) -> Column:
    """The date written in the first ten characters, NULL when the text is not an ISO local date-time."""
    return F.to_date(to_local_timestamp(text))


def written_day(text: Column) -> Column:
    """The date that the first ten characters spell as ``yyyy-MM-dd``, whatever follows; NULL when they don't."""
    return F.try_to_date(F.substring(text, 1, 10), "yyyy-MM-dd")


def utc_day(ts: Column) -> Column:
    """UTC calendar date of an instant, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))


def arrival_day(file_path: Column) -> Column:
    """The ``yyyy-MM-dd`` directory of a landing path, as a date."""
    return F.try_to_date(F.regexp_extract(file_path, r"(?:^|/)([0-9]{4}-[0-9]{2}-[0-9]{2})/", 1), "yyyy-MM-dd")
