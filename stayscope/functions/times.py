"""Expressions on ``timestamp_ntz`` values that do not depend on the session time zone.

``date_trunc`` and ``date_format`` convert through the session time zone, which shifts any timestamp
that falls in a daylight-saving gap.
"""

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F


def timestamp_ntz_literal(timestamp: datetime) -> Column:
    """Convert a datetime to a ``timestamp_ntz`` literal."""
    return F.lit(timestamp.isoformat()).cast("timestamp_ntz")


def hour_start(timestamp: Column) -> Column:
    """Truncate a timestamp to the hour."""
    parts = F.year(timestamp), F.month(timestamp), F.day(timestamp), F.hour(timestamp)
    return F.make_timestamp_ntz(*parts, F.lit(0), F.lit(0))


def seconds_between(start: Column, end: Column) -> Column:
    """Return the elapsed seconds as a double with microsecond precision."""
    return (end - start).cast("decimal(24,6)").cast("double")


def format_compact_timestamp(timestamp: Column) -> Column:
    """Format a timestamp with second precision, e.g. ``20260131T235959``."""
    return F.translate(F.substring(timestamp.cast("string"), 1, 19), " -:", "T")
