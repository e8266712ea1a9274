"""Timestamp arithmetic and formatting that do not depend on the session time zone.

``date_format`` and ``timestamp_diff`` convert TIMESTAMP_NTZ values through the session time zone, which
shifts timestamps that fall in a daylight-saving gap. Interval arithmetic and casts do not.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    expr,
    lit,
    rpad,
    substring_index,
    trunc,
    unix_date,
    when,
)

EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"
UTC_OFFSET = "+00:00"


def seconds_between(start: Column, end: Column) -> Column:
    """Return the exact number of seconds between two timestamps, as a decimal."""
    return (end - start).cast("decimal(18,6)")


def format_timestamp(timestamp: Column) -> Column:
    """Format a timestamp as ``2024-03-05 08:30:00``, with six fractional digits unless they are all zero."""
    text = timestamp.cast("string")
    return when(
        text.contains("."), rpad(text, len("2024-03-05 08:30:00.000000"), "0")
    ).otherwise(text)


def format_duration(start: Column, end: Column) -> Column:
    """Format the elapsed time as ``3 days 04:05:06``, with six fractional digits unless they are all zero."""
    epoch_plus_duration = expr(EPOCH) + (end - start)
    days = unix_date(epoch_plus_duration.cast("date")).cast("string")
    return concat(
        days,
        lit(" days "),
        substring_index(format_timestamp(epoch_plus_duration), " ", -1),
    )


def period_start(timestamp: Column, period: str) -> Column:
    """Truncate a timestamp to the first day of its ``month``, ``quarter`` or ``year``."""
    return trunc(timestamp.cast("date"), period)
