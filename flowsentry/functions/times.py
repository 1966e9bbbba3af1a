"""Expressions for ``TIMESTAMP_NTZ`` columns that hold UTC timestamps.

``date_trunc`` and ``date_format`` convert through the session time zone, which shifts timestamps
that fall in a daylight-saving gap. These helpers avoid that conversion.
"""

from datetime import UTC, datetime

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    floor,
    hour,
    instr,
    lit,
    rpad,
    timestamp_add,
    translate,
    try_subtract,
    when,
)


def utc_literal(time: datetime) -> Column:
    """Convert a timezone-aware datetime to a UTC ``TIMESTAMP_NTZ`` literal."""
    return lit(time.astimezone(UTC).replace(tzinfo=None).isoformat()).cast(
        "timestamp_ntz"
    )


def utc_date(time: Column) -> Column:
    """Return the UTC date of a timestamp."""
    return time.cast("date")


def hour_start(time: Column) -> Column:
    """Truncate a timestamp to the hour."""
    return timestamp_add("HOUR", hour(time), utc_date(time).cast("timestamp_ntz"))


def time_bucket(time: Column, seconds: int) -> Column:
    """Return a timestamp's bucket index, counting intervals of ``seconds`` from the Unix epoch."""
    epoch = utc_literal(datetime.fromtimestamp(0, UTC))
    return floor(try_subtract(time, epoch).cast("bigint") / seconds)


def iso_text(time: Column) -> Column:
    """Format as ISO 8601, e.g. ``2026-04-03T09:15:02.031250+00:00``, omitting a zero fraction."""
    text = translate(time.cast("string"), " ", "T")
    with_microseconds = rpad(text, instr(text, ".") + 6, "0")
    return concat(
        when(text.contains("."), with_microseconds).otherwise(text), lit("+00:00")
    )
