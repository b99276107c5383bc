"""Business time helpers. Dates, hours and timestamp strings use a fixed UTC offset, not the session time zone."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

from cartload.functions.columns import ColumnOrName, as_column, if_matches

SECOND_MS = 1000
MINUTE_MS = 60 * SECOND_MS
HOUR_MS = 60 * MINUTE_MS
DAY_MS = 24 * HOUR_MS

BUSINESS_OFFSET_MS = 8 * HOUR_MS

_EPOCH_NTZ_SQL = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"


def start_millis(day: date, offset_ms: int = BUSINESS_OFFSET_MS) -> int:
    """Return the start of a business date in epoch milliseconds."""
    return (day - date(1970, 1, 1)).days * DAY_MS - offset_ms


def day_of_millis(millis: ColumnOrName, offset_ms: int = BUSINESS_OFFSET_MS) -> Column:
    return F.date_from_unix_date(
        F.floor((as_column(millis) + float(offset_ms)) / DAY_MS).try_cast("int")
    )


def day_of(timestamp: ColumnOrName, offset_ms: int = BUSINESS_OFFSET_MS) -> Column:
    return day_of_millis(F.unix_millis(timestamp), offset_ms)


def hour_of_millis(millis: ColumnOrName, offset_ms: int = BUSINESS_OFFSET_MS) -> Column:
    return (F.pmod(as_column(millis) + offset_ms, F.lit(DAY_MS)) / HOUR_MS).cast("int")


def window_start(
    millis: ColumnOrName, size_ms: int, offset_ms: int = BUSINESS_OFFSET_MS
) -> Column:
    """Return the tumbling window start in epoch milliseconds, aligned to 1970-01-01 00:00 business time."""
    millis = as_column(millis)
    return millis - F.pmod(millis + offset_ms, F.lit(size_ms))


def clock_text(millis: ColumnOrName, offset_ms: int = BUSINESS_OFFSET_MS) -> Column:
    """Format epoch milliseconds as `yyyy-MM-dd HH:mm:ss`."""
    seconds = F.floor((as_column(millis) + offset_ms) / SECOND_MS)
    return F.timestamp_add("SECOND", seconds, F.expr(_EPOCH_NTZ_SQL)).cast("string")


def parse_clock(text: ColumnOrName, offset_ms: int = BUSINESS_OFFSET_MS) -> Column:
    """Strictly parse a `yyyy-MM-dd HH:mm:ss` timestamp to epoch milliseconds. Return null if it is invalid."""
    timestamp_str = if_matches(text, r"(?!0000)\d{4}-\d\d-\d\d \d\d:\d\d:\d\d")
    return (
        F.unix_millis(F.concat(timestamp_str, F.lit("Z")).try_cast("timestamp"))
        - offset_ms
    )


def parse_compact_clock(
    text: ColumnOrName, offset_ms: int = BUSINESS_OFFSET_MS
) -> Column:
    """Strictly parse a `yyyyMMddHHmmss` timestamp to epoch milliseconds. Return null if it is invalid."""
    formatted = F.regexp_replace(
        if_matches(text, r"\d{14}"), "(....)(..)(..)(..)(..)(..)", "$1-$2-$3 $4:$5:$6"
    )
    return parse_clock(formatted, offset_ms)
