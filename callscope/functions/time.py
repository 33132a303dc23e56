"""Event-time parsing and calendar parts.

Expressions here assume a UTC session (see ``callscope.session.use_utc``).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from callscope.schema import EVENT_TIME_FORMAT, EVENT_TIME_PATTERN, WEEKDAY_NAMES


def parse_event_time(text: Column) -> Column:
    """Timestamp for text that is exactly ``yyyy-MM-dd HH:mm:ss`` and a real
    date and time; NULL for anything else (``T`` separators, fractions, zones,
    unpadded fields, 30 February, blanks)."""
    strict = text.rlike(EVENT_TIME_PATTERN)
    return F.when(strict, F.try_to_timestamp(text, F.lit(EVENT_TIME_FORMAT)))


def weekday(ts: Column) -> Column:
    """Day of week, 1 = Sunday to 7 = Saturday."""
    return F.dayofweek(ts)


def weekday_name(day_of_week: Column) -> Column:
    """Short weekday name for 1..7; NULL otherwise."""
    names = F.array(*[F.lit(n) for n in WEEKDAY_NAMES])
    return F.try_element_at(names, day_of_week)


def seconds_between_micros(later: Column, earlier: Column) -> Column:
    """Exact difference of two timestamps in microseconds (bigint)."""
    return F.unix_micros(later) - F.unix_micros(earlier)
