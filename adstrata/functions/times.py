"""Helpers for timestamps, UTC calendar units and durations.

Nothing here depends on the session time zone, so a job produces the same rows on any cluster.
"""

from __future__ import annotations

import re
from datetime import UTC, date, datetime

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    call_function,
    concat,
    date_from_unix_date,
    lit,
    pmod,
    timestamp_seconds,
    trunc,
    unix_micros,
    when,
)

MINUTE = 60
HOUR = 60 * MINUTE
DAY = 24 * HOUR
WEEK = 7 * DAY
MICROS_PER_SECOND = 1_000_000

_UNIT_SECONDS = {"second": 1, "minute": MINUTE, "hour": HOUR, "day": DAY, "week": WEEK}
_DURATION_PART = rf"\s*(\d+)\s+({'|'.join(_UNIT_SECONDS)})s?\s*"

# Regex fragments for the accepted ISO 8601 timestamp formats.
_DATE = r"(?:\d{4}|[+-]\d{4,6})-\d\d-\d\d"
_TIME_OF_DAY = r"[T ]\d\d:\d\d:\d\d(?:\.\d+)?"
_ZONE = r"(?:Z|[+-]\d\d:\d\d)"
_WHITE_SPACE = " \t\n\v\f\r"


def duration_seconds(text: str) -> int:
    """Length of a duration such as ``"30 seconds"`` or ``"1 hour 30 minutes"``."""
    if not re.fullmatch(f"(?:{_DURATION_PART})+", text.lower()):
        raise ValueError(
            f"{text!r} is not a duration in seconds, minutes, hours, days or weeks"
        )
    parts = re.findall(_DURATION_PART, text.lower())
    return sum(int(amount) * _UNIT_SECONDS[unit] for amount, unit in parts)


def utc(moment: datetime | date | str) -> datetime:
    """Convert a datetime, date or ISO string to a timezone-aware UTC datetime.

    Naive values are treated as UTC, and dates as midnight.
    """
    if not isinstance(moment, datetime):
        moment = datetime.fromisoformat(str(moment))
    return moment.astimezone(UTC) if moment.tzinfo else moment.replace(tzinfo=UTC)


def timestamp_literal(moment: datetime | date | str) -> Column:
    """Return a timestamp literal, which allows predicate pushdown and data skipping."""
    return lit(utc(moment))


def parse_timestamp(text: Column) -> Column:
    """Parse ``YYYY-MM-DD[(T| )HH:MM:SS[.fraction][Z|(+|-)HH:MM]]``, returning null if invalid.

    Strings without a time zone are treated as UTC. The format is validated first because a plain
    cast is too permissive: it parses ``10:00:00`` using the current date, so a replay would move
    the event to another day.
    """

    def matches_format(pattern: str) -> Column:
        return text.rlike(rf"\A\s*{pattern}\s*\z")

    def append_suffix(suffix: str) -> Column:
        return concat(btrim(text, lit(_WHITE_SPACE)), lit(suffix))

    return (
        when(matches_format(_DATE + _TIME_OF_DAY + _ZONE), text)
        .when(matches_format(_DATE + _TIME_OF_DAY), append_suffix("Z"))
        .when(matches_format(_DATE), append_suffix("T00:00:00Z"))
        .try_cast("timestamp")
    )


def period_number(timestamp: Column | str, seconds: int) -> Column:
    """Return the index of the epoch-aligned period of length ``seconds`` containing ``timestamp``."""
    micros = unix_micros(timestamp)
    period_micros = lit(seconds * MICROS_PER_SECOND)
    return call_function("div", micros - pmod(micros, period_micros), period_micros)


def floor_time(timestamp: Column | str, seconds: int) -> Column:
    """Round ``timestamp`` down to the start of its epoch-aligned period of length ``seconds``."""
    return timestamp_seconds(period_number(timestamp, seconds) * seconds)


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(period_number(timestamp, DAY).cast("int"))


def utc_week(timestamp: Column | str) -> Column:
    """Return the start date (Monday) of a timestamp's UTC week."""
    return trunc(utc_date(timestamp), "week")


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Return the microseconds from ``start`` to ``end``, negative if ``end`` is earlier."""
    return unix_micros(end) - unix_micros(start)


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the number of whole seconds from ``start`` to ``end``."""
    return call_function("div", micros_between(start, end), lit(MICROS_PER_SECOND))
