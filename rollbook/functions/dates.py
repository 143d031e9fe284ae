"""Date and timestamp helpers.

Timestamps are timezone-naive. Spark's ``date_trunc``, ``date_format`` and ``timestampdiff`` first
convert them to the session time zone, which shifts values that fall in a daylight saving gap. The
expressions in this module are independent of the session time zone.
"""

from __future__ import annotations

from collections.abc import Iterable
from datetime import UTC, date, datetime, timedelta
from functools import reduce
from heapq import nlargest
from itertools import batched, chain, pairwise
from operator import or_

from pyspark.sql import Column
from pyspark.sql.functions import (
    add_months,
    date_sub,
    datediff,
    dayofweek,
    explode_outer,
    floor,
    greatest,
    lit,
    make_dt_interval,
    pmod,
    sequence,
    substring,
    to_date,
    trunc,
    weekday,
    when,
    year,
)

from rollbook.functions.columns import ColumnOrName, as_column

SECONDS_PER_HOUR = 3_600
SECONDS_PER_DAY = 86_400

_EPOCH = date(1970, 1, 1)
_MAX_DAY_RANGES = 32
_DATE_TEXT = r"(?!0000)\d{4}-\d{2}-\d{2}"
_TIMESTAMP_TEXT = _DATE_TEXT + r"[ T]\d{2}:\d{2}:\d{2}(?:\.\d+)?"
_WHOLE_SECONDS_LENGTH = len("yyyy-MM-dd HH:mm:ss")


def utc_now() -> datetime:
    """Return the current UTC time as used in row timestamps: naive and truncated to seconds."""
    return datetime.now(UTC).replace(microsecond=0, tzinfo=None)


def list_days(start: date, end: date) -> list[date]:
    """Return the dates from ``start`` to ``end``, inclusive."""
    return [start + timedelta(days=offset) for offset in range((end - start).days + 1)]


def month_ends(start: date, end: date) -> list[date]:
    """Return the month-end dates from ``start`` to ``end``, inclusive."""
    return [day for day in list_days(start, end) if (day + timedelta(days=1)).day == 1]


def timestamp_literal(moment: date | datetime) -> Column:
    """Build a ``timestamp_ntz`` literal. A date is interpreted as midnight."""
    return lit(moment.isoformat()).cast("timestamp_ntz")


def in_date_range(moment: ColumnOrName, start: date, end: date) -> Column:
    """Check if a timestamp is in an inclusive date range. Supports Parquet predicate pushdown."""
    moment = as_column(moment)
    exclusive_end = end + timedelta(days=1) if end < date.max else datetime.max
    return (moment >= timestamp_literal(start)) & (
        moment < timestamp_literal(exclusive_end)
    )


def is_on_days(moment: ColumnOrName, days: Iterable[date]) -> Column:
    """Check if a timestamp falls on any of the given days.

    Each run of consecutive days becomes a range filter for predicate pushdown. If there are more
    than ``_MAX_DAY_RANGES`` runs, ranges are merged across the smallest gaps.
    """
    days = sorted(set(days))
    if not days:
        return lit(False)
    gaps = [
        (prev_day, next_day)
        for prev_day, next_day in pairwise(days)
        if (next_day - prev_day).days > 1
    ]
    largest_gaps = sorted(
        nlargest(_MAX_DAY_RANGES - 1, gaps, key=lambda gap: gap[1] - gap[0])
    )
    boundaries = [days[0], *chain.from_iterable(largest_gaps), days[-1]]
    range_filters = [
        in_date_range(moment, start, end) for start, end in batched(boundaries, 2)
    ]
    return reduce(or_, range_filters) & to_date(moment).isin(days)


def parse_date(text: ColumnOrName) -> Column:
    """Parse a date in strict yyyy-MM-dd format, returning null if it is invalid."""
    text = as_column(text)
    return when(text.rlike(rf"\A{_DATE_TEXT}\z"), text.try_cast("date"))


def parse_timestamp(text: ColumnOrName) -> Column:
    """Parse a timestamp in yyyy-MM-dd HH:mm:ss format, returning null if it is invalid.

    A ``T`` may replace the space. Fractional seconds are truncated so that no event is rounded
    into the next day.
    """
    text = as_column(text)
    truncated = substring(text, 1, _WHOLE_SECONDS_LENGTH)
    return when(
        text.rlike(rf"\A{_TIMESTAMP_TEXT}\z"), truncated.try_cast("timestamp_ntz")
    )


def format_timestamp(moment: ColumnOrName) -> Column:
    """Format a timestamp as yyyy-MM-dd HH:mm:ss."""
    return substring(as_column(moment).cast("string"), 1, _WHOLE_SECONDS_LENGTH)


def seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the whole seconds from ``start`` to ``end``; negative if ``end`` is earlier."""
    return (as_column(end) - as_column(start)).cast("bigint")


def epoch_seconds(moment: ColumnOrName) -> Column:
    """Return the wall-clock seconds since 1970-01-01."""
    return seconds_between(timestamp_literal(_EPOCH), moment)


def add_hours(moment: ColumnOrName, hours: ColumnOrName) -> Column:
    """Add wall-clock hours to a timestamp."""
    return as_column(moment) + make_dt_interval(hours=as_column(hours).cast("int"))


def minutes_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Count the minute boundaries crossed: 09:00:59 to 13:00:00 is 240, not 239."""
    return (floor(epoch_seconds(end) / 60) - floor(epoch_seconds(start) / 60)).cast(
        "int"
    )


def seconds_of_day(moment: ColumnOrName) -> Column:
    """Return the seconds since midnight."""
    return pmod(epoch_seconds(moment), lit(SECONDS_PER_DAY))


def hour_start(moment: ColumnOrName) -> Column:
    """Truncate a timestamp to the hour."""
    return add_hours(
        timestamp_literal(_EPOCH), floor(epoch_seconds(moment) / SECONDS_PER_HOUR)
    )


def week_start(day: ColumnOrName) -> Column:
    """Return the Sunday on or before a date."""
    return date_sub(day, dayofweek(day) - 1)


def week_of_year(day: ColumnOrName) -> Column:
    """Return the non-ISO week number: week 1 contains 1 January and weeks start on Sunday."""
    return (floor(datediff(day, week_start(trunc(day, "year"))) / 7) + 1).cast("int")


def is_weekend(day: ColumnOrName) -> Column:
    """Check if a date is a Saturday or Sunday."""
    return weekday(day) >= 5


def age_in_years(birth_date: ColumnOrName, as_of: ColumnOrName) -> Column:
    """Return the age in completed years; negative before birth, null if either date is null.

    A 29 February birthday falls on 28 February in non-leap years.
    """
    years = year(as_of) - year(birth_date)
    return years - (add_months(birth_date, years * 12) > as_column(as_of)).cast("int")


def date_range(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Generate one row per day from ``start`` to ``end``, inclusive.

    Always emits a row for ``start``, even if it is null or ``end`` is earlier or null.
    """
    return explode_outer(sequence(start, greatest(start, end)))
