"""Business calendar for listing and counting working days."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    collect_set,
    date_add,
    datediff,
    get,
    greatest,
    least,
    lit,
    when,
)

from rollbook.functions.columns import ColumnOrName, array_literal, as_column
from rollbook.functions.dates import list_days

# Default date range of the calendar.
FIRST_DAY = date(2024, 1, 1)
LAST_DAY = date(2028, 12, 31)


@dataclass(frozen=True)
class BusinessCalendar:
    """Calendar of working days: Monday to Friday within a date range, excluding holidays.

    Its size depends only on the date range, so it is embedded in query plans as a literal, which
    avoids a join.
    """

    holidays: frozenset[date] = frozenset()
    first_day: date = FIRST_DAY
    last_day: date = LAST_DAY

    @classmethod
    def from_holidays(
        cls,
        holidays_df: DataFrame,
        first_day: date = FIRST_DAY,
        last_day: date = LAST_DAY,
    ) -> BusinessCalendar:
        """Build a calendar from the ``holiday_date`` column, including non-public holidays."""
        in_range_df = holidays_df.filter(
            col("holiday_date").between(first_day, last_day)
        )
        holiday_dates = in_range_df.agg(collect_set("holiday_date")).first()[0]
        return cls(frozenset(holiday_dates), first_day, last_day)

    def working_days(self, start: date, end: date) -> list[date]:
        """Return the working days from ``start`` to ``end``, inclusive."""
        days = list_days(max(start, self.first_day), min(end, self.last_day))
        return [day for day in days if day.weekday() < 5 and day not in self.holidays]

    def running_counts(self) -> list[int]:
        """Return cumulative working day counts, where element ``n`` covers the first ``n`` days."""
        working_days = set(self.working_days(self.first_day, self.last_day))
        days = list_days(self.first_day, self.last_day)
        return list(accumulate((day in working_days for day in days), initial=0))

    def business_days_between(self, start: ColumnOrName, end: ColumnOrName) -> Column:
        """Count working days from ``start`` to ``end``, inclusive; 0 if reversed or null."""
        counts = self.running_counts()
        counts_array = array_literal(counts, "int")

        def count_before(day: ColumnOrName) -> Column:
            offset = datediff(day, lit(self.first_day))
            return get(
                counts_array, least(greatest(offset, lit(0)), lit(len(counts) - 1))
            )

        is_valid_range = as_column(start) <= as_column(end)
        return when(
            is_valid_range, count_before(date_add(end, 1)) - count_before(start)
        ).otherwise(0)
