"""Daily close: aggregate punches into one attendance row per user and day."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date, time

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    coalesce,
    col,
    collect_set,
    explode,
    when,
)

from rollbook.functions.columns import array_literal
from rollbook.functions.dates import minutes_between, seconds_of_day, in_date_range

# Daily attendance statuses.
PRESENT = "present"
LATE = "late"
HALF_DAY = "half-day"
ABSENT = "absent"


@dataclass(frozen=True)
class AttendanceRules:
    """A full day lasts at least ``full_day_minutes``; an arrival after ``late_after`` is late."""

    full_day_minutes: int = 240
    late_after: time = time(10, 30)

    def is_late(self, arrival: Column) -> Column:
        """Check whether the arrival's time of day is after the cutoff."""
        cutoff = self.late_after
        return (
            seconds_of_day(arrival)
            > (cutoff.hour * 60 + cutoff.minute) * 60 + cutoff.second
        )

    def status(self, first_in: Column, duration_minutes: Column) -> Column:
        """Classify a day as absent (no IN), half-day (short or no OUT), or else late or present."""
        return (
            when(first_in.isNull(), ABSENT)
            .when(
                duration_minutes.isNull() | (duration_minutes < self.full_day_minutes),
                HALF_DAY,
            )
            .when(self.is_late(first_in), LATE)
            .otherwise(PRESENT)
        )


STANDARD_RULES = AttendanceRules()


def is_in_punch() -> Column:
    """Check whether a stored punch has direction IN."""
    return col("direction") == "IN"


def filter_punches_by_days(punches: DataFrame, days: Sequence[date]) -> DataFrame:
    """Return the punches whose date is in ``days``."""
    if not days:
        return punches.limit(0)
    from_date, to_date = min(days), max(days)
    in_range_df = punches.filter(in_date_range("punch_at", from_date, to_date))
    has_gaps = len(set(days)) <= (to_date - from_date).days
    return (
        in_range_df.filter(F.to_date("punch_at").isin(list(days)))
        if has_gaps
        else in_range_df
    )


def to_punch_bounds(punches: DataFrame) -> DataFrame:
    """Map each punch to a ``first_in``/``last_out`` row for ``summarize_days`` to aggregate."""
    return punches.select(
        "user_id",
        F.to_date("punch_at").alias("attendance_date"),
        when(is_in_punch(), col("punch_at")).alias("first_in"),
        when(~is_in_punch(), col("punch_at")).alias("last_out"),
    )


def summarize_days(
    bounds: DataFrame, rules: AttendanceRules = STANDARD_RULES
) -> DataFrame:
    """Aggregate to the earliest IN and latest OUT per user and day, and derive the status.

    The result can be merged again with later punches, in any order and any number of times.
    """
    return (
        bounds.groupBy("user_id", "attendance_date")
        .agg(F.min("first_in").alias("first_in"), F.max("last_out").alias("last_out"))
        .withColumn("duration_minutes", minutes_between("first_in", "last_out"))
        .withColumn("status", rules.status(col("first_in"), col("duration_minutes")))
    )


def build_daily_attendance(
    punches: DataFrame, rules: AttendanceRules = STANDARD_RULES
) -> DataFrame:
    """Build one attendance row per user and day with a punch. The day boundary is midnight."""
    return summarize_days(to_punch_bounds(punches), rules)


def expected_days(users: DataFrame, days: Sequence[date]) -> DataFrame:
    """Return one row per active user and ``attendance_date`` in ``days``."""
    attendance_date = explode(array_literal(days, "date")).alias("attendance_date")
    return users.filter("is_active").select("user_id", attendance_date)


def close_days(
    punches: DataFrame,
    users: DataFrame,
    days: Sequence[date],
    rules: AttendanceRules = STANDARD_RULES,
) -> DataFrame:
    """Build one attendance row per day for each user who is active or punched that day.

    Active users are unioned in as rows with null timestamps, so filling in absences needs no
    join and any number of days takes a single shuffle.
    """
    bounds = to_punch_bounds(filter_punches_by_days(punches, days))
    all_bounds = bounds.unionByName(
        expected_days(users, days), allowMissingColumns=True
    )
    return summarize_days(all_bounds, rules)


def with_missed_days(
    users: DataFrame, punches: DataFrame, days: Sequence[date]
) -> DataFrame:
    """Return active users with a ``missed`` array of the ``days`` on which they have no IN punch."""
    attended_days = (
        filter_punches_by_days(punches.filter(is_in_punch()), days)
        .groupBy("user_id")
        .agg(collect_set(F.to_date("punch_at")).alias("attended"))
    )
    missed_days = array_except(
        array_literal(sorted(days), "date"), coalesce("attended", array())
    )
    joined_df = users.filter("is_active").join(attended_days, "user_id", "left")
    return joined_df.withColumn("missed", missed_days).drop("attended")
