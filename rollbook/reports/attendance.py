"""Absenteeism metrics and attendance views.

``attendance`` is the output of the daily close. ``absentees`` is the output of
``with_missed_days``: one row per active user, which is sufficient for absence-only reports.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_max,
    array_position,
    bit_count,
    coalesce,
    col,
    count,
    count_if,
    desc,
    explode,
    greatest,
    grouping_id,
    lag,
    lit,
    percentile_approx,
    posexplode,
    size,
)

from rollbook.functions.calendar import BusinessCalendar
from rollbook.functions.columns import array_literal
from rollbook.functions.numbers import zero_if_null, percent
from rollbook.operators.attendance import (
    ABSENT,
    HALF_DAY,
    LATE,
    PRESENT,
    expected_days,
    is_in_punch,
    filter_punches_by_days,
)
from rollbook.reports.programs import with_program


def _count_days_with_status(status: str) -> Column:
    return count_if(col("status") == status)


def absenteeism(
    attendance: DataFrame,
    users: DataFrame,
    calendar: BusinessCalendar,
    from_date: date,
    to_date: date,
) -> DataFrame:
    """Return the overall absenteeism rate for the date range as a single row.

    The rate is absent records as a percentage of working days times active users. It can exceed
    100 because it includes absences of inactive users and on weekends when the daily close ran.
    """
    in_range = attendance.filter(col("attendance_date").between(from_date, to_date))
    absent_count = in_range.agg(_count_days_with_status(ABSENT).alias("absent"))
    active_count = users.agg(count_if("is_active").alias("active"))
    num_working_days = len(calendar.working_days(from_date, to_date))
    expected_records = F.sum("active") * num_working_days
    return absent_count.unionByName(active_count, allowMissingColumns=True).agg(
        lit(from_date).alias("from_date"),
        lit(to_date).alias("to_date"),
        lit(num_working_days).cast("bigint").alias("working_days"),
        F.sum("active").alias("active_users"),
        expected_records.alias("expected_records"),
        F.sum("absent").alias("absent_records"),
        percent(F.sum("absent"), expected_records).alias("absenteeism_pct"),
    )


def absenteeism_by_program(
    attendance: DataFrame,
    users: DataFrame,
    programs: DataFrame,
    from_date: date,
    to_date: date,
) -> DataFrame:
    """Return the absenteeism rate per program, sorted by rate descending.

    The rate is absences as a percentage of active users' daily records. A user with no records
    adds one to the denominator and no absences.
    """
    user_totals = (
        attendance.filter(col("attendance_date").between(from_date, to_date))
        .groupBy("user_id")
        .agg(count("*").alias("days"), _count_days_with_status(ABSENT).alias("absent"))
    )
    absences = zero_if_null(F.sum("absent"))
    program_totals = (
        users.filter("is_active")
        .join(user_totals, "user_id", "left")
        .groupBy("program_id")
        .agg(
            count("*").alias("users_in_program"),
            zero_if_null(F.sum("days")).alias("day_rows"),
            absences.alias("absences"),
            percent(absences, F.sum(coalesce("days", lit(1)))).alias("absenteeism_pct"),
        )
    )
    return (
        programs.select("program_id", "program_code", "program_name")
        .join(program_totals, "program_id")
        .drop("program_id")
        .orderBy(desc("absenteeism_pct"), "program_code")
    )


def attendance_daily(
    attendance: DataFrame, users: DataFrame, programs: DataFrame, dates: DataFrame
) -> DataFrame:
    """Enrich daily attendance with user, program and date attributes for reporting tools.

    Rows with no match in the user or date dimension are dropped.
    """
    date_attrs = dates.select(
        col("full_date").alias("attendance_date"), "day_name", "is_weekend"
    )
    user_attrs = users.select(
        "user_id", "external_ref", "full_name", "role", "program_id"
    )
    enriched = attendance.join(user_attrs, "user_id").join(
        date_attrs, "attendance_date"
    )
    return with_program(enriched, programs, "program_name").select(
        *date_attrs.columns,
        *user_attrs.drop("program_id").columns,
        "program_code",
        "program_name",
        "first_in",
        "last_out",
        "duration_minutes",
        "status",
    )


def timesheet(attendance: DataFrame) -> DataFrame:
    """Summarize each user's days by status, minutes on site and days missing an OUT punch."""
    missing_out = col("first_in").isNotNull() & col("last_out").isNull()
    return attendance.groupBy("user_id").agg(
        _count_days_with_status(PRESENT).alias("present_days"),
        _count_days_with_status(LATE).alias("late_days"),
        _count_days_with_status(HALF_DAY).alias("half_days"),
        _count_days_with_status(ABSENT).alias("absent_days"),
        F.sum(greatest("duration_minutes", lit(0))).alias("total_minutes"),
        count_if(missing_out).alias("missing_out_days"),
    )


def duration_percentiles(
    attendance: DataFrame,
    users: DataFrame,
    percentiles: Sequence[int] = (10, 50, 90, 99),
) -> DataFrame:
    """Approximate daily duration percentiles per ``program_id``, within 0.01% rank error."""
    estimates = percentile_approx(
        "duration_minutes", [p / 100 for p in percentiles], 10_000
    )
    return (
        attendance.dropna(subset="duration_minutes")
        .join(users.select("user_id", "program_id"), "user_id", "left")
        .groupBy("program_id")
        .agg(
            count("*").alias("day_count"),
            *[estimates[i].alias(f"p{p}") for i, p in enumerate(percentiles)],
        )
    )


def attendance_grid(
    punches: DataFrame, users: DataFrame, days: Sequence[date]
) -> DataFrame:
    """Return the punch count and an IN-punch flag for every active user on each of ``days``."""
    daily_punches = (
        filter_punches_by_days(punches, days)
        .groupBy("user_id", F.to_date("punch_at").alias("attendance_date"))
        .agg(count("*").alias("punch_count"), F.max(is_in_punch()).alias("showed_up"))
    )
    return (
        expected_days(users, days)
        .join(daily_punches, ["user_id", "attendance_date"], "left")
        .fillna({"punch_count": 0, "showed_up": False})
        .withColumnRenamed("attendance_date", "work_date")
    )


def absence_subtotals(
    absentees: DataFrame, programs: DataFrame, days: Sequence[date]
) -> DataFrame:
    """Roll up absenteeism by program type, program and role, with the grand total at depth 0."""
    rollup_columns = ["program_type", "program_code", "role"]
    expected = count("*") * len(days)
    absences = F.sum(size("missed"))
    metrics = {
        "users": count("*"),
        "expected_days": expected,
        "absences": absences,
        "absenteeism_pct": percent(absences, expected),
    }
    depth = len(rollup_columns) - bit_count(grouping_id())
    return (
        with_program(absentees, programs, "program_type")
        .rollup(*rollup_columns)
        .agg(
            depth.alias("depth"),
            *[metric.alias(name) for name, metric in metrics.items()],
        )
        .filter(col("expected_days") > 0)
        .select("depth", *rollup_columns, *metrics)
    )


def rolling_absenteeism(
    absentees: DataFrame,
    programs: DataFrame,
    days: Sequence[date],
    window_size: int = 5,
) -> DataFrame:
    """Return absences per program and day, with a rolling absenteeism rate.

    The rate covers the last ``window_size`` dates in ``days``, including the current one.
    """
    daily = (
        absentees.withColumn("work_date", explode(array_literal(days, "date")))
        .groupBy("program_id", "work_date")
        .agg(
            count("*").alias("expected"),
            count_if(array_contains("missed", col("work_date"))).alias("absences"),
        )
    )
    program_window = Window.partitionBy("program_id").orderBy("work_date")
    rolling_window = program_window.rowsBetween(1 - window_size, Window.currentRow)
    rate = percent(
        F.sum("absences").over(rolling_window), F.sum("expected").over(rolling_window)
    )
    return with_program(daily, programs, how="inner").select(
        "program_code",
        "work_date",
        "expected",
        "absences",
        rate.alias("rolling_pct"),
        (col("absences") - lag("absences").over(program_window)).alias(
            "absences_change"
        ),
    )


def absence_streaks(
    absentees: DataFrame, days: Sequence[date], min_days: int = 3
) -> DataFrame:
    """Find streaks of at least ``min_days`` absences, ignoring dates not in ``days``."""
    sorted_days = array_literal(sorted(days), "date")
    # Gaps and islands: position in all days minus position in missed days is constant per streak.
    streak_id = array_position(sorted_days, col("day")) - col("place")
    return (
        absentees.filter(size("missed") >= min_days)
        .select("user_id", posexplode("missed").alias("place", "day"))
        .groupBy("user_id", streak_id.alias("run"))
        .agg(
            F.min("day").alias("first_day"),
            F.max("day").alias("last_day"),
            count("*").alias("absent_days"),
            (F.max("day") == array_max(sorted_days)).alias("ongoing"),
        )
        .filter(col("absent_days") >= min_days)
        .drop("run")
    )
