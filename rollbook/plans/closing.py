"""Daily attendance close. Each day's partition is fully overwritten, so reruns are safe."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, struct

from rollbook.functions.dates import list_days
from rollbook.operators.attendance import STANDARD_RULES, AttendanceRules, close_days
from rollbook.plans.imports import DAYS_TO_CLOSE
from rollbook.schemas import DIM_USER, FACT_DAILY_ATTENDANCE, FACT_PUNCH
from rollbook.sources.warehouse import PendingWrite, Warehouse


def close_attendance(
    warehouse: Warehouse, days: Sequence[date], rules: AttendanceRules = STANDARD_RULES
) -> PendingWrite:
    """Close the given days in one job, overwriting only their attendance partitions."""
    attendance_df = close_days(
        warehouse.read(FACT_PUNCH, days), warehouse.read(DIM_USER), days, rules
    )
    pending_days = sorted(
        set(warehouse.mark(DAYS_TO_CLOSE, [])).difference(map(str, days))
    )
    marks = {DAYS_TO_CLOSE: pending_days}
    return warehouse.replace_partitions(
        FACT_DAILY_ATTENDANCE, attendance_df, days, marks
    )


def close_day(
    warehouse: Warehouse, day: date, rules: AttendanceRules = STANDARD_RULES
) -> PendingWrite:
    """Close attendance for a single day."""
    return close_attendance(warehouse, [day], rules)


def close_range(
    warehouse: Warehouse,
    from_date: date,
    to_date: date,
    rules: AttendanceRules = STANDARD_RULES,
) -> PendingWrite:
    """Close attendance for every calendar day in an inclusive date range."""
    return close_attendance(warehouse, list_days(from_date, to_date), rules)


def reclose_late_days(
    warehouse: Warehouse,
    from_date: date,
    to_date: date,
    rules: AttendanceRules = STANDARD_RULES,
) -> DataFrame:
    """Reprocess the days in a date range that have received events since their last close.

    Imports flag these days and a close clears the flags, each atomically with its data, so a crash
    in between loses no days. Returns rows that are new or have changed times, with ``old_status``.
    """
    pending_days = set(warehouse.mark(DAYS_TO_CLOSE, []))
    days = [day for day in list_days(from_date, to_date) if str(day) in pending_days]
    keys = list(FACT_DAILY_ATTENDANCE.key)
    punch_times = struct("first_in", "last_out")
    before_df = warehouse.read(FACT_DAILY_ATTENDANCE, days).select(
        *keys, punch_times.alias("old_times"), col("status").alias("old_status")
    )
    after_df = warehouse.read_load(close_attendance(warehouse, days, rules))
    return (
        after_df.join(before_df, keys, "left")
        .filter(~punch_times.eqNullSafe(col("old_times")))
        .select(
            *keys, "old_status", "first_in", "last_out", "duration_minutes", "status"
        )
    )
