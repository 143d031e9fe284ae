"""Queries for the daily attendance close and absence reports."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce

from rollbook.functions.dates import list_days
from rollbook.operators.attendance import (
    close_days,
    build_daily_attendance,
    with_missed_days,
)
from rollbook.plans import closing, imports
from rollbook.plans.views import ATTENDANCE_VIEW
from rollbook.queries.fragments import (
    CLOSED_ATTENDANCE,
    EXPECTED_ATTENDANCE,
    MONTH_DAYS,
    MONTH_WORKING_DAYS,
    NEW_EVENTS,
    PUNCHED_ATTENDANCE,
    attendance_sql,
    days_sql,
    percent_sql,
)
from rollbook.queries.setting import (
    DAY,
    MONTH,
    load_business_calendar,
    read,
    read_tables,
    create_scratch_warehouse,
    working_days,
)
from rollbook.reports import attendance
from rollbook.reports.calendar import calendar_days
from rollbook.schemas import DIM_PROGRAM, DIM_USER, FACT_DAILY_ATTENDANCE, FACT_PUNCH

PREVIEW_ROWS = 10


def _build_closed_attendance(
    spark: SparkSession, data_dir: str, days: list[date]
) -> DataFrame:
    return close_days(*read_tables(spark, data_dir, FACT_PUNCH, DIM_USER), days)


def _get_users_with_missed_days(
    spark: SparkSession, data_dir: str, days: list[date]
) -> DataFrame:
    return with_missed_days(*read_tables(spark, data_dir, DIM_USER, FACT_PUNCH), days)


def close_attendance_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Close one day and return its stored attendance rows."""
    warehouse = create_scratch_warehouse(spark, data_dir)
    closing.close_day(warehouse, DAY)
    return warehouse.read(FACT_DAILY_ATTENDANCE, [DAY]).drop("closed_at")


CLOSE_ATTENDANCE_DAY_SQL = (
    f"WITH {days_sql(str(DAY), str(DAY))}, {CLOSED_ATTENDANCE} SELECT * FROM closed"
)


def close_attendance_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Close every day of the month in one job and return the stored attendance rows."""
    warehouse = create_scratch_warehouse(spark, data_dir)
    closing.close_range(warehouse, *MONTH)
    return warehouse.read(FACT_DAILY_ATTENDANCE).drop("closed_at")


CLOSE_ATTENDANCE_RANGE_SQL = (
    f"WITH {MONTH_DAYS}, {CLOSED_ATTENDANCE} SELECT * FROM closed"
)


def reclose_late_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Close the month, import the backlog, and return the rows corrected by rerunning the close."""
    warehouse = create_scratch_warehouse(spark, data_dir)
    closing.close_range(warehouse, *MONTH)
    imports.import_backlog(warehouse)
    return closing.reclose_late_days(warehouse, *MONTH)


RECLOSE_LATE_DAYS_SQL = f"""
WITH {MONTH_DAYS}, {CLOSED_ATTENDANCE}, {NEW_EVENTS},
all_punches AS (FROM fact_punch UNION ALL BY NAME FROM new_events),
{attendance_sql("reclosed", "all_punches")}
SELECT user_id, attendance_date, c.status AS old_status,
    r.first_in, r.last_out, r.duration_minutes, r.status
FROM reclosed r LEFT JOIN closed c USING (user_id, attendance_date)
WHERE c.status IS NULL
    OR r.first_in IS DISTINCT FROM c.first_in OR r.last_out IS DISTINCT FROM c.last_out
"""


def attendance_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the attendance status for each user and day with at least one punch."""
    return build_daily_attendance(read(spark, data_dir, FACT_PUNCH))


ATTENDANCE_STATUS_SQL = f"WITH {PUNCHED_ATTENDANCE} SELECT * FROM punched"


def attendance_absent_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the absence rows the month's close adds for active users on days without a punch."""
    closed = _build_closed_attendance(spark, data_dir, list_days(*MONTH))
    without_punches = closed.filter(coalesce("first_in", "last_out").isNull())
    return without_punches.select("user_id", "attendance_date", "status")


ATTENDANCE_ABSENT_FILL_SQL = f"""
WITH {MONTH_DAYS}
SELECT user_id, day AS attendance_date, 'absent' AS status FROM dim_user, days WHERE is_active
EXCEPT SELECT user_id, punch_at::DATE, 'absent' FROM fact_punch
"""


def kpi_absenteeism(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute overall absenteeism for the month, with every calendar day closed."""
    closed = _build_closed_attendance(spark, data_dir, list_days(*MONTH))
    users = read(spark, data_dir, DIM_USER)
    calendar = load_business_calendar(spark, data_dir)
    return attendance.absenteeism(closed, users, calendar, *MONTH)


KPI_ABSENTEEISM_SQL = f"""
WITH counts AS (
    SELECT (WITH {MONTH_WORKING_DAYS} SELECT count(*) FROM days) AS working_days,
        (SELECT count(*) FROM dim_user WHERE is_active) AS active_users,
        (WITH {MONTH_DAYS}, {CLOSED_ATTENDANCE} SELECT count(*) FROM closed WHERE status = 'absent') AS n)
SELECT DATE '2026-04-01' AS from_date, DATE '2026-04-30' AS to_date, working_days, active_users,
    working_days * active_users AS expected_records, n AS absent_records,
    {percent_sql("n", "working_days * active_users")} AS absenteeism_pct
FROM counts
"""


def kpi_absenteeism_by_program(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank programs by absenteeism for the month, with every calendar day closed."""
    closed = _build_closed_attendance(spark, data_dir, list_days(*MONTH))
    users, programs = read_tables(spark, data_dir, DIM_USER, DIM_PROGRAM)
    return attendance.absenteeism_by_program(closed, users, programs, *MONTH).drop(
        "day_rows"
    )


KPI_ABSENTEEISM_BY_PROGRAM_SQL = f"""
WITH {MONTH_DAYS}, {CLOSED_ATTENDANCE}
SELECT program_code, program_name, count(DISTINCT user_id) AS users_in_program,
    count(*) FILTER (status = 'absent') AS absences,
    {percent_sql("absences", "count(*)")} AS absenteeism_pct
FROM dim_program JOIN dim_user u USING (program_id) LEFT JOIN closed USING (user_id)
WHERE u.is_active
GROUP BY program_id, program_code, program_name
ORDER BY absenteeism_pct DESC, program_code
"""


def view_attendance_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register and return a temp view of the month's attendance joined to its dimensions."""
    closed = _build_closed_attendance(spark, data_dir, list_days(*MONTH))
    users, programs = read_tables(spark, data_dir, DIM_USER, DIM_PROGRAM)
    daily = attendance.attendance_daily(closed, users, programs, calendar_days(spark))
    daily.createOrReplaceTempView(ATTENDANCE_VIEW)
    return spark.table(ATTENDANCE_VIEW)


VIEW_ATTENDANCE_DAILY_SQL = f"""
WITH {MONTH_DAYS}, {CLOSED_ATTENDANCE}
SELECT attendance_date, dayname(attendance_date) AS day_name,
    isodow(attendance_date) > 5 AS is_weekend, user_id, external_ref, full_name, role,
    program_code, program_name, first_in, last_out, duration_minutes, status
FROM closed JOIN dim_user USING (user_id) LEFT JOIN dim_program USING (program_id)
"""


def attendance_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ten arbitrary rows of a closed day, with user names, for review before publishing."""
    closed = _build_closed_attendance(spark, data_dir, [DAY])
    time_cols = ["first_in", "last_out", "duration_minutes"]
    return (
        closed.join(read(spark, data_dir, DIM_USER), "user_id")
        .select("attendance_date", "user_id", "full_name", *time_cols, "status")
        .limit(PREVIEW_ROWS)
    )


def expected_attendance_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per active user and working day of the month, with an attendance flag."""
    punches, users = read_tables(spark, data_dir, FACT_PUNCH, DIM_USER)
    return attendance.attendance_grid(punches, users, working_days(spark, data_dir))


EXPECTED_ATTENDANCE_GRID_SQL = f"""
WITH {EXPECTED_ATTENDANCE}
SELECT e.user_id, day AS work_date, count(punch_id) AS punch_count, NOT is_absent AS showed_up
FROM expected e LEFT JOIN fact_punch p ON p.user_id = e.user_id AND punch_at::DATE = day
GROUP BY ALL
"""


def monthly_timesheet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's working-day counts by status and total minutes on site for the month."""
    return attendance.timesheet(
        _build_closed_attendance(spark, data_dir, working_days(spark, data_dir))
    )


MONTHLY_TIMESHEET_SQL = f"""
WITH {MONTH_WORKING_DAYS}, {CLOSED_ATTENDANCE}
SELECT user_id,
    count(*) FILTER (status = 'present') AS present_days,
    count(*) FILTER (status = 'late') AS late_days,
    count(*) FILTER (status = 'half-day') AS half_days,
    count(*) FILTER (status = 'absent') AS absent_days,
    coalesce(sum(duration_minutes) FILTER (duration_minutes > 0), 0)::BIGINT AS total_minutes,
    count(first_in) FILTER (last_out IS NULL) AS missing_out_days
FROM closed GROUP BY user_id
"""


def attendance_subtotals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up the month's absenteeism by program type, program and role, with a grand total."""
    days = working_days(spark, data_dir)
    programs = read(spark, data_dir, DIM_PROGRAM)
    return attendance.absence_subtotals(
        _get_users_with_missed_days(spark, data_dir, days), programs, days
    )


ATTENDANCE_SUBTOTALS_SQL = f"""
WITH {EXPECTED_ATTENDANCE}
SELECT (3 - grouping(program_type) - grouping(program_code) - grouping(role))::INT AS depth,
    program_type, program_code, role, count(DISTINCT user_id) AS users,
    count(*) AS expected_days, count(*) FILTER (is_absent) AS absences,
    {percent_sql("absences", "expected_days")} AS absenteeism_pct
FROM expected GROUP BY ROLLUP (program_type, program_code, role) HAVING count(*) > 0
"""


def rolling_absenteeism(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return absences per program and working day, with a five-day rolling rate."""
    days = working_days(spark, data_dir)
    programs = read(spark, data_dir, DIM_PROGRAM)
    return attendance.rolling_absenteeism(
        _get_users_with_missed_days(spark, data_dir, days), programs, days
    )


ROLLING_ABSENTEEISM_SQL = f"""
WITH {EXPECTED_ATTENDANCE},
daily AS (
    SELECT program_code, day AS work_date, count(*) AS expected,
        count(*) FILTER (is_absent) AS absences
    FROM expected WHERE program_code IS NOT NULL GROUP BY ALL)
SELECT *, {percent_sql("sum(absences) OVER recent", "sum(expected) OVER recent")} AS rolling_pct,
    absences - lag(absences) OVER recent AS absences_change
FROM daily WINDOW recent AS (PARTITION BY program_code ORDER BY work_date ROWS 4 PRECEDING)
"""


def absence_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's absence streaks of three or more consecutive working days."""
    days = working_days(spark, data_dir)
    return attendance.absence_streaks(
        _get_users_with_missed_days(spark, data_dir, days), days
    )


ABSENCE_STREAKS_SQL = f"""
WITH {EXPECTED_ATTENDANCE},
runs AS (
    SELECT *, count(*) FILTER (NOT is_absent) OVER (PARTITION BY user_id ORDER BY day) AS run
    FROM expected)
SELECT user_id, min(day) AS first_day, max(day) AS last_day, count(*) AS absent_days,
    max(day) = (SELECT max(day) FROM days) AS ongoing
FROM runs WHERE is_absent GROUP BY user_id, run HAVING count(*) >= 3
"""
