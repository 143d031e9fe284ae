from __future__ import annotations

from datetime import time
from decimal import Decimal

import pytest

from rollbook.functions.calendar import BusinessCalendar
from rollbook.functions.dates import list_days
from rollbook.operators.attendance import AttendanceRules, close_days, with_missed_days
from rollbook.plans import closing, imports
from rollbook.reports import attendance
from rollbook.schemas import DIM_PROGRAM, DIM_USER, FACT_DAILY_ATTENDANCE, FACT_PUNCH
from tests.helpers import (
    row_multiset,
    day,
    inject_publish_failure,
    listed,
    make_table_df,
    reopen,
    append_rows,
)

MONDAY = day("2026-05-11")
TUESDAY = day("2026-05-12")
PUNCH_COLUMNS = "user_id punch_at direction"


def users(*rows):
    return make_table_df(DIM_USER, "user_id is_active program_id", rows)


def test_status_and_duration_boundaries():
    cases = [
        ("09:00:00", "17:30:00", 510, "present"),
        ("09:00:59", "13:00:00", 240, "present"),
        ("09:00:00", "12:59:59", 239, "half-day"),
        ("10:30:00", "17:00:00", 390, "present"),
        ("10:30:01", "17:00:00", 390, "late"),
        ("11:00:00", "12:00:00", 60, "half-day"),
        ("17:00:00", "09:00:00", -480, "half-day"),
        ("00:00:00", "23:59:59", 1439, "present"),
        ("09:00:00", None, None, "half-day"),
        (None, "17:00:00", None, "absent"),
    ]
    punches = [
        (user_id, f"{MONDAY} {punch_time}", direction)
        for user_id, case in enumerate(cases)
        for punch_time, direction in zip(case[:2], ("IN", "OUT"), strict=True)
        if punch_time
    ]
    attendance_df = close_days(
        make_table_df(FACT_PUNCH, PUNCH_COLUMNS, punches), users(), [MONDAY]
    )
    assert listed(attendance_df.sort("user_id"), "duration_minutes status") == [
        case[2:] for case in cases
    ]


def test_full_day_and_late_thresholds_are_configurable():
    rows = [(1, f"{MONDAY} 08:01", "IN"), (1, f"{MONDAY} 09:01", "OUT")]
    rules = AttendanceRules(full_day_minutes=60, late_after=time(8))
    attendance_df = close_days(
        make_table_df(FACT_PUNCH, PUNCH_COLUMNS, rows), users(), [MONDAY], rules
    )
    assert listed(attendance_df, "status") == [("late",)]


def test_close_days_includes_active_users_and_users_with_punches():
    rows = [
        (2, f"{MONDAY} 22:00", "IN"),
        (2, f"{TUESDAY} 00:00", "OUT"),
        (9, f"{MONDAY}", "OUT"),
    ]
    users_df = users((1, True, None), (2, False, None), (3, False, None))
    attendance_df = close_days(
        make_table_df(FACT_PUNCH, PUNCH_COLUMNS, rows), users_df, [MONDAY]
    )
    assert dict(listed(attendance_df, "user_id status")) == {
        1: "absent",
        2: "half-day",
        9: "absent",
    }


def test_close_day_overwrites_only_its_partition_even_with_empty_result(warehouse):
    warehouse.replace(DIM_USER, users((1, True, None)))
    closing.close_range(warehouse, MONDAY, TUESDAY)
    tuesday_folders = warehouse.folders(FACT_DAILY_ATTENDANCE, [TUESDAY])
    closing.close_day(warehouse, MONDAY)
    assert warehouse.read(FACT_DAILY_ATTENDANCE).dropna(subset="closed_at").count() == 2

    warehouse.replace(DIM_USER, users((1, False, None)))
    with inject_publish_failure(FACT_DAILY_ATTENDANCE, OSError()), pytest.raises(
        OSError
    ):
        closing.close_day(warehouse, MONDAY)
    assert reopen(warehouse).read(FACT_DAILY_ATTENDANCE).count() == 2

    closing.close_day(warehouse, MONDAY)
    assert reopen(warehouse).folders(FACT_DAILY_ATTENDANCE) == tuesday_folders


def test_reclose_late_days_matches_full_recompute(campus):
    april = day("2026-04-01"), day("2026-04-30")
    closing.close_range(campus, *april)
    initial_folders = set(campus.folders(FACT_DAILY_ATTENDANCE))
    import_result = imports.import_backlog(campus)
    campus = reopen(campus)
    closing.reclose_late_days(campus, *april)
    assert closing.reclose_late_days(campus, *april).isEmpty()

    expected_df = close_days(
        campus.read(FACT_PUNCH), campus.read(DIM_USER), list_days(*april)
    )
    assert row_multiset(
        campus.read(FACT_DAILY_ATTENDANCE).drop("closed_at")
    ) == row_multiset(expected_df)
    replaced_folders = initial_folders - set(campus.folders(FACT_DAILY_ATTENDANCE))
    assert 0 < len(replaced_folders) < len(initial_folders)
    assert {day(folder.partition) for folder in replaced_folders} <= set(
        import_result.days
    )


def test_read_prunes_to_requested_date_partitions(warehouse):
    append_rows(
        warehouse,
        FACT_PUNCH,
        PUNCH_COLUMNS,
        [(1, f"{MONDAY} 09:00", "IN"), (1, f"{TUESDAY}", "IN")],
    )
    (path,) = warehouse.read(FACT_PUNCH, [MONDAY]).inputFiles()
    assert f"punch_date={MONDAY}" in path


def test_overall_absenteeism_counts_closed_weekends_and_can_exceed_100_percent():
    saturday = day("2026-05-09")
    sunday = day("2026-05-10")
    users_df = users((1, True, None))
    attendance_df = close_days(
        make_table_df(FACT_PUNCH, PUNCH_COLUMNS, []),
        users_df,
        list_days(saturday, MONDAY),
    )

    def collect_absenteeism(end_date):
        report_df = attendance.absenteeism(
            attendance_df, users_df, BusinessCalendar(), saturday, end_date
        )
        return listed(report_df, "expected_records absent_records absenteeism_pct")

    assert collect_absenteeism(MONDAY) == [(1, 3, 300)]
    assert collect_absenteeism(sunday) == [(0, 2, 0)]


def test_absenteeism_by_program_counts_user_without_attendance_once():
    columns = "program_id program_code program_name"
    programs_df = make_table_df(
        DIM_PROGRAM, columns, [(1, "A", "Same"), (2, "B", "Same"), (3, "C", "Idle")]
    )
    users_df = users(
        (1, True, 1), (2, True, 1), (3, True, 2), (4, False, 3), (5, True, None)
    )
    absences = [
        (user_id, d, "absent") for user_id in (1, 4, 5) for d in (MONDAY, TUESDAY)
    ]
    attendance_df = make_table_df(
        FACT_DAILY_ATTENDANCE, "user_id attendance_date status", absences
    )
    report_df = attendance.absenteeism_by_program(
        attendance_df, users_df, programs_df, MONDAY, TUESDAY
    )
    assert listed(report_df) == [
        ("A", "Same", 2, 2, 2, Decimal("66.67")),
        ("B", "Same", 1, 0, 0, 0),
    ]


def test_absence_streaks_ignore_non_working_days():
    working_days = BusinessCalendar(frozenset({MONDAY})).working_days(
        day("2026-05-06"), day("2026-05-14")
    )
    punches = [
        (1, d, "IN") for d in ("2026-05-06", "2026-05-09", "2026-05-11", "2026-05-13")
    ]
    absentees_df = with_missed_days(
        users((1, True, None)),
        make_table_df(FACT_PUNCH, PUNCH_COLUMNS, punches),
        working_days,
    )
    streaks_df = attendance.absence_streaks(absentees_df, working_days)
    assert listed(streaks_df) == [(1, day("2026-05-07"), TUESDAY, 3, False)]
