"""Expose warehouse tables, two reporting views and functions to Spark SQL."""

from __future__ import annotations

from datetime import date

from pyspark.sql import functions as F

from rollbook.functions.calendar import FIRST_DAY, LAST_DAY, BusinessCalendar
from rollbook.functions.sql import register_calendar, register_functions
from rollbook.reports.attendance import attendance_daily
from rollbook.reports.calendar import date_dimension
from rollbook.reports.finance import finance_summary
from rollbook.schemas import (
    DIM_DATE,
    DIM_PROGRAM,
    DIM_USER,
    FACT_DAILY_ATTENDANCE,
    FACT_INVOICE,
    HOLIDAY,
    TABLES,
)
from rollbook.sources.warehouse import PendingWrite, Warehouse

ATTENDANCE_VIEW = "vw_attendance_daily"
FINANCE_VIEW = "vw_finance_summary"


def store_date_dimension(
    warehouse: Warehouse, first_day: date = FIRST_DAY, last_day: date = LAST_DAY
) -> PendingWrite:
    """Write the date dimension for a date range, flagging the dates in the holiday table."""
    return warehouse.replace(
        DIM_DATE, date_dimension(warehouse.read(HOLIDAY), first_day, last_day)
    )


def register_warehouse(warehouse: Warehouse, as_of: date | None = None) -> None:
    """Register the campus tables and views at the current snapshot, plus the SQL functions."""
    for name in TABLES.keys() & warehouse.table_names():
        warehouse.table(name).createOrReplaceTempView(name)

    users = warehouse.read(DIM_USER)
    programs = warehouse.read(DIM_PROGRAM)
    holidays = warehouse.read(HOLIDAY)
    dates = (
        warehouse.read(DIM_DATE)
        if warehouse.folders(DIM_DATE)
        else date_dimension(holidays)
    )
    daily = attendance_daily(
        warehouse.read(FACT_DAILY_ATTENDANCE), users, programs, dates
    )
    daily.createOrReplaceTempView(ATTENDANCE_VIEW)
    summary = finance_summary(warehouse.read(FACT_INVOICE), users, programs, as_of)
    summary.createOrReplaceTempView(FINANCE_VIEW)

    register_functions(warehouse.spark)
    date_range = dates.agg(F.min("full_date"), F.max("full_date")).first()
    register_calendar(
        warehouse.spark, BusinessCalendar.from_holidays(holidays, *date_range)
    )
