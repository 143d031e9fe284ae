"""Sketch-based approximate aggregations and model prediction queries."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, to_date

from rollbook.functions.dates import week_start
from rollbook.models import absence, late_payment
from rollbook.models.shift_patterns import cluster_shift_patterns
from rollbook.operators import sketches
from rollbook.operators.attendance import build_daily_attendance
from rollbook.queries.setting import (
    AS_OF,
    MONTH,
    load_business_calendar,
    read,
    read_tables,
    create_scratch_warehouse,
)
from rollbook.reports.attendance import duration_percentiles
from rollbook.schemas import (
    DIM_USER,
    FACT_INVOICE,
    FACT_PAYMENT,
    FACT_PUNCH,
    PUNCH_RAW,
    READER_WEEK_SUMMARY,
)
from rollbook.sources.extract import Extract

ABSENCE_FORECAST_FROM = date(2026, 4, 23)
PAYMENT_FORECAST_FROM = date(2026, 3, 1)
PROFILED_TABLES = ("punch_raw", "dim_user", "fact_invoice", "fact_payment")


def approx_distinct_attendees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a distinct-user sketch per reader and week, then merge the sketches into totals."""
    warehouse = create_scratch_warehouse(spark, data_dir)
    group_cols = READER_WEEK_SUMMARY.key
    punches = warehouse.read(FACT_PUNCH).withColumn(
        "week_start", week_start(to_date("punch_at"))
    )
    warehouse.replace(
        READER_WEEK_SUMMARY,
        sketches.build_distinct_summaries(punches, group_cols, "user_id"),
    )
    totals = sketches.combine_summaries(warehouse.read(READER_WEEK_SUMMARY), group_cols)
    return totals.toDF(*group_cols, "punch_count", "approx_users")


def approx_duration_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate percentiles of daily attendance duration by program."""
    punches, users = read_tables(spark, data_dir, FACT_PUNCH, DIM_USER)
    return duration_percentiles(build_daily_attendance(punches), users)


def approx_heavy_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find cards with roughly 1% or more of a staged batch's rows, likely shared or stuck."""
    staged_punches = read(spark, data_dir, PUNCH_RAW)
    heavy_hitters = sketches.find_heavy_hitters(
        staged_punches, ["batch_id"], "user_external_ref", 0.01, tolerance=0.005
    )
    return heavy_hitters.select(
        "batch_id",
        "user_external_ref",
        col("group_rows").alias("batch_rows"),
        "approx_rows",
    )


def approx_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each column's nulls and cardinality to help choose keys for data quality checks."""
    return sketches.profile_columns(Extract(spark, data_dir), PROFILED_TABLES)


def predict_absence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict absences on the month's last working days, training on the earlier days."""
    punches, users = read_tables(spark, data_dir, FACT_PUNCH, DIM_USER)
    calendar, (start_date, end_date) = load_business_calendar(spark, data_dir), MONTH
    return absence.predict_absence(
        punches, users, calendar, start_date, ABSENCE_FORECAST_FROM, end_date
    )


def predict_late_payment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict late payment for the last three months' invoices, training on earlier history."""
    invoices, payments = read_tables(spark, data_dir, FACT_INVOICE, FACT_PAYMENT)
    return late_payment.predict_late_payment(
        invoices, payments, PAYMENT_FORECAST_FROM, AS_OF
    )


def attendance_pattern_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group users into five clusters by arrival time, duration and attendance."""
    return cluster_shift_patterns(
        build_daily_attendance(read(spark, data_dir, FACT_PUNCH))
    )
