"""Reports on the student history: program and section enrollment over time."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    date_add,
    date_sub,
    greatest,
    lead,
    least,
    lit,
    size,
    stack,
    when,
    year,
)

from rollbook.functions.columns import array_literal
from rollbook.functions.dates import date_range
from rollbook.functions.numbers import sum_money, percent
from rollbook.operators.joins import lookup_join
from rollbook.operators.ordered import lag_value, row_number, with_window_columns
from rollbook.operators.timelines import join_point_in_time, get_valid_periods
from rollbook.reports.finance import is_open
from rollbook.reports.programs import with_program
from rollbook.schemas import STUDENTS
from rollbook.sources.scratch import materialize


def is_student() -> Column:
    """Return whether a user's role is exactly ``student``."""
    return col("role") == "student"


def _filter_overlapping_versions(
    history: DataFrame, start: date, end: date
) -> DataFrame:
    return history.filter(
        (col("effective_from") <= end) & (col("effective_to") >= start)
    )


def invoices_by_version(
    invoices: DataFrame, users: DataFrame, history: DataFrame
) -> DataFrame:
    """Join each invoice to the student version valid on its date, with nulls if there is none."""
    invoices_with_ref = lookup_join(
        invoices.select("invoice_id", "invoice_date", "amount", "user_id"),
        users.select("user_id", "external_ref"),
        "user_id",
    )
    attributes = ["student_sk", "program_code", "section"]
    facts = materialize(invoices_with_ref.drop("user_id"))
    return join_point_in_time(facts, history, STUDENTS, "invoice_date", attributes)


def absenteeism_by_section(
    absentees: DataFrame, history: DataFrame, days: Sequence[date]
) -> DataFrame:
    """Aggregate absenteeism by each student's program and section as of each of ``days``.

    Days are counted within each validity period to avoid exploding to one row per student and day.
    """
    start = min(days, default=date.max)
    end = max(days, default=date.min)
    periods = get_valid_periods(
        _filter_overlapping_versions(history, start, end),
        STUDENTS,
        ["program_code", "section"],
    )

    def count_days_in_period(dates: Column) -> Column:
        bounds = col("effective_from"), col("effective_to")
        return size(F.filter(dates, lambda day: day.between(*bounds)))

    return (
        _filter_overlapping_versions(periods, start, end)
        .join(absentees.select("external_ref", "user_id", "missed"), "external_ref")
        .withColumn("expected", count_days_in_period(array_literal(days, "date")))
        .filter(col("expected") > 0)
        .groupBy("program_code", coalesce("section", lit("")).alias("section"))
        .agg(
            count_distinct("user_id").alias("students"),
            F.sum("expected").alias("expected_days"),
            F.sum(count_days_in_period(col("missed"))).alias("absences"),
        )
        .withColumn("absenteeism_pct", percent("absences", "expected_days"))
    )


def daily_enrollment(history: DataFrame, from_date: date, to_date: date) -> DataFrame:
    """Return the daily headcount of each program, omitting days with no students.

    Each period contributes +1 on its first day and -1 the day after its last. The running sum uses
    only the net deltas, at most one per program and day, and is then exploded into daily rows.
    """
    periods = get_valid_periods(
        _filter_overlapping_versions(history, from_date, to_date),
        STUDENTS,
        ["program_code"],
    )
    entry_date = greatest("effective_from", lit(from_date))
    exit_date = date_add(least("effective_to", lit(to_date)), 1)
    deltas = stack(lit(2), entry_date, lit(1), exit_date, lit(-1)).alias("day", "step")
    program_window = Window.partitionBy("program_code").orderBy("day")
    return (
        _filter_overlapping_versions(periods, from_date, to_date)
        .select("program_code", deltas)
        .groupBy("program_code", "day")
        .agg(F.sum("step").alias("step"))
        .withColumn("students", F.sum("step").over(program_window))
        .withColumn("until", date_sub(lead("day").over(program_window), 1))
        .filter(col("students") > 0)
        .select(
            date_range("day", "until").alias("full_date"), "program_code", "students"
        )
    )


def program_transfers(history: DataFrame) -> DataFrame:
    """Count program transfers per year by comparing each student's versions in date order."""
    versions = with_window_columns(
        history.filter(col("effective_to") >= col("effective_from")),
        ["external_ref"],
        ["effective_from", "student_sk"],
        from_program=lag_value("program_code"),
    )
    return (
        versions.filter(col("from_program") != col("program_code"))
        .groupBy(
            year("effective_from").alias("transfer_year"),
            "from_program",
            col("program_code").alias("to_program"),
        )
        .agg(
            count("*").alias("transfers"),
            count_distinct("external_ref").alias("students"),
        )
    )


def history_drift(
    users: DataFrame, programs: DataFrame, history: DataFrame
) -> DataFrame:
    """Find mismatches between students in the user table and their current history versions."""
    registered = with_program(users.filter(is_student()), programs).selectExpr(
        "external_ref", "full_name AS user_name", "program_code AS user_program"
    )
    current = history.filter("is_current").selectExpr(
        "external_ref", "full_name AS history_name", "program_code AS history_program"
    )
    name_mismatch = col("user_name") != col("history_name")
    program_mismatch = ~col("user_program").eqNullSafe(col("history_program"))
    finding = (
        when(col("history_name").isNull(), "no_current_version")
        .when(col("user_name").isNull(), "no_student")
        .when(name_mismatch & program_mismatch, "name_and_program")
        .when(name_mismatch, "name")
        .when(program_mismatch, "program")
    )
    compared_columns = ["user_name", "history_name", "user_program", "history_program"]
    return (
        registered.join(current, "external_ref", "full")
        .select("external_ref", finding.alias("finding"), *compared_columns)
        .dropna(subset="finding")
    )


def students_at_risk(
    absentees: DataFrame,
    programs: DataFrame,
    invoices: DataFrame,
    min_absences: int,
    as_of: date,
) -> DataFrame:
    """Rank students with overdue fees and at least ``min_absences`` absences in each program."""
    overdue = (
        invoices.filter(is_open() & (col("due_date") < as_of))
        .groupBy("user_id")
        .agg(sum_money("balance").alias("overdue"))
    )
    frequent_absentees = absentees.filter(
        is_student() & (size("missed") >= min_absences)
    )
    at_risk = with_program(
        frequent_absentees.join(overdue, "user_id"), programs
    ).select(
        "user_id",
        "program_code",
        size("missed").cast("bigint").alias("absences"),
        "overdue",
    )
    order = [-col("absences"), -col("overdue"), "user_id"]
    return with_window_columns(
        materialize(at_risk), ["program_code"], order, program_rank=row_number()
    )
