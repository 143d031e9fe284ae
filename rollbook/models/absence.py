"""Predict user absences on upcoming working days."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_contains,
    array_intersect,
    col,
    explode,
    size,
    weekday,
)

from rollbook.functions.calendar import BusinessCalendar
from rollbook.functions.columns import array_literal
from rollbook.models.logistic import fit_logistic, smoothed_log_odds
from rollbook.operators.attendance import with_missed_days
from rollbook.sources.scratch import materialize


def predict_absence(
    punches: DataFrame,
    users: DataFrame,
    calendar: BusinessCalendar,
    train_from: date,
    from_date: date,
    to_date: date,
) -> DataFrame:
    """Predict ``absence_probability`` for each active user and working day in the date range.

    The model is trained on the working days from ``train_from`` to the day before ``from_date``.
    Punches in the prediction range are only used to derive ``was_absent`` for evaluation.
    """
    train_days = calendar.working_days(train_from, from_date - timedelta(days=1))
    prediction_days = calendar.working_days(from_date, to_date)
    absences = materialize(
        with_missed_days(users, punches, train_days + prediction_days).select(
            "user_id", "joined_on", "missed"
        )
    )
    features = _build_features()
    model = fit_logistic(
        _build_user_days(absences, train_days, train_days), features, col("was_absent")
    )
    return _build_user_days(absences, train_days, prediction_days).select(
        "user_id",
        "work_date",
        model.probability(features).alias("absence_probability"),
        "was_absent",
    )


def _build_user_days(
    absences: DataFrame, train_days: Sequence[date], days: Sequence[date]
) -> DataFrame:
    """Return one row per user and day, with leave-one-out absence counts over ``train_days``."""
    train_days_array = array_literal(train_days, "date")
    is_train_day = array_contains(train_days_array, col("work_date"))
    was_absent = array_contains("missed", col("work_date"))
    return (
        absences.withColumn(
            "past_absences", size(array_intersect("missed", train_days_array))
        )
        .withColumn("work_date", explode(array_literal(days, "date")))
        .withColumns(
            {
                "was_absent": was_absent,
                "other_days": len(train_days) - is_train_day.cast("int"),
                "other_absences": col("past_absences")
                - (is_train_day & was_absent).cast("int"),
            }
        )
    )


def _build_features() -> dict[str, Column]:
    return {
        "habit": smoothed_log_odds(col("other_absences"), col("other_days")),
        "not_joined": col("joined_on") > col("work_date"),
        "monday": weekday("work_date") == 0,
        "friday": weekday("work_date") == 4,
    }
