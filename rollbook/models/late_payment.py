"""Predict which new invoices will not be paid in full by their due date."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, greatest, log10, to_date, when

from rollbook.functions.numbers import zero_if_null
from rollbook.models.logistic import fit_logistic, smoothed_log_odds
from rollbook.operators.joins import lookup_join
from rollbook.sources.scratch import materialize


def predict_late_payment(
    invoices: DataFrame, payments: DataFrame, from_date: date, as_of: date
) -> DataFrame:
    """Predict ``late_probability`` for each positive-amount invoice dated ``from_date`` or later.

    The model is trained on invoices both issued and due before ``from_date``, so later payments
    cannot leak into it. Balance and status are never used. ``was_late`` is the actual outcome, or
    null if the invoice is due on or after ``as_of``.
    """
    labeled_df = materialize(_with_late_label(invoices, payments))
    train_df = labeled_df.filter(greatest("invoice_date", "due_date") < from_date)
    user_history = materialize(
        train_df.groupBy("user_id").agg(
            count("*").alias("past_invoices"), count_if("late").alias("past_late")
        )
    )
    past_invoices = zero_if_null("past_invoices")
    past_late = zero_if_null("past_late")
    # Exclude each invoice's own label from its user's history to avoid target leakage.
    train_features = _build_features(
        past_late - col("late").cast("int"), past_invoices - 1
    )
    model = fit_logistic(
        lookup_join(train_df, user_history, "user_id"), train_features, col("late")
    )

    return lookup_join(
        labeled_df.filter(col("invoice_date") >= from_date), user_history, "user_id"
    ).select(
        "invoice_id",
        model.probability(_build_features(past_late, past_invoices)).alias(
            "late_probability"
        ),
        when(col("due_date") < as_of, col("late")).alias("was_late"),
    )


def _with_late_label(invoices: DataFrame, payments: DataFrame) -> DataFrame:
    billed_df = invoices.filter(col("amount") > 0).select(
        "invoice_id", "user_id", "invoice_date", "due_date", "amount"
    )
    payment_amounts = payments.select("payment_id", "invoice_id", "paid_at", "amount")
    paid_on_time = (
        lookup_join(
            payment_amounts,
            billed_df.select("invoice_id", "due_date"),
            "invoice_id",
            "inner",
        )
        .filter(to_date("paid_at") <= col("due_date"))
        .groupBy("invoice_id")
        .agg(F.sum("amount").alias("paid"))
    )
    is_late = zero_if_null("paid") < col("amount")
    return billed_df.join(paid_on_time, "invoice_id", "left").select(
        *billed_df.columns, is_late.alias("late")
    )


def _build_features(past_late: Column, past_invoices: Column) -> dict[str, Column]:
    return {
        "habit": smoothed_log_odds(past_late, past_invoices),
        "first_invoice": past_invoices == 0,
        "size": log10("amount"),
        "due_at_once": col("due_date") <= col("invoice_date"),
    }
