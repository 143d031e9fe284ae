"""Receivables reports: collections, aging, account ledgers and payment reconciliation.

Invoices and payments are pre-aggregated per user or invoice before joining, so a sponsor account
or an invoice with very many payments does not skew the join.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    coalesce,
    col,
    count,
    count_if,
    current_date,
    date_add,
    datediff,
    desc,
    get,
    lit,
    posexplode,
    struct,
    trunc,
    when,
)

from rollbook.functions.calendar import BusinessCalendar
from rollbook.functions.dates import seconds_between
from rollbook.functions.numbers import sum_money, zero_if_null, percent
from rollbook.operators.joins import lookup_join
from rollbook.operators.ordered import (
    lag_value,
    row_number,
    running_sum,
    with_window_columns,
)
from rollbook.reports.programs import with_program
from rollbook.schemas import MONEY_TOTAL
from rollbook.sources.scratch import materialize

# Ordered aging buckets with their maximum days past due. The first includes invoices not yet due.
AGING_BUCKETS = {"0-30": 30, "31-60": 60, "61-90": 90, "90+": None}


def aging_bucket(days_past_due: Column) -> Column:
    """Return the aging bucket label for a number of days past due."""
    bucket_cases = [
        lit(label) if max_days is None else when(days_past_due <= max_days, label)
        for label, max_days in AGING_BUCKETS.items()
    ]
    return coalesce(*bucket_cases)


def is_open() -> Column:
    """Return whether an invoice has an outstanding balance, regardless of its status."""
    return col("balance") > 0


def _collected_amount() -> Column:
    return col("amount") - col("balance")


def collection_rate(invoices: DataFrame, from_date: date, to_date: date) -> DataFrame:
    """Return one row with the totals and collection rate for invoices in the date range.

    Cancelled invoices are included. If there are no invoices, the totals and the rate are null.
    """
    invoiced = sum_money("amount")
    collected = sum_money(_collected_amount())
    return invoices.filter(col("invoice_date").between(from_date, to_date)).agg(
        lit(from_date).alias("from_date"),
        lit(to_date).alias("to_date"),
        invoiced.alias("invoiced"),
        collected.alias("collected"),
        sum_money("balance").alias("outstanding_balance"),
        percent(collected, invoiced).alias("collection_pct"),
    )


def aging_buckets(invoices: DataFrame, as_of: date) -> DataFrame:
    """Aggregate open invoices by aging bucket, ordered from least to most overdue."""
    return (
        invoices.filter(is_open())
        .groupBy(aging_bucket(datediff(lit(as_of), "due_date")).alias("bucket"))
        .agg(
            count("*").alias("invoice_count"), sum_money("balance").alias("outstanding")
        )
        .orderBy(array_position(lit(list(AGING_BUCKETS)), col("bucket")))
    )


def top_outstanding(
    invoices: DataFrame, users: DataFrame, programs: DataFrame, top_n: int = 10
) -> DataFrame:
    """Return the top programs by outstanding balance. Overpayments are not netted against it."""
    per_program = (
        invoices.filter(is_open())
        .groupBy("user_id")
        .agg(F.sum("balance").alias("owed"))
        .join(users, "user_id")
        .groupBy("program_id")
        .agg(sum_money("owed").alias("outstanding"))
    )
    return (
        with_program(per_program, programs, "program_name", how="inner")
        .select("program_code", "program_name", "outstanding")
        .orderBy(desc("outstanding"), "program_code")
        .limit(top_n)
    )


def collection_by_program(
    invoices: DataFrame,
    payments: DataFrame,
    users: DataFrame,
    programs: DataFrame,
    as_of: date,
) -> DataFrame:
    """Return the payment count, collection totals and aged balances for each program.

    Invoices without a program are grouped under a null ``program_code``.
    """
    bucket = aging_bucket(datediff(lit(as_of), "due_date"))
    bucket_columns = ("owed_0_30", "owed_31_60", "owed_61_90", "owed_over_90")
    aged_balances = {
        name: when(is_open() & (bucket == label), col("balance")).otherwise(0)
        for name, label in zip(bucket_columns, AGING_BUCKETS, strict=True)
    }
    amounts = {
        "invoiced": col("amount"),
        "collected": _collected_amount(),
        **aged_balances,
    }
    per_user = (
        invoices.join(payments.groupBy("invoice_id").count(), "invoice_id", "left")
        .groupBy("user_id")
        .agg(
            F.sum("count").alias("payments"),
            *(F.sum(amounts[n]).alias(n) for n in amounts),
        )
    )
    totals = (sum_money(name).alias(name) for name in amounts)
    rate = percent("collected", "invoiced").alias("collection_pct")
    return (
        with_program(per_user.join(users, "user_id", "left"), programs)
        .groupBy("program_code")
        .agg(zero_if_null(F.sum("payments")).alias("payment_count"), *totals)
        .select(
            "program_code",
            "payment_count",
            "invoiced",
            "collected",
            rate,
            *aged_balances,
        )
    )


def finance_summary(
    invoices: DataFrame,
    users: DataFrame,
    programs: DataFrame,
    as_of: date | None = None,
) -> DataFrame:
    """Return one row per user with invoice totals and the age of the oldest open invoice.

    A user without invoices has null totals and age 0. Ages are relative to ``as_of``, which
    defaults to the current date at query execution.
    """
    totals = invoices.groupBy("user_id").agg(
        sum_money("amount").alias("invoiced"),
        sum_money(_collected_amount()).alias("collected"),
        sum_money("balance").alias("outstanding"),
        count_if(is_open()).alias("open_invoice_count"),
        F.min(when(is_open(), col("due_date"))).alias("oldest_open_due_date"),
    )
    today = lit(as_of) if as_of else current_date()
    return (
        with_program(users, programs, "program_name")
        .select(
            "user_id",
            "external_ref",
            "full_name",
            "role",
            "program_code",
            "program_name",
        )
        .join(totals, "user_id", "left")
        .withColumn(
            "oldest_open_age_days",
            zero_if_null(datediff(today, "oldest_open_due_date")),
        )
    )


def aging_history(
    invoices: DataFrame, payments: DataFrame, days: Sequence[date]
) -> DataFrame:
    """Rebuild an end-of-day aging snapshot from payments for each of ``days`` (``as_of``)."""
    paid_to_date = [
        F.sum(when(F.to_date("paid_at") <= day, col("amount"))) for day in days
    ]
    payment_totals = payments.groupBy("invoice_id").agg(
        array(*paid_to_date).alias("paid")
    )
    return (
        invoices.join(payment_totals, "invoice_id", "left")
        .select("*", posexplode(lit(list(days))).alias("place", "as_of"))
        .withColumn("open_amount", col("amount") - zero_if_null(get("paid", "place")))
        .filter((col("invoice_date") <= col("as_of")) & (col("open_amount") > 0))
        .groupBy("as_of", aging_bucket(datediff("as_of", "due_date")).alias("bucket"))
        .agg(
            count("*").alias("invoice_count"),
            sum_money("open_amount").alias("outstanding"),
        )
    )


def collection_by_cohort(
    invoices: DataFrame,
    payments: DataFrame,
    users: DataFrame,
    programs: DataFrame,
    horizons: Sequence[int] = (30, 60, 90),
) -> DataFrame:
    """Sum payments within each horizon (days since invoicing) by invoice month and program."""
    invoice_lookup = invoices.select("invoice_id", "user_id", "invoice_date")
    receipts = lookup_join(
        payments.select("payment_id", "invoice_id", "paid_at", "amount"),
        invoice_lookup,
        "invoice_id",
        "inner",
    )
    entries = invoices.select(
        *invoice_lookup.columns, col("amount").alias("charge")
    ).unionByName(receipts, allowMissingColumns=True)
    days_to_pay = datediff("paid_at", "invoice_date")
    amounts = {
        "invoiced": col("charge"),
        **{
            f"paid_{days}": when(days_to_pay <= days, col("amount"))
            for days in horizons
        },
    }
    month = trunc("invoice_date", "month").alias("invoice_month")
    per_user = entries.groupBy("user_id", month).agg(
        count("charge").alias("invoice_count"),
        *[F.sum(amount).alias(name) for name, amount in amounts.items()],
    )
    return (
        with_program(per_user.join(users, "user_id", "left"), programs)
        .groupBy("invoice_month", "program_code")
        .agg(
            F.sum("invoice_count").alias("invoice_count"),
            *[sum_money(zero_if_null(name)).alias(name) for name in amounts],
        )
    )


def account_ledger(invoices: DataFrame, payments: DataFrame) -> DataFrame:
    """Build a ledger of each user's invoices and payments with a running balance.

    Invoices are timestamped at the start of their date and sort before payments on a tie.
    """
    charges = invoices.select(
        lit("invoice").alias("entry_type"),
        col("invoice_id").alias("entry_id"),
        "user_id",
        col("invoice_date").cast("timestamp_ntz").alias("entry_at"),
        "amount",
    )
    invoice_users = invoices.select("invoice_id", "user_id")
    payment_details = payments.select(
        "payment_id", "invoice_id", "paid_at", "amount", "method"
    )
    receipts = lookup_join(
        payment_details, invoice_users, "invoice_id", "inner"
    ).select(
        lit("payment").alias("entry_type"),
        col("payment_id").alias("entry_id"),
        "user_id",
        col("paid_at").alias("entry_at"),
        (-col("amount")).alias("amount"),
        "method",
    )
    entries = charges.unionByName(materialize(receipts), allowMissingColumns=True)
    order = ["entry_at", "entry_type", "entry_id"]
    ledger = with_window_columns(
        entries, ["user_id"], order, running_balance=running_sum("amount")
    )
    return ledger.withColumn(
        "running_balance", col("running_balance").cast(MONEY_TOTAL)
    )


def reconcile_payments(invoices: DataFrame, payments: DataFrame) -> DataFrame:
    """Find invoices whose balance does not match their posted payments, and orphaned payments.

    A payment is posted if it was recorded at or before its invoice's last update.
    """
    receipts = lookup_join(
        payments.select("payment_id", "invoice_id", "amount", "created_at"),
        invoices.select("invoice_id", "updated_at"),
        "invoice_id",
    ).filter(col("updated_at").isNull() | (col("created_at") <= col("updated_at")))
    entries = invoices.select(
        "invoice_id", _collected_amount().alias("credited")
    ).unionByName(receipts.select("invoice_id", "amount"), allowMissingColumns=True)
    collected = zero_if_null(F.sum("credited"))
    paid = zero_if_null(F.sum("amount"))
    finding = (
        when(count("credited") == 0, "no_invoice")
        .when(paid > collected, "not_credited")
        .when(paid < collected, "not_paid")
    )
    totals = {"collected": collected, "paid": paid, "difference": paid - collected}
    return (
        entries.groupBy("invoice_id")
        .agg(
            *[value.cast(MONEY_TOTAL).alias(name) for name, value in totals.items()],
            finding.alias("finding"),
        )
        .dropna(subset="finding")
    )


def settlements(
    invoices: DataFrame, payments: DataFrame, calendar: BusinessCalendar
) -> DataFrame:
    """Return when each positive invoice was first paid in full, and how many business days late."""
    # An invoice row has a null paid_at, so it sorts before its payments and no join is needed.
    charges = invoices.filter(col("amount") > 0).select(
        "invoice_id", "due_date", (-col("amount")).alias("amount")
    )
    entries = charges.unionByName(
        payments.select("invoice_id", "paid_at", "payment_id", "amount"),
        allowMissingColumns=True,
    )
    order = ["paid_at", "payment_id"]
    is_settled = col("net") >= 0
    days_late = calendar.business_days_between(
        date_add("due_date", 1), F.to_date("settled_at")
    )
    return (
        with_window_columns(
            entries,
            ["invoice_id"],
            order,
            net=running_sum("amount"),
            place=row_number(),
        )
        .groupBy("invoice_id")
        .agg(
            F.min("due_date").alias("due_date"),
            F.min(when(is_settled, col("paid_at"))).alias("settled_at"),
            F.min(when(is_settled, col("place") - 1)).alias("payments_needed"),
        )
        .dropna(subset="due_date")
        .withColumn("days_late", when(col("settled_at").isNotNull(), days_late))
        .drop("due_date")
    )


def duplicate_payments(payments: DataFrame, within_seconds: int = 600) -> DataFrame:
    """Find likely duplicate payments.

    A duplicate is made at most ``within_seconds`` after a payment with the same invoice, amount,
    method and reference number.
    """
    with_previous = with_window_columns(
        payments,
        ["invoice_id", "amount", "method", "reference_no"],
        ["paid_at", "payment_id"],
        earlier=lag_value(struct("payment_id", "paid_at")),
    )
    gap = seconds_between("earlier.paid_at", "paid_at")
    return with_previous.filter(gap <= within_seconds).select(
        "payment_id",
        col("earlier.payment_id").alias("previous_payment_id"),
        "invoice_id",
        "amount",
        gap.alias("seconds_apart"),
    )
