"""Common aggregation queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_set,
    count,
    count_distinct,
    count_if,
    sort_array,
    to_date,
    trunc,
    when,
)

from rollbook.functions.numbers import sum_money, zero_if_null
from rollbook.operators.attendance import is_in_punch
from rollbook.queries.setting import read, read_tables
from rollbook.reports.finance import is_open
from rollbook.schemas import (
    DIM_STUDENT_SCD2,
    DIM_USER,
    FACT_INVOICE,
    FACT_PAYMENT,
    FACT_PUNCH,
)


def invoice_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the invoice count, total amount invoiced and total outstanding balance."""
    return read(spark, data_dir, FACT_INVOICE).agg(
        count("*").alias("invoices"),
        sum_money("amount").alias("invoiced"),
        sum_money("balance").alias("outstanding"),
    )


INVOICE_TOTALS_SQL = """
SELECT count(*) AS invoices, sum(amount) AS invoiced, sum(balance) AS outstanding FROM fact_invoice
"""


def takings_by_method(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and sum payments by month and payment method."""
    return (
        read(spark, data_dir, FACT_PAYMENT)
        .groupBy(trunc(to_date("paid_at"), "month").alias("paid_month"), "method")
        .agg(count("*").alias("payments"), sum_money("amount").alias("paid"))
    )


TAKINGS_BY_METHOD_SQL = """
SELECT date_trunc('month', paid_at)::DATE AS paid_month, method,
    count(*) AS payments, sum(amount) AS paid
FROM fact_payment GROUP BY ALL
"""


def reader_opening_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first IN and last OUT punch times per card reader and day."""
    return (
        read(spark, data_dir, FACT_PUNCH)
        .groupBy("device_id", to_date("punch_at").alias("day"))
        .agg(
            F.min(when(is_in_punch(), col("punch_at"))).alias("first_in"),
            F.max(when(~is_in_punch(), col("punch_at"))).alias("last_out"),
        )
    )


READER_OPENING_HOURS_SQL = """
SELECT device_id, punch_at::DATE AS day, min(punch_at) FILTER (direction = 'IN') AS first_in,
    max(punch_at) FILTER (direction = 'OUT') AS last_out
FROM fact_punch GROUP BY ALL
"""


def balance_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count open and overpaid invoices per user."""
    by_user = read(spark, data_dir, FACT_INVOICE).groupBy("user_id")
    return by_user.agg(
        count_if(is_open()).alias("open_invoices"),
        count_if(col("balance") < 0).alias("overpaid_invoices"),
    )


BALANCE_COUNTS_SQL = """
SELECT user_id, count(*) FILTER (balance > 0) AS open_invoices,
    count(*) FILTER (balance < 0) AS overpaid_invoices
FROM fact_invoice GROUP BY ALL
"""


def users_per_reader(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exact distinct user count and the punch count per card reader."""
    by_reader = read(spark, data_dir, FACT_PUNCH).groupBy("device_id")
    return by_reader.agg(
        count_distinct("user_id").alias("users"), count("*").alias("punches")
    )


USERS_PER_READER_SQL = """
SELECT device_id, count(DISTINCT user_id) AS users, count(*) AS punches FROM fact_punch GROUP BY ALL
"""


def invoices_paid_in_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return invoices with more than one payment."""
    by_invoice = read(spark, data_dir, FACT_PAYMENT).groupBy("invoice_id")
    return by_invoice.agg(count("*").alias("payments")).filter(col("payments") > 1)


INVOICES_PAID_IN_PARTS_SQL = """
SELECT invoice_id, count(*) AS payments FROM fact_payment GROUP BY ALL HAVING payments > 1
"""


def campus_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the active user, punch and open invoice counts in a single row."""
    users, punches, invoices = read_tables(
        spark, data_dir, DIM_USER, FACT_PUNCH, FACT_INVOICE
    )
    return users.agg(count_if("is_active").alias("active_users")).withColumns(
        {
            "punches": punches.agg(count("*")).scalar(),
            "open_invoices": invoices.agg(count_if(is_open())).scalar(),
        }
    )


CAMPUS_OVERVIEW_SQL = """
SELECT (SELECT count(*) FROM dim_user WHERE is_active) AS active_users,
    (SELECT count(*) FROM fact_punch) AS punches,
    (SELECT count(*) FROM fact_invoice WHERE balance > 0) AS open_invoices
"""


def next_version_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's next version number in the student SCD2 dimension."""
    users, history = read_tables(spark, data_dir, DIM_USER, DIM_STUDENT_SCD2)
    max_versions = history.groupBy("external_ref").agg(
        F.max("version_no").alias("highest")
    )
    user_versions = users.join(max_versions, "external_ref", "left")
    return user_versions.select(
        "user_id", (zero_if_null("highest") + 1).alias("next_version_no")
    )


NEXT_VERSION_NUMBERS_SQL = """
SELECT user_id, (
    SELECT coalesce(max(version_no), 0) + 1 FROM dim_student_scd2 h
    WHERE h.external_ref = u.external_ref) AS next_version_no
FROM dim_user u
"""


def methods_per_invoice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each invoice's distinct payment methods as a sorted, comma-separated string."""
    methods = array_join(sort_array(collect_set("method")), ", ")
    return (
        read(spark, data_dir, FACT_PAYMENT)
        .groupBy("invoice_id")
        .agg(methods.alias("methods"))
    )


METHODS_PER_INVOICE_SQL = """
SELECT invoice_id, string_agg(DISTINCT method, ', ' ORDER BY method) AS methods
FROM fact_payment GROUP BY ALL
"""
