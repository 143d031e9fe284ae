"""Common joins between the campus tables, written to tolerate skewed join keys."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, to_date

from rollbook.functions.numbers import sum_money
from rollbook.functions.text import row_hash
from rollbook.operators.attendance import expected_days
from rollbook.operators.changes import DELETE
from rollbook.operators.events import resolve_cards
from rollbook.operators.joins import asof_join, lookup_join
from rollbook.operators.timelines import join_point_in_time
from rollbook.operators.updates import filter_new_rows
from rollbook.queries.fragments import MONTH_WORKING_DAYS
from rollbook.queries.setting import MONTH, read, read_tables, working_days
from rollbook.reports.programs import with_program, with_user_program
from rollbook.schemas import (
    DIM_PROGRAM,
    DIM_STUDENT_SCD2,
    DIM_USER,
    FACT_INVOICE,
    FACT_PAYMENT,
    FACT_PUNCH,
    HOLIDAY,
    PUNCH_RAW,
    STUDENTS,
    USER_CHANGES,
)


def card_holders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the user ID for each staged row with a registered card."""
    staged, users = read_tables(spark, data_dir, PUNCH_RAW, DIM_USER)
    resolved = resolve_cards(
        staged.select("stg_id", "user_external_ref"), users, "inner"
    )
    return resolved.select("stg_id", "user_id")


CARD_HOLDERS_SQL = """
SELECT stg_id, user_id FROM punch_raw JOIN dim_user ON external_ref = user_external_ref
"""


def invoice_programs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each invoice to its user's program, dropping unmatched invoices."""
    invoices, users, programs = read_tables(
        spark, data_dir, FACT_INVOICE, DIM_USER, DIM_PROGRAM
    )
    joined = with_user_program(
        invoices.select("invoice_id", "user_id", "amount"), users, programs
    )
    return joined.dropna(subset="program_code").select(
        "invoice_id", "program_code", "amount"
    )


INVOICE_PROGRAMS_SQL = """
SELECT invoice_id, program_code, amount
FROM fact_invoice JOIN dim_user USING (user_id) JOIN dim_program USING (program_id)
"""


def user_programs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join users to their programs."""
    users = with_program(
        *read_tables(spark, data_dir, DIM_USER, DIM_PROGRAM), "program_name"
    )
    return users.select("user_id", "program_code", "program_name")


USER_PROGRAMS_SQL = """
SELECT user_id, program_code, program_name FROM dim_user LEFT JOIN dim_program USING (program_id)
"""


def month_invoices_per_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the month's invoices per user, including users with no invoices."""
    users, invoices = read_tables(spark, data_dir, DIM_USER, FACT_INVOICE)
    month_invoices = invoices.filter(col("invoice_date").between(*MONTH))
    counts = month_invoices.groupBy("user_id").agg(count("*").alias("invoices"))
    return (
        users.select("user_id").join(counts, "user_id", "left").fillna({"invoices": 0})
    )


MONTH_INVOICES_PER_USER_SQL = """
SELECT u.user_id, count(invoice_id) AS invoices
FROM dim_user u LEFT JOIN fact_invoice i
    ON i.user_id = u.user_id AND invoice_date BETWEEN '2026-04-01' AND '2026-04-30'
GROUP BY ALL
"""


def payments_per_invoice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each invoice's total paid and latest payment time, both null if it has no payments."""
    invoices, payments = read_tables(spark, data_dir, FACT_INVOICE, FACT_PAYMENT)
    payment_totals = payments.groupBy("invoice_id").agg(
        sum_money("amount").alias("paid"), F.max("paid_at").alias("last_paid_at")
    )
    return invoices.select("invoice_id", "amount").join(
        payment_totals, "invoice_id", "left"
    )


PAYMENTS_PER_INVOICE_SQL = """
SELECT invoice_id, i.amount, sum(p.amount) AS paid, max(paid_at) AS last_paid_at
FROM fact_invoice i LEFT JOIN fact_payment p USING (invoice_id) GROUP BY ALL
"""


def invoices_without_payment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return invoices with no matching payment."""
    invoices, payments = read_tables(spark, data_dir, FACT_INVOICE, FACT_PAYMENT)
    unpaid = filter_new_rows(
        invoices, payments.select("invoice_id").distinct(), ["invoice_id"]
    )
    return unpaid.select("invoice_id", "user_id", "amount")


INVOICES_WITHOUT_PAYMENT_SQL = """
SELECT invoice_id, user_id, amount FROM fact_invoice ANTI JOIN fact_payment USING (invoice_id)
"""


def traffic_outside_holidays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count punches per day, excluding holidays."""
    punches, holidays = read_tables(spark, data_dir, FACT_PUNCH, HOLIDAY)
    daily_counts = punches.groupBy(to_date("punch_at").alias("day")).agg(
        count("*").alias("punches")
    )
    return daily_counts.join(holidays, col("day") == col("holiday_date"), "left_anti")


TRAFFIC_OUTSIDE_HOLIDAYS_SQL = """
SELECT punch_at::DATE AS day, count(*) AS punches
FROM fact_punch LEFT JOIN holiday ON holiday_date = punch_at::DATE
WHERE holiday_date IS NULL GROUP BY ALL
"""


def superseded_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return student versions superseded by a later version.

    Comparing against each student's latest start date avoids a pairwise self-join.
    """
    history = read(spark, data_dir, DIM_STUDENT_SCD2)
    versions = history.select("student_sk", "external_ref", "effective_from")
    latest_starts = versions.groupBy("external_ref").agg(
        F.max("effective_from").alias("last_start")
    )
    joined = lookup_join(versions, latest_starts, "external_ref", "inner")
    return joined.filter(col("effective_from") < col("last_start")).select(
        *versions.columns
    )


SUPERSEDED_VERSIONS_SQL = """
SELECT student_sk, external_ref, effective_from FROM dim_student_scd2 v
WHERE EXISTS (
    SELECT 1 FROM dim_student_scd2 w
    WHERE w.external_ref = v.external_ref AND w.effective_from > v.effective_from)
"""


def contact_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return change feed upserts whose name or contact details differ from the stored user.

    Changes older than the stored row are ignored.
    """
    change_feed, users = read_tables(spark, data_dir, USER_CHANGES, DIM_USER)
    contact_hash = row_hash("full_name", "email", "phone")
    upserts = change_feed.filter(col("op") != DELETE).select(
        "change_id", "user_id", "changed_at", contact_hash.alias("new_hash")
    )
    existing_users = users.select(
        "user_id", "updated_at", contact_hash.alias("old_hash")
    )
    return (
        lookup_join(upserts, existing_users, "user_id", "inner")
        .filter("new_hash <> old_hash AND changed_at >= updated_at")
        .select("change_id", "user_id")
    )


CONTACT_CHANGES_SQL = """
SELECT change_id, user_id FROM user_changes c JOIN dim_user u USING (user_id)
WHERE op <> 'D' AND changed_at >= updated_at
    AND concat(c.full_name, '|', c.email, '|', c.phone)
        <> concat(u.full_name, '|', u.email, '|', u.phone)
"""


def first_change_after_joining(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's earliest student version start date strictly after `joined_on`."""
    users, history = read_tables(spark, data_dir, DIM_USER, DIM_STUDENT_SCD2)
    matched = asof_join(
        users.select("user_id", "external_ref", "joined_on"),
        history.select("external_ref", "effective_from", "student_sk"),
        ["external_ref"],
        "joined_on",
        "effective_from",
        direction="forward",
        allow_equal=False,
    )
    return matched.select(
        "user_id", "joined_on", col("match.effective_from").alias("next_start")
    )


FIRST_CHANGE_AFTER_JOINING_SQL = """
SELECT user_id, joined_on, (
    SELECT min(effective_from) FROM dim_student_scd2 h
    WHERE h.external_ref = u.external_ref AND effective_from > joined_on) AS next_start
FROM dim_user u
"""


def staged_rows_by_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each staged punch to the student version in effect on the punch date."""
    staged, history = read_tables(spark, data_dir, PUNCH_RAW, DIM_STUDENT_SCD2)
    join_key = col("user_external_ref").alias("external_ref")
    facts = staged.select("stg_id", join_key, to_date("punch_at").alias("day"))
    joined = join_point_in_time(
        facts, history, STUDENTS, "day", ["student_sk", "program_code"]
    )
    return joined.select("stg_id", "student_sk", "program_code")


STAGED_ROWS_BY_VERSION_SQL = """
SELECT stg_id, student_sk, program_code
FROM punch_raw LEFT JOIN dim_student_scd2
    ON external_ref = user_external_ref AND punch_at::DATE BETWEEN effective_from AND effective_to
QUALIFY row_number() OVER (PARTITION BY stg_id ORDER BY effective_from DESC, student_sk DESC) = 1
"""


def expected_user_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross join active users with the month's working days."""
    return expected_days(read(spark, data_dir, DIM_USER), working_days(spark, data_dir))


EXPECTED_USER_DAYS_SQL = f"""
WITH {MONTH_WORKING_DAYS}
SELECT user_id, day AS attendance_date FROM dim_user, days WHERE is_active
"""
