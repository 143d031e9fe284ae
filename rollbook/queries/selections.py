"""Common selection queries: derived columns, filters, sorting and top-N."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_position,
    col,
    concat,
    count,
    datediff,
    desc,
    lit,
    when,
)

from rollbook.functions.dates import in_date_range
from rollbook.functions.numbers import sum_money
from rollbook.operators.changes import DELETE
from rollbook.operators.events import has_direction
from rollbook.operators.ordered import number_rows
from rollbook.plans.billing import CANCELLED, OPEN, OVERDUE, PAID, PARTIAL
from rollbook.queries.fragments import aging_bucket_sql
from rollbook.queries.setting import AS_OF, DAY, MONTH, read
from rollbook.reports.finance import aging_bucket, is_open
from rollbook.schemas import (
    DIM_USER,
    FACT_INVOICE,
    FACT_PAYMENT,
    FACT_PUNCH,
    MONEY,
    PUNCH_RAW,
    USER_CHANGES,
)

RESULT_LIMIT = 10


def collected_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the collected amount and a receipt code for each paid or partially paid invoice."""
    invoices = read(spark, data_dir, FACT_INVOICE).filter(
        col("status").isin(PAID, PARTIAL)
    )
    return invoices.select(
        "invoice_id",
        (col("amount") - col("balance")).cast(MONEY).alias("collected"),
        concat(lit("REF-"), col("invoice_id").cast("string")).alias("receipt_code"),
    )


COLLECTED_AMOUNTS_SQL = """
SELECT invoice_id, (amount - balance)::DECIMAL(18,2) AS collected,
    'REF-' || invoice_id AS receipt_code
FROM fact_invoice WHERE status IN ('paid', 'partial')
"""


def dunning_steps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each invoice's aging bucket and the dunning letter for its status, if any."""
    status = col("status")
    return read(spark, data_dir, FACT_INVOICE).select(
        "invoice_id",
        aging_bucket(datediff(lit(AS_OF), "due_date")).alias("bucket"),
        when(status == PARTIAL, "reminder")
        .when(status == OVERDUE, "warning")
        .alias("letter"),
    )


DUNNING_STEPS_SQL = f"""
SELECT invoice_id, {aging_bucket_sql(f"DATE '{AS_OF}' - due_date")} AS bucket,
    CASE status WHEN 'partial' THEN 'reminder' WHEN 'overdue' THEN 'warning' END AS letter
FROM fact_invoice
"""


def overdue_invoices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return past-due, non-cancelled invoices with a valid outstanding balance and due date."""
    is_owed = (
        is_open() & (col("balance") <= col("amount")) & (col("status") != CANCELLED)
    )
    is_past_due = (col("due_date") < AS_OF) & (col("due_date") >= col("invoice_date"))
    invoices = read(spark, data_dir, FACT_INVOICE).filter(is_owed & is_past_due)
    return invoices.select("invoice_id", "user_id", "due_date", "balance")


OVERDUE_INVOICES_SQL = f"""
SELECT invoice_id, user_id, due_date, balance FROM fact_invoice
WHERE balance > 0 AND balance <= amount AND status <> 'cancelled'
    AND due_date < '{AS_OF}' AND due_date >= invoice_date
"""


def rows_with_direction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return staged rows whose direction normalizes to IN or OUT."""
    return (
        read(spark, data_dir, PUNCH_RAW)
        .filter(has_direction())
        .select("stg_id", "direction")
    )


ROWS_WITH_DIRECTION_SQL = """
SELECT stg_id, direction FROM punch_raw WHERE upper(trim(direction, ' ')) IN ('IN', 'OUT')
"""


def invoices_of_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return invoices dated within the reporting month, including its first and last day."""
    invoices = read(spark, data_dir, FACT_INVOICE).filter(
        col("invoice_date").between(*MONTH)
    )
    return invoices.select("invoice_id", "invoice_date", "amount")


INVOICES_OF_MONTH_SQL = """
SELECT invoice_id, invoice_date, amount FROM fact_invoice
WHERE invoice_date BETWEEN '2026-04-01' AND '2026-04-30'
"""


def punches_of_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return punches on ``DAY``, from midnight (inclusive) to the next midnight (exclusive)."""
    punches = read(spark, data_dir, FACT_PUNCH).filter(
        in_date_range("punch_at", DAY, DAY)
    )
    return punches.select("punch_id", "user_id", "punch_at", "direction")


PUNCHES_OF_DAY_SQL = f"""
SELECT punch_id, user_id, punch_at, direction FROM fact_punch WHERE punch_at::DATE = '{DAY}'
"""


def incomplete_contacts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return users in a program who are missing an email address or a phone number."""
    missing_contact = col("email").isNull() | col("phone").isNull()
    users = read(spark, data_dir, DIM_USER).filter(
        col("program_id").isNotNull() & missing_contact
    )
    return users.select("user_id", "email", "phone")


INCOMPLETE_CONTACTS_SQL = """
SELECT user_id, email, phone FROM dim_user
WHERE program_id IS NOT NULL AND (email IS NULL OR phone IS NULL)
"""


def invoice_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union all invoices and payments, filling missing columns with null."""
    common_columns = ["invoice_id", "created_at", "amount"]
    invoices = read(spark, data_dir, FACT_INVOICE).select(*common_columns, "invoice_no")
    payments = read(spark, data_dir, FACT_PAYMENT).select(*common_columns, "method")
    return invoices.unionByName(payments, allowMissingColumns=True)


INVOICE_EVENTS_SQL = """
SELECT invoice_id, created_at, amount, invoice_no, NULL AS method FROM fact_invoice
UNION ALL SELECT invoice_id, created_at, amount, NULL, method FROM fact_payment
"""


def receipt_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign consecutive receipt numbers to all payments in chronological order."""
    payments = read(spark, data_dir, FACT_PAYMENT).select("payment_id", "paid_at")
    return number_rows(payments, ["paid_at", "payment_id"], "receipt_no")


RECEIPT_NUMBERS_SQL = """
SELECT payment_id, paid_at, row_number() OVER (ORDER BY paid_at, payment_id) AS receipt_no
FROM fact_payment
"""


def readers_by_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count punches per card reader, sorted by count descending."""
    by_reader = read(spark, data_dir, FACT_PUNCH).groupBy("device_id")
    return by_reader.agg(count("*").alias("punches")).orderBy(
        desc("punches"), "device_id"
    )


READERS_BY_TRAFFIC_SQL = """
SELECT device_id, count(*) AS punches FROM fact_punch GROUP BY ALL
ORDER BY punches DESC, device_id
"""


def invoices_by_stage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count invoices per status, sorted in lifecycle order with unknown statuses last."""
    rank = array_position(lit([OPEN, PARTIAL, OVERDUE, PAID, CANCELLED]), col("status"))
    by_status = read(spark, data_dir, FACT_INVOICE).groupBy("status")
    return by_status.agg(count("*").alias("invoices")).orderBy(
        rank == 0, rank, "status"
    )


INVOICES_BY_STAGE_SQL = """
SELECT status, count(*) AS invoices FROM fact_invoice GROUP BY status
ORDER BY list_position(['open', 'partial', 'overdue', 'paid', 'cancelled'], status), status
"""


def top_debtors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten users with the highest outstanding balance."""
    return (
        read(spark, data_dir, FACT_INVOICE)
        .filter(is_open())
        .groupBy("user_id")
        .agg(sum_money("balance").alias("outstanding"))
        .orderBy(desc("outstanding"), "user_id")
        .limit(RESULT_LIMIT)
    )


TOP_DEBTORS_SQL = """
SELECT user_id, sum(balance) AS outstanding FROM fact_invoice WHERE balance > 0 GROUP BY ALL
ORDER BY outstanding DESC, user_id LIMIT 10
"""


def latest_deletions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten latest distinct deletes in the change feed, by arrival order."""
    return (
        read(spark, data_dir, USER_CHANGES)
        .filter(col("op") == DELETE)
        .select("change_id", "changed_at", "changed_by", "user_id")
        .distinct()
        .orderBy(desc("change_id"))
        .limit(RESULT_LIMIT)
    )


LATEST_DELETIONS_SQL = """
SELECT DISTINCT change_id, changed_at, changed_by, user_id FROM user_changes WHERE op = 'D'
ORDER BY change_id DESC LIMIT 10
"""


def punch_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ten arbitrary punches as a preview of the table."""
    return read(spark, data_dir, FACT_PUNCH).drop("row_hash").limit(RESULT_LIMIT)
