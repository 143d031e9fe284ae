"""Billing jobs and accounts receivable reports."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from rollbook.functions.dates import month_ends
from rollbook.plans import billing, payments
from rollbook.plans.nightly import run_billing
from rollbook.plans.views import FINANCE_VIEW
from rollbook.queries.fragments import (
    CALENDAR_WORKING_DAYS,
    aging_bucket_sql,
    percent_sql,
)
from rollbook.queries.setting import (
    AS_OF,
    BILLING_RUN_AT,
    MONTH,
    PAYMENT_BATCH_ID,
    TERM,
    load_business_calendar,
    read,
    read_tables,
    create_scratch_warehouse,
)
from rollbook.reports import finance
from rollbook.schemas import DIM_PROGRAM, DIM_USER, FACT_INVOICE, FACT_PAYMENT


def kpi_collection_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the collection rate for the month's invoices."""
    return finance.collection_rate(read(spark, data_dir, FACT_INVOICE), *MONTH)


KPI_COLLECTION_RATE_SQL = f"""
SELECT DATE '2026-04-01' AS from_date, DATE '2026-04-30' AS to_date, sum(amount) AS invoiced,
    sum(amount - balance) AS collected, sum(balance) AS outstanding_balance,
    {percent_sql("collected", "invoiced")} AS collection_pct
FROM fact_invoice WHERE invoice_date BETWEEN '2026-04-01' AND '2026-04-30'
"""


def kpi_aging_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate open receivables into aging buckets by days past due."""
    return finance.aging_buckets(read(spark, data_dir, FACT_INVOICE), AS_OF)


KPI_AGING_BUCKETS_SQL = f"""
SELECT {aging_bucket_sql(f"DATE '{AS_OF}' - due_date")} AS bucket,
    count(*) AS invoice_count, sum(balance) AS outstanding
FROM fact_invoice WHERE balance > 0 GROUP BY ALL
ORDER BY bucket
"""


def kpi_top_outstanding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten programs by outstanding balance."""
    return finance.top_outstanding(
        *read_tables(spark, data_dir, FACT_INVOICE, DIM_USER, DIM_PROGRAM)
    )


KPI_TOP_OUTSTANDING_SQL = """
SELECT program_code, program_name, sum(balance) AS outstanding
FROM fact_invoice JOIN dim_user USING (user_id) JOIN dim_program USING (program_id)
WHERE balance > 0 GROUP BY program_id, program_code, program_name
ORDER BY outstanding DESC, program_code LIMIT 10
"""


def view_finance_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the per-user finance summary as a temp view and return its contents."""
    invoices, users, programs = read_tables(
        spark, data_dir, FACT_INVOICE, DIM_USER, DIM_PROGRAM
    )
    finance.finance_summary(invoices, users, programs, AS_OF).createOrReplaceTempView(
        FINANCE_VIEW
    )
    return spark.table(FINANCE_VIEW)


VIEW_FINANCE_SUMMARY_SQL = f"""
SELECT user_id, external_ref, full_name, role, program_code, program_name,
    sum(amount) AS invoiced, sum(amount - balance) AS collected, sum(balance) AS outstanding,
    sum((balance > 0)::INT)::BIGINT AS open_invoice_count,
    min(due_date) FILTER (balance > 0) AS oldest_open_due_date,
    coalesce(DATE '{AS_OF}' - min(due_date) FILTER (balance > 0), 0)::INT AS oldest_open_age_days
FROM dim_user LEFT JOIN dim_program USING (program_id) LEFT JOIN fact_invoice USING (user_id)
GROUP BY ALL
"""


def issue_term_invoices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bill every student for the term and read back the new invoices."""
    warehouse = create_scratch_warehouse(spark, data_dir)
    invoice_load = billing.issue_term_invoices(warehouse, TERM)
    return warehouse.read_load(invoice_load).drop(*FACT_INVOICE.stamps)


ISSUE_TERM_INVOICES_SQL = """
WITH students AS (
    SELECT user_id, program_type, row_number() OVER (ORDER BY user_id) AS n
    FROM dim_user LEFT JOIN dim_program USING (program_id) WHERE role = 'student')
SELECT (SELECT coalesce(max(invoice_id), 0) FROM fact_invoice) + n AS invoice_id, user_id,
    printf('INV-2026-%05d', n) AS invoice_no,
    DATE '2026-04-01' AS invoice_date, DATE '2026-04-30' AS due_date,
    (CASE program_type WHEN 'UG' THEN 2500 WHEN 'PG' THEN 3200 WHEN 'Diploma' THEN 1800
        ELSE 2000 END)::DECIMAL(18,2) AS amount,
    amount AS balance, 'open' AS status
FROM students
"""


def imported_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import one payment batch and read back the inserted rows."""
    warehouse = create_scratch_warehouse(spark, data_dir)
    is_new = col("payment_id") > warehouse.last_id(FACT_PAYMENT)
    payments.import_payment_batch(warehouse, PAYMENT_BATCH_ID)
    return warehouse.read(FACT_PAYMENT).filter(is_new).drop("created_at")


def _new_payments_sql(batch_predicate: str) -> str:
    return f"""
SELECT invoice_id, paid_at, amount, lower(trim(r.method, ' ')) AS method, reference_no
FROM payment_raw r
JOIN (SELECT invoice_no, min(invoice_id) AS invoice_id FROM fact_invoice GROUP BY 1)
    USING (invoice_no)
ANTI JOIN (FROM import_log WHERE operation = 'IMPORT_FEES' AND status = 'COMPLETED')
    USING (batch_id)
WHERE {batch_predicate} AND amount > 0 AND lower(trim(r.method, ' ')) IN {payments.METHODS}
EXCEPT SELECT invoice_id, paid_at, amount, lower(trim(method, ' ')), reference_no FROM fact_payment
"""


IMPORTED_PAYMENTS_SQL = _new_payments_sql(f"batch_id = '{PAYMENT_BATCH_ID}'")


def billing_nightly_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import and post all payment batches, then report collections and aging by program."""
    return run_billing(
        spark, create_scratch_warehouse(spark, data_dir).root, BILLING_RUN_AT
    )


BILLING_NIGHTLY_RUN_SQL = f"""
WITH paid AS (
    SELECT invoice_id, amount AS paid, created_at AS recorded_at FROM fact_payment
    UNION ALL SELECT invoice_id, amount, TIMESTAMP '{BILLING_RUN_AT}'
    FROM ({_new_payments_sql("true")})),
posted AS (
    SELECT invoice_id, user_id, amount, DATE '{BILLING_RUN_AT.date()}' - due_date AS age,
        count(paid) AS n, balance - coalesce(sum(paid) FILTER (recorded_at > updated_at), 0) AS rest
    FROM fact_invoice LEFT JOIN paid USING (invoice_id)
    GROUP BY invoice_id, user_id, amount, due_date, balance)
SELECT program_code, sum(n)::BIGINT AS payment_count, sum(amount) AS invoiced,
    sum(amount - rest) AS collected, {percent_sql("collected", "invoiced")} AS collection_pct,
    sum(if(rest > 0 AND age <= 30, rest, 0)) AS owed_0_30,
    sum(if(rest > 0 AND age BETWEEN 31 AND 60, rest, 0)) AS owed_31_60,
    sum(if(rest > 0 AND age BETWEEN 61 AND 90, rest, 0)) AS owed_61_90,
    sum(if(rest > 0 AND age > 90, rest, 0)) AS owed_over_90
FROM posted LEFT JOIN dim_user USING (user_id) LEFT JOIN dim_program USING (program_id)
GROUP BY program_code
"""


def post_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Post new payments and read back every invoice with its count of newly posted payments."""
    warehouse = create_scratch_warehouse(spark, data_dir)
    posting_result = billing.post_payments(warehouse)
    return (
        warehouse.read(FACT_INVOICE)
        .join(posting_result.per_invoice, "invoice_id", "left")
        .select(
            "invoice_id", "amount", "balance", "status", "updated_at", "payments_posted"
        )
        .fillna({"payments_posted": 0})
    )


POST_PAYMENTS_SQL = """
WITH posted AS (
    SELECT i.invoice_id, i.amount, status, count(payment_id) AS n,
        (balance - coalesce(sum(p.amount), 0))::DECIMAL(18,2) AS rest,
        coalesce(max(p.created_at), updated_at) AS stamp
    FROM fact_invoice i
    LEFT JOIN fact_payment p ON p.invoice_id = i.invoice_id AND p.created_at > updated_at
    GROUP BY i.invoice_id, i.amount, status, balance, updated_at)
SELECT invoice_id, amount, rest AS balance,
    CASE WHEN n = 0 OR status = 'cancelled' THEN status WHEN rest <= 0 THEN 'paid'
         WHEN rest < amount THEN 'partial' ELSE 'open' END AS status,
    stamp AS updated_at, n AS payments_posted
FROM posted
"""


def refresh_invoice_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh invoice statuses from balances and due dates, flagging changed rows."""
    refreshed = billing.refresh_invoice_status(
        create_scratch_warehouse(spark, data_dir), AS_OF
    )
    return refreshed.select("invoice_id", "balance", "status", "changed")


REFRESH_INVOICE_STATUS_SQL = f"""
WITH s1 AS (SELECT *, if(status = 'cancelled', 0, balance) AS b FROM fact_invoice),
s2 AS (SELECT *, if(b <= 0 AND status <> 'cancelled', 'paid', status) AS second FROM s1),
s3 AS (SELECT *, if(b > 0 AND b < amount, 'partial', second) AS third FROM s2),
s4 AS (
    SELECT *, if(third IN ('open', 'partial') AND due_date < '{AS_OF}', 'overdue', third) AS s
    FROM s3)
SELECT invoice_id, b AS balance, s AS status, b <> s4.balance OR s <> s4.status AS changed FROM s4
"""


def reconcile_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orphaned payments and invoices whose balance does not match their posted payments."""
    return finance.reconcile_payments(
        *read_tables(spark, data_dir, FACT_INVOICE, FACT_PAYMENT)
    )


RECONCILE_PAYMENTS_SQL = """
WITH sums AS (
    SELECT invoice_id, amount - balance AS collected, true AS is_known, (
        SELECT coalesce(sum(p.amount), 0) FROM fact_payment p
        WHERE p.invoice_id = i.invoice_id AND p.created_at <= i.updated_at) AS paid
    FROM fact_invoice i
    UNION ALL
    SELECT invoice_id, 0, false, sum(amount)
    FROM fact_payment ANTI JOIN fact_invoice USING (invoice_id) GROUP BY invoice_id)
SELECT invoice_id, collected::DECIMAL(38,2) AS collected, paid, paid - collected AS difference,
    CASE WHEN NOT is_known THEN 'no_invoice' WHEN difference > 0 THEN 'not_credited'
         ELSE 'not_paid' END AS finding
FROM sums WHERE NOT is_known OR paid <> collected
"""


def account_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each user's account ledger with a running balance."""
    return finance.account_ledger(
        *read_tables(spark, data_dir, FACT_INVOICE, FACT_PAYMENT)
    )


ACCOUNT_LEDGER_SQL = """
WITH entries AS (
    SELECT 'invoice' AS entry_type, invoice_id AS entry_id, user_id,
        invoice_date::TIMESTAMP AS entry_at, amount, NULL AS method
    FROM fact_invoice
    UNION ALL
    SELECT 'payment', payment_id, user_id, paid_at, -p.amount, method
    FROM fact_payment p JOIN fact_invoice USING (invoice_id))
SELECT *, sum(amount) OVER (
    PARTITION BY user_id ORDER BY entry_at, entry_type, entry_id) AS running_balance
FROM entries
"""


def aging_at_month_ends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute receivables aging as of each of the last twelve month ends."""
    as_of_dates = month_ends(
        AS_OF.replace(year=AS_OF.year - 1), AS_OF - timedelta(days=1)
    )
    invoices, payments = read_tables(spark, data_dir, FACT_INVOICE, FACT_PAYMENT)
    return finance.aging_history(invoices, payments, as_of_dates).withColumnRenamed(
        "as_of", "month_end"
    )


AGING_AT_MONTH_ENDS_SQL = f"""
WITH ends AS (
    SELECT last_day(m::DATE) AS month_end
    FROM range(DATE '2025-06-01', DATE '2026-06-01', INTERVAL 1 MONTH) AS t(m)),
states AS (
    SELECT month_end, due_date, amount - (
        SELECT coalesce(sum(p.amount), 0) FROM fact_payment p
        WHERE p.invoice_id = i.invoice_id AND paid_at::DATE <= month_end) AS open_amount
    FROM fact_invoice i JOIN ends ON invoice_date <= month_end)
SELECT month_end, {aging_bucket_sql("month_end - due_date")} AS bucket,
    count(*) AS invoice_count, sum(open_amount) AS outstanding
FROM states WHERE open_amount > 0 GROUP BY ALL
"""


def collection_by_cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum the amounts paid within 30, 60 and 90 days, by invoice month and program."""
    tables = read_tables(
        spark, data_dir, FACT_INVOICE, FACT_PAYMENT, DIM_USER, DIM_PROGRAM
    )
    return finance.collection_by_cohort(*tables)


COLLECTION_BY_COHORT_SQL = """
WITH per_invoice AS (
    SELECT invoice_id, user_id, invoice_date, i.amount,
        sum(p.amount) FILTER (paid_at::DATE - invoice_date <= 30) AS p30,
        sum(p.amount) FILTER (paid_at::DATE - invoice_date <= 60) AS p60,
        sum(p.amount) FILTER (paid_at::DATE - invoice_date <= 90) AS p90
    FROM fact_invoice i LEFT JOIN fact_payment p USING (invoice_id) GROUP BY ALL)
SELECT date_trunc('month', invoice_date)::DATE AS invoice_month, program_code,
    count(*) AS invoice_count, sum(amount) AS invoiced, coalesce(sum(p30), 0) AS paid_30,
    coalesce(sum(p60), 0) AS paid_60, coalesce(sum(p90), 0) AS paid_90
FROM per_invoice LEFT JOIN dim_user USING (user_id) LEFT JOIN dim_program USING (program_id)
GROUP BY ALL
"""


def settlement_business_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return when each invoice was first paid in full and how many business days late it was."""
    invoices, payments = read_tables(spark, data_dir, FACT_INVOICE, FACT_PAYMENT)
    return finance.settlements(
        invoices, payments, load_business_calendar(spark, data_dir)
    )


SETTLEMENT_BUSINESS_DAYS_SQL = f"""
WITH {CALENDAR_WORKING_DAYS},
totals AS (
    SELECT invoice_id, paid_at, sum(amount) OVER w AS paid, row_number() OVER w AS n
    FROM fact_payment WINDOW w AS (PARTITION BY invoice_id ORDER BY paid_at, payment_id)),
settled AS (
    SELECT i.invoice_id, due_date, arg_min(paid_at, n) AS settled_at, min(n) AS payments_needed
    FROM fact_invoice i LEFT JOIN totals t ON t.invoice_id = i.invoice_id AND paid >= amount
    WHERE amount > 0 GROUP BY ALL)
SELECT invoice_id, settled_at, payments_needed, if(settled_at IS NULL, NULL, (
    SELECT count(*) FROM days WHERE day > due_date AND day <= settled_at::DATE))::INT AS days_late
FROM settled
"""


def duplicate_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate payments made within ten minutes of the previous matching payment."""
    return finance.duplicate_payments(read(spark, data_dir, FACT_PAYMENT))


DUPLICATE_PAYMENTS_SQL = """
SELECT payment_id, lag(payment_id) OVER w AS previous_payment_id, invoice_id, amount,
    date_diff('second', lag(paid_at) OVER w, paid_at) AS seconds_apart
FROM fact_payment
WINDOW w AS (PARTITION BY invoice_id, amount, method, reference_no ORDER BY paid_at, payment_id)
QUALIFY seconds_apart <= 600
"""
