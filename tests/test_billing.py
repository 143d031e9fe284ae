from __future__ import annotations

from dataclasses import replace
from datetime import timedelta

import pytest

from rollbook.functions.calendar import BusinessCalendar
from rollbook.plans import billing
from rollbook.plans.payments import import_payment_batch
from rollbook.queries.setting import AS_OF, TERM
from rollbook.reports import finance
from rollbook.schemas import (
    DIM_PROGRAM,
    DIM_USER,
    FACT_INVOICE,
    FACT_PAYMENT,
    PAYMENT_QUARANTINE,
    PAYMENT_RAW,
)
from tests.helpers import (
    row_multiset,
    day,
    inject_publish_failure,
    listed,
    parse_timestamp,
    make_table_df,
    reopen,
    append_rows,
)

PAYMENT_COLUMNS = "payment_id invoice_id paid_at amount"


def test_rerun_bills_only_new_students_and_continues_invoice_sequence(warehouse):
    term = replace(TERM, number_digits=1)
    append_rows(warehouse, DIM_PROGRAM, "program_id program_type", [(1, "PG")])
    students = [(n, "student") for n in range(9)]
    append_rows(warehouse, DIM_USER, "user_id role", [(20, "Student"), *students])
    assert billing.issue_term_invoices(warehouse, term).row_count == 9
    assert billing.issue_term_invoices(reopen(warehouse), term).row_count == 0

    warehouse = reopen(warehouse)
    append_rows(warehouse, DIM_USER, "user_id role program_id", [(30, "student", 1)])
    issued_df = warehouse.read_load(
        billing.issue_term_invoices(warehouse, term)
    ).dropna()
    assert listed(issued_df, "invoice_id user_id invoice_no amount") == [
        (10, 30, "INV-2026-10", 3200)
    ]


@pytest.mark.parametrize(
    ("stored", "first"),
    [
        (["LIBRARY", "900000", "1", "000002", "+0001"], 1),
        (["00002", "77", "9x", " 99"], 78),
        (["00001", "9" * 25], 10**25),
    ],
)
def test_unrelated_invoices_affect_numbering_only_on_collision(
    warehouse, stored, first
):
    append_rows(warehouse, DIM_USER, "user_id role", [(1, "student"), (2, "student")])
    existing_invoices = [
        (n, 1, f"INV-2026-{suffix}", TERM.invoice_date)
        for n, suffix in enumerate(stored)
    ]
    append_rows(
        warehouse,
        FACT_INVOICE,
        "invoice_id user_id invoice_no invoice_date",
        existing_invoices,
    )
    issued_df = warehouse.read_load(billing.issue_term_invoices(warehouse, TERM))
    expected = [(n + 1, f"INV-2026-{first + n:05d}") for n in range(2)]
    assert sorted(listed(issued_df, "user_id invoice_no")) == expected
    assert billing.issue_term_invoices(reopen(warehouse), TERM).row_count == 0


def test_payment_import_deduplicates_and_quarantines_invalid_rows(warehouse):
    append_rows(warehouse, FACT_INVOICE, "invoice_id invoice_no", [(2, "A"), (1, "A")])
    append_rows(
        warehouse,
        FACT_PAYMENT,
        f"{PAYMENT_COLUMNS} method",
        [(7, 1, "2026-06-01", "5.00", " Cash")],
    )
    staged_rows = [
        ("A", "5.00", "cash", None),
        ("A", "5.00", "CASH ", ""),
        ("A", "5.00", "cash", ""),
        (None, "5.00", "cash", None),
        ("A", "-5.00", "cash", None),
        ("A", "0.00", "cash", None),
        ("A", "5.00", "cash\t", None),
    ]
    columns = "batch_id paid_at invoice_no amount method reference_no"
    append_rows(
        warehouse,
        PAYMENT_RAW,
        columns,
        [("B", "2026-06-01", *row) for row in staged_rows],
    )

    attempts = [
        import_payment_batch(warehouse, batch_id) for batch_id in ("B", "B", "empty")
    ]
    assert [attempt.rows_affected for attempt in attempts] == [1, None, 0]
    inserted_df = warehouse.read(FACT_PAYMENT).filter("payment_id > 7")
    assert listed(inserted_df, "invoice_id method reference_no") == [(1, "cash", "")]
    reasons = sorted(
        reason for (reason,) in listed(warehouse.read(PAYMENT_QUARANTINE), "reason")
    )
    assert reasons == ["no_amount", "reversal", "unknown_invoice", "unknown_method"]


def test_post_payments_reports_updated_rows_and_is_idempotent(campus):
    before_df = campus.read(FACT_INVOICE)
    with inject_publish_failure(FACT_INVOICE, OSError()), pytest.raises(OSError):
        billing.post_payments(campus)
    assert row_multiset(reopen(campus).read(FACT_INVOICE)) == row_multiset(before_df)

    updated_count = billing.post_payments(campus).invoices_updated
    after_df = campus.read(FACT_INVOICE)
    assert updated_count == after_df.exceptAll(before_df).count() > 0
    updated_columns = ("balance", "status", "updated_at")
    assert row_multiset(after_df.drop(*updated_columns)) == row_multiset(
        before_df.drop(*updated_columns)
    )
    assert billing.post_payments(campus).invoices_updated == 0


def test_status_refresh_persists_result_and_is_idempotent(campus):
    refreshed_df = billing.refresh_invoice_status(campus, AS_OF)
    assert refreshed_df.filter("changed").count() > 0
    assert row_multiset(reopen(campus).read(FACT_INVOICE)) == row_multiset(
        refreshed_df.drop("changed")
    )
    assert billing.refresh_invoice_status(campus, AS_OF).filter("changed").count() == 0


def test_aging_bucket_boundaries():
    rows = [(AS_OF - timedelta(days=age), "1.00") for age in (-5, 30, 31, 90, 91)]
    invoices_df = make_table_df(
        FACT_INVOICE, "due_date balance", [*rows, (AS_OF, "0.00"), (AS_OF, "-1.00")]
    )
    assert listed(
        finance.aging_buckets(invoices_df, AS_OF), "bucket invoice_count"
    ) == [
        ("0-30", 2),
        ("31-60", 1),
        ("61-90", 1),
        ("90+", 1),
    ]


def test_collection_rate_is_null_without_invoices_and_zero_for_zero_amounts():
    invoices_df = make_table_df(
        FACT_INVOICE, "invoice_date amount balance", [(AS_OF, "0.00", "0.00")]
    )
    for report_date, expected in [(day("2020-01-01"), None), (AS_OF, 0)]:
        rate_df = finance.collection_rate(invoices_df, report_date, report_date)
        assert listed(rate_df, "invoiced collection_pct") == [(expected, expected)]


def test_invoice_settles_when_first_paid_in_full_despite_reversal(at_any_size):
    invoices_due_friday = [
        (1, "2026-05-08", "10.00"),
        (2, "2026-05-08", "10.00"),
        (3, "2026-05-08", "0.00"),
    ]
    payments = [
        (1, 1, "2026-05-01", "4.00"),
        (2, 1, "2026-05-13", "6.00"),
        (3, 1, "2026-05-13", "-6.00"),
        (4, 1, "2026-05-20", "6.00"),
        (5, 2, "2026-05-01", "9.99"),
        (6, 3, "2026-05-01", "1.00"),
        (7, 4, "2026-05-01", "1.00"),
    ]
    settlements_df = finance.settlements(
        make_table_df(FACT_INVOICE, "invoice_id due_date amount", invoices_due_friday),
        make_table_df(FACT_PAYMENT, PAYMENT_COLUMNS, payments),
        BusinessCalendar(frozenset({day("2026-05-12")})),
    )
    assert listed(settlements_df.sort("invoice_id")) == [
        (1, parse_timestamp("2026-05-13"), 2, 2),
        (2, None, None, None),
    ]


def test_ledger_running_balance_for_high_volume_account(at_any_size):
    id_date_pairs = [
        (n, day("2026-01-01") + timedelta(days=n // 2)) for n in range(200)
    ]
    invoices = [(n, 1, entry_date, "5.00") for n, entry_date in id_date_pairs]
    payments = [
        (n, n, str(entry_date), "4.00", "card") for n, entry_date in id_date_pairs
    ]
    ledger_df = finance.account_ledger(
        make_table_df(FACT_INVOICE, "invoice_id user_id invoice_date amount", invoices),
        make_table_df(FACT_PAYMENT, f"{PAYMENT_COLUMNS} method", payments),
    )
    balances = listed(
        ledger_df.sort("entry_at", "entry_type", "entry_id"), "running_balance"
    )
    assert balances == [
        (2 * days + offset,) for days in range(100) for offset in (5, 10, 6, 2)
    ]
