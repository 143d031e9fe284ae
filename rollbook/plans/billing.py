"""Jobs that modify the invoice table: term billing, payment posting and status refreshes."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass
from datetime import date
from decimal import Decimal
from functools import partial, reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count_if,
    lit,
    struct,
    substr,
    when,
)

from rollbook.functions.text import zero_pad
from rollbook.operators.joins import lookup_join
from rollbook.operators.ordered import number_rows
from rollbook.operators.updates import filter_new_rows, update_from, update_where
from rollbook.reports.programs import with_program
from rollbook.reports.students import is_student
from rollbook.schemas import DIM_PROGRAM, DIM_USER, FACT_INVOICE, FACT_PAYMENT, MONEY
from rollbook.sources.row_audit import named_job
from rollbook.sources.scratch import materialize
from rollbook.sources.values import create_literal_df
from rollbook.sources.warehouse import PendingWrite, Warehouse

# Invoice statuses.
OPEN = "open"
PARTIAL = "partial"
OVERDUE = "overdue"
PAID = "paid"
CANCELLED = "cancelled"


@dataclass(frozen=True)
class Term:
    """Term billing settings. ``fees`` is keyed by program type; ``default_fee`` is the fallback."""

    number_prefix: str
    invoice_date: date
    due_date: date
    fees: Mapping[str, Decimal]
    default_fee: Decimal
    number_digits: int = 5


@dataclass(frozen=True)
class PostingResult:
    """Result of ``post_payments``, with the count and sum of posted payments per ``invoice_id``."""

    per_invoice: DataFrame
    invoices_updated: int


def with_fee(users_df: DataFrame, programs_df: DataFrame, term: Term) -> DataFrame:
    """Add the ``fee`` that each user would pay for the term."""
    fees_df = create_literal_df(
        users_df.sparkSession, term.fees.items(), f"program_type string, fee {MONEY}"
    )
    user_fees_df = lookup_join(
        with_program(users_df, programs_df, "program_type"), fees_df, "program_type"
    )
    return user_fees_df.withColumn(
        "fee", coalesce("fee", lit(term.default_fee).cast(MONEY))
    )


@named_job("issue_term_invoices")
def issue_term_invoices(warehouse: Warehouse, term: Term) -> PendingWrite:
    """Invoice every student not billed by an earlier run for this term, in user ID order.

    Invoice IDs continue from the highest existing ID and invoice numbers start at 1, both without
    gaps. If a number would collide with an existing one, numbering continues from the highest
    number with the term's prefix. The ID ranges and last number are published atomically with the
    invoices, so a retry never bills a student twice.
    """
    state_key = f"term/{term.number_prefix}/{term.invoice_date}"
    state = warehouse.mark(state_key, {"ids": [], "last_number": 0})
    existing_df = warehouse.read(FACT_INVOICE)
    last_id = warehouse.last_id(FACT_INVOICE)
    range_conditions = (
        col("invoice_id").between(first, last) for first, last in state["ids"]
    )
    is_issued = reduce(or_, range_conditions, lit(False))
    students_df = (
        warehouse.read(DIM_USER).filter(is_student()).select("user_id", "program_id")
    )
    unbilled_df = materialize(
        filter_new_rows(students_df, existing_df.filter(is_issued), ["user_id"])
    )
    if not (count := unbilled_df.count()):
        return PendingWrite(FACT_INVOICE, [], row_count=0)

    offset = _resolve_number_offset(existing_df, term, state["last_number"], count)
    numbered_df = number_rows(unbilled_df, ["user_id"], "n")
    number = zero_pad(col("n") + lit(Decimal(offset)), term.number_digits)
    invoices = with_fee(numbered_df, warehouse.read(DIM_PROGRAM), term).select(
        (col("n") + last_id).alias("invoice_id"),
        "user_id",
        concat(lit(term.number_prefix), number).alias("invoice_no"),
        lit(term.invoice_date).alias("invoice_date"),
        lit(term.due_date).alias("due_date"),
        col("fee").alias("amount"),
        col("fee").alias("balance"),
        lit(OPEN).alias("status"),
    )
    pending_write = warehouse.write(FACT_INVOICE, invoices)
    state = {
        "ids": [*state["ids"], [last_id + 1, last_id + count]],
        "last_number": offset + count,
    }
    warehouse.publish(pending_write, marks={state_key: state})
    return pending_write


def _resolve_number_offset(
    invoices: DataFrame, term: Term, offset: int, count: int
) -> int:
    """Return ``offset`` if the next ``count`` numbers are unused, else the highest used number."""
    suffix = substr("invoice_no", lit(len(term.number_prefix) + 1))
    in_series = col("invoice_no").startswith(term.number_prefix) & suffix.rlike(
        r"\A[0-9]+\z"
    )
    number = suffix.try_cast("decimal(38,0)")
    in_range = number.between(Decimal(offset + 1), Decimal(offset + count))
    collision_count_expr = count_if(
        in_range & (zero_pad(number, term.number_digits) == suffix)
    )
    collision_count, max_number = (
        invoices.filter(in_series).agg(collision_count_expr, F.max(number)).first()
    )
    return int(max_number) if collision_count else offset


@named_job("post_payments")
def post_payments(warehouse: Warehouse) -> PostingResult:
    """Credit each invoice with the payments recorded since its last update.

    ``updated_at`` advances to the latest payment's timestamp, which makes posting idempotent.
    """
    invoices = warehouse.read(FACT_INVOICE)
    payments_df = warehouse.read(FACT_PAYMENT).select(
        "payment_id", "invoice_id", "amount", "created_at"
    )
    unposted_df = materialize(
        lookup_join(
            payments_df,
            invoices.select("invoice_id", "updated_at"),
            "invoice_id",
            "inner",
        )
        .filter(col("created_at") > col("updated_at"))
        .groupBy("invoice_id")
        .agg(
            F.count("*").alias("payments_posted"),
            F.sum("amount").alias("paid"),
            F.max("created_at").alias("recorded_at"),
        )
    )
    balance = col("balance") - col("source.paid")
    status = (
        when(col("status") == CANCELLED, CANCELLED)
        .when(balance <= 0, PAID)
        .when(balance < col("amount"), PARTIAL)
        .otherwise(OPEN)
    )
    assignments = {
        "balance": balance,
        "status": status,
        "updated_at": col("source.recorded_at"),
    }
    invoices_updated = unposted_df.count()
    if invoices_updated:
        _update_buckets(
            warehouse,
            unposted_df,
            lambda df: update_from(df, unposted_df, ["invoice_id"], assignments),
        )
    return PostingResult(unposted_df, invoices_updated)


def with_refreshed_status(invoices: DataFrame, as_of: date) -> DataFrame:
    """Recompute statuses from balances and due dates. Updates are applied sequentially."""
    status = col("status")
    balance = col("balance")
    updates = [
        (status == CANCELLED, {"balance": 0}),
        ((balance <= 0) & (status != CANCELLED), {"status": PAID}),
        ((balance > 0) & (balance < col("amount")), {"status": PARTIAL}),
        (status.isin(OPEN, PARTIAL) & (col("due_date") < as_of), {"status": OVERDUE}),
    ]
    for condition, assignments in updates:
        invoices = update_where(invoices, condition, assignments)
    return invoices


@named_job("refresh_invoice_status")
def refresh_invoice_status(warehouse: Warehouse, as_of: date) -> DataFrame:
    """Write refreshed invoice statuses and return all invoices with a ``changed`` flag."""
    state = struct("balance", "status")
    existing_df = warehouse.read(FACT_INVOICE).withColumn("stored_state", state)
    is_changed = ~state.eqNullSafe(col("stored_state"))
    refreshed_df = (
        with_refreshed_status(existing_df, as_of)
        .withColumn("changed", is_changed)
        .drop("stored_state")
    )
    _update_buckets(
        warehouse,
        refreshed_df.filter("changed"),
        partial(with_refreshed_status, as_of=as_of),
    )
    return refreshed_df


def _update_buckets(
    warehouse: Warehouse,
    affected_df: DataFrame,
    update_fn: Callable[[DataFrame], DataFrame],
) -> None:
    """Apply ``update_fn`` to the buckets that contain the invoices in ``affected_df``."""
    if folders := warehouse.folders_for(FACT_INVOICE, affected_df):
        updated_df = update_fn(warehouse.read_folders(FACT_INVOICE, folders))
        warehouse.publish(warehouse.write(FACT_INVOICE, updated_df, folders))
