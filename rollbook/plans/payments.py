"""Exactly-once import of fee desk payments, with the same idempotency checks as punch imports."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, lower, trim, when

from rollbook.functions.dates import timestamp_literal, utc_now
from rollbook.operators.joins import lookup_join, bloom_prefilter
from rollbook.operators.updates import filter_new_rows
from rollbook.plans.import_log import (
    Attempt,
    iter_distinct_chunks,
    logged_run,
    get_pending_batch_ids,
)
from rollbook.plans.imports import BATCHES_PER_LOAD
from rollbook.schemas import FACT_INVOICE, FACT_PAYMENT, PAYMENT_QUARANTINE, PAYMENT_RAW
from rollbook.sources.scratch import materialize
from rollbook.sources.warehouse import Warehouse

IMPORT_FEES = "IMPORT_FEES"

# Payment methods accepted by the fee desk.
METHODS = ("cash", "card", "upi", "netbank", "cheque")

# Deduplication key for payments. Null reference numbers compare as equal.
PAYMENT_KEY = ("invoice_id", "paid_at", "amount", "method", "reference_no")


def import_payment_batches(
    warehouse: Warehouse,
    batch_ids: Iterable[str],
    source: str | None = None,
    recorded_at: datetime | None = None,
) -> list[Attempt]:
    """Import payment batches in one pass, equivalent to importing them in ascending ID order.

    Every batch gets a log entry, and completed batches are skipped. Each new valid payment is
    inserted once, with ``created_at`` set to ``recorded_at`` (default: now). Invalid rows are
    quarantined. Invoices are not updated until payments are posted.
    """
    batch_ids = sorted(set(batch_ids))
    with logged_run(warehouse, IMPORT_FEES, batch_ids, source) as run:
        pending_ids = get_pending_batch_ids(warehouse, IMPORT_FEES, batch_ids)
        if not pending_ids:
            run.complete({})
            return run.attempts
        staged = warehouse.read(PAYMENT_RAW, pending_ids)
        validated = materialize(validate_payments(staged, warehouse.read(FACT_INVOICE)))
        valid = validated.filter(col("reason").isNull())
        new_rows = materialize(_get_new_payments(valid, warehouse.read(FACT_PAYMENT)))
        created_at = timestamp_literal(recorded_at or utc_now())
        run.complete(
            dict.fromkeys(pending_ids, 0)
            | dict(new_rows.groupBy("batch_id").count().collect()),
            warehouse.write(
                FACT_PAYMENT, new_rows.withColumn("created_at", created_at)
            ),
            warehouse.write(PAYMENT_QUARANTINE, validated.dropna(subset="reason")),
        )
        return run.attempts


def import_payment_batch(
    warehouse: Warehouse, batch_id: str, source: str | None = None
) -> Attempt:
    """Import one payment batch. ``source`` is a label for the log, such as a file name."""
    return import_payment_batches(warehouse, [batch_id], source)[0]


def import_staged_payments(
    warehouse: Warehouse, source: str | None = None, recorded_at: datetime | None = None
) -> list[Attempt]:
    """Run the import for every staged payment batch. Safe to rerun after a failure."""
    return [
        attempt
        for chunk in iter_distinct_chunks(
            warehouse.read(PAYMENT_RAW), "batch_id", BATCHES_PER_LOAD
        )
        for attempt in import_payment_batches(warehouse, chunk, source, recorded_at)
    ]


def validate_payments(staged: DataFrame, invoices: DataFrame) -> DataFrame:
    """Add ``invoice_id`` and the first validation failure as ``reason`` (null for valid rows)."""
    invoice_lookup = invoices.groupBy("invoice_no").agg(
        F.min("invoice_id").alias("invoice_id")
    )
    reason = (
        when(col("invoice_id").isNull(), "unknown_invoice")
        .when(col("amount") < 0, "reversal")
        .when(coalesce("amount", lit(0)) == 0, "no_amount")
        .when(~coalesce(_normalize_method(), lit("")).isin(*METHODS), "unknown_method")
    )
    return lookup_join(staged, invoice_lookup, "invoice_no").withColumn(
        "reason", reason
    )


def _normalize_method() -> Column:
    return lower(trim("method"))


def _get_new_payments(valid: DataFrame, existing: DataFrame) -> DataFrame:
    """Return deduplicated payments not in ``existing``, each with its lowest ``batch_id``."""
    existing = bloom_prefilter(existing, valid, ["invoice_id", "paid_at"])
    valid, existing = (
        df.withColumn("method", _normalize_method()) for df in (valid, existing)
    )
    deduplicated = valid.groupBy(*PAYMENT_KEY).agg(F.min("batch_id").alias("batch_id"))
    return filter_new_rows(deduplicated, existing, PAYMENT_KEY, nulls_equal=True)
