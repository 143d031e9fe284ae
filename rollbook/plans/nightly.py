"""Nightly pipelines: reader files to the absenteeism report, payments to the collection report."""

from __future__ import annotations

import logging
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from rollbook.functions.calendar import BusinessCalendar
from rollbook.plans.audit import enable_audit
from rollbook.plans.billing import post_payments
from rollbook.plans.closing import close_attendance
from rollbook.plans.imports import import_backlog
from rollbook.plans.payments import import_staged_payments
from rollbook.plans.staging import stage_files
from rollbook.reports.attendance import absenteeism_by_program
from rollbook.reports.finance import collection_by_program
from rollbook.schemas import (
    DIM_PROGRAM,
    DIM_USER,
    FACT_DAILY_ATTENDANCE,
    FACT_INVOICE,
    FACT_PAYMENT,
    HOLIDAY,
)
from rollbook.sources.extract import Extract
from rollbook.sources.warehouse import Warehouse

logger = logging.getLogger(__name__)


def run_nightly(
    spark: SparkSession,
    input_location: str,
    output_location: str,
    from_date: date,
    to_date: date,
    landing_dir: str | None = None,
) -> DataFrame:
    """Stage new files, import pending batches, close working days in range and report absenteeism.

    The warehouse at ``output_location`` is initialized from the tables at ``input_location``.
    Reader files come from ``landing_dir``, which defaults to ``<input_location>/landing``. The
    pipeline stops at the first failed stage. Each stage skips or overwrites its previous work, so
    reruns are idempotent.
    """
    warehouse = Warehouse.from_extract(Extract(spark, input_location), output_location)
    landing_dir = landing_dir or f"{input_location}/landing"

    staged_count = stage_files(warehouse, landing_dir)
    logger.info("Staged %d rows from %s", staged_count, landing_dir)

    import_result = import_backlog(warehouse, source=landing_dir)
    logger.info("Imported %d batches", len(import_result.attempts))

    calendar = BusinessCalendar.from_holidays(
        warehouse.read(HOLIDAY), from_date, to_date
    )
    days = calendar.working_days(from_date, to_date)
    close_result = close_attendance(warehouse, days)
    logger.info("Closed %d days with %d rows", len(days), close_result.row_count)

    return absenteeism_by_program(
        warehouse.read(FACT_DAILY_ATTENDANCE, days),
        warehouse.read(DIM_USER),
        warehouse.read(DIM_PROGRAM),
        from_date,
        to_date,
    )


def run_billing(spark: SparkSession, location: str, run_at: datetime) -> DataFrame:
    """Import all payment batches, post them to invoices with auditing on, and report by program.

    ``run_at`` is the recorded timestamp for new payments and the as-of date for aging. It must be
    later than that of the last completed run. The pipeline stops at the first failed stage, and a
    rerun still credits each payment exactly once.
    """
    warehouse = Warehouse(spark, location)
    enable_audit(warehouse, FACT_INVOICE.name)

    attempts = import_staged_payments(warehouse, recorded_at=run_at)
    logger.info(
        "Imported %d payments", sum(attempt.rows_affected or 0 for attempt in attempts)
    )

    posting_result = post_payments(warehouse)
    logger.info("Posted payments to %d invoices", posting_result.invoices_updated)

    tables = map(warehouse.read, (FACT_INVOICE, FACT_PAYMENT, DIM_USER, DIM_PROGRAM))
    return collection_by_program(*tables, run_at.date())
