"""Recovery tests that crash a job at each publish and restart it from persisted tables only."""

from __future__ import annotations

import itertools
from contextlib import suppress
from unittest import mock

from rollbook.plans import closing, imports
from rollbook.plans.nightly import run_billing
from rollbook.schemas import (
    DIM_USER,
    FACT_DAILY_ATTENDANCE,
    FACT_INVOICE,
    FACT_PAYMENT,
    PAYMENT_RAW,
    PUNCH_RAW,
    ROW_AUDIT,
)
from rollbook.sources.warehouse import Warehouse
from tests.helpers import day, listed, parse_timestamp, reopen, append_rows

DAY = day("2026-04-15")


class SimulatedCrash(BaseException):
    """Simulates a killed process by bypassing the job's error handling."""


def crash_and_restart_at_each_publish(spark, base_dir, prepare, run):
    """Crash the job at each publish in turn, restart it, and yield the recovered warehouse."""
    original_publish = Warehouse.publish

    def publish_or_crash(self, *loads, marks=None):
        if next(publish_counter) == crash_index:
            raise SimulatedCrash
        original_publish(self, *loads, marks=marks)

    for crash_index in itertools.count():
        warehouse, publish_counter = (
            Warehouse(spark, f"{base_dir}/{crash_index}"),
            itertools.count(),
        )
        prepare(warehouse)
        with mock.patch.object(Warehouse, "publish", publish_or_crash), suppress(
            SimulatedCrash
        ):
            run(warehouse)
            assert crash_index >= 3
            return
        run(reopen(warehouse))
        yield reopen(warehouse)


def test_late_punch_updates_closed_day_after_restart(spark, tmp_path):
    def prepare(warehouse):
        append_rows(warehouse, DIM_USER, "user_id external_ref", [(1, "C1")])
        closing.close_day(warehouse, DAY)
        columns = "batch_id user_external_ref punch_at device_id direction"
        append_rows(
            warehouse, PUNCH_RAW, columns, [("B", "C1", f"{DAY} 09:00", "G", "IN")]
        )

    def run(warehouse):
        imports.import_backlog(warehouse)
        closing.reclose_late_days(warehouse, DAY, DAY)

    for warehouse in crash_and_restart_at_each_publish(spark, tmp_path, prepare, run):
        assert listed(warehouse.read(FACT_DAILY_ATTENDANCE), "status") == [
            ("half-day",)
        ]


def test_payment_is_stored_credited_and_audited_exactly_once(spark, tmp_path):
    def prepare(warehouse):
        columns = "invoice_id invoice_no amount balance updated_at"
        append_rows(
            warehouse, FACT_INVOICE, columns, [(1, "A", "9.00", "9.00", "2026-05-01")]
        )
        columns = "batch_id invoice_no paid_at amount method"
        append_rows(
            warehouse, PAYMENT_RAW, columns, [("B", "A", "2026-06-01", "4.00", "cash")]
        )

    def run(warehouse):
        run_billing(spark, warehouse.root, parse_timestamp("2026-06-04"))

    for warehouse in crash_and_restart_at_each_publish(spark, tmp_path, prepare, run):
        assert warehouse.read(FACT_PAYMENT).count() == 1
        assert listed(warehouse.read(FACT_INVOICE), "balance") == [(5,)]
        assert listed(warehouse.read(ROW_AUDIT), "job_name op") == [
            ("post_payments", "U")
        ]
