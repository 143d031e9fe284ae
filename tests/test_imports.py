from __future__ import annotations

from contextlib import ExitStack

import pytest

from rollbook.operators.constraints import ConstraintViolation
from rollbook.operators.joins import bloom_prefilter
from rollbook.plans import imports
from rollbook.plans.appends import append_idempotent
from rollbook.plans.import_log import get_latest_attempts, logged_run
from rollbook.schemas import (
    DIM_USER,
    FACT_PAYMENT,
    FACT_PUNCH,
    IMPORT_LOG,
    PUNCH_QUARANTINE,
    PUNCH_RAW,
    USER_CHANGES,
)
from rollbook.sources.warehouse import ConcurrentWriteError
from tests.helpers import (
    row_multiset,
    inject_publish_failure,
    listed,
    make_table_df,
    get_physical_plan,
    reopen,
    append_rows,
)

MORNING = "2026-05-10 09:00"
NOON = "2026-05-10 12:00"
EVENING = "2026-05-10 17:30"
MORNING_HASH = "333389e777a98b914bbedd6020390363326c0849958a84687b68077a195c52da"


@pytest.fixture(autouse=True)
def one_student(warehouse):
    append_rows(warehouse, DIM_USER, "user_id external_ref", [(1, "STU001")])


def stage(warehouse, batch_id, *punches, card="STU001"):
    rows = [(batch_id, card, "DEV-A", *punch) for punch in punches]
    append_rows(
        warehouse,
        PUNCH_RAW,
        "batch_id user_external_ref device_id punch_at direction",
        rows,
    )


def read_import_log(warehouse):
    log_df = reopen(warehouse).read(IMPORT_LOG)
    return listed(log_df.sort("log_id"), "batch_id status rows_affected")


def test_new_batch_is_normalized_hashed_and_logged(warehouse):
    stage(warehouse, "B1", (MORNING, "in"), (EVENING, " Out "))
    imports.import_batch(warehouse, "B1", source="gate.csv")

    first, second = warehouse.read(FACT_PUNCH).sort("punch_at").collect()
    assert (first.direction, second.direction) == ("IN", "OUT")
    assert first.row_hash.hex() == MORNING_HASH
    assert first.punch_id != second.punch_id and first.ingested_at
    (entry,) = warehouse.read(IMPORT_LOG).collect()
    assert (entry.status, entry.rows_affected, entry.source) == (
        "COMPLETED",
        2,
        "gate.csv",
    )
    assert entry.executed_by and entry.started_at <= entry.finished_at


def test_completed_batch_is_skipped(warehouse):
    stage(warehouse, "B1", (MORNING, "IN"))
    imports.import_batch(warehouse, "B1")
    imports.import_batch(reopen(warehouse), "B1")

    assert reopen(warehouse).read(FACT_PUNCH).count() == 1
    latest_df = get_latest_attempts(
        reopen(warehouse).read(IMPORT_LOG), imports.IMPORT_ATTENDANCE
    )
    assert listed(latest_df, "status rows_affected") == [
        ("SKIPPED_IDEMPOTENT", None),
        ("COMPLETED", 1),
    ]


def test_empty_batch_completes_and_is_skipped_on_rerun(warehouse):
    imports.import_batch(warehouse, "B1")
    stage(warehouse, "B1", (MORNING, "IN"))
    imports.import_batch(warehouse, "B1")
    assert read_import_log(warehouse) == [
        ("B1", "COMPLETED", 0),
        ("B1", "SKIPPED_IDEMPOTENT", None),
    ]


def test_batch_is_skipped_only_if_same_operation_completed(warehouse):
    prior_attempts = [
        (imports.IMPORT_ATTENDANCE, status) for status in ("FAILED", "RUNNING")
    ]
    prior_attempts.append(("ARCHIVE", "COMPLETED"))
    append_rows(
        warehouse,
        IMPORT_LOG,
        "batch_id operation status",
        [("B1", *row) for row in prior_attempts],
    )
    stage(warehouse, "B1", (MORNING, "IN"))
    assert imports.import_batch(warehouse, "B1").attempts[0].rows_affected == 1


@pytest.mark.parametrize("batches_per_load", [1, 2, 3])
def test_deduplication_keeps_event_from_lowest_batch_id(warehouse, batches_per_load):
    stage(warehouse, "B3", (MORNING, "IN"), (EVENING, "OUT"))
    stage(warehouse, "B2", (MORNING, "in"), (EVENING, "OUT"))
    stage(warehouse, "B1", (MORNING, "IN"), (MORNING, "IN "))
    imports.import_backlog(warehouse, batches_per_load=batches_per_load)

    loaded_rows = sorted(listed(warehouse.read(FACT_PUNCH), "batch_id direction"))
    assert loaded_rows == [("B1", "IN"), ("B2", "OUT")]
    assert [rows_affected for _, _, rows_affected in read_import_log(warehouse)] == [
        1,
        1,
        0,
    ]
    assert not imports.import_backlog(warehouse).attempts


def test_import_optionally_raises_on_duplicates_within_batch(warehouse):
    stage(warehouse, "B1", (MORNING, "IN"), (MORNING, "in"))
    with pytest.raises(ConstraintViolation):
        imports.import_batch(warehouse, "B1", refuse_repeats=True)
    assert read_import_log(warehouse) == [("B1", "FAILED", None)]


def test_failed_publish_commits_no_rows_and_can_be_retried(warehouse):
    stage(warehouse, "B1", (MORNING, "IN"), (EVENING, "OUT"))
    with inject_publish_failure(FACT_PUNCH, OSError("x" * 3000)), pytest.raises(
        OSError
    ):
        imports.import_backlog(warehouse)
    reopened = reopen(warehouse)
    assert reopened.read(FACT_PUNCH).count() == 0
    assert listed(reopened.read(IMPORT_LOG), "status error_message") == [
        ("FAILED", "x" * 2000)
    ]

    imports.import_backlog(reopened)
    totals_df = imports.reconcile_imports(
        reopened.read(FACT_PUNCH), reopened.read(IMPORT_LOG)
    )
    assert listed(totals_df) == [("B1", 2, 2, 1, 1)]


def test_stale_running_attempt_does_not_block_retry(warehouse):
    stage(warehouse, "B1", (MORNING, "IN"))
    with inject_publish_failure(FACT_PUNCH, SystemExit()), pytest.raises(SystemExit):
        imports.import_backlog(warehouse)
    imports.import_backlog(reopen(warehouse))
    assert read_import_log(warehouse) == [
        ("B1", "RUNNING", None),
        ("B1", "COMPLETED", 1),
    ]
    assert reopen(warehouse).read(FACT_PUNCH).count() == 1


def test_reconciliation_accounts_for_every_staged_row(warehouse, at_any_size):
    stage(warehouse, "B1", (MORNING, "IN"))
    imports.import_batch(warehouse, "B1")
    stage(warehouse, "B2", (MORNING, "IN"), (MORNING, "in"), (NOON, "\tIN"))
    stage(warehouse, "B2", *[(EVENING, "OUT")] * 9)
    stage(warehouse, "B2", (NOON, "?"), card="stu001")

    for _ in range(2):
        outcomes_df = imports.reconcile_staged_rows(warehouse)
    assert dict(listed(outcomes_df, "outcome row_count")) == {
        "batch_completed": 1,
        "unknown_user": 1,
        "bad_direction": 1,
        "already_loaded": 2,
        "repeat": 8,
        "inserted": 1,
    }
    quarantined = sorted(listed(warehouse.read(PUNCH_QUARANTINE), "reason direction"))
    assert quarantined == [("bad_direction", "\tIN"), ("unknown_user", "?")]


def test_punches_for_late_arriving_cards_are_recovered_once(warehouse):
    stage(warehouse, "B1", (MORNING, "IN"), (NOON, "BREAK"), card="NEW")
    stage(warehouse, "B1", (MORNING, "IN"))
    changes = [
        (1, EVENING, "I", 7, "NEW"),
        (2, NOON, "I", 8, "NEW"),
        (3, NOON, "I", 9, "STU001"),
    ]
    append_rows(
        warehouse, USER_CHANGES, "change_id changed_at op user_id external_ref", changes
    )

    for _ in range(2):
        imports.recover_late_cards(warehouse)
    assert listed(warehouse.read(FACT_PUNCH), "user_id batch_id") == [(7, "B1")]
    assert [rows_affected for _, _, rows_affected in read_import_log(warehouse)] == [
        1,
        0,
    ]


def test_hash_backfill_leaves_other_columns_unchanged(campus):
    before = row_multiset(campus.read(FACT_PUNCH).drop("row_hash"))
    imports.backfill_punch_hashes(campus)
    assert row_multiset(campus.read(FACT_PUNCH).drop("row_hash")) == before
    assert {
        len(row_hash) for (row_hash,) in listed(campus.read(FACT_PUNCH), "row_hash")
    } == {32}


def test_new_ids_are_unique_and_greater_than_existing_ids(campus):
    max_existing_id = campus.last_id(FACT_PUNCH)
    result = imports.import_backlog(campus, batches_per_load=20)
    ids = [
        key
        for (key,) in listed(
            campus.read_folders(FACT_PUNCH, result.folders), "punch_id"
        )
    ]
    assert (
        len(set(ids))
        == len(ids)
        == sum(attempt.rows_affected for attempt in result.attempts)
    )
    assert min(ids) > max_existing_id


def test_idempotent_append_supports_any_table(warehouse):
    def append_payments(batch_id, *payments):
        df = make_table_df(FACT_PAYMENT, "invoice_id reference_no amount", payments)
        append_idempotent(
            warehouse, FACT_PAYMENT, df, ["invoice_id", "reference_no"], batch_id
        )

    append_payments("P1", (1, None, "5.00"), (1, None, "5.00"))
    append_payments("P1", (2, None, "5.00"))
    with pytest.raises(ConstraintViolation):
        append_payments("P2", (3, "X", "5.00"), (3, "X", "6.00"))
    append_payments("P2", (1, None, "5.00"), (3, "X", "6.00"))

    assert sorted(listed(warehouse.read(FACT_PAYMENT), "invoice_id amount")) == [
        (1, 5),
        (3, 6),
    ]
    statuses = [status for _, status, _ in read_import_log(warehouse)]
    assert statuses == ["COMPLETED", "SKIPPED_IDEMPOTENT", "FAILED", "COMPLETED"]


def test_concurrent_write_conflict_is_logged_as_failed(warehouse):
    with pytest.raises(ConcurrentWriteError), logged_run(
        warehouse, "COUNT", ["B1"]
    ) as run:
        append_rows(reopen(warehouse), DIM_USER, "user_id", [(2,)])
        run.complete({"B1": 0})
    assert read_import_log(warehouse) == [("B1", "FAILED", None)]
    assert reopen(warehouse).read(DIM_USER).count() == 2


def test_original_error_is_raised_when_logging_fails(warehouse):
    with ExitStack() as stack, pytest.raises(KeyError), logged_run(
        warehouse, "COUNT", ["B1"]
    ):
        stack.enter_context(inject_publish_failure(IMPORT_LOG, OSError()))
        raise KeyError


def test_log_compaction_limits_folder_count_and_preserves_attempts(
    warehouse, monkeypatch
):
    monkeypatch.setattr("rollbook.plans.import_log.MOST_LOG_FOLDERS", 3)
    for i in range(7):
        with logged_run(warehouse, "COUNT", [f"B{i}"]) as run:
            run.complete({f"B{i}": i})
    assert len(warehouse.folders(IMPORT_LOG)) < 3
    assert read_import_log(warehouse) == [(f"B{i}", "COMPLETED", i) for i in range(7)]


def test_bloom_prefilter_prunes_unmatched_rows_without_shuffle(spark, as_if_large):
    existing_df = spark.range(100_000).selectExpr("id", "nullif(id % 7, 0) AS part")
    staged_df = existing_df.filter("id % 100 = 0").selectExpr("int(id) AS id", "part")
    filtered_df = bloom_prefilter(existing_df, staged_df, ["id", "part"])
    assert (
        set(listed(staged_df)) <= set(listed(filtered_df))
        and filtered_df.count() < 1010
    )
    assert (
        "Exchange"
        not in get_physical_plan(filtered_df).partition("BroadcastExchange")[0]
    )
