"""Exactly-once import of staged punches.

Two checks make imports idempotent: batches logged as completed are skipped, and events are
deduplicated against the stored events regardless of batch. Rows and their log entry are committed
atomically, so neither is visible without the other.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, to_date, when

from rollbook.operators import events
from rollbook.operators.constraints import require_unique
from rollbook.operators.joins import bloom_prefilter
from rollbook.operators.updates import filter_new_rows
from rollbook.plans.import_log import (
    COMPLETED,
    FAILED,
    Attempt,
    get_completed_batches,
    iter_distinct_chunks,
    logged_run,
    get_pending_batch_ids,
    exclude_completed_batches,
)
from rollbook.schemas import (
    DIM_USER,
    EVENT_KEY,
    FACT_PUNCH,
    IMPORT_LOG,
    PUNCH_QUARANTINE,
    PUNCH_RAW,
    USER_CHANGES,
)
from rollbook.sources.scratch import materialize
from rollbook.sources.warehouse import Folder, PendingWrite, Warehouse

# Operation names recorded in the import log.
IMPORT_ATTENDANCE = "IMPORT_ATTENDANCE"
RECOVER_PUNCHES = "RECOVER_PUNCHES"

# Key of the state marker listing the dates that received new events since they were last closed.
DAYS_TO_CLOSE = "days_to_close"

# Larger backlogs are split across multiple commits, which also bounds the size of batch ID lists.
BATCHES_PER_LOAD = 500


@dataclass(frozen=True)
class ImportResult:
    """The log entries and ``fact_punch`` folders written by an import."""

    attempts: Sequence[Attempt] = ()
    folders: Sequence[Folder] = ()

    def __add__(self, other: ImportResult) -> ImportResult:
        return ImportResult(
            [*self.attempts, *other.attempts], [*self.folders, *other.folders]
        )

    @property
    def days(self) -> list[date]:
        """The sorted dates that received new events."""
        return sorted({date.fromisoformat(folder.partition) for folder in self.folders})


def collect_punch_dates(df: DataFrame) -> list[date]:
    """Collect the distinct ``punch_at`` dates. One value per day is small enough for the driver."""
    return sorted(row[0] for row in df.select(to_date("punch_at")).distinct().collect())


def write_new_events(
    warehouse: Warehouse,
    staged: DataFrame,
    users: DataFrame,
    refuse_repeats: bool = False,
) -> PendingWrite:
    """Write the staged events that are not yet stored. The caller commits the write.

    The write assigns each event its ID, hash and timestamp. Because ``punch_at`` is part of the
    event key, only the partitions for the staged dates are read. A Bloom filter on timestamp and
    device then limits the shuffle to stored punches that may match a staged row.
    """
    existing = warehouse.read(FACT_PUNCH, collect_punch_dates(staged))
    existing = bloom_prefilter(existing, staged, ["punch_at", "device_id"])
    valid = events.valid_events(staged, users)
    if refuse_repeats:
        new_rows = filter_new_rows(valid, existing, EVENT_KEY)
        require_unique(
            new_rows, [*EVENT_KEY, "batch_id"], "copy of a new event in its batch"
        )
    return warehouse.write(FACT_PUNCH, events.new_events(valid, existing))


def days_to_close(warehouse: Warehouse, write: PendingWrite) -> dict[str, list[str]]:
    """Return the marker to commit with new events, so a later close knows which dates changed."""
    affected_dates = {folder.partition for folder in write.folders}
    return {
        DAYS_TO_CLOSE: sorted(affected_dates.union(warehouse.mark(DAYS_TO_CLOSE, [])))
    }


def import_batches(
    warehouse: Warehouse,
    batch_ids: Iterable[str],
    source: str | None = None,
    refuse_repeats: bool = False,
) -> ImportResult:
    """Import multiple batches in one pass, equivalent to importing them in ascending ID order.

    Every batch gets a log entry. A batch with no staged rows completes with 0 rows, so its ID
    cannot be reused. Duplicates of a new event within a batch are dropped, or raise an error if
    ``refuse_repeats`` is set.
    """
    batch_ids = sorted(set(batch_ids))
    with logged_run(warehouse, IMPORT_ATTENDANCE, batch_ids, source) as run:
        pending_ids = get_pending_batch_ids(warehouse, IMPORT_ATTENDANCE, batch_ids)
        if not pending_ids:
            run.complete({})
            return ImportResult(run.attempts)
        staged = warehouse.read(PUNCH_RAW, pending_ids)
        write = write_new_events(
            warehouse, staged, warehouse.read(DIM_USER), refuse_repeats
        )
        counts = _count_rows_per_batch(warehouse, write, pending_ids)
        run.complete(counts, write, marks=days_to_close(warehouse, write))
        return ImportResult(run.attempts, write.folders)


def import_batch(
    warehouse: Warehouse,
    batch_id: str,
    source: str | None = None,
    refuse_repeats: bool = False,
) -> ImportResult:
    """Import one staged batch. ``source`` is a label for the log, such as a file name."""
    return import_batches(warehouse, [batch_id], source, refuse_repeats)


def import_requested(
    warehouse: Warehouse,
    requests: DataFrame,
    source: str | None = None,
    batches_per_load: int = BATCHES_PER_LOAD,
) -> ImportResult:
    """Import every ``batch_id`` in ``requests``, committing ``batches_per_load`` at a time."""
    chunks = iter_distinct_chunks(requests, "batch_id", batches_per_load)
    return sum(
        (import_batches(warehouse, chunk, source) for chunk in chunks), ImportResult()
    )


def import_backlog(
    warehouse: Warehouse,
    source: str | None = None,
    batches_per_load: int = BATCHES_PER_LOAD,
) -> ImportResult:
    """Import every staged batch that has not completed. Safe to rerun after a failure."""
    staged = warehouse.read(PUNCH_RAW).select("batch_id").distinct()
    pending = exclude_completed_batches(
        staged, warehouse.read(IMPORT_LOG), IMPORT_ATTENDANCE
    )
    return import_requested(warehouse, pending, source, batches_per_load)


def summarize_batches(staged: DataFrame, import_log: DataFrame) -> DataFrame:
    """Return the ``staged_rows`` count and import decision for each staged or logged batch.

    The ``decision`` is ``skip`` for a completed batch, ``complete_empty`` if it has no staged
    rows, and ``load`` otherwise.
    """
    logged = import_log.filter(col("operation") == IMPORT_ATTENDANCE).select("batch_id")
    completed = get_completed_batches(import_log, IMPORT_ATTENDANCE).withColumn(
        "is_done", lit(True)
    )
    combined = (
        staged.select("batch_id", lit(True).alias("is_staged"))
        .unionByName(logged, allowMissingColumns=True)
        .unionByName(completed, allowMissingColumns=True)
    )
    staged_rows = count("is_staged")
    decision = when(F.max("is_done"), "skip").when(staged_rows == 0, "complete_empty")
    return combined.groupBy("batch_id").agg(
        staged_rows.alias("staged_rows"), decision.otherwise("load").alias("decision")
    )


def reconcile_imports(punches: DataFrame, import_log: DataFrame) -> DataFrame:
    """Return the stored punch count, logged row count and attempt counts per logged batch."""
    is_completed = col("status") == COMPLETED
    attempts = (
        import_log.filter(col("operation") == IMPORT_ATTENDANCE)
        .groupBy("batch_id")
        .agg(
            F.sum(when(is_completed, col("rows_affected"))).alias("rows_affected"),
            count_if(is_completed).alias("completed_attempts"),
            count_if(col("status") == FAILED).alias("failed_attempts"),
        )
    )
    fact_counts = punches.groupBy("batch_id").agg(count("*").alias("fact_rows"))
    return fact_counts.join(attempts, "batch_id", "right").fillna({"fact_rows": 0})


def reconcile_staged_rows(warehouse: Warehouse) -> DataFrame:
    """Count staged rows by batch and expected import outcome, so none are dropped silently.

    Also quarantines rows with an unknown card or invalid direction, unless already quarantined.
    """
    staged = warehouse.read(PUNCH_RAW)
    completed = get_completed_batches(warehouse.read(IMPORT_LOG), IMPORT_ATTENDANCE)
    validated = materialize(
        events.screen_rows(staged, warehouse.read(DIM_USER), completed)
    )

    rejected = validated.filter(
        col("outcome").isin(events.UNKNOWN_USER, events.BAD_DIRECTION)
    )
    new_rejects = filter_new_rows(
        rejected, warehouse.read(PUNCH_QUARANTINE), PUNCH_QUARANTINE.key
    )
    warehouse.append(
        PUNCH_QUARANTINE, new_rejects.withColumnRenamed("outcome", "reason")
    )

    return (
        events.row_outcomes(
            validated, warehouse.read(FACT_PUNCH, collect_punch_dates(staged))
        )
        .groupBy("batch_id", "outcome")
        .agg(count("*").alias("row_count"), F.min("stg_id").alias("first_stg_id"))
    )


def recover_late_cards(warehouse: Warehouse, label: str = "late-cards") -> ImportResult:
    """Backfill punches from any batch whose card was registered late by the user feed."""
    with logged_run(warehouse, RECOVER_PUNCHES, [label], USER_CHANGES.name) as run:
        cards = events.late_cards(
            warehouse.read(DIM_USER), warehouse.read(USER_CHANGES)
        )
        write = write_new_events(
            warehouse, warehouse.read(PUNCH_RAW), materialize(cards)
        )
        run.complete(
            {label: write.row_count}, write, marks=days_to_close(warehouse, write)
        )
        return ImportResult(run.attempts, write.folders)


def backfill_punch_hashes(warehouse: Warehouse) -> PendingWrite:
    """Rewrite the punch table partitioned by day. The write computes each row's hash."""
    return warehouse.replace(FACT_PUNCH, warehouse.read(FACT_PUNCH).drop("row_hash"))


def _count_rows_per_batch(
    warehouse: Warehouse, write: PendingWrite, batch_ids: Sequence[str]
) -> dict[str, int]:
    if len(batch_ids) == 1:
        return {batch_ids[0]: write.row_count}
    counts = warehouse.read_load(write).groupBy("batch_id").count().collect()
    return dict.fromkeys(batch_ids, 0) | dict(counts)
