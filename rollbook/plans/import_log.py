"""Import log with one row per batch attempt, used to make jobs idempotent."""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import astuple, dataclass, replace
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc

from rollbook.functions.dates import utc_now
from rollbook.operators.joins import exclude_keys
from rollbook.rules import MAX_TEXT_LENGTHS
from rollbook.schemas import IMPORT_LOG
from rollbook.sources.row_audit import named_job
from rollbook.sources.values import create_literal_df
from rollbook.sources.warehouse import PendingWrite, Warehouse

# Attempt statuses.
RUNNING = "RUNNING"
COMPLETED = "COMPLETED"
SKIPPED = "SKIPPED_IDEMPOTENT"
FAILED = "FAILED"

# Every run adds a folder to the log. At this threshold, the run compacts them into one.
MOST_LOG_FOLDERS = 16


@dataclass(frozen=True, kw_only=True)
class Attempt:
    """A row of the import log."""

    log_id: int
    batch_id: str
    operation: str
    source: str | None
    started_at: datetime
    finished_at: datetime | None = None
    status: str = RUNNING
    rows_affected: int | None = None
    error_message: str | None = None
    executed_by: str


class LoggedRun:
    """Attempts for one or more batches processed together, logged as RUNNING on creation.

    If the process crashes they stay RUNNING. This does not block retries, because only COMPLETED
    batches are skipped.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        operation: str,
        batch_ids: Sequence[str],
        source: str | None = None,
    ):
        self._warehouse = warehouse
        common_fields = {
            "operation": operation,
            "source": source,
            "started_at": utc_now(),
            "executed_by": warehouse.spark.sparkContext.sparkUser(),
        }
        self.attempts = [
            Attempt(log_id=log_id, batch_id=batch_id, **common_fields)
            for log_id, batch_id in enumerate(
                batch_ids, start=warehouse.last_id(IMPORT_LOG) + 1
            )
        ]
        self._running = warehouse.append(IMPORT_LOG, self._as_rows(self.attempts))

    @property
    def is_running(self) -> bool:
        """Whether any attempt is still RUNNING."""
        return any(attempt.status == RUNNING for attempt in self.attempts)

    def complete(
        self,
        row_counts: Mapping[str, int],
        *pending_writes: PendingWrite,
        marks: Mapping[str, object] | None = None,
    ) -> None:
        """Atomically publish the pending writes and log their batches as COMPLETED.

        Batches missing from ``row_counts`` are logged as skipped.
        """
        finished_attempts = [
            (
                replace(
                    attempt,
                    status=COMPLETED,
                    rows_affected=row_counts[attempt.batch_id],
                )
                if attempt.batch_id in row_counts
                else replace(attempt, status=SKIPPED)
            )
            for attempt in self.attempts
        ]
        self._finish(finished_attempts, pending_writes, marks)

    def fail(self, error: BaseException) -> None:
        """Log all attempts as FAILED, truncating the error message to the column's length limit."""
        message = (str(error) or repr(error))[
            : MAX_TEXT_LENGTHS["import_log"]["error_message"]
        ]
        # Refresh first: if a concurrent publish caused the error, it would fail this write too.
        self._warehouse.refresh()
        self._finish(
            [replace(a, status=FAILED, error_message=message) for a in self.attempts]
        )

    def _finish(
        self,
        attempts: Sequence[Attempt],
        pending_writes: Sequence[PendingWrite] = (),
        marks: Mapping[str, object] | None = None,
    ) -> None:
        now = utc_now()
        attempts = [replace(a, finished_at=max(now, a.started_at)) for a in attempts]
        warehouse, log_df, replaced_folders = (
            self._warehouse,
            self._as_rows(attempts),
            self._running.folders,
        )
        if len(folders := warehouse.folders(IMPORT_LOG)) >= MOST_LOG_FOLDERS:
            existing_df = warehouse.read_folders(
                IMPORT_LOG, [f for f in folders if f not in replaced_folders]
            )
            log_df, replaced_folders = (
                existing_df.unionByName(log_df).hint("rebalance"),
                folders,
            )
        warehouse.publish(
            *pending_writes,
            warehouse.write(IMPORT_LOG, log_df, replaced_folders),
            marks=marks,
        )
        self.attempts = attempts

    def _as_rows(self, attempts: Sequence[Attempt]) -> DataFrame:
        attempts_df = create_literal_df(
            self._warehouse.spark, map(astuple, attempts), IMPORT_LOG.ddl
        )
        return attempts_df.coalesce(1)


@contextmanager
def logged_run(
    warehouse: Warehouse,
    operation: str,
    batch_ids: Sequence[str],
    source: str | None = None,
) -> Iterator[LoggedRun]:
    """Log attempts as RUNNING for the caller to complete. On error, log FAILED and re-raise."""
    run = LoggedRun(warehouse, operation, batch_ids, source)
    try:
        with named_job(operation.lower()):
            yield run
    except Exception as error:
        try:
            if run.is_running:
                run.fail(error)
        except Exception as logging_error:
            error.add_note(
                f"The attempt could not be logged as {FAILED}: {logging_error!r}"
            )
        raise


def get_completed_batches(log_df: DataFrame, operation: str) -> DataFrame:
    """Return each distinct ``batch_id`` with a completed attempt for the operation."""
    completed_df = log_df.filter(
        (col("operation") == operation) & (col("status") == COMPLETED)
    )
    return completed_df.select("batch_id").distinct()


def exclude_completed_batches(
    df: DataFrame, log_df: DataFrame, operation: str
) -> DataFrame:
    """Return the rows whose ``batch_id`` is still pending for the operation."""
    return exclude_keys(df, get_completed_batches(log_df, operation), "batch_id")


def get_pending_batch_ids(
    warehouse: Warehouse, operation: str, batch_ids: Sequence[str]
) -> list[str]:
    """Return the ``batch_ids`` not yet logged as completed for the operation."""
    log_df = warehouse.read(IMPORT_LOG).filter(col("batch_id").isin(list(batch_ids)))
    completed_ids = {
        row.batch_id for row in get_completed_batches(log_df, operation).collect()
    }
    return [batch_id for batch_id in batch_ids if batch_id not in completed_ids]


def iter_distinct_chunks(df: DataFrame, column: str, chunk_size: int) -> Iterator[list]:
    """Yield a column's distinct values in sorted chunks, to support backlogs of any size."""
    remaining_df = distinct_df = df.select(column).distinct()
    while chunk := [row[0] for row in remaining_df.orderBy(column).take(chunk_size)]:
        yield chunk
        if len(chunk) < chunk_size:
            return
        remaining_df = distinct_df.filter(col(column) > chunk[-1])


def get_latest_attempts(log_df: DataFrame, operation: str, limit: int = 5) -> DataFrame:
    """Return the most recent attempts for an operation, newest first."""
    return (
        log_df.filter(col("operation") == operation)
        .select(
            "log_id", "batch_id", "status", "rows_affected", "started_at", "finished_at"
        )
        .orderBy(desc("log_id"))
        .limit(limit)
    )
