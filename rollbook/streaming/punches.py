"""Streaming jobs that stage card reader files, import punches and update daily attendance."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from rollbook.operators.attendance import (
    STANDARD_RULES,
    AttendanceRules,
    build_daily_attendance,
    summarize_days,
)
from rollbook.operators.events import valid_events
from rollbook.plans.import_log import logged_run, exclude_completed_batches
from rollbook.plans.imports import IMPORT_ATTENDANCE, days_to_close, write_new_events
from rollbook.plans.staging import filter_unstaged, report_ignored_files, stage_lines
from rollbook.schemas import DIM_USER, FACT_DAILY_ATTENDANCE, IMPORT_LOG
from rollbook.sources.warehouse import Warehouse
from rollbook.streaming.increments import Increment, start_job, write_merged

STREAM_ATTENDANCE = "STREAM_ATTENDANCE"


def start_staging(
    warehouse: Warehouse,
    lines_df: DataFrame,
    every: str | None = None,
    landing_dir: str | None = None,
) -> StreamingQuery:
    """Stage each file from ``punch_files.stream_lines`` exactly once, as it arrives.

    If ``landing_dir`` is set, each micro-batch also reports the files that the stream ignores.
    """

    def process_micro_batch(batch: Increment) -> None:
        if landing_dir:
            report_ignored_files(warehouse, landing_dir)
        stage_lines(warehouse, filter_unstaged(warehouse, batch.rows), batch.marks)

    return start_job(warehouse, "stage_files", lines_df, process_micro_batch, every)


def start_import(
    warehouse: Warehouse, staged_df: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Import each staged event exactly once, even if it arrives late or is duplicated.

    An import batch may span micro-batches, so each is logged under its own label and never marks
    an import batch complete. Rows of batches already completed by a batch import are skipped.
    """

    def process_micro_batch(batch: Increment) -> None:
        with logged_run(warehouse, STREAM_ATTENDANCE, [batch.label]) as run:
            pending_df = exclude_completed_batches(
                batch.rows, warehouse.read(IMPORT_LOG), IMPORT_ATTENDANCE
            )
            write = write_new_events(warehouse, pending_df, warehouse.read(DIM_USER))
            marks = {**batch.marks, **days_to_close(warehouse, write)}
            run.complete({batch.label: write.row_count}, write, marks=marks)

    return start_job(warehouse, "import_punches", staged_df, process_micro_batch, every)


def start_daily_attendance(
    warehouse: Warehouse,
    staged_df: DataFrame,
    every: str | None = None,
    rules: AttendanceRules = STANDARD_RULES,
) -> StreamingQuery:
    """Upsert daily attendance for users with punches, updating earlier days for late data."""

    def process_micro_batch(batch: Increment) -> None:
        daily_df = build_daily_attendance(
            valid_events(batch.rows, warehouse.read(DIM_USER)), rules
        )
        write = write_merged(
            warehouse,
            FACT_DAILY_ATTENDANCE,
            daily_df,
            lambda df: summarize_days(df, rules),
        )
        warehouse.publish(write, marks=batch.marks)

    return start_job(
        warehouse, "daily_attendance", staged_df, process_micro_batch, every
    )
