"""Jobs that maintain the SCD Type 2 student history: merges, initial load and repairs."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col

from rollbook.functions.dates import timestamp_literal, utc_now
from rollbook.functions.text import row_hash
from rollbook.operators import scd2
from rollbook.operators.constraints import ConstraintViolation, require_unique
from rollbook.operators.timelines import repair_timelines
from rollbook.operators.updates import filter_new_rows
from rollbook.plans.import_log import (
    Attempt,
    iter_distinct_chunks,
    logged_run,
    exclude_completed_batches,
)
from rollbook.schemas import DIM_STUDENT_SCD2, IMPORT_LOG, SNAPSHOT_QUARANTINE, STUDENTS
from rollbook.sources.scratch import materialize
from rollbook.sources.snapshots import VALID, parse_snapshots, filter_valid_records
from rollbook.sources.warehouse import PendingWrite, Warehouse

MERGE_STUDENTS = "MERGE_STUDENTS"

# Batches merged together share one shuffle and one rewrite, but each one grows the query plan.
BATCHES_PER_LOAD = 8

# Metadata key listing the folders verified to have at most one current version per student.
_VERIFIED_HISTORY_MARK = "verified_history"


def validate_snapshots(warehouse: Warehouse, snapshots_df: DataFrame) -> DataFrame:
    """Parse payloads without merging them, and quarantine bad payloads and invalid records."""
    parsed_df = materialize(parse_snapshots(snapshots_df))
    warehouse.publish(_write_quarantine(warehouse, _get_invalid_records(parsed_df)))
    return parsed_df


def merge_snapshots(
    warehouse: Warehouse,
    snapshots_df: DataFrame,
    repair_timeline: bool = True,
    refuse_conflicts: bool = False,
    batches_per_load: int = BATCHES_PER_LOAD,
) -> list[Attempt]:
    """Merge all snapshot batches not yet logged as completed, in ascending order.

    See ``scd2.merge_batches`` for the merge rules and ``repair_timeline``. Conflicting records for
    a student are quarantined, or raise an error if ``refuse_conflicts`` is set.
    """
    batches_df = snapshots_df.select(
        "batch_no", col("batch_no").cast("string").alias("batch_id")
    )
    pending_df = exclude_completed_batches(
        batches_df.distinct(), warehouse.read(IMPORT_LOG), MERGE_STUDENTS
    )
    attempts = []
    for batch_numbers in iter_distinct_chunks(pending_df, "batch_no", batches_per_load):
        group_df = snapshots_df.filter(col("batch_no").isin(batch_numbers))
        attempts += _merge_batch_group(
            warehouse, group_df, batch_numbers, repair_timeline, refuse_conflicts
        )
    return attempts


def merge_snapshot_batch(
    warehouse: Warehouse,
    snapshots_df: DataFrame,
    batch_no: int,
    repair_timeline: bool = True,
    refuse_conflicts: bool = False,
) -> list[Attempt]:
    """Merge a single batch, unless it has already been merged."""
    batch_df = snapshots_df.filter(col("batch_no") == batch_no)
    return merge_snapshots(warehouse, batch_df, repair_timeline, refuse_conflicts)


def iter_merge_results(
    history_df: DataFrame, records_df: DataFrame
) -> Iterator[scd2.MergeResult]:
    """Merge valid records into a history by batch group, yielding each result without saving it."""
    for batch_numbers in list(
        iter_distinct_chunks(records_df, "batch_no", BATCHES_PER_LOAD)
    ) or [[]]:
        result = scd2.merge_batches(history_df, records_df, STUDENTS, batch_numbers)
        history_df = result.history
        yield result


def load_initial_history(warehouse: Warehouse, snapshots_df: DataFrame) -> PendingWrite:
    """Rebuild the history from the full snapshot archive and overwrite the table."""
    parsed_df = materialize(parse_snapshots(snapshots_df))
    arrival_order = ["batch_no", "payload_id", "position"]
    versions_df = scd2.build_history(
        filter_valid_records(parsed_df), STUDENTS, arrival_order
    )
    history_write = warehouse.write(
        DIM_STUDENT_SCD2, versions_df, warehouse.folders(DIM_STUDENT_SCD2)
    )
    quarantine_write = _write_quarantine(warehouse, _get_invalid_records(parsed_df))
    warehouse.publish(
        history_write,
        quarantine_write,
        marks=_verify_current_versions(warehouse, history_write),
    )
    return history_write


def repair_history(warehouse: Warehouse) -> DataFrame:
    """Rewrite the history with contiguous timelines and return it with a ``repaired`` column."""
    repaired_df = materialize(
        repair_timelines(warehouse.read(DIM_STUDENT_SCD2), STUDENTS)
    )
    warehouse.replace(DIM_STUDENT_SCD2, repaired_df)
    return repaired_df


def _merge_batch_group(
    warehouse: Warehouse,
    snapshots_df: DataFrame,
    batch_numbers: Sequence[int],
    repair_timeline: bool,
    refuse_conflicts: bool,
) -> list[Attempt]:
    with logged_run(
        warehouse, MERGE_STUDENTS, [str(batch_no) for batch_no in batch_numbers]
    ) as run:
        parsed_df = materialize(parse_snapshots(snapshots_df))
        valid_df = filter_valid_records(parsed_df)
        folders = warehouse.folders_for(DIM_STUDENT_SCD2, valid_df)
        existing_df = _filter_student_versions(
            warehouse.read_folders(DIM_STUDENT_SCD2, folders), valid_df
        )
        result = scd2.merge_batches(
            existing_df, valid_df, STUDENTS, batch_numbers, repair_timeline
        )
        if refuse_conflicts and (conflict := result.rejected.first()):
            raise ConstraintViolation(
                f"A student has conflicting records: {conflict.asDict()}"
            )
        rejected_df = _get_invalid_records(parsed_df).unionByName(
            result.rejected, allowMissingColumns=True
        )
        accepted_counts = dict(result.accepted.groupBy("batch_no").count().collect())
        history_write = _write_changed_students(warehouse, result)
        run.complete(
            {
                str(batch_no): accepted_counts.get(batch_no, 0)
                for batch_no in batch_numbers
            },
            history_write,
            _write_quarantine(warehouse, rejected_df),
            marks=_verify_current_versions(warehouse, history_write),
        )
        return run.attempts


def _filter_student_versions(
    versions_df: DataFrame, records_df: DataFrame
) -> DataFrame:
    return versions_df.join(
        records_df.select(*STUDENTS.keys), list(STUDENTS.keys), "left_semi"
    )


def _write_changed_students(
    warehouse: Warehouse, result: scd2.MergeResult
) -> PendingWrite:
    """Rewrite only the buckets that contain students with a new version."""
    folders = warehouse.folders_for(DIM_STUDENT_SCD2, result.accepted)
    existing_df = warehouse.read_folders(DIM_STUDENT_SCD2, folders)
    versions_df = _filter_student_versions(result.history, result.accepted).unionByName(
        filter_new_rows(existing_df, result.accepted, STUDENTS.keys)
    )
    defaults = {
        "row_hash": coalesce("row_hash", row_hash(*STUDENTS.tracked)),
        "valid_from_dt": coalesce("valid_from_dt", timestamp_literal(utc_now())),
    }
    return warehouse.write(
        DIM_STUDENT_SCD2, versions_df.withColumns(defaults), folders, fill_ids=True
    )


def _verify_current_versions(
    warehouse: Warehouse, pending_write: PendingWrite
) -> dict[str, list[str]]:
    """Raise if publishing the write would leave a student with multiple current versions.

    Only buckets changed since the last check are read. Returns the metadata that tracks this.
    """
    folders = (
        set(warehouse.folders(DIM_STUDENT_SCD2))
        .difference(pending_write.replaces)
        .union(pending_write.folders)
    )
    verified_paths = set(warehouse.mark(_VERIFIED_HISTORY_MARK, []))
    if changed_partitions := {
        folder.partition for folder in folders if folder.path not in verified_paths
    }:
        folders_to_check = [
            f
            for f in folders
            if None in changed_partitions or f.partition in {None, *changed_partitions}
        ]
        current_df = warehouse.read_folders(DIM_STUDENT_SCD2, folders_to_check).filter(
            "is_current"
        )
        require_unique(current_df, STUDENTS.keys, "current version")
    return {_VERIFIED_HISTORY_MARK: sorted(folder.path for folder in folders)}


def _write_quarantine(warehouse: Warehouse, df: DataFrame) -> PendingWrite:
    new_df = filter_new_rows(
        df, warehouse.read(SNAPSHOT_QUARANTINE), SNAPSHOT_QUARANTINE.key
    )
    return warehouse.write(SNAPSHOT_QUARANTINE, new_df)


def _get_invalid_records(parsed_df: DataFrame) -> DataFrame:
    return parsed_df.filter(col("outcome") != VALID).withColumnRenamed(
        "outcome", "reason"
    )
