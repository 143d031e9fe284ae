"""Queries for staged punch imports and the import log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import col, row_number

from rollbook.functions.text import to_hex
from rollbook.plans import import_log, imports
from rollbook.queries.fragments import COMPLETED, NEW_EVENTS, PUNCH_HASH, VALID_EVENTS
from rollbook.queries.setting import (
    BATCH_ID,
    read,
    read_tables,
    create_scratch_warehouse,
)
from rollbook.schemas import EVENT_KEY, FACT_PUNCH, IMPORT_LOG, PUNCH_RAW
from rollbook.sources.scratch import materialize

COUNT_STAGED = "COUNT_STAGED"


def import_attendance_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import one staged batch and read back the inserted events."""
    warehouse = create_scratch_warehouse(spark, data_dir)
    imported = imports.import_batch(warehouse, BATCH_ID, source=PUNCH_RAW.name)
    return warehouse.read_folders(FACT_PUNCH, imported.folders).select(
        "punch_id", *EVENT_KEY, to_hex("row_hash").alias("row_hash"), "batch_id"
    )


IMPORT_ATTENDANCE_BATCH_SQL = f"""
WITH {VALID_EVENTS}, {COMPLETED}
SELECT DISTINCT user_id, punch_at, device_id, direction, {PUNCH_HASH} AS row_hash, batch_id
FROM valid ANTI JOIN fact_punch USING (user_id, punch_at, device_id, direction)
WHERE batch_id = '{BATCH_ID}' AND batch_id NOT IN (FROM completed)
"""


def import_attendance_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import all pending batches and return the full punch table with new events flagged."""
    warehouse = create_scratch_warehouse(spark, data_dir)
    is_new = col("punch_id") > warehouse.last_id(FACT_PUNCH)
    imports.import_backlog(warehouse, source=PUNCH_RAW.name)
    return warehouse.read(FACT_PUNCH).select(
        *EVENT_KEY, "batch_id", is_new.alias("is_new")
    )


IMPORT_ATTENDANCE_BACKLOG_SQL = f"""
WITH {NEW_EVENTS}
SELECT user_id, punch_at, device_id, direction, batch_id, false AS is_new FROM fact_punch
UNION ALL SELECT *, true FROM new_events
"""


def imported_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Submit every staged batch, completed or not, and return the inserted events with hashes."""
    warehouse = create_scratch_warehouse(spark, data_dir)
    imported = imports.import_requested(
        warehouse, warehouse.read(PUNCH_RAW), PUNCH_RAW.name
    )
    return warehouse.read_folders(FACT_PUNCH, imported.folders).select(
        *EVENT_KEY, "batch_id", to_hex("row_hash").alias("row_hash")
    )


IMPORTED_EVENTS_SQL = (
    f"WITH {NEW_EVENTS} SELECT *, {PUNCH_HASH} AS row_hash FROM new_events"
)


def batch_decisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the action an import would take per known batch: skip, complete as empty or load."""
    return imports.summarize_batches(
        *read_tables(spark, data_dir, PUNCH_RAW, IMPORT_LOG)
    )


_KNOWN_BATCHES = """batches AS (
    SELECT batch_id FROM punch_raw
    UNION SELECT batch_id FROM import_log WHERE operation = 'IMPORT_ATTENDANCE')"""

BATCH_DECISIONS_SQL = f"""
WITH {_KNOWN_BATCHES}, {COMPLETED}
SELECT batch_id, count(stg_id) AS staged_rows,
    CASE WHEN batch_id IN (FROM completed) THEN 'skip'
         WHEN staged_rows = 0 THEN 'complete_empty' ELSE 'load' END AS decision
FROM batches LEFT JOIN punch_raw USING (batch_id)
GROUP BY batch_id
"""


def import_attempt_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Submit every known batch for import twice and return the resulting log rows."""
    warehouse = create_scratch_warehouse(spark, data_dir)
    is_new = col("log_id") > warehouse.last_id(IMPORT_LOG)
    requests = materialize(batch_decisions(spark, data_dir))
    for _ in range(2):
        imports.import_requested(warehouse, requests, source=PUNCH_RAW.name)
    attempt_no = row_number().over(Window.partitionBy("batch_id").orderBy("log_id"))
    outcome_columns = ["status", "rows_affected", "started_at", "finished_at"]
    new_log_rows = warehouse.read(IMPORT_LOG).filter(is_new)
    return new_log_rows.select(
        "log_id", "batch_id", attempt_no.alias("attempt"), *outcome_columns
    )


IMPORT_ATTEMPT_LOG_SQL = f"""
WITH {_KNOWN_BATCHES}, {NEW_EVENTS},
requests AS (
    SELECT batch_id, attempt, attempt = 2 OR batch_id IN (FROM completed) AS is_done
    FROM batches, (VALUES (1), (2)) AS t(attempt))
SELECT batch_id, attempt, if(is_done, 'SKIPPED_IDEMPOTENT', 'COMPLETED') AS status,
    if(is_done, NULL, count(user_id)) AS rows_affected
FROM requests LEFT JOIN new_events USING (batch_id)
GROUP BY batch_id, attempt, is_done
"""


def _select_count_attempts(log: DataFrame) -> DataFrame:
    is_finished = col("finished_at").isNotNull()
    return log.filter(col("operation") == COUNT_STAGED).select(
        "batch_id",
        "source",
        "status",
        "rows_affected",
        is_finished.alias("is_finished"),
    )


def started_attempts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Start a row count attempt for each staged batch and return the in-progress log rows."""
    warehouse = create_scratch_warehouse(spark, data_dir)
    staged = warehouse.read(PUNCH_RAW)
    for batch_ids in import_log.iter_distinct_chunks(
        staged, "batch_id", imports.BATCHES_PER_LOAD
    ):
        import_log.LoggedRun(warehouse, COUNT_STAGED, batch_ids, PUNCH_RAW.name)
    return _select_count_attempts(warehouse.read(IMPORT_LOG))


STARTED_ATTEMPTS_SQL = """
SELECT DISTINCT batch_id, 'punch_raw' AS source, 'RUNNING' AS status,
    NULL::BIGINT AS rows_affected, false AS is_finished
FROM punch_raw
"""


def finished_attempts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each staged batch's rows in a logged run and return the completed log rows."""
    warehouse = create_scratch_warehouse(spark, data_dir)
    staged = warehouse.read(PUNCH_RAW)
    for batch_ids in import_log.iter_distinct_chunks(
        staged, "batch_id", imports.BATCHES_PER_LOAD
    ):
        with import_log.logged_run(
            warehouse, COUNT_STAGED, batch_ids, PUNCH_RAW.name
        ) as run:
            counts = warehouse.read(PUNCH_RAW, batch_ids).groupBy("batch_id").count()
            run.complete(dict(counts.collect()))
    return _select_count_attempts(warehouse.read(IMPORT_LOG))


FINISHED_ATTEMPTS_SQL = """
SELECT batch_id, 'punch_raw' AS source, 'COMPLETED' AS status,
    count(*) AS rows_affected, true AS is_finished
FROM punch_raw GROUP BY batch_id
"""


def import_row_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the staged rows that an import would insert or drop, by batch and reason."""
    return imports.reconcile_staged_rows(create_scratch_warehouse(spark, data_dir))


IMPORT_ROW_OUTCOMES_SQL = f"""
WITH {COMPLETED},
screened AS (
    SELECT stg_id, r.batch_id, u.user_id, r.punch_at, r.device_id,
        upper(trim(r.direction, ' ')) AS clean,
        CASE WHEN r.batch_id IN (FROM completed) THEN 'batch_completed'
             WHEN u.user_id IS NULL THEN 'unknown_user'
             WHEN clean NOT IN ('IN', 'OUT') THEN 'bad_direction'
             WHEN punch_id IS NOT NULL THEN 'already_loaded' END AS early
    FROM punch_raw r
    LEFT JOIN dim_user u ON external_ref = user_external_ref
    LEFT JOIN fact_punch f ON f.user_id = u.user_id AND f.punch_at = r.punch_at
        AND f.device_id = r.device_id AND f.direction = upper(trim(r.direction, ' '))),
numbered AS (
    SELECT *, row_number() OVER (
        PARTITION BY early, user_id, punch_at, device_id, clean ORDER BY batch_id, stg_id) AS n
    FROM screened)
SELECT batch_id, coalesce(early, if(n > 1, 'repeat', 'inserted')) AS outcome,
    count(*) AS row_count, min(stg_id) AS first_stg_id
FROM numbered GROUP BY ALL
"""


def recover_unknown_card_punches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill punches for late-registered cards and read back the inserted rows."""
    warehouse = create_scratch_warehouse(spark, data_dir)
    recovered = imports.recover_late_cards(warehouse)
    return warehouse.read_folders(FACT_PUNCH, recovered.folders).select(
        *EVENT_KEY, "batch_id"
    )


RECOVER_UNKNOWN_CARD_PUNCHES_SQL = """
WITH cards AS (
    SELECT external_ref, user_id FROM user_changes ANTI JOIN dim_user USING (external_ref)
    WHERE op = 'I'
    QUALIFY row_number() OVER (
        PARTITION BY external_ref ORDER BY changed_at DESC, change_id DESC) = 1),
found AS (
    SELECT user_id, punch_at, device_id, upper(trim(direction, ' ')) AS direction, batch_id
    FROM punch_raw JOIN cards ON external_ref = user_external_ref)
SELECT user_id, punch_at, device_id, direction, min(batch_id) AS batch_id
FROM found ANTI JOIN fact_punch USING (user_id, punch_at, device_id, direction)
WHERE direction IN ('IN', 'OUT')
GROUP BY ALL
"""


def latest_import_attempts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five most recent attendance import attempts."""
    return import_log.get_latest_attempts(
        read(spark, data_dir, IMPORT_LOG), imports.IMPORT_ATTENDANCE
    )


LATEST_IMPORT_ATTEMPTS_SQL = """
SELECT log_id, batch_id, status, rows_affected, started_at, finished_at
FROM import_log WHERE operation = 'IMPORT_ATTENDANCE'
ORDER BY log_id DESC LIMIT 5
"""


def import_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile logged row counts with stored punch counts for each logged batch."""
    return imports.reconcile_imports(
        *read_tables(spark, data_dir, FACT_PUNCH, IMPORT_LOG)
    )


IMPORT_RECONCILIATION_SQL = """
SELECT batch_id, (SELECT count(*) FROM fact_punch p WHERE p.batch_id = l.batch_id) AS fact_rows,
    (sum(rows_affected) FILTER (status = 'COMPLETED'))::BIGINT AS rows_affected,
    count(*) FILTER (status = 'COMPLETED') AS completed_attempts,
    count(*) FILTER (status = 'FAILED') AS failed_attempts
FROM import_log l WHERE operation = 'IMPORT_ATTENDANCE' GROUP BY batch_id
"""


def punch_hash_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the content hash for every punch and return the stored hashes."""
    warehouse = create_scratch_warehouse(spark, data_dir)
    imports.backfill_punch_hashes(warehouse)
    return warehouse.read(FACT_PUNCH).select(
        "punch_id", to_hex("row_hash").alias("row_hash")
    )


PUNCH_HASH_BACKFILL_SQL = f"SELECT punch_id, {PUNCH_HASH} AS row_hash FROM fact_punch"
