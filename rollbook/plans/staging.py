"""Load reader files into the staging table, exactly once per file."""

from __future__ import annotations

import logging
from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit

from rollbook.operators.joins import lookup_join, exclude_keys
from rollbook.operators.updates import filter_new_rows
from rollbook.plans.import_log import iter_distinct_chunks
from rollbook.schemas import IGNORED_FILE, LINE_QUARANTINE, PUNCH_RAW, STAGED_FILE
from rollbook.sources import punch_files
from rollbook.sources.punch_files import FIELDS, SKIPPED, STAGED
from rollbook.sources.scratch import materialize
from rollbook.sources.warehouse import Warehouse

logger = logging.getLogger(__name__)

FILES_PER_LOAD = 50_000


def stage_files(
    warehouse: Warehouse, landing_dir: str, files_per_load: int = FILES_PER_LOAD
) -> int:
    """Stage all new files in the landing directory and return the staged row count.

    Already staged files can remain in the directory; they are not read again.
    """
    spark = warehouse.spark
    report_ignored_files(warehouse, landing_dir)
    new_files = filter_unstaged(warehouse, punch_files.list_files(spark, landing_dir))
    return sum(
        stage_lines(warehouse, punch_files.read_lines(spark, paths))
        for paths in iter_distinct_chunks(new_files, "path", files_per_load)
    )


def report_ignored_files(warehouse: Warehouse, landing_dir: str) -> None:
    """Record newly ignored files in ``ignored_file`` and log a warning if there are any."""
    ignored = punch_files.list_ignored_files(warehouse.spark, landing_dir)
    newly_ignored = filter_new_rows(
        ignored, warehouse.read(IGNORED_FILE), IGNORED_FILE.key
    )
    if count := newly_ignored.count():
        warehouse.append(IGNORED_FILE, newly_ignored)
        logger.warning(
            "Ignored %d files in %s; see %s", count, landing_dir, IGNORED_FILE.name
        )


def filter_unstaged(warehouse: Warehouse, df: DataFrame) -> DataFrame:
    """Return the files or lines whose ``landing_path`` is not recorded in ``STAGED_FILE``."""
    return exclude_keys(df, warehouse.read(STAGED_FILE), "landing_path")


def stage_lines(
    warehouse: Warehouse, lines: DataFrame, markers: Mapping[str, object] | None = None
) -> int:
    """Stage valid lines, quarantine malformed ones and record per-file stats in one commit."""
    parsed = materialize(punch_files.parse_lines(lines))
    outcome = col("outcome")
    is_rejected = col("rejected_line").isNotNull()
    file_stats = parsed.groupBy("landing_path").agg(
        count_if(outcome == STAGED).alias("staged_lines"),
        count_if(is_rejected).alias("rejected_lines"),
        count_if(outcome == SKIPPED).alias("skipped_lines"),
        F.min("punch_at").alias("first_punch_at"),
        F.max("punch_at").alias("last_punch_at"),
    )
    stats_write = warehouse.write(
        STAGED_FILE, punch_files.with_batch_and_file_name(file_stats)
    )

    file_lookup = warehouse.read_load(stats_write).select(
        "landing_path", "batch_id", "file_name"
    )
    enriched = lookup_join(parsed, file_lookup, "landing_path", "inner")
    rejected = enriched.filter(is_rejected).withColumnsRenamed(
        {"outcome": "reason", "rejected_line": "line_text"}
    )
    raw_write = warehouse.write(PUNCH_RAW, enriched.filter(outcome == STAGED))
    warehouse.publish(
        raw_write,
        stats_write,
        warehouse.write(LINE_QUARANTINE, rejected),
        marks=markers,
    )
    return raw_write.row_count


def get_staging_outcomes(warehouse: Warehouse) -> DataFrame:
    """Return staged lines with their fields and rejected lines with their reason and raw text."""
    staged = warehouse.read(PUNCH_RAW).select(
        "batch_id", "file_name", lit(STAGED).alias("outcome"), *FIELDS
    )
    rejected = warehouse.read(LINE_QUARANTINE).selectExpr(
        "batch_id", "file_name", "reason AS outcome", "line_text AS rejected_line"
    )
    return staged.unionByName(rejected, allowMissingColumns=True)


def summarize_staged_files(warehouse: Warehouse) -> DataFrame:
    """Return line counts and the punch time range per source file, aggregated across its parts."""
    count_cols = ["staged_lines", "rejected_lines", "skipped_lines"]
    return (
        warehouse.read(STAGED_FILE)
        .groupBy("batch_id", "file_name")
        .agg(
            *[F.sum(name).alias(name) for name in count_cols],
            F.min("first_punch_at").alias("first_punch_at"),
            F.max("last_punch_at").alias("last_punch_at"),
        )
    )
