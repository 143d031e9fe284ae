"""Streaming jobs that maintain the user dimension and the student history."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from rollbook.plans.history import merge_snapshots
from rollbook.plans.users import get_unapplied_changes, write_changed_users
from rollbook.schemas import DIM_USER, USER_ATTRIBUTES, USER_LAST_CHANGE
from rollbook.sources.warehouse import Warehouse
from rollbook.streaming.increments import Increment, start_job


def start_user_upserts(
    warehouse: Warehouse, change_feed_df: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Apply a streaming change feed to the user dimension, handling out-of-order changes."""

    def process_micro_batch(batch: Increment) -> None:
        changes_df = get_unapplied_changes(warehouse, batch.rows)
        warehouse.publish(
            *write_changed_users(warehouse, changes_df), marks=batch.marks
        )

    return start_job(
        warehouse, "user_upserts", change_feed_df, process_micro_batch, every
    )


def users_with_last_change(warehouse: Warehouse) -> DataFrame:
    """Return the current users, each with the id of the last change applied, if any."""
    users_df = warehouse.read(DIM_USER).join(
        warehouse.read(USER_LAST_CHANGE), "user_id", "left"
    )
    return users_df.select(
        "user_id", *USER_ATTRIBUTES, col("change_id").alias("last_change_id")
    )


def start_history_merge(
    warehouse: Warehouse,
    snapshots: DataFrame,
    every: str | None = None,
    repair_timeline: bool = True,
) -> StreamingQuery:
    """Merge snapshot batches as they arrive. Batches must arrive complete and in ascending order.

    Each merged batch is committed with its import log entry, so no checkpoint mark is needed.
    """

    def process_micro_batch(batch: Increment) -> None:
        merge_snapshots(warehouse, batch.rows, repair_timeline)

    return start_job(warehouse, "history_merge", snapshots, process_micro_batch, every)
