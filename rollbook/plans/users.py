"""Apply change feeds to the user dimension and export the user directory."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, struct

from rollbook.operators.changes import (
    CHANGE_ORDER,
    DELETE,
    apply_changes,
    get_latest_changes,
)
from rollbook.operators.updates import filter_new_rows
from rollbook.plans.import_log import Attempt, logged_run
from rollbook.reports.people import directory
from rollbook.schemas import DIM_USER, USER_ATTRIBUTES, USER_LAST_CHANGE
from rollbook.sources.scratch import materialize
from rollbook.sources.warehouse import PendingWrite, Warehouse

UPSERT_USERS = "UPSERT_USERS"


def get_unapplied_changes(warehouse: Warehouse, feed: DataFrame) -> DataFrame:
    """Return each user's latest change in the feed, unless it or a newer one was already applied.

    The last applied change is retained even after a delete, so a late-arriving older change cannot
    overwrite a newer one or restore a deleted user.
    """
    folders = warehouse.folders_for(USER_LAST_CHANGE, feed)
    change_order = struct(*CHANGE_ORDER)
    applied = warehouse.read_folders(USER_LAST_CHANGE, folders)
    return materialize(
        get_latest_changes(feed, DIM_USER.key)
        .join(
            applied.select("user_id", change_order.alias("applied")), "user_id", "left"
        )
        .filter(col("applied").isNull() | (change_order > col("applied")))
        .drop("applied")
    )


def write_changed_users(
    warehouse: Warehouse, changes: DataFrame
) -> tuple[PendingWrite, PendingWrite]:
    """Rewrite the buckets affected by ``get_unapplied_changes`` output, for the caller to commit."""
    folders = warehouse.folders_for(DIM_USER, changes)
    existing = warehouse.read_folders(DIM_USER, folders)
    users = apply_changes(existing, changes, DIM_USER.key, list(USER_ATTRIBUTES))

    last_change_folders = warehouse.folders_for(USER_LAST_CHANGE, changes)
    applied = warehouse.read_folders(USER_LAST_CHANGE, last_change_folders)
    last_changes = filter_new_rows(applied, changes, DIM_USER.key).union(
        changes.select(*applied.columns)
    )
    return (
        warehouse.write(DIM_USER, users, folders),
        warehouse.write(USER_LAST_CHANGE, last_changes, last_change_folders),
    )


def upsert_users(
    warehouse: Warehouse, feed: DataFrame, label: str = "user-feed"
) -> Attempt:
    """Apply a change feed idempotently, handling duplicates, late-arriving rows and deletes.

    The attempt is logged under ``label`` with the number of users upserted or deleted.
    """
    with logged_run(warehouse, UPSERT_USERS, [label]) as run:
        changes = get_unapplied_changes(warehouse, feed)
        users_write, last_change_write = write_changed_users(warehouse, changes)
        is_delete = col("op") == DELETE
        existing = warehouse.read_folders(DIM_USER, users_write.replaces)
        deleted = changes.filter(is_delete).join(existing, "user_id", "left_semi")
        rows_affected = changes.filter(~is_delete).unionByName(deleted).count()
        run.complete({label: rows_affected}, users_write, last_change_write)
        return run.attempts[0]


def export_directory(
    users: DataFrame, path: str, file_format: str = "parquet"
) -> DataFrame:
    """Write the user directory to ``path``, which must not already exist, and read it back."""
    df = directory(users)
    df.write.format(file_format).save(path)
    return users.sparkSession.read.schema(df.schema).format(file_format).load(path)
