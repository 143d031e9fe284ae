"""Change data capture (CDC) feeds and row-level audits for any keyed table.

A feed has the columns ``change_id``, ``changed_at``, ``changed_by`` and ``op``, followed by the
table's key and the full after image. Op ``D`` deletes the key and any other op upserts the row.
Changes are ordered by ``changed_at`` and ``change_id``, regardless of arrival order, and rows that
share a ``change_id`` are duplicates.

A row change has the key, an ``op`` of ``I``, ``U`` or ``D``, and the structs ``before`` and
``after``, which are null when the row does not exist.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    inline,
    lit,
    max_by,
    struct,
    when,
)

from rollbook.functions.text import struct_to_json
from rollbook.operators.ordered import lag_value, with_window_columns
from rollbook.sources.scratch import materialize

# Operation codes used in change feeds and the row audit.
INSERT, UPDATE, DELETE = "I", "U", "D"

CHANGE_ORDER = ("changed_at", "change_id")


def get_latest_changes(feed: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the latest change for each key, with the key's ``first_changed_at``."""
    non_key_cols = [name for name in feed.columns if name not in keys]
    return (
        feed.groupBy(*keys)
        .agg(
            max_by(struct(*non_key_cols), struct(*CHANGE_ORDER)).alias("latest"),
            F.min("changed_at").alias("first_changed_at"),
        )
        .select(*keys, "latest.*", "first_changed_at")
    )


def apply_changes(
    table: DataFrame,
    latest_changes: DataFrame,
    keys: Sequence[str],
    attributes: Sequence[str],
) -> DataFrame:
    """Merge the output of ``get_latest_changes`` into the table. The merge is idempotent.

    If the table has these columns, ``updated_at`` is set to the time of the change and a new row's
    ``created_at`` to the time of its key's first change.
    """
    change = col("_change")
    values = {
        name: when(change.isNull(), col(name)).otherwise(change[name])
        for name in attributes
    }
    values["updated_at"] = coalesce(change["changed_at"], "updated_at")
    values["created_at"] = coalesce("created_at", change["first_changed_at"])
    return (
        table.join(
            latest_changes.select(*keys, struct("*").alias("_change")),
            list(keys),
            "full",
        )
        .filter(change.isNull() | (change["op"] != DELETE))
        .select(
            *[
                values[name].alias(name) if name in values else name
                for name in table.columns
            ]
        )
    )


def replay_changes(
    table: DataFrame, feed: DataFrame, keys: Sequence[str], attributes: Sequence[str]
) -> DataFrame:
    """Replay the feed on top of ``table`` and return the row change produced by each event.

    An upsert to an existing key counts as an update even if no values differ. Deleting a missing
    key is a no-op.
    """
    row_image = struct(*keys, *attributes)
    metadata_cols = ["change_id", "changed_at", "changed_by"]
    events = feed.select(
        *keys, *metadata_cols, when(col("op") != DELETE, row_image).alias("after")
    )
    # The existing row has a null timestamp, so it sorts before all changes to its key.
    versions = materialize(events.distinct()).unionByName(
        table.select(*keys, row_image.alias("after")), allowMissingColumns=True
    )
    return (
        with_window_columns(versions, keys, CHANGE_ORDER, before=lag_value("after"))
        .filter(col("change_id").isNotNull() & coalesce("before", "after").isNotNull())
        .select(*keys, *metadata_cols, _operation_type().alias("op"), "before", "after")
    )


def diff_states(
    before: DataFrame,
    after: DataFrame,
    keys: Sequence[str],
    include_unchanged: bool = False,
) -> DataFrame:
    """Return the row changes between two table snapshots with the same columns.

    Each snapshot must have one row per key. Comparisons are null-safe, including on keys. A key
    change appears as a delete and an insert.
    """
    if before is None or after is None:
        raise ValueError("Both states of the table are needed.")
    if not keys:
        raise ValueError("An audit needs the table's key columns.")
    if set(before.columns) != set(after.columns):
        raise ValueError(
            f"The states differ in columns: {before.columns} and {after.columns}."
        )

    join_key = struct(*keys).alias("_key")
    row_image = struct(*before.columns)
    joined_df = before.select(join_key, row_image.alias("before")).join(
        after.select(join_key, row_image.alias("after")), "_key", "full"
    )
    if not include_unchanged:
        joined_df = joined_df.filter(~col("before").eqNullSafe(col("after")))
    return joined_df.select("_key.*", _operation_type().alias("op"), "before", "after")


def build_audit_entries(
    row_changes: DataFrame, keys: Sequence[str], table_schema: str, table_name: str
) -> DataFrame:
    """Convert row changes to audit entries with the table name and JSON-encoded key and images."""
    audit_cols = {
        "table_schema": lit(table_schema),
        "table_name": lit(table_name),
        "op": col("op"),
        "pk_json": struct_to_json(struct(*keys)),
        "before_json": struct_to_json("before"),
        "after_json": struct_to_json("after"),
    }
    metadata_cols = [
        name
        for name in row_changes.columns
        if name not in {*keys, "op", "before", "after"}
    ]
    return row_changes.select(
        *metadata_cols, *[value.alias(name) for name, value in audit_cols.items()]
    )


def get_column_changes(row_changes: DataFrame, attributes: Sequence[str]) -> DataFrame:
    """Return one row per attribute changed by an update, with ``column_name`` and ``set_to_null``."""
    before, after = col("before"), col("after")
    comparisons = [
        struct(
            lit(name).alias("column_name"),
            after[name].isNull().alias("set_to_null"),
            before[name].eqNullSafe(after[name]).alias("_same"),
        )
        for name in attributes
    ]
    updates = row_changes.filter(col("op") == UPDATE)
    compared_df = updates.select("*", inline(array(*comparisons)))
    return compared_df.filter(~col("_same")).drop("_same", "op", "before", "after")


def _operation_type() -> Column:
    is_insert = col("before").isNull()
    is_delete = col("after").isNull()
    return when(is_insert, INSERT).when(is_delete, DELETE).otherwise(UPDATE)
