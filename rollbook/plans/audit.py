"""Row-level audit log that records who changed each row, with before and after images."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, from_json, min_by, struct, when

from rollbook.functions.dates import timestamp_literal
from rollbook.operators.changes import build_audit_entries, diff_states, replay_changes
from rollbook.operators.updates import filter_new_rows
from rollbook.schemas import ROW_AUDIT, Table
from rollbook.sources.row_audit import AuditContext
from rollbook.sources.warehouse import AUDITED_TABLES, PendingWrite, Warehouse


def enable_audit(warehouse: Warehouse, *table_names: str) -> None:
    """Audit all subsequent changes to these tables by any job or stream.

    The setting is persisted. A change and its audit entries are published atomically, so a crash
    cannot lose or duplicate an entry. Only the folders that a job replaces or adds are compared.
    """
    for name in table_names:
        if name not in warehouse.table_names():
            raise ValueError(f"There is no stored table named {name!r}.")
        if name == ROW_AUDIT.name or not warehouse.declaration(name).key:
            raise ValueError(
                f"The table {name} has no key to audit it by, or is the audit itself."
            )
    _set_audited_tables(warehouse, {*warehouse.mark(AUDITED_TABLES, []), *table_names})


def disable_audit(warehouse: Warehouse, *table_names: str) -> None:
    """Stop auditing these tables. Existing audit entries are retained."""
    _set_audited_tables(
        warehouse, set(warehouse.mark(AUDITED_TABLES, [])).difference(table_names)
    )


@contextmanager
def auditing(warehouse: Warehouse, table: Table) -> Iterator[None]:
    """Enable auditing for a table within the block, then restore the previous setting."""
    was_enabled = table.name in warehouse.mark(AUDITED_TABLES, [])
    enable_audit(warehouse, table.name)
    try:
        yield
    finally:
        if not was_enabled:
            disable_audit(warehouse, table.name)


def audit_feed(
    warehouse: Warehouse,
    table: Table,
    feed_df: DataFrame,
    context: AuditContext | None = None,
) -> PendingWrite:
    """Append one audit entry per change in a change feed not yet applied to ``table``.

    Changes that already have an entry are skipped, so the job is safe to retry. Entries are
    partitioned by change date, so only the partitions for the feed's dates are scanned.
    """
    value_cols = [
        name
        for name in table.columns
        if name in feed_df.columns and name not in table.key
    ]
    changes_df = replay_changes(warehouse.read(table), feed_df, table.key, value_cols)
    audit_df = build_audit_entries(
        changes_df, table.key, table.namespace, table.name
    ).withColumnsRenamed({"changed_at": "happened_at", "changed_by": "happened_by"})
    timestamps_df = feed_df.select(col("changed_at").alias("happened_at"))
    existing_df = warehouse.read_folders(
        ROW_AUDIT, warehouse.folders_for(ROW_AUDIT, timestamps_df)
    )
    new_df = filter_new_rows(
        audit_df, _filter_table_entries(table, existing_df), ["change_id"]
    )
    return _append_audit_entries(warehouse, new_df, context)


def audit_states(
    warehouse: Warehouse,
    before_df: DataFrame,
    after_df: DataFrame,
    keys: Sequence[str],
    table_schema: str,
    table_name: str,
    include_unchanged: bool = False,
    context: AuditContext | None = None,
) -> PendingWrite:
    """Diff two snapshots of any keyed table and log the inserts, updates and deletes."""
    changes_df = diff_states(before_df, after_df, keys, include_unchanged)
    return _append_audit_entries(
        warehouse,
        build_audit_entries(changes_df, keys, table_schema, table_name),
        context,
    )


def get_state_as_of(
    table: Table, current_df: DataFrame, audit_df: DataFrame, as_of: datetime
) -> DataFrame:
    """Reconstruct ``current_df`` at a point in time from the table's audit entries.

    For each key, the first entry after ``as_of`` supplies the before image (null if the row did
    not exist) and the ``source_audit_id``. Changes made in the same second count as applied.
    """

    def parse_json(json_col: str, columns: Sequence[str]) -> Column:
        return from_json(json_col, current_df.select(*columns).schema)

    first_entry = min_by(
        struct("audit_id", "before_json"), struct("happened_at", "audit_id")
    )
    before_images_df = (
        _filter_table_entries(table, audit_df)
        .filter(col("happened_at") > timestamp_literal(as_of))
        .groupBy(parse_json("pk_json", table.key).alias("key"))
        .agg(first_entry.alias("entry"))
    )
    value_cols = [name for name in current_df.columns if name not in table.key]
    keyed_df = current_df.select(
        struct(*table.key).alias("key"), struct(*value_cols).alias("row")
    )
    is_unchanged = col("entry").isNull()
    row = when(is_unchanged, col("row")).otherwise(
        parse_json("entry.before_json", value_cols)
    )
    return (
        keyed_df.join(before_images_df, "key", "full")
        .filter(is_unchanged | col("entry.before_json").isNotNull())
        .select("key", row.alias("row"), "entry.audit_id")
        .select("key.*", "row.*", col("audit_id").alias("source_audit_id"))
    )


def _filter_table_entries(table: Table, audit_df: DataFrame) -> DataFrame:
    matches_table = (col("table_schema") == table.namespace) & (
        col("table_name") == table.name
    )
    return audit_df.filter(matches_table)


def _set_audited_tables(warehouse: Warehouse, names: set[str]) -> None:
    if sorted(names) != warehouse.mark(AUDITED_TABLES, []):
        warehouse.publish(marks={AUDITED_TABLES: sorted(names)})


def _append_audit_entries(
    warehouse: Warehouse, audit_df: DataFrame, context: AuditContext | None
) -> PendingWrite:
    context = context or AuditContext.current(warehouse.spark)
    return warehouse.append(ROW_AUDIT, context.stamp(audit_df))
