"""Exactly-once batch appends to any table, using the punch import's batch and key checks."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from rollbook.operators.constraints import require_unique
from rollbook.operators.updates import filter_new_rows
from rollbook.plans.import_log import Attempt, logged_run, get_pending_batch_ids
from rollbook.schemas import Table
from rollbook.sources.warehouse import Warehouse


def append_idempotent(
    warehouse: Warehouse,
    table: Table,
    df: DataFrame,
    keys: Sequence[str],
    batch_id: str,
    source: str | None = None,
) -> Attempt:
    """Append rows with new ``keys``, unless the batch is already logged as completed.

    Exact duplicates are dropped. New rows that share a key but differ in other columns fail the
    batch. The operation is logged as ``IMPORT_<TABLE_NAME>``.
    """
    operation = f"IMPORT_{table.name.upper()}"
    with logged_run(warehouse, operation, [batch_id], source) as run:
        if get_pending_batch_ids(warehouse, operation, [batch_id]):
            new_df = filter_new_rows(
                df.distinct(), warehouse.read(table), keys, nulls_equal=True
            )
            pending_write = warehouse.write(table, new_df)
            require_unique(
                warehouse.read_load(pending_write), keys, f"new row of {table.name}"
            )
            run.complete({batch_id: pending_write.row_count}, pending_write)
        else:
            run.complete({})
        return run.attempts[0]
