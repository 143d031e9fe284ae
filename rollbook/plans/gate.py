"""Enforce a table's declared constraints on load, so invalid rows never reach the table.

Rows are numbered and materialized once. Cross-row constraints shuffle only keys and row numbers,
and their results are joined back as bitmaps. Full rows are shuffled only for the write.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    coalesce,
    col,
    count,
    expr,
    lit,
    monotonically_increasing_id,
    shiftright,
    struct,
    when,
)
from pyspark.sql.types import IntegralType

from rollbook.functions.text import struct_to_json
from rollbook.operators.constraints import (
    Check,
    ConstraintViolation,
    ForeignKey,
    MaxLength,
    NotNull,
    RowRule,
    Rule,
    Unique,
)
from rollbook.operators.joins import lookup_join, bloom_prefilter, with_flags
from rollbook.operators.ordered import max_before, with_window_columns
from rollbook.plans.import_log import Attempt, logged_run, get_pending_batch_ids
from rollbook.rules import get_warehouse_rules
from rollbook.schemas import ROW_QUARANTINE, Table
from rollbook.sources.scratch import materialize
from rollbook.sources.warehouse import Warehouse

# Optional struct column holding the raw source record, with its ID as the first field.
ORIGIN = "origin"

# Rejection reasons by rule type, in priority order. Only a row's first violation is reported.
REASONS = {
    NotNull: "not_null",
    Check: "check",
    MaxLength: "length",
    ForeignKey: "foreign_key",
    Unique: "unique",
}

_QUARANTINE_ROWS_PER_FILE = 1 << 22


def validate_and_load(
    warehouse: Warehouse,
    table: Table,
    rows: DataFrame,
    batch_id: str,
    rules: Sequence[Rule] | None = None,
    replace: bool = False,
    strict: bool = False,
) -> Attempt:
    """Append the rows that pass validation, or overwrite the table with them if ``replace`` is set.

    Rows are validated after defaults are applied, as if inserted one at a time in order of their
    first column. Rejected rows are written in full to ``row_quarantine``. For rows derived from
    source records, ``ORIGIN`` supplies both the order and the quarantined record. An unknown column
    fails the entire write, as does any rejected row if ``strict`` is set.

    Valid rows, quarantined rows and the log entry are published atomically. Completed batches are
    skipped.
    """
    operation = f"LOAD_{table.name.upper()}"
    with logged_run(warehouse, operation, [batch_id]) as run:
        if unknown_cols := [
            name for name in rows.columns if name not in {*table.columns, ORIGIN}
        ]:
            raise ConstraintViolation(
                f"The table {table.name} has no column {unknown_cols[0]!r}."
            )
        if not get_pending_batch_ids(warehouse, operation, [batch_id]):
            run.complete({})
            return run.attempts[0]

        table_rules = [
            r
            for r in (get_warehouse_rules() if rules is None else rules)
            if r.table == table.name
        ]
        table_rules.sort(key=lambda rule: list(REASONS).index(type(rule)))
        existing_df = warehouse.read_folders(
            table, [] if replace else warehouse.folders(table)
        )
        # Warehouse-generated IDs are unique across new and existing rows, so they need no check.
        generated_id_col = None if table.id_column in rows.columns else table.id_column
        unique_rules = [
            rule
            for rule in table_rules
            if isinstance(rule, Unique) and generated_id_col not in rule.columns
        ]
        checked_df = _validate_row_rules(
            warehouse, table, rows, [r for r in table_rules if isinstance(r, RowRule)]
        )
        for fk in (rule for rule in table_rules if isinstance(rule, ForeignKey)):
            checked_df = _validate_foreign_key(
                checked_df, warehouse.table(fk.parent_table), fk
            )
        checked_df = _validate_unique_rules(checked_df, existing_df, unique_rules)

        rejected_df = checked_df.filter(col("_broken").isNotNull())
        if strict and (
            violation := _to_quarantine_rows(rejected_df, table, batch_id).first()
        ):
            raise ConstraintViolation(
                f"{violation.row_json} breaks the rule {violation.rule_name}."
            )
        valid_df = checked_df.filter(col("_broken").isNull()).drop(
            *_get_recomputable_columns(table, rows)
        )
        table_write = warehouse.write(
            table, valid_df, warehouse.folders(table) if replace else ()
        )
        # Keep adjacent rows together, and rebalance before serializing because JSON is far larger.
        rebalanced_df = rejected_df.withColumn("_run", shiftright("_row", 12)).hint(
            "rebalance", "_run"
        )
        quarantine_df = _to_quarantine_rows(rebalanced_df, table, batch_id)
        quarantine_write = warehouse.write(
            ROW_QUARANTINE, quarantine_df, rows_per_file=_QUARANTINE_ROWS_PER_FILE
        )
        run.complete({batch_id: table_write.row_count}, table_write, quarantine_write)
        return run.attempts[0]


def _to_quarantine_rows(
    rejected_df: DataFrame, table: Table, batch_id: str
) -> DataFrame:
    return rejected_df.select(
        lit(table.name).alias("table_name"),
        lit(batch_id).alias("batch_id"),
        col("_id").cast("string").try_cast("bigint").alias("row_id"),
        "_broken.*",
        struct_to_json("_origin").alias("row_json"),
    )


def _get_recomputable_columns(table: Table, rows: DataFrame) -> list[str]:
    """Return ``["row_hash"]`` if the hash can be recomputed from the stored columns, else ``[]``.

    The hash takes more space than the rest of a compacted row, so it is worth dropping.
    """
    input_types = dict(rows.dtypes)
    needs_cast = any(
        input_types[name] != table.columns[name]
        for name in input_types.keys() & table.hashed
    )
    is_partitioned_by_hash = "row_hash" in (
        table.partition_value or table.partition_by or ""
    )
    keep_hash = (
        not table.hashed
        or "row_hash" in input_types
        or needs_cast
        or is_partitioned_by_hash
    )
    return [] if keep_hash else ["row_hash"]


def _first_violation(rules: Sequence[Rule], conditions: Sequence[Column]) -> Column:
    """Return ``reason`` and ``rule_name`` for the first rule whose condition is true, or null."""
    violations = [
        when(condition, struct(lit(REASONS[type(rule)]), lit(rule.name)))
        for rule, condition in zip(rules, conditions, strict=True)
    ]
    return coalesce(*violations, lit(None)).cast(
        "struct<reason string, rule_name string>"
    )


def _validate_row_rules(
    warehouse: Warehouse, table: Table, rows: DataFrame, rules: Sequence[RowRule]
) -> DataFrame:
    """Conform rows to the table schema, apply row-level rules and materialize the result.

    Adds the source record (``_origin``), its ID (``_id``) and a row number (``_row``).
    """
    input_types = dict(rows.dtypes)
    # Copy a source column only if the table's columns do not preserve its values unchanged.
    source_aliases = {
        name: name if input_types[name] == table.columns.get(name) else f"_given_{name}"
        for name in ([ORIGIN] if ORIGIN in input_types else input_types)
    }
    conformed_df = rows.select(
        *warehouse.stored_columns(table, rows),
        *(
            col(name).alias(alias)
            for name, alias in source_aliases.items()
            if alias != name
        ),
        monotonically_increasing_id().alias("_row"),
    )
    violation = _first_violation(rules, [rule.is_broken() for rule in rules])
    checked_df = conformed_df.withColumn("_broken", violation).drop(
        *_get_recomputable_columns(table, rows)
    )
    staged_df = materialize(checked_df, compact=True)

    fields = [col(alias).alias(name) for name, alias in source_aliases.items()]
    origin = col(source_aliases[ORIGIN]) if ORIGIN in input_types else struct(*fields)
    row_id = origin[staged_df.select(origin).schema[0].dataType.names[0]]
    columns = warehouse.stored_columns(table, staged_df)
    return staged_df.select(
        *columns, origin.alias("_origin"), row_id.alias("_id"), "_row", "_broken"
    )


def _validate_foreign_key(
    rows: DataFrame, parent_df: DataFrame, fk: ForeignKey
) -> DataFrame:
    """Flag rows whose non-null foreign key has no match in the parent table."""
    needs_check = col("_broken").isNull() & col(fk.column).isNotNull()
    child_keys_df = rows.filter(needs_check).select(fk.column, "_row")
    parent_keys_df = parent_df.select(col(fk.parent_column).alias(fk.column)).distinct()
    missing_keys_df = materialize(
        child_keys_df.select(fk.column)
        .distinct()
        .join(parent_keys_df, fk.column, "left_anti")
    )
    if missing_keys_df.isEmpty():
        return rows
    orphans_df = lookup_join(child_keys_df, missing_keys_df, fk.column, "inner")
    flagged_df = with_flags(
        rows, orphans_df.select("_row", lit(True).alias("_is_orphan")), "_row"
    )
    violation = coalesce("_broken", _first_violation([fk], [col("_is_orphan")]))
    return flagged_df.withColumn("_broken", violation).select(rows.columns)


def _validate_unique_rules(
    rows: DataFrame, existing_df: DataFrame, rules: Sequence[Unique]
) -> DataFrame:
    """Flag rows that duplicate a unique key of an existing row or an earlier accepted row.

    A row that ranks first under every rule is accepted. With multiple rules, a later duplicate is
    deferred to the next pass, because the earlier row may still be rejected by a different rule.
    """
    resolved_dfs = []
    is_valid = col("_broken").isNull()
    while conflicts_by_rule := {
        rule: conflicts_df
        for rule in rules
        if (
            conflicts_df := _find_key_conflicts(
                rule, rows.filter(is_valid), existing_df
            )
        )
        is not None
    }:
        flagged_df = rows
        existing_key_flags = []
        duplicate_flags = []
        for index, conflicts_df in enumerate(conflicts_by_rule.values()):
            flag_cols = f"_is_taken_{index}", f"_is_behind_{index}"
            flagged_df = with_flags(
                flagged_df, conflicts_df.toDF("_row", *flag_cols), "_row"
            )
            existing_key_flags.append(col(flag_cols[0]))
            duplicate_flags.append(col(flag_cols[1]))
        rules = list(conflicts_by_rule)
        batch_violation = _first_violation(rules, duplicate_flags)
        violation = coalesce("_broken", _first_violation(rules, existing_key_flags))
        if len(rules) == 1:
            rows = flagged_df.withColumn(
                "_broken", coalesce(violation, batch_violation)
            ).select(rows.columns)
            break
        is_deferred = (is_valid & batch_violation.isNotNull()).alias("_waits")
        flagged_df = materialize(
            flagged_df.withColumn("_broken", violation).select(
                *rows.columns, is_deferred
            )
        )
        resolved_dfs.append(flagged_df.filter(~col("_waits")).drop("_waits"))
        rows, existing_df = flagged_df.filter("_waits").drop("_waits"), resolved_dfs[
            -1
        ].filter(is_valid)
    return reduce(DataFrame.unionByName, resolved_dfs, rows)


def _find_key_conflicts(
    rule: Unique, rows: DataFrame, existing_df: DataFrame
) -> DataFrame | None:
    """Return the ``_row`` of each row with a key conflict, or None if there are no conflicts.

    ``is_taken`` flags a conflict with an existing row. Otherwise, ``is_behind`` flags a conflict
    with an earlier row in the batch.
    """
    keys = list(dict.fromkeys(rule.columns))
    keys_df = rows.filter(rule.where).select(*keys, "_id", "_row")
    if not existing_df.isEmpty():
        existing_keys_df = bloom_prefilter(
            existing_df.filter(rule.where), keys_df, keys
        ).select(keys)
        keys_df = keys_df.unionByName(
            materialize(existing_keys_df, compact=True), allowMissingColumns=True
        )
    if _are_distinct_integers(keys_df.select(keys)):
        return None
    is_new = col("_row").isNotNull()
    key_exists = col("_is_taken")
    ranked_df = with_window_columns(
        keys_df, keys, [is_new, "_id", "_row"], _is_taken=max_before(~is_new)
    )
    conflicts_df = ranked_df.filter(is_new & key_exists.isNotNull()).select(
        "_row", key_exists, ~key_exists
    )
    conflicts_df = materialize(conflicts_df.toDF("_row", "is_taken", "is_behind"))
    return None if conflicts_df.isEmpty() else conflicts_df


def _are_distinct_integers(keys_df: DataFrame) -> bool:
    """Return whether the key is a single integer column with no duplicates.

    Adjacent keys are packed into 64-bit bitmaps to reduce shuffle size.
    """
    if len(keys_df.columns) != 1 or not isinstance(
        keys_df.schema[0].dataType, IntegralType
    ):
        return False
    bit_count = F.bit_count(bit_or(expr("shiftleft(1L, int(key & 63))"))).alias("bits")
    counts_df = (
        keys_df.toDF("key")
        .groupBy(shiftright("key", 6))
        .agg(bit_count, count("*").alias("rows"))
    )
    return counts_df.filter(~col("bits").eqNullSafe(col("rows"))).isEmpty()
