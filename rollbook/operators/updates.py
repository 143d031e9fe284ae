"""Inserts and updates as pure transformations that return the rows to write."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, struct, when


def filter_new_rows(
    incoming_df: DataFrame,
    existing_df: DataFrame,
    keys: Sequence[str],
    nulls_equal: bool = False,
) -> DataFrame:
    """Return incoming rows whose key is not in ``existing_df``, for use in idempotent appends.

    Set ``nulls_equal`` for a null-safe join on nullable keys. This prevents Spark from reusing
    a shuffle on those keys.
    """
    if not nulls_equal:
        return incoming_df.join(existing_df.select(*keys), list(keys), "left_anti")
    existing_keys_df = existing_df.select(struct(*keys).alias("_stored_key"))
    return incoming_df.join(
        existing_keys_df, struct(*keys) == col("_stored_key"), "left_anti"
    )


def update_where(
    df: DataFrame, condition: Column, assignments: Mapping[str, object]
) -> DataFrame:
    """Set columns to literals or expressions in the rows where ``condition`` is true.

    As in SQL UPDATE, the condition and all assignments are evaluated against the original row,
    and column types are preserved.
    """
    dtypes = dict(df.dtypes)
    return df.withColumns(
        {
            name: when(condition, lit(value).cast(dtypes[name])).otherwise(col(name))
            for name, value in assignments.items()
        }
    )


def update_from(
    target_df: DataFrame,
    source_df: DataFrame,
    keys: Sequence[str],
    assignments: Mapping[str, object],
) -> DataFrame:
    """Update the target rows that match ``source_df``, which must have one row per join key.

    Assignments reference the matching source row's columns as ``source.<column>``.
    """
    lookup_df = source_df.select(*keys, struct(*source_df.columns).alias("source"))
    joined_df = target_df.join(lookup_df, list(keys), "left")
    return update_where(joined_df, col("source").isNotNull(), assignments).select(
        *target_df.columns
    )
