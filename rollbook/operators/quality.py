"""Data quality checks for orphaned and duplicate rows in any table.

Child rows are aggregated by value before joining to the parent, so even a heavily skewed value
contributes only one row to the join.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from functools import reduce
from typing import Protocol

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collate, count, count_if, desc, lit, when

from rollbook.functions.columns import quoted_column
from rollbook.functions.numbers import zero_if_null

DEFAULT_LIMIT = 100


class Tables(Protocol):
    """A source of named tables, such as a ``SparkSession``, ``Extract`` or ``Warehouse``."""

    def table(self, name: str, /) -> DataFrame: ...


@dataclass(frozen=True)
class Relationship:
    """A foreign key relationship: every child column value should exist in the parent column."""

    child_table: str
    child_column: str
    parent_table: str
    parent_column: str


def _apply_collation(df: DataFrame, column_name: str, collation: str | None) -> Column:
    column = quoted_column(column_name)
    is_string = df.select(column).dtypes[0][1] == "string"
    return collate(column, collation) if collation and is_string else column


def count_child_values(
    tables: Tables, relationship: Relationship, collation: str | None = None
) -> DataFrame:
    """Return each distinct child ``value`` with its ``row_count`` and a ``has_parent`` flag."""
    child_df = tables.table(relationship.child_table)
    parent_df = tables.table(relationship.parent_table)
    counts_df = child_df.groupBy(
        _apply_collation(child_df, relationship.child_column, collation).alias("value")
    ).agg(count("*").alias("row_count"))
    parent_keys_df = parent_df.select(
        _apply_collation(parent_df, relationship.parent_column, collation).alias(
            "known"
        )
    )
    return counts_df.join(
        parent_keys_df.distinct(), col("value") == col("known"), "left"
    ).select("value", "row_count", col("known").isNotNull().alias("has_parent"))


def find_orphans(
    tables: Tables,
    relationship: Relationship,
    limit: int = DEFAULT_LIMIT,
    collation: str | None = None,
) -> DataFrame:
    """Return the most frequent child values with no matching parent, including null.

    Strings are compared exactly unless a ``collation`` such as ``UTF8_LCASE_RTRIM`` is given.
    """
    return (
        count_child_values(tables, relationship, collation)
        .filter(~col("has_parent"))
        .select(col("value").alias("orphan_value"), "row_count")
        .orderBy(desc("row_count"), "orphan_value")
        .limit(limit)
    )


def check_referential_integrity(
    tables: Tables, relationships: Iterable[Relationship]
) -> DataFrame:
    """Return one row of null and orphan counts per relationship, even if it has no violations."""
    is_null = col("value").isNull()
    is_orphan = ~is_null & ~col("has_parent")
    summary_dfs = [
        count_child_values(tables, relationship).agg(
            lit(f"{relationship.child_table}.{relationship.child_column}").alias(
                "child"
            ),
            lit(f"{relationship.parent_table}.{relationship.parent_column}").alias(
                "parent"
            ),
            zero_if_null(F.sum("row_count")).alias("child_rows"),
            zero_if_null(F.sum(when(is_null, col("row_count")))).alias("null_rows"),
            zero_if_null(F.sum(when(is_orphan, col("row_count")))).alias("orphan_rows"),
            count_if(is_orphan).alias("orphan_values"),
        )
        for relationship in relationships
    ]
    return reduce(DataFrame.unionByName, summary_dfs)


def parse_column_list(names: str | Sequence[str]) -> list[str]:
    """Parse a list or comma-separated string into trimmed, deduplicated, non-blank column names."""
    entries = names.split(",") if isinstance(names, str) else names
    columns = [entry.strip() for entry in entries if entry.strip()]
    if not columns:
        raise ValueError("The key list needs at least one column name.")
    return list(dict.fromkeys(columns))


def find_duplicates(
    tables: Tables,
    table_name: str,
    keys: str | Sequence[str],
    limit: int = DEFAULT_LIMIT,
    collation: str | None = None,
) -> DataFrame:
    """Return the most frequent duplicate keys with their ``dup_count``. Nulls compare equal."""
    key_cols = parse_column_list(keys)
    df = tables.table(table_name)
    return (
        df.groupBy(
            *[_apply_collation(df, name, collation).alias(name) for name in key_cols]
        )
        .agg(count("*").alias("dup_count"))
        .filter(col("dup_count") > 1)
        .orderBy(desc("dup_count"), *map(quoted_column, key_cols))
        .limit(limit)
    )
