"""Declarative constraints that Parquet does not enforce, and a job that counts their violations."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    expr,
    greatest,
    inline,
    lit,
    struct,
    when,
)

from rollbook.functions.numbers import zero_if_null
from rollbook.operators.quality import Relationship, Tables, count_child_values


class ConstraintViolation(ValueError):
    """Raised when rows violate a constraint that must hold before they are published."""


@dataclass(frozen=True)
class NotNull:
    """Require the column to be non-null in every row."""

    name: str
    table: str
    column: str

    def is_broken(self) -> Column:
        return col(self.column).isNull()


@dataclass(frozen=True)
class MaxLength:
    """Limit the column to ``length`` code points, including spaces."""

    name: str
    table: str
    column: str
    length: int

    def is_broken(self) -> Column:
        return F.length(self.column) > self.length


@dataclass(frozen=True)
class Check:
    """Require each row to satisfy a SQL condition. As with SQL CHECK, a null result passes."""

    name: str
    table: str
    condition: str

    def is_broken(self) -> Column:
        return ~expr(self.condition)


@dataclass(frozen=True)
class Unique:
    """Require ``columns`` to form a unique key among rows matching the SQL condition ``where``.

    Each row after the first for a key counts as a violation. Nulls compare as equal.
    """

    name: str
    table: str
    columns: tuple[str, ...]
    where: str = "true"

    def tally(self, tables: Tables) -> DataFrame:
        """Count rows and violations per key."""
        duplicate_count = greatest(count_if(expr(self.where)) - 1, lit(0))
        groups = tables.table(self.table).groupBy(*self.columns)
        return groups.agg(
            count("*").alias("_rows"), duplicate_count.alias("_violations")
        )


@dataclass(frozen=True)
class ForeignKey:
    """Require every non-null value of the column to exist in the parent column."""

    name: str
    table: str
    column: str
    parent_table: str
    parent_column: str

    @property
    def link(self) -> Relationship:
        return Relationship(
            self.table, self.column, self.parent_table, self.parent_column
        )

    def tally(self, tables: Tables) -> DataFrame:
        """Count rows and violations per foreign key value."""
        is_orphan = col("value").isNotNull() & ~col("has_parent")
        return count_child_values(tables, self.link).select(
            col("row_count").alias("_rows"),
            when(is_orphan, col("row_count")).alias("_violations"),
        )


RowRule = NotNull | MaxLength | Check
Rule = RowRule | Unique | ForeignKey


def count_violations(tables: Tables, rules: Sequence[Rule]) -> DataFrame:
    """Return one row per rule: ``rule_name``, ``table_name``, ``rows_checked`` and ``violations``.

    All row-level rules for a table are evaluated in a single scan.
    """
    if not rules:
        raise ValueError("There are no rules to check.")
    row_rules: dict[str, list[RowRule]] = {}
    results = []
    for rule in rules:
        if isinstance(rule, RowRule):
            row_rules.setdefault(rule.table, []).append(rule)
        else:
            results.append(_check_across_rows(tables, rule))
    results += [
        _check_rows(tables.table(name), table_rules)
        for name, table_rules in row_rules.items()
    ]
    return reduce(DataFrame.unionByName, results)


def require_unique(df: DataFrame, keys: Sequence[str], description: str) -> None:
    """Raise ``ConstraintViolation`` with an example key if there are duplicate keys."""
    duplicate = df.groupBy(*keys).count().filter(col("count") > 1).first()
    if duplicate is not None:
        raise ConstraintViolation(f"More than one {description}: {duplicate.asDict()}")


def _result_columns(
    rule: Rule, rows_checked: Column, violations: Column
) -> list[Column]:
    return [
        lit(rule.name).alias("rule_name"),
        lit(rule.table).alias("table_name"),
        rows_checked.alias("rows_checked"),
        violations.alias("violations"),
    ]


def _check_rows(table: DataFrame, rules: Sequence[RowRule]) -> DataFrame:
    results = [
        struct(*_result_columns(rule, count("*"), count_if(rule.is_broken())))
        for rule in rules
    ]
    return table.agg(array(*results).alias("results")).select(inline("results"))


def _check_across_rows(tables: Tables, rule: Unique | ForeignKey) -> DataFrame:
    totals = _result_columns(
        rule, zero_if_null(F.sum("_rows")), zero_if_null(F.sum("_violations"))
    )
    return rule.tally(tables).agg(*totals)
