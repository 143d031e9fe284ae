"""Helpers shared by the column expressions."""

from __future__ import annotations

import json
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import col, from_json, lit

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    """Accept a column name wherever a column is expected, as the built-in functions do."""
    return col(value) if isinstance(value, str) else value


def quoted_column(name: str) -> Column:
    """The column of exactly this name, even if the name holds dots or backticks."""
    return col("`" + name.replace("`", "``") + "`")


def array_literal(values: Iterable, element_type: str) -> Column:
    """A constant array that is one node in the plan, however many elements it has."""
    return from_json(
        lit(json.dumps(list(values), default=str)), f"array<{element_type}>"
    )
