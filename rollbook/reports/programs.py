"""Lookup joins that enrich rows with their program of study."""

from __future__ import annotations

from pyspark.sql import DataFrame

from rollbook.operators.joins import lookup_join


def with_program(
    df: DataFrame, programs: DataFrame, *columns: str, how: str = "left"
) -> DataFrame:
    """Add ``program_code`` and any requested program columns by joining on ``program_id``."""
    return lookup_join(
        df, programs.select("program_id", "program_code", *columns), "program_id", how
    )


def with_user_program(
    df: DataFrame, users: DataFrame, programs: DataFrame
) -> DataFrame:
    """Add the ``program_code`` for each ``user_id``, or null if the user or program is unknown."""
    with_program_id = lookup_join(df, users.select("user_id", "program_id"), "user_id")
    return with_program(with_program_id, programs).drop("program_id")
