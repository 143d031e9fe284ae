"""Fuzzy string matching within an edit distance of one, without pairwise comparison.

Two strings differ by one substitution if they are equal after deleting the same position from
both, and by one insertion if deleting a character from the longer gives the shorter.
Reference strings are aggregated by deletion pattern, so each query pattern joins at most one row.
Patterns are generated only for strings whose length is within one of a length on the other side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    lit,
    overlay,
    sequence,
    substr,
    when,
)

from rollbook.functions.numbers import zero_if_null
from rollbook.operators.joins import lookup_join
from rollbook.sources.scratch import materialize

# Pattern kinds. Substitution patterns use their 1-based position as the kind.
_WHOLE, _SHORTENED = 0, -1


def _filter_by_similar_length(df: DataFrame, other_df: DataFrame) -> DataFrame:
    length = F.length("text")
    lengths_df = other_df.select(
        explode(sequence(length - 1, length + 1)).alias("length")
    ).distinct()
    return lookup_join(
        df.withColumn("length", length), materialize(lengths_df), "length", "inner"
    )


def _explode_patterns(
    df: DataFrame, full_text_kinds: list[int], deletion_kind: int
) -> DataFrame:
    """Explode each string into (``kind``, ``rest``) pattern rows, generated one at a time."""
    text, pos = col("text"), col("at")
    # Deleting any character in a repeated run gives the same string, so emit ``deletion_kind``
    # only for the first.
    is_run_start = (pos == 1) | (
        substr(text, pos, lit(1)) != substr(text, pos - 1, lit(1))
    )
    kinds = when(pos == 0, lit(full_text_kinds)).when(
        is_run_start, array(pos, lit(deletion_kind))
    )
    pattern = when(pos == 0, text).otherwise(overlay(text, lit(""), pos, 1))
    positions_df = df.withColumn("at", explode(sequence(lit(0), "length")))
    kind = explode(kinds.otherwise(array(pos)))
    return positions_df.select("*", kind.alias("kind"), pattern.alias("rest"))


def nearest_within_one_edit(query_df: DataFrame, reference_df: DataFrame) -> DataFrame:
    """Fuzzy match ``query_df`` (``text``) against ``reference_df`` (``id``, ``text``).

    Returns one row per distinct query string that has a match: the number of reference rows within
    one edit (``candidates``), and the ``id`` and ``distance`` of the closest match. Ties are broken
    by the smallest id.
    """
    text = col("text")
    query_df = materialize(query_df.select(text).distinct())
    index_df = (
        _explode_patterns(
            _filter_by_similar_length(reference_df.select("id", text), query_df),
            [_WHOLE],
            _SHORTENED,
        )
        .groupBy("kind", "rest")
        .agg(count("*").alias("rows"), F.min("id").alias("id"))
    )
    is_exact_match = (col("kind") == _WHOLE) & (col("rest") == text)
    exact_match_count = zero_if_null(F.sum(when(is_exact_match, col("rows"))))
    exact_match_id = F.min(when(is_exact_match, col("id")))
    return (
        _explode_patterns(
            _filter_by_similar_length(query_df, reference_df),
            [_WHOLE, _SHORTENED],
            _WHOLE,
        )
        .join(index_df, ["kind", "rest"])
        .groupBy(text)
        .agg(
            # An exact match also matches as a substitution at every position; subtract those.
            (F.sum("rows") - exact_match_count * F.length(text)).alias("candidates"),
            coalesce(exact_match_id, F.min("id")).alias("id"),
            exact_match_id.isNull().cast("int").alias("distance"),
        )
    )
