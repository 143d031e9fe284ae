"""Validate, repair and query SCD Type 2 histories, which may have overlaps and gaps."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_distinct,
    count_if,
    date_add,
    date_sub,
    datediff,
    desc,
    greatest,
    least,
    struct,
    when,
)

from rollbook.operators.joins import asof_join, lookup_join
from rollbook.operators.ordered import (
    lead_value,
    max_before,
    row_number,
    with_window_columns,
)
from rollbook.schemas import Dimension
from rollbook.sources.scratch import materialize


def _is_empty_version() -> Column:
    """Check whether a version ends before it starts, as when superseded on its first day."""
    return col("effective_to") < col("effective_from")


def check_timelines(history_df: DataFrame, dimension: Dimension) -> DataFrame:
    """Return the keys with invalid timelines.

    A timeline is invalid if it has overlaps, gaps, empty versions or duplicate version numbers, or
    does not have exactly one current row.
    """
    max_prior_end = max_before(when(~_is_empty_version(), col("effective_to")))
    order_by = ["effective_from", dimension.surrogate_key]
    days_since_prior_end = when(
        ~_is_empty_version(), datediff("effective_from", "reach")
    )
    counts = {
        "versions": F.count("*"),
        "empty_versions": count_if(_is_empty_version()),
        "current_rows": count_if("is_current"),
        "reused_numbers": F.count("*") - count_distinct("version_no"),
        "overlap_count": count_if(days_since_prior_end <= 0),
        "gap_count": count_if(days_since_prior_end > 1),
    }
    max_violation_count = greatest(
        "empty_versions", "reused_numbers", "overlap_count", "gap_count"
    )
    return (
        with_window_columns(history_df, dimension.keys, order_by, reach=max_prior_end)
        .groupBy(*dimension.keys)
        .agg(*[count.alias(name) for name, count in counts.items()])
        .filter((col("current_rows") != 1) | (max_violation_count > 0))
    )


def repair_timelines(history_df: DataFrame, dimension: Dimension) -> DataFrame:
    """End each version the day before the next starts; a key's last version keeps its end date.

    Adds ``timeline_no``, the version's row number in date order, and a ``repaired`` flag.
    """
    order_by = ["effective_from", "version_no", dimension.surrogate_key]
    numbered_df = with_window_columns(
        history_df,
        dimension.keys,
        order_by,
        timeline_no=row_number(),
        _next=lead_value("effective_from"),
    )
    repaired_end = coalesce(date_sub("_next", 1), "effective_to")
    return numbered_df.withColumns(
        {
            "effective_to": repaired_end,
            "timeline_no": col("timeline_no").cast("int"),
            "repaired": repaired_end != col("effective_to"),
        }
    ).drop("_next")


def get_valid_periods(
    history_df: DataFrame, dimension: Dimension, attributes: Sequence[str]
) -> DataFrame:
    """Return non-overlapping validity periods with their keys, effective dates and ``attributes``.

    Overlaps are resolved by the latest start date, then the highest surrogate key. A version
    interrupted by a newer one is split into multiple periods.
    """
    versions_df = history_df.filter(~_is_empty_version()).select(
        struct(*dimension.keys).alias("key"),
        col("effective_from").alias("start"),
        col(dimension.surrogate_key).alias("id"),
        col("effective_to").alias("end"),
        struct(*attributes).alias("attributes"),
    )
    versions_df = materialize(
        with_window_columns(
            versions_df,
            ["key"],
            ["start", "id"],
            next=lead_value(struct("start", "end")),
            reach=max_before("end"),
        )
    )
    truncated_end = least("end", date_sub("next.start", 1))
    periods_df = versions_df.select(
        "key", "start", truncated_end.alias("end"), "attributes"
    )
    return (
        periods_df.unionByName(_find_resumed_periods(versions_df))
        .filter(col("start") <= col("end"))
        .select(
            "key.*",
            col("start").alias("effective_from"),
            col("end").alias("effective_to"),
            "attributes.*",
        )
    )


def _find_resumed_periods(versions_df: DataFrame) -> DataFrame:
    """Find periods in which an older version is valid again after a newer, nested one ends.

    A clean history has none. The gaps between a key's consecutive versions do not overlap, so both
    the number of gaps and the rows per gap after grouping are bounded by the days in its history.
    """
    gaps_df = versions_df.select(
        "key",
        date_add("end", 1).alias("opens"),
        least("reach", date_sub("next.start", 1)).alias("closes"),
    ).filter((col("reach") >= col("opens")) & (col("opens") <= col("closes")))
    enclosing_df = versions_df.filter(col("end") > col("next.end")).drop(
        "next", "reach"
    )
    candidates_df = (
        lookup_join(enclosing_df, gaps_df, "key", "inner")
        .filter(col("opens").between(col("start"), col("end")))
        .groupBy("key", "opens", least("end", "closes").alias("end"))
        .agg(F.max(struct("start", "id", "attributes")).alias("version"))
    )
    newer_versions_window = (
        Window.partitionBy("key", "opens")
        .orderBy(desc("version.start"), desc("version.id"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    start = coalesce(date_add(F.max("end").over(newer_versions_window), 1), "opens")
    return candidates_df.select(
        "key", start.alias("start"), "end", "version.attributes"
    )


def join_point_in_time(
    facts_df: DataFrame,
    history_df: DataFrame,
    dimension: Dimension,
    date_col: str,
    attributes: Sequence[str],
) -> DataFrame:
    """Join each fact to the attributes of the version valid on ``date_col``, or nulls if none.

    ``facts_df`` must contain the dimension's key columns. Overlapping versions never duplicate a
    fact row.
    """
    periods_df = get_valid_periods(history_df, dimension, attributes)
    joined_df = asof_join(
        facts_df, periods_df, dimension.keys, date_col, "effective_from"
    )
    is_valid = col(date_col) <= col("match.effective_to")
    attribute_cols = [
        when(is_valid, col("match")[name]).alias(name) for name in attributes
    ]
    return joined_df.select(*facts_df.columns, *attribute_cols)
