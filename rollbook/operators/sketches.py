"""Approximate aggregations using fixed-size, mergeable sketches built in a single pass."""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    col,
    count,
    count_if,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    struct,
    when,
    xxhash64,
)

from rollbook.functions.columns import ColumnOrName, as_column, quoted_column
from rollbook.operators.quality import Tables

# 2**14 registers give a standard error of 0.8% in about 8 kB.
_REGISTER_BITS = 14


def distinct_sketch(value: ColumnOrName) -> Column:
    """Aggregate non-null values of any type into a HyperLogLog sketch."""
    value = as_column(value)
    return hll_sketch_agg(when(value.isNotNull(), xxhash64(value)), _REGISTER_BITS)


def build_distinct_summaries(
    df: DataFrame, group_cols: Sequence[str], value_col: str
) -> DataFrame:
    """Compute the exact ``row_count`` and a ``sketch`` of the distinct values for each group."""
    return df.groupBy(*group_cols).agg(
        count("*").alias("row_count"), distinct_sketch(value_col).alias("sketch")
    )


def combine_summaries(summaries_df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Compute ``row_count`` and ``approx_distinct`` over a cube of ``group_cols``.

    Columns outside a grouping set are null. The source rows are not scanned again.
    """
    return summaries_df.cube(*group_cols).agg(
        F.sum("row_count").alias("row_count"),
        hll_sketch_estimate(hll_union_agg("sketch")).alias("approx_distinct"),
    )


def find_heavy_hitters(
    df: DataFrame,
    group_cols: Sequence[str],
    item_col: str,
    share: float,
    tolerance: float,
) -> DataFrame:
    """Return the items that make up at least ``share`` of their group, with ``approx_rows``.

    There are no false negatives, no item below ``share - tolerance`` is reported, and
    ``approx_rows`` is within ``tolerance * group_rows`` of the true count. These bounds are
    guaranteed: the frequent-items sketch's error is at most 3.5 / counters times its row count.
    """
    if not 0 < tolerance < share <= 1:
        raise ValueError("Expected 0 < tolerance < share <= 1.")
    max_items = math.ceil(1 / (share - tolerance))
    num_counters = max(math.ceil(3.5 / (tolerance / 2)), max_items)
    top_k = call_function(
        "approx_top_k", col(item_col), lit(max_items), lit(num_counters)
    )
    return (
        df.groupBy(*group_cols)
        .agg(count("*").alias("group_rows"), top_k.alias("top"))
        .select(*group_cols, "group_rows", inline("top").alias(item_col, "approx_rows"))
        .filter(col("approx_rows") >= col("group_rows") * (share - tolerance / 2))
    )


def profile_columns(tables: Tables, table_names: Iterable[str]) -> DataFrame:
    """Compute row, null and approximate distinct counts for every column in one scan per table."""
    profile_dfs = []
    for table_name in table_names:
        df = tables.table(table_name)
        column_stats = [
            struct(
                lit(table_name).alias("table_name"),
                lit(name).alias("column_name"),
                count("*").alias("row_count"),
                count_if(quoted_column(name).isNull()).alias("null_count"),
                hll_sketch_estimate(distinct_sketch(quoted_column(name))).alias(
                    "approx_distinct"
                ),
            )
            for name in df.columns
        ]
        profile_dfs.append(
            df.agg(array(*column_stats).alias("all")).select(inline("all"))
        )
    return reduce(DataFrame.unionByName, profile_dfs)
