"""Connected components using alternating large-star and small-star steps.

The algorithm is from Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). Each
step reconnects edges to the minimum node in a neighbourhood and never increases the edge count.
Paths shrink by a factor per iteration, so even very long ones converge in few iterations.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, greatest, least, when

from rollbook.operators.joins import lookup_join
from rollbook.sources.scratch import materialize


def link_to_min_member(df: DataFrame, group_col: str, member_col: str) -> DataFrame:
    """Link each member to its group's ``smallest`` member, which avoids generating all pairs."""
    multi_member_groups = (
        df.groupBy(group_col)
        .agg(F.min(member_col).alias("smallest"), count("*").alias("size"))
        .filter(col("size") > 1)
    )
    edges = lookup_join(
        df, materialize(multi_member_groups), group_col, "inner"
    ).select(member_col, "smallest")
    return edges.filter(col(member_col) != col("smallest"))


def connected_components(edges: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    """Label each non-isolated ``node`` with the minimum node of its ``component``."""
    edges = edges.select(
        greatest(src_col, dst_col).alias("high"), least(src_col, dst_col).alias("low")
    )
    edges = materialize(edges.filter(col("high") != col("low")).distinct())
    while not _is_star_forest(edges):
        edges = materialize(_small_star(materialize(_large_star(edges))))
    leaves = edges.select(col("high").alias("node"), col("low").alias("component"))
    return leaves.union(edges.select("low").distinct().select("low", "low"))


def _is_star_forest(edges: DataFrame) -> bool:
    """Check whether every node with a lower neighbour has degree one."""
    endpoints = edges.selectExpr("stack(2, high, true, low, false) AS (node, is_high)")
    degrees = endpoints.groupBy("node").agg(
        count("*").alias("edges"), F.max("is_high").alias("leaf")
    )
    return degrees.filter(col("leaf") & (col("edges") > 1)).isEmpty()


def _find_min_neighbours(edges: DataFrame) -> DataFrame:
    # Materialize, since Spark can split a skewed join only if neither side ends in an aggregation.
    return materialize(edges.groupBy("high").agg(F.min("low").alias("lowest")))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's higher neighbours to its minimum neighbour, if it has a lower one."""
    min_neighbours = _find_min_neighbours(edges).withColumnRenamed("high", "low")
    new_edges = lookup_join(edges, min_neighbours, "low").select(
        "high", coalesce("lowest", "low").alias("low")
    )
    return new_edges.distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its lower neighbours to the minimum among them."""
    is_lowest = col("low") == col("lowest")
    new_edges = lookup_join(edges, _find_min_neighbours(edges), "high", "inner").select(
        when(is_lowest, col("high")).otherwise(col("low")).alias("high"),
        col("lowest").alias("low"),
    )
    return new_edges.distinct()
