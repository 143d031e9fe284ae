"""Small-file compaction: measure partition fragmentation and repartition rows into full files."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, greatest, least, lit, when

from rollbook.functions.columns import ColumnOrName
from rollbook.functions.numbers import percent, integer_divide
from rollbook.operators.ordered import row_number, with_window_columns

# Partition maintenance recommendations, in increasing order of severity.
OK = "OK"
REORGANIZE = "REORGANIZE"
REBUILD = "REBUILD"


@dataclass(frozen=True)
class LayoutPolicy:
    """Thresholds that determine when a partition needs maintenance.

    Fragmentation is the percentage of a partition's files that would not be needed if each held
    ``rows_per_file`` rows. Partitions under ``min_rows`` are excluded from the health report.
    """

    rows_per_file: int
    min_rows: int = 100
    reorganize_from_pct: int = 5
    rebuild_from_pct: int = 30

    def __post_init__(self) -> None:
        if self.rows_per_file < 1:
            raise ValueError("A file must hold at least one row.")


def grade_layout(counts_df: DataFrame, policy: LayoutPolicy) -> DataFrame:
    """Add fragmentation metrics and a recommendation based on ``row_count`` and ``file_count``."""
    file_count = col("file_count")
    rows_per_file = policy.rows_per_file
    ideal_files = integer_divide(col("row_count") + (rows_per_file - 1), rows_per_file)
    excess_files = greatest(file_count - ideal_files, lit(0))
    recommendation = (
        when(excess_files * 100 < file_count * policy.reorganize_from_pct, OK)
        .when(excess_files * 100 < file_count * policy.rebuild_from_pct, REORGANIZE)
        .otherwise(REBUILD)
    )
    return counts_df.withColumns(
        {
            "ideal_files": ideal_files,
            "fragmentation_pct": percent(excess_files, file_count),
            "recommendation": recommendation,
        }
    )


def build_health_report(
    counts_df: DataFrame, partition_cols: Sequence[str], policy: LayoutPolicy
) -> DataFrame:
    """Grade partitions with at least ``policy.min_rows`` rows, most fragmented first."""
    graded_df = grade_layout(
        counts_df.filter(col("row_count") >= policy.min_rows), policy
    )
    ideal_file_ratio = least(col("ideal_files") / col("file_count"), lit(1))
    return graded_df.orderBy(ideal_file_ratio, *partition_cols)


def repartition_for_files(
    df: DataFrame,
    partition_cols: Sequence[str],
    order_by: Sequence[ColumnOrName],
    rows_per_file: int,
) -> DataFrame:
    """Repartition rows to minimize the file count when writing ``rows_per_file`` rows per file.

    Each file holds a contiguous range of ``order_by``, and only a partition's last file can be
    partially filled. Work is distributed by file, so a large partition is written in parallel.
    """
    numbered_df = with_window_columns(df, partition_cols, order_by, _place=row_number())
    return repartition_by_position(numbered_df, partition_cols, "_place", rows_per_file)


def repartition_by_position(
    df: DataFrame, partition_cols: Sequence[str], position_col: str, rows_per_file: int
) -> DataFrame:
    """Repartition like ``repartition_for_files`` in one shuffle, given a 1-based row position."""
    file_no = integer_divide(col(position_col) - 1, rows_per_file)
    return (
        df.repartition(*partition_cols, file_no)
        .sortWithinPartitions(*partition_cols, position_col)
        .drop(position_col)
    )
