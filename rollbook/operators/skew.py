"""Skew detection: find hot keys that have too many rows for one task.

A shared card or a sponsor account can make up a third of a table. Operators that cannot
pre-aggregate such a key split it into slices. They detect it from a sample whose size depends on
the session's parallelism, not on the data volume. The sample affects only partitioning, so any
sample gives the same result.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

MIN_SLICE_ROWS_SETTING = "spark.rollbook.minSliceRows"

_DEFAULT_MIN_SLICE_ROWS = 50_000
_SLICES_PER_TASK = 4
_SAMPLES_PER_SLICE = 32


@dataclass(frozen=True)
class SliceSample:
    """A sample in which ``rows_per_slice`` rows represent one slice of the full table."""

    rows: DataFrame
    rows_per_slice: int


def get_shuffle_parallelism(spark: SparkSession) -> int:
    """Return the number of tasks a shuffle is distributed across."""
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    initial_partitions = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return max(
        shuffle_partitions,
        int(initial_partitions or 0),
        spark.sparkContext.defaultParallelism,
    )


def sample_slices(df: DataFrame, min_slices: int = 1) -> SliceSample | None:
    """Sample up to about 128 rows per task, or return None if all rows fit in one slice.

    If ``min_slices`` is 1, input small enough to broadcast is treated as one slice without
    running a count.
    """
    if min_slices == 1 and fits_broadcast(df):
        return None
    spark, total_rows = df.sparkSession, df.count()
    min_slice_rows = int(
        spark.conf.get(MIN_SLICE_ROWS_SETTING, str(_DEFAULT_MIN_SLICE_ROWS))
    )
    target_slice_rows = math.ceil(
        total_rows / (_SLICES_PER_TASK * get_shuffle_parallelism(spark))
    )
    slice_rows = min(
        max(min_slice_rows, target_slice_rows), math.ceil(total_rows / min_slices)
    )
    if total_rows <= slice_rows:
        return None
    samples_per_slice = min(_SAMPLES_PER_SLICE, slice_rows)
    return SliceSample(
        df.sample(samples_per_slice / slice_rows, seed=0), samples_per_slice
    )


def fits_broadcast(df: DataFrame) -> bool:
    """Whether Spark's size estimate is within ``spark.sql.autoBroadcastJoinThreshold``."""
    threshold = df.sparkSession._jconf.autoBroadcastJoinThreshold()
    return df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes() <= threshold
