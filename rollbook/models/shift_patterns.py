"""Cluster users into shift patterns by arrival time, shift duration and days attended."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    hour,
    lit,
    minute,
    stddev_pop,
    struct,
)

from rollbook.sources.scratch import materialize

FEATURES = ("day_count", "mean_in_minute", "mean_duration")


def compute_attendance_features(attendance: DataFrame) -> DataFrame:
    """Compute each user's day count, mean arrival and mean duration over days with an IN and OUT."""
    return (
        attendance.dropna(subset="duration_minutes")
        .groupBy("user_id")
        .agg(
            count("*").alias("day_count"),
            avg(hour("first_in") * 60 + minute("first_in")).alias("mean_in_minute"),
            avg("duration_minutes").alias("mean_duration"),
        )
    )


def cluster_shift_patterns(
    attendance: DataFrame, num_clusters: int = 5, num_runs: int = 3
) -> DataFrame:
    """Return each user's features and ``cluster_no``, using k-means on the standardized features.

    K-means can converge to a local optimum that spends a cluster on an outlier such as a shared
    card, so the lowest-cost model from ``num_runs`` initializations is used.
    """
    features_df = materialize(compute_attendance_features(attendance))
    stats = features_df.agg(
        *[struct(avg(name), stddev_pop(name)) for name in FEATURES]
    ).first()
    if not any(stddev for _, stddev in stats):
        return features_df.withColumn("cluster_no", lit(0))

    scaled_cols = [
        (col(name) - mean) / stddev if stddev else lit(0.0)
        for name, (mean, stddev) in zip(FEATURES, stats, strict=True)
    ]
    scaled_df = features_df.withColumn("features", array_to_vector(array(*scaled_cols)))
    k_means = KMeans(k=num_clusters, tol=0.01, predictionCol="cluster_no")
    models = [k_means.setSeed(seed).fit(scaled_df) for seed in range(num_runs)]
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    return best_model.transform(scaled_df).drop("features")
