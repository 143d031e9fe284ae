"""Detect pairs of cards that repeatedly punch in together, a sign that one person carries both.

Each reader's punches are assigned to overlapping time *buckets* (the ``spot`` column), so two INs
within the allowed gap always share a bucket. Users in small buckets are compared directly. A *hot*
bucket, such as at the main gate or a reader with a stuck clock, would produce a quadratic number of
pairs, nearly all of which never co-occur again. Its users are compared only if they also share a
bucket on a second day. Such a sequence of buckets is a *route*. Users on a hot route are compared
only if they share a third bucket. This pruning drops no qualifying pairs; see
``_find_cooccurrences_with_skew``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    ceil,
    col,
    collect_list,
    count,
    desc,
    explode,
    greatest,
    least,
    lit,
    pmod,
    rank,
    sequence,
    struct,
    to_date,
    unix_date,
    xxhash64,
)

from rollbook.functions.dates import SECONDS_PER_DAY, seconds_of_day
from rollbook.functions.numbers import integer_divide
from rollbook.operators.attendance import is_in_punch
from rollbook.operators.joins import lookup_join
from rollbook.sources.scratch import materialize

_BUCKET_KEY = ["slot", "device_id"]

# A card in more hot buckets than this in one day is treated as a shared pass. Pairing its buckets
# would cost more than comparing it directly with the users in each bucket.
_MAX_BUCKETS_PER_DAY = 16


def find_co_punching_pairs(
    punches: DataFrame, gap_seconds: int = 10, min_days: int = 5, crowd: int = 64
) -> DataFrame:
    """Find user pairs who punch in together on at least ``min_days`` days.

    Two INs co-occur if they are at the same reader and at most ``gap_seconds`` apart. ``crowd`` is
    the maximum bucket size for direct comparison. It affects performance only.
    """
    buckets = _bucket_punches(punches, gap_seconds)
    hot_keys = buckets.groupBy("spot").count().filter(col("count") > crowd)
    if min_days < 2 or hot_keys.isEmpty():
        joined = _side(buckets, "a").join(_side(buckets, "b"), _BUCKET_KEY)
        cooccurrences = _filter_cooccurrences(
            joined.filter(col("a") < col("b")), gap_seconds
        )
    else:
        cooccurrences = _find_cooccurrences_with_skew(
            buckets, hot_keys, gap_seconds, min_days, crowd
        )
    pairs = _count_cooccurrence_days(cooccurrences).filter(
        col("days_together") >= min_days
    )
    return pairs.withColumnsRenamed({"a": "user_a", "b": "user_b"})


def _bucket_punches(punches: DataFrame, gap_seconds: int) -> DataFrame:
    """Aggregate INs by user, reader and interval, then explode into two overlapping buckets."""
    second = seconds_of_day("punch_at")
    intervals = materialize(
        punches.filter(is_in_punch())
        .groupBy(
            "user_id",
            "device_id",
            to_date("punch_at").alias("day"),
            integer_divide(second, gap_seconds + 1).alias("cell"),
        )
        .agg(F.min(second).alias("first"), F.max(second).alias("last"))
    )
    slot = (
        unix_date("day").cast("bigint") * (SECONDS_PER_DAY + 1)
        + col("cell")
        + col("half")
    )
    return (
        intervals.withColumn("half", explode(lit([0, 1])))
        .withColumn("slot", slot)
        .withColumn("spot", xxhash64(*_BUCKET_KEY))
        .drop("cell")
    )


def _side(buckets: DataFrame, alias: str) -> DataFrame:
    renames = {
        name: f"{alias}_{name}" for name in buckets.columns if name not in _BUCKET_KEY
    }
    return buckets.withColumnsRenamed({**renames, "user_id": alias})


def _filter_cooccurrences(pairs: DataFrame, gap_seconds: int) -> DataFrame:
    """Return same-bucket pairs within ``gap_seconds``, ordered as ``a < b``, with their ``day``."""
    gap = greatest(col("a_first") - col("b_last"), col("b_first") - col("a_last"))
    is_duplicate = col("a_half") + col("b_half") == 2
    return pairs.filter((gap <= gap_seconds) & ~is_duplicate).select(
        least("a", "b").alias("a"),
        greatest("a", "b").alias("b"),
        col("a_day").alias("day"),
    )


def _count_cooccurrence_days(cooccurrences: DataFrame) -> DataFrame:
    # Nearly all pairs co-occur only once, so map-side aggregation would not reduce the shuffle.
    pair_days = cooccurrences.repartition("a", "b").distinct()
    return pair_days.groupBy("a", "b").agg(
        count("*").alias("days_together"),
        F.min("day").alias("first_day"),
        F.max("day").alias("last_day"),
    )


def _find_cooccurrences_with_skew(
    buckets: DataFrame, hot_keys: DataFrame, gap_seconds: int, min_days: int, crowd: int
) -> DataFrame:
    """Return all co-occurrences of every pair that could reach ``min_days``.

    Days are partitioned by epoch day modulo ``classes``. By the pigeonhole principle, a pair that
    co-occurs in hot buckets on more than ``classes`` days has two days in one class, and a pair
    with more than twice as many has three. A qualifying pair therefore shares a non-hot route,
    shares three buckets, or has all its remaining co-occurrences outside hot buckets.
    """
    classes = max((min_days - 1) // 2, 1)
    buckets = materialize(_flag_hot_buckets(buckets, hot_keys))
    hot = buckets.filter("in_crowd")
    non_hot = buckets.filter(~col("in_crowd"))

    def pack_key(df: DataFrame) -> DataFrame:
        return df.withColumn("place", struct(*_BUCKET_KEY)).drop(*_BUCKET_KEY)

    joined = lookup_join(
        pack_key(_side(buckets, "b")), pack_key(_side(non_hot, "a")), "place", "inner"
    )
    is_canonical_pair = (col("a") < col("b")) | col("b_in_crowd")
    direct_matches = _filter_cooccurrences(
        joined.filter(is_canonical_pair), gap_seconds
    )

    route_pairs, hot_route_users = find_hot_bucket_candidates(
        hot, classes, crowd, extend=min_days > 2
    )
    direct_counts = _count_cooccurrence_days(direct_matches)
    days_together = col("days_together")
    hot_route_pairs = (
        direct_counts.filter(days_together >= min_days - 2 * classes)
        .join(hot_route_users.toDF("a"), "a", "left_semi")
        .join(hot_route_users.toDF("b"), "b", "left_semi")
    )
    direct_pairs = direct_counts.filter(
        days_together >= min_days - classes
    ).unionByName(hot_route_pairs)
    candidates = materialize(
        route_pairs.union(direct_pairs.select("a", "b")).distinct()
    )
    hot_matches = _filter_cooccurrences(
        _join_shared_buckets(candidates, hot), gap_seconds
    )
    return hot_matches.union(direct_matches.join(candidates, ["a", "b"], "left_semi"))


def _join_shared_buckets(pairs: DataFrame, buckets: DataFrame) -> DataFrame:
    """Join each pair to the buckets that both users share.

    A user has only a few hot buckets per day, so the collected arrays stay small.
    """
    user_buckets = buckets.groupBy("user_id").agg(collect_list("spot"))
    return (
        pairs.join(user_buckets.toDF("a", "a_spots"), "a")
        .join(user_buckets.toDF("b", "b_spots"), "b")
        .select(
            "a", "b", explode(array_intersect("a_spots", "b_spots")).alias("a_spot")
        )
        .join(_side(buckets, "a"), ["a", "a_spot"])
        .join(_side(buckets, "b"), ["b", *_BUCKET_KEY])
    )


def _flag_hot_buckets(buckets: DataFrame, hot_keys: DataFrame) -> DataFrame:
    """Flag rows in hot buckets with ``in_crowd``, except for shared passes."""
    with_counts = lookup_join(buckets, materialize(hot_keys), "spot")
    with_counts = with_counts.withColumn("stay", struct("user_id", "day"))
    is_hot = col("count").isNotNull()
    shared_pass_days = (
        with_counts.filter(is_hot)
        .groupBy("stay")
        .agg(count("*").alias("spots"))
        .filter(col("spots") > _MAX_BUCKETS_PER_DAY)
    )
    flagged = lookup_join(with_counts, materialize(shared_pass_days), "stay")
    return flagged.select(
        *buckets.columns, (is_hot & col("spots").isNull()).alias("in_crowd")
    )


def find_hot_bucket_candidates(
    buckets: DataFrame, classes: int, crowd: int, extend: bool = True
) -> tuple[DataFrame, DataFrame]:
    """Return pairs ``a < b`` sharing a non-hot route or three buckets, and users on hot routes.

    A route is two buckets on different days that are congruent modulo ``classes``. It is hot if
    pairing its users would produce more rows than extending it with each user's later buckets.
    """
    visits = buckets.select(
        "user_id", pmod(unix_date("day"), lit(classes)), "day", "spot"
    )
    visits = visits.toDF("user_id", "class", "day", "route")
    later_count = (
        rank().over(Window.partitionBy("user_id", "class").orderBy(desc("day"))) - 1
    )
    next_visits = visits.select("*", later_count).toDF(
        "user_id", "class", "next_day", "next_spot", "onward"
    )

    def extend_routes(routes: DataFrame) -> DataFrame:
        extensions = routes.select(visits.columns).join(
            next_visits, ["user_id", "class"]
        )
        return materialize(
            extensions.filter(col("day") < col("next_day"))
            .select(
                "user_id", "class", "next_day", xxhash64("route", "next_spot"), "onward"
            )
            .toDF(*visits.columns, "onward")
        )

    routes = extend_routes(visits)
    pair_count = count("*") * (count("*") - 1) / 2
    hot = routes.groupBy("route").agg(
        ((pair_count > F.sum("onward")) & extend).alias("is_busy")
    )
    routes = lookup_join(routes, materialize(hot.filter("is_busy")), "route")
    hot = routes.filter("is_busy")
    non_hot = routes.filter(col("is_busy").isNull())
    final_routes = non_hot.select("user_id", "route").union(
        extend_routes(hot).select("user_id", "route")
    )
    return _generate_route_pairs(final_routes, crowd), materialize(
        hot.select("user_id").distinct()
    )


def _generate_route_pairs(routes: DataFrame, crowd: int) -> DataFrame:
    """Generate pairs ``a < b`` within each route, salting routes with more than ``crowd`` users."""
    route_sizes = routes.groupBy("route").count().filter(col("count") > 1)
    shared = lookup_join(routes, materialize(route_sizes), "route", "inner")
    num_salts = ceil(col("count") / crowd)
    salted = shared.select("user_id", "route", pmod(xxhash64("user_id"), num_salts))
    replicated = shared.select(
        "user_id", "route", explode(sequence(lit(0), num_salts - 1))
    )
    join_keys = ["route", "part"]
    pairs = salted.toDF("a", *join_keys).join(
        replicated.toDF("b", *join_keys), join_keys
    )
    return pairs.filter(col("a") < col("b")).select("a", "b")
