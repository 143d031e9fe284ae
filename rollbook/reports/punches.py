"""Punch reports that supplement the daily close: visits, occupancy, bursts and missing OUTs."""

from __future__ import annotations

from datetime import date, datetime, time, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    ceil,
    col,
    collect_list,
    count,
    explode,
    lead,
    least,
    max_by,
    sequence,
    sort_array,
    struct,
    when,
)

from rollbook.functions.dates import (
    SECONDS_PER_HOUR,
    add_hours,
    seconds_between,
    timestamp_literal,
)
from rollbook.operators.attendance import is_in_punch
from rollbook.operators.ordered import (
    OrderedGroups,
    lead_value,
    last_non_null,
    next_non_null,
    lag_value,
    with_window_columns,
)

# Visit timeout: after this many hours, the OUT for an IN punch is considered missing.
MAX_VISIT_HOURS = 16


def build_visits(punches: DataFrame) -> DataFrame:
    """Pair each IN with the user's next punch if that is an OUT, regardless of reader or day."""
    with_out_at = with_window_columns(
        punches,
        ["user_id"],
        ["punch_at", "punch_id"],
        out_at=lead_value(when(~is_in_punch(), col("punch_at"))),
    )
    return with_out_at.filter(is_in_punch()).select(
        col("punch_id").alias("in_punch_id"),
        "user_id",
        col("punch_at").alias("in_at"),
        "out_at",
        seconds_between("punch_at", "out_at").alias("seconds_inside"),
        (F.to_date("punch_at") != F.to_date("out_at")).alias("overnight"),
    )


def detect_bursts(punches: DataFrame, gap_seconds: int = 60) -> DataFrame:
    """Sessionize repeated punches into bursts by user, reader and direction.

    Consecutive punches in a burst are at most ``gap_seconds`` apart.
    """
    keys = ["user_id", "device_id", "direction"]
    groups = OrderedGroups.of(punches, keys, ["punch_at"])
    is_near_previous = seconds_between("previous_at", "punch_at") <= gap_seconds
    is_near_next = seconds_between("punch_at", "next_at") <= gap_seconds
    burst_start = when(is_near_previous, None).otherwise(col("punch_at"))

    df = groups.annotate(
        groups.rows, previous_at=lag_value("punch_at"), next_at=lead_value("punch_at")
    )
    return (
        groups.annotate(
            df.filter(is_near_previous | is_near_next),
            first_at=last_non_null(burst_start),
        )
        .groupBy(*keys, "first_at")
        .agg(F.max("punch_at").alias("last_at"), count("*").alias("taps"))
    )


def hourly_occupancy(
    punches: DataFrame,
    from_date: date,
    to_date: date,
    visit_hours: int = MAX_VISIT_HOURS,
) -> DataFrame:
    """Count users at each full hour whose latest punch is an IN less than ``visit_hours`` old."""
    start = datetime.combine(from_date, time())
    num_hours = max((to_date - from_date).days + 1, 0) * 24
    earliest, latest = (
        start + timedelta(hours=n) for n in (-visit_hours, num_hours - 1)
    )
    elapsed = seconds_between(timestamp_literal(start), "punch_at")
    next_full_hour = ceil(elapsed / SECONDS_PER_HOUR)
    # Only the latest punch before each hour matters, so the time range bounds the rows per user.
    states = (
        punches.filter(
            col("punch_at").between(*map(timestamp_literal, (earliest, latest)))
        )
        .groupBy("user_id", next_full_hour.alias("hour"))
        .agg(max_by(is_in_punch(), struct("punch_at", "punch_id")).alias("is_inside"))
    )
    next_state_hour = lead("hour").over(Window.partitionBy("user_id").orderBy("hour"))
    on_site_users = (
        states.withColumn("until", least(next_state_hour, col("hour") + visit_hours))
        .filter("is_inside")
        .select(explode(sequence("hour", col("until") - 1)).alias("id"), "user_id")
        .filter(col("id").between(0, num_hours - 1))
    )
    hour_spine = punches.sparkSession.range(num_hours, numPartitions=1)
    return (
        on_site_users.unionByName(hour_spine, allowMissingColumns=True)
        .groupBy("id")
        .agg(count("user_id").alias("on_site"))
        .select(add_hours(timestamp_literal(start), "id").alias("at_hour"), "on_site")
    )


def find_unmatched_ins(punches: DataFrame, hours: int = MAX_VISIT_HOURS) -> DataFrame:
    """Return INs with no OUT by the same user in the same second or up to ``hours`` later."""
    order = ["punch_at", ~is_in_punch(), "punch_id"]
    next_out = next_non_null(when(~is_in_punch(), col("punch_at")))
    gap = seconds_between("punch_at", "out_at")
    return (
        with_window_columns(punches, ["user_id"], order, out_at=next_out)
        .filter(is_in_punch() & (gap.isNull() | (gap > hours * SECONDS_PER_HOUR)))
        .drop("out_at")
    )


def devices_per_user(punches: DataFrame, separator: str = ", ") -> DataFrame:
    """Return each user's distinct readers as a sorted, delimited string.

    Punches are pre-aggregated by user and reader, so ``collect_list`` gets one row per reader.
    """
    return (
        punches.groupBy("user_id", "device_id")
        .count()
        .groupBy("user_id")
        .agg(
            array_join(sort_array(collect_list("device_id")), separator).alias(
                "device_list"
            ),
            count("*").alias("device_count"),
            F.sum("count").alias("punch_count"),
        )
    )
