"""Reports on individual punch events."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rollbook.queries.setting import MONTH, read
from rollbook.reports import punches
from rollbook.reports.shared_cards import find_co_punching_pairs
from rollbook.schemas import FACT_PUNCH


def punch_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pair each IN punch with its OUT punch, handling breaks and overnight shifts."""
    return punches.build_visits(read(spark, data_dir, FACT_PUNCH))


PUNCH_VISITS_SQL = """
WITH paired AS (
    SELECT *, if(lead(direction) OVER w = 'OUT', lead(punch_at) OVER w, NULL) AS out_at
    FROM fact_punch WINDOW w AS (PARTITION BY user_id ORDER BY punch_at, punch_id))
SELECT punch_id AS in_punch_id, user_id, punch_at AS in_at, out_at,
    date_diff('second', punch_at, out_at) AS seconds_inside,
    punch_at::DATE <> out_at::DATE AS overnight
FROM paired WHERE direction = 'IN'
"""


def hourly_occupancy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count users on site at the start of each hour of the month."""
    return punches.hourly_occupancy(read(spark, data_dir, FACT_PUNCH), *MONTH)


HOURLY_OCCUPANCY_SQL = """
WITH stays AS (
    SELECT *, least(
        punch_at + INTERVAL 16 HOUR,
        lead(punch_at) OVER (PARTITION BY user_id ORDER BY punch_at, punch_id)) AS ends
    FROM fact_punch QUALIFY direction = 'IN')
SELECT at_hour, count(user_id) AS on_site
FROM range(TIMESTAMP '2026-04-01', TIMESTAMP '2026-05-01', INTERVAL 1 HOUR) AS t(at_hour)
LEFT JOIN stays ON punch_at <= at_hour AND at_hour < ends
GROUP BY at_hour
"""


def punch_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect bursts of repeated punches with at most 60 seconds between consecutive punches."""
    return punches.detect_bursts(read(spark, data_dir, FACT_PUNCH))


PUNCH_BURSTS_SQL = """
WITH gaps AS (
    SELECT *, punch_at - lag(punch_at) OVER (
        PARTITION BY user_id, device_id, direction ORDER BY punch_at) AS gap
    FROM fact_punch),
runs AS (
    SELECT *, count(*) FILTER (gap > INTERVAL 60 SECOND) OVER (
        PARTITION BY user_id, device_id, direction ORDER BY punch_at) AS run
    FROM gaps)
SELECT user_id, device_id, direction,
    min(punch_at) AS first_at, max(punch_at) AS last_at, count(*) AS taps
FROM runs GROUP BY user_id, device_id, direction, run HAVING count(*) > 1
"""


def shared_punching_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find user pairs who punched in within 10 seconds at the same device on at least 5 days."""
    return find_co_punching_pairs(read(spark, data_dir, FACT_PUNCH))


SHARED_PUNCHING_PAIRS_SQL = """
WITH ins AS (SELECT *, punch_at::DATE AS day FROM fact_punch WHERE direction = 'IN')
SELECT a.user_id AS user_a, b.user_id AS user_b,
    count(DISTINCT day) AS days_together, min(day) AS first_day, max(day) AS last_day
FROM ins a JOIN ins b USING (day, device_id)
WHERE a.user_id < b.user_id AND abs(date_diff('second', a.punch_at, b.punch_at)) <= 10
GROUP BY ALL HAVING days_together >= 5
"""


def devices_per_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's distinct devices as a comma-separated list."""
    return punches.devices_per_user(read(spark, data_dir, FACT_PUNCH))


DEVICES_PER_USER_SQL = """
SELECT user_id, string_agg(DISTINCT device_id, ', ' ORDER BY device_id) AS device_list,
    count(DISTINCT device_id) AS device_count, count(*) AS punch_count
FROM fact_punch GROUP BY user_id
"""
