from __future__ import annotations

import itertools
import random
from collections import defaultdict
from datetime import timedelta

import pytest

from rollbook.reports import punches
from rollbook.reports.shared_cards import (
    find_hot_bucket_candidates,
    find_co_punching_pairs,
)
from rollbook.schemas import FACT_PUNCH
from tests.helpers import day, listed, parse_timestamp, make_table_df

START = parse_timestamp("2026-04-01 00:00")


def table(rows):
    """Build a punch DataFrame from (user_id, seconds since START, device_id, direction) rows."""
    punch_rows = [
        (n, u, START + timedelta(seconds=s), *rest)
        for n, (u, s, *rest) in enumerate(rows)
    ]
    return make_table_df(
        FACT_PUNCH, "punch_id user_id punch_at device_id direction", punch_rows
    )


def test_out_punch_pairs_only_with_immediately_preceding_in(at_any_size):
    events = [
        (10, "IN"),
        (20, "IN"),
        (20, "OUT"),
        (30, "OUT"),
        (86_000, "IN"),
        (90_000, "OUT"),
    ]
    visits = punches.build_visits(
        table((1, ts, "G", direction) for ts, direction in [*events, (90_001, "IN")])
    )
    assert listed(visits.sort("in_punch_id"), "seconds_inside overnight") == [
        (None, None),
        (0, False),
        (4000, True),
        (None, None),
    ]


def test_burst_can_last_longer_than_gap_threshold_and_cross_midnight(at_any_size):
    burst_rows = [(1, ts, "G", "IN") for ts in range(-600, 601, 60)]
    other_rows = [
        (1, 661, "G", "IN"),
        (1, 900, "G", "IN"),
        (1, 901, "G", "IN"),
        (1, 30, "g", "IN"),
    ]
    bursts = punches.detect_bursts(table(burst_rows + other_rows)).sort("first_at")
    assert listed(bursts, "first_at taps") == [
        (parse_timestamp("2026-03-31 23:50"), 21),
        (parse_timestamp("2026-04-01 00:15"), 2),
    ]


def test_hourly_occupancy_matches_brute_force():
    rng = random.Random(5)
    rows = [
        (rng.randrange(12), 1800 * rng.randint(-40, 110), "G", direction)
        for direction in rng.choices(["IN", "IN", "OUT"], k=60)
    ]

    def count_on_site(as_of):
        latest = {
            u: (ts, direction)
            for u, ts, _, direction in sorted(rows, key=lambda r: r[1])
            if ts <= as_of
        }
        return sum(
            direction == "IN" and as_of - ts < 16 * 3600
            for ts, direction in latest.values()
        )

    actual = punches.hourly_occupancy(table(rows), day("2026-04-01"), day("2026-04-02"))
    expected = [
        (START + timedelta(hours=hour), count_on_site(hour * 3600))
        for hour in range(48)
    ]
    assert sorted(listed(actual)) == expected


@pytest.mark.parametrize(
    ("crowd", "min_days"), [(1000, 5), (1, 5), (6, 5), (6, 2), (6, 3), (6, 1)]
)
def test_co_punching_pairs_match_brute_force(crowd, min_days, at_any_size):
    rng = random.Random(6)
    rows = {
        (user, 86_400 * date + rng.randint(-5, 90), rng.choice("GGGH"), "IN")
        for user in range(2, 30)
        for date in rng.choices(range(1, 15), k=16)
    }
    co_punches = itertools.product((0, 1), range(1, 15, 2), range(0, 300, 9))
    rows |= {
        (user, 86_400 * date + second, "G", "IN") for user, date, second in co_punches
    }

    days_by_pair = defaultdict(set)
    all_pairs = itertools.combinations(sorted(rows), 2)
    for (a, ts_a, device_a, _), (b, ts_b, device_b, _) in all_pairs:
        within_window = abs(ts_a - ts_b) <= 10 and ts_a // 86_400 == ts_b // 86_400
        if a != b and device_a == device_b and within_window:
            days_by_pair[a, b].add((START + timedelta(seconds=ts_a)).date())
    expected = [
        (*pair, len(days), min(days), max(days))
        for pair, days in days_by_pair.items()
        if len(days) >= min_days
    ]

    actual = find_co_punching_pairs(table(rows), min_days=min_days, crowd=crowd)
    assert sorted(listed(actual)) == sorted(expected)


def test_random_hot_bucket_collisions_yield_few_candidates(spark):
    num_users = 4000
    num_days = 10
    buckets_per_day = 55
    buckets = spark.range(num_users * num_days).selectExpr(
        f"id % {num_users} AS user_id",
        f"date_from_unix_date(int(id div {num_users})) AS day",
        f"xxhash64(id div {num_users}, pmod(xxhash64(id), {buckets_per_day})) AS spot",
    )
    candidates, _ = find_hot_bucket_candidates(buckets, classes=2, crowd=64)
    two_bucket_candidates, _ = find_hot_bucket_candidates(
        buckets, classes=2, crowd=64, extend=False
    )
    assert candidates.count() < two_bucket_candidates.count() / 2
