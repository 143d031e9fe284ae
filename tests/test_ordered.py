from __future__ import annotations

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, first, lag, last, lead, row_number

from rollbook.operators import ordered
from tests.helpers import row_multiset, make_df, listed, get_physical_plan


@pytest.fixture(scope="module")
def entries():
    """Build a skewed DataFrame with two hot keys (one null) and long runs of null values."""
    rng = random.Random(2)
    rows = []
    for entry_id in range(900):
        key = rng.choice(["hot", None, f"k{rng.randrange(150)}"])
        event_time = rng.choice([None, 5, rng.randrange(40)])
        value = rng.randint(-50, 50) if rng.random() < 0.08 else None
        rows.append((key, event_time, entry_id, value))
    return make_df("key string, at int, id bigint, value int", rows)


@pytest.mark.parametrize("keys", [["key"], []])
def test_window_columns_match_native_window_functions(entries, keys, at_any_size):
    window = Window.partitionBy(*keys).orderBy("at", "id")
    unbounded_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    expected_df = entries.select(
        "*",
        F.sum("value").over(window),
        row_number().over(window),
        F.max("value").over(window.rowsBetween(Window.unboundedPreceding, -1)),
        F.max("value").over(unbounded_window),
        F.sum("value").over(unbounded_window),
        lag("value").over(window),
        lead("value").over(window),
        last("value", ignorenulls=True).over(window),
        first("value", ignorenulls=True).over(
            window.rowsBetween(1, Window.unboundedFollowing)
        ),
    )
    actual_df = ordered.with_window_columns(
        entries,
        keys,
        ["at", "id"],
        balance=ordered.running_sum("value"),
        place=ordered.row_number(),
        peak=ordered.max_before("value"),
        highest=ordered.group_max("value"),
        total=ordered.group_sum("value"),
        before=ordered.lag_value("value"),
        after=ordered.lead_value("value"),
        latest=ordered.last_non_null("value"),
        upcoming=ordered.next_non_null("value"),
    )
    assert row_multiset(actual_df) == row_multiset(expected_df)


def test_hot_keys_are_split_into_small_window_partitions(entries, as_if_large):
    groups = ordered.OrderedGroups.of(entries, ["key"], ["at", "id"])
    slice_columns = [
        name for name in groups.rows.columns if name not in entries.columns
    ]
    partition_sizes_df = groups.rows.groupBy("key", *slice_columns).count()
    assert partition_sizes_df.agg(F.max("count")).first()[0] < entries.count() / 15


def test_chained_windows_with_intermediate_filter_share_one_shuffle(
    entries, at_any_size
):
    groups = ordered.OrderedGroups.of(entries, ["key"], ["at", "id"])
    filtered_df = groups.annotate(groups.rows, place=ordered.row_number()).dropna(
        subset="value"
    )
    actual_df = groups.annotate(filtered_df, earlier=ordered.lag_value("place"))

    window = Window.partitionBy("key").orderBy("at", "id")
    expected_df = entries.withColumn("place", row_number().over(window)).dropna(
        subset="value"
    )
    assert get_physical_plan(actual_df).count("Exchange hashpartitioning") == 1
    assert row_multiset(actual_df, "id earlier") == row_multiset(
        expected_df.select("id", lag("place").over(window))
    )


def test_number_rows_is_gapless_and_avoids_single_partition(spark):
    numbered_df = ordered.number_rows(
        spark.range(0, 3000, 3), [-col("id")], "n", after=10
    )
    assert "SinglePartition" not in get_physical_plan(numbered_df)
    assert listed(numbered_df.sort("n")) == [
        (2997 - 3 * i, 11 + i) for i in range(1000)
    ]


@pytest.mark.parametrize("size", [0, 1, 2])
def test_number_rows_handles_empty_and_small_inputs(spark, size):
    numbered_df = ordered.number_rows(spark.range(size), ["id"], "n")
    assert sorted(listed(numbered_df)) == [(i, i + 1) for i in range(size)]
