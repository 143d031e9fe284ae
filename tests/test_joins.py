from __future__ import annotations

import operator
import random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, spark_partition_id

from rollbook.operators.joins import asof_join, lookup_join
from rollbook.operators.updates import update_from, update_where
from tests.helpers import (
    row_multiset,
    make_df,
    listed,
    get_physical_plan,
    override_spark_conf,
)


@pytest.fixture(scope="module")
def facts():
    rng = random.Random(3)
    keys = [rng.choice([0, None, rng.randrange(400)]) for _ in range(3000)]
    return make_df("id bigint, key int", enumerate(keys))


@pytest.fixture(scope="module")
def dimension():
    return make_df(
        "key int, name string", [(None, "none"), *((k, f"n{k}") for k in range(300))]
    )


@pytest.mark.parametrize("how", ["left", "inner"])
def test_lookup_join_matches_native_join(facts, dimension, how, at_any_size):
    assert row_multiset(lookup_join(facts, dimension, "key", how)) == row_multiset(
        facts.join(dimension, "key", how)
    )


def test_lookup_join_broadcasts_only_below_threshold(facts, dimension):
    assert "Exchange hashpartitioning" not in get_physical_plan(
        lookup_join(facts, dimension, "key")
    )
    with override_spark_conf({"spark.sql.autoBroadcastJoinThreshold": "100"}):
        assert "Broadcast" not in get_physical_plan(
            lookup_join(facts, dimension, "key")
        )


def test_lookup_join_distributes_hot_keys_across_partitions(
    facts, dimension, as_if_large
):
    with override_spark_conf(
        {"spark.sql.adaptive.enabled": "false", "spark.sql.shuffle.partitions": "32"}
    ):
        partition_sizes_df = (
            lookup_join(facts, dimension, "key").groupBy(spark_partition_id()).count()
        )
        assert partition_sizes_df.agg(F.max("count")).first()[0] < facts.count() / 8


@pytest.mark.parametrize(
    ("direction", "allow_equal", "qualifies", "nearest"),
    [
        ("backward", True, operator.le, max),
        ("backward", False, operator.lt, max),
        ("forward", True, operator.ge, min),
        ("forward", False, operator.gt, min),
    ],
)
def test_asof_join_finds_nearest_row(
    direction, allow_equal, qualifies, nearest, at_any_size
):
    rng = random.Random(4)

    def make_random_rows(count):
        keys = [0, 0, 0, 1, 2, 3, None]
        times = [None, *range(30)]
        return [(n, rng.choice(keys), rng.choice(times)) for n in range(count)]

    left = make_random_rows(300)
    right = make_random_rows(40)

    def find_expected_time(key, as_of):
        candidate_times = [
            t for _, k, t in right if None not in (key, as_of, t) and k == key
        ]
        return nearest(
            (t for t in candidate_times if qualifies(t, as_of)), default=None
        )

    schema = "id int, key int, at int"
    joined_df = asof_join(
        make_df(schema, left),
        make_df(schema, right),
        ["key"],
        "at",
        "at",
        direction,
        allow_equal,
    )
    assert sorted(listed(joined_df, "id match.at")) == [
        (n, find_expected_time(key, as_of)) for n, key, as_of in left
    ]


def test_update_where_evaluates_assignments_against_original_row():
    df = make_df("a int, b int", [(1, 2), (4, 3), (None, 5)])
    swapped_df = update_where(df, col("a") < col("b"), {"a": col("b"), "b": col("a")})
    assert listed(swapped_df) == [(2, 1), (4, 3), (None, 5)]


def test_update_from_can_set_null():
    target_df = make_df("key int, name string", [(1, "a"), (2, "b"), (3, "c")])
    source_df = make_df("key int, name string", [(1, "x"), (2, None), (9, "y")])
    updated_df = update_from(
        target_df, source_df, ["key"], {"name": col("source.name")}
    )
    assert sorted(listed(updated_df)) == [(1, "x"), (2, None), (3, "c")]
