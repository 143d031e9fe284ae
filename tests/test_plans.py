"""Physical plan tests with automatic broadcast joins disabled."""

from __future__ import annotations

import re

import pytest

from rollbook.queries import attendance, finance, functions, quality, selections
from tests.helpers import get_physical_plan, override_spark_conf


@pytest.fixture
def plan(spark, small_dir):
    def get_plan(query):
        no_broadcast_conf = {"spark.sql.autoBroadcastJoinThreshold": "-1"}
        with override_spark_conf(
            {**no_broadcast_conf, "spark.sql.maxMetadataStringLength": "2000"}
        ):
            return get_physical_plan(query(spark, small_dir))

    return get_plan


@pytest.mark.parametrize(
    ("query", "shuffles"),
    [
        (functions.invoice_business_days, 0),
        (functions.line_tokens, 0),
        (functions.invoice_term_days, 0),
        (attendance.attendance_absent_fill, 1),
        (attendance.absence_streaks, 2),
        (quality.repeated_staged_rows, 1),
        (quality.unregistered_cards, 2),
        (finance.settlement_business_days, 1),
        (finance.aging_at_month_ends, 3),
    ],
)
def test_number_of_shuffles(plan, query, shuffles):
    assert plan(query).count("Exchange ") == shuffles


@pytest.mark.parametrize(
    ("query", "pushed"),
    [
        (
            attendance.attendance_preview,
            "GreaterThanOrEqual(punch_at,2026-04-15T00:00)",
        ),
        (attendance.absence_streaks, "EqualTo(direction,IN)"),
        (finance.kpi_collection_rate, "LessThanOrEqual(invoice_date,2026-04-30)"),
        (finance.kpi_aging_buckets, "GreaterThan(balance,0.00)"),
    ],
)
def test_filters_are_pushed_down(plan, query, pushed):
    assert pushed in plan(query)


def test_scans_prune_unused_columns(plan):
    schemas = re.findall(
        r"ReadSchema: struct<(.*)>", plan(attendance.attendance_absent_fill)
    )
    assert [re.findall(r"(\w+):", schema) for schema in schemas] == [
        ["user_id", "punch_at", "direction"],
        ["user_id", "is_active"],
    ]


@pytest.mark.parametrize("query", [selections.top_debtors, quality.unregistered_cards])
def test_top_n_queries_avoid_global_sort(plan, query):
    assert "TakeOrderedAndProject" in plan(query)
