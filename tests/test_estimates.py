"""Test sketch estimates against exact counts and evaluate models on held-out data."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, lit, to_date

from rollbook.functions.calendar import BusinessCalendar
from rollbook.models.absence import predict_absence
from rollbook.models.late_payment import predict_late_payment
from rollbook.models.logistic import fit_logistic
from rollbook.models.shift_patterns import FEATURES, cluster_shift_patterns
from rollbook.operators.sketches import find_heavy_hitters, profile_columns
from rollbook.queries import estimates
from rollbook.queries.fragments import EXPECTED_ATTENDANCE, PUNCHED_ATTENDANCE
from rollbook.queries.setting import AS_OF, MONTH, read_tables
from rollbook.schemas import (
    DIM_USER,
    FACT_DAILY_ATTENDANCE,
    FACT_INVOICE,
    FACT_PAYMENT,
    FACT_PUNCH,
)
from tests.comparison import connect
from tests.helpers import row_multiset, make_df, listed, make_table_df


@pytest.fixture(scope="module")
def exact(data_dir):
    connection = connect(data_dir)
    return lambda sql: connection.sql(sql).fetchall()


def about(count):
    return pytest.approx(count, rel=0.05, abs=2)


def area_under_curve(scores, labels):
    ranks = pd.Series(scores).rank().to_numpy()
    is_positive = np.array(labels)
    return (ranks[is_positive].mean() - (is_positive.sum() + 1) / 2) / (
        ~is_positive
    ).sum()


def test_approx_distinct_attendees_at_every_grouping_level(spark, data_dir, exact):
    exact_counts = exact(
        """SELECT device_id, punch_at::DATE - dayofweek(punch_at)::INT AS week,
        count(*), count(DISTINCT user_id) FROM fact_punch GROUP BY CUBE (device_id, week)"""
    )
    actual = listed(estimates.approx_distinct_attendees(spark, data_dir))
    assert {row[:3]: row[3] for row in actual} == {
        row[:3]: about(row[3]) for row in exact_counts
    }


def test_column_profile(spark, data_dir, exact):
    profile = listed(estimates.approx_column_profile(spark, data_dir))
    assert len(profile) == sum(
        len(exact(f"DESCRIBE {name}")) for name in estimates.PROFILED_TABLES
    )
    for table, column, row_count, null_count, estimate in profile:
        sql = f"SELECT count(*), count({column}), count(DISTINCT {column}) FROM {table}"
        ((total, non_null, distinct),) = exact(sql)
        assert (row_count, null_count, estimate) == (
            total,
            total - non_null,
            about(distinct),
        )


def test_profile_distinguishes_empty_string_from_null(spark):
    make_df("a string, b double", [("", None), (None, None)]).createOrReplaceTempView(
        "blanks"
    )
    profile_df = profile_columns(spark, ["blanks"])
    assert listed(profile_df, "null_count approx_distinct") == [(1, 1), (2, 0)]


def test_duration_percentiles_are_within_rank_tolerance(spark, data_dir, exact):
    durations = dict(
        exact(
            f"""WITH {PUNCHED_ATTENDANCE} SELECT program_id, list(duration_minutes) FROM punched
            LEFT JOIN dim_user USING (user_id) WHERE duration_minutes IS NOT NULL GROUP BY ALL"""
        )
    )
    actual = listed(estimates.approx_duration_percentiles(spark, data_dir))
    assert {row[0]: row[1] for row in actual} == {
        key: len(values) for key, values in durations.items()
    }
    for program_id, count, *percentiles in actual:
        minutes = np.array(durations[program_id])
        for quantile, value in zip((0.1, 0.5, 0.9, 0.99), percentiles, strict=True):
            assert value in minutes
            assert (minutes < value).sum() <= (quantile + 0.005) * count + 1
            assert (minutes <= value).sum() >= (quantile - 0.005) * count - 1


def assert_heavy_hitters_are_within_bounds(actual, exact_counts):
    totals = Counter()
    for (group, _), count in exact_counts.items():
        totals[group] += count
    reported = {(group, item): stats for group, item, *stats in actual}
    assert {
        key for key, count in exact_counts.items() if count >= totals[key[0]] / 100
    } <= set(reported)
    for key, (total, estimate) in reported.items():
        assert total == totals[key[0]]
        assert abs(estimate - exact_counts[key]) <= total / 200 <= exact_counts[key]


def test_heavy_hitter_cards_are_within_error_bounds(spark, data_dir, exact):
    exact_counts = Counter(exact("SELECT batch_id, user_external_ref FROM punch_raw"))
    actual = listed(estimates.approx_heavy_cards(spark, data_dir))
    assert_heavy_hitters_are_within_bounds(actual, exact_counts)


def test_heavy_hitters_when_cardinality_exceeds_sketch_capacity(spark):
    item_expr = "CASE WHEN id % 100 = 0 THEN '' WHEN id % 201 = 1 THEN 'rare' ELSE string(id) END"
    df = spark.range(200_000, numPartitions=8).selectExpr(
        "0 AS batch", f"{item_expr} AS card"
    )
    heavy_hitters_df = find_heavy_hitters(
        df, ["batch"], "card", share=0.01, tolerance=0.005
    )
    actual = listed(heavy_hitters_df, "batch card group_rows approx_rows")
    assert_heavy_hitters_are_within_bounds(actual, row_multiset(df))


def test_absence_model_meets_auc_and_calibration_thresholds(spark, data_dir, exact):
    predictions = listed(estimates.predict_absence(spark, data_dir))
    ground_truth = exact(
        f"WITH {EXPECTED_ATTENDANCE} SELECT user_id, day, is_absent FROM expected WHERE day(day) >= 23"
    )
    assert sorted(
        (user_id, date, was_absent) for user_id, date, _, was_absent in predictions
    ) == sorted(ground_truth)

    _, _, scores, labels = zip(*predictions, strict=True)
    assert area_under_curve(scores, labels) >= 0.68
    assert np.mean(scores) == pytest.approx(np.mean(labels), abs=0.06)


def test_absence_model_has_no_leakage_from_forecast_period(spark, small_dir):
    punches_df, users_df = read_tables(spark, small_dir, FACT_PUNCH, DIM_USER)
    forecast_args = (
        BusinessCalendar(),
        MONTH[0],
        estimates.ABSENCE_FORECAST_FROM,
        MONTH[1],
    )
    pre_cutoff_df = punches_df.where(
        to_date("punch_at") < estimates.ABSENCE_FORECAST_FROM
    )
    actual_df, expected_df = (
        predict_absence(df, users_df, *forecast_args)
        for df in (punches_df, pre_cutoff_df)
    )
    assert row_multiset(actual_df.drop("was_absent")) == row_multiset(
        expected_df.drop("was_absent")
    )


def test_late_payment_model_meets_auc_and_calibration_thresholds(
    spark, data_dir, exact
):
    predictions = listed(estimates.predict_late_payment(spark, data_dir))
    ground_truth = exact("""SELECT invoice_id, if(due_date < '2026-06-01', amount > (
            SELECT coalesce(sum(p.amount), 0) FROM fact_payment p
            WHERE p.invoice_id = i.invoice_id AND paid_at::DATE <= due_date), NULL)
        FROM fact_invoice i WHERE amount > 0 AND invoice_date >= '2026-03-01'""")
    assert sorted(
        (invoice_id, was_late) for invoice_id, _, was_late in predictions
    ) == sorted(ground_truth)

    _, scores, labels = zip(
        *(row for row in predictions if row[2] is not None), strict=True
    )
    assert area_under_curve(scores, labels) >= 0.66
    assert np.mean(scores) == pytest.approx(np.mean(labels), abs=0.08)


def test_late_payment_model_has_no_leakage_from_future_payments_or_balances(
    spark, small_dir
):
    invoices_df, payments_df = read_tables(spark, small_dir, FACT_INVOICE, FACT_PAYMENT)
    invoices_df = invoices_df.drop("balance", "status", "updated_at")
    cutoff = estimates.PAYMENT_FORECAST_FROM
    pre_cutoff_df = payments_df.where(to_date("paid_at") < cutoff)
    actual_df, expected_df = (
        predict_late_payment(invoices_df, df, cutoff, AS_OF)
        for df in (payments_df, pre_cutoff_df)
    )
    assert row_multiset(actual_df.drop("was_late")) == row_multiset(
        expected_df.drop("was_late")
    )


@pytest.mark.parametrize(("rows", "low", "high"), [(0, 0.5, 0.5), (50, 0.9, 0.999)])
def test_fit_logistic_handles_empty_and_single_class_input(spark, rows, low, high):
    features = {"x": col("id") % 2}
    model = fit_logistic(spark.range(rows), features, lit(True))
    assert low <= spark.range(1).select(model.probability(features)).first()[0] <= high


def test_five_shift_clusters_meet_explained_variance_threshold(spark, data_dir, exact):
    clusters_pdf = (
        estimates.attendance_pattern_clusters(spark, data_dir)
        .sort("user_id")
        .toPandas()
    )
    expected_features = exact(
        f"""WITH {PUNCHED_ATTENDANCE} SELECT count(*), avg(hour(first_in) * 60 + minute(first_in)),
            avg(duration_minutes)
        FROM punched WHERE duration_minutes IS NOT NULL GROUP BY user_id ORDER BY user_id"""
    )
    features = clusters_pdf[list(FEATURES)]
    assert np.allclose(features, expected_features)

    scaled = (features - features.mean()) / features.std(ddof=0)
    residuals = scaled - scaled.groupby(clusters_pdf.cluster_no).transform("mean")
    assert set(clusters_pdf.cluster_no) == set(range(5))
    assert (residuals**2).sum().sum() <= 0.55 * (scaled**2).sum().sum()


@pytest.mark.parametrize("minutes", [[], [480], [480, 480], [480, 60, 480]])
def test_users_with_identical_features_share_cluster_on_small_input(minutes):
    rows = [
        (user_id, "2026-04-01 09:00", duration)
        for user_id, duration in enumerate(minutes)
    ]
    attendance_df = make_table_df(
        FACT_DAILY_ATTENDANCE, "user_id first_in duration_minutes", rows
    )
    assignments = listed(
        cluster_shift_patterns(attendance_df), "mean_duration cluster_no"
    )
    assert len(assignments) == len(minutes)
    assert (
        len(set(assignments))
        == len({cluster_no for _, cluster_no in assignments})
        == len(set(minutes))
    )
