from __future__ import annotations

import random
from decimal import Decimal
from unittest import mock

import pyarrow.parquet as pq
import pytest

from rollbook.operators.layout import LayoutPolicy, grade_layout
from rollbook.plans.upkeep import (
    compact,
    report_folder_health,
    run_maintenance,
    report_table_health,
)
from rollbook.schemas import FACT_PUNCH, IMPORT_LOG, Table
from tests.helpers import (
    row_multiset,
    day,
    inject_publish_failure,
    get_file_mtimes,
    make_df,
    listed,
    get_physical_plan,
    reopen,
    append_rows,
)

POLICY = LayoutPolicy(rows_per_file=50)
TIDY, UNTIDY, SCATTERED, TINY = (day(f"2026-04-0{n}") for n in (1, 2, 3, 4))
# Row counts appended to each date partition, one per load (up to five).
LOADS = {
    TIDY: [50, 50, 9],
    UNTIDY: [40, 40, 40, 30],
    SCATTERED: [25] * 5,
    TINY: [1] * 5,
}


@pytest.fixture
def fragmented(warehouse):
    ids = iter(random.Random(12).sample(range(10_000), 1000))
    for load in range(5):
        dates = [
            dt
            for dt, row_counts in LOADS.items()
            for _ in range(sum(row_counts[load : load + 1]))
        ]
        append_rows(
            warehouse,
            FACT_PUNCH,
            "punch_id punch_at",
            [(next(ids), str(dt)) for dt in dates],
        )
    return warehouse


def test_recommendation_uses_unrounded_fragmentation():
    counts = [(100_001, 95_001), (20, 19), (100_000, 70_001), (10, 7), (1, 9)]
    graded_df = grade_layout(
        make_df("file_count bigint, row_count bigint", counts), LayoutPolicy(1)
    )
    assert listed(graded_df, "fragmentation_pct recommendation") == [
        (5, "OK"),
        (5, "REORGANIZE"),
        (30, "REORGANIZE"),
        (30, "REBUILD"),
        (0, "OK"),
    ]


def test_folder_health_report_counts_empty_files(spark, tmp_path):
    for row_count in (100, 0):
        spark.range(row_count, numPartitions=1).write.mode("append").parquet(
            f"{tmp_path}/a=x/b=1"
        )
    report_df = report_folder_health(spark, str(tmp_path), LayoutPolicy(100))
    assert listed(report_df) == [("x", 1, 100, 2, 1, Decimal(50), "REBUILD")]


def test_health_report_and_dry_run_do_not_modify_files(fragmented):
    mtimes_before = get_file_mtimes(fragmented.root)
    assert listed(
        report_table_health(fragmented, FACT_PUNCH, POLICY), "punch_date recommendation"
    ) == [
        (SCATTERED, "REBUILD"),
        (UNTIDY, "REORGANIZE"),
        (TIDY, "OK"),
    ]
    planned_actions = row_multiset(
        compact(fragmented, FACT_PUNCH, POLICY, what_if=True)
    )
    assert get_file_mtimes(fragmented.root) == mtimes_before
    assert planned_actions == row_multiset(compact(fragmented, FACT_PUNCH, POLICY))


def test_compaction_preserves_rows_and_is_idempotent(fragmented, at_any_size):
    rows = row_multiset(fragmented.read(FACT_PUNCH))
    skipped_folders = fragmented.folders(FACT_PUNCH, [TIDY, TINY])
    with inject_publish_failure(FACT_PUNCH, OSError()), pytest.raises(OSError):
        compact(fragmented, FACT_PUNCH, POLICY)
    assert row_multiset(reopen(fragmented).read(FACT_PUNCH)) == rows

    assert sorted(listed(compact(fragmented, FACT_PUNCH, POLICY))) == [
        (TIDY, "NONE", 3, 3, 109),
        (UNTIDY, "REORGANIZE", 4, 3, 150),
        (SCATTERED, "REBUILD", 5, 3, 125),
        (TINY, "NONE", 5, 5, 5),
    ]
    assert row_multiset(reopen(fragmented).read(FACT_PUNCH)) == rows
    assert fragmented.folders(FACT_PUNCH, [TIDY, TINY]) == skipped_folders

    rebuilt_files = fragmented.read(FACT_PUNCH, [SCATTERED]).inputFiles()
    ids_per_file = sorted(
        pq.ParquetFile(path).read()["punch_id"].to_pylist() for path in rebuilt_files
    )
    ids = [punch_id for file_ids in ids_per_file for punch_id in file_ids]
    assert ids == sorted(ids)

    compacted_mtimes = get_file_mtimes(fragmented.root)
    assert set(listed(compact(fragmented, FACT_PUNCH, POLICY), "action")) == {("NONE",)}
    assert get_file_mtimes(fragmented.root) == compacted_mtimes


def test_unpartitioned_table_is_compacted_as_single_partition(warehouse):
    for start_id in range(0, 120, 20):
        append_rows(
            warehouse, IMPORT_LOG, "log_id", [(start_id + n,) for n in range(20)]
        )
    rows = row_multiset(warehouse.read(IMPORT_LOG))
    assert listed(compact(warehouse, IMPORT_LOG, POLICY), "action files_after") == [
        ("REBUILD", 3)
    ]
    assert row_multiset(warehouse.read(IMPORT_LOG)) == rows
    assert len(warehouse.folders(IMPORT_LOG)) == 1


def test_empty_folder_and_table_need_no_maintenance(spark, warehouse, tmp_path):
    assert (
        report_folder_health(spark, str(tmp_path), POLICY, ["punch_date"]).count() == 0
    )
    assert compact(warehouse, FACT_PUNCH, POLICY).count() == 0


def test_rebuilt_files_are_sorted_even_when_sorts_spill(spark, fragmented):
    conf = spark._jvm.org.apache.spark.SparkEnv.get().conf()
    conf_key = "spark.shuffle.spill.numElementsForceSpillThreshold"
    conf.set(conf_key, "7")
    try:
        compact(fragmented, FACT_PUNCH, POLICY)
    finally:
        conf.remove(conf_key)
    for path in fragmented.read(FACT_PUNCH, [SCATTERED]).inputFiles():
        ids = pq.ParquetFile(path).read()["punch_id"].to_pylist()
        assert ids == sorted(ids)


def test_reorganize_shuffles_rows_once(fragmented):
    with mock.patch.object(fragmented, "write", wraps=fragmented.write) as write_spy:
        actions_df = compact(
            fragmented, FACT_PUNCH, LayoutPolicy(50, rebuild_from_pct=100)
        )
    assert row_multiset(actions_df, "action files_after")["REORGANIZE", 3] == 2
    main_plan, _, _ = get_physical_plan(write_spy.call_args.args[1]).partition(
        "BroadcastExchange"
    )
    assert main_plan.count("Exchange") == 1 and "Window" not in main_plan


def test_maintenance_discovers_all_tables_and_partitions_adopted_files(
    spark, warehouse, small_dir, tmp_path
):
    punches_df = spark.read.parquet(f"{small_dir}/fact_punch.parquet")
    punches_df.repartition(6).write.parquet(f"{tmp_path}/mixed")
    warehouse.publish(warehouse.adopt(FACT_PUNCH, f"{tmp_path}/mixed"))
    warehouse.append(Table("own", {"id": "bigint"}), spark.range(200, numPartitions=4))
    warehouse, policy = reopen(warehouse), LayoutPolicy(1000)
    rows = row_multiset(warehouse.read(FACT_PUNCH))
    mtimes_before = get_file_mtimes(tmp_path)

    health_df = report_table_health(warehouse, FACT_PUNCH, policy)
    assert set(listed(health_df, "mixed_files recommendation")) == {(6, "REBUILD")}
    planned_actions = row_multiset(run_maintenance(warehouse, policy, what_if=True))
    assert get_file_mtimes(tmp_path) == mtimes_before

    actions_df = run_maintenance(warehouse, policy)
    assert (
        row_multiset(actions_df) == planned_actions
        and row_multiset(warehouse.read(FACT_PUNCH)) == rows
    )
    assert set(listed(actions_df, "table_name files_after")) == {
        ("fact_punch", 1),
        ("own", 1),
    }
    assert all(folder.partition for folder in warehouse.folders(FACT_PUNCH))
    assert set(listed(run_maintenance(warehouse, policy), "action")) == {("NONE",)}
