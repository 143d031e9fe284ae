from __future__ import annotations

import json
from pathlib import Path
from types import SimpleNamespace
from unittest import mock
from urllib.parse import urlparse

import pytest
from pyspark.sql.functions import col, raise_error, when

from rollbook.schemas import (
    DIM_USER,
    FACT_DAILY_ATTENDANCE,
    FACT_PUNCH,
    HOLIDAY,
    PUNCH_RAW,
)
from rollbook.sources import files
from rollbook.sources.extract import Extract
from rollbook.sources.scratch import (
    cleanup_intermediates,
    materialize,
    get_shared_folder,
)
from rollbook.sources.warehouse import ConcurrentWriteError, Warehouse
from tests.helpers import (
    day,
    get_file_mtimes,
    make_df,
    listed,
    make_table_df,
    get_physical_plan,
    reopen,
    override_spark_conf,
    append_rows,
)


def test_unwritten_table_is_empty(warehouse):
    assert warehouse.table("fact_punch").dtypes == list(FACT_PUNCH.columns.items())
    assert warehouse.read(FACT_PUNCH, [day("2026-05-01")]).count() == 0
    with pytest.raises(ValueError, match="no table"):
        warehouse.table("nowhere")


def test_append_populates_ids_defaults_and_timestamps(warehouse):
    append_rows(
        warehouse, DIM_USER, "user_id full_name is_active", [(40, "Ada", False)]
    )
    load = warehouse.append(
        DIM_USER, make_table_df(DIM_USER, "full_name", [("Bo",), ("Cy",)])
    )

    appended_rows = warehouse.read_load(load).collect()
    assert load.row_count == len({row.user_id for row in appended_rows}) == 2
    assert all(
        row.user_id > 40 and row.is_active and row.created_at for row in appended_rows
    )
    assert all(row.email is None for row in appended_rows)
    assert reopen(warehouse).read(DIM_USER).count() == 3


def test_deleted_row_ids_are_not_reused(warehouse):
    append_rows(warehouse, DIM_USER, "user_id", [(1,), (9,)])
    warehouse.replace(DIM_USER, warehouse.read(DIM_USER).filter("user_id = 1"))
    assert reopen(warehouse).last_id(DIM_USER) == 9


def test_loads_and_marks_become_visible_atomically_on_publish(warehouse):
    users = warehouse.write(DIM_USER, make_table_df(DIM_USER, "user_id", [(1,)]))
    holidays = warehouse.write(
        HOLIDAY, make_table_df(HOLIDAY, "holiday_date", [("2026-01-01",)])
    )
    assert reopen(warehouse).table_names() == []

    warehouse.publish(users, holidays, marks={"step": 3})
    assert reopen(warehouse).table_names() == ["dim_user", "holiday"]
    assert reopen(warehouse).mark("step") == 3


def test_failed_write_leaves_table_unchanged(spark, warehouse):
    append_rows(warehouse, DIM_USER, "user_id", [(1,)])
    user_id = when(col("id") < 90, col("id")).otherwise(raise_error("disk full"))
    with pytest.raises(Exception, match="disk full"):
        warehouse.replace(DIM_USER, spark.range(100).select(user_id.alias("user_id")))
    assert listed(reopen(warehouse).read(DIM_USER), "user_id") == [(1,)]


def test_concurrent_write_is_rejected(warehouse):
    stale_writer = reopen(warehouse)
    append_rows(warehouse, DIM_USER, "user_id", [(1,)])
    with pytest.raises(ConcurrentWriteError):
        append_rows(stale_writer, DIM_USER, "user_id", [(2,)])
    assert listed(reopen(warehouse).read(DIM_USER), "user_id") == [(1,)]


def test_edge_case_batch_ids_round_trip_as_partition_values(warehouse):
    batch_ids = ["", "007", "a/b=c%41", "Süd 1", "x[1]*", "null"]
    append_rows(
        warehouse, PUNCH_RAW, "batch_id", [(batch_id,) for batch_id in batch_ids]
    )
    for batch_id in batch_ids:
        batch_df = warehouse.read(PUNCH_RAW, [batch_id])
        assert listed(batch_df, "batch_id") == [(batch_id,)]
        assert len(batch_df.inputFiles()) == 1


def test_warehouse_from_extract_does_not_modify_source_files(spark, tmp_path):
    rows = [(1, "2026-05-01", "late"), (1, "2026-05-02", "absent")]
    columns = "user_id attendance_date status"
    extract = Extract(spark, str(tmp_path / "extract"))
    attendance_df = make_table_df(FACT_DAILY_ATTENDANCE, columns, rows)
    attendance_df.write.parquet(extract.path(FACT_DAILY_ATTENDANCE.name))
    mtimes_before = get_file_mtimes(extract.folder)

    warehouse = Warehouse.from_extract(extract, str(tmp_path / "copy"))
    corrected_row = (1, day("2026-05-02"), "present")
    replacement_df = make_table_df(FACT_DAILY_ATTENDANCE, columns, [corrected_row])
    warehouse.replace_partitions(
        FACT_DAILY_ATTENDANCE, replacement_df, [day("2026-05-02")]
    )

    reloaded_df = Warehouse.from_extract(extract, warehouse.root).read(
        FACT_DAILY_ATTENDANCE
    )
    assert sorted(listed(reloaded_df, columns)) == [
        (1, day("2026-05-01"), "late"),
        corrected_row,
    ]
    assert get_file_mtimes(extract.folder) == mtimes_before


def test_replaced_and_unpublished_folders_are_listed_as_unused(
    spark, warehouse, tmp_path
):
    table = FACT_DAILY_ATTENDANCE
    first_day = day("2026-05-01")
    append_rows(warehouse, table, "attendance_date", [(first_day,), ("2026-05-02",)])
    append_rows(warehouse, PUNCH_RAW, "batch_id", [("a/b c%",)])
    append_rows(warehouse, HOLIDAY, "holiday_date", [(first_day,)])
    (tmp_path / "alias").symlink_to(tmp_path / "warehouse")
    assert warehouse.unused_folders() == []
    assert Warehouse(spark, str(tmp_path / "alias")).unused_folders() == []

    replaced = warehouse.folders(table, [first_day])
    warehouse.replace_partitions(table, warehouse.read(table, [first_day]), [first_day])
    unpublished = warehouse.write(HOLIDAY, warehouse.read(HOLIDAY)).folders
    assert reopen(warehouse).unused_folders() == [
        folder.path for folder in replaced + unpublished
    ]


def test_new_ids_stay_unique_and_bounded_with_many_partitions(spark, warehouse):
    ids = listed(spark.range(400, numPartitions=200).select(warehouse.new_id(DIM_USER)))
    assert len(set(ids)) == 400 and max(ids) < (2**21,)


def test_open_finds_latest_manifest_with_few_lookups(warehouse, tmp_path):
    warehouse.publish()
    for version in range(2, 20_001):
        manifest = json.dumps({"version": version, "marks": {"seen": version}})
        (tmp_path / f"warehouse/_published/{version:012d}.json").write_text(manifest)
    with (
        mock.patch.object(files, "exists", wraps=files.exists) as mock_exists,
        mock.patch.object(files, "list_names") as mock_list_names,
    ):
        assert reopen(warehouse).mark("seen") == 20_000
    assert mock_exists.call_count < 40 and not mock_list_names.called


def test_date_filters_on_extract_table_are_pushed_down_as_ranges(campus):
    days = [day("2026-04-07"), day("2026-04-08"), day("2026-04-21")]
    with override_spark_conf({"spark.sql.maxMetadataStringLength": "2000"}):
        filters = get_physical_plan(campus.read(FACT_PUNCH, days)).partition(
            "PushedFilters"
        )[2]
    for bound in (
        "OrEqual(punch_at,2026-04-07T",
        "LessThan(punch_at,2026-04-09T",
        "2026-04-22T",
    ):
        assert bound in filters
    sparse_days = [
        day(f"2026-{month:02d}-{n:02d}")
        for month in range(1, 13)
        for n in (1, 9, 16, 28)
    ]
    expected_df = campus.read(FACT_PUNCH).filter(col("punch_date").isin(sparse_days))
    assert (
        campus.read(FACT_PUNCH, [*sparse_days, day("9999-12-31")]).count()
        == expected_df.count()
        > 0
    )


def test_append_buckets_rows_by_key_using_stored_layout(warehouse):
    warehouse.replace(
        DIM_USER.bucketed("user_id", 3), make_table_df(DIM_USER, "user_id", [(1,)])
    )
    warehouse = reopen(warehouse)
    warehouse.append(DIM_USER, make_df("user_id int", [(n,) for n in range(2, 20)]))
    append_rows(warehouse, DIM_USER, "full_name", [("numbered by the write",)] * 20)
    for bucket in range(3):
        bucket_df = warehouse.read_folders(
            DIM_USER, warehouse.folders(DIM_USER, [bucket])
        )
        assert set(listed(bucket_df.selectExpr("pmod(xxhash64(user_id), 3)"))) == {
            (bucket,)
        }
    assert warehouse.read(DIM_USER, [0, 1, 2]).count() == 39
    with pytest.raises(ValueError, match="new layout"):
        warehouse.append(DIM_USER.bucketed("user_id", 5), warehouse.read(DIM_USER))


def test_materialize_writes_to_shared_folder(spark):
    paths = materialize(spark.range(3)).inputFiles()
    assert paths
    assert all(get_shared_folder(spark).removeprefix("file:") in path for path in paths)


def test_cleanup_deletes_only_intermediates_created_in_its_scope(spark):
    existing_df = materialize(spark.range(3))
    with cleanup_intermediates():
        (path,) = materialize(spark.range(3, numPartitions=1)).inputFiles()
        assert Path(urlparse(path).path).exists()
    assert not Path(urlparse(path).path).exists()
    assert existing_df.count() == 3


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_shared_folder_requires_checkpoint_dir_on_cluster(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))
