"""Check that streams match the reference SQL despite arbitrary micro-batches and two crashes."""

from __future__ import annotations

import random
import shutil
from collections.abc import Callable
from dataclasses import dataclass

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame

from rollbook.functions.text import to_hex
from rollbook.queries import history
from rollbook.schemas import (
    DIM_STUDENT_SCD2,
    FACT_PUNCH,
    IMPORT_LOG,
    STUDENT_SNAPSHOTS,
    Table,
)
from rollbook.sources.extract import stream_parquet
from rollbook.sources.warehouse import Warehouse
from rollbook.streaming import dimensions, punches
from tests.helpers import row_multiset, inject_publish_failure, reopen


@dataclass
class Job:
    start: Callable
    source: Table
    target: Table
    sql: str = ""
    result: Callable[[Warehouse], DataFrame] | None = None

    def catch_up(self, warehouse, input_dir):
        stream = stream_parquet(
            warehouse.spark, str(input_dir), self.source, files_per_increment=1
        )
        self.start(reopen(warehouse), stream).awaitTermination()

    def run_with_crashes(self, warehouse, input_dir, batches):
        """Run the stream, failing before the first batch's publish and just after the second's."""
        input_dir.mkdir()
        for index, batch in enumerate(batches):
            pq.write_table(batch, input_dir / f"{index}.parquet")
            if index < 2:
                crash = inject_publish_failure(
                    self.target, OSError("lost"), afterwards=index == 1
                )
                with crash, pytest.raises(Exception, match="lost"):
                    self.catch_up(warehouse, input_dir)
            self.catch_up(warehouse, input_dir)
        reopened = reopen(warehouse)
        return self.result(reopened) if self.result else reopened.read(self.target)


def added_punches(warehouse):
    hashed_punches = warehouse.read(FACT_PUNCH).dropna(subset="row_hash")
    batch_logs = warehouse.read(IMPORT_LOG).filter(
        f"operation = '{punches.STREAM_ATTENDANCE}'"
    )
    counts = [
        row.rows_affected for row in batch_logs.filter("status = 'COMPLETED'").collect()
    ]
    assert (len(counts), sum(counts)) == (3, hashed_punches.count())
    return hashed_punches.withColumn("row_hash", to_hex("row_hash"))


def test_streaming_history_merge_matches_batch_merge(
    spark, campus, small_dir, tmp_path
):
    snapshots = pq.read_table(f"{small_dir}/student_snapshots.parquet")
    batches = [
        snapshots.filter(pc.field("batch_no").isin(group))
        for group in ([1], [2, 3], [4, 5])
    ]
    job = Job(dimensions.start_history_merge, STUDENT_SNAPSHOTS, DIM_STUDENT_SCD2)
    stream_result = job.run_with_crashes(campus, tmp_path / "inbox", batches)
    batch_result = history.merged_history(spark, small_dir).drop("student_sk")
    assert row_multiset(
        history.format_versions(stream_result, *batch_result.columns)
    ) == row_multiset(batch_result)
