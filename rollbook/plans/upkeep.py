"""Detect and compact partitions fragmented into small files by many small writes."""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence
from dataclasses import replace
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, desc, lit, when

from rollbook.operators.joins import lookup_join
from rollbook.operators.layout import (
    OK,
    REBUILD,
    REORGANIZE,
    LayoutPolicy,
    repartition_by_position,
    grade_layout,
    build_health_report,
)
from rollbook.operators.ordered import row_number, with_window_columns
from rollbook.schemas import Table
from rollbook.sources.scratch import materialize
from rollbook.sources.values import create_literal_df
from rollbook.sources.warehouse import Folder, Warehouse

logger = logging.getLogger(__name__)

NO_ACTION = "NONE"

# A single policy for all tables, or a mapping from table name to policy.
Policies = LayoutPolicy | Mapping[str, LayoutPolicy]

_FILE_COLUMNS = ("path", "modificationTime", "length", "content")
_REPORT = (
    "table_name string, partition_value string, files_before bigint, "
    "fragmentation_pct decimal(9,2), action string, files_after bigint, row_count bigint"
)


def report_folder_health(
    spark: SparkSession,
    path: str,
    policy: LayoutPolicy,
    partition_cols: Sequence[str] | None = None,
) -> DataFrame:
    """Report partition health for any Parquet directory, reading only file listings and footers.

    ``partition_cols`` lists the partition columns to group by and defaults to all of them.
    """
    data_files = spark.read.format("binaryFile").load(path).drop(*_FILE_COLUMNS)
    df = spark.read.schema(data_files.schema).parquet(path)
    partition_cols = partition_cols or data_files.columns
    # An empty directory has no partition columns to discover.
    placeholder_cols = (
        {} if data_files.columns else dict.fromkeys(partition_cols, lit(None))
    )
    counts = (
        df.withColumn("is_row", lit(True))
        .unionByName(data_files.withColumn("is_row", lit(False)))
        .withColumns(placeholder_cols)
        .groupBy(*partition_cols)
        .agg(
            count_if("is_row").alias("row_count"),
            count_if(~col("is_row")).alias("file_count"),
        )
    )
    return build_health_report(counts, partition_cols, policy)


def report_table_health(
    warehouse: Warehouse, table: Table, policy: LayoutPolicy
) -> DataFrame:
    """Report partition health for a table, treating an unpartitioned table as one partition.

    An externally written file that spans partitions is included in each partition's file count
    and ``mixed_files``.
    """
    table = warehouse.as_stored(table)
    counts = _summarize_partitions(
        table, _count_rows_per_file(warehouse, table, warehouse.folders(table))
    )
    return build_health_report(counts, [_partition_column(table)], policy)


def report_warehouse_health(warehouse: Warehouse, policies: Policies) -> DataFrame:
    """List all tables' partitions, most fragmented first, with the planned ``action``."""
    return _rank_by_fragmentation(
        warehouse,
        [(job.table, job.plan) for job in _build_compactions(warehouse, policies)],
    )


def plan_compaction(
    warehouse: Warehouse, table: Table, policy: LayoutPolicy
) -> DataFrame:
    """Return the plan for partitions ``compact`` would rewrite, without modifying the table."""
    plan = compact(warehouse, table, policy, what_if=True).filter(
        col("action") != NO_ACTION
    )
    files_planned = col("files_after").alias("files_planned")
    return plan.select(
        plan.columns[0], "action", "row_count", "files_before", files_planned
    )


def compact(
    warehouse: Warehouse, table: Table, policy: LayoutPolicy, what_if: bool = False
) -> DataFrame:
    """Rewrite a table's fragmented partitions to their target file count.

    ``REORGANIZE`` preserves the row order within files, while ``REBUILD`` sorts by the table's
    first column and key. Partitions that share externally written files are rebuilt into their own
    folders. Other partitions are unchanged. Files are replaced atomically, so an interrupted run
    loses no data. Returns each partition's ``action`` and file counts before and after.
    ``what_if`` performs a dry run: nothing is written and ``files_after`` is the planned count.
    """
    job = _Compaction(warehouse, warehouse.as_stored(table), policy)
    return (job.plan if what_if else job.run()).drop("fragmentation_pct")


def run_maintenance(
    warehouse: Warehouse, policies: Policies, what_if: bool = False
) -> DataFrame:
    """Assess all tables, log the partitions that need compaction, then ``compact`` each table."""
    jobs = _build_compactions(warehouse, policies)
    health = _rank_by_fragmentation(warehouse, [(job.table, job.plan) for job in jobs])
    if what_if:
        return health
    for row in health.filter(col("action") != NO_ACTION).collect():
        logger.info("%s %s has %d files, %s%% fragmented: %s", *row[:5])
    return _rank_by_fragmentation(warehouse, [(job.table, job.run()) for job in jobs])


class _Compaction:
    """Builds and executes a compaction ``plan`` for one table based on its current files."""

    def __init__(self, warehouse: Warehouse, table: Table, policy: LayoutPolicy):
        self.table = table
        self._warehouse = warehouse
        self._policy = policy
        self._partition = _partition_column(table)
        self._folders = warehouse.folders(table)
        self._files = materialize(_count_rows_per_file(warehouse, table, self._folders))

        recommendation = col("recommendation")
        file_count = col("file_count")
        is_fragmented = (recommendation != OK) & (col("row_count") >= policy.min_rows)
        action = when(col("mixed_files") > 0, REBUILD).when(
            is_fragmented, recommendation
        )
        plan = grade_layout(_summarize_partitions(table, self._files), policy).select(
            self._partition,
            coalesce(action, lit(NO_ACTION)).alias("action"),
            file_count.alias("files_before"),
            when(action.isNull(), file_count)
            .otherwise(col("ideal_files"))
            .alias("files_after"),
            "row_count",
            "fragmentation_pct",
        )
        # Safe to collect: one row per partition, no larger than the table's in-memory folder list.
        self._steps = plan.collect()
        self.plan = create_literal_df(warehouse.spark, self._steps, plan.schema.toDDL())

    def run(self) -> DataFrame:
        """Execute the plan and return it with the rewritten partitions' new file and row counts."""
        table = self.table
        partition_col = self._partition
        rows_per_file = self._policy.rows_per_file
        numbering_by_action = {
            REORGANIZE: self._in_file_order,
            REBUILD: self._in_key_order,
        }
        numbered_dfs, replaced_folders = [], []
        for action, number_rows in numbering_by_action.items():
            if partitions := [
                step[partition_col] for step in self._steps if step.action == action
            ]:
                folders = self._warehouse.folders(table, partitions)
                if table.partition_by and action == REORGANIZE:
                    folders = [
                        folder for folder in folders if folder.partition is not None
                    ]
                numbered_dfs.append(
                    number_rows(_read_stored_rows(self._warehouse, table, folders))
                )
                replaced_folders += folders
        if not numbered_dfs:
            return self.plan

        repartitioned = repartition_by_position(
            reduce(DataFrame.unionByName, numbered_dfs),
            [partition_col],
            "_place",
            rows_per_file,
        )
        write = self._warehouse.write(
            table, repartitioned, replaced_folders, rows_per_file
        )
        self._warehouse.publish(replace(write, changes_rows=False))
        new_counts = _summarize_partitions(
            table, _count_rows_per_file(self._warehouse, table, write.folders)
        )
        rewritten = self.plan.drop("row_count", "files_after").join(
            new_counts, partition_col
        )
        rewritten = rewritten.withColumnRenamed("file_count", "files_after").drop(
            "mixed_files"
        )
        return self.plan.filter(col("action") == NO_ACTION).unionByName(rewritten)

    def _in_file_order(self, df: DataFrame) -> DataFrame:
        """Number each partition's rows using per-file row offsets to avoid sorting the data."""
        window = Window.partitionBy(self._partition).orderBy("_file")
        offset = F.sum("count").over(window) - col("count")
        offsets = self._files.filter(~col("is_mixed")).select(
            "_file", offset.alias("_before")
        )
        position = col("_before") + col("_row") + 1
        return (
            lookup_join(df, offsets, "_file")
            .withColumn("_place", position)
            .drop("_before")
        )

    def _in_key_order(self, df: DataFrame) -> DataFrame:
        sort_cols = list(
            dict.fromkeys([df.columns[0], *self.table.key, "_file", "_row"])
        )
        return with_window_columns(
            df, [self._partition], sort_cols, _place=row_number()
        )


def _build_compactions(warehouse: Warehouse, policies: Policies) -> list[_Compaction]:
    names = warehouse.table_names()
    policy_by_table = (
        dict.fromkeys(names, policies)
        if isinstance(policies, LayoutPolicy)
        else policies
    )
    return [
        _Compaction(warehouse, warehouse.declaration(name), policy_by_table[name])
        for name in names
    ]


def _rank_by_fragmentation(
    warehouse: Warehouse, plans: Sequence[tuple[Table, DataFrame]]
) -> DataFrame:
    report = create_literal_df(warehouse.spark, [], _REPORT)
    for table, plan in plans:
        value = (
            col(table.partition_by).cast("string") if table.partition_by else lit("")
        )
        table_report = plan.withColumns(
            {"table_name": lit(table.name), "partition_value": value}
        )
        report = report.union(table_report.select(report.columns))
    return report.orderBy(desc("fragmentation_pct"), "table_name", "partition_value")


def _partition_column(table: Table) -> str:
    return table.partition_by or "whole_table"


def _read_stored_rows(
    warehouse: Warehouse, table: Table, folders: Sequence[Folder]
) -> DataFrame:
    df = warehouse.read_folders(table, folders, with_origin=True)
    if table.partition_by:
        return df
    return df.withColumn(_partition_column(table), lit(table.name))


def _count_rows_per_file(
    warehouse: Warehouse, table: Table, folders: Sequence[Folder]
) -> DataFrame:
    """Count rows by partition and ``_file``. ``is_mixed`` flags files that may span partitions."""

    def count_rows(selected_folders: Sequence[Folder], is_mixed: bool) -> DataFrame:
        grouped = _read_stored_rows(warehouse, table, selected_folders).groupBy(
            _partition_column(table), "_file"
        )
        return grouped.count().withColumn("is_mixed", lit(is_mixed))

    partitioned = [folder for folder in folders if folder.partition is not None]
    unpartitioned = [folder for folder in folders if folder.partition is None]
    return count_rows(partitioned, False).union(
        count_rows(unpartitioned, bool(table.partition_by))
    )


def _summarize_partitions(table: Table, file_stats: DataFrame) -> DataFrame:
    return file_stats.groupBy(_partition_column(table)).agg(
        F.sum("count").alias("row_count"),
        count("*").alias("file_count"),
        count_if("is_mixed").alias("mixed_files"),
    )
