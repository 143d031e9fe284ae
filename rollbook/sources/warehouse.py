"""Atomic multi-table commits for Parquet tables, using a write-then-publish protocol.

A job writes its rows to a new folder with an ordinary Spark write. It then publishes a small JSON
manifest that lists the current folders of each table. Until that manifest exists, readers see the
previous snapshot, so a failed job needs no rollback and fact rows become visible together with
their log entry. Existing files are never modified or deleted.
"""

from __future__ import annotations

import json
import logging
import posixpath
import re
import threading
import uuid
from bisect import bisect_left
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import asdict, dataclass
from functools import reduce
from typing import Any, NamedTuple
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lit,
    monotonically_increasing_id,
    raise_error,
    shiftleft,
    spark_partition_id,
    when,
)

from rollbook.functions.dates import is_on_days, timestamp_literal, utc_now
from rollbook.functions.text import row_hash
from rollbook.operators.changes import build_audit_entries, diff_states
from rollbook.schemas import KEY_BUCKET, ROW_AUDIT, TABLES, Table
from rollbook.sources import files
from rollbook.sources.extract import Extract
from rollbook.sources.row_audit import AuditContext
from rollbook.sources.values import create_literal_df

logger = logging.getLogger(__name__)

# Key of the manifest mark that lists the tables with auditing enabled.
AUDITED_TABLES = "audited_tables"

_LOAD = "_load"
_MAX_TASKS = 1 << 20
_ROW_ORIGIN_EXPRS = (
    "xxhash64(_metadata.file_path) AS _file",
    "_metadata.row_index AS _row",
)
_DEFAULT_ROW_ORIGIN_EXPRS = ("0L AS _file", "0L AS _row")


class ConcurrentWriteError(RuntimeError):
    """Another writer published first. Reopen the warehouse and retry the job."""


class Folder(NamedTuple):
    """A data folder of a table, with its partition value and base path if it is a partition."""

    path: str
    partition: str | None = None
    base_path: str | None = None


@dataclass(frozen=True)
class PendingWrite:
    """The output of an uncommitted write, and the folders it replaces once published."""

    table: Table
    folders: Sequence[Folder]
    replaces: Sequence[Folder] = ()
    row_count: int | None = None
    last_id: int | None = None
    changes_rows: bool = True


class Warehouse:
    """A snapshot of the tables under ``root``, as of this object's last refresh or publish.

    Only one process may write at a time; a concurrent writer fails when it tries to publish.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = files.qualify_path(spark, root)
        # Streams that share this object hold the lock from their first read until they publish.
        self.lock = threading.RLock()
        self._listing = {
            "version": 0,
            "folders": {},
            "last_ids": {},
            "marks": {},
            "tables": {},
        }
        self.refresh()

    @classmethod
    def from_extract(cls, extract: Extract, root: str) -> Warehouse:
        """Open a warehouse and initialize its tables as shallow clones of the extract's.

        The clones reference the extract's files instead of copying them, so those files must not
        change. Tables that already exist in the warehouse are skipped.
        """
        warehouse = cls(extract.spark, root)
        names = (set(extract.table_names()) & set(TABLES)) - set(
            warehouse.table_names()
        )
        if names:
            writes = [
                warehouse.adopt(TABLES[name], extract.path(name))
                for name in sorted(names)
            ]
            warehouse.publish(*writes)
        return warehouse

    def refresh(self) -> None:
        """Load the latest manifest, using exponential search over the newer versions."""

        def is_missing(version: int) -> bool:
            return not files.exists(self.spark, self._listing_path(version))

        low, step = self._listing["version"], 1
        if is_missing(low or 1):
            # Nothing is published yet, or an administrator has deleted the oldest manifests.
            names = files.list_names(self.spark, f"{self.root}/_published")
            low = max(
                (int(name[:-5]) for name in names if name.endswith(".json")), default=0
            )
        while not is_missing(low + step):
            low, step = low + step, 2 * step
        if latest := low + bisect_left(
            range(low + 1, low + step), True, key=is_missing
        ):
            manifest_json = files.read_text(self.spark, self._listing_path(latest))
            self._listing = self._listing | json.loads(manifest_json)

    def declaration(self, name: str) -> Table:
        """Return the last published table definition, falling back to the built-in one."""
        if fields := self._listing["tables"].get(name):
            return Table(
                **{k: tuple(v) if isinstance(v, list) else v for k, v in fields.items()}
            )
        if name not in TABLES:
            raise ValueError(f"There is no table named {name!r}.")
        return TABLES[name]

    def as_stored(self, table: Table) -> Table:
        """Resolve a built-in table to its stored layout; return any other table unchanged."""
        return (
            self.declaration(table.name) if table is TABLES.get(table.name) else table
        )

    def table_names(self) -> list[str]:
        """Return the sorted names of all published tables."""
        return sorted(self._listing["folders"])

    def mark(self, name: str, default: Any = None) -> Any:
        """Return a metadata value, such as a checkpoint, that a job published with its rows."""
        return self._listing["marks"].get(name, default)

    def folders(self, table: Table, partitions: Iterable | None = None) -> list[Folder]:
        """Return the table's folders, optionally pruned to those that may hold ``partitions``."""
        folders = [
            Folder(*entry) for entry in self._listing["folders"].get(table.name, [])
        ]
        if partitions is None:
            return folders
        selected = {
            None,
            *("" if value is None else str(value) for value in partitions),
        }
        return [
            folder
            for folder in folders
            if folder.partition in selected and len(selected) > 1
        ]

    def folders_for(self, table: Table, rows: DataFrame) -> list[Folder]:
        """Return the folders that may hold the partitions in ``rows``; none if it is empty."""
        table, folders = self.as_stored(table), self.folders(table)
        if all(folder.partition is None for folder in folders):
            return folders if folders and not rows.isEmpty() else []
        partitions_df = (
            with_partition_column(table, rows).select(table.partition_by).distinct()
        )
        return self.folders(table, [row[0] for row in partitions_df.collect()])

    def read(self, table: Table, partitions: Sequence | None = None) -> DataFrame:
        """Read a table, or only the given partitions. A table that was never written is empty."""
        table, folders = self.as_stored(table), self.folders(table, partitions)
        df = self.read_folders(table, folders)
        if partitions is None:
            return df
        if table.day_of and any(folder.partition is None for folder in folders):
            # Adopted files have no partitions to prune, but Parquet statistics can skip row groups.
            return df.filter(is_on_days(table.day_of, partitions))
        expr = (
            table.partition_by
            if table.partition_by in df.columns
            else table.partition_value
        )
        return df.filter(F.expr(expr).isin(list(partitions)))

    def table(self, name: str) -> DataFrame:
        """Read a table by name, selecting only its declared columns."""
        table = self.declaration(name)
        return self.read(table).select(*table.columns)

    def read_load(self, write: PendingWrite) -> DataFrame:
        """Read back the rows of one write, whether or not it has been published."""
        return self.read_folders(write.table, write.folders)

    def read_folders(
        self, table: Table, folders: Sequence[Folder], with_origin: bool = False
    ) -> DataFrame:
        """Read the given folders. ``with_origin`` adds the source ``_file`` and ``_row`` ids."""
        table = self.as_stored(table)
        by_base: dict[str | None, list[str]] = {} if folders else {None: []}
        for folder in folders:
            by_base.setdefault(folder.base_path, []).append(folder.path)
        scans = [
            self._scan(table, base, paths, with_origin)
            for base, paths in by_base.items()
        ]
        return reduce(DataFrame.unionByName, scans)

    def last_id(self, table: Table) -> int:
        """Return the highest id ever stored, or 0 if none. Only adopted tables require a scan."""
        last_ids = self._listing["last_ids"]
        if last_ids.get(table.name) is None and self.folders(table):
            last_ids[table.name] = (
                self.read(table).agg(F.max(table.id_column)).first()[0]
            )
        return last_ids.get(table.name) or 0

    def new_id(self, table: Table) -> Column:
        """Generate unique ids above all stored ones, with gaps. Use after a write's last shuffle.

        Ids are interleaved across tasks and each task is committed exactly once, so they need no
        extra pass over the rows and stay unique when a task is retried. A write consumes about
        a million ids per row of its largest task, regardless of the number of tasks.
        """
        task = spark_partition_id().cast("bigint")
        row_index = monotonically_increasing_id() - shiftleft(task, 33)
        offset = when(task < _MAX_TASKS, task).otherwise(
            raise_error("Too many tasks for ids.")
        )
        return row_index * _MAX_TASKS + offset + (self.last_id(table) + 1)

    def unused_folders(self) -> list[str]:
        """List orphaned folders (replaced or never published) for an administrator to delete.

        Call only while no job is writing, and wait for readers started before the last publish.
        """

        def load_key(path: str) -> str:
            # Load names are unique and independent of the path used to open the warehouse.
            return path.rpartition(f"/{_LOAD}=")[2]

        tables = self._listing["folders"].values()
        used = {
            load_key(Folder(*entry).path) for entries in tables for entry in entries
        }
        used_parents = set(map(posixpath.dirname, used))
        loads = files.glob_paths(self.spark, f"{self.root}/*/{_LOAD}=*")
        partitions = files.glob_paths(self.spark, f"{self.root}/*/{_LOAD}=*/*=*")
        candidates = [p for p in loads if load_key(p) not in used_parents]
        candidates += [
            p for p in partitions if posixpath.dirname(load_key(p)) in used_parents
        ]
        return sorted(p for p in candidates if load_key(p) not in used)

    def adopt(self, table: Table, path: str) -> PendingWrite:
        """Wrap existing Parquet files as a pending write to ``table``, without copying them."""
        path = files.qualify_path(self.spark, path)
        return PendingWrite(
            table, self._partition_folders(table, path, path) or [Folder(path)]
        )

    def write(
        self,
        table: Table,
        rows: DataFrame,
        replaces: Sequence[Folder] = (),
        rows_per_file: int | None = None,
        fill_ids: bool = False,
    ) -> PendingWrite:
        """Write rows to a new, unpublished folder, populating any missing columns.

        Rows are rebalanced so that a large partition is written by many tasks and a small one
        yields one file. With ``rows_per_file``, the caller's partitioning and order are preserved.
        With ``fill_ids``, null ids are replaced with new ones. Publish a write before writing to
        the same table again, since new ids continue from the last published id.
        """
        table = self.as_stored(table)
        if any(
            folder.partition is not None
            for folder in {*self.folders(table)} - {*replaces}
        ):
            if table.partition_value != self.declaration(table.name).partition_value:
                raise ValueError(
                    f"A new layout must replace all partitions of {table.name}."
                )
        partition_cols = [table.partition_by] if table.partition_by else []
        # Recomputing the sort column would trigger another sort, which is not stable.
        if not (rows_per_file and table.partition_by in rows.columns):
            rows = with_partition_column(table, rows)
        if (partition_cols or table.is_sparse) and not rows_per_file:
            rows = rows.hint("rebalance", *partition_cols)
        if fill_ids:
            rows = rows.withColumn(
                table.id_column, coalesce(table.id_column, self.new_id(table))
            )
        derived_cols = partition_cols if table.partition_value else []
        generates_ids = table.id_column and table.id_column not in rows.columns
        rows = rows.select(*self.stored_columns(table, rows), *derived_cols)
        if generates_ids and table.partition_by == KEY_BUCKET:
            rows = with_partition_column(table, rows)

        observation = Observation()
        max_id = F.max(table.id_column or lit(0)).alias("last_id")
        base_path = f"{self.root}/{table.name}"
        path = f"{base_path}/{_LOAD}=v{self._listing['version'] + 1}-{uuid.uuid4().hex[:12]}"
        (
            rows.observe(observation, count("*").alias("rows"), max_id)
            .write.option("maxRecordsPerFile", rows_per_file or 0)
            .partitionBy(partition_cols)
            .parquet(path)
        )
        metrics = observation.get
        folders = (
            self._partition_folders(table, path, base_path)
            if partition_cols
            else [Folder(path)]
        )
        last_id = (
            max(self.last_id(table), metrics["last_id"] or 0)
            if table.id_column
            else None
        )
        return PendingWrite(
            table,
            folders if metrics["rows"] else [],
            replaces,
            metrics["rows"],
            last_id,
        )

    def publish(
        self, *writes: PendingWrite, marks: Mapping[str, object] | None = None
    ) -> None:
        """Atomically commit the pending writes, their audit entries and the marks."""
        with self.lock:
            writes += self._write_audit(writes)
            definitions = {
                write.table.name: asdict(write.table)
                for write in writes
                if write.table != TABLES.get(write.table.name)
                or write.table.name in self._listing["tables"]
            }
            folders = dict(self._listing["folders"])
            last_ids = dict(self._listing["last_ids"])
            for write in writes:
                name, replaced = write.table.name, set(write.replaces)
                retained = [
                    e for e in folders.get(name, []) if Folder(*e) not in replaced
                ]
                folders[name] = [*retained, *write.folders]
                last_ids[name] = write.last_id
            manifest = {
                "version": self._listing["version"] + 1,
                "folders": folders,
                "last_ids": last_ids,
                "marks": {**self._listing["marks"], **(marks or {})},
                "tables": self._listing["tables"] | definitions,
            }
            path = self._listing_path(manifest["version"])
            try:
                files.create(
                    self.spark, path, json.dumps(manifest, default=str).encode()
                )
            except FileExistsError as error:
                raise ConcurrentWriteError(
                    f"{self.root} was changed by another job."
                ) from error
            self._listing = manifest
        for write in writes:
            if write.row_count is not None:
                logger.info(
                    "Published %d rows of %s", write.row_count, write.table.name
                )

    def append(self, table: Table, rows: DataFrame) -> PendingWrite:
        """Append rows to a table and publish them."""
        write = self.write(table, rows)
        self.publish(write)
        return write

    def replace(self, table: Table, rows: DataFrame) -> PendingWrite:
        """Overwrite the table and publish it. ``rows`` may be derived from the table itself."""
        write = self.write(table, rows, replaces=self.folders(table))
        self.publish(write)
        return write

    def replace_partitions(
        self,
        table: Table,
        rows: DataFrame,
        partitions: Sequence,
        marks: Mapping[str, object] | None = None,
    ) -> PendingWrite:
        """Overwrite and publish the given partitions; any that receive no rows become empty."""
        replaced = self.folders(table, partitions)
        rewrites = []
        if unpartitioned := [folder for folder in replaced if folder.partition is None]:
            # Unpartitioned adopted files also hold rows of other partitions, which must be kept.
            is_other = ~col(table.partition_by).isin(list(partitions))
            rewrites.append(
                self.write(
                    table, self.read_folders(table, unpartitioned).filter(is_other)
                )
            )
        write = self.write(table, rows, replaces=replaced)
        self.publish(*rewrites, write, marks=marks)
        return write

    def stored_columns(self, table: Table, rows: DataFrame) -> list[Column | str]:
        """Build a projection to the table schema, adding ids, timestamps, hashes and defaults."""
        input_types, now = dict(rows.dtypes), utc_now()

        def resolve_column(name: str) -> Column:
            if name in input_types:
                return col(name)
            if name == table.id_column:
                return self.new_id(table)
            if name in table.stamps:
                return timestamp_literal(now)
            if name == "row_hash" and table.hashed:
                return row_hash(*map(resolve_column, table.hashed))
            return lit(table.defaults.get(name))

        return [
            (
                name
                if input_types.get(name) == dtype
                else resolve_column(name).cast(dtype).alias(name)
            )
            for name, dtype in table.columns.items()
        ]

    def _listing_path(self, version: int) -> str:
        return f"{self.root}/_published/{version:012d}.json"

    def _write_audit(self, writes: Sequence[PendingWrite]) -> tuple[PendingWrite, ...]:
        """Write audit entries for the row changes that ``writes`` make to audited tables."""
        audit_dfs = []
        for name in self.mark(AUDITED_TABLES, []):
            table_writes = [
                w for w in writes if w.table.name == name and w.changes_rows
            ]
            old_folders = [folder for w in table_writes for folder in w.replaces]
            new_folders = [folder for w in table_writes for folder in w.folders]
            if old_folders or new_folders:
                table = table_writes[0].table
                before_df = self.read_folders(
                    self.declaration(name), old_folders
                ).select(*table.columns)
                after_df = self.read_folders(table, new_folders).select(*table.columns)
                changes_df = diff_states(before_df, after_df, table.key)
                audit_dfs.append(
                    build_audit_entries(changes_df, table.key, table.namespace, name)
                )
        if not audit_dfs:
            return ()
        audit_df = AuditContext.current(self.spark).stamp(
            reduce(DataFrame.union, audit_dfs)
        )
        return (self.write(ROW_AUDIT, audit_df),)

    def _scan(
        self, table: Table, base_path: str | None, paths: list[str], with_origin: bool
    ) -> DataFrame:
        reader = self.spark.read.schema(table.ddl)
        if base_path is None:
            df = (
                reader.parquet(*paths)
                if paths
                else create_literal_df(self.spark, [], table.ddl)
            )
            df = with_partition_column(table, df)
        else:
            df = reader.option("basePath", base_path).parquet(*paths)
            if table.columns.get(table.partition_by) == "string":
                df = df.fillna("", [table.partition_by])
        keep_derived = table.partition_value and (
            with_origin or table.partition_by != KEY_BUCKET
        )
        derived_cols = [table.partition_by] if keep_derived else []
        origin = (
            (_ROW_ORIGIN_EXPRS if paths else _DEFAULT_ROW_ORIGIN_EXPRS)
            if with_origin
            else ()
        )
        return df.selectExpr(
            *(f"`{name}`" for name in (*table.columns, *derived_cols)), *origin
        )

    def _partition_folders(
        self, table: Table, path: str, base_path: str
    ) -> list[Folder]:
        folders = []
        for name in files.list_names(self.spark, path) if table.partition_by else []:
            column, _, value = name.partition("=")
            if column == table.partition_by:
                value = "" if value == files.HIVE_DEFAULT_PARTITION else unquote(value)
                folders.append(Folder(f"{path}/{name}", value, base_path))
        return folders


def with_partition_column(table: Table, rows: DataFrame) -> DataFrame:
    """Add the table's partition column if it is derived from other columns."""
    if not table.partition_value:
        return rows
    input_types = dict(rows.dtypes)
    identifiers = re.findall(r"\w+", table.partition_value)
    # Hashes depend on the data type, so cast the source columns to their declared types first.
    casts = {
        name: (col(name) if name in input_types else lit(None)).cast(
            table.columns[name]
        )
        for name in table.columns.keys() & identifiers
        if input_types.get(name) != table.columns[name]
    }
    df = rows.withColumns(casts).withColumn(
        table.partition_by, F.expr(table.partition_value)
    )
    return df.drop(*casts.keys() - input_types)
