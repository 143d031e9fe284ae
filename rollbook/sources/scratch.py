"""Intermediate results on shared storage, readable by all executors and safe from executor loss."""

from __future__ import annotations

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache

from pyspark.sql import DataFrame, SparkSession

from rollbook.sources import files

CHECKPOINT_SETTING = "spark.checkpoint.dir"

# Parquet v2 delta-encodes integers, so sequential ids take almost no space.
_COMPACT_PARQUET_OPTIONS = {"compression": "zstd", "parquet.writer.version": "v2"}

_scoped_temp_folders: ContextVar[list[files.TemporaryFolder] | None] = ContextVar(
    "made", default=None
)


@cache
def _get_local_scratch_folder() -> str:
    return tempfile.mkdtemp(prefix="rollbook-")


def get_shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may leave it unset."""
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"Set {CHECKPOINT_SETTING} to a folder that all executors share."
        )
    return _get_local_scratch_folder()


def new_scratch_path(spark: SparkSession, name: str) -> str:
    """Return an unused path in the shared folder. Its contents are deleted on application exit."""
    return f"{create_temporary_folder(spark)}/{name}"


def create_temporary_folder(spark: SparkSession) -> str:
    """Create a subfolder of the shared folder that is deleted on application exit."""
    folder = files.TemporaryFolder(spark, get_shared_folder(spark))
    if (scoped_folders := _scoped_temp_folders.get()) is not None:
        scoped_folders.append(folder)
    return folder.path


def materialize(df: DataFrame, compact: bool = False) -> DataFrame:
    """Write ``df`` as Parquet to the shared folder and read it back, so it is computed only once.

    This truncates the lineage of a reused result. Downstream reads get column pruning, cheap
    counts and accurate size statistics for join planning. The files are deleted on application
    exit. Set ``compact`` to trade some CPU time for lower disk usage.
    """
    path = f"{create_temporary_folder(df.sparkSession)}/rows"
    df.write.options(**(_COMPACT_PARQUET_OPTIONS if compact else {})).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def cleanup_intermediates() -> Iterator[None]:
    """On exit, delete the intermediate results that this thread materialized in the block.

    Long-running streams need this to keep scratch data from accumulating.
    """
    folders: list[files.TemporaryFolder] = []
    token = _scoped_temp_folders.set(folders)
    try:
        yield
    finally:
        _scoped_temp_folders.reset(token)
        for folder in folders:
            folder.remove()
