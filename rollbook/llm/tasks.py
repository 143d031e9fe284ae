"""Helpers for running this package's Arrow functions in Spark with bounded memory and disk use."""

from __future__ import annotations

import io
import uuid
import zipfile
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from functools import cache
from importlib import resources
from importlib.resources.abc import Traversable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    lit,
    make_valid_utf8,
    nullif,
    octet_length,
    pmod,
    sha2,
    substring,
    unhex,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import DataType

from rollbook.llm.arrays import find_run_offsets, slice_by_size
from rollbook.sources import files
from rollbook.sources.scratch import materialize, get_shared_folder

SLICE_BYTES = 1 << 20

# Estimated row size excluding the text, so that empty texts also count toward the slice limit.
ROW_OVERHEAD_BYTES = 64

# Sentinel for null ids, so that they sort last.
MAX_ID = (1 << 63) - 1

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

Columns = dict[str, np.ndarray | pa.Array | list]


def content_hash(value: Column | str) -> Column:
    """Return the first 16 bytes of the SHA-256 hash, for use as a join or grouping key."""
    return unhex(substring(sha2(value, 256), 1, 32))


def sanitize_text(text: Column | str = "text") -> Column:
    """Replace null with an empty string and invalid UTF-8 bytes with U+FFFD."""
    return coalesce(make_valid_utf8(text), lit(""))


def to_sortable_id(name: str) -> Column:
    """Cast an id column to bigint, replacing null with ``MAX_ID``."""
    return coalesce(col(name).cast("long"), lit(MAX_ID))


def from_sortable_id(sortable_id: Column | str) -> Column:
    """Invert ``to_sortable_id`` by mapping ``MAX_ID`` back to null."""
    return nullif(sortable_id, lit(MAX_ID))


def estimate_row_bytes() -> Column:
    """Estimate a row's in-memory size as the byte length of ``text`` plus a fixed overhead."""
    return coalesce(octet_length("text"), lit(0)).cast("long") + ROW_OVERHEAD_BYTES


def draw(value: Column | str) -> Column:
    """Hash a value to a deterministic pseudorandom number in [0, 1)."""
    return pmod(xxhash64(value), lit(1 << 53)) / (1 << 53)


def compute_num_groups(rows: DataFrame, size: Column, group_size: int) -> int:
    """Return the number of groups of ``group_size`` to use for the total ``size`` (at least 1)."""
    return int(rows.agg(F.sum(size)).first()[0] or 0) // group_size + 1


def settle(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` in the shared folder and clean up the upstream shuffle files."""
    with shuffle_cleanup(rows.sparkSession):
        return materialize(rows)


@contextmanager
def shuffle_cleanup(spark: SparkSession) -> Iterator[None]:
    """Temporarily let Spark delete each query's shuffle files as soon as the query finishes."""
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)


def iter_text_slices(texts: pa.Array, limit: int = SLICE_BYTES) -> Iterator[slice]:
    """Yield slices of about ``limit`` bytes each, without splitting any text."""
    return slice_by_size(
        pc.binary_length(texts).fill_null(0).to_numpy() + ROW_OVERHEAD_BYTES, limit
    )


def make_text_udf(
    function: Callable[..., pa.Array], return_type: str, slice_bytes: int = SLICE_BYTES
) -> Callable[..., Column]:
    """Create an Arrow UDF that applies ``function`` in slices sized by its first (text) column."""
    _ship_library(SparkSession.active().sparkContext)
    arrow_type = to_arrow_type(DataType.fromDDL(return_type))

    def apply_in_slices(*columns: pa.Array) -> pa.Array:
        results = [
            function(*(column[row_slice] for column in columns)).cast(arrow_type)
            for row_slice in iter_text_slices(columns[0], slice_bytes)
        ]
        return pa.chunked_array(results, arrow_type).combine_chunks()

    # The UDF is deterministic. The flag only stops Spark from duplicating the call in filters.
    return arrow_udf(apply_in_slices, return_type).asNondeterministic()


def map_partitions(
    rows: DataFrame,
    function: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Apply ``function`` to each partition's iterator of record batches."""
    build_batch = _make_batch_builder(rows, schema)
    return rows.mapInArrow(lambda batches: map(build_batch, function(batches)), schema)


def map_texts(
    rows: DataFrame,
    function: Callable[[pa.RecordBatch], Columns],
    schema: str,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Apply ``function`` to slices of rows with about ``slice_bytes`` of ``text`` each."""

    def apply_in_slices(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            yield from (
                function(batch[row_slice])
                for row_slice in iter_text_slices(batch["text"], slice_bytes)
            )

    return map_partitions(rows, apply_in_slices, schema)


def map_groups(
    rows: DataFrame,
    keys: list[str],
    function: Callable[[pa.RecordBatch], Columns],
    schema: str,
) -> DataFrame:
    """Apply ``function`` to each group. The caller is responsible for bounding group sizes."""
    build_batch = _make_batch_builder(rows, schema)
    return rows.groupBy(*keys).applyInArrow(
        lambda group: pa.table(build_batch(function(_to_record_batch(group)))), schema
    )


def map_many_groups(
    rows: DataFrame,
    key: str,
    function: Callable[[pa.RecordBatch, np.ndarray], Columns],
    schema: str,
) -> DataFrame:
    """Like ``map_groups``, but pass ``function`` many small groups at once, with their offsets."""

    def apply_to_complete_groups(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[Columns]:
        carryover: list[pa.RecordBatch] = []
        for batch in batches:
            batch = pa.concat_batches([*carryover, batch])
            offsets = find_run_offsets(*_flatten_struct_columns(batch[key]))[:-1]
            if len(offsets) > 1:
                yield function(batch[: offsets[-1]], offsets)
            carryover = [batch[offsets[-1] :]]
        yield from (function(group, np.array([0, len(group)])) for group in carryover)

    return map_partitions(
        rows.repartition(key).sortWithinPartitions(key),
        apply_to_complete_groups,
        schema,
    )


def map_cogroups(
    left: DataFrame,
    right: DataFrame,
    key: str,
    function: Callable[[pa.RecordBatch, pa.RecordBatch], Columns],
    schema: str,
) -> DataFrame:
    """Like ``map_groups``, but cogroup both inputs, skipping keys that are not in ``left``."""
    build_batch = _make_batch_builder(left, schema)
    empty_table = to_arrow_schema(DataType.fromDDL(schema)).empty_table()

    def apply_to_cogroup(left_group, right_group):
        if not left_group.num_rows:
            return empty_table
        return pa.table(
            build_batch(
                function(_to_record_batch(left_group), _to_record_batch(right_group))
            )
        )

    return (
        left.groupBy(key)
        .cogroup(right.groupBy(key))
        .applyInArrow(apply_to_cogroup, schema)
    )


def _flatten_struct_columns(column: pa.Array) -> list[np.ndarray]:
    """Flatten a numeric or nested struct column into one NumPy array per leaf field."""
    if pa.types.is_struct(column.type):
        return [
            leaf
            for field in column.flatten()
            for leaf in _flatten_struct_columns(field)
        ]
    return [column.to_numpy()]


def _to_record_batch(table: pa.Table) -> pa.RecordBatch:
    return pa.record_batch(
        [c.combine_chunks() for c in table.columns], names=table.column_names
    )


def _make_batch_builder(
    rows: DataFrame, schema: str
) -> Callable[[Columns], pa.RecordBatch]:
    _ship_library(rows.sparkSession.sparkContext)
    arrow_schema = to_arrow_schema(DataType.fromDDL(schema))
    return (
        lambda columns: pa.record_batch(columns)
        .select(arrow_schema.names)
        .cast(arrow_schema)
    )


@cache
def _ship_library(context: SparkContext) -> None:
    """Ship this library as a ZIP file so executors can import it without having it installed."""
    spark = SparkSession.active()
    package = __name__.partition(".")[0]
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for name, source in _iter_source_files(resources.files(package), package):
            archive.writestr(name, source)
    folder = files.TemporaryFolder(spark, get_shared_folder(spark))
    path = f"{folder.path}/{package}-{uuid.uuid4().hex}.zip"
    files.create(spark, path, buffer.getvalue())
    context.addPyFile(files.qualify_path(spark, path))


def _iter_source_files(folder: Traversable, path: str) -> Iterator[tuple[str, bytes]]:
    for entry in folder.iterdir():
        if entry.is_dir():
            yield from _iter_source_files(entry, f"{path}/{entry.name}")
        elif entry.name.endswith(".py"):
            yield f"{path}/{entry.name}", entry.read_bytes()
