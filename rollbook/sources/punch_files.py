"""Read and parse card reader files: comma-separated lines under ``<landing>/batch_id=<id>/``.

A delivery is either a file in a batch folder or a subfolder holding the parts of a large file.
Names may be percent-encoded, and subfolder names may start with ``file_name=``, as Spark writes
them. Files must be written atomically, for example by a rename, and not modified afterwards.
They are UTF-8, with or without a byte order mark, and may be compressed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_contains,
    coalesce,
    col,
    get,
    greatest,
    length,
    lit,
    regexp_extract,
    replace,
    size,
    split,
    substring_index,
    try_url_decode,
    when,
)

from rollbook.functions.dates import parse_timestamp
from rollbook.rules import MAX_TEXT_LENGTHS
from rollbook.sources.extract import file_stream_options
from rollbook.sources.files import HIVE_DEFAULT_PARTITION, escape_glob, glob_paths
from rollbook.sources.values import create_literal_df

FIELDS = ("user_external_ref", "punch_at", "device_id", "direction")
HEADER = ",".join(FIELDS)

# Outcomes for lines that are not rejected. Any other outcome is a rejection reason.
STAGED, SKIPPED = "staged", "skipped"

_BATCH_PARTITION_PREFIX = "/batch_id="
_LINE_SCHEMA = "line_text string"
_LISTING_OPTIONS = {"recursiveFileLookup": "true"}
_HIDDEN_PATH_GLOBS = ("[_.]*", "*/[_.]*", "*/*/[_.]*")
_WRITER_METADATA_SUFFIXES = ("/_SUCCESS", ".crc")


def list_files(spark: SparkSession, landing_dir: str) -> DataFrame:
    """List the ``path`` and ``landing_path`` of every delivered file without opening any."""
    return _with_landing_path(
        spark.read.format("binaryFile").load(landing_dir, **_LISTING_OPTIONS), "path"
    )


def list_ignored_files(spark: SparkSession, landing_dir: str) -> DataFrame:
    """List each ``path`` in the landing folder that ingestion ignores, with the ``reason``.

    Spark skips names that start with an underscore or a dot. This lets a file be written under a
    hidden name and then renamed, but one that is never renamed would otherwise go unnoticed.
    """
    patterns = (
        f"{escape_glob(landing_dir)}/{hidden_glob}"
        for hidden_glob in _HIDDEN_PATH_GLOBS
    )
    paths = (path for pattern in patterns for path in glob_paths(spark, pattern))
    hidden_rows = [
        (path, "hidden_name")
        for path in paths
        if not path.endswith(_WRITER_METADATA_SUFFIXES)
    ]
    visible_df = spark.read.format("binaryFile").load(landing_dir, **_LISTING_OPTIONS)
    no_batch_df = visible_df.filter(
        ~col("path").contains(_BATCH_PARTITION_PREFIX)
    ).select("path", lit("no_batch"))
    return create_literal_df(spark, hidden_rows, "path string, reason string").union(
        no_batch_df
    )


def read_lines(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Read the given files as ``line_text`` rows, each with its file's ``landing_path``."""
    escaped_paths = [escape_glob(path) for path in paths]
    return _with_landing_path(
        spark.read.schema(_LINE_SCHEMA).text(escaped_paths), "line_text"
    )


def stream_lines(
    spark: SparkSession, landing_dir: str, files_per_increment: int | None = None
) -> DataFrame:
    """Stream lines from files as they arrive, with the same columns as ``read_lines``."""
    options = {**_LISTING_OPTIONS, **file_stream_options(files_per_increment)}
    reader = spark.readStream.schema(_LINE_SCHEMA).options(**options)
    return _with_landing_path(reader.text(landing_dir), "line_text")


def _with_landing_path(df: DataFrame, column: str) -> DataFrame:
    """Select ``landing_path`` and ``column`` for rows whose file is in a batch folder.

    The path starts at the batch id, so it stays the same if the landing folder moves.
    """
    path = col("_metadata.file_path")
    landing_path = substring_index(path, _BATCH_PARTITION_PREFIX, -1).alias(
        "landing_path"
    )
    return df.filter(path.contains(_BATCH_PARTITION_PREFIX)).select(
        landing_path, column
    )


def _url_decode_name(name: Column) -> Column:
    """URL-decode twice: first the path's URI encoding, then any encoding of the name itself."""
    for _ in range(2):
        name = coalesce(try_url_decode(replace(name, lit("+"), lit("%2B"))), name)
    return replace(name, lit(HIVE_DEFAULT_PARTITION), lit(""))


def with_batch_and_file_name(files_df: DataFrame) -> DataFrame:
    """Add ``batch_id`` and ``file_name`` columns parsed from ``landing_path``."""
    raw_batch_id = substring_index("landing_path", "/", 1)
    raw_file_name = regexp_extract("landing_path", "/(?:file_name=)?([^/]*)", 1)
    return files_df.withColumns(
        {
            "batch_id": _url_decode_name(raw_batch_id),
            "file_name": _url_decode_name(raw_file_name),
        }
    )


def parse_lines(lines_df: DataFrame) -> DataFrame:
    """Parse and validate each line, recording the result in ``outcome``.

    Staged lines get four typed fields, and rejected lines keep their raw text in
    ``rejected_line``. Empty lines and headers are skipped anywhere in the file. Every comma is a
    delimiter and nothing is trimmed: values are cleaned by the import job.
    """
    line, fields = col("line_text"), col("fields")
    raw_values = {name: get(fields, index) for index, name in enumerate(FIELDS)}
    max_lengths = MAX_TEXT_LENGTHS["punch_raw"]
    excess_lengths = [
        length(raw_values[name]) - max_lengths[name]
        for name in FIELDS
        if name in max_lengths
    ]
    outcome = (
        when(line.isin("", HEADER), SKIPPED)
        .when(size(fields) != len(FIELDS), "field_count")
        .when(array_contains(fields, ""), "empty_field")
        .when(greatest(*excess_lengths) > 0, "too_long")
        .when(col("punch_at").isNull(), "bad_time")
        .otherwise(STAGED)
    )
    validated_df = (
        lines_df.withColumn("fields", split(line, ",", len(FIELDS) + 1))
        .withColumn("punch_at", parse_timestamp(raw_values["punch_at"]))
        .withColumn("outcome", outcome)
    )

    is_staged = col("outcome") == STAGED
    typed_values = {**raw_values, "punch_at": col("punch_at")}
    return validated_df.select(
        "landing_path",
        "outcome",
        *[when(is_staged, typed_values[name]).alias(name) for name in FIELDS],
        when(~col("outcome").isin(STAGED, SKIPPED), line).alias("rejected_line"),
    )
