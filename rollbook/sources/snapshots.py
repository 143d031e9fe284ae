"""Read and parse the registry's student snapshots. Each payload is a JSON array of records."""

from __future__ import annotations

import operator
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when, xxhash64

from rollbook.functions.dates import parse_date
from rollbook.schemas import STUDENT_RECORD
from rollbook.sources.json_arrays import explode_objects

VALID = "valid"
INVALID = "invalid"
BAD_PAYLOAD = "bad_payload"

_REQUIRED_FIELDS = [name for name in STUDENT_RECORD if name != "section"]


def read_snapshot_files(spark: SparkSession, path: str, batch_no: int) -> DataFrame:
    """Read a batch of snapshots from JSON files, one payload per file."""
    return spark.read.text(path, wholetext=True).select(
        xxhash64("_metadata.file_path", lit(batch_no)).alias("payload_id"),
        lit(batch_no).alias("batch_no"),
        col("value").alias("payload"),
    )


def parse_snapshots(snapshots_df: DataFrame) -> DataFrame:
    """Parse records into typed rows with ``payload_id``, ``position``, ``batch_no``, ``outcome``.

    A record is invalid if any field other than ``section`` is missing or its date is invalid. A
    malformed payload produces one row at position 0. ``source_text`` preserves the raw input that
    parsing would lose: the malformed payload, or the date string of an invalid record.
    """
    is_malformed = col("position") == 0
    is_incomplete = reduce(
        operator.or_, [col(name).isNull() for name in _REQUIRED_FIELDS]
    )
    outcome = (
        when(is_malformed, BAD_PAYLOAD).when(is_incomplete, INVALID).otherwise(VALID)
    )
    source_text = when(is_malformed, col("payload")).when(
        is_incomplete, col("date_text")
    )
    return (
        explode_objects(snapshots_df, "payload", list(STUDENT_RECORD))
        .withColumnRenamed("effective_from", "date_text")
        .withColumn("effective_from", parse_date("date_text"))
        .select(
            "payload_id",
            "position",
            "batch_no",
            outcome.alias("outcome"),
            *STUDENT_RECORD,
            source_text.alias("source_text"),
        )
    )


def filter_valid_records(parsed_df: DataFrame) -> DataFrame:
    """Return the valid records from ``parse_snapshots``, ready to merge."""
    return parsed_df.filter(col("outcome") == VALID).drop("outcome", "source_text")
