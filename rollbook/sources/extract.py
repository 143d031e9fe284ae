"""Read-only access to a folder of Parquet tables, such as a database export."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from rollbook.schemas import Table
from rollbook.sources import files

SUFFIX = ".parquet"


@dataclass(frozen=True)
class Extract:
    """Tables stored as ``<folder>/<name>.parquet``, each a file or a folder of part files."""

    spark: SparkSession
    folder: str

    def path(self, name: str) -> str:
        """Return the path of the named table."""
        return f"{self.folder}/{name}{SUFFIX}"

    def table_names(self) -> list[str]:
        """Return the names of all tables in the folder."""
        names = files.list_names(self.spark, self.folder)
        return [name.removesuffix(SUFFIX) for name in names if name.endswith(SUFFIX)]

    def read(self, table: Table) -> DataFrame:
        """Read a table with its declared schema. Columns missing from the files are null."""
        return self.spark.read.schema(table.ddl).parquet(self.path(table.name))

    def table(self, name: str) -> DataFrame:
        """Read any table by name, inferring the schema from its files."""
        return self.spark.read.parquet(self.path(name))

    def stream(self, table: Table, files_per_increment: int | None = None) -> DataFrame:
        """Read a table's existing and newly added files as a stream."""
        # The file stream source rejects a single file path but accepts a glob that matches it.
        pattern = f"{self.folder}/{{{table.name}{SUFFIX}}}"
        return stream_parquet(self.spark, pattern, table, files_per_increment)


def stream_parquet(
    spark: SparkSession, path: str, table: Table, files_per_increment: int | None = None
) -> DataFrame:
    """Stream the Parquet files that arrive under ``path``, with the table's declared schema."""
    reader = spark.readStream.schema(table.ddl)
    return reader.options(**file_stream_options(files_per_increment)).parquet(path)


def file_stream_options(files_per_increment: int | None) -> dict[str, str]:
    """Return file stream options that include every file, regardless of modification time."""
    options = {"maxFileAge": "36500d"}
    if files_per_increment:
        options["maxFilesPerTrigger"] = str(files_per_increment)
    return options
