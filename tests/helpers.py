"""Shared test helpers. All names, cards and contact details in the tests are synthetic."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path
from unittest import mock

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.types import StructType

from rollbook.schemas import Table
from rollbook.sources.values import create_literal_df
from rollbook.sources.warehouse import Warehouse

day = date.fromisoformat
parse_timestamp = datetime.fromisoformat

_PARSERS_BY_TYPE = {"date": day, "timestamp_ntz": parse_timestamp, "decimal": Decimal}


def make_df(ddl: str, rows: Iterable[tuple]) -> DataFrame:
    """Create a DataFrame, parsing any dates, timestamps and decimals given as strings."""
    parsers = [
        _PARSERS_BY_TYPE.get(field.dataType.typeName())
        for field in StructType.fromDDL(ddl)
    ]
    parsed_rows = [
        [
            parse(value) if parse and isinstance(value, str) else value
            for parse, value in zip(parsers, row, strict=True)
        ]
        for row in rows
    ]
    return create_literal_df(SparkSession.active(), parsed_rows, ddl)


def make_table_df(table: Table, columns: str, rows: Iterable[tuple]) -> DataFrame:
    """Create a DataFrame with a subset of a table's columns, given as space-separated names."""
    return make_df(
        ", ".join(f"{name} {table.columns[name]}" for name in columns.split()), rows
    )


def append_rows(
    warehouse: Warehouse, table: Table, columns: str, rows: Iterable[tuple]
) -> None:
    """Append rows to a warehouse table; omitted columns get their defaults."""
    warehouse.append(table, make_table_df(table, columns, rows))


def listed(df: DataFrame, columns: str = "*") -> list[tuple]:
    """Collect the rows as tuples, in the order that Spark returns them."""
    return [tuple(row) for row in df.select(*columns.split()).collect()]


def row_multiset(df: DataFrame, columns: str = "*") -> Counter:
    """Collect the rows as a multiset of tuples, for order-insensitive comparison."""
    return Counter(listed(df, columns))


def reopen(warehouse: Warehouse) -> Warehouse:
    """Reopen the warehouse to get the published state that another process would see."""
    return Warehouse(warehouse.spark, warehouse.root)


def get_file_mtimes(folder: str | Path) -> dict[Path, int]:
    """Return the modification time of every file under a local folder."""
    root = Path(str(folder).removeprefix("file:"))
    return {path: path.stat().st_mtime_ns for path in root.rglob("*") if path.is_file()}


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def capture_writes() -> Iterator[dict[str, DataFrame]]:
    """Capture the DataFrames written as Parquet inside the block, keyed by output path."""
    original_write = DataFrameWriter.parquet
    dfs_by_path = {}

    def record_and_write(writer, path):
        dfs_by_path[path] = writer._df
        original_write(writer, path)

    with mock.patch.object(DataFrameWriter, "parquet", record_and_write):
        yield dfs_by_path


@contextmanager
def override_spark_conf(values: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override Spark session settings, restoring them on exit."""
    conf = SparkSession.active().conf
    original_values = {name: conf.get(name, None) for name in values}
    for name, value in values.items():
        conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_values.items():
            if value is None:
                conf.unset(name)
            else:
                conf.set(name, value)


@contextmanager
def inject_publish_failure(
    table: Table, error: BaseException, afterwards: bool = False
) -> Iterator[None]:
    """Raise ``error`` just before a write to ``table`` is published, or after if ``afterwards``."""
    original_publish = Warehouse.publish

    def publish_or_fail(self, *writes, marks=None):
        should_fail = any(write.table is table for write in writes)
        if afterwards or not should_fail:
            original_publish(self, *writes, marks=marks)
        if should_fail:
            raise error

    with mock.patch.object(Warehouse, "publish", publish_or_fail):
        yield
