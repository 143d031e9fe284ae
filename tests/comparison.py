"""Helpers for comparing Spark results with reference SQL run by DuckDB on the same files."""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterable
from pathlib import Path
from types import ModuleType

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame


def connect(data_dir: str):
    """Open an in-process DuckDB connection with a view for each table of an extract."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        files = path / "*.parquet" if path.is_dir() else path
        connection.execute(f"CREATE VIEW {path.stem} AS FROM read_parquet('{files}')")
    return connection


def discover_sql_queries(
    modules: Iterable[ModuleType],
) -> dict[str, tuple[Callable, str]]:
    """Return ``{name: (function, sql)}`` for each function with a ``<NAME>_SQL`` constant."""
    return {
        name: (getattr(module, name), sql)
        for module in modules
        for constant, sql in vars(module).items()
        if constant.endswith("_SQL") and (name := constant.removesuffix("_SQL").lower())
    }


def _to_tuples(table: pa.Table) -> list[tuple]:
    return list(zip(*table.to_pydict().values(), strict=True))


def assert_matches_sql(result_df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert equal types and rows for the columns the SQL selects, and equal order if it sorts."""
    connection = connect(data_dir)
    expected = connection.sql(sql).to_arrow_table()
    expected_cols = expected.schema.names
    assert [
        name for name in result_df.columns if name in expected_cols
    ] == expected_cols
    actual = result_df.toArrow().select(expected_cols)
    assert actual.schema.types == expected.schema.types, (
        actual.schema,
        expected.schema,
    )

    actual_rows = _to_tuples(actual)
    expected_rows = _to_tuples(expected)
    extra = Counter(actual_rows) - Counter(expected_rows)
    missing = Counter(expected_rows) - Counter(actual_rows)
    assert (
        not extra and not missing
    ), f"surplus {list(extra)[:3]}, missing {list(missing)[:3]}"
    if sql.strip().splitlines()[-1].startswith("ORDER BY"):
        assert actual_rows == expected_rows
