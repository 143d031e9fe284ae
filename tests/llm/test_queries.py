"""Tests for the corpus queries against their reference SQL."""

from __future__ import annotations

import pytest

from rollbook.llm import queries
from tests.comparison import assert_matches_sql, discover_sql_queries
from tests.helpers import make_df
from tests.llm.corpus import documents, edge_case_rows, random_text

QUERIES = discover_sql_queries([queries])


@pytest.fixture(scope="module")
def odd_dir(tmp_path_factory) -> str:
    """Write edge-case tables with duplicates, a near-duplicate and benchmark items of varying length."""
    table_dir = tmp_path_factory.mktemp("odd")
    text = random_text("copied", 200)
    rows = [*edge_case_rows(), (1, text), (2, f"{text} More."), (3, text), (None, text)]
    items = [
        (2, random_text("copied", 12)),
        (10, random_text("copied", 3).upper()),
        (3, "?"),
        (4, None),
    ]
    pages = [(page_id, None, html) for page_id, html in rows]
    documents(rows).write.parquet(f"{table_dir}/documents.parquet")
    make_df("item_id bigint, text string", items).write.parquet(
        f"{table_dir}/benchmark.parquet"
    )
    make_df("page_id bigint, url string, html string", pages).write.parquet(
        f"{table_dir}/pages.parquet"
    )
    return str(table_dir)


@pytest.mark.parametrize("tables", ["data_dir", "odd_dir"])
@pytest.mark.parametrize("name", QUERIES)
def test_query_matches_reference_sql(spark, request, name, tables):
    query, sql = QUERIES[name]
    table_dir = request.getfixturevalue(tables)
    assert_matches_sql(query(spark, table_dir), sql, table_dir)
