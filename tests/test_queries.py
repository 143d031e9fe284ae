"""Compare each built-in query with its reference SQL."""

from __future__ import annotations

import importlib
import itertools
import json
import pkgutil

import pytest

import rollbook.queries
from rollbook.queries import attendance, finance, functions, selections, users
from tests.comparison import assert_matches_sql, connect, discover_sql_queries
from tests.helpers import listed, get_physical_plan

QUERIES = discover_sql_queries(
    importlib.import_module(f"rollbook.queries.{module.name}")
    for module in pkgutil.iter_modules(rollbook.queries.__path__)
)


@pytest.mark.parametrize("name", QUERIES)
def test_query_matches_reference_sql(spark, data_dir, name):
    query, sql = QUERIES[name]
    result = query(spark, data_dir)
    for forbidden_operator in ("CartesianProduct", "NestedLoopJoin", "EvalPython"):
        assert forbidden_operator not in get_physical_plan(result)
    assert_matches_sql(result, sql, data_dir)


def test_attendance_preview_returns_ten_distinct_rows_from_closed_day(spark, data_dir):
    closed_rows = connect(data_dir).sql(attendance.CLOSE_ATTENDANCE_DAY_SQL).fetchall()
    columns = "user_id attendance_date first_in last_out duration_minutes status"
    preview_rows = listed(attendance.attendance_preview(spark, data_dir), columns)
    assert len(set(preview_rows)) == len(preview_rows) == 10
    assert set(preview_rows) <= set(closed_rows)


def test_punch_preview_returns_ten_stored_punches(spark, small_dir):
    preview_rows = listed(selections.punch_preview(spark, small_dir))
    assert len(set(preview_rows)) == 10
    assert set(preview_rows) <= set(
        connect(small_dir).sql("FROM fact_punch").fetchall()
    )


def test_all_changes_share_the_same_audit_metadata(spark, small_dir):
    changes = functions.stamped_changes(spark, small_dir)
    metadata_rows = listed(changes, "happened_at happened_by host_name program_name")
    assert len(metadata_rows) == len(
        connect(small_dir).sql("FROM user_changes").fetchall()
    )
    (metadata,) = set(metadata_rows)
    assert all(metadata)
    assert metadata[-1] == spark.sparkContext.appName


def test_status_refresh_audits_exactly_the_changed_invoices(spark, data_dir):
    refreshed = connect(data_dir).sql(finance.REFRESH_INVOICE_STATUS_SQL).fetchall()
    entries = users.audit_status_refresh(spark, data_dir).collect()
    after_images = [json.loads(entry.after_json, parse_float=str) for entry in entries]
    assert sorted(
        (row["invoice_id"], row["balance"], row["status"]) for row in after_images
    ) == sorted(
        (key, str(balance), status)
        for key, balance, status, changed in refreshed
        if changed
    )
    assert {(entry.table_name, entry.op) for entry in entries} == {
        ("fact_invoice", "U")
    }


def test_audit_log_replay_reproduces_job_output(spark, data_dir):
    connection = connect(data_dir)

    def fetch_rows_by_key(sql: str) -> dict:
        rows = connection.sql(sql).to_arrow_table().to_pylist()
        text = json.dumps(rows, default=lambda value: str(value).replace(" ", "T"))
        images = [
            {k: v for k, v in row.items() if v is not None} for row in json.loads(text)
        ]
        return {next(iter(image.values())): image for image in images}

    tables = {
        name: fetch_rows_by_key(f"FROM {name}") for name in ("dim_user", "fact_invoice")
    }
    entries = users.audit_attached_tables(spark, data_dir).sort("audit_id").collect()
    for entry in entries:
        (key,) = json.loads(entry.pk_json).values()
        before, after = (
            json.loads(text or "null", parse_float=str) for text in entry[-2:]
        )
        assert tables[entry.table_name].pop(key, None) == before != after
        tables[entry.table_name] |= {key: after} if after else {}

    jobs = [job for job, _ in itertools.groupby(entry.job_name for entry in entries)]
    assert jobs == ["upsert_users", "post_payments", "refresh_invoice_status"]
    assert tables["dim_user"] == fetch_rows_by_key(users.UPSERT_USERS_SQL)
    due_dates_sql = "SELECT invoice_id, due_date FROM fact_invoice"
    posted_sql = f"({finance.POST_PAYMENTS_SQL}) NATURAL JOIN ({due_dates_sql})"
    refreshed = fetch_rows_by_key(
        finance.REFRESH_INVOICE_STATUS_SQL.replace("fact_invoice", posted_sql)
    )
    for key, image in tables["fact_invoice"].items():
        assert all(
            image[name] == refreshed[key][name] for name in ("balance", "status")
        )
