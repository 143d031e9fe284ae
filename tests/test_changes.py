from __future__ import annotations

import json
from unittest import mock

import pytest

from rollbook.operators.changes import build_audit_entries, diff_states
from rollbook.plans import audit, users
from rollbook.schemas import DIM_USER, IMPORT_LOG, ROW_AUDIT, USER_CHANGES
from tests.helpers import (
    row_multiset,
    inject_publish_failure,
    make_df,
    listed,
    parse_timestamp,
    make_table_df,
    reopen,
    append_rows,
)

CHANGE_COLUMNS = "change_id changed_at op user_id full_name"


@pytest.fixture
def feed(warehouse):
    """Return a CDC feed with a duplicate, late row, timestamp tie, no-op and unmatched delete."""
    existing_users = [
        (1, "Ada", "2026-01-01"),
        (2, "Bo", "2026-01-01"),
        (3, "Cy", "2026-01-01"),
    ]
    append_rows(warehouse, DIM_USER, "user_id full_name created_at", existing_users)
    changes = [
        (1, "2026-05-03", "U", 1, "Ada B", True),
        (1, "2026-05-03", "U", 1, "Ada B", True),
        (2, "2026-05-02", "U", 1, "Ada", True),
        (3, "2026-05-04", "D", 2, None, None),
        (4, "2026-05-01", "D", 9, None, None),
        (5, "2026-05-05", "U", 9, "Di", True),
        (6, "2026-05-05", "I", 9, 'D "i"', False),
    ]
    columns = "change_id changed_at op user_id full_name is_active"
    append_rows(warehouse, USER_CHANGES, columns, changes)
    return warehouse.read(USER_CHANGES)


def test_upsert_applies_latest_change_and_is_idempotent(warehouse, feed):
    assert users.upsert_users(warehouse, feed).rows_affected == 3
    first_run_df = warehouse.read(DIM_USER)
    assert listed(first_run_df.sort("user_id"), "user_id full_name created_at") == [
        (1, "Ada B", parse_timestamp("2026-01-01")),
        (3, "Cy", parse_timestamp("2026-01-01")),
        (9, 'D "i"', parse_timestamp("2026-05-01")),
    ]
    users.upsert_users(warehouse, feed)
    assert row_multiset(warehouse.read(DIM_USER)) == row_multiset(first_run_df)


def test_upsert_rewrites_only_affected_bucket_and_skips_stale_changes(campus):
    def upsert_and_count_rewrites(change_id: int, changed_at: str, name: str) -> int:
        initial_folders = set(campus.folders(DIM_USER))
        change = (change_id, changed_at, "U", 1, name)
        campus.replace(
            USER_CHANGES, make_table_df(USER_CHANGES, CHANGE_COLUMNS, [change])
        )
        users.upsert_users(campus, campus.read(USER_CHANGES))
        return len(initial_folders - set(campus.folders(DIM_USER)))

    campus.replace(DIM_USER, campus.read(DIM_USER))
    other_users = row_multiset(campus.read(DIM_USER).filter("user_id != 1"))
    assert (
        upsert_and_count_rewrites(1, "2026-05-20", "Newer")
        == 1
        < len(campus.folders(DIM_USER))
    )
    assert upsert_and_count_rewrites(2, "2026-05-02", "Older") == 0
    assert listed(campus.read(DIM_USER).filter("user_id = 1"), "full_name") == [
        ("Newer",)
    ]
    assert row_multiset(campus.read(DIM_USER).filter("user_id != 1")) == other_users


@pytest.mark.parametrize("name", ["nowhere", "fact_invoice", "user_changes"])
def test_enable_audit_requires_existing_table_with_key(warehouse, feed, name):
    with pytest.raises(ValueError, match=name):
        audit.enable_audit(warehouse, name)


def test_audit_feed_prunes_audit_partitions_to_feed_dates(warehouse, feed):
    append_rows(warehouse, ROW_AUDIT, "happened_at", [("2025-01-01",), ("2026-05-03",)])
    with mock.patch.object(warehouse, "write", wraps=warehouse.write) as write_spy:
        audit.audit_feed(warehouse, DIM_USER, feed)
    (path,) = (
        path
        for path in write_spy.call_args.args[1].inputFiles()
        if "audit_date" in path
    )
    assert "audit_date=2026-05-03" in path


def test_failed_upsert_leaves_users_unchanged(warehouse, feed):
    before_rows = row_multiset(warehouse.read(DIM_USER))
    with inject_publish_failure(DIM_USER, OSError()), pytest.raises(OSError):
        users.upsert_users(warehouse, feed)
    assert row_multiset(reopen(warehouse).read(DIM_USER)) == before_rows
    assert listed(reopen(warehouse).read(IMPORT_LOG), "status") == [("FAILED",)]


def test_each_change_is_audited_once_with_its_effective_operation(
    warehouse, feed, at_any_size
):
    assert audit.audit_feed(warehouse, DIM_USER, feed).row_count == 5
    assert audit.audit_feed(warehouse, DIM_USER, feed).row_count == 0

    entries = warehouse.read(ROW_AUDIT).sort("change_id").collect()
    operations = {entry.change_id: entry.op for entry in entries}
    assert operations == {1: "U", 2: "U", 3: "D", 5: "I", 6: "U"}
    assert len({entry.audit_id for entry in entries}) == 5
    assert entries[1].before_json == entries[1].after_json == entries[0].before_json
    assert (
        entries[-1].after_json
        == '{"user_id":9,"full_name":"D \\"i\\"","is_active":false}'
    )
    assert all(entry.host_name and entry.program_name for entry in entries)


def test_replaying_audit_log_reproduces_new_state(warehouse):
    ddl = "shop int, item string, note string"
    before_rows = [
        (1, "a", None),
        (1, "b", ""),
        (1, None, "x"),
        (2, "a", "same"),
        (3, "a", "gone"),
    ]
    after_rows = [
        (1, "a", ""),
        (1, "b", None),
        (1, None, "y"),
        (2, "a", "same"),
        (3, "A", "gone"),
    ]
    context = audit.AuditContext(parse_timestamp("2026-06-01"), "clerk", "desk", "till")
    snapshots = make_df(ddl, before_rows), make_df(ddl, after_rows).select(
        "note", "item", "shop"
    )
    audit.audit_states(
        warehouse, *snapshots, ["shop", "item"], "core", "stock", context=context
    )

    state = {row[:2]: row for row in before_rows}
    for entry in warehouse.read(ROW_AUDIT).collect():
        key = json.loads(entry.pk_json)
        after_image = json.loads(entry.after_json or "null")
        row = after_image and tuple(map(after_image.get, ("shop", "item", "note")))
        state[key["shop"], key.get("item")] = row
        assert (entry.happened_by, entry.host_name, entry.program_name) == (
            "clerk",
            "desk",
            "till",
        )
    assert set(state.values()) - {None} == set(after_rows)
    assert row_multiset(warehouse.read(ROW_AUDIT), "op") == {
        ("U",): 3,
        ("D",): 1,
        ("I",): 1,
    }


def test_auditing_records_published_changes_even_if_block_raises(warehouse, feed):
    with audit.auditing(warehouse, DIM_USER):
        append_rows(warehouse, DIM_USER, "user_id", [(20,)])
    with pytest.raises(OSError), audit.auditing(warehouse, DIM_USER):
        users.upsert_users(warehouse, feed)
        raise OSError
    entries = listed(warehouse.read(ROW_AUDIT), "pk_json op")
    actual = sorted((json.loads(key)["user_id"], op) for key, op in entries)
    assert actual == [(1, "U"), (2, "D"), (9, "I"), (20, "I")]


def test_unchanged_rows_are_audited_only_on_request():
    df = make_df(
        "id int, at timestamp_ntz, fee decimal(9,2)", [(1, "2026-05-01 09:00", "1.50")]
    )
    assert diff_states(df, df, ["id"]).count() == 0
    unchanged_df = diff_states(df, df, ["id"], include_unchanged=True)
    assert listed(
        build_audit_entries(unchanged_df, ["id"], "core", "fees"), "op after_json"
    ) == [("U", '{"id":1,"at":"2026-05-01T09:00:00","fee":1.50}')]


def test_diff_states_requires_matching_schemas_and_key():
    df = make_table_df(DIM_USER, "user_id role", [])
    for other_df, keys in [
        (df, []),
        (None, ["user_id"]),
        (df.drop("role"), ["user_id"]),
    ]:
        with pytest.raises(ValueError):
            diff_states(df, other_df, keys)
