"""Test constraint-validated loads against row-by-row insert semantics."""

from __future__ import annotations

import json
import random
import re
from hashlib import sha256

import pytest

from rollbook.operators import joins
from rollbook.operators.constraints import (
    Check,
    ConstraintViolation,
    ForeignKey,
    MaxLength,
    NotNull,
    Unique,
)
from rollbook.plans.gate import validate_and_load
from rollbook.schemas import DIM_USER, FACT_PUNCH, ROW_QUARANTINE, Table
from tests.helpers import (
    make_df,
    listed,
    make_table_df,
    capture_writes,
    reopen,
    append_rows,
)

COLUMNS = {"id": "bigint", "code": "string", "user_id": "bigint", "in_use": "boolean"}
LOCKER = Table("locker", COLUMNS, key=("id",), defaults={"in_use": True})
RULES = [
    Unique("code_unique", "locker", ("code",)),
    Unique("one_in_use", "locker", ("user_id",), where="in_use"),
    ForeignKey("known_user", "locker", "user_id", "dim_user", "user_id"),
    MaxLength("short_code", "locker", "code", 2),
    Check("lucky_code", "locker", "code <> '13'"),
    NotNull("has_code", "locker", "code"),
    NotNull("has_state", "locker", "in_use"),
]


def make_lockers_df(*rows):
    return make_table_df(LOCKER, " ".join(COLUMNS), rows)


def test_validation_matches_row_by_row_inserts(warehouse, at_any_size):
    rng = random.Random(18)
    codes = [None, "100", *map(str, range(16))]
    rows = [
        (row_id, rng.choice(codes), rng.choice([None, *range(7)]), rng.random() < 0.7)
        for row_id in range(1, 40)
    ]
    loaded_rows = [(0, "1", 1, True)]
    rejected_rows = []
    append_rows(warehouse, DIM_USER, "user_id", [(n,) for n in range(6)])
    warehouse.append(LOCKER, make_lockers_df(*loaded_rows))
    for row in rows:
        row_id, code, user_id, in_use = row
        violations = {
            "not_null": code is None,
            "check": code == "13",
            "length": code == "100",
            "foreign_key": user_id == 6,
            "unique": any(
                code == c or (in_use and u and user_id == i)
                for _, c, i, u in loaded_rows
            ),
        }
        if reason := next(filter(violations.get, violations), None):
            rejected_rows.append((row_id, reason))
        else:
            loaded_rows.append(row)

    for status in ("COMPLETED", "SKIPPED_IDEMPOTENT"):
        assert (
            validate_and_load(
                warehouse, LOCKER, make_lockers_df(*rows[::-1]), "B", RULES
            ).status
            == status
        )
    assert sorted(listed(warehouse.read(LOCKER))) == loaded_rows
    assert (
        sorted(listed(warehouse.read(ROW_QUARANTINE), "row_id reason")) == rejected_rows
    )


def test_replace_load_validates_defaults_and_ignores_existing_rows(warehouse):
    warehouse.append(LOCKER, make_lockers_df((1, "a", None, False)))
    df = make_table_df(LOCKER, "id code", [(2, "a"), (3, "b")])
    validate_and_load(warehouse, LOCKER, df, "B", RULES, replace=True)
    assert listed(warehouse.read(LOCKER)) == [(2, "a", None, True)]
    (row,) = warehouse.read(ROW_QUARANTINE).collect()
    assert (row.rule_name, json.loads(row.row_json)) == (
        "one_in_use",
        {"id": 3, "code": "b"},
    )


def test_strict_mode_violation_or_unknown_column_rejects_entire_batch(warehouse):
    df = make_lockers_df((1, "a", None, False), (2, "a", None, False))
    with pytest.raises(ConstraintViolation, match="code_unique"):
        validate_and_load(warehouse, LOCKER, df, "B", RULES, strict=True)
    with pytest.raises(ConstraintViolation, match="cdoe"):
        validate_and_load(
            warehouse, LOCKER, make_df("id bigint, cdoe string", [(1, "a")]), "B", RULES
        )
    assert reopen(warehouse).table_names() == ["import_log"]


def test_full_rows_are_shuffled_only_for_final_write(warehouse, as_if_large, capsys):
    append_rows(warehouse, DIM_USER, "user_id", [(1,), (2,)])
    event = "2026-04-01 08:00:00", "RD-1", "IN"
    punches = [(n, user_id, *event, "B") for n, user_id in enumerate([1, 2, 1, 3])]
    df = make_table_df(
        FACT_PUNCH, "punch_id user_id punch_at device_id direction batch_id", punches
    )
    with capture_writes() as writes:
        validate_and_load(warehouse, FACT_PUNCH, df, "B")

    for path, written_df in writes.items():
        written_df.explain("formatted")
        shuffled_columns = " ".join(
            re.findall(r"\) Exchange\nInput (.*)", capsys.readouterr().out)
        )
        assert not re.search("row_hash|row_json", shuffled_columns)
        if "/fact_punch/" in path:
            assert "batch_id" in shuffled_columns
        elif not path.startswith(warehouse.root):
            assert "batch_id" not in shuffled_columns
    assert sorted(listed(warehouse.read(FACT_PUNCH), "punch_id")) == [(0,), (1,)]
    rejected_rows = listed(warehouse.read(ROW_QUARANTINE), "row_id reason")
    assert sorted(rejected_rows) == [(2, "unique"), (3, "foreign_key")]


@pytest.mark.parametrize("kind, value", [("bigint", 7), ("string", "007")])
def test_row_hash_and_quarantine_use_source_values_before_casting(
    warehouse, kind, value
):
    table = Table(
        "seat", {"id": "bigint", "no": "bigint", "row_hash": "binary"}, hashed=("no",)
    )
    df = make_df(f"id bigint, no {kind}", [(2, value), (1, value)])
    validate_and_load(warehouse, table, df, "B", [Unique("no_unique", "seat", ("no",))])
    assert listed(warehouse.read(table)) == [
        (1, 7, sha256(f"{value}".encode("utf-16le")).digest())
    ]
    (row,) = warehouse.read(ROW_QUARANTINE).collect()
    assert json.loads(row.row_json) == {"id": 2, "no": value}


@pytest.mark.parametrize("most_words", [0, 1 << 20])
def test_with_flags_sets_flags_only_on_matching_rows(
    as_if_large, monkeypatch, most_words
):
    monkeypatch.setattr(joins, "_MOST_BROADCAST_WORDS", most_words)
    row_ids = [*range(2100), *range(1 << 40, (1 << 40) + 70)]
    expected = [(n, n % 3 == 0 and n // 1024 != 1, n in (63, 2048)) for n in row_ids]
    flagged_df = make_df(
        "n bigint, a boolean, b boolean", [row for row in expected if any(row[1:])]
    )
    df = make_df("n bigint", [(n,) for n in row_ids])
    assert sorted(listed(joins.with_flags(df, flagged_df, "n"))) == expected
