"""Warehouse integrity rules, used by ``count_violations`` and ``check_referential_integrity``."""

from __future__ import annotations

from collections.abc import Collection

from rollbook.operators.constraints import (
    Check,
    ForeignKey,
    MaxLength,
    NotNull,
    Rule,
    Unique,
)
from rollbook.operators.quality import Relationship
from rollbook.schemas import EVENT_KEY, TABLES

# Maximum length of each string column, in code points.
MAX_TEXT_LENGTHS = {
    "dim_date": {"day_name": 10, "month_name": 10},
    "dim_program": {"program_code": 20, "program_name": 120, "program_type": 40},
    "dim_user": {
        "external_ref": 64,
        "full_name": 200,
        "role": 20,
        "email": 200,
        "phone": 20,
    },
    "holiday": {"holiday_name": 120},
    "punch_raw": {
        "batch_id": 64,
        "user_external_ref": 64,
        "device_id": 64,
        "direction": 10,
    },
    "fact_punch": {"device_id": 64, "direction": 3, "batch_id": 64},
    "fact_daily_attendance": {"status": 20},
    "fact_invoice": {"invoice_no": 40, "status": 20},
    "fact_payment": {"method": 20, "reference_no": 80},
    "dim_student_scd2": {
        "external_ref": 64,
        "full_name": 200,
        "program_code": 20,
        "section": 20,
    },
    "import_log": {
        "batch_id": 64,
        "operation": 80,
        "source": 400,
        "status": 30,
        "error_message": 2000,
        "executed_by": 128,
    },
    "row_audit": {
        "happened_by": 128,
        "pk_json": 400,
        "host_name": 128,
        "program_name": 128,
    },
}

# Nullable columns of the tables above; all other columns are NOT NULL.
NULLABLE_COLUMNS = {
    "dim_user": {"email", "phone", "program_id"},
    "punch_raw": {"file_name"},
    "fact_daily_attendance": {"first_in", "last_out", "duration_minutes"},
    "fact_payment": {"reference_no"},
    "dim_student_scd2": {"section"},
    "import_log": {"source", "finished_at", "rows_affected", "error_message"},
    "row_audit": {"change_id", "before_json", "after_json", "job_name"},
}

CHECKS = (
    Check("punch_direction", "fact_punch", "direction IN ('IN', 'OUT')"),
    Check("invoice_amount", "fact_invoice", "amount >= 0"),
    Check("payment_amount", "fact_payment", "amount > 0"),
    Check("audit_op", "row_audit", "op IN ('I', 'U', 'D')"),
)

ALTERNATE_KEYS = (
    Unique("program_code_unique", "dim_program", ("program_code",)),
    Unique("card_unique", "dim_user", ("external_ref",)),
    Unique("punch_event_unique", "fact_punch", EVENT_KEY),
    Unique("invoice_no_unique", "fact_invoice", ("invoice_no",)),
    Unique("one_current", "dim_student_scd2", ("external_ref",), where="is_current"),
)

FOREIGN_KEYS = (
    ForeignKey("user_program", "dim_user", "program_id", "dim_program", "program_id"),
    ForeignKey("punch_user", "fact_punch", "user_id", "dim_user", "user_id"),
    ForeignKey(
        "attendance_user", "fact_daily_attendance", "user_id", "dim_user", "user_id"
    ),
    ForeignKey("invoice_user", "fact_invoice", "user_id", "dim_user", "user_id"),
    ForeignKey(
        "payment_invoice", "fact_payment", "invoice_id", "fact_invoice", "invoice_id"
    ),
)

# Relationships that the jobs rely on but no foreign key enforces.
IMPLIED_RELATIONSHIPS = (
    Relationship("punch_raw", "user_external_ref", "dim_user", "external_ref"),
    Relationship("dim_student_scd2", "external_ref", "dim_user", "external_ref"),
    Relationship("dim_student_scd2", "program_code", "dim_program", "program_code"),
    Relationship("fact_punch", "batch_id", "import_log", "batch_id"),
)

# Constraints that raw deliveries would violate if loaded without cleaning.
DELIVERY_RULES = (
    Check("direction_check", "punch_raw", "direction IN ('IN', 'OUT')"),
    MaxLength(
        "direction_length",
        "punch_raw",
        "direction",
        MAX_TEXT_LENGTHS["fact_punch"]["direction"],
    ),
    Unique("event_unique", "punch_raw", ("user_external_ref", *EVENT_KEY[1:])),
    NotNull("payload_not_null", "student_snapshots", "payload"),
)


def get_warehouse_rules(table_names: Collection[str] = TABLES) -> list[Rule]:
    """Return all rules that reference only the given tables."""
    rules: list[Rule] = [*CHECKS, *ALTERNATE_KEYS]
    rules += [fk for fk in FOREIGN_KEYS if fk.parent_table in table_names]
    for name, max_lengths in MAX_TEXT_LENGTHS.items():
        table = TABLES[name]
        rules.append(Unique(f"{name}_key", name, table.key))
        rules += [
            NotNull(f"{name}_{column}_not_null", name, column)
            for column in table.columns
            if column not in NULLABLE_COLUMNS.get(name, ())
        ]
        rules += [
            MaxLength(f"{name}_{column}_length", name, column, max_length)
            for column, max_length in max_lengths.items()
        ]
    return [rule for rule in rules if rule.table in table_names]


def get_warehouse_relationships(
    table_names: Collection[str] = TABLES,
) -> list[Relationship]:
    """Return all foreign key and implied relationships between the given tables."""
    relationships = [*(fk.link for fk in FOREIGN_KEYS), *IMPLIED_RELATIONSHIPS]
    return [
        rel
        for rel in relationships
        if {rel.child_table, rel.parent_table} <= set(table_names)
    ]
