"""Table definitions for the campus warehouse: columns, keys, defaults and partitioning."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field, replace

MONEY = "decimal(18,2)"
MONEY_TOTAL = "decimal(38,2)"
TIMESTAMP = "timestamp_ntz"

KEY_BUCKET = "key_bucket"


@dataclass(frozen=True)
class Table:
    """Definition of a warehouse table.

    Attributes:
        columns: Column names and their Spark SQL types, in order.
        namespace: The subject area, as recorded in the row audit.
        key: Primary key columns.
        id_column: Identity column, assigned ids above all previous ones if missing on write.
        stamps: Timestamp columns set to the write time if missing on write.
        hashed: Columns hashed to populate ``row_hash`` if it is missing on write.
        defaults: Default values for other missing columns; those without a default become null.
        partition_by: The partition column.
        partition_value: SQL expression that derives ``partition_by`` if it is not in ``columns``.
        day_of: The source timestamp column, if the table is partitioned by its date.
        is_sparse: Whether rows come from a highly selective filter, so writes compact them.
    """

    name: str
    columns: Mapping[str, str]
    namespace: str = "core"
    key: tuple[str, ...] = ()
    id_column: str | None = None
    stamps: tuple[str, ...] = ()
    hashed: tuple[str, ...] = ()
    defaults: Mapping[str, object] = field(default_factory=dict)
    partition_by: str | None = None
    partition_value: str | None = None
    day_of: str | None = None
    is_sparse: bool = False

    @property
    def ddl(self) -> str:
        """The schema as a DDL string for ``spark.read.schema``."""
        return ", ".join(
            f"`{name}` {data_type}" for name, data_type in self.columns.items()
        )

    def by_day(self, partition_col: str, timestamp_col: str) -> Table:
        """Return a copy of this table partitioned by the date of a timestamp column."""
        expr = f"CAST({timestamp_col} AS DATE)"
        return replace(
            self, partition_by=partition_col, partition_value=expr, day_of=timestamp_col
        )

    def bucketed(self, key_col: str, num_buckets: int = 8) -> Table:
        """Return a copy hash-partitioned by key, so updates rewrite only the affected buckets."""
        expr = f"CAST(pmod(xxhash64({key_col}), {num_buckets}) AS INT)"
        return replace(self, partition_by=KEY_BUCKET, partition_value=expr, day_of=None)


@dataclass(frozen=True)
class Dimension:
    """Keys and tracked attributes of an SCD Type 2 dimension.

    Every SCD2 table also has ``effective_from``, ``effective_to``, ``is_current``, ``version_no``
    and, optionally, the ``row_hash`` of its tracked attributes.

    Attributes:
        keys: Natural key columns.
        tracked: Attributes that create a new version when changed. Null equals the empty string.
        surrogate_key: The column that uniquely identifies a version.
    """

    keys: tuple[str, ...]
    tracked: tuple[str, ...]
    surrogate_key: str


DIM_DATE = Table(
    "dim_date",
    {
        "date_id": "int",
        "full_date": "date",
        "day_of_month": "smallint",
        "day_of_week": "smallint",
        "day_name": "string",
        "week_of_year": "smallint",
        "month_of_year": "smallint",
        "month_name": "string",
        "quarter_of_year": "smallint",
        "year": "smallint",
        "is_weekend": "boolean",
        "is_business_day": "boolean",
        "is_holiday": "boolean",
    },
    key=("date_id",),
)

HOLIDAY = Table(
    "holiday",
    {"holiday_date": "date", "holiday_name": "string", "is_public": "boolean"},
    key=("holiday_date",),
    defaults={"is_public": True},
)

DIM_PROGRAM = Table(
    "dim_program",
    {
        "program_id": "bigint",
        "program_code": "string",
        "program_name": "string",
        "program_type": "string",
        "duration_years": "smallint",
        "is_active": "boolean",
        "created_at": TIMESTAMP,
        "updated_at": TIMESTAMP,
    },
    key=("program_id",),
    id_column="program_id",
    stamps=("created_at", "updated_at"),
    defaults={"is_active": True},
)

USER_ATTRIBUTES = {
    "external_ref": "string",
    "full_name": "string",
    "role": "string",
    "email": "string",
    "phone": "string",
    "program_id": "bigint",
    "joined_on": "date",
    "is_active": "boolean",
}

DIM_USER = Table(
    "dim_user",
    {
        "user_id": "bigint",
        **USER_ATTRIBUTES,
        "created_at": TIMESTAMP,
        "updated_at": TIMESTAMP,
    },
    key=("user_id",),
    id_column="user_id",
    stamps=("created_at", "updated_at"),
    defaults={"is_active": True},
).bucketed("user_id")

USER_CHANGES = Table(
    "user_changes",
    {
        "change_id": "bigint",
        "changed_at": TIMESTAMP,
        "changed_by": "string",
        "op": "string",
        "user_id": "bigint",
        **USER_ATTRIBUTES,
    },
    namespace="stg",
)

USER_LAST_CHANGE = Table(
    "user_last_change",
    {"user_id": "bigint", "changed_at": TIMESTAMP, "change_id": "bigint"},
    namespace="audit",
    key=("user_id",),
).bucketed("user_id")

PUNCH_FILE_LINES = Table(
    "punch_file_lines",
    {
        "line_id": "bigint",
        "batch_id": "string",
        "file_name": "string",
        "line_text": "string",
    },
    namespace="stg",
    key=("line_id",),
)

PUNCH_RAW = Table(
    "punch_raw",
    {
        "stg_id": "bigint",
        "batch_id": "string",
        "user_external_ref": "string",
        "punch_at": TIMESTAMP,
        "device_id": "string",
        "direction": "string",
        "loaded_at": TIMESTAMP,
        "file_name": "string",
    },
    namespace="stg",
    key=("stg_id",),
    id_column="stg_id",
    stamps=("loaded_at",),
    partition_by="batch_id",
)

STAGED_FILE = Table(
    "staged_file",
    {
        "batch_id": "string",
        "file_name": "string",
        "landing_path": "string",
        "staged_lines": "bigint",
        "rejected_lines": "bigint",
        "skipped_lines": "bigint",
        "first_punch_at": TIMESTAMP,
        "last_punch_at": TIMESTAMP,
        "loaded_at": TIMESTAMP,
    },
    namespace="audit",
    key=("landing_path",),
    stamps=("loaded_at",),
)

IGNORED_FILE = Table(
    "ignored_file",
    {"path": "string", "reason": "string", "noticed_at": TIMESTAMP},
    namespace="dq",
    key=("path",),
    stamps=("noticed_at",),
    is_sparse=True,
)

LINE_QUARANTINE = Table(
    "line_quarantine",
    {
        "batch_id": "string",
        "file_name": "string",
        "reason": "string",
        "line_text": "string",
        "quarantined_at": TIMESTAMP,
    },
    namespace="dq",
    stamps=("quarantined_at",),
    is_sparse=True,
)

PUNCH_QUARANTINE = Table(
    "punch_quarantine",
    {**PUNCH_RAW.columns, "reason": "string", "quarantined_at": TIMESTAMP},
    namespace="dq",
    key=("stg_id",),
    stamps=("quarantined_at",),
    is_sparse=True,
)

# Deduplication key for punch events.
EVENT_KEY = ("user_id", "punch_at", "device_id", "direction")

FACT_PUNCH = Table(
    "fact_punch",
    {
        "punch_id": "bigint",
        "user_id": "bigint",
        "punch_at": TIMESTAMP,
        "device_id": "string",
        "direction": "string",
        "row_hash": "binary",
        "batch_id": "string",
        "ingested_at": TIMESTAMP,
    },
    key=("punch_id",),
    id_column="punch_id",
    stamps=("ingested_at",),
    hashed=EVENT_KEY,
).by_day("punch_date", "punch_at")

FACT_DAILY_ATTENDANCE = Table(
    "fact_daily_attendance",
    {
        "user_id": "bigint",
        "attendance_date": "date",
        "first_in": TIMESTAMP,
        "last_out": TIMESTAMP,
        "duration_minutes": "int",
        "status": "string",
        "closed_at": TIMESTAMP,
    },
    namespace="mart",
    key=("user_id", "attendance_date"),
    stamps=("closed_at",),
    partition_by="attendance_date",
)

FACT_INVOICE = Table(
    "fact_invoice",
    {
        "invoice_id": "bigint",
        "user_id": "bigint",
        "invoice_no": "string",
        "invoice_date": "date",
        "due_date": "date",
        "amount": MONEY,
        "balance": MONEY,
        "status": "string",
        "created_at": TIMESTAMP,
        "updated_at": TIMESTAMP,
    },
    key=("invoice_id",),
    id_column="invoice_id",
    stamps=("created_at", "updated_at"),
).bucketed("invoice_id")

FACT_PAYMENT = Table(
    "fact_payment",
    {
        "payment_id": "bigint",
        "invoice_id": "bigint",
        "paid_at": TIMESTAMP,
        "amount": MONEY,
        "method": "string",
        "reference_no": "string",
        "created_at": TIMESTAMP,
    },
    key=("payment_id",),
    id_column="payment_id",
    stamps=("created_at",),
)

PAYMENT_RAW = Table(
    "payment_raw",
    {
        "stg_id": "bigint",
        "batch_id": "string",
        "invoice_no": "string",
        "paid_at": TIMESTAMP,
        "amount": MONEY,
        "method": "string",
        "reference_no": "string",
        "loaded_at": TIMESTAMP,
    },
    namespace="stg",
    key=("stg_id",),
    id_column="stg_id",
    stamps=("loaded_at",),
    partition_by="batch_id",
)

PAYMENT_QUARANTINE = Table(
    "payment_quarantine",
    {**PAYMENT_RAW.columns, "reason": "string", "quarantined_at": TIMESTAMP},
    namespace="dq",
    key=("stg_id",),
    stamps=("quarantined_at",),
    is_sparse=True,
)

ROW_QUARANTINE = Table(
    "row_quarantine",
    {
        "table_name": "string",
        "batch_id": "string",
        "row_id": "bigint",
        "reason": "string",
        "rule_name": "string",
        "row_json": "string",
        "quarantined_at": TIMESTAMP,
    },
    namespace="dq",
    stamps=("quarantined_at",),
    is_sparse=True,
)

STUDENT_SNAPSHOTS = Table(
    "student_snapshots",
    {
        "payload_id": "bigint",
        "batch_no": "int",
        "received_at": TIMESTAMP,
        "payload": "string",
    },
    namespace="stg",
    key=("payload_id",),
)

STUDENT_RECORD = {
    "external_ref": "string",
    "full_name": "string",
    "program_code": "string",
    "section": "string",
    "effective_from": "date",
}

DIM_STUDENT_SCD2 = Table(
    "dim_student_scd2",
    {
        "student_sk": "bigint",
        **STUDENT_RECORD,
        "effective_to": "date",
        "is_current": "boolean",
        "version_no": "int",
        "row_hash": "binary",
        "valid_from_dt": TIMESTAMP,
    },
    key=("student_sk",),
    id_column="student_sk",
    stamps=("valid_from_dt",),
).bucketed("external_ref")

STUDENTS = Dimension(
    ("external_ref",), ("full_name", "program_code", "section"), "student_sk"
)

SNAPSHOT_QUARANTINE = Table(
    "snapshot_quarantine",
    {
        "batch_no": "int",
        "payload_id": "bigint",
        "position": "int",
        "reason": "string",
        **STUDENT_RECORD,
        "source_text": "string",
        "quarantined_at": TIMESTAMP,
    },
    namespace="dq",
    key=("payload_id", "position"),
    stamps=("quarantined_at",),
    is_sparse=True,
)

IMPORT_LOG = Table(
    "import_log",
    {
        "log_id": "bigint",
        "batch_id": "string",
        "operation": "string",
        "source": "string",
        "started_at": TIMESTAMP,
        "finished_at": TIMESTAMP,
        "status": "string",
        "rows_affected": "bigint",
        "error_message": "string",
        "executed_by": "string",
    },
    namespace="audit",
    key=("log_id",),
    id_column="log_id",
)

AUDIT_ARCHIVE = Table(
    "audit_archive",
    {
        "audit_id": "bigint",
        "happened_at": TIMESTAMP,
        "happened_by": "string",
        "table_schema": "string",
        "table_name": "string",
        "op": "string",
        "pk_json": "string",
        "before_json": "string",
        "after_json": "string",
        "host_name": "string",
        "program_name": "string",
    },
    namespace="audit",
    key=("audit_id",),
)

ROW_AUDIT = Table(
    "row_audit",
    {
        "audit_id": "bigint",
        "change_id": "bigint",
        **AUDIT_ARCHIVE.columns,
        "job_name": "string",
    },
    namespace="audit",
    key=("audit_id",),
    id_column="audit_id",
).by_day("audit_date", "happened_at")

READER_WEEK_SUMMARY = Table(
    "reader_week_summary",
    {
        "device_id": "string",
        "week_start": "date",
        "row_count": "bigint",
        "sketch": "binary",
    },
    namespace="mart",
    key=("device_id", "week_start"),
)

DEVICE_TRAFFIC = Table(
    "device_traffic",
    {
        "device_id": "string",
        "hour_start": TIMESTAMP,
        "row_count": "bigint",
        "unknown_cards": "bigint",
        "bad_directions": "bigint",
        "late_rows": "bigint",
    },
    namespace="mart",
    key=("device_id", "hour_start"),
    partition_by="traffic_week",
    partition_value="trunc(CAST(hour_start AS DATE), 'week')",
)

DAILY_COLLECTIONS = Table(
    "daily_collections",
    {
        "paid_date": "date",
        "program_code": "string",
        "payment_count": "bigint",
        "collected": MONEY_TOTAL,
        "reversals": "bigint",
    },
    namespace="mart",
    key=("paid_date", "program_code"),
    partition_by="paid_year",
    partition_value="trunc(paid_date, 'year')",
)

RECEIVED_OUT = Table(
    "received_out",
    {"user_id": "bigint", "punch_at": TIMESTAMP},
    namespace="stg",
).by_day("punch_date", "punch_at")

UNANSWERED_IN = Table(
    "unanswered_in",
    {
        "punch_id": "bigint",
        "user_id": "bigint",
        "punch_at": TIMESTAMP,
        "device_id": "string",
        "is_alert": "boolean",
    },
    namespace="mart",
    key=("punch_id",),
).by_day("punch_date", "punch_at")

TABLES = {
    table.name: table
    for table in (
        DIM_DATE,
        HOLIDAY,
        DIM_PROGRAM,
        DIM_USER,
        USER_CHANGES,
        USER_LAST_CHANGE,
        PUNCH_FILE_LINES,
        PUNCH_RAW,
        STAGED_FILE,
        IGNORED_FILE,
        LINE_QUARANTINE,
        PUNCH_QUARANTINE,
        FACT_PUNCH,
        FACT_DAILY_ATTENDANCE,
        FACT_INVOICE,
        FACT_PAYMENT,
        PAYMENT_RAW,
        PAYMENT_QUARANTINE,
        ROW_QUARANTINE,
        STUDENT_SNAPSHOTS,
        DIM_STUDENT_SCD2,
        SNAPSHOT_QUARANTINE,
        IMPORT_LOG,
        AUDIT_ARCHIVE,
        ROW_AUDIT,
        READER_WEEK_SUMMARY,
        DEVICE_TRAFFIC,
        DAILY_COLLECTIONS,
        RECEIVED_OUT,
        UNANSWERED_IN,
    )
}
