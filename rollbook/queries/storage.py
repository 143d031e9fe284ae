"""Common warehouse reads and writes: scans, appends, overwrites and updates."""

from __future__ import annotations

from datetime import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from rollbook.operators.attendance import AttendanceRules
from rollbook.operators.changes import DELETE, get_latest_changes
from rollbook.operators.ordered import number_rows
from rollbook.operators.updates import filter_new_rows, update_from, update_where
from rollbook.plans import billing, closing
from rollbook.queries.fragments import CLOSED_ATTENDANCE, LATEST_CHANGES, MONTH_DAYS
from rollbook.queries.setting import (
    AS_OF,
    BATCH_ID,
    DAY,
    MONTH,
    TERM,
    read_tables,
    create_scratch_warehouse,
)
from rollbook.schemas import (
    DIM_PROGRAM,
    DIM_STUDENT_SCD2,
    DIM_USER,
    FACT_DAILY_ATTENDANCE,
    PUNCH_RAW,
    USER_CHANGES,
)
from rollbook.sources.extract import Extract
from rollbook.sources.scratch import materialize


def all_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the full payments table by name."""
    return Extract(spark, data_dir).table("fact_payment")


ALL_PAYMENTS_SQL = "SELECT * FROM fact_payment"


def staged_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read one batch of staged rows without scanning other batches' partitions."""
    return (
        create_scratch_warehouse(spark, data_dir)
        .read(PUNCH_RAW, [BATCH_ID])
        .drop("file_name")
    )


STAGED_BATCH_SQL = f"SELECT * FROM punch_raw WHERE batch_id = '{BATCH_ID}'"


def term_fees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up each user's fee in the term's static fee schedule."""
    user_fees = billing.with_fee(
        *read_tables(spark, data_dir, DIM_USER, DIM_PROGRAM), TERM
    )
    return user_fees.select("user_id", "program_type", "fee")


TERM_FEES_SQL = """
SELECT user_id, program_type, coalesce(fee, 2000)::DECIMAL(18,2) AS fee
FROM dim_user LEFT JOIN dim_program USING (program_id)
LEFT JOIN (VALUES ('UG', 2500), ('PG', 3200), ('Diploma', 1800)) AS fees(program_type, fee)
    USING (program_type)
"""


def append_new_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append new users from the change feed, using the table's default timestamps."""
    warehouse = create_scratch_warehouse(spark, data_dir)
    latest = get_latest_changes(warehouse.read(USER_CHANGES), DIM_USER.key).filter(
        col("op") != DELETE
    )
    new_users = filter_new_rows(latest, warehouse.read(DIM_USER), DIM_USER.key)
    warehouse.append(DIM_USER, new_users)
    has_created_at = col("created_at").isNotNull().alias("is_stamped")
    return warehouse.read(DIM_USER).select(
        "user_id", "full_name", "is_active", has_created_at
    )


APPEND_NEW_USERS_SQL = f"""
WITH {LATEST_CHANGES}
SELECT user_id, full_name, is_active, true AS is_stamped FROM dim_user
UNION ALL
SELECT user_id, full_name, is_active, true
FROM latest ANTI JOIN dim_user USING (user_id) WHERE op <> 'D'
"""


def excuse_late_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the daily close for the month, then overwrite one day with the late rule disabled."""
    warehouse = create_scratch_warehouse(spark, data_dir)
    closing.close_range(warehouse, *MONTH)
    closing.close_day(warehouse, DAY, AttendanceRules(late_after=time.max))
    return warehouse.read(FACT_DAILY_ATTENDANCE).select(
        "user_id", "attendance_date", "status"
    )


EXCUSE_LATE_ARRIVALS_SQL = f"""
WITH {MONTH_DAYS}, {CLOSED_ATTENDANCE}
SELECT user_id, attendance_date,
    if(attendance_date = '{DAY}' AND status = 'late', 'present', status) AS status
FROM closed
"""


def adopt_registry_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update each user's name from the current record in the student SCD2 dimension."""
    warehouse = create_scratch_warehouse(spark, data_dir)
    current_students = warehouse.read(DIM_STUDENT_SCD2).filter("is_current")
    updated_users = update_from(
        warehouse.read(DIM_USER),
        current_students.select("external_ref", "full_name"),
        ["external_ref"],
        {"full_name": col("source.full_name")},
    )
    warehouse.replace(DIM_USER, updated_users)
    return warehouse.read(DIM_USER)


ADOPT_REGISTRY_NAMES_SQL = """
SELECT u.* REPLACE (coalesce(h.full_name, u.full_name) AS full_name)
FROM dim_user u
LEFT JOIN (FROM dim_student_scd2 WHERE is_current) h ON h.external_ref = u.external_ref
"""


def clear_inactive_contacts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deactivate users who have not joined yet, then clear all inactive users' contact details."""
    warehouse = create_scratch_warehouse(spark, data_dir)
    users = update_where(
        warehouse.read(DIM_USER), col("joined_on") > AS_OF, {"is_active": False}
    )
    users = update_where(users, ~col("is_active"), {"email": None, "phone": None})
    warehouse.replace(DIM_USER, users)
    return warehouse.read(DIM_USER).select("user_id", "is_active", "email", "phone")


CLEAR_INACTIVE_CONTACTS_SQL = f"""
SELECT user_id, stays AS is_active, if(stays, email, NULL) AS email, if(stays, phone, NULL) AS phone
FROM (SELECT *, is_active AND joined_on <= '{AS_OF}' AS stays FROM dim_user)
"""


def placeholder_user_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign consecutive user IDs to unregistered cards, starting after the highest existing ID."""
    warehouse = create_scratch_warehouse(spark, data_dir)
    cards = warehouse.read(PUNCH_RAW).select(
        col("user_external_ref").alias("external_ref")
    )
    unknown_cards = materialize(
        filter_new_rows(cards.distinct(), warehouse.read(DIM_USER), ["external_ref"])
    )
    return number_rows(
        unknown_cards, ["external_ref"], "user_id", after=warehouse.last_id(DIM_USER)
    )


PLACEHOLDER_USER_IDS_SQL = """
SELECT external_ref, row_number() OVER (ORDER BY external_ref)
    + (SELECT coalesce(max(user_id), 0) FROM dim_user) AS user_id
FROM (
    SELECT user_external_ref AS external_ref FROM punch_raw
    EXCEPT SELECT external_ref FROM dim_user)
"""
