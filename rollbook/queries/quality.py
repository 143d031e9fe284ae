"""Data-quality checks on the extract."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, struct

from rollbook.operators.constraints import MaxLength, count_violations
from rollbook.operators.events import resolve_cards
from rollbook.operators.quality import (
    Relationship,
    find_duplicates,
    find_orphans,
    check_referential_integrity,
)
from rollbook.plans.gate import ORIGIN, validate_and_load
from rollbook.queries.setting import read_tables, create_scratch_warehouse
from rollbook.reports.students import history_drift
from rollbook.rules import (
    DELIVERY_RULES,
    get_warehouse_relationships,
    get_warehouse_rules,
)
from rollbook.schemas import (
    DIM_PROGRAM,
    DIM_STUDENT_SCD2,
    DIM_USER,
    EVENT_KEY,
    FACT_DAILY_ATTENDANCE,
    FACT_INVOICE,
    FACT_PAYMENT,
    FACT_PUNCH,
    PUNCH_RAW,
    ROW_QUARANTINE,
    TABLES,
)
from rollbook.sources.extract import Extract
from rollbook.sources.scratch import new_scratch_path
from rollbook.sources.warehouse import Warehouse

# Warehouse rules that upstream systems, as well as these jobs, are responsible for enforcing.
_UPSTREAM_RULE_NAMES = {
    "invoice_amount",
    "invoice_no_unique",
    "payment_amount",
    "payment_invoice",
    "user_program",
    "one_current",
}

_EXTRACT_RELATIONSHIPS = get_warehouse_relationships(
    set(TABLES) - {FACT_DAILY_ATTENDANCE.name}
)


def unregistered_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 100 most frequent staged cards with no matching user."""
    relationship = Relationship(
        "punch_raw", "user_external_ref", "dim_user", "external_ref"
    )
    return find_orphans(Extract(spark, data_dir), relationship)


UNREGISTERED_CARDS_SQL = """
SELECT user_external_ref AS orphan_value, count(*) AS row_count
FROM punch_raw ANTI JOIN dim_user ON external_ref = user_external_ref GROUP BY ALL
ORDER BY row_count DESC, orphan_value NULLS FIRST LIMIT 100
"""


def repeated_staged_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 100 most duplicated staged punches across all batches."""
    keys = "user_external_ref, punch_at,,device_id ,direction"
    return find_duplicates(Extract(spark, data_dir), "punch_raw", keys)


REPEATED_STAGED_ROWS_SQL = """
SELECT user_external_ref, punch_at, device_id, direction, count(*) AS dup_count
FROM punch_raw GROUP BY ALL HAVING dup_count > 1
ORDER BY dup_count DESC, 1, 2, 3, 4 LIMIT 100
"""


def shared_emails(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 100 most duplicated user email addresses, grouping nulls as a single value."""
    return find_duplicates(Extract(spark, data_dir), "dim_user", "email")


SHARED_EMAILS_SQL = """
SELECT email, count(*) AS dup_count FROM dim_user GROUP BY ALL HAVING dup_count > 1
ORDER BY dup_count DESC, email NULLS FIRST LIMIT 100
"""


def rule_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rule violations in incoming data and in tables maintained by upstream systems."""
    upstream_rules = [
        rule for rule in get_warehouse_rules() if rule.name in _UPSTREAM_RULE_NAMES
    ]
    return count_violations(
        Extract(spark, data_dir), [*DELIVERY_RULES, *upstream_rules]
    )


RULE_VIOLATIONS_SQL = """
SELECT 'direction_check' AS rule_name, 'punch_raw' AS table_name, count(*) AS rows_checked,
    count(*) FILTER (direction NOT IN ('IN', 'OUT')) AS violations FROM punch_raw
UNION ALL SELECT 'direction_length', 'punch_raw', count(*),
    count(*) FILTER (length(direction) > 3) FROM punch_raw
UNION ALL SELECT 'event_unique', 'punch_raw', count(*),
    count(*) - count(DISTINCT (user_external_ref, punch_at, device_id, direction)) FROM punch_raw
UNION ALL SELECT 'invoice_amount', 'fact_invoice', count(*),
    count(*) FILTER (amount < 0) FROM fact_invoice
UNION ALL SELECT 'invoice_no_unique', 'fact_invoice', count(*),
    count(*) - count(DISTINCT invoice_no) FROM fact_invoice
UNION ALL SELECT 'payment_amount', 'fact_payment', count(*),
    count(*) FILTER (amount <= 0) FROM fact_payment
UNION ALL SELECT 'payment_invoice', 'fact_payment', count(*),
    count(*) FILTER (invoice_id NOT IN (SELECT invoice_id FROM fact_invoice)) FROM fact_payment
UNION ALL SELECT 'user_program', 'dim_user', count(*),
    count(program_id) FILTER (program_id NOT IN (SELECT program_id FROM dim_program)) FROM dim_user
UNION ALL SELECT 'one_current', 'dim_student_scd2', count(*),
    count(*) FILTER (is_current) - count(DISTINCT external_ref) FILTER (is_current)
    FROM dim_student_scd2
UNION ALL SELECT 'payload_not_null', 'student_snapshots', count(*),
    count(*) - count(payload) FROM student_snapshots
"""


def schema_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count violations of all warehouse rules defined for the extract's tables."""
    warehouse = create_scratch_warehouse(spark, data_dir)
    return count_violations(warehouse, get_warehouse_rules(warehouse.table_names()))


def broken_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count null and orphaned foreign keys for each relationship between the extract's tables."""
    return check_referential_integrity(Extract(spark, data_dir), _EXTRACT_RELATIONSHIPS)


BROKEN_LINKS_SQL = "UNION ALL".join(f"""
SELECT '{relationship.child_table}.{relationship.child_column}' AS child,
    '{relationship.parent_table}.{relationship.parent_column}' AS parent,
    count(*) AS child_rows, count(*) - count(v) AS null_rows,
    count(v) FILTER (is_lost) AS orphan_rows, count(DISTINCT v) FILTER (is_lost) AS orphan_values
FROM (
    SELECT v, v NOT IN (SELECT {relationship.parent_column} FROM {relationship.parent_table}) AS is_lost
    FROM (SELECT {relationship.child_column} AS v FROM {relationship.child_table}))
""" for relationship in _EXTRACT_RELATIONSHIPS)


def drifted_students(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find students with mismatches between the user table and the current SCD2 version."""
    return history_drift(
        *read_tables(spark, data_dir, DIM_USER, DIM_PROGRAM, DIM_STUDENT_SCD2)
    )


DRIFTED_STUDENTS_SQL = """
WITH registered AS (
    SELECT external_ref, full_name AS user_name, program_code AS user_program
    FROM dim_user LEFT JOIN dim_program USING (program_id) WHERE role = 'student'),
recorded AS (
    SELECT external_ref, full_name AS history_name, program_code AS history_program
    FROM dim_student_scd2 WHERE is_current)
SELECT external_ref,
    CASE WHEN history_name IS NULL THEN 'no_current_version'
         WHEN user_name IS NULL THEN 'no_student'
         ELSE concat_ws('_and_', if(user_name <> history_name, 'name', NULL),
            if(user_program IS DISTINCT FROM history_program, 'program', NULL)) END AS finding,
    user_name, history_name, user_program, history_program
FROM registered FULL JOIN recorded USING (external_ref) WHERE finding <> ''
"""


def load_with_constraints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate and load five tables and the raw punches, then count rows by source and outcome."""
    extract = Extract(spark, data_dir)
    warehouse = Warehouse(spark, new_scratch_path(spark, "warehouse"))
    rules = [rule for rule in get_warehouse_rules() if not isinstance(rule, MaxLength)]
    loaded = {}
    for table in (DIM_PROGRAM, DIM_USER, FACT_INVOICE, FACT_PAYMENT, FACT_PUNCH):
        validate_and_load(
            warehouse, table, extract.table(table.name), table.name, rules
        )
        loaded[table.name] = warehouse.read(table)

    user_lookup = (
        extract.read(DIM_USER)
        .groupBy("external_ref")
        .agg(F.min("user_id").alias("user_id"))
    )
    staged = resolve_cards(extract.read(PUNCH_RAW), user_lookup)
    is_staged = col("punch_id") > warehouse.last_id(FACT_PUNCH)
    events = staged.select(
        *EVENT_KEY, "batch_id", struct(*PUNCH_RAW.columns).alias(ORIGIN)
    )
    validate_and_load(warehouse, FACT_PUNCH, events, PUNCH_RAW.name, rules)
    loaded[PUNCH_RAW.name] = warehouse.read(FACT_PUNCH).filter(is_staged)

    rejected = warehouse.read(ROW_QUARANTINE).select("batch_id", "reason", "row_id")
    accepted = (
        loaded[name].select(lit(name), lit("loaded"), lit(None)) for name in loaded
    )
    outcomes = reduce(
        DataFrame.union, accepted, rejected.toDF("source_table", "outcome", "row_id")
    )
    return outcomes.groupBy("source_table", "outcome").agg(
        count("*").alias("row_count"), F.min("row_id").alias("first_refused_id")
    )


def _constraint_outcomes_sql(
    source_query: str, id_column: str, violation_cases: str, unique_key: str
) -> str:
    return f"""(
    SELECT *, {id_column} AS id, coalesce(fault, if(
        row_number() OVER (PARTITION BY fault, {unique_key} ORDER BY source, {id_column}) = 1,
        'loaded', 'unique')) AS outcome
    FROM (SELECT *, CASE {violation_cases} END AS fault FROM ({source_query})))"""


def _source_sql(table: str) -> str:
    return f"SELECT *, '{table}' AS source FROM {table}"


def _foreign_key_violation_sql(column: str, parent_table: str) -> str:
    parent_keys_sql = f"SELECT {column} FROM {parent_table} WHERE outcome = 'loaded'"
    return f"WHEN {column} IS NOT NULL AND {column} NOT IN ({parent_keys_sql}) THEN 'foreign_key'"


_ALL_PUNCHES_SQL = f"""{_source_sql("fact_punch")} UNION ALL BY NAME
    SELECT *, stg_id AS punch_id FROM ({_source_sql("punch_raw")})
    LEFT JOIN (SELECT external_ref, min(user_id) AS user_id FROM dim_user GROUP BY 1)
        ON external_ref = user_external_ref"""
_USER_VIOLATION_CASES = _foreign_key_violation_sql("program_id", "programs")
_INVOICE_VIOLATION_CASES = (
    f"WHEN amount < 0 THEN 'check' {_foreign_key_violation_sql('user_id', 'users')}"
)
_PAYMENT_VIOLATION_CASES = f"WHEN amount <= 0 THEN 'check' {_foreign_key_violation_sql('invoice_id', 'invoices')}"
_PUNCH_VIOLATION_CASES = f"""WHEN user_id IS NULL THEN 'not_null'
    WHEN direction NOT IN ('IN', 'OUT') THEN 'check' {_foreign_key_violation_sql("user_id", "users")}"""
_VALIDATION_SPECS = {
    "programs": (
        _source_sql("dim_program"),
        "program_id",
        "WHEN false THEN ''",
        "program_code",
    ),
    "users": (
        _source_sql("dim_user"),
        "user_id",
        _USER_VIOLATION_CASES,
        "external_ref",
    ),
    "invoices": (
        _source_sql("fact_invoice"),
        "invoice_id",
        _INVOICE_VIOLATION_CASES,
        "invoice_no",
    ),
    "payments": (
        _source_sql("fact_payment"),
        "payment_id",
        _PAYMENT_VIOLATION_CASES,
        "payment_id",
    ),
    "punches": (
        _ALL_PUNCHES_SQL,
        "punch_id",
        _PUNCH_VIOLATION_CASES,
        ", ".join(EVENT_KEY),
    ),
}

LOAD_WITH_CONSTRAINTS_SQL = f"""
WITH {", ".join(f"{name} AS {_constraint_outcomes_sql(*spec)}" for name, spec in _VALIDATION_SPECS.items())}
SELECT source AS source_table, outcome, count(*) AS row_count,
    min(id) FILTER (outcome <> 'loaded') AS first_refused_id
FROM ({" UNION ALL ".join(f"SELECT source, outcome, id FROM {name}" for name in _VALIDATION_SPECS)})
GROUP BY ALL
"""
