"""Queries for SCD Type 2 student history maintenance and reporting."""

from __future__ import annotations

import math
from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from rollbook.functions.calendar import FIRST_DAY, LAST_DAY
from rollbook.functions.text import to_hex
from rollbook.operators import scd2, timelines
from rollbook.operators.attendance import with_missed_days
from rollbook.plans import history
from rollbook.queries.fragments import (
    CALENDAR_DAYS,
    EXPECTED_ATTENDANCE,
    hash_sql,
    percent_sql,
)
from rollbook.queries.setting import (
    AS_OF,
    read,
    read_tables,
    create_scratch_warehouse,
    working_days,
)
from rollbook.reports import students
from rollbook.schemas import (
    DIM_PROGRAM,
    DIM_STUDENT_SCD2,
    DIM_USER,
    FACT_INVOICE,
    FACT_PUNCH,
    STUDENT_RECORD,
    STUDENT_SNAPSHOTS,
    STUDENTS,
)
from rollbook.sources.scratch import materialize
from rollbook.sources.snapshots import parse_snapshots, filter_valid_records

VERSION_COLUMNS = (*STUDENT_RECORD, "effective_to", "is_current", "version_no")


def format_versions(versions: DataFrame, *columns: str) -> DataFrame:
    """Select the given columns, converting `row_hash` and `effective_to` to strings.

    The open-ended sentinel date is out of range for many clients.
    """
    string_columns = {
        "effective_to": col("effective_to").cast("string"),
        "row_hash": to_hex("row_hash"),
    }
    return versions.select(
        *[
            string_columns[name].alias(name) if name in string_columns else name
            for name in columns
        ]
    )


def _json_field_sql(name: str) -> str:
    return f"if(json_type(e -> '{name}') IN ('OBJECT', 'ARRAY'), NULL, e ->> '{name}')"


_HASH_INPUT_SQL = "concat(full_name, '|', program_code, '|', section)"

_RECORDS_CTE = f"""payloads AS (
    SELECT payload_id, batch_no, try_cast(payload AS JSON) AS doc,
        coalesce(json_type(doc) = 'ARRAY' AND list_has_all(['OBJECT'], json_type(doc, '$[*]')),
            false) AS is_sound
    FROM student_snapshots),
elements AS (
    SELECT payload_id, batch_no, unnest(doc -> '$[*]') AS e,
        generate_subscripts(doc -> '$[*]', 1)::INT AS position
    FROM payloads WHERE is_sound),
fields AS (
    SELECT payload_id, position, batch_no,
        {_json_field_sql("external_ref")} AS external_ref, {_json_field_sql("full_name")} AS full_name,
        {_json_field_sql("program_code")} AS program_code, {_json_field_sql("section")} AS section,
        try_cast(regexp_extract(e ->> 'effective_from', '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}$')
            AS DATE) AS effective_from
    FROM elements),
records AS (
    SELECT * FROM fields WHERE external_ref IS NOT NULL AND full_name IS NOT NULL
        AND program_code IS NOT NULL AND effective_from IS NOT NULL)"""


def parsed_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse registry snapshots into typed records and quarantine those that cannot be merged."""
    warehouse = create_scratch_warehouse(spark, data_dir)
    parsed = history.validate_snapshots(warehouse, warehouse.read(STUDENT_SNAPSHOTS))
    return parsed.drop("source_text")


PARSED_SNAPSHOTS_SQL = f"""
WITH {_RECORDS_CTE}
SELECT payload_id, position, batch_no, outcome,
    external_ref, full_name, program_code, section, effective_from
FROM (
    SELECT *, 'valid' AS outcome FROM records
    UNION ALL BY NAME
    SELECT *, 'invalid' AS outcome FROM fields ANTI JOIN records USING (payload_id, position)
    UNION ALL BY NAME
    SELECT payload_id, 0 AS position, batch_no, 'bad_payload' AS outcome
    FROM payloads WHERE NOT is_sound)
"""


def snapshot_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the valid records from all snapshot payloads as typed rows."""
    return filter_valid_records(
        parse_snapshots(read(spark, data_dir, STUDENT_SNAPSHOTS))
    )


SNAPSHOT_RECORDS_SQL = f"WITH {_RECORDS_CTE} SELECT * FROM records"


def merged_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge all snapshot batches and return every stored version."""
    warehouse = create_scratch_warehouse(spark, data_dir)
    history.merge_snapshots(warehouse, warehouse.read(STUDENT_SNAPSHOTS))
    return format_versions(
        warehouse.read(DIM_STUDENT_SCD2), "student_sk", *VERSION_COLUMNS
    )


def merged_history_with_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge all snapshot batches without timeline repair.

    Versions that cover a late-arriving record's date keep their end dates, leaving overlaps.
    """
    warehouse = create_scratch_warehouse(spark, data_dir)
    history.merge_snapshots(
        warehouse, warehouse.read(STUDENT_SNAPSHOTS), repair_timeline=False
    )
    return format_versions(warehouse.read(DIM_STUDENT_SCD2), *VERSION_COLUMNS)


def merge_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview each snapshot record's merge action independently against the stored history."""
    record_columns = ["payload_id", "position", "external_ref", "effective_from"]
    result_columns = ["action", "version_no", "effective_to", "row_hash"]
    records = materialize(snapshot_records(spark, data_dir))
    classified = scd2.preview_merge(
        read(spark, data_dir, DIM_STUDENT_SCD2), records, STUDENTS
    )
    return format_versions(classified, *record_columns, *result_columns)


_CLASSIFIED_RECORDS_CTE = f"""{_RECORDS_CTE},
compared AS (
    SELECT r.*, max(h.version_no) AS top_version,
        max(h.version_no) FILTER (is_current AND h.effective_from <= r.effective_from
            AND h.content <> r.content) AS changed_version,
        min(h.effective_from) FILTER (h.effective_from >= r.effective_from) AS next_start
    FROM (SELECT *, {_HASH_INPUT_SQL} AS content FROM records) r
    LEFT JOIN (SELECT *, {_HASH_INPUT_SQL} AS content FROM dim_student_scd2) h USING (external_ref)
    GROUP BY ALL),
judged AS (
    SELECT *,
        CASE WHEN top_version IS NULL THEN 'new' WHEN changed_version IS NOT NULL THEN 'change'
             WHEN next_start > effective_from THEN 'late' ELSE 'none' END AS action,
        CASE action WHEN 'new' THEN 1 WHEN 'change' THEN changed_version + 1
             WHEN 'late' THEN top_version + 1 END AS version_no,
        CASE action WHEN 'none' THEN NULL WHEN 'late' THEN (next_start - 1)::VARCHAR
             ELSE '9999-12-31' END AS effective_to
    FROM compared)"""

MERGE_PREVIEW_SQL = f"""
WITH {_CLASSIFIED_RECORDS_CTE}
SELECT payload_id, position, external_ref, effective_from, action, version_no, effective_to,
    {hash_sql("content")} AS row_hash
FROM judged
"""


def _union_merge_versions(
    spark: SparkSession,
    data_dir: str,
    select_versions: Callable[[scd2.MergeResult], DataFrame],
) -> DataFrame:
    """Union the versions selected from each batch's merge result, including the batch number."""
    records = materialize(snapshot_records(spark, data_dir))
    merge_results = history.iter_merge_results(
        read(spark, data_dir, DIM_STUDENT_SCD2), records
    )
    return format_versions(
        reduce(DataFrame.union, map(select_versions, merge_results)),
        "batch_no",
        *VERSION_COLUMNS,
    )


def first_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the single initial version that the merge inserts for each new student."""
    return _union_merge_versions(spark, data_dir, lambda result: result.added(scd2.NEW))


def changed_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return two rows per merged change: the expired version and its successor."""
    return _union_merge_versions(
        spark, data_dir, lambda result: result.expired.union(result.added(scd2.CHANGE))
    )


def late_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the historical versions that the merge inserts for late-arriving records."""
    return _union_merge_versions(
        spark, data_dir, lambda result: result.added(scd2.LATE)
    )


def initial_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the initial load from the full snapshot archive and return the stored history."""
    warehouse = create_scratch_warehouse(spark, data_dir)
    history.load_initial_history(warehouse, warehouse.read(STUDENT_SNAPSHOTS))
    validity_columns = ["effective_from", "effective_to", "is_current"]
    columns = [
        "external_ref",
        "version_no",
        *STUDENTS.tracked,
        *validity_columns,
        "row_hash",
    ]
    return format_versions(warehouse.read(DIM_STUDENT_SCD2), *columns)


INITIAL_HISTORY_SQL = f"""
WITH {_RECORDS_CTE},
per_date AS (
    SELECT *, {_HASH_INPUT_SQL} AS content FROM records
    QUALIFY row_number() OVER (PARTITION BY external_ref, effective_from
        ORDER BY batch_no DESC, payload_id DESC, position DESC) = 1),
changes AS (
    SELECT * FROM per_date
    QUALIFY content IS DISTINCT FROM
        lag(content) OVER (PARTITION BY external_ref ORDER BY effective_from))
SELECT external_ref, (row_number() OVER w)::INT AS version_no, full_name, program_code, section,
    effective_from,
    coalesce((lead(effective_from) OVER w - 1)::VARCHAR, '9999-12-31') AS effective_to,
    lead(effective_from) OVER w IS NULL AS is_current, {hash_sql("content")} AS row_hash
FROM changes WINDOW w AS (PARTITION BY external_ref ORDER BY effective_from)
"""


def timeline_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find students whose stored history has overlaps, gaps or other timeline violations."""
    return timelines.check_timelines(read(spark, data_dir, DIM_STUDENT_SCD2), STUDENTS)


TIMELINE_VIOLATIONS_SQL = """
WITH reached AS (
    SELECT *, effective_to < effective_from AS is_empty, effective_from - max(effective_to) OVER (
        PARTITION BY external_ref, is_empty ORDER BY effective_from, student_sk
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS step
    FROM dim_student_scd2)
SELECT external_ref, count(*) AS versions, count(*) FILTER (is_empty) AS empty_versions,
    count(*) FILTER (is_current) AS current_rows,
    count(*) - count(DISTINCT version_no) AS reused_numbers,
    count(*) FILTER (NOT is_empty AND step <= 0) AS overlap_count,
    count(*) FILTER (NOT is_empty AND step > 1) AS gap_count
FROM reached GROUP BY external_ref
HAVING current_rows <> 1 OR empty_versions + reused_numbers + overlap_count + gap_count > 0
"""


def repaired_timelines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rewrite the history with contiguous timelines and flag versions whose end date changed."""
    repaired = history.repair_history(create_scratch_warehouse(spark, data_dir))
    scd2_columns = ["effective_from", "effective_to", "version_no", "is_current"]
    return format_versions(
        repaired, "student_sk", "external_ref", "timeline_no", *scd2_columns, "repaired"
    )


REPAIRED_TIMELINES_SQL = """
WITH ordered AS (
    SELECT *, (row_number() OVER w)::INT AS timeline_no,
        coalesce(lead(effective_from) OVER w - 1, effective_to) AS new_end
    FROM dim_student_scd2
    WINDOW w AS (PARTITION BY external_ref ORDER BY effective_from, version_no, student_sk))
SELECT student_sk, external_ref, timeline_no, effective_from, new_end::VARCHAR AS effective_to,
    version_no, is_current, new_end <> ordered.effective_to AS repaired
FROM ordered
"""


def invoices_point_in_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each invoice to the student version in effect on the invoice date."""
    tables = read_tables(spark, data_dir, FACT_INVOICE, DIM_USER, DIM_STUDENT_SCD2)
    return students.invoices_by_version(*tables)


INVOICES_POINT_IN_TIME_SQL = """
SELECT invoice_id, invoice_date, amount, u.external_ref, student_sk, program_code, section
FROM fact_invoice LEFT JOIN dim_user u USING (user_id)
LEFT JOIN dim_student_scd2 h
    ON h.external_ref = u.external_ref AND invoice_date BETWEEN effective_from AND effective_to
QUALIFY row_number() OVER (
    PARTITION BY invoice_id ORDER BY effective_from DESC, student_sk DESC) = 1
"""


def absenteeism_by_historic_section(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the month's absenteeism by students' program and section as of each day."""
    days = working_days(spark, data_dir)
    users, punches, versions = read_tables(
        spark, data_dir, DIM_USER, FACT_PUNCH, DIM_STUDENT_SCD2
    )
    return students.absenteeism_by_section(
        with_missed_days(users, punches, days), versions, days
    )


ABSENTEEISM_BY_HISTORIC_SECTION_SQL = f"""
WITH {EXPECTED_ATTENDANCE},
placed AS (
    SELECT user_id, is_absent, h.program_code, coalesce(section, '') AS section
    FROM expected JOIN dim_student_scd2 h USING (external_ref)
    WHERE day BETWEEN effective_from AND effective_to
    QUALIFY row_number() OVER (
        PARTITION BY user_id, day ORDER BY effective_from DESC, student_sk DESC) = 1)
SELECT program_code, section, count(DISTINCT user_id) AS students, count(*) AS expected_days,
    count(*) FILTER (is_absent) AS absences,
    {percent_sql("absences", "expected_days")} AS absenteeism_pct
FROM placed GROUP BY program_code, section
"""


def daily_enrollment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count enrolled students per program for each calendar day."""
    return students.daily_enrollment(
        read(spark, data_dir, DIM_STUDENT_SCD2), FIRST_DAY, LAST_DAY
    )


DAILY_ENROLLMENT_SQL = f"""
WITH {CALENDAR_DAYS},
enrolled AS (
    SELECT day, arg_max(program_code, (effective_from, student_sk)) AS program_code
    FROM days JOIN dim_student_scd2 ON day BETWEEN effective_from AND effective_to
    GROUP BY day, external_ref)
SELECT day AS full_date, program_code, count(*) AS students FROM enrolled GROUP BY ALL
"""


def program_transfers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count transfers between programs per year."""
    return students.program_transfers(read(spark, data_dir, DIM_STUDENT_SCD2))


PROGRAM_TRANSFERS_SQL = """
WITH moves AS (
    SELECT *, lag(program_code) OVER (
        PARTITION BY external_ref ORDER BY effective_from, student_sk) AS from_program
    FROM dim_student_scd2 WHERE effective_to >= effective_from)
SELECT year(effective_from)::INT AS transfer_year, from_program, program_code AS to_program,
    count(*) AS transfers, count(DISTINCT external_ref) AS students
FROM moves WHERE from_program <> program_code GROUP BY ALL
"""


def students_at_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find students with overdue fees who missed at least 25% of the month's working days."""
    days = working_days(spark, data_dir)
    absentees = with_missed_days(
        *read_tables(spark, data_dir, DIM_USER, FACT_PUNCH), days
    )
    programs, invoices = read_tables(spark, data_dir, DIM_PROGRAM, FACT_INVOICE)
    return students.students_at_risk(
        absentees, programs, invoices, math.ceil(len(days) / 4), AS_OF
    )


STUDENTS_AT_RISK_SQL = f"""
WITH {EXPECTED_ATTENDANCE},
often_absent AS (
    SELECT user_id, program_code, count(*) FILTER (is_absent) AS absences
    FROM expected WHERE role = 'student' GROUP BY ALL HAVING absences * 4 >= count(*)),
owing AS (
    SELECT user_id, sum(balance) AS overdue FROM fact_invoice
    WHERE balance > 0 AND due_date < '{AS_OF}' GROUP BY user_id)
SELECT *, row_number() OVER (
    PARTITION BY program_code ORDER BY absences DESC, overdue DESC, user_id) AS program_rank
FROM often_absent JOIN owing USING (user_id)
"""
