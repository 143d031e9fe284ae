"""SQL expressions and CTEs shared across queries."""

from __future__ import annotations


def percent_sql(numerator: str, denominator: str, digits: int = 9) -> str:
    """Build SQL for a two-decimal percentage, rounding half away from zero with integer math."""
    numerator, denominator = (
        f"CAST(({expr}) * 100 AS HUGEINT)" for expr in (numerator, denominator)
    )
    basis_points = f"(20000 * abs({numerator}) + abs({denominator})) // nullif(2 * abs({denominator}), 0)"
    signed_basis_points = (
        f"CAST(sign({numerator}) * sign({denominator}) * ({basis_points}) AS BIGINT)"
    )
    return f"CAST(CASE WHEN {denominator} = 0 THEN 0 ELSE {signed_basis_points} * 0.01 END AS DECIMAL({digits},2))"


def hash_sql(expr: str) -> str:
    """Build SQL that encodes a string as UTF-16LE per code point and returns its hex SHA-256."""
    code_points = f"[unicode(c) FOR c IN string_split({expr}, '')]"
    surrogate_pair = "[55232 + p // 1024, 56320 + p % 1024]"
    code_units = f"flatten([CASE WHEN p < 65536 THEN [p] ELSE {surrogate_pair} END FOR p IN {code_points}])"
    hex_units = f"[printf('%02x%02x', u % 256, u // 256) FOR u IN {code_units}]"
    return f"sha256(unhex(array_to_string({hex_units}, '')))"


def days_sql(start_date: str, end_date: str, working_only: bool = False) -> str:
    """Build the ``days`` CTE, a date spine with a single ``day`` column."""
    is_working_day = (
        "isodow(d) < 6 AND d::DATE NOT IN (SELECT holiday_date FROM holiday)"
    )
    return f"""days AS (
    SELECT d::DATE AS day
    FROM generate_series(DATE '{start_date}', DATE '{end_date}', INTERVAL 1 DAY) AS t(d)
    WHERE {is_working_day if working_only else "true"})"""


def aging_bucket_sql(days_past_due: str) -> str:
    """Build a CASE expression that maps days past due to an aging bucket."""
    return f"""CASE WHEN {days_past_due} <= 30 THEN '0-30' WHEN {days_past_due} <= 60 THEN '31-60'
        WHEN {days_past_due} <= 90 THEN '61-90' ELSE '90+' END"""


def attendance_sql(cte_name: str, punch_table: str, fill_absent: bool = True) -> str:
    """Build a daily attendance CTE with one row per user and date with punches.

    With ``fill_absent``, restrict it to the dates in ``days`` and add rows for active users
    with no punches on those dates.
    """
    punched_keys = f"SELECT DISTINCT user_id, punch_at::DATE AS day FROM {punch_table}"
    filled_keys = f"""SELECT * FROM ({punched_keys}) WHERE day IN (SELECT day FROM days)
            UNION SELECT user_id, day FROM dim_user, days WHERE is_active"""
    return f"""{cte_name} AS (
    SELECT *, date_diff('minute', first_in, last_out)::INT AS duration_minutes,
        CASE WHEN first_in IS NULL THEN 'absent'
             WHEN coalesce(duration_minutes, 0) < 240 THEN 'half-day'
             WHEN first_in::TIME > TIME '10:30:00' THEN 'late'
             ELSE 'present' END AS status
    FROM (
        SELECT k.user_id, k.day AS attendance_date,
            min(punch_at) FILTER (direction = 'IN') AS first_in,
            max(punch_at) FILTER (direction = 'OUT') AS last_out
        FROM ({filled_keys if fill_absent else punched_keys}) k
        LEFT JOIN {punch_table} p ON p.user_id = k.user_id AND p.punch_at::DATE = k.day
        GROUP BY ALL))"""


PUNCH_HASH = hash_sql("concat_ws('|', user_id, punch_at, device_id, direction)")

MONTH_DAYS = days_sql("2026-04-01", "2026-04-30")
MONTH_WORKING_DAYS = days_sql("2026-04-01", "2026-04-30", working_only=True)
CALENDAR_DAYS = days_sql("2024-01-01", "2028-12-31")
CALENDAR_WORKING_DAYS = days_sql("2024-01-01", "2028-12-31", working_only=True)

CLOSED_ATTENDANCE = attendance_sql("closed", "fact_punch")
PUNCHED_ATTENDANCE = attendance_sql("punched", "fact_punch", fill_absent=False)

EXPECTED_ATTENDANCE = f"""{MONTH_WORKING_DAYS},
expected AS (
    SELECT u.user_id, external_ref, role, program_code, program_type, day,
        NOT EXISTS (
            SELECT 1 FROM fact_punch p
            WHERE p.user_id = u.user_id AND p.punch_at::DATE = day AND direction = 'IN'
        ) AS is_absent
    FROM dim_user u LEFT JOIN dim_program USING (program_id), days
    WHERE u.is_active)"""

VALID_EVENTS = """valid AS (
    SELECT user_id, punch_at, device_id, upper(trim(direction, ' ')) AS direction, batch_id
    FROM punch_raw JOIN dim_user ON external_ref = user_external_ref
    WHERE upper(trim(direction, ' ')) IN ('IN', 'OUT'))"""

COMPLETED = """completed AS (
    SELECT batch_id FROM import_log
    WHERE operation = 'IMPORT_ATTENDANCE' AND status = 'COMPLETED')"""

NEW_EVENTS = f"""{VALID_EVENTS}, {COMPLETED},
new_events AS (
    SELECT user_id, punch_at, device_id, direction, min(batch_id) AS batch_id
    FROM valid ANTI JOIN fact_punch USING (user_id, punch_at, device_id, direction)
    WHERE batch_id NOT IN (FROM completed)
    GROUP BY ALL)"""

LATEST_CHANGES = """latest AS (
    SELECT *, min(changed_at) OVER (PARTITION BY user_id) AS first_at FROM user_changes
    QUALIFY row_number() OVER (
        PARTITION BY user_id ORDER BY changed_at DESC, change_id DESC) = 1)"""
