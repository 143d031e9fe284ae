"""Queries that build the date dimension and apply date, string and numeric functions to tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    char,
    col,
    concat,
    concat_ws,
    date_format,
    date_sub,
    datediff,
    dayofmonth,
    dayofweek,
    left,
    lit,
    make_dt_interval,
    month,
    quarter,
    regexp_extract,
    replace,
    struct,
    to_date,
    year,
)

from rollbook.functions import dates, text
from rollbook.functions.numbers import percent, integer_divide
from rollbook.functions.sql import register_calendar, register_functions
from rollbook.operators.attendance import STANDARD_RULES, is_in_punch
from rollbook.operators.joins import lookup_join
from rollbook.plans.audit import AuditContext
from rollbook.plans.views import store_date_dimension
from rollbook.queries.fragments import (
    CALENDAR_DAYS,
    CALENDAR_WORKING_DAYS,
    hash_sql,
    percent_sql,
)
from rollbook.queries.setting import (
    AS_OF,
    load_business_calendar,
    read,
    read_tables,
    create_scratch_warehouse,
)
from rollbook.schemas import (
    DIM_DATE,
    DIM_STUDENT_SCD2,
    DIM_USER,
    FACT_INVOICE,
    FACT_PAYMENT,
    FACT_PUNCH,
    MONEY,
    PUNCH_FILE_LINES,
    PUNCH_RAW,
    STUDENTS,
    USER_CHANGES,
)


def calendar_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the date dimension with holiday flags and read it back."""
    warehouse = create_scratch_warehouse(spark, data_dir)
    store_date_dimension(warehouse)
    return warehouse.read(DIM_DATE)


CALENDAR_DIMENSION_SQL = f"""
WITH {CALENDAR_DAYS}
SELECT strftime(day, '%Y%m%d')::INT AS date_id, day AS full_date,
    day(day)::SMALLINT AS day_of_month, (dayofweek(day) + 1)::SMALLINT AS day_of_week,
    dayname(day) AS day_name,
    (count(*) FILTER (dayofweek(day) = 0 OR dayofyear(day) = 1)
        OVER (PARTITION BY year(day) ORDER BY day))::SMALLINT AS week_of_year,
    month(day)::SMALLINT AS month_of_year, monthname(day) AS month_name,
    quarter(day)::SMALLINT AS quarter_of_year, year(day)::SMALLINT AS year,
    isodow(day) > 5 AS is_weekend, isodow(day) <= 5 AS is_business_day,
    day IN (SELECT holiday_date FROM holiday) AS is_holiday
FROM days
"""


def invoice_business_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count business days in each invoice's term and since its due date, using Spark SQL."""
    register_calendar(spark, load_business_calendar(spark, data_dir))
    return read(spark, data_dir, FACT_INVOICE).selectExpr(
        "invoice_id",
        "business_days_between(invoice_date, due_date) AS term_days",
        f"business_days_between(due_date, DATE '{AS_OF}') AS overdue_days",
    )


INVOICE_BUSINESS_DAYS_SQL = f"""
WITH {CALENDAR_WORKING_DAYS}
SELECT invoice_id,
    (SELECT count(*) FROM days WHERE day BETWEEN invoice_date AND due_date)::INT AS term_days,
    (SELECT count(*) FROM days WHERE day BETWEEN due_date AND '{AS_OF}')::INT AS overdue_days
FROM fact_invoice
"""


def membership_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each payer's completed membership years as of the invoice date, using Spark SQL."""
    register_functions(spark)
    invoices, users = read_tables(spark, data_dir, FACT_INVOICE, DIM_USER)
    invoice_dates = invoices.select("invoice_id", "invoice_date", "user_id")
    return lookup_join(
        invoice_dates, users.select("user_id", "joined_on"), "user_id"
    ).selectExpr(
        "invoice_id",
        "joined_on",
        "invoice_date",
        "age_in_years(joined_on, invoice_date) AS completed_years",
    )


MEMBERSHIP_YEARS_SQL = """
SELECT invoice_id, joined_on, invoice_date,
    (n - (joined_on + to_years(n) > invoice_date)::INT)::INT AS completed_years
FROM (
    SELECT *, (year(invoice_date) - year(joined_on))::INT AS n
    FROM fact_invoice LEFT JOIN dim_user USING (user_id))
"""


def line_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each card reader file line into tokens with their positions, using Spark SQL."""
    register_functions(spark)
    return spark.sql(
        "SELECT line_id, ordinal, value FROM {lines}, LATERAL split_csv(line_text, ',')",
        lines=read(spark, data_dir, PUNCH_FILE_LINES),
    )


LINE_TOKENS_SQL = """
SELECT line_id, generate_subscripts(tokens, 1)::INT AS ordinal, unnest(tokens) AS value
FROM (
    SELECT *, [trim(p, ' ') FOR p IN string_split(line_text, ',') IF trim(p, ' ') <> ''] AS tokens
    FROM punch_file_lines)
"""


def name_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each user's name into words with their 1-based positions."""
    return read(spark, data_dir, DIM_USER).select(
        "user_id", text.split_csv("full_name", " ")
    )


NAME_WORDS_SQL = """
SELECT user_id, generate_subscripts(words, 1)::INT AS ordinal, unnest(words) AS value
FROM (SELECT *, [w FOR w IN string_split(full_name, ' ') IF w <> ''] AS words FROM dim_user)
"""


def invoice_term_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each invoice into one row per day of its payment term, using Spark SQL."""
    register_functions(spark)
    return spark.sql(
        "SELECT invoice_id, full_date FROM {invoices}, LATERAL date_range(invoice_date, due_date)",
        invoices=read(spark, data_dir, FACT_INVOICE),
    )


INVOICE_TERM_DAYS_SQL = """
SELECT invoice_id,
    invoice_date + unnest(range(greatest(due_date - invoice_date, 0) + 1))::INT AS full_date
FROM fact_invoice
"""


def days_until_recorded(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each payment into one row per day from ``paid_at`` through ``created_at``."""
    exploded_dates = dates.date_range(to_date("paid_at"), to_date("created_at"))
    return read(spark, data_dir, FACT_PAYMENT).select(
        "payment_id", exploded_dates.alias("full_date")
    )


DAYS_UNTIL_RECORDED_SQL = """
WITH RECURSIVE steps AS (
    SELECT payment_id, paid_at::DATE AS full_date, created_at::DATE AS recorded FROM fact_payment
    UNION ALL SELECT payment_id, full_date + 1, recorded FROM steps WHERE full_date < recorded)
SELECT payment_id, full_date FROM steps
"""


def normalized_directions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw and normalized direction of each staged punch."""
    normalized = text.normalize_code("direction").alias("normalized")
    return read(spark, data_dir, PUNCH_RAW).select("stg_id", "direction", normalized)


NORMALIZED_DIRECTIONS_SQL = """
SELECT stg_id, direction, upper(replace(trim(direction, ' '), 'ß', 'SS')) AS normalized
FROM punch_raw
"""


def contact_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Concatenate contact details three ways: nulls propagated, treated as empty, or skipped."""
    separator = lit(" / ")
    return read(spark, data_dir, DIM_USER).select(
        "user_id",
        concat("email", separator, "phone").alias("if_complete"),
        concat_ws("", "email", separator, "phone").alias("with_blanks"),
        concat_ws(" / ", "email", "phone").alias("known_parts"),
    )


CONTACT_LINES_SQL = """
SELECT user_id, email || ' / ' || phone AS if_complete, concat(email, ' / ', phone) AS with_blanks,
    concat_ws(' / ', email, phone) AS known_parts
FROM dim_user
"""


def locker_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a truncated name and a zero-padded five-digit locker number for each user."""
    return read(spark, data_dir, DIM_USER).select(
        "user_id",
        left("full_name", lit(12)).alias("short_name"),
        text.last_digits("user_id", 5).alias("locker_no"),
    )


LOCKER_LABELS_SQL = """
SELECT user_id, left(full_name, 12) AS short_name, right('00000' || user_id, 5) AS locker_no
FROM dim_user
"""


def quoted_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each name as an underscore-separated file stem and as a bracket-quoted line."""
    return read(spark, data_dir, DIM_USER).select(
        "user_id",
        replace("full_name", lit(" "), lit("_")).alias("file_stem"),
        concat(text.bracket_quote("full_name"), char(lit(10))).alias("quoted_line"),
    )


QUOTED_NAMES_SQL = """
SELECT user_id, replace(full_name, ' ', '_') AS file_stem,
    '[' || replace(full_name, ']', ']]') || ']' || chr(10) AS quoted_line
FROM dim_user
"""


def version_hashes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hash the tracked columns of each SCD2 student version."""
    hash_col = text.to_hex(text.row_hash(*STUDENTS.tracked))
    return read(spark, data_dir, DIM_STUDENT_SCD2).select(
        "student_sk", hash_col.alias("row_hash")
    )


VERSION_HASHES_SQL = f"""
SELECT student_sk, {hash_sql("concat(full_name, '|', program_code, '|', section)")} AS row_hash
FROM dim_student_scd2
"""


def invoice_deadlines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each invoice's reminder date, edit deadline and retention end date."""
    return read(spark, data_dir, FACT_INVOICE).select(
        "invoice_id",
        date_sub("due_date", 1).alias("remind_on"),
        (col("created_at") + make_dt_interval(mins=lit(90))).alias("editable_until"),
        add_months("invoice_date", 7 * 12).alias("keep_until"),
    )


INVOICE_DEADLINES_SQL = """
SELECT invoice_id, due_date - 1 AS remind_on, created_at + INTERVAL 90 MINUTE AS editable_until,
    (invoice_date + INTERVAL 7 YEAR)::DATE AS keep_until
FROM fact_invoice
"""


def upload_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the minute, day and year boundaries between each staged punch and its upload."""
    return read(spark, data_dir, PUNCH_RAW).select(
        "stg_id",
        dates.minutes_between("punch_at", "loaded_at").alias("minute_count"),
        datediff("loaded_at", "punch_at").alias("day_count"),
        (year("loaded_at") - year("punch_at")).alias("year_count"),
    )


UPLOAD_DELAYS_SQL = """
SELECT stg_id, date_diff('minute', punch_at, loaded_at)::INT AS minute_count,
    date_diff('day', punch_at, loaded_at)::INT AS day_count,
    date_diff('year', punch_at, loaded_at)::INT AS year_count
FROM punch_raw
"""


def invoice_date_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract date parts from each invoice date, with weeks starting on Sunday."""
    invoice_date = col("invoice_date")
    return read(spark, data_dir, FACT_INVOICE).select(
        "invoice_id",
        year(invoice_date).alias("year"),
        quarter(invoice_date).alias("quarter_of_year"),
        month(invoice_date).alias("month_of_year"),
        dates.week_of_year(invoice_date).alias("week_of_year"),
        dayofmonth(invoice_date).alias("day_of_month"),
        dayofweek(invoice_date).alias("day_of_week"),
    )


INVOICE_DATE_PARTS_SQL = """
SELECT invoice_id, year(d)::INT AS year, quarter(d)::INT AS quarter_of_year,
    month(d)::INT AS month_of_year,
    strftime(d, '%U')::INT + (dayofweek(date_trunc('year', d)) > 0)::INT AS week_of_year,
    day(d)::INT AS day_of_month, (dayofweek(d) + 1)::INT AS day_of_week
FROM (SELECT invoice_id, invoice_date AS d FROM fact_invoice)
"""


def payment_date_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each payment's weekday name, month name and formatted timestamp."""
    return read(spark, data_dir, FACT_PAYMENT).select(
        "payment_id",
        date_format(to_date("paid_at"), "EEEE").alias("day_name"),
        date_format(to_date("paid_at"), "MMMM").alias("month_name"),
        dates.format_timestamp("paid_at").alias("paid_at_text"),
    )


PAYMENT_DATE_NAMES_SQL = """
SELECT payment_id, dayname(paid_at) AS day_name, monthname(paid_at) AS month_name,
    strftime(paid_at, '%Y-%m-%d %H:%M:%S') AS paid_at_text
FROM fact_payment
"""


def arrival_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each IN punch's seconds since midnight and whether it is past the late cutoff."""
    arrivals = read(spark, data_dir, FACT_PUNCH).filter(is_in_punch())
    return arrivals.select(
        "punch_id",
        dates.seconds_of_day("punch_at").alias("second_of_day"),
        STANDARD_RULES.is_late(col("punch_at")).alias("is_late"),
    )


ARRIVAL_TIMES_SQL = """
SELECT punch_id, epoch(punch_at::TIME)::BIGINT AS second_of_day,
    punch_at::TIME > TIME '10:30:00' AS is_late
FROM fact_punch WHERE direction = 'IN'
"""


def stamped_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add audit columns (job timestamp, user, host and application) to the change feed."""
    change_feed = read(spark, data_dir, USER_CHANGES).select(
        "change_id", "user_id", "op"
    )
    return AuditContext.current(spark).stamp(change_feed)


def instalment_plans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each invoice into three equal instalments and a remainder, in cents.

    Also return the balance plus a late fee of 1.5% of the invoice amount.
    """
    amount_cents = (F.abs("amount") * 100).cast("bigint")
    late_fee = F.round(col("amount") * 15 / 1000, 2)
    return read(spark, data_dir, FACT_INVOICE).select(
        "invoice_id",
        integer_divide(amount_cents, 3).alias("instalment_cents"),
        (amount_cents % 3).alias("leftover_cents"),
        (col("balance") + late_fee).cast(MONEY).alias("balance_with_fee"),
    )


INSTALMENT_PLANS_SQL = """
SELECT invoice_id, (abs(amount) * 100)::BIGINT // 3 AS instalment_cents,
    (abs(amount) * 100)::BIGINT % 3 AS leftover_cents,
    (balance + round(amount * 0.015, 2))::DECIMAL(18,2) AS balance_with_fee
FROM fact_invoice
"""


def invoice_paid_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the percentage collected for each invoice, or 0 if its amount is 0."""
    collected_pct = percent(col("amount") - col("balance"), "amount", digits=18)
    return read(spark, data_dir, FACT_INVOICE).select(
        "invoice_id", collected_pct.alias("collected_pct")
    )


INVOICE_PAID_SHARES_SQL = f"""
SELECT invoice_id, {percent_sql("amount - balance", "amount", digits=18)} AS collected_pct
FROM fact_invoice
"""


def filled_contacts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill nulls in optional user columns with default values."""
    defaults = {"email": "", "phone": "unknown", "program_id": 0}
    return read(spark, data_dir, DIM_USER).select("user_id", *defaults).fillna(defaults)


FILLED_CONTACTS_SQL = """
SELECT user_id, coalesce(email, '') AS email, coalesce(phone, 'unknown') AS phone,
    coalesce(program_id, 0) AS program_id
FROM dim_user
"""


def converted_invoices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast invoice columns between numeric, string, date and timestamp types."""
    serial_no = regexp_extract("invoice_no", r"([0-9]*)\z", 1)
    return read(spark, data_dir, FACT_INVOICE).select(
        col("invoice_id").cast("string").alias("id_text"),
        col("amount").cast("string").alias("amount_text"),
        serial_no.try_cast("bigint").alias("serial_no"),
        col("invoice_date").cast("timestamp_ntz").alias("issued_at"),
        col("updated_at").cast("date").alias("updated_on"),
    )


CONVERTED_INVOICES_SQL = """
SELECT invoice_id::VARCHAR AS id_text, amount::VARCHAR AS amount_text,
    try_cast(regexp_extract(invoice_no, '[0-9]*$') AS BIGINT) AS serial_no,
    invoice_date::TIMESTAMP AS issued_at, updated_at::DATE AS updated_on
FROM fact_invoice
"""


def user_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serialize each user row to a JSON object, omitting null fields."""
    users = read(spark, data_dir, DIM_USER)
    return users.select(
        "user_id", text.struct_to_json(struct(*users.columns)).alias("row_json")
    )


USER_DOCUMENTS_SQL = """
SELECT user_id, json_merge_patch('{}', to_json(u))::VARCHAR AS row_json
FROM (
    SELECT * REPLACE (
        strftime(created_at, '%Y-%m-%dT%H:%M:%S') AS created_at,
        strftime(updated_at, '%Y-%m-%dT%H:%M:%S') AS updated_at)
    FROM dim_user) u
"""
