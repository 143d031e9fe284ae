"""Spark SQL versions of the date and text functions.

These are SQL UDFs, which Spark inlines into the calling query, so they perform the same as the
column expressions with the same names. Call the table-valued functions with ``LATERAL``::

    SELECT i.invoice_id, d.full_date
    FROM fact_invoice i, LATERAL date_range(i.invoice_date, i.due_date) d
"""

from __future__ import annotations

from pyspark.sql import SparkSession

from rollbook.functions.calendar import BusinessCalendar

_AGE_IN_YEARS = """
CREATE OR REPLACE TEMPORARY FUNCTION age_in_years(birth DATE, as_of DATE)
RETURNS INT
COMMENT 'Completed years; negative before birth'
RETURN year(as_of) - year(birth) - int(add_months(birth, (year(as_of) - year(birth)) * 12) > as_of)
"""

_DATE_RANGE = """
CREATE OR REPLACE TEMPORARY FUNCTION date_range(from_date DATE, to_date DATE)
RETURNS TABLE (full_date DATE)
COMMENT 'One row per day, both ends included; the start always gives a row'
RETURN SELECT explode_outer(sequence(from_date, greatest(from_date, to_date)))
"""

_SPLIT_CSV = r"""
CREATE OR REPLACE TEMPORARY FUNCTION split_csv(text STRING, delimiter STRING)
RETURNS TABLE (ordinal INT, value STRING)
COMMENT 'The trimmed, non-empty pieces of a text, numbered from 1'
RETURN SELECT inline(transform(
    filter(split(text, concat(r'\Q', delimiter, r'\E')), piece -> trim(piece) <> ''),
    (piece, place) -> named_struct('ordinal', place + 1, 'value', trim(piece))))
"""

_BUSINESS_DAYS_BETWEEN = """
CREATE OR REPLACE TEMPORARY FUNCTION business_days_between(from_date DATE, to_date DATE)
RETURNS INT
COMMENT 'Working days between two dates, both included; 0 if reversed or null'
RETURN if(
    from_date <= to_date,
    get({counts}, least(greatest(datediff(to_date, DATE '{first_day}') + 1, 0), {days}))
        - get({counts}, least(greatest(datediff(from_date, DATE '{first_day}'), 0), {days})),
    0)
"""


def register_functions(spark: SparkSession) -> None:
    """Register ``age_in_years``, ``date_range`` and ``split_csv`` as temporary SQL functions."""
    for definition in (_AGE_IN_YEARS, _DATE_RANGE, _SPLIT_CSV):
        spark.sql(definition)


def register_calendar(spark: SparkSession, calendar: BusinessCalendar) -> None:
    """Register the ``business_days_between`` SQL function. Call again when holidays change."""
    counts = calendar.running_counts()
    spark.sql(
        _BUSINESS_DAYS_BETWEEN.format(
            counts=f"from_json('{counts}', 'array<int>')",
            first_day=calendar.first_day,
            days=len(counts) - 1,
        )
    )
