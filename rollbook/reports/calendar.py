"""The date dimension."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    date_add,
    date_format,
    dayofmonth,
    dayofweek,
    lit,
    month,
    quarter,
    year,
)

from rollbook.functions.calendar import FIRST_DAY, LAST_DAY
from rollbook.functions.dates import is_weekend, week_of_year
from rollbook.schemas import DIM_DATE


def calendar_days(
    spark: SparkSession, first_day: date = FIRST_DAY, last_day: date = LAST_DAY
) -> DataFrame:
    """Generate one row per day with its date attributes. Weeks start on Sunday (day 1).

    ``is_business_day`` only excludes weekends; holidays are flagged by ``date_dimension``.
    """
    day = col("full_date")
    columns = {
        "date_id": date_format(day, "yyyyMMdd"),
        "full_date": day,
        "day_of_month": dayofmonth(day),
        "day_of_week": dayofweek(day),
        "day_name": date_format(day, "EEEE"),
        "week_of_year": week_of_year(day),
        "month_of_year": month(day),
        "month_name": date_format(day, "MMMM"),
        "quarter_of_year": quarter(day),
        "year": year(day),
        "is_weekend": is_weekend(day),
        "is_business_day": ~is_weekend(day),
    }
    return (
        spark.range((last_day - first_day).days + 1, numPartitions=1)
        .select(date_add(lit(first_day), col("id").cast("int")).alias("full_date"))
        .select(
            *[
                expr.cast(DIM_DATE.columns[name]).alias(name)
                for name, expr in columns.items()
            ]
        )
    )


def date_dimension(
    holidays: DataFrame, first_day: date = FIRST_DAY, last_day: date = LAST_DAY
) -> DataFrame:
    """Build the date dimension, setting ``is_holiday`` for both public and non-public holidays."""
    days = calendar_days(holidays.sparkSession, first_day, last_day)
    joined = days.join(holidays, col("full_date") == col("holiday_date"), "left")
    return joined.select(
        *days.columns, col("holiday_date").isNotNull().alias("is_holiday")
    )
