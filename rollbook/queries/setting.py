"""Reporting period settings and shared inputs for the predefined queries."""

from __future__ import annotations

from datetime import date, datetime
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from rollbook.functions.calendar import BusinessCalendar
from rollbook.plans.billing import Term
from rollbook.schemas import HOLIDAY, Table
from rollbook.sources.extract import Extract
from rollbook.sources.scratch import new_scratch_path
from rollbook.sources.warehouse import Warehouse

MONTH = (date(2026, 4, 1), date(2026, 4, 30))
DAY = date(2026, 4, 15)
AS_OF = date(2026, 6, 1)
BATCH_ID = "PB-20260505-A"
PAYMENT_BATCH_ID = "FEE-2026-06-02"
BILLING_RUN_AT = datetime(2026, 6, 4, 2)
LAST_YEAR_END = datetime(2025, 12, 31, 23, 59, 59)

TERM = Term(
    number_prefix="INV-2026-",
    invoice_date=date(2026, 4, 1),
    due_date=date(2026, 4, 30),
    fees={
        "UG": Decimal("2500.00"),
        "PG": Decimal("3200.00"),
        "Diploma": Decimal("1800.00"),
    },
    default_fee=Decimal("2000.00"),
)


def read(spark: SparkSession, data_dir: str, table: Table) -> DataFrame:
    """Read a table from the extract."""
    return Extract(spark, data_dir).read(table)


def read_tables(spark: SparkSession, data_dir: str, *tables: Table) -> list[DataFrame]:
    """Read multiple tables from the extract, in the order given."""
    return [read(spark, data_dir, table) for table in tables]


def create_scratch_warehouse(spark: SparkSession, data_dir: str) -> Warehouse:
    """Create a warehouse in the shared scratch directory, initialized from the extract."""
    return Warehouse.from_extract(
        Extract(spark, data_dir), new_scratch_path(spark, "warehouse")
    )


def load_business_calendar(spark: SparkSession, data_dir: str) -> BusinessCalendar:
    """Build the default business calendar with the extract's holidays."""
    return BusinessCalendar.from_holidays(read(spark, data_dir, HOLIDAY))


def working_days(spark: SparkSession, data_dir: str) -> list[date]:
    """Return the working days in the reporting month."""
    return load_business_calendar(spark, data_dir).working_days(*MONTH)
