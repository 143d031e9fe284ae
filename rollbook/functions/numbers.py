"""Exact arithmetic on counts and monetary amounts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, coalesce, lit, when

from rollbook.functions.columns import ColumnOrName, as_column
from rollbook.schemas import MONEY_TOTAL


def integer_divide(dividend: ColumnOrName, divisor: Column | int) -> Column:
    """Divide and discard the remainder, without converting to floating point."""
    return call_function("div", as_column(dividend), lit(divisor))


def percent(part: ColumnOrName, total: ColumnOrName, digits: int = 9) -> Column:
    """Return ``100 * part / total`` to two decimal places, or 0 if ``total`` is 0.

    Ties round away from zero. Decimal division would round twice, turning 0.124999999 into 0.13,
    so the quotient is truncated to three decimal places, which is enough to round correctly once.
    """
    part, total = (as_column(value).cast("decimal(30,2)") for value in (part, total))
    thousandths = integer_divide(part * 100_000, total).cast("decimal(19,0)")
    return (
        when(total == 0, 0).otherwise(thousandths / 1000).cast(f"decimal({digits},2)")
    )


def sum_money(amount: ColumnOrName) -> Column:
    """Return the exact sum of monetary amounts, or null if there are none."""
    return F.sum(amount).cast(MONEY_TOTAL)


def zero_if_null(value: ColumnOrName) -> Column:
    """Replace null with 0."""
    return coalesce(value, lit(0))
