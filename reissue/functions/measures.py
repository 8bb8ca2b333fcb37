"""Expressions for sums, money, ratios and months, shared by all reports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY_TYPE = "decimal(20,2)"


def total(values: Column | str) -> Column:
    """Sum the non-null values, returning 0 if there are none."""
    return F.coalesce(F.sum(values), F.lit(0))


def sum_money(amounts: Column | str) -> Column:
    return total(amounts).cast(MONEY_TYPE)


def safe_divide(numerator: Column, denominator: Column) -> Column:
    """Divide as doubles, returning null when the denominator is 0."""
    return F.try_divide(numerator.cast("double"), denominator)


def truncate_to_month(date_column: Column | str) -> Column:
    """Truncate a date to the first day of its month."""
    return F.trunc(date_column, "month")
