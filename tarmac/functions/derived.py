"""Columns and predicates computed from typed flight fields."""

import operator
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F


def calendar_parts(date: Column | str) -> dict[str, Column]:
    """Extract the year, month, day of month and day of week (1 = Sunday, 7 = Saturday) from a date."""
    return {
        "YEAR": F.year(date),
        "MONTH": F.month(date),
        "DAYOFMONTH": F.dayofmonth(date),
        "DAYOFWEEK": F.dayofweek(date),
    }


def delay_label(delay_minutes: Column, threshold: float = 0) -> Column:
    """Return 1 if the delay exceeds ``threshold`` minutes, 0 if it does not, or null if it is unknown."""
    return (delay_minutes > threshold).cast("int")


def month_index(year: Column | int, month: Column | int) -> Column | int:
    """Return the number of months since January of year 0, for integer comparison and arithmetic."""
    return year * 12 + month - 1


def flight_month_index() -> Column:
    """Return the ``month_index`` of the YEAR and MONTH columns. Filters on it support partition pruning."""
    return month_index(F.col("YEAR"), F.col("MONTH"))


def year_and_month(index: Column) -> tuple[Column, Column]:
    """Convert a ``month_index`` back to a year and month."""
    return F.floor(index / 12).cast("int"), (F.pmod(index, F.lit(12)) + 1).cast("int")


def percentage(part: Column, total: Column) -> Column:
    """Return ``part`` as an unrounded percentage (0 to 100) of ``total``, or null if the total is 0."""
    return F.try_divide(part, total) * 100.0


def all_not_null(column_names: Iterable[str]) -> Column:
    """Return true where none of the columns is null."""
    return reduce(operator.and_, (F.col(name).isNotNull() for name in column_names))


def all_non_empty(column_names: Iterable[str]) -> Column:
    """Return true where none of the string columns is null or empty."""
    return reduce(operator.and_, (F.col(name) != "" for name in column_names))
