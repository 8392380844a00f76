"""Parse strings into typed values. Invalid input returns null instead of raising, regardless of ANSI mode."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_STRICT_DATE_PATTERN = r"^(?!0000)\d{4}-\d\d-\d\d\z"
_FOUR_DIGIT_YEAR_PATTERN = r"^\s*(?!0000)\d{4}(?!\d)"
_HHMM_PATTERN = r"^(([01]\d|2[0-3])[0-5]\d|2400)\z"
_NON_DECIMAL_CHAR_PATTERN = "[^0-9eE. +-]"


def is_null_or_empty(text: Column) -> Column:
    """Return true for a null or empty string. Whitespace does not count as empty."""
    return text.isNull() | (text == "")


def finite_or_null(number: Column) -> Column:
    """Replace infinite and NaN values with null."""
    return F.when(F.abs(number) < float("inf"), number)


def decimal_number(text: Column, sql_type: str = "float") -> Column:
    """Parse ASCII digits with an optional sign, decimal point, exponent and surrounding spaces.

    A plain cast would also accept ``NaN``, ``12f`` and ``0x1p3``, and turn overflow into infinity.
    Validation costs more than the cast, so a fast path skips it for short, unpadded strings ending in
    ``.00``, which cover nearly all of the data and never have one of those forms.
    """
    use_fast_path = text.endswith(".00") & (text > "!") & (F.octet_length(text) < 20)
    number = text.try_cast(sql_type)
    return F.when(use_fast_path, number).when(
        ~text.rlike(_NON_DECIMAL_CHAR_PATTERN), finite_or_null(number)
    )


def flag(text: Column) -> Column:
    """Parse a flag as a decimal truncated toward zero, since source files encode flags as ``1.00``."""
    return decimal_number(text, "double").try_cast("int")


def strict_date(text: Column) -> Column:
    """Parse a valid date in exactly ``yyyy-MM-dd`` format, as required in source files."""
    return F.when(text.rlike(_STRICT_DATE_PATTERN), text.try_cast("date"))


def loose_date(text: Column) -> Column:
    """Parse an event date as ``yyyy``, ``yyyy-M`` or ``yyyy-M-d``, ignoring anything after a space or ``T``."""
    return F.when(text.rlike(_FOUR_DIGIT_YEAR_PATTERN), text.try_cast("date"))


def clock_hour(hhmm: Column) -> Column:
    """Extract the hour from a four-digit HHMM time, treating ``2400`` as hour 0."""
    return F.when(
        hhmm.rlike(_HHMM_PATTERN), F.substring(hhmm, 1, 2).try_cast("int") % 24
    )
