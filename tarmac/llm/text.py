"""Column expressions for tokenizing text."""

import string
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

_SEPARATORS = "".join(chr(code) for code in range(128) if not chr(code).isalnum())


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once. Inside a lambda, Spark would recompute it per element."""
    return F.transform(F.array(value), lambda bound_value: func(bound_value))[0]


def words(text: Column) -> Column:
    """Extract runs of ASCII alphanumerics and non-ASCII characters, lowercasing A-Z. Null returns an empty array."""
    # A single translate normalises both case and separators, and splitting on one space avoids a regex.
    from_chars = string.ascii_uppercase + _SEPARATORS
    to_chars = string.ascii_lowercase + " " * len(_SEPARATORS)
    return F.array_remove(
        F.split(F.translate(F.coalesce(text, F.lit("")), from_chars, to_chars), " "), ""
    )


def split_characters(text: Column) -> Column:
    """Split the output of ``words`` into characters, for scripts that are written without spaces."""
    return F.array_remove(F.split(F.array_join(words(text), ""), ""), "")


def is_blank(text: Column) -> Column:
    """Return true if the text is empty or contains only ASCII whitespace."""
    return ~text.rlike(r"\S")
