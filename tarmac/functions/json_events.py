"""Serialization and parsing of flight events as UTF-8 JSON."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tarmac.schema import EVENT_SCHEMA

_CORRUPT_RECORD_COLUMN = "faulty text"
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": _CORRUPT_RECORD_COLUMN,
}


def serialize_event(event: Column) -> Column:
    """Serialize an event struct to JSON bytes. Null fields are included, so every message has all fields."""
    return F.to_json(event, {"ignoreNullFields": "false"}).cast("binary")


def parse_event(value: Column) -> Column:
    """Parse JSON bytes into an event struct.

    A type mismatch nulls only that field. All fields are null unless the input is one well-formed UTF-8 object.
    """
    json_text = value.cast("string")
    parsed = F.from_json(
        json_text,
        f"{EVENT_SCHEMA}, `{_CORRUPT_RECORD_COLUMN}` string",
        _STRICT_JSON_OPTIONS,
    )
    # The parser treats a syntax error inside a field as a type mismatch and continues. Parsing with a
    # schema that has no data fields distinguishes the two. Only records flagged as corrupt are reparsed.
    is_well_formed = F.from_json(
        json_text, f"`{_CORRUPT_RECORD_COLUMN}` string", _STRICT_JSON_OPTIONS
    )[_CORRUPT_RECORD_COLUMN].isNull()
    event = F.get(
        F.filter(
            F.array(parsed),
            lambda record: record[_CORRUPT_RECORD_COLUMN].isNull() | is_well_formed,
        ),
        0,
    )
    return F.when(F.is_valid_utf8(json_text) & _has_no_trailing_content(value), event)


def _has_no_trailing_content(value: Column) -> Column:
    """Check that no content follows the JSON object, since ``from_json`` would ignore it.

    Trailing content is only possible if a closing brace occurs before the last byte. Only those rare
    messages are reparsed, wrapped in an array: a single value must add exactly one element.
    """
    has_early_closing_brace = (
        F.substring(value, 1, F.length(value) - 1).cast("string").contains("}")
    )
    array_prefix = F.concat(F.lit("["), value.cast("string"))
    array_length, padded_length = (
        F.json_array_length(F.concat(array_prefix, F.lit(suffix)))
        for suffix in ("]", ",0]")
    )
    return ~has_early_closing_brace | ((array_length == 1) & (padded_length == 2))
