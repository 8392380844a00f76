"""Encode raw records as topic messages and decode messages into typed events, in batch or streaming mode."""

import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarmac.functions.derived import calendar_parts, delay_label
from tarmac.functions.json_events import parse_event, serialize_event
from tarmac.functions.parsing import finite_or_null, is_null_or_empty, loose_date
from tarmac.operators.cleaning import cast_fields
from tarmac.schema import EVENT_COLUMNS, EVENT_FIELDS, MESSAGE_ID_COLUMNS

_FILL_VALUES = {"string": "''", "float": "0F", "int": "0"}


def fill_with_default(name: str) -> Column:
    """Replace nulls in an event field with its default: 0 for numeric fields, an empty string for text."""
    return F.expr(
        f"coalesce({name}, {_FILL_VALUES[EVENT_FIELDS[EVENT_COLUMNS.index(name)].type]})"
    )


def prepare_events(raw_df: DataFrame, fill_missing: bool = True) -> DataFrame:
    """Extract the 13 event fields from each raw record and add a ``sendable`` flag.

    A record is not sendable if a numeric field is present but cannot be parsed. By default, missing numbers
    become 0 and missing strings become empty, which makes cancelled flights appear on time downstream.
    With ``fill_missing=False`` they stay null, and streaming averages match the batch reports.
    """
    numeric_fields = [field for field in EVENT_FIELDS if field.type != "string"]
    blank_flags = (
        is_null_or_empty(F.col(field.raw)).alias(f"{field.name}_blank")
        for field in numeric_fields
    )
    sendable_expr = " AND ".join(
        f"({field.name} IS NOT NULL OR {field.name}_blank)" for field in numeric_fields
    )
    payload_columns = (
        fill_with_default(name).alias(name) if fill_missing else name
        for name in EVENT_COLUMNS
    )
    event = F.struct(*payload_columns, F.expr(sendable_expr).alias("sendable"))
    return cast_fields(raw_df, EVENT_FIELDS, *blank_flags).select(
        _expand_struct_once(event)
    )


def to_messages(prepared_events: DataFrame) -> DataFrame:
    """Serialize each sendable event to a binary ``key`` (the flight date, if present) and a JSON ``value``."""
    return prepared_events.filter("sendable").select(
        F.nullif("FL_DATE", F.lit("")).cast("binary").alias("key"),
        serialize_event(F.struct(*EVENT_COLUMNS)).alias("value"),
    )


def decode_events(
    messages: DataFrame, keep: Sequence[str] = MESSAGE_ID_COLUMNS
) -> DataFrame:
    """Decode each message into a row with the ``keep`` columns, event fields, parsed date and actual delay label.

    No rows are dropped; malformed messages produce null fields. Values that overflow a float also become
    null, since a single infinity would permanently corrupt a running mean.
    """
    finite_columns = {
        field.name: finite_or_null(F.col(field.name))
        for field in EVENT_FIELDS
        if field.type == "float"
    }
    return (
        messages.select(*keep, _expand_struct_once(parse_event(F.col("value"))))
        .select(*keep, *EVENT_COLUMNS)
        .withColumns({**finite_columns, "FL_DATE_TS": loose_date(F.col("FL_DATE"))})
        .withColumns(
            {
                **calendar_parts("FL_DATE_TS"),
                "IS_DELAY_ACTUAL": delay_label(F.col("ARR_DELAY")),
            }
        )
    )


def find_invalid_messages(
    messages: DataFrame, keep: Sequence[str] = MESSAGE_ID_COLUMNS
) -> DataFrame:
    """Return messages that lack a valid payload, date, carrier or distance, with the first matching REASON."""
    all_fields_null = reduce(
        operator.and_, (F.col(name).isNull() for name in EVENT_COLUMNS)
    )
    reason = (
        F.when(F.zeroifnull(F.octet_length("value")) == 0, "no_value")
        .when(all_fields_null, "unreadable")
        .when(F.col("FL_DATE_TS").isNull(), "bad_date")
        .when(is_null_or_empty(F.col("OP_CARRIER")), "no_carrier")
        .when(F.col("DISTANCE").isNull(), "no_distance")
    )
    return (
        decode_events(messages, keep=(*keep, "value"))
        .select(*keep, reason.alias("REASON"), "value")
        .filter(F.col("REASON").isNotNull())
    )


def _expand_struct_once(struct: Column) -> Column:
    """Expand a struct into columns, evaluating it once. With ``struct.*``, each downstream filter would re-evaluate it."""
    return F.inline(F.array(struct))
