"""Test event encoding and decoding. All messages, including the deliberately malformed ones, are synthetic."""

import json
import random

from tarmac.operators.quality import reconcile_with_feed, zero_fill_bias
from tarmac.operators.serving import monthly_stats
from tarmac.schema import EVENT_COLUMNS
from tarmac.streaming.events import (
    decode_events,
    prepare_events,
    find_invalid_messages,
    to_messages,
)
from tests.builders import (
    column,
    event,
    flight,
    flights,
    messages,
    record,
    records,
    collect_sorted_tuples,
)


def decoded_fields(spark, payloads):
    rows = (
        decode_events(messages(spark, *payloads).repartition(1))
        .orderBy("offset")
        .select(*EVENT_COLUMNS)
        .collect()
    )
    return [
        {name: value for name, value in row.asDict().items() if value is not None}
        for row in rows
    ]


def test_payload_decodes_to_nulls_unless_single_valid_json_object(spark):
    invalid_payloads = [
        None,
        b"",
        b"ping",
        b"null",
        b"17",
        b'[{"DEST": "A"}]',
        b"{'DEST': 'A'}",
        b'{"DEST": "A",}',
        b'{"DEST": "A"',
        b'{"DEST": "A", "DISTANCE": "5", "ORIGIN":',
        b'{"DEST": "A", "ORIGIN": "B}',
        b'{"DEST": "A"} x',
        b'{"DEST": "A"}{"DEST": "B"}',
        b'{"DEST": "A"}]',
        b'{"DEST": "A"},0]',
        b'{"DEST": "A", "DISTANCE": NaN}',
        b'{"DEST": "A", "ORIGIN": "\xff"}',
        b'{"DEST": "A", "X": {"Y": 1}',
    ]
    assert decoded_fields(spark, invalid_payloads) == [{}] * len(invalid_payloads)


def test_syntax_error_in_field_makes_entire_message_unreadable(spark):
    invalid_payloads = [
        rb'{"FL_DATE":"2024-05-01","OP_CARRIER":"AA","ORIGIN":"B\q,"DISTANCE":5}',
        b'{"FL_DATE":"2024-05-01","OP_CARRIER":"AA","ORIGIN":"B\n,"DISTANCE":5}',
    ]
    assert decoded_fields(spark, invalid_payloads) == [{}, {}]
    assert (
        column(find_invalid_messages(messages(spark, *invalid_payloads)), "REASON")
        == ["unreadable"] * 2
    )


def test_decoder_agrees_with_strict_json_parser_on_fuzzed_messages(spark):
    def reject_constant(constant):
        raise ValueError(constant)

    def is_json_object(payload):
        try:
            return isinstance(
                json.loads(payload.decode(), parse_constant=reject_constant), dict
            )
        except ValueError:
            return False

    rng, fuzzed_payloads = random.Random(0), []
    insertions = [
        b"",
        b"\\q",
        b"\\u12",
        b"NaN",
        b"//",
        *(bytes([byte]) for byte in b"\"'\\{}[],:\n\t\x00\xff 0-.ex"),
    ]
    for _ in range(6000):
        payload = rng.choice(
            [event(), event(TAXI_IN="mistyped", NOTE=[{"a": "é"}], ORIGIN={"b": [1]})]
        )
        for _ in range(rng.randint(1, 2)):
            pos = rng.randint(0, len(payload))
            payload = (
                payload[:pos]
                + rng.choice(insertions)
                + payload[pos + rng.randint(0, 1) :]
            )
        fuzzed_payloads.append(payload)
    decoded = decoded_fields(spark, fuzzed_payloads)
    assert [
        payload
        for payload, fields in zip(fuzzed_payloads, decoded)
        if bool(fields) != is_json_object(payload)
    ] == []


def test_type_mismatch_does_not_affect_other_fields(spark):
    cases = {
        b'{"DISTANCE": "5", "DEST": "A"}': {"DEST": "A"},
        b'{"DISTANCE": "NaN", "AIR_TIME": 1e50, "TAXI_IN": 3}': {"TAXI_IN": 3.0},
        b'{"CANCELLED": 1.0, "DIVERTED": 2}': {"DIVERTED": 2},
        b'{"DISTANCE": {"DIVERTED": 1}, "CANCELLED": true, "DEST": ""}': {"DEST": ""},
        b'{"OP_CARRIER_FL_NUM": 17, "ORIGIN": true, "dest": "A"}': {
            "OP_CARRIER_FL_NUM": "17",
            "ORIGIN": "true",
        },
        ' {"NOTE": {"a": "}"}, "DEST": "é"}\n'.encode(): {"DEST": "é"},
    }
    assert decoded_fields(spark, cases) == list(cases.values())


def test_invalid_messages_report_first_matching_reason(spark):
    expected_reasons = {
        None: "no_value",
        b"": "no_value",
        b"{}": "unreadable",
        event("5/1/2024", OP_CARRIER=""): "bad_date",
        event(OP_CARRIER="", DISTANCE=None): "no_carrier",
        event(DISTANCE="x"): "no_distance",
    }
    invalid_df = find_invalid_messages(
        messages(spark, *expected_reasons, event(), event(OP_CARRIER=" "))
    )
    assert (
        dict(collect_sorted_tuples(invalid_df, "value", "REASON")) == expected_reasons
    )


def test_fills_missing_values_and_skips_records_with_unparseable_numbers(spark):
    raw_df = records(
        spark,
        {},
        record("soon", Cancelled="1.90", ArrDelay=""),
        record(TaxiIn=" "),
        record(Diverted="true"),
    )
    (null_key, default_payload), (key, payload) = collect_sorted_tuples(
        to_messages(prepare_events(raw_df))
    )
    assert null_key is None
    assert json.loads(default_payload) == {
        name: "" if name in EVENT_COLUMNS[:5] else 0 for name in EVENT_COLUMNS
    }
    assert key == b"soon" and b'"ARR_DELAY":0.0,"CANCELLED":1,' in payload


def test_zero_fill_biases_live_means_unless_nulls_are_preserved(spark):
    raw_df = records(spark, record(ArrDelay="10.00"), record(ArrDelay=None))
    for fill_missing, expected_mean in ((True, 5), (False, 10)):
        messages_df = to_messages(prepare_events(raw_df, fill_missing))
        assert all(
            tuple(json.loads(payload)) == EVENT_COLUMNS
            for payload in column(messages_df, "value")
        )
        assert column(
            monthly_stats(decode_events(messages_df, keep=())), "AVG_ARR_DELAY"
        ) == [expected_mean]


def test_zero_fill_bias_covers_departure_and_arrival_delays_of_published_events(spark):
    delays = [("6", "12"), (None, None), ("3", None), ("x", "99")]
    raw_df = records(
        spark,
        *(
            record("2024-5-1", DepDelay=departure, ArrDelay=arrival)
            for departure, arrival in delays
        )
    )
    assert collect_sorted_tuples(zero_fill_bias(raw_df)) == [
        ("AA", 2024, 5, 3, 1, 4.5, 3.0, -1.5, 2, 12.0, 4.0, -8.0)
    ]


def test_reconciliation_deduplicates_legs_keeping_max_delay(spark):
    batch_legs = [
        ("1", None),
        ("2", -5.0),
        ("2", -3.0),
        ("3", 4.0),
        ("4", 0.0),
        ("", 0.0),
    ]
    feed_legs = [
        ("1", 0.0),
        ("2", -3.0),
        ("2", None),
        ("3", 5.0),
        ("5", 0.0),
        ("5", 0.0),
        (None, 0.0),
    ]
    batch_df = flights(
        spark,
        *(
            flight("2024-05-01", OP_CARRIER_FL_NUM=number, ARR_DELAY=delay)
            for number, delay in batch_legs
        )
    )
    feed_df = messages(
        spark,
        *(
            event("2024-5-1", OP_CARRIER_FL_NUM=number, ARR_DELAY=delay)
            for number, delay in feed_legs
        )
    )
    assert collect_sorted_tuples(
        reconcile_with_feed(batch_df, decode_events(feed_df))
    ) == [("AA", 2024, 5, 3, 1, 1, 1)]
