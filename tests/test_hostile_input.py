"""Compare queries with their reference SQL on synthetic tables containing many edge-case values."""

import json
import random
from datetime import date, timedelta

import pyarrow.parquet as pq
import pytest

from tarmac.schema import EVENT_FIELDS
from tests.builders import SENT_AT, flight, flights, messages, record, records
from tests.comparison import assert_same_rows, connect
from tests.test_queries_against_sql import CASES

CODES = ["AA", "AA", "AA", "aa", "AA ", "", "NA", "É", "😀", "ｚ", "a'b", "a\\b", None]
AIRPORTS = ["A", "A", "B", "B", "", None]
DAYS = [date(2023, 12, 28) + timedelta(days) for days in range(8)] + [
    date(2020, 2, 29),
    date(2022, 12, 31),
]
DATE_STRINGS = [
    *map(str, DAYS * 4),
    "1500-03-01",
    "9999-12-31",
    "2024-1-2T",
    "2024",
    "0000-01-01",
    "",
    None,
]
MINUTES = [None, 0.0, -0.0, 0.25, -3.0, 7.0, 15.0, 2000.5]
EDGE_CASE_NUMBER_STRINGS = [
    "-0.00",
    " 7 ",
    "25e-2",
    "1.9",
    "",
    " ",
    "NaN",
    "7f",
    "1e39",
    "3e9",
]
NUMBER_STRINGS = ["0.00", "7.00", "-3.00", None] * 5 + EDGE_CASE_NUMBER_STRINGS
JSON_NUMBERS = [*[0, 1, 7.5, -3] * 3, 2, 1.0, None, "5", "", True, [1], {"a": 1}, 2**40]


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    rng = random.Random(5)

    def sample_fields(values, *field_names):
        return {name: rng.choice(values) for name in field_names}

    history_rows = [
        flight(
            rng.choice(DAYS),
            **sample_fields(CODES, "OP_CARRIER"),
            **sample_fields(AIRPORTS, "ORIGIN", "DEST", "CANCELLATION_CODE"),
            **sample_fields(["0000", "2400", "2460", "930", None], "CRSDepTime"),
            **sample_fields(
                MINUTES,
                "DEP_DELAY",
                "ARR_DELAY",
                "DISTANCE",
                "NAS_DELAY",
                "WEATHER_DELAY",
            ),
            **sample_fields([0, 0, 1, 2, -1, None], "CANCELLED", "DIVERTED"),
        )
        for _ in range(600)
    ]
    raw_rows = [
        record(
            rng.choice(DATE_STRINGS),
            **sample_fields(CODES, "IATA_CODE_Reporting_Airline", "Tail_Number"),
            **sample_fields(AIRPORTS, "Origin", "Dest"),
            **sample_fields(["0600", "0900", "1200", "9999", "930"], "CRSDepTime"),
            **sample_fields(
                NUMBER_STRINGS, "ArrDelay", "Distance", "Cancelled", "LateAircraftDelay"
            ),
        )
        for _ in range(1500)
    ]
    values_by_field = {
        field.name: AIRPORTS if field.type == "string" else JSON_NUMBERS
        for field in EVENT_FIELDS
    }
    values_by_field |= {
        "FL_DATE": [*DATE_STRINGS, 2024],
        "OP_CARRIER": [*CODES, 17],
        "OP_CARRIER_FL_NUM": ["1", 1],
    }
    message_rows = [
        {
            "value": json.dumps(
                {name: rng.choice(values) for name, values in values_by_field.items()}
            ).encode(),
            "topic": rng.choice("ab"),
            "partition": rng.randrange(2),
            "timestamp": SENT_AT
            + timedelta(
                minutes=rng.choice([0, 59, 60]), microseconds=rng.choice([0, -1])
            ),
        }
        for _ in range(1500)
    ]
    folder = tmp_path_factory.mktemp("hostile")
    for name, df in {
        "flight_history": flights(spark, *history_rows, *history_rows[:50], flight()),
        "raw_flights": records(spark, *raw_rows, *raw_rows[:50], record()),
        "live_messages": messages(spark, *message_rows),
    }.items():
        pq.write_table(df.toArrow(), folder / f"{name}.parquet")
    return str(folder)


FLIGHT_CASES = [
    case
    for case in CASES
    if not any(
        table in case[1] for table in ("csv_lines", "landing_files", "prediction_log")
    )
]


@pytest.mark.parametrize(
    ("query", "sql"), FLIGHT_CASES, ids=[query.__name__ for query, _ in FLIGHT_CASES]
)
def test_query_matches_reference_sql_on_edge_cases(result_of, tables, query, sql):
    assert_same_rows(result_of(query), connect(tables).sql(sql))
