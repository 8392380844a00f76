import itertools
import re
import struct
from datetime import date

import pytest
from pyspark.sql import functions as F

from tarmac.functions import parsing
from tarmac.runtime import session_settings, create_summary_df

CASES = {
    parsing.decimal_number: {
        "-7.00": -7.0,
        " 12": 12.0,
        "12e0": 12.0,
        "+.5 ": 0.5,
        "3.": 3.0,
        "1E2": 100.0,
        " 8.00": 8.0,
        **dict.fromkeys(
            [
                None,
                "",
                " ",
                "x",
                ".",
                "1e",
                "1 2",
                "--",
                "1,204.00",
                "−7.00",
                "١٢",
                "1.2.00",
            ]
        ),
        **dict.fromkeys(
            [
                "NaN",
                "Infinity",
                "-inf",
                "12f",
                "12d",
                "0x1p3",
                "\t7.00",
                "7\n",
                "1e39",
                "9" * 40 + ".00",
            ]
        ),
    },
    parsing.flag: {
        "1.00": 1,
        "0.00": 0,
        "1.90": 1,
        "-1.9": -1,
        "2": 2,
        **dict.fromkeys(["true", "", "3e10", "1e999"]),
    },
    parsing.strict_date: {
        "2024-02-29": date(2024, 2, 29),
        **dict.fromkeys(
            [
                None,
                "",
                "n/a",
                "2023-02-29",
                "2024-2-7",
                " 2024-02-07",
                "2024-02-07\n",
                "0000-01-01",
            ]
        ),
        **dict.fromkeys(["2024-02-07 00:00:00", "2/7/2024", "2024-13-01"]),
    },
    parsing.loose_date: {
        "2024": date(2024, 1, 1),
        "2024-3": date(2024, 3, 1),
        **dict.fromkeys(
            ["2024-3-7", " 2024-03-07 ", "2024-03-07 00:00:00", "2024-03-07Tnoon"],
            date(2024, 3, 7),
        ),
        **dict.fromkeys(
            [
                "",
                "2024-02-30",
                "3/7/2024",
                "20240",
                "+2024",
                "2024-003-07",
                "2024-03 12:00",
                "0000",
            ]
        ),
        **dict.fromkeys(["2024-", "2024-03-", "2024-03-07x", "2024-03-07-"]),
    },
    parsing.clock_hour: {
        "0000": 0,
        "0959": 9,
        "2359": 23,
        "2400": 0,
        **dict.fromkeys(["2401", "959", "0960", "12:0"]),
    },
}


def parse_all(spark, parser, texts):
    input_df = create_summary_df(
        spark, [{"text": text} for text in texts], "text string"
    ).repartition(1)
    return dict(input_df.select("text", parser(F.col("text"))).collect())


@pytest.mark.parametrize("ansi", ["true", "false"])
@pytest.mark.parametrize("parser", CASES, ids=lambda parser: parser.__name__)
def test_parser_returns_value_or_null(spark, parser, ansi):
    with session_settings(spark, {"spark.sql.ansi.enabled": ansi}):
        assert parse_all(spark, parser, CASES[parser]) == CASES[parser]


def parse_decimal_reference(text):
    if (
        not re.fullmatch(r" *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *", text)
        or abs(float(text)) > 3.4e38
    ):
        return None
    return struct.unpack("f", struct.pack("f", float(text)))[0]


def test_decimal_parser_matches_python_reference_on_short_strings(spark):
    tokens = [*"07.+-e \tfdp", ".00", "0x", ""]
    texts = {"".join(parts) for parts in itertools.product(tokens, repeat=4)}
    assert parse_all(spark, parsing.decimal_number, texts) == {
        text: parse_decimal_reference(text) for text in texts
    }
