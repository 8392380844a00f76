"""Test download validation and file listings. All payloads, including the corrupted ones, are synthetic."""

import csv
import io
import zipfile
from datetime import timedelta

import pyarrow as pa
import pytest

from tarmac.operators import inventory
from tarmac.queries import files
from tarmac.queries.cleaning import cleaned_sql
from tarmac.runtime import create_summary_df
from tarmac.schema import RAW_COLUMNS, REQUIRED_RAW_COLUMNS
from tarmac.sources.archives import read_archives, unpack_archives
from tests.builders import (
    HEADER,
    SENT_AT,
    column,
    csv_text,
    record,
    collect_sorted_tuples,
    zip_bytes,
)
from tests.comparison import assert_same_rows

LONG_FILE_PREFIX = "On_Time_Reporting_Carrier_On_Time_Performance_"


def make_file_listing_df(spark, *paths):
    return create_summary_df(spark, [{"path": path} for path in paths], "path string")


def make_downloads_df(spark, *rows):
    defaults = {
        "fetched_at": SENT_AT,
        "http_status": 200,
        "content_type": "application/zip",
        "content": zip_bytes({}),
    }
    schema = (
        "path string, fetched_at timestamp, http_status int, content_type string, "
        "content_disposition string, content binary"
    )
    download_rows = [
        {"path": f"{index:02}", **defaults, **row} for index, row in enumerate(rows)
    ]
    return create_summary_df(spark, download_rows, schema)


def test_parses_periods_only_from_long_filenames(spark):
    matching_paths = [
        f"a/{LONG_FILE_PREFIX}2020_1.csv",
        f"a/{LONG_FILE_PREFIX.lower()}(x)_1999_2021_03.CSV",
        f"{LONG_FILE_PREFIX}_2022_13.csv",
    ]
    unmatched_paths = [
        f"x{LONG_FILE_PREFIX}2020_1.csv",
        *(
            LONG_FILE_PREFIX + suffix
            for suffix in ("2020_1.csv.tmp", "12020_1.csv", "/2020_1.csv")
        ),
    ]
    assert collect_sorted_tuples(
        inventory.parse_file_periods(
            make_file_listing_df(spark, *matching_paths, *unmatched_paths)
        ),
        "year",
        "month",
        "short_name",
    ) == [
        (2020, 1, "2020_1.csv"),
        (2021, 3, "2021_03.csv"),
        (2022, 13, "2022_13.csv"),
    ]


def test_month_is_missing_without_exact_filename_match(spark):
    valid_paths = [
        f"{folder}/bts_ontime_2020_{month:02}.zip"
        for month in range(4, 13)
        for folder in "ab"
    ]
    misnamed_paths = [
        "a/bts_ontime_2020_1.zip",
        "a/BTS_ONTIME_2020_02.ZIP",
        "a/bts_ontime_2020_03.zip.tmp",
    ]
    assert column(
        inventory.missing_months(
            make_file_listing_df(spark, *valid_paths, *misnamed_paths), 2020, 2020
        ),
        "month",
    ) == [1, 2, 3]


def test_header_validation_statuses(spark):
    expected_by_header = {
        "\ufeff" + HEADER.upper(): ("ok", ""),
        HEADER + '""': ("ok", ""),
        HEADER + ",": ("other_layout", ""),
        '"a,b",' + HEADER: ("other_layout", ""),
        HEADER.replace('"Dest"', '"Dest "').replace('"Origin"', '"x,Origin"'): (
            "missing_columns",
            "Origin,Dest",
        ),
    }
    lines = [
        {"path": header, "line_no": line_no, "line": line}
        for header in expected_by_header
        for line_no, line in [(9, "é"), (7, header), (8, "")]
    ]
    result_df = inventory.check_csv_lines(
        create_summary_df(spark, lines, "path string, line_no bigint, line string")
    )
    assert {row[0]: row[1:] for row in collect_sorted_tuples(result_df)} == {
        header: (*expected, 1, len(header.encode()) + 5)
        for header, expected in expected_by_header.items()
    }


def test_download_statuses(spark):
    valid_zip = zip_bytes(
        {"a.csv": "abc", "more/B.CSV": "de", "readme.html": "payload"},
        zipfile.ZIP_STORED,
    )
    cases = [
        ({"content": valid_zip}, ("ok", 2, 5)),
        ({"content_type": "Application/X-ZIP"}, ("ok", 0, 0)),
        ({"content_type": None, "content_disposition": "a.zip"}, ("ok", 0, 0)),
        (
            {"content_type": None, "content_disposition": "A.ZIP"},
            ("not_zip", None, None),
        ),
        ({"http_status": 206}, ("http_error", None, None)),
        (
            {"http_status": None, "content_type": None, "content": None},
            ("http_error", None, None),
        ),
        *(
            ({"content": content}, ("corrupt", None, None))
            for content in (
                None,
                b"",
                b"<html>",
                valid_zip[:-30],
                valid_zip.replace(b"payload", b"paYload"),
            )
        ),
    ]
    result_df = inventory.check_downloads(
        make_downloads_df(spark, *(row for row, _ in cases))
    )
    actual = collect_sorted_tuples(
        result_df, "path", "STATUS", "N_CSV_MEMBERS", "CSV_BYTES"
    )
    assert [row[1:] for row in actual] == [expected for _, expected in cases]


def test_archive_check_handles_corrupt_byte_at_any_position(spark):
    valid_zip = zip_bytes({"a.csv": "abc" * 50, "b.txt": "d"})
    mutated_zips = [
        valid_zip[:pos] + bytes([byte]) + valid_zip[pos + 1 :]
        for pos in range(len(valid_zip))
        for byte in (0, 1, 12, 14, 255)
    ]
    result_df = inventory.check_downloads(
        make_downloads_df(spark, *({"content": content} for content in mutated_zips))
    )
    assert set(column(result_df, "STATUS")) == {"ok", "corrupt"}


def test_refetch_list_contains_months_without_usable_archive(spark):
    retry_time = SENT_AT + timedelta(hours=1)
    valid_zip = zip_bytes({"note.csv": "", "month.csv": csv_text(record())})
    downloads_df = make_downloads_df(
        spark,
        *(
            {"path": f"a/bts_ontime_2020_{month:02}.zip", "content": valid_zip}
            for month in range(3, 11)
        ),
        {
            "path": "a/bts_ontime_2020_11.zip",
            "content": zip_bytes({"readme.txt": csv_text()}),
        },
        {
            "path": "a/bts_ontime_2020_12.zip",
            "content": zip_bytes({"other_layout.csv": "FL_DATE"}),
        },
        {
            "path": "b/bts_ontime_2020_03.zip",
            "fetched_at": retry_time,
            "http_status": 503,
        },
        {"path": "a/bts_ontime_2020_02.zip", "fetched_at": retry_time, "content": b""},
        {"path": "b/bts_ontime_2020_02.zip", "http_status": 503},
    )
    refetch_df = inventory.find_months_to_refetch(
        inventory.check_downloads(downloads_df), 2020, 2020
    )
    assert collect_sorted_tuples(refetch_df, "month", "N_ATTEMPTS", "LAST_STATUS") == [
        (1, 0, None),
        (2, 2, "corrupt"),
        (11, 1, "no_usable_member"),
        (12, 1, "no_usable_member"),
    ]


def test_unpack_archives_returns_readable_records_and_reports_rejected_files(
    spark, tmp_path, either_join
):
    large_file_rows = [
        record(Flight_Number_Reporting_Airline=str(number), OriginCityName="Zoë, XY")
        for number in range(6000)
    ]
    members = {
        "large.csv": csv_text(*large_file_rows, line_end="\r\n"),
        "more/REST.CSV": csv_text(
            record(Flight_Number_Reporting_Airline="last"), header="\ufeff" + HEADER
        ).rstrip(),
        "other_layout.csv": csv_text(record(), header="FL_DATE,OP_CARRIER"),
        "by_name.csv": f"x,originCITYname,Flight_Number_Reporting_Airline,{','.join(REQUIRED_RAW_COLUMNS)}\n,C,n",
        "readme.txt": csv_text(record()),
    }
    (tmp_path / "sound.zip").write_bytes(zip_bytes(members))
    (tmp_path / "cut_off.zip").write_bytes(zip_bytes(members)[:5000])
    (tmp_path / "page.zip").write_text("<html></html>")
    uncompressed_zip = zip_bytes(
        {"sound.csv": csv_text(record()), "note": "payload"}, zipfile.ZIP_STORED
    )
    (tmp_path / "ends_badly.zip").write_bytes(
        uncompressed_zip.replace(b"payload", b"paYload")
    )
    (tmp_path / "empty.zip").write_bytes(zip_bytes({}))
    result = unpack_archives(read_archives(spark, f"{tmp_path}/*.zip"))
    expected = sorted(
        [
            *((str(number), "Zoë, XY") for number in range(6000)),
            ("last", None),
            ("n", "C"),
        ]
    )
    assert (
        collect_sorted_tuples(
            result.records, "Flight_Number_Reporting_Airline", "OriginCityName"
        )
        == expected
    )
    assert {
        path.rpartition("/")[2]: status
        for path, status in collect_sorted_tuples(result.rejected, "path", "STATUS")
    } == {
        "sound.zip!other_layout.csv": "missing_columns",
        "empty.zip": "no_csv_member",
        **dict.fromkeys(["cut_off.zip", "page.zip", "ends_badly.zip"], "corrupt"),
    }


def has_needed_columns(text):
    header = next(csv.reader(io.StringIO(text.decode("utf-8-sig"))), [])
    return {name.lower() for name in REQUIRED_RAW_COLUMNS} <= {
        name.lower() for name in header
    }


@pytest.fixture(scope="module")
def usable_archives(duck):
    responses = duck.sql(
        """
        SELECT path, content FROM archive_downloads
        WHERE http_status = 200 AND (content_type ILIKE '%zip%' OR content_disposition LIKE '%zip%')"""
    ).fetchall()
    payloads = {path: io.BytesIO(content or b"") for path, content in responses}
    archives = {
        path: zipfile.ZipFile(payload)
        for path, payload in payloads.items()
        if zipfile.is_zipfile(payload)
    }
    return {
        path: [
            archive.read(name)
            for name in archive.namelist()
            if name.lower().endswith(".csv")
        ]
        for path, archive in archives.items()
    }


def test_archive_check_matches_zipfile_reference(spark, data_dir, usable_archives):
    valid_df = (
        files.archive_check(spark, data_dir).filter("STATUS = 'ok'").drop("STATUS")
    )
    assert collect_sorted_tuples(valid_df) == sorted(
        (path, len(members), sum(map(len, members)))
        for path, members in usable_archives.items()
    )
    available_names = {
        path.rpartition("/")[2]
        for path, members in usable_archives.items()
        if any(map(has_needed_columns, members))
    }
    refetch_names = set(
        column(files.archive_refetch_list(spark, data_dir), "archive_name")
    )
    assert (
        not available_names & refetch_names
        and len(available_names | refetch_names) == 120
    )


def test_archive_flights_match_zipfile_reference(
    spark, data_dir, duck, usable_archives
):
    rows, skipped_count = [], 0
    for content in (
        content for members in usable_archives.values() for content in members
    ):
        header, *lines = csv.reader(io.StringIO(content.decode("utf-8-sig")))
        if has_needed_columns(content):
            rows += [
                {name.lower(): value or None for name, value in zip(header, line)}
                for line in lines
            ]
        else:
            skipped_count += 1
    schema = pa.schema({name.lower(): pa.string() for name in RAW_COLUMNS})
    duck.register("unpacked", pa.Table.from_pylist(rows, schema))
    assert (
        column(files.archive_skipped_members(spark, data_dir), "STATUS").count(
            "missing_columns"
        )
        == skipped_count
    )
    assert_same_rows(
        files.archive_flights(spark, data_dir), duck.sql(cleaned_sql("unpacked"))
    )
