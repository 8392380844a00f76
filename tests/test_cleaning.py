import gzip
from datetime import date

import pytest

from tarmac.operators import cleaning
from tarmac.plans import clean, intake
from tarmac.plans.batch_layer import run_batch_layer
from tarmac.runtime import session_settings, create_summary_df
from tarmac.schema import FORM_FIELDS, RAW_COLUMNS, MissingColumnsError
from tarmac.sources.csv_files import read_csv_files
from tarmac.sources.destinations import ParquetFolder
from tarmac.sources.parquet_table import flight_table
from tests.builders import (
    HEADER,
    column,
    csv_line,
    csv_text,
    flight,
    flights,
    record,
    records,
    collect_sorted_tuples,
    zip_bytes,
)
from tests.comparison import assert_same_rows


def test_raw_columns_match_source_schema(spark, data_dir):
    assert (
        list(RAW_COLUMNS)
        == spark.read.parquet(f"{data_dir}/raw_flights.parquet").columns
    )


def test_derives_date_parts_from_flight_date_and_preserves_strings(spark):
    raw = records(
        spark,
        record(
            "2024-02-17", DayOfWeek="6", Year="1999", Origin=" éA ", CRSDepTime="0005"
        ),
    )
    expected = flight("2024-02-17", DAYOFWEEK=7, ORIGIN=" éA ", CRSDepTime="0005")
    assert_same_rows(cleaning.clean_flights(raw), flights(spark, expected))


@pytest.mark.parametrize(
    ("threshold", "labels"), [(0, [None, 0, 0, 1, 1]), (14, [None, 0, 0, 0, 1])]
)
def test_only_delays_above_the_threshold_are_labelled(spark, threshold, labels):
    raw = records(
        spark,
        *(
            record(ArrDelay=minutes)
            for minutes in (None, "-1.00", "0.00", "1.00", "15.00")
        ),
    )
    assert [
        row[1]
        for row in collect_sorted_tuples(
            cleaning.clean_flights(raw, threshold), "ARR_DELAY", "IS_DELAY"
        )
    ] == labels


def test_deduplicates_after_casting_and_keeps_distinct_records(spark):
    duplicates = [
        record(),
        record(),
        record(Tail_Number="N2"),
        record(Distance=" 1e2"),
        record(DepDelay="-0.00"),
    ]
    raw = records(
        spark,
        *duplicates,
        record(ArrDelay="5.00"),
        record(Origin="BBB", Dest="AAA"),
        record("n/a"),
        {},
    )
    assert collect_sorted_tuples(
        cleaning.clean_flights(raw), "ORIGIN", "ARR_DELAY"
    ) == [("AAA", 0), ("AAA", 5), ("BBB", 0)]
    assert collect_sorted_tuples(cleaning.count_cleaning_stages(raw)) == [
        ("dated", 7, 2),
        ("distinct", 3, 4),
        ("read", 9, 0),
    ]


def test_reports_missing_columns_before_writing(spark, tmp_path):
    raw = records(spark, record()).drop("FlightDate", "Distance", "Quarter")
    with pytest.raises(MissingColumnsError, match="FlightDate, Distance$"):
        run_batch_layer(
            raw,
            flight_table(spark, f"{tmp_path}/flights"),
            ParquetFolder(str(tmp_path)),
            str(tmp_path),
        )
    assert not list(tmp_path.iterdir())


def test_counts_input_rows_when_all_are_dropped(spark, tmp_path):
    table = flight_table(spark, f"{tmp_path}/flights")
    assert clean.store_clean(
        records(spark, record("n/a"), record(None)), table
    ) == clean.CleaningSummary(2, 0)
    assert table.read().count() == 0


@pytest.fixture
def raw_folder(tmp_path):
    # All files are synthetic, including the malformed ones.
    swapped_header = (
        HEADER.replace('"Origin",', "@")
        .replace('"Dest",', '"Origin",')
        .replace("@", '"Dest",')
    )
    malformed_lines = [
        "",
        HEADER,
        "2023,1,1,3,2,2023-01-03",
        csv_line(record("2023-01-04")) + "surplus," * 1_000_000,
    ]
    contents = {
        "a/2023_1.csv": csv_text(
            record("2023-01-01", OriginCityName='Port ""A"", XY\\')
        )
        + "\n".join(malformed_lines),
        "a/2023_2 (1).csv": csv_text(
            record("2023-02-01"), header="\ufeff" + HEADER.upper(), line_end="\r\n"
        ),
        "b/2023_2.csv": csv_text(record("2023-02-01"), header=",".join(RAW_COLUMNS)),
        "b/2023_3 [é 100%].csv": csv_text(record("2023-03-01"), header=swapped_header),
        "b/2023_4.csv": csv_text(
            record("2023-04-01"), header=HEADER.replace("FlightDate", "Day")
        ),
        "b/2023_5.csv": "<html>\n</html>\n",
        "b/2023_6.csv": "",
        "b/2023_7.csv": "\n" + csv_text(record("2023-07-01")),
        "b/2024_1.csv": csv_text(record("2024-01-01")),
    }
    for name, text in contents.items():
        path = tmp_path / "raw" / name
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(text.encode())
    return tmp_path / "raw"


def test_csv_job_loads_valid_files_and_reports_rejected_files(
    spark, raw_folder, tmp_path, job_log
):
    table = flight_table(spark, f"{tmp_path}/flights")
    table.replace(flights(spark, flight("2020-01-01")))

    summary = clean.clean_csv_files(spark, f"{raw_folder}/*/2023*.csv", table.path)

    assert collect_sorted_tuples(
        table.read(), "FL_DATE", "OP_CARRIER", "OriginCityName"
    ) == [
        (date(2023, 1, 1), "AA", 'Port "A", XY\\'),
        (date(2023, 1, 3), None, None),
        (date(2023, 1, 4), "AA", None),
        (date(2023, 2, 1), "AA", None),
    ]
    # The blank line and the repeated header are not counted as records.
    assert summary == clean.CleaningSummary(rows_read=5, rows_kept=4)
    audit = intake.audit_folder(table.path)
    sizes = {
        file.path.rpartition("/raw/")[2]: file.length
        for file in audit.read(spark, intake.RAW_FILES).collect()
    }
    assert (
        len(sizes) == 8
        and sizes["b/2024_1.csv"] == (raw_folder / "b/2024_1.csv").stat().st_size
    )
    assert column(audit.read(spark, intake.REJECTED_FILES), "STATUS") == [
        "missing_columns"
    ] * 3 + ["other_layout"]
    assert "2023_4.csv: missing FlightDate\n" in job_log.text
    assert job_log.text.count("Rejected") == 4


@pytest.mark.parametrize(
    "pattern", ["b/2023_5.csv", "*/1999*.csv"], ids=["only an error page", "no match"]
)
def test_input_without_flights_leaves_table_unchanged(
    spark, raw_folder, tmp_path, pattern, job_log
):
    table = flight_table(spark, f"{tmp_path}/flights")
    table.replace(flights(spark, flight()))
    assert clean.clean_csv_files(
        spark, f"{raw_folder}/{pattern}", table.path
    ) == clean.CleaningSummary(0, 0)
    assert table.read().count() == 1 and "stays as it is" in job_log.text


def test_header_validation_reads_only_start_of_file(spark, tmp_path):
    # The file is deliberately truncated, so a full read would fail.
    text = csv_text(record()) + "padding\n" * 1_000_000
    (tmp_path / "2023_1.csv.gz").write_bytes(
        gzip.compress(text.encode(), compresslevel=1)[:-1000]
    )
    assert read_csv_files(spark, str(tmp_path)).rejected.count() == 0


def test_form_extracts_are_read_by_column_name_and_enriched_from_history(
    spark, tmp_path, either_join
):
    history = flight_table(spark, f"{tmp_path}/history")
    locations = [("Beta", "S"), ("Alpha", "T"), ("Alpha", None), ("Alpha", None)]
    history_rows = [
        flight(OriginCityName=city, OriginStateName=state) for city, state in locations
    ]
    history.replace(
        flights(spark, *history_rows, flight(DestCityName="Bee", DestStateName="U"))
    )
    header = ",".join(
        [
            "Arr_Delay",
            "fl_date",
            "origin",
            "DEST",
            "depdelay",
            *(field.name for field in FORM_FIELDS),
        ]
    )
    (tmp_path / "loose.csv").write_text(
        f"{header}\n15,2023-03-01,BBB,AAA,-2\n15.0,2023-03-01,BBB,AAA,-2\n1,never"
    )
    (tmp_path / "standard.csv").write_text(csv_text(record()))
    members = {"a.CSV": f"{header}\n,2023-03-02,aaa,,14", "b.csv": "FL_DATE,ORIGIN"}
    archives = create_summary_df(
        spark,
        [{"path": "a.zip", "content": zip_bytes(members)}],
        "path string, content binary",
    )

    summary = clean.load_form_extracts(
        f"{tmp_path}/*.csv", archives, history, f"{tmp_path}/extracts"
    )

    enriched_columns = (
        "OriginCityName",
        "DestCityName",
        "DestStateName",
        "DepDelayMinutes",
        "DepDel15",
        "ArrDel15",
    )
    assert collect_sorted_tuples(
        flight_table(spark, f"{tmp_path}/extracts").read(),
        "DAYOFMONTH",
        *enriched_columns,
    ) == [
        (1, "Bee", "Alpha", "T", 0, 0, 1),
        (2, None, None, None, 14, 0, None),
    ]
    assert summary == clean.CleaningSummary(rows_read=4, rows_kept=2)
    assert (
        intake.audit_folder(f"{tmp_path}/extracts")
        .read(spark, intake.REJECTED_FILES)
        .count()
        == 2
    )


def test_refuses_to_overwrite_raw_folder(spark, raw_folder):
    with pytest.raises(FileExistsError):
        clean.store_clean(
            records(spark, record()), flight_table(spark, str(raw_folder))
        )
    assert (raw_folder / "a/2023_1.csv").exists()


def test_file_with_multiple_splits_is_validated_by_first_line(spark, tmp_path):
    rows = [
        record(Flight_Number_Reporting_Airline=str(number)) for number in range(100)
    ]
    (tmp_path / "good.csv").write_text(csv_text(*rows))
    (tmp_path / "bad.csv").write_text("note\n" + csv_text(record()) * 20)
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "8192"}):
        assert intake.read_validated_csv(spark, f"{tmp_path}/*.csv").count() == 100


def test_reload_overwrites_month_partitions_and_skips_earlier_rows(spark, tmp_path):
    table = flight_table(spark, f"{tmp_path}/flights")
    stale_row = flight("2023-12-02", OP_CARRIER="withdrawn")
    table.replace(
        flights(
            spark,
            flight("2023-11-01"),
            flight("2023-12-01"),
            stale_row,
            flight("2024-02-01"),
        )
    )
    files_before = set((tmp_path / "flights/YEAR=2023/MONTH=11").iterdir())
    raw = records(
        spark,
        *(
            record(day, ArrDelay="9")
            for day in ("2023-11-01", "2023-12-01", "2024-01-01")
        ),
    )

    for _ in range(2):
        assert clean.reload_months(raw, table, 2023, 12) == 1
        assert collect_sorted_tuples(table.read(), "MONTH", "ARR_DELAY") == [
            (1, 9),
            (2, 0),
            (11, 0),
            (12, 9),
        ]
    assert set((tmp_path / "flights/YEAR=2023/MONTH=11").iterdir()) == files_before


def test_upsert_replaces_all_versions_of_a_leg(spark, tmp_path, either_join):
    table = flight_table(spark, f"{tmp_path}/flights")
    stale_rows = [
        flight(ARR_DELAY=1.0),
        flight(ARR_DELAY=2.0),
        flight(ORIGIN=None, ARR_DELAY=3.0),
    ]
    table.replace(
        flights(
            spark,
            *stale_rows,
            flight(ORIGIN="", ARR_DELAY=4.0),
            flight("2023-04-01", ARR_DELAY=5.0),
        )
    )
    files_before = set((tmp_path / "flights/YEAR=2023/MONTH=4").iterdir())
    updates = [
        record(ArrDelay="6"),
        record(ArrDelay="7"),
        record(Origin=None, ArrDelay="8"),
    ]

    for _ in range(2):
        clean.upsert_legs(
            records(spark, *updates, record("1999-01-01", ArrDelay="9")), table
        )
        assert column(table.read(), "ARR_DELAY") == [4, 5, 6, 7, 8, 9]
    assert set((tmp_path / "flights/YEAR=2023/MONTH=4").iterdir()) == files_before
