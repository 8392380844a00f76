"""End-to-end tests of the CLI jobs, from raw files to published tables."""

import shlex

import pytest

from tarmac import cli
from tarmac.plans import report, score, speed_layer
from tarmac.sources.destinations import ParquetFolder
from tarmac.sources.parquet_table import flight_table
from tests.builders import (
    column,
    csv_text,
    record,
    records,
    collect_sorted_tuples,
    zip_bytes,
)


def make_monthly_records(month, delays=(("L", "20"), ("P", "-5"))):
    return [
        record(f"{month}-{day:02}", IATA_CODE_Reporting_Airline=carrier, ArrDelay=delay)
        for day in range(1, 21)
        for carrier, delay in delays
    ]


@pytest.fixture
def run(spark, tmp_path):
    return lambda command: cli.main(shlex.split(command.replace("~", str(tmp_path))))


def test_end_to_end_from_csv_to_merged_view(spark, tmp_path, run, capsys):
    (tmp_path / "2023_12.csv").write_text(csv_text(*make_monthly_records("2023-12")))
    (tmp_path / "2024_1.zip").write_bytes(
        zip_bytes({"month.csv": csv_text(*make_monthly_records("2024-01"))})
    )

    run("clean --csv ~/2023*.csv --table ~/flights")
    run("report --table ~/flights --to ~/out --prefix x_ --ordered")
    run("train --table ~/flights --models ~/models --delay-sample-fraction 1")
    run("export-model --model delay --models ~/models --pipeline ~/pipeline")
    run("import-model --model delay --models ~/imported --pipeline ~/pipeline")
    run("score --archives ~/*.zip --models ~/imported --to ~/out")
    run("publish --archives ~/*.zip --topic-folder ~/topic")
    run("echo --topic-folder ~/topic --checkpoints ~/checkpoints --catch-up")
    run(
        "stream --topic-folder ~/topic --models ~/models --to ~/out --checkpoints ~/state --catch-up --also events"
    )
    run("merge-stats --table ~/flights --live ~/out --to ~/out")

    destination = ParquetFolder(f"{tmp_path}/out")
    assert collect_sorted_tuples(
        destination.read(spark, "x_s_max_consec_delay_year_carrier")
    ) == [("L", 2023, 20)]
    for scored_df in (
        destination.read(spark, score.PREDICTIONS),
        destination.read_live(spark, speed_layer.SCORED_EVENTS),
    ):
        assert (
            collect_sorted_tuples(scored_df, "OP_CARRIER", "PREDICTED_IS_DELAY")
            == [("L", 1)] * 20 + [("P", 0)] * 20
        )
    assert destination.read_live(spark, speed_layer.EVENTS).count() == 40
    assert set(
        collect_sorted_tuples(
            destination.read(spark, report.MERGED_STATS), "YEAR", "LAYER"
        )
    ) == {(2023, "batch"), (2024, "speed")}
    assert "batch 0: 40 rows" in capsys.readouterr().out


def test_incremental_load_commands(spark, tmp_path, run):
    for name, rows in {
        "first": [record("2023-01-01"), record("2023-02-01")],
        "reissued": [
            record("2023-01-01", ArrDelay="1"),
            record("2023-02-02", ArrDelay="2"),
        ],
        "corrected": [record("2023-01-01", ArrDelay="6")],
    }.items():
        records(spark, *rows).write.parquet(f"{tmp_path}/{name}")

    run(
        "clean-stream --deliveries ~/first --table ~/flights --checkpoints ~/checkpoints --catch-up"
    )
    run("reload --raw-table ~/reissued --table ~/flights --since 2023-02")
    run(
        "refresh-report --raw-table ~/corrected --table ~/flights --to ~/out --prefix '' --publish-first"
    )
    run("upsert --raw-table ~/corrected --table ~/flights")
    run("append --raw-table ~/reissued --table ~/flights")

    assert column(flight_table(spark, f"{tmp_path}/flights").read(), "ARR_DELAY") == [
        1,
        2,
        6,
    ]
    assert column(
        ParquetFolder(f"{tmp_path}/out").read(spark, report.MONTHLY_DELAY_REPORT),
        "AVG_ARR_DELAY",
    ) == [2, 3]


def test_publishes_named_query(spark, small_data_dir, tmp_path, run):
    run(f"query training_guard --data {small_data_dir} --to ~/out")
    assert column(spark.read.parquet(f"{tmp_path}/out/training_guard"), "model") == [
        "cancellation",
        "delay",
    ]


@pytest.mark.parametrize(
    "command",
    ["", "report --table t", "report --table t --to a --search b", "query x --data d"],
)
def test_rejects_invalid_arguments(command):
    with pytest.raises(SystemExit):
        cli.build_parser().parse_args(command.split())
