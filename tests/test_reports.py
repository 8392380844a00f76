from datetime import date, timedelta
from itertools import groupby

import pyarrow.parquet as pq
from hypothesis import given, settings
from hypothesis import strategies as st

from tarmac.operators import (
    causes,
    hotspots,
    quality,
    reports,
    serving,
    streaks,
    trends,
)
from tarmac.plans import report
from tarmac.sources.destinations import ParquetFolder
from tarmac.sources.parquet_table import flight_table
from tests.builders import (
    column,
    flight,
    flights,
    record,
    records,
    collect_sorted_tuples,
)


def test_reports_count_flags_equal_to_one_and_live_stats_sum_flags(spark):
    flights_df = flights(
        spark,
        *(
            flight(CANCELLED=flag, DIVERTED=None, DISTANCE=None)
            for flag in (1, 0, None, 2)
        ),
    )
    assert collect_sorted_tuples(
        reports.build_carrier_report(flights_df, "canc_div", "total")
    ) == [("AA", 25.0, 1, 0.0, 0, 4)]
    assert (
        collect_sorted_tuples(reports.build_carrier_report(flights_df, "dist", "total"))
        == []
    )
    assert collect_sorted_tuples(serving.monthly_stats(flights_df)) == [
        ("AA", 2023, 3, 0.0, 0.0, 3, None, None)
    ]


def test_rerun_overwrites_all_reports_and_sorts_when_requested(
    spark, tmp_path, job_log
):
    destination = ParquetFolder(str(tmp_path))
    report.publish_carrier_reports(
        flights(spark, flight(OP_CARRIER="stale", ARR_DELAY=1.0)), destination, "x_"
    )
    days = ("2023-02-01", "2022-12-01", "2023-01-01")
    flights_df = flights(
        spark,
        *(
            flight(day, OP_CARRIER=code, ARR_DELAY=1.0)
            for day in days
            for code in ("B", "A")
        ),
    )

    published_reports = report.publish_carrier_reports(
        flights_df, destination, "x_", ordered=True
    )

    tables = {name: pq.read_table(tmp_path / f"x_{name}") for name in published_reports}
    assert len(tables) == 13 and "Read 6 flights" in job_log.text
    assert all(
        set(table["OP_CARRIER"].to_pylist()) == {"A", "B"} for table in tables.values()
    )
    assert tables["s_dist_year_carrier"].column_names == [
        "OP_CARRIER",
        "YEAR",
        "TOTAL_DISTANCE",
    ]
    for name in ("s_dist_year_month_carrier", "s_canc_div_year_month_carrier"):
        sort_keys = [
            (row["YEAR"], row["MONTH"], row["OP_CARRIER"])
            for row in tables[name].to_pylist()
        ]
        assert sort_keys == sorted(sort_keys)


def test_refresh_upserts_only_affected_rows_and_is_idempotent(
    spark, tmp_path, either_join
):
    table = flight_table(spark, f"{tmp_path}/flights")
    destination = ParquetFolder(f"{tmp_path}/reports")
    null_carrier_flight = flight("2023-02-01", OP_CARRIER=None)
    table.replace(
        flights(
            spark,
            flight("2022-01-01"),
            flight("2023-01-01"),
            null_carrier_flight,
            null_carrier_flight,
        )
    )
    report.publish_monthly_delay(table.read(), destination, prefix="")
    revised_record = record(
        "2023-02-01", IATA_CODE_Reporting_Airline=None, ArrDelay="9"
    )
    raw_df = records(
        spark,
        record("2023-01-01"),
        revised_record,
        revised_record,
        record("2023-03-01", ArrDelay=None),
    )

    for _ in range(2):
        changes_df = report.refresh_monthly_delay(
            raw_df, table, destination, prefix="", store=False
        )
        assert collect_sorted_tuples(changes_df, "MONTH", "ACTION") == [
            (2, "updated"),
            (3, "inserted"),
        ]
        assert collect_sorted_tuples(
            destination.read(spark, report.MONTHLY_DELAY_REPORT)
        ) == [
            (None, 2023, 2, 0.0, 3.0),
            ("AA", 2022, 1, 0.0, 0.0),
            ("AA", 2023, 1, 0.0, 0.0),
            ("AA", 2023, 3, 0.0, None),
        ]


def test_incremental_refreshes_match_recomputed_mean(spark, tmp_path):
    table = flight_table(spark, f"{tmp_path}/flights")
    destination = ParquetFolder(f"{tmp_path}/reports")
    table.replace(flights(spark, flight()))
    report.publish_monthly_delay(table.read(), destination, prefix="")
    for delay in ("30", "90", "90"):
        report.refresh_monthly_delay(
            records(spark, record(ArrDelay=delay)), table, destination, prefix=""
        )
    assert collect_sorted_tuples(
        destination.read(spark, report.MONTHLY_DELAY_REPORT), "AVG_ARR_DELAY"
    ) == [(40,)]
    assert report.MONTHLY_DELAY_REPORT not in report.publish_carrier_reports(
        table.read(), destination, prefix=""
    )


def test_refresh_reads_input_only_once(spark, tmp_path):
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(batch.num_rows)
            yield batch

    raw_df = records(spark, record())
    table = flight_table(spark, f"{tmp_path}/flights")
    destination = ParquetFolder(f"{tmp_path}/reports")
    report.refresh_monthly_delay(
        raw_df.mapInArrow(count_rows, raw_df.schema), table, destination
    )
    assert rows_read.value == 1


def test_speed_layer_is_served_only_after_last_batch_month(spark):
    live_df = flights(
        spark,
        flight("2023-12-31", OP_CARRIER="BB"),
        flight("2024-01-01"),
        flight(YEAR=None, MONTH=None),
    )

    def merge_with_history(*history):
        merged_df = serving.merge_layers(
            serving.monthly_stats(flights(spark, *history)),
            serving.monthly_stats(live_df),
        )
        return collect_sorted_tuples(merged_df, "OP_CARRIER", "MONTH", "LAYER")

    assert merge_with_history(flight("2023-12-01")) == [
        ("AA", 1, "speed"),
        ("AA", 12, "batch"),
    ]
    assert merge_with_history() == [("AA", 1, "speed"), ("BB", 12, "speed")]


@settings(max_examples=8, deadline=None, derandomize=True, database=None)
@given(
    st.lists(
        st.sampled_from([[5], [9, -1], [3, None], [], [None], [4, -4], [-2]]),
        min_size=24,
        max_size=24,
    )
)
def test_streaks_across_year_boundary_match_python_reference(spark, delays_by_day):
    delays_by_date = {
        date(2022, 12, 20) + timedelta(offset): delays
        for offset, delays in enumerate(delays_by_day)
    }
    expected = []
    for year in (2022, 2023):
        non_null_delays = {
            day: [delay for delay in delays_by_date[day] if delay is not None]
            for day in delays_by_date
            if day.year == year
        }
        runs = [
            list(run)
            for is_delayed, run in groupby(
                non_null_delays, lambda day: sum(non_null_delays[day]) > 0
            )
            if is_delayed
        ]
        if runs:
            last_date = max(day for day in non_null_delays if non_null_delays[day])
            expected.append(
                (
                    year,
                    max(runs, key=len),
                    last_date,
                    len(runs[-1]) if runs[-1][-1] == last_date else 0,
                )
            )

    flights_df = flights(
        spark,
        *(
            flight(day, OP_CARRIER=None, ARR_DELAY=delay)
            for day in delays_by_date
            for delay in delays_by_date[day]
        ),
    )
    assert collect_sorted_tuples(
        streaks.longest_and_current_streak(streaks.daily_arrival_delay(flights_df))
    ) == [
        (None, year, len(longest_run), last_date, current_length)
        for year, longest_run, last_date, current_length in expected
    ]
    assert collect_sorted_tuples(
        streaks.longest_route_streak(flights_df),
        "YEAR",
        "MAX_CONSEC_DELAY_DAYS",
        "STREAK_START",
    ) == [
        (year, len(longest_run), longest_run[0]) for year, longest_run, _, _ in expected
    ]


def test_rolling_delay_is_flight_weighted_over_calendar_day_window(spark):
    delays = [
        ("2022-12-29", 0.0),
        ("2022-12-29", 0.0),
        ("2023-01-04", 9.0),
        ("2023-01-05", None),
        ("2023-02-01", None),
    ]
    rolling_df = trends.rolling_delay(
        flights(spark, *(flight(day, ARR_DELAY=delay) for day, delay in delays))
    )
    assert [row[2:] for row in collect_sorted_tuples(rolling_df)] == [
        (2, 0.0),
        (3, 3.0),
        (2, 9.0),
        (1, None),
    ]


def test_year_over_year_is_null_when_previous_year_is_missing(spark):
    flights_df = flights(
        spark,
        *(
            flight(f"{year}-01-01", OP_CARRIER=None, ARR_DELAY=year)
            for year in (2020, 2022, 2023)
        ),
    )
    prev_year_delays = collect_sorted_tuples(
        trends.year_over_year(flights_df), "YEAR", "PREV_AVG_ARR_DELAY"
    )
    assert prev_year_delays == [(2020, None), (2022, None), (2023, 2022)]


def test_tied_carriers_share_a_rank_and_leave_a_gap(spark):
    delays = [("A", 1.0), ("B", 0.0), ("B", 2.0), ("C", 9.0), (None, 99.0), ("D", None)]
    flights_df = flights(
        spark, *(flight(OP_CARRIER=code, ARR_DELAY=delay) for code, delay in delays)
    )
    ranking_df = trends.monthly_ranking(flights_df)
    assert collect_sorted_tuples(
        ranking_df, "OP_CARRIER", "DELAY_RANK", "MONTH_AVG_ARR_DELAY"
    ) == [("A", 1, 3), ("B", 1, 3), ("C", 3, 3)]


def test_worst_routes_break_ties_by_code_point_and_ignore_early_flights(spark):
    delays = [("a", 5.0), ("Z", 5.0), ("M", 6.0), ("M", -60.0), (None, 99.0)]
    flights_df = flights(
        spark, *(flight(ORIGIN=code, ARR_DELAY=delay) for code, delay in delays)
    )
    worst_routes_df = hotspots.worst_routes(flights_df, top=2)
    assert collect_sorted_tuples(worst_routes_df, "ROUTE_RANK", "ORIGIN") == [
        (1, "M"),
        (2, "Z"),
    ]


def test_cause_shares_are_null_for_month_without_delay_minutes(spark):
    shares_df = causes.summarise_delay_causes(flights(spark, flight(NAS_DELAY=-3.0)))
    assert (
        collect_sorted_tuples(shares_df, "N_FLIGHTS", "DELAY_MINUTES", "SHARE_PERC")
        == [(0, 0.0, None)] * 5
    )


def test_null_carrier_flights_extend_expected_month_range(spark):
    flights_df = flights(
        spark, flight("2022-12-31", OP_CARRIER=None), flight("2023-02-01")
    )
    assert column(quality.find_carrier_missing_months(flights_df), "MONTH") == [1, 12]
