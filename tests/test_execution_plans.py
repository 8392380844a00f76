"""Check physical plans for performance problems that would not show up on small datasets."""

import re
from types import SimpleNamespace

import pytest
from pyspark.sql import DataFrameWriter

from tarmac.ml.features import FeatureCoding, as_examples
from tarmac.ml.linear import LinearModel
from tarmac.ml.ranking import rank_flights_by_risk
from tarmac.plans.clean import store_clean
from tarmac.plans.deliveries import read_flights_for_dates
from tarmac.queries import cleaning, dashboards, models, quality, reports
from tarmac.runtime import checkpoint_root, session_settings
from tarmac.sources.dataset import flight_history, live_messages, raw_flights
from tarmac.sources.parquet_table import flight_table
from tarmac.streaming.events import prepare_events, find_invalid_messages, to_messages
from tests.builders import flight, flights

HUGE_METHOD_LIMIT = 8000


def final_plan(df):
    """Execute the DataFrame and return its final physical plan after adaptive query execution (AQE)."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .rpartition("\n+- == Initial Plan")[0]
    )


def initial_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_report_uses_column_pruning_and_predicate_pushdown(spark, small_data_dir):
    plan = initial_plan(reports.distance_total(spark, small_data_dir))
    assert (
        "PushedFilters: [IsNotNull(DISTANCE)], ReadSchema: struct<OP_CARRIER:string,DISTANCE:float>"
        in plan
    )


@pytest.mark.parametrize(
    ("query", "shuffles"),
    [
        (models.sample_rows, 0),
        (cleaning.clean_flights, 1),
        (dashboards.delay_causes, 1),
        (cleaning.clean_row_counts, 2),
        (reports.delay_streaks, 2),
        (reports.route_max_delay_streak, 2),
        (dashboards.route_reports, 2),
        (dashboards.delay_propagation_chains, 3),
    ],
    ids=lambda value: getattr(value, "__name__", None),
)
def test_query_has_single_scan_and_expected_shuffle_count(
    spark, small_data_dir, query, shuffles
):
    plan = initial_plan(query(spark, small_data_dir))
    assert (plan.count("FileScan"), plan.count("Exchange")) == (1, shuffles)


def test_offset_gap_detection_reuses_scan_across_levels(spark, small_data_dir):
    assert (
        final_plan(quality.topic_offset_gaps(spark, small_data_dir)).count("FileScan")
        == 1
    )


def test_filters_do_not_reparse_messages(spark, small_data_dir):
    assert (
        initial_plan(find_invalid_messages(live_messages(spark, small_data_dir))).count(
            "from_json(StructField(FL_DATE"
        )
        == 1
    )


def test_risk_ranking_applies_window_group_limit_before_shuffle(spark, small_data_dir):
    encoding = FeatureCoding.learn(as_examples(flights(spark, flight()), "IS_DELAY"))
    plan = final_plan(
        rank_flights_by_risk(
            flight_history(spark, small_data_dir),
            LinearModel(encoding, (1.0,) * 5, 0.0),
        )
    )
    assert re.search("WindowGroupLimit.*Partial", plan) and plan.count("FileScan") == 1


def test_flight_table_partitions_are_pruned_to_delivery_months(spark, tmp_path):
    table = flight_table(spark, str(tmp_path))
    table.replace(flights(spark, flight("2023-01-01"), flight("2023-02-01")))
    existing_df = table.read_partitions_of(
        flights(spark, flight("2023-01-09"), flight("2024-02-01"))
    )
    assert existing_df.count() == 1 and all(
        "YEAR=2023/MONTH=1/" in path for path in existing_df.inputFiles()
    )
    assert table.read_partitions_of(flights(spark, flight("2024-02-01"))).count() == 0


def test_date_filter_is_pushed_down_for_small_delivery(spark, tmp_path):
    table = flight_table(spark, f"{tmp_path}/flights")
    table.replace(flights(spark, flight("2023-01-09"), flight("2023-01-01")))
    existing_df = read_flights_for_dates(flights(spark, flight("2023-01-09")), table)
    assert (
        "EqualTo(FL_DATE,2023-01-09)" in initial_plan(existing_df)
        and existing_df.count() == 1
    )
    assert [row.DAYOFMONTH for row in table.read().collect()] == [1, 9]


def test_clean_table_is_written_with_one_shuffle(
    spark, small_data_dir, tmp_path, monkeypatch
):
    plans, original_save = [], DataFrameWriter.save

    def capture_plan_and_save(writer, *args):
        plans.append(initial_plan(writer._df))
        original_save(writer, *args)

    monkeypatch.setattr(DataFrameWriter, "save", capture_plan_and_save)
    store_clean(
        raw_flights(spark, small_data_dir), flight_table(spark, f"{tmp_path}/flights")
    )
    assert [plan.count("Exchange") for plan in plans] == [1]


def test_parsing_codegen_stays_below_jit_huge_method_limit(
    spark, small_data_dir, capsys
):
    with session_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        cleaning.clean_flights(spark, small_data_dir).explain("codegen")
        to_messages(prepare_events(raw_flights(spark, small_data_dir))).explain(
            "codegen"
        )
    assert (
        max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)))
        < HUGE_METHOD_LIMIT
    )


@pytest.mark.parametrize(
    "master", ["yarn", "spark://master.example:7077", "local-cluster[2,1,1024]"]
)
def test_cluster_requires_shared_checkpoint_dir(master):
    session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master=master, getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        checkpoint_root(session)
