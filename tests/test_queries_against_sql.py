"""Compare every query that has a SQL equivalent against the DuckDB result."""

import pytest

from tarmac.queries import (
    cleaning,
    dashboards,
    files,
    models,
    quality,
    reports,
    streams,
)
from tarmac.schema import EVENT_COLUMNS
from tests.comparison import assert_same_rows

CASES = [
    (files.csv_header_check, files.CSV_HEADER_CHECK_SQL),
    (files.file_period, files.FILE_PERIOD_SQL),
    (files.missing_months, files.MISSING_MONTHS_SQL),
    (cleaning.clean_flights, cleaning.CLEAN_FLIGHTS_SQL),
    (cleaning.clean_row_counts, cleaning.CLEAN_ROW_COUNTS_SQL),
    (cleaning.cast_failure_profile, cleaning.CAST_FAILURE_PROFILE_SQL),
    (cleaning.reload_months, cleaning.RELOADED_FLIGHTS_SQL),
    (cleaning.upsert_flight_legs, cleaning.UPSERTED_FLIGHTS_SQL),
    (cleaning.stream_clean_flights, cleaning.CLEAN_FLIGHTS_SQL),
    (quality.conflicting_legs, quality.CONFLICTING_LEGS_SQL),
    (quality.carrier_missing_months, quality.CARRIER_MISSING_MONTHS_SQL),
    (quality.batch_speed_reconciliation, quality.RECONCILIATION_SQL),
    (quality.zero_fill_bias, quality.ZERO_FILL_BIAS_SQL),
    (quality.topic_offset_gaps, quality.TOPIC_OFFSET_GAPS_SQL),
    (reports.delay_total, reports.DELAY_TOTAL_SQL),
    (reports.delay_year, reports.DELAY_YEAR_SQL),
    (reports.delay_year_month, reports.DELAY_YEAR_MONTH_SQL),
    (reports.delay_dayofweek, reports.DELAY_DAYOFWEEK_SQL),
    (reports.disruption_total, reports.DISRUPTION_TOTAL_SQL),
    (reports.disruption_year, reports.DISRUPTION_YEAR_SQL),
    (reports.disruption_year_month, reports.DISRUPTION_YEAR_MONTH_SQL),
    (reports.disruption_dayofweek, reports.DISRUPTION_DAYOFWEEK_SQL),
    (reports.distance_total, reports.DISTANCE_TOTAL_SQL),
    (reports.distance_year, reports.DISTANCE_YEAR_SQL),
    (reports.distance_year_month, reports.DISTANCE_YEAR_MONTH_SQL),
    (reports.distance_dayofweek, reports.DISTANCE_DAYOFWEEK_SQL),
    (reports.daily_arrival_delay, reports.DAILY_ARRIVAL_DELAY_SQL),
    (reports.delay_streaks, reports.DELAY_STREAKS_SQL),
    (reports.max_delay_streak, reports.MAX_DELAY_STREAK_SQL),
    (reports.route_max_delay_streak, reports.ROUTE_MAX_DELAY_STREAK_SQL),
    (reports.carrier_reports_job, reports.CARRIER_REPORTS_SQL),
    (reports.refresh_monthly_report, reports.REFRESHED_MONTHLY_REPORT_SQL),
    (reports.batch_layer_job, reports.MONTHLY_REPORTS_OF_RAW_SQL),
    (dashboards.delay_trend, dashboards.DELAY_TREND_SQL),
    (dashboards.carrier_rolling_delay, dashboards.CARRIER_ROLLING_DELAY_SQL),
    (dashboards.carrier_year_over_year, dashboards.CARRIER_YEAR_OVER_YEAR_SQL),
    (dashboards.carrier_monthly_ranking, dashboards.CARRIER_MONTHLY_RANKING_SQL),
    (dashboards.airport_delay_hotspots, dashboards.AIRPORT_DELAY_HOTSPOTS_SQL),
    (dashboards.route_reports, dashboards.ROUTE_REPORTS_SQL),
    (dashboards.hourly_delay_heatmap, dashboards.HOURLY_DELAY_HEATMAP_SQL),
    (dashboards.worst_routes_per_carrier, dashboards.WORST_ROUTES_SQL),
    (dashboards.delay_causes, dashboards.DELAY_CAUSES_SQL),
    (dashboards.cancellation_reasons, dashboards.CANCELLATION_REASONS_SQL),
    (dashboards.delay_propagation_chains, dashboards.DELAY_PROPAGATION_CHAINS_SQL),
    (models.delay_training_set, models.DELAY_TRAINING_SET_SQL),
    (models.cancellation_training_set, models.CANCELLATION_TRAINING_SET_SQL),
    (models.training_guard, models.TRAINING_GUARD_SQL),
    (models.index_carrier, models.CARRIER_INDEX_SQL),
    (models.assemble_features, models.ASSEMBLED_FEATURES_SQL),
    (models.scale_features, models.SCALED_FEATURES_SQL),
    (models.prediction_outcomes, models.PREDICTION_OUTCOMES_SQL),
    (models.prediction_metrics, models.PREDICTION_METRICS_SQL),
    (streams.topic_echo_job, streams.TOPIC_COPY_SQL),
    (streams.stream_decode_events, streams.DECODED_EVENTS_SQL),
    (streams.stream_score_fallback, streams.UNSCORED_EVENTS_SQL),
    (streams.stream_monthly_stats, streams.LIVE_MONTHLY_STATS_SQL),
    (streams.replay_to_stats_job, streams.REPLAYED_MONTHLY_STATS_SQL),
    (streams.merged_monthly_stats, streams.MERGED_MONTHLY_STATS_SQL),
    (streams.stream_quarantine, streams.QUARANTINE_SQL),
    (streams.stream_latest_flights, streams.LATEST_FLIGHTS_SQL),
    (streams.stream_hourly_monitor, streams.AIRPORT_HOURS_SQL),
    (streams.stream_vs_route_history, streams.ROUTE_MONTHS_SQL),
    (streams.stream_delay_streaks, streams.LIVE_DELAY_STREAKS_SQL),
]


@pytest.fixture(scope="module")
def tables(data_dir):
    return data_dir


@pytest.mark.parametrize(
    ("query", "sql"), CASES, ids=[query.__name__ for query, _ in CASES]
)
def test_query_matches_reference_sql(result_of, duck, query, sql):
    assert_same_rows(result_of(query), duck.sql(sql))


def test_published_events_match_reference_sql(spark, data_dir, duck):
    published_df = streams.publish_events_job(spark, data_dir).select(
        "MESSAGE_KEY", *EVENT_COLUMNS
    )
    reference_sql = (
        f"SELECT nullif(FL_DATE, '') AS MESSAGE_KEY, * FROM ({streams.SENT_EVENTS_SQL})"
    )
    assert_same_rows(published_df, duck.sql(reference_sql))
