from bisect import bisect_left, bisect_right

import pytest

from tarmac.operators import sketches
from tarmac.queries import dashboards


def assert_percentiles_are_near(row, sorted_delays):
    n_arrivals = len(sorted_delays)
    assert (row.N_ARRIVALS, row.MAX_ARR_DELAY) == (n_arrivals, sorted_delays[-1])
    for name, quantile in sketches.PERCENTILES.items():
        min_rank = bisect_left(sorted_delays, row[name]) + 1
        max_rank = bisect_right(sorted_delays, row[name])
        rank_tolerance = 0.001 * n_arrivals + 1
        assert (
            min_rank <= max_rank
            and min_rank - rank_tolerance
            <= quantile * n_arrivals
            <= max_rank + rank_tolerance
        )


def test_approx_percentiles_on_flight_history_are_within_tolerance(
    spark, data_dir, duck
):
    groups = duck.sql("""
        SELECT OP_CARRIER, YEAR, MONTH, list(ARR_DELAY ORDER BY ARR_DELAY)
        FROM flight_history WHERE ARR_DELAY IS NOT NULL GROUP BY ALL""").fetchall()
    estimates = {
        row[:3]: row
        for row in dashboards.approx_delay_percentiles(spark, data_dir).collect()
    }
    assert len(estimates) == len(groups)
    for *key, delays in groups:
        assert_percentiles_are_near(estimates[tuple(key)], delays)


def test_approx_distinct_counts_on_flight_history_are_within_tolerance(
    spark, data_dir, duck
):
    exact_counts = duck.sql("""
        SELECT OP_CARRIER, YEAR, count(*), count(DISTINCT ORIGIN || '>' || DEST), count(DISTINCT OP_CARRIER_FL_NUM),
               count(DISTINCT FL_DATE || OP_CARRIER_FL_NUM || '>' || ORIGIN || '>' || DEST)
        FROM flight_history GROUP BY ALL""").fetchall()
    estimates = {
        row[:2]: row[2:]
        for row in dashboards.approx_distinct_flights(spark, data_dir).collect()
    }
    assert estimates == {
        row[:2]: (row[2], *(pytest.approx(count, rel=0.05) for count in row[3:]))
        for row in exact_counts
    }


def test_sketches_for_large_group_merge_accurately_across_partitions(spark):
    n_rows = 200_000
    flights_df = spark.range(n_rows, numPartitions=64).selectExpr(
        "'AA' AS OP_CARRIER",
        "2023 AS YEAR",
        "1 AS MONTH",
        "DATE '2023-01-01' AS FL_DATE",
        f"float(id * 7919 % {n_rows}) AS ARR_DELAY",
        "string(id) AS OP_CARRIER_FL_NUM",
        "string(id % 300) AS ORIGIN",
        "string(id % 301) AS DEST",
    )
    assert_percentiles_are_near(
        sketches.delay_percentiles(flights_df).first(), range(n_rows)
    )
    assert sketches.estimate_distinct_flights(flights_df).first()[3:] == pytest.approx(
        (300 * 301, n_rows, n_rows), rel=0.03
    )
