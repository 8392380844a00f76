"""Test that every query runs on empty tables."""

import pyarrow.parquet as pq
import pytest

from tarmac.queries import named_queries

TABLES = (
    "flight_history",
    "raw_flights",
    "csv_lines",
    "archive_downloads",
    "landing_files",
    "live_messages",
    "prediction_log",
)
FIXED_ROW_COUNTS = {
    "archive_refetch_list": 120,
    "cast_failure_profile": 20,
    "clean_row_counts": 3,
    "missing_months": 120,
    "train_models_job": 2,
    "training_guard": 2,
}


@pytest.fixture(scope="module")
def tables(tmp_path_factory, small_data_dir):
    folder = tmp_path_factory.mktemp("empty")
    for name in TABLES:
        pq.write_table(
            pq.read_schema(f"{small_data_dir}/{name}.parquet").empty_table(),
            folder / f"{name}.parquet",
        )
    return str(folder)


@pytest.mark.parametrize("query", list(named_queries().values()))
def test_query_on_empty_tables(result_of, query):
    assert result_of(query).num_rows == FIXED_ROW_COUNTS.get(query.__name__, 0)
