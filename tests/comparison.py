"""Helpers for comparing Spark results with DuckDB results or with each other."""

import json
import math
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame


def connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each Parquet table in ``data_dir``."""
    connection = duckdb.connect()
    for table_path in Path(data_dir).glob("*.parquet"):
        connection.read_parquet(
            str(table_path / "*.parquet" if table_path.is_dir() else table_path)
        ).create_view(table_path.stem)
    return connection


def replay_search_requests(root: Path) -> dict[str, dict]:
    """Replay the indexing requests under ``root`` and return the documents of each index, keyed by ID."""
    indices = {}
    for file in sorted(root.glob("*/batch=*/[!._]*")):
        lines = file.read_text().splitlines()
        if file.suffix == ".http":
            index_name = file.parts[-3]
            assert lines == [
                f"DELETE /{index_name}?ignore_unavailable=true",
                f"PUT /{index_name}",
            ]
            indices[index_name] = {}
            continue
        for action, document in zip(lines[::2], lines[1::2]):
            metadata = json.loads(action)["index"]
            indices.setdefault(metadata["_index"], {})[
                metadata.get("_id", object())
            ] = json.loads(document)
    return indices


def _normalise_arrow_type(arrow_type: pa.DataType) -> pa.DataType:
    if pa.types.is_timestamp(arrow_type):
        return pa.timestamp("us")
    return (
        pa.list_(arrow_type.value_type) if pa.types.is_list(arrow_type) else arrow_type
    )


def _sorted_rows(table: pa.Table) -> list[tuple]:
    """Return sorted rows, using float64 and list columns as the last sort keys so rounding errors cannot reorder them."""
    types = [_normalise_arrow_type(field.type) for field in table.schema]
    column_order = sorted(
        range(len(types)),
        key=lambda i: types[i] == pa.float64() or pa.types.is_list(types[i]),
    )
    rows = zip(
        *(
            column.cast(arrow_type).to_pylist()
            for column, arrow_type in zip(table.columns, types)
        )
    )
    return sorted(
        rows, key=lambda row: [(row[i] is not None, row[i]) for i in column_order]
    )


def _equal(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(left, list | tuple) and isinstance(right, list | tuple):
        return left == right or (
            len(left) == len(right) and all(map(_equal, left, right))
        )
    return left == right


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | duckdb.DuckDBPyRelation
) -> None:
    """Assert that column names, types and rows match, ignoring row order."""
    actual_table = actual.toArrow() if isinstance(actual, DataFrame) else actual
    expected_table = (
        expected.toArrow()
        if isinstance(expected, DataFrame)
        else pa.table(expected.arrow())
    )
    actual_schema, expected_schema = (
        [(f.name, _normalise_arrow_type(f.type)) for f in table.schema]
        for table in (actual_table, expected_table)
    )
    assert (
        actual_schema == expected_schema
    ), f"columns {actual_schema} instead of {expected_schema}"
    assert (
        actual_table.num_rows == expected_table.num_rows
    ), f"{actual_table.num_rows} rows instead of {expected_table.num_rows}"
    for actual_row, expected_row in zip(
        _sorted_rows(actual_table), _sorted_rows(expected_table)
    ):
        assert _equal(
            actual_row, expected_row
        ), f"{actual_row} instead of {expected_row}"
