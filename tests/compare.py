"""Helpers to read and compare results, ignoring row order and floating-point rounding errors."""

import json
import math
from pathlib import Path
from urllib.parse import unquote, urlparse

import duckdb
import pyarrow as pa

TOLERANCE = 1e-9


def run_sql(statement: str, data_dir) -> pa.Table:
    with duckdb.connect() as connection:
        for table_path in Path(data_dir).glob("*.parquet"):
            files = table_path / "*.parquet" if table_path.is_dir() else table_path
            connection.execute(
                f"CREATE VIEW {table_path.stem} AS FROM read_parquet('{files}')"
            )
        return pa.table(connection.sql(statement))


def read_json_records(snapshot, name: str) -> list[dict]:
    texts = (
        Path(unquote(urlparse(file).path)).read_text("utf-8")
        for file in snapshot.read(name).inputFiles()
    )
    return [json.loads(line) for text in texts for line in text.splitlines()]


def assert_same_rows(actual, expected, tolerance: float = TOLERANCE) -> None:
    """Assert that rows match in any order. Accepts DataFrames, Arrow tables, and lists of dicts or tuples."""
    actual, expected = _rows(actual), _rows(expected)
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"
    for actual_row, expected_row in zip(
        sorted(actual, key=_sort_key), sorted(expected, key=_sort_key)
    ):
        assert _is_close(
            actual_row, expected_row, tolerance
        ), f"\n     got {actual_row}\nexpected {expected_row}"


def _rows(result) -> list:
    if hasattr(result, "toArrow"):
        result = result.toArrow()
    return [
        _normalize_value(row)
        for row in (result.to_pylist() if isinstance(result, pa.Table) else result)
    ]


def _normalize_value(value):
    if isinstance(value, dict):
        value = list(value.values())
    return (
        tuple(map(_normalize_value, value))
        if isinstance(value, (list, tuple))
        else value
    )


def _sort_key(row: tuple) -> list[str]:
    return [
        str(value) for value in row if not isinstance(value, (float, tuple, type(None)))
    ]


def _is_close(actual, expected, tolerance: float) -> bool:
    if isinstance(actual, tuple) and isinstance(expected, tuple):
        return len(actual) == len(expected) and all(
            _is_close(*pair, tolerance) for pair in zip(actual, expected)
        )
    if isinstance(actual, float) and isinstance(expected, (int, float)):
        return math.isclose(actual, expected, rel_tol=tolerance, abs_tol=tolerance)
    return actual == expected
