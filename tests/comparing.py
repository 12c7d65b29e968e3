"""Helpers for comparing Spark results against DuckDB."""

from __future__ import annotations

from collections import Counter
from pathlib import Path

import duckdb
import pyarrow as pa


def run_sql(sql: str, data_dir: str | Path) -> pa.Table:
    with duckdb.connect() as connection:
        for table_path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(str(table_path)).create_view(table_path.stem)
        return connection.sql(sql).to_arrow_table()


def assert_matches_sql(actual: pa.Table, sql: str, data_dir: str | Path) -> None:
    """Assert that `actual` has the same columns, types and rows as the query result, ignoring row order."""
    actual_table = _normalize_types(actual)
    expected_table = _normalize_types(run_sql(sql, data_dir))
    assert list(zip(actual_table.schema.names, actual_table.schema.types)) == list(
        zip(expected_table.schema.names, expected_table.schema.types)
    )
    actual_rows = _to_row_multiset(actual_table)
    expected_rows = _to_row_multiset(expected_table)
    unexpected = list((actual_rows - expected_rows).elements())
    missing = list((expected_rows - actual_rows).elements())
    assert (len(unexpected), unexpected[:3], len(missing), missing[:3]) == (
        0,
        [],
        0,
        [],
    )


def _normalize_types(table: pa.Table) -> pa.Table:
    data_types = [
        pa.timestamp("us") if pa.types.is_timestamp(data_type) else data_type
        for data_type in table.schema.types
    ]
    return table.cast(pa.schema(zip(table.schema.names, data_types)))


def _to_row_multiset(table: pa.Table) -> Counter:
    rows = zip(*(column.to_pylist() for column in table.columns))
    return Counter(
        tuple(round(value, 9) if isinstance(value, float) else value for value in row)
        for row in rows
    )
