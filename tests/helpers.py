"""Helpers for building small test inputs and inspecting results."""

from __future__ import annotations

import json
from datetime import UTC, datetime
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession

from landfall.sources.tables import SCHEMAS
from landfall.storage import create_small_df
from tests.odd_tables import write_tables

NOON = datetime(2025, 8, 24, 12, tzinfo=UTC)


def rows(df: DataFrame, *columns: str | Column) -> list[tuple]:
    """Collect the rows as a sorted list of tuples, with timestamps in UTC."""
    arrow_table = (df.select(*columns) if columns else df).toArrow()
    records = zip(*(column.to_pylist() for column in arrow_table.columns))
    return sorted(
        records, key=lambda row: [(value is not None, value) for value in row]
    )


def evaluate(
    spark: SparkSession, values: list, expression: Column, data_type: str = "string"
) -> list:
    """Evaluate `expression` on a `value` column holding `values`, and return the results in input order."""
    df = create_small_df(
        spark, list(enumerate(values)), f"place int, value {data_type}"
    )
    return [result for _, result in rows(df, "place", expression.alias("result"))]


def attempt(endpoint, key, cursor, body, status=200, number=1, org=1) -> tuple:
    """Build a request log row."""
    body_text = json.dumps(body) if isinstance(body, dict) else body
    return org, endpoint, key, cursor, number, NOON, 10, status, body_text


def table(spark: SparkSession, name: str, values: list[tuple]) -> DataFrame:
    return create_small_df(spark, values, SCHEMAS[name])


def create_data_dir(data_dir: Path, **tables: list[tuple]) -> str:
    """Write the given rows to each named table in `data_dir` and return the directory path."""
    write_tables(data_dir, tables)
    return str(data_dir)


def make_search_page(*lead_ids: str, cursor: str | None = None) -> dict:
    return {
        "data": [{"id": lead_id, "__object_type": "lead"} for lead_id in lead_ids],
        "cursor": cursor,
    }


def list_data_files(directory: str | Path) -> set[Path]:
    return set(Path(directory).rglob("part-*"))


def get_executed_plan(df: DataFrame) -> str:
    """Run the query and return its final physical plan after adaptive query execution (AQE)."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )
