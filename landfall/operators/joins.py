"""Equi-joins that tolerate skewed join keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

_PARTITION_COUNT_UPPER_BOUND = 2**30


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, on: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join `df`, which may have skewed keys, to a lookup table with few rows per key.

    Adaptive query execution broadcasts the lookup table if it is small at runtime, and otherwise splits skewed
    partitions across tasks. It silently skips the split if the join shares its partitioning with an adjacent
    operator, such as an aggregation on the same key, so this function prevents that reuse.
    """
    join_keys = [on] if isinstance(on, str) else list(on)
    return _clear_partitioning_metadata(
        df.join(_clear_partitioning_metadata(lookup_df), join_keys, how)
    )


def lookup_children(
    keys_df: DataFrame, children: DataFrame, on: str = "lead_id"
) -> DataFrame:
    """Return all child rows for the given keys, regardless of date. Duplicate keys do not duplicate rows."""
    return lookup_join(children, keys_df.select(on), on, "left_semi").select(
        children["*"]
    )


def lookup_parents(
    keys_df: DataFrame, parents: DataFrame, on: str = "lead_id", parent_key: str = "id"
) -> DataFrame:
    """Return the parent row for each given key, if one exists."""
    return lookup_children(
        keys_df.select(keys_df[on].alias(parent_key)), parents, parent_key
    )


def _clear_partitioning_metadata(df: DataFrame) -> DataFrame:
    """Hide the partitioning keys from Spark's planner without changing the partitions or shuffling data."""
    return df.coalesce(_PARTITION_COUNT_UPPER_BOUND)
