"""Order-dependent operators that never sort a whole group in one task.

A plain window sends each group to a single task. These operators first range-partition the rows into evenly
sized partitions, so a large group spans many of them. Windows run within each partition, and one small row
per partition boundary carries the aggregate state forward.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import Literal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from landfall.functions.text import ColumnOrName, quoted
from landfall.storage import stage

# For rank limits up to this value, Spark drops each group's excess rows before the shuffle.
EARLY_LIMIT = 1000

# Aggregate name -> (aggregate function, function that merges in the result from preceding partitions).
_RUNNING_AGGREGATES = {
    "sum": (F.sum, lambda acc, x: F.coalesce(acc + x, x, acc)),
    "max": (F.max, F.greatest),
    "min": (F.min, F.least),
}


def with_running_aggregate(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnOrName],
    value_col: str,
    agg_name: Literal["sum", "max", "min"],
) -> DataFrame:
    """Replace `value_col` with its running aggregate per key, including the current row and ignoring nulls.

    `order_by` should be unique within each key, since tied rows stay in the same partition.
    """
    agg_fn, merge_fn = _RUNNING_AGGREGATES[agg_name]
    # Range boundaries come from sampling, so stage the result to give both downstream plans the same partitions.
    partitioned = stage(
        df.repartitionByRange(*keys, *order_by).withColumn(
            "_slice", F.spark_partition_id()
        )
    )
    join_key = F.struct("_slice", *keys)

    preceding_window = (
        Window.partitionBy(*keys)
        .orderBy("_slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    preceding_totals = (
        partitioned.groupBy("_slice", *keys)
        .agg(agg_fn(value_col).alias("_total"))
        .select(
            join_key.alias("_piece"),
            agg_fn("_total").over(preceding_window).alias("_carried"),
        )
        .filter(F.col("_carried").isNotNull())
    )
    running_window = (
        Window.partitionBy("_slice", *keys)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        partitioned.withColumn(value_col, agg_fn(value_col).over(running_window))
        # Only a partition's first key can continue from an earlier one, so at most one row per partition is broadcast.
        .join(F.broadcast(preceding_totals), join_key == F.col("_piece"), "left")
        .withColumn(value_col, merge_fn(F.col("_carried"), F.col(value_col)))
        .drop("_slice", "_piece", "_carried")
    )


def with_row_number(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnOrName],
    output_col: str,
) -> DataFrame:
    """Add a one-based row number within each key. If `keys` is empty, number the whole table."""
    return with_running_aggregate(
        df.withColumn(output_col, F.lit(1)), keys, order_by, output_col, "sum"
    )


def top_n_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnOrName],
    limit: int,
    rank_col: str,
) -> DataFrame:
    """Return the first `limit` rows per key, with their one-based row number in `rank_col`."""
    if limit > EARLY_LIMIT:
        return with_row_number(df, keys, order_by, rank_col).filter(
            F.col(rank_col) <= limit
        )
    ranked = df.withColumn(
        rank_col, F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    )
    return ranked.filter(F.col(rank_col) <= limit).withColumn(
        rank_col, F.col(rank_col).cast("long")
    )


def as_of_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    left_time_col: str,
    right_time_col: str,
    direction: Literal["backward", "forward"] = "backward",
    inclusive: bool = True,
) -> DataFrame:
    """Join each left row to the nearest right row in time with the same key. Unmatched rows get nulls.

    `backward` matches the latest preceding right row, breaking ties by the greatest values in the other columns.
    `forward` matches the earliest following row, breaking ties by the smallest values. Null keys and times never
    match. Both sides are unioned into one timeline, which avoids generating candidate row pairs.
    """
    right_cols = [
        right_time_col,
        *(
            quoted(name)
            for name in right.columns
            if name not in (*keys, right_time_col)
        ),
    ]
    left_events = left.select(
        *keys,
        F.col(left_time_col).alias("_time"),
        F.lit(inclusive).alias("_second"),
        F.struct("*").alias("_left"),
    )
    right_events = right.dropna(subset=[*keys, right_time_col]).select(
        *keys,
        F.col(right_time_col).alias("_time"),
        F.lit(not inclusive).alias("_second"),
        F.struct(*right_cols).alias("_right"),
    )
    timeline = left_events.unionByName(right_events, allowMissingColumns=True)
    timeline = timeline.withColumn("_tie", F.hash("_left", "_right"))
    sort_fn, agg_name = (
        (F.asc_nulls_first, "max")
        if direction == "backward"
        else (F.desc_nulls_first, "min")
    )
    matched = with_running_aggregate(
        timeline, keys, [sort_fn("_time"), "_second", "_tie"], "_right", agg_name
    )
    return matched.filter(F.col("_left").isNotNull()).select("_left.*", "_right.*")
