"""Half-open intervals within documents."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from landfall.llm.arrays import to_list_array

SPAN_SCHEMA = "doc_id long, start int, stop int"
SPAN_ARRAY_TYPE = "array<struct<start: int, stop: int>>"


def merge_spans(spans: DataFrame, keys: Sequence[str] = ("doc_id",)) -> DataFrame:
    """Merge overlapping or adjacent intervals, returning one row per key with a sorted `spans` array."""
    preceding_window = (
        Window.partitionBy(*keys)
        .orderBy("start")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    with_max_stop = spans.withColumn("reach", F.max("stop").over(preceding_window))
    is_new_span = F.col("reach").isNull() | (F.col("start") > F.col("reach"))
    starts = F.sort_array(F.collect_list(F.when(is_new_span, F.col("start"))))
    stops = F.array_append(
        F.sort_array(F.collect_list(F.when(is_new_span, F.col("reach")))), F.max("stop")
    )
    merged = F.zip_with(
        starts,
        stops,
        lambda start, stop: F.struct(start.alias("start"), stop.alias("stop")),
    )
    return with_max_stop.groupBy(*keys).agg(merged.alias("spans"))


def build_span_batch(
    doc_ids: np.ndarray, starts: np.ndarray, stops: np.ndarray
) -> pa.RecordBatch:
    return pa.record_batch(
        {
            "doc_id": doc_ids.astype(np.int64),
            "start": starts.astype(np.int32),
            "stop": stops.astype(np.int32),
        }
    )


def flatten_spans(
    span_lists: pa.ListArray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the row index, start and stop of every span in a `SPAN_ARRAY_TYPE` column. Null lists count as empty."""
    spans = span_lists.flatten()
    row_indices = np.repeat(
        np.arange(len(span_lists)), span_lists.value_lengths().fill_null(0).to_numpy()
    )
    return row_indices, spans.field("start").to_numpy(), spans.field("stop").to_numpy()


def nest_spans(
    row_indices: np.ndarray, starts: np.ndarray, stops: np.ndarray, n_rows: int
) -> pa.ListArray:
    """Group spans into one list per row. This is the inverse of `flatten_spans`."""
    spans = pa.StructArray.from_arrays(
        [starts.astype(np.int32), stops.astype(np.int32)], ["start", "stop"]
    )
    return to_list_array(np.searchsorted(row_indices, np.arange(n_rows + 1)), spans)
