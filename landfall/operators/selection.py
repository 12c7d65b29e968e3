"""Lead selection for a run: date windows, first-seen ordering, limits and pagination."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from landfall.functions.text import ColumnOrName, is_non_empty, to_column
from landfall.functions.times import DateWindow, date_range
from landfall.operators.ordering import top_n_per_key, with_row_number


def explode_date_range(
    df: DataFrame, start: ColumnOrName, end: ColumnOrName, output_col: str
) -> DataFrame:
    """Repeat each row for every day from `start` to `end`. An inverted or null range produces no rows."""
    return df.withColumn(
        output_col, F.explode(date_range(to_column(start), to_column(end)))
    )


def filter_by_object_type(df: DataFrame, object_type: str) -> DataFrame:
    return df.filter(F.col("__object_type") == object_type)


def filter_updated_in_window(
    df: DataFrame, window: DateWindow, time_zone: str = "UTC"
) -> DataFrame:
    return df.filter(window.holds_instant("date_updated", time_zone))


def select_lead_updates(
    updates: DataFrame, window: DateWindow | None = None
) -> DataFrame:
    """Select the update log rows a lead search would match, with `id` as `lead_id`. Duplicates are kept."""
    lead_updates = filter_by_object_type(updates, "lead").filter(
        is_non_empty("id") & F.col("date_updated").isNotNull()
    )
    if window:
        lead_updates = filter_updated_in_window(lead_updates, window)
    return lead_updates.select(
        "update_id", "org_id", F.col("id").alias("lead_id"), "date_updated"
    )


def distinct_first_seen(
    hits: DataFrame, keys: Sequence[str], order_by: Sequence[ColumnOrName]
) -> DataFrame:
    """Return one row per key, with its minimum `order_by` struct as `first_seen` and its row count as `n_hits`."""
    return hits.groupBy(*keys).agg(
        F.min(F.struct(*order_by)).alias("first_seen"), F.count("*").alias("n_hits")
    )


def number_leads(leads: DataFrame, within: Sequence[str] = ()) -> DataFrame:
    """Add `lead_no`, each lead's 1-based row number in first-seen order."""
    return with_row_number(leads, within, ["first_seen", "lead_id"], "lead_no")


def limit_leads(leads: DataFrame, limit: int, within: Sequence[str] = ()) -> DataFrame:
    """Return the first `limit` leads in first-seen order, with their `lead_no`. A limit of 0 or less keeps all."""
    if limit <= 0:
        return number_leads(leads, within)
    return top_n_per_key(leads, within, ["first_seen", "lead_id"], limit, "lead_no")


def limit_pages_per_slice(
    df: DataFrame,
    slice_keys: Sequence[str],
    order_by: Sequence[ColumnOrName],
    page_size: int,
    max_pages: int,
) -> DataFrame:
    """Return the rows on the first `max_pages` pages of each slice."""
    if max_pages <= 0:
        raise ValueError(f"max_pages must be above 0, not {max_pages}")
    return top_n_per_key(
        df, slice_keys, order_by, page_size * max_pages, "_place"
    ).drop("_place")


def paginate(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[ColumnOrName], page_size: int
) -> DataFrame:
    """Add each row's `page_no` within its key and its `pos` on that page, both 0-based."""
    offset = F.col("_place") - 1
    page_cols = {
        "page_no": F.floor(offset / page_size).cast("int"),
        "pos": (offset % page_size).cast("int"),
    }
    return (
        with_row_number(df, keys, order_by, "_place")
        .withColumns(page_cols)
        .drop("_place")
    )


def pages_needed(n_rows: ColumnOrName, page_size: int) -> Column:
    """Return the number of requests needed to fetch `n_rows` rows. An empty result still takes one request."""
    return F.greatest(F.ceil(to_column(n_rows) / page_size), F.lit(1))
