"""Flatten JSON pages into one row per record."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from landfall.functions.json import extract_array_field, with_json_fields
from landfall.functions.text import blank_to_null, is_non_empty
from landfall.operators.selection import filter_by_object_type


def unnest_pages(pages: DataFrame) -> DataFrame:
    """Explode the `data` array in each page's `body` into one row per `record`, with a zero-based `pos`.

    Elements that are not JSON objects have no fields, so they are replaced with an empty object.
    """
    passthrough_cols = [
        name for name in pages.columns if name not in ("body", "n_records")
    ]
    records = pages.filter(F.col("n_records") > 0).select(
        *passthrough_cols,
        F.posexplode(extract_array_field("body", "data", "n_records")).alias(
            "pos", "record"
        ),
    )
    return records.withColumn(
        "record",
        F.when(F.col("record").startswith("{"), F.col("record")).otherwise("{}"),
    )


def extract_lead_ids(records: DataFrame) -> DataFrame:
    """Return the `lead_id` and source metadata of each search record that is a lead with a non-empty id."""
    leads = filter_by_object_type(
        with_json_fields(records, "record", ["id", "__object_type"]), "lead"
    )
    return (
        leads.filter(is_non_empty("id"))
        .withColumnRenamed("id", "lead_id")
        .drop("record", "__object_type")
    )


def record_dedup_key() -> Column:
    """Return the deduplication key within a pagination chain: `id`, falling back to a hash of the `record` text."""
    return F.coalesce(blank_to_null("id"), F.sha2("record", 256))


def is_field_missing(field: str, json_col: str = "record") -> Column:
    """Check whether `field` is absent from the JSON. Keys are only inspected when its extracted column is null."""
    return F.col(field).isNull() & ~F.array_contains(
        F.json_object_keys(json_col), field
    )


def backfill_parent_key(
    records: DataFrame,
    field: str,
    json_col: str = "record",
    key_col: str = "request_key",
) -> DataFrame:
    """Fill `field` from `key_col` where it is absent from the JSON. Explicit nulls and other values are preserved."""
    return records.withColumn(
        field,
        F.when(is_field_missing(field, json_col), F.col(key_col)).otherwise(
            F.col(field)
        ),
    )
