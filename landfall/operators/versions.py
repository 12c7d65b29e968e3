"""Deduplication of landed record versions.

Uses aggregates rather than window functions, so the versions of a hot key are reduced before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import Literal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from landfall.functions.json import with_json_fields
from landfall.functions.text import is_non_empty, quoted

RECORD_KEY = ("org_id", "id")
# Versions are ordered by ingest time; the payload is a deterministic tiebreaker within a batch.
VERSION_ORDER = ("ingest_ts_utc", "payload")

Keep = Literal["greatest", "least"]


def dedup_by_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], keep: Keep = "greatest"
) -> DataFrame:
    """Keep the row with the greatest or least `order_by` values per key. The remaining columns break ties."""
    if len(keys) == len(df.columns):
        return df.distinct()
    row = F.struct(
        *order_by,
        *(quoted(name) for name in df.columns if name not in (*keys, *order_by)),
    )
    selected_row = F.max(row) if keep == "greatest" else F.min(row)
    return (
        df.groupBy(*keys)
        .agg(selected_row.alias("_best"))
        .select(*keys, "_best.*")
        .select(*map(quoted, df.columns))
    )


def select_records_with_id(landed: DataFrame, *fields: str) -> DataFrame:
    """Extract `id` and the given payload fields as strings, keeping only rows with a non-blank `id`."""
    return with_json_fields(landed, "payload", ["id", *fields]).filter(
        is_non_empty("id")
    )


def dedup_per_batch(records: DataFrame) -> DataFrame:
    """Keep one version per record key in each write batch."""
    return dedup_by_key(records, [*RECORD_KEY, "ingest_ts_utc"], ["payload"])


def get_latest_snapshot(records: DataFrame) -> DataFrame:
    """Return the latest version for each record key."""
    return dedup_by_key(records, RECORD_KEY, VERSION_ORDER)
