"""Find and recover activities whose timestamp ties with the last record of a page.

Requesting records strictly before that timestamp skips any ties that did not fit on the page. A live fetch
avoids this by overlapping its pages. For pages fetched with an exclusive cursor, an activity export
identifies the skipped records and supplies the overlap.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from landfall.functions.json import with_json_fields, with_column_evaluated_once
from landfall.functions.times import activity_time, parse_time
from landfall.operators.joins import lookup_join
from landfall.operators.records import record_dedup_key
from landfall.operators.versions import dedup_by_key
from landfall.plans.request_log import received_records
from landfall.sources.endpoints import ACTIVITY
from landfall.sources.recorded import RecordedApi
from landfall.sources.responses import get_successful_responses
from landfall.sources.scan import CHAIN_KEY_COLUMNS, ScanResult
from landfall.storage import stage


def find_skipped_ties(api: RecordedApi, activities: DataFrame) -> DataFrame:
    """Find exported activities whose timestamp equals one of their lead's cursors but that are on none of its pages."""
    lead_id = F.col("request_key").alias("lead_id")
    next_page_responses = get_successful_responses(
        api.attempts(ACTIVITY).filter(F.col("request_cursor") != ""), retry=api.retry
    )
    cursors = next_page_responses.select(
        lead_id, parse_time("request_cursor").alias("cursor_time")
    )
    received = with_json_fields(
        received_records(api, ACTIVITY), "record", ["id"]
    ).select(lead_id, "id")

    activity_times = with_column_evaluated_once(
        activities, "cursor_time", activity_time()
    ).select("id", "lead_id", "cursor_time")
    cursor_ties = lookup_join(
        activity_times, cursors, ["lead_id", "cursor_time"], "left_semi"
    ).distinct()
    return cursor_ties.join(received.distinct(), ["lead_id", "id"], "left_anti").select(
        *activity_times.columns
    )


def get_page_cursors(records: DataFrame) -> DataFrame:
    """Return the `activity_time` of each page's last record by position, which is the cursor for the next page."""
    return records.groupBy(*CHAIN_KEY_COLUMNS, "page_no").agg(
        F.max_by("activity_time", "pos").alias("activity_time")
    )


def paginate_with_overlap(history: ScanResult, activities: DataFrame) -> DataFrame:
    """Rebuild each lead's history with inclusive cursors, deduplicating each activity to the first page that has it.

    The page after a boundary, if it was fetched, is extended with all activities at the boundary timestamp.
    `is_recovered` flags those found only in this overlap. Records without an id are deduplicated by their raw text.
    """
    parsed = with_json_fields(
        history.records, "record", ["id", "activity_at", "date_created"]
    )
    parsed = parsed.withColumns(
        {"identity": record_dedup_key(), "activity_time": activity_time()}
    )
    received = stage(parsed.drop("record", "activity_at", "date_created"))
    pages = lookup_join(
        get_page_cursors(received),
        history.chains.select(*CHAIN_KEY_COLUMNS, "n_pages"),
        CHAIN_KEY_COLUMNS,
    )
    page_boundaries = (
        pages.filter(F.col("page_no") + 1 < F.col("n_pages"))
        .groupBy(*CHAIN_KEY_COLUMNS, "activity_time")
        .agg((F.min("page_no") + 1).alias("page_no"))
    )
    exported = with_column_evaluated_once(activities, "activity_time", activity_time())
    exported = exported.select(
        F.col("lead_id").alias("request_key"), "id", "activity_time"
    )
    overlap = lookup_join(
        exported, page_boundaries, ["request_key", "activity_time"]
    ).withColumn("identity", F.col("id"))

    combined = received.drop("pos").withColumn("is_recovered", F.lit(False))
    combined = combined.unionByName(overlap.withColumn("is_recovered", F.lit(True)))
    return dedup_by_key(
        combined,
        [*CHAIN_KEY_COLUMNS, "identity"],
        ["is_recovered", "page_no"],
        keep="least",
    ).select(
        "org_id",
        F.col("request_key").alias("lead_id"),
        "id",
        "activity_time",
        "page_no",
        "is_recovered",
    )
