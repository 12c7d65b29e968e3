"""Analytical queries over landed activities."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from landfall.functions.json import with_json_fields, with_column_evaluated_once
from landfall.functions.text import blank_to_null, is_non_empty
from landfall.functions.times import activity_time, micros_between, utc_date
from landfall.operators.ordering import as_of_join
from landfall.operators.selection import paginate
from landfall.operators.versions import (
    VERSION_ORDER,
    RECORD_KEY,
    select_records_with_id,
    get_latest_snapshot,
    dedup_by_key,
)
from landfall.sources.endpoints import ACTIVITY


def select_activities_with_time(activities: DataFrame, *columns: str) -> DataFrame:
    """Select `id`, `lead_id`, `activity_time` and the given columns from exported activities, dropping duplicates."""
    with_time = with_column_evaluated_once(activities, "activity_time", activity_time())
    return with_time.select("id", "lead_id", "activity_time", *columns).distinct()


def daily_rollup(landed: DataFrame) -> DataFrame:
    """Roll up activity volume by day and type, by day, and overall, using each activity's latest version."""
    latest = get_latest_snapshot(
        select_records_with_id(landed).select(*RECORD_KEY, *VERSION_ORDER)
    )
    parsed = with_json_fields(
        latest,
        "payload",
        ["lead_id", "_type", "direction", "activity_at", "date_created"],
    )
    grain = (
        F.when(F.grouping("activity_day") == 1, "all")
        .when(F.grouping("_type") == 1, "day")
        .otherwise("day_type")
    )
    return (
        parsed.withColumn("activity_day", utc_date(activity_time()))
        .rollup("activity_day", "_type")
        .agg(
            grain.alias("grain"),
            F.count("*").alias("n_activities"),
            F.count_distinct(blank_to_null("lead_id")).alias("n_leads"),
            F.count_if(F.col("direction") == "inbound").alias("n_inbound"),
        )
        .filter(F.col("n_activities") > 0)
        .select(
            "grain", "activity_day", "_type", "n_activities", "n_leads", "n_inbound"
        )
    )


def lead_summary(leads: DataFrame, activities: DataFrame) -> DataFrame:
    """Return one row per lead with its activity totals, first and last activity times, and latest activity type."""
    is_call = F.col("_type") == "Call"
    has_time = F.col("activity_time").isNotNull()
    metrics = {
        "n_activities": F.count("*"),
        "n_calls": F.count_if(is_call),
        "n_emails": F.count_if(F.col("_type") == "Email"),
        "call_seconds": F.sum(F.when(is_call, F.col("duration"))),
    }
    activity_stats = (
        select_activities_with_time(activities, "_type", "duration")
        .groupBy("lead_id")
        .agg(
            *(metric.alias(name) for name, metric in metrics.items()),
            F.min("activity_time").alias("first_time"),
            F.max("activity_time").alias("last_time"),
            F.max(F.when(has_time, F.struct("activity_time", "id", "_type")))[
                "_type"
            ].alias("last_type"),
        )
    )
    lead_statuses = leads.select(F.col("id").alias("lead_id"), "status_label")
    return lead_statuses.join(activity_stats, "lead_id", "left").fillna(
        0, list(metrics)
    )


def paginate_history(activities: DataFrame, page_size: int) -> DataFrame:
    """Paginate each lead's activities, newest first with null timestamps last. Return one row per page."""
    with_time = select_activities_with_time(activities.filter(is_non_empty("lead_id")))
    paginated = paginate(
        with_time,
        ["lead_id"],
        [F.desc_nulls_last("activity_time"), "id"],
        ACTIVITY.page_size(page_size),
    )
    # Copy each page's first row to the previous page with a null position, which sets that page's `has_more`.
    page_no, pos = F.col("page_no"), F.col("pos")
    target_pages = F.when(
        (pos == 0) & (page_no > 0), F.array(page_no, page_no - 1)
    ).otherwise(F.array(page_no))
    exploded = paginated.withColumn("page", F.explode(target_pages)).withColumn(
        "pos", F.when(F.col("page") == page_no, pos)
    )
    return exploded.groupBy("lead_id", F.col("page").alias("page_no")).agg(
        F.count(pos).cast("int").alias("n_records"),
        F.min_by("id", pos).alias("first_id"),
        F.max_by("id", pos).alias("last_id"),
        F.max_by("activity_time", pos).alias("last_time"),
        F.bool_or(pos.isNull()).alias("has_more"),
    )


def status_at_activity(activities: DataFrame, landed_leads: DataFrame) -> DataFrame:
    """Join each activity to its lead's latest ingested status as of the activity time."""
    documents = select_records_with_id(landed_leads, "status_label").select(
        F.col("id").alias("lead_id"),
        F.col("ingest_ts_utc").alias("document_ts"),
        "payload",
        "status_label",
    )
    statuses = dedup_by_key(documents, ["lead_id", "document_ts"], ["payload"]).drop(
        "payload"
    )
    return as_of_join(
        select_activities_with_time(activities),
        statuses,
        ["lead_id"],
        "activity_time",
        "document_ts",
    )


def response_times(activities: DataFrame) -> DataFrame:
    """Compute the time from each inbound activity to the lead's first strictly later outbound activity."""
    direction = F.col("direction")
    with_lead = activities.filter(is_non_empty("lead_id"))
    inbound = select_activities_with_time(
        with_lead.filter(direction == "inbound")
    ).dropna(subset=["activity_time"])
    outbound = select_activities_with_time(
        with_lead.filter(direction == "outbound"), "user_id"
    ).withColumnsRenamed(
        {"id": "reply_id", "activity_time": "reply_time", "user_id": "reply_user_id"}
    )
    with_replies = as_of_join(
        inbound,
        outbound,
        ["lead_id"],
        "activity_time",
        "reply_time",
        "forward",
        inclusive=False,
    )
    return with_replies.select(
        "id",
        "lead_id",
        F.col("activity_time").alias("inbound_time"),
        "reply_id",
        "reply_user_id",
        micros_between("activity_time", "reply_time").alias("wait_us"),
    )
