"""Derive the leads that a run would fetch from the update log."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from landfall.functions.text import is_non_empty
from landfall.functions.times import (
    DateWindow,
    valid_zone_or_null,
    local_date,
    utc_date,
)
from landfall.operators.joins import lookup_join
from landfall.operators.selection import (
    limit_pages_per_slice,
    distinct_first_seen,
    select_lead_updates,
    number_leads,
)
from landfall.sources.endpoints import SEARCH


def build_numbered_worklist(
    updates: DataFrame, window: DateWindow, progress_interval: int = 100
) -> DataFrame:
    """Return the window's distinct leads, numbered across all orgs by first update day and then arrival order."""
    lead_updates = select_lead_updates(updates, window).distinct()
    leads = distinct_first_seen(
        lead_updates, ["lead_id"], [utc_date("date_updated").alias("day"), "update_id"]
    )
    return number_leads(leads).select(
        "lead_id",
        F.col("first_seen.day").alias("first_day"),
        F.col("first_seen.update_id").alias("first_update_id"),
        "n_hits",
        "lead_no",
        (F.col("lead_no") % progress_interval == 0).alias("is_progress_mark"),
    )


def get_leads_by_local_day(
    updates: DataFrame, orgs: DataFrame, window: DateWindow
) -> DataFrame:
    """Return the leads updated on each day of the window in their org's time zone, falling back to UTC."""
    time_zones = orgs.select("org_id", valid_zone_or_null("time_zone").alias("zone"))
    # UTC offsets are under 24 hours, so the scan only needs one extra day on each side of the window.
    lead_updates = lookup_join(
        select_lead_updates(updates, window.widened(1)).distinct(),
        time_zones,
        "org_id",
        "left",
    )
    return (
        lead_updates.withColumn(
            "local_day", local_date("date_updated", F.coalesce("zone", F.lit("UTC")))
        )
        .filter(window.holds_day("local_day"))
        .groupBy("org_id", "local_day", "lead_id")
        .agg(
            F.count("*").alias("n_updates"), F.max("date_updated").alias("last_updated")
        )
    )


def compute_page_cap_losses(
    updates: DataFrame, page_size: int, max_pages: int
) -> DataFrame:
    """Count the results a daily page cap keeps and drops per org and day. The cap applies before lead deduplication."""
    day_keys = ["org_id", "search_day"]
    hits = (
        select_lead_updates(updates)
        .distinct()
        .withColumn("search_day", utc_date("date_updated"))
    )
    total_counts = hits.groupBy(*day_keys).agg(
        F.count("*").alias("n_hits"), F.count_distinct("lead_id").alias("n_leads")
    )
    capped_counts = (
        limit_pages_per_slice(
            hits, day_keys, ["update_id"], SEARCH.page_size(page_size), max_pages
        )
        .groupBy(*day_keys)
        .agg(
            F.count("*").alias("n_kept"),
            F.count_distinct("lead_id").alias("n_leads_kept"),
            F.max("update_id").alias("last_update_id"),
        )
    )
    return total_counts.join(capped_counts, day_keys).select(
        *day_keys,
        "n_hits",
        "n_kept",
        "n_leads_kept",
        (F.col("n_leads") - F.col("n_leads_kept")).alias("n_leads_lost"),
        "last_update_id",
        (F.col("n_kept") < F.col("n_hits")).alias("truncated"),
    )


def compare_modes(
    updates: DataFrame, events: DataFrame, window: DateWindow
) -> DataFrame:
    """Measure the overlap between leads found by search and leads in the change feed, per org and day."""
    search_leads = select_lead_updates(updates, window).select(
        "org_id",
        "lead_id",
        utc_date("date_updated").alias("check_day"),
        F.lit(True).alias("by_search"),
    )
    event_leads = events.filter(
        is_non_empty("lead_id") & window.holds_instant("published_at")
    ).select(
        "org_id",
        "lead_id",
        utc_date("published_at").alias("check_day"),
        F.lit(False).alias("by_search"),
    )
    in_window = F.col("in_window")
    in_events = F.col("in_events")
    return (
        search_leads.unionByName(event_leads)
        .groupBy("org_id", "check_day", "lead_id")
        .agg(
            F.bool_or("by_search").alias("in_window"),
            F.bool_or(~F.col("by_search")).alias("in_events"),
        )
        .groupBy("org_id", "check_day")
        .agg(
            F.count_if(in_window & in_events).alias("n_both"),
            F.count_if(~in_events).alias("n_window_only"),
            F.count_if(~in_window).alias("n_event_only"),
            (F.count_if(in_window & in_events) / F.count("*")).alias("agreement"),
        )
    )
