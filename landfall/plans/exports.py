"""The ingest on exports that are already in the lake, where joins take the place of requests."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from landfall.functions.times import DateWindow, as_utc, parse_time, utc_date
from landfall.lake.landing import land, append_datasets, stamp_ingest
from landfall.operators.joins import lookup_children, lookup_parents
from landfall.operators.selection import (
    distinct_first_seen,
    select_lead_updates,
    limit_leads,
)
from landfall.plans.settings import IngestSettings
from landfall.storage import stage


def ingest_from_tables(
    updates: DataFrame,
    activities: DataFrame,
    leads: DataFrame | None,
    settings: IngestSettings,
) -> dict[str, int]:
    """Land the activities, and with details on the documents, of the leads updated in the window.

    Tables have no pages, so the page settings do not apply. Returns the rows written to each dataset.
    """
    order = [utc_date("date_updated").alias("day"), "update_id"]
    selected = distinct_first_seen(
        select_lead_updates(updates, settings.window), ["org_id", "lead_id"], order
    )
    if settings.lead_limit > 0:
        selected = limit_leads(selected, settings.lead_limit, within=["org_id"])
    # Once their size is known, a short list of leads is broadcast and the exports are not shuffled to join.
    keys = stage(selected.select("lead_id"))
    datasets = {"activities": lookup_children(keys, activities).distinct()}
    if settings.fetch_lead_details:
        datasets["leads"] = lookup_parents(keys, leads)
    return _append_with_ingest_metadata(datasets, settings)


def rerun_past_day(
    updates: DataFrame, activities: DataFrame, settings: IngestSettings
) -> dict[str, int]:
    """Land what a run at `settings.run_ts` would have seen, leaving out what the exports gained since."""
    then = as_utc(settings.run_ts)
    existed = F.coalesce(parse_time("date_created") <= then, F.lit(True))
    return ingest_from_tables(
        updates.filter(F.col("date_updated") <= then),
        activities.filter(existed),
        None,
        settings,
    )


def full_load(
    activities: DataFrame, leads: DataFrame, settings: IngestSettings
) -> dict[str, int]:
    """Fill an empty lake with the whole exports, whatever the window. Copies land once."""
    return _append_with_ingest_metadata(
        {"activities": activities.distinct(), "leads": leads}, settings
    )


def ingest_event_log(
    events: DataFrame,
    update_type: str,
    window: DateWindow,
    lead_limit: int,
    path: str,
    run_ts: datetime,
) -> int:
    """The ingest on a generic event log: users are leads, and events of `update_type` are their updates."""
    history = events.filter(F.col("user_id").isNotNull())
    history = history.withColumnsRenamed({"user_id": "lead_id", "event_type": "_type"})
    updates = history.filter(
        (F.col("_type") == update_type) & window.holds_day(F.col("ts").cast("date"))
    )
    selected = stage(
        limit_leads(distinct_first_seen(updates, ["lead_id"], ["event_id"]), lead_limit)
    )
    return land(stamp_ingest(lookup_children(selected, history), run_ts), path)


def _append_with_ingest_metadata(
    datasets: Mapping[str, DataFrame], settings: IngestSettings
) -> dict[str, int]:
    stamped = {
        name: stamp_ingest(rows, settings.run_ts) for name, rows in datasets.items()
    }
    return append_datasets(
        stamped, settings.output, settings.output_format, settings.max_rows_per_file
    )
