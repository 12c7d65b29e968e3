"""Incremental event ingestion from the API: each run fetches every org's events since its saved cursor."""

from __future__ import annotations

import logging
from dataclasses import replace
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landfall.functions.json import with_json_fields
from landfall.functions.text import blank_to_null
from landfall.functions.times import as_utc, to_micros, parse_time, utc_date
from landfall.lake.batches import BatchLog
from landfall.lake.keyed_table import KeyedTable
from landfall.lake.landing import FORMAT_OPTIONS
from landfall.lake.seen import Deduplicator
from landfall.plans.ingest import (
    ERRORS_DATASET,
    LandingResult,
    validate_api_keys,
    build_error_rows,
    land_errors,
    land_records,
)
from landfall.plans.settings import IngestSettings
from landfall.sources.endpoints import EVENT
from landfall.sources.scan import Api
from landfall.storage import child_path

_WRITER = "event_fetch"

log = logging.getLogger(__name__)


def get_cursor_table(spark: SparkSession, output: str) -> KeyedTable:
    """Return the table of each `org_id`'s `cursor`, the high-water mark of its ingested events. It never decreases."""
    schema = "org_id bigint, cursor timestamp_ltz"
    return KeyedTable(
        spark, child_path(output, "_cursors"), schema, ["org_id"], ["cursor"]
    )


def fetch_new_events(
    api: Api,
    orgs: DataFrame,
    settings: IngestSettings,
    since: datetime,
    lookback: timedelta = timedelta(minutes=5),
) -> LandingResult:
    """Append each org's new events to `events/`, and only then advance its cursor. A new org starts at `since`.

    The fetch starts `lookback` before the cursor to catch late-arriving events, and deduplicates against earlier
    runs by `event_id`. Neither that overlap nor an interruption before the cursors are saved causes duplicates.
    If pagination fails for an org, the events fetched so far are kept and its cursor is not advanced.
    """
    spark = orgs.sparkSession
    batch_log = BatchLog(spark, settings.output, _WRITER)
    cursors = get_cursor_table(spark, settings.output)
    batch_log.finish_interrupted()

    authorised_orgs, auth_errors = validate_api_keys(api, orgs)
    start_us = F.greatest(
        F.unix_micros("cursor") - to_micros(lookback),
        F.unix_micros(F.lit(as_utc(since))),
    )
    start_json = F.to_json(
        F.array(F.timestamp_micros(start_us)), FORMAT_OPTIONS["json"]
    )
    org_cursors = authorised_orgs.join(cursors.read(), "org_id", "left")
    scan = api.scan(
        EVENT,
        org_cursors.withColumn("request_key", F.btrim(start_json, F.lit('["]'))),
        settings.page_size,
    )
    errors = auth_errors.unionByName(build_error_rows(scan, EVENT))

    events = with_json_fields(
        scan.records, "record", ["event_id", "published_at"]
    ).withColumns(
        {
            "event_id": F.coalesce(blank_to_null("event_id"), F.sha2("record", 256)),
            "published_at": parse_time("published_at"),
        }
    )
    deduplicator = Deduplicator(["org_id", "event_id"], utc_date("published_at"))
    rows_written = {}

    def write_batch(staging_path: str) -> None:
        new_events = deduplicator.first_arrivals(
            events, settings.output, staging_path, _WRITER
        )
        staging_settings = replace(settings, output=staging_path)
        rows_written[EVENT.dataset] = land_records(
            replace(scan, records=new_events), EVENT, staging_settings
        )
        rows_written[ERRORS_DATASET] = land_errors(errors, staging_settings)

    batch_log.land_once(batch_log.next_number(), write_batch)
    new_cursors = events.groupBy("org_id").agg(F.max("published_at").alias("cursor"))
    cursors.merge(new_cursors.join(errors, "org_id", "left_anti"))
    log.info("fetch of new events wrote %s", rows_written)
    return LandingResult(scan.chains, errors, rows_written)
