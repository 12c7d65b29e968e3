"""Streaming ingestion of the change feed, the activity histories of changed leads, and fetched pages."""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from landfall.functions.json import with_json_fields
from landfall.functions.text import is_non_empty
from landfall.functions.times import as_utc, utc_date
from landfall.lake.buckets import BucketedTable
from landfall.lake.keyed_table import KeyedTable
from landfall.lake.landing import FILE_ROW_LIMITS, append, append_by_date, stamp_ingest
from landfall.lake.reading import read_landed
from landfall.lake.seen import Deduplicator
from landfall.operators.records import backfill_parent_key, unnest_pages
from landfall.operators.versions import select_records_with_id
from landfall.plans.ingest import ERRORS_DATASET
from landfall.sources.endpoints import ACTIVITY, EVENT
from landfall.sources.responses import ATTEMPT_KEY_COLUMNS, classify_responses
from landfall.sources.scan import CHAIN_KEY_COLUMNS
from landfall.storage import child_path, create_empty_df, stage
from landfall.streaming.jobs import StreamJob, create_landing_job

_LEAD_BUCKETS = 16


def event_dedup_spec() -> Deduplicator:
    return Deduplicator(["event_id"], utc_date("published_at"))


def attempt_dedup_spec() -> Deduplicator:
    return Deduplicator(ATTEMPT_KEY_COLUMNS, utc_date("requested_at"))


def incremental_ingest(
    events: DataFrame, output: str, since: datetime, run_ts: datetime | None = None
) -> StreamJob:
    """Append each change event published after `since` to `events/` exactly once.

    Later runs resume from the checkpoint. It tracks source offsets rather than event time, so late events are kept.
    The ingest timestamp is `run_ts` if given, otherwise the batch's processing time.
    """

    def write_batch(new_events: DataFrame, base_path: str) -> None:
        append(
            stamp_ingest(new_events, _ingest_timestamp(run_ts)),
            child_path(base_path, EVENT.dataset),
        )

    read_result = _make_dataset_reader(
        stamp_ingest(events, _ingest_timestamp(run_ts)), output, EVENT.dataset
    )
    recent_events = events.filter(F.col("published_at") > as_utc(since))
    return create_landing_job(
        "events", recent_events, event_dedup_spec(), output, write_batch, read_result
    )


def refresh_touched_leads(
    events: DataFrame,
    activities: BucketedTable,
    output: str,
    since: datetime,
    run_ts: datetime | None = None,
) -> StreamJob:
    """Ingest a lead's full activity history from the export on its first event published at or after `since`.

    The export is already bucketed by `lead_id`, so each batch reads only the buckets containing its leads.
    """

    def write_batch(leads: DataFrame, base_path: str) -> None:
        histories = stamp_ingest(
            activities.rows_of(leads).distinct(), _ingest_timestamp(run_ts)
        )
        append(
            histories,
            child_path(base_path, ACTIVITY.dataset),
            max_rows_per_file=FILE_ROW_LIMITS[ACTIVITY.dataset],
        )

    changed_leads = events.filter(
        is_non_empty("lead_id") & (F.col("published_at") >= as_utc(since))
    ).select("lead_id")
    template_df = stamp_ingest(
        create_empty_df(events.sparkSession, activities.schema),
        _ingest_timestamp(run_ts),
    )
    deduplicator = Deduplicator(
        ["lead_id"], F.pmod(F.xxhash64("lead_id"), F.lit(_LEAD_BUCKETS))
    )
    return create_landing_job(
        "refresh",
        changed_leads,
        deduplicator,
        output,
        write_batch,
        _make_dataset_reader(template_df, output, ACTIVITY.dataset),
    )


def land_pages(responses: DataFrame, output: str) -> StreamJob:
    """Ingest records from activity responses as they arrive, and write failed responses to `errors/`.

    A schema cannot be inferred from an unbounded stream, so each record keeps its full JSON in `payload` alongside
    the declared fields. The ingest timestamp is the request time.
    """
    is_successful = F.col("response_class") == "ok"

    def classify_batch(batch: DataFrame) -> DataFrame:
        return stamp_ingest(
            classify_responses(batch).drop("envelope"), F.col("requested_at")
        )

    def parse_records(batch: DataFrame) -> DataFrame:
        pages = batch.filter(is_successful).select(
            *CHAIN_KEY_COLUMNS, "ingest_ts_utc", "ingest_date", "n_records", "body"
        )
        records = with_json_fields(
            unnest_pages(pages), "record", list(ACTIVITY.declared_fields)
        )
        return (
            backfill_parent_key(records, "lead_id")
            .drop("pos")
            .withColumnRenamed("record", "payload")
        )

    def write_batch(new_responses: DataFrame, base_path: str) -> None:
        batch = stage(classify_batch(new_responses))
        append(
            parse_records(batch),
            child_path(base_path, ACTIVITY.dataset),
            max_rows_per_file=FILE_ROW_LIMITS[ACTIVITY.dataset],
        )
        append(
            batch.filter(~is_successful).drop("n_records", "error_head"),
            child_path(base_path, ERRORS_DATASET),
        )

    activity_responses = responses.filter(F.col("endpoint") == ACTIVITY.name)
    read_result = _make_dataset_reader(
        parse_records(classify_batch(activity_responses)), output, ACTIVITY.dataset
    )
    return create_landing_job(
        "pages",
        activity_responses,
        attempt_dedup_spec(),
        output,
        write_batch,
        read_result,
    )


def apply_changes(events: DataFrame, output: str) -> StreamJob:
    """Upsert change events into a current-state table under `objects/`, keeping the latest event per object.

    Deletes and merges are retained as tombstones, so a late-arriving older event cannot restore the object.
    """
    keys = ["org_id", "object_type", "object_id"]
    changes = events.select(
        *keys, "event_id", "lead_id", "occurred_at", "payload", "event_action"
    )
    table = KeyedTable(
        events.sparkSession,
        child_path(output, "objects"),
        changes.schema,
        keys,
        ["occurred_at", "event_id"],
    )

    def read_current_objects() -> DataFrame:
        return (
            table.read()
            .filter(~F.col("event_action").isin("deleted", "merged"))
            .drop("event_action")
        )

    writer = changes.writeStream.foreachBatch(lambda batch, _: table.merge(batch))
    return StreamJob("objects", writer, output, read_current_objects)


def pass_new_versions(landed: DataFrame, output: str, n_buckets: int = 16) -> StreamJob:
    """Append payloads to `versions/`, deduplicated by org and exact payload.

    The state stores only hashes, bucketed by org into `n_buckets`, since a batch holds many versions from few orgs.
    """

    def write_batch(new_versions: DataFrame, base_path: str) -> None:
        append_by_date(
            select_records_with_id(new_versions, "lead_id"),
            child_path(base_path, "versions"),
        )

    hashed = landed.withColumn("payload_sha256", F.sha2("payload", 256))
    deduplicator = Deduplicator(
        ["org_id", "payload_sha256"], F.pmod(F.xxhash64("org_id"), F.lit(n_buckets))
    )
    read_result = _make_dataset_reader(
        select_records_with_id(hashed, "lead_id"), output, "versions"
    )
    return create_landing_job(
        "versions", hashed, deduplicator, output, write_batch, read_result
    )


def _ingest_timestamp(run_ts: datetime | None) -> datetime | Column:
    return run_ts or F.current_timestamp()


def _make_dataset_reader(
    template_df: DataFrame, output: str, dataset: str
) -> Callable[[], DataFrame]:
    return lambda: read_landed(
        template_df.sparkSession, child_path(output, dataset), template_df.schema
    )
