"""Curation of append-only landed data into typed tables, current snapshots and change histories."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from landfall.functions.json import (
    raw_to_text,
    json_type,
    extract_raw_fields,
    with_json_fields,
    with_column_evaluated_once,
)
from landfall.functions.text import cast_if_matches, is_blank, is_non_empty
from landfall.functions.times import activity_time
from landfall.lake.keyed_table import KeyedTable
from landfall.lake.landing import append_by_date
from landfall.lake.reading import read_landed
from landfall.operators.versions import (
    VERSION_ORDER,
    RECORD_KEY,
    select_records_with_id,
    dedup_per_batch,
)
from landfall.storage import child_path, stage

_LANDING_METADATA_COLUMNS = ("org_id", "ingest_ts_utc", "ingest_date")


@dataclass(frozen=True)
class ConformResult:
    """The accepted and rejected datasets, read back after validation. Every input row is in exactly one."""

    accepted: DataFrame
    rejected: DataFrame


def conform_activities(landed: DataFrame, output: str) -> ConformResult:
    """Append activities that match the strict schema to `accepted/`, and the rest to `quarantine/` with a reason."""
    field_names = [
        "id",
        "lead_id",
        "_type",
        "activity_at",
        "date_created",
        "duration",
        "direction",
        "status",
        "user_id",
    ]
    typed = with_column_evaluated_once(
        with_json_fields(landed, "payload", field_names, flag="is_object"),
        "activity_time",
        activity_time(),
    )
    typed = typed.withColumn(
        "duration_s", cast_if_matches("duration", r"\d{1,18}", "long")
    )
    reject_reason = (
        F.when(~F.col("is_object"), "not_json")
        .when(is_blank("id"), "no_id")
        .when(is_blank("lead_id"), "no_lead")
        .when(F.col("activity_time").isNull(), "bad_time")
        .when(
            F.col("duration").isNotNull() & F.col("duration_s").isNull(), "bad_duration"
        )
    )
    conformed_cols = [
        "lead_id",
        "_type",
        "activity_time",
        "duration_s",
        "direction",
        "status",
        "user_id",
    ]
    is_rejected = F.col("reject_reason").isNotNull()
    validated = stage(
        typed.withColumn("reject_reason", reject_reason).select(
            *_LANDING_METADATA_COLUMNS,
            "id",
            *conformed_cols,
            "reject_reason",
            F.when(is_rejected, F.col("payload")).alias("payload"),
        )
    )

    def append_and_read(df: DataFrame, dataset: str) -> DataFrame:
        append_by_date(df, child_path(output, dataset))
        return read_landed(landed.sparkSession, child_path(output, dataset), df.schema)

    return ConformResult(
        accepted=append_and_read(
            validated.filter(~is_rejected).drop("reject_reason", "payload"), "accepted"
        ),
        rejected=append_and_read(
            validated.filter(is_rejected).drop(*conformed_cols), "quarantine"
        ),
    )


def publish_activity_snapshot(landed: DataFrame, path: str) -> DataFrame:
    """Overwrite the table at `path` with the latest version of each activity, and return it."""
    # Emit each row twice: without its payload to count batches, and with it to select the latest version.
    # This way only the latest payloads go through the second shuffle.
    exploded = select_records_with_id(landed).withColumn(
        "batch", F.explode(F.array("ingest_ts_utc", F.lit(None)))
    )
    latest = (
        exploded.withColumn(
            "version", F.when(F.col("batch").isNull(), F.struct(*VERSION_ORDER))
        )
        .groupBy(*RECORD_KEY, "batch")
        .agg(F.max("version").alias("newest"))
        .groupBy(*RECORD_KEY)
        .agg(
            F.max("newest").alias("newest"),
            F.min("batch").alias("first_ingest_ts"),
            F.count("batch").alias("n_batches"),
        )
        .select(*RECORD_KEY, "newest.*", "first_ingest_ts", "n_batches")
    )
    snapshot = with_json_fields(
        latest, "payload", ["lead_id", "_type", "activity_at", "status"]
    )
    table = KeyedTable(
        landed.sparkSession, path, snapshot.schema, RECORD_KEY, VERSION_ORDER
    )
    table.replace(snapshot)
    return table.read()


def merge_documents(incoming: DataFrame, output: str) -> DataFrame:
    """Upsert a batch of landed documents into the table under `current/`, and return that table.

    Batches may arrive late or be replayed. Rows without an id are appended to `set_aside/` unless already present.
    """
    spark = incoming.sparkSession
    quarantine_path = child_path(output, "set_aside")
    parsed = with_json_fields(incoming, "payload", ["id"])
    without_id = parsed.filter(is_blank("id")).drop("id")
    append_by_date(
        without_id.subtract(read_landed(spark, quarantine_path, incoming.schema)),
        quarantine_path,
    )

    documents = parsed.filter(is_non_empty("id")).select(*RECORD_KEY, *VERSION_ORDER)
    table = KeyedTable(
        spark,
        child_path(output, "current"),
        documents.schema,
        RECORD_KEY,
        VERSION_ORDER,
    )
    table.merge(documents)
    return table.read()


def build_status_history(landed_leads: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of lead statuses, each valid from its first ingest until the next status change."""
    version_window = _record_version_window()
    versions = dedup_per_batch(
        select_records_with_id(landed_leads, "status_label").select(
            *RECORD_KEY, *VERSION_ORDER, "status_label"
        )
    )
    # Wrap in a struct to distinguish an initial null status from the absence of a previous row.
    status = F.struct("status_label")
    status_changed = ~status.eqNullSafe(F.lag(status).over(version_window))
    periods = (
        versions.withColumn("starts_period", status_changed.cast("int"))
        .withColumn(
            "period_no", F.sum("starts_period").over(version_window).cast("int")
        )
        .groupBy(*RECORD_KEY, "period_no", "status_label")
        .agg(
            F.min("ingest_ts_utc").alias("valid_from"),
            F.count("*").alias("n_sightings"),
        )
    )
    valid_to = F.lead("valid_from").over(
        Window.partitionBy(*RECORD_KEY).orderBy("period_no")
    )
    return periods.select(
        *RECORD_KEY,
        "period_no",
        "status_label",
        "valid_from",
        valid_to.alias("valid_to"),
        "n_sightings",
    )


def detect_field_changes(landed: DataFrame) -> DataFrame:
    """Return one row per top-level field whose string value differs between consecutive versions of a record."""
    version_window = _record_version_window()
    with_previous = dedup_per_batch(
        select_records_with_id(landed).select(*RECORD_KEY, *VERSION_ORDER)
    ).withColumns(
        {
            "previous_ts": F.lag("ingest_ts_utc").over(version_window),
            "previous": F.lag("payload").over(version_window),
        }
    )
    # Most payloads match the previous version, so parse only those that changed.
    changed = with_previous.filter(F.col("previous") != F.col("payload"))
    changed = with_column_evaluated_once(
        with_column_evaluated_once(changed, "old", extract_raw_fields("previous")),
        "new",
        extract_raw_fields("payload"),
    )
    value_pairs = F.map_zip_with(
        "old", "new", lambda _, old, new: F.struct(old.alias("old"), new.alias("new"))
    )
    changed_fields = F.map_filter(
        value_pairs, lambda _, pair: ~pair["old"].eqNullSafe(pair["new"])
    )
    return (
        changed.select(
            *RECORD_KEY,
            "ingest_ts_utc",
            F.explode(changed_fields).alias("field_name", "raw"),
            "previous_ts",
        )
        .withColumns(
            {"old_value": raw_to_text("raw.old"), "new_value": raw_to_text("raw.new")}
        )
        .filter(~F.col("old_value").eqNullSafe(F.col("new_value")))
        .drop("raw")
    )


def custom_fields(leads: DataFrame) -> DataFrame:
    """Unpivot the leads' custom fields to long format, so new fields need no schema change."""
    fields = leads.select(
        F.col("id").alias("lead_id"),
        F.explode(extract_raw_fields("custom")).alias("field_name", "raw"),
    )
    is_number = F.col("json_type").isin("integer", "fraction")
    return (
        fields.withColumns(
            {"json_type": json_type("raw"), "value_text": raw_to_text("raw")}
        )
        .withColumn("value_number", F.when(is_number, F.col("raw").try_cast("double")))
        .drop("raw")
    )


def _record_version_window() -> WindowSpec:
    """Order each record's versions by ingest time. Use only after `dedup_per_batch`, which leaves one per run."""
    return Window.partitionBy(*RECORD_KEY).orderBy("ingest_ts_utc")
