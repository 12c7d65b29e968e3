"""Reconciliation within the lake and against the source: batch counts, duplicates, missing records and backfills."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from landfall.functions.json import with_json_fields, with_column_evaluated_once
from landfall.functions.text import is_non_empty
from landfall.functions.times import micros_between, parse_time, utc_date
from landfall.lake.landing import land, stamp_ingest
from landfall.lake.reading import read_landed
from landfall.operators.joins import lookup_children, lookup_join
from landfall.operators.versions import RECORD_KEY, select_records_with_id
from landfall.storage import stage

_LEAD_KEY_COLUMNS = ["org_id", "lead_id"]


def count_rows_per_batch(landed: DataFrame) -> DataFrame:
    """Return each write batch's row count, running total and time since the previous batch, per `dataset` and org."""
    batch_window = Window.partitionBy("dataset", "org_id").orderBy("ingest_ts_utc")
    batches = landed.groupBy("dataset", "org_id", "ingest_ts_utc").agg(
        F.count("*").alias("n_rows")
    )
    return batches.withColumns(
        {
            "batch_no": F.row_number().over(batch_window),
            "running_rows": F.sum("n_rows").over(batch_window),
            "gap_us": micros_between(
                F.lag("ingest_ts_utc").over(batch_window), "ingest_ts_utc"
            ),
        }
    )


def compute_relanding_overhead(landed: DataFrame) -> DataFrame:
    """Count new, changed and duplicate rows per org and day, along with total and duplicate payload bytes."""
    # Group by a hash of the payload to avoid shuffling the full text.
    by_version_and_day = select_records_with_id(landed).groupBy(
        *RECORD_KEY,
        F.unhex(F.sha2("payload", 256)).alias("version"),
        F.octet_length("payload").alias("n_bytes"),
        utc_date("ingest_ts_utc").alias("landing_day"),
    )
    first_day = F.min("landing_day").over(Window.partitionBy(*RECORD_KEY, "version"))
    versions = stage(
        by_version_and_day.count()
        .withColumn("is_first", F.col("landing_day") == first_day)
        .drop("version")
    )

    group_keys = ["org_id", "landing_day"]
    first_landings = (
        versions.filter("is_first")
        .groupBy(*RECORD_KEY)
        .agg(F.min("landing_day").alias("landing_day"))
    )
    daily_volume = versions.groupBy(*group_keys).agg(
        F.sum("count").alias("n_rows"),
        F.count_if("is_first").alias("n_versions"),
        F.sum(F.col("count") * F.col("n_bytes")).alias("payload_bytes"),
        F.sum(
            (F.col("count") - F.col("is_first").cast("int")) * F.col("n_bytes")
        ).alias("repeated_bytes"),
    )
    n_new = F.zeroifnull("n_new")
    return daily_volume.join(
        first_landings.groupBy(*group_keys).agg(F.count("*").alias("n_new")),
        group_keys,
        "left",
    ).select(
        *group_keys,
        "n_rows",
        n_new.alias("n_new"),
        (F.col("n_versions") - n_new).alias("n_changed"),
        (F.col("n_rows") - F.col("n_versions")).alias("n_repeated"),
        "payload_bytes",
        "repeated_bytes",
    )


def find_missing_activities(landed: DataFrame) -> DataFrame:
    """Find activities present in an earlier ingest of their lead but missing from the latest one.

    These were either deleted at the source or lost during a fetch.
    """
    activity_landings = _stage_activity_landings(landed)
    recency_window = Window.partitionBy(*_LEAD_KEY_COLUMNS).orderBy(F.desc("last_seen"))
    lead_landings = activity_landings.select(
        *_LEAD_KEY_COLUMNS, F.col("ingest_ts_utc").alias("last_seen")
    ).distinct()
    superseded_landings = lead_landings.withColumns(
        {
            "missing_since": F.lag("last_seen").over(recency_window),
            "n_missed": (F.row_number().over(recency_window) - 1).cast("long"),
        }
    ).filter(F.col("n_missed") > 0)
    last_seen = activity_landings.groupBy(*_LEAD_KEY_COLUMNS, "id").agg(
        F.max("ingest_ts_utc").alias("last_seen")
    )
    return lookup_join(
        last_seen, superseded_landings, [*_LEAD_KEY_COLUMNS, "last_seen"]
    ).select(*_LEAD_KEY_COLUMNS, "id", "last_seen", "missing_since", "n_missed")


def find_dataset_mismatches(
    landed_activities: DataFrame, landed_leads: DataFrame
) -> DataFrame:
    """Find (lead, day) pairs present in only one of the two datasets, ignoring orgs with no lead documents."""

    def count_daily_rows(
        landed: DataFrame, lead_field: str, count_col: str
    ) -> DataFrame:
        keyed_rows = with_json_fields(landed, "payload", [lead_field]).filter(
            is_non_empty(lead_field)
        )
        group_keys = (
            "org_id",
            utc_date("ingest_ts_utc").alias("landing_day"),
            F.col(lead_field).alias("lead_id"),
        )
        return keyed_rows.groupBy(*group_keys).agg(F.count("*").alias(count_col))

    join_keys = ["org_id", "landing_day", "lead_id"]
    document_counts = count_daily_rows(landed_leads, "id", "n_documents")
    joined_counts = count_daily_rows(landed_activities, "lead_id", "n_activities").join(
        document_counts, join_keys, "full"
    )
    mismatch_type = F.when(F.col("n_documents").isNull(), "no_document").when(
        F.col("n_activities").isNull(), "no_activities"
    )
    n_rows = F.coalesce("n_activities", "n_documents")
    mismatches = joined_counts.filter(mismatch_type.isNotNull()).select(
        *join_keys, mismatch_type.alias("problem"), n_rows.alias("n_rows")
    )
    return lookup_children(
        document_counts.select("org_id").distinct(), mismatches, "org_id"
    )


def repair_gaps(
    activities: DataFrame, landed: DataFrame, path: str, run_ts: datetime
) -> DataFrame:
    """Backfill `path` with exported activities that existed at their lead's latest ingest but were never landed.

    Activities already in `path` are skipped. Returns one row per lead with expected activities (those created
    by its latest ingest), with the expected count and the lead's row count in `path` after the backfill.
    """
    spark = activities.sparkSession
    activity_landings = _stage_activity_landings(landed)
    latest_landings = activity_landings.groupBy("lead_id").agg(
        F.max("ingest_ts_utc").alias("last_landed")
    )
    creation_times = with_column_evaluated_once(
        activities, "created", parse_time("date_created")
    ).select("id", "lead_id", "created")
    expected_activities = lookup_join(
        creation_times, latest_landings, "lead_id"
    ).filter(F.col("created") <= F.col("last_landed"))
    expected_activities = stage(expected_activities.drop("created").distinct())

    existing_ids = (
        activity_landings.select("id")
        .union(read_landed(spark, path, "id string"))
        .distinct()
    )
    missing_ids = stage(
        expected_activities.select("id").join(existing_ids, "id", "left_anti")
    )
    land(
        stamp_ingest(lookup_children(missing_ids, activities, "id").distinct(), run_ts),
        path,
    )

    appended_counts = (
        read_landed(spark, path, "lead_id string")
        .groupBy("lead_id")
        .agg(F.count("*").alias("n_appended"))
    )
    expected_counts = expected_activities.groupBy("lead_id", "last_landed").agg(
        F.count("*").alias("n_due")
    )
    return expected_counts.join(appended_counts, "lead_id", "left").fillna(
        0, ["n_appended"]
    )


def _stage_activity_landings(landed: DataFrame) -> DataFrame:
    """Stage the lead key, id and ingest timestamp of each landed activity, so payloads are parsed only once."""
    return stage(
        select_records_with_id(landed, "lead_id")
        .filter(is_non_empty("lead_id"))
        .select(*_LEAD_KEY_COLUMNS, "id", "ingest_ts_utc")
    )
