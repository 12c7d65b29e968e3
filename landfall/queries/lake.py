"""Queries on the lake's files, partitions and external tables."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landfall.functions.json import is_object
from landfall.functions.text import blank_to_null
from landfall.lake.catalog import discover_partitions, create_external_table
from landfall.lake.landing import (
    FILE_ROW_LIMITS,
    land,
    append_with_file_row_limit,
    append_by_date,
    stamp_ingest,
)
from landfall.lake.partitions import PartitionRewrite, WorkingDataset
from landfall.lake.reading import (
    read_with_schema_drift,
    read_landed,
    count_rows_per_day,
    count_rows_per_file,
)
from landfall.operators.schemas import conform_schema, infer_records
from landfall.operators.versions import select_records_with_id
from landfall.plans import maintenance
from landfall.plans.quality import union_datasets
from landfall.queries.period import LAST_WEEK, RUN_TS
from landfall.sources.tables import read_table
from landfall.storage import child_path, scratch_path, unique_name


def external_table_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register landed activities as a three-column external table and query the last week's counts with SQL."""
    declared_fields = dict.fromkeys(["lead_id", "activity_at", "_type"], "string")
    valid_records = read_table(spark, data_dir, "landed_activities").filter(
        is_object("payload")
    )
    path = scratch_path(spark, "activities")
    table = unique_name("activities")
    append_by_date(
        infer_records(valid_records, "payload", declared_fields).drop("payload"), path
    )
    create_external_table(
        spark,
        table,
        path,
        ", ".join(f"{name} {data_type}" for name, data_type in declared_fields.items()),
    )
    discover_partitions(spark, table)
    return spark.sql(
        """
        SELECT ingest_date, _type, count(*) AS n_rows, count(DISTINCT lead_id) AS n_leads,
               count_if(activity_at IS NULL OR activity_at = '') AS n_without_time
        FROM IDENTIFIER(:table)
        WHERE ingest_date BETWEEN :first_day AND :last_day
        GROUP BY ingest_date, _type
        """,
        args={"table": table, "first_day": LAST_WEEK.start, "last_day": LAST_WEEK.end},
    )


def partition_discovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create an external table, then append the last week's data and discover the new partitions."""
    landed = read_table(spark, data_dir, "landed_leads")
    is_before_last_week = F.col("ingest_date") < LAST_WEEK.start
    path = scratch_path(spark, "leads")
    table = unique_name("leads")
    append_by_date(landed.filter(is_before_last_week), path)
    create_external_table(
        spark, table, path, "org_id bigint, ingest_ts_utc timestamp_ltz, payload string"
    )
    initial_partitions = discover_partitions(spark, table).select(
        "ingest_date", F.lit(1).alias("found_in_round")
    )
    append_by_date(landed.filter(~is_before_last_week), path)
    return (
        discover_partitions(spark, table)
        .join(initial_partitions, "ingest_date", "left")
        .join(count_rows_per_day(spark.table(table), "n_rows"), "ingest_date", "left")
        .fillna({"found_in_round": 2, "n_rows": 0})
    )


def land_bounded_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write both landed tables with a per-file row limit and return file statistics per partition."""
    lake_path = scratch_path(spark, "lake")
    file_stats = {}
    for dataset, row_limit in FILE_ROW_LIMITS.items():
        path = child_path(lake_path, dataset)
        append_with_file_row_limit(
            read_table(spark, data_dir, f"landed_{dataset}"), path, row_limit
        )
        file_stats[dataset] = (
            count_rows_per_file(spark, path)
            .groupBy("ingest_date")
            .agg(
                F.sum("n_rows").alias("n_rows"),
                F.count_if(F.col("n_rows") > row_limit).alias("n_oversized"),
                F.count("*").alias("n_files"),
                F.max("n_rows").alias("largest_file"),
            )
        )
    return union_datasets(file_stats)


def land_json_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the nested activities as JSON Lines and read them back with their declared schema."""
    activities = stamp_ingest(
        read_table(spark, data_dir, "activities").distinct(), RUN_TS
    )
    path = scratch_path(spark, "activities")
    land(activities, path, "json")
    total_size = "aggregate(attachments.size_bytes, bigint(NULL), (total, size) -> coalesce(total + size, total, size))"
    return read_landed(spark, path, activities.schema, "json").select(
        "id",
        "lead_id",
        "activity_at",
        "duration",
        "note",
        "envelope.subject",
        F.array_size("attachments").alias("n_attachments"),
        F.expr(total_size).alias("attachment_bytes"),
        "ingest_ts_utc",
        "ingest_date",
    )


def read_drifting_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the month's activities in three batches, inferring a schema for each, and read them as one dataset."""
    landed = select_records_with_id(
        read_table(spark, data_dir, "landed_activities")
    ).drop("id")
    day = F.col("ingest_date")
    batch2_start = date(2025, 8, 9)
    batch3_start = date(2025, 8, 17)
    path = scratch_path(spark, "activities")
    for in_batch in (
        day < batch2_start,
        (day >= batch2_start) & (day < batch3_start),
        day >= batch3_start,
    ):
        parsed = infer_records(
            landed.filter(in_batch), "payload", {"id": "string", "_type": "string"}
        )
        append_by_date(parsed.drop("payload"), path)
    target_schema = "org_id bigint, ingest_date date, id string, _type string, duration double, cost double, pinned boolean"
    return conform_schema(read_with_schema_drift(spark, path), target_schema).drop(
        "misfits"
    )


def ingest_date_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Move misplaced activities to the correct partition and count rows per partition before and after."""
    dataset = WorkingDataset(
        read_table(spark, data_dir, "landed_activities"), "activities"
    )
    return _apply_rewrite_and_report(
        dataset, maintenance.plan_date_repair(dataset.read())
    )


def purge_deleted_leads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove the activities and documents of deleted leads and count rows per partition before and after."""
    deleted_leads = maintenance.find_deleted_leads(
        read_table(spark, data_dir, "change_events")
    )
    reports = {}
    for name, lead_field in (("activities", "lead_id"), ("leads", "id")):
        dataset = WorkingDataset(read_table(spark, data_dir, f"landed_{name}"), name)
        reports[name] = _apply_rewrite_and_report(
            dataset, maintenance.plan_purge(dataset.read(), deleted_leads, lead_field)
        )
    return union_datasets(reports)


def expire_superseded_landings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delete superseded record versions ingested before the last week and count the remaining rows per partition."""
    reports = {}
    for name in ("activities", "leads"):
        dataset = WorkingDataset(read_table(spark, data_dir, f"landed_{name}"), name)
        expiry = maintenance.plan_expiry(dataset.read(), keep_from=LAST_WEEK.start)
        dataset.apply(expiry)
        n_records = F.count_distinct("org_id", blank_to_null("id")).alias("n_records")
        by_date = maintenance.with_record_id(dataset.read()).groupBy("ingest_date")
        reports[name] = expiry.report.join(
            by_date.agg(F.count("*").alias("n_after"), n_records), "ingest_date", "left"
        )
    return union_datasets(reports).fillna(0, ["n_after", "n_records"])


def _apply_rewrite_and_report(
    dataset: WorkingDataset, rewrite: PartitionRewrite
) -> DataFrame:
    dataset.apply(rewrite)
    return rewrite.report.join(
        count_rows_per_day(dataset.read(), "n_after"), "ingest_date", "left"
    ).fillna(0, ["n_after"])
