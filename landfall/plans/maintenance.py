"""Maintenance of landed datasets: partition repair, purging deleted leads, version expiry and JSON compaction."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from landfall.functions.json import (
    is_object,
    with_json_fields,
    with_column_evaluated_once,
)
from landfall.functions.text import is_non_empty, quoted
from landfall.functions.times import utc_date
from landfall.lake.landing import PARTITION_COLUMN, append_by_date
from landfall.lake.partitions import PartitionRewrite
from landfall.lake.reading import read_landed, count_rows_per_day
from landfall.lake.records import LANDING_COLUMNS
from landfall.operators.joins import lookup_join
from landfall.operators.schemas import FIELD_SUFFIX, column_name, infer_records
from landfall.operators.versions import RECORD_KEY, dedup_by_key
from landfall.storage import Folder, child_path, create_empty_df, create_small_df, stage


def plan_date_repair(dataset: DataFrame) -> PartitionRewrite:
    """Plan a rewrite that moves each row to the partition for the UTC date of its ingest timestamp.

    This repairs rows written to the wrong partition by a session in a local time zone.
    """
    actual_date = F.col("filed")
    expected_date = F.col("due")
    n_rows = F.col("count")
    move_counts = dataset.groupBy(
        F.col(PARTITION_COLUMN).alias("filed"), utc_date("ingest_ts_utc").alias("due")
    ).count()
    partition_date = F.col(PARTITION_COLUMN)

    def sum_rows_if(condition: Column) -> Column:
        return F.sum(F.when(condition, n_rows).otherwise(0))

    report = (
        move_counts.withColumn(
            PARTITION_COLUMN,
            F.explode(F.array_distinct(F.array(actual_date, expected_date))),
        )
        .groupBy(PARTITION_COLUMN)
        .agg(
            sum_rows_if(partition_date == actual_date).alias("n_before"),
            sum_rows_if(partition_date != expected_date).alias("n_moved_out"),
            sum_rows_if(partition_date != actual_date).alias("n_moved_in"),
        )
    )
    stats, report = _materialize_partition_stats(report)
    expected_counts = {
        row.ingest_date: row.n_before - row.n_moved_out + row.n_moved_in
        for row in stats
        if row.n_moved_out or row.n_moved_in
    }
    repaired_rows = dataset.filter(
        partition_date.isin(list(expected_counts))
    ).withColumn(PARTITION_COLUMN, utc_date("ingest_ts_utc"))
    return PartitionRewrite(expected_counts, repaired_rows, report)


def find_deleted_leads(events: DataFrame) -> DataFrame:
    """Return the `org_id` and `lead_id` of leads whose latest event is a deletion. A merge is not a deletion."""
    lead_events = events.filter(F.col("object_type") == "lead").select(
        "org_id",
        F.col("object_id").alias("lead_id"),
        "occurred_at",
        "event_id",
        "event_action",
    )
    latest_events = dedup_by_key(
        lead_events, ["org_id", "lead_id"], ["occurred_at", "event_id"]
    )
    return stage(
        latest_events.filter(F.col("event_action") == "deleted").select(
            "org_id", "lead_id"
        )
    )


def plan_purge(
    dataset: DataFrame, leads: DataFrame, lead_field: str
) -> PartitionRewrite:
    """Plan the removal of all rows for the given leads. `lead_field` is a dataset column or a `payload` field."""
    purge_keys = leads.select(
        "org_id", F.col("lead_id").alias(lead_field), F.lit(True).alias("is_doomed")
    )

    def join_purge_keys(df: DataFrame, how: str) -> DataFrame:
        keyed_rows = (
            df
            if lead_field in df.columns
            else with_json_fields(df, "payload", [lead_field])
        )
        return lookup_join(keyed_rows, purge_keys, ["org_id", lead_field], how)

    by_partition = join_purge_keys(dataset, "left").groupBy(PARTITION_COLUMN)
    stats, report = _materialize_partition_stats(
        by_partition.agg(
            F.count("*").alias("n_before"), F.count("is_doomed").alias("n_removed")
        )
    )
    expected_counts = {
        row.ingest_date: row.n_before - row.n_removed for row in stats if row.n_removed
    }
    retained_rows = join_purge_keys(
        dataset.filter(F.col(PARTITION_COLUMN).isin(list(expected_counts))), "left_anti"
    )
    return PartitionRewrite(
        expected_counts, retained_rows.select(*map(quoted, dataset.columns)), report
    )


def plan_expiry(dataset: DataFrame, keep_from: date) -> PartitionRewrite:
    """Plan the removal of rows in partitions before `keep_from` that are superseded by a later ingest in any partition.

    Records are keyed by `org_id` and a non-blank `id`, which is a dataset column or a `payload` field.
    Rows without an id are retained, as are all rows from a record's latest ingest, regardless of age.
    """
    partition_date = F.col(PARTITION_COLUMN)
    landings = stage(
        with_record_id(dataset)
        .groupBy(*RECORD_KEY, "ingest_ts_utc", PARTITION_COLUMN)
        .agg(F.count("*").alias("n_rows"))
    )
    latest_landings = stage(
        landings.filter(is_non_empty("id"))
        .groupBy(*RECORD_KEY)
        .agg(F.max("ingest_ts_utc").alias("_latest"))
    )
    has_expired = (
        (partition_date < keep_from) & (F.col("ingest_ts_utc") < F.col("_latest"))
    ).eqNullSafe(True)

    by_partition = lookup_join(landings, latest_landings, RECORD_KEY, "left").groupBy(
        PARTITION_COLUMN
    )
    n_removed = F.sum(F.when(has_expired, F.col("n_rows")).otherwise(0))
    stats, report = _materialize_partition_stats(
        by_partition.agg(
            F.sum("n_rows").alias("n_before"), n_removed.alias("n_removed")
        )
    )
    expected_counts = {
        row.ingest_date: row.n_before - row.n_removed for row in stats if row.n_removed
    }
    retained_rows = lookup_join(
        with_record_id(dataset.filter(partition_date.isin(list(expected_counts)))),
        latest_landings,
        RECORD_KEY,
        "left",
    ).filter(~has_expired)
    return PartitionRewrite(
        expected_counts, retained_rows.select(*map(quoted, dataset.columns)), report
    )


def with_record_id(dataset: DataFrame) -> DataFrame:
    return (
        dataset
        if "id" in dataset.columns
        else with_json_fields(dataset, "payload", ["id"])
    )


def compact_json(spark: SparkSession, source: str, output: str) -> DataFrame:
    """Convert a JSON Lines dataset to Parquet under `records/` and return daily reconciliation counts.

    Corrupt lines are written to `quarantine/`. Each line includes its org and ingest timestamp, so identical
    lines are repeated writes from the same batch and are deduplicated.
    """
    schema = f"line string, {PARTITION_COLUMN} date"
    has_partitions = any(
        name.startswith(f"{PARTITION_COLUMN}=")
        for name in Folder(spark, source).names()
    )
    lines = (
        spark.read.schema(schema).text(source)
        if has_partitions
        else create_empty_df(spark, schema)
    )
    distinct_lines = lines.groupBy(PARTITION_COLUMN, "line").agg(
        F.count("*").alias("n_times")
    )
    flagged_lines = stage(
        with_column_evaluated_once(distinct_lines, "is_corrupt", ~is_object("line"))
    )
    is_corrupt = F.col("is_corrupt")
    n_occurrences = F.col("n_times")

    append_by_date(
        flagged_lines.filter(is_corrupt).drop("is_corrupt"),
        child_path(output, "quarantine"),
    )
    valid_lines = flagged_lines.filter(~is_corrupt).select(
        PARTITION_COLUMN, F.col("line").alias("__line__")
    )
    records = infer_records(
        valid_lines, "__line__", {"org_id": "bigint", "ingest_ts_utc": "timestamp_ltz"}
    )
    # Give fields that collided with ingest metadata columns the same names as in a direct Parquet ingest.
    column_renames = {
        column_name(name + FIELD_SUFFIX): name + FIELD_SUFFIX
        for name in LANDING_COLUMNS
    }
    append_by_date(
        records.drop("__line__").withColumnsRenamed(column_renames),
        child_path(output, "records"),
    )

    output_counts = count_rows_per_day(
        read_landed(spark, child_path(output, "records"), f"{PARTITION_COLUMN} date"),
        "n_rows",
    )
    input_counts = flagged_lines.groupBy(PARTITION_COLUMN).agg(
        F.sum(n_occurrences).alias("n_lines"),
        F.sum(F.when(is_corrupt, n_occurrences).otherwise(0)).alias("n_corrupt"),
        F.sum(F.when(is_corrupt, 0).otherwise(n_occurrences - 1)).alias("n_copies"),
    )
    return input_counts.join(output_counts, PARTITION_COLUMN, "left").fillna(
        0, ["n_rows"]
    )


def _materialize_partition_stats(partition_stats: DataFrame) -> tuple[list, DataFrame]:
    """Collect per-partition stats and return the rows plus a DataFrame copy that is independent of the source files."""
    rows = partition_stats.collect()
    return rows, create_small_df(
        partition_stats.sparkSession, rows, partition_stats.schema
    )
