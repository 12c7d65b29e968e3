"""Schema and completeness checks for the data lake."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from landfall.plans import quality, reconciliation
from landfall.plans.request_log import received_records
from landfall.queries.period import RUN_TS
from landfall.sources.endpoints import ACTIVITY
from landfall.sources.recorded import RecordedApi
from landfall.sources.tables import read_table
from landfall.storage import scratch_path


def infer_activity_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all received activities as one typed table, and report each field's inferred type and completeness."""
    records = received_records(
        RecordedApi(read_table(spark, data_dir, "api_responses")), ACTIVITY
    )
    return quality.write_typed_table(records, scratch_path(spark, "activities"))


def schema_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily field presence, null counts and type changes in the landed data."""
    return quality.detect_schema_drift(
        quality.union_datasets(_read_landed_tables(spark, data_dir))
    )


def field_spec_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the landed rows that violate each field spec expected by downstream consumers."""
    landed = quality.union_datasets(_read_landed_tables(spark, data_dir))
    return quality.count_spec_violations(
        landed, read_table(spark, data_dir, "field_specs")
    )


def batch_write_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows in each write batch, with running totals."""
    return reconciliation.count_rows_per_batch(
        quality.union_datasets(_read_landed_tables(spark, data_dir))
    )


def relanding_overhead(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each day's landed volume into new, changed and duplicate rows."""
    return reconciliation.compute_relanding_overhead(
        read_table(spark, data_dir, "landed_activities")
    )


def vanished_activities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find previously landed activities that are missing from their lead's latest landed history."""
    return reconciliation.find_missing_activities(
        read_table(spark, data_dir, "landed_activities")
    )


def dataset_disagreements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find leads whose activities landed without their document, or vice versa."""
    landed = _read_landed_tables(spark, data_dir)
    return reconciliation.find_dataset_mismatches(landed["activities"], landed["leads"])


def landing_gap_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill exported activities missed by failed or partial fetches, and return counts per lead."""
    activities = read_table(spark, data_dir, "activities")
    landed = read_table(spark, data_dir, "landed_activities")
    return reconciliation.repair_gaps(
        activities, landed, scratch_path(spark, "activities"), RUN_TS
    )


def _read_landed_tables(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    return {
        dataset: read_table(spark, data_dir, f"landed_{dataset}")
        for dataset in ("activities", "leads")
    }
