"""Metrics for sizing and monitoring ingestion, using sketches where exact results would require a shuffle."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from landfall.functions.text import blank_to_null, is_non_empty
from landfall.lake.keyed_table import KeyedTable
from landfall.operators.selection import pages_needed
from landfall.operators.versions import select_records_with_id
from landfall.sources.endpoints import ACTIVITY
from landfall.sources.responses import ATTEMPT_KEY_COLUMNS

# 2**15 HyperLogLog buckets give a standard error of about 0.6% in at most 32 KB.
_LOG2_BUCKETS = 15
# The relative rank error of an approximate percentile is at most 1 / _RANK_ACCURACY.
_RANK_ACCURACY = 2_000


def store_daily_sketches(landed: DataFrame, path: str) -> DataFrame:
    """Upsert one row of HyperLogLog sketches per `ingest_date` into the table at `path`, and return that table.

    Days may be added incrementally. If a day already exists, the sketches built from more rows are kept.
    """
    sketches = (
        select_records_with_id(landed, "lead_id")
        .groupBy("ingest_date")
        .agg(
            F.count("*").alias("n_rows"),
            F.hll_sketch_agg("id", _LOG2_BUCKETS).alias("activities"),
            F.hll_sketch_agg(blank_to_null("lead_id"), _LOG2_BUCKETS).alias("leads"),
        )
    )
    table = KeyedTable(
        landed.sparkSession, path, sketches.schema, ["ingest_date"], ["n_rows"]
    )
    table.merge(sketches)
    return table.read()


def estimate_distinct_counts(sketches: DataFrame, trailing_days: int = 7) -> DataFrame:
    """Estimate distinct activities and leads per day, and distinct activities over a trailing window."""
    day = F.col("ingest_date")
    is_report_day = F.col("report_day") == day
    return (
        sketches.withColumn(
            "report_day", F.explode(F.sequence(day, F.date_add(day, trailing_days - 1)))
        )
        .groupBy("report_day")
        .agg(
            F.max(F.when(is_report_day, F.col("n_rows"))).alias("n_rows"),
            F.max(F.when(is_report_day, F.hll_sketch_estimate("activities"))).alias(
                "approx_activities"
            ),
            F.max(F.when(is_report_day, F.hll_sketch_estimate("leads"))).alias(
                "approx_leads"
            ),
            F.hll_sketch_estimate(F.hll_union_agg("activities")).alias(
                f"approx_activities_{trailing_days}d"
            ),
        )
        .dropna(subset=["n_rows"])
        .withColumnRenamed("report_day", "ingest_date")
    )


def estimate_latency_percentiles(
    responses: DataFrame, percentiles: Sequence[int] = (50, 95, 99)
) -> DataFrame:
    """Return the exact attempt count, exact maximum latency and approximate latency percentiles per endpoint."""
    latencies = (
        responses.select(*ATTEMPT_KEY_COLUMNS, "elapsed_ms")
        .dropna(subset=["elapsed_ms"])
        .distinct()
    )
    estimates = F.percentile_approx(
        "elapsed_ms", [percentile / 100 for percentile in percentiles], _RANK_ACCURACY
    )
    return latencies.groupBy("endpoint").agg(
        F.count("*").alias("n_attempts"),
        F.max("elapsed_ms").alias("max_ms"),
        *(
            estimates[i].alias(f"p{percentile}_ms")
            for i, percentile in enumerate(percentiles)
        ),
    )


def find_heavy_hitter_leads(activities: DataFrame, min_share: float) -> DataFrame:
    """Return the leads with at least `min_share` of the rows, and the number of requests needed to fetch each.

    Map-side aggregation means each task shuffles only one count per lead. That is about
    as cheap as merging frequent-item sketches, and is exact.
    """
    with_lead = activities.filter(is_non_empty("lead_id"))
    lead_counts = with_lead.groupBy("lead_id").agg(F.count("*").alias("n_rows"))
    lead_stats = lead_counts.withColumns(
        {
            "n_pages": pages_needed("n_rows", ACTIVITY.max_page_size),
            "total_rows": with_lead.select(F.count("*")).scalar(),
        }
    )
    return lead_stats.filter(F.col("n_rows") >= min_share * F.col("total_rows"))
