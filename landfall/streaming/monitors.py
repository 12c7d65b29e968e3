"""Streaming monitors for the change feed, the request log and the lake. Late-arriving rows are always included."""

from __future__ import annotations

from collections.abc import Callable
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from landfall.functions.json import with_json_fields
from landfall.functions.text import is_non_empty
from landfall.functions.times import date_range, to_micros, micros_between, utc_date
from landfall.lake.landing import PARTITION_COLUMN, append_by_date
from landfall.lake.reading import read_landed, read_partitions
from landfall.lake.seen import Deduplicator
from landfall.operators.joins import lookup_join
from landfall.operators.ordering import as_of_join
from landfall.sources.responses import ATTEMPT_KEY_COLUMNS
from landfall.storage import child_path
from landfall.streaming.jobs import StreamJob, create_landing_job
from landfall.streaming.landing import attempt_dedup_spec, event_dedup_spec

_LEAD_KEY_COLUMNS = ["org_id", "lead_id"]

# A metric that supports partial aggregation: a per-row expression and the aggregate function that merges values.
Metric = tuple[Column, Callable[[Column | str], Column]]


def hourly_changes(
    events: DataFrame, output: str, late_after: timedelta = timedelta(hours=1)
) -> StreamJob:
    """Count total and late-published events by UTC hour of occurrence, object type and action."""
    delay = micros_between("occurred_at", "published_at")
    return _create_metrics_job(
        "hourly_changes",
        events.select(
            "event_id", "object_type", "event_action", "occurred_at", "published_at"
        ),
        event_dedup_spec(),
        output,
        keys=[
            F.window("occurred_at", "1 hour")["start"].alias("hour_start"),
            "object_type",
            "event_action",
        ],
        time="hour_start",
        figures={
            "n_events": _count_metric(),
            "n_late": _count_metric(delay > to_micros(late_after)),
            "max_delay_us": (delay, F.max),
        },
    )


def change_bursts(
    events: DataFrame, output: str, max_gap: timedelta = timedelta(minutes=30)
) -> StreamJob:
    """Sessionize each lead's events into bursts with no gap longer than `max_gap`.

    Events in the same tumbling window of length `max_gap` always belong to the same burst, so the stream only
    stores per-window aggregates, which are merged into bursts on read. A late event just updates its window,
    and even for a hot key the number of windows is bounded by the time range.
    """

    def sessionize(slots_df: DataFrame) -> DataFrame:
        lead_window = Window.partitionBy(*_LEAD_KEY_COLUMNS).orderBy("slot")
        gap = micros_between(F.lag("last_at").over(lead_window), "first_at")
        return (
            slots_df.withColumn("after_pause", gap > to_micros(max_gap))
            .withColumn("burst", F.count_if("after_pause").over(lead_window))
            .groupBy(*_LEAD_KEY_COLUMNS, "burst")
            .agg(
                F.min("first_at").alias("burst_start"),
                F.max("last_at").alias("burst_end"),
                F.sum("n_events").alias("n_events"),
                F.sum("n_activity_events").alias("n_activity_events"),
            )
            .drop("burst")
        )

    return _create_metrics_job(
        "change_bursts",
        events.filter(is_non_empty("lead_id")).select(
            "event_id", *_LEAD_KEY_COLUMNS, "object_type", "occurred_at", "published_at"
        ),
        event_dedup_spec(),
        output,
        keys=[
            *_LEAD_KEY_COLUMNS,
            F.window("occurred_at", _format_interval(max_gap))["start"].alias("slot"),
        ],
        time="slot",
        figures={
            "first_at": (F.col("occurred_at"), F.min),
            "last_at": (F.col("occurred_at"), F.max),
            "n_events": _count_metric(),
            "n_activity_events": _count_metric(F.col("object_type") == "activity"),
        },
        report=sessionize,
    )


def throttled_orgs(
    responses: DataFrame,
    output: str,
    length: timedelta = timedelta(minutes=5),
    slide: timedelta = timedelta(minutes=1),
) -> StreamJob:
    """Flag the orgs and sliding windows in which any attempt hit a rate limit or a server error."""
    status = F.col("status")
    window_start = F.window(
        "requested_at", _format_interval(length), _format_interval(slide)
    )["start"].alias("window_start")

    def filter_throttled_windows(totals_df: DataFrame) -> DataFrame:
        retry_share = (F.col("n_throttled") + F.col("n_server_errors")) / F.col(
            "n_attempts"
        )
        return totals_df.withColumn("retry_share", retry_share).filter(
            F.col("retry_share") > 0
        )

    return _create_metrics_job(
        "throttled_orgs",
        responses.select(*ATTEMPT_KEY_COLUMNS, "requested_at", "status"),
        attempt_dedup_spec(),
        output,
        keys=["org_id", window_start],
        time="window_start",
        figures={
            "n_attempts": _count_metric(),
            "n_throttled": _count_metric(status == 429),
            "n_server_errors": _count_metric(status >= 500),
            "n_timeouts": _count_metric(status.isNull()),
        },
        report=filter_throttled_windows,
    )


def landing_freshness(
    events: DataFrame,
    landed_leads: DataFrame,
    output: str,
    deadline: timedelta = timedelta(hours=48),
) -> StreamJob:
    """Match each lead update to that lead's first landing within `deadline`, or mark it as missed until one arrives.

    A stream-stream join would pair every update with every landing and drop rows that arrive behind the watermark.
    Instead, both sides are partitioned by date, and each batch reruns an as-of join for only the affected leads and dates.
    """
    spark = events.sparkSession
    is_update = (F.col("object_type") == "lead") & (F.col("event_action") == "updated")
    updates = events.filter(is_update).select(
        "event_id", "org_id", F.col("object_id").alias("lead_id"), "occurred_at"
    )
    landings = with_json_fields(landed_leads, "payload", ["id"]).select(
        "org_id",
        F.col("id").alias("lead_id"),
        F.col("ingest_ts_utc").alias("landed_at"),
    )
    combined_df = updates.unionByName(
        landings.dropna(subset=["lead_id"]), allowMissingColumns=True
    )
    time = F.coalesce("occurred_at", "landed_at")

    def write_batch(batch_df: DataFrame, base_path: str) -> None:
        start_date, end_date = (
            utc_date(
                F.timestamp_micros(F.unix_micros(time) + sign * to_micros(deadline))
            )
            for sign in (-1, 1)
        )
        affected_dates = [
            day
            for (day,) in batch_df.select(F.explode(date_range(start_date, end_date)))
            .distinct()
            .collect()
        ]

        def read_affected_rows(dataset: str, schema: StructType) -> DataFrame:
            stored_df = read_partitions(
                batch_df.sparkSession,
                child_path(output, dataset),
                schema,
                PARTITION_COLUMN,
                affected_dates,
            )
            return lookup_join(
                stored_df,
                batch_df.select(*_LEAD_KEY_COLUMNS).distinct(),
                _LEAD_KEY_COLUMNS,
                "left_semi",
            )

        new_landings = batch_df.filter(F.col("event_id").isNull()).select(
            *landings.columns
        )
        new_updates = batch_df.filter(F.col("event_id").isNotNull()).select(
            *updates.columns, F.lit(True).alias("is_new")
        )
        existing_updates = (
            read_affected_rows("updates", combined_df.schema)
            .groupBy(*updates.columns)
            .agg(F.min("landed_at").alias("so_far"))
        )
        joined_df = as_of_join(
            existing_updates.unionByName(new_updates, allowMissingColumns=True),
            read_affected_rows("landings", landings.schema).unionByName(new_landings),
            _LEAD_KEY_COLUMNS,
            "occurred_at",
            "landed_at",
            "forward",
        )
        on_time_landed_at = F.when(
            micros_between("occurred_at", "landed_at") <= to_micros(deadline),
            F.col("landed_at"),
        )
        changed_df = joined_df.withColumn("landed_at", on_time_landed_at).filter(
            "is_new OR NOT least(landed_at, so_far) <=> so_far"
        )
        for dataset, df, timestamp_column in [
            ("landings", new_landings, "landed_at"),
            ("updates", changed_df.select(*combined_df.columns), "occurred_at"),
        ]:
            append_by_date(
                df.withColumn(PARTITION_COLUMN, utc_date(timestamp_column)),
                child_path(base_path, dataset),
            )

    def read_freshness() -> DataFrame:
        stored_df = read_landed(
            spark, child_path(output, "updates"), combined_df.schema
        )
        first_landed_at = F.min("landed_at")
        return stored_df.groupBy(*updates.columns).agg(
            first_landed_at.alias("landed_at"),
            first_landed_at.isNull().alias("is_missed"),
        )

    return create_landing_job(
        "landing_freshness",
        combined_df,
        Deduplicator(combined_df.columns, utc_date(time)),
        output,
        write_batch,
        read_freshness,
    )


def _count_metric(condition: Column | None = None) -> Metric:
    return (F.lit(1) if condition is None else F.when(condition, 1).otherwise(0)), F.sum


def _create_metrics_job(
    name: str,
    stream: DataFrame,
    deduplicator: Deduplicator,
    output: str,
    keys: list[Column | str],
    time: str,
    figures: dict[str, Metric],
    report: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> StreamJob:
    """Create a job that appends partial aggregates to `counts/`, partitioned by the date of key `time`, and merges them on read."""

    def compute_partial_aggregates(df: DataFrame) -> DataFrame:
        return df.groupBy(*keys).agg(
            *(
                agg_func(value).alias(metric_name)
                for metric_name, (value, agg_func) in figures.items()
            )
        )

    def write_batch(batch_df: DataFrame, base_path: str) -> None:
        append_by_date(
            compute_partial_aggregates(batch_df).withColumn(
                PARTITION_COLUMN, utc_date(time)
            ),
            child_path(base_path, "counts"),
        )

    def read_totals() -> DataFrame:
        stored_df = read_landed(
            stream.sparkSession,
            child_path(output, "counts"),
            compute_partial_aggregates(stream).schema,
        )
        grouped = stored_df.groupBy(*stored_df.columns[: len(keys)])
        return report(
            grouped.agg(
                *(
                    agg_func(metric_name).alias(metric_name)
                    for metric_name, (_, agg_func) in figures.items()
                )
            )
        )

    return create_landing_job(
        name, stream, deduplicator, output, write_batch, read_totals
    )


def _format_interval(duration: timedelta) -> str:
    return f"{to_micros(duration)} microseconds"
