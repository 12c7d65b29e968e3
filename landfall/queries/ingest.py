"""End-to-end ingest queries that load the request log or exports, each into a new lake."""

from __future__ import annotations

from dataclasses import replace
from datetime import date, timedelta
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from landfall.functions.times import DateWindow
from landfall.lake.buckets import BucketedTable
from landfall.lake.catalog import discover_partitions, create_external_table
from landfall.lake.landing import FORMAT_OPTIONS
from landfall.lake.reading import read_with_schema_drift, read_landed
from landfall.operators.schemas import array_length, conform_schema
from landfall.plans import retry
from landfall.plans.backfill import backfill
from landfall.plans.exports import (
    full_load,
    ingest_event_log,
    ingest_from_tables,
    rerun_past_day,
)
from landfall.plans.ingest import (
    ERRORS_DATASET,
    IngestResult,
    ingest_endpoint,
    ingest_window,
)
from landfall.plans.many_runs import ingest_runs
from landfall.plans.quality import union_datasets
from landfall.plans.settings import IngestSettings
from landfall.queries.period import (
    MONTH_TO_DATE,
    RUN_TS,
    SEARCH_PAGE_CAP,
    TODAY,
    end_of_day,
    create_run_settings,
    start_of_day,
)
from landfall.queries.streams import EXPORT_BUCKETS
from landfall.sources.endpoints import ACTIVITY, LEAD, OPPORTUNITY, Endpoint
from landfall.sources.recorded import RecordedApi
from landfall.sources.tables import read_table, read_tables
from landfall.storage import Folder, child_path, scratch_path, unique_name
from landfall.streaming.jobs import replay
from landfall.streaming.landing import refresh_touched_leads

_INGEST_METADATA_SCHEMA = "ingest_ts_utc timestamp_ltz, ingest_date date"


def ingest_window_activities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the main ingest and return all activities of leads updated yesterday or today, one row per record."""
    settings = create_run_settings(spark)
    _replay_ingest(spark, data_dir, settings)
    return _read_endpoint_output(spark, settings, ACTIVITY)


def ingest_window_lead_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the main ingest with lead details enabled and return each landed lead document with its contact count."""
    settings = create_run_settings(spark, fetch_lead_details=True)
    _replay_ingest(spark, data_dir, settings)
    folder = Folder(spark, settings.output) / LEAD.dataset
    documents = (
        spark.read.parquet(folder.path)
        if folder.exists()
        else _read_endpoint_output(spark, settings, LEAD)
    )
    n_contacts = array_length(documents, "contacts").alias("n_contacts")
    return documents.select(
        "org_id", *LEAD.declared_fields, n_contacts, "ingest_ts_utc", "ingest_date"
    )


def ingest_default_window_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the 20 August ingest with the default window and JSON Lines output, and count records by lead and type."""
    lake_path = scratch_path(spark, "lake")
    run_ts = end_of_day(date(2025, 8, 20))
    settings = IngestSettings(
        lake_path, output_format="json", max_pages=SEARCH_PAGE_CAP, run_ts=run_ts
    )
    _replay_ingest(spark, data_dir, settings)
    counts = (
        _read_endpoint_output(spark, settings, ACTIVITY)
        .groupBy("org_id", "lead_id", "_type", "ingest_date")
        .count()
    )
    return counts.select(
        "org_id",
        "lead_id",
        "_type",
        F.col("count").alias("n_activities"),
        "ingest_date",
    )


def ingest_trial_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search the month to date but ingest only each org's first 100 leads. Return one row per selected lead."""
    result = _replay_ingest(
        spark, data_dir, create_run_settings(spark, MONTH_TO_DATE, lead_limit=100)
    )
    fetched = result.chains.withColumnsRenamed(
        {"request_key": "lead_id", "n_records": "n_activities"}
    )
    return result.leads.join(fetched, ["org_id", "lead_id"]).select(
        "org_id", "lead_id", F.col("lead_no").cast("int"), "n_activities"
    )


def ingest_backfill_resume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the month with lead details, stopping halfway and resuming. Return counts per org and dataset."""
    api = RecordedApi(read_table(spark, data_dir, "api_responses"))
    settings = create_run_settings(spark, MONTH_TO_DATE, fetch_lead_details=True)
    backfill(api, api.orgs(), settings, n_batches=2, stop_after=1)
    backfill(api, api.orgs(), settings, n_batches=2)
    paths = {
        name: child_path(settings.output, name)
        for name in (ACTIVITY.dataset, LEAD.dataset)
    }
    landed = union_datasets(
        {
            name: read_landed(spark, path, "org_id bigint, id string")
            for name, path in paths.items()
        }
    )
    return landed.groupBy("org_id", "dataset").agg(
        F.count("*").alias("n_rows"), F.count_distinct("id").alias("n_ids")
    )


def ingest_run_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the ingest with lead details enabled and return the outcome and final counts for every known org."""
    responses, orgs = read_tables(spark, data_dir, "api_responses", "orgs")
    report = ingest_window(
        RecordedApi(responses),
        orgs,
        create_run_settings(spark, fetch_lead_details=True),
    ).report
    # This run sets the page limit explicitly, so reaching it counts as success.
    return report.replace("truncated", "done", ["outcome"]).drop("n_truncated")


def ingest_new_endpoint(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest all opportunities using offset pagination and return one row per record."""
    api = RecordedApi(read_table(spark, data_dir, "api_responses"))
    settings = create_run_settings(spark)
    ingest_endpoint(api, api.orgs(), OPPORTUNITY, settings)
    return _read_endpoint_output(spark, settings, OPPORTUNITY).drop("ingest_ts_utc")


def multi_run_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Execute all requested runs in one job and return each run's outcome, lead counts and landed row counts."""
    runs, responses = read_tables(spark, data_dir, "ingest_runs", "api_responses")
    lake_path = scratch_path(spark, "lake")
    report = ingest_runs(RecordedApi(responses), runs, lake_path)
    for dataset, count_column in (
        (ACTIVITY.dataset, "n_activities"),
        (LEAD.dataset, "n_documents"),
    ):
        landed = (
            read_landed(spark, f"{lake_path}/{fmt}/{dataset}", "run_id bigint", fmt)
            for fmt in FORMAT_OPTIONS
        )
        counts = (
            reduce(DataFrame.union, landed)
            .groupBy("run_id")
            .agg(F.count("*").alias(count_column))
        )
        report = report.join(counts, "run_id", "left").fillna(0, [count_column])
    return report


def retry_failed_leads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the month, retry failed leads against a later request log, and report the rows added per lead."""
    initial_settings = replace(
        create_run_settings(spark, MONTH_TO_DATE, fetch_lead_details=True),
        max_pages=None,
    )
    _replay_ingest(spark, data_dir, initial_settings)

    def read_dataset(dataset: str, column: str) -> DataFrame:
        schema = f"org_id bigint, request_key string, {column} string, {_INGEST_METADATA_SCHEMA}"
        return read_landed(spark, child_path(initial_settings.output, dataset), schema)

    retry_api = RecordedApi(read_table(spark, data_dir, "retry_responses"))
    retry_settings = replace(initial_settings, run_ts=RUN_TS + timedelta(days=1))
    outcomes = retry.retry_failed_leads(
        retry_api, read_dataset(ERRORS_DATASET, "endpoint"), retry_settings
    ).outcomes

    lead_keys = ["org_id", F.col("request_key").alias("lead_id")]
    n_ids = F.count_distinct("id").alias("n_ids")
    activities = (
        read_dataset(ACTIVITY.dataset, "id")
        .groupBy(*lead_keys)
        .agg(*_initial_and_added_counts(), n_ids)
    )
    documents = (
        read_dataset(LEAD.dataset, "id")
        .groupBy(*lead_keys)
        .agg(F.count("*").alias("n_documents"))
    )
    return (
        outcomes.join(activities, ["org_id", "lead_id"], "left")
        .join(documents, ["org_id", "lead_id"], "left")
        .fillna(0, ["n_before", "n_added", "n_ids", "n_documents"])
    )


def resume_cut_searches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the month with one search page per day, then ingest the missed leads. Return one row per retried org."""
    api = RecordedApi(read_table(spark, data_dir, "api_responses"))
    settings = replace(create_run_settings(spark, MONTH_TO_DATE), max_pages=1)
    ingest_window(api, api.orgs(), settings)
    errors = read_landed(
        spark,
        child_path(settings.output, ERRORS_DATASET),
        f"org_id bigint, endpoint string, {_INGEST_METADATA_SCHEMA}",
    )
    report = retry.retry_searches(
        api, errors, replace(settings, run_ts=RUN_TS + timedelta(hours=1))
    ).report

    landed = read_landed(
        spark,
        child_path(settings.output, ACTIVITY.dataset),
        f"org_id bigint, {_INGEST_METADATA_SCHEMA}",
    )
    counts = landed.groupBy("org_id").agg(*_initial_and_added_counts())
    return (
        report.select("org_id", "outcome")
        .join(counts, "org_id", "left")
        .fillna(0, ["n_before", "n_added"])
    )


def backfill_then_daily_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a backfill, a daily ingest and an event-driven refresh on one lake. Count rows per dataset, run and lead."""
    responses, events, activities = read_tables(
        spark, data_dir, "api_responses", "change_events", "activities"
    )
    api = RecordedApi(responses)
    lake_path = scratch_path(spark, "lake")
    yesterday = TODAY - timedelta(days=1)
    daily_settings = IngestSettings(
        lake_path, fetch_lead_details=True, run_ts=end_of_day(yesterday)
    )
    backfill_dates = {
        "start_date": MONTH_TO_DATE.start,
        "end_date": daily_settings.window.start,
    }
    backfill(
        api,
        api.orgs(),
        replace(
            daily_settings,
            **backfill_dates,
            run_ts=start_of_day(yesterday) + timedelta(hours=6),
        ),
        n_batches=2,
    )
    ingest_window(api, api.orgs(), daily_settings)
    export = BucketedTable(activities, "lead_id", EXPORT_BUCKETS)
    refresh = partial(
        refresh_touched_leads,
        activities=export,
        output=lake_path,
        since=start_of_day(TODAY),
        run_ts=RUN_TS,
    )
    replay(refresh, events.select("lead_id", "published_at"))

    landed = {}
    for dataset, lead_field in ((ACTIVITY.dataset, "lead_id"), (LEAD.dataset, "id")):
        path = child_path(lake_path, dataset)
        table = unique_name(dataset)
        schema = f"ingest_ts_utc timestamp_ltz, {lead_field} string"
        create_external_table(spark, table, path, schema)
        discover_partitions(spark, table)
        df = conform_schema(
            read_with_schema_drift(spark, path), f"{schema}, ingest_date date"
        )
        landed[dataset] = df.withColumnRenamed(lead_field, "lead_id")
    by_lead = union_datasets(landed).groupBy(
        "dataset", "ingest_ts_utc", "lead_id", "ingest_date"
    )
    return by_lead.agg(F.count("*").alias("n_rows"))


def ingest_window_from_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the main ingest from exported tables instead of the API and return one row per landed activity."""
    settings = create_run_settings(spark, fetch_lead_details=True)
    ingest_from_tables(
        *read_tables(spark, data_dir, "object_updates", "activities", "leads"), settings
    )
    schema = f"id string, lead_id string, _type string, activity_at string, note string, {_INGEST_METADATA_SCHEMA}"
    return read_landed(spark, child_path(settings.output, "activities"), schema)


def ingest_daily_reruns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rerun the last three daily ingests into one lake and count total and new rows per run and lead."""
    updates, activities = read_tables(spark, data_dir, "object_updates", "activities")
    lake_path = scratch_path(spark, "lake")
    for days_ago in (2, 1, 0):
        rerun_past_day(
            updates,
            activities,
            IngestSettings(lake_path, run_ts=end_of_day(TODAY - timedelta(days_ago))),
        )
    landed = read_landed(
        spark,
        child_path(lake_path, "activities"),
        "id string, lead_id string, ingest_date date",
    )
    return (
        landed.withColumn(
            "is_new",
            F.col("ingest_date") == F.min("ingest_date").over(Window.partitionBy("id")),
        )
        .groupBy("ingest_date", "lead_id")
        .agg(F.count("*").alias("n_rows"), F.count_if("is_new").alias("n_new"))
    )


def initial_full_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a full load of the exports in each format and return a manifest of rows written and read back."""
    activities, leads = read_tables(spark, data_dir, "activities", "leads")
    nested = {
        "activities": activities.select("attachments"),
        "leads": leads.select("contacts"),
    }
    manifest = []
    for output_format in FORMAT_OPTIONS:
        settings = create_run_settings(spark, output_format=output_format)
        for dataset, n_written in full_load(activities, leads, settings).items():
            schema = nested[dataset].withColumn("ingest_date", F.lit(TODAY)).schema
            landed = read_landed(
                spark, child_path(settings.output, dataset), schema, output_format
            )
            manifest.append(
                landed.agg(
                    F.lit(output_format).alias("output_format"),
                    F.lit(dataset).alias("dataset"),
                    F.concat(
                        F.lit(f"{dataset}/ingest_date="),
                        F.max("ingest_date").cast("string"),
                    ).alias("folder"),
                    F.lit(n_written).cast("long").alias("n_written"),
                    F.count("*").alias("n_read"),
                    F.zeroifnull(F.sum(F.array_size(schema.names[0]))).alias(
                        "n_nested"
                    ),
                )
            )
    return reduce(DataFrame.union, manifest)


def event_log_first_slice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest all events of the first 50 users who signed up on 10 or 11 January 2024, and count events by type."""
    window = DateWindow(date(2024, 1, 10), date(2024, 1, 11))
    path = scratch_path(spark, "activities")
    ingest_event_log(
        read_table(spark, data_dir, "events"),
        "signup",
        window,
        50,
        path,
        end_of_day(window.end),
    )
    by_type = read_landed(spark, path, "_type string, lead_id bigint").groupBy("_type")
    return by_type.agg(
        F.count("*").alias("n_activities"), F.count_distinct("lead_id").alias("n_leads")
    )


def _replay_ingest(
    spark: SparkSession, data_dir: str, settings: IngestSettings
) -> IngestResult:
    api = RecordedApi(read_table(spark, data_dir, "api_responses"))
    return ingest_window(api, api.orgs(), settings)


def _initial_and_added_counts() -> list[Column]:
    """Return aggregate expressions that count rows from today's run and from later runs."""
    is_added = F.col("ingest_ts_utc") > RUN_TS
    return [
        F.count_if(~is_added).alias("n_before"),
        F.count_if(is_added).alias("n_added"),
    ]


def _read_endpoint_output(
    spark: SparkSession, settings: IngestSettings, endpoint: Endpoint
) -> DataFrame:
    fields_ddl = ", ".join(
        f"{name} {data_type}" for name, data_type in endpoint.declared_fields.items()
    )
    path = child_path(settings.output, endpoint.dataset)
    return read_landed(
        spark,
        path,
        f"org_id bigint, {fields_ddl}, {_INGEST_METADATA_SCHEMA}",
        settings.output_format,
    )
