"""Execute a table of requested ingest runs in a single job.

Each day is searched once per org and each lead is fetched once, even if several runs need them. Each run's window,
page limit, lead limit and format are then applied with joins, so its output matches that of a standalone run:

    <base>/<format>/<dataset>/ingest_date=YYYY-MM-DD/    with the run's `run_id` in every row
    <base>/errors/ingest_date=YYYY-MM-DD/                auth failures, failed or truncated searches and failed leads
"""

from __future__ import annotations

import logging
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from landfall.lake.landing import FORMAT_OPTIONS, append_by_date, stamp_ingest
from landfall.lake.records import append_records
from landfall.operators.joins import lookup_join
from landfall.operators.records import extract_lead_ids
from landfall.operators.selection import (
    explode_date_range,
    distinct_first_seen,
    number_leads,
)
from landfall.plans.ingest import ERRORS_DATASET, validate_api_keys, build_error_rows
from landfall.plans.runs import validate_runs
from landfall.sources.endpoints import ACTIVITY, LEAD, ME, SEARCH, Endpoint
from landfall.sources.scan import (
    CHAIN_KEY_COLUMNS,
    Api,
    ScanResult,
    is_failed,
    is_truncated,
)
from landfall.storage import child_path, stage, stage_with_metrics

log = logging.getLogger(__name__)


def ingest_runs(api: Api, runs: DataFrame, base_path: str) -> DataFrame:
    """Execute the valid `runs` and return every run's `outcome`, format, lead count and failed lead count.

    The outcome is the first that applies of invalid, auth_failed, search_failed, truncated and done. Only the last
    two land records. All requests use `api` at full page size; a run's own URL, page size and path are ignored.
    """
    validated_runs, max_pages = stage_with_metrics(
        validate_runs(runs, "org_id", "started_at"), F.max("max_pages")
    )
    valid_runs = validated_runs.filter(F.col("bad_setting").isNull())
    authorised_orgs, auth_errors = validate_api_keys(api, valid_runs)
    selected_leads, search_errors = _select_leads(
        api, lookup_join(valid_runs, authorised_orgs, "org_id", "left_semi"), max_pages
    )

    activity_scan = api.scan(
        ACTIVITY, selected_leads.select(*CHAIN_KEY_COLUMNS).distinct()
    )
    document_requests = selected_leads.filter("with_details")
    fetched_leads = activity_scan.chains.filter(~is_failed()).select(*CHAIN_KEY_COLUMNS)
    document_scan = api.scan(
        LEAD,
        fetched_leads.join(
            document_requests.select(*CHAIN_KEY_COLUMNS).distinct(),
            list(CHAIN_KEY_COLUMNS),
        ),
    )
    error_dfs = [
        lookup_join(valid_runs.select("run_id", "org_id"), auth_errors, "org_id"),
        search_errors,
        _land_for_runs(activity_scan, ACTIVITY, selected_leads, base_path),
        _land_for_runs(document_scan, LEAD, document_requests, base_path),
    ]
    errors = stage(reduce(DataFrame.unionByName, error_dfs))
    timestamped_errors = lookup_join(
        errors, valid_runs.select("run_id", "started_at"), "run_id"
    )
    append_by_date(
        stamp_ingest(timestamped_errors, F.col("started_at")).drop("started_at"),
        child_path(base_path, ERRORS_DATASET),
    )
    return _build_run_report(validated_runs, selected_leads, errors)


def _select_leads(
    api: Api, runs: DataFrame, max_pages: int | None
) -> tuple[DataFrame, DataFrame]:
    """Return each run's leads (as `request_key`, with the run's settings) and errors for its incomplete searches."""
    run_days = explode_date_range(runs, "start_day", "end_day", "day").select(
        "run_id",
        "org_id",
        F.col("day").cast("string").alias("request_key"),
        "max_pages",
    )
    scan = api.scan(
        SEARCH, run_days.select(*CHAIN_KEY_COLUMNS).distinct(), max_pages=max_pages
    )

    # A search that fails or completes beyond a run's page limit counts as truncated for that run.
    n_requests = F.col("n_pages") + (F.col("ending") == "request_failed").cast("int")
    run_ending = F.when(n_requests > F.col("max_pages"), "truncated").otherwise(
        F.col("ending")
    )
    searches = (
        lookup_join(run_days, scan.chains, CHAIN_KEY_COLUMNS)
        .withColumn("ending", run_ending)
        .drop("max_pages")
    )
    errors = stage(build_error_rows(ScanResult(scan.records, searches), SEARCH))

    eligible_run_days = lookup_join(
        run_days, errors.filter(is_failed()).select("run_id"), "run_id", "left_anti"
    )
    daily_leads = distinct_first_seen(
        extract_lead_ids(scan.records),
        [*CHAIN_KEY_COLUMNS, "lead_id"],
        ["request_key", "page_no", "pos"],
    )
    hits_within_limit = lookup_join(
        daily_leads, eligible_run_days, CHAIN_KEY_COLUMNS
    ).filter(F.col("first_seen.page_no") < F.col("max_pages"))
    distinct_leads = hits_within_limit.groupBy("run_id", "lead_id").agg(
        F.min("first_seen").alias("first_seen")
    )
    settings = runs.select(
        "run_id", "org_id", "started_at", "lead_limit", "with_details", "output_format"
    )
    leads = stage(lookup_join(distinct_leads, settings, "run_id"))

    has_lead_limit = F.col("lead_limit") > 0
    limited_leads = number_leads(leads.filter(has_lead_limit), ["run_id"]).filter(
        F.col("lead_no") <= F.col("lead_limit")
    )
    selected_leads = leads.filter(~has_lead_limit).unionByName(
        limited_leads.drop("lead_no")
    )
    return (
        stage(
            selected_leads.withColumnRenamed("lead_id", "request_key").drop(
                "first_seen", "lead_limit"
            )
        ),
        errors,
    )


def _land_for_runs(
    scan: ScanResult, endpoint: Endpoint, run_requests: DataFrame, base_path: str
) -> DataFrame:
    """Land each chain's records once per requesting run and return error rows for those runs' incomplete chains."""

    def add_run_metadata(runs: DataFrame, df: DataFrame) -> DataFrame:
        run_metadata = stamp_ingest(
            runs.select(*CHAIN_KEY_COLUMNS, "run_id", "started_at"), F.col("started_at")
        ).drop("started_at")
        return lookup_join(df, run_metadata, CHAIN_KEY_COLUMNS).hint(
            "rebalance", "ingest_date"
        )

    for output_format in () if scan.is_empty else FORMAT_OPTIONS:
        runs = run_requests.filter(F.col("output_format") == output_format)
        records = lookup_join(
            scan.records,
            runs.select(*CHAIN_KEY_COLUMNS).distinct(),
            CHAIN_KEY_COLUMNS,
            "left_semi",
        )
        n_rows = append_records(
            records,
            endpoint,
            partial(add_run_metadata, runs),
            child_path(base_path, output_format),
            output_format,
        )
        log.info(
            "the %s runs wrote %d rows to %s", output_format, n_rows, endpoint.dataset
        )
    return lookup_join(
        run_requests.select("run_id", *CHAIN_KEY_COLUMNS),
        build_error_rows(scan, endpoint),
        CHAIN_KEY_COLUMNS,
    )


def _build_run_report(
    runs: DataFrame, selected_leads: DataFrame, errors: DataFrame
) -> DataFrame:
    endpoint = F.col("endpoint")
    error_summary = errors.groupBy("run_id").agg(
        F.bool_or(endpoint == ME.name).alias("auth_failed"),
        F.bool_or((endpoint == SEARCH.name) & is_failed()).alias("search_failed"),
        F.bool_or((endpoint == SEARCH.name) & is_truncated()).alias("truncated"),
        F.count_if(endpoint.isin(ACTIVITY.name, LEAD.name) & is_failed()).alias(
            "n_failed_leads"
        ),
    )
    outcome = F.when(F.col("bad_setting").isNotNull(), "invalid")
    for error_type in ("auth_failed", "search_failed", "truncated"):
        outcome = outcome.when(F.col(error_type), error_type)
    return (
        runs.join(error_summary, "run_id", "left")
        .join(
            selected_leads.groupBy("run_id").agg(F.count("*").alias("n_leads")),
            "run_id",
            "left",
        )
        .select(
            "run_id",
            outcome.otherwise("done").alias("outcome"),
            "output_format",
            "n_leads",
            "n_failed_leads",
        )
        .fillna(0, ["n_leads", "n_failed_leads"])
    )
