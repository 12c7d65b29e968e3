"""Main ingest job: find the leads updated in a date window, then fetch and land their full activity histories.

    orgs -> validate API keys -> search each day -> deduplicate leads -> activities -> (documents) -> datasets

A failed API key check or search aborts that org, since its lead list would be incomplete. If a lead fails, the
pages already fetched are kept, its document is skipped and other leads continue. A failed write aborts the job.
Truncated pagination is not fatal, but records may be missing, so it is reported in the errors and the org's outcome.
"""

from __future__ import annotations

import logging
from collections.abc import Mapping
from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from landfall.functions.times import DateWindow
from landfall.lake.landing import append_by_date, stamp_ingest
from landfall.lake.records import append_records
from landfall.operators.joins import lookup_join
from landfall.operators.records import extract_lead_ids
from landfall.operators.selection import distinct_first_seen, limit_leads
from landfall.plans.settings import IngestSettings
from landfall.sources.endpoints import ACTIVITY, LEAD, ME, SEARCH, Endpoint
from landfall.sources.scan import (
    CHAIN_KEY_COLUMNS,
    Api,
    ScanResult,
    is_failed,
    is_truncated,
)
from landfall.storage import child_path, stage

ERRORS_DATASET = "errors"

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class LeadSearchResult:
    """The `leads` to fetch (`org_id`, `lead_id`, `first_seen`, `n_hits`) and any authentication or search `errors`."""

    leads: DataFrame
    errors: DataFrame


@dataclass(frozen=True)
class LandingResult:
    """The fetched pagination `chains`, their `errors` and the number of rows written to each dataset."""

    chains: DataFrame
    errors: DataFrame
    rows_written: Mapping[str, int]

    def n_truncated(self) -> int:
        """Count the searches and histories that may be incomplete because of a page limit or too many ties."""
        return self.errors.filter(is_truncated()).count()


@dataclass(frozen=True)
class IngestResult(LandingResult):
    """The result of an activity ingest, including the selected `leads` and a `report` with one row per org."""

    leads: DataFrame
    report: DataFrame


def ingest_window(api: Api, orgs: DataFrame, settings: IngestSettings) -> IngestResult:
    """Run the ingest for each `org_id`. Failed orgs and leads are appended to the `errors` dataset."""
    return ingest_search_results(api, orgs, find_leads(api, orgs, settings), settings)


def ingest_search_results(
    api: Api, orgs: DataFrame, search: LeadSearchResult, settings: IngestSettings
) -> IngestResult:
    """Fetch and land the leads from a search result, write the errors and build the per-org report."""
    landing = land_leads(api, search.leads, settings)
    errors = search.errors.unionByName(landing.errors)
    rows_written = {
        **landing.rows_written,
        ERRORS_DATASET: land_errors(errors, settings),
    }
    log.info(
        "ingest of %s..%s wrote %s",
        settings.window.start,
        settings.window.end,
        rows_written,
    )
    return IngestResult(
        landing.chains,
        errors,
        rows_written,
        search.leads,
        _build_org_report(orgs, search, landing, settings),
    )


def ingest_endpoint(
    api: Api, orgs: DataFrame, endpoint: Endpoint, settings: IngestSettings
) -> LandingResult:
    """Fetch all records from a list endpoint for each org and land them in the endpoint's dataset."""
    authorised_orgs, auth_errors = validate_api_keys(api, orgs)
    scan = api.scan(
        endpoint,
        authorised_orgs.withColumn("request_key", F.lit("")),
        settings.page_size,
    )
    errors = auth_errors.unionByName(build_error_rows(scan, endpoint))
    rows_written = {
        endpoint.dataset: land_records(scan, endpoint, settings),
        ERRORS_DATASET: land_errors(errors, settings),
    }
    log.info("ingest of %s wrote %s", endpoint.name, rows_written)
    return LandingResult(scan.chains, errors, rows_written)


def validate_api_keys(api: Api, orgs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the orgs whose API key check returns HTTP 200, and error rows for the rest."""
    auth_checks = api.scan(
        ME, orgs.select("org_id", F.lit("").alias("request_key")).distinct()
    ).chains
    is_authorised = F.col("status").eqNullSafe(200)
    auth_errors = auth_checks.filter(~is_authorised).withColumns(
        {"ending": F.lit("request_failed"), "endpoint": F.lit(ME.name)}
    )
    return auth_checks.filter(is_authorised).select("org_id"), auth_errors


def build_daily_searches(orgs: DataFrame, window: DateWindow) -> DataFrame:
    """Build one search request per org and day in the window."""
    return orgs.select(
        "org_id", F.explode(window.days().cast("array<string>")).alias("request_key")
    )


def find_leads(api: Api, orgs: DataFrame, settings: IngestSettings) -> LeadSearchResult:
    """Search the window for leads, then deduplicate and limit them before any per-lead requests are made."""
    authorised_orgs, auth_errors = validate_api_keys(api, orgs)
    scan = api.scan(
        SEARCH,
        build_daily_searches(authorised_orgs, settings.window),
        settings.page_size,
        settings.max_pages,
    )
    errors = stage(auth_errors.unionByName(build_error_rows(scan, SEARCH)))
    leads = distinct_first_seen(
        extract_lead_ids(scan.records),
        ["org_id", "lead_id"],
        ["request_key", "page_no", "pos"],
    )
    leads = lookup_join(
        leads, errors.filter(is_failed()).select("org_id"), "org_id", "left_anti"
    )
    if settings.lead_limit > 0:
        leads = limit_leads(leads, settings.lead_limit, within=["org_id"])
    return LeadSearchResult(stage(leads), errors)


def land_leads(api: Api, leads: DataFrame, settings: IngestSettings) -> LandingResult:
    """Fetch and land the given leads' activities and, if `fetch_lead_details` is set, their documents."""
    activity_scan = api.scan(
        ACTIVITY,
        leads.select("org_id", F.col("lead_id").alias("request_key")),
        settings.page_size,
    )
    rows_written = {ACTIVITY.dataset: land_records(activity_scan, ACTIVITY, settings)}
    errors = build_error_rows(activity_scan, ACTIVITY)
    if settings.fetch_lead_details:
        document_scan = fetch_documents(api, activity_scan)
        rows_written[LEAD.dataset] = land_records(document_scan, LEAD, settings)
        errors = errors.unionByName(build_error_rows(document_scan, LEAD))
    return LandingResult(activity_scan.chains, errors, rows_written)


def fetch_documents(api: Api, activity_scan: ScanResult) -> ScanResult:
    """Fetch the document for each lead whose activity scan did not fail."""
    return api.scan(
        LEAD, activity_scan.chains.filter(~is_failed()).select(*CHAIN_KEY_COLUMNS)
    )


def build_error_rows(scan: ScanResult, endpoint: Endpoint) -> DataFrame:
    """Return a scan's incomplete pagination chains as rows for the `errors` dataset."""
    return scan.chains.filter(F.col("ending") != "complete").withColumn(
        "endpoint", F.lit(endpoint.name)
    )


def land_records(scan: ScanResult, endpoint: Endpoint, settings: IngestSettings) -> int:
    """Add ingest metadata to a scan's records and append them. An empty scan creates no files or directories."""
    if scan.is_empty:
        return 0
    add_metadata = partial(stamp_ingest, instant=settings.run_ts)
    return append_records(
        scan.records,
        endpoint,
        add_metadata,
        settings.output,
        settings.output_format,
        settings.max_rows_per_file,
    )


def land_errors(errors: DataFrame, settings: IngestSettings) -> int:
    error_rows = stamp_ingest(errors, settings.run_ts)
    return append_by_date(
        error_rows, child_path(settings.output, ERRORS_DATASET), settings.output_format
    )


def _build_org_report(
    orgs: DataFrame,
    search: LeadSearchResult,
    landing: LandingResult,
    settings: IngestSettings,
) -> DataFrame:
    """Compute each org's outcome and counts in one aggregation over the unioned search and landing results."""
    report_inputs = [
        orgs.select("org_id"),
        search.errors.filter(is_failed()).select(
            "org_id", F.col("endpoint").alias("stopped_at")
        ),
        search.leads.select("org_id", "n_hits"),
        landing.chains.select("org_id", "n_records"),
        landing.errors.filter(is_failed()).select(
            "org_id", F.col("request_key").alias("failed_lead")
        ),
        search.errors.unionByName(landing.errors)
        .filter(is_truncated())
        .select("org_id", F.lit(1).alias("cut")),
    ]
    failed_endpoint = F.max("stopped_at")
    n_leads = F.count("n_hits")
    n_failed = F.count("failed_lead")
    outcome = F.when(failed_endpoint == ME.name, "auth_failed").when(
        failed_endpoint == SEARCH.name, "search_failed"
    )
    return (
        reduce(
            lambda acc, df: acc.unionByName(df, allowMissingColumns=True), report_inputs
        )
        .groupBy("org_id")
        .agg(
            outcome.when(F.count("cut") > 0, "truncated")
            .otherwise("done")
            .alias("outcome"),
            F.zeroifnull(F.sum("n_hits")).alias("n_hits"),
            n_leads.alias("n_leads"),
            F.zeroifnull(F.sum("n_records")).alias("n_activities"),
            ((n_leads - n_failed) * int(settings.fetch_lead_details)).alias(
                "n_documents"
            ),
            n_failed.alias("n_failed_leads"),
            F.count("cut").alias("n_truncated"),
        )
    )
