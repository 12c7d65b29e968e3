"""Retry the failed leads and searches in a run's error table, landing only the missing records."""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from landfall.functions.json import with_json_fields
from landfall.functions.text import is_non_empty
from landfall.functions.times import as_utc, utc_date
from landfall.lake.landing import PARTITION_COLUMN
from landfall.lake.reading import read_landed
from landfall.operators.joins import lookup_join
from landfall.operators.ordering import with_row_number
from landfall.plans.ingest import (
    ERRORS_DATASET,
    IngestResult,
    validate_api_keys,
    fetch_documents,
    find_leads,
    build_error_rows,
    ingest_search_results,
    land_errors,
    land_records,
)
from landfall.plans.settings import IngestSettings
from landfall.sources.endpoints import ACTIVITY, LEAD, ME, SEARCH
from landfall.sources.scan import CHAIN_KEY_COLUMNS, Api, ScanResult, is_failed
from landfall.storage import child_path, stage, stage_with_metrics

_FAILURE_OUTCOME_BY_ENDPOINT = {
    ME.name: "auth_failed",
    ACTIVITY.name: "activities_failed",
    LEAD.name: "document_failed",
}

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class RetryResult:
    """The `outcome` per `org_id` and `lead_id`, the remaining `errors`, and the row count written to each dataset."""

    outcomes: DataFrame
    errors: DataFrame
    rows_written: Mapping[str, int]


def retry_failed_leads(
    api: Api, errors: DataFrame, settings: IngestSettings
) -> RetryResult:
    """Refetch each lead in the given rows of the `errors` dataset, after validating its org's API key.

    Retries are idempotent. The k-th record with a given id is appended only if fewer than k have landed for that
    lead since the failed run began, and a document only if none has landed since then. Leads that still fail are
    appended to `errors` with this run's timestamp.
    """
    failures = _FailedKeys(
        errors.filter(
            F.col("endpoint").isin(*_FAILURE_OUTCOME_BY_ENDPOINT)
            & is_non_empty("request_key")
        ),
        CHAIN_KEY_COLUMNS,
        settings,
    )
    leads = failures.keys
    read_since_failure = failures.gained
    authorised_orgs, auth_errors = validate_api_keys(api, leads)
    history = api.scan(
        ACTIVITY,
        lookup_join(leads, authorised_orgs, "org_id", "left_semi"),
        settings.page_size,
    )
    missing_records = _exclude_landed_records(
        history.records, read_since_failure(ACTIVITY.dataset, "id")
    )
    rows_written = {
        ACTIVITY.dataset: land_records(
            _with_staged_records(history, missing_records), ACTIVITY, settings
        )
    }
    lead_auth_errors = lookup_join(
        leads.select(*CHAIN_KEY_COLUMNS), auth_errors.drop("request_key"), "org_id"
    )
    remaining_errors = lead_auth_errors.unionByName(build_error_rows(history, ACTIVITY))
    if settings.fetch_lead_details:
        documents = fetch_documents(api, history)
        missing_records = documents.records.join(
            read_since_failure(LEAD.dataset, "id"), list(CHAIN_KEY_COLUMNS), "left_anti"
        )
        rows_written[LEAD.dataset] = land_records(
            _with_staged_records(documents, missing_records), LEAD, settings
        )
        remaining_errors = remaining_errors.unionByName(
            build_error_rows(documents, LEAD)
        )

    remaining_errors = stage(remaining_errors)
    landed_errors = read_since_failure(ERRORS_DATASET, "endpoint").filter(
        F.col("ingest_ts_utc") == as_utc(settings.run_ts)
    )
    rows_written[ERRORS_DATASET] = land_errors(
        remaining_errors.join(
            landed_errors, [*CHAIN_KEY_COLUMNS, "endpoint"], "left_anti"
        ),
        settings,
    )
    log.info("retry of failed leads wrote %s", rows_written)

    failed_leads = remaining_errors.filter(is_failed()).select(
        *CHAIN_KEY_COLUMNS, F.col("endpoint").alias("outcome")
    )
    outcomes = leads.join(
        failed_leads.replace(_FAILURE_OUTCOME_BY_ENDPOINT, subset=["outcome"]),
        list(CHAIN_KEY_COLUMNS),
        "left",
    ).select(
        "org_id",
        F.col("request_key").alias("lead_id"),
        F.coalesce("outcome", F.lit("recovered")).alias("outcome"),
    )
    return RetryResult(outcomes, remaining_errors, rows_written)


def retry_searches(
    api: Api, errors: DataFrame, settings: IngestSettings
) -> IngestResult:
    """Rerun the search, without a page cap, for each org with an API key or search error in `errors`.

    Only leads with no activity, document or error rows landed since the failed run began are fetched. `settings`
    must specify that run's date window.
    """
    failures = _FailedKeys(
        errors.filter(F.col("endpoint").isin(ME.name, SEARCH.name)),
        ["org_id"],
        settings,
    )
    search = find_leads(api, failures.keys, replace(settings, max_pages=None))
    missing_leads = search.leads
    for dataset in (ACTIVITY.dataset, LEAD.dataset, ERRORS_DATASET):
        fetched_leads = failures.gained(dataset, "id").select(
            "org_id", F.col("request_key").alias("lead_id")
        )
        missing_leads = missing_leads.join(
            fetched_leads.distinct(), ["org_id", "lead_id"], "left_anti"
        )
    return ingest_search_results(
        api, failures.keys, replace(search, leads=stage(missing_leads)), settings
    )


class _FailedKeys:
    """The distinct `keys` in a set of error rows, each with its earliest failed run's timestamp as `failed_at`."""

    def __init__(
        self, errors: DataFrame, key: Sequence[str], settings: IngestSettings
    ) -> None:
        self._key, self._settings = key, settings
        self.keys, self._first_day = stage_with_metrics(
            errors.groupBy(*key).agg(F.min("ingest_ts_utc").alias("failed_at")),
            F.min(utc_date("failed_at")).cast("string"),
        )

    def gained(self, dataset: str, column: str) -> DataFrame:
        """Read the rows landed in `dataset` at or after each key's `failed_at`, including the given string column."""
        schema = f"org_id bigint, request_key string, {column} string, ingest_ts_utc timestamp_ltz, ingest_date date"
        path = child_path(self._settings.output, dataset)
        landed = read_landed(
            self.keys.sparkSession, path, schema, self._settings.output_format
        )
        recent = landed.filter(
            F.col(PARTITION_COLUMN) >= F.lit(self._first_day).cast("date")
        )
        return lookup_join(recent, self.keys, self._key).filter(
            F.col("ingest_ts_utc") >= F.col("failed_at")
        )


def _exclude_landed_records(records: DataFrame, landed: DataFrame) -> DataFrame:
    """Keep the k-th record per pagination chain and id only if fewer than k have landed. Null ids compare equal."""
    match_keys = [*CHAIN_KEY_COLUMNS, "identity"]
    null_safe_id = F.struct("id").alias("identity")
    landed_counts = landed.groupBy(*CHAIN_KEY_COLUMNS, null_safe_id).agg(
        F.count("*").alias("n_landed")
    )
    keyed_records = with_json_fields(records, "record", ["id"]).select(
        "*", null_safe_id
    )
    numbered_records = with_row_number(
        keyed_records, match_keys, ["page_no", "pos"], "nth"
    )
    return lookup_join(numbered_records, landed_counts, match_keys, "left").filter(
        F.col("nth") > F.zeroifnull("n_landed")
    )


def _with_staged_records(scan: ScanResult, records: DataFrame) -> ScanResult:
    """Return a copy of the scan with `records`, materialised before the datasets they were compared with change."""
    staged, n_records = stage_with_metrics(
        records.select(*scan.records.columns), F.count("*")
    )
    return replace(scan, records=staged, is_empty=not n_records)
