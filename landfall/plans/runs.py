"""Validate a table of requested runs, build and send their searches, and plan backfills and request budgets."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from landfall.functions.text import cast_if_matches, is_blank, join_path
from landfall.functions.times import DateWindow, parse_date, utc_date
from landfall.lake.landing import FORMAT_OPTIONS
from landfall.operators.joins import lookup_join
from landfall.operators.selection import (
    explode_date_range,
    select_lead_updates,
    pages_needed,
)
from landfall.plans.ingest import validate_api_keys
from landfall.sources.endpoints import ACTIVITY, SEARCH
from landfall.sources.live import LiveApi
from landfall.sources.requests import build_requests, clamp_page_size
from landfall.sources.scan import DEFAULT_PAGE_SIZE

# Page cap used when `max_pages` is blank in a table of requested runs.
DEFAULT_MAX_PAGES = 500


def resolve_runs(runs: DataFrame) -> DataFrame:
    """Add a `settings` struct of each run's typed arguments. Blank values use defaults; invalid values become null."""
    run_date = utc_date("started_at")

    def resolve_setting(name: str, default: object, parsed_value: Column) -> Column:
        return F.when(is_blank(name), default).otherwise(parsed_value).alias(name)

    def parse_int(name: str) -> Column:
        return cast_if_matches(name, r"-?\d{1,9}", "int")

    settings = F.struct(
        resolve_setting(
            "start_date", F.date_sub(run_date, 1), parse_date("start_date")
        ),
        resolve_setting("end_date", run_date, parse_date("end_date")),
        resolve_setting("page_size", DEFAULT_PAGE_SIZE, parse_int("page_size")),
        resolve_setting(
            "max_pages",
            DEFAULT_MAX_PAGES,
            F.when(parse_int("max_pages") > 0, parse_int("max_pages")),
        ),
        resolve_setting("lead_limit", 0, parse_int("lead_limit")),
        resolve_setting(
            "fetch_lead_details",
            False,
            cast_if_matches("fetch_lead_details", "true|false", "boolean"),
        ),
        resolve_setting(
            "output_format",
            "parquet",
            cast_if_matches("output_format", "|".join(FORMAT_OPTIONS), "string"),
        ),
    )
    return runs.withColumn("settings", settings)


def validate_runs(runs: DataFrame, *passthrough_columns: str) -> DataFrame:
    """Return each run's `passthrough_columns`, then its resolved settings or just its first `bad_setting` name."""
    resolved = resolve_runs(runs)
    settings = F.col("settings")
    setting_names = resolved.schema["settings"].dataType.names
    bad_setting = F.coalesce(
        *(F.when(settings[name].isNull(), name) for name in setting_names)
    )
    output_columns = {
        "start_day": settings["start_date"],
        "end_day": settings["end_date"],
        "search_limit": clamp_page_size(settings["page_size"], SEARCH),
        "activity_limit": clamp_page_size(settings["page_size"], ACTIVITY),
        "max_pages": settings["max_pages"],
        "lead_limit": settings["lead_limit"],
        "with_details": settings["fetch_lead_details"],
        "output_format": settings["output_format"],
        "activities_path": join_path("output_path", F.lit(f"/{ACTIVITY.dataset}/")),
    }
    is_valid = F.col("bad_setting").isNull()
    return resolved.withColumn("bad_setting", bad_setting).select(
        "run_id",
        *passthrough_columns,
        "bad_setting",
        *(
            F.when(is_valid, value).alias(name)
            for name, value in output_columns.items()
        ),
    )


def build_first_search_requests(runs: DataFrame) -> DataFrame:
    """Build the first search request for each day of each run with a parseable date window and page size."""
    valid_runs = resolve_runs(runs).filter(F.col("settings.page_size").isNotNull())
    run_days = explode_date_range(
        valid_runs, "settings.start_date", "settings.end_date", "search_day"
    )
    request_keys = run_days.withColumn(
        "request_key", F.col("search_day").cast("string")
    )
    requests = build_requests(
        request_keys, SEARCH, F.col("api_base_url"), F.col("settings.page_size")
    )
    return requests.select(
        "run_id", "org_id", "search_day", "url", "page_limit", "body"
    )


def send_searches(
    api: LiveApi, runs: DataFrame, max_pages: int | None = None
) -> DataFrame:
    """Send all runs' searches to the live API and return one outcome row per run and day.

    Each org's API key is validated first. If that fails, its searches are skipped and reported as `auth_failed`.
    Runs for the same org share its rate limit. Identical searches are deduplicated across runs and sent once.
    """
    requests = build_first_search_requests(runs).withColumn(
        "search_url", F.coalesce("url", F.lit(""))
    )
    search_keys = ["org_id", "search_day", "search_url", "page_limit"]
    authorised_orgs, _ = validate_api_keys(api, requests)
    outcomes = (
        api.fetch_table(
            lookup_join(requests.drop("run_id").distinct(), authorised_orgs, "org_id"),
            SEARCH,
            max_pages,
        )
        .groupBy(*search_keys)
        .agg(
            F.count("n_records").alias("n_pages"),
            F.zeroifnull(F.sum("n_records")).alias("n_records"),
            F.sum("n_attempts").alias("n_attempts"),
            F.max_by("status", "page_no").alias("status"),
            F.max("ending").alias("ending"),
        )
    )
    run_outcomes = lookup_join(
        requests.select("run_id", *search_keys), outcomes, search_keys, "left"
    )
    auth_failed_defaults = {
        "n_pages": 0,
        "n_records": 0,
        "n_attempts": 0,
        "ending": "auth_failed",
    }
    return run_outcomes.drop("search_url", "page_limit").fillna(auth_failed_defaults)


def find_coverage_gaps(
    runs: DataFrame, orgs: DataFrame, period: DateWindow
) -> DataFrame:
    """Find each org's contiguous date ranges in `period` that no run fully searched, for use as backfill windows.

    A run does not cover the day it started on, since that day was still incomplete. Trial runs and runs with
    an unknown output format do not count towards coverage.
    """
    is_full_run = (is_blank("lead_limit") | (F.col("lead_limit") == "0")) & F.col(
        "settings.output_format"
    ).isNotNull()
    full_runs = _with_windows(runs).filter(is_full_run)
    first_day = F.greatest("start_day", F.lit(period.start))
    last_day = F.least(
        "end_day", F.date_sub(utc_date("started_at"), 1), F.lit(period.end)
    )
    covered_days = (
        explode_date_range(full_runs, first_day, last_day, "day")
        .select("org_id", "day")
        .distinct()
    )

    missing_days = orgs.select("org_id", F.explode(period.days()).alias("day")).join(
        covered_days, ["org_id", "day"], "left_anti"
    )
    gap_key = F.date_sub(
        "day", F.row_number().over(Window.partitionBy("org_id").orderBy("day"))
    )
    return (
        missing_days.withColumn("stretch", gap_key)
        .groupBy("org_id", "stretch")
        .agg(
            F.min("day").alias("gap_start"),
            F.max("day").alias("gap_end"),
            F.count("*").cast("int").alias("n_days"),
        )
        .drop("stretch")
    )


def estimate_request_budget(
    runs: DataFrame, updates: DataFrame, activities: DataFrame
) -> DataFrame:
    """Estimate lead, activity and request counts at the maximum page size for each run with a parseable window.

    This avoids joining runs to individual leads. A window counts a lead on its first update day in that window,
    i.e. the day whose `previous_day` with an update is null or precedes the window. Leads are therefore
    pre-aggregated by those two dates, and windows are joined to that summary, which grows with days, not leads.
    """
    lead_updates = select_lead_updates(updates).select(
        "update_id", "org_id", "lead_id", utc_date("date_updated").alias("day")
    )
    lead_days = (
        lead_updates.distinct()
        .groupBy("org_id", "lead_id", "day")
        .agg(F.count("*").alias("n_hits"))
    )
    activity_counts = (
        activities.select("id", "lead_id")
        .distinct()
        .groupBy("lead_id")
        .agg(F.count("*").alias("n_activities"))
    )
    summary = (
        lead_days.withColumn(
            "previous_day",
            F.lag("day").over(Window.partitionBy("org_id", "lead_id").orderBy("day")),
        )
        .join(activity_counts, "lead_id", "left")
        .groupBy("org_id", "day", "previous_day")
        .agg(
            F.sum("n_hits").alias("n_hits"),
            F.count("*").alias("n_leads"),
            F.sum("n_activities").alias("n_activities"),
            F.sum(pages_needed("n_activities", ACTIVITY.max_page_size)).alias(
                "activity_requests"
            ),
        )
    )

    window_keys = ["org_id", "start_day", "end_day"]
    lead_metrics = ["n_leads", "n_activities", "activity_requests"]
    run_windows = _with_windows(runs).select("run_id", *window_keys)
    is_first_in_window = F.coalesce(
        F.col("previous_day") < F.col("start_day"), F.lit(True)
    )
    totals = (
        explode_date_range(
            run_windows.select(*window_keys).distinct(), "start_day", "end_day", "day"
        )
        .join(summary, ["org_id", "day"], "left")
        .groupBy(*window_keys, "day")
        .agg(
            F.sum("n_hits").alias("n_hits"),
            *(
                F.sum(F.when(is_first_in_window, F.col(name))).alias(name)
                for name in lead_metrics
            ),
        )
        .withColumn("search_requests", pages_needed("n_hits", SEARCH.max_page_size))
        .groupBy(*window_keys)
        .agg(*(F.sum(name).alias(name) for name in [*lead_metrics, "search_requests"]))
    )
    count_columns = ["n_leads", "n_activities", "search_requests", "activity_requests"]
    return lookup_join(run_windows, totals, window_keys, "left").select(
        "run_id", *(F.zeroifnull(name).alias(name) for name in count_columns)
    )


def _with_windows(runs: DataFrame) -> DataFrame:
    """Add `start_day` and `end_day`, dropping runs whose dates cannot be parsed."""
    bounds = {
        "start_day": F.col("settings.start_date"),
        "end_day": F.col("settings.end_date"),
    }
    return resolve_runs(runs).withColumns(bounds).dropna(subset=list(bounds))
