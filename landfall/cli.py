"""Command-line interface for ingestion. See `python -m landfall --help`."""

from __future__ import annotations

import argparse
import logging
from collections.abc import Sequence
from dataclasses import fields
from datetime import date

from pyspark.sql import SparkSession

from landfall.lake.landing import FORMAT_OPTIONS
from landfall.plans.backfill import backfill
from landfall.plans.ingest import ingest_window
from landfall.plans.settings import IngestSettings
from landfall.session import build_session
from landfall.sources.credentials import FileKeyProvider
from landfall.sources.live import LiveApi
from landfall.sources.recorded import RecordedApi
from landfall.sources.scan import DEFAULT_PAGE_SIZE
from landfall.storage import create_small_df

ORGS_FAILED, TRUNCATED = 1, 3

log = logging.getLogger("landfall")


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run an ingestion job and return its exit code.

    The exit code is 1 if an org's key check or search failed, or else 3 if a search or history was truncated.
    Failed leads do not affect it, since a retry can fetch them.
    """
    parser = _build_parser()
    args = parser.parse_args(argv)
    if args.api_base_url and not args.key_file:
        parser.error("--api-base-url needs --key-file")
    overrides = {
        field.name: vars(args).get(field.name) for field in fields(IngestSettings)
    }
    try:
        settings = IngestSettings(
            **{name: value for name, value in overrides.items() if value is not None}
        )
    except ValueError as error:
        parser.error(str(error))

    logging.basicConfig(format="%(asctime)s %(message)s")
    log.setLevel(logging.INFO)
    spark = spark or build_session()
    if args.replay:
        api = RecordedApi(spark.read.parquet(args.replay))
    else:
        api = LiveApi(
            args.api_base_url, FileKeyProvider(args.key_file), args.requests_per_second
        )
    if args.orgs:
        orgs_df = spark.read.parquet(args.orgs)
    else:
        orgs_df = create_small_df(
            spark, [(org_id,) for org_id in args.org_id], "org_id bigint"
        )

    if args.batches is not None:
        progress = backfill(api, orgs_df, settings, args.batches)
        failed_orgs_df = progress.failed_orgs
        n_truncated = progress.n_truncated
    else:
        result = ingest_window(api, orgs_df, settings)
        failed_orgs_df = result.report.filter("outcome NOT IN ('done', 'truncated')")
        n_truncated = result.n_truncated()
    n_failed = failed_orgs_df.count()
    if n_failed:
        log.error(
            "nothing landed for %d of the orgs; the errors dataset says why", n_failed
        )
    if n_truncated:
        log.error(
            "%d of the searches and histories were cut short; the errors dataset says which",
            n_truncated,
        )
    return ORGS_FAILED if n_failed else TRUNCATED if n_truncated else 0


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "landfall", description="Land the activities of the leads updated in a window."
    )
    source_group = parser.add_mutually_exclusive_group(required=True)
    source_group.add_argument("--api-base-url", help="the live service")
    source_group.add_argument(
        "--replay", metavar="PARQUET", help="a request log to replay instead"
    )
    orgs_group = parser.add_mutually_exclusive_group(required=True)
    orgs_group.add_argument("--org-id", type=int, nargs="+", help="the orgs to ingest")
    orgs_group.add_argument(
        "--orgs", metavar="PARQUET", help="a table with an org_id column instead"
    )
    add = parser.add_argument
    add(
        "--key-file",
        help="each org's secret on the executors; {org_id} stands for the org",
    )
    add(
        "--requests-per-second",
        type=float,
        default=LiveApi.requests_per_second,
        help="per org (default: %(default)s)",
    )
    add("--output", required=True, help="the base folder of the lake")
    add("--output-format", choices=FORMAT_OPTIONS, help="default: parquet")
    add(
        "--start-date",
        type=date.fromisoformat,
        help="YYYY-MM-DD (default: yesterday in UTC)",
    )
    add(
        "--end-date", type=date.fromisoformat, help="YYYY-MM-DD (default: today in UTC)"
    )
    add("--page-size", type=int, help=f"default: {DEFAULT_PAGE_SIZE}")
    add("--max-pages", type=int, help="search pages per org and day (default: all)")
    add(
        "--fetch-lead-details",
        action="store_true",
        help="land each lead's document too",
    )
    add("--lead-limit", type=int, help="leads per org, for a trial run (default: all)")
    add(
        "--max-rows-per-file",
        type=int,
        help="default: 10,000 activities or 1,000 leads",
    )
    add(
        "--batches",
        type=int,
        help="run as a backfill in this many parts; the same command resumes it",
    )
    return parser
