"""Resumable backfill over a long date window, safe to interrupt at any point."""

from __future__ import annotations

import logging
from collections import Counter
from collections.abc import Mapping
from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from landfall.lake.batches import BatchLog
from landfall.lake.reading import read_landed
from landfall.plans.ingest import ERRORS_DATASET, find_leads, land_errors, land_leads
from landfall.plans.settings import IngestSettings
from landfall.sources.scan import Api, is_failed, is_truncated
from landfall.storage import Folder, child_path, short_lived_stages

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class BackfillProgress:
    """Progress of a backfill after one run.

    Attributes:
        batches_left: the number of batches remaining.
        failed_orgs: the `org_id`s skipped because their API key or search failed.
        rows_written: the number of rows this run wrote to each dataset.
        n_truncated: the number of searches, plus activity histories from this run, that may be missing records.
    """

    batches_left: int
    failed_orgs: DataFrame
    rows_written: Mapping[str, int]
    n_truncated: int


def backfill(
    api: Api,
    orgs: DataFrame,
    settings: IngestSettings,
    n_batches: int,
    stop_after: int | None = None,
) -> BackfillProgress:
    """Ingest the window's leads in `n_batches` batches, each committed atomically.

    The first run searches the window and saves the list of leads under `settings.output`. Later runs
    with the same settings resume without refetching completed leads. `stop_after` caps the number of
    batches in this run, to fit a backfill into a maintenance window or a daily request budget.
    """
    if n_batches <= 0:
        raise ValueError(f"n_batches must be above 0, not {n_batches}")
    spark = orgs.sparkSession
    plan_dir = _get_or_create_plan(api, orgs, settings, n_batches)
    leads = read_landed(
        spark, (plan_dir / "leads").path, "org_id bigint, lead_id string, batch int"
    )
    search_errors = spark.read.parquet((plan_dir / "errors").path)
    batch_log = BatchLog(
        spark,
        settings.output,
        f"backfill_{settings.window.start}_{settings.window.end}",
    )
    rows_written: Counter[str] = Counter()
    truncated_counts = [search_errors.filter(is_truncated()).count()]

    def write_batch(batch_id: int, staging_path: str) -> None:
        staging_settings = replace(settings, output=staging_path)
        with short_lived_stages(spark):
            result = land_leads(
                api, leads.filter(F.col("batch") == batch_id), staging_settings
            )
            errors = (
                result.errors.unionByName(search_errors)
                if batch_id == 0
                else result.errors
            )
            rows_written.update(
                {
                    **result.rows_written,
                    ERRORS_DATASET: land_errors(errors, staging_settings),
                }
            )
            truncated_counts.append(result.n_truncated())

    for batch_id in range(batch_log.next_number(), n_batches)[:stop_after]:
        batch_log.land_once(batch_id, partial(write_batch, batch_id))
        log.info(
            "backfill batch %d of %d is in place; so far %s",
            batch_id + 1,
            n_batches,
            dict(rows_written),
        )
    failed_orgs = search_errors.filter(is_failed()).select("org_id").distinct()
    return BackfillProgress(
        n_batches - batch_log.next_number(),
        failed_orgs,
        dict(rows_written),
        sum(truncated_counts),
    )


def _get_or_create_plan(
    api: Api, orgs: DataFrame, settings: IngestSettings, n_batches: int
) -> Folder:
    """Return the plan folder, named after the settings, with the search's hash-partitioned `leads` and its `errors`."""
    plans_dir = (
        Folder(orgs.sparkSession, settings.output)
        / "_backfill"
        / f"{settings.window.start}_{settings.window.end}"
    )
    plan_name = (
        f"{settings.output_format}_batches{n_batches}_pages{settings.max_pages or 0}"
        f"_limit{settings.lead_limit}_details{int(settings.fetch_lead_details)}"
    )
    conflicting_plans = [name for name in plans_dir.names() if name != plan_name]
    if conflicting_plans:
        raise ValueError(
            f"{settings.output} holds a backfill of this window with other settings: {conflicting_plans[0]}"
        )

    def write_plan(path: str) -> None:
        search = find_leads(api, orgs, settings)
        batch_id = F.pmod(F.xxhash64("org_id", "lead_id"), F.lit(n_batches))
        batched_leads = search.leads.select(
            "org_id", "lead_id", batch_id.alias("batch")
        ).hint("rebalance", "batch")
        batched_leads.write.parquet(child_path(path, "leads"), partitionBy="batch")
        search.errors.write.parquet(child_path(path, "errors"))

    return (plans_dir / plan_name).write_once(write_plan)
