"""Distributed fetching from the live API, with per-org rate limiting."""

from __future__ import annotations

import math
import sys
import time
from collections.abc import Callable, Collection
from dataclasses import dataclass
from functools import partial
from typing import Literal
from urllib.parse import urlsplit

from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from landfall.operators.joins import lookup_join
from landfall.operators.records import unnest_pages
from landfall.sources.client import (
    CONNECTIONS_PER_TASK,
    Clock,
    RateLimitedClient,
    Transport,
    http_transport,
)
from landfall.sources.endpoints import Endpoint, TimePaging
from landfall.sources.pager import Pager
from landfall.sources.requests import build_requests
from landfall.sources.responses import RetryPolicy
from landfall.sources.scan import (
    CHAIN_KEY_COLUMNS,
    DEFAULT_PAGE_SIZE,
    ScanResult,
    extract_records,
    summarise_chains,
)
from landfall.sources.task import FetchTask
from landfall.storage import read_staged_tables, stage, stage_with_metrics

_SEGMENT_SCHEMA = (
    "struct<cursor: string, floor: string, order: array<int>, seen: array<string>>"
)
_STEP_SCHEMA = f"""page_no int, request_cursor string, status int, n_attempts int, n_records int, body string,
    repeats array<int>, error_head binary, ending string, rest array<{_SEGMENT_SCHEMA}>,
    _interval_s double, _throttled boolean"""
_MAX_SLOWDOWN_FACTOR = 16


@dataclass(frozen=True)
class LiveApi:
    """Data source backed by the live API.

    Each org's pagination chains are hash-partitioned across `lanes` sequential clients (lanes). A lane runs in one
    task with an equal share of the org's `requests_per_second`, which enforces the limit without task coordination.
    Chains are fetched in staged batches (waves), so a failed task repeats at most its part of one wave, and only reads.
    After a wave in which an org is throttled, all its lanes halve their request rate; it recovers by doubling per wave.

    Attributes:
        api_key: returns an org's API key, or None. Called on the executors, so keys never appear in plans or rows.
        ties: `overlap` refetches each page's last timestamp and deduplicates the results, so that records tied
            at a page boundary are not lost. `strict` requests only older records.
        split_after: in overlap mode, the number of pages after which the remaining history is split into time
            segments and redistributed across all lanes.
        wave_chains: the approximate number of chains per lane in one wave.
        other_hosts: allowlist of hosts, besides that of `base_url`, to which a request table may send API keys.
        tasks: the number of fetch tasks; defaults to one per cluster core.
        connect: factory for each task's transport.
    """

    base_url: str
    api_key: Callable[[int], str | None]
    requests_per_second: float = 10.0
    lanes: int = 4
    ties: Literal["overlap", "strict"] = "overlap"
    split_after: int = 100
    wave_chains: int = 1000
    retry: RetryPolicy = RetryPolicy()
    other_hosts: Collection[str] = ()
    tasks: int | None = None
    connect: Callable[[], Transport] = http_transport
    clock: Clock = time

    def __post_init__(self) -> None:
        if min(self.requests_per_second, self.lanes, self.wave_chains) <= 0:
            raise ValueError(
                "requests_per_second, lanes and wave_chains must be above 0"
            )
        if self.ties not in ("overlap", "strict"):
            raise ValueError(f"ties must be overlap or strict, not {self.ties!r}")

    def scan(
        self,
        endpoint: Endpoint,
        keys_df: DataFrame,
        page_size: int = DEFAULT_PAGE_SIZE,
        max_pages: int | None = None,
    ) -> ScanResult:
        requests_df = build_requests(
            keys_df.select(*CHAIN_KEY_COLUMNS),
            endpoint,
            F.lit(self.base_url),
            F.lit(page_size),
        )
        responses_df = self.fetch_table(requests_df, endpoint, max_pages)
        pages_df = responses_df.where(F.col("n_records") > 0)
        if not self._overlaps(endpoint):
            return ScanResult(
                extract_records(pages_df, endpoint),
                summarise_chains(responses_df),
                pages_df.isEmpty(),
            )
        duplicate_positions = F.coalesce("repeats", F.array())
        records_df = unnest_pages(
            pages_df.select(
                *CHAIN_KEY_COLUMNS, "page_no", "repeats", "n_records", "body"
            )
        )
        return ScanResult(
            records_df.where(~F.array_contains(duplicate_positions, F.col("pos"))).drop(
                "repeats"
            ),
            summarise_chains(
                responses_df.withColumn(
                    "n_records", F.col("n_records") - F.size(duplicate_positions)
                )
            ),
            pages_df.isEmpty(),
        )

    def fetch_table(
        self, requests_df: DataFrame, endpoint: Endpoint, max_pages: int | None = None
    ) -> DataFrame:
        """Send a DataFrame of first-page requests (`org_id`, `url`, `body`) and paginate through the results.

        Returns one row per request sent, keeping the input columns but replacing `body` with the response body.
        """
        pager = Pager(
            endpoint,
            max_pages,
            self._overlaps(endpoint),
            self.split_after,
            split_into=4 * self.lanes,
        )
        pending_df = requests_df.withColumnRenamed("body", "_sent")
        chain_id = F.xxhash64(*pending_df.columns)
        pending_df = pending_df.withColumn(
            "_stretch", F.lit(None).cast(_SEGMENT_SCHEMA)
        )
        staged_dfs = []
        intervals_df = None
        n_unfinished = 1
        was_split = False
        while n_unfinished:
            n_unfinished, n_prior_waves = 0, len(staged_dfs)
            for wave_df in self._waves(pending_df):
                is_rate_limited = F.col("_throttled") | (
                    F.col("_interval_s") > self._interval_s()
                )
                responses_df, n_split, n_rate_limited = stage_with_metrics(
                    self._fetch(wave_df, pager, intervals_df),
                    F.count("rest"),
                    F.count_if(is_rate_limited),
                )
                staged_dfs.append(responses_df)
                intervals_df = (
                    self._next_intervals(responses_df) if n_rate_limited else None
                )
                n_unfinished = n_unfinished + n_split
            unfinished_df = read_staged_tables(staged_dfs[n_prior_waves:]).withColumn(
                "_stretch", F.explode("rest")
            )
            pending_df = unfinished_df.select(*pending_df.columns)
            was_split = was_split or n_unfinished > 0
        responses_df = read_staged_tables(staged_dfs).drop(
            "rest", "_interval_s", "_throttled"
        )
        return (
            _renumber_pages_across_segments(responses_df, chain_id)
            if was_split
            else responses_df
        ).drop("_sent", "_stretch")

    def _waves(self, requests_df: DataFrame) -> list[DataFrame]:
        """Split requests into waves sized to avoid overloading the largest org's lanes or a task's connection pool."""
        staged_df = stage(requests_df)
        n_total, max_per_org = (
            staged_df.groupBy("org_id")
            .count()
            .agg(F.sum("count"), F.max("count"))
            .first()
        )
        chains_per_lane = max(
            (max_per_org or 1) / self.lanes,
            (n_total or 1) / (self._n_tasks(staged_df) * CONNECTIONS_PER_TASK),
        )
        n_waves = math.ceil(chains_per_lane / self.wave_chains)
        if n_waves == 1:
            return [staged_df]
        # Sort by wave before staging, so that each wave reads only its own part of the files.
        sorted_df = stage(
            staged_df.withColumn(
                "_wave", F.pmod(F.hash(*staged_df.columns), F.lit(n_waves))
            ).orderBy("_wave")
        )
        return [
            sorted_df.where(F.col("_wave") == wave_id).drop("_wave")
            for wave_id in range(n_waves)
        ]

    def _fetch(
        self, requests_df: DataFrame, pager: Pager, intervals_df: DataFrame | None
    ) -> DataFrame:
        schema = StructType([*requests_df.schema, *StructType.fromDDL(_STEP_SCHEMA)])
        request_hash = F.xxhash64(*requests_df.columns)
        interval_s = F.lit(self._interval_s())
        if intervals_df is not None:
            requests_df = lookup_join(requests_df, intervals_df, "org_id", "left")
            interval_s = F.greatest("_interval_s", interval_s)
        partitioned_df = (
            requests_df.withColumns(
                {
                    "_lane": F.pmod(request_hash, F.lit(self.lanes)),
                    "_interval_s": interval_s,
                }
            ).repartition(self._n_tasks(requests_df), "org_id", "_lane")
            # Interleave a task's lanes, so that each Arrow batch has requests for all of them.
            .sortWithinPartitions(request_hash)
        )
        url_parts = urlsplit(self.base_url)
        task = FetchTask(
            pager,
            self.connect,
            self.api_key,
            open_lane=partial(RateLimitedClient, retry=self.retry, clock=self.clock),
            trusted=tuple(
                f"{url_parts.scheme}://{host}/"
                for host in (url_parts.netloc, *self.other_hosts)
            ),
            schema=to_arrow_schema(schema),
        )
        # Pickle the task's code by value, so the package doesn't have to be installed on the executors.
        cloudpickle.register_pickle_by_value(sys.modules["landfall"])
        return partitioned_df.mapInArrow(task.run, schema)

    def _next_intervals(self, responses_df: DataFrame) -> DataFrame:
        """Compute the next wave's per-lane request interval for each org in the current wave."""
        adjusted_interval_s = F.max("_interval_s") * F.when(
            F.bool_or("_throttled"), 2
        ).otherwise(0.5)
        max_interval_s = F.lit(self._interval_s() * _MAX_SLOWDOWN_FACTOR)
        return responses_df.groupBy("org_id").agg(
            F.least(adjusted_interval_s, max_interval_s).alias("_interval_s")
        )

    def _interval_s(self) -> float:
        return self.lanes / self.requests_per_second

    def _n_tasks(self, requests_df: DataFrame) -> int:
        return self.tasks or requests_df.sparkSession.sparkContext.defaultParallelism

    def _overlaps(self, endpoint: Endpoint) -> bool:
        return self.ties == "overlap" and isinstance(endpoint.paging, TimePaging)


def _renumber_pages_across_segments(
    responses_df: DataFrame, chain_id: Column
) -> DataFrame:
    """Renumber `page_no`, which tasks assign per segment, to be consecutive across each chain."""
    keyed_df = responses_df.withColumns(
        {"_chain": chain_id, "_order": F.coalesce("_stretch.order", F.array())}
    )
    preceding_window = (
        Window.partitionBy("_chain")
        .orderBy("_order")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    page_counts_df = keyed_df.groupBy("_chain", "_order").count()
    offsets_df = page_counts_df.select(
        "_chain",
        "_order",
        F.sum("count").over(preceding_window).cast("int").alias("_start"),
    ).dropna()
    segment_pages_df = lookup_join(
        keyed_df.where(F.col("_stretch").isNotNull()),
        stage(offsets_df),
        ["_chain", "_order"],
    )
    renumbered_df = segment_pages_df.withColumn(
        "page_no", F.col("page_no") + F.col("_start")
    ).select(*responses_df.columns)
    return responses_df.where(F.col("_stretch").isNull()).union(renumbered_df)
