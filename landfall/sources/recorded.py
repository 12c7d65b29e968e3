"""Replay of a request log in place of the live API, using joins instead of HTTP requests."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from landfall.functions.text import bind_sql_expr, blank_to_null, to_sql_literal
from landfall.operators.graphs import follow_links
from landfall.operators.joins import lookup_join
from landfall.sources.endpoints import ME, Endpoint
from landfall.sources.responses import RetryPolicy, get_final_responses, page_body
from landfall.sources.scan import (
    CHAIN_KEY_COLUMNS,
    DEFAULT_PAGE_SIZE,
    ScanResult,
    extract_records,
    summarise_chains,
)
from landfall.storage import stage_with_metrics


@dataclass(frozen=True)
class RecordedApi:
    """An API backed by a request log. Requests missing from the log fail.

    Final responses are staged once, and chains are traversed using a few narrow columns. Only the bodies of pages
    after the first are joined to their chain position. The join is per page, spreading a long chain over many tasks.
    """

    responses: DataFrame
    retry: RetryPolicy = RetryPolicy()

    def orgs(self) -> DataFrame:
        return self.responses.select("org_id").distinct()

    def attempts(self, endpoint: Endpoint) -> DataFrame:
        return self.responses.filter(F.col("endpoint") == endpoint.name)

    def scan(
        self,
        endpoint: Endpoint,
        keys: DataFrame,
        page_size: int = DEFAULT_PAGE_SIZE,
        max_pages: int | None = None,
    ) -> ScanResult:
        """Scan the chains for the given keys. `page_size` is ignored because pages keep their recorded size."""
        keys = keys.select(*CHAIN_KEY_COLUMNS)
        attempts = self.attempts(endpoint)
        # API key checks are one small request per org, so parsing them all is cheaper than filtering first.
        selected_attempts = (
            attempts
            if endpoint == ME
            else lookup_join(attempts, keys, CHAIN_KEY_COLUMNS, "left_semi")
        )
        return self._scan(endpoint, keys, selected_attempts, max_pages)

    def scan_all(self, endpoint: Endpoint, max_pages: int | None = None) -> ScanResult:
        """Scan every chain that has at least one request in the log."""
        attempts = self.attempts(endpoint)
        return self._scan(
            endpoint, attempts.select(*CHAIN_KEY_COLUMNS), attempts, max_pages
        )

    def _scan(
        self,
        endpoint: Endpoint,
        keys: DataFrame,
        attempts: DataFrame,
        max_pages: int | None,
    ) -> ScanResult:
        if not endpoint.is_paged:
            return self._look_up(endpoint, keys, attempts)
        envelope = F.col("envelope")
        cursor = F.col("request_cursor")
        has_records = F.col("n_records") > 0
        final_responses, n_non_empty_pages = stage_with_metrics(
            get_final_responses(
                attempts,
                "n_records",
                "error_head",
                page_body(),
                endpoint.paging.successor(envelope, cursor).alias("wanted"),
                _has_hit_without_id(envelope, endpoint).alias("has_blank_hit"),
                retry=self.retry,
            ),
            F.count_if(has_records),
        )
        chain_requests = _walk(final_responses.drop("body"), max_pages)
        page_keys = [*CHAIN_KEY_COLUMNS, "request_cursor"]
        bodies = final_responses.filter(has_records).select(
            *page_keys, "n_records", "body"
        )
        later_pages = lookup_join(
            bodies.filter(cursor != ""),
            chain_requests.filter(cursor != "").select(*page_keys, "page_no"),
            page_keys,
        )
        pages = (
            bodies.filter(cursor == "")
            .withColumn("page_no", F.lit(0))
            .unionByName(later_pages)
        )
        # Union in the keys so that a chain gets a row even if its first request is missing from the log.
        chains = summarise_chains(
            chain_requests.unionByName(keys, allowMissingColumns=True)
        )
        return ScanResult(
            extract_records(pages, endpoint), chains, is_empty=not n_non_empty_pages
        )

    def _look_up(
        self, endpoint: Endpoint, keys: DataFrame, attempts: DataFrame
    ) -> ScanResult:
        """Scan an unpaginated endpoint. Each chain is one request, so no traversal or aggregation is needed."""
        final_responses = get_final_responses(
            attempts.filter(F.col("request_cursor") == ""),
            "error_head",
            page_body(),
            retry=self.retry,
        )
        joined, n_pages = stage_with_metrics(
            keys.distinct().join(final_responses, list(CHAIN_KEY_COLUMNS), "left"),
            F.count("body"),
        )
        chains = joined.selectExpr(
            *CHAIN_KEY_COLUMNS,
            "int(response_class <=> 'ok') AS n_pages",
            "bigint(response_class <=> 'ok') AS n_records",
            "IF(response_class = 'ok', '', NULL) AS last_cursor",
            "IF(response_class = 'ok', 'complete', 'request_failed') AS ending",
            "status",
            "ifnull(n_attempts, 0) AS n_attempts",
            "error_head",
        )
        pages = joined.dropna(subset=["body"]).withColumn("page_no", F.lit(0))
        return ScanResult(
            extract_records(pages, endpoint), chains, is_empty=not n_pages
        )


def _walk(final_responses: DataFrame, max_pages: int | None) -> DataFrame:
    """Return the reachable responses of each chain with their `page_no`, setting `ending` on the last one."""
    links = final_responses.withColumnRenamed("request_cursor", "node").withColumn(
        "successor", F.when(~F.col("has_blank_hit"), blank_to_null("wanted"))
    )
    ending_sql = f"""CASE
        WHEN response_class != 'ok' THEN 'request_failed' WHEN has_blank_hit THEN 'blank_id'
        WHEN wanted IS NULL THEN 'complete' WHEN wanted = '' THEN 'no_cursor'
        WHEN next_step <= step THEN 'stuck_cursor' WHEN step + 1 = {int(max_pages or 0)} THEN 'truncated' END"""
    path = follow_links(links, CHAIN_KEY_COLUMNS, max_pages).withColumn(
        "ending", F.expr(ending_sql)
    )
    return path.withColumnsRenamed({"node": "request_cursor", "step": "page_no"})


def _has_hit_without_id(envelope: Column, endpoint: Endpoint) -> Column:
    """Check whether a search page has a hit of the target type that cannot be fetched because its id is blank."""
    if not endpoint.searches_for:
        return F.lit(False)
    hits = "transform(it.records, record -> from_json(record, 'id string, __object_type string'))"
    is_blank_hit = f"hit.__object_type <=> {to_sql_literal(endpoint.searches_for)} AND ifnull(hit.id, '') = ''"
    return bind_sql_expr(envelope, f"exists({hits}, hit -> {is_blank_hit})")
