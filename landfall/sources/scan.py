"""The scan interface and helpers shared by the live and recorded APIs.

A **chain** is the cursor-linked sequence of pages for one org and request key. Its `ending` is its terminal status:

* `complete`: the last page reported no more results;
* `truncated`: records may be missing, due to the page limit or to more timestamp ties than fit on a page;
* `request_failed`, `no_cursor`, `stuck_cursor` or `blank_id`: pagination failed; pages already fetched are kept.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from landfall.operators.records import unnest_pages
from landfall.sources.endpoints import Endpoint

CHAIN_KEY_COLUMNS = ("org_id", "request_key")
DEFAULT_PAGE_SIZE = 200


@dataclass(frozen=True)
class ScanResult:
    """The result of scanning a set of chains. Reading it does not resend any requests.

    Attributes:
        records: `org_id`, `request_key`, `page_no`, `pos` and the JSON `record`. For an unpaginated
            endpoint, the whole response body is a single record.
        chains: `n_pages`, `n_records`, `last_cursor` and `ending` per org and key, with the `status`,
            `n_attempts` and `error_head` of the last request.
        is_empty: whether `records` is already known to be empty.
    """

    records: DataFrame
    chains: DataFrame
    is_empty: bool = False


class Api(Protocol):
    def scan(
        self,
        endpoint: Endpoint,
        keys: DataFrame,
        page_size: int = DEFAULT_PAGE_SIZE,
        max_pages: int | None = None,
    ) -> ScanResult:
        """Scan the chain for each row of `keys`, which must hold distinct `org_id` and `request_key` pairs."""


def is_failed() -> Column:
    return ~F.col("ending").isin("complete", "truncated")


def is_truncated() -> Column:
    return F.col("ending") == "truncated"


def extract_records(pages: DataFrame, endpoint: Endpoint) -> DataFrame:
    if endpoint.is_paged:
        return unnest_pages(
            pages.select(*CHAIN_KEY_COLUMNS, "page_no", "n_records", "body")
        )
    return pages.select(
        *CHAIN_KEY_COLUMNS,
        "page_no",
        F.lit(0).alias("pos"),
        F.col("body").alias("record"),
    )


def summarise_chains(chain_requests: DataFrame) -> DataFrame:
    """Aggregate requests into one row per chain. Only valid pages have `n_records`, and only last requests an `ending`.

    A chain fetched in segments gets their most severe ending. A chain with no ending stopped at a request
    that was never sent, and is reported as `request_failed`.
    """
    severity = "CASE ending WHEN 'complete' THEN 0 WHEN 'truncated' THEN 1 ELSE 2 END"
    outcome = f"struct({severity}, ending, status, n_attempts, error_head)"
    totals = chain_requests.groupBy(*CHAIN_KEY_COLUMNS).agg(
        F.expr("int(count(n_records)) AS n_pages"),
        F.expr("ifnull(sum(n_records), 0) AS n_records"),
        F.expr(
            "max_by(request_cursor, page_no) FILTER (WHERE n_records IS NOT NULL) AS last_cursor"
        ),
        F.expr(f"max({outcome}) FILTER (WHERE ending IS NOT NULL) AS worst"),
    )
    return totals.selectExpr(
        "* EXCEPT (worst)",
        "ifnull(worst.ending, 'request_failed') AS ending",
        "worst.status",
        "ifnull(worst.n_attempts, 0) AS n_attempts",
        "worst.error_head",
    )
