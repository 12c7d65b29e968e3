"""Request log parsing: classify each attempt and select the final response for each request."""

from __future__ import annotations

from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from landfall.functions.json import (
    restore_raw_values_sql,
    parse_object,
    with_column_evaluated_once,
)
from landfall.functions.text import bind_sql_expr

REQUEST_KEY_COLUMNS = ("org_id", "endpoint", "request_key", "request_cursor")
ATTEMPT_KEY_COLUMNS = (*REQUEST_KEY_COLUMNS, "attempt")
ERROR_HEAD_BYTES = 200


@dataclass(frozen=True)
class RetryPolicy:
    """Exponential backoff. The defaults allow six retries, after 0.5, 1, 2, 4, 8 and 16 seconds."""

    max_attempts: int = 7
    first_wait_s: float = 0.5
    longest_wait_s: float = 16.0

    def waits_s(self) -> list[float]:
        """Return the backoff delay in seconds before each retry, without jitter."""
        return [
            min(self.first_wait_s * 2**retry, self.longest_wait_s)
            for retry in range(self.max_attempts - 1)
        ]

    def total_wait_s(self, n_attempts: Column) -> Column:
        return F.element_at(
            F.lit(list(accumulate(self.waits_s(), initial=0.0))), n_attempts
        )


def parse_envelope(body_col: str) -> Column:
    """Parse a page's `records`, `has_more` and `cursor`. The result is null unless the body is one complete JSON object.

    `records` is empty unless `data` is an array, and `has_more` is true only for JSON true.
    """
    paging_fields = {"has_more": "variant", "cursor": "string"}

    def build_envelope(fields: dict[str, str], records_sql: str) -> Column:
        fields_sql = f"{records_sql} AS records, to_json(it.has_more) <=> 'true' AS has_more, it.cursor AS cursor"
        return bind_sql_expr(
            parse_object(body_col, fields),
            f"IF(it IS NULL, NULL, struct({fields_sql}))",
        )

    full_envelope = build_envelope(
        paging_fields | {"data": "array<string>"}, "ifnull(it.data, array())"
    )
    # Reparse only bodies that do not match the schema, to distinguish non-array `data` from malformed JSON.
    parsed = F.coalesce(full_envelope, build_envelope(paging_fields, "array()"))
    field_exprs = {name: f"it.{name}" for name in ("records", "has_more", "cursor")}
    return bind_sql_expr(
        parsed,
        f"IF(it IS NULL, NULL, {restore_raw_values_sql(field_exprs, body_col, {'cursor': 'cursor'})})",
    )


def classify_responses(responses: DataFrame) -> DataFrame:
    """Add each attempt's `response_class`: no_response, retryable, fatal, malformed or ok.

    Successful attempts also get `envelope` and `n_records`; the others get `error_head`, the first
    bytes of the body.
    """
    return with_column_evaluated_once(
        responses, "envelope", F.when(F.expr("status < 400"), parse_envelope("body"))
    ).selectExpr(
        "*",
        """CASE WHEN status IS NULL THEN 'no_response' WHEN status = 429 OR status >= 500 THEN 'retryable'
           WHEN status >= 400 THEN 'fatal' WHEN envelope IS NULL THEN 'malformed' ELSE 'ok' END AS response_class""",
        "array_size(envelope.records) AS n_records",
        f"IF(envelope IS NULL, substring(binary(body), 1, {ERROR_HEAD_BYTES}), NULL) AS error_head",
    )


def get_final_responses(
    responses: DataFrame, *extra_cols: str | Column, retry: RetryPolicy = RetryPolicy()
) -> DataFrame:
    """Return one row per request: the attempt at which a client stops retrying, with the count in `n_attempts`.

    A single aggregation deduplicates attempts and selects the final one. It shuffles only the keys, `status`,
    `response_class` and `extra_cols` of the classified attempts, so bodies are not shuffled unless requested.
    """
    attempts = classify_responses(responses).select(
        *REQUEST_KEY_COLUMNS,
        F.struct("attempt", "status", "response_class", *extra_cols).alias("it"),
    )
    requests = attempts.groupBy(*REQUEST_KEY_COLUMNS).agg(
        F.expr(
            "min_by(it, it.attempt) FILTER (WHERE it.response_class != 'retryable') AS decisive"
        ),
        F.expr(
            "sort_array(collect_set(it) FILTER (WHERE it.response_class = 'retryable')) AS retried"
        ),
    )
    ordered_sql = "array_append(filter(retried, it -> decisive IS NULL OR it.attempt < decisive.attempt), decisive)"
    capped_attempts = requests.selectExpr(
        *REQUEST_KEY_COLUMNS,
        f"slice(array_compact({ordered_sql}), 1, {int(retry.max_attempts)}) AS read",
    )
    return capped_attempts.selectExpr(
        *REQUEST_KEY_COLUMNS, "inline(slice(read, -1, 1))", "size(read) AS n_attempts"
    )


def page_body() -> Column:
    """Return a `body` column for `get_final_responses` that is null unless the response is a valid page."""
    return F.when(F.col("response_class") == "ok", F.col("body")).alias("body")


def get_successful_responses(
    responses: DataFrame, *extra_cols: str | Column, retry: RetryPolicy = RetryPolicy()
) -> DataFrame:
    """Return the final responses that are valid pages."""
    return get_final_responses(responses, *extra_cols, retry=retry).filter(
        F.col("response_class") == "ok"
    )
