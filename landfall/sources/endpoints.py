"""API endpoint definitions and pagination strategies. To add an endpoint, define another `Endpoint` instance.

Each strategy implements its next-cursor logic twice: `successor` is a column expression over classified responses,
used to replay recorded pages, and `next_cursor` runs on a decoded page in a fetch task. Both return null or None when
pagination is complete, and "" when the page reports more results but has no cursor. Cursors are passed on verbatim.
"""

from __future__ import annotations

import json
from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import Any

from pyspark.sql import Column
from pyspark.sql import functions as F

from landfall.functions.json import (
    extract_array_field,
    raw_to_text,
    may_be_reformatted_sql,
    extract_raw_fields,
)
from landfall.functions.text import bind_sql_expr, blank_to_null, quoted, to_sql_literal

Page = Mapping[str, Any]


class RawJsonNumber(str):
    """A JSON number in a decoded page, preserved as its original text."""


def get_page_records(page: Page) -> list[dict]:
    """Return the records in a decoded page's `data` array, replacing non-object elements with empty dicts."""
    data = page.get("data")
    return (
        [record if isinstance(record, dict) else {} for record in data]
        if isinstance(data, list)
        else []
    )


def value_text(value: Any) -> str:
    """Convert a decoded value to text: strings as is, null as "", and anything else as compact JSON."""
    return (
        ""
        if value is None
        else str(value) if isinstance(value, str) else _compact_json(value)
    )


@dataclass(frozen=True)
class Paging:
    """Base strategy for unpaginated endpoints. Subclasses send their cursor in the request parameter `parameter`."""

    parameter: str | None = None

    def successor(self, envelope: Column, cursor: Column) -> Column:
        return F.lit(None).cast("string")

    def next_cursor(self, page: Page, cursor: str) -> str | None:
        return None


@dataclass(frozen=True)
class CursorPaging(Paging):
    """Pagination by opaque cursor. Continues past an empty page as long as it has a cursor."""

    parameter: str = "cursor"

    def successor(self, envelope: Column, cursor: Column) -> Column:
        return blank_to_null(envelope["cursor"])

    def next_cursor(self, page: Page, cursor: str) -> str | None:
        return value_text(page.get("cursor")) or None


@dataclass(frozen=True)
class TimePaging(Paging):
    """Descending keyset pagination on the timestamp of each page's last record, which is not always its oldest."""

    parameter: str = "activity_at__lt"
    time_field: str = "activity_at"
    fallback_field: str = "date_created"

    def successor(self, envelope: Column, cursor: Column) -> Column:
        time_col = quoted(self.time_field)
        fallback_col = quoted(self.fallback_field)
        last_record = F.from_json(
            F.try_element_at(envelope["records"], F.lit(-1)),
            f"{time_col} string, {fallback_col} string",
        )
        parsed_ts = bind_sql_expr(
            last_record,
            f"IF(it.{time_col} != '', it.{time_col}, ifnull(it.{fallback_col}, ''))",
        )
        ts_field = bind_sql_expr(
            last_record,
            f"IF(it.{time_col} != '', {to_sql_literal(self.time_field)}, {to_sql_literal(self.fallback_field)})",
        )
        raw_ts = raw_to_text(
            extract_raw_fields(
                F.try_element_at(
                    extract_array_field("body", "data", "n_records"), F.lit(-1)
                )
            )[ts_field]
        )
        boundary_ts = F.when(
            bind_sql_expr(parsed_ts, may_be_reformatted_sql("it")),
            F.coalesce(raw_ts, F.lit("")),
        ).otherwise(parsed_ts)
        return F.when(_envelope_has_more(envelope), boundary_ts)

    def next_cursor(self, page: Page, cursor: str) -> str | None:
        return (
            self.time_of(get_page_records(page)[-1]) if _page_has_more(page) else None
        )

    def time_of(self, record: Page) -> str:
        return value_text(record.get(self.time_field)) or value_text(
            record.get(self.fallback_field)
        )


@dataclass(frozen=True)
class OffsetPaging(Paging):
    """Offset pagination. The cursor is the number of records received so far."""

    parameter: str = "_skip"

    def successor(self, envelope: Column, cursor: Column) -> Column:
        next_offset = F.try_add(
            F.coalesce(cursor.try_cast("long"), F.lit(0)), F.size(envelope["records"])
        )
        return F.when(_envelope_has_more(envelope), next_offset.cast("string"))

    def next_cursor(self, page: Page, cursor: str) -> str | None:
        return (
            str(int(cursor or 0) + len(get_page_records(page)))
            if _page_has_more(page)
            else None
        )


@dataclass(frozen=True)
class Endpoint:
    """Request and output configuration for one API endpoint.

    Attributes:
        name: the endpoint's name in the request log.
        path: the path relative to the base URL; `{key}` is a placeholder for the request key.
        dataset: the directory that its records are written to.
        key_parameter: the query parameter for the request key. Records missing this field default to the key.
        size_parameter: the query parameter for the page size.
        searches_for: the object type to search for. If set, the endpoint is a search, POSTed once per date.
        declared_fields: the columns guaranteed in every landed batch, mapped to their Spark types.
        user_defined: the field that holds an org's custom fields, or the prefix before the dot in their names.
    """

    name: str
    path: str
    paging: Paging = Paging()
    dataset: str | None = None
    key_parameter: str | None = None
    size_parameter: str | None = None
    max_page_size: int = 100
    searches_for: str | None = None
    declared_fields: Mapping[str, str] = field(default_factory=dict)
    user_defined: str = "custom"
    read_timeout_s: float = 60.0

    @property
    def is_paged(self) -> bool:
        return self.paging.parameter is not None

    def page_size(self, requested_size: int) -> int:
        return min(max(requested_size, 1), self.max_page_size)


# Paths, parameter names, page limits and timeouts of the CRM's REST API.
ME = Endpoint("me", "/me/", read_timeout_s=30.0)
SEARCH = Endpoint(
    "search", "/data/search/", CursorPaging(), max_page_size=200, searches_for="lead"
)
ACTIVITY = Endpoint(
    "activity",
    "/activity/",
    TimePaging(),
    dataset="activities",
    key_parameter="lead_id",
    size_parameter="limit",
    max_page_size=100,
    declared_fields=dict.fromkeys(
        ["id", "lead_id", "_type", "activity_at", "date_created"], "string"
    ),
)
LEAD = Endpoint(
    "lead",
    "/lead/{key}/",
    dataset="leads",
    declared_fields=dict.fromkeys(
        ["id", "display_name", "status_label", "date_updated"], "string"
    ),
)
OPPORTUNITY = Endpoint(
    "opportunity",
    "/opportunity/",
    OffsetPaging(),
    dataset="opportunities",
    size_parameter="_limit",
    declared_fields={
        "id": "string",
        "lead_id": "string",
        "status_type": "string",
        "value_cents": "bigint",
    },
)
EVENT = Endpoint(
    "event",
    "/event/",
    CursorPaging("_cursor"),
    dataset="events",
    key_parameter="published_at__gte",
    size_parameter="_limit",
    declared_fields=dict.fromkeys(
        [
            "event_id",
            "object_type",
            "object_id",
            "lead_id",
            "event_action",
            "occurred_at",
            "published_at",
        ],
        "string",
    ),
)


def _envelope_has_more(envelope: Column) -> Column:
    return envelope["has_more"] & (F.size(envelope["records"]) > 0)


def _page_has_more(page: Page) -> bool:
    return page.get("has_more") is True and bool(get_page_records(page))


def _compact_json(value: Any) -> str:
    if isinstance(value, list):
        return f"[{','.join(map(_compact_json, value))}]"
    if isinstance(value, dict):
        return f"{{{','.join(f'{_compact_json(key)}:{_compact_json(item)}' for key, item in value.items())}}}"
    return (
        value
        if isinstance(value, RawJsonNumber)
        else json.dumps(value, ensure_ascii=False)
    )
