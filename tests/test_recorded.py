"""Tests that replay hand-written request logs. The malformed response bodies are synthetic."""

import pytest

from landfall.functions.json import with_json_fields
from landfall.plans.ties import paginate_with_overlap, find_skipped_ties
from landfall.sources.endpoints import ACTIVITY, OPPORTUNITY, SEARCH
from landfall.sources.recorded import RecordedApi
from landfall.storage import create_small_df
from tests.helpers import attempt, get_executed_plan, make_search_page, rows, table


def recorded(spark, *attempts):
    return RecordedApi(table(spark, "api_responses", list(attempts)))


def test_search_pagination_reports_each_stop_reason(spark):
    api = recorded(
        spark,
        attempt("search", "after an empty page", "", make_search_page(cursor="1")),
        attempt("search", "after an empty page", "1", make_search_page("a", cursor="")),
        attempt("search", "after an empty page", "unreached", make_search_page("b")),
        attempt("search", "blank id", "", make_search_page("a", "", cursor="1")),
        attempt("search", "blank id", "1", make_search_page("b")),
        *(
            attempt(
                "search",
                "capped",
                str(n or ""),
                make_search_page("a", cursor=str(n + 1)),
            )
            for n in range(4)
        ),
        attempt("search", "fails later", "", make_search_page("a", cursor="1")),
        attempt("search", "fails later", "1", "gone", status=404),
        attempt("search", "loops", "", make_search_page("a", cursor="1")),
        attempt("search", "loops", "1", make_search_page("b", cursor="1")),
        attempt("search", "never begun", "1", make_search_page("a")),
        attempt("search", "next unrecorded", "", make_search_page("a", cursor="1")),
    )
    chains_df = api.scan_all(SEARCH, max_pages=3).chains
    assert rows(
        chains_df,
        "request_key",
        "ending",
        "n_pages",
        "n_records",
        "last_cursor",
        "status",
        "n_attempts",
    ) == [
        ("after an empty page", "complete", 2, 1, "1", 200, 1),
        ("blank id", "blank_id", 1, 2, "", 200, 1),
        ("capped", "truncated", 3, 3, "2", 200, 1),
        ("fails later", "request_failed", 1, 1, "", 404, 1),
        ("loops", "stuck_cursor", 2, 2, "1", 200, 1),
        ("never begun", "request_failed", 0, 0, None, None, 0),
        ("next unrecorded", "request_failed", 1, 1, "", None, 0),
    ]


def test_activity_cursor_comes_from_last_record_by_position(spark):
    def make_page(*records, has_more=True):
        return {"data": list(records), "has_more": has_more}

    api = recorded(
        spark,
        attempt(
            "activity",
            "by position",
            "",
            make_page({"activity_at": "1"}, {"activity_at": "9"}),
        ),
        attempt(
            "activity",
            "by position",
            "9",
            make_page({"activity_at": "", "date_created": "5"}),
        ),
        attempt("activity", "by position", "5", make_page()),
        attempt("activity", "no time", "", make_page({"id": "x"})),
        attempt(
            "activity",
            "text is not true",
            "",
            make_page({"activity_at": "1"}, has_more="true"),
        ),
    )
    assert rows(
        api.scan_all(ACTIVITY).chains, "request_key", "ending", "n_pages", "n_records"
    ) == [
        ("by position", "complete", 3, 3),
        ("no time", "no_cursor", 1, 1),
        ("text is not true", "complete", 1, 1),
    ]


def test_offset_advances_by_number_of_records_received(spark):
    ids_by_offset = {"": ["a", "b"], "2": ["c"], "3": ["d"], "4": ["unreached"]}
    attempts = [
        attempt(
            "opportunity",
            "",
            offset,
            {
                "data": [{"id": record_id} for record_id in record_ids],
                "has_more": offset != "3",
            },
        )
        for offset, record_ids in ids_by_offset.items()
    ]
    records_df = with_json_fields(
        recorded(spark, *attempts).scan_all(OPPORTUNITY).records, "record", ["id"]
    )
    assert rows(records_df, "page_no", "pos", "id") == [
        (0, 0, "a"),
        (0, 1, "b"),
        (1, 0, "c"),
        (2, 0, "d"),
    ]
    assert "Python" not in get_executed_plan(records_df)


@pytest.mark.parametrize("n_ties", [2, 150])
def test_overlap_recovers_ties_skipped_by_exclusive_cursor(spark, n_ties):
    seconds_by_id = {
        "new": 9,
        **{f"tie{i}": 7 for i in range(n_ties)},
        "old": 6,
        "not on an edge": 8,
    }
    records = {
        record_id: {"id": record_id, "activity_at": f"2025-08-24T12:00:0{second}Z"}
        for record_id, second in seconds_by_id.items()
    }
    api = recorded(
        spark,
        attempt(
            "activity",
            "a",
            "",
            {"data": [records["new"], records["tie0"]], "has_more": True},
        ),
        attempt(
            "activity",
            "a",
            "2025-08-24T12:00:07Z",
            {"data": [records["new"], records["old"]]},
        ),
    )
    export_rows = [
        (record_id, "a", None, f"2025-08-24T14:00:0{second}+02:00")
        for record_id, second in seconds_by_id.items()
    ] * 2
    activities_df = create_small_df(
        spark,
        export_rows,
        "id string, lead_id string, activity_at string, date_created string",
    )

    skipped_ids = sorted(f"tie{i}" for i in range(1, n_ties))
    assert rows(find_skipped_ties(api, activities_df), "id") == [
        (record_id,) for record_id in skipped_ids
    ]
    assert rows(
        paginate_with_overlap(api.scan_all(ACTIVITY), activities_df),
        "id",
        "page_no",
        "is_recovered",
    ) == [
        ("new", 0, False),
        ("old", 1, False),
        ("tie0", 0, False),
        *((record_id, 1, True) for record_id in skipped_ids),
    ]
