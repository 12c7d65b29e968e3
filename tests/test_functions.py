from datetime import UTC, date, datetime, timedelta
from urllib.parse import quote_plus

from pyspark.sql import functions as F

from landfall.functions.conditions import AllOf, Equals, TimeRange, filter_by_conditions
from landfall.functions.text import (
    ascii_lower,
    form_encode,
    join_path,
    quoted,
    to_sql_literal,
)
from landfall.functions.times import (
    DateWindow,
    activity_time,
    valid_zone_or_null,
    local_date,
    parse_date,
    parse_time,
    utc_date,
)
from landfall.storage import create_small_df
from tests.helpers import NOON, evaluate, rows


def test_parse_time_uses_explicit_offset_or_defaults_to_utc(spark):
    texts = [
        "2025-08-24T12:00:00",
        "2025-08-24T12:00:00Z",
        "2025-08-24T17:30:00+05:30",
        "2025-08-24T05:00:00.0-07:00",
    ]
    assert evaluate(spark, texts, parse_time("value")) == [NOON] * 4


def test_parse_time_returns_null_for_invalid_timestamps(spark):
    texts = [
        None,
        "",
        "2025-08-24",
        "2025-08-24 12:00:00",
        "2025-08-24T12:00",
        "2025-02-30T12:00:00",
    ]
    texts += [
        "2025-08-24T24:00:00",
        "2025-08-24T12:00:60",
        "2025-08-24T12:00:00.1234567",
        "2025-08-24T12:00:00+0530",
    ]
    texts += [
        "2025-08-24T12:00:00Z\n",
        " 2025-08-24T12:00:00",
        "0000-01-01T00:00:00",
        "2025-08-24T12:00:00+05:60",
    ]
    assert evaluate(spark, texts, parse_time("value")) == [None] * len(texts)


def test_parse_date_requires_valid_date_in_strict_iso_format(spark):
    texts = ["2024-02-29", "2025-02-29", "2025-8-1", "2025-08-01T", "2025-08-01\n"]
    assert evaluate(spark, texts, parse_date("value")) == [
        date(2024, 2, 29),
        None,
        None,
        None,
        None,
    ]


def test_activity_time_falls_back_to_date_created_only_when_null_or_empty(spark):
    input_rows = [
        (i, text, "2025-08-24T12:00:00") for i, text in enumerate([None, "", "n/a"])
    ]
    df = create_small_df(
        spark, input_rows, "place int, activity_at string, date_created string"
    )
    assert rows(df, "place", activity_time()) == [(0, NOON), (1, NOON), (2, None)]


def test_date_window_includes_first_and_last_microsecond(spark):
    window = DateWindow(NOON.date(), NOON.date())
    midnight = NOON.replace(hour=0)
    microsecond = timedelta(microseconds=1)
    boundaries = [
        midnight - microsecond,
        midnight,
        midnight + timedelta(days=1) - microsecond,
        midnight + timedelta(days=1),
    ]
    assert evaluate(spark, boundaries, window.holds_instant("value"), "timestamp") == [
        False,
        True,
        True,
        False,
    ]
    assert evaluate(
        spark, boundaries, window.holds_day(utc_date("value")), "timestamp"
    ) == [False, True, True, False]
    berlin_boundaries = [ts - timedelta(hours=2) for ts in boundaries]
    assert evaluate(
        spark,
        berlin_boundaries,
        window.holds_instant("value", "Europe/Berlin"),
        "timestamp",
    )[1:3] == [True, True]


def test_date_conversion_handles_pre_epoch_timestamps_and_dst_transitions(spark):
    assert evaluate(
        spark,
        [datetime(1969, 12, 31, 23, 59, 59, 1, UTC)],
        utc_date("value"),
        "timestamp",
    ) == [date(1969, 12, 31)]
    timestamps = [datetime(2025, 10, day, 22, 30, tzinfo=UTC) for day in (25, 26)]
    actual = evaluate(
        spark, timestamps, local_date("value", F.lit("Europe/Berlin")), "timestamp"
    )
    assert actual == [date(2025, 10, 26)] * 2


def test_time_zone_validation_requires_exact_iana_name(spark):
    names = ["Asia/Kolkata", "asia/kolkata", "+05:30", "IST", "head office", "", None]
    assert evaluate(spark, names, valid_zone_or_null("value")) == [
        "Asia/Kolkata",
        *[None] * 6,
    ]


def test_form_encode_matches_quote_plus(spark):
    texts = ["".join(map(chr, range(1, 128))), "é😀 %7E", ""]
    assert evaluate(spark, texts, form_encode("value")) == [
        quote_plus(text) for text in texts
    ]


def test_join_path_and_ascii_lower(spark):
    assert evaluate(
        spark, ["a//", "/", "", None], join_path("value", F.lit("/x/"))
    ) == ["a/x/", "/x/", None, None]
    assert evaluate(spark, ["ÉA@X"], ascii_lower("value")) == ["Éa@x"]


def test_sql_identifiers_and_literals_escape_special_characters(spark):
    special_chars = "a.b`c'd\\e"
    assert spark.sql(
        f"SELECT {to_sql_literal(special_chars)} AS {quoted(special_chars)}"
    ).first().asDict() == {special_chars: special_chars}


def test_condition_on_null_is_false_and_negation_is_true(spark):
    input_rows = [
        (1, "Won", "2025-08-24T12:00:00"),
        (2, "Lost", "n/a"),
        (3, None, None),
    ]
    leads = create_small_df(spark, input_rows, "id int, status string, saved string")

    def get_matching_ids(*conditions):
        return [
            lead_id
            for (lead_id,) in rows(filter_by_conditions(leads, conditions), "id")
        ]

    assert get_matching_ids() == [1, 2, 3]
    assert get_matching_ids(Equals("status", "Lost", negate=True)) == [1, 3]
    assert (
        get_matching_ids(TimeRange("saved", on_or_after=NOON))
        == get_matching_ids(TimeRange("saved"))
        == [1]
    )
    assert get_matching_ids(TimeRange("saved", before=NOON, negate=True)) == [1, 2, 3]
    assert get_matching_ids(
        AllOf([Equals("status", "Lost"), TimeRange("saved", negate=True)], negate=True)
    ) == [1, 3]
