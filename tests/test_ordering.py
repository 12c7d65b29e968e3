"""Tests for order-dependent operators on skewed data, checked against plain Python implementations."""

import random
from datetime import date

import pytest
from pyspark.sql import functions as F

from landfall.operators.ordering import (
    EARLY_LIMIT,
    as_of_join,
    top_n_per_key,
    with_row_number,
    with_running_aggregate,
)
from landfall.operators.selection import (
    limit_pages_per_slice,
    explode_date_range,
    distinct_first_seen,
    limit_leads,
    paginate,
)
from landfall.session import using_settings
from landfall.storage import create_small_df
from tests.helpers import get_executed_plan, rows


@pytest.fixture(autouse=True)
def many_slices(spark):
    """Prevent AQE from coalescing the small shuffle partitions in these tests into one."""
    settings = {
        "spark.sql.shuffle.partitions": "7",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with using_settings(spark, settings):
        yield


def generate_skewed_rows(seed, n_rows):
    rng = random.Random(seed)
    keys = ["hot"] * 6 + ["a", "z", None]
    times = [None, 5, 5, 5, *range(12)]
    return [(rng.choice(keys), rng.choice(times), row_id) for row_id in range(n_rows)]


def test_row_numbers_are_consecutive_across_partitions(spark):
    input_rows = generate_skewed_rows(1, 400)
    df = create_small_df(spark, input_rows, "key string, time int, id int")
    expected, count_by_key = {}, {}
    for key, _, row_id in sorted(
        input_rows, key=lambda row: (row[1] is None, -(row[1] or 0), row[2])
    ):
        expected[row_id] = count_by_key[key] = count_by_key.get(key, 0) + 1
    numbered_df = with_row_number(
        df, ["key"], [F.desc_nulls_last("time"), "id"], "place"
    )
    assert dict(rows(numbered_df, "id", "place")) == expected
    assert rows(with_row_number(df, [], ["id"], "place"), "id", "place") == [
        (n, n + 1) for n in range(400)
    ]


def test_hot_key_is_spread_across_partitions(spark):
    numbered_df = with_row_number(
        spark.range(7000).withColumn("key", F.lit("hot")), ["key"], ["id"], "place"
    )
    partition_counts_df = (
        spark.read.parquet(*numbered_df.inputFiles()).groupBy("_slice").count()
    )
    assert max(count for _, count in rows(partition_counts_df)) < 1500


@pytest.mark.parametrize(("how", "fold"), [("sum", sum), ("max", max), ("min", min)])
def test_running_aggregates_skip_nulls(spark, how, fold):
    input_rows = generate_skewed_rows(2, 200)
    result_df = with_running_aggregate(
        create_small_df(spark, input_rows, "key string, value int, id int"),
        ["key"],
        ["id"],
        "value",
        how,
    )

    def compute_expected(key, row_id):
        values = [
            value
            for row_key, value, _ in input_rows[: row_id + 1]
            if row_key == key and value is not None
        ]
        return fold(values) if values else None

    assert rows(result_df, "id", "value") == [
        (row_id, compute_expected(key, row_id)) for key, _, row_id in input_rows
    ]


def test_running_aggregate_carries_across_all_null_partitions(spark):
    sparse_df = spark.range(700).withColumn("value", F.when(F.col("id") == 0, 7))
    assert (
        rows(with_running_aggregate(sparse_df, [], ["id"], "value", "max"), "value")
        == [(7,)] * 700
    )


@pytest.mark.parametrize("inclusive", [True, False])
@pytest.mark.parametrize("direction", ["backward", "forward"])
def test_as_of_join_finds_the_nearest_row(spark, direction, inclusive):
    left_rows = generate_skewed_rows(3, 300)
    right_rows = generate_skewed_rows(4, 25)
    sign, select_nearest = (1, max) if direction == "backward" else (-1, min)

    def find_expected_match(key, time):
        candidates = [
            (right_time, tag)
            for right_key, right_time, tag in right_rows
            if right_key == key and None not in (key, time, right_time)
        ]
        return select_nearest(
            [row for row in candidates if sign * (time - row[0]) >= (not inclusive)],
            default=(None, None),
        )

    joined_df = as_of_join(
        create_small_df(spark, left_rows, "key string, time int, id int"),
        create_small_df(spark, right_rows, "key string, other int, tag int"),
        ["key"],
        "time",
        "other",
        direction,
        inclusive,
    )
    assert rows(joined_df, "id", "other", "tag") == [
        (row_id, *find_expected_match(key, time)) for key, time, row_id in left_rows
    ]


@pytest.mark.parametrize("limit", [3, EARLY_LIMIT, EARLY_LIMIT + 1])
def test_top_n_per_key_with_small_and_large_limits(spark, limit):
    top_n_df = top_n_per_key(
        spark.range(3000).withColumn("key", F.col("id") % 2),
        ["key"],
        ["id"],
        limit,
        "place",
    )
    assert rows(top_n_df, "id", "place") == [
        (row_id, row_id // 2 + 1) for row_id in range(2 * limit)
    ]
    assert ("Partial" in get_executed_plan(top_n_df)) == (limit <= EARLY_LIMIT)


@pytest.mark.parametrize(
    ("limit", "expected"), [(2, "ba"), (0, "bac"), (-1, "bac"), (9, "bac")]
)
def test_duplicate_leads_do_not_count_toward_limit(spark, limit, expected):
    hits_df = create_small_df(
        spark, list(enumerate("babca")), "pos int, lead_id string"
    )
    limited_df = limit_leads(distinct_first_seen(hits_df, ["lead_id"], ["pos"]), limit)
    assert rows(limited_df, "lead_no", "lead_id") == list(enumerate(expected, start=1))


def test_pagination_and_page_limits(spark):
    df = spark.range(7).withColumn("key", F.lit("k"))
    assert rows(paginate(df, ["key"], ["id"], 3), "page_no", "pos") == [
        divmod(row_id, 3) for row_id in range(7)
    ]
    assert (
        limit_pages_per_slice(df, ["key"], ["id"], page_size=3, max_pages=2).count()
        == 6
    )
    with pytest.raises(ValueError, match="max_pages"):
        limit_pages_per_slice(df, ["key"], ["id"], page_size=3, max_pages=0)


def test_inverted_date_range_yields_no_rows(spark):
    aug_1, aug_2 = date(2025, 8, 1), date(2025, 8, 2)
    input_rows = [
        (1, aug_1, aug_2),
        (2, aug_1, aug_1),
        (3, aug_2, aug_1),
        (4, None, aug_1),
    ]
    days_df = explode_date_range(
        create_small_df(spark, input_rows, "run int, start date, end date"),
        "start",
        "end",
        "day",
    )
    assert rows(days_df, "run", "day") == [(1, aug_1), (1, aug_2), (2, aug_1)]
