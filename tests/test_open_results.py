"""Tests for queries with more than one valid result, checked against brute force or held-out data."""

import json
from collections import defaultdict
from datetime import date, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from landfall.plans.estimates import estimate_distinct_counts, store_daily_sketches
from landfall.plans.models import (
    ENGAGEMENT_ACTIVITY_TYPES,
    assign_segments,
    score_wins,
    segment_leads,
)
from landfall.plans.runs import build_first_search_requests
from landfall.queries import analytics
from landfall.queries.period import start_of_day
from landfall.queries.shared_sql import select_rows_with_id
from landfall.sources.tables import read_tables
from landfall.storage import create_small_df
from tests.brute_force import area_under_roc, best_k_means_cost
from tests.comparing import run_sql
from tests.helpers import NOON, rows, table

JULY_START = start_of_day(date(2025, 7, 1))


def test_search_request_filters_leads_updated_on_one_local_day(spark):
    runs = [
        (
            1,
            1,
            NOON,
            "",
            None,
            "500",
            "bad",
            "bad",
            "bad",
            "bad",
            "https://crm.example/v1//",
            None,
        ),
        (2, 1, NOON, "2025-08-24", None, "-3", *[""] * 6),
        (3, 1, NOON, None, None, "many", *[""] * 6),
        (4, 1, NOON, None, "2025-08-01", *[""] * 7),
    ]
    requests = rows(
        build_first_search_requests(table(spark, "ingest_runs", runs)).drop("org_id")
    )
    assert [request[:4] for request in requests] == [
        (1, date(2025, 8, 23), "https://crm.example/v1/data/search/", 200),
        (1, date(2025, 8, 24), "https://crm.example/v1/data/search/", 200),
        (2, date(2025, 8, 24), None, 1),
    ]
    body = json.loads(requests[0][4])
    type_filter, date_filter = body.pop("query")["queries"]
    assert body == {"_limit": 200, "sort": []}
    assert (type_filter["object_type"], date_filter["field"]["field_name"]) == (
        "lead",
        "date_updated",
    )
    assert date_filter["condition"]["on_or_after"] == {
        "type": "fixed_local_date",
        "value": "2025-08-23",
        "which": "start",
    }
    assert date_filter["condition"]["before"] == {
        "type": "fixed_local_date",
        "value": "2025-08-23",
        "which": "end",
    }


@pytest.mark.parametrize("tables", ["sample_dir", "odd_dir"])
def test_distinct_estimates_are_within_five_percent(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    rows_by_day = defaultdict(list)
    for row in run_sql(
        f"FROM {select_rows_with_id('landed_activities', 'lead_id')}", data_dir
    ).to_pylist():
        rows_by_day[row["ingest_date"]].append(row)
    actual = rows(analytics.approx_landed_distincts(spark, data_dir))
    assert [row[:2] for row in actual] == sorted(
        (day, len(day_rows)) for day, day_rows in rows_by_day.items()
    )
    for day, _, *estimates in actual:
        trailing_week_ids = {
            row["id"]
            for days_ago in range(7)
            for row in rows_by_day[day - timedelta(days_ago)]
        }
        lead_ids = {row["lead_id"] for row in rows_by_day[day] if row["lead_id"]}
        exact_counts = [
            len({row["id"] for row in rows_by_day[day]}),
            len(lead_ids),
            len(trailing_week_ids),
        ]
        assert estimates == pytest.approx(exact_counts, rel=0.05, abs=2)


def test_high_cardinality_daily_sketches_merge_across_runs(spark, tmp_path):
    for day in (1, 2):
        landed_df = spark.range(day * 30_000, day * 30_000 + 60_000).select(
            F.lit(date(2025, 8, day)).alias("ingest_date"),
            F.to_json(F.struct("id")).alias("payload"),
        )
        sketches_df = store_daily_sketches(landed_df, str(tmp_path))
    assert rows(estimate_distinct_counts(sketches_df))[1][1:] == pytest.approx(
        (60_000, 60_000, 0, 90_000), rel=0.03
    )


@pytest.mark.parametrize("tables", ["sample_dir", "odd_dir"])
def test_latency_percentiles_are_within_rank_tolerance(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    sql = """SELECT endpoint, list(elapsed_ms ORDER BY elapsed_ms) AS times
             FROM (SELECT DISTINCT * FROM api_responses WHERE elapsed_ms IS NOT NULL) GROUP BY ALL"""
    latencies_by_endpoint = {
        row["endpoint"]: row["times"] for row in run_sql(sql, data_dir).to_pylist()
    }
    actual = rows(analytics.approx_request_latency(spark, data_dir))
    assert [row[:3] for row in actual] == sorted(
        (name, len(latencies), latencies[-1])
        for name, latencies in latencies_by_endpoint.items()
    )
    for endpoint, n_requests, _, *estimates in actual:
        for quantile, estimate in zip((0.5, 0.95, 0.99), estimates):
            ranks = [
                rank
                for rank, latency in enumerate(latencies_by_endpoint[endpoint], start=1)
                if latency == estimate
            ]
            assert (
                min(abs(rank - quantile * n_requests) for rank in ranks)
                <= 0.005 * n_requests + 1
            )


def test_win_scores_meet_holdout_auc_without_label_leakage(spark, test_data, tmp_path):
    leads_df, activities_df = read_tables(
        spark, str(test_data / "sf0.1"), "leads", "activities"
    )
    model = score_wins(leads_df, activities_df, JULY_START, str(tmp_path / "model"))
    holdout_rows = rows(
        model.scores.where("role = 'test'"), "lead_id", "label", "win_score"
    )
    lead_ids, labels, scores = zip(*holdout_rows)
    assert model.test_auc == pytest.approx(area_under_roc(labels, scores), abs=0.005)
    assert model.test_auc >= 0.72

    is_holdout = F.col("id").isin(*lead_ids)
    flipped_status = F.when(
        is_holdout, F.expr("IF(status_label = 'Won', 'Lost', 'Won')")
    ).otherwise(F.col("status_label"))
    flipped_model = score_wins(
        leads_df.withColumn("status_label", flipped_status),
        activities_df,
        JULY_START,
        str(tmp_path / "flipped"),
    )
    all_scores = rows(model.scores, "lead_id", "win_score")
    assert rows(flipped_model.scores, "lead_id", "win_score") == all_scores
    assert len(all_scores) == leads_df.count() and all(
        0 <= score <= 1 for _, score in all_scores
    )


def test_win_scores_default_to_half_for_single_class_training_data(
    spark, sample_dir, tmp_path
):
    leads_df, activities_df = read_tables(spark, sample_dir, "leads", "activities")
    model = score_wins(
        leads_df.where("status_label != 'Won'"),
        activities_df,
        JULY_START,
        str(tmp_path / "model"),
    )
    assert rows(model.scores.select("win_score").distinct()) == [(0.5,)]


@pytest.mark.parametrize("tables", ["sample_dir", "odd_dir"])
def test_segmentation_cost_is_close_to_best_k_means_cost(spark, request, tables):
    segments_pdf = analytics.lead_engagement_segments(
        spark, request.getfixturevalue(tables)
    ).toPandas()
    features = np.log1p(segments_pdf[list(ENGAGEMENT_ACTIVITY_TYPES)])
    residuals = features - features.groupby(segments_pdf.segment).transform("mean")
    assert set(segments_pdf.segment) <= set(range(5))
    assert segments_pdf.distance.to_numpy() == pytest.approx(
        np.linalg.norm(residuals, axis=1)
    )
    assert (segments_pdf.distance**2).sum() <= 1.2 * best_k_means_cost(
        features.to_numpy(), 5
    )


def test_few_distinct_vectors_get_separate_segments_reused_for_new_leads(
    spark, tmp_path
):
    leads_df = create_small_df(
        spark, [(lead_id,) for lead_id in ("a", "b", "c", "quiet", "new")], "id string"
    )
    activity_rows = [
        ("1", "a", "Call"),
        ("1", "a", "Call"),
        ("2", "b", "Call"),
        ("3", "c", "SMS"),
        ("4", "new", "SMS"),
    ]
    activities_df = create_small_df(
        spark, activity_rows, "id string, lead_id string, _type string"
    )
    centroids_path = str(tmp_path / "centres")
    segment_by_lead = dict(
        rows(
            segment_leads(leads_df.where("id != 'new'"), activities_df, centroids_path),
            "lead_id",
            "segment",
        )
    )
    assert (
        segment_by_lead["a"] == segment_by_lead["b"]
        and len(set(segment_by_lead.values())) == 3
    )
    assert dict(
        rows(
            assign_segments(leads_df, activities_df, centroids_path),
            "lead_id",
            "segment",
        )
    ) == segment_by_lead | {"new": segment_by_lead["c"]}
