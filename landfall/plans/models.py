"""Lead scoring and segmentation models, trained on activity histories aggregated to one feature row per lead."""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from datetime import datetime

from pyspark import inheritable_thread_target
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from landfall.functions.times import as_utc, parse_time
from landfall.storage import stage, stage_with_metrics

# The activity types whose counts describe a lead's engagement.
ENGAGEMENT_ACTIVITY_TYPES = {
    "n_emails": "Email",
    "n_calls": "Call",
    "n_sms": "SMS",
    "n_notes": "Note",
    "n_meetings": "Meeting",
}
# Statuses that mark a call, message or meeting as unsuccessful.
_FAILED_STATUSES = ("busy", "bounced", "error", "canceled")
# Smoothing term added to ratio denominators to avoid extreme values for leads with few activities.
_RATIO_SMOOTHING = 3

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class WinScores:
    """Each lead's `role`, `label` and `win_score`, and the ROC AUC on the test set, if defined."""

    scores: DataFrame
    test_auc: float | None


def build_win_features(leads: DataFrame, activities: DataFrame) -> DataFrame:
    """Add the win model's features for each `lead_id`: activity counts, ratios and average durations."""
    activity_type = F.col("_type")
    direction = F.col("direction")
    duration = F.col("duration")
    count_aggs = {
        **_engagement_counts(),
        "n_inbound": F.count_if(direction == "inbound"),
        "n_outbound": F.count_if(direction == "outbound"),
        "n_failed": F.count_if(F.col("status").isin(*_FAILED_STATUSES)),
    }
    duration_aggs = {
        f"log_{name.lower()}_s": F.log(
            F.avg(F.when((activity_type == name) & (duration > 0), duration))
        )
        for name in ("Call", "Meeting")
    }
    feature_inputs = activities.select(
        "id", "lead_id", "_type", "direction", "status", "duration"
    )
    return _aggregate_per_lead(
        leads, feature_inputs, {"n_all": F.count("*"), **count_aggs, **duration_aggs}
    ).selectExpr(
        *leads.columns,
        *(f"log1p({name}) AS log_{name}" for name in count_aggs),
        *(
            f"{name} / (n_all + {_RATIO_SMOOTHING}) AS share_{name}"
            for name in count_aggs
        ),
        *duration_aggs,
        *(f"signum({name}) AS has_{name}" for name in duration_aggs),
    )


def score_wins(
    leads: DataFrame, activities: DataFrame, train_before: datetime, model_path: str
) -> WinScores:
    """Train on the won and lost leads created before `train_before`, save the model and score every lead.

    Later leads are held out for testing. If the training set lacks either class, every score is 0.5.
    """
    label = F.when(F.col("status_label") == "Won", 1).when(
        F.col("status_label") == "Lost", 0
    )
    split = F.when(label.isNull(), "unlabelled").when(
        parse_time("date_created") < as_utc(train_before), "train"
    )
    labelled_leads = leads.select(
        F.col("id").alias("lead_id"),
        split.otherwise("test").alias("role"),
        label.alias("label"),
        "lead_source",
    )
    examples, split_labels = stage_with_metrics(
        build_win_features(labelled_leads, activities),
        F.collect_set(F.expr("role || ' ' || label")),
    )
    output_cols = ["lead_id", "role", "label"]
    if not {"train 0", "train 1"}.issubset(split_labels):
        return WinScores(
            examples.select(*output_cols, F.lit(0.5).alias("win_score")), None
        )

    # Feature hashing needs no vocabulary of lead sources, so an unseen source does not require retraining.
    feature_cols = [name for name in examples.columns if name not in output_cols]
    stages = [
        FeatureHasher(inputCols=feature_cols, outputCol="features", numFeatures=1024),
        LogisticRegression(regParam=0.02, tol=1e-4),
    ]
    Pipeline(stages=stages).fit(examples.filter(F.col("role") == "train")).save(
        model_path
    )
    win_probability = F.round(vector_to_array("probability")[1], 6)
    scores = (
        PipelineModel.load(model_path)
        .transform(examples)
        .select(*output_cols, win_probability.alias("win_score"))
    )

    evaluator = BinaryClassificationEvaluator(rawPredictionCol="win_score")
    test_auc = (
        evaluator.evaluate(scores.filter("role = 'test'"))
        if {"test 0", "test 1"}.issubset(split_labels)
        else None
    )
    log.info("area under the ROC curve on the test leads: %s", test_auc)
    return WinScores(scores, test_auc)


def build_engagement_vectors(leads: DataFrame, activities: DataFrame) -> DataFrame:
    """Return each lead's engagement counts and a `vector` of their log1p-transformed values."""
    lead_ids = leads.select(F.col("id").alias("lead_id"))
    engagement_counts = _aggregate_per_lead(
        lead_ids, activities.select("id", "lead_id", "_type"), _engagement_counts()
    )
    return engagement_counts.withColumn(
        "vector", F.array(*map(F.log1p, ENGAGEMENT_ACTIVITY_TYPES))
    )


def segment_leads(
    leads: DataFrame,
    activities: DataFrame,
    centroids_path: str,
    n_segments: int = 5,
    n_starts: int = 8,
) -> DataFrame:
    """Cluster leads by engagement, save the centroids and return each lead's segment and distance to its centroid.

    Leads with identical vectors are clustered as one weighted point. Uses the lowest-cost of `n_starts` k-means runs.
    """
    vectors = stage(build_engagement_vectors(leads, activities))
    points, n_points = stage_with_metrics(
        vectors.groupBy("vector").agg(F.count("*").alias("weight")), F.count("*")
    )
    if n_points <= n_segments:
        initial_centroids = sorted(row.vector for row in points.collect())
    else:
        initial_centroids = [
            centroid.tolist()
            for centroid in _fit_best_k_means(
                points, n_segments, n_starts
            ).clusterCenters()
        ]

    # k-means does not update its centroids after the final assignment, so recompute them as the segment means.
    segment = _nearest_centroid(dict(enumerate(initial_centroids)))["segment"].alias(
        "segment"
    )
    weighted_means = [
        F.expr(f"sum(vector[{axis}] * weight) / sum(weight)")
        for axis in range(len(ENGAGEMENT_ACTIVITY_TYPES))
    ]
    points.groupBy(segment).agg(F.array(*weighted_means).alias("centre")).write.parquet(
        centroids_path
    )
    # The broadcast table has at most `n_segments` rows.
    centroids = F.broadcast(leads.sparkSession.read.parquet(centroids_path))
    assignments = vectors.select("*", segment).join(centroids, "segment")
    return assignments.selectExpr(
        "lead_id",
        *ENGAGEMENT_ACTIVITY_TYPES,
        "segment",
        f"{_euclidean_distance_sql('centre')} AS distance",
    )


def assign_segments(
    leads: DataFrame, activities: DataFrame, centroids_path: str
) -> DataFrame:
    """Assign each lead to the nearest saved centroid and return its `segment` and `distance`."""
    centroids = {
        row.segment: row.centre
        for row in leads.sparkSession.read.parquet(centroids_path).collect()
    }
    assignments = build_engagement_vectors(leads, activities).withColumn(
        "nearest", _nearest_centroid(centroids)
    )
    return assignments.select(
        "lead_id", *ENGAGEMENT_ACTIVITY_TYPES, "nearest.segment", "nearest.distance"
    )


def _engagement_counts() -> dict[str, Column]:
    return {
        name: F.count_if(F.col("_type") == activity_type)
        for name, activity_type in ENGAGEMENT_ACTIVITY_TYPES.items()
    }


def _aggregate_per_lead(
    leads: DataFrame, activities: DataFrame, aggregations: Mapping[str, Column]
) -> DataFrame:
    """Add aggregates of each lead's distinct activities, filling nulls with 0."""
    lead_stats = (
        activities.distinct()
        .groupBy("lead_id")
        .agg(*(expr.alias(name) for name, expr in aggregations.items()))
    )
    return leads.join(lead_stats, "lead_id", "left").fillna(0, list(aggregations))


def _fit_best_k_means(points: DataFrame, k: int, n_starts: int) -> KMeansModel:
    training_data = points.select(array_to_vector("vector").alias("features"), "weight")

    @inheritable_thread_target(points.sparkSession)
    def fit(seed: int) -> KMeansModel:
        return KMeans(k=k, seed=seed, weightCol="weight", maxIter=20, tol=0.02).fit(
            training_data
        )

    with ThreadPoolExecutor(n_starts) as pool:
        return min(
            pool.map(fit, range(n_starts)), key=lambda model: model.summary.trainingCost
        )


def _euclidean_distance_sql(centroid_sql: str) -> str:
    """Build a SQL expression for the Euclidean distance between `vector` and another array."""
    return f"sqrt({' + '.join(f'pow(vector[{axis}] - {centroid_sql}[{axis}], 2)' for axis in range(len(ENGAGEMENT_ACTIVITY_TYPES)))})"


def _nearest_centroid(centroids: Mapping[int, Sequence[float]]) -> Column:
    """Return a struct with the `distance` and `segment` of the centroid nearest to `vector`."""
    array_literals = {
        segment_id: f"array({', '.join(f'{value!r}D' for value in centroid)})"
        for segment_id, centroid in centroids.items()
    }
    candidates = F.array(
        *(
            F.expr(f"struct({_euclidean_distance_sql(centroid_sql)}, {segment_id})")
            for segment_id, centroid_sql in array_literals.items()
        )
    )
    return F.array_min(candidates.cast("array<struct<distance: double, segment: int>>"))
