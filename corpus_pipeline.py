"""Corpus preprocessing pipeline: toxicity filtering, deduplication, source mixing and tokenization.

Each stage takes `(spark, docs, sf_dir)`, where `sf_dir` is the input table directory. All stages but the last
preserve the input columns. Handling of null, empty and long texts, duplicate rows and empty tables is defined by
each stage's operator. Extra columns pass through unchanged, regardless of their names.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landfall.llm import queries
from landfall.llm.line_dedup import drop_repeated_lines
from landfall.llm.near_dedup import drop_near_duplicates
from landfall.llm.toxicity import drop_toxic
from landfall.storage import scratch_path, short_lived_stages


def toxicity(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a toxicity classifier on the labels in `sf_dir` and drop the documents it flags."""
    model = queries.train_excluding_holdout(docs, queries.read(spark, sf_dir, "labels"))
    return drop_toxic(docs, model, queries.TOXICITY_THRESHOLD)


def line_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate similar lines and drop documents with no remaining lines."""
    deduped_df = drop_repeated_lines(docs)
    if "n_chars" not in docs.columns:
        return deduped_df
    return deduped_df.withColumn(
        "n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)
    )


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each group of near duplicates."""
    return drop_near_duplicates(docs, shingle_words=5, threshold=0.8)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample each source to its target weight. Upsampled copies keep their `doc_id`."""
    return queries.build_default_mix(docs).documents()


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize every row, then decode it and compute a digest to verify that the round trip is lossless."""
    return queries.tokenize_and_verify(docs)


STAGES = [
    ("toxicity", toxicity),
    ("line_dedup", line_dedup),
    ("near_dedup", near_dedup),
    ("mix_sources", mix_sources),
    ("tokenize", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, materializing each stage's output as Parquet."""
    docs = queries.read(spark, sf_dir, "documents")
    for name, apply_stage in STAGES:
        path = scratch_path(spark, name)
        with short_lived_stages(spark):
            apply_stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
