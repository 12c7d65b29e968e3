"""Queries that run the corpus operators on a data directory and return one summary row per document or neighbour."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from landfall.llm import bpe
from landfall.llm.corpus import collapse_whitespace, text_or_empty
from landfall.llm.exact_dedup import dedup_exact
from landfall.llm.licenses import scan_licenses
from landfall.llm.line_dedup import dedup_lines
from landfall.llm.mixing import SourceMix, assign_cyclic_weights
from landfall.llm.near_dedup import group_near_duplicates
from landfall.llm.neighbours import nearest_neighbours
from landfall.llm.substring_dedup import dedup_substrings
from landfall.llm.suffix_dedup import dedup_suffixes
from landfall.llm.toxicity import ToxicityModel, train_toxicity
from landfall.storage import child_path

TOXICITY_THRESHOLD = 0.7
SOURCE_WEIGHTS = (3, 1, 2)
# Notices whose occurrences are counted in the licence report.
BASE_NOTICES = ("under the mit license", "apache license version 2", "cc by nc")


def read(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    return spark.read.parquet(child_path(data_dir, f"{table_name}.parquet"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score and prediction, and whether it is in the holdout set."""
    docs = read(spark, data_dir, "documents")
    scores = train_excluding_holdout(docs, read(spark, data_dir, "labels")).score(docs)
    predicted = (F.col("score") >= TOXICITY_THRESHOLD).cast("int")
    return scores.select(
        "doc_id",
        _is_held_out().alias("held_out"),
        "score",
        predicted.alias("predicted"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word allocation in the default mix, with its source's size and target."""
    return build_default_mix(read(spark, data_dir, "documents")).allocation()


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count, with digests of its token ids and decoded bytes."""
    return tokenize_and_verify(read(spark, data_dir, "documents")).drop("token_ids")


def exact_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's exact-duplicate group and the document retained from that group."""
    return dedup_exact(read(spark, data_dir, "documents"))


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate 50-word passages across documents; return removed word counts and digests of the remaining words."""
    return dedup_substrings(read(spark, data_dir, "documents"), window_words=50).select(
        "doc_id",
        "n_words",
        _total_length(F.col("removed")).alias("n_removed"),
        F.sha2(F.trim(collapse_whitespace(F.col("text"))), 256).alias("kept_sha256"),
    )


def suffix_array_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate 100-byte substrings; return removed byte counts and digests of the remaining bytes."""
    return dedup_suffixes(read(spark, data_dir, "documents"), min_bytes=100).select(
        "doc_id",
        "n_bytes",
        _total_length(F.col("removed")).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def minhash_near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group, using two-word shingles and a similarity threshold of 0.8."""
    return group_near_duplicates(
        read(spark, data_dir, "documents"), shingle_words=2, threshold=0.8
    )


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 nearest neighbours by inner product for each embedding whose id is divisible by 20."""
    vectors = read(spark, data_dir, "embeddings")
    return nearest_neighbours(vectors, vectors.filter(F.col("vec_id") % 20 == 0), k=20)


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's licence labels, restriction score and base notice positions."""
    base_notices = F.filter("notices", lambda notice: notice.phrase.isin(*BASE_NOTICES))
    return scan_licenses(read(spark, data_dir, "documents")).select(
        "doc_id",
        "n_words",
        F.size(base_notices).cast("long").alias("n_base"),
        F.array_min(base_notices.word).alias("first_word"),
        F.array_max(base_notices.word).alias("last_word"),
        F.array_join(F.sort_array(F.array_distinct(base_notices.label)), ",").alias(
            "base_labels"
        ),
        F.array_join("labels", ",").alias("labels"),
        "score",
    )


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove exact and near duplicates of earlier lines; return each document's text and which lines were removed."""
    return dedup_lines(
        read(spark, data_dir, "documents").select("doc_id", "text")
    ).select(
        "doc_id",
        "n_lines",
        F.size("removed_lines").cast("long").alias("n_removed"),
        "removed_lines",
        F.sha2(text_or_empty(), 256).alias("kept_sha256"),
        "text",
    )


def train_excluding_holdout(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Train the toxicity model, holding out a third of the labels for evaluation."""
    return train_toxicity(docs, labels.filter(~_is_held_out()))


def build_default_mix(docs: DataFrame) -> SourceMix:
    """Build a mix with a budget of 1.5 times the corpus word count and at most two epochs per source."""
    return SourceMix(
        docs, assign_cyclic_weights(docs, SOURCE_WEIGHTS), budget=1.5, max_epochs=2
    )


def tokenize_and_verify(docs: DataFrame) -> DataFrame:
    """Tokenize with the multilingual vocabulary; return `token_ids` with digests of the ids and decoded bytes."""
    ranks = bpe.read_ranks("byte_bpe_multi_50k.tiktoken")
    return bpe.encode(docs, ranks, verify=True).select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
        "token_ids",
    )


def _is_held_out() -> Column:
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1


def _total_length(spans: Column) -> Column:
    return F.aggregate(
        spans, F.lit(0).cast("long"), lambda total, span: total + span.stop - span.start
    )
