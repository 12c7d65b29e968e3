"""Remove exact and near-duplicate lines across a corpus, keeping the first occurrence."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from landfall.llm.corpus import join_by_id, dedup_by_doc_id
from landfall.llm.execution import evaluate_once, settle
from landfall.llm.line_signatures import (
    ArrowLineHasher,
    NativeLineHasher,
    split_lines,
    trim_whitespace,
)
from landfall.llm.similar_sets import (
    group_similar,
    get_candidate_nodes,
    generate_bucket_pairs,
)
from landfall.llm.union_find import find
from landfall.operators.joins import lookup_join
from landfall.session import using_settings

_LINES_PER_SAMPLE = 64
_SIGNATURE_SETTINGS = {
    # A high band count generates a method too large for the JVM to JIT-compile. This limit makes Spark split it.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # Bucket values rarely repeat within a file, so dictionary encoding does not help.
    "parquet.enable.dictionary": "false",
}
_GROUPING_SETTINGS = {
    # Most stages are small relative to the corpus. Full-size partitions avoid a task launch and a file per core.
    "spark.sql.adaptive.coalescePartitions.parallelismFirst": "false",
    # Use a shuffled hash join to avoid sorting when every build-side partition is small.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
}


def dedup_lines(
    docs: DataFrame,
    shingle_chars: int = 8,
    threshold: float = 0.8,
    n_bands: int = 10,
    band_width: int = 4,
    max_bucket: int = 32,
    seed: int = 0,
    native: bool = True,
) -> DataFrame:
    """Keep only the first line, by `doc_id` and then line number, of each group of similar lines.

    Lines are split on "\\n", trimmed, and compared as sets of shingles of `shingle_chars` characters; a shorter line
    is a single shingle. Two lines match if their MinHash signatures collide in an LSH band and their exact Jaccard
    similarity is at least `threshold`. Groups are the connected components of these matches. With the default bands,
    about 99% of pairs at 0.8 collide, and nearly all at 0.9. `max_bucket` affects only the search strategy.

    With `native=True`, only DataFrame functions are used. Otherwise NumPy hashes the shingles, using less CPU time.

    Returns the documents with all their columns and the deduplicated `text`, plus the original line count `n_lines`
    and the zero-based indices of the `removed_lines`. Input columns with those two names are overwritten.

    Blank lines are always kept, null text stays null and has no lines, and long lines are not truncated. Rows with
    the same id are deduplicated, keeping the greatest text. Rows with a null id pass through unchanged and are never
    compared. Empty input returns an empty result.
    """
    hasher = (NativeLineHasher if native else ArrowLineHasher)(
        shingle_chars, n_bands, band_width, seed
    )
    similarity = hasher.similarity(threshold)
    docs = dedup_by_doc_id(docs)
    texts = docs.filter(F.col("doc_id").isNotNull()).select(
        F.col("doc_id").cast("long").alias("doc_id"), "text"
    )
    with using_settings(docs.sparkSession, _SIGNATURE_SETTINGS):
        lines = settle(
            hasher.sign(texts).withColumn("node", F.monotonically_increasing_id())
        )

    with using_settings(docs.sparkSession, _GROUPING_SETTINGS):
        postings = settle(_find_colliding_postings(lines, hasher.bands, max_bucket))
        pairs = generate_bucket_pairs(postings.filter(F.col("length") <= max_bucket))
        candidates = settle(
            pairs.groupBy("a", "b").agg(F.count("*").alias("n_buckets"))
        )
        oversized = postings.filter(F.col("length") > max_bucket)

        candidate_lines = lines.join(
            get_candidate_nodes(candidates, oversized).hint("shuffle_hash"),
            "node",
            "left_semi",
        )
        contents = settle(_with_content(candidate_lines, texts))
        forest = group_similar(candidates, oversized, contents, similarity)
        first_lines = _find_first_line_per_group(
            lines, find(contents.drop("content"), forest, "node", "root")
        )
    return _rebuild_documents(docs, first_lines)


def drop_repeated_lines(docs: DataFrame, **settings: float) -> DataFrame:
    """Apply `dedup_lines`, keep only the input columns, and drop documents that deduplication left blank."""
    other_columns = F.struct("*").withField("text", F.lit("")).alias("row")
    deduped = dedup_lines(docs.select("doc_id", "text", other_columns), **settings)
    remaining = deduped.filter(
        (F.size("removed_lines") == 0) | (trim_whitespace(F.col("text")) != "")
    )
    return remaining.select(
        F.col("row").withField("text", F.col("text")).alias("row")
    ).select("row.*")


def _find_colliding_postings(
    lines: DataFrame, bands: Sequence[str], max_bucket: int
) -> DataFrame:
    """Return the (`node`, `bucket`) postings of buckets with multiple nodes, with the bucket size as `length`.

    A window count needs only one shuffle, but sends each bucket to a single task. To avoid skew, hot buckets (those
    that exceed `max_bucket` even in a small sample of lines) are counted separately. Both counts are exact.
    """
    posting_cols = ["node", F.explode(F.array(*bands)).alias("bucket")]
    size = F.count("*")
    sample = lines.filter(
        F.xxhash64("doc_id", "line_no") % _LINES_PER_SAMPLE == 0
    ).select(posting_cols)
    hot_buckets = settle(
        sample.groupBy("bucket")
        .count()
        .filter(F.col("count") > max_bucket)
        .select("bucket")
    )
    skewed = settle(
        lookup_join(lines.select(posting_cols), hot_buckets, "bucket", "left_semi")
    )
    unskewed = lookup_join(
        lines.select(posting_cols), hot_buckets, "bucket", "left_anti"
    )
    colliding = unskewed.withColumn(
        "length", size.over(Window.partitionBy("bucket"))
    ).filter(F.col("length") > 1)
    return colliding.unionByName(
        lookup_join(
            skewed, skewed.groupBy("bucket").agg(size.alias("length")), "bucket"
        )
    )


def _with_content(lines: DataFrame, texts: DataFrame) -> DataFrame:
    """Add each line's trimmed `content`, looked up from its first occurrence."""
    line_refs = lines.groupBy("doc_id").agg(
        F.collect_list(F.struct("node", "line_no")).alias("wanted")
    )

    def extract_content(all_lines: Column) -> Column:
        return F.transform(
            "wanted",
            lambda ref: ref.withField(
                "content", trim_whitespace(all_lines[ref.line_no])
            ),
        )

    joined = join_by_id(texts, settle(line_refs))
    return joined.select(
        "doc_id", F.inline(evaluate_once(split_lines(F.col("text")), extract_content))
    )


def _find_first_line_per_group(lines: DataFrame, components: DataFrame) -> DataFrame:
    """Return the line numbers to keep (`firsts`) per `doc_id`, given each candidate line's component `root`."""
    position = F.struct("doc_id", "line_no")
    duplicates = lookup_join(
        components,
        components.groupBy("root").agg(F.min(position).alias("first")),
        "root",
    )
    duplicates = duplicates.filter(position > F.col("first")).select(
        "doc_id", F.col("line_no").alias("follower")
    )
    combined = lines.select("doc_id", "line_no").unionByName(
        duplicates, allowMissingColumns=True
    )
    first_lines = F.array_except(F.collect_list("line_no"), F.collect_list("follower"))
    return settle(combined.groupBy("doc_id").agg(first_lines.alias("firsts")))


def _rebuild_documents(docs: DataFrame, first_lines: DataFrame) -> DataFrame:
    empty_array = F.array().cast("array<int>")

    def rebuild_text(lines: Column) -> Column:
        indices = F.transform(lines, lambda _, i: i)
        removal_candidates = F.array_except(indices, F.coalesce("firsts", empty_array))
        return evaluate_once(
            F.filter(
                removal_candidates,
                lambda i: F.col("doc_id").isNotNull()
                & (trim_whitespace(lines[i]) != ""),
            ),
            lambda removed: F.struct(
                F.array_join(
                    F.transform(F.array_except(indices, removed), lambda i: lines[i]),
                    "\n",
                ).alias("text"),
                F.coalesce(F.array_size(lines), F.lit(0)).cast("long").alias("n_lines"),
                F.coalesce(removed, empty_array).alias("removed_lines"),
            ),
        )

    joined = join_by_id(
        docs.select("doc_id", F.struct("*").alias("row")), first_lines, "left"
    )
    rebuilt = joined.select(
        "row",
        F.inline(F.transform(F.array(split_lines(F.col("row.text"))), rebuild_text)),
    )
    row = F.col("row")
    for name in ("text", "n_lines", "removed_lines"):
        row = row.withField(name, F.col(name))
    return rebuilt.select(row.alias("row")).select("row.*")
