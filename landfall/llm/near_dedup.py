"""Group near-duplicate documents using an inverted index on the coordinates of their MinHash signatures."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from landfall.llm.arrays import (
    to_list_array,
    lengths_to_offsets,
    rolling_hashes,
    run_start_mask,
    mix64,
)
from landfall.llm.corpus import (
    TextBlock,
    select_text_bytes,
    join_by_id,
    map_blocks,
    dedup_by_doc_id,
)
from landfall.llm.execution import settle
from landfall.llm.similar_sets import (
    Jaccard,
    group_similar,
    get_candidate_nodes,
    generate_bucket_pairs,
)
from landfall.llm.union_find import find
from landfall.operators.joins import lookup_join

_PREFIX_COLLISIONS = 3
_SHINGLE_BATCH_SIZE = 2048


def group_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    n_coordinates: int = 128,
    miss_rate: float = 1e-5,
    max_list: int = 32,
    seed: int = 0,
) -> DataFrame:
    """Group documents whose word shingle sets have a Jaccard similarity of at least `threshold`.

    Words are split on ASCII whitespace, with A-Z lowercased. Returns one row per document with `doc_id`, `n_shingles`,
    `component_id` (the smallest id in its connected component) and `kept` (whether the document has that id).

    Each distinct set is indexed by every coordinate of its signature. Exact similarity is computed for pairs with
    enough collisions. The minimum is chosen so that `miss_rate` bounds the false negative rate at the threshold;
    more similar pairs are missed far less often. `max_list` affects only the search strategy.

    Text shorter than `shingle_words` is a single shingle, text that is null or has no words never matches, and long
    text is not truncated. Rows with the same id are deduplicated, keeping the greatest text. Rows with a null id are
    kept and never match. Other columns are ignored, and empty input returns an empty result.
    """
    similarity = Jaccard(lambda shingles: shingles, threshold)
    texts = select_text_bytes(dedup_by_doc_id(docs))
    multipliers = (
        np.random.default_rng(seed).integers(
            1 << 32, size=(n_coordinates, 1), dtype=np.uint32
        )
        | 1
    )
    hashed_docs = settle(
        map_blocks(
            texts,
            lambda block: _sign(block, shingle_words, multipliers),
            "doc_id long, n_shingles long, set_digest binary, signature array<int>",
        )
    )

    # Deduplicate identical shingle sets so that only the smallest doc_id of each enters the join.
    eligible = hashed_docs.filter(
        F.col("doc_id").isNotNull() & (F.col("n_shingles") > 0)
    )
    canonical_ids = settle(
        eligible.groupBy("set_digest").agg(F.min("doc_id").alias("node"))
    )
    signatures = eligible.select(F.col("doc_id").alias("node"), "signature").join(
        canonical_ids, "node", "left_semi"
    )
    min_matches = match_threshold(n_coordinates, threshold, miss_rate)
    candidates, oversized = map(
        settle, _find_candidate_pairs(signatures, n_coordinates, min_matches, max_list)
    )

    to_verify = join_by_id(
        texts, get_candidate_nodes(candidates, oversized).toDF("doc_id"), "left_semi"
    )
    shingle_sets = settle(
        map_blocks(
            to_verify,
            lambda block: _build_shingle_batch(block, shingle_words),
            "node long, content array<long>",
        )
    )
    forest = group_similar(candidates, oversized, shingle_sets, similarity)
    components = find(canonical_ids, forest, "node", "root").drop("node")
    component_id = F.when(F.col("doc_id").isNotNull(), F.coalesce("root", "doc_id"))
    return lookup_join(hashed_docs, components, "set_digest", "left").select(
        "doc_id",
        "n_shingles",
        component_id.alias("component_id"),
        component_id.eqNullSafe(F.col("doc_id")).alias("kept"),
    )


def drop_near_duplicates(docs: DataFrame, **settings: float) -> DataFrame:
    """Return the documents that `group_near_duplicates` keeps with these settings, preserving all columns."""
    docs = dedup_by_doc_id(docs)
    duplicate_ids = settle(
        group_near_duplicates(docs, **settings).filter(~F.col("kept")).select("doc_id")
    )
    keyed_docs = docs.select("doc_id", F.struct("*").alias("row"))
    return keyed_docs.join(duplicate_ids, "doc_id", "left_anti").select("row.*")


def match_threshold(n_coordinates: int, similarity: float, miss_rate: float) -> int:
    """Return the highest collision threshold (at least 1) that misses at most `miss_rate` of pairs at `similarity`."""
    miss_probability = 0.0
    for n in range(n_coordinates):
        miss_probability += (
            math.comb(n_coordinates, n)
            * similarity**n
            * (1 - similarity) ** (n_coordinates - n)
        )
        if miss_probability > miss_rate:
            return max(n, 1)
    return n_coordinates


def _compute_shingle_sets(block: TextBlock, width: int) -> list[np.ndarray]:
    """Return the distinct 64-bit shingle hashes of each row."""
    words = block.words(fold_case=True)
    word_hashes = words.hashes()
    shingles = mix64(rolling_hashes(word_hashes, width))
    sets = []
    for start, stop in zip(words.offsets[:-1].tolist(), words.offsets[1:].tolist()):
        if stop - start >= width:
            sorted_hashes = np.sort(shingles[start : stop - width + 1])
            sets.append(sorted_hashes[run_start_mask(sorted_hashes)])
        else:
            sets.append(
                mix64(rolling_hashes(word_hashes[start:stop], max(stop - start, 1)))
            )
    return sets


def _build_shingle_batch(block: TextBlock, width: int) -> pa.RecordBatch:
    sets = _compute_shingle_sets(block, width)
    lists = to_list_array(
        lengths_to_offsets([len(shingles) for shingles in sets]),
        np.concatenate(sets).view(np.int64),
    )
    return pa.record_batch({"node": block.rows["doc_id"], "content": lists})


def _sign(block: TextBlock, width: int, multipliers: np.ndarray) -> pa.RecordBatch:
    sets = _compute_shingle_sets(block, width)
    signatures = np.full((len(sets), len(multipliers)), 0xFFFFFFFF, np.uint32)
    for signature, shingles in zip(signatures, sets):
        for start in range(0, len(shingles), _SHINGLE_BATCH_SIZE):
            permuted = multipliers * shingles[
                start : start + _SHINGLE_BATCH_SIZE
            ].astype(np.uint32)
            np.minimum(signature, permuted.min(axis=1), out=signature)
    return pa.record_batch(
        {
            "doc_id": block.rows["doc_id"],
            "n_shingles": [len(shingles) for shingles in sets],
            "set_digest": [xxhash.xxh3_128_digest(shingles) for shingles in sets],
            "signature": to_list_array(
                np.arange(len(sets) + 1) * len(multipliers),
                signatures.view(np.int32).ravel(),
            ),
        }
    )


def _build_postings(signatures: DataFrame) -> DataFrame:
    """Explode signatures into (`node`, `bucket`) postings, where a bucket encodes a coordinate and its value."""
    exploded = signatures.select(
        "node", F.posexplode("signature").alias("coordinate", "value")
    )
    return exploded.select(
        "node",
        (F.shiftleft(F.col("value").cast("long"), 16) + F.col("coordinate")).alias(
            "bucket"
        ),
    )


def _find_candidate_pairs(
    signatures: DataFrame, n_coordinates: int, min_matches: int, max_list: int
) -> tuple[DataFrame, DataFrame]:
    """Return the pairs from short posting lists that reach `min_matches`, and the postings of oversized lists.

    Uses prefix filtering: with each node's lists sorted shortest first, two nodes that reach `min_matches` must
    collide a few times within a prefix. Only those lists are merged. Long lists are skipped, and their collisions
    are counted by comparing the two signatures, as in DivideSkip (Li, Lu and Lu, 2008).
    """
    max_mismatches = n_coordinates - min_matches
    min_collisions = min(_PREFIX_COLLISIONS, min_matches)
    length = F.col("length")
    bucket_sizes = settle(
        _build_postings(signatures)
        .groupBy("bucket")
        .agg(F.count("*").alias("length"), F.min("node").alias("node"))
    )
    # A singleton bucket is a guaranteed mismatch. Most nodes have too many of them to match and can be pruned.
    unmatchable = (
        bucket_sizes.filter(length == 1)
        .groupBy("node")
        .count()
        .filter(F.col("count") > max_mismatches)
    )
    candidates = settle(signatures.join(unmatchable, "node", "left_anti"))

    postings = lookup_join(
        _build_postings(candidates),
        bucket_sizes.filter(length > 1).drop("node"),
        "bucket",
    )
    length_rank = F.row_number().over(
        Window.partitionBy("node").orderBy(length.desc(), "bucket")
    )
    prefixes = settle(
        postings.withColumn("place", length_rank).filter(
            F.col("place") > min_matches - min_collisions
        )
    )

    collisions = (
        generate_bucket_pairs(prefixes.filter(length <= max_list))
        .groupBy("a", "b")
        .count()
    )
    pairs = collisions.filter(F.col("count") >= min_collisions)
    for side in ("a", "b"):
        pairs = lookup_join(pairs, candidates.toDF(side, f"signature_{side}"), side)
    matching_pairs = pairs.filter(
        _count_matches(F.col("signature_a"), F.col("signature_b")) >= min_matches
    )
    return matching_pairs.select("a", "b"), prefixes.filter(length > max_list).drop(
        "place"
    )


def _count_matches(left: Column, right: Column) -> Column:
    return F.size(F.array_remove(F.zip_with(left, right, lambda x, y: x == y), False))
