"""Approximate nearest neighbour search by inner product, using an LSH forest.

Each tree is a sorted array of random-hyperplane hash codes (Bawa et al., "LSH Forest", 2005). A query starts at
its longest matching prefix, then shortens the prefix one bit at a time across all trees. It stops once a neighbour
as good as its k-th best would have been found with the target probability (Aumüller et al., "PUFFINN", 2019),
so easy queries finish early and hard queries still reach the target recall.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from landfall.llm.arrays import concat_ranges
from landfall.llm.execution import map_groups

_HASH_BITS = 32


def nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 20,
    recall: float = 0.95,
    n_trees: int = 64,
    shard_vectors: int = 16_384,
    block_queries: int = 2_048,
    seed: int = 0,
) -> DataFrame:
    """Find the approximate top `k` vectors by inner product for each query, excluding the query's own id.

    Both inputs have `vec_id` and `embedding`. Returns `query_id`, one-based `rank`, `vec_id` and the exact `score` in
    double precision; ties go to the smaller id. Each true neighbour is found with probability at least `recall`.
    All vectors are indexed, with one forest per shard of about `shard_vectors` vectors. Each task searches one
    forest for a block of about `block_queries` queries.

    Rows with a null id are skipped, as are vectors that are null, empty or zero or have a null or non-finite
    component. Only vectors of the same dimension are compared. Rows with the same id are deduplicated, keeping the
    greatest vector. Other columns are ignored, and a query without candidates returns no rows.
    """
    if k < 1 or not 0 < recall <= 1:
        raise ValueError("k must be positive, and recall above 0 and at most 1")
    vectors = _select_valid_vectors(vectors)
    queries = _select_valid_vectors(queries)
    n_shards = max(math.ceil(vectors.count() / shard_vectors), 1)
    n_blocks = max(math.ceil(queries.count() / block_queries), 1)

    def bucket_and_replicate(
        df: DataFrame,
        bucket_col: str,
        n_buckets: int,
        replica_col: str,
        n_replicas: int,
    ) -> DataFrame:
        bucketed = df.withColumn(
            bucket_col, F.pmod(F.xxhash64("vec_id"), F.lit(n_buckets)).cast("int")
        )
        return bucketed.withColumn(
            replica_col, F.explode(F.sequence(F.lit(0), F.lit(n_replicas - 1)))
        )

    index_df = bucket_and_replicate(
        vectors, "shard", n_shards, "block", n_blocks
    ).withColumn("is_query", F.lit(False))
    query_df = bucket_and_replicate(
        queries, "block", n_blocks, "shard", n_shards
    ).withColumn("is_query", F.lit(True))
    candidates = map_groups(
        index_df.unionByName(query_df).withColumn("length", F.size("embedding")),
        ["shard", "block", "length"],
        lambda cell: _search_cell(cell, k, recall, n_trees, seed),
        "query_id long, vec_id long, score double",
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return candidates.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        F.col("rank") <= k
    )


class PrefixForest:
    """LSH forest index over the vectors of one shard."""

    def __init__(self, vectors: np.ndarray, n_trees: int, seed: int) -> None:
        self._vectors = vectors
        norms = np.hypot.reduce(vectors, axis=1, initial=0)
        self._radius = norms.max()
        # Add a dimension that gives all vectors the same norm, so a larger inner product means a smaller angle.
        augmented = np.column_stack(
            (vectors / self._radius, np.sqrt(1 - (norms / self._radius) ** 2))
        )
        planes = np.random.default_rng(seed).standard_normal(
            (n_trees, augmented.shape[1], _HASH_BITS), np.float32
        )
        self._query_planes = planes[:, :-1]
        augmented = augmented.astype(np.float32)
        hash_codes = np.stack(
            [_pack_sign_bits(augmented @ tree_planes) for tree_planes in planes]
        )
        # Prefix each hash code with its tree index so that all trees can share one sorted array.
        self._tree_marks = np.arange(n_trees) << _HASH_BITS
        sort_indices = np.argsort(hash_codes, axis=1)
        self._strings = (
            np.take_along_axis(hash_codes, sort_indices, axis=1)
            + self._tree_marks[:, None]
        ).ravel()
        self._members = sort_indices.ravel()

    def search(
        self, query: np.ndarray, k: int, recall: float, excluded: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the row indices and scores of the top `k` vectors found, skipping those in the `excluded` mask."""
        norm = np.hypot.reduce(query, initial=0)
        query_codes = (
            _pack_sign_bits((query / norm).astype(np.float32) @ self._query_planes)
            + self._tree_marks
        )
        lows = highs = np.searchsorted(self._strings, query_codes)
        adjacent_codes = self._strings.take([lows - 1, lows], mode="clip")
        longest_match = max(
            _HASH_BITS - int((adjacent_codes ^ query_codes).min()).bit_length(), 0
        )

        seen = excluded
        indices = np.empty(0, np.int64)
        scores = np.empty(0)
        for depth in range(longest_match, -1, -1):
            suffix_bits = _HASH_BITS - depth
            prefixes = query_codes >> suffix_bits
            new_lows, new_highs = np.searchsorted(
                self._strings, [prefixes << suffix_bits, prefixes + 1 << suffix_bits]
            )
            new_seen = seen.copy()
            new_seen[
                self._members[
                    concat_ranges(
                        np.append(new_lows, highs), np.append(lows, new_highs)
                    )
                ]
            ] = True
            candidates = np.flatnonzero(new_seen & ~seen)
            seen, lows, highs = new_seen, new_lows, new_highs

            inner_products = np.einsum(
                "ij,j->i", self._vectors.take(candidates, axis=0), query
            )
            indices, scores = _best(
                np.append(indices, candidates), np.append(scores, inner_products), k
            )
            if len(indices) == k:
                bit_collision_prob = (
                    1
                    - np.arccos(np.clip(scores[-1] / norm / self._radius, -1, 1))
                    / np.pi
                )
                if (1 - bit_collision_prob**depth) ** len(query_codes) <= 1 - recall:
                    break
        return indices, scores


def _select_valid_vectors(df: DataFrame) -> DataFrame:
    embedding = F.col("embedding")
    typed = df.select(F.col("vec_id").cast("long"), embedding.cast("array<double>"))
    is_finite = F.forall(embedding, lambda x: F.abs(x) < math.inf)
    valid = typed.filter(
        F.col("vec_id").isNotNull() & is_finite & F.exists(embedding, lambda x: x != 0)
    )
    return valid.groupBy("vec_id").agg(F.max(embedding).alias("embedding"))


def _search_cell(
    cell: pa.Table, k: int, recall: float, n_trees: int, seed: int
) -> pa.Table:
    def extract_ids_and_vectors(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        table = table.sort_by("vec_id")
        components = pc.list_flatten(table["embedding"]).to_numpy()
        return table["vec_id"].to_numpy(), components.reshape(
            len(table), cell["length"][0].as_py()
        )

    ids, vectors = extract_ids_and_vectors(cell.filter(pc.invert(cell["is_query"])))
    results = {
        "query_id": [np.empty(0, np.int64)],
        "vec_id": [np.empty(0, np.int64)],
        "score": [np.empty(0)],
    }
    if 0 < len(ids) < len(cell):
        forest = PrefixForest(vectors, n_trees, seed)
        for query_id, query in zip(
            *extract_ids_and_vectors(cell.filter(cell["is_query"]))
        ):
            indices, scores = forest.search(query, k, recall, excluded=ids == query_id)
            for chunks, values in zip(
                results.values(),
                (np.full(len(indices), query_id), ids[indices], scores),
            ):
                chunks.append(values)
    return pa.table({name: np.concatenate(chunks) for name, chunks in results.items()})


def _pack_sign_bits(projections: np.ndarray) -> np.ndarray:
    """Pack each row's sign bits into one integer, most significant bit first."""
    return np.packbits(projections > 0, axis=1).view(">u4").ravel().astype(np.int64)


def _best(
    indices: np.ndarray, scores: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    if len(indices) > k:
        top_k_mask = ~(scores < np.partition(scores, -k)[-k])
        indices = indices[top_k_mask]
        scores = scores[top_k_mask]
    order = np.lexsort((indices, -scores))[:k]
    return indices[order], scores[order]
