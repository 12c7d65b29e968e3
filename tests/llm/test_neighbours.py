import math

import numpy as np
import pytest

from landfall.llm.neighbours import nearest_neighbours
from tests.helpers import rows
from tests.llm.corpora import create_df_with_ids

SCHEMA = "vec_id long, embedding array<double>"


@pytest.mark.parametrize("shape", ["directions", "clusters", "uneven lengths"])
def test_recall_against_brute_force(spark, shape):
    rng = np.random.default_rng(1)
    embeddings = rng.normal(size=(3000, 32))
    embeddings /= np.linalg.norm(embeddings, axis=1, keepdims=True)
    if shape == "clusters":
        embeddings += rng.normal(size=(25, 32))[rng.integers(25, size=3000)]
    if shape == "uneven lengths":
        embeddings *= rng.lognormal(size=(3000, 1))
    vectors = create_df_with_ids(spark, list(enumerate(embeddings.tolist())), SCHEMA)
    result_rows = rows(
        nearest_neighbours(
            vectors,
            vectors.filter("vec_id % 20 = 0"),
            shard_vectors=2000,
            block_queries=60,
        )
    )

    dot_products = embeddings @ embeddings.T
    np.fill_diagonal(dot_products, -np.inf)
    query_ids = range(0, 3000, 20)
    ground_truth = {
        (query_id, neighbour_id)
        for query_id in query_ids
        for neighbour_id in np.argsort(-dot_products[query_id])[:20]
    }
    assert [row[:2] for row in result_rows] == [
        (query_id, rank) for query_id in query_ids for rank in range(1, 21)
    ]
    assert result_rows == sorted(result_rows, key=lambda row: (row[0], -row[3], row[2]))
    assert [score for *_, score in result_rows] == pytest.approx(
        [dot_products[row[0], row[2]] for row in result_rows], rel=1e-12
    )
    assert len(ground_truth & {(row[0], row[2]) for row in result_rows}) >= 0.95 * len(
        ground_truth
    )


def test_breaks_ties_by_smallest_id(spark):
    embedding = np.random.default_rng(1).normal(size=37).tolist()
    vectors = create_df_with_ids(
        spark, [(vec_id, embedding) for vec_id in range(300)], SCHEMA
    )
    result_df = nearest_neighbours(
        vectors, vectors.filter("vec_id = 1"), k=3, shard_vectors=70
    )
    assert rows(result_df, "rank", "vec_id") == [(1, 0), (2, 2), (3, 3)]


def test_skips_invalid_vectors_and_returns_all_candidates_when_fewer_than_k(spark):
    invalid_embeddings = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [-math.inf, 1.0],
    ]
    valid_rows = [
        (10, [1.0, 0.0]),
        (11, [-2.0, 1.0]),
        (11, [-2.0, 1.0]),
        (11, [-3.0, 0.0]),
        (12, [-4.0]),
    ]
    vectors = create_df_with_ids(
        spark, [*enumerate(invalid_embeddings), *valid_rows, (None, [1.0, 1.0])], SCHEMA
    )
    assert rows(nearest_neighbours(vectors, vectors)) == [
        (10, 1, 11, -2.0),
        (11, 1, 10, -2.0),
    ]


def test_empty_tables(spark):
    empty_df = create_df_with_ids(spark, [], SCHEMA)
    single_row_df = create_df_with_ids(spark, [(1, [1.0])], SCHEMA)
    assert (
        rows(nearest_neighbours(empty_df, single_row_df))
        == rows(nearest_neighbours(single_row_df, empty_df))
        == []
    )
