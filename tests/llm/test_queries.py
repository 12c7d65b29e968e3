import hashlib
import zlib
from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from landfall.llm import bpe, queries, queries_sql
from tests.comparing import assert_matches_sql
from tests.helpers import rows
from tests.llm.corpora import EDGE_CASE_TEXTS


@pytest.fixture(scope="module")
def odd_corpus(tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("odd_corpus")
    passage = " ".join(map(str, range(60)))
    texts = [
        "CC BY-NC, or under the MIT license. cc by nc. All rights reserved",
        passage,
        f"\n{passage} x",
        *EDGE_CASE_TEXTS,
    ]
    pq.write_table(
        pa.table({"doc_id": range(len(texts)), "text": texts}),
        data_dir / "documents.parquet",
    )
    return str(data_dir)


@pytest.mark.parametrize("folder", ["sample_dir", "odd_corpus"])
@pytest.mark.parametrize(
    ("query", "sql"),
    [
        (queries.exact_dedup, queries_sql.EQUAL_TEXT_GROUPS),
        (queries.substring_dedup, queries_sql.WORDS_OUTSIDE_REPEATED_WINDOWS),
        (queries.minhash_near_dedup, queries_sql.NEAR_DUPLICATE_COMPONENTS),
    ],
    ids=["exact", "substring", "near"],
)
def test_query_matches_reference_sql(spark, request, folder, query, sql):
    data_dir = request.getfixturevalue(folder)
    assert_matches_sql(query(spark, data_dir).toArrow(), sql, data_dir)


def test_toxicity_on_held_out_labels(spark, test_data):
    data_dir = str(test_data / "sf0.1")
    scored = (
        queries.toxicity_scores(spark, data_dir)
        .join(queries.read(spark, data_dir, "labels"), "doc_id")
        .collect()
    )
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 3 == 1)
        for row in scored
    )
    held_out = [row for row in scored if row.held_out]
    assert sum(row.toxic == row.predicted for row in held_out) >= 0.99 * len(held_out)
    # Exclude low-quality texts from precision and recall: some are labelled toxic but contain no toxic words.
    confusion_matrix = Counter(
        (row.toxic, row.predicted) for row in held_out if row.quality
    )
    assert confusion_matrix[1, 1] >= 19 * max(
        confusion_matrix[1, 0], confusion_matrix[0, 1], 1
    )


def test_license_summary(spark, odd_corpus):
    first, second, *_ = rows(queries.license_scan(spark, odd_corpus))
    assert first == (
        0,
        14,
        3,
        0,
        8,
        "cc-by-nc,mit",
        "all-rights-reserved,cc-by-nc,mit",
        1.0,
    )
    assert second == (1, 60, 0, None, None, "", "", 0.0)


def test_token_digests(spark, odd_corpus):
    def digest(text):
        return hashlib.sha256(text.encode()).hexdigest()

    ranks = bpe.read_ranks()
    actual = [row[1:] for row in rows(queries.bpe_round_trip(spark, odd_corpus))]
    assert (0, digest(""), digest("")) in actual
    assert (
        3,
        digest(",".join(str(ranks[bytes([byte])]) for byte in b"a\x00b")),
        digest("a\x00b"),
    ) in actual


@pytest.mark.parametrize("query", [queries.source_mix, queries.line_dedup])
def test_returns_one_row_per_document(spark, sample_dir, query):
    assert rows(query(spark, sample_dir), "doc_id") == rows(
        queries.read(spark, sample_dir, "documents"), "doc_id"
    )


def test_returns_twenty_neighbours_for_every_twentieth_embedding(spark, sample_dir):
    query_ids = rows(
        queries.read(spark, sample_dir, "embeddings").filter("vec_id % 20 = 0"),
        "vec_id",
    )
    assert Counter(
        rows(queries.embedding_neighbours(spark, sample_dir), "query_id")
    ) == dict.fromkeys(query_ids, 20)
