import hashlib
import random
import re

import pytest

from landfall.llm.exact_dedup import dedup_exact
from tests.helpers import rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    create_df_with_ids,
)


@pytest.mark.parametrize("fingerprint_bits", [64, 2])
def test_groups_by_normalized_text_despite_fingerprint_collisions(
    spark, fingerprint_bits
):
    rng = random.Random(1)
    long_text = generate_text(rng, 200_000)
    texts = [
        *EDGE_CASE_TEXTS,
        "a b",
        "a \r\n\tb",
        " a b",
        "a b",
        long_text,
        long_text + "!",
        long_text,
    ]
    texts += ["mass copy"] * 300 + [generate_text(rng, 1) for _ in range(300)]
    normalized = [re.sub(r"[\x20\x09-\x0D]+", " ", text or "") for text in texts]
    expected = [
        (
            doc_id,
            normalized.index(text),
            normalized.count(text),
            normalized.index(text) == doc_id,
            digest,
        )
        for doc_id, text in enumerate(normalized)
        for digest in [hashlib.sha256(text.encode()).hexdigest()]
    ]
    assert (
        rows(dedup_exact(documents(spark, texts), fingerprint_bits, shard_documents=20))
        == expected
    )


def test_duplicate_and_null_ids(spark):
    docs = create_df_with_ids(
        spark, [(5, "x"), (5, "x"), (-1, "x"), (-1, "a"), (None, "x")]
    )
    assert rows(dedup_exact(docs).drop("text_sha256")) == [
        (None, None, 1, True),
        (-1, -1, 2, True),
        (5, -1, 2, False),
    ]


def test_empty_table(spark):
    assert rows(dedup_exact(documents(spark, []))) == []
