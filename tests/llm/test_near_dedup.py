import random

import pytest

from landfall.llm.near_dedup import (
    drop_near_duplicates,
    group_near_duplicates,
    match_threshold,
)
from tests.helpers import rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    apply_random_edits,
    brute_force_components,
    generate_text,
    create_df_with_ids,
)


def shingles(text, width):
    words = tuple((text or "").encode().lower().split())
    return (
        {
            words[start : start + width]
            for start in range(max(len(words) - width + 1, 1))
        }
        if words
        else set()
    )


@pytest.mark.parametrize(("width", "max_list"), [(2, 32), (2, 1), (5, 4)])
def test_components_match_brute_force(spark, width, max_list):
    rng = random.Random(max_list)
    excluded_original = generate_text(rng, 90)
    included_original = generate_text(rng, 60)
    long_text = generate_text(rng, 9000)
    texts = [
        *EDGE_CASE_TEXTS,
        "É two",
        "é TWO",
        "é two",
        long_text,
        apply_random_edits(rng, long_text, 99),
        included_original,
    ]
    texts += [
        apply_random_edits(rng, excluded_original, rng.randint(1, 9)) for _ in range(90)
    ]
    texts += [
        apply_random_edits(rng, included_original, rng.randint(0, 7)) for _ in range(90)
    ]
    texts.append(generate_text(rng, 70))
    for _ in range(40):
        texts.append(apply_random_edits(rng, texts[-1], 10 // width))
    rng.shuffle(texts)

    shingle_sets = {doc_id: shingles(text, width) for doc_id, text in enumerate(texts)}
    expected = [
        (doc_id, len(shingle_sets[doc_id]), component_id, component_id == doc_id)
        for doc_id, component_id in brute_force_components(shingle_sets).items()
    ]
    assert (
        rows(group_near_duplicates(documents(spark, texts), width, max_list=max_list))
        == expected
    )


def test_similarity_threshold_is_inclusive(spark):
    result_df = group_near_duplicates(
        documents(spark, ["a b c d", "a b c d e", "p q r", "p q r s"]), shingle_words=1
    )
    assert rows(result_df, "doc_id", "component_id") == [(0, 0), (1, 0), (2, 2), (3, 3)]


def test_match_threshold():
    assert match_threshold(2, 0.5, miss_rate=0.3) == 1
    assert match_threshold(128, 1.0, miss_rate=1e-5) == 128
    assert 78 <= match_threshold(128, 0.8, miss_rate=1e-5) <= 84


def test_drop_near_duplicates_with_duplicate_and_null_ids(spark):
    docs = create_df_with_ids(
        spark, [(5, "x"), (-1, "X"), (-1, "X"), (None, "x"), (6, None), (7, None)]
    )
    deduped_df = drop_near_duplicates(docs)
    assert deduped_df.columns == docs.columns
    assert rows(deduped_df, "doc_id", "text") == [
        (None, "x"),
        (-1, "X"),
        (6, None),
        (7, None),
    ]


def test_empty_table(spark):
    assert rows(group_near_duplicates(documents(spark, []))) == []
