import random

import pytest

from landfall.llm.substring_dedup import dedup_substrings
from tests.helpers import rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    apply_random_edits,
    generate_text,
    create_df_with_ids,
)


def brute_force_substring_dedup(texts, width):
    seen, results = set(), []
    for text in texts:
        words = (text or "").encode().split()
        windows = [
            tuple(words[start : start + width])
            for start in range(len(words) - width + 1)
        ]
        removed = {
            start + offset
            for start, window in enumerate(windows)
            if window in seen
            for offset in range(width)
        }
        seen.update(windows)
        results.append(
            (
                [word for pos, word in enumerate(words) if pos not in removed],
                len(words),
                sorted(removed),
            )
        )
    return results


def outcome(spark, texts, width):
    results = (
        dedup_substrings(documents(spark, texts), width).orderBy("doc_id").collect()
    )
    assert all(
        prev.stop < curr.start
        for row in results
        for prev, curr in zip(row.removed, row.removed[1:])
    )
    return [
        (
            row.text.encode().split(),
            row.n_words,
            [pos for span in row.removed for pos in range(*span)],
        )
        for row in results
    ]


def test_matches_brute_force_with_50_word_windows(spark):
    rng = random.Random(1)
    passage = generate_text(rng, 50)
    short_passage = generate_text(rng, 49)
    long_text = generate_text(rng, 200_000)
    texts = [
        *EDGE_CASE_TEXTS,
        f"{passage} own {passage}",
        long_text,
        "la " * 500,
        "la " * 49,
        "la " * 700,
    ]
    texts += [
        f"{n} {passage} x{n} {short_passage} y{n}\n{passage.replace(' ', '\t ')}"
        for n in range(60)
    ]
    texts += [apply_random_edits(rng, long_text[-9000:], 12), passage.upper()]
    assert outcome(spark, texts, 50) == brute_force_substring_dedup(texts, 50)


@pytest.mark.parametrize("width", [1, 6])
def test_matches_brute_force_on_repetitive_text(spark, width):
    rng = random.Random(width)
    texts = [" ".join(rng.choices("abc", k=rng.randrange(40))) for _ in range(80)]
    assert outcome(spark, texts, width) == brute_force_substring_dedup(texts, width)


def test_handles_duplicate_and_null_ids_and_preserves_whitespace(spark):
    docs = create_df_with_ids(
        spark,
        [(2, "x\na b\ty"), (2, "x\na b\ty"), (-7, "a b"), (-7, "a b"), (None, "a b")],
    )
    assert rows(dedup_substrings(docs, 2), "doc_id", "text") == [
        (None, "a b"),
        (-7, "a b"),
        (2, "x\n\ty"),
    ]


@pytest.mark.parametrize("texts", [[], [None, ""]])
def test_handles_empty_input(spark, texts):
    assert outcome(spark, texts, 50) == brute_force_substring_dedup(texts, 50)
