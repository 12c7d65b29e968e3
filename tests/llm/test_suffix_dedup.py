import random
import re

import pytest

from landfall.llm.suffix_dedup import dedup_suffixes
from tests.helpers import rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    apply_random_edits,
    generate_text,
    create_df_with_ids,
)


def brute_force_suffix_dedup(texts, length):
    seen, results = set(), []
    for text in texts:
        data = (text or "").encode()
        removal_mask = bytearray(len(data))
        for start in range(len(data) - length + 1):
            if data[start : start + length] in seen:
                removal_mask[start : start + length] = b"\x01" * length
            seen.add(data[start : start + length])
        retained_bytes = bytes(
            byte for byte, is_removed in zip(data, removal_mask) if not is_removed
        )
        results.append(
            (
                retained_bytes,
                len(data),
                [match.span() for match in re.finditer(b"\x01+", removal_mask)],
            )
        )
    return results


def outcome(spark, texts, length, **options):
    results = (
        dedup_suffixes(documents(spark, texts), length, **options)
        .orderBy("doc_id")
        .collect()
    )
    return [
        (bytes(row.kept), row.n_bytes, [tuple(span) for span in row.removed])
        for row in results
    ]


@pytest.mark.parametrize("max_anchor_segments", [512, 2])
def test_matches_brute_force_with_100_byte_windows(spark, max_anchor_segments):
    rng = random.Random(1)
    passage = generate_text(rng, 60)
    long_text = generate_text(rng, 80_000)
    digits = "".join(rng.choices("0123456789", k=300))
    texts = [
        *EDGE_CASE_TEXTS,
        f"{passage}|{passage}",
        long_text,
        long_text[200_000:520_000],
        "z" * 101,
        "y" * 100,
    ]
    texts += [
        "ab" * 3000,
        "é" * 80 + "è",
        "é" * 80 + "ê",
        digits,
        f"<{digits[:99]}>",
        f"<{digits[100:200]}>",
    ]
    texts += [
        digits[:50],
        digits[50:100],
        *(apply_random_edits(rng, passage, 2) for _ in range(40)),
        *[passage] * 40,
    ]
    assert outcome(
        spark, texts, 100, max_anchor_segments=max_anchor_segments
    ) == brute_force_suffix_dedup(texts, 100)


@pytest.mark.parametrize("length", [8, 13])
def test_matches_brute_force_on_repetitive_text(spark, length):
    rng = random.Random(length)
    texts = ["".join(rng.choices("a\x00", k=rng.randrange(120))) for _ in range(80)]
    assert outcome(
        spark, texts, length, max_anchor_segments=6
    ) == brute_force_suffix_dedup(texts, length)


def test_handles_duplicate_and_null_ids(spark):
    text = "0123456789"
    docs = create_df_with_ids(
        spark, [(2, f"<{text}>"), (2, ""), (-7, text), (-7, text), (None, text)]
    )
    assert rows(dedup_suffixes(docs, 10), "doc_id", "kept") == [
        (None, text.encode()),
        (-7, text.encode()),
        (2, b"<>"),
    ]


@pytest.mark.parametrize("texts", [[], [None, ""]])
def test_handles_empty_input(spark, texts):
    assert outcome(spark, texts, 100) == brute_force_suffix_dedup(texts, 100)
