import random
import re

import pytest

from landfall.llm.license_expressions import evaluate
from landfall.llm.licenses import NOTICES, scan_licenses
from tests.helpers import rows
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, create_df_with_ids


@pytest.mark.parametrize(
    ("text", "expression", "restriction"),
    [
        ("mit. and more prose", "mit", 0.1),
        (
            "mit or gpl-3.0-only and apache-2.0",
            "(mit OR (gpl-3.0-only AND apache-2.0))",
            0.1,
        ),
        (
            "(mit or gpl-3.0+) and apache-2.0 */",
            "((mit OR gpl-3.0+) AND apache-2.0)",
            0.2,
        ),
        (
            "mit and gpl-2.0 with classpath-exception-2.0",
            "(mit AND (gpl-2.0 WITH classpath-exception-2.0))",
            0.45,
        ),
        ("licenseref-own)\nor mit", "licenseref-own", 0.8),
        ("(" * 5000 + "cc-by-nc-sa-4.0" + ")" * 5000, "cc-by-nc-sa-4.0", 0.9),
    ],
    ids=lambda value: str(value)[:30],
)
def test_expressions(text, expression, restriction):
    terms = evaluate(text)
    assert (terms.expression, terms.restriction) == (
        expression,
        pytest.approx(restriction),
    )


@pytest.mark.parametrize(
    "text",
    ["", "or mit", "mit and", "(mit", "()", "(mit or isc) with x", "mit with (x or y)"],
)
def test_malformed_expressions(text):
    assert evaluate(text) is None


def test_notices_match_on_consecutive_words(spark):
    rng = random.Random(1)
    fragments = [
        "Under the",
        "MIT",
        "license",
        "CC",
        "by",
        "NC",
        "cc-by",
        "Apache License, Version",
        "2.0",
        "20",
        "ncé",
    ]
    texts = [
        "".join(rng.choice(fragments) + rng.choice(" \n_-\x00 ") for _ in range(length))
        for length in [*range(0, 900, 10), 100_000]
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *texts,
        "cc by nc cc by nc",
        "thunder the MIT license",
        "under the MİT license",
    ]
    result_rows = scan_licenses(documents(spark, texts)).orderBy("doc_id").collect()
    assert sum(len(row.notices) for row in result_rows) > 100
    for text, row in zip(texts, result_rows, strict=True):
        words = re.findall(
            r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower().decode()
        )
        expected_matches = [
            (position, phrase, label)
            for phrase, label in NOTICES.items()
            for phrase_words in [phrase.split()]
            for position, word in enumerate(words)
            if word == phrase_words[0]
            and words[position : position + len(phrase_words)] == phrase_words
        ]
        assert (row.n_words, sorted(map(tuple, row.notices))) == (
            len(words),
            sorted(expected_matches),
        )
        assert row.labels == sorted({label for *_, label in expected_matches})


def test_spdx_tags_with_duplicate_and_null_ids(spark):
    tagged_text = (
        "é\n// SPDX-License-Identifier: (MIT OR GPL-2.0-or-later) AND Apache-2.0\ncode"
    )
    docs = create_df_with_ids(
        spark,
        [
            (1, tagged_text),
            (1, tagged_text),
            (None, "SPDX-License-Identifier:"),
            (2, "All rights reserved."),
        ],
    )
    expected_tags = [
        {"word": 1, "expression": "((mit OR gpl-2.0-or-later) AND apache-2.0)"}
    ]
    assert rows(scan_licenses(docs), "doc_id", "tags", "labels", "score") == [
        (None, [{"word": 0, "expression": None}], ["unreadable-tag"], 0.8),
        *[(1, expected_tags, ["apache-2", "gpl-2", "mit"], 0.2)] * 2,
        (2, [], ["all-rights-reserved"], 1.0),
    ]


def test_empty_table(spark):
    assert rows(scan_licenses(documents(spark, []))) == []
