"""Scan documents for licence notices and SPDX identifier tags in a single pass with an Aho-Corasick automaton."""

from __future__ import annotations

import re
from collections.abc import Iterator, Mapping

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema

from landfall.llm.corpus import select_text_bytes, split_batches
from landfall.llm.execution import map_batches
from landfall.llm.license_expressions import (
    UNKNOWN_RESTRICTION,
    LicenseTerms,
    evaluate,
    restriction_of,
)
from landfall.storage import as_schema

# Common licence notice phrases, mapped to their labels.
NOTICES = {
    "under the mit license": "mit",
    "permission is hereby granted free of charge": "mit",
    "apache license version 2": "apache-2",
    "redistribution and use in source and binary forms": "bsd",
    "mozilla public license": "mpl",
    "eclipse public license": "epl",
    "gnu general public license": "gpl",
    "gnu general public license version 2": "gpl-2",
    "gnu general public license version 3": "gpl-3",
    "gnu lesser general public license": "lgpl",
    "gnu affero general public license": "agpl",
    "gnu free documentation license": "gfdl",
    "cc by 4": "cc-by-4",
    "cc by sa": "cc-by-sa",
    "cc by nc": "cc-by-nc",
    "cc by nd": "cc-by-nd",
    "creative commons attribution": "cc-by",
    "creative commons attribution sharealike": "cc-by-sa",
    "creative commons attribution noncommercial": "cc-by-nc",
    "cc0 1": "cc0-1",
    "released into the public domain": "public-domain",
    "dedicated to the public domain": "public-domain",
    "all rights reserved": "all-rights-reserved",
}
TAGS = ("spdx license identifier", "spdx licence identifier")

_WORD = re.compile(rb"[0-9a-z\x80-\xff]+")
_NORMALIZATION_TABLE = bytes(
    bytes([byte]).lower()[0] if _WORD.match(bytes([byte]).lower()) else ord(" ")
    for byte in range(256)
)
_TAG_SEPARATOR = re.compile(r"""["']?[ \t]*[:=]?[ \t]*["']?""")
_UNPARSEABLE_TERMS = LicenseTerms(
    "", frozenset(["unreadable-tag"]), UNKNOWN_RESTRICTION
)
_RESULT_SCHEMA = """
    doc_id long, n_words long, notices array<struct<word: long, phrase: string, label: string>>,
    tags array<struct<word: long, expression: string>>, labels array<string>, score double"""


def scan_licenses(docs: DataFrame, notices: Mapping[str, str] = NOTICES) -> DataFrame:
    """Detect licence notices and SPDX tags in each document's full text, in one pass and without a shuffle.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. A phrase matches wherever
    its words appear consecutively. Returns one row per input row with `doc_id`, `n_words`, all matched `notices`,
    the SPDX `tags` with their expressions (null if malformed), the sorted distinct `labels` of both, and a `score`
    from 0 to 1 for the strictest restriction among them. Match positions are zero-based word indices.

    Null or empty text has no words, and text with no matches scores 0. Every row is scanned regardless of its id.
    Other columns are ignored, and empty input returns an empty result.
    """
    schema = to_arrow_schema(as_schema(_RESULT_SCHEMA))
    phrase_labels = {**notices, **dict.fromkeys(TAGS)}

    def scan_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = ahocorasick.Automaton()
        for phrase, label in phrase_labels.items():
            normalized, n_words = _normalize_words(phrase.encode())
            automaton.add_word(normalized, (phrase, label, n_words))
        automaton.make_automaton()
        for batch in split_batches(batches):
            results = [
                {"doc_id": row["doc_id"], **_scan(row["text"], automaton)}
                for row in batch.to_pylist()
            ]
            yield pa.RecordBatch.from_pylist(results, schema)

    return map_batches(select_text_bytes(docs), scan_partition, _RESULT_SCHEMA)


def _normalize_words(text: bytes) -> tuple[str, int]:
    """Return the lowercased words, joined and padded with spaces (one character per byte), and the word count."""
    words = text.translate(_NORMALIZATION_TABLE).split()
    return f" {b' '.join(words).decode('latin-1')} ", len(words)


def _scan(text: bytes, automaton: ahocorasick.Automaton) -> dict:
    normalized, n_words = _normalize_words(text)
    notices, tag_spans = [], []
    word_offset = char_offset = 0
    for end, (phrase, label, n_phrase_words) in automaton.iter(normalized):
        word_offset += normalized.count(" ", char_offset, end)
        char_offset = end
        if label is None:
            tag_spans.append(range(word_offset - n_phrase_words, word_offset))
        else:
            notices.append(
                {"word": word_offset - n_phrase_words, "phrase": phrase, "label": label}
            )

    tags = _parse_spdx_tags(text, tag_spans) if tag_spans else {}
    notice_labels = {notice["label"] for notice in notices}
    return {
        "n_words": n_words,
        "notices": notices,
        "tags": [
            {"word": word_index, "expression": terms.expression or None}
            for word_index, terms in tags.items()
        ],
        "labels": sorted(
            notice_labels.union(*(terms.labels for terms in tags.values()))
        ),
        "score": max(
            [
                0.0,
                *map(restriction_of, notice_labels),
                *(terms.restriction for terms in tags.values()),
            ]
        ),
    }


def _parse_spdx_tags(text: bytes, tag_spans: list[range]) -> dict[int, LicenseTerms]:
    """Map each tag's first word index to its licence terms, parsed from the raw text to preserve punctuation."""
    lowercased = text.lower()
    word_ends = [match.end() for match in _WORD.finditer(lowercased)]
    decoded = lowercased.decode("latin-1")
    starts = {
        span[0]: _TAG_SEPARATOR.match(decoded, word_ends[span[-1]]).end()
        for span in tag_spans
    }
    return {
        word_index: evaluate(decoded, start) or _UNPARSEABLE_TERMS
        for word_index, start in starts.items()
    }
