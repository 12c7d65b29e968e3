import random

import pytest

from landfall.llm.corpus import WHITESPACE
from landfall.llm.line_dedup import dedup_lines, drop_repeated_lines
from tests.helpers import rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    apply_random_edits,
    brute_force_components,
    generate_text,
    create_df_with_ids,
)


def brute_force_line_dedup(texts):
    lines = {
        doc_id: [] if text is None else text.split("\n")
        for doc_id, text in texts.items()
    }
    trimmed = {
        (doc_id, n): line.strip(WHITESPACE)
        for doc_id in lines
        for n, line in enumerate(lines[doc_id])
    }
    shingle_sets = {
        line_key: {
            line[start : start + 8] for start in range(max(len(line) - 7, 1)) if line
        }
        for line_key, line in trimmed.items()
    }
    component_ids = brute_force_components(shingle_sets)
    for doc_id in sorted(lines):
        removed = [
            n
            for n in range(len(lines[doc_id]))
            if component_ids[doc_id, n] != (doc_id, n)
        ]
        text = "\n".join(
            line for n, line in enumerate(lines[doc_id]) if n not in removed
        )
        yield doc_id, None if texts[doc_id] is None else text, len(
            lines[doc_id]
        ), removed


@pytest.fixture(params=[True, False], ids=["native", "arrow"])
def native(request):
    return request.param


@pytest.mark.parametrize("max_bucket", [32, 1])
def test_keeps_first_line_of_each_component(spark, max_bucket, native):
    rng = random.Random(max_bucket)
    footer = generate_text(rng, 40)
    long_line = generate_text(rng, 3000)
    lines = [apply_random_edits(rng, footer, rng.randint(0, 5)) for _ in range(120)]
    lines += [
        "Menu",
        " Menu\r",
        "menu",
        "",
        " ",
        "😀" * 9,
        "😀" * 30,
        long_line,
        apply_random_edits(rng, long_line, 20),
    ] * 2
    lines += [generate_text(rng, rng.randint(1, 30)) for _ in range(60)] + [
        generate_text(rng, 50)
    ]
    for _ in range(20):
        lines.append(apply_random_edits(rng, lines[-1], 1))
    rng.shuffle(lines)
    texts = dict(
        enumerate(
            [*EDGE_CASE_TEXTS, *("\n".join(lines[n::50]) for n in range(50))], start=-30
        )
    )

    result_df = dedup_lines(
        documents(spark, texts), max_bucket=max_bucket, native=native
    )
    assert rows(result_df, "doc_id", "text", "n_lines", "removed_lines") == list(
        brute_force_line_dedup(texts)
    )


def test_high_line_count_and_very_long_line(spark, native):
    long_line = generate_text(random.Random(1), 150_000)
    result_df = dedup_lines(
        documents(spark, ["again\n" * 100_000, long_line]), native=native
    )
    assert rows(result_df, "doc_id", "text", "n_lines") == [
        (0, "again\n", 100_001),
        (1, long_line, 1),
    ]


def test_drop_repeated_lines_with_duplicate_and_null_ids(spark):
    docs = create_df_with_ids(
        spark,
        [
            (1, "x\nx"),
            (1, "x\nx"),
            (2, "x\n "),
            (3, "y\nx"),
            (4, " "),
            (5, None),
            (None, "x"),
        ],
    )
    deduped_df = drop_repeated_lines(docs.withColumn("n_lines", docs["row"]))
    assert deduped_df.columns == [*docs.columns, "n_lines"]
    expected = [(None, "x"), (1, "x"), (3, "y"), (4, " "), (5, None)]
    assert rows(deduped_df, "doc_id", "text", "n_lines") == [
        (*row, "extra") for row in expected
    ]


def test_lsh_banding_has_high_recall_near_threshold(spark, native):
    rng = random.Random(1)
    originals = [
        "".join(rng.choices("abcdefghijklmnop", k=length))
        for length in (27, 57, 157, 807) * 250
    ]
    truncated = [line[: 7 + (len(line) - 7) * 4 // 5] for line in originals]
    result_df = dedup_lines(
        documents(spark, ["\n".join(originals), "\n".join(truncated)]), native=native
    )
    (_, removed_originals), (_, removed_truncated) = rows(
        result_df, "doc_id", "removed_lines"
    )
    assert removed_originals == [] and len(removed_truncated) >= 970


@pytest.mark.parametrize("texts", [[], [None, " "]])
def test_empty_or_blank_input_is_unchanged(spark, texts, native):
    assert rows(
        dedup_lines(documents(spark, texts), native=native), "doc_id", "text"
    ) == list(enumerate(texts))


@pytest.mark.parametrize("n_bands", [10, 20])
def test_oversized_buckets_and_whitespace_padding(spark, n_bands):
    rng = random.Random(n_bands)
    footer = generate_text(rng, 40)
    lines = [apply_random_edits(rng, footer, rng.randint(1, 6)) for _ in range(800)]
    lines += [
        padded
        for pad_char in WHITESPACE + "\x01\xa0"
        for padded in (f"{pad_char}Menu", f"Menu{pad_char}")
    ]
    texts = {n: "\n".join(lines[n::40]) for n in range(40)}

    result_df = dedup_lines(documents(spark, texts), n_bands=n_bands, max_bucket=2)
    assert rows(result_df, "doc_id", "text", "n_lines", "removed_lines") == list(
        brute_force_line_dedup(texts)
    )
