"""Tests for the operators' query plans and the amount of work they perform, rather than their output."""

import random
import re

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from landfall.llm import queries, similar_sets
from landfall.llm.line_dedup import dedup_lines
from landfall.llm.line_signatures import NativeLineHasher
from landfall.llm.near_dedup import group_near_duplicates
from landfall.llm.queries import build_default_mix
from landfall.llm.similar_sets import Jaccard, group_similar
from landfall.operators.joins import lookup_join
from landfall.session import using_settings
from landfall.storage import create_empty_df, create_small_df, stage
from tests.helpers import rows
from tests.llm.corpora import (
    documents,
    apply_random_edits,
    generate_text,
    create_df_with_ids,
)


@pytest.mark.parametrize(
    "operator",
    [dedup_lines, lambda docs: build_default_mix(docs).documents()],
    ids=["lines", "mix"],
)
def test_native_operator_plans_have_no_python_udfs_or_cross_joins(
    spark, monkeypatch, operator
):
    plans = []
    original_write = DataFrameWriter.parquet

    def spy_write(writer, path):
        plans.append(writer._df._jdf.queryExecution().executedPlan().toString())
        original_write(writer, path)

    docs = stage(
        create_df_with_ids(
            spark, [(1, "one line", "web")], "doc_id long, text string, source string"
        )
    )
    monkeypatch.setattr(DataFrameWriter, "parquet", spy_write)
    stage(operator(docs))
    assert len(plans) > 3 and not re.search(
        "Python|Pandas|Arrow|RDD|Cartesian|NestedLoop", "".join(plans)
    )


def test_large_near_duplicate_cluster_needs_few_comparisons_per_document(
    spark, monkeypatch
):
    rng = random.Random(1)
    pair_counts = []
    original_links = Jaccard.links

    def spy_links(similarity, pairs, contents):
        pair_counts.append(pairs.count())
        return original_links(similarity, pairs, contents)

    base_text = generate_text(rng, 300)
    near_duplicates = [apply_random_edits(rng, base_text, 4) for _ in range(2000)]
    dissimilar = [f"{base_text} {generate_text(rng, 110)}" for _ in range(1000)]
    monkeypatch.setattr(Jaccard, "links", spy_links)
    result_df = group_near_duplicates(
        documents(spark, near_duplicates + dissimilar), shingle_words=2
    )
    assert result_df.where("kept").count() == 1 + len(dissimilar)
    assert sum(pair_counts) < 5 * len(near_duplicates + dissimilar)


def test_line_dedup_query_plans_have_no_python_udfs(spark, monkeypatch, tmp_path):
    plans = []
    original_write = DataFrameWriter.parquet

    def spy_write(writer, path):
        plans.append(writer._df._jdf.queryExecution().executedPlan().toString())
        original_write(writer, path)

    documents(spark, ["one line", "one line"]).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    monkeypatch.setattr(DataFrameWriter, "parquet", spy_write)
    assert (
        stage(queries.line_dedup(spark, str(tmp_path)))
        .where("n_removed = doc_id")
        .count()
        == 2
    )
    assert len(plans) > 3 and not re.search("Python|Pandas|Arrow", "".join(plans))


def test_dissimilar_lines_skip_exact_jaccard_comparison(spark, monkeypatch):
    rng = random.Random(1)
    pair_counts = []
    original_links = Jaccard.links

    def spy_links(similarity, pairs, contents):
        pair_counts.append(pairs.count())
        return original_links(similarity, pairs, contents)

    prefixes = [generate_text(rng, 60) for _ in range(100)]
    dissimilar = [f"{prefix} {generate_text(rng, 25)}" for prefix in prefixes * 2]
    near_duplicates = [f"{line}!" for line in dissimilar[:10]]
    monkeypatch.setattr(Jaccard, "links", spy_links)
    assert dedup_lines(documents(spark, dissimilar + near_duplicates)).where(
        "text = ''"
    ).count() == len(near_duplicates)
    assert sum(pair_counts) == len(near_duplicates)


def test_lines_sharing_only_a_passage_skip_shingle_lookup(spark, monkeypatch):
    rng, node_counts = random.Random(1), []

    def spy_lookup_join(df, lookup, on, how="inner"):
        joined_df = lookup_join(df, lookup, on, how)
        if on == "shingle":
            node_counts.append(joined_df.select("node").distinct().count())
        return joined_df

    passage = generate_text(rng, 100)
    dissimilar = [
        f"{passage} {''.join(rng.choices('abcdefghijklmnop', k=400))}"
        for _ in range(300)
    ]
    near_duplicates = [f"{line}!" for line in dissimilar[:10]]
    monkeypatch.setattr(similar_sets, "lookup_join", spy_lookup_join)
    assert dedup_lines(
        documents(spark, dissimilar + near_duplicates), max_bucket=1
    ).where("text = ''").count() == len(near_duplicates)
    assert sum(node_counts) <= 2 * len(near_duplicates)


def test_candidate_pairs_sharing_most_buckets_are_compared_first(spark, monkeypatch):
    pair_counts, original_links = [], Jaccard.links

    def spy_links(similarity, pairs, contents):
        pair_counts.append(pairs.count())
        return original_links(similarity, pairs, contents)

    texts = ["unlike the others", *(f"a b c d e f g h i j {n}" for n in range(30))]
    pairs = [(a, b, 5 if a else 1) for b in range(len(texts)) for a in range(b)]
    monkeypatch.setattr(Jaccard, "links", spy_links)
    components_df = group_similar(
        create_small_df(spark, pairs, "a long, b long, n_buckets long"),
        create_empty_df(spark, "node long, bucket long, length long"),
        create_small_df(spark, list(enumerate(texts)), "node long, content string"),
        Jaccard(lambda text: F.split(text, " "), 0.8),
    )
    assert rows(components_df, "node", "root") == [
        (node, 1) for node in range(2, len(texts))
    ]
    assert sum(pair_counts) <= 3 * len(texts)


def test_jaccard_ignores_duplicate_shingles(spark):
    texts = ["a b c d e", "a b c d", "a b c d a b c d a", "a b c a b c"]
    pairs = create_small_df(spark, [(0, 1), (0, 2), (0, 3)], "a long, b long")
    contents = create_small_df(
        spark, list(enumerate(texts)), "node long, content string"
    )
    assert rows(
        Jaccard(lambda text: F.split(text, " "), 0.8).links(pairs, contents)
    ) == [(0, 1), (0, 2)]


def test_line_signature_codegen_stays_below_jit_method_size_limit(spark, capsys):
    docs = stage(documents(spark, ["one line"]).select("doc_id", "text"))
    with using_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        NativeLineHasher(width=8, n_bands=10, band_width=4, seed=0).sign(docs).explain(
            "codegen"
        )
    assert (
        max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)))
        < 8000
    )
