import random
from collections import Counter

import pytest

from landfall.llm.mixing import SourceMix, assign_cyclic_weights
from landfall.storage import create_small_df
from tests.helpers import rows
from tests.llm.corpora import EDGE_CASE_TEXTS, create_df_with_ids

SCHEMA = "doc_id long, text string, source string"


def water_fill(sizes, weights):
    targets, uncapped = {}, set(sizes)
    while True:
        remaining_budget = 1.5 * sum(sizes.values()) - sum(targets.values())
        allocations = {
            source: remaining_budget * weights[source] / sum(map(weights.get, uncapped))
            for source in uncapped
        }
        over_cap = {
            source for source in uncapped if allocations[source] > 2 * sizes[source]
        }
        if not over_cap:
            return targets | allocations
        targets |= {source: 2 * sizes[source] for source in over_cap}
        uncapped -= over_cap


@pytest.fixture(scope="module")
def corpus():
    rng = random.Random(1)
    sources = rng.choices(
        ["B", "a", "hot", "é", "￿", "😀", None], [4, 9, 40, 11, 1, 20, 15], k=900
    )
    base_rows = [
        (n, "w " * rng.randrange(60), source) for n, source in enumerate(sources)
    ]
    edge_case_rows = [(1000 + n, text, "a") for n, text in enumerate(EDGE_CASE_TEXTS)]
    return [
        *base_rows,
        *edge_case_rows,
        (2000, None, "wordless"),
        (None, "no id", "hot"),
        base_rows[0],
        (0, "same id", "hot"),
    ]


def test_source_allocations_approximate_water_filling_targets(spark, corpus):
    docs = create_df_with_ids(spark, corpus, SCHEMA)
    sorted_sources = [*sorted({source for *_, source in corpus if source}), None]
    sizes = {
        name: sum(
            len((text or "").encode().split()) for _, text, s in corpus if s == name
        )
        for name in sorted_sources
    }
    targets = water_fill(
        sizes,
        {source: (3, 1, 2)[index % 3] for index, source in enumerate(sorted_sources)},
    )
    assert (
        1
        < sum(targets[source] == 2 * sizes[source] for source in sorted_sources)
        < len(sorted_sources)
    )

    mix = SourceMix(docs, assign_cyclic_weights(docs, (3, 1, 2)))
    allocation = mix.allocation().collect()
    assert len(allocation) == len(corpus)
    for row in allocation:
        assert (row.source_size, row.target) == (
            sizes[row.source],
            pytest.approx(targets[row.source]),
        )
        assert row.taken == row.copies * row["size"] and 0 <= row.copies <= 2
    for source in sorted_sources:
        assert (
            abs(
                sum(row.taken for row in allocation if row.source == source)
                - targets[source]
            )
            <= 30
        )

    assert mix.documents().columns == docs.columns
    expected_counts = Counter(
        (row.doc_id,) for row in allocation for _ in range(row.copies)
    )
    assert Counter(rows(mix.documents(), "doc_id")) == expected_counts


def test_allocation_depends_on_seed_but_not_partitioning(spark, corpus):
    docs = create_df_with_ids(spark, corpus, SCHEMA)
    weights = assign_cyclic_weights(docs, (3, 1, 2))
    baseline = rows(SourceMix(docs, weights).allocation())
    assert rows(SourceMix(docs.repartition(7), weights).allocation()) == baseline
    assert rows(SourceMix(docs, weights, seed=1).allocation()) != baseline


def test_missing_source_weight_and_budget_exceeding_caps(spark):
    docs = create_df_with_ids(
        spark, [(1, "w " * 500_000, "a"), (2, "x y", "unlisted")], SCHEMA
    )
    mix = SourceMix(
        docs,
        create_small_df(
            spark, [("a", 0.5), ("absent", 9.0)], "source string, weight double"
        ),
        budget=9,
    )
    assert rows(mix.allocation(), "doc_id", "target", "taken") == [
        (1, 1e6, 1_000_000),
        (2, 0, 0),
    ]


def test_empty_table(spark):
    docs = create_df_with_ids(spark, [], SCHEMA)
    mix = SourceMix(docs, assign_cyclic_weights(docs, (3, 1, 2)))
    assert rows(mix.allocation()) == rows(mix.documents()) == []
