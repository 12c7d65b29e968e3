import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from landfall.llm.arrays import rolling_hashes, window_minima
from landfall.llm.corpus import TextBlock, split_batches, dedup_by_doc_id
from landfall.llm.execution import PACKET_SCHEMA, PackedShuffle, map_batches
from landfall.llm.quotient_filter import QuotientFilter
from landfall.llm.suffix_sort import COVER, PERIOD, SuffixSorter
from landfall.llm.union_find import create_empty_forest, union_sets
from landfall.storage import create_small_df
from tests.helpers import rows
from tests.llm.corpora import create_df_with_ids

short_texts = st.lists(
    st.text(" \t\nabA\x00é", max_size=60).map(str.encode), min_size=1, max_size=6
)


def make_text_block(texts):
    return TextBlock.of(pa.record_batch({"text": pa.array(texts, pa.binary())}))


@given(st.lists(st.integers(0, 2), max_size=40), st.integers(1, 9))
def test_sliding_windows(values, width):
    array = np.array(values, np.uint64)
    windows = [
        tuple(values[start : start + width]) for start in range(len(values) - width + 1)
    ]
    hashes = rolling_hashes(array, width).tolist()
    assert len(hashes) == len(windows) and len(set(hashes)) == len(set(windows)) == len(
        set(zip(hashes, windows))
    )
    assert window_minima(array, width).tolist() == [min(window) for window in windows]


@given(short_texts)
@settings(deadline=None)
def test_words_respect_row_boundaries_and_hash_by_content(texts):
    texts += [
        b"x" * 40 + b"a " + b"x" * 40 + b"b " + b"x" * 40 + b"a",
        b"\x00 \x00\x00",
    ]
    words = make_text_block(texts).words(fold_case=True)
    tokens = [
        words.data[start:stop].tobytes()
        for start, stop in zip(words.starts, words.stops)
    ]
    assert [
        tokens[start:stop] for start, stop in zip(words.offsets, words.offsets[1:])
    ] == [text.lower().split() for text in texts]
    assert (
        len(set(words.hashes()))
        == len(set(tokens))
        == len(set(zip(tokens, words.hashes())))
    )


def test_batches_are_split_by_byte_size():
    batch = pa.record_batch({"text": [b"aa", b"bb", b"c" * 9, b"", b"d"]})
    assert [
        len(chunk) for chunk in split_batches([batch, batch.slice(0, 0)], max_bytes=4)
    ] == [2, 1, 2]


@given(
    st.lists(
        st.lists(st.sampled_from([0, 1, 2**63, 2**64 - 1]) | st.integers(0, 2**64 - 1)),
        min_size=1,
    )
)
def test_quotient_filters_merge_without_loss(partitions):
    merged = QuotientFilter.merge(
        QuotientFilter.of(np.array(values, np.uint64)) for values in partitions
    )
    fingerprints, counts = merged.entries()
    assert list(zip(fingerprints.tolist(), counts.tolist())) == sorted(
        Counter(sum(partitions, [])).items()
    )


def test_difference_cover_generates_all_residues():
    assert {(a - b) % PERIOD for a in COVER for b in COVER} == set(range(PERIOD))


@given(
    st.lists(
        st.tuples(
            st.sampled_from([b"a", b"ab", b"\x00", b"\xffab\x00"]), st.integers(1, 150)
        ),
        max_size=6,
    )
)
@settings(deadline=None)
def test_concatenated_buckets_equal_suffix_array(runs):
    text = b"".join(pattern * n_repeats for pattern, n_repeats in runs) * 2
    buckets = SuffixSorter(np.frombuffer(text, np.uint8)).buckets(
        np.arange(len(text)), bucket_size=50
    )
    assert np.concatenate(list(buckets)).tolist() == sorted(
        range(len(text)), key=lambda start: text[start:]
    )


@pytest.mark.parametrize(("fan_out", "spacing"), [(3, 1), (4096, 1), (4096, 1 << 16)])
def test_packed_shuffle_groups_records_by_shard_for_any_fan_out(
    spark, fan_out, spacing
):
    record_dtype = np.dtype([("value", "i8"), ("shard", "u4")])
    shuffle = PackedShuffle(record_dtype, n_shards=20 * spacing, fan_out=fan_out)

    def pack(batches):
        for batch in batches:
            yield shuffle.pack(
                np.array(
                    [(n, n % 20 * spacing) for n in batch["id"].to_pylist()],
                    record_dtype,
                )
            )

    result_df = shuffle.reduce(
        map_batches(spark.range(1000), pack, PACKET_SCHEMA),
        lambda records: pa.table({"values": [sorted(records["value"])]}),
        "values array<long>",
    )
    assert rows(result_df) == [(list(range(shard, 1000, 20)),) for shard in range(20)]


def test_union_find_merges_long_chains_incrementally(spark):
    nodes = random.Random(1).sample(range(-50, 150), 200)
    edges = [edge for index, edge in enumerate(zip(nodes, nodes[1:])) if index != 119]
    forest = create_empty_forest(spark)
    for edge_batch in (edges[::2], edges[1::2] + [(900, 900)]):
        forest = union_sets(
            forest, create_small_df(spark, edge_batch, "a long, b long")
        )
    components = nodes[:120], nodes[120:]
    assert rows(forest) == sorted(
        (node, min(component))
        for component in components
        for node in component
        if node != min(component)
    )


def test_dedup_by_doc_id_keeps_one_row_per_non_null_id(spark):
    docs = create_df_with_ids(
        spark,
        [(1, "a"), (1, "b"), (1, None), (2, None), (2, None), (None, "x"), (None, "x")],
    )
    deduped_df = dedup_by_doc_id(docs)
    assert deduped_df.columns == docs.columns
    assert rows(deduped_df, "doc_id", "text") == [
        (None, "x"),
        (None, "x"),
        (1, "b"),
        (2, None),
    ]
