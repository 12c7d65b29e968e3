import random

import pytest
import regex
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from landfall.llm import bpe
from landfall.llm.bpe import SPLIT_PATTERN, BytePairCodec, decode, encode, read_ranks
from landfall.storage import create_small_df
from tests.helpers import rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    create_df_with_ids,
)


def make_reference_encoder(ranks):
    return tiktoken.Encoding(
        "plain", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    ).encode_ordinary


@pytest.fixture(scope="module")
def ranks():
    return read_ranks()


@pytest.fixture(scope="module")
def both(ranks):
    return BytePairCodec(ranks), make_reference_encoder(ranks)


@given(
    text=st.text() | st.text(" \n\t\x1c\x85  'stlé1²-") | st.text("the", min_size=30)
)
@settings(deadline=None, max_examples=300, derandomize=True)
def test_encoding_matches_tiktoken_and_round_trips(both, text):
    codec, reference_encode = both
    token_ids = codec.encode(text.encode())
    assert (token_ids.tolist(), codec.decode(token_ids)) == (
        reference_encode(text),
        text.encode(),
    )


@given(
    st.lists(st.text("ab", min_size=2, max_size=5), unique=True),
    st.text("ab", min_size=6, max_size=80),
)
@settings(deadline=None)
def test_join_matches_reference_for_any_split_point_and_ranks(tokens, text):
    ranks = {
        token: rank
        for rank, token in enumerate(
            [*(bytes([byte]) for byte in range(256)), *map(str.encode, tokens)]
        )
    }
    codec, data = BytePairCodec(ranks), text.encode()
    joined = {
        codec.join(codec.encode_bytes(data[:split]), codec.encode_bytes(data[split:]))
        for split in range(1, len(data))
    }
    assert joined == {tuple(make_reference_encoder(ranks)(text))}


def test_invalid_utf8_round_trips(both):
    # Intentionally malformed test input.
    invalid_utf8 = b"caf\xe9 \xff\xfe"
    assert both[0].decode(both[0].encode(invalid_utf8)) == invalid_utf8


def test_all_rows_round_trip(spark, ranks, both):
    long_texts = [
        generate_text(random.Random(1), 200_000),
        "a" * 30_001,
        "-" * 9999,
        " " * 5000,
        "<|endoftext|>",
    ]
    input_rows = [
        (None, "no id"),
        *enumerate(EDGE_CASE_TEXTS + long_texts),
        (99, "twice"),
        (99, "twice"),
    ]
    result_df = decode(encode(create_df_with_ids(spark, input_rows), ranks), ranks)
    assert rows(result_df) == [
        (doc_id, both[1](text or ""), (text or "").encode())
        for doc_id, text in input_rows
    ]


def test_unknown_ids_decode_to_null(spark, ranks):
    input_rows = [
        (1, None),
        (2, [None]),
        (3, [10**9]),
        (4, [-1]),
        (5, []),
        (6, [ranks[b"a"]]),
    ]
    result_df = decode(
        create_small_df(spark, input_rows, "doc_id long, token_ids array<int>"), ranks
    )
    assert rows(result_df, "doc_id", "decoded") == [
        (1, None),
        (2, None),
        (3, None),
        (4, None),
        (5, b""),
        (6, b"a"),
    ]


def test_empty_table(spark, ranks):
    assert rows(decode(encode(documents(spark, []), ranks), ranks)) == []


def test_ordinary_words_skip_heap_and_per_token_decoding(ranks, both, monkeypatch):
    codec = BytePairCodec(ranks)
    text = "Unaufhaltsamkeiten, señalización and dépaysement"
    monkeypatch.setattr(bpe, "heapq", None)
    token_ids = codec.encode(text.encode())
    monkeypatch.setattr(codec, "_spell", None)
    assert (token_ids.tolist(), codec.decode(token_ids)) == (
        both[1](text),
        text.encode(),
    )


@pytest.mark.parametrize("pattern", [SPLIT_PATTERN, r"\p{L}+|\P{L}"])
@pytest.mark.parametrize(
    "points", [range(0x10000), range(0x1D400, 0x1F700)], ids=["basic", "beyond"]
)
def test_pretokenizer_matches_regex_across_code_points(pattern, points):
    text = "".join(f"a{c}1{c}! {c}{c}'s  {c}\n" for c in map(chr, points))
    assert bpe._build_pretokenizer(pattern)(text) == regex.findall(pattern, text)


def test_decodes_with_non_contiguous_ranks():
    codec = BytePairCodec(
        {bytes([byte]): 2 * byte for byte in range(256)} | {b"ab": 2**31 - 1}
    )
    for text in (b"cd", b"abc", "é".encode()):
        assert codec.decode(codec.encode(text)) == text
    assert codec.decode(codec.encode(b"cd") + 1) is None
