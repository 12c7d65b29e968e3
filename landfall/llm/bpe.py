"""Byte-level BPE encoding and decoding as a tree reduction.

Encodings form a monoid: `join` combines the encodings of two adjacent byte strings into the encoding of their
concatenation. This relies on one invariant: a token sequence is a valid encoding if and only if every adjacent
pair re-encodes to the same two tokens, because the first merge across a boundary would also occur within that
pair in isolation.
"""

from __future__ import annotations

import base64
import heapq
import os
import re
from array import array
from collections.abc import Callable, Iterator, Mapping
from functools import partial
from itertools import repeat
from operator import add
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from landfall.llm.arrays import to_list_array, lengths_to_offsets
from landfall.llm.corpus import select_text_bytes, split_batches
from landfall.llm.execution import map_batches

# Pre-tokenization pattern of the public 50k byte-level vocabularies. Each match is encoded separately.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_LEAF_BYTES = 4
_LEAF_TOKENS = 4096
_MAX_SCAN_BYTES = 32
_NO_RANK = 2**31
_SINGLE_BYTES = [bytes([byte]) for byte in range(256)]
_PIECE_CACHE_SIZE = 340_000
_PART_CACHE_SIZE = 170_000
_MAX_CACHE_KEY_LENGTH = 64
_ENCODED_SCHEMA = "doc_id long, token_ids array<int>"
_DECODED_SCHEMA = f"{_ENCODED_SCHEMA}, decoded binary"

Tokens = tuple[int, ...]


def read_ranks(
    name: str = "byte_bpe_multi_50k.tiktoken", directory: str | None = None
) -> dict[bytes, int]:
    """Read a rank file with a base64 token and its rank on each line. `directory` defaults to `$TOKENIZER_DIR`."""
    lines = (
        Path(directory or os.environ["TOKENIZER_DIR"], name).read_bytes().splitlines()
    )
    return {
        base64.b64decode(token): int(rank)
        for token, rank in (line.split() for line in lines if line)
    }


def encode(
    docs_df: DataFrame,
    ranks: Mapping[bytes, int],
    pattern: str = SPLIT_PATTERN,
    verify: bool = False,
) -> DataFrame:
    """Tokenize each row's full text and return `doc_id` and `token_ids`, without special tokens or a shuffle.

    If `verify` is set, the token IDs are also decoded into a `decoded` column in the same pass.

    Null or empty text produces no tokens, and encoding time is linear in the text length. Every row is encoded
    regardless of its ID. Other columns are ignored, and empty input returns an empty DataFrame.
    """
    if any(bytes([byte]) not in ranks for byte in range(256)):
        raise ValueError("a byte-level vocabulary needs a token for every byte")
    broadcast_ranks = docs_df.sparkSession.sparkContext.broadcast(dict(ranks))

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = BytePairCodec(broadcast_ranks.value, pattern)
        for batch in split_batches(batches):
            ids = [codec.encode(text) for text in batch["text"].to_pylist()]
            token_ids = to_list_array(
                lengths_to_offsets([len(row_ids) for row_ids in ids]),
                np.concatenate(ids),
            )
            encoded = pa.record_batch(
                {"doc_id": batch["doc_id"], "token_ids": token_ids}
            )
            yield _with_decoded(encoded, codec) if verify else encoded

    return map_batches(
        select_text_bytes(docs_df),
        encode_partition,
        _DECODED_SCHEMA if verify else _ENCODED_SCHEMA,
    )


def decode(encoded_df: DataFrame, ranks: Mapping[bytes, int]) -> DataFrame:
    """Return `doc_id`, `token_ids` and the `decoded` bytes, which are null for a null list or a null or unknown ID."""
    broadcast_ranks = encoded_df.sparkSession.sparkContext.broadcast(dict(ranks))

    def decode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = BytePairCodec(broadcast_ranks.value)
        for batch in batches:
            yield from (
                _with_decoded(chunk, codec)
                for chunk in pa.table(batch).to_batches(max_chunksize=512)
            )

    tokens_df = encoded_df.select(
        F.col("doc_id").cast("long"), F.col("token_ids").cast("array<int>")
    )
    return map_batches(tokens_df, decode_partition, _DECODED_SCHEMA)


def _with_decoded(batch: pa.RecordBatch, codec: BytePairCodec) -> pa.RecordBatch:
    texts = [
        codec.decode(ids.values.fill_null(-1).to_numpy()) if ids.is_valid else None
        for ids in batch["token_ids"]
    ]
    return batch.append_column("decoded", pa.array(texts, pa.binary()))


class BytePairCodec:
    """Per-task BPE encoder and decoder that caches the encodings of short strings."""

    def __init__(
        self, ranks: Mapping[bytes, int], pattern: str = SPLIT_PATTERN
    ) -> None:
        self._ranks = ranks
        self._spelling = {rank: token for token, rank in ranks.items()}
        self._spelling_table = pa.array(
            map(self._spelling.get, range(len(ranks))), pa.binary()
        )
        self._split = _build_pretokenizer(pattern)
        self._pieces = _BoundedCache(self._encode_piece, _PIECE_CACHE_SIZE)
        self._subtrees = _BoundedCache(self.encode_bytes, _PART_CACHE_SIZE)
        self._windows = _BoundedCache(self._merge_pairs, _PART_CACHE_SIZE)

    def encode(self, text: bytes) -> np.ndarray:
        pieces = self._split(text.decode(errors="surrogateescape"))
        return np.frombuffer(b"".join(map(self._pieces.__getitem__, pieces)), np.int32)

    def decode(self, ids: np.ndarray) -> bytes | None:
        try:
            return self._decode_halves(ids)
        except KeyError:
            return None

    def encode_bytes(self, data: bytes) -> Tokens:
        if len(data) <= _LEAF_BYTES:
            return self._windows[data]
        middle = len(data) // 2
        return self.join(self._subtrees[data[:middle]], self._subtrees[data[middle:]])

    def join(self, left: Tokens, right: Tokens) -> Tokens:
        """Re-encode a window around the boundary, expanding each side until its outermost token is unchanged.

        Every adjacent pair in the result then comes from `left`, the window or `right`, so it is a valid encoding.
        """
        last, first = left[-1], right[0]
        window = self._windows[self._spelling[last] + self._spelling[first]]
        if window == (last, first):
            return left + right
        n_left = n_right = 1
        while True:
            left_stable = n_left >= len(left) or window[0] == left[-n_left]
            right_stable = n_right >= len(right) or window[-1] == right[n_right - 1]
            if left_stable and right_stable:
                return left[:-n_left] + window + right[n_right:]
            n_left = n_left if left_stable else 2 * n_left
            n_right = n_right if right_stable else 2 * n_right
            window = self._windows[self._spell(left[-n_left:] + right[:n_right])]

    def _encode_piece(self, piece: str) -> bytes:
        """Encode a piece as packed IDs. A piece in the vocabulary maps to its token even if no merges produce it."""
        data = piece.encode(errors="surrogateescape")
        return array(
            "i",
            (self._ranks[data],) if data in self._ranks else self.encode_bytes(data),
        ).tobytes()

    def _merge_pairs(self, data: bytes) -> Tokens:
        """Run standard BPE on a leaf or window: merge the lowest-ranked pair, leftmost first, until none remain."""
        if len(data) > _MAX_SCAN_BYTES:
            return self._merge_by_heap(data)
        get_rank = self._ranks.get
        parts = [_SINGLE_BYTES[byte] for byte in data]
        # pair_ranks[i] is the rank of parts[i] + parts[i + 1].
        pair_ranks = [
            *map(get_rank, map(add, parts, parts[1:]), repeat(_NO_RANK)),
            _NO_RANK,
        ]
        while (min_rank := min(pair_ranks)) != _NO_RANK:
            i = pair_ranks.index(min_rank)
            parts[i] = merged = parts[i] + parts.pop(i + 1)
            del pair_ranks[i]
            if i:
                pair_ranks[i - 1] = get_rank(parts[i - 1] + merged, _NO_RANK)
            if i + 1 < len(parts):
                pair_ranks[i] = get_rank(merged + parts[i + 1], _NO_RANK)
        return tuple(map(get_rank, parts))

    def _merge_by_heap(self, data: bytes) -> Tokens:
        """Run heap-based BPE on a long window, where scanning for each merge would take quadratic time."""
        get_rank, length = self._ranks.get, len(data)
        # Linked list of parts, indexed by start offset. A stop of 0 marks a part merged into its predecessor.
        stops = list(range(1, length + 1))
        prev_starts = list(range(-1, length))
        heap = [
            (rank, i, i + 2)
            for i in range(length - 1)
            if (rank := get_rank(data[i : i + 2])) is not None
        ]
        heapq.heapify(heap)
        while heap:
            _, start, stop = heapq.heappop(heap)
            middle = stops[start]
            if not 0 < middle < stop or stops[middle] != stop:
                continue
            stops[start], stops[middle], prev_starts[stop] = stop, 0, start
            if (
                start
                and (rank := get_rank(data[prev_starts[start] : stop])) is not None
            ):
                heapq.heappush(heap, (rank, prev_starts[start], stop))
            if (
                stop < length
                and (rank := get_rank(data[start : stops[stop]])) is not None
            ):
                heapq.heappush(heap, (rank, start, stops[stop]))
        return tuple(
            [get_rank(data[start:stop]) for start, stop in enumerate(stops) if stop]
        )

    def _decode_halves(self, ids: np.ndarray) -> bytes:
        if len(ids) <= _LEAF_TOKENS:
            return self._decode_leaf(ids)
        middle = len(ids) // 2
        return self._decode_halves(ids[:middle]) + self._decode_halves(ids[middle:])

    def _decode_leaf(self, ids: np.ndarray) -> bytes:
        """Decode with a vectorized lookup, or per token if an ID is not in the table (e.g. the ranks have gaps)."""
        if len(ids) and 0 <= ids.min() and ids.max() < len(self._spelling_table):
            tokens = self._spelling_table.take(ids)
            if not tokens.null_count:
                return tokens.buffers()[2][: tokens.total_values_length].to_pybytes()
        return self._spell(ids.tolist())

    def _spell(self, ids: Tokens | list[int]) -> bytes:
        return b"".join(map(self._spelling.__getitem__, ids))


def _build_pretokenizer(pattern: str) -> Callable[[str], list[str]]:
    """Build a function that splits text into the matches of `pattern`.

    `re` is faster than `regex` but does not support Unicode property classes. For the default pattern, the classes
    are expanded into explicit Basic Multilingual Plane (BMP) ranges so that `re` can handle BMP-only text.
    """
    # Without concurrent=False, `regex` releases and reacquires the GIL on every match.
    split_unicode = partial(regex.compile(pattern).findall, concurrent=False)
    if pattern != SPLIT_PATTERN:
        return split_unicode
    bmp_chars = "".join(map(chr, range(0x10000)))
    letters, digits, spaces = (
        "".join(
            f"{re.escape(run[0])}-{re.escape(run[-1])}"
            for run in regex.findall(f"{char_class}+", bmp_chars)
        )
        for char_class in (r"\p{L}", r"\p{N}", r"\s")
    )
    # Try words first because they are the most frequent. This is safe because no contraction starts like a word.
    split_bmp = re.compile(
        f" ?[{letters}]+|'s|'t|'re|'ve|'m|'ll|'d| ?[{digits}]+| ?[^{spaces}{letters}{digits}]+"
        f"|[{spaces}]+(?![^{spaces}])|[{spaces}]+"
    ).findall
    find_non_bmp = re.compile("[\U00010000-\U0010ffff]").search
    return lambda text: (
        split_bmp(text)
        if text.isascii() or not find_non_bmp(text)
        else split_unicode(text)
    )


class _BoundedCache(dict):
    """Memoization cache that bounds its size by storing only short keys and clearing itself when full."""

    def __init__(self, function: Callable, capacity: int) -> None:
        super().__init__()
        self._function = function
        self._capacity = capacity

    def __missing__(self, key: str | bytes) -> object:
        value = self._function(key)
        if len(key) <= _MAX_CACHE_KEY_LENGTH:
            if len(self) >= self._capacity:
                self.clear()
            self[key] = value
        return value
