"""Tables of documents, and the blocks of text in which tasks work through them."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from landfall.llm.arrays import lengths_to_offsets, concat_ranges, mix64
from landfall.llm.execution import map_batches

WHITESPACE = " \t\n\x0b\x0c\r"
WORD = r"[^\x20\x09-\x0D]+"
BLOCK_BYTES = 1 << 20

_LONG_WORD = 32
_BYTE_PREFIX_MASKS = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)


def dedup_by_doc_id(docs: DataFrame) -> DataFrame:
    """Make `doc_id` a key: of the rows that share one, a row with the greatest text stays.

    Rows without an id all stay. Where ids are unique already, only that column is read.
    """
    identified = docs.filter(F.col("doc_id").isNotNull())
    if identified.groupBy("doc_id").count().filter(F.col("count") > 1).isEmpty():
        return docs
    chosen = identified.groupBy("doc_id").agg(
        F.max_by(F.struct("*"), F.struct("text")).alias("row")
    )
    return chosen.select("row.*").union(docs.filter(F.col("doc_id").isNull()))


def text_or_empty() -> Column:
    return F.coalesce(F.col("text").cast("string"), F.lit(""))


def collapse_whitespace(text: Column) -> Column:
    """Each run of whitespace as one space. Lone spaces are not matched, which spares nearly all the rewriting."""
    return F.regexp_replace(text, r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]", " ")


def select_text_bytes(docs: DataFrame) -> DataFrame:
    """Just `doc_id` and the UTF-8 bytes of `text`, with null as empty."""
    return docs.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        text_or_empty().cast("binary").alias("text"),
    )


def join_by_id(texts: DataFrame, results: DataFrame, how: str = "inner") -> DataFrame:
    """Join texts to small results per `doc_id`. Hashing those spares sorting the texts, at every corpus size."""
    return texts.join(results.hint("shuffle_hash"), "doc_id", how)


def total_bytes(texts: DataFrame) -> int:
    return texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0


@dataclass(frozen=True)
class WordOffsets:
    """The words of a block. Word `i` is `data[starts[i]:stops[i]]`, and row `r` has those from `offsets[r]` on."""

    data: np.ndarray
    starts: np.ndarray
    stops: np.ndarray
    offsets: np.ndarray

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word, which takes in eight bytes at a time."""
        padded = np.concatenate((self.data, np.zeros(8, np.uint8)))
        eights = np.ndarray(len(self.data), "<u8", padded, strides=(1,))
        lengths = self.stops - self.starts
        hashes = mix64(
            eights[self.starts] & _BYTE_PREFIX_MASKS[np.minimum(lengths, 8)]
        ) + lengths.astype(np.uint64)
        longer = np.flatnonzero(lengths > 8)
        for done in range(8, _LONG_WORD, 8):
            left = lengths[longer] - done
            more = (
                eights[self.starts[longer] + done]
                & _BYTE_PREFIX_MASKS[np.minimum(left, 8)]
            )
            hashes[longer] = mix64(hashes[longer]) ^ more
            longer = longer[left > 8]
        hashes[longer] = [
            xxhash.xxh3_64_intdigest(self.data[self.starts[i] : self.stops[i]])
            for i in longer
        ]
        return mix64(hashes)

    def windows(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """The first word of every `width` consecutive words of one row, and that row."""
        firsts = self.offsets[:-1]
        counts = np.maximum(np.diff(self.offsets) - width + 1, 0)
        return concat_ranges(firsts, firsts + counts), np.repeat(
            np.arange(len(firsts)), counts
        )


@dataclass(frozen=True)
class TextBlock:
    """Some rows, with their binary `text` laid end to end: that of row `r` is `data[offsets[r]:offsets[r + 1]]`."""

    rows: pa.RecordBatch
    data: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, rows: pa.RecordBatch) -> TextBlock:
        texts = rows["text"].to_pylist()
        return cls(
            rows,
            np.frombuffer(b"".join(texts), np.uint8),
            lengths_to_offsets([len(text) for text in texts]),
        )

    def column(self, name: str) -> np.ndarray:
        return self.rows[name].to_numpy()

    def row_at(self, positions: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.offsets, positions, "right") - 1

    def words(self, fold_case: bool = False) -> WordOffsets:
        """The runs of anything but ASCII whitespace, optionally with A-Z in lower case."""
        data = self.data
        inside = (data != 32) & (data - np.uint8(9) > 4)
        carries_on = np.zeros(len(data) + 1, bool)
        carries_on[1:-1] = inside[1:] & inside[:-1]
        carries_on[self.offsets] = False
        starts = np.flatnonzero(inside & ~carries_on[:-1])
        stops = np.flatnonzero(inside & ~carries_on[1:]) + 1
        if fold_case:
            data = data + (data - np.uint8(65) < 26) * np.uint8(32)
        return WordOffsets(data, starts, stops, np.searchsorted(starts, self.offsets))

    def slices(self, starts: np.ndarray, stops: np.ndarray) -> pa.BinaryArray:
        data = self.data.tobytes()
        return pa.array(
            [data[start:stop] for start, stop in zip(starts.tolist(), stops.tolist())],
            pa.binary(),
        )

    def without(self, starts: np.ndarray, stops: np.ndarray) -> pa.BinaryArray:
        """Each row's text less some spans of the block, which are in order and each within one row."""
        edges = np.concatenate(
            ([0], np.column_stack((starts, stops)).ravel(), [len(self.data)])
        )
        kept = self.data[np.repeat(np.arange(len(edges) - 1) % 2 == 0, np.diff(edges))]
        offsets = (
            self.offsets
            - lengths_to_offsets(stops - starts)[np.searchsorted(starts, self.offsets)]
        )
        buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(kept)]
        return pa.Array.from_buffers(pa.binary(), len(self.rows), buffers)


def split_batches(
    batches: Iterable[pa.RecordBatch], max_bytes: int = BLOCK_BYTES
) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of at most `max_bytes` of `text`, except that a longer row is a batch of its own."""
    for batch in batches:
        offsets = lengths_to_offsets(pc.binary_length(batch["text"]).to_numpy())
        start = 0
        while start < len(batch):
            stop = max(
                np.searchsorted(offsets, offsets[start] + max_bytes, "right") - 1,
                start + 1,
            )
            yield batch.slice(start, stop - start)
            start = stop


def map_blocks(
    texts: DataFrame,
    function: Callable[[TextBlock], pa.RecordBatch],
    schema: str,
    max_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Apply a function to a table block by block, so that a task's memory follows the longest text at most."""
    return map_batches(
        texts,
        lambda batches: (
            function(TextBlock.of(rows)) for rows in split_batches(batches, max_bytes)
        ),
        schema,
    )
