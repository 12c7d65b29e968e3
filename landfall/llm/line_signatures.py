"""Compute MinHash signatures of lines, using either native DataFrame functions or NumPy on the executors.

Both use one-permutation hashing (Li, Owen and Zhang, 2012): each shingle is hashed once and assigned to one
bin. Densification fills empty bins from other bins in a fixed random order (Shrivastava, 2017).
"""

from __future__ import annotations

import math
import random
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import batched, pairwise
from operator import or_

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from landfall.functions.json import with_column_evaluated_once
from landfall.llm.arrays import (
    lengths_to_offsets,
    concat_ranges,
    rolling_hashes,
    run_start_mask,
    mix64,
)
from landfall.llm.corpus import WHITESPACE, select_text_bytes, split_batches
from landfall.llm.execution import evaluate_once, map_batches
from landfall.llm.similar_sets import Jaccard

_CHARACTER_BYTES = 4
_FALLBACK_BINS = 6
# Shingles per row. They share a single lookup of their line's grouping key during aggregation.
_LANES = 4
_BITMAP_WORDS = 32
_MAX_INT32 = 2**31 - 1
_DIGEST = ("digest", "second_digest")
_BLOCK_BYTES = 1 << 18
# Pads short lines to the shingle width. A lone surrogate never appears in decoded text.
_PADDING_CHAR = "\ud800"


def split_lines(text: Column) -> Column:
    return F.split(text, "\n")


def trim_whitespace(line: Column) -> Column:
    # Check first, because trimming scans the whole line and few lines need it.
    needs_trim = reduce(
        or_, (line.endswith(char) for char in WHITESPACE), F.ascii(line) <= ord(" ")
    )
    return F.when(needs_trim, F.btrim(line, F.lit(WHITESPACE))).otherwise(line)


@dataclass(frozen=True)
class NativeLineHasher:
    """Hash and compare lines as sets of `width`-character shingles, without running Python on the executors."""

    width: int
    n_bands: int
    band_width: int
    seed: int

    @property
    def bands(self) -> list[str]:
        return [f"band_{i}" for i in range(self.n_bands)]

    def sign(self, texts: DataFrame) -> DataFrame:
        """Return each distinct non-blank line's first occurrence (`doc_id`, `line_no`) and LSH bucket per band.

        A single aggregation computes the minima and deduplicates lines, which avoids shuffling the text or every
        occurrence of a frequent line.
        """
        n_bins = self.n_bands * self.band_width
        lanes = range(_LANES)
        occurrences = texts.select(
            "doc_id", F.inline(_first_line_occurrences(split_lines(F.col("text"))))
        ).select(
            "*",
            *(
                F.xxhash64(F.lit(i), "line").alias(name)
                for i, name in enumerate(_DIGEST)
            ),
        )
        values = {
            f"value_{lane}": F.shiftright(f"hash_{lane}", 32).cast("int")
            for lane in lanes
        }
        hashed = self._binned_hashes(occurrences, n_bins).withColumns(values)

        def aggregate_bin_min(bin_index: int) -> Column:
            lane_values = ", ".join(
                f"if(bin_of_{lane} = {bin_index}, value_{lane}, {_MAX_INT32})"
                for lane in lanes
            )
            return F.expr(
                f"min(least({lane_values})) FILTER (WHERE {_bin_occupied_sql(bin_index)})"
            )

        bin_cols = [f"bin_{i}" for i in range(n_bins)]
        minima = hashed.groupBy(*_DIGEST).agg(
            F.expr("min(doc_id) FILTER (WHERE offset = 1) AS doc_id"),
            F.expr("min_by(line_no, doc_id) FILTER (WHERE offset = 1) AS line_no"),
            *(aggregate_bin_min(i).alias(name) for i, name in enumerate(bin_cols)),
        )

        signature = [
            F.coalesce(*(bin_cols[i] for i in source_bins), "least")
            for source_bins in self._sources()
        ]
        signatures = minima.withColumn("least", F.array_min(F.array(bin_cols)))
        # A generator gives each band its own codegen method. One method for all would be too large to JIT-compile.
        for i, band in enumerate(batched(signature, self.band_width)):
            signatures = with_column_evaluated_once(
                signatures, self.bands[i], F.xxhash64(F.lit(i), *band)
            )
        return signatures.select("doc_id", "line_no", *self.bands)

    def similarity(self, threshold: float) -> Jaccard:
        return Jaccard(self._shingles, threshold, bitmaps=self._bitmaps)

    def _binned_hashes(self, lines: DataFrame, n_bins: int) -> DataFrame:
        """Explode each `line` into rows with `hash_<i>` and `bin_of_<i>` for `_LANES` shingles starting at `offset`.

        Higher-order array functions would be interpreted, whereas exploded rows stay in whole-stage codegen. The
        final row of a line is padded by repeating its last shingle.
        """
        characters = F.col("characters")
        last_offset = F.col("last")
        lanes = range(_LANES)
        exploded = (
            lines.withColumn(
                "characters", F.coalesce(_encode_fixed_width(F.col("line")), F.lit(b""))
            )
            .withColumn("last", self._last_offset(characters))
            .withColumn(
                "offset",
                F.explode(
                    F.sequence(F.lit(1), last_offset, F.lit(_LANES * _CHARACTER_BYTES))
                ),
            )
        )
        offsets = [
            F.least(F.col("offset") + lane * _CHARACTER_BYTES, last_offset)
            for lane in lanes
        ]
        # CRC32 is fastest on raw bytes but is linear, so rehash it before relying on the order of the values.
        hashes = {
            f"hash_{lane}": F.xxhash64(F.crc32(self._cut(characters, offsets[lane])))
            for lane in lanes
        }
        bins = {
            f"bin_of_{lane}": F.expr(
                f"int(shiftright((hash_{lane} & 65535) * {n_bins}, 16))"
            )
            for lane in lanes
        }
        occupancy_masks = {
            f"touched_{word}": F.expr(
                " | ".join(
                    f"if(shiftright({name}, 6) = {word}, shiftleft(1L, {name} & 63), 0L)"
                    for name in bins
                )
            )
            for word in range(math.ceil(n_bins / 64))
        }
        return (
            exploded.withColumns(hashes)
            .withColumns(bins)
            .withColumns(occupancy_masks)
            .drop("line", "characters")
        )

    def _bitmaps(self, contents: DataFrame) -> DataFrame:
        lanes = range(_LANES)
        bits = {
            f"bit_{lane}": F.expr(
                f"shiftleft(1L, int(shiftrightunsigned(hash_{lane}, 58)))"
            )
            for lane in lanes
        }
        hashed = self._binned_hashes(
            contents.select("node", F.col("content").alias("line")), _BITMAP_WORDS
        )

        def aggregate_word(word_index: int) -> Column:
            lane_bits = " | ".join(
                f"if(bin_of_{lane} = {word_index}, bit_{lane}, 0L)" for lane in lanes
            )
            return F.expr(
                f"bit_or({lane_bits}) FILTER (WHERE {_bin_occupied_sql(word_index)})"
            )

        words = [f"word_{i}" for i in range(_BITMAP_WORDS)]
        bitmaps = hashed.withColumns(bits).groupBy("node", "last")
        bitmaps = bitmaps.agg(
            *(aggregate_word(i).alias(name) for i, name in enumerate(words))
        )
        max_size = F.expr(f"last div {_CHARACTER_BYTES} + 1 AS max_size")
        return bitmaps.select(
            "node",
            max_size,
            F.struct(*(F.zeroifnull(w).alias(w) for w in words)).alias("bitmap"),
        )

    def _sources(self) -> list[list[int]]:
        """Return each coordinate's own bin, then the fallback bins to try before using the overall minimum."""
        rng = random.Random(self.seed)
        bins = range(self.n_bands * self.band_width)
        return [
            [bin_index, *rng.sample(bins, min(_FALLBACK_BINS, len(bins)))]
            for bin_index in bins
        ]

    def _shingles(self, line: Column) -> Column:
        def hash_shingles(characters: Column) -> Column:
            offsets = F.sequence(
                F.lit(1), self._last_offset(characters), F.lit(_CHARACTER_BYTES)
            )
            return F.transform(
                offsets, lambda offset: F.xxhash64(self._cut(characters, offset))
            )

        return evaluate_once(_encode_fixed_width(line), hash_shingles)

    def _last_offset(self, characters: Column) -> Column:
        return F.greatest(
            F.octet_length(characters) - self.width * _CHARACTER_BYTES + 1, F.lit(1)
        )

    def _cut(self, characters: Column, offset: Column) -> Column:
        return F.substring(characters, offset, F.lit(self.width * _CHARACTER_BYTES))


class ArrowLineHasher(NativeLineHasher):
    """Line hasher that processes shingles in NumPy, which is much faster than the equivalent Spark expressions."""

    def sign(self, texts: DataFrame) -> DataFrame:
        names = ["doc_id", "line_no", *_DIGEST, *self.bands]
        occurrences = map_batches(
            select_text_bytes(texts),
            lambda batches: (
                pa.record_batch(self._sign(batch), names)
                for batch in split_batches(batches, _BLOCK_BYTES)
            ),
            ", ".join(f"{name} long" for name in names),
        )
        lines = occurrences.groupBy(*_DIGEST).agg(
            F.min("doc_id").alias("doc_id"),
            F.min_by("line_no", "doc_id").cast("int").alias("line_no"),
            *(F.min(band).alias(band) for band in self.bands),
        )
        return lines.drop(*_DIGEST)

    def similarity(self, threshold: float) -> Jaccard:
        return Jaccard(self._shingles, threshold, self._measure)

    def _sign(self, batch: pa.RecordBatch) -> list[np.ndarray]:
        first_seen: dict[bytes, tuple[int, int]] = {}
        for doc_id, text in sorted(
            zip(batch["doc_id"].to_pylist(), batch["text"].to_pylist())
        ):
            for line_no, line in enumerate(text.split(b"\n")):
                first_seen.setdefault(line.strip(), (doc_id, line_no))
        first_seen.pop(b"", None)

        n_lines = len(first_seen)
        n_bins = self.n_bands * self.band_width
        sentinel = np.uint32(0xFFFFFFFF)
        characters, offsets = self._characters(list(first_seen))
        hashes = np.zeros(offsets[-1], np.uint32)
        for i in range(self.width):
            hashes ^= characters[i : i + len(hashes)]
            hashes *= np.uint32(0x9E3779B1)
            hashes ^= hashes >> 15
        bin_indices = np.repeat(np.arange(n_lines) * n_bins, np.diff(offsets))
        bin_indices += (hashes & 0xFFFF) * n_bins >> 16
        hashes[concat_ranges(offsets[1:] - self.width + 1, offsets[1:])] = sentinel
        minima = np.full(n_lines * n_bins, sentinel)
        np.minimum.at(minima, bin_indices, hashes)

        minima = np.ascontiguousarray(minima.reshape(n_lines, n_bins).T)
        signature = minima.min(axis=0)
        for source_minima in minima[np.transpose(self._sources())[::-1]]:
            signature = np.where(source_minima != sentinel, source_minima, signature)
        buckets = mix64(np.arange(self.n_bands, dtype=np.uint64))[:, None]
        for i in range(self.band_width):
            buckets = mix64(buckets + signature[i :: self.band_width])
        occurrences = np.array(list(first_seen.values()), np.int64).reshape(-1, 2)
        digests = np.frombuffer(
            b"".join(map(xxhash.xxh3_128_digest, first_seen)), np.int64
        ).reshape(-1, 2)
        return [*occurrences.T, *digests.T, *buckets.view(np.int64)]

    def _measure(self, pairs: DataFrame) -> DataFrame:
        def count_overlap(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in split_batches(batches, _BLOCK_BYTES):
                characters, offsets = self._characters(
                    b"\n".join(batch["text"].to_pylist()).split(b"\n")
                )
                hashes = rolling_hashes(characters, self.width)
                sets = (
                    _distinct(hashes[start : stop - self.width + 1])
                    for start, stop in pairwise(offsets.tolist())
                )
                sizes = [
                    (len(a) + len(b), len(_distinct(np.concatenate((a, b)))))
                    for a, b in batched(sets, 2)
                ]
                total, union = np.transpose(sizes)
                yield pa.record_batch(
                    {
                        "a": batch["a"],
                        "b": batch["b"],
                        "common": total - union,
                        "union": union,
                    }
                )

        pair_text = (
            F.concat_ws("\n", "content_a", "content_b").cast("binary").alias("text")
        )
        return map_batches(
            pairs.select("a", "b", pair_text),
            count_overlap,
            "a long, b long, common long, union long",
        )

    def _characters(self, lines: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated code points, padded so a shingle fits at every position, and the line offsets."""
        padded = [
            line.decode(errors="replace").ljust(self.width, _PADDING_CHAR)
            for line in lines
        ]
        characters = "".join([*padded, _PADDING_CHAR * (self.width - 1)]).encode(
            "utf-32-le", "surrogatepass"
        )
        return np.frombuffer(characters, np.uint32), lengths_to_offsets(
            [len(line) for line in padded]
        )


def _distinct(hashes: np.ndarray) -> np.ndarray:
    sorted_hashes = np.sort(hashes)
    return sorted_hashes[run_start_mask(sorted_hashes)]


def _bin_occupied_sql(bin_index: int) -> str:
    """Build a SQL predicate that checks whether a row has any hash in the given bin."""
    word, bit = divmod(bin_index, 64)
    return f"touched_{word} & shiftleft(1L, {bit}) != 0"


def _encode_fixed_width(line: Column) -> Column:
    """Encode the line as UTF-32 so characters can be accessed by offset without scanning from the start."""
    return F.encode(line, "UTF-32")


def _first_line_occurrences(lines: Column) -> Column:
    """Return each distinct non-blank `line` of a text with the `line_no` of its first occurrence."""
    numbered = F.transform(
        lines,
        lambda line, i: F.struct(
            trim_whitespace(line).alias("line"), i.alias("line_no")
        ),
    )
    return evaluate_once(
        F.sort_array(numbered),
        lambda items: F.filter(
            items,
            lambda item, i: item.line
            != F.coalesce(F.get(items, i - 1).line, F.lit("")),
        ),
    )
