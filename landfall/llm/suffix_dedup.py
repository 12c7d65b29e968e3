"""Remove long byte substrings that occur earlier in the corpus, using suffix arrays.

The corpus does not fit in one task, so its suffixes are partitioned to co-locate equal strings. A string's *anchor*
is its substring with the smallest hash (its minimizer). Equal strings have equal anchors, and adjacent strings
usually share an anchor, so they are shuffled together as one *segment* of text.

1. Count the anchors without shuffling their text. A string whose anchor occurs once cannot be a duplicate.
2. Split the remaining strings into segments. For skewed anchors, deduplicate the segments and repeat both steps
   with longer anchors.
3. Partition by anchor. Each task sorts the suffixes of its segments, which makes equal strings adjacent.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from landfall.llm.arrays import (
    concat_ranges,
    rolling_hashes,
    run_bounds,
    run_start_mask,
    mix64,
    window_minima,
)
from landfall.llm.corpus import (
    TextBlock,
    select_text_bytes,
    split_batches,
    join_by_id,
    map_blocks,
    dedup_by_doc_id,
    total_bytes,
)
from landfall.llm.execution import (
    PACKET_SCHEMA,
    PackedShuffle,
    count_shards,
    map_batches,
    settle,
    materialize_and_count,
)
from landfall.llm.spans import (
    SPAN_ARRAY_TYPE,
    SPAN_SCHEMA,
    nest_spans,
    merge_spans,
    build_span_batch,
    flatten_spans,
)
from landfall.llm.suffix_sort import SuffixSorter
from landfall.operators.joins import lookup_join

# A run of consecutive strings from `start` with the same anchor. `shared` is set if the anchor is known to recur.
_RUN_DTYPE = np.dtype(
    [
        ("anchor", "u8"),
        ("doc_id", "i8"),
        ("piece", "i4"),
        ("start", "i4"),
        ("n_strings", "i4"),
        ("shard", "u4"),
        ("shared", "?"),
    ]
)
# A segment with null text is a duplicate of an earlier one and is removed without suffix sorting.
_SEGMENT_SCHEMA = f"{SPAN_SCHEMA}, anchor long, text binary"
_STRINGS_PER_PIECE = 1 << 18
_RUNS_PER_SHARD = 1 << 20


def dedup_suffixes(
    docs: DataFrame, min_bytes: int = 100, max_anchor_segments: int = 512
) -> DataFrame:
    """Remove every substring of `min_bytes` bytes that also occurs earlier in the corpus.

    Earlier means in a document with a smaller id, or at a lower offset in the same document; occurrences may
    overlap. Text is encoded as UTF-8, substrings never cross documents, and duplicates are detected on the original
    input. Returns `doc_id`, the remaining bytes as `kept` (a removal may split a character), the input's `n_bytes`,
    and `removed`, the maximal intervals of removed bytes. Bytes are compared directly, so the result is exact;
    `max_anchor_segments` only affects partitioning.

    Null text is treated as empty, short text is unchanged, and long text is processed in overlapping pieces. Rows
    with the same id are deduplicated, keeping the greatest text. Rows with a null id are excluded from matching.
    Other columns are ignored, and empty input produces an empty result.
    """
    if min_bytes < 8:
        raise ValueError("repeats must be at least 8 bytes long")
    texts = select_text_bytes(dedup_by_doc_id(docs))
    selectors = [
        _AnchorSelector(min_bytes, length)
        for length in (2 * min_bytes // 5, 7 * min_bytes // 8, min_bytes)
    ]
    segments = _partition_segments(
        _pieces(texts, min_bytes), selectors, max_anchor_segments
    )

    by_anchor = (
        segments.filter(F.col("text").isNotNull())
        .repartition("anchor")
        .sortWithinPartitions("anchor")
    )
    duplicate_spans = map_batches(
        by_anchor,
        lambda batches: (
            _find_duplicate_spans(batch, min_bytes)
            for batch in _rebatch_by_anchor(batches)
        ),
        SPAN_SCHEMA,
    )
    known_duplicates = segments.filter(F.col("text").isNull()).select(
        *duplicate_spans.columns
    )
    removed_spans = settle(merge_spans(duplicate_spans.union(known_duplicates)))
    schema = f"doc_id long, kept binary, n_bytes long, removed {SPAN_ARRAY_TYPE}"
    return map_blocks(
        join_by_id(texts, removed_spans, "left"), _remove_byte_spans, schema
    )


@dataclass(frozen=True)
class _AnchorSelector:
    """Selects an anchor (minimizer) of `anchor_length` bytes for each string of `length` bytes."""

    length: int
    anchor_length: int

    def runs(self, block: TextBlock) -> tuple[np.ndarray, np.ndarray]:
        """Return the block's `_RUN_DTYPE` records and their start offsets within the block."""
        hashes = rolling_hashes(block.data, self.anchor_length)
        # Pack the position into the low 32 bits so that the minimum hash also gives its offset.
        packed = hashes * np.uint64(0xD6E8FEB86659FD93)
        packed.view(np.uint32)[::2] = np.arange(len(hashes), dtype=np.uint32)
        minimizers = window_minima(packed, self.length - self.anchor_length + 1)

        eligible_rows = np.flatnonzero(np.diff(block.offsets) >= self.length)
        is_boundary = np.append(run_start_mask(minimizers), True)
        is_boundary[block.offsets[eligible_rows]] = is_boundary[
            block.offsets[eligible_rows + 1] - self.length + 1
        ] = True
        bounds = np.flatnonzero(is_boundary)
        rows = block.row_at(bounds[:-1])
        within_row = bounds[:-1] + self.length <= block.offsets[rows + 1]
        starts = bounds[:-1][within_row]
        stops = bounds[1:][within_row]
        rows = rows[within_row]
        anchors = hashes[minimizers[starts] & 0xFFFFFFFF]

        # Periodic text repeats the same anchor consecutively. Merge those into one run and mark it as shared.
        run_starts, run_stops = run_bounds(run_start_mask(rows, anchors))
        runs = np.zeros(len(run_starts), _RUN_DTYPE)
        runs["anchor"], runs["doc_id"] = (
            anchors[run_starts],
            block.column("doc_id")[rows[run_starts]],
        )
        runs["piece"] = block.column("start")[rows[run_starts]]
        runs["start"] = (starts + (block.column("start") - block.offsets[:-1])[rows])[
            run_starts
        ]
        runs["n_strings"], runs["shared"] = (
            stops[run_stops - 1] - starts[run_starts],
            run_stops - run_starts > 1,
        )
        return runs, starts[run_starts]

    def segments(self, block: TextBlock) -> pa.RecordBatch:
        """Return the block's segments as `_SEGMENT_SCHEMA` rows.

        Only the first occurrence of a segment keeps its text, which shrinks heavily duplicated data.
        """
        runs, starts = self.runs(block)
        order = np.lexsort((runs["start"], runs["doc_id"]))
        runs, starts = runs[order], starts[order]
        sizes = runs["n_strings"] + self.length - 1
        texts = block.slices(starts, starts + sizes)
        is_first = run_start_mask(
            np.maximum.accumulate(texts.dictionary_encode().indices.to_numpy())
        )
        texts = pc.if_else(is_first, texts, pa.scalar(None, pa.binary()))

        # Merge consecutive duplicates into one row, however long the duplicated passage or periodic text is.
        stops = runs["start"] + sizes
        is_new_span = is_first | run_start_mask(runs["doc_id"], is_first)
        is_new_span[1:] |= runs["start"][1:] > stops[:-1]
        group_starts, group_stops = run_bounds(is_new_span)
        return (
            build_span_batch(
                runs["doc_id"][group_starts],
                runs["start"][group_starts],
                stops[group_stops - 1],
            )
            .append_column(
                "anchor", pa.array(runs["anchor"][group_starts].astype(np.int64))
            )
            .append_column("text", texts.take(group_starts))
        )


def _pieces(texts: DataFrame, length: int) -> DataFrame:
    """Split texts into bounded, overlapping pieces so that each string of `length` bytes is in exactly one."""
    last_start = F.octet_length("text") - length
    starts = F.explode(F.sequence(F.lit(0), last_start, F.lit(_STRINGS_PER_PIECE)))
    piece = F.substring(
        "text", F.col("start") + 1, F.lit(_STRINGS_PER_PIECE + length - 1)
    )
    eligible_texts = texts.filter(F.col("doc_id").isNotNull() & (last_start >= 0))
    return eligible_texts.withColumn("start", starts).withColumn("text", piece)


def _with_shared_anchors(pieces: DataFrame, selector: _AnchorSelector) -> DataFrame:
    """Return the pieces containing strings with a non-unique anchor, with those strings' start offsets as `spans`."""
    n_runs = 2 * total_bytes(pieces) // (selector.length - selector.anchor_length + 2)
    shuffle = PackedShuffle(_RUN_DTYPE, count_shards(pieces, n_runs, _RUNS_PER_SHARD))

    def count_within_block(block: TextBlock) -> pa.RecordBatch:
        runs, _ = selector.runs(block)
        _, first_idx, anchor_idx, counts = np.unique(runs["anchor"], True, True, True)
        runs["shared"] |= counts[anchor_idx] > 1
        # Only one run per anchor is sharded by anchor. The rest are already marked shared and can go to any shard.
        shard_keys = (runs["doc_id"] + runs["start"]).astype(np.uint64)
        shard_keys[first_idx] = runs["anchor"][first_idx]
        runs["shard"] = mix64(shard_keys) % shuffle.n_shards
        return shuffle.pack(runs)

    def count_within_shard(runs: np.ndarray) -> pa.Table:
        _, anchor_idx, counts = np.unique(
            runs["anchor"], return_inverse=True, return_counts=True
        )
        shared = runs[runs["shared"] | (counts[anchor_idx] > 1)]
        spans = build_span_batch(
            shared["doc_id"], shared["start"], shared["start"] + shared["n_strings"]
        )
        return pa.table(spans.append_column("piece", pa.array(shared["piece"].copy())))

    # Sort so that a retried task builds the same blocks and emits the same records.
    packets = map_blocks(
        pieces.sortWithinPartitions("doc_id", "start"),
        count_within_block,
        PACKET_SCHEMA,
    )
    shared_spans = shuffle.reduce(
        packets, count_within_shard, f"{SPAN_SCHEMA}, piece int"
    )
    spans = settle(
        merge_spans(shared_spans, ["doc_id", "piece"]).withColumnRenamed(
            "piece", "start"
        )
    )
    return pieces.join(spans.hint("shuffle_hash"), ["doc_id", "start"])


def _extract_candidate_spans(block: TextBlock, length: int) -> TextBlock:
    """Extract the text covered by the pieces' `spans`, with one row per span."""
    rows, starts, stops = flatten_spans(block.rows["spans"])
    shift = (block.offsets[:-1] - block.column("start"))[rows]
    texts = block.slices(starts + shift, stops + shift + length - 1)
    return TextBlock.of(
        pa.record_batch(
            {"doc_id": block.column("doc_id")[rows], "start": starts, "text": texts}
        )
    )


def _partition_segments(
    pieces: DataFrame, selectors: list[_AnchorSelector], max_anchor_segments: int
) -> DataFrame:
    """Build segments covering each candidate string once. Equal strings share an anchor; skewed anchors are split."""
    selector, *remaining_selectors = selectors
    candidates = _with_shared_anchors(pieces, selector)
    segments = settle(
        map_blocks(
            candidates,
            lambda block: selector.segments(
                _extract_candidate_spans(block, selector.length)
            ),
            _SEGMENT_SCHEMA,
        )
    )
    has_text = F.col("text").isNotNull()
    anchor_counts = segments.filter(has_text).groupBy("anchor").count()
    skewed_anchors, n_skewed = materialize_and_count(
        anchor_counts.filter(F.col("count") > max_anchor_segments).select("anchor")
    )
    if not n_skewed:
        return segments

    skewed, non_skewed = (
        lookup_join(segments.filter(has_text), skewed_anchors, "anchor", how)
        for how in ("semi", "anti")
    )
    skewed = settle(skewed)
    earliest = skewed.groupBy("anchor", "text").agg(
        F.min(F.struct("doc_id", "start", "stop")).alias("place")
    )
    distinct = settle(earliest.select("place.*", "anchor", "text"))
    duplicates = skewed.join(distinct, ["doc_id", "start"], "anti").withColumn(
        "text", F.lit(None)
    )
    # The last selector uses whole strings as anchors, so its distinct segments rarely share one.
    rebalanced = (
        _partition_segments(distinct, remaining_selectors, max_anchor_segments)
        if remaining_selectors
        else distinct
    )
    return (
        segments.filter(~has_text)
        .unionByName(non_skewed)
        .unionByName(duplicates)
        .unionByName(rebalanced)
    )


def _rebatch_by_anchor(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Regroup segments sorted by anchor into bounded batches, never splitting an anchor across batches."""
    pending = []
    for batch in split_batches(batches):
        anchors = batch["anchor"].to_numpy()
        last_anchor_start = np.searchsorted(anchors, anchors[-1])
        if last_anchor_start:
            yield pa.concat_batches([*pending, batch.slice(0, last_anchor_start)])
            pending = []
        pending.append(batch.slice(last_anchor_start))
    if pending:
        yield pa.concat_batches(pending)


def _find_duplicate_spans(segments: pa.RecordBatch, length: int) -> pa.RecordBatch:
    """Return the byte spans of all strings in these segments, excluding the first occurrence of each."""
    # Sort into corpus order so that a string's first occurrence has the lowest offset.
    block = TextBlock.of(
        segments.sort_by([("doc_id", "ascending"), ("start", "ascending")])
    )
    sorter = SuffixSorter(block.data)
    is_duplicate = np.zeros(len(block.data), bool)
    for suffixes in sorter.buckets(
        concat_ranges(block.offsets[:-1], block.offsets[1:] - length + 1)
    ):
        is_duplicate[suffixes] = True
        is_duplicate[
            np.minimum.reduceat(
                suffixes, np.flatnonzero(sorter.starts_new_string(suffixes, length))
            )
        ] = False

    starts, stops = (
        np.flatnonzero(np.diff(is_duplicate, prepend=False)).reshape(-1, 2).T
    )
    rows = block.row_at(starts)
    shift = (block.column("start") - block.offsets[:-1])[rows]
    return build_span_batch(
        block.column("doc_id")[rows], starts + shift, stops + shift + length - 1
    )


def _remove_byte_spans(block: TextBlock) -> pa.RecordBatch:
    rows, starts, stops = flatten_spans(block.rows["spans"])
    return pa.record_batch(
        {
            "doc_id": block.rows["doc_id"],
            "kept": block.without(
                block.offsets[rows] + starts, block.offsets[rows] + stops
            ),
            "n_bytes": np.diff(block.offsets),
            "removed": nest_spans(rows, starts, stops, len(block.rows)),
        }
    )
