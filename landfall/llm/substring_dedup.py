"""Remove passages duplicated from earlier documents, using Rabin-Karp hashes of sliding word windows."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from landfall.llm.arrays import (
    concat_ranges,
    rolling_hashes,
    run_bounds,
    run_start_mask,
    mix64,
)
from landfall.llm.corpus import (
    TextBlock,
    select_text_bytes,
    join_by_id,
    map_blocks,
    dedup_by_doc_id,
    total_bytes,
)
from landfall.llm.execution import PACKET_SCHEMA, PackedShuffle, count_shards, settle
from landfall.llm.spans import (
    SPAN_ARRAY_TYPE,
    SPAN_SCHEMA,
    nest_spans,
    merge_spans,
    build_span_batch,
    flatten_spans,
)

# `n_repeats` is 0 for a window that has yet to be counted; otherwise it is the length of a run of known duplicates.
_WINDOW_DTYPE = np.dtype(
    [
        ("hash", "u8"),
        ("doc_id", "i8"),
        ("start", "i4"),
        ("n_repeats", "i4"),
        ("shard", "u4"),
    ]
)
_BYTES_PER_WORD = 5
_COUNTING_BLOCK_BYTES = 4 << 20


def dedup_substrings(
    docs: DataFrame, window_words: int = 50, windows_per_shard: int = 1 << 20
) -> DataFrame:
    """Remove every window of `window_words` consecutive words that also occurs in a document with a smaller id.

    Words are split on ASCII whitespace and compared without normalisation. Duplicates are detected on the original
    input, and passages repeated only within one document are kept. Returns `doc_id`, the remaining `text`, the
    input's `n_words`, and `removed`, the maximal intervals of removed word indices.

    Every window is hashed and counted, in shards of about `windows_per_shard`. One hash selects the shard and an
    independent one identifies the window within it, so the false positive probability is about
    `windows_per_shard` / 2**64 at any corpus size.

    Null text is treated as empty, and text shorter than a window is unchanged. Rows with the same id are
    deduplicated, keeping the greatest text. Rows with a null id are excluded from matching. Other columns are
    ignored, and empty input produces an empty result.
    """
    if window_words < 1:
        raise ValueError("a window needs at least one word")
    texts = select_text_bytes(dedup_by_doc_id(docs))
    shuffle = PackedShuffle(
        _WINDOW_DTYPE,
        count_shards(texts, total_bytes(texts) // _BYTES_PER_WORD, windows_per_shard),
    )
    # Sort so that a retried task builds the same blocks and emits the same records.
    sorted_texts = texts.filter(F.col("doc_id").isNotNull()).sortWithinPartitions(
        "doc_id"
    )
    packets = map_blocks(
        sorted_texts,
        lambda block: shuffle.pack(
            _dedup_windows_in_block(block, window_words, shuffle.n_shards)
        ),
        PACKET_SCHEMA,
        _COUNTING_BLOCK_BYTES,
    )
    duplicate_spans = settle(
        merge_spans(shuffle.reduce(packets, _find_duplicates_in_shard, SPAN_SCHEMA))
    )
    deduped = map_blocks(
        join_by_id(texts, duplicate_spans, "left"),
        lambda block: _remove_word_spans(block, window_words),
        f"doc_id long, text binary, n_words long, removed {SPAN_ARRAY_TYPE}",
    )
    return deduped.withColumn("text", F.col("text").cast("string"))


def _dedup_windows_in_block(
    block: TextBlock, window_words: int, n_shards: int
) -> np.ndarray:
    """Return one record for the first occurrence of each window and one per run of windows seen in an earlier row.

    Each passage is therefore shuffled to its shard once per block, however many documents contain it.
    """
    words = block.words()
    word_hashes = words.hashes()
    window_starts, rows = words.windows(window_words)
    hashes = rolling_hashes(word_hashes, window_words)[window_starts]
    indices = np.arange(len(hashes))
    first_seen = _min_value_per_hash(hashes, indices)
    distinct = np.flatnonzero(first_seen == indices)
    duplicates = np.flatnonzero(rows[first_seen] < rows)
    run_starts, run_stops = run_bounds(
        run_start_mask(duplicates - np.arange(len(duplicates)), rows[duplicates])
    )

    output_idx = np.concatenate((distinct, duplicates[run_starts]))
    records = np.zeros(len(output_idx), _WINDOW_DTYPE)
    records["doc_id"] = block.column("doc_id")[rows[output_idx]]
    records["start"] = window_starts[output_idx] - words.offsets[rows[output_idx]]
    distinct_records = records[: len(distinct)]
    duplicate_records = records[len(distinct) :]
    distinct_records["hash"] = hashes[distinct]
    distinct_records["shard"] = (
        mix64(rolling_hashes(mix64(word_hashes), window_words)[window_starts[distinct]])
        % n_shards
    )
    duplicate_records["n_repeats"] = run_stops - run_starts
    duplicate_records["shard"] = (
        mix64(duplicate_records["doc_id"].astype(np.uint64)) % n_shards
    )
    return records


def _find_duplicates_in_shard(records: np.ndarray) -> pa.Table:
    """Return the index spans of windows that also occur in a document with a smaller id."""
    known_duplicates = np.flatnonzero(records["n_repeats"])
    candidates = np.flatnonzero(records["n_repeats"] == 0)
    doc_ids = records["doc_id"][candidates]
    new_duplicates = candidates[
        doc_ids > _min_value_per_hash(records["hash"][candidates], doc_ids)
    ]
    duplicates = records[np.concatenate((known_duplicates, new_duplicates))]
    starts = duplicates["start"]
    return pa.table(
        build_span_batch(
            duplicates["doc_id"],
            starts,
            starts + np.maximum(duplicates["n_repeats"], 1),
        )
    )


def _min_value_per_hash(hashes: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Return, for each element, the minimum value among all elements with the same hash."""
    order = np.argsort(hashes)
    starts, stops = run_bounds(run_start_mask(hashes[order]))
    counts = stops - starts
    is_repeated = counts > 1
    repeated_idx = order[concat_ranges(starts[is_repeated], stops[is_repeated])]
    result = values.copy()
    minima = np.minimum.reduceat(
        values[repeated_idx], np.cumsum(counts[is_repeated]) - counts[is_repeated]
    )
    result[repeated_idx] = np.repeat(minima, counts[is_repeated])
    return result


def _remove_word_spans(block: TextBlock, window_words: int) -> pa.RecordBatch:
    words = block.words()
    window_starts, rows = words.windows(window_words)
    span_row, span_start, span_stop = flatten_spans(block.rows["spans"])
    is_flagged = np.zeros(len(words.starts), bool)
    is_flagged[
        concat_ranges(
            words.offsets[span_row] + span_start, words.offsets[span_row] + span_stop
        )
    ] = True

    # A window repeated within a document was counted only at its first occurrence, so propagate the flag.
    is_affected = np.isin(rows, span_row)
    window_starts = window_starts[is_affected]
    rows = rows[is_affected]
    row_window_hashes = rolling_hashes(words.hashes(), window_words)[
        window_starts
    ] + mix64(rows.astype(np.uint64))
    is_duplicate = ~_min_value_per_hash(row_window_hashes, ~is_flagged[window_starts])
    window_starts = window_starts[is_duplicate]
    rows = rows[is_duplicate]

    is_new_span = run_start_mask(rows)
    is_new_span[1:] |= np.diff(window_starts) > window_words
    run_starts, run_stops = run_bounds(is_new_span)
    starts = window_starts[run_starts]
    stops = window_starts[run_stops - 1] + window_words
    rows = rows[run_starts]
    return pa.record_batch(
        {
            "doc_id": block.rows["doc_id"],
            "text": block.without(words.starts[starts], words.stops[stops - 1]),
            "n_words": np.diff(words.offsets),
            "removed": nest_spans(
                rows,
                starts - words.offsets[rows],
                stops - words.offsets[rows],
                len(block.rows),
            ),
        }
    )
