"""Blockwise suffix sorting with a difference cover, for the text within a single task.

Implements Kärkkäinen, "Fast BWT in small space by blockwise suffix sorting" (2007). A sample of the
suffixes is ranked first. For any two positions, a small common offset maps both to sampled positions, so suffixes
that share their first `PERIOD` bytes can be ordered by comparing two ranks, however long their common prefix is.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

from landfall.llm.arrays import run_bounds, run_start_mask

# Every remainder modulo the period is the difference of two members of the cover.
PERIOD = 64
COVER = np.array([0, 1, 2, 5, 14, 16, 34, 42, 59])

_REMAINDERS = np.arange(PERIOD)
_SLOT = np.searchsorted(COVER, _REMAINDERS)
_IS_SAMPLE_POSITION = np.isin((_REMAINDERS[:, None] + _REMAINDERS) % PERIOD, COVER)
_COMMON_DISTANCE = (
    _IS_SAMPLE_POSITION[:, None, :] & _IS_SAMPLE_POSITION[None, :, :]
).argmax(axis=2)


class SuffixSorter:
    """Sorts selected suffixes of a byte string."""

    def __init__(self, text: np.ndarray) -> None:
        self._length = len(text)
        padded = np.concatenate((text, np.zeros(PERIOD + 8, np.uint8)))
        self._eights = np.ndarray(len(text) + PERIOD, ">u8", padded, strides=(1,))
        self._ranks = np.zeros((len(text) // PERIOD + 1) * len(COVER), np.int32)
        self._rank_sample()

    def buckets(
        self, positions: np.ndarray, bucket_size: int = 1 << 16
    ) -> Iterator[np.ndarray]:
        """Yield the suffix array of `positions` in buckets of roughly `bucket_size` entries.

        Suffixes with the same eight-byte prefix are in the same bucket.
        """
        prefixes = self._bytes_at(positions)
        sample_stride = max(bucket_size // 64, 1)
        samples_per_bucket = bucket_size // sample_stride
        splitters = np.unique(
            np.sort(prefixes[::sample_stride])[samples_per_bucket::samples_per_bucket]
        )
        bucket_ids = np.searchsorted(splitters, prefixes, "right").astype(np.int32)
        for bucket_id in range(len(splitters) + 1):
            yield self._sort_bucket(positions[bucket_ids == bucket_id])

    def starts_new_string(self, suffixes: np.ndarray, length: int) -> np.ndarray:
        """Flag suffixes whose first `length` bytes differ from the previous suffix's. Requires `length` >= 8."""
        return run_start_mask(
            *(
                self._eights[suffixes + depth]
                for depth in (*range(0, length - 8, 8), length - 8)
            )
        )

    def _rank_sample(self) -> None:
        """Rank sampled suffixes by prefix doubling. Steps are multiples of the period, so they stay in the sample."""
        sample = (np.arange(0, self._length, PERIOD)[:, None] + COVER).ravel()
        suffixes, is_run_start = self._sort_by_period(sample[sample < self._length])
        indices, step = np.arange(len(suffixes)), PERIOD
        while len(suffixes):
            self._ranks[_sample_index(suffixes)] = np.maximum.accumulate(
                indices * is_run_start
            )
            suffixes, is_run_start, indices = _filter_tied_suffixes(
                suffixes, is_run_start, indices
            )
            _break_ties(suffixes, is_run_start, self._rank_at(suffixes + step))
            step *= 2

    def _sort_bucket(self, positions: np.ndarray) -> np.ndarray:
        """Sort suffixes by prefix, then break the remaining ties with a vectorized quicksort on sample ranks."""
        result, is_run_start = self._sort_by_period(positions)
        suffixes, is_run_start, indices = _filter_tied_suffixes(
            result, is_run_start, np.arange(len(result))
        )
        while len(suffixes):
            starts, stops = run_bounds(is_run_start)
            pivots = np.repeat(suffixes[(starts + stops) // 2], stops - starts)
            distance = _COMMON_DISTANCE[suffixes & (PERIOD - 1), pivots & (PERIOD - 1)]
            comparisons = np.sign(
                self._rank_at(suffixes + distance) - self._rank_at(pivots + distance)
            )
            sort_keys = 3 * np.cumsum(is_run_start) + comparisons
            order = np.argsort(sort_keys, kind="stable")
            result[indices] = suffixes = suffixes[order]
            suffixes, is_run_start, indices = _filter_tied_suffixes(
                suffixes, run_start_mask(sort_keys[order]), indices
            )
        return result

    def _sort_by_period(self, positions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the suffixes sorted by their first `PERIOD` bytes, and a mask of where that prefix changes."""
        prefixes = self._bytes_at(positions)
        order = np.argsort(prefixes)
        suffixes = positions[order]
        is_run_start = run_start_mask(prefixes[order])
        for depth in range(8, PERIOD, 8):
            _break_ties(suffixes, is_run_start, self._bytes_at(suffixes + depth))
        return suffixes, is_run_start

    def _bytes_at(self, positions: np.ndarray) -> np.ndarray:
        return self._eights[positions].astype(np.uint64)

    def _rank_at(self, positions: np.ndarray) -> np.ndarray:
        """Look up sample ranks. Ranks past the end of the text are negative, so the shorter suffix sorts first."""
        ranks = self._ranks.take(_sample_index(positions), mode="clip")
        out_of_bounds = np.flatnonzero(positions >= self._length)
        ranks[out_of_bounds] = self._length - 1 - positions[out_of_bounds]
        return ranks


def _sample_index(positions: np.ndarray) -> np.ndarray:
    return positions // PERIOD * len(COVER) + _SLOT[positions & (PERIOD - 1)]


def _filter_tied_suffixes(
    suffixes: np.ndarray, is_run_start: np.ndarray, indices: np.ndarray
) -> tuple[np.ndarray, ...]:
    tied = np.flatnonzero(~(is_run_start & np.roll(is_run_start, -1)))
    return suffixes[tied], is_run_start[tied], indices[tied]


def _break_ties(
    suffixes: np.ndarray, is_run_start: np.ndarray, keys: np.ndarray
) -> None:
    """Sort each run of tied suffixes in place by a secondary key. Runs whose keys are all equal are skipped."""
    run_ids = np.cumsum(is_run_start, dtype=np.int32)
    is_split = np.zeros(len(is_run_start) + 1, bool)
    is_split[run_ids[run_start_mask(keys) & ~is_run_start]] = True
    indices = np.flatnonzero(is_split[run_ids])
    key_order = indices[np.argsort(keys[indices])]
    order = key_order[
        np.sort(run_ids[key_order].astype(np.int64) << 32 | np.arange(len(indices)))
        & 0xFFFFFFFF
    ]
    suffixes[indices] = suffixes[order]
    is_run_start[indices] |= run_start_mask(keys[order])
