"""Numpy steps that several operators share inside their tasks."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

_BASE = 0x9E3779B97F4A7C13
_INVERSE_BASE = pow(_BASE, -1, 1 << 64)


def mix64(values: np.ndarray) -> np.ndarray:
    """A one-to-one mix of 64-bit values in which every bit depends on all others (the finish of SplitMix64)."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def rolling_hashes(values: np.ndarray, width: int) -> np.ndarray:
    """The Rabin-Karp hash of every `width` consecutive values: their polynomial, modulo 2**64."""
    n_windows = max(len(values) - width + 1, 0)
    terms = np.cumprod(np.full(len(values), _BASE, np.uint64))
    terms *= values
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(terms, out=sums[1:])
    hashes = sums[width:] - sums[:n_windows]
    hashes *= np.cumprod(np.full(n_windows, _INVERSE_BASE, np.uint64))
    return hashes


def window_minima(values: np.ndarray, width: int) -> np.ndarray:
    """The least of every `width` consecutive values."""
    reach = 1
    while reach < width:
        step = min(reach, width - reach)
        values = np.minimum(values[:-step], values[step:])
        reach += step
    return values


def run_start_mask(*columns: np.ndarray) -> np.ndarray:
    """Which rows differ from the row before them in some column. The first row does."""
    heads = np.zeros(len(columns[0]), bool)
    heads[:1] = True
    for column in columns:
        heads[1:] |= column[1:] != column[:-1]
    return heads


def run_bounds(heads: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each run starts, and where it stops, given its `run_heads`."""
    bounds = np.append(np.flatnonzero(heads), len(heads))
    return bounds[:-1], bounds[1:]


def lengths_to_offsets(lengths: np.ndarray | list[int]) -> np.ndarray:
    """Where pieces of these lengths start when laid end to end, followed by where the last one stops."""
    return np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))


def concat_ranges(starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
    """All numbers from each start up to its stop, one range after another."""
    offsets = lengths_to_offsets(stops - starts)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], stops - starts)


def to_list_array(offsets: np.ndarray, values: np.ndarray | pa.Array) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)
