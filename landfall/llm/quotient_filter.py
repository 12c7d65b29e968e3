"""A counting quotient filter for 64-bit fingerprints, based on Pandey et al., "A General-Purpose Counting Filter"."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np

from landfall.llm.arrays import run_start_mask

_MAX_LOAD = 0.95

FILTER_COLUMNS = "quotient_bits long, occupied binary, run_ends binary, remainders binary, counts binary"


@dataclass(frozen=True)
class QuotientFilter:
    """A hash table that uses a fingerprint's high bits (the quotient) as its home slot and stores only the remainder.

    Remainders with the same quotient form a sorted run, which starts at the home slot or the next free slot.
    One bit per slot marks the `occupied` quotients and another the `run_ends`, so the n-th run belongs to the
    n-th occupied quotient. Fingerprints are stored losslessly, so filters of different sizes can be merged.
    """

    quotient_bits: int
    occupied: bytes
    run_ends: bytes
    remainders: bytes
    counts: bytes

    @classmethod
    def of(cls, fingerprints: np.ndarray) -> QuotientFilter:
        """Build a filter that counts the given fingerprints."""
        return cls._from_sorted(*np.unique(fingerprints, return_counts=True))

    @classmethod
    def merge(cls, filters: Iterable[QuotientFilter]) -> QuotientFilter:
        """Merge filters, summing the counts of each fingerprint."""
        fingerprints, counts = map(
            np.concatenate, zip(*(qf.entries() for qf in filters))
        )
        # Each filter's entries are already sorted, so a stable sort only has to merge them.
        order = np.argsort(fingerprints, kind="stable")
        run_starts = np.flatnonzero(run_start_mask(fingerprints[order]))
        return cls._from_sorted(
            fingerprints[order][run_starts], np.add.reduceat(counts[order], run_starts)
        )

    def entries(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the distinct fingerprints in ascending order, and their counts."""
        counts = np.frombuffer(self.counts, np.int64)
        slots = np.flatnonzero(counts)
        run_indices = np.searchsorted(_set_bit_indices(self.run_ends), slots)
        quotients = _set_bit_indices(self.occupied)[run_indices].astype(np.uint64)
        remainders = np.frombuffer(self.remainders, np.uint64)[slots]
        return quotients << (64 - self.quotient_bits) | remainders, counts[slots]

    @classmethod
    def _from_sorted(
        cls, fingerprints: np.ndarray, counts: np.ndarray
    ) -> QuotientFilter:
        quotient_bits = max(int(len(fingerprints) / _MAX_LOAD).bit_length(), 1)
        quotients = (fingerprints >> (64 - quotient_bits)).astype(np.int64)
        indices = np.arange(len(fingerprints))
        slots = np.maximum.accumulate(quotients - indices) + indices

        n_slots = slots.max(initial=0) + 1
        occupied = np.zeros(n_slots, bool)
        run_ends = np.zeros(n_slots, bool)
        remainders = np.zeros(n_slots, np.uint64)
        slot_counts = np.zeros(n_slots, np.int64)
        occupied[quotients] = True
        run_ends[slots[np.roll(run_start_mask(quotients), -1)]] = True
        remainders[slots] = fingerprints & ((1 << (64 - quotient_bits)) - 1)
        slot_counts[slots] = counts
        arrays = np.packbits(occupied), np.packbits(run_ends), remainders, slot_counts
        return cls(quotient_bits, *(array.tobytes() for array in arrays))


def _set_bit_indices(bitmap: bytes) -> np.ndarray:
    return np.flatnonzero(np.unpackbits(np.frombuffer(bitmap, np.uint8)))
