"""NumPy helpers for ragged arrays: groups of values stored contiguously in one flat array."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Return each group's start offset, followed by the end offset of the last group."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def group_ids(counts: np.ndarray) -> np.ndarray:
    """Return the group id of each value."""
    return np.repeat(np.arange(len(counts)), counts)


def group_ids_and_positions(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each value's group id and its position within that group."""
    ids = group_ids(counts)
    return ids, np.arange(len(ids)) - counts_to_offsets(counts)[ids]


def run_starts(*keys: np.ndarray) -> np.ndarray:
    """Return the indices where any key differs from its previous element, including index 0."""
    is_run_start = np.ones(len(keys[0]), bool)
    is_run_start[1:] = np.logical_or.reduce([key[1:] != key[:-1] for key in keys])
    return np.flatnonzero(is_run_start)


def slice_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield consecutive slices of total size at most ``limit``; oversized items get their own."""
    offsets, start = counts_to_offsets(sizes), 0
    while start < len(sizes):
        end = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + limit, "right")) - 1,
        )
        yield slice(start, end)
        start = end


def distinct_per_group(
    values: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Sort and deduplicate each group, returning the values and the new group offsets."""
    values = values.copy()
    for start, end in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
        values[start:end].sort()
    unique_indices = run_starts(values, group_ids(np.diff(offsets)))
    return values[unique_indices], np.searchsorted(unique_indices, offsets)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to unsigned 64-bit values."""
    values = values ^ (values >> 30)
    values *= 0xBF58476D1CE4E5B9
    values ^= values >> 27
    values *= 0x94D049BB133111EB
    values ^= values >> 31
    return values


class HashIndex:
    """Index of sorted distinct hashes, with a bitmap prefilter for lookups that mostly miss."""

    def __init__(self, hashes: np.ndarray):
        self.hashes = hashes
        self._mask = (1 << (8 * len(hashes)).bit_length()) - 1
        self._occupied = np.zeros(self._mask + 1, bool)
        self._occupied[hashes & self._mask] = True

    def find(self, probes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices of the matching probes and their positions in ``hashes``."""
        candidates = np.flatnonzero(
            self._occupied[(probes & self._mask).astype(np.intp)]
        )
        positions = np.searchsorted(self.hashes[:-1], probes[candidates])
        is_match = self.hashes[positions] == probes[candidates]
        return candidates[is_match], positions[is_match]
