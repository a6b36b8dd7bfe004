"""NumPy helpers for runs, ranges and hashing."""

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN, _FIRST_MIX, _SECOND_MIX = map(
    np.uint64, (0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB)
)


def hash_columns(columns: Iterable[np.ndarray]) -> np.ndarray:
    """Compute one unsigned 64-bit hash per row from equal-length columns of 64-bit integers."""
    state = np.uint64(0)
    for column in columns:
        state = (state ^ column.view(np.uint64)) + GOLDEN
        state ^= state >> 30
        state *= _FIRST_MIX
        state ^= state >> 27
        state *= _SECOND_MIX
        state ^= state >> 31
    return state


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the end offset of the last."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate `range(start, start + size)` for each start and size."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def find_runs(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and length of each run of equal values."""
    is_start = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=is_start[1:])
    starts = np.flatnonzero(is_start)
    return starts, np.diff(starts, append=len(values))


def run_slices(values: np.ndarray) -> Iterator[slice]:
    return (
        slice(*bounds)
        for bounds in pairwise([*find_runs(values)[0].tolist(), len(values)])
    )


def bounded_slices(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Split items into consecutive slices whose total size, excluding the last item, is at most `limit`."""
    return run_slices(sizes_to_offsets(sizes)[:-1] // limit)


def segment_sums(values: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Sum the integers in each consecutive segment. Segments may be empty."""
    return np.diff(sizes_to_offsets(values)[sizes_to_offsets(sizes)])


def merge_components(
    roots: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Merge the components joined by the edges `left`, `right` and return the updated union-find roots.

    `roots` maps each node to the smallest node in its connected component.
    """
    while (is_unmerged := roots[left] != roots[right]).any():
        left = roots[left[is_unmerged]]
        right = roots[right[is_unmerged]]
        roots = roots.copy()
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while (roots[roots] != roots).any():
            roots = roots[roots]
    return roots
