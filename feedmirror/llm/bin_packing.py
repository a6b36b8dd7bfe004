"""Bin packing over a histogram of item lengths.

Lengths are bounded by the bin capacity, so the input stays small regardless of the number of items. So does the
output: a list of packing patterns, each with the number of bins that use it.
"""

from bisect import bisect_left, bisect_right, insort
from collections import Counter, defaultdict
from collections.abc import Mapping
from itertools import islice
from typing import NamedTuple

import numpy as np


class BinGroup(NamedTuple):
    """A group of `count` identical bins, each holding `n` items of `length` for every `(length, n)` in `pattern`."""

    pattern: tuple[tuple[int, int], ...]
    count: int


def plan_bins(histogram: Mapping[int, int], capacity: int) -> list[BinGroup]:
    fixed_bins, remainder = fix_dominant_sets(histogram, capacity)
    return fixed_bins + best_fit_decreasing(remainder, capacity)


def fix_dominant_sets(
    histogram: Mapping[int, int], capacity: int
) -> tuple[list[BinGroup], Counter]:
    """Return bins of up to three items that are guaranteed to be in some optimal packing, and the remaining items.

    Implements the reduction of Martello and Toth, "Lower bounds and reduction procedures for the bin packing problem"
    (1990). Set A dominates set B if B's items can be packed into bins the size of A's items, so swapping B for A never
    worsens the packing. A set stays dominant as items are removed, so it is fixed as many times as its counts allow.
    """
    inventory = _ItemInventory(histogram)
    fixed_bins = []
    while True:
        n_fixed = len(fixed_bins)
        for length in inventory.lengths[::-1]:
            while inventory.counts[length]:
                inventory.add(length, -1)
                dominant_items = _find_dominant_items(inventory, capacity - length)
                inventory.add(length, 1)
                if dominant_items is None:
                    break
                pattern = tuple(Counter([length, *dominant_items]).items())
                fixed_bins.append(
                    BinGroup(
                        pattern, min(inventory.counts[item] // n for item, n in pattern)
                    )
                )
                for item, n in pattern:
                    inventory.add(item, -n * fixed_bins[-1].count)
        if len(fixed_bins) == n_fixed:
            return fixed_bins, +inventory.counts


def best_fit_decreasing(histogram: Mapping[int, int], capacity: int) -> list[BinGroup]:
    """Pack each item, longest first, into the fullest bin that it fits in. Identical bins are filled as a batch."""
    bins_by_free_space: dict[int, list[BinGroup]] = defaultdict(
        list, {capacity: [BinGroup((), sum(histogram.values()))]}
    )
    free_spaces = [capacity]

    def add_bin_group(group: BinGroup, free_space: int) -> None:
        if group.count:
            bins_by_free_space[free_space].append(group)
            insort(free_spaces, free_space)

    for length, n_remaining in sorted(histogram.items(), reverse=True):
        while n_remaining:
            free_space = free_spaces.pop(bisect_left(free_spaces, length))
            pattern, count = bins_by_free_space[free_space].pop()
            # A bin remains the best fit after receiving an item, so add as many items as it can hold.
            items_per_bin = min(free_space // length, n_remaining)
            bins_used = min(count, n_remaining // items_per_bin)
            add_bin_group(
                BinGroup((*pattern, (length, items_per_bin)), bins_used),
                free_space - items_per_bin * length,
            )
            add_bin_group(BinGroup(pattern, count - bins_used), free_space)
            n_remaining -= bins_used * items_per_bin
    return [
        group
        for _, groups in sorted(bins_by_free_space.items())
        for group in groups
        if group.pattern
    ]


class _ItemInventory:
    def __init__(self, histogram: Mapping[int, int]):
        self.counts = +Counter(histogram)
        self.lengths = sorted(self.counts)

    def add(self, length: int, n: int) -> None:
        if not self.counts[length]:
            insort(self.lengths, length)
        self.counts[length] += n
        if not self.counts[length]:
            del self.lengths[bisect_left(self.lengths, length)]

    def longest(self, free_space: int, beside: int = 0) -> int:
        """Return the longest item that still fits after packing one of length `beside`, or 0 if none does."""
        end = bisect_right(self.lengths, free_space - beside)
        candidates = self.lengths[max(end - 2, 0) : end]
        return max(
            (item for item in candidates if self.counts[item] > (item == beside)),
            default=0,
        )

    def any_fit(self, n: int, free_space: int, longer_than: int = 0) -> bool:
        """Return whether some `n` items longer than `longer_than` fit together in `free_space`."""
        start = bisect_right(self.lengths, longer_than)
        sorted_items = (
            item
            for item in self.lengths[start : start + n]
            for _ in range(min(self.counts[item], n))
        )
        shortest = list(islice(sorted_items, n))
        return len(shortest) == n and sum(shortest) <= free_space

    def longest_pair(self, free_space: int) -> int:
        """Return the largest combined length of two items that fit in `free_space`, or 0 if no pair fits."""
        lengths = np.array(self.lengths[: bisect_right(self.lengths, free_space)])
        shorter = lengths[: np.searchsorted(lengths, free_space // 2, "right")]
        longer = lengths[np.searchsorted(lengths, free_space - shorter, "right") - 1]
        if len(shorter) and longer[-1] == shorter[-1] and self.counts[shorter[-1]] < 2:
            shorter, longer = shorter[:-1], longer[:-1]
        return int((shorter + longer).max(initial=0))


def _find_dominant_items(
    inventory: _ItemInventory, free_space: int
) -> tuple[int, ...] | None:
    """Return up to two items that dominate every other set that fits in `free_space`, or None if there are none."""
    first = inventory.longest(free_space)
    if not first:
        return ()
    if first == free_space:
        return (first,)
    if inventory.any_fit(3, free_space):
        return None
    if inventory.longest_pair(free_space) <= first:
        return (first,)
    second = inventory.longest(free_space, beside=first)
    return (
        (first, second)
        if second and not inventory.any_fit(2, free_space, longer_than=second)
        else None
    )
