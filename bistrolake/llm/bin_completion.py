"""Bin packing by bin completion (Korf, 2002 and 2003), on a histogram of item sizes.

Items of the same size are interchangeable, so a packing is represented by how often each bin *pattern* is used.
The problem size therefore depends only on the bin capacity, not on the number of items.
"""

from collections import Counter, defaultdict
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

# The item sizes in one bin, largest first. In this module, sets of sizes and sums are stored as integer bitmasks.
BinPattern = tuple[int, ...]


class Packing(NamedTuple):
    """The number of bins per pattern, and a lower bound on the number of bins in any packing."""

    bins: Counter[BinPattern]
    lower_bound: int


def best_fit_decreasing(counts: np.ndarray) -> Counter[BinPattern]:
    """Pack ``counts[size]`` items of each size into bins of capacity ``len(counts) - 1`` using best fit decreasing."""
    capacity = len(counts) - 1
    bins_by_space: defaultdict[int, list[tuple[BinPattern, int]]] = defaultdict(list)
    space_mask = 0
    for size in np.flatnonzero(counts)[::-1].tolist():
        remaining = int(counts[size])
        while remaining:
            fit_mask = space_mask >> size
            free_space = (
                size + (fit_mask & -fit_mask).bit_length() - 1 if fit_mask else capacity
            )
            pattern, num_bins = (
                bins_by_space[free_space].pop() if fit_mask else ((), remaining)
            )
            items_per_bin = min(free_space // size, remaining)
            bins_used = min(num_bins, remaining // items_per_bin)
            if fit_mask and bins_used < num_bins:
                bins_by_space[free_space].append((pattern, num_bins - bins_used))
            if not bins_by_space[free_space]:
                space_mask &= ~(1 << free_space)
            bins_by_space[free_space - items_per_bin * size].append(
                (pattern + (size,) * items_per_bin, bins_used)
            )
            space_mask |= 1 << free_space - items_per_bin * size
            remaining -= bins_used * items_per_bin
    pattern_counts: Counter[BinPattern] = Counter()
    for pattern, num_bins in (
        entry for entries in bins_by_space.values() for entry in entries
    ):
        pattern_counts[pattern] += num_bins
    return pattern_counts


def lower_bound(counts: np.ndarray) -> int:
    """Return a lower bound on the number of bins, from the total item size plus unavoidable waste.

    Each item over half the capacity leaves a gap that only smaller items can fill. If the gaps up to a given size
    total more than the items up to that size, the difference is wasted.
    """
    capacity = len(counts) - 1
    sizes = np.arange(len(counts))
    small_sizes = sizes[2 * sizes < capacity]
    waste = np.cumsum(
        (counts[capacity - small_sizes] - counts[small_sizes]) * small_sizes
    ).max()
    return -(-int(counts @ sizes + waste) // capacity)


def is_dominated(completion: BinPattern, waste: int, excluded_mask: int) -> bool:
    """Check whether an excluded item could replace a (possibly empty) subset of ``completion`` without adding waste.

    Such a swap never makes the remaining items harder to pack, so the pattern can be pruned.
    """
    sums, multi_sums = 0, 0
    for size in completion:
        multi_sums |= sums << size
        sums |= (sums | 1) << size
    return bool(multi_sums & excluded_mask) or any(
        (sums | 1) << gain & excluded_mask for gain in range(1, waste + 1)
    )


def _subtract_pattern(
    counts: np.ndarray, pattern: BinPattern, num_bins: int = 1
) -> np.ndarray:
    return counts - num_bins * np.bincount(pattern, minlength=len(counts))


class _BranchAndBoundSearch:
    """Generates search branches within a shared step budget."""

    def __init__(self, max_steps: int):
        self.steps = max_steps

    def _subsets(
        self, items: list[tuple[int, int]], sums: int, total: int, start: int = 0
    ) -> Iterator[BinPattern]:
        """Yield subsets of ``items[start:]`` (descending size/count pairs) that sum to ``total``, large items first."""
        if not total:
            yield ()
            return
        for index in range(start, len(items)):
            size, available = items[index]
            self.steps -= 1
            if self.steps <= 0:
                return
            for copies in range(min(available, total // size), 0, -1):
                if sums >> (remainder := total - copies * size) & 1:
                    yield from (
                        (size,) * copies + tail
                        for tail in self._subsets(items, sums, remainder, index + 1)
                    )

    def branches(self, counts: np.ndarray) -> Iterator[tuple[BinPattern, int]]:
        """Yield ``(pattern, num_bins)`` for each undominated pattern containing the largest item, fullest first.

        Each pattern is tried with as many bins as the items allow, which reaches a full packing quickly, and then
        with one bin, which keeps the search complete.
        """
        largest = int(np.flatnonzero(counts)[-1])
        free_space = len(counts) - 1 - largest
        remaining = _subtract_pattern(counts, (largest,))
        items = [
            (size, int(remaining[size]))
            for size in np.flatnonzero(remaining[: free_space + 1])[::-1].tolist()
        ]
        sums, fit_mask = 1, (2 << free_space) - 1
        for size, available in items:
            for _ in range(min(available, free_space // size)):
                sums |= sums << size & fit_mask
            if sums == fit_mask:
                break
        for total in (
            total for total in range(free_space, -1, -1) if sums >> total & 1
        ):
            for completion in self._subsets(items, sums, total):
                self.steps -= len(counts)
                pattern = (largest, *completion)
                excluded_bits = np.packbits(
                    _subtract_pattern(counts, pattern) > 0, bitorder="little"
                )
                if not is_dominated(
                    completion,
                    free_space - total,
                    int.from_bytes(excluded_bits.tobytes(), "little"),
                ):
                    max_bins = min(
                        int(counts[size]) // copies
                        for size, copies in Counter(pattern).items()
                    )
                    yield from (
                        (pattern, num_bins) for num_bins in dict.fromkeys([max_bins, 1])
                    )


def bin_completion(counts: np.ndarray, max_steps: int = 10_000_000) -> Packing:
    """Return the packing with the fewest bins found by branch and bound in ``max_steps``; never worse than best fit.

    The first incumbent is best fit decreasing. A branch is pruned when its bins plus the lower bound for its remaining
    items cannot beat the incumbent. After each descent, best fit completes the partial packing as a candidate
    incumbent. If the search finishes within budget, the result is optimal and ``lower_bound`` equals its bin count.
    """
    best = best_fit_decreasing(counts)
    min_bins = lower_bound(counts)
    search = _BranchAndBoundSearch(max_steps)
    path: list[tuple[BinPattern, int]] = []
    stack = [search.branches(counts)]
    remaining = counts
    bins_used = 0
    max_depth = 0
    while stack and best.total() > min_bins and search.steps > 0:
        branch = (
            next(stack[-1], None)
            if remaining.any() and bins_used + lower_bound(remaining) < best.total()
            else None
        )
        if branch:
            next_remaining = _subtract_pattern(remaining, *branch)
            if bins_used + branch[1] + lower_bound(next_remaining) < best.total():
                path.append(branch)
                stack.append(search.branches(next_remaining))
                remaining = next_remaining
                bins_used = bins_used + branch[1]
            continue
        if bins_used > max_depth or not remaining.any():
            max_depth = max(max_depth, bins_used)
            candidate = best_fit_decreasing(remaining)
            for pattern, num_bins in path:
                candidate[pattern] += num_bins
            best = min(best, candidate, key=Counter.total)
        stack.pop()
        if path:
            pattern, num_bins = path.pop()
            remaining = _subtract_pattern(remaining, pattern, -num_bins)
            bins_used = bins_used - num_bins
    return Packing(best, best.total() if search.steps > 0 else min_bins)
