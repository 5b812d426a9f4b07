"""Bin packing by bin completion (Korf, "An Improved Algorithm for Optimal Bin Packing", 2003).

The search fills one bin at a time, starting with the largest remaining item, and branches over that
bin's undominated completions. Best-fit decreasing provides the initial incumbent. A branch is
pruned once it has wasted too much capacity to use fewer bins than the incumbent.

Sets of sizes are stored as bitmasks, where bit ``s`` represents size ``s``.
"""

from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Iterable, Iterator, Sequence

import numpy as np

Bin = tuple[int, ...]


class _StepLimitExceeded(Exception):
    """Raised when the search exceeds its step limit."""


def pack_bins(sizes: Sequence[int], capacity: int, max_steps: int) -> list[Bin]:
    """Pack ``sizes``, each from 1 to ``capacity``, into as few bins as the search can find.

    The result is optimal if the search ends within ``max_steps``. Otherwise it is the best complete
    packing seen, which is never worse than best-fit decreasing.
    """
    best_packing, min_bins = best_fit_decreasing(sizes, capacity), lower_bound(
        sizes, capacity
    )
    total_size = sum(sizes)
    state, path, branch_stack, total_waste = (
        _SearchState(sizes, capacity, max_steps),
        [],
        [],
        0,
    )

    def get_waste_budget() -> int:
        return (len(best_packing) - 1) * capacity - total_size - total_waste

    try:
        while len(best_packing) > min_bins:
            if len(branch_stack) == len(path):
                branch_stack.append(state.fillings(get_waste_budget()))
            completion = next(branch_stack[-1], None)
            # Completions are ordered by increasing waste, so backtrack once one exceeds the budget.
            if completion and capacity - sum(completion) <= get_waste_budget():
                state.take(completion)
                path.append(completion)
                total_waste += capacity - sum(completion)
                if not state.in_stock:
                    best_packing = list(path)
            elif path:
                branch_stack.pop()
                total_waste -= capacity - sum(path[-1])
                state.put_back(path.pop())
            else:
                break
    except _StepLimitExceeded:
        remaining_bins = best_fit_decreasing(state.stock.elements(), capacity)
        best_packing = min(best_packing, path + remaining_bins, key=len)
    return best_packing


def best_fit_decreasing(sizes: Iterable[int], capacity: int) -> list[Bin]:
    """Put each item, largest first, into the fullest bin that has room for it."""
    bins: list[list[int]] = []
    open_bins: list[tuple[int, int]] = []
    for size in sorted(sizes, reverse=True):
        best_fit = bisect_left(open_bins, (size, 0))
        free_space, bin_index = (
            open_bins.pop(best_fit)
            if best_fit < len(open_bins)
            else (capacity, len(bins))
        )
        if bin_index == len(bins):
            bins.append([])
        bins[bin_index].append(size)
        if free_space > size:
            insort(open_bins, (free_space - size, bin_index))
    return [tuple(items) for items in bins]


def lower_bound(sizes: Sequence[int], capacity: int) -> int:
    """Compute Martello and Toth's L2 lower bound on the number of bins.

    The bound accounts for unavoidable waste: for any ``t`` up to half the capacity, an item that
    leaves less than ``t`` free cannot share its bin with an item of size ``t`` or more.
    """
    sorted_sizes = np.sort(np.asarray(sizes, np.int64))
    prefix_sums = np.concatenate([[0], np.cumsum(sorted_sizes)])
    thresholds = np.unique(np.append(sorted_sizes[2 * sorted_sizes <= capacity], 0))
    medium_start, large_start = np.searchsorted(
        sorted_sizes, [thresholds, capacity - thresholds + 1]
    )
    bins_needed = (
        len(sorted_sizes)
        - large_start
        - (prefix_sums[medium_start] - prefix_sums[large_start]) // capacity
    )
    return int(max(bins_needed.max(), np.count_nonzero(2 * sorted_sizes > capacity)))


class _SearchState:
    """Tracks the unpacked items and the remaining step budget."""

    def __init__(self, sizes: Sequence[int], capacity: int, max_steps: int):
        self.stock = Counter(sizes)
        self.in_stock = sum(1 << size for size in self.stock)
        self._capacity, self._steps = capacity, max_steps

    def take(self, items: Bin) -> None:
        for size in items:
            self.stock[size] -= 1
            if not self.stock[size]:
                self.in_stock ^= 1 << size

    def put_back(self, items: Bin) -> None:
        for size in items:
            self.stock[size] += 1
            self.in_stock |= 1 << size

    def fillings(self, max_waste: int) -> Iterator[Bin]:
        """Yield undominated bins containing the largest item, ordered by waste, then item count.

        Before resuming the iterator, callers must restore ``stock`` to its state when iteration
        began.
        """
        if not self.in_stock:
            return
        largest = self._largest_up_to(self._capacity)
        smallest = (self.in_stock & -self.in_stock).bit_length() - 1
        free_space = self._capacity - largest
        for waste in range(min(max_waste, free_space) + 1):
            for count in self._counts(free_space - waste, largest):
                for subset in self._subsets(
                    free_space - waste, count, smallest, largest, largest
                ):
                    if not self._is_dominated(largest, subset, waste):
                        yield largest, *subset

    def _counts(self, total: int, reserved_size: int) -> Iterator[int]:
        """Yield 0, 1, 2, ... while that many of the smallest available items fit in ``total``."""
        count, remaining_mask = 0, self.in_stock
        yield count
        while remaining_mask:
            size = (remaining_mask & -remaining_mask).bit_length() - 1
            for _ in range(self.stock[size] - (size == reserved_size)):
                count, total = count + 1, total - size
                if total < 0:
                    return
                yield count
            remaining_mask ^= 1 << size

    def _subsets(
        self, total: int, count: int, min_size: int, max_size: int, reserved_size: int
    ) -> Iterator[Bin]:
        """Yield subsets of ``count`` available items in the size range that sum to ``total``."""
        self._steps -= 1
        if self._steps < 0:
            raise _StepLimitExceeded
        if count == 0:
            if total == 0:
                yield ()
            return
        size = self._largest_up_to(min(max_size, total - (count - 1) * min_size))
        while size and size * count >= total:
            available = self.stock[size] - (size == reserved_size)
            for copies in range(min(available, count, total // size), 0, -1):
                remainder = total - copies * size
                for subset in self._subsets(
                    remainder, count - copies, min_size, size - 1, reserved_size
                ):
                    yield (size,) * copies + subset
            size = self._largest_up_to(size - 1)

    def _is_dominated(self, reserved_size: int, other_sizes: Bin, waste: int) -> bool:
        """Check whether an excluded item can be added or swapped in to improve the bin."""
        excluded_mask = self.in_stock
        for size, used_count in Counter((reserved_size, *other_sizes)).items():
            if used_count == self.stock[size]:
                excluded_mask ^= 1 << size
        single_sizes = multi_item_sums = 0
        for size in other_sizes:
            multi_item_sums |= (multi_item_sums | single_sizes) << size
            single_sizes |= 1 << size
        # An equal-size swap dominates only if it replaces several items, not a single one.
        dominating_sizes = multi_item_sums
        subset_sums = 1 | single_sizes | multi_item_sums
        for extra in range(1, waste + 1):
            dominating_sizes |= subset_sums << extra
        return bool(dominating_sizes & excluded_mask)

    def _largest_up_to(self, limit: int) -> int:
        """Return the largest unpacked size that is at most ``limit``, or 0 if there is none."""
        return max(0, (self.in_stock & ((2 << max(0, limit)) - 1)).bit_length() - 1)
