"""Bin packing by bin completion (Korf, "A new algorithm for optimal bin packing", 2002).

The branch-and-bound search fills one bin at a time, starting with the largest remaining item. It
branches on the undominated completions of that bin and prunes any branch that wastes too much
space to beat the best known solution. That solution is initialized with best-fit decreasing, and
updated whenever best fit completes a promising branch with fewer bins.
"""

from __future__ import annotations

import bisect
import itertools
from collections import Counter
from collections.abc import Iterable, Iterator, Sequence

# The item sizes in a bin. Equal-sized items are interchangeable, so the search tracks only sizes.
Bin = tuple[int, ...]

MAX_SEARCH_STEPS = 100_000


def best_fit_decreasing(sizes: Iterable[int], capacity: int) -> list[Bin]:
    """Place each item, largest first, in the bin with the least free space that still fits it."""
    bins: list[list[int]] = []
    open_bins: list[tuple[int, int]] = []
    for size in sorted(sizes, reverse=True):
        best_fit_index = bisect.bisect_left(open_bins, (size, 0))
        if best_fit_index < len(open_bins):
            free_space, bin_index = open_bins.pop(best_fit_index)
        else:
            free_space, bin_index = capacity, len(bins)
            bins.append([])
        bins[bin_index].append(size)
        if free_space > size:
            bisect.insort(open_bins, (free_space - size, bin_index))
    return [tuple(items) for items in bins]


def bin_count_lower_bound(sizes: Sequence[int], capacity: int) -> int:
    """Return a lower bound on bins, from the total size plus unavoidable waste by large items."""
    small_sizes = sorted((size for size in sizes if 2 * size <= capacity), reverse=True)
    waste = carryover = 0
    for free_space in sorted(capacity - size for size in sizes if 2 * size > capacity):
        while small_sizes and small_sizes[-1] <= free_space:
            carryover += small_sizes.pop()
        waste = waste + max(free_space - carryover, 0)
        carryover = max(carryover - free_space, 0)
    return -(-(sum(sizes) + waste) // capacity)


def pack_by_bin_completion(
    sizes: Sequence[int], capacity: int, max_steps: int = MAX_SEARCH_STEPS
) -> list[Bin]:
    """Pack `sizes` into bins. Each size must be between 1 and `capacity`.

    The packing is optimal if the search finishes within `max_steps`. Otherwise it is the best one
    found so far, which is never worse than best-fit decreasing.
    """
    return _BinCompletionSearch(sizes, capacity, max_steps).run()


class _BinCompletionSearch:
    def __init__(self, sizes: Sequence[int], capacity: int, max_steps: int):
        self._capacity = capacity
        self._steps = max_steps
        self._total = sum(sizes)
        self._floor = bin_count_lower_bound(sizes, capacity)
        self._best = best_fit_decreasing(sizes, capacity)
        self._counts = Counter(sizes)
        # Distinct sizes of the remaining items, in ascending order.
        self._left = sorted(self._counts)

    def run(self) -> list[Bin]:
        filled_bins: list[Bin] = []
        stack = [self._fillings(0)] if self._left else []
        waste = 0
        max_depth = 0
        while stack and len(self._best) > self._floor:
            completion = next(stack[-1], None)
            if completion is not None:
                filled_bins.append(completion)
                waste += self._capacity - sum(completion)
                stack.append(self._fillings(waste))
                continue
            if len(filled_bins) > max_depth or not self._left:
                max_depth = len(filled_bins)
                self._finish_by_best_fit(filled_bins)
            if self._steps <= 0 or not filled_bins:
                break
            stack.pop()
            waste -= self._capacity - sum(filled_bins.pop())
        return self._best

    def _finish_by_best_fit(self, filled_bins: list[Bin]) -> None:
        self._steps -= self._counts.total()
        remaining_bins = best_fit_decreasing(self._counts.elements(), self._capacity)
        if len(filled_bins) + len(remaining_bins) < len(self._best):
            self._best = filled_bins + remaining_bins

    def _spare(self, waste: int) -> int:
        """Return the remaining waste budget for a packing with one bin fewer than the best."""
        return (len(self._best) - 1) * self._capacity - self._total - waste

    def _fillings(self, waste: int) -> Iterator[Bin]:
        """Yield the undominated bin completions for the largest remaining item, fullest first.

        A completion's items stay removed from the remaining items until the generator resumes.
        """
        if not self._left:
            return
        largest = self._left[-1]
        self._take(largest)
        free_space = self._capacity - largest
        reachable_sums = self._reachable_sums(free_space)
        for target_sum in range(free_space, -1, -1):
            if free_space - target_sum > self._spare(waste) or self._steps <= 0:
                break
            if reachable_sums >> target_sum & 1:
                for subset in self._subsets(target_sum, target_sum):
                    if not self._is_dominated(subset, free_space - target_sum):
                        yield (largest, *subset)
        self._put(largest)

    def _reachable_sums(self, free_space: int) -> int:
        """Return a bitset of candidate subset sums of the remaining items, up to `free_space`."""
        sums, mask = 1, (2 << free_space) - 1
        for size in itertools.islice(
            self._left, bisect.bisect_right(self._left, free_space)
        ):
            for _ in range(min(self._counts[size], free_space // size)):
                sums |= (sums << size) & mask
            if sums >> free_space:
                # An exact fit exists, so other sums are rarely needed. Exit early with all bits set.
                return mask
        return sums

    def _subsets(self, target_sum: int, max_size: int) -> Iterator[Bin]:
        """Yield subsets of items up to `max_size` that sum to `target_sum`, larger items first."""
        if target_sum == 0:
            yield ()
            return
        size = min(target_sum, max_size) + 1
        while self._steps > 0 and (index := bisect.bisect_left(self._left, size)):
            size = self._left[index - 1]
            if 0 < target_sum - size < self._left[0]:
                size = target_sum - self._left[0] + 1
                continue
            for count in range(min(self._counts[size], target_sum // size), 0, -1):
                self._steps -= 1
                self._take(size, count)
                for subset in self._subsets(target_sum - size * count, size - 1):
                    yield (size,) * count + subset
                self._put(size, count)

    def _is_dominated(self, items: Bin, slack: int) -> bool:
        """Check whether a remaining item can be added, or replace one smaller item or several items.

        Some optimal packing makes every such swap, so a dominated completion can be pruned.
        """
        single_item_sums = multi_item_sums = 0
        for item in items:
            multi_item_sums |= (single_item_sums | multi_item_sums) << item
            single_item_sums |= 1 << item
        min_sizes = 1 | single_item_sums << 1 | multi_item_sums
        while min_sizes:
            min_size = min_sizes.bit_length() - 1
            min_sizes ^= 1 << min_size
            freed_space = (
                min_size
                if min_size == 0 or multi_item_sums >> min_size & 1
                else min_size - 1
            )
            index = bisect.bisect_left(self._left, min_size)
            if index < len(self._left) and self._left[index] <= freed_space + slack:
                return True
        return False

    def _take(self, size: int, count: int = 1) -> None:
        self._counts[size] -= count
        if not self._counts[size]:
            del self._left[bisect.bisect_left(self._left, size)]

    def _put(self, size: int, count: int = 1) -> None:
        if not self._counts[size]:
            bisect.insort(self._left, size)
        self._counts[size] += count
