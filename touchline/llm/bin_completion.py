"""Bin packing by bin completion, based on Korf, "A New Algorithm for Optimal Bin Packing" (2002).

The branch-and-bound search fills one bin at a time, starting from the largest remaining item and branching over the
bin's undominated completions. A branch is pruned once it wastes too much capacity to improve on the best known
packing, which is initialized with best-fit decreasing. Items are represented by their sizes, and a packing is a list
of bins.
"""

from bisect import bisect_left, bisect_right, insort
from collections.abc import Iterator, Sequence
from itertools import count

import numpy as np

EXTRA_SEARCH_STEPS = 500


def pack_bins(
    sizes: Sequence[int], capacity: int, spare_steps: int | None = EXTRA_SEARCH_STEPS
) -> list[list[int]]:
    """Pack items of size 1 to ``capacity``, minimizing the bin count. Never uses more bins than best-fit decreasing.

    The search budget is one completion per item plus ``spare_steps``, or unlimited if that is None. If the search
    finishes before the budget is exhausted, the packing is optimal.
    """
    best_packing = best_fit_decreasing(sizes, capacity)
    total_size = sum(sizes)
    lower_bound = bin_count_lower_bound(sizes, capacity)
    remaining = sorted(sizes)
    bins: list[list[int]] = []
    branches: list[Iterator[list[int]]] = []
    waste = 0
    for _ in count() if spare_steps is None else range(len(sizes) + spare_steps):
        if len(best_packing) == lower_bound:
            break
        waste_budget = (len(best_packing) - 1) * capacity - total_size - waste
        if len(branches) == len(bins):
            branches.append(iter_bin_completions(remaining, capacity))
        completion = next(branches[-1], None)
        if completion is None or capacity - sum(completion) > waste_budget:
            # Backtrack: completions are ordered by increasing waste, so no later one can fit the budget.
            branches.pop()
            if not bins:
                break
            waste -= capacity - sum(bins[-1])
            _restore_items(remaining, bins.pop())
            continue
        for size in completion:
            del remaining[bisect_left(remaining, size)]
        if not remaining:
            best_packing = [*bins, completion]
        if not remaining or is_dominated(completion, remaining, capacity):
            _restore_items(remaining, completion)
        else:
            bins.append(completion)
            waste += capacity - sum(completion)
    return best_packing


def best_fit_decreasing(sizes: Sequence[int], capacity: int) -> list[list[int]]:
    """Pack items in decreasing size order, placing each in the fullest bin that can hold it."""
    bins: list[list[int]] = []
    residuals: list[tuple[int, int]] = []
    for size in sorted(sizes, reverse=True):
        position = bisect_left(residuals, (size, 0))
        if position == len(residuals):
            residuals.append((capacity, len(bins)))
            bins.append([])
        residual, bin_index = residuals.pop(position)
        bins[bin_index].append(size)
        insort(residuals, (residual - size, bin_index))
    return bins


def bin_count_lower_bound(sizes: Sequence[int], capacity: int) -> int:
    """Return a lower bound on the number of bins.

    The bound relaxes the problem: items of up to half the capacity may be split, but only across bins where they
    would also fit whole.
    """
    small_items = sorted((size for size in sizes if 2 * size <= capacity), reverse=True)
    waste = carryover = 0
    for residual in sorted(capacity - size for size in sizes if 2 * size > capacity):
        while small_items and small_items[-1] <= residual:
            carryover += small_items.pop()
        waste += max(residual - carryover, 0)
        carryover = max(carryover - residual, 0)
    return -(-(sum(sizes) + waste) // capacity)


def iter_bin_completions(remaining: list[int], capacity: int) -> Iterator[list[int]]:
    """Yield every distinct bin containing the largest of the sorted items, fullest first, then by largest items.

    The search keeps one generator open per filled bin, so a generator holds no per-item state and no copy of
    ``remaining``. The list may be mutated between yields, but must be restored before the generator is resumed.
    """
    selected = [remaining[-1]]
    residual = capacity - remaining[-1]
    n_items = min(bisect_right(remaining, residual), len(remaining) - 1)
    prefix_lengths = _subset_sum_prefix_lengths(remaining[:n_items], residual)
    for target in range(len(prefix_lengths) - 1, -1, -1):
        stack = [(1, target, n_items)]
        while stack:
            n_selected, deficit, limit = stack.pop()
            del selected[n_selected:]
            if not deficit:
                yield selected.copy()
            elif prefix_lengths[deficit] <= (
                limit := bisect_right(remaining, deficit, 0, limit)
            ):
                selected.append(size := remaining[limit - 1])
                stack.append((n_selected, deficit, bisect_left(remaining, size)))
                stack.append((n_selected + 1, deficit - size, limit - 1))


def is_dominated(completion: list[int], remaining: list[int], capacity: int) -> bool:
    """Return whether an item in sorted ``remaining`` can replace some of the bin's smaller items without adding waste.

    Making that swap in any packing gives one that is no worse, so a dominated completion can be pruned.
    """
    slack = capacity - sum(completion)
    item_sizes, subset_sums = set(), set()
    for size in completion[1:]:
        subset_sums |= {size + partial_sum for partial_sum in item_sizes | subset_sums}
        item_sizes.add(size)
    item_ranges = ((size + 1, size + slack) for size in (0, *item_sizes))
    subset_ranges = ((size, size + slack) for size in subset_sums)
    return any(
        bisect_left(remaining, low) < bisect_right(remaining, high)
        for ranges in (item_ranges, subset_ranges)
        for low, high in ranges
    )


def _subset_sum_prefix_lengths(items: list[int], max_sum: int) -> np.ndarray:
    """For each sum, return the smallest n such that a subset of the first n sorted items adds up to it.

    The table ends at the largest reachable sum within ``max_sum``, and unreachable sums map to ``len(items) + 1``.
    It lets the enumeration skip every infeasible branch.
    """
    prefix_lengths = np.full(
        max_sum + 1, len(items) + 1, np.min_scalar_type(len(items) + 1)
    )
    prefix_lengths[0] = n_items = 0
    # Bitsets of sums: bit s is set if the sum s is in the set.
    reached, unreached = 1, (2 << max_sum) - 2
    while unreached and n_items < len(items):
        new_sums = reached << items[n_items] & unreached
        # If an item adds no new sums, neither will other items of the same size, so skip them.
        n_items = (
            n_items + 1 if new_sums else bisect_right(items, items[n_items], n_items)
        )
        while new_sums:
            end = new_sums.bit_length()
            start = (new_sums ^ ((1 << end) - 1)).bit_length()
            prefix_lengths[start:end], run_mask = n_items, new_sums >> start << start
            reached = reached | run_mask
            unreached = unreached ^ run_mask
            new_sums = new_sums ^ run_mask
    return prefix_lengths[: reached.bit_length()]


def _restore_items(remaining: list[int], completion: list[int]) -> None:
    for size in completion:
        insort(remaining, size)
