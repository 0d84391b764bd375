"""Bipartite matching for small inputs that fit in a single row."""

import sys
from collections.abc import Sequence

from pyspark import cloudpickle

# Pickle this module by value, so the package does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def lexicographic_max_matching(candidates: Sequence[set[str]]) -> list[str | None]:
    """Assign as many positions as possible one of their candidate items, using each item at most once.

    Among the maximum matchings, return the lexicographically smallest: each position in order takes its smallest
    feasible candidate, and is ``None`` only if it has none.
    """
    matching: list[str | None] = []
    for position, items in enumerate(candidates):
        used = set(matching)
        target_size = _max_matching_size(candidates[position:], used) - 1
        remaining = candidates[position + 1 :]
        feasible = (
            item
            for item in sorted(items - used)
            if _max_matching_size(remaining, used | {item}) == target_size
        )
        matching.append(next(feasible, None))
    return matching


def _max_matching_size(
    candidates: Sequence[set[str]], excluded: set[str | None]
) -> int:
    """Return the size of a maximum matching without the ``excluded`` items, using augmenting paths."""
    position_by_item: dict[str, int] = {}

    def try_augment(position: int, visited: set[str | None]) -> bool:
        for item in candidates[position]:
            if item not in visited:
                visited.add(item)
                if item not in position_by_item or try_augment(
                    position_by_item[item], visited
                ):
                    position_by_item[item] = position
                    return True
        return False

    return sum(
        try_augment(position, set(excluded)) for position in range(len(candidates))
    )
