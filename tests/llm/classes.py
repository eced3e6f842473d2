"""Brute-force reference implementation of connected components."""

from collections.abc import Callable, Iterable
from itertools import combinations


def brute_force_components(
    ids: Iterable[int], is_linked: Callable[[int, int], bool]
) -> dict[int, tuple[int, int]]:
    """Map each ID to its degree and the smallest ID in its connected component, by comparing all pairs."""
    neighbors = {node: [] for node in sorted(ids)}
    for left, right in combinations(neighbors, 2):
        if is_linked(left, right):
            neighbors[left].append(right)
            neighbors[right].append(left)
    roots = {}
    for root in neighbors:
        stack = [root]
        while stack:
            if (node := stack.pop()) not in roots:
                roots[node] = root
                stack += neighbors[node]
    return {node: (len(neighbors[node]), roots[node]) for node in neighbors}
