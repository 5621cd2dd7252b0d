"""Brute-force reference implementations of the graph operators."""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterable, Sequence
from itertools import combinations


def groups_of(edges: Iterable[Sequence]) -> set[frozenset]:
    """Return the connected components of an undirected edge list."""
    neighbours = defaultdict(set)
    for src, dst in edges:
        neighbours[src].add(dst)
        neighbours[dst].add(src)
    components = set()
    while neighbours:
        component = set()
        frontier = {next(iter(neighbours))}
        while frontier:
            component |= frontier
            frontier = (
                set().union(*(neighbours.pop(node) for node in frontier)) - component
            )
        components.add(frozenset(component))
    return components


def find_nearby_pairs(
    events: Sequence[Sequence], max_km: float, max_gap_ms: int
) -> list[tuple]:
    """Return id pairs of `id, time, longitude, latitude` rows within both thresholds."""
    return [
        (left[0], right[0])
        for left, right in combinations(events, 2)
        if abs(left[1] - right[1]) <= max_gap_ms
        and _great_circle_km(*left[2:4], *right[2:4]) <= max_km
    ]


def _great_circle_km(*degrees: float) -> float:
    lon1, lat1, lon2, lat2 = map(math.radians, degrees)
    lon_term = math.cos(lat1) * math.cos(lat2) * math.sin((lon2 - lon1) / 2) ** 2
    return 2 * 6_371 * math.asin(math.sqrt(math.sin((lat2 - lat1) / 2) ** 2 + lon_term))
