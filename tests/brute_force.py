"""Brute-force reference implementations for testing the geometric operators."""

from __future__ import annotations

import math
from collections.abc import Hashable, Iterable, Sequence
from itertools import combinations


def linked_sets(nodes: Iterable[Hashable], edges: Iterable[tuple]) -> set[frozenset]:
    component_by_node = {node: frozenset([node]) for node in nodes}
    for left, right in edges:
        if right not in component_by_node[left]:
            merged = component_by_node[left] | component_by_node[right]
            component_by_node.update(dict.fromkeys(merged, merged))
    return set(component_by_node.values())


def cluster_by_distance(
    points: Sequence[Sequence[float]], max_distance: float
) -> set[frozenset]:
    indices = range(len(points))
    edges = (
        (a, b)
        for a, b in combinations(indices, 2)
        if math.dist(points[a], points[b]) <= max_distance
    )
    return linked_sets(indices, edges)


def group_by_label(pairs: Iterable[tuple]) -> set[frozenset]:
    """Group (member, label) pairs into sets of members with the same label."""
    groups = {}
    for member, label in pairs:
        groups.setdefault(label, set()).add(member)
    return set(map(frozenset, groups.values()))


def distance_to_segment(point: complex, start: complex, end: complex) -> float:
    fraction = (
        0 if start == end else min(1, max(0, ((point - start) / (end - start)).real))
    )
    return abs(point - start - fraction * (end - start))


def douglas_peucker_count(line: Sequence[complex], tolerance: float) -> int:
    """Return the number of points retained by the standard Douglas-Peucker algorithm."""
    distances = [distance_to_segment(point, line[0], line[-1]) for point in line]
    if max(distances) <= tolerance:
        return min(2, len(line))
    pivot = distances.index(max(distances))
    return (
        douglas_peucker_count(line[: pivot + 1], tolerance)
        + douglas_peucker_count(line[pivot:], tolerance)
        - 1
    )
