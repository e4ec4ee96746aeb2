"""Compute the minimum s-t cut of a single page's block graph."""

from __future__ import annotations

from collections.abc import Iterable, Sequence


def find_min_cut(
    terminals: Sequence[int], edges: Iterable[Sequence[int]]
) -> list[bool]:
    """Return a mask of the source-side nodes in the minimum cut with the smallest source side.

    A positive terminal value is a capacity from the source; a negative one is a capacity to the
    sink. ``edges`` are undirected (node, node, capacity). Flow is pushed from each node in turn
    along shortest augmenting paths. When no path remains, every node visited by the breadth-first
    search is permanently assigned to the source side.
    """
    excess = list(terminals)
    residual = [{} for _ in excess]
    for u, v, capacity in edges:
        residual[u][v] = residual[v][u] = residual[u].get(v, 0) + capacity
    is_source_side = [False] * len(excess)
    for start in range(len(excess)):
        while excess[start] > 0 and not is_source_side[start]:
            parents, queue = {start: None}, [start]
            for node in queue:
                if excess[node] < 0:
                    _augment(residual, excess, parents, node)
                    break
                for neighbour, residual_capacity in residual[node].items():
                    if (
                        residual_capacity
                        and neighbour not in parents
                        and not is_source_side[neighbour]
                    ):
                        parents[neighbour] = node
                        queue.append(neighbour)
            else:
                for node in queue:
                    is_source_side[node] = True
    return is_source_side


def _augment(residual: list[dict], excess: list[int], parents: dict, end: int) -> None:
    path, start = [], end
    while parents[start] is not None:
        path.append((parents[start], start))
        start = parents[start]
    flow = min(excess[start], -excess[end], *(residual[u][v] for u, v in path))
    for u, v in path:
        residual[u][v] -= flow
        residual[v][u] += flow
    excess[start] -= flow
    excess[end] += flow
