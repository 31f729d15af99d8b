"""Optimal binary labelling of graph nodes via minimum cut (Greig, Porteous and Seheult, 1989)."""

from __future__ import annotations

from collections.abc import Iterable, Sequence


def find_min_cut_labels(
    gains: Sequence[int], edges: Iterable[tuple[int, int, int]]
) -> list[bool]:
    """Return labels that maximise the ``gains`` of true nodes minus the weights of ``edges`` crossing the cut.

    A positive gain is a capacity from the source and a negative gain is a capacity to the sink. Maximum flow is
    computed with Dinic's algorithm. Nodes reachable from the source in the residual graph are labelled true, which
    gives the optimal labelling with the fewest true nodes.
    """
    terminal_caps = list(gains)
    residual: list[dict[int, int]] = [{} for _ in terminal_caps]
    for u, v, weight in edges:
        residual[u][v] = residual[v][u] = residual[u].get(v, 0) + weight

    while True:
        sources = [node for node, capacity in enumerate(terminal_caps) if capacity > 0]
        levels = _compute_bfs_levels(sources, residual)
        if all(terminal_caps[node] >= 0 for node in levels):
            return [node in levels for node in range(len(terminal_caps))]
        level_graph = {
            node: [n for n in residual[node] if levels.get(n) == depth + 1]
            for node, depth in levels.items()
        }
        for source in sources:
            _push_blocking_flow(source, terminal_caps, residual, level_graph)


def _compute_bfs_levels(
    sources: list[int], residual: list[dict[int, int]]
) -> dict[int, int]:
    """Return the BFS distance from ``sources`` to every reachable node in the residual graph."""
    levels = dict.fromkeys(sources, 0)
    queue = list(sources)
    for node in queue:
        for neighbour, capacity in residual[node].items():
            if capacity and neighbour not in levels:
                levels[neighbour] = levels[node] + 1
                queue.append(neighbour)
    return levels


def _push_blocking_flow(
    source: int,
    terminal_caps: list[int],
    residual: list[dict[int, int]],
    level_graph: dict[int, list[int]],
) -> None:
    """Push flow until ``source`` is saturated or ``level_graph`` has no augmenting path from it, pruning dead ends."""
    path = [source]
    while path and terminal_caps[source] > 0:
        node = path[-1]
        if terminal_caps[node] < 0:
            path_edges = list(zip(path, path[1:]))
            flow = min(
                terminal_caps[source],
                -terminal_caps[node],
                *(residual[tail][head] for tail, head in path_edges),
            )
            terminal_caps[source] -= flow
            terminal_caps[node] += flow
            for tail, head in path_edges:
                residual[tail][head] -= flow
                residual[head][tail] += flow
            path = [source]
        elif not level_graph[node]:
            path.pop()
            if path:
                level_graph[path[-1]].pop()
        elif residual[node][level_graph[node][-1]]:
            path.append(level_graph[node][-1])
        else:
            level_graph[node].pop()
