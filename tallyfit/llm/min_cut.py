"""Minimum-cost binary labelling of a small graph using max-flow/min-cut."""

from collections.abc import Iterable, Sequence


def find_source_side(
    terminal_capacities: Sequence[int], edges: Iterable[tuple[int, int, int]]
) -> list[bool]:
    """Return a mask of the minimum cut's source-side nodes, choosing the smallest set on ties.

    A positive terminal capacity runs from the source to that node, and a negative one from the node
    to the sink. Each edge (a, b, capacity) is undirected. Every iteration runs a breadth-first
    search from all nodes with excess supply and pushes flow along each augmenting path found.
    """
    excess = list(terminal_capacities)
    residual: list[dict[int, int]] = [{} for _ in excess]
    for a, b, capacity in edges:
        residual[a][b] = residual[b][a] = residual[a].get(b, 0) + capacity

    while True:
        bfs_order = [node for node, supply in enumerate(excess) if supply > 0]
        parents = dict.fromkeys(bfs_order)
        for node in bfs_order:
            for neighbour, capacity in residual[node].items():
                if capacity and neighbour not in parents:
                    parents[neighbour] = node
                    bfs_order.append(neighbour)
        if all(excess[node] >= 0 for node in bfs_order):
            return [node in parents for node in range(len(excess))]
        _augment_tree_paths(bfs_order, parents, excess, residual)


def _augment_tree_paths(
    bfs_order: list[int],
    parents: dict,
    excess: list[int],
    residual: list[dict[int, int]],
) -> None:
    """Augment along all paths of the BFS trees at once, in time linear in their size."""
    demand = {node: max(-excess[node], 0) for node in bfs_order}
    for node in reversed(bfs_order):
        if (parent := parents[node]) is not None:
            demand[node] = min(demand[node], residual[parent][node])
            demand[parent] += demand[node]
    for node in bfs_order:
        if (parent := parents[node]) is not None and excess[parent] > 0:
            flow = min(demand[node], excess[parent])
            excess[parent] -= flow
            excess[node] += flow
            residual[parent][node] -= flow
            residual[node][parent] += flow
