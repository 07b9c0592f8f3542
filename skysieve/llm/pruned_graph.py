"""Build and search the robust-pruned directed graph of a single shard.

Based on Subramanya et al., "DiskANN", 2019. A graph is a matrix of out-neighbours padded with -1.
Search and pruning are vectorized, with one matrix row per query or node.
"""

import numpy as np

from skysieve.llm.batches import positions_within_groups

ROWS_PER_BATCH = 256

# Number of nodes expanded per search iteration.
_STRIDE = 4


def build_graph(points: np.ndarray, degree: int, beam: int, alpha: float) -> np.ndarray:
    """Build the graph by inserting points in order, doubling the batch size up to 1/16 of them.

    A greedy search of the current graph finds candidate neighbours for each new point, and
    `robust_prune` selects among them. Each selected neighbour gets a reverse edge and is re-pruned.
    """
    graph = np.full((len(points), degree), -1, np.int32)
    n_inserted = 1
    half_sq_norms = np.einsum("ij,ij->i", points, points) / 2
    while n_inserted < len(points):
        batch = np.arange(
            n_inserted,
            min(len(points), n_inserted + min(n_inserted, len(points) // 16 + 1)),
        )
        entry_nodes = np.arange(min(n_inserted, beam))
        candidates = beam_search(
            points, half_sq_norms, graph, entry_nodes, points[batch], beam
        )
        graph[batch] = robust_prune(points, batch, candidates, degree, alpha)
        targets, sources = _reversed(points, batch, graph[batch])
        target_candidates = np.hstack([graph[targets], sources])
        graph[targets] = robust_prune(points, targets, target_candidates, degree, alpha)
        n_inserted += len(batch)
    return graph


def beam_search(
    points: np.ndarray,
    penalties: np.ndarray,
    graph: np.ndarray,
    entry_nodes: np.ndarray,
    queries: np.ndarray,
    beam: int,
) -> np.ndarray:
    """Return each query's top ``beam`` nodes by inner product minus penalty, best first.

    Using half of each point's squared norm as its penalty ranks nodes by Euclidean distance.
    """
    if len(queries) > ROWS_PER_BATCH:
        batches = np.array_split(queries, -(-len(queries) // ROWS_PER_BATCH))
        return np.vstack(
            [
                beam_search(points, penalties, graph, entry_nodes, q, beam)
                for q in batches
            ]
        )
    rows = np.arange(len(queries))[:, None]
    seen = np.zeros((len(queries), len(points) + 1), bool)
    seen[:, entry_nodes] = seen[:, -1] = True
    nodes = np.full((len(queries), beam), -1)
    costs = np.full((len(queries), beam), np.inf, "f4")
    pending = np.zeros(nodes.shape, bool)
    new_nodes = np.tile(entry_nodes, (len(queries), 1))
    new_costs = penalties[entry_nodes] - queries @ points[entry_nodes].T
    while True:
        costs = np.hstack([costs, new_costs])
        best = np.argsort(costs, axis=1)[:, :beam]
        costs = costs[rows, best]
        nodes = np.hstack([nodes, new_nodes])[rows, best]
        pending = np.hstack([pending, new_nodes >= 0])[rows, best]
        if not pending.any():
            return nodes
        discovered = []
        for _ in range(_STRIDE):
            beam_idx = pending.argmax(axis=1)[:, None]
            neighbours = graph[nodes[rows, beam_idx][:, 0]]
            neighbours = np.where(
                pending[rows, beam_idx] & ~seen[rows, neighbours], neighbours, -1
            )
            pending[rows, beam_idx], seen[rows, neighbours] = False, True
            discovered.append(neighbours)
        new_nodes = -np.sort(-np.hstack(discovered), axis=1)
        new_nodes = new_nodes[:, : (new_nodes >= 0).sum(axis=1).max()]
        inner_products = (points.take(new_nodes, axis=0) @ queries[:, :, None])[:, :, 0]
        new_costs = np.where(
            new_nodes >= 0, penalties[new_nodes] - inner_products, np.inf
        )


def robust_prune(
    points: np.ndarray,
    nodes: np.ndarray,
    candidates: np.ndarray,
    degree: int,
    alpha: float,
) -> np.ndarray:
    """Select up to ``degree`` diverse neighbours for each node from its row of candidates.

    Candidates are considered nearest first, and skipped if they are closer to an already selected
    neighbour than to the node. A second pass fills the remaining slots, skipping only candidates
    that are ``alpha`` times closer to a selected neighbour.
    """
    if len(nodes) > ROWS_PER_BATCH:
        batches = np.array_split(
            np.arange(len(nodes)), -(-len(nodes) // ROWS_PER_BATCH)
        )
        selected = [
            robust_prune(points, nodes[b], candidates[b], degree, alpha)
            for b in batches
        ]
        return np.vstack(selected)
    candidates = -np.sort(-candidates, axis=1)
    candidates = candidates[:, : max(1, (candidates >= 0).sum(axis=1).max())]
    offsets = points.take(candidates, axis=0) - points[nodes, None]
    gram = offsets @ offsets.transpose(0, 2, 1)
    sq_norms = np.einsum("ijj->ij", gram).copy()
    distances = np.where(candidates >= 0, sq_norms, np.inf)
    dist_to_selected = np.full_like(distances, np.inf)
    selected = np.full((len(nodes), degree), -1, np.int32)
    counts = np.zeros(len(nodes), int)
    for factor in (1.0, alpha**2):
        rows = np.arange(len(nodes))
        while len(rows):
            eligible = np.where(
                factor * dist_to_selected[rows] > distances[rows],
                distances[rows],
                np.inf,
            )
            best = eligible.argmin(axis=1)
            active = np.isfinite(eligible[np.arange(len(rows)), best]) & (
                counts[rows] < degree
            )
            rows, best = rows[active], best[active]
            selected[rows, counts[rows]], distances[rows, best] = (
                candidates[rows, best],
                np.inf,
            )
            counts[rows] += 1
            dist_to_best = (
                sq_norms[rows] + sq_norms[rows, best, None] - 2 * gram[rows, best]
            )
            dist_to_selected[rows] = np.minimum(dist_to_selected[rows], dist_to_best)
    return selected


def select_entry_nodes(graph: np.ndarray, preferred: np.ndarray) -> np.ndarray:
    """Return a mask of the preferred nodes plus enough others to make every node reachable."""
    is_entry = np.zeros(len(graph), bool)
    visited = np.append(np.zeros(len(graph), bool), True)
    frontier = preferred
    while len(frontier):
        is_entry[frontier] = True
        while len(frontier):
            visited[frontier] = True
            frontier = np.unique(graph[frontier])
            frontier = frontier[~visited[frontier]]
        frontier = np.flatnonzero(~visited)[:1]
    return is_entry


def _reversed(
    points: np.ndarray, nodes: np.ndarray, edges: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Reverse the edges, returning the distinct targets and a row of nearest sources for each."""
    sources = np.repeat(nodes, (edges >= 0).sum(axis=1))
    targets = edges[edges >= 0]
    order = np.lexsort(
        (np.linalg.norm(points[sources] - points[targets], axis=1), targets)
    )
    targets, counts = np.unique(targets, return_counts=True)
    rows = np.repeat(np.arange(len(targets)), counts)
    ranks = positions_within_groups(counts)
    incoming = np.full((len(targets), edges.shape[1]), -1)
    within_degree = ranks < edges.shape[1]
    incoming[rows[within_degree], ranks[within_degree]] = sources[order][within_degree]
    return targets, incoming
