"""Brute-force reference implementations of the operators. They share no code with the library."""

import statistics
from collections import Counter, defaultdict

import numpy as np


class DisjointSets:
    """Union-find over vertices, with each set stored as a list."""

    def __init__(self, vertices=(), edges=()):
        self.of = {vertex: [vertex] for vertex in vertices}
        for _, u, v, *_ in edges:
            self.join(u, v)

    def join(self, u, v):
        """Merge the sets of ``u`` and ``v`` and return their previous sizes, or None if already merged."""
        small, large = sorted(
            (self.of.setdefault(vertex, [vertex]) for vertex in (u, v)), key=len
        )
        if small is large:
            return None
        sizes = len(small), len(large)
        large.extend(small)
        self.of.update(dict.fromkeys(small, large))
        return sizes

    def all(self):
        return list({id(members): members for members in self.of.values()}.values())


def spanning_forest(edges):
    """Run Kruskal's algorithm with edges ordered by (w, smaller endpoint, larger endpoint)."""
    components = DisjointSets()
    sorted_edges = sorted((w, *sorted((u, v))) for w, u, v, *_ in edges)
    return [edge for edge in sorted_edges if components.join(*edge[1:])]


def build_path_max_lookup(edges):
    """Build a function that returns the heaviest edge on the spanning forest path between two vertices, or None."""
    neighbors, visited = defaultdict(list), {}
    for edge in spanning_forest(edges):
        neighbors[edge[1]].append((edge[2], edge))
        neighbors[edge[2]].append((edge[1], edge))
    for root in neighbors:
        stack = [(root, 0, None, None)]
        while stack:
            vertex, depth, parent, edge = stack.pop()
            if vertex not in visited:
                visited[vertex] = depth, parent, edge, root
                stack += [
                    (neighbor, depth + 1, vertex, next_edge)
                    for neighbor, next_edge in neighbors[vertex]
                ]

    def find_heaviest_edge(*endpoints):
        if (
            not all(v in visited for v in endpoints)
            or visited[endpoints[0]][3] != visited[endpoints[1]][3]
        ):
            return None
        path = []
        while endpoints[0] != endpoints[1]:
            shallower, deeper = sorted(endpoints, key=lambda v: visited[v][0])
            path.append(visited[deeper][2])
            endpoints = shallower, visited[deeper][1]
        return max(path)

    return find_heaviest_edge


def squared_distances(points, targets):
    points, targets = np.array(list(points)), np.array(list(targets))
    return sum(
        (points[:, None, axis] - targets[:, axis]) ** 2
        for axis in range(points.shape[1])
    )


def complete_graph_mst(vertex_ids, points):
    """Return the MST of the complete graph on the points, identified by the ascending ``vertex_ids``."""
    if len(vertex_ids) < 2:
        return []
    src, dst = np.triu_indices(len(vertex_ids), 1)
    distances = np.sqrt(squared_distances(points, points))[src, dst]
    order = np.argsort(distances, kind="stable")
    labels, tree = np.arange(len(vertex_ids)), []
    for batch in np.array_split(order, len(vertex_ids)):
        for pair in batch[labels[src[batch]] != labels[dst[batch]]]:
            if labels[src[pair]] != labels[dst[pair]]:
                labels[labels == labels[src[pair]]] = labels[dst[pair]]
                tree.append(
                    (
                        float(distances[pair]),
                        vertex_ids[src[pair]],
                        vertex_ids[dst[pair]],
                    )
                )
    return tree


def euclidean_mst(points):
    positions = sorted(set(points))
    return complete_graph_mst(positions, positions)


def drop_heaviest_edges(edges, k):
    """Drop the k-1 heaviest edges, breaking ties by edge id if present, otherwise by endpoints."""
    return sorted(edges, key=lambda edge: (-edge[0], edge[3:], edge[1:3]))[k - 1 :]


def flatten_edges(dataset, edges):
    return [(dataset, *u, *v, w) for w, u, v, *_ in edges]


def forest_rows(graphs):
    return [
        row
        for dataset, edges in graphs.items()
        for row in flatten_edges(dataset, spanning_forest(edges))
    ]


def tree_rows(point_sets):
    return [
        row
        for dataset, points in point_sets.items()
        for row in flatten_edges(dataset, euclidean_mst(points))
    ]


def mean(points):
    return tuple(map(statistics.fmean, zip(*points)))


def infer_k_from_name(dataset):
    level = dataset.rpartition("-")[2] if "-" in dataset else None
    return {
        "high": 10,
        "medium": 6,
        "low": 3 if dataset.startswith("blobs") else 2,
    }.get(level, 2)


def lloyd_step(points, centers):
    """Assign points to the nearest of {id: centre}, ordered by id. Return {id: points} for non-empty clusters."""
    center_ids = list(centers)
    clusters = defaultdict(list)
    for point, index in zip(
        points, squared_distances(points, centers.values()).argmin(axis=1)
    ):
        clusters[center_ids[index]].append(point)
    return dict(sorted(clusters.items()))


def run_lloyd(points, centers):
    """Run Lloyd's algorithm to convergence and return the points assigned to each centre."""
    clusters = lloyd_step(points, centers)
    while (
        updated := lloyd_step(
            points,
            {center_id: mean(members) for center_id, members in clusters.items()},
        )
    ) != clusters:
        clusters = updated
    return clusters


def is_converged(points, centers):
    """Check that updating the centres to their numerically stable means leaves all assignments unchanged."""
    labels = squared_distances(points, centers).argmin(axis=1)
    updated_centers = [
        center + (points[labels == index] - center).mean(axis=0)
        for index, center in enumerate(centers)
    ]
    return (squared_distances(points, updated_centers).argmin(axis=1) == labels).all()


def neighbor_rows(point_sets, k):
    """Yield the k-nearest-neighbour edges as (dataset, smaller endpoint, larger endpoint, distance, mutual)."""
    for dataset, points in point_sets.items():
        positions = sorted(set(points))
        distances = np.sqrt(squared_distances(positions, positions))
        np.fill_diagonal(distances, -1)
        nearest = np.argsort(distances, kind="stable")[:, 1 : k + 1].tolist()
        edge_counts = Counter(
            (min(u, v), max(u, v))
            for u, neighbors in enumerate(nearest)
            for v in neighbors
        )
        for (u, v), count in edge_counts.items():
            yield dataset, *positions[u], *positions[v], float(
                distances[u, v]
            ), count == 2


def median_kmeans_plus_plus_cost(points, k, converge, runs=5):
    """Return the median cost of standard k-means++, after seeding or, if ``converge`` is set, at convergence."""
    points, rng, costs = np.array(list(points)), np.random.default_rng(0), []
    for _ in range(runs):
        centers = [rng.choice(points)]
        min_sq_dists = squared_distances(points, centers)[:, 0]
        while len(centers) < k and min_sq_dists.sum() > 0:
            centers.append(rng.choice(points, p=min_sq_dists / min_sq_dists.sum()))
            min_sq_dists = np.minimum(
                min_sq_dists, ((points - centers[-1]) ** 2).sum(axis=1)
            )
        labels = None
        while converge:
            sq_dists = squared_distances(points, centers)
            previous_labels, labels, min_sq_dists = (
                labels,
                sq_dists.argmin(axis=1),
                sq_dists.min(axis=1),
            )
            if np.array_equal(previous_labels, labels):
                break
            centers = [
                points[labels == index].mean(axis=0) for index in np.unique(labels)
            ]
        costs.append(min_sq_dists.sum())
    return statistics.median(costs)
