"""Components and forests of the edges held by one task. Vertices are the numbers 0..n-1."""

from collections.abc import Sequence

import numpy as np


def sort_order(*columns: np.ndarray) -> np.ndarray:
    """The rows in lexicographic order. Only those that tie in the first column see the others."""
    order = np.argsort(columns[0])
    first = columns[0][order]
    tied = np.zeros(len(order), dtype=bool)
    tied[1:] = first[1:] == first[:-1]
    tied[:-1] |= tied[1:]
    rows = order[tied]
    order[tied] = rows[np.lexsort([column[rows] for column in reversed(columns)])]
    return order


def index_endpoints(
    src: Sequence[np.ndarray], dst: Sequence[np.ndarray]
) -> tuple[int, np.ndarray, np.ndarray]:
    """Number edge ends, each given as one or more key columns, in lexicographic order."""
    count, codes = 0, None
    for left, right in zip(src, dst):
        values, column = np.unique(np.concatenate([left, right]), return_inverse=True)
        if codes is not None:
            values, column = np.unique(
                codes * len(values) + column, return_inverse=True
            )
        count, codes = len(values), column
    return count, *np.split(codes, 2)


def label_components(n: int, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Label every vertex with the lowest vertex that it can reach."""
    label = np.arange(n)
    while len(src):
        np.minimum.at(label, np.maximum(src, dst), np.minimum(src, dst))
        while ((jumped := label[label]) != label).any():
            label = jumped
        src, dst = label[src], label[dst]
        apart = src != dst
        src, dst = src[apart], dst[apart]
    return label


def spanning_forest_mask(n: int, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Mark the minimum spanning forest of edges that are listed lightest first."""
    chosen = np.zeros(len(src), dtype=bool)
    edge = np.arange(len(src))
    while (apart := src != dst).any():
        edge = edge[apart]
        src = src[apart]
        dst = dst[apart]
        place = np.arange(len(edge))
        lightest = np.full(n, len(edge))
        np.minimum.at(lightest, src, place)
        np.minimum.at(lightest, dst, place)
        picks = lightest[lightest < len(edge)]
        chosen[edge[picks]] = True
        label = label_components(n, src[picks], dst[picks])
        src, dst = label[src], label[dst]
    return chosen


def find_bottleneck_edges(
    n: int, src: np.ndarray, dst: np.ndarray, one: np.ndarray, other: np.ndarray
) -> np.ndarray:
    """For pairs of different vertices, the heaviest edge on the minimum spanning forest's path between them.

    Edges are listed lightest first, and their number stands for "no path". The answer is the heaviest edge
    that either vertex's component takes in Borůvka's rounds before the two are one (King, 1997).
    """
    none, edge = len(src), np.arange(len(src))
    heaviest = np.full(len(one), -1)
    asked = np.arange(len(one))
    while len(asked):
        edge, src, dst = (column[src != dst] for column in (edge, src, dst))
        lightest = np.full(n, len(edge))
        for end in (src, dst):
            np.minimum.at(lightest, end, np.arange(len(edge)))
        taken = np.append(edge, none)[lightest]
        heaviest[asked] = np.maximum.reduce([heaviest[asked], taken[one], taken[other]])
        picks = lightest[lightest < len(edge)]
        label = label_components(n, src[picks], dst[picks])
        going = (label[one] != label[other]) & (heaviest[asked] < none)
        src, dst = label[src], label[dst]
        asked = asked[going]
        one = label[one[going]]
        other = label[other[going]]
    return heaviest


def compute_linkage_merges(
    sizes: np.ndarray,
    tops: np.ndarray,
    src: np.ndarray,
    dst: np.ndarray,
    ids: np.ndarray,
) -> np.ndarray:
    """Replay edges in order; give each the (smaller, larger) sizes it joins, then the tops of those two.

    A cluster's top is the id of its last edge. An edge on a cycle gets zeros.
    """
    parent = list(range(len(sizes)))
    size = sizes.tolist()
    top = tops.tolist()

    def root(vertex: int) -> int:
        while parent[vertex] != vertex:
            vertex = parent[vertex]
        return vertex

    joined = []
    for small, large, edge in zip(
        map(root, src.tolist()), map(root, dst.tolist()), ids.tolist()
    ):
        if small == large:
            joined.append((0, 0, 0, 0))
            continue
        if size[small] > size[large]:
            small, large = large, small
        joined.append((size[small], size[large], top[small], top[large]))
        parent[small], top[large] = large, edge
        size[large] += size[small]
    return np.array(joined, dtype=np.int64).reshape(-1, 4)
