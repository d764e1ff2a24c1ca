"""Pairwise distance sums for weighted 2D points, using a quadtree with far-field expansions.

In the far field, distance is a smooth function over a cell, and polynomial interpolation on a grid of Chebyshev
nodes matches it to within rounding error. The cell's weights can therefore be transferred to that grid (Fong and
Darve, 2009). An expansion is itself a weighted point set, stored like all others here as (x, y, weight) rows.
"""

import math
from collections.abc import Iterator
from functools import cached_property
from itertools import combinations_with_replacement

import numpy as np
from numpy.polynomial.chebyshev import chebpts2, chebvander

from spinney.kernels.distance import iter_distance_blocks

# Nodes per axis, keyed by the minimum separation ratio (distance to the cell / its longer side).
INTERPOLATION_ORDERS = {4: 10, 2: 13, 1: 18}
MAX_INTERPOLATION_ORDER = INTERPOLATION_ORDERS[1]
LEAF_POINTS = 400


class Cell:
    """Quadtree node holding points (duplicates allowed) and their tight bounding box.

    Children and expansions are computed lazily.
    """

    def __init__(self, points: np.ndarray):
        self.points = points
        self.box = (
            *points[:, :2].min(axis=0).tolist(),
            *points[:, :2].max(axis=0).tolist(),
        )
        self.side = max(self.box[2] - self.box[0], self.box[3] - self.box[1])
        self.is_leaf = len(points) <= LEAF_POINTS or self.side == 0
        self._expansions = {}

    @cached_property
    def children(self) -> list["Cell"]:
        """The non-empty quadrants, or halves if the bounding box is elongated."""
        quadrants = np.zeros(len(self.points), dtype=np.int8)
        for axis, (low, high) in enumerate(zip(self.box, self.box[2:])):
            if high - low >= self.side / 2:
                midpoint = min(max(low / 2 + high / 2, low), math.nextafter(high, low))
                quadrants = 2 * quadrants + (self.points[:, axis] > midpoint)
        return [
            Cell(self.points[quadrants == quadrant])
            for quadrant in np.flatnonzero(np.bincount(quadrants))
        ]

    def descendants(self) -> Iterator[tuple["Cell", "Cell"]]:
        """Yield a (parent, child) pair for every descendant, visiting parents before their children."""
        stack = [self]
        while stack:
            if not (parent := stack.pop()).is_leaf:
                stack += parent.children
                yield from ((parent, child) for child in parent.children)

    def gap(self, other: "Cell") -> float:
        """Return the minimum distance between the two bounding boxes."""
        box, other_box = self.box, other.box
        axis_gaps = (
            max(box[axis] - other_box[axis + 2], other_box[axis] - box[axis + 2], 0.0)
            for axis in (0, 1)
        )
        return math.hypot(*axis_gaps)

    def seen_from(self, gap: float) -> np.ndarray:
        """Return the lowest-order expansion valid at distance ``gap`` from the box, or the raw points if none is."""
        order = next(
            (
                order
                for ratio, order in INTERPOLATION_ORDERS.items()
                if ratio * self.side <= gap
            ),
            None,
        )
        return self.expansion(order) if order else self.points

    def expansion(self, order: int = MAX_INTERPOLATION_ORDER) -> np.ndarray:
        """Return at most ``order**2`` weighted points that preserve the bounding box and polynomial moments."""
        if len(self.points) <= order * order:
            return self.points
        if order not in self._expansions:
            (xs, basis_x), (ys, basis_y) = (
                _lagrange_basis(self.points[:, axis], order) for axis in (0, 1)
            )
            weights = (basis_x * self.points[:, 2:]).T @ basis_y
            grid = xs.repeat(len(ys)), np.tile(ys, len(xs))
            self._expansions[order] = np.column_stack([*grid, weights.ravel()])
        return self._expansions[order]


def sum_pairwise_distances(one: Cell, other: Cell) -> float:
    """Sum ``w_i * w_j * distance(i, j)`` over all ordered pairs of points from the two cells."""
    return np.sum(
        [
            count * _sum_of_every_pair(left, right)
            for left, right, count in iter_cell_interactions(one, other)
        ]
    )


def iter_cell_interactions(
    one: Cell, other: Cell
) -> Iterator[tuple[np.ndarray, np.ndarray, int]]:
    """Yield small (left points, right points, multiplicity) interactions covering all point pairs of two cells.

    The dual-tree traversal splits a non-leaf cell that is wider than its distance to the other, wider cell first.
    """
    stack = [(one, other, 1)]
    while stack:
        one, other, multiplicity = stack.pop()
        gap = one.gap(other)
        split_candidates = [
            cell for cell in (one, other) if cell.side > gap and not cell.is_leaf
        ]
        if not split_candidates:
            yield one.seen_from(gap), other.seen_from(gap), multiplicity
        elif one is other:
            pairs = combinations_with_replacement(one.children, 2)
            stack += [
                (left, right, multiplicity if left is right else 2 * multiplicity)
                for left, right in pairs
            ]
        else:
            split_cell = max(split_candidates, key=lambda cell: cell.side)
            stack += [
                (child, other if split_cell is one else one, multiplicity)
                for child in split_cell.children
            ]


def _sum_of_every_pair(one: np.ndarray, other: np.ndarray) -> float:
    blocks = iter_distance_blocks(one[:, :2], other[:, :2])
    return sum(
        one[rows, 2] @ (np.sqrt(matrix, out=matrix) @ other[:, 2])
        for rows, matrix in blocks
    )


def _lagrange_basis(values: np.ndarray, order: int) -> tuple[np.ndarray, np.ndarray]:
    """Return Chebyshev nodes spanning the value range and the Lagrange basis evaluated at each value.

    The basis is computed from the rounded nodes to avoid precision loss far from the origin.
    """
    low, high = values.min(), values.max()
    if low == high:
        return values[:1], np.ones((len(values), 1))
    half_width = high / 2 - low / 2 or high - low
    nodes = np.unique(
        [
            low,
            *np.clip(low + half_width + half_width * chebpts2(order)[1:-1], low, high),
            high,
        ]
    )
    scaled = ((coords / 2 - low / 2) / half_width * 2 - 1 for coords in (nodes, values))
    node_vander, value_vander = (
        chebvander(coords, len(nodes) - 1) for coords in scaled
    )
    return nodes, value_vander @ np.linalg.pinv(node_vander)
