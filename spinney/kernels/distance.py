"""Distances between the points and the sites held by one task. Both are (rows, axes) matrices."""

from collections.abc import Callable, Iterator

import numpy as np

# Entries of one distance matrix; small enough to stay in the processor's cache.
MAX_BLOCK_CELLS = 1 << 16
# Above this many axes, boxes no longer prune and matrix products beat axis-by-axis differences.
LOW_DIM_THRESHOLD = 8
# Pruning pays from the first of these numbers of sites, and a rough search beforehand from the second.
FEW_SITES, MANY_SITES = 32, 2000
# Bound on the relative error of squared distances that come from a matrix product.
MATMUL_TOLERANCE = 1e-9
# Running costs keep a box around every run of points, and another around every stretch of runs.
RUN_POINTS, STRETCH_RUNS = 32, 256


def squared_norms(vectors: np.ndarray) -> np.ndarray:
    """Squared length of each row, added up axis by axis as ``dx*dx + dy*dy`` is."""
    total = np.square(vectors[:, 0])
    for axis in range(1, vectors.shape[1]):
        total += np.square(vectors[:, axis])
    return total


def squared_distances(points: np.ndarray, sites: np.ndarray) -> np.ndarray:
    """The (points, sites) matrix: exact for few axes, within ``PRODUCT_ERROR`` for many."""
    if points.shape[1] > LOW_DIM_THRESHOLD:
        return _make_matmul_distance_fn(sites)(points)
    if len(sites) < len(points):
        return squared_distances(sites, points).T
    total = None
    for own, other in zip(points.T, np.ascontiguousarray(sites.T)):
        step = own[:, None] - other
        step *= step
        total = step if total is None else np.add(total, step, out=total)
    return total


def _make_matmul_distance_fn(sites: np.ndarray) -> Callable[[np.ndarray], np.ndarray]:
    """Prepare the sites once. Pairs so near that the product loses their digits are measured axis by axis."""
    right = sites - sites[0]
    site_norms = np.einsum("ij,ij->i", right, right)

    def measure(points: np.ndarray) -> np.ndarray:
        left = points - sites[0]
        norms = np.einsum("ij,ij->i", left, left)
        total = (-2 * left) @ right.T
        total += norms[:, None] + site_norms
        near = np.flatnonzero(~(total.min(axis=1) > (norms + site_norms.max()) * 1e-4))
        if len(near):
            row, column = np.nonzero(
                ~(total[near] > (norms[near, None] + site_norms) * 1e-4)
            )
            row = near[row]
            steps = (own[row] - other[column] for own, other in zip(points.T, sites.T))
            total[row, column] = sum(map(np.square, steps))
        return total

    return measure


def iter_distance_blocks(
    points: np.ndarray, sites: np.ndarray
) -> Iterator[tuple[slice, np.ndarray]]:
    """Yield the whole matrix of ``squared_distances`` as (point rows, their part of it)."""
    step = max(
        MAX_BLOCK_CELLS * max(1, points.shape[1] // LOW_DIM_THRESHOLD) // len(sites),
        points.shape[1],
    )
    product = (
        _make_matmul_distance_fn(sites) if points.shape[1] > LOW_DIM_THRESHOLD else None
    )
    for start in range(0, len(points), step):
        rows = slice(start, min(start + step, len(points)))
        yield rows, (
            product(points[rows]) if product else squared_distances(points[rows], sites)
        )


def min_squared_box_distances(
    low: np.ndarray, high: np.ndarray, lows: np.ndarray, highs: np.ndarray
) -> np.ndarray:
    """Squared least distance between a box and each of many boxes."""
    return squared_norms(np.maximum(np.maximum(low - highs, lows - high), 0.0))


def max_squared_box_distances(
    low: np.ndarray, high: np.ndarray, sites: np.ndarray
) -> np.ndarray:
    """Squared greatest distance between boxes and sites, row by row."""
    return squared_norms(np.maximum(sites - low, high - sites))


def z_order_codes(points: np.ndarray) -> np.ndarray:
    """Places along a Z-order curve through the points' bounding square, on their outer two axes."""
    offsets = [axis - axis.min() for axis in (points[:, 0], points[:, -1])]
    side = max(offsets[0].max(), offsets[1].max(), 1e-290)
    cells = np.fmin(np.multiply(offsets, 2**31 / side), 2**31 - 1).astype(np.int64)
    for shift in (16, 8, 4, 2, 1):
        cells |= cells << shift
        cells &= (2**64 - 1) // (2**shift + 1)
    return 2 * cells[0] + cells[1]


def _near_blocks(
    points: np.ndarray, sites: np.ndarray, wanted: int
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield (point rows, site rows, squared distances) holding each point's nearest sites.

    Points are halved again and again along a Z-order curve. Each half keeps only the sites that can
    be among the ``wanted`` nearest of some place in its bounding box. Among many sites, a search of
    every sixteenth one first bounds how far each point has to look.
    """
    near = np.arange(len(sites))
    if (
        points.shape[1] > LOW_DIM_THRESHOLD
        or len(sites) <= FEW_SITES
        or len(points) * len(sites) <= 4 * MAX_BLOCK_CELLS
    ):
        for rows, matrix in iter_distance_blocks(points, sites):
            yield np.arange(rows.start, rows.stop), near, matrix
        return

    codes = z_order_codes(points)
    order = np.argsort(codes, kind="stable")
    codes = codes[order]
    points = np.asfortranarray(points.take(order, axis=0))
    bound = np.full(len(points), np.inf)
    if len(sites) > MANY_SITES and wanted <= 2:
        bound = np.square(find_two_nearest(points, sites[::16])[wanted])
    pending = [(0, len(order), near, np.asfortranarray(sites))]
    while pending:
        start, stop, near, others = pending.pop()
        block = points[start:stop]
        low, high = block.min(axis=0), block.max(axis=0)
        spans = np.partition(max_squared_box_distances(low, high, others), wanted - 1)
        reach = min(spans[wanted - 1], bound[start:stop].max())
        possible = min_squared_box_distances(low, high, others, others) <= reach * (
            1 + 1e-12
        )
        near = near[possible]
        others = others.T.compress(possible, axis=1).T
        if len(block) == 1 or len(block) * len(near) <= MAX_BLOCK_CELLS:
            yield order[start:stop], near, squared_distances(block, others)
        else:
            middle = start + _find_z_order_split(codes[start:stop])
            pending += [(start, middle, near, others), (middle, stop, near, others)]


def _find_z_order_split(codes: np.ndarray) -> int:
    bit = int(codes[0] ^ codes[-1]).bit_length() - 1
    return (
        len(codes) // 2 if bit < 0 else int(codes.searchsorted(codes[-1] >> bit << bit))
    )


def find_nearest(
    points: np.ndarray, sites: np.ndarray, squared: bool = True
) -> tuple[np.ndarray, np.ndarray]:
    """Row of each point's nearest site, the first on ties, and the (squared) distance to it."""
    index = np.empty(len(points), dtype=np.int64)
    gap = np.empty(len(points))
    for rows, near, matrix in _near_blocks(points, sites, 1):
        matrix = matrix if squared else np.sqrt(matrix)
        best = matrix.argmin(axis=1)
        index[rows], gap[rows] = near[best], matrix[np.arange(len(rows)), best]
    return index, gap


def find_two_nearest(points: np.ndarray, sites: np.ndarray) -> tuple[np.ndarray, ...]:
    """Row of each point's nearest site, the distance to it and the distance to the runner-up."""
    index = np.empty(len(points), dtype=np.int64)
    first, second = np.empty((2, len(points)))
    for rows, near, matrix in _near_blocks(points, sites, 2):
        best = np.arange(len(rows)), matrix.argmin(axis=1)
        index[rows], first[rows] = near[best[1]], matrix[best]
        matrix[best] = np.finfo(np.float64).max
        second[rows] = matrix.min(axis=1)
    return index, np.sqrt(first), np.sqrt(second)


def find_three_nearest(points: np.ndarray, sites: np.ndarray) -> tuple[np.ndarray, ...]:
    """Rows of each point's nearest site and of the runner-up, and the distances to the nearest three."""
    index = np.empty((2, len(points)), dtype=np.int64)
    gaps = np.empty((3, len(points)))
    for rows, near, matrix in _near_blocks(points, sites, 3):
        for place in range(2):
            best = np.arange(len(rows)), matrix.argmin(axis=1)
            index[place][rows], gaps[place][rows] = near[best[1]], matrix[best]
            matrix[best] = np.finfo(np.float64).max
        gaps[2][rows] = matrix.min(axis=1)
    return *index, *np.sqrt(gaps)


def find_k_nearest_neighbors(
    points: np.ndarray, sites: np.ndarray, k: int
) -> tuple[np.ndarray, ...]:
    """(Point row, site row, distance) for each point's k nearest sites elsewhere, the first on ties."""
    wanted, found = min(k + 1, len(sites)), []
    for rows, near, matrix in _near_blocks(points, sites, wanted):
        lengths = np.sqrt(matrix)
        row, column = np.nonzero(
            lengths <= np.partition(lengths, wanted - 1)[:, wanted - 1, None]
        )
        found.append((rows[row], near[column], lengths[row, column]))
    point, site, length = map(np.concatenate, zip(*found))
    order = np.lexsort((site, length, point))
    order = order[(points[point] != sites[site]).any(axis=1)[order]]
    best = order[
        np.arange(len(order)) - np.searchsorted(point[order], point[order]) < k
    ]
    return point[best], site[best], length[best]


class IncrementalCosts:
    """The ``values`` of each point's squared distance to its nearest site, while sites are added.

    A run of points meets only the sites that are nearer to its box than its highest cost. That is
    exact in any order, and fast where points that follow each other lie close together.
    """

    def __init__(self, points: np.ndarray, ceiling: float):
        padded = np.pad(
            points.T[:LOW_DIM_THRESHOLD],
            ((0, 0), (0, -len(points) % RUN_POINTS)),
            mode="edge",
        )
        self.runs = np.ascontiguousarray(padded).reshape(len(padded), -1, RUN_POINTS)
        self.low, self.high = self.runs.min(axis=2), self.runs.max(axis=2)
        self.costs = np.full(self.runs.shape[1:], ceiling)
        self.points, self.values, self.sites = (
            points,
            self.costs.ravel()[: len(points)],
            0,
        )

    def add(self, sites: np.ndarray) -> np.ndarray:
        """Lower the values for further sites, and return them."""
        if sites.shape[1] > LOW_DIM_THRESHOLD:
            return np.minimum(
                self.values, find_nearest(self.points, sites)[1], out=self.values
            )
        # A random few lower the costs everywhere, and so rule out most meetings with the rest.
        sites = np.random.default_rng(0).permutation(sites)
        while len(sites):
            some, sites = np.split(sites, [max(4, 3 * self.sites)])
            self.sites += len(some)
            for start in range(0, len(self.costs), STRETCH_RUNS):
                self._lower(slice(start, start + STRETCH_RUNS), some)
        return self.values

    def _lower(self, stretch: slice, sites: np.ndarray) -> None:
        runs, low, high = (
            held[:, stretch] for held in (self.runs, self.low, self.high)
        )
        costs = self.costs[stretch]
        step = MAX_BLOCK_CELLS // STRETCH_RUNS
        highest = costs.max(axis=1, keepdims=True)
        sites = sites[
            min_squared_box_distances(low.min(axis=1), high.max(axis=1), sites, sites)
            < highest.max()
        ]
        for start in range(0, len(sites), step):
            some = np.ascontiguousarray(sites[start : start + step].T)
            gaps = (
                np.minimum(np.maximum(some[:, None], low[..., None]), high[..., None])
                - some[:, None]
            )
            run, site = np.nonzero(sum(gaps * gaps) < highest)
            if len(run):
                steps = runs.take(run, axis=1) - some.take(site, axis=1)[..., None]
                met, first = np.unique(run, return_index=True)
                costs[met] = np.minimum(
                    costs[met], np.minimum.reduceat(sum(steps * steps), first)
                )
