"""NumPy k-means kernels that run on the weighted points within a single task."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from spinney.kernels.distance import (
    LOW_DIM_THRESHOLD,
    IncrementalCosts,
    find_nearest,
    squared_distances,
    squared_norms,
    find_three_nearest,
    find_two_nearest,
)

# Increment and (shift, multiplier) steps of the SplitMix64 generator (Steele et al., 2014).
MIX_INCREMENT = 0x9E3779B97F4A7C15
MIX_STEPS = ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB), (31, 1))
# The five XXH64 primes and the initial seed used by Spark's ``xxhash64``.
HASH_PRIMES = (
    0x9E3779B185EBCA87,
    0xC2B2AE3D27D4EB4F,
    0x165667B19E3779F9,
    0x85EBCA77C2B2AE63,
    0x27D4EB2F165667C5,
)
HASH_SEED = 42
# Cap sampling costs so that their sums stay finite.
COST_CEILING = 1e280
# A center gets a local origin once it is about 2**ORIGIN_BITS nearest-center distances away from zero.
ORIGIN_BITS = 10
# Mean run length above which it is faster to pre-aggregate consecutive points with the same label.
LONG_RUN_THRESHOLD = 8
# Baseline drift budget for every center, even a stationary one, as a multiple of the mean relative shift.
BASE_DRIFT_RATE = 1.5
# Fraction of the expected drift budget by which an anchor is extrapolated ahead of its center.
EXTRAPOLATION_FACTOR = 0.8


def compute_sampling_keys(points: np.ndarray, seed: int) -> np.ndarray:
    """Reproduce Spark's ``xxhash64(seed, coords)`` so that keys need not be stored per model."""
    p1, p2, p3, p4, p5 = map(np.uint64, HASH_PRIMES)
    state = np.array([HASH_SEED], np.uint64)
    for word in (
        np.array([seed], np.int64),
        *(np.ascontiguousarray(points.T, np.float64) + 0.0),
    ):
        lane = word.view(np.uint64) * p2
        state = (state + p5 + np.uint64(8)) ^ (lane << 31 | lane >> 33) * p1
        state = (state << 27 | state >> 37) * p1 + p4
        for shift, multiplier in ((33, p2), (29, p3), (32, 1)):
            state = (state ^ state >> shift) * multiplier
    return state.view(np.int64)


def uniform(keys: np.ndarray, draw_index: int) -> np.ndarray:
    """Return a uniform sample in (0, 1) per key, determined by the key and ``draw_index``."""
    bits = keys.view(np.uint64) + np.uint64(draw_index * MIX_INCREMENT % 2**64)
    for shift, multiplier in MIX_STEPS:
        bits = (bits ^ (bits >> shift)) * np.uint64(multiplier)
    return ((bits >> 12).view(np.int64) + 0.5) / 2**52


def argsort_by_position(points: np.ndarray) -> np.ndarray:
    """Return the indices that sort the points lexicographically by their coordinates."""
    return np.lexsort(points.T[::-1])


def init_sampling_costs(points: np.ndarray) -> IncrementalCosts:
    """Initialize the per-point sampling costs, before any center is added."""
    return IncrementalCosts(points, COST_CEILING)


def update_sampling_costs(
    points: np.ndarray, state: bytes | None, new_centers: np.ndarray
) -> tuple[np.ndarray, bytes]:
    """Add ``new_centers`` to the serialized ``state`` and return the updated sampling costs and state.

    Costs compress poorly, so the state uses dictionary encoding as long as that is smaller: the number of
    centers in use, those centers, and each point's center index. A count of 0 is followed by the raw costs.
    """
    tracker = init_sampling_costs(points)
    dims = points.shape[1]
    num_saved = int.from_bytes(state[:8]) if state else 0
    centers = points[:0]
    labels = np.zeros(len(points), np.int64)
    if num_saved:
        centers = np.frombuffer(state, np.float64, num_saved * dims, 8).reshape(
            num_saved, dims
        )
        labels[:] = np.frombuffer(
            state, np.min_scalar_type(num_saved), offset=8 + centers.nbytes
        )
        np.minimum(
            squared_norms(points - centers.take(labels, axis=0)),
            COST_CEILING,
            out=tracker.values,
        )
    elif state:
        tracker.values[:] = np.frombuffer(state, offset=8)
    if not len(new_centers):
        return tracker.values, state or bytes(8) + tracker.values.tobytes()

    prev_costs = tracker.values.copy()
    costs = tracker.add(new_centers)
    if dims <= LOW_DIM_THRESHOLD and (num_saved or not state):
        improved = np.flatnonzero(costs < prev_costs)
        labels[improved] = (
            num_saved + find_nearest(points.take(improved, axis=0), new_centers)[0]
        )
        used = np.bincount(labels, minlength=num_saved + len(new_centers)) > 0
        centers = np.concatenate([centers, new_centers])[used]
        compact_labels = (np.cumsum(used) - 1).astype(np.min_scalar_type(len(centers)))[
            labels
        ]
        if centers.nbytes + compact_labels.nbytes < costs.nbytes:
            return (
                costs,
                len(centers).to_bytes(8) + centers.tobytes() + compact_labels.tobytes(),
            )
    return costs, bytes(8) + costs.tobytes()


def single_center_cost(
    center: np.ndarray, points: np.ndarray, weights: np.ndarray
) -> float:
    """Return the weighted sum of squared distances to one center, without applying ``COST_CEILING``."""
    return weights @ squared_norms(points - center)


def weighted_sampling_priorities(keys: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Return random priorities where each row ranks highest with probability proportional to its weight."""
    return weights / -np.log(uniform(keys, -1))


def oversampling_scores(
    keys: np.ndarray, counts: np.ndarray, weights: np.ndarray, round_index: int
) -> np.ndarray:
    """Return scores that exceed ``total`` iff any copy of a row is sampled at rate ``weight / total``."""
    return weights / -np.expm1(np.log(uniform(keys, round_index)) / counts)


class Race(NamedTuple):
    """Weighted k-means++ seeding using exponential clocks (Makarychev et al., 2020).

    Each point's clock has rate weight * cost, and the point with the earliest arrival time (``due``)
    becomes the next center. Adding a center can only lower the rates, so every center selected before
    a given time comes from the points that were already due before it.
    """

    points: np.ndarray
    costs: np.ndarray
    due: np.ndarray

    @classmethod
    def start(cls, points: np.ndarray, weights: np.ndarray, keys: np.ndarray) -> "Race":
        """Create the initial state, with no centers selected."""
        return cls(
            points,
            np.full(len(keys), np.inf),
            -np.log(uniform(keys, 0)) / weights / COST_CEILING,
        )

    def picks(
        self, max_picks: int, max_time: float = np.finfo(float).max
    ) -> Iterator[tuple[int, float, float]]:
        """Select more centers, yielding (row, cost at selection, time) after applying each one."""
        for _ in range(max_picks):
            row = self.due.argmin()
            cost, time = self.costs[row], self.due[row]
            if not time <= max_time:
                return
            self.enter(self.points[row], time)
            yield row, cost, time

    def enter(self, center: np.ndarray, time: float) -> None:
        """Add a center selected at ``time``, lowering costs and delaying the affected arrival times."""
        sq_dists = squared_distances(center[None], self.points)[0]
        improved = np.flatnonzero(sq_dists < self.costs)
        remaining = (self.due[improved] - time) * np.minimum(
            self.costs[improved], COST_CEILING
        )
        self.costs[improved] = sq_dists = sq_dists[improved]
        self.due[improved] = np.where(
            sq_dists > 0, time + remaining / np.minimum(sq_dists, COST_CEILING), np.inf
        )


def compute_cluster_stats(
    points: np.ndarray, weights: np.ndarray, centers: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the total weight and cost of the points nearest to each center."""
    labels, costs = find_nearest(points, centers)
    k = len(centers)
    return np.bincount(labels, weights, k), np.bincount(labels, weights * costs, k)


def weighted_moments(points: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Return one row of weighted coordinates per dimension, followed by a row of weights."""
    return np.ascontiguousarray(np.vstack([points.T * weights, weights]))


def totals(labels: np.ndarray, point_moments: np.ndarray, k: int) -> np.ndarray:
    """Sum the moments by cluster, returning one row per center with its weight in the last column."""
    run_ends = np.flatnonzero(labels[1:] != labels[:-1])
    if LONG_RUN_THRESHOLD * len(run_ends) < len(labels):
        run_starts = np.append(0, run_ends + 1)
        labels, point_moments = labels[run_starts], np.add.reduceat(
            point_moments, run_starts, axis=1
        )
    return np.column_stack([np.bincount(labels, row, k) for row in point_moments])


def cluster_checksums(labels: np.ndarray, keys: np.ndarray, k: int) -> np.ndarray:
    """Return an XOR checksum of each cluster's point keys, for detecting membership changes."""
    checksums = np.zeros(k, dtype=np.int64)
    np.bitwise_xor.at(checksums, labels, keys)
    return checksums


def local_origins(centers: np.ndarray, center_dists: np.ndarray) -> np.ndarray:
    """Return a grid-aligned origin near each center, to avoid precision loss when summing its points."""
    cell_size = np.ldexp(1.0, np.frexp(center_dists)[1] + ORIGIN_BITS)[:, None]
    return np.nan_to_num(
        np.trunc(centers / cell_size) * cell_size, posinf=0.0, neginf=0.0
    )


def nearest_center_distances(centers: np.ndarray) -> np.ndarray:
    """Return the distance from each center to the nearest other center."""
    return find_two_nearest(centers, centers)[2]


def assign_with_slack(
    points: np.ndarray, centers: np.ndarray, budgets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each point's nearest center and the slack of that assignment.

    Slack is the fraction of its drift budget that every center can move without changing the assignment.
    ``budgets`` must not exceed ``nearest_center_distances``, so no other center's budget exceeds its
    distance to the point's assigned center.
    """
    labels, second_labels, dist1, dist2, dist3 = find_three_nearest(points, centers)
    own_budget = budgets[labels]
    other_budget = np.minimum(dist3 + dist1, budgets.max())
    dist1 *= 1 + 1e-9
    slack = np.minimum(
        (dist2 - dist1) / (own_budget + budgets[second_labels]),
        (dist3 - dist1) / (own_budget + other_budget),
    )
    return labels, np.fmin(np.fmax(slack, 0.0), 1.0)


def drift_budget_ratios(shifts: np.ndarray, center_dists: np.ndarray) -> np.ndarray:
    """Return drift budgets as fractions of the nearest-center distances, based on recent center shifts."""
    ratios = np.fmin(shifts / center_dists, 1.0)
    ratios += BASE_DRIFT_RATE * ratios.mean()
    return ratios / ratios.max() if ratios.any() else np.ones(len(shifts))


def max_drift_fraction(offsets: np.ndarray, budgets: np.ndarray) -> float:
    """Return the largest ratio of a center's offset norm to its drift budget."""
    norms = np.sqrt(squared_norms(offsets))
    return (norms[norms > 0] / budgets[norms > 0]).max(initial=0.0)


def extrapolate_drift(
    drift: np.ndarray, iterations: int, budgets: np.ndarray
) -> np.ndarray:
    """Extrapolate the ``drift`` over ``iterations``, scaled to the drift budgets but by at least half a step."""
    fraction = max_drift_fraction(drift, budgets)
    return (
        drift * max(EXTRAPOLATION_FACTOR / fraction, 0.5 / iterations)
        if 0 < fraction < np.inf
        else np.zeros_like(drift)
    )


class LloydConfig(NamedTuple):
    """Iteration limit, and whether to break ties by center position instead of center id."""

    max_iter: float
    ties_by_position: bool


class LloydResult(NamedTuple):
    """Final centers from Lloyd's algorithm and the assignments (``label``) used in their last update.

    ``kept`` holds the original row indices of the centers that were not dropped as empty.
    """

    kept: np.ndarray
    centers: np.ndarray
    label: np.ndarray
    iterations: int
    converged: bool


def run_lloyd_iterations(
    points: np.ndarray,
    weights: np.ndarray,
    init_centers: np.ndarray,
    tolerance: float,
    config: LloydConfig,
    pruned_totals: np.ndarray | float = 0.0,
    pruned_slack: np.ndarray | float = np.inf,
    anchors: np.ndarray | None = None,
) -> LloydResult:
    """Run Lloyd's algorithm until no assignment changes or no center moves more than ``tolerance``.

    A point is re-evaluated only once accumulated center drift reaches its assignment margin.
    ``pruned_totals`` holds the summed moments, relative to ``local_origins``, of points omitted from
    ``points``. Their assignments are valid only while each center stays within ``pruned_slack`` times the
    nearest-center distance of its anchor (by default its initial position), so iteration stops early
    when a center drifts further.
    """
    active = np.arange(len(init_centers))
    centers = init_centers
    center_dists = nearest_center_distances(init_centers)
    anchors, budgets = (
        (init_centers, center_dists)
        if anchors is None
        else (anchors, nearest_center_distances(anchors))
    )
    origins = local_origins(init_centers, center_dists)
    point_moments = np.empty((points.shape[1] + 1, len(points)))
    labels, second_labels = np.full((2, len(points)), -1)
    drift_limits, third_limits = np.zeros((2, len(points)))
    total_drift, search_radii = np.zeros((2, len(init_centers)))
    iterations = 0
    while iterations < config.max_iter:
        iterations += 1
        stale = np.flatnonzero(~(drift_limits > total_drift.take(labels)))
        if iterations > 1 and points.shape[1] <= LOW_DIM_THRESHOLD:
            # Skip the full search if the assigned center still beats the second and no third can be closer.
            centers_by_id = np.full(init_centers.shape, np.inf)
            stale_labels = labels.take(stale)
            centers_by_id[active], stale_drift = centers, total_drift.take(stale_labels)
            margins = _assignment_margins(
                points.take(stale, axis=0),
                centers_by_id,
                stale_labels,
                second_labels.take(stale),
            )
            drift_limits[stale] = new_limits = np.minimum(
                stale_drift * (1 - 1e-9) + margins, third_limits.take(stale)
            )
            stale = stale[~(new_limits > stale_drift)]
        nearest, second_nearest, dist1, dist2, dist3 = find_three_nearest(
            points.take(stale, axis=0), centers
        )
        nearest, second_labels[stale] = active[nearest], active[second_nearest]
        changed, labels[stale] = stale[labels[stale] != nearest], nearest
        if iterations > 1 and not len(changed):
            return LloydResult(active, centers, labels, iterations, True)
        drift_limits[stale], third_limits[stale] = (
            (total_drift[nearest] + dist) * (1 - 1e-9) - dist1
            for dist in (dist2, dist3)
        )
        np.maximum.at(search_radii, nearest, dist1 + dist3)

        point_moments[:, changed] = weighted_moments(
            points[changed] - origins[labels[changed]], weights[changed]
        )
        sums = totals(labels, point_moments, len(init_centers)) + pruned_totals
        non_empty = sums[active, -1] > 0
        active = active[non_empty]
        prev_centers = centers[non_empty]
        mean = sums[active, :-1] / sums[active, -1:]
        prev_offsets = prev_centers - origins[active]
        # Ignore shifts of one ULP, since the mean of identical points can have that much rounding error.
        centers = np.where(
            np.abs(mean - prev_offsets) <= np.spacing(np.abs(prev_offsets)),
            prev_centers,
            origins[active] + mean,
        )
        if config.ties_by_position:
            order = argsort_by_position(centers)
            active = active[order]
            prev_centers = prev_centers[order]
            centers = centers[order]
        shifts = np.sqrt(squared_norms(centers - prev_centers))
        if not (shifts > tolerance).any():
            return LloydResult(active, prev_centers, labels, iterations, True)
        if (
            np.sqrt(squared_norms(centers - anchors[active]))
            > (pruned_slack * budgets)[active]
        ).any():
            break
        total_drift[active] += shifts + _max_nearby_shift(
            centers, shifts, search_radii[active]
        )
    return LloydResult(active, centers, labels, iterations, False)


def _assignment_margins(
    points: np.ndarray,
    centers: np.ndarray,
    labels: np.ndarray,
    second_labels: np.ndarray,
) -> np.ndarray:
    dist1, dist2 = (
        np.sqrt(squared_norms(points - centers.take(rows, axis=0)))
        for rows in (labels, second_labels)
    )
    return dist2 * (1 - 1e-9) - dist1


def _max_nearby_shift(
    centers: np.ndarray, shifts: np.ndarray, search_radii: np.ndarray
) -> np.ndarray:
    moved = np.flatnonzero(shifts)
    if len(moved) * len(centers) > 1 << 21:
        return shifts.max()
    in_radius = squared_distances(centers[moved], centers) <= np.square(
        search_radii * (1 + 1e-9)
    )
    return np.maximum(shifts, (in_radius * shifts[moved, None]).max(axis=0))
