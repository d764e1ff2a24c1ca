"""Distances between point sets: Hausdorff distances and pairwise distance sums, per dataset."""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit

from spinney.functions.geometry import POINT_COLUMNS
from spinney.kernels.distance import (
    min_squared_box_distances,
    max_squared_box_distances,
    iter_distance_blocks,
    find_nearest,
)
from spinney.limits import (
    get_max_broadcast_rows,
    get_pair_block_rows,
    require_positive,
    get_max_task_rows,
)
from spinney.operators.far_field import BLOCKS_PER_TASK, far_field_sum
from spinney.operators.grouping import (
    DATASET,
    Columns,
    Keys,
    apply_per_cogroup,
    split_by_size,
    take,
)
from spinney.operators.lookup import Lookup, lookup_join, semi_join
from spinney.operators.nearest import join_nearest_site, group_indices_by_name
from spinney.operators.pairs import build_block_grid
from spinney.operators.points import tagged_union
from spinney.operators.tiling import bounding_box_aggs
from spinney.scratch import materialize, materialize_with_aggregate

# Coarse grid resolution near a set's mean, in cells per root-mean-square radius.
COARSE_CELLS = 16
# Number of subdivisions along each axis when refining a dense cell.
SUBCELLS_PER_AXIS = 8
# Number of probes, taken by largest estimated distance, used to lower-bound a Hausdorff distance.
NUM_WITNESSES = 16
PAIR_KEYS = ["from_dataset", "to_dataset"]
CANDIDATE_CELL_SCHEMA = (
    "cell bigint, size bigint, origin boolean, least double, crowded boolean"
)
CELL_KEYS = ["dataset", "cell"]
OWNER_DATASET_SQL = "if(origin, from_dataset, to_dataset) AS dataset"
MEMBER_COLUMNS = ("dataset", "id", *POINT_COLUMNS, "copies")


def compute_directed_hausdorff(points: DataFrame, sites: DataFrame) -> DataFrame:
    """Return the maximum ``distance`` from a point to its nearest site, and the lowest ids that attain it."""
    origins = points.withColumnRenamed("id", "from_id")
    targets = sites.withColumnRenamed("id", "to_id")
    farthest_pair = expr("min(struct(-distance, from_id, to_id, distance)) AS worst")
    return (
        join_nearest_site(origins, targets, "to_id")
        .filter("to_id IS NOT NULL")
        .groupBy("dataset")
        .agg(farthest_pair)
        .select("dataset", "worst.from_id", "worst.to_id", "worst.distance")
    )


def distance_sum(
    left: DataFrame, right: DataFrame | None = None, every_pair: bool = False
) -> DataFrame:
    """Compute the ``distance_sum`` over all ordered pairs of two sets, or of one set with itself.

    Positions are weighted by ``copies``. Large sets use far-field expansions, with near-linear cost and
    error comparable to rounding error. ``every_pair`` forces brute-force computation for large sets too.
    """
    if every_pair:
        return _sum_of_every_pair(left, right)
    sets = {"both": left} if right is None else {"left": left, "right": right}
    combined = tagged_union(
        **{
            name: df.select("dataset", *POINT_COLUMNS, "copies")
            for name, df in sets.items()
        }
    )
    groups = split_by_size(combined, DATASET, lambda limit, _: limit // BLOCKS_PER_TASK)
    sums = _sum_of_every_pair(
        *(groups.small.filter(col("set_type") == name) for name in sets)
    )
    return (
        sums
        if groups.large is None
        else sums.union(far_field_sum(groups.large, groups.whole_rows))
    )


def _sum_of_every_pair(left: DataFrame, right: DataFrame | None = None) -> DataFrame:
    """Sum all n * m distances (half as many for a single set), emitting only one row per block pair."""

    def sum_block_pair(left_block: Columns, right_block: Columns) -> Columns:
        weights = right_block["copies"].astype(float)
        blocks = iter_distance_blocks(
            _stack_coordinates(left_block), _stack_coordinates(right_block)
        )
        return {
            "total": sum(
                left_block["copies"][rows] @ (np.sqrt(matrix) @ weights)
                for rows, matrix in blocks
            )
        }

    sides = [
        points.select("dataset", *POINT_COLUMNS, "copies")
        for points in (left, right)
        if points is not None
    ]
    grid = build_block_grid(
        sides[0], sides[-1], DATASET, 2 * get_pair_block_rows(left.sparkSession)
    )
    grid, count_twice_sql = (
        (grid.upper_half(), "left_block < right_block")
        if right is None
        else (grid, "false")
    )
    totals = apply_per_cogroup(
        grid.left, grid.right, grid.keys, sum_block_pair, "total double"
    )
    return totals.groupBy("dataset").agg(
        expr(f"sum(if({count_twice_sql}, 2, 1) * total) AS distance_sum")
    )


def compare_sets(left: DataFrame, right: DataFrame) -> DataFrame:
    """Compute both directed Hausdorff distances and the distance sum of two sets with ``id`` and ``copies``.

    ``left_gap`` is the maximum distance from a left point to its nearest right point and ``left_worst``
    is the lowest id that attains it; likewise for the right. If ``right`` is within the broadcast row limit,
    ``left`` is scanned once and not shuffled.
    """
    left = left.select(*MEMBER_COLUMNS)
    right, right_count = materialize_with_aggregate(
        right.select(*MEMBER_COLUMNS), "count(*)"
    )
    if right_count <= get_max_broadcast_rows(left.sparkSession):
        return _compare_with_small_set(left, right.toArrow())
    left = materialize(left)
    left_to_right, right_to_left = (
        compute_directed_hausdorff(*sets).selectExpr(
            "dataset", f"distance AS {side}_gap", f"from_id AS {side}_worst"
        )
        for side, sets in (("left", (left, right)), ("right", (right, left)))
    )
    return left_to_right.join(right_to_left, "dataset").join(
        distance_sum(left, right), "dataset"
    )


def _compare_with_small_set(left: DataFrame, right: pa.Table) -> DataFrame:
    """Broadcast ``right``. Each task emits its farthest left point, partial sum and min distance per right point."""
    broadcast_sites = left.sparkSession.sparkContext.broadcast(
        dict(_split_by_dataset(right))
    )

    def compare_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        partials = {}
        for name, points in (
            group for batch in batches for group in _split_by_dataset(pa.table(batch))
        ):
            if (sites := broadcast_sites.value.get(name)) is None:
                continue
            farthest, total, right_dists = partials.get(
                name, ((np.inf, 0), 0.0, np.inf)
            )
            for rows, matrix in iter_distance_blocks(
                _stack_coordinates(points), _stack_coordinates(sites)
            ):
                matrix = np.sqrt(matrix)
                dists = matrix.min(axis=1)
                farthest = min(
                    farthest,
                    (-dists.max(), points["id"][rows][dists == dists.max()].min()),
                )
                total += points["copies"][rows] @ (
                    matrix @ sites["copies"].astype(float)
                )
                right_dists = np.minimum(right_dists, matrix.min(axis=0))
            partials[name] = farthest, total, right_dists
        for name, ((neg_dist, point_id), total, right_dists) in partials.items():
            on_left = np.arange(len(right_dists) + 1) == 0
            ids = np.append(point_id, broadcast_sites.value[name]["id"]).astype(
                np.int64
            )
            dists = np.append(-neg_dist, right_dists)
            columns = [
                [name] * len(ids),
                on_left,
                ids,
                dists,
                np.where(on_left, total, 0.0),
            ]
            yield pa.record_batch(columns, ["dataset", "on_left", "id", "gap", "total"])

    nearest = (
        left.mapInArrow(
            compare_partition,
            "dataset string, on_left boolean, id bigint, gap double, total double",
        )
        .groupBy("dataset", "on_left", "id")
        .agg(expr("min(gap) AS gap"), expr("sum(total) AS total"))
    )
    hausdorff_aggs = (
        expr(f"{agg_sql} FILTER (WHERE on_left = {side == 'left'}) AS {side}_{name}")
        for side in ("left", "right")
        for name, agg_sql in (
            ("gap", "max(gap)"),
            ("worst", "min_by(id, struct(-gap, id))"),
        )
    )
    return nearest.groupBy("dataset").agg(
        *hausdorff_aggs, expr("sum(total) AS distance_sum")
    )


def _split_by_dataset(table: pa.Table) -> Iterator[tuple[str, Columns]]:
    columns = {name: table[name].to_numpy() for name in MEMBER_COLUMNS[1:]}
    for name, indices in group_indices_by_name(
        table["dataset"].combine_chunks()
    ).items():
        yield name, take(columns, indices)


def _stack_coordinates(points: Columns) -> np.ndarray:
    return np.column_stack([points["x"], points["y"]])


def approximate_distance_sum(points: DataFrame, error: float = 0.01) -> DataFrame:
    """Estimate each dataset's pairwise distance sum in two scans, guaranteed within the relative ``error``.

    A distance is pi/2 times its mean projected length over all directions, and using m evenly spaced
    directions has an error of at most (pi/2m)**2 / 3. In one dimension, the pairwise sum follows from the
    counts and sums of ordered bins. Log-scale bins that widen away from the mean by a factor of
    1 + error lose at most error/2 within bins and fully account for distant outliers.
    """
    require_positive("error", error)
    num_directions = math.ceil(math.pi / 2 / math.sqrt(1.5 * error))
    angles = (math.pi * i / num_directions for i in range(num_directions))
    unit_vectors = ", ".join(
        f"struct({math.cos(angle)!r}D, {math.sin(angle)!r}D)" for angle in angles
    )
    means = points.groupBy("dataset").agg(expr("avg(x) AS x0"), expr("avg(y) AS y0"))
    bins = (
        lookup_join(points, means, DATASET)
        .selectExpr(
            "dataset",
            "x - x0 AS x",
            "y - y0 AS y",
            f"inline(array({unit_vectors})) AS (ux, uy)",
        )
        .selectExpr("dataset", "ux AS heading", "x * ux + y * uy AS shadow")
        .groupBy(
            "dataset",
            "heading",
            expr(
                f"sign(shadow) * ceil((ln(abs(shadow) + 1E-300) + 700) / {math.log1p(error)}D) AS bin"
            ),
        )
        .agg(expr("count(*) AS size"), expr("sum(shadow) AS shadows"))
    )
    window = Window.partitionBy("dataset", "heading")
    below_minus_above = (
        2 * F.sum("size").over(window.orderBy("bin"))
        - col("size")
        - F.sum("size").over(window)
    )
    return (
        bins.withColumn("part", col("shadows") * below_minus_above)
        .groupBy("dataset")
        .agg(
            expr(f"sum(size) DIV {num_directions} AS points"),
            expr(f"pi() / {num_directions} * sum(part) + 0D AS distance_sum"),
        )
    )


def approximate_hausdorff(
    points: DataFrame, pairs: DataFrame, error: float = 0.01
) -> DataFrame:
    """Estimate the Hausdorff ``distance`` of each (``from_dataset``, ``to_dataset``) within the relative ``error``.

    Each set is aggregated once into per-cell bounding boxes, on a grid whose cells widen away from its mean.
    No point lies beyond sqrt(n) root-mean-square radii, so the number of cells per axis is O(log n). The boxes
    of two sets give a lower bound on their distance, which prunes most cells of both. Any remaining dense
    cells, as with dense sets of the same shape, are split into subcells and pruned again. Distances are
    computed only for the remaining points, downsampled no further than the lower bound allows.
    """
    require_positive("error", error)
    points, pairs = (
        points.select("dataset", *POINT_COLUMNS),
        pairs.select(*PAIR_KEYS).distinct(),
    )
    stats = points.groupBy("dataset").agg(
        expr("avg(x) AS x0"),
        expr("avg(y) AS y0"),
        expr("sqrt(var_pop(x) + var_pop(y)) AS radius"),
    )
    binned = lookup_join(points, stats, DATASET).select(
        *points.columns, *_cell_and_subcell_ids()
    )
    boxes = materialize(_aggregate_bounding_boxes(binned, "cell"))
    sides = (
        boxes.withColumnRenamed("dataset", join_key).join(pairs, join_key)
        for join_key in PAIR_KEYS
    )
    kernel = partial(
        _find_candidate_cells, most_parts=get_max_task_rows(points.sparkSession)
    )
    candidates = apply_per_cogroup(*sides, PAIR_KEYS, kernel, CANDIDATE_CELL_SCHEMA)
    counts_sql = "array(count_if(NOT crowded), count_if(crowded))"
    cells, (num_sparse, num_dense) = materialize_with_aggregate(
        _compute_cell_resolutions(candidates, error), counts_sql
    )
    sampled = _downsample_to_grid(
        Lookup(cells.filter("NOT crowded"), CELL_KEYS, num_sparse).join(binned)
    )
    if num_dense:
        subcells = _compute_cell_resolutions(
            _find_candidate_subcells(binned, materialize(candidates.filter("crowded"))),
            error,
        )
        sampled = sampled.union(
            _downsample_to_grid(
                lookup_join(binned.withColumn("cell", col("part")), subcells, CELL_KEYS)
            )
        )
    representatives = materialize(sampled)

    origins = representatives.filter("against IS NOT NULL").toDF(
        "from_dataset", "dataset", *POINT_COLUMNS
    )
    nearest = join_nearest_site(
        origins,
        representatives.filter("against IS NULL").withColumn("site", lit(0)),
        "site",
    )
    return (
        nearest.groupBy("from_dataset", "dataset")
        .agg(F.max("distance"))
        .toDF(*PAIR_KEYS, "distance")
    )


def _cell_and_subcell_ids() -> list[Column]:
    """Return expressions for a point's ``cell`` id in its set's grid and its subcell id, ``part``."""
    grid_coords = [
        f"{COARSE_CELLS} * asinh(try_divide({axis} - {axis}0, radius))"
        for axis in POINT_COLUMNS
    ]
    cell_x, cell_y = (
        f"coalesce(try_cast(rint({coord}) AS int), 0L)" for coord in grid_coords
    )
    subcell_x, subcell_y = (
        f"pmod(coalesce(try_cast(rint({SUBCELLS_PER_AXIS} * {coord} - 0.5D) AS int), 0), {SUBCELLS_PER_AXIS})"
        for coord in grid_coords
    )
    cell = expr(f"shiftleft({cell_x}, 32) + {cell_y}")
    subcell = cell * SUBCELLS_PER_AXIS**2 + expr(
        f"{subcell_x} * {SUBCELLS_PER_AXIS} + {subcell_y}"
    )
    return [cell.alias("cell"), subcell.alias("part")]


def _aggregate_bounding_boxes(binned: DataFrame, *keys: str) -> DataFrame:
    extra_aggs = expr("min_by(y, x) AS probe_y"), expr("count(*) AS size")
    return binned.groupBy("dataset", *keys).agg(*bounding_box_aggs(), *extra_aggs)


def _find_candidate_subcells(binned: DataFrame, candidates: DataFrame) -> DataFrame:
    """Refine each dataset pair's candidate cells into candidate subcells."""
    cells = candidates.selectExpr(*PAIR_KEYS, OWNER_DATASET_SQL, "cell", "origin")
    boxes = materialize(
        _aggregate_bounding_boxes(semi_join(binned, cells, CELL_KEYS), "cell", "part")
    )
    subcells = (
        lookup_join(boxes, cells, CELL_KEYS)
        .withColumn("cell", col("part"))
        .drop("dataset", "part")
    )
    return apply_per_cogroup(
        subcells.filter("origin"),
        subcells.filter("NOT origin"),
        PAIR_KEYS,
        _find_candidate_cells,
        CANDIDATE_CELL_SCHEMA,
    )


def _compute_cell_resolutions(candidates: DataFrame, error: float) -> DataFrame:
    # Site cells are shared by all dataset pairs that need them, so their ``against`` is null.
    group_cols = map(
        expr, (OWNER_DATASET_SQL, "if(origin, to_dataset, NULL) AS against")
    )
    return candidates.groupBy(*group_cols, "cell", "crowded").agg(
        (F.min("least") * error / 1.5).alias("side")
    )


def _find_candidate_cells(
    origins: Columns, sites: Columns, most_parts: int = 0
) -> Columns:
    """Return the cells that may contain the farthest ``origin`` or its nearest site, and the lower bound ``least``.

    They are flagged ``crowded`` if they have at most ``most_parts`` subcells and at least twice as many points as subcells.
    """
    (probes, low, high), (site_probes, site_low, site_high) = map(
        _get_cell_bounds, (origins, sites)
    )
    nearest, dists = find_nearest(probes, site_probes)
    upper_bounds = max_squared_box_distances(low, high, site_probes[nearest]) * (
        1 + 1e-12
    )
    lower_bound = max(
        min_squared_box_distances(probe, probe, site_low, site_high).min()
        for probe in probes[np.argsort(-dists)[:NUM_WITNESSES]]
    )
    origin_idx, site_mask = np.flatnonzero(upper_bounds >= lower_bound), np.zeros(
        len(site_probes), bool
    )
    origin_idx = origin_idx[np.argsort(origins["cell"][origin_idx])]
    for start in range(0, len(origin_idx), SUBCELLS_PER_AXIS**2):
        batch = origin_idx[start : start + SUBCELLS_PER_AXIS**2]
        batch_dists = min_squared_box_distances(
            low[batch].min(axis=0), high[batch].max(axis=0), site_low, site_high
        )
        site_idx = np.flatnonzero(batch_dists <= upper_bounds[batch].max())
        for row in batch:
            site_idx = site_idx[~site_mask[site_idx]]
            site_mask[site_idx] = (
                min_squared_box_distances(
                    low[row], high[row], site_low[site_idx], site_high[site_idx]
                )
                <= upper_bounds[row]
            )
    candidates = {
        name: np.append(origins[name][origin_idx], sites[name][site_mask])
        for name in ("cell", "size")
    }
    is_dense = bool(
        np.minimum(candidates["size"], SUBCELLS_PER_AXIS**2).sum()
        <= min(most_parts, candidates["size"].sum() / 2)
    )
    is_origin = np.arange(len(candidates["cell"])) < len(origin_idx)
    return candidates | {
        "origin": is_origin,
        "least": lower_bound**0.5,
        "crowded": is_dense,
    }


def _get_cell_bounds(cells: Columns) -> list[np.ndarray]:
    """Return each cell's probe (its point with minimum x) and the lower and upper corners of its bounding box."""
    column_pairs = ("west", "probe_y"), ("west", "south"), ("east", "north")
    return [np.column_stack([cells[x], cells[y]]) for x, y in column_pairs]


def _downsample_to_grid(points: DataFrame) -> DataFrame:
    """Keep one point per grid square at each cell's resolution ``side``, or one per position if ``side`` is 0."""
    grid_coords = (
        expr(f"if(side IN (0D, double('inf')), {axis}, rint({axis} / side))")
        for axis in POINT_COLUMNS
    )
    grouped = points.groupBy("dataset", "against", "cell", *grid_coords)
    return grouped.agg(expr("min(x) AS x"), expr("min_by(y, x) AS y")).select(
        "dataset", "against", *POINT_COLUMNS
    )
