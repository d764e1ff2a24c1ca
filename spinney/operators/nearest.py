"""Exact 2D nearest-neighbor join for any number of points and sites."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, expr

from spinney.functions.geometry import POINT_COLUMNS
from spinney.kernels.distance import find_nearest
from spinney.limits import get_max_broadcast_rows, get_max_task_rows
from spinney.operators.grouping import (
    DATASET,
    Columns,
    Keys,
    apply_per_salted_cogroup,
    split_by_size,
)
from spinney.operators.lookup import Lookup
from spinney.operators.points import deduplicate_points, filter_valid_points
from spinney.operators.tiling import (
    LEVEL_DIGITS,
    Tiling,
    bounding_box_aggs,
    tile_points,
)
from spinney.scratch import materialize

Search = Callable[[DataFrame], DataFrame]

POSITION_KEYS = ["dataset", *POINT_COLUMNS]
TILE_KEYS = ["dataset", "tile"]
# A sample of one in this many sites is searched first to bound each point's search radius.
DOWNSAMPLE_FACTOR = 256


def prepare_nearest_join(
    sites: DataFrame, id_column: str, squared: bool = False
) -> Search:
    """Index the sites once and return a function that joins points to their nearest site.

    Each point gets the integer ``id_column`` of the nearest site in its dataset (the lowest on ties) and
    the ``distance`` to it, or the squared distance as ``cost`` if ``squared`` is set. Both are null if the
    dataset has no sites or the point is not finite.

    Sites within the broadcast row limit are broadcast, and the points are not shuffled. Otherwise
    the sites are partitioned into tiles, and each distinct point probes the tiles within its search radius.
    """
    spark = sites.sparkSession
    distance_column = "cost" if squared else "distance"
    sites = sites.selectExpr(*POSITION_KEYS, f"bigint({id_column}) AS site")
    broadcast_limit = get_max_broadcast_rows(spark)
    collected_sites = sites.limit(broadcast_limit + 1).toArrow()
    if len(collected_sites) <= broadcast_limit:
        add_nearest_site = _build_broadcast_search(
            spark.sparkContext.broadcast(_group_sites_by_dataset(collected_sites)),
            squared,
        )
    else:
        add_nearest_site = _build_shuffle_search(sites, squared)

    def join(points: DataFrame) -> DataFrame:
        result_columns = [
            f"found.site AS {id_column}",
            f"found.gap AS {distance_column}",
        ]
        return add_nearest_site(points).selectExpr(*points.columns, *result_columns)

    return join


def join_nearest_site(
    points: DataFrame, sites: DataFrame, id_column: str, squared: bool = False
) -> DataFrame:
    """Join a single DataFrame of points to their nearest sites. See ``prepare_nearest_join``."""
    return prepare_nearest_join(sites, id_column, squared)(points)


def group_indices_by_name(names: pa.Array) -> dict[str, np.ndarray]:
    """Map each distinct name to its row indices."""
    encoded = names.dictionary_encode(null_encoding="encode")
    codes = encoded.indices.to_numpy()
    indices = np.split(np.argsort(codes, kind="stable"), np.cumsum(np.bincount(codes)))
    return dict(zip(encoded.dictionary.to_pylist(), indices))


def _group_sites_by_dataset(
    sites: pa.Table,
) -> dict[str, tuple[np.ndarray, np.ndarray]]:
    sites = (
        sites.group_by(POSITION_KEYS).aggregate([("site", "min")]).sort_by("site_min")
    )
    ids = sites["site_min"].to_numpy()
    positions = np.column_stack([sites["x"], sites["y"]])
    groups = group_indices_by_name(sites["dataset"].combine_chunks())
    return {
        name: (ids[indices], positions[indices]) for name, indices in groups.items()
    }


def _build_broadcast_search(broadcast_sites: Broadcast, squared: bool) -> Search:
    @arrow_udf("site bigint, gap double")
    def search(dataset: pa.Array, x: pa.Array, y: pa.Array) -> pa.Array:
        points = np.column_stack(
            [axis.to_numpy(zero_copy_only=False) for axis in (x, y)]
        )
        is_valid = np.isfinite(points[:, 0]) & np.isfinite(points[:, 1])
        nearest_ids = np.zeros(len(points), dtype=np.int64)
        distances = np.full(len(points), np.nan)
        for name, indices in group_indices_by_name(dataset).items():
            if name in broadcast_sites.value:
                (ids, positions), indices = (
                    broadcast_sites.value[name],
                    indices[is_valid[indices]],
                )
                nearest_indices, distances[indices] = find_nearest(
                    points[indices], positions, squared
                )
                nearest_ids[indices] = ids[nearest_indices]
        return pa.StructArray.from_arrays(
            [nearest_ids, distances],
            ["site", "gap"],
            mask=pa.array(np.isnan(distances)),
        )

    # Mark the UDF nondeterministic so Catalyst doesn't re-evaluate it for a filter on its result.
    search_udf = search.asNondeterministic()
    return lambda points: points.withColumn("found", search_udf(*POSITION_KEYS))


def _build_shuffle_search(sites: DataFrame, squared: bool) -> Search:
    search = _build_tiled_search(deduplicate_points(sites, key="site"), squared)

    def add_nearest_site(points: DataFrame) -> DataFrame:
        return points.join(
            search(
                deduplicate_points(filter_valid_points(points)).select(*POSITION_KEYS)
            ),
            POSITION_KEYS,
            "left",
        )

    return add_nearest_site


def _build_tiled_search(sites: DataFrame, squared: bool) -> Search:
    """Return a function that adds each distinct position's nearest site as the struct column ``found``."""
    groups = split_by_size(sites.select(*POSITION_KEYS, "site"), DATASET)
    if groups.large is None:
        return lambda positions: _search_groups(
            positions, groups.small, DATASET, squared
        )
    tiling = tile_points(groups.large, DATASET)
    coarse_search = _build_tiled_search(_sample_sites(groups.large), squared)
    levels = compute_boxes_by_level(tiling)
    squared_radius_sql = (
        "(1 + 1E-12) * found.gap" if squared else "(1 + 1E-12) * found.gap * found.gap"
    )
    tiled_datasets = Lookup.of(levels[0].table.select("dataset").distinct(), DATASET)

    def search(positions: DataFrame) -> DataFrame:
        positions = materialize(positions)
        probes = find_tiles_in_range(
            coarse_search(positions).withColumn("reach", expr(squared_radius_sql)),
            levels,
        )
        candidates = _search_groups(probes, tiling.points, TILE_KEYS, squared)
        untiled_positions = tiled_datasets.join(positions, "left_anti")
        nearest = candidates.groupBy(*POSITION_KEYS).agg(expr("min(found) AS found"))
        return nearest.unionByName(
            _search_groups(untiled_positions, groups.small, DATASET, squared)
        )

    return search


def _sample_sites(sites: DataFrame) -> DataFrame:
    """Sample the sites, keeping at least one per dataset."""
    min_sites = sites.groupBy("dataset").agg(expr("min(struct(x, y, site)) AS lowest"))
    sample = sites.filter(f"pmod(xxhash64(x, y, group_rows), {DOWNSAMPLE_FACTOR}) = 0")
    return (
        sample.select(*POSITION_KEYS, "site")
        .union(min_sites.select("dataset", "lowest.*"))
        .distinct()
    )


def find_tiles_in_range(positions: DataFrame, levels: list[Lookup]) -> DataFrame:
    """Pair each position with every ``tile`` whose box is within squared distance ``reach``, level by level."""
    dx = "greatest(west - x, x - east, 0D)"
    dy = "greatest(south - y, y - north, 0D)"
    frontier = positions.selectExpr(*POSITION_KEYS, "reach", "'' AS tile")
    for boxes in levels:
        in_range = boxes.join(frontier).filter(f"{dx} * {dx} + {dy} * {dy} <= reach")
        frontier = in_range.selectExpr(*POSITION_KEYS, "reach", "part AS tile")
    return frontier.drop("reach")


def compute_boxes_by_level(tiling: Tiling) -> list[Lookup]:
    """Compute the bounding box of every child ``part`` of each ``tile``, per level from the root down."""
    leaves = materialize(tiling.points.groupBy(*TILE_KEYS).agg(*bounding_box_aggs()))
    corners = leaves.selectExpr(
        *TILE_KEYS, "stack(2, west, south, east, north) AS (x, y)"
    )
    levels = []
    for prefix_length in range(0, LEVEL_DIGITS * tiling.depth, LEVEL_DIGITS):
        prefix_columns = [
            f"left(tile, {prefix_length}) AS tile",
            f"left(tile, {prefix_length + LEVEL_DIGITS}) AS part",
        ]
        children = corners.selectExpr(*POSITION_KEYS, *prefix_columns).groupBy(
            *TILE_KEYS, "part"
        )
        levels.append(Lookup.of(children.agg(*bounding_box_aggs()), TILE_KEYS))
    return levels


def _search_groups(
    positions: DataFrame, sites: DataFrame, by: Keys, squared: bool
) -> DataFrame:
    def search(points: Columns, candidates: Columns) -> Columns:
        site_order = np.argsort(candidates["site"])
        site_coords = np.column_stack([candidates["x"], candidates["y"]])[site_order]
        nearest_indices, distances = find_nearest(
            np.column_stack([points["x"], points["y"]]), site_coords, squared
        )
        return points | {
            "site": candidates["site"][site_order[nearest_indices]],
            "gap": distances,
        }

    schema = "x double, y double, gap double, site bigint"
    limit = get_max_task_rows(sites.sparkSession)
    matches = apply_per_salted_cogroup(
        positions, sites.select(*by, *POINT_COLUMNS, "site"), by, search, schema, limit
    )
    return matches.selectExpr(*POSITION_KEYS, "struct(gap, site) AS found")
