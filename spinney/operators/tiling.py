"""Spatial partitioning of large point sets into rectangular tiles that each fit in one task."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, rpad

from spinney.functions.geometry import POINT_COLUMNS
from spinney.limits import get_max_task_rows
from spinney.operators.grouping import Keys, union_all
from spinney.operators.lookup import Lookup, lookup_join
from spinney.scratch import materialize

NUM_QUANTILES = 64
# Each level appends one hexadecimal digit per axis to the tile id, hence at most 16 strips.
MAX_STRIPS = 16
LEVEL_DIGITS = 2


@dataclass(frozen=True)
class Tiling:
    """Points with their ``tile`` id and ``margin``, a lower bound on the distance to any point in another tile.

    Tile ids encode ``depth`` levels, and each id is prefixed by the ids of its ancestor tiles.
    """

    points: DataFrame
    depth: int


def tile_points(
    points: DataFrame,
    by: Keys,
    fill_factor: float = 0.25,
    materialize_levels: bool = True,
) -> Tiling:
    """Partition each group's distinct positions at quantiles, so that outliers can't skew tile sizes.

    Tiles target ``fill_factor`` times the task row limit; any that exceed the limit are split again. Without
    ``materialize_levels``, only oversized tiles are materialized, which suits already stored points read once.
    """
    pending = points.selectExpr("*", "'' AS tile", "double('inf') AS margin")
    keys = [*by, "tile"]
    levels = []
    max_rows = get_max_task_rows(points.sparkSession)
    while pending is not None:
        tiled = _split_tiles(pending, keys, fill_factor)
        tiled = materialize(tiled) if materialize_levels else tiled
        oversized = Lookup.of(
            tiled.groupBy(*keys).count().filter(f"count > {max_rows}"), keys
        )
        levels.append(oversized.join(tiled, "left_anti") if oversized.size else tiled)
        pending = (
            materialize(oversized.join(tiled, "left_semi")) if oversized.size else None
        )
    padded_id = rpad("tile", LEVEL_DIGITS * len(levels), "0")
    return Tiling(union_all(levels).withColumn("tile", padded_id), len(levels))


def bounding_box_aggs() -> list[Column]:
    """Return aggregate expressions for the bounding box of a group of points."""
    bounds = ("min(x) AS west", "min(y) AS south", "max(x) AS east", "max(y) AS north")
    return [expr(bound) for bound in bounds]


def _split_tiles(points: DataFrame, keys: list[str], fill_factor: float) -> DataFrame:
    """Split every tile once. Boundaries exclude the maximum value, so that each one divides the tile."""
    fractions = ", ".join(f"{i / NUM_QUANTILES}D" for i in range(NUM_QUANTILES))
    num_strips_sql = f"ceil(sqrt(count(*) / {fill_factor * get_max_task_rows(points.sparkSession)}D))"
    stats = points.groupBy(*keys).agg(
        expr(f"greatest(2, least({MAX_STRIPS}, {num_strips_sql})) AS strips"),
        *(
            expr(f"{agg}({axis}) AS {axis}_{agg}")
            for axis in POINT_COLUMNS
            for agg in ("min", "max")
        ),
        *(
            expr(f"approx_percentile({a}, array({fractions}), 500) AS {a}_marks")
            for a in POINT_COLUMNS
        ),
    )
    boundaries = (f"""transform(sequence(1, strips - 1), strip -> least(
              {axis}_marks[int(strip * {NUM_QUANTILES} / strips)],
              coalesce(array_max(filter({axis}_marks, mark -> mark < {axis}_max)), {axis}_min)
            )) AS {axis}_cuts""" for axis in POINT_COLUMNS)
    digits = ", ".join(
        f"hex(size(filter({axis}_cuts, cut -> {axis} > cut)))" for axis in POINT_COLUMNS
    )
    boundary_dists = ", ".join(
        f"array_min(transform({a}_cuts, cut -> abs({a} - cut)))" for a in POINT_COLUMNS
    )
    updates = {
        "tile": expr(f"concat(tile, {digits})"),
        "margin": expr(f"least(margin, {boundary_dists})"),
    }
    joined = lookup_join(points, stats.selectExpr(*keys, *boundaries), keys)
    return joined.withColumns(updates).select(*points.columns)
