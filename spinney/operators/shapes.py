"""Synthetic point sets, generated from a DataFrame of specs with a ``dataset``, a ``shape`` and a size ``n``."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, concat_ws, explode, expr, lit, when

from spinney.functions.draws import normal_pair, uniform
from spinney.limits import get_max_task_rows
from spinney.operators.grouping import repartition_by_group
from spinney.scratch import materialize_with_aggregate

SHAPES = ("blobs", "circles", "moons")
# Maximum radius per level. A point's radius is this value times the square of a uniform random number.
RADIUS_LEVELS = {"low": 0.0, "medium": 1.0, "high": 4.0}
NUM_BLOBS = 3
BLOB_CENTER_RANGE = 10.0
INNER_RING_RADIUS = 0.8


def generate_points(
    specs: DataFrame,
    seed: int = 0,
    noise: float = 0.0,
    blob_key: Sequence[str] = ("dataset",),
) -> DataFrame:
    """Expand each spec into rows with ``point_no`` 0..n-1, a ground-truth ``label``, ``x`` and ``y``.

    Blobs are three unit Gaussians whose centres are shared by all specs with the same ``blob_key``.
    Circles are two rings of evenly spaced points and moons are two interleaving half circles, both with
    Gaussian noise of standard deviation ``noise``. Large datasets are generated across many tasks.
    """
    specs, total_points = materialize_with_aggregate(specs, "sum(n)")
    chunk_size = get_max_task_rows(specs.sparkSession) // 8
    chunks = specs.selectExpr(
        "*", f"explode(sequence(0L, n - 1, {chunk_size})) AS first"
    )
    numbered = repartition_by_group(
        chunks, ("dataset", "first"), total_points
    ).selectExpr(
        *specs.columns,
        f"explode(sequence(first, least(first + {chunk_size}, n) - 1)) AS point_no",
    )
    labeled = numbered.selectExpr(
        "*",
        f"int(if(shape = 'blobs', point_no % {NUM_BLOBS}, if(point_no < n DIV 2, 0, 1))) AS label",
        "point_no - label * (n DIV 2) AS place",
        "(n + label) DIV 2 AS places",
        """if(shape = 'circles', 2 * pi() * place / greatest(places, 1),
              pi() * place / greatest(places - 1, 1)) AS angle""",
    )

    def build_coordinate(
        axis: str, trig_func: str, moon_offset: float, jitter: Column
    ) -> Column:
        center = BLOB_CENTER_RANGE * (
            2 * uniform(seed, f"blob {axis}", *blob_key, "label") - 1
        )
        curve = expr(f"""CASE WHEN label = 0 THEN {trig_func}(angle)
                     WHEN shape = 'circles' THEN {INNER_RING_RADIUS}D * {trig_func}(angle)
                     ELSE {moon_offset}D - {trig_func}(angle) END""")
        curve = curve + noise * jitter if noise else curve
        return (
            when(col("shape") == "blobs", center + jitter).otherwise(curve).alias(axis)
        )

    jitter_x, jitter_y = normal_pair(seed, "noise", "dataset", "point_no")
    x = build_coordinate("x", "cos", 1.0, jitter_x)
    y = build_coordinate("y", "sin", 0.5, jitter_y)
    return labeled.select(*specs.columns, "point_no", "label", x, y)


def with_radius(points: DataFrame, seed: int = 0) -> DataFrame:
    """Add a random ``radius`` according to each point's ``radius_level``."""
    cases = " ".join(
        f"WHEN '{level}' THEN {max_radius}D"
        for level, max_radius in RADIUS_LEVELS.items()
    )
    draw = uniform(seed, "radius", "dataset", "point_no")
    return points.withColumn(
        "radius", expr(f"CASE radius_level {cases} END") * draw * draw
    )


def expand_radius_levels(specs: DataFrame) -> DataFrame:
    """Explode each spec into one row per ``radius_level``, with the dataset named ``<name>-<level>``."""
    exploded = specs.withColumn("radius_level", explode(lit(list(RADIUS_LEVELS))))
    return exploded.withColumn("dataset", concat_ws("-", "dataset", "radius_level"))


def build_dataset_grid(sizes: DataFrame, shapes: Sequence[str] = SHAPES) -> DataFrame:
    """Build a spec for every combination of shape and size ``n``, with the dataset named ``<shape>-<n>``."""
    if unknown := set(shapes) - set(SHAPES):
        raise ValueError(f"unknown shapes {sorted(unknown)}; choose among {SHAPES}")
    grid = sizes.select(explode(lit(list(shapes))).alias("shape"), "n").distinct()
    return grid.withColumn("dataset", concat_ws("-", "shape", "n"))
