"""Generate and save synthetic point sets: blobs, circles and moons."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import explode, expr, lit

from spinney.functions.geometry import POINT_COLUMNS
from spinney.limits import require_positive
from spinney.operators.pairs import pairwise_distances
from spinney.operators.shapes import (
    SHAPES,
    expand_radius_levels,
    build_dataset_grid,
    generate_points,
    with_radius,
)
from spinney.plans.prepare import with_edge_stats
from spinney.sources.tables import read_table
from spinney.sources.workspace import EDGES, POINTS, POINTS_WITH_RADIUS, Workspace

DEFAULT_SIZE = 100
# Sizes, noise and seed for the k-means benchmark datasets.
BENCHMARK_SIZES = (500, 1_000, 5_000, 10_000, 50_000, 100_000, 500_000, 1_000_000)
BENCHMARK_NOISE = 0.035
BENCHMARK_SEED = 103583456


def generate(
    workspace: Workspace,
    shapes: Sequence[str],
    sizes: Sequence[int] = (DEFAULT_SIZE,),
    seed: int = 0,
    noise: float = 0.0,
    radius: bool = False,
) -> DataFrame:
    """Generate and save a dataset for each shape and size.

    With ``radius``, generate one per radius level and also save its graph.
    """
    require_positive("every size", min(sizes))
    sizes_df = workspace.spark.range(1).select(
        explode(lit(list(sizes)).cast("array<bigint>"))
    )
    specs = build_dataset_grid(sizes_df.toDF("n"), shapes)
    if radius:
        return save_radius_sets(workspace, specs, seed, noise)
    return save_point_sets(workspace, specs, seed, noise, blob_key=())


def save_point_sets(
    workspace: Workspace,
    specs: DataFrame,
    seed: int,
    noise: float = 0.0,
    blob_key: Sequence[str] = ("dataset",),
) -> DataFrame:
    """Generate, save and return the points for each dataset spec."""
    points = generate_points(specs, seed, noise, blob_key)
    workspace.write(POINTS, points)
    return points


def save_radius_sets(
    workspace: Workspace, specs: DataFrame, seed: int, noise: float = 0.0
) -> DataFrame:
    """Generate a new dataset per spec and radius level; save its points and all edges with every field quoted."""
    points = with_radius(
        generate_points(expand_radius_levels(specs), seed, noise), seed
    )
    edges = pairwise_distances(points, "point_no")
    workspace.write(POINTS_WITH_RADIUS, points, quoted=True)
    workspace.write(EDGES, edges, quoted=True)
    return with_edge_stats(points, edges, point_no="src")


def validate_requests(
    workspace: Workspace, requests: DataFrame, quarantine_name: str
) -> DataFrame:
    """Convert valid requests to dataset specs named ``<shape>_<request>-<n>`` and quarantine the rest."""
    rejection_reason = f"""CASE WHEN shape IS NULL OR shape NOT IN {SHAPES} THEN 'unknown_shape'
                       WHEN n_samples < 1 THEN 'size_not_positive' END"""
    validated = requests.withColumn("reason", expr(rejection_reason))
    workspace.quarantine(quarantine_name, validated.filter("reason IS NOT NULL"))
    return validated.filter("reason IS NULL").selectExpr(
        "request_id",
        "shape",
        f"coalesce(n_samples, {DEFAULT_SIZE}) AS n",
        "concat(shape, '_', request_id, '-', n) AS dataset",
    )


def generate_point_datasets(
    spark: SparkSession, sf_dir: str, output: str | None = None, seed: int = 0
) -> DataFrame:
    """Generate and save the point sets requested without a radius."""
    workspace = Workspace(spark, output)
    requests = read_table(spark, sf_dir, "dataset_requests").filter(
        "with_radius IS NOT TRUE"
    )
    points = save_point_sets(
        workspace, validate_requests(workspace, requests, "point_requests"), seed
    )
    return points.select("request_id", "point_no", "shape", "label", *POINT_COLUMNS)


def generate_radius_datasets(
    spark: SparkSession, sf_dir: str, output: str | None = None, seed: int = 0
) -> DataFrame:
    """Generate and save the point sets requested with a radius; return each point with its edge statistics."""
    workspace = Workspace(spark, output)
    requests = read_table(spark, sf_dir, "dataset_requests").filter("with_radius")
    points = save_radius_sets(
        workspace, validate_requests(workspace, requests, "radius_requests"), seed
    )
    return points.select(
        "request_id",
        "radius_level",
        "point_no",
        *POINT_COLUMNS,
        "radius",
        "edges",
        "total_w",
    )


def generate_benchmark_points(requests: DataFrame) -> DataFrame:
    """Generate every shape, with noise and ground-truth labels, at each requested benchmark size."""
    specs = build_dataset_grid(
        requests.selectExpr("n_samples AS n").filter(f"n IN {BENCHMARK_SIZES}")
    )
    return generate_points(specs, BENCHMARK_SEED, BENCHMARK_NOISE, blob_key=())


def generate_benchmark_grid(
    spark: SparkSession, sf_dir: str, output: str | None = None
) -> DataFrame:
    """Generate and save the k-means benchmark datasets."""
    points = generate_benchmark_points(read_table(spark, sf_dir, "dataset_requests"))
    Workspace(spark, output).write(POINTS, points)
    return points.select("shape", "n", "point_no", "label", *POINT_COLUMNS)
