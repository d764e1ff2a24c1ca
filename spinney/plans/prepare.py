"""Convert raw locations to point files and complete distance graphs.

A complete graph has n(n-1)/2 edges and is intended for tools that need an explicit edge list. The
``forests`` and ``linkage`` modules compute trees and clusters directly from the points.
"""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, expr

from spinney.functions.geometry import POINT_COLUMNS, is_finite
from spinney.operators import pairs
from spinney.operators.points import deduplicate_points, to_points, filter_valid_points
from spinney.plans.inputs import (
    DISTANCE_SQL,
    FINITE_POINT_SQL,
    REGION,
    STORES_AND_HOMES_SQL,
    to_vertices,
)
from spinney.scratch import materialize
from spinney.sources.stores import (
    filter_region,
    parse_coordinates,
    read_store_list,
    stores_to_points,
)
from spinney.sources.tables import read_table
from spinney.sources.workspace import EDGES, POINTS, Workspace

# Complete graphs with more pairs than this (about 0.5 GB of text) are saved as gzipped CSV.
PLAIN_PAIRS = 10_000_000


def prepare_stores(
    workspace: Workspace,
    store_list_path: str,
    region: str = REGION,
    dataset: str = "stores",
) -> DataFrame:
    """Save one region's stores from the CSV store list as a point file, keeping duplicates."""
    stores = filter_region(read_store_list(workspace.spark, store_list_path), region)
    parsed = materialize(
        parse_coordinates(stores.select("row_id", "geometry_coordinates"))
    )
    workspace.quarantine(
        "store_coordinates", parsed.filter("status != 'ok'").drop("lat", "lon")
    )
    points = stores_to_points(parsed, dataset).selectExpr(
        "dataset", "row_id AS id", *POINT_COLUMNS
    )
    workspace.write(POINTS, points, inputs=workspace.named(dataset))
    return points


def prepare_housing(
    workspace: Workspace, blocks: DataFrame, dataset: str = "housing"
) -> DataFrame:
    """Save the distinct positions of the housing blocks as a point file."""
    workspace.quarantine(
        "housing_blocks", blocks.filter(~is_finite("latitude", "longitude"))
    )
    points = materialize(
        to_vertices(to_points(blocks, "latitude", "longitude", dataset), "block_id")
    )
    workspace.write(POINTS, points, inputs=workspace.named(dataset))
    return points


def save_complete_graph(
    workspace: Workspace, points: DataFrame, dataset: str
) -> DataFrame:
    """Save and return an edge for each pair of a dataset's points at different positions.

    ``points`` must have an ``id`` column. Above ``PLAIN_PAIRS`` pairs, the same lines are written gzipped.
    """
    is_large = math.comb(points.count(), 2) > PLAIN_PAIRS
    edges = pairs.complete_graph(points, "id", clustered=is_large)
    # Count distinct positions to decide whether to clear stale edges without recomputing the pairs.
    datasets_with_edges = (
        deduplicate_points(points).groupBy("dataset").count().filter("count > 1")
    )
    workspace.empty(
        EDGES, workspace.named(dataset).subtract(datasets_with_edges.select("dataset"))
    )
    workspace.write(EDGES, edges, gzipped=is_large)
    return edges


def with_edge_stats(points: DataFrame, edges: DataFrame, **join_keys: str) -> DataFrame:
    """Add the count, total weight and maximum weight of each point's outgoing edges.

    ``join_keys`` maps each key column of ``points`` to the corresponding column of ``edges``.
    """
    stats = edges.groupBy(
        "dataset", *(col(column).alias(name) for name, column in join_keys.items())
    ).agg(expr("count(*) AS edges"), expr("sum(w) AS total_w"), expr("max(w) AS max_w"))
    return points.join(stats, ["dataset", *join_keys], "left").fillna(
        0, ["edges", "total_w"]
    )


def prepare_housing_graph(
    spark: SparkSession, sf_dir: str, output: str | None = None
) -> DataFrame:
    """Save the distinct housing positions and their complete graph, then summarize the saved edges per point."""
    workspace = Workspace(spark, output)
    dataset = "housing"
    points = prepare_housing(
        workspace, read_table(spark, sf_dir, "housing_blocks"), dataset
    )
    save_complete_graph(workspace, points, dataset)
    edge_stats = with_edge_stats(
        points, workspace.read(EDGES, [dataset]), x="p1x", y="p1y"
    )
    return edge_stats.select(*POINT_COLUMNS, "edges", "total_w", "max_w")


PREPARE_HOUSING_GRAPH_SQL = f"""
WITH {STORES_AND_HOMES_SQL}
SELECT a.x, a.y, count(b.x) AS edges, coalesce(sum({DISTANCE_SQL}), 0) AS total_w,
       max({DISTANCE_SQL}) AS max_w
FROM home_positions a LEFT JOIN home_positions b ON a.x < b.x OR (a.x = b.x AND a.y < b.y)
GROUP BY a.x, a.y"""


def parse_store_coordinates(
    spark: SparkSession, sf_dir: str, output: str | None = None
) -> DataFrame:
    """Parse the coordinates of every store, and quarantine the missing and malformed ones."""
    stores = read_table(spark, sf_dir, "store_locations").selectExpr(
        "row_id", "properties_subdivision AS region_code", "geometry_coordinates"
    )
    parsed = parse_coordinates(stores)
    invalid_rows = parsed.filter("status != 'ok'").select(
        "row_id", "geometry_coordinates", "status"
    )
    Workspace(spark, output).quarantine("store_coordinates", invalid_rows)
    return parsed.drop("geometry_coordinates")


PARSE_STORE_COORDINATES_SQL = f"""
WITH {STORES_AND_HOMES_SQL}
SELECT row_id, properties_subdivision AS region_code,
       CASE WHEN x IS NOT NULL THEN 'ok'
            WHEN geometry_coordinates <> '' THEN 'malformed' ELSE 'missing' END AS status,
       x AS lat, y AS lon
FROM store_locations LEFT JOIN stores USING (row_id)"""


def pairwise_distances(
    spark: SparkSession, sf_dir: str, output: str | None = None
) -> DataFrame:
    """Save and return the complete graph of each small point set, one edge per pair of rows."""
    workspace = Workspace(spark, output)
    points = read_table(spark, sf_dir, "small_sets")
    valid_counts = points.groupBy("dataset").agg(
        count_if(is_finite(*POINT_COLUMNS)).alias("points")
    )
    workspace.empty(EDGES, valid_counts.filter("points < 2"))
    edges = pairs.pairwise_distances(filter_valid_points(points), "point_id")
    workspace.write(EDGES, edges)
    return edges


PAIRWISE_DISTANCES_SQL = f"""
WITH points AS (SELECT * FROM small_sets WHERE {FINITE_POINT_SQL})
SELECT dataset, a.point_id AS src, b.point_id AS dst,
       a.x AS p1x, a.y AS p1y, b.x AS p2x, b.y AS p2y, {DISTANCE_SQL} AS w
FROM points a JOIN points b USING (dataset) WHERE a.point_id < b.point_id"""
