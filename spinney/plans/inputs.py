"""Shared readers for the valid rows of the input tables, and their DuckDB SQL equivalents."""

from pyspark.sql import DataFrame, SparkSession

from spinney.operators.graphs import index_edges, filter_valid_edges
from spinney.operators.grouping import DATASET
from spinney.operators.lookup import semi_join
from spinney.operators.points import (
    deduplicate_points,
    to_points,
    to_vectors,
    filter_valid_points,
)
from spinney.scratch import materialize
from spinney.sources.stores import filter_region, parse_coordinates, stores_to_points
from spinney.sources.tables import read_table

# The region covered by the housing data.
REGION = "CA"
EMBEDDING_LENGTH = 64


def read_points(
    spark: SparkSession, sf_dir: str, table: str = "point_sets"
) -> DataFrame:
    """Read the valid rows of ``point_sets`` or ``small_sets``."""
    return filter_valid_points(read_table(spark, sf_dir, table)).select(
        "point_id", "dataset", "x", "y"
    )


def read_centers(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Read the valid initial centres."""
    return filter_valid_points(read_table(spark, sf_dir, "start_centers"))


def read_homes(spark: SparkSession, sf_dir: str, dataset: str = REGION) -> DataFrame:
    """Read the housing blocks with valid coordinates, using (x, y) = (latitude, longitude)."""
    blocks = read_table(spark, sf_dir, "housing_blocks")
    housing_points = filter_valid_points(
        to_points(blocks, "latitude", "longitude", dataset)
    )
    return housing_points.select("block_id", "dataset", "x", "y", "population")


def read_sites(
    spark: SparkSession, sf_dir: str, dataset: str = REGION, region: str | None = REGION
) -> DataFrame:
    """Read the stores with valid coordinates in ``region``, or in all regions if it is None."""
    stores = read_table(spark, sf_dir, "store_locations")
    stores = stores if region is None else filter_region(stores, region)
    return stores_to_points(parse_coordinates(stores), dataset).select(
        "row_id", "dataset", "x", "y"
    )


def read_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Read the complete, finite embeddings as ``coords``."""
    embeddings = read_table(spark, sf_dir, "embeddings")
    return to_vectors(embeddings, "embedding", EMBEDDING_LENGTH, "embeddings").drop(
        "embedding"
    )


def to_vertices(points: DataFrame, id_col: str) -> DataFrame:
    """Deduplicate valid points to one vertex per position, using the lowest ``id_col`` value as its ``id``."""
    return deduplicate_points(
        filter_valid_points(points).withColumnRenamed(id_col, "id"), key="id"
    )


def read_graphs(spark: SparkSession, sf_dir: str) -> tuple[DataFrame, DataFrame]:
    """Read the vertices of the stored graphs and their valid edges with endpoint ids."""
    vertices = materialize(
        to_vertices(read_table(spark, sf_dir, "graph_vertices"), "vertex_id")
    )
    return vertices, index_edges(
        filter_valid_edges(read_table(spark, sf_dir, "graph_edges")), vertices
    )


def read_forests(spark: SparkSession, sf_dir: str) -> tuple[DataFrame, DataFrame]:
    """Read the vertices of datasets that have a saved forest, and the valid forest edges with endpoint ids."""
    edges = read_table(spark, sf_dir, "forest_edges")
    raw_vertices = semi_join(
        read_table(spark, sf_dir, "graph_vertices"), edges, DATASET
    )
    vertices = materialize(to_vertices(raw_vertices, "vertex_id"))
    return vertices, index_edges(filter_valid_edges(edges), vertices)


FINITE_POINT_SQL = "coalesce(isfinite(x) AND isfinite(y), false)"
FINITE_EDGE_SQL = """coalesce(
    isfinite(p1x) AND isfinite(p1y) AND isfinite(p2x) AND isfinite(p2y) AND isfinite(w), false)"""
SQUARED_DISTANCE_SQL = "((a.x - b.x) * (a.x - b.x) + (a.y - b.y) * (a.y - b.y))"
DISTANCE_SQL = f"sqrt{SQUARED_DISTANCE_SQL}"

POINTS_AND_CENTERS_SQL = f"""
points AS (SELECT * FROM point_sets WHERE {FINITE_POINT_SQL}),
centers AS (SELECT * FROM start_centers WHERE {FINITE_POINT_SQL}),
scored AS (
    SELECT a.*, b.center_id, {SQUARED_DISTANCE_SQL} AS cost
    FROM points a JOIN centers b USING (dataset)),
assigned AS (
    SELECT * FROM scored
    QUALIFY row_number() OVER (PARTITION BY point_id ORDER BY cost, center_id) = 1)"""

JSON_NUMBER_SQL = r"[ \t\r\n]*(-?(?:0|[1-9]\d*)(?:\.\d+)?(?:[eE][+-]?\d+)?)[ \t\r\n]*"
STORES_AND_HOMES_SQL = rf"""
matched AS (
    SELECT *, regexp_extract(geometry_coordinates,
        '^[ \t\r\n]*\[{JSON_NUMBER_SQL},{JSON_NUMBER_SQL}\][ \t\r\n]*$', ['lon', 'lat']) AS pair
    FROM store_locations),
stores AS (
    SELECT row_id, properties_subdivision AS region_code,
           try_cast(pair.lat AS DOUBLE) AS x, try_cast(pair.lon AS DOUBLE) AS y
    FROM matched WHERE {FINITE_POINT_SQL}),
sites AS (SELECT * FROM stores WHERE region_code = '{REGION}'),
homes AS (
    SELECT block_id, population, latitude AS x, longitude AS y
    FROM housing_blocks WHERE {FINITE_POINT_SQL}),
home_positions AS (
    SELECT x, y, min(block_id) AS block_id, count(*) AS blocks FROM homes GROUP BY x, y)"""

GRAPHS_SQL = f"""
vertices AS (
    SELECT dataset, x, y, min(vertex_id) AS id
    FROM graph_vertices WHERE {FINITE_POINT_SQL} GROUP BY dataset, x, y),
edge_rows AS (
    SELECT e.*, a.id AS src, b.id AS dst, {FINITE_EDGE_SQL} AS is_finite
    FROM graph_edges e
    LEFT JOIN vertices a ON a.dataset = e.dataset AND a.x = p1x AND a.y = p1y
    LEFT JOIN vertices b ON b.dataset = e.dataset AND b.x = p2x AND b.y = p2y),
edges AS (SELECT * FROM edge_rows WHERE is_finite AND src IS NOT NULL AND dst IS NOT NULL)"""
