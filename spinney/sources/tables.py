"""Parquet input tables for the built-in queries, each stored at ``<folder>/<name>.parquet``.

Every ``*_id`` is a unique row position. Tables are joined on ``dataset`` and coordinates, never
on id. Any double may be null, NaN or infinite.
"""

from pyspark.sql import DataFrame, SparkSession

from spinney.functions.geometry import EDGE_SCHEMA, POINT_SCHEMA

SCHEMAS = {
    "store_locations": """row_id bigint, store_no string, geometry_coordinates string,
        properties_subdivision string, properties_name string, properties_address string,
        properties_notes string""",
    "housing_blocks": "block_id bigint, population bigint, latitude double, longitude double",
    "point_sets": f"point_id bigint, dataset string, {POINT_SCHEMA}, recorded_at timestamp_ntz",
    "start_centers": f"center_id bigint, dataset string, {POINT_SCHEMA}",
    "small_sets": f"point_id bigint, dataset string, {POINT_SCHEMA}, radius double",
    "graph_vertices": f"vertex_id bigint, dataset string, {POINT_SCHEMA}, radius double",
    "graph_edges": f"dataset string, {EDGE_SCHEMA}",
    "forest_edges": f"edge_id bigint, dataset string, {EDGE_SCHEMA}",
    "run_log": "dataset string, n bigint, runtime bigint, k int, logged_at timestamp_ntz",
    "csv_lines": "line_id bigint, dataset string, file_name string, line_text string",
    "dataset_requests": "request_id bigint, shape string, n_samples bigint, with_radius boolean",
    "embeddings": "vec_id bigint, embedding array<float>",
}


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{folder}/{name}.parquet")
