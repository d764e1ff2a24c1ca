"""Validate, index and label the stored graphs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit

from spinney.functions.geometry import POINT_COLUMNS, VERTEX_HASH, is_finite
from spinney.operators import components, forest
from spinney.operators.graphs import (
    REQUIRE_ALL_CLUSTER_KEYS_CONF,
    build_adjacency_lists,
    canonicalize_edges,
    classify_edges,
    profile_graphs,
    to_simple_graph,
    filter_valid_edges,
)
from spinney.operators.grouping import union_all
from spinney.plans.inputs import FINITE_POINT_SQL, GRAPHS_SQL, to_vertices, read_graphs
from spinney.scratch import use_default_conf, materialize
from spinney.sources.tables import read_table
from spinney.sources.workspace import Workspace


def index_and_quarantine_edges(
    workspace: Workspace, rows: DataFrame, vertices: DataFrame, name: str
) -> DataFrame:
    """Return all edge rows with their vertex ids, and quarantine those with a rejection ``reason``."""
    with use_default_conf(rows.sparkSession, REQUIRE_ALL_CLUSTER_KEYS_CONF, "false"):
        edges = materialize(classify_edges(rows, vertices).drop(VERTEX_HASH))
    workspace.quarantine(name, edges.filter("reason IS NOT NULL").drop("src", "dst"))
    return edges


def validate_graphs(
    spark: SparkSession, sf_dir: str, output: str | None = None
) -> DataFrame:
    """Count each graph's vertices, edges and data quality issues that would affect a spanning forest job."""
    workspace = Workspace(spark, output)
    raw_vertices = read_table(spark, sf_dir, "graph_vertices")
    invalid_vertices = raw_vertices.filter(~is_finite(*POINT_COLUMNS)).withColumn(
        "reason", lit("bad_number")
    )
    workspace.quarantine("graph_vertices", invalid_vertices)
    vertices = materialize(to_vertices(raw_vertices, "vertex_id"))
    edges = index_and_quarantine_edges(
        workspace, read_table(spark, sf_dir, "graph_edges"), vertices, "graph_edges"
    )

    valid_edges = edges.filter("reason IS NULL AND src != dst")
    endpoints = valid_edges.selectExpr("dataset", "explode(array(src, dst))").distinct()
    metric_sources = (
        (invalid_vertices, "'bad_vertex'"),
        (vertices, "'vertex'"),
        (endpoints, "'linked'"),
        (to_simple_graph(valid_edges), "'pair'"),
        (edges, "coalesce(reason, if(src = dst, 'self_loop', 'usable'))"),
    )
    kinds = [
        "bad_vertex",
        "vertex",
        "linked",
        "pair",
        "bad_number",
        "unlisted_end",
        "self_loop",
        "usable",
    ]
    tagged_rows = union_all(
        df.selectExpr("dataset", f"{kind_expr} AS kind")
        for df, kind_expr in metric_sources
    )
    counts = tagged_rows.groupBy("dataset").agg(
        *(expr(f"count_if(kind = '{k}') AS {k}") for k in kinds)
    )
    return counts.selectExpr(
        "dataset",
        "bad_vertex AS bad_vertices",
        "vertex AS vertices",
        "bad_number + unlisted_end + self_loop + usable AS edge_rows",
        "bad_number AS bad_edges",
        "unlisted_end AS unlisted_edges",
        "self_loop AS self_loops",
        "pair AS pairs",
        "usable - pair AS extra_edges",
        "vertex - linked AS isolated",
    )


VALIDATE_GRAPHS_SQL = f"""
WITH {GRAPHS_SQL},
usable AS (SELECT * FROM edges WHERE src <> dst),
names AS (SELECT dataset AS name FROM graph_edges UNION SELECT dataset FROM graph_vertices)
SELECT name AS dataset,
    (SELECT count(*) FROM graph_vertices WHERE dataset = name AND NOT {FINITE_POINT_SQL})
        AS bad_vertices,
    (SELECT count(*) FROM vertices WHERE dataset = name) AS vertices,
    (SELECT count(*) FROM edge_rows WHERE dataset = name) AS edge_rows,
    (SELECT count(*) FROM edge_rows WHERE dataset = name AND NOT is_finite) AS bad_edges,
    (SELECT count(*) FROM edge_rows
     WHERE dataset = name AND is_finite AND (src IS NULL OR dst IS NULL)) AS unlisted_edges,
    (SELECT count(*) FROM edges WHERE dataset = name AND src = dst) AS self_loops,
    (SELECT count(DISTINCT list_sort([src, dst])) FROM usable WHERE dataset = name) AS pairs,
    (SELECT count(*) - count(DISTINCT list_sort([src, dst])) FROM usable WHERE dataset = name)
        AS extra_edges,
    (SELECT count(*) FROM vertices
     WHERE dataset = name AND id NOT IN (SELECT unnest([src, dst]) FROM usable)) AS isolated
FROM names"""


def approx_graph_profile(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Profile every graph in a single scan: edge count, approximate vertex count and weight quantiles."""
    return profile_graphs(filter_valid_edges(read_table(spark, sf_dir, "graph_edges")))


def index_graph_edges(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Convert each graph to a simple undirected graph over vertex ids."""
    _, edges = read_graphs(spark, sf_dir)
    return to_simple_graph(edges)


INDEX_GRAPH_EDGES_SQL = f"""
WITH {GRAPHS_SQL}
SELECT dataset, least(src, dst) AS src, greatest(src, dst) AS dst, min(w) AS w, count(*) AS copies
FROM edges WHERE src <> dst GROUP BY 1, 2, 3"""


def adjacency_lists(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each vertex's adjacency list. See ``adjacency_pages`` for graphs with very high-degree vertices."""
    vertices, edges = read_graphs(spark, sf_dir)
    return build_adjacency_lists(edges, vertices).selectExpr(
        "dataset", "id AS vertex_id", "neighbors", "bigint(size(neighbors)) AS degree"
    )


ADJACENCY_LISTS_SQL = f"""
WITH {GRAPHS_SQL},
ends AS (SELECT src AS id, dst AS neighbor FROM edges UNION ALL SELECT dst, src FROM edges)
SELECT dataset, id AS vertex_id,
       coalesce(list(neighbor ORDER BY neighbor) FILTER (neighbor IS NOT NULL), []) AS neighbors,
       count(neighbor) AS degree
FROM vertices LEFT JOIN ends USING (id) GROUP BY dataset, id"""

PAGE_SIZE = 100


def adjacency_pages(
    spark: SparkSession, sf_dir: str, page_size: int = PAGE_SIZE
) -> DataFrame:
    """Return sorted, paginated adjacency lists, so row and task sizes do not grow with vertex degree."""
    vertices, edges = read_graphs(spark, sf_dir)
    return build_adjacency_lists(edges, vertices, page_size).withColumnRenamed(
        "id", "vertex_id"
    )


ADJACENCY_PAGES_SQL = f"""
SELECT dataset, vertex_id, start // {PAGE_SIZE} AS page,
       neighbors[start + 1:start + {PAGE_SIZE}] AS neighbors
FROM (SELECT *, unnest(range(0, greatest(degree, 1), {PAGE_SIZE})) AS start
      FROM ({ADJACENCY_LISTS_SQL}))"""


def connected_components(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Label each vertex with the lowest vertex id in its connected component and the component's size."""
    vertices, edges = read_graphs(spark, sf_dir)
    return components.connected_components(edges, vertices).withColumnRenamed(
        "id", "vertex_id"
    )


def sparsify_edges(spark: SparkSession, sf_dir: str, shares: int = 4) -> DataFrame:
    """Sparsify each graph to a few forests whose union contains its minimum spanning forest."""
    return forest.sparsify_edges(
        canonicalize_edges(read_table(spark, sf_dir, "graph_edges")), shares
    )
