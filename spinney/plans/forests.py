"""Compute, save, update and audit minimum spanning forests."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit

from spinney.functions.geometry import EDGE_COLUMNS, EDGE_SCHEMA, POINT_COLUMNS
from spinney.operators.components import connected_components
from spinney.operators.euclidean import TILE_ROWS, approximate_tree, euclidean_tree
from spinney.operators.forest import (
    EDGE_ORDER,
    minimum_spanning_forest,
    sparsify_within_partitions,
)
from spinney.operators.forest_updates import (
    compute_forest_changes,
    validate_forest_edges,
    recompute_forest_changes,
)
from spinney.operators.graphs import canonicalize_edges, count_edges, with_reasons
from spinney.operators.grouping import DATASET
from spinney.operators.points import (
    compute_centroids,
    deduplicate_points,
    filter_valid_points,
)
from spinney.plans.inputs import read_forests, read_homes, read_points, read_sites
from spinney.scratch import materialize
from spinney.sources.changes import ChangeTable
from spinney.sources.stores import parse_coordinates
from spinney.sources.tables import read_table
from spinney.sources.workspace import EDGES, FORESTS, Workspace

# Number of hash buckets, keyed by dataset, in a persistent forest table.
FOREST_BUCKETS = 16


def save_graph_forests(
    workspace: Workspace, datasets: Sequence[str] | None = None
) -> DataFrame:
    """Compute, save and return the forests of the selected graphs from their point and edge files.

    All graphs are selected by default. Each has its forest file overwritten and its edge counts
    reported, even if it no longer has any edges.
    """
    lines = workspace.read_lines(EDGES, datasets)
    parsed = lines if workspace.buckets else materialize(lines)
    edges = with_reasons(parsed, workspace.read_positions(datasets))
    workspace.quarantine("graph_edges", edges.filter("reason IS NOT NULL"))
    forests = minimum_spanning_forest(
        canonicalize_edges(edges.filter("reason IS NULL"))
    )
    graphs = workspace.inputs(EDGES, datasets)
    forests = workspace.write_sorted(FORESTS, forests, EDGE_ORDER, inputs=graphs)
    for counts in (
        count_edges(edges, "graph_edges"),
        count_edges(forests, "forest_edges"),
    ):
        graphs = graphs.join(counts, "dataset", "left")
    workspace.report("forest_sizes", graphs.fillna(0))
    return forests


def save_point_trees(
    workspace: Workspace, points: DataFrame, inputs: DataFrame
) -> DataFrame:
    """Compute, save and return the exact Euclidean MST of each dataset of valid points.

    Every dataset in ``inputs`` has its file overwritten and its edge count reported, even if it is zero.
    """
    trees = workspace.write_sorted(
        FORESTS, euclidean_tree(deduplicate_points(points)), EDGE_ORDER, inputs
    )
    sizes = (
        inputs.select("dataset").distinct().join(count_edges(trees), "dataset", "left")
    )
    workspace.report("tree_sizes", sizes.fillna(0))
    return trees


def prepared_spanning_trees(
    spark: SparkSession, sf_dir: str, output: str | None = None
) -> DataFrame:
    """Compute and save the Euclidean MSTs of the housing locations and the region's stores."""
    housing_points = read_homes(spark, sf_dir, "housing").select(
        "dataset", *POINT_COLUMNS
    )
    store_points = read_sites(spark, sf_dir, "stores").select("dataset", *POINT_COLUMNS)
    workspace = Workspace(spark, output)
    return save_point_trees(
        workspace,
        housing_points.union(store_points),
        workspace.named("housing", "stores"),
    )


def euclidean_spanning_tree(
    spark: SparkSession, sf_dir: str, output: str | None = None
) -> DataFrame:
    """Compute and save the exact Euclidean MST of each large point set."""
    raw_points = read_table(spark, sf_dir, "point_sets")
    return save_point_trees(
        Workspace(spark, output), filter_valid_points(raw_points), raw_points
    )


def approx_spanning_tree(
    spark: SparkSession, sf_dir: str, tile_rows: int = TILE_ROWS
) -> DataFrame:
    """Compute a spanning tree of each point set whose total length is within 5% of the minimum."""
    return approximate_tree(
        deduplicate_points(read_points(spark, sf_dir)), tile_rows=tile_rows
    )


def region_store_trees(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Summarise each region's stores: centroid, total MST length and longest MST edge."""
    stores = read_table(spark, sf_dir, "store_locations").filter(
        "properties_subdivision != ''"
    )
    points = parse_coordinates(stores).selectExpr(
        "properties_subdivision AS dataset", "lat AS x", "lon AS y"
    )
    positions = materialize(deduplicate_points(points.filter("x IS NOT NULL")))
    lengths = (
        euclidean_tree(positions)
        .groupBy("dataset")
        .agg(expr("sum(w) AS total_w"), expr("max(w) AS max_w"))
    )
    regions = compute_centroids(positions, DATASET, expr("sum(copies) AS stores"))
    return regions.join(lengths, "dataset", "left").selectExpr(
        "dataset AS region_code",
        "stores",
        "size AS positions",
        "x AS mean_lat",
        "y AS mean_lon",
        "coalesce(total_w, 0D) AS total_w",
        "max_w",
    )


def audit_saved_forests(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Check that each saved forest is acyclic and spans its vertices, and report its size and weight."""
    vertices, edges = read_forests(spark, sf_dir)
    row_counts = count_edges(read_table(spark, sf_dir, "forest_edges"), "edge_rows")
    valid_edge_stats = edges.groupBy("dataset").agg(
        expr("count(*) AS edges"), expr("sum(w) AS total_w")
    )
    component_stats = (
        connected_components(edges, vertices)
        .groupBy("dataset")
        .agg(expr("count(*) AS vertices"), expr("count_if(id = component) AS trees"))
    )
    counts = (
        row_counts.join(valid_edge_stats, "dataset", "left")
        .join(component_stats, "dataset", "left")
        .fillna(0)
    )
    return counts.selectExpr(
        "dataset",
        "vertices",
        "edge_rows - edges AS rejected",
        "edges",
        "total_w",
        "trees",
        "edges - vertices + trees AS surplus",
        "trees = 1 AND surplus = 0 AND rejected = 0 AS is_spanning_tree",
    )


def verify_forests(
    workspace: Workspace, datasets: Sequence[str] | None = None
) -> DataFrame:
    """Run ``validate_forest_edges`` on the edge and forest files of the selected datasets (all by default).

    An acyclic saved forest is a minimum spanning forest if and only if all its dataset's pairs are "ok".
    Verdict counts are written to the ``forest_verdicts`` report. Invalid lines go to the ``edges_lines``
    and ``forests_lines`` quarantines.
    """
    graph_edges, forest_edges = (
        canonicalize_edges(workspace.read_usable(layout, datasets))
        for layout in (EDGES, FORESTS)
    )
    results = validate_forest_edges(graph_edges, forest_edges)
    workspace.report(
        "forest_verdicts", count_edges(results, "pairs", ("dataset", "verdict"))
    )
    return results


def get_forest_table(workspace: Workspace, name: str = "merged_forests") -> ChangeTable:
    """Return a persistent forest table, the merge target for a single sequence of edge batches."""
    bucket_expr = f"pmod(hash(dataset), {FOREST_BUCKETS})"
    return workspace.change_table(
        name, f"dataset string, {EDGE_SCHEMA}", DATASET, bucket_expr
    )


def merge_edges(
    table: ChangeTable, edges: DataFrame, batch_id: int, repair: bool = False
) -> None:
    """Merge a batch of edges into the stored forests. Idempotent per ``batch_id``.

    An edge excluded from a forest can never re-enter it, so the forests are the only state required.
    Only the buckets of the batch's datasets are read, and only added or removed edges are written.
    Set ``repair`` if the stored rows may contain cycles; it recomputes the forests of all datasets.
    """
    if table.log.has(batch_id):
        return
    edges = canonicalize_edges(edges).select("dataset", *EDGE_COLUMNS)
    if not table.log.batches():
        table.record(
            minimum_spanning_forest(edges).withColumn("added", lit(True)), batch_id
        )
    elif repair:
        table.record(recompute_forest_changes(table.read(), edges), batch_id)
    else:
        edges = materialize(sparsify_within_partitions(edges))
        table.record(compute_forest_changes(table.read(only=edges), edges), batch_id)


def merge_forest_with_new_edges(
    spark: SparkSession, sf_dir: str, output: str | None = None
) -> DataFrame:
    """Merge the graph edges into a stored copy of the saved forests; label edges as kept, added or dropped."""
    table = get_forest_table(Workspace(spark, output))
    edge_keys = ["dataset", *EDGE_COLUMNS]
    saved_edges = (
        canonicalize_edges(read_table(spark, sf_dir, "forest_edges"))
        .select(*edge_keys)
        .distinct()
    )
    table.record(saved_edges.withColumn("added", lit(True)), 0)
    merge_edges(table, read_table(spark, sf_dir, "graph_edges"), 1, repair=True)
    outcome_expr = "CASE WHEN NOT every(added) THEN 'dropped' WHEN max(batch_no) = 0 THEN 'kept' ELSE 'added' END"
    return (
        table.log.read([0, 1])
        .groupBy(*edge_keys)
        .agg(expr(f"{outcome_expr} AS outcome"))
    )
