"""Compare store and housing locations: distances, catchments and clustering-based site proposals.

Distances are planar, in degrees of latitude and longitude.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, explode, expr, lit, monotonically_increasing_id

from spinney.functions.geometry import POINT_COLUMNS
from spinney.operators import pairs
from spinney.operators.blocks import in_plane, weighted_positions
from spinney.operators.centers import center_counts
from spinney.operators.grouping import DATASET
from spinney.operators.kmeans import kmeans
from spinney.operators.linkage import compute_cluster_centers, cluster_points_by_linkage
from spinney.operators.lookup import lookup_join
from spinney.operators.nearest import join_nearest_site
from spinney.operators.ordering import number_rows
from spinney.operators.points import (
    deduplicate_points,
    tagged_union,
    build_candidate_centers,
)
from spinney.operators.set_distances import (
    compare_sets,
    distance_sum,
    compute_directed_hausdorff,
)
from spinney.plans.inputs import (
    DISTANCE_SQL,
    STORES_AND_HOMES_SQL,
    to_vertices,
    read_homes,
    read_sites,
)
from spinney.scratch import materialize, materialize_with_aggregate
from spinney.sources.batches import empty_table
from spinney.sources.workspace import CENTERS, Workspace

SCORED_CENTERS_SCHEMA = """method string, cluster bigint, x double, y double,
    to_sites double, from_sites double, distance_sum double"""


def _replicate_per_dataset(points: DataFrame, *names: str) -> DataFrame:
    """Replicate the points for each dataset name so that several comparisons run as one job."""
    return points.withColumn("dataset", explode(lit(list(names))))


def _read_site_and_home_positions(
    spark: SparkSession, sf_dir: str
) -> tuple[DataFrame, DataFrame]:
    sites = to_vertices(read_sites(spark, sf_dir, "sites"), "row_id")
    positions = materialize(
        sites.union(to_vertices(read_homes(spark, sf_dir, "homes"), "block_id"))
    )
    return positions.filter("dataset = 'sites'"), positions.filter("dataset = 'homes'")


def cross_distances(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the distance from every store in the region to every distinct housing position."""
    homes = deduplicate_points(read_homes(spark, sf_dir), key="block_id")
    return pairs.cross_distances(
        read_sites(spark, sf_dir), homes, "row_id", "block_id"
    ).drop("dataset")


CROSS_DISTANCES_SQL = f"""
WITH {STORES_AND_HOMES_SQL}
SELECT row_id, block_id, {DISTANCE_SQL} AS distance FROM sites a, home_positions b"""


def cross_distance_sum(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Sum the pairwise distances between stores and homes, and within each set as a baseline."""
    sites, homes = _read_site_and_home_positions(spark, sf_dir)
    cross_set, within_sites, within_homes = names = (
        "sites homes",
        "sites sites",
        "homes homes",
    )
    left = _replicate_per_dataset(sites, cross_set, within_sites).union(
        _replicate_per_dataset(homes, within_homes)
    )
    right = _replicate_per_dataset(homes, cross_set, within_homes).union(
        _replicate_per_dataset(sites, within_sites)
    )
    grouped = tagged_union(left_size=left, right_size=right).groupBy("dataset")
    sizes = grouped.pivot("set_type", ["left_size", "right_size"]).sum("copies")
    cross_sum = distance_sum(
        _replicate_per_dataset(sites, cross_set),
        _replicate_per_dataset(homes, cross_set),
    )
    scores = cross_sum.union(
        distance_sum(left.filter(col("dataset") != cross_set))
    ).join(sizes, "dataset")
    sums = _replicate_per_dataset(spark.range(1), *names).join(
        scores, "dataset", "left"
    )
    return sums.selectExpr(
        "split_part(dataset, ' ', 1) AS set_a",
        "split_part(dataset, ' ', 2) AS set_b",
        "if(left_size IS NULL, 0, try_multiply(left_size, right_size)) AS pairs",
        "coalesce(distance_sum, 0D) AS distance_sum",
        "distance_sum / left_size / right_size AS mean_distance",
    )


CROSS_DISTANCE_SUM_SQL = f"""
WITH {STORES_AND_HOMES_SQL},
sums(set_a, set_b, pairs, total) AS (
    SELECT 'sites', 'homes', count(*), sum({DISTANCE_SQL}) FROM sites a, homes b
    UNION ALL SELECT 'sites', 'sites', count(*), sum({DISTANCE_SQL}) FROM sites a, sites b
    UNION ALL SELECT 'homes', 'homes', count(*), sum({DISTANCE_SQL}) FROM homes a, homes b)
SELECT set_a, set_b, pairs, coalesce(total, 0) AS distance_sum, total / pairs AS mean_distance
FROM sums"""


def hausdorff_distance(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return both directed Hausdorff distances between stores and homes, and the pair that attains each."""
    sites, homes = _read_site_and_home_positions(spark, sf_dir)
    forward = "sites_to_homes"
    reverse = "homes_to_sites"
    origins = _replicate_per_dataset(sites, forward).union(
        _replicate_per_dataset(homes, reverse)
    )
    targets = _replicate_per_dataset(homes, forward).union(
        _replicate_per_dataset(sites, reverse)
    )
    return compute_directed_hausdorff(origins, targets).withColumnRenamed(
        "dataset", "direction"
    )


HAUSDORFF_DISTANCE_SQL = f"""
WITH {STORES_AND_HOMES_SQL},
gaps AS (SELECT row_id, block_id, {DISTANCE_SQL} AS distance FROM sites a, homes b),
directed(direction, from_id, to_id, distance) AS (
    SELECT 'sites_to_homes', row_id, block_id, distance FROM gaps
    UNION ALL SELECT 'homes_to_sites', block_id, row_id, distance FROM gaps),
closest AS (
    SELECT * FROM directed
    QUALIFY row_number() OVER (PARTITION BY direction, from_id ORDER BY distance, to_id) = 1)
SELECT * FROM closest
QUALIFY row_number() OVER (PARTITION BY direction ORDER BY distance DESC, from_id) = 1"""


def union_candidate_sites(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Combine the distinct positions of all stores and homes into a sorted, numbered candidate list."""
    stores = read_sites(spark, sf_dir, region=None)
    return build_candidate_centers(
        stores=stores, blocks=read_homes(spark, sf_dir)
    ).drop("dataset")


UNION_CANDIDATE_SITES_SQL = f"""
WITH {STORES_AND_HOMES_SQL}
SELECT row_number() OVER (ORDER BY x, y) - 1 AS candidate, x, y,
       count(row_id) AS stores, count(block_id) AS blocks
FROM (SELECT * FROM stores UNION ALL BY NAME SELECT * FROM homes) GROUP BY x, y"""


def nearest_store_per_block(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find each housing block's nearest store in any region, searching once per distinct position."""
    homes = read_homes(spark, sf_dir)
    nearest = join_nearest_site(
        deduplicate_points(homes), read_sites(spark, sf_dir, region=None), "row_id"
    )
    return homes.join(materialize(nearest), list(POINT_COLUMNS)).select(
        "block_id", "row_id", "distance"
    )


NEAREST_STORE_PER_BLOCK_SQL = f"""
WITH {STORES_AND_HOMES_SQL}
SELECT block_id, row_id, {DISTANCE_SQL} AS distance FROM homes a LEFT JOIN stores b ON true
QUALIFY row_number() OVER (PARTITION BY block_id ORDER BY distance, row_id) = 1"""


def store_catchments(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Assign homes to the nearest store in the region and compute each catchment's demand and centroid."""
    sites = read_sites(spark, sf_dir)
    positions = deduplicate_points(
        read_homes(spark, sf_dir), expr("sum(population) AS population")
    )
    demand = (
        join_nearest_site(positions, sites, "row_id")
        .groupBy("row_id")
        .agg(
            expr("sum(copies) AS blocks"),
            expr("sum(population) AS population"),
            expr("sum(x * copies) / sum(copies) AS mean_x"),
            expr("sum(y * copies) / sum(copies) AS mean_y"),
            expr("max(distance) AS max_distance"),
        )
    )
    return (
        sites.select("row_id")
        .join(demand, "row_id", "left")
        .fillna(0, ["blocks", "population"])
    )


STORE_CATCHMENTS_SQL = f"""
WITH {STORES_AND_HOMES_SQL},
served AS (
    SELECT a.*, row_id, {DISTANCE_SQL} AS distance FROM homes a, sites b
    QUALIFY row_number() OVER (PARTITION BY block_id ORDER BY distance, row_id) = 1)
SELECT row_id, count(block_id) AS blocks, coalesce(sum(population), 0)::BIGINT AS population,
       avg(served.x) AS mean_x, avg(served.y) AS mean_y, max(distance) AS max_distance
FROM sites LEFT JOIN served USING (row_id) GROUP BY row_id"""


def _cluster_homes_by_linkage(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Cluster the housing positions by single linkage, with k set to the region's store count."""
    k = read_sites(spark, sf_dir).count()
    homes = read_homes(spark, sf_dir).filter(lit(k > 0))
    return cluster_points_by_linkage(to_vertices(homes, "block_id"), max(k, 1))


def housing_linkage_centers(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Propose as many sites as there are stores, at the centers of single-linkage housing clusters."""
    centers = compute_cluster_centers(
        _cluster_homes_by_linkage(spark, sf_dir),
        expr("min(struct(x, y)) AS first_home"),
    )
    numbered = number_rows(materialize(centers), DATASET, ["first_home"], "place")
    return numbered.selectExpr("place - 1 AS cluster", "size", *POINT_COLUMNS)


def clustering_agreement(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Cross-tabulate the single-linkage housing clusters against the store catchments."""
    assignments = join_nearest_site(
        _cluster_homes_by_linkage(spark, sf_dir), read_sites(spark, sf_dir), "row_id"
    )
    crosstab = materialize(
        assignments.groupBy("cluster", "size", "row_id").agg(expr("count(*) AS homes"))
    )
    catchments = crosstab.groupBy("row_id").agg(expr("sum(homes) AS catchment"))
    return crosstab.join(catchments, "row_id").selectExpr(
        "cluster",
        "row_id",
        "homes",
        "homes / size AS cluster_share",
        "homes / catchment AS site_share",
    )


def score_site_proposals(
    demand: DataFrame, sites: DataFrame, seed: int = 0
) -> DataFrame:
    """Compute and score single-linkage and k-means centers for the demand, with k set to the site count.

    Each center includes its ``method``'s scores against the sites: the directed Hausdorff distances
    ``to_sites`` and ``from_sites``, and ``distance_sum``. The existing sites are included as a baseline.
    """
    sites, k = materialize_with_aggregate(sites.select(*POINT_COLUMNS), "count(*)")
    positions = deduplicate_points(
        demand.selectExpr("'demand' AS dataset", *POINT_COLUMNS)
    )
    positions = positions.withColumn("id", monotonically_increasing_id())
    positions, position_count = materialize_with_aggregate(positions, "count(*)")
    if not (k and position_count):
        return empty_table(sites.sparkSession, SCORED_CENTERS_SCHEMA)
    proposals = tagged_union(
        linkage=compute_cluster_centers(cluster_points_by_linkage(positions, k)).select(
            *POINT_COLUMNS
        ),
        kmeans=in_plane(kmeans(weighted_positions(positions), k, seed=seed)).select(
            *POINT_COLUMNS
        ),
        sites=sites,
    )
    centers = number_rows(
        materialize(proposals.toDF("dataset", *POINT_COLUMNS)),
        DATASET,
        POINT_COLUMNS,
        "id",
    )
    centers = materialize(centers.withColumn("copies", lit(1)))
    existing_sites = _replicate_per_dataset(
        centers.filter("dataset = 'sites'"), "linkage", "kmeans", "sites"
    )
    return lookup_join(
        centers, compare_sets(centers, existing_sites), DATASET
    ).selectExpr(
        "dataset AS method",
        "id - 1 AS cluster",
        *POINT_COLUMNS,
        "left_gap AS to_sites",
        "right_gap AS from_sites",
        "distance_sum",
    )


def compare_sites(spark: SparkSession, sf_dir: str, seed: int = 0) -> DataFrame:
    """Cluster the homes by single linkage and by k-means, and score both against the existing stores."""
    return score_site_proposals(
        read_homes(spark, sf_dir), read_sites(spark, sf_dir), seed
    )


def score_saved_centers(
    workspace: Workspace, sites: DataFrame, datasets: Sequence[str] | None = None
) -> DataFrame:
    """Score the given center files (default: all) as saved against ``sites``, which must have a ``row_id``.

    ``to_sites`` and ``from_sites`` are the directed Hausdorff distances, attained by ``worst_center`` (a
    zero-based index into the file's valid lines) and ``worst_row_id``. ``sites_sum`` is the baseline for
    ``distance_sum``. Invalid lines are quarantined in ``centers_lines``.
    """
    lines = workspace.read_usable(CENTERS, datasets, number="line_no")
    centers = materialize(
        lines.selectExpr("dataset", "line_no - 1 AS id", *POINT_COLUMNS, "1L AS copies")
    )
    sites = materialize(
        to_vertices(sites.withColumn("dataset", lit("sites")), "row_id")
    )
    counts = center_counts(centers).withColumn("against", lit("sites"))
    sites_per_dataset = lookup_join(
        sites.withColumnRenamed("dataset", "against"), counts, ["against"]
    )
    baseline = distance_sum(sites).select("distance_sum").scalar()
    scores = compare_sets(sites_per_dataset, centers).join(counts, "dataset")
    return scores.withColumn("sites_sum", baseline).selectExpr(
        "dataset",
        "centers",
        "right_gap AS to_sites",
        "right_worst AS worst_center",
        "left_gap AS from_sites",
        "left_worst AS worst_row_id",
        "distance_sum",
        "sites_sum",
    )
