"""Queries that score point sets against their initial centres."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from spinney.operators import centers, sampling, silhouettes
from spinney.operators.grouping import DATASET
from spinney.operators.lookup import lookup_join
from spinney.operators.points import deduplicate_points
from spinney.operators.set_distances import compare_sets
from spinney.plans.inputs import (
    POINTS_AND_CENTERS_SQL,
    to_vertices,
    read_centers,
    read_points,
)


def _read_points_and_centers(
    spark: SparkSession, sf_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_points(spark, sf_dir), read_centers(spark, sf_dir)


def assign_nearest_center(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each point with its nearest centre and distance, or nulls if its dataset has no centres."""
    assigned = centers.assign_nearest(*_read_points_and_centers(spark, sf_dir))
    return assigned.selectExpr("* EXCEPT (cost)", "sqrt(cost) AS distance")


ASSIGN_NEAREST_CENTER_SQL = f"""
WITH {POINTS_AND_CENTERS_SQL}
SELECT point_id, p.dataset, p.x, p.y, center_id, sqrt(cost) AS distance
FROM points p LEFT JOIN assigned USING (point_id)"""


def point_costs(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute each point's squared distance to its nearest centre, and the sum over all centres."""
    points, initial_centers = _read_points_and_centers(spark, sf_dir)
    return centers.assign_nearest(
        centers.with_summed_cost(points, initial_centers), initial_centers
    ).selectExpr(
        "point_id",
        "dataset",
        "cost AS nearest_cost",
        "greatest(cost, summed_cost) AS summed_cost",
    )


POINT_COSTS_SQL = f"""
WITH {POINTS_AND_CENTERS_SQL}
SELECT point_id, dataset, min(cost) AS nearest_cost, sum(cost) AS summed_cost
FROM scored GROUP BY ALL"""


def clustering_cost(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute each dataset's total k-means cost for its initial centres."""
    return centers.clustering_cost(*_read_points_and_centers(spark, sf_dir))


CLUSTERING_COST_SQL = f"""
WITH {POINTS_AND_CENTERS_SQL}
SELECT dataset, count(*) AS points,
       (SELECT count(*) FROM centers c WHERE c.dataset = a.dataset) AS centers, sum(cost) AS cost
FROM assigned a GROUP BY dataset"""


def center_weights(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each initial centre with the number of points assigned to it."""
    return centers.center_weights(*_read_points_and_centers(spark, sf_dir))


CENTER_WEIGHTS_SQL = f"""
WITH {POINTS_AND_CENTERS_SQL}
SELECT c.*, count(point_id) AS weight FROM centers c LEFT JOIN assigned USING (center_id)
GROUP BY ALL"""


def lloyd_step(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run one Lloyd iteration and return the centroid of each non-empty cluster."""
    return centers.lloyd_step(*_read_points_and_centers(spark, sf_dir))


LLOYD_STEP_SQL = f"""
WITH {POINTS_AND_CENTERS_SQL}
SELECT center_id, dataset, count(*) AS size, avg(x) AS x, avg(y) AS y FROM assigned GROUP BY ALL"""


def sample_by_cost(
    spark: SparkSession, sf_dir: str, oversampling: float = 2.0, seed: int = 0
) -> DataFrame:
    """Run one oversampling round, sampling each point with probability proportional to its cost."""
    points, initial_centers = _read_points_and_centers(spark, sf_dir)
    costs = centers.assign_nearest(
        lookup_join(points, centers.center_counts(initial_centers), DATASET),
        initial_centers,
    )
    costs = costs.select("point_id", "dataset", "cost", "centers")
    sampled = sampling.sample_by_cost(
        costs, oversampling * col("centers"), "point_id", seed
    )
    return sampled.drop("cost", "centers")


def cluster_silhouettes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the mean silhouette score per cluster and per dataset for the initial centres."""
    points, initial_centers = _read_points_and_centers(spark, sf_dir)
    return silhouettes.cluster_silhouettes(
        centers.assigned_points(deduplicate_points(points), initial_centers)
    )


def center_coverage(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute both directed Hausdorff distances and the sum of point-to-centre distances per dataset."""
    points, initial_centers = _read_points_and_centers(spark, sf_dir)
    weighted_points = points.selectExpr("*", "point_id AS id", "1L AS copies")
    scores = compare_sets(weighted_points, to_vertices(initial_centers, "center_id"))
    return scores.selectExpr(
        "dataset",
        "left_gap AS points_to_centers",
        "left_worst AS worst_point_id",
        "right_gap AS centers_to_points",
        "right_worst AS worst_center_id",
        "distance_sum",
    )


CENTER_COVERAGE_SQL = f"""
WITH {POINTS_AND_CENTERS_SQL},
worst_point AS (
    SELECT dataset, min(sqrt(cost)) AS points_to_centers, point_id AS worst_point_id
    FROM scored GROUP BY dataset, point_id
    QUALIFY row_number() OVER (PARTITION BY dataset ORDER BY points_to_centers DESC, point_id) = 1),
worst_center AS (
    SELECT dataset, min(sqrt(cost)) AS centers_to_points, center_id AS worst_center_id
    FROM scored GROUP BY dataset, center_id
    QUALIFY row_number() OVER (PARTITION BY dataset ORDER BY centers_to_points DESC, center_id) = 1),
sums AS (SELECT dataset, sum(sqrt(cost)) AS distance_sum FROM scored GROUP BY dataset)
SELECT * FROM worst_point JOIN worst_center USING (dataset) JOIN sums USING (dataset)"""
