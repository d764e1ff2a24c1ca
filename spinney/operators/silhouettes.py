"""Silhouette scores (Rousseeuw, 1987) for measuring cluster separation, using squared distances.

A point's mean squared distance to a cluster equals its squared distance to the centroid plus the
cluster's variance, so no pairwise point distances are needed.
"""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, expr

from spinney.functions.geometry import POINT_COLUMNS
from spinney.kernels.distance import MAX_BLOCK_CELLS
from spinney.limits import get_max_task_rows
from spinney.operators.grouping import DATASET, Columns, apply_per_cogroup
from spinney.operators.lookup import lookup_join
from spinney.operators.pairs import build_block_grid
from spinney.scratch import materialize

CLUSTER_KEYS = ["dataset", "center_id"]


def cluster_silhouettes(members: DataFrame) -> DataFrame:
    """Compute each cluster's ``size`` and mean ``silhouette``, and the overall ``dataset_silhouette``.

    ``members`` holds distinct positions with their ``copies`` and ``center_id``. A point in a singleton
    cluster scores 0, and both means are null if a dataset has only one cluster.
    """
    members = materialize(members.select(*CLUSTER_KEYS, *POINT_COLUMNS, "copies"))
    padded = members.selectExpr("*", "0D AS rest_x", "0D AS rest_y", "0D AS variance")
    grid = build_block_grid(
        padded,
        _compute_cluster_moments(members),
        DATASET,
        get_max_task_rows(members.sparkSession) // 16,
    )
    schema = (
        "center_id bigint, x double, y double, copies bigint, own double, other double"
    )
    block_distances = apply_per_cogroup(
        grid.left, grid.right, grid.keys, _compute_mean_squared_distances, schema
    )
    points = block_distances.groupBy(*CLUSTER_KEYS, *POINT_COLUMNS, "copies").agg(
        expr("min(own) AS own"), expr("min(other) AS other")
    )
    score_sql = "if(isnan(own), 0D, coalesce(try_divide(other - own, greatest(own, other)), 0D))"
    sums = (expr("sum(copies) AS size"), expr(f"sum(copies * {score_sql}) AS total"))
    clusters = materialize(points.groupBy(*CLUSTER_KEYS).agg(*sums))
    dataset_score = expr(
        "if(count(*) > 1, sum(total) / sum(size), NULL) AS dataset_silhouette"
    )
    return lookup_join(
        clusters, clusters.groupBy("dataset").agg(dataset_score), DATASET
    ).selectExpr(
        "center_id",
        "dataset",
        "size",
        "if(dataset_silhouette IS NULL, NULL, total / size) AS silhouette",
        "dataset_silhouette",
    )


def _compute_cluster_moments(members: DataFrame) -> DataFrame:
    """Compute each cluster's approximate mean, size, mean correction (``rest_x``, ``rest_y``) and variance."""
    approx_means = members.groupBy(*CLUSTER_KEYS).agg(
        *(avg(axis).alias(f"{axis}0") for axis in POINT_COLUMNS)
    )
    centered = lookup_join(members, approx_means, CLUSTER_KEYS).selectExpr(
        "*", "x - x0 AS dx", "y - y0 AS dy"
    )
    terms = {"dx": "dx", "dy": "dy", "square": "(dx * dx + dy * dy)"}
    weighted_means = (
        expr(f"sum(copies * {term}) / sum(copies) AS {name}")
        for name, term in terms.items()
    )
    return (
        centered.groupBy(*approx_means.columns)
        .agg(expr("sum(copies) AS size"), *weighted_means)
        .selectExpr(
            *CLUSTER_KEYS,
            "x0 AS x",
            "y0 AS y",
            "size AS copies",
            "dx AS rest_x",
            "dy AS rest_y",
            "greatest(square - dx * dx - dy * dy, 0D) AS variance",
        )
    )


def _compute_mean_squared_distances(points: Columns, clusters: Columns) -> Columns:
    """Compute each point's mean squared distance to the rest of its ``own`` cluster and to the nearest ``other``.

    ``own`` is NaN if the point's cluster is not in ``clusters`` or is a singleton.
    """
    intra_dists = np.full(len(points["x"]), np.nan)
    inter_dists = np.empty(len(points["x"]))
    leave_one_out_factor = np.where(
        clusters["copies"] > 1, clusters["copies"] / (clusters["copies"] - 1), np.nan
    )
    batch_size = max(1, MAX_BLOCK_CELLS // len(leave_one_out_factor))
    for rows in (
        slice(start, start + batch_size)
        for start in range(0, len(intra_dists), batch_size)
    ):
        deltas = (
            points[axis][rows, None] - clusters[axis] - clusters[f"rest_{axis}"]
            for axis in POINT_COLUMNS
        )
        matrix = sum(map(np.square, deltas), clusters["variance"])
        row, column = np.nonzero(
            points["center_id"][rows, None] == clusters["center_id"]
        )
        intra_dists[rows.start + row] = (
            matrix[row, column] * leave_one_out_factor[column]
        )
        matrix[row, column] = np.inf
        inter_dists[rows] = matrix.min(axis=1)
    return points | {"own": intra_dists, "other": inter_dists}
