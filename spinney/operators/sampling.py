"""Seeded sampling that is deterministic regardless of input order or partitioning."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, least, lit, when

from spinney.functions.draws import uniform
from spinney.limits import require_positive
from spinney.operators.grouping import DATASET, Keys
from spinney.operators.lookup import lookup_join
from spinney.operators.ordering import top_n_per_group
from spinney.scratch import materialize


def sample_points(
    points: DataFrame, size: int, key: str, seed: int = 0, by: Keys = DATASET
) -> DataFrame:
    """Sample up to ``size`` rows per group without replacement, numbered from 1 in ``pick``."""
    require_positive("size", size)
    with_random = points.withColumn("lot", uniform(seed, "sample", key))
    sampled = top_n_per_group(with_random, by, ["lot", key], size, "pick")
    return sampled.selectExpr(*points.columns, "int(pick) AS pick")


def sample_by_cost(
    points: DataFrame,
    expected_size: float | Column,
    key: str,
    seed: int = 0,
    by: Keys = DATASET,
) -> DataFrame:
    """Add ``probability`` = min(1, expected_size * cost / total group cost) and flag sampled rows in ``kept``."""
    points = materialize(points)
    totals = points.groupBy(*by).agg(expr("sum(cost) AS total_cost"))
    capped_probability = least(
        lit(1.0), lit(expected_size) * col("cost") / col("total_cost")
    )
    probability = when(col("total_cost") > 0, capped_probability).otherwise(0.0)
    return (
        lookup_join(points, totals, by)
        .select(*points.columns, probability.alias("probability"))
        .withColumn("kept", uniform(seed, "oversample", key) < col("probability"))
    )
