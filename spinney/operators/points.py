"""Cleaning, merging and summarising DataFrames of points with columns ``x`` and ``y``."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count_if, expr, lit

from spinney.functions.geometry import (
    POINT_COLUMNS,
    is_finite,
    is_finite_vector,
    normalize_negative_zero,
)
from spinney.limits import require_positive
from spinney.operators.grouping import DATASET, Keys, union_all
from spinney.operators.lookup import lookup_join
from spinney.operators.ordering import number_rows


def to_points(df: DataFrame, x: str, y: str, dataset: str) -> DataFrame:
    """Cast two columns to the ``x`` and ``y`` coordinates and tag the rows with a ``dataset`` name."""
    coordinates = {"x": col(x).cast("double"), "y": col(y).cast("double")}
    return df.withColumns({"dataset": lit(dataset), **coordinates})


def filter_valid_points(df: DataFrame) -> DataFrame:
    """Return the rows with finite coordinates."""
    return df.filter(is_finite(*POINT_COLUMNS))


def to_vectors(df: DataFrame, column: str, length: int, dataset: str) -> DataFrame:
    """Keep rows whose array has ``length`` finite elements, cast it to ``coords`` and add the ``dataset`` name."""
    coords = col(column).cast("array<double>")
    valid_df = df.filter(is_finite_vector(column, length))
    return valid_df.withColumns({"dataset": lit(dataset), "coords": coords})


def deduplicate_points(
    points: DataFrame, *extra_aggs: Column, key: str | None = None, by: Keys = DATASET
) -> DataFrame:
    """Return one row per position, with its row count as ``copies``, its minimum ``key`` and any extra aggregates."""
    key_aggs = [F.min(key).alias(key)] if key else []
    return (
        points.withColumns(normalize_negative_zero(*POINT_COLUMNS))
        .groupBy(*by, *POINT_COLUMNS)
        .agg(*key_aggs, expr("count(*) AS copies"), *extra_aggs)
    )


def compute_centroids(members: DataFrame, by: Keys, *extra_aggs: Column) -> DataFrame:
    """Compute the ``size``, mean position and any extra aggregates of each group."""
    means = (avg(axis).alias(axis) for axis in POINT_COLUMNS)
    return members.groupBy(*by).agg(expr("count(*) AS size"), *means, *extra_aggs)


def tagged_union(**sets: DataFrame) -> DataFrame:
    """Union DataFrames with the same columns, tagging each row with its argument name in ``set_type``."""
    return union_all(
        df.select(lit(name).alias("set_type"), "*") for name, df in sets.items()
    )


def _union_positions(sets: dict[str, DataFrame]) -> tuple[DataFrame, list[Column]]:
    combined = tagged_union(
        **{name: df.select("dataset", *POINT_COLUMNS) for name, df in sets.items()}
    )
    return combined, [count_if(col("set_type") == name).alias(name) for name in sets]


def compute_bounding_box(**sets: DataFrame) -> DataFrame:
    """Compute each set's row count and the bounding box of all sets, per dataset."""
    combined, counts = _union_positions(sets)
    bounds = (
        expr(f"{agg}({axis}) AS {agg}_{axis}")
        for axis in POINT_COLUMNS
        for agg in ("min", "max")
    )
    return combined.groupBy("dataset").agg(*counts, *bounds)


def rasterize(cells_per_axis: int, **sets: DataFrame) -> DataFrame:
    """Count each set's rows in the non-empty cells of a grid over their shared bounding box, per dataset.

    This summarises a scatter plot in at most ``cells_per_axis`` squared rows, regardless of the number of points.
    """
    require_positive("cells", cells_per_axis)
    combined, counts = _union_positions(sets)
    with_bounds = lookup_join(
        combined, compute_bounding_box(**sets).drop(*sets), DATASET
    )
    scaled = {
        a: f"coalesce(try_divide({a} / 2 - min_{a} / 2, max_{a} / 2 - min_{a} / 2), 0)"
        for a in POINT_COLUMNS
    }
    cell_indices = (
        expr(
            f"least(int({scaled[a]} * {cells_per_axis}), {cells_per_axis - 1}) AS cell_{a}"
        )
        for a in POINT_COLUMNS
    )
    return with_bounds.groupBy("dataset", *cell_indices).agg(*counts)


def build_candidate_centers(**sets: DataFrame) -> DataFrame:
    """Number the distinct positions of all sets as ``candidate`` 0, 1, ... per dataset, ordered by (x, y)."""
    combined, counts = _union_positions(sets)
    numbered = number_rows(
        deduplicate_points(combined, *counts), DATASET, POINT_COLUMNS, "candidate"
    )
    return numbered.selectExpr(
        "dataset", "candidate - 1 AS candidate", *POINT_COLUMNS, *sets
    )
