"""Measure agreement between two clusterings of the same rows."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from spinney.operators.grouping import DATASET, Keys


def adjusted_rand_index(
    df: DataFrame, left_col: str, right_col: str, by: Keys = DATASET
) -> DataFrame:
    """Compute the adjusted Rand index of two label columns per group (Hubert and Arabie, 1985).

    Returns the row count ``members`` and ``rand_index``, which is 1 for identical clusterings and about 0
    for unrelated ones. Pair counts are derived from cluster and overlap sizes without enumerating pairs.
    """
    contingency = df.groupBy(*by, left_col, right_col).agg(expr("count(*) AS shared"))
    grouping_sets = [[*by, left_col, right_col], [*by, left_col], [*by, right_col]]
    sizes = contingency.groupingSets(grouping_sets, *by, left_col, right_col).agg(
        expr("sum(shared) AS size")
    )
    pair_count_sql = "sum(size / 2 * (size - 1))"
    counts = sizes.groupBy(*by).agg(
        expr(f"sum(size) FILTER (WHERE {right_col} IS NULL) AS members"),
        expr(f"{pair_count_sql} FILTER (WHERE {right_col} IS NULL) AS in_one"),
        expr(f"{pair_count_sql} FILTER (WHERE {left_col} IS NULL) AS in_other"),
        expr(
            f"{pair_count_sql} FILTER (WHERE {left_col} IS NOT NULL AND {right_col} IS NOT NULL) AS in_both"
        ),
    )
    expected_pairs = expr("try_divide(in_one, members / 2 * (members - 1)) * in_other")
    index_sql = "coalesce(try_divide(in_both - by_chance, (in_one + in_other) / 2 - by_chance), 1D)"
    return counts.withColumn("by_chance", expected_pairs).selectExpr(
        *by, "members", f"{index_sql} AS rand_index"
    )
