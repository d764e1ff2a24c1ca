"""Skew-aware joins between a large DataFrame and a lookup table with few rows per key."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, desc

from spinney.limits import get_max_broadcast_rows, get_max_task_rows
from spinney.scratch import materialize_with_aggregate

# A key is hot once it has roughly one task's worth of rows, which corresponds to this many sampled rows.
HOT_KEY_SAMPLE_ROWS = 100


@dataclass(frozen=True)
class Lookup:
    """A materialized lookup table with few rows per key and a known ``size``."""

    table: DataFrame
    keys: list[str]
    size: int

    @classmethod
    def of(cls, lookup_df: DataFrame, join_keys: Sequence[str]) -> "Lookup":
        """Create a lookup by materializing the DataFrame and counting its rows."""
        lookup_df, row_count = materialize_with_aggregate(lookup_df, "count(*)")
        return cls(lookup_df, list(join_keys), row_count)

    def join(self, df: DataFrame, how: str = "inner") -> DataFrame:
        """Perform an inner, left, semi or anti join that avoids shuffling rows with hot keys.

        A table within the broadcast row limit is broadcast in full. For a larger table, only the entries
        for the hottest keys are broadcast, provided they fit, and all other keys use a shuffle join.
        """
        broadcast_limit = get_max_broadcast_rows(df.sparkSession)
        if self.size <= broadcast_limit:
            return df.join(broadcast(self.table), self.keys, how)

        hot_keys = Lookup.of(
            _find_hot_keys(df.select(*self.keys), broadcast_limit), self.keys
        )
        if hot_keys.size:
            hot_entries = Lookup.of(hot_keys.join(self.table, "left_semi"), self.keys)
            if hot_entries.size <= broadcast_limit:
                shuffle_joined = hot_keys.join(df, "left_anti").join(
                    self.table, self.keys, how
                )
                return hot_entries.join(hot_keys.join(df, "left_semi"), how).union(
                    shuffle_joined
                )
        return df.join(self.table, self.keys, how)


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, join_keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Run ``Lookup.join`` against a lookup table that is used only once."""
    return Lookup.of(lookup_df, join_keys).join(df, how)


def semi_join(
    df: DataFrame, other_df: DataFrame, join_keys: Sequence[str]
) -> DataFrame:
    """Return the rows of ``df`` whose join key also occurs in ``other_df``."""
    return lookup_join(
        df, other_df.select(*join_keys).distinct(), join_keys, "left_semi"
    )


def _find_hot_keys(keys_df: DataFrame, max_keys: int) -> DataFrame:
    """Estimate hot keys from a sample. Sampling affects only the join strategy, never the result."""
    max_task_rows = get_max_task_rows(keys_df.sparkSession)
    fraction = min(1.0, HOT_KEY_SAMPLE_ROWS / max_task_rows)
    counts = keys_df.sample(fraction, seed=0).groupBy(*keys_df.columns).count()
    return (
        counts.filter(col("count") >= fraction * max_task_rows)
        .orderBy(desc("count"))
        .limit(max_keys)
        .drop("count")
    )
