"""Parquet tables written in numbered batches so that writes are idempotent."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit
from pyspark.sql.types import StructType

from spinney.operators.lookup import lookup_join
from spinney.scratch import materialize
from spinney.sources import folders

COMMIT_MARKER = "_COMMITTED"
BATCHES_PER_SNAPSHOT = 16


@dataclass(frozen=True)
class BatchTable:
    """An append-only table partitioned by batch. A batch is visible only once its commit marker exists.

    ``bucket`` is an optional low-cardinality integer SQL expression that further partitions each batch.
    """

    spark: SparkSession
    path: str
    schema: str
    bucket: str | None = None

    def batches(self) -> list[int]:
        """Return the committed batch numbers in ascending order."""
        markers = folders.glob_paths(self.spark, f"{self._folder('*')}/{COMMIT_MARKER}")
        return sorted(
            int(marker.split("/")[-2].removeprefix("batch_no=")) for marker in markers
        )

    def has(self, batch_no: int) -> bool:
        """Return whether the batch is committed."""
        return folders.exists(self.spark, f"{self._folder(batch_no)}/{COMMIT_MARKER}")

    def append(self, df: DataFrame, batch_no: int) -> None:
        """Write and commit a batch, overwriting any partial write. No-op if it is already committed."""
        if not self.has(batch_no):
            conformed = df.to(StructType.fromDDL(self.schema))
            partition_columns = {"bucket": expr(self.bucket)} if self.bucket else {}
            writer = conformed.withColumns(partition_columns).write.partitionBy(
                list(partition_columns)
            )
            writer.mode("overwrite").parquet(self._folder(batch_no))
            folders.touch(self.spark, f"{self._folder(batch_no)}/{COMMIT_MARKER}")

    def read(
        self, batches: Sequence[int] | None = None, near: DataFrame | None = None
    ) -> DataFrame:
        """Read the given batches (default: all committed), including the ``batch_no`` column.

        If ``near`` is given, prune the scan to the buckets that its rows map to.
        """
        paths = [
            self._folder(batch_no)
            for batch_no in (self.batches() if batches is None else batches)
        ]
        schema = f"{self.schema}, batch_no bigint"
        if not paths:
            return empty_table(self.spark, schema)
        df = (
            self.spark.read.schema(f"{schema}, bucket int")
            .option("basePath", self.path)
            .parquet(*paths)
        )
        if self.bucket and near is not None:
            matching_buckets = near.selectExpr(self.bucket).distinct().collect()
            df = df.filter(
                col("bucket").isin([bucket for (bucket,) in matching_buckets])
            )
        return df.drop("bucket")

    def _folder(self, batch_no: int | str) -> str:
        return f"{self.path}/batch_no={batch_no}"


@dataclass(frozen=True)
class KeyedTable:
    """A merge-on-read table that is upserted by key, in ascending batch order.

    A batch stores only the changed keys, and reads take each key's latest batch. The first batch in each
    range of ``BATCHES_PER_SNAPSHOT`` numbers is a full snapshot, so earlier batches may be expired.
    """

    log: BatchTable
    keys: Sequence[str]

    def read(
        self, only: DataFrame | None = None, before: float = float("inf")
    ) -> DataFrame:
        """Read the table state prior to batch ``before``, optionally filtered to the keys in ``only``."""
        recent_batches = self._since_snapshot(before)
        df = self.log.read(recent_batches, near=only)
        keys = list(self.keys)
        columns = df.columns[:-1]
        if recent_batches and (only is not None or len(recent_batches) > 1):
            latest = df.groupBy(*keys).agg(expr("max(batch_no) AS batch_no"))
            if only is not None:
                latest = latest.join(only.select(*keys).distinct(), keys, "left_semi")
            df = lookup_join(df, latest, [*keys, "batch_no"], "left_semi")
        return df.select(*columns)

    def upsert(self, df: DataFrame, batch_no: int) -> None:
        """Insert or replace all rows for the keys in ``df``. No-op if the batch is already committed."""
        committed = self.log.batches()
        if batch_no in committed:
            return
        if committed and batch_no < committed[-1]:
            raise ValueError(
                f"batch {batch_no} comes after batch {committed[-1]} of {self.log.path}"
            )
        if committed and _get_snapshot_number(batch_no) != _get_snapshot_number(
            committed[-1]
        ):
            df = materialize(df)
            changed_keys = df.select(*self.keys).distinct()
            df = df.unionByName(
                lookup_join(self.read(), changed_keys, self.keys, "left_anti")
            )
        self.log.append(df, batch_no)

    def accumulate(
        self, partials: DataFrame, batch_no: int, **agg_functions: str
    ) -> None:
        """Merge partial aggregates (one row per key) into the table, using each column's aggregate function."""
        keys = list(self.keys)
        prior_batches = self._since_snapshot(batch_no)
        partials = materialize(partials) if prior_batches else partials
        existing = self.log.read(prior_batches).join(partials, keys, "left_semi")
        latest_exprs = (
            expr(f"max_by({name}, batch_no) AS {name}") for name in agg_functions
        )
        combined = partials.unionByName(existing.groupBy(*keys).agg(*latest_exprs))
        agg_exprs = (
            expr(f"{function}({name}) AS {name}")
            for name, function in agg_functions.items()
        )
        self.upsert(combined.groupBy(*self.keys).agg(*agg_exprs), batch_no)

    def _since_snapshot(self, before: float) -> list[int]:
        batches = [batch for batch in self.log.batches() if batch < before]
        return [
            batch
            for batch in batches
            if _get_snapshot_number(batch) == _get_snapshot_number(batches[-1])
        ]


def empty_table(spark: SparkSession, schema: str) -> DataFrame:
    """Return an empty DataFrame that Catalyst optimizes out of any plan that uses it."""
    null_columns = (
        lit(None).cast(field.dataType).alias(field.name)
        for field in StructType.fromDDL(schema)
    )
    return spark.range(1).select(*null_columns).limit(0)


def _get_snapshot_number(batch_no: int) -> int:
    return batch_no // BATCHES_PER_SNAPSHOT
