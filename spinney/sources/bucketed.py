"""Parquet storage partitioned by dataset, bucketed by vertex and sorted along a Z-order curve.

Dataset filters prune partitions, and bounding-box filters skip row groups and pages. All rows at a position,
and all edges that start there, share a bucket, so Spark can aggregate or join them without a shuffle. Spark
loses partitioning information when it normalizes floating-point keys, so the bucket key is a hash of the
vertex, which must also be included in join and grouping keys.

Each partition has a file per bucket. To avoid many small files, small datasets written in bulk share a few
shard partitions instead of getting their own. Overwriting one of these datasets rewrites its whole shard.
"""

import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    lit,
    monotonically_increasing_id,
    percentile_approx,
    pmod,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from spinney.functions.geometry import VERTEX_HASH
from spinney.limits import estimate_task_count
from spinney.operators.boxes import z_order_sql
from spinney.operators.grouping import DATASET
from spinney.operators.lookup import lookup_join, semi_join
from spinney.scratch import (
    drop_materialized,
    materialize,
    materialize_with_aggregate,
    setting,
)
from spinney.sources import folders

# Z-order grid cells per axis, and the quantile range they cover (all but the top and bottom 1%).
CURVE_CELLS, CURVE_SPAN = 2**16 - 2, (0.01, 0.99)
# Rows per bucket below which a dataset is small, and the most small datasets a write can add without sharding.
FILE_ROWS, MOST_SMALL_FOLDERS = 4096, 32
SHARD_FOLDERS = [f"_shelf-{shard}" for shard in range(8)]


@dataclass(frozen=True)
class BucketedDatasets:
    """Bucketed storage for datasets that share a schema, whose first two fields are coordinates."""

    spark: SparkSession
    path: str
    schema: str
    buckets: int

    def read(self, datasets: Sequence[str] | None = None) -> DataFrame:
        """Read the given datasets (default: all), with ``vertex_hash`` and a monotonically increasing ``line``."""
        df = self._stored().filter("line IS NOT NULL")
        if datasets is not None:
            partitions = [
                *datasets,
                *(_get_shard_folder(lit(name)) for name in datasets),
            ]
            df = df.filter(coalesce("name", lit("")).isin(partitions))
            df = df.filter(col("dataset").isin(list(datasets)))
        return df.drop("cell", "name")

    def datasets(self) -> DataFrame:
        """Return every ``dataset`` that has been written, including truncated ones."""
        sharded = (
            self._stored()
            .filter(col("name").isin(SHARD_FOLDERS))
            .select("dataset")
            .dropna()
            .distinct()
        )
        return materialize(self._own_folders().union(sharded))

    def write(self, df: DataFrame) -> None:
        """Overwrite the datasets in ``df``. A bucket skewed by a duplicated position is split across many files."""
        df, row_count = materialize_with_aggregate(
            df.withColumn("line", monotonically_increasing_id()), "count(*)"
        )
        axes = StructType.fromDDL(self.schema).names[:2]
        quantiles = (
            percentile_approx(axis, CURVE_SPAN).alias(f"{axis}_span") for axis in axes
        )
        assignments = self._with_homes(
            df.groupBy("dataset").agg(expr("count(*) AS size"), *quantiles)
        )
        cell_exprs = (
            f"coalesce(width_bucket({a}, {a}_span[0], {a}_span[1], {CURVE_CELLS}), 0)"
            for a in axes
        )
        layout_columns = {
            VERTEX_HASH: xxhash64("dataset", *axes),
            "cell": expr(z_order_sql(*cell_exprs)),
        }
        self._replace(
            lookup_join(df, assignments, DATASET).withColumns(layout_columns),
            assignments,
            row_count,
        )
        drop_materialized(df, assignments)

    def empty(self, datasets: DataFrame) -> None:
        """Truncate each dataset, leaving a placeholder row with a null ``line`` that reads filter out."""
        assignments = self._with_homes(datasets.selectExpr("dataset", "0 AS size"))
        self._replace(assignments, assignments, 0)
        drop_materialized(assignments)

    def _with_homes(self, sizes: DataFrame) -> DataFrame:
        """Assign each dataset a partition ``name`` and drop ``size``. Existing dedicated partitions are kept."""
        flagged = sizes.join(
            self._own_folders().withColumn("housed", lit(True)), "dataset", "left"
        )
        is_small = f"housed IS NULL AND size < {self.buckets * FILE_ROWS}"
        flagged, small_count = materialize_with_aggregate(
            flagged, f"count_if({is_small})"
        )
        shard = when(
            expr(is_small) & lit(small_count > MOST_SMALL_FOLDERS),
            _get_shard_folder(col("dataset")),
        )
        assignments = materialize(
            flagged.withColumn("name", coalesce(shard, "dataset")).drop(
                "size", "housed"
            )
        )
        drop_materialized(flagged)
        return assignments

    def _replace(self, df: DataFrame, assignments: DataFrame, row_count: int) -> None:
        """Overwrite the datasets in ``assignments``, preserving other datasets in the shards they enter or leave."""
        if set(SHARD_FOLDERS).isdisjoint(
            folders.list_partition_values(self.spark, self.path)
        ):
            self._overwrite(df, row_count)
            return
        sharded, incoming = (
            side.filter(col("name").isin(SHARD_FOLDERS))
            for side in (self._stored(), assignments)
        )
        outgoing = semi_join(sharded, assignments, DATASET)
        dirty_shards = materialize(
            outgoing.select("name").union(incoming.select("name")).distinct()
        )
        retained = sharded.filter(
            col("name").isin([row.name for row in dirty_shards.collect()])
        )
        retained = lookup_join(
            retained, assignments.select("dataset"), DATASET, "left_anti"
        )
        # A placeholder row with a null dataset ensures that a shard is overwritten even if no rows remain in it.
        retained, retained_count = materialize_with_aggregate(
            retained.unionByName(dirty_shards, allowMissingColumns=True), "count(*)"
        )
        self._overwrite(
            df.unionByName(retained, allowMissingColumns=True),
            row_count + retained_count,
        )
        drop_materialized(dirty_shards, retained)

    def _overwrite(self, df: DataFrame, row_count: int) -> None:
        range_keys = [
            "name",
            pmod(F.hash(VERTEX_HASH), lit(self.buckets)),
            "dataset",
            "cell",
            "line",
        ]
        df = df.to(StructType.fromDDL(self._columns))
        repartitioned = df.repartitionByRange(
            estimate_task_count(self.spark, row_count), *range_keys
        )
        with self._table() as table:
            repartitioned.write.insertInto(table, overwrite=True)

    def _stored(self) -> DataFrame:
        with self._table() as table:
            return self.spark.table(table)

    def _own_folders(self) -> DataFrame:
        names = [
            name
            for name in folders.list_partition_values(self.spark, self.path)
            if name not in SHARD_FOLDERS
        ]
        return self.spark.createDataFrame(
            pa.table({"dataset": pa.array(names, pa.string())})
        )

    @property
    def _columns(self) -> str:
        return f"dataset string, {self.schema}, {VERTEX_HASH} bigint, line bigint, cell bigint, name string"

    @contextmanager
    def _table(self) -> Iterator[str]:
        """Temporarily register an external table, as bucketing requires the catalog. Dropping it keeps the files."""
        table = f"spinney_{uuid.uuid4().hex}"
        location = (
            folders.qualify_path(self.spark, self.path)
            .replace("\\", "\\\\")
            .replace("'", "\\'")
        )
        with setting(self.spark, "spark.sql.hive.manageFilesourcePartitions", "false"):
            self.spark.sql(f"""CREATE TABLE {table} ({self._columns}) USING parquet
                OPTIONS (partitionOverwriteMode 'dynamic') PARTITIONED BY (name)
                CLUSTERED BY ({VERTEX_HASH}) SORTED BY (dataset, cell) INTO {self.buckets} BUCKETS
                LOCATION '{location}'""")
            try:
                yield table
            finally:
                self.spark.sql(f"DROP TABLE {table}")


def _get_shard_folder(dataset: Column) -> Column:
    return lit(SHARD_FOLDERS)[pmod(F.hash(dataset), lit(len(SHARD_FOLDERS)))]
