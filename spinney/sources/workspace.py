"""The workspace folder, where jobs store their datasets, reports and persistent tables.

    points/dataset=<name>/    x,y[,radius]         tables/<name>/       Parquet
    centers/dataset=<name>/   x,y                  reports/<name>/      Parquet
    edges/dataset=<name>/     p1x,p1y,p2x,p2y,w    quarantine/<name>/   Parquet
    forests/dataset=<name>/   edges sorted by w    progress/<name>/     stream checkpoints

The four on the left are headerless CSV, or Parquet in the ``spinney.sources.bucketed`` layout. Writing a
dataset overwrites only that dataset. Gzipped CSV files are read transparently.
"""

import logging
from collections.abc import Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    btrim,
    col,
    concat_ws,
    explode,
    expr,
    get,
    lit,
    pmod,
    split,
    when,
)

from spinney.functions.geometry import EDGE_SCHEMA, POINT_SCHEMA, VERTEX_HASH, is_finite
from spinney.functions.parsing import ATTRIBUTE_FIELD, BLANK, NUMBER_FIELD
from spinney.limits import require_positive, estimate_task_count
from spinney.operators.grouping import DATASET, Keys
from spinney.operators.ordering import file_split_key, number_rows, number_rows_by_run
from spinney.operators.points import deduplicate_points
from spinney.scratch import (
    use_default_conf,
    materialize,
    materialize_split,
    materialize_with_aggregate,
    new_folder,
)
from spinney.sources import folders
from spinney.sources.batches import BatchTable, KeyedTable
from spinney.sources.bucketed import BucketedDatasets
from spinney.sources.changes import ChangeTable

logger = logging.getLogger(__name__)

# On local disk, Hadoop would write a .crc file next to each CSV file and reject the CSV once it is edited.
NO_CHECKSUM_OPTIONS = {
    "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "fs.file.impl.disable.cache": True,
}
# The fastest level compresses nearly as well as any other. Gzip is not splittable, so cap the records per file.
GZIP_WRITE_OPTIONS = {
    "compression": "gzip",
    "zlib.compress.level": "BEST_SPEED",
    "maxRecordsPerFile": 1_000_000,
}
LISTING_PARALLELISM_KEY = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
DATASET_FORMATS = ("csv", "parquet")
DEFAULT_BUCKETS = 16
QUARANTINE_BUCKETS = 32
# A Parquet workspace has an empty marker file named with this prefix followed by the bucket count.
PARQUET_MARKER = "_parquet-buckets-"


@dataclass(frozen=True)
class CsvLayout:
    """A CSV file layout: its folder, its schema, and whether a trailing radius field is allowed."""

    folder: str
    schema: str
    allows_radius: bool = False

    @property
    def fields(self) -> list[str]:
        """The field names, in order."""
        return [field.split()[0] for field in self.schema.split(",")]

    @property
    def numbers(self) -> list[str]:
        """The fields that must be finite numbers."""
        return [name for name in self.fields if name != "radius"]

    @property
    def pattern(self) -> str:
        """The regular expression for a well-formed line."""
        radius_pattern = f"(?:,{ATTRIBUTE_FIELD})?" if self.allows_radius else ""
        return rf"\A{','.join([NUMBER_FIELD] * len(self.numbers))}{radius_pattern}\z"


POINTS = CsvLayout("points", POINT_SCHEMA, allows_radius=True)
POINTS_WITH_RADIUS = CsvLayout(
    "points", f"{POINT_SCHEMA}, radius double", allows_radius=True
)
CENTERS = CsvLayout("centers", POINT_SCHEMA)
EDGES = CsvLayout("edges", EDGE_SCHEMA)
FORESTS = CsvLayout("forests", EDGE_SCHEMA)


def _overwrite_datasets(
    df: DataFrame, path: str, quoted: bool, gzipped: bool = False
) -> None:
    writer = (
        df.write.partitionBy("dataset")
        .mode("overwrite")
        .options(**(GZIP_WRITE_OPTIONS if gzipped else {}))
    )
    writer.options(
        partitionOverwriteMode="dynamic", quoteAll=quoted, **NO_CHECKSUM_OPTIONS
    ).csv(path)


class Workspace:
    """Reads and writes data under ``root``, which defaults to a new scratch folder.

    A new workspace stores datasets as CSV, or as bucketed Parquet if ``format`` is "parquet". ``buckets``
    should be roughly the number of cores. Both settings are persisted, so jobs only need the root path.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str | None = None,
        format: str | None = None,
        buckets: int = DEFAULT_BUCKETS,
    ):
        self.spark = spark
        self.root = str(root).rstrip("/") if root else new_folder(spark)
        self.buckets = self._stored_buckets(format, buckets)

    def path(self, *parts: str) -> str:
        """Build a path inside the workspace."""
        return "/".join([self.root, *parts])

    def read(
        self, layout: CsvLayout, datasets: Sequence[str] | None = None
    ) -> DataFrame:
        """Read files written by a job, without validation. Use ``read_lines`` for external input."""
        if self.buckets:
            return (
                self._bucketed(layout).read(datasets).select("dataset", *layout.fields)
            )
        return self._scan("csv", layout, layout.schema, datasets).select(
            "dataset", *layout.fields
        )

    def read_numbered(
        self,
        layout: CsvLayout,
        number_column: str,
        datasets: Sequence[str] | None = None,
    ) -> DataFrame:
        """Read rows as in ``read``, adding a 1-based line number per dataset in write order."""
        if self.buckets:
            df = (
                self._bucketed(layout)
                .read(datasets)
                .drop(VERTEX_HASH)
                .withColumnRenamed("line", "run")
            )
        else:
            df = self.read(layout, datasets).withColumn("run", file_split_key())
        return self._numbered(df, number_column)

    def read_lines(
        self,
        layout: CsvLayout,
        datasets: Sequence[str] | None = None,
        number: str | None = None,
    ) -> DataFrame:
        """Read and validate the non-blank lines, quoted or unquoted, of some or all datasets.

        ``number`` optionally names a 1-based line number column. A line with the wrong field count, or with
        a value that is not a finite decimal number, has null fields and its raw text in ``bad_line``. Lines
        read from Parquet also include ``vertex_hash``.
        """
        lines = self._lines(layout, datasets)
        return self._numbered(lines, number) if number else lines.drop("run")

    def read_usable(
        self,
        layout: CsvLayout,
        datasets: Sequence[str] | None = None,
        number: str | None = None,
    ) -> DataFrame:
        """Return the valid rows of ``read_lines``, materialized and, if ``number`` names a column, numbered from 1.

        Invalid lines are written to the ``<folder>_lines`` quarantine.
        """
        lines = self._lines(layout, datasets).drop(VERTEX_HASH)
        quarantine_name = f"{layout.folder}_lines"
        if not number:
            valid_df, invalid_df = materialize_split(
                lines.drop("run"), "bad_line IS NULL"
            )
            self.quarantine(quarantine_name, invalid_df.select("dataset", "bad_line"))
            return valid_df.drop("bad_line")
        # The observation also prevents the filter from re-parsing a line for each of its fields.
        observation = Observation()
        metric = expr("count(bad_line) AS bad")
        valid_df = self._numbered(
            lines.observe(observation, metric)
            .filter("bad_line IS NULL")
            .drop("bad_line"),
            number,
        )
        invalid_df = (
            lines.observe("bad_lines", metric)
            .filter("bad_line IS NOT NULL")
            .select("dataset", "bad_line")
        )
        self.quarantine(
            quarantine_name,
            invalid_df if observation.get["bad"] else invalid_df.limit(0),
        )
        return valid_df

    def read_positions(self, datasets: Sequence[str] | None = None) -> DataFrame:
        """Return deduplicated valid points with a ``copies`` count, quarantining invalid lines in ``points_lines``.

        Parquet needs no materialization or shuffle for this, and the result stays bucketed by ``vertex_hash``.
        """
        if not self.buckets:
            return materialize(deduplicate_points(self.read_usable(POINTS, datasets)))
        lines = self._lines(POINTS, datasets)
        self.quarantine(
            "points_lines",
            lines.filter("bad_line IS NOT NULL").select("dataset", "bad_line"),
        )
        return deduplicate_points(
            lines.filter("bad_line IS NULL"), by=[*DATASET, VERTEX_HASH]
        )

    def write(
        self,
        layout: CsvLayout,
        df: DataFrame,
        inputs: DataFrame | None = None,
        quoted: bool = False,
        gzipped: bool = False,
    ) -> None:
        """Overwrite the datasets present in ``df``, preserving its partitioning.

        Datasets listed in ``inputs`` that have no rows in ``df`` are truncated. ``quoted`` and
        ``gzipped`` apply to CSV only.
        """
        path = self.path(layout.folder)
        may_be_stale = inputs is not None and folders.exists(self.spark, path)
        if self.buckets:
            self._bucketed(layout).write(df.select("dataset", *layout.fields))
        else:
            _overwrite_datasets(
                df.select("dataset", *layout.fields), path, quoted, gzipped
            )
        if may_be_stale:
            written_datasets = df.select("dataset").distinct()
            self.empty(
                layout, inputs.select("dataset").distinct().subtract(written_datasets)
            )

    def write_sorted(
        self,
        layout: CsvLayout,
        df: DataFrame,
        order: Keys,
        inputs: DataFrame | None = None,
        quoted: bool = False,
    ) -> DataFrame:
        """Sort and ``write`` the rows so that file names follow the sort order. Return the materialized rows."""
        df, row_count = materialize_with_aggregate(df, "count(*)")
        range_partitioned = df.repartitionByRange(
            estimate_task_count(self.spark, row_count), "dataset", *order
        )
        self.write(
            layout,
            range_partitioned.sortWithinPartitions("dataset", *order),
            inputs,
            quoted,
        )
        return df

    def empty(self, layout: CsvLayout, datasets: DataFrame) -> None:
        """Overwrite the given datasets with empty files. Do nothing if the layout's folder doesn't exist."""
        if not folders.exists(self.spark, path := self.path(layout.folder)):
            return
        if self.buckets:
            self._bucketed(layout).empty(datasets)
        else:
            _overwrite_datasets(
                datasets.selectExpr("dataset", "double(NULL) AS nothing"), path, False
            )

    def named(self, *datasets: str) -> DataFrame:
        """Build a job's ``inputs`` DataFrame from dataset names."""
        names = lit(list(datasets)).cast("array<string>")
        return self.spark.range(1, numPartitions=1).select(
            explode(names).alias("dataset")
        )

    def inputs(self, layout: CsvLayout, datasets: Sequence[str] | None) -> DataFrame:
        """Return a job's ``inputs``: the given datasets or, if None, all datasets stored for this layout."""
        if datasets is not None:
            return self.named(*sorted(set(datasets)))
        if self.buckets:
            return self._bucketed(layout).datasets()
        names = folders.list_partition_values(self.spark, self.path(layout.folder))
        return self.spark.createDataFrame(
            pa.table({"dataset": pa.array(names, pa.string())})
        )

    def save_table(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite a Parquet table and read it back."""
        return self._save("tables", name, df)

    def report(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite a report and read it back."""
        return self._save("reports", name, df)

    def quarantine(self, name: str, df: DataFrame) -> None:
        """Overwrite a quarantine with the rows rejected by a job's latest run, and log the row count."""
        observation = Observation()
        self._save(
            "quarantine", name, df.observe(observation, expr("count(*) AS rows"))
        )
        logger.info(
            "%d rows set aside in %s",
            observation.get["rows"],
            self.path("quarantine", name),
        )

    def quarantine_by(self, name: str, df: DataFrame, inputs: DataFrame) -> None:
        """Overwrite quarantined rows only for the keys in ``inputs``, clearing keys that have no new rows.

        Keys are hashed into a few buckets to avoid many small files, and only the buckets affected by
        ``inputs`` are rewritten. A quarantine that is already partitioned by key keeps that layout.
        """
        path = self.path("quarantine", name)
        keys = inputs.columns
        bucket = pmod(F.hash(*keys), lit(QUARANTINE_BUCKETS)).alias("bucket")
        is_bucketed = not folders.has_glob_match(self.spark, f"{path}/{keys[0]}=*")
        if folders.exists(self.spark, path):
            df = df.unionByName(inputs, allowMissingColumns=True)
            if is_bucketed:
                affected_buckets = [
                    row.bucket for row in inputs.select(bucket).distinct().collect()
                ]
                existing_df = self.spark.read.schema(
                    df.select("*", bucket).schema
                ).parquet(path)
                existing_df = existing_df.filter(
                    col("bucket").isin(affected_buckets)
                ).drop("bucket")
                df = df.unionByName(
                    materialize(existing_df.join(inputs, keys, "left_anti"))
                )
        df, partition_columns = (
            (df.select("*", bucket), ["bucket"]) if is_bucketed else (df, keys)
        )
        writer = (
            df.hint("rebalance", *partition_columns)
            .write.partitionBy(*partition_columns)
            .mode("overwrite")
        )
        writer.option("partitionOverwriteMode", "dynamic").parquet(path)

    def quarantined(self, name: str, schema: str) -> DataFrame:
        """Read the rows written by ``quarantine_by``, excluding the null placeholders for cleared keys."""
        with use_default_conf(
            self.spark, LISTING_PARALLELISM_KEY, estimate_task_count(self.spark)
        ):
            df = self.spark.read.schema(schema).parquet(self.path("quarantine", name))
        return df.dropna(subset=df.columns[0]).drop("bucket")

    def batch_table(self, name: str, schema: str, folder: str = "tables") -> BatchTable:
        """Return a persistent table that supports appends."""
        return BatchTable(self.spark, self.path(folder, name), schema)

    def keyed_table(
        self, name: str, schema: str, keys: Keys, bucket: str | None = None
    ) -> KeyedTable:
        """Return a persistent table that supports upserts."""
        return KeyedTable(
            BatchTable(self.spark, self.path("tables", name), schema, bucket), keys
        )

    def change_table(
        self, name: str, schema: str, keys: Keys, bucket: str | None = None
    ) -> ChangeTable:
        """Return a persistent table that supports inserts and deletes."""
        paths = (
            self.path("tables", name, subfolder) for subfolder in ("log", "snapshots")
        )
        log, snapshots = (
            BatchTable(self.spark, path, f"{schema}, added boolean", bucket)
            for path in paths
        )
        return ChangeTable(log, snapshots, keys)

    def _stored_buckets(self, format: str | None, buckets: int) -> int:
        """Return the bucket count, which is fixed when a Parquet workspace is first opened, or 0 for CSV."""
        names = folders.list_folder(self.spark, self.root)
        bucket_counts = [
            int(name.removeprefix(PARQUET_MARKER))
            for name in names
            if name.startswith(PARQUET_MARKER)
        ]
        has_datasets = any(
            layout.folder in names for layout in (POINTS, CENTERS, EDGES, FORESTS)
        )
        if format == "parquet" and not (bucket_counts or has_datasets):
            require_positive("buckets", buckets)
            folders.touch(self.spark, self.path(f"{PARQUET_MARKER}{buckets}"))
            return buckets
        if format not in (None, DATASET_FORMATS[bool(bucket_counts)]):
            raise ValueError(
                f"{self.root} holds {DATASET_FORMATS[bool(bucket_counts)]}, not {format}"
            )
        return max(bucket_counts, default=0)

    def _bucketed(self, layout: CsvLayout) -> BucketedDatasets:
        return BucketedDatasets(
            self.spark, self.path(layout.folder), layout.schema, self.buckets
        )

    def _lines(self, layout: CsvLayout, datasets: Sequence[str] | None) -> DataFrame:
        """Return the rows of ``read_lines`` with the ``run`` column that ``_numbered`` uses for ordering."""
        if self.buckets:
            stored_df = (
                self._bucketed(layout).read(datasets).withColumnRenamed("line", "run")
            )
            parsed_df = stored_df.withColumn("value", concat_ws(",", *layout.fields))
            keys = [VERTEX_HASH]
        else:
            text_df = self._scan("text", layout, "value string", datasets).filter(
                ~col("value").rlike(BLANK)
            )
            raw_fields = when(col("value").rlike(layout.pattern), split("value", ","))
            fields = (
                btrim(get("pieces", i), lit(' \r"')).try_cast("double").alias(name)
                for i, name in enumerate(layout.fields)
            )
            split_df = text_df.withColumns(
                {"pieces": raw_fields, "run": file_split_key()}
            )
            parsed_df = split_df.select("dataset", "value", "run", *fields)
            keys = []
        is_valid = is_finite(*layout.numbers)
        validated_fields = (
            when(is_valid, col(name)).alias(name) for name in layout.fields
        )
        bad_line = when(~is_valid, col("value")).alias("bad_line")
        return parsed_df.select("dataset", *validated_fields, bad_line, *keys, "run")

    def _numbered(self, lines: DataFrame, number_column: str) -> DataFrame:
        if self.buckets:
            return number_rows(lines, DATASET, ["run"], number_column).drop("run")
        return number_rows_by_run(lines, DATASET, col("run"), number_column).drop("run")

    def _scan(
        self,
        file_format: str,
        layout: CsvLayout,
        schema: str,
        datasets: Sequence[str] | None,
    ) -> DataFrame:
        root = self.path(layout.folder)
        paths = [
            folders.partition(self.spark, root, "dataset", name)
            for name in sorted(set(datasets or ()))
        ]
        existing_paths = [path for path in paths if folders.exists(self.spark, path)]
        if len(existing_paths) < len(paths):
            logger.warning(
                "no such dataset: %s",
                ", ".join(sorted(set(paths) - set(existing_paths))),
            )
        if not (
            existing_paths or folders.has_glob_match(self.spark, f"{root}/dataset=*")
        ):
            # With no partition folders, ``dataset`` becomes a second data column, which CSV allows but text doesn't.
            file_format = "csv"
        reader = (
            self.spark.read.format(file_format)
            .schema(f"{schema}, dataset string")
            .option("basePath", root)
        )
        # Spark would launch one listing task per dataset folder, which takes longer than reading small datasets.
        with use_default_conf(
            self.spark, LISTING_PARALLELISM_KEY, estimate_task_count(self.spark)
        ):
            df = reader.load(existing_paths or root).fillna({"dataset": ""})
        return (
            df if datasets is None else df.filter(col("dataset").isin(list(datasets)))
        )

    def _save(self, folder: str, name: str, df: DataFrame) -> DataFrame:
        df.write.mode("overwrite").parquet(self.path(folder, name))
        return self.spark.read.schema(df.schema).parquet(self.path(folder, name))
