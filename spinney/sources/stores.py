"""Read and parse the raw store list, a CSV with a header, dotted column names and free-text fields."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, from_csv
from pyspark.sql.types import LongType, StringType, StructField, StructType

from spinney.functions.parsing import parse_json_pair
from spinney.operators.ordering import file_split_key, number_rows_by_run
from spinney.operators.points import to_points
from spinney.sources.records import read_records

logger = logging.getLogger(__name__)

# Quotes are escaped by doubling, backslashes are literal, and spaces and line feeds are preserved.
TEXT_CSV_OPTIONS = {
    "escape": '"',
    "multiLine": True,
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def read_store_list(spark: SparkSession, path: str) -> DataFrame:
    """Read one row per record, lowercasing the header names and replacing dots with ``_``.

    The schema is not inferred: ``row_id`` is a bigint and all other columns are strings. If ``row_id`` is
    missing, rows are numbered in file order. Large files are read in parallel, even with multiline records.
    Only input with stray quotes or mismatched headers falls back to Spark's reader, with one task per file.
    """
    header = spark.read.options(header=True, **TEXT_CSV_OPTIONS).csv(path).columns
    schema = StructType(
        [StructField(n, LongType() if n == "row_id" else StringType()) for n in header]
    )
    columns = [name.lower().replace(".", "_") for name in header]
    options = TEXT_CSV_OPTIONS | {"mode": "FAILFAST"}
    if (records := read_records(spark, path)) is not None:
        parsed = records.select(
            from_csv("text", schema.toDDL(), options).alias("fields"), "record_no"
        )
        stores = parsed.select("fields.*", "record_no").toDF(*columns, "_record_no")
        return (
            stores.drop("_record_no")
            if "row_id" in header
            else stores.toDF(*columns, "row_id")
        )

    logger.warning(
        "%s is not regular CSV, so each of its files is read by one task", path
    )
    reader = spark.read.schema(schema).options(
        header=True, enforceSchema=False, **options
    )
    stores = reader.csv(path).toDF(*columns)
    return (
        stores
        if "row_id" in header
        else number_rows_by_run(stores, [], file_split_key(), "row_id")
    )


def filter_region(stores: DataFrame, region: str) -> DataFrame:
    """Return the stores whose region code exactly matches ``region``."""
    return stores.filter(col("properties_subdivision") == region)


def parse_coordinates(stores: DataFrame) -> DataFrame:
    """Add ``status`` (ok, missing or malformed) and, for ok rows, ``lat`` and ``lon``.

    ``geometry_coordinates`` is a JSON array with the longitude first.
    """
    lon, lat = parse_json_pair("geometry_coordinates")
    return stores.withColumns({"first": lon, "second": lat}).selectExpr(
        "* EXCEPT (first, second)",
        """CASE WHEN coalesce(geometry_coordinates, '') = '' THEN 'missing'
                WHEN first IS NULL OR second IS NULL THEN 'malformed'
                ELSE 'ok' END AS status""",
        "if(first IS NULL, NULL, second) AS lat",
        "if(second IS NULL, NULL, first) AS lon",
    )


def stores_to_points(parsed_stores: DataFrame, dataset: str) -> DataFrame:
    """Convert stores with valid coordinates to a point dataset with (x, y) = (lat, lon)."""
    points = to_points(parsed_stores.filter("lat IS NOT NULL"), "lat", "lon", dataset)
    return points.drop("status", "lat", "lon")
