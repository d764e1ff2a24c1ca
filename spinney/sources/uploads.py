"""Read uploaded CSV files as raw lines: ``line_id``, ``dataset``, ``file_name`` and ``line_text``.

Lines are parsed here rather than by Spark's CSV reader, so that malformed lines are kept verbatim with
a rejection reason, and an unclosed quote can't affect adjacent lines.
"""

import re
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, get, size, substring_index

from spinney.functions.geometry import EDGE_COLUMNS, POINT_COLUMNS
from spinney.functions.names import dataset_of
from spinney.functions.parsing import (
    BLANK,
    unquote_field,
    parse_decimal,
    parse_unsigned_int,
)
from spinney.limits import get_max_broadcast_rows, estimate_task_count
from spinney.operators.lookup import lookup_join
from spinney.operators.ordering import file_split_key, number_rows_by_run
from spinney.scratch import use_default_conf, materialize
from spinney.sources import folders
from spinney.sources.workspace import LISTING_PARALLELISM_KEY

FILE_KEYS = ("dataset", "file_name")
LINE_COLUMNS = ("line_id", "dataset", "file_name", "line_text")
# Minimum and maximum number of fields per line for each file type.
FIELD_COUNTS = {
    "v.csv": (2, 3),
    "centers.csv": (2, 2),
    "e.csv": (5, 5),
    "mst.csv": (5, 5),
}
POINT_FILES = ("v.csv", "centers.csv")
EDGE_FILES = ("e.csv", "mst.csv")
RUN_LOG_FILE = "stats.csv"
HIDDEN_FOLDER_PATTERN = re.compile(r"\A[_.]|\._COPYING_\Z")
IS_REJECTED_SQL = "status NOT IN ('ok', 'blank')"


def read_upload_folders(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    """Return the CSV files under ``root``, including empty ones, and their lines numbered from 1.

    The dataset name comes from the file's folder (see ``folder_of``). Only line feeds end lines. Line numbers
    and dataset and file names come from a lookup with one row per file split, so no task buffers or sorts lines.
    """
    # Spark skips hidden folders unless they are passed explicitly, and would treat some names as glob patterns.
    hidden_paths = [
        f"{root}/{name}"
        for name in folders.list_folder(spark, root)
        if HIDDEN_FOLDER_PATTERN.search(name)
    ]
    reader = spark.read.option("__globPaths__", False)
    with use_default_conf(spark, LISTING_PARALLELISM_KEY, estimate_task_count(spark)):
        text_df = reader.text(
            [root, *hidden_paths],
            lineSep="\n",
            recursiveFileLookup=True,
            pathGlobFilter="*.csv",
        )
    path = expr("url_decode(replace(file_path, '+', '%2B'))")
    name_columns = [
        dataset_of(path).alias("dataset"),
        substring_index(path, "/", -1).alias("file_name"),
    ]
    paths = pa.table(
        {"file_path": pa.array(folders.list_input_files(text_df), pa.string())}
    )
    lines = text_df.select("value", "_metadata.file_path", "_metadata.file_size")
    file_columns = ["file_path", "file_size"]
    bytes_read = expr("sum(octet_length(value) + 1) AS read")

    def join_splits(
        df: DataFrame, splits: DataFrame, join_keys: Sequence[str]
    ) -> DataFrame:
        # Spark strips a file's leading byte order mark, so it can only be detected from the unread byte count.
        unread_bytes = col("file_size") - F.sum("read").over(
            Window.partitionBy(*file_columns)
        )
        splits = splits.select("*", unread_bytes.alias("unread"), *name_columns)
        if len(paths) <= get_max_broadcast_rows(spark):
            return lookup_join(df, splits, join_keys)
        # Split size is bounded, so there are no hot keys. Each task hashes its splits and streams their lines.
        return df.join(materialize(splits).hint("shuffle_hash"), join_keys)

    numbered = number_rows_by_run(
        lines, file_columns, file_split_key(), "line_id", bytes_read, join=join_splits
    )
    restore_bom = (
        r"if(line_id = 1 AND unread > 0, concat('\uFEFF', value), value) AS line_text"
    )
    return spark.createDataFrame(paths).select(*name_columns), numbered.selectExpr(
        "line_id", *FILE_KEYS, restore_bom
    )


def write_bundles(lines: DataFrame, path: str) -> None:
    """Append lines to a folder of bundles: text files that each combine the lines of many small uploads.

    Each bundled line has four tab-separated fields: the id, the percent-encoded dataset and file name,
    and the text.
    """
    bundle_line_sql = r"concat_ws('\t', line_id, url_encode(dataset), url_encode(file_name), line_text)"
    lines.selectExpr(bundle_line_sql).write.mode("append").text(path)


def read_bundles(spark: SparkSession, path: str) -> DataFrame:
    """Read the lines from a folder of bundles."""
    return parse_bundle_lines(spark.read.text(path, lineSep="\n"))


def parse_bundle_lines(text_df: DataFrame) -> DataFrame:
    """Parse bundled text, from a batch or streaming source, into the four line columns."""
    return text_df.selectExpr(r"split(value, '\t', 4) AS parts").selectExpr(
        "bigint(parts[0]) AS line_id",
        "url_decode(parts[1]) AS dataset",
        "url_decode(parts[2]) AS file_name",
        "parts[3] AS line_text",
    )


def parse_point_lines(lines: DataFrame) -> DataFrame:
    """Parse the lines of point and centre files, adding ``status``, ``x``, ``y`` and ``radius``."""
    return _parse_numbers(lines, POINT_FILES, (*POINT_COLUMNS, "radius"))


def parse_edge_lines(lines: DataFrame) -> DataFrame:
    """Parse the lines of graph and forest files, adding ``status`` and the five numeric edge columns."""
    return _parse_numbers(lines, EDGE_FILES, EDGE_COLUMNS)


def parse_dataset_lines(lines: DataFrame) -> DataFrame:
    """Parse point and edge lines in one scan. Edge columns are null for points, and vice versa."""
    is_point = f"file_name IN {POINT_FILES}"
    point_fields = zip((*POINT_COLUMNS, "radius"), EDGE_COLUMNS)
    return _parse_numbers(lines, list(FIELD_COUNTS), EDGE_COLUMNS).selectExpr(
        *LINE_COLUMNS,
        "status",
        *(
            f"if({is_point}, {source_column}, NULL) AS {name}"
            for name, source_column in point_fields
        ),
        *(f"if({is_point}, NULL, {name}) AS {name}" for name in EDGE_COLUMNS),
    )


def parse_run_lines(lines: DataFrame) -> DataFrame:
    """Parse run log lines, adding ``status`` (blank, header, ok or bad) and, for ok rows, the record fields."""
    fields = _split_fields(lines, [RUN_LOG_FILE], 4).drop("dataset")
    column_types = {"n": "bigint", "runtime": "bigint", "k": "int"}
    numeric_columns = {
        name: parse_unsigned_int(col(f"field_{i}"), data_type)
        for i, (name, data_type) in enumerate(column_types.items(), 1)
    }
    status_sql = """CASE WHEN blank THEN 'blank'
        WHEN fields != 4 THEN 'bad'
        WHEN concat_ws(',', field_0, field_1, field_2, field_3) = 'dataset,n,runtime,k' THEN 'header'
        WHEN field_0 = '' OR n IS NULL OR runtime IS NULL OR k IS NULL THEN 'bad'
        ELSE 'ok' END"""
    parsed = fields.withColumns({"dataset": col("field_0"), **numeric_columns})
    return _with_status(
        parsed, status_sql, ("line_id", "line_text"), ("dataset", *column_types)
    )


def select_rejected_lines(parsed: DataFrame) -> DataFrame:
    """Return the parsed point or edge lines that are neither valid nor blank, with their ``reason``."""
    return parsed.filter(IS_REJECTED_SQL).selectExpr(*LINE_COLUMNS, "status AS reason")


def _split_fields(lines: DataFrame, files: Sequence[str], max_fields: int) -> DataFrame:
    split_lines = lines.filter(col("file_name").isin(list(files))).selectExpr(
        *LINE_COLUMNS, f"split(line_text, ',', {max_fields + 1}) AS pieces"
    )
    fields = (
        unquote_field(get("pieces", i)).alias(f"field_{i}") for i in range(max_fields)
    )
    is_blank = col("line_text").rlike(BLANK).alias("blank")
    return split_lines.select(
        *LINE_COLUMNS, is_blank, size("pieces").alias("fields"), *fields
    )


def _parse_numbers(
    lines: DataFrame, files: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    exprs = {name: parse_decimal(col(f"field_{i}")) for i, name in enumerate(columns)}
    has_valid_field_count = " OR ".join(
        "(file_name = '{}' AND fields BETWEEN {} AND {})".format(
            file, *FIELD_COUNTS[file]
        )
        for file in files
    )
    has_invalid_number = " OR ".join(
        f"(fields > {i} AND {name} IS NULL)" for i, name in enumerate(columns)
    )
    status_sql = f"""CASE WHEN blank THEN 'blank'
        WHEN NOT ({has_valid_field_count}) THEN 'field_count'
        WHEN {has_invalid_number} THEN 'bad_number'
        ELSE 'ok' END"""
    return _with_status(
        _split_fields(lines, files, len(columns)).withColumns(exprs),
        status_sql,
        LINE_COLUMNS,
        columns,
    )


def _with_status(
    df: DataFrame,
    status_sql: str,
    base_columns: Sequence[str],
    value_columns: Sequence[str],
) -> DataFrame:
    values_if_ok = (
        f"if(status = 'ok', {name}, NULL) AS {name}" for name in value_columns
    )
    return df.withColumn("status", expr(status_sql)).selectExpr(
        *base_columns, "status", *values_if_ok
    )
