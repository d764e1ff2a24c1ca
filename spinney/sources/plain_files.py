"""Write lines to plain ``<dataset>/<file name>`` files, the layout that single-machine scripts expect."""

import uuid
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from itertools import count, islice

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql.functions import explode, lit, xxhash64

from spinney.functions.names import folder_of
from spinney.limits import estimate_task_count
from spinney.operators.grouping import Keys, repartition_by_group
from spinney.scratch import SHUFFLE_CLEANUP_CONF, use_default_conf
from spinney.sources import folders
from spinney.sources.workspace import LISTING_PARALLELISM_KEY, NO_CHECKSUM_OPTIONS

# Thread count and batch size for moving staged files to their final paths.
MOVING_THREADS, FILES_AT_ONCE = 16, 4096
# A sort holds all its rows at once, whereas ``estimate_task_count`` assumes this many sequential batches per task.
SORT_COST_FACTOR = 16


def write_plain_files(
    lines: DataFrame,
    order: Keys,
    root: str,
    datasets: DataFrame,
    file_names: Sequence[str],
    line_count: float = 0,
) -> None:
    """Write each ``line_text``, in order, to the file identified by its ``dataset`` and ``file_name``.

    Executors write the files in parallel, and each then atomically replaces its previous version. Existing
    files of ``datasets`` that receive no lines are truncated. Each file is sorted on disk and streamed by a
    single task, so it can be any size. ``line_count`` is the number of lines, if known.
    """
    files = datasets.withColumn("file_name", explode(lit(list(file_names))))
    spark = lines.sparkSession
    file_key = _file_key(files)
    staging = folders.OwnedFolder(spark, f"{root}/.writing-{uuid.uuid4().hex}")
    staging_path = f"{staging.path}/files"
    replace_file = folders.make_file_replacer(spark, staging_path)
    may_be_stale = bool(folders.list_folder(spark, root))

    def commit_file(row: Row) -> None:
        partition_folder = f"file={row.file}"
        target = f"{root}/{row.folder}/{row.file_name}"
        if partition_folder in part_files:
            replace_file(
                f"{staging_path}/{partition_folder}/{part_files[partition_folder]}",
                target,
            )
        elif may_be_stale and folders.exists(spark, target):
            folders.truncate(spark, target)

    by_file = repartition_by_group(
        lines.select(file_key, *order, "line_text"),
        ["file"],
        SORT_COST_FACTOR * line_count,
    )
    sorted_lines = by_file.sortWithinPartitions("file", *order)
    try:
        writer = sorted_lines.select("file", "line_text").write.partitionBy("file")
        with use_default_conf(spark, SHUFFLE_CLEANUP_CONF, "true"):
            writer.options(maxRecordsPerFile=0, **NO_CHECKSUM_OPTIONS).text(
                staging_path
            )
        part_files = _list_part_files(spark, staging_path)
        target_files = files.select(
            file_key, folder_of().alias("folder"), "file_name"
        ).toLocalIterator()
        with ThreadPoolExecutor(MOVING_THREADS) as pool:
            while batch := list(islice(target_files, FILES_AT_ONCE)):
                list(pool.map(commit_file, batch))
    finally:
        staging.remove()


def _file_key(files: DataFrame) -> Column:
    """Return a compact 8-byte file key for the sort, using the first hash seed with no collisions."""
    names = files.select("dataset", "file_name").distinct()
    candidate_keys = (
        xxhash64(lit(seed), *names.columns).alias("file") for seed in count()
    )
    return next(
        key
        for key in candidate_keys
        if names.groupBy(key).count().filter("count > 1").isEmpty()
    )


def _list_part_files(spark: SparkSession, staging_path: str) -> dict[str, str]:
    """Map each partition folder to the name of its single part file, listing on the executors."""
    with use_default_conf(spark, LISTING_PARALLELISM_KEY, estimate_task_count(spark)):
        staged_df = spark.read.option("__globPaths__", False).text(
            staging_path, recursiveFileLookup=True
        )
    return dict(path.split("/")[-2:] for path in folders.list_input_files(staged_df))
