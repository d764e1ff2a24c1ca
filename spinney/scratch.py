"""Intermediate tables, stored in the shared checkpoint folder so that they survive executor loss.

Tables are deleted when explicitly dropped, when their ``scratch_scope`` ends, or at process exit.
"""

import atexit
import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import AbstractContextManager, contextmanager, nullcontext, suppress
from contextvars import ContextVar
from functools import wraps
from typing import Any
from weakref import WeakKeyDictionary

from py4j.protocol import Py4JError
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import expr

from spinney.sources.folders import OwnedFolder

SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
MAX_CONCURRENT_WRITERS_CONF = "spark.sql.maxConcurrentOutputFileWriters"

_scope: ContextVar[str | None] = ContextVar("scratch_scope", default=None)
_process_folders: dict[str, OwnedFolder] = {}
_table_folders: WeakKeyDictionary[DataFrame, OwnedFolder] = WeakKeyDictionary()


def new_folder(spark: SparkSession) -> str:
    """An unused path under ``spark.checkpoint.dir``, which only local sessions may leave unset."""
    return _make_unique_path(_scope.get() or _get_process_folder(spark))


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete tables created in this scope on exit. Results must be written or collected before then."""
    folder = OwnedFolder(spark, new_folder(spark))
    token = _scope.set(folder.path)
    try:
        yield
    finally:
        _scope.reset(token)
        folder.remove()


@contextmanager
def setting(spark: SparkSession, name: str, value: str | int) -> Iterator[None]:
    """Temporarily override a session config, restoring its previous value on exit."""
    previous_value = spark.conf.get(name, None)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        if previous_value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, previous_value)


def use_default_conf(
    spark: SparkSession, name: str, value: str | int
) -> AbstractContextManager[None]:
    """Temporarily set a session config unless the user has already set it."""
    return (
        setting(spark, name, value)
        if spark.conf.get(name, None) is None
        else nullcontext()
    )


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache the DataFrame until exit, preserving partitioning. Lost partitions are recomputed from lineage."""
    try:
        rows.persist().count()
        yield rows
    finally:
        rows.unpersist()


def materialize(rows: DataFrame) -> DataFrame:
    """Write the DataFrame to a scratch table, truncating its lineage and freeing its shuffle files.

    Unlike ``checkpoint()``, a Parquet table supports column pruning and has accurate size statistics,
    so Spark still picks suitable join strategies after any number of iterations.
    """
    return _store(rows, new_folder(rows.sparkSession))


def materialize_with_aggregate(rows: DataFrame, total: str) -> tuple[DataFrame, Any]:
    """Materialize the DataFrame and compute the SQL aggregate ``total`` (0 if null) in the same job."""
    observation = Observation()
    stored = materialize(rows.observe(observation, expr(f"{total} AS total")))
    return stored, observation.get["total"] or 0


def materialize_split(rows: DataFrame, condition: str) -> tuple[DataFrame, DataFrame]:
    """Materialize two tables in one job: the rows matching a SQL condition, and all other rows."""
    spark = rows.sparkSession
    path = new_folder(rows.sparkSession)
    folders = {side: OwnedFolder(spark, f"{path}/_side={side}") for side in (1, 0)}
    flagged = rows.withColumn("_side", expr(f"if({condition}, 1, 0)"))
    # Avoid a sort: a task only sorts by partition on reaching the writer limit, which two partitions never do.
    with setting(spark, MAX_CONCURRENT_WRITERS_CONF, 3), use_default_conf(
        spark, SHUFFLE_CLEANUP_CONF, "true"
    ):
        flagged.write.partitionBy("_side").parquet(path)
    stored = spark.read.schema(flagged.schema).parquet(path)
    tables = tuple(stored.filter(f"_side = {side}").drop("_side") for side in folders)
    _table_folders.update(zip(tables, folders.values()))
    return tables


def materialized(step: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Decorate a DataFrame transformation to materialize its result and delete its intermediate tables."""

    @wraps(step)
    def wrapper(rows: DataFrame, *args: Any, **kwargs: Any) -> DataFrame:
        path = new_folder(rows.sparkSession)
        with scratch_scope(rows.sparkSession):
            return _store(step(rows, *args, **kwargs), path)

    return wrapper


def drop_materialized(*tables: DataFrame) -> None:
    """Delete materialized tables that will not be read again. Other DataFrames are ignored."""
    for table in tables:
        if folder := _table_folders.pop(table, None):
            folder.remove()


def _store(rows: DataFrame, path: str) -> DataFrame:
    spark = rows.sparkSession
    folder = OwnedFolder(spark, path)
    with use_default_conf(spark, SHUFFLE_CLEANUP_CONF, "true"):
        rows.write.parquet(path)
    table = spark.read.schema(rows.schema).parquet(path)
    _table_folders[table] = folder
    return table


def _make_unique_path(parent: str) -> str:
    return f"{parent}/spinney-{uuid.uuid4().hex}"


def _get_shared_folder(spark: SparkSession) -> str:
    context = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if context.master.partition("[")[0] != "local":
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    return f"file://{tempfile.gettempdir()}"


def _get_process_folder(spark: SparkSession) -> str:
    shared_folder = _get_shared_folder(spark)
    if shared_folder not in _process_folders:
        _process_folders[shared_folder] = OwnedFolder(
            spark, _make_unique_path(shared_folder)
        )
    return _process_folders[shared_folder].path


@atexit.register
def _remove_process_folders() -> None:
    for folder in _process_folders.values():
        with suppress(Py4JError, ConnectionError):
            folder.remove()
