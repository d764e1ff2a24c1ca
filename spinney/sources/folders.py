"""Hadoop FileSystem helpers that work with any path Spark can write to."""

from collections.abc import Callable
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def _fetch_paths(spark: SparkSession, paths) -> list[str]:
    """Fetch a JVM array of paths in one call. NUL is a safe delimiter because no path can contain it."""
    joined = spark._jvm.scala.Predef.genericWrapArray(paths).mkString("\0")
    return joined.split("\0") if joined else []


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at the path."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the paths that match a glob pattern."""
    fs, hadoop_path = _resolve_hadoop_path(spark, pattern)
    return [status.getPath().toString() for status in fs.globStatus(hadoop_path) or []]


def has_glob_match(spark: SparkSession, pattern: str) -> bool:
    """Return whether any path matches a glob pattern."""
    fs, hadoop_path = _resolve_hadoop_path(spark, pattern)
    return bool(fs.globStatus(hadoop_path))


def list_folder(spark: SparkSession, folder: str) -> list[str]:
    """Return a folder's entry names, including hidden ones, or an empty list if it doesn't exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    paths = spark._jvm.org.apache.hadoop.fs.FileUtil.stat2Paths(
        fs.listStatus(hadoop_path)
    )
    return [path.rpartition("/")[2] for path in _fetch_paths(spark, paths)]


def list_input_files(df: DataFrame) -> list[str]:
    """Return the same paths as ``inputFiles``, without the per-file JVM calls."""
    return _fetch_paths(df.sparkSession, df._jdf.inputFiles())


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified absolute path, including the file system scheme."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def partition(spark: SparkSession, root: str, column: str, value: str) -> str:
    """Return the folder that Spark writes to for a partition column value."""
    catalog_utils = (
        spark._jvm.org.apache.spark.sql.catalyst.catalog.ExternalCatalogUtils
    )
    return f"{root}/{catalog_utils.getPartitionPathString(column, value)}"


def list_partition_values(spark: SparkSession, root: str) -> list[str]:
    """Return the partition values that have a folder under ``root``."""
    name_parts = (name.partition("=") for name in list_folder(spark, root))
    values = [unquote(value) for _, separator, value in name_parts if separator]
    return ["" if value == "__HIVE_DEFAULT_PARTITION__" else value for value in values]


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty file, failing if it already exists."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    fs.create(hadoop_path, False).close()


def make_file_replacer(spark: SparkSession, root: str) -> Callable[[str, str], None]:
    """Return a function that moves a staged file under ``root`` to its final path, overwriting any existing file.

    The file system is resolved only once, because that takes more JVM calls than moving a file.
    """
    (fs, _), fs_package = (
        _resolve_hadoop_path(spark, root),
        spark._jvm.org.apache.hadoop.fs,
    )
    path_class = fs_package.Path

    def replace_file(source_path: str, target_path: str) -> None:
        source = path_class(source_path)
        target = path_class(target_path)
        fs.mkdirs(target.getParent())
        if not fs.rename(source, target):
            options = spark.sparkContext._gateway.new_array(
                fs_package.Options.Rename, 1
            )
            options[0] = fs_package.Options.Rename.OVERWRITE
            context = fs_package.FileContext.getFileContext(fs.getUri(), fs.getConf())
            context.rename(source, target, options)

    return replace_file


def truncate(spark: SparkSession, path: str) -> None:
    """Overwrite a file with an empty one, without creating a checksum file on local disk."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    (fs.getRaw() if "getRaw" in dir(fs) else fs).create(hadoop_path, True).close()


class OwnedFolder:
    """A folder that must not exist yet, so the caller that populates it can safely delete it."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path
        self._system, self._located = _resolve_hadoop_path(spark, path)
        if self._system.exists(self._located):
            raise FileExistsError(path)

    def remove(self) -> None:
        """Delete the folder recursively."""
        self._system.delete(self._located, True)
