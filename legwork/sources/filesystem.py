"""Directory-level operations on any Hadoop-compatible filesystem."""

from contextlib import AbstractContextManager

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession

from legwork.session import session_settings

# Fixed schema of Spark's ``binaryFile`` source. Files are only read if ``content`` is selected.
BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)


def resolve_path(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return ``path`` as an absolute path with a scheme and no trailing slash."""
    fs, hadoop_path = resolve_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    fs, hadoop_path = resolve_path(spark, path)
    return fs.exists(hadoop_path)


def make_folder(spark: SparkSession, path: str) -> None:
    """Create the directory ``path`` and its parents if they do not exist."""
    fs, hadoop_path = resolve_path(spark, path)
    fs.mkdirs(hadoop_path)


def glob(spark: SparkSession, pattern: str) -> list[str]:
    """Return the paths matching ``pattern``. Intended for date directories, not data files."""
    fs, hadoop_path = resolve_path(spark, pattern)
    return [status.getPath().toString() for status in fs.globStatus(hadoop_path) or ()]


def list_hidden_entries(spark: SparkSession, directory: str) -> list[str]:
    """Recursively list the files and directories Spark skips due to a ``_`` or ``.`` prefix."""
    hidden_paths = []
    parent_pattern = directory.rstrip("/")
    while True:
        fs, child_pattern = resolve_path(spark, f"{parent_pattern}/*")
        if not len(fs.globStatus(child_pattern) or ()):
            return hidden_paths
        hidden_paths += glob(spark, f"{parent_pattern}/[_.]*")
        parent_pattern += "/[!_.]*"


def get_listing_settings(spark: SparkSession) -> dict[str, int]:
    """Return settings that make a reader list all its date directories in a single Spark job.

    By default, Spark lists up to 32 directories sequentially and starts a separate job for each
    one that has many subdirectories, with one task per subdirectory.
    """
    conf_prefix = "spark.sql.sources.parallelPartitionDiscovery"
    return {
        f"{conf_prefix}.threshold": 3,
        f"{conf_prefix}.parallelism": spark.sparkContext.defaultParallelism,
    }


def single_listing_job(spark: SparkSession) -> AbstractContextManager[None]:
    """Apply ``get_listing_settings`` for the duration of a ``with`` block."""
    return session_settings(spark, get_listing_settings(spark))
