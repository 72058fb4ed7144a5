"""Intermediate data, kept in the shared folder named by ``spark.checkpoint.dir``.

Nothing here lives on a single machine, so a lost executor costs only its running tasks.
"""

import itertools
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from legwork.session import session_settings
from legwork.sources import filesystem
from legwork.sources.writing import PARQUET_OPTIONS

Materializer = Callable[[DataFrame], DataFrame]

# Once a DataFrame is saved, its upstream shuffle files only waste executor disk space.
_SHUFFLE_CLEANUP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def shared_root(spark: SparkSession) -> str:
    """Return the folder shared by all executors: the checkpoint folder or a warehouse fallback."""
    return (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
        or f"{spark.conf.get('spark.sql.warehouse.dir')}/legwork-scratch"
    )


def new_shared_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path in the shared folder for output that must outlive the call."""
    return filesystem.qualify_path(
        spark, f"{shared_root(spark)}/{purpose}-{uuid.uuid4().hex}"
    )


@contextmanager
def scratch_folder(spark: SparkSession, purpose: str) -> Iterator[str]:
    """Yield a temporary folder that is deleted on success and kept for recovery on failure."""
    folder = new_shared_path(spark, purpose)
    yield folder
    fs, hadoop_path = filesystem.resolve_path(spark, folder)
    fs.delete(hadoop_path, True)


@contextmanager
def scratch_tables(spark: SparkSession, purpose: str) -> Iterator[Materializer]:
    """Yield a ``save_table`` wrapper that writes temporary tables scoped to the ``with`` block."""
    with scratch_folder(spark, purpose) as folder:
        table_ids = itertools.count()
        yield lambda rows: save_table(rows, f"{folder}/{next(table_ids)}")


def save_table(rows: DataFrame, folder: str, **options: str) -> DataFrame:
    """Write ``rows`` to a new ``folder`` as Parquet and read them back."""
    spark = rows.sparkSession
    with session_settings(spark, _SHUFFLE_CLEANUP_SETTINGS):
        rows.write.options(**options | PARQUET_OPTIONS).parquet(folder)
    return spark.read.schema(rows.schema).parquet(folder)


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly compute ``rows`` and truncate their lineage with a reliable checkpoint."""
    spark = rows.sparkSession
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(shared_root(spark))
    with session_settings(spark, _SHUFFLE_CLEANUP_SETTINGS):
        return rows.checkpoint()
