"""Crash-safe rewrites that replace table rows with rows derived from them.

An overwrite commits by deleting each old partition and moving the new one into place. A load that
fails between these steps can be rerun, but a merge would lose part of its own input. New rows are
therefore staged in a write-ahead journal next to the table data, and the next writer completes any
interrupted change.
"""

import logging
import uuid
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from legwork.session import session_settings
from legwork.sources import filesystem
from legwork.sources.writing import PARQUET_OPTIONS, sized_write_settings

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Journal:
    """A write-ahead journal that stages each change under ``path`` before publishing it.

    ``publish`` receives the staging directory and must be idempotent.
    """

    spark: SparkSession
    path: str
    publish: Callable[[str], None]

    def finish_interrupted(self) -> None:
        """Publish changes staged by an earlier writer. Call before reading the affected data."""
        for marker in filesystem.glob(self.spark, f"{self.path}/*/_SAVED"):
            staging_dir = marker.removesuffix("/_SAVED")
            if not filesystem.exists(self.spark, f"{staging_dir}/_FINISHED"):
                self.publish(staging_dir)
                filesystem.make_folder(self.spark, f"{staging_dir}/_FINISHED")
                log.warning(
                    "finished an interrupted change; %s is no longer needed",
                    staging_dir,
                )

    def commit(self, stage: Callable[[str], None]) -> None:
        """Run ``stage`` on a new directory and publish it, keeping it only if publishing fails."""
        staging_dir = f"{self.path}/{uuid.uuid4().hex}"
        try:
            stage(staging_dir)
        except Exception:
            self._discard(staging_dir)
            raise
        filesystem.make_folder(self.spark, f"{staging_dir}/_SAVED")
        self.publish(staging_dir)
        self._discard(staging_dir)

    def _discard(self, staging_dir: str) -> None:
        # Delete the marker first so that a partially deleted copy is never treated as complete.
        for path in (f"{staging_dir}/_SAVED", staging_dir):
            fs, hadoop_path = filesystem.resolve_path(self.spark, path)
            fs.delete(hadoop_path, True)

    def commit_tables(self, **tables: DataFrame) -> None:
        """Commit ``tables``, staging each as Parquet in a subdirectory named after it."""

        def stage_tables(staging_dir: str) -> None:
            for name, df in tables.items():
                with session_settings(df.sparkSession, sized_write_settings(df)):
                    df.write.options(**PARQUET_OPTIONS).parquet(f"{staging_dir}/{name}")

        self.commit(stage_tables)
