"""Persistent ledger of loaded run dates, with their attempt numbers and row counts."""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count, make_date

from legwork.contract import DATE_PARTS
from legwork.session import create_literal_df
from legwork.sources import filesystem

_SCHEMA = "run_date date, origin string, row_count bigint, attempt int"


@dataclass(frozen=True)
class RunLedger:
    """An append-only Parquet table partitioned by attempt, with one row per run date and origin."""

    spark: SparkSession
    path: str

    def begin_attempt(self) -> int:
        """Reserve the next attempt number, which is consumed even if no run date completes."""
        attempt_dirs = filesystem.glob(self.spark, f"{self.path}/attempt=*")
        attempt = 1 + max(
            (int(path.rpartition("=")[2]) for path in attempt_dirs), default=0
        )
        filesystem.make_folder(self.spark, f"{self.path}/attempt={attempt}")
        return attempt

    def record(self, curated_df: DataFrame, attempt: int) -> None:
        """Record the row counts of ``curated_df``. Call only after it was written successfully."""
        counts_df = curated_df.groupBy(
            make_date(*DATE_PARTS).alias("run_date"), "origin"
        ).agg(count("*").alias("row_count"))
        # Write all entries for a date to one file so that each date is recorded atomically.
        writer = counts_df.repartition("run_date").write.mode("append")
        writer.parquet(f"{self.path}/attempt={attempt}")

    def entries(self) -> DataFrame:
        """Return all ledger entries."""
        if not filesystem.exists(self.spark, self.path):
            return create_literal_df(self.spark, [], _SCHEMA)
        return self.spark.read.schema(_SCHEMA).parquet(self.path)

    def finished_dates(self) -> set[date]:
        """Return the run dates that were fully written by any attempt."""
        return {
            row.run_date
            for row in self.entries().select("run_date").distinct().collect()
        }

    def last_runs(self) -> DataFrame:
        """Return the entries from the latest attempt for each run date."""
        last_attempt = F.max("attempt").over(Window.partitionBy("run_date"))
        return (
            self.entries()
            .withColumn("last", last_attempt)
            .filter("attempt = last")
            .drop("last")
        )
