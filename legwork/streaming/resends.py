"""Match resent legs to their original reports to detect corrections that change the delay bucket.

Either side may arrive first, with unbounded lateness, so a stream-stream join could never evict
its state. Reports are stored in Parquet instead, with duplicates collapsed into a count, and only
the rows of each new batch are joined against the stored reports for their flight dates.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, count, explode, expr, lit, unix_micros
from pyspark.sql.streaming import StreamingQuery

from legwork.contract import LEG_KEY, SCHEMA
from legwork.functions import all_not_null
from legwork.functions.clock import floor_to_multiple
from legwork.operators.curate import clean, with_delay_bucket
from legwork.operators.joins import broadcast_if_small, repeat_rows
from legwork.streaming.batches import BatchLog, start
from legwork.workspace import materialize

MAX_LAG_MICROS = 168 * 3600 * 1_000_000

_KEY_COLUMNS = ", ".join(
    f"{name} {SCHEMA[name].dataType.simpleString()}" for name in LEG_KEY
)
_REPORT_COLUMNS = f"""{_KEY_COLUMNS}, ingest_ts timestamp, delay_bucket string, resent boolean,
    copies bigint"""
_PAIR_COLUMNS = f"""{_KEY_COLUMNS}, first_ts timestamp, old_bucket string, resent_ts timestamp,
    new_bucket string, copies bigint"""


class ResendMatcher:
    """Matches resends to original reports, storing reports and corrections under ``path``."""

    def __init__(self, spark: SparkSession, path: str):
        self._reports = BatchLog(
            spark, f"{path}/reports", _REPORT_COLUMNS, "flight_date"
        )
        self._pairs = BatchLog(
            spark, f"{path}/corrections", _PAIR_COLUMNS, "flight_date"
        )

    def corrections(self) -> DataFrame:
        """Return each pair of original and resend, up to a week later, whose buckets differ."""
        return repeat_rows(self._pairs.read().drop("batch_id"), "copies")

    def start(
        self,
        first: DataFrame,
        resent: DataFrame,
        checkpoint: str,
        every: str | None = None,
    ) -> StreamingQuery:
        """Start a query that matches the streams of original and resent legs."""
        columns = (*LEG_KEY, "ingest_ts", "arr_delay_minutes")
        all_legs = first.select(*columns, lit(False).alias("resent")).union(
            resent.select(*columns, lit(True))
        )
        reports = with_delay_bucket(clean(all_legs)).filter(
            all_not_null(*LEG_KEY, "ingest_ts")
        )
        return start(
            reports.writeStream.foreachBatch(self.match_batch), checkpoint, every
        )

    def match_batch(self, reports: DataFrame, batch_id: int) -> None:
        """Store a batch of reports and log the newly matched pairs."""
        grouped = reports.groupBy(*LEG_KEY, "ingest_ts", "delay_bucket", "resent")
        incoming = materialize(grouped.agg(count("*").alias("copies")))
        self._reports.write(incoming, batch_id)
        counts_by_date = dict(incoming.groupBy("flight_date").count().collect())
        stored = self._reports.read(counts_by_date)
        batch_id_col = col("batch_id")
        incoming = broadcast_if_small(incoming, sum(counts_by_date.values()))
        pairs = _bucket_changes(
            incoming, stored.filter(batch_id_col <= batch_id)
        ).union(_bucket_changes(stored.filter(batch_id_col < batch_id), incoming))
        self._pairs.write(pairs, batch_id)


def _bucket_changes(firsts: DataFrame, resends: DataFrame) -> DataFrame:
    """Find bucket changes by joining resends to originals in the same or previous weekly slot."""
    slot = floor_to_multiple(unix_micros("ingest_ts"), MAX_LAG_MICROS)
    candidate_slots = explode(array(slot, slot - MAX_LAG_MICROS))
    old = firsts.filter("NOT resent").withColumn("slot", slot).alias("old")
    new = resends.filter("resent").withColumn("slot", candidate_slots).alias("new")
    lag = unix_micros("new.ingest_ts") - unix_micros("old.ingest_ts")
    return (
        old.join(new, [*LEG_KEY, "slot"])
        .filter(
            lag.between(1, MAX_LAG_MICROS)
            & expr("old.delay_bucket != new.delay_bucket")
        )
        .selectExpr(
            *LEG_KEY,
            "old.ingest_ts AS first_ts",
            "old.delay_bucket AS old_bucket",
            "new.ingest_ts AS resent_ts",
            "new.delay_bucket AS new_bucket",
            "old.copies * new.copies AS copies",
        )
    )
