"""An incrementally refreshed on-time performance summary of the curated table.

The legs of one flight date can span many run dates, and a max aggregate cannot be retracted. So
partial aggregates are also stored per run date, with a fingerprint of their source files. A refresh
recomputes only the run dates whose files have changed, then merges the partial aggregates only for
the flight dates that those run dates contain or previously contained.
"""

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_overlap,
    bit_xor,
    col,
    collect_set,
    count,
    count_if,
    lit,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from legwork.functions.delays import flew_as_planned, is_late
from legwork.session import create_literal_df
from legwork.sources.tables import CuratedTable, DailyTable, Day
from legwork.workspace import materialize

_GROUP_KEYS = ("flight_date", "airline_code", "route")
_SUMMARY_SCHEMA = """flight_date date, airline_code string, route string, legs bigint,
    cancelled_legs bigint, late_legs bigint, total_arr_delay bigint, worst_arr_delay int"""


class DailySummary:
    """Leg and delay metrics of ``curated`` by flight date, airline and route, saved at ``path``."""

    def __init__(self, curated: CuratedTable, path: str):
        def build_table(name: str, extra_columns: str, date_column: str) -> DailyTable:
            schema = StructType.fromDDL(f"{_SUMMARY_SCHEMA}, {extra_columns}")
            return DailyTable(curated.spark, f"{path}/{name}", schema, date_column)

        self._curated = curated
        self._totals = build_table("totals", "run_dates array<date>", "flight_date")
        self._shares = build_table("shares", "stamp bigint, run_date date", "run_date")

    def read(self) -> DataFrame:
        """Return the summary as of the last refresh."""
        return self._totals.read().drop("run_dates")

    def refresh(self) -> set[Day]:
        """Update the summary from the curated table and return the run dates that changed.

        Fingerprints are written last, so an interrupted refresh is redone on the next call.
        """
        files = self._curated.files().groupBy(self._curated.day())
        current = dict(files.agg(bit_xor(xxhash64("file", "size_bytes"))).collect())
        stored = dict(
            self._shares.read().select("run_date", "stamp").distinct().collect()
        )
        changed = {
            day for day in current | stored if current.get(day) != stored.get(day)
        }
        if changed:
            schema = "run_date date, stamp bigint"
            fingerprints = create_literal_df(
                self._curated.spark, current.items(), schema
            )
            partials = materialize(
                self._summarize(changed).join(fingerprints, "run_date")
            )
            self._add_up(partials, changed, unchanged=stored.keys() - changed)
            self._shares.replace_days(partials, changed)
        return changed

    def _summarize(self, run_dates: Collection[Day]) -> DataFrame:
        delay = when(flew_as_planned(), col("arr_delay_minutes"))
        return (
            self._curated.read(run_dates)
            .groupBy(self._curated.day().alias("run_date"), *_GROUP_KEYS)
            .agg(
                count("*").alias("legs"),
                count_if("cancelled").alias("cancelled_legs"),
                count_if(is_late()).alias("late_legs"),
                F.sum(delay).alias("total_arr_delay"),
                F.max(delay).alias("worst_arr_delay"),
            )
        )

    def _add_up(
        self, new_partials: DataFrame, changed: set[Day], unchanged: set[Day]
    ) -> None:
        stale = self._totals.read().filter(
            arrays_overlap("run_dates", lit(list(changed)))
        )
        affected_dates = self._totals.days_of(stale) | self._totals.days_of(
            new_partials
        )
        sum_columns = ("legs", "cancelled_legs", "late_legs", "total_arr_delay")
        totals = (
            self._shares.read(unchanged)
            .filter(self._totals.is_on(affected_dates))
            .unionByName(new_partials)
            .groupBy(*_GROUP_KEYS)
            .agg(
                *(F.sum(name).alias(name) for name in sum_columns),
                F.max("worst_arr_delay").alias("worst_arr_delay"),
                collect_set("run_date").alias("run_dates"),
            )
        )
        self._totals.replace_days(totals, affected_dates)
