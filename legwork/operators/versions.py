"""Deduplicate, merge and compare versions of the same flight leg.

All operators take cleaned legs and start with an aggregate rather than a window or a join: partial
aggregation leaves one row per key in each task before the shuffle, and null key columns group like
any other value. A merge pre-aggregates only hot keys, since its one shuffle also partitions by date.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    isnotnull,
    isnull,
    lag,
    lead,
    lit,
    struct,
    when,
    xxhash64,
)

from legwork.contract import COLUMNS, LEG_KEY
from legwork.dates import collect_ingest_dates
from legwork.functions import ColumnOrName
from legwork.functions.text import join_matching_names
from legwork.sources.writing import estimate_sort_tasks

DETAIL_COLUMNS = tuple(name for name in COLUMNS if name not in (*LEG_KEY, "ingest_ts"))

MAX_COPIES_IN_TASK = 100_000


def group_by_leg(legs: DataFrame, *extra_keys: str) -> GroupedData:
    """Group by the leg key for struct aggregates, which Spark runs as sort-based aggregations.

    The leading ``key_hash`` lets the sort resolve most comparisons without reading the rows.
    """
    return legs.groupBy(xxhash64(*LEG_KEY).alias("key_hash"), *LEG_KEY, *extra_keys)


def _build_version_struct(*extra_columns: ColumnOrName) -> Column:
    """Build a struct that orders a key's versions by ingest time, breaking ties by content."""
    return struct("ingest_ts", *DETAIL_COLUMNS, *extra_columns)


def _unpack_version_columns(struct_name: str) -> list[str]:
    return [name if name in LEG_KEY else f"{struct_name}.{name}" for name in COLUMNS]


def _union_old_and_new(
    old: DataFrame, new: DataFrame, version: Column, *extra_keys: str
) -> DataFrame:
    keys = (*LEG_KEY, *extra_keys)
    return old.select(*keys, version.alias("old")).unionByName(
        new.select(*keys, version.alias("new")), allowMissingColumns=True
    )


def _get_latest_old_and_new(grouped_legs: GroupedData) -> DataFrame:
    """Return each leg's latest ``old`` and ``new`` version, or null where a side lacks the leg."""
    return grouped_legs.agg(F.max("old").alias("old"), F.max("new").alias("new"))


def _group_in_date_order(legs: DataFrame) -> GroupedData:
    """Group by the leg key, range-partitioned so a task gets a few flight dates or part of one."""
    range_columns = "flight_date", "key_hash"
    return (
        legs.withColumn("key_hash", xxhash64(*LEG_KEY))
        .repartitionByRange(estimate_sort_tasks(legs), *range_columns)
        .groupBy(
            *range_columns, *(name for name in LEG_KEY if name not in range_columns)
        )
    )


def _deduplicate_hot_keys(legs: DataFrame) -> DataFrame:
    """Keep only the latest version of each key that has too many rows for one task."""
    key_hash = xxhash64(*LEG_KEY)
    legs = legs.select(*COLUMNS)
    counts = legs.groupBy(key_hash).count().filter(col("count") > MAX_COPIES_IN_TASK)
    if not (hot_key_hashes := [row[0] for row in counts.collect()]):
        return legs
    latest = get_latest_versions(legs.filter(key_hash.isin(hot_key_hashes))).drop(
        "versions"
    )
    return legs.filter(~key_hash.isin(hot_key_hashes)).unionByName(latest)


def get_latest_versions(legs: DataFrame) -> DataFrame:
    """Return the most recently ingested version of each leg, with a ``versions`` count."""
    return (
        group_by_leg(legs)
        .agg(
            F.max(_build_version_struct()).alias("latest"), count("*").alias("versions")
        )
        .select(*_unpack_version_columns("latest"), "versions")
    )


def merge_versions(stored: DataFrame, incoming: DataFrame, batch: str) -> DataFrame:
    """Upsert ``incoming`` into ``stored`` and return one row per leg.

    An incoming version replaces the entire stored row, and only if it was ingested strictly later.
    Like the stored rows, each output row records the ``batch`` that last wrote it and its ``action``
    (``inserted`` or ``updated``). The output is ordered by flight date, so writing it partitioned
    by date needs no further shuffle.
    """
    audit_columns = {"batch": lit(batch), "action": lit("inserted")}
    incoming = _deduplicate_hot_keys(incoming).withColumns(audit_columns)
    versions = _union_old_and_new(
        stored, incoming, _build_version_struct("batch", "action")
    )
    version_pairs = _get_latest_old_and_new(_group_in_date_order(versions))
    # Inside a struct, null sorts before every timestamp instead of making the comparison null.
    is_update = isnotnull("old") & (struct("new.ingest_ts") > struct("old.ingest_ts"))
    winner = when(is_update, col("new")).otherwise(coalesce("old", "new"))
    return version_pairs.withColumn("winner", winner).select(
        *_unpack_version_columns("winner"),
        "winner.batch",
        when(is_update, "updated").otherwise(col("winner.action")).alias("action"),
    )


def diff_deliveries(first: DataFrame, resent: DataFrame) -> DataFrame:
    """Return the legs added, removed or changed by a redelivery, for the ingest dates it covers."""
    replaced = first.filter(col("ingest_date").isin(collect_ingest_dates(resent)))
    versions = _union_old_and_new(
        replaced, resent, _build_version_struct(), "ingest_date"
    )
    version_pairs = _get_latest_old_and_new(group_by_leg(versions, "ingest_date"))
    diff_sql = {
        name: f"old.{name} IS DISTINCT FROM new.{name}" for name in DETAIL_COLUMNS
    }
    change = (
        when(isnull("old"), "added").when(isnull("new"), "removed").otherwise("changed")
    )
    changed_columns = join_matching_names(
        {name: expr(sql) for name, sql in diff_sql.items()}
    )
    return version_pairs.filter(
        " OR ".join(["old IS NULL", "new IS NULL", *diff_sql.values()])
    ).select(
        "ingest_date",
        *LEG_KEY,
        change.alias("change"),
        when(change == "changed", changed_columns).alias("changed_columns"),
    )


def build_version_history(legs: DataFrame, tracked_columns: Sequence[str]) -> DataFrame:
    """Build an SCD Type 2 history of each leg's ``tracked_columns`` for point-in-time queries.

    A row is valid from ingest time ``valid_from`` until ``valid_to``; a null bound is open-ended.
    Loads that change no tracked column add no row. If several versions share an ingest time, the
    one with the greatest tracked values is used.
    """
    leg_window = Window.partitionBy("key_hash", *LEG_KEY).orderBy("ingest_ts")
    return (
        group_by_leg(legs, "ingest_ts")
        .agg(F.max(struct(*tracked_columns)).alias("state"))
        .withColumn("before", lag("state").over(leg_window))
        .filter("state IS DISTINCT FROM before")
        .select(
            *LEG_KEY,
            "state.*",
            col("ingest_ts").alias("valid_from"),
            lead("ingest_ts").over(leg_window).alias("valid_to"),
        )
    )
