"""The quality gate, which decides whether an ingest date meets the contract and can be loaded."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    count_distinct,
    count_if,
    expr,
    isnull,
    size,
    xxhash64,
)

from legwork.contract import LEG_KEY
from legwork.operators.versions import DETAIL_COLUMNS
from legwork.quality.rules import RULES, Rule

UNIQUE_KEY = "unique_key"


def summarize_rule_results(legs: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """Count ``checked`` and ``failed`` rows per ingest date and rule, with the date's gate result.

    In addition to ``rules``, keys must be unique within a date. Violations are counted in the same
    aggregation as the uniqueness check, so the input, which is often CSV, is scanned only once.
    """
    names = [rule.name for rule in rules]
    per_key = legs.groupBy("ingest_date", *LEG_KEY).agg(
        count("*").alias("copies"),
        *(count_if(rule.broken()).alias(rule.name) for rule in rules),
    )
    per_date = per_key.groupBy("ingest_date").agg(
        F.sum("copies").alias("checked"),
        F.sum(expr("if(copies > 1, copies, 0)")).alias(UNIQUE_KEY),
        *(F.sum(name).alias(name) for name in names),
    )
    passed = sum(map(col, _get_blocking_rule_names(rules))) == 0
    return (
        per_date.withColumn("gate_passed", passed)
        .unpivot(
            ["ingest_date", "checked", "gate_passed"],
            [*names, UNIQUE_KEY],
            "rule",
            "failed",
        )
        .select("ingest_date", "rule", "checked", "failed", "gate_passed")
    )


def get_rejected_dates(
    legs: DataFrame, rules: Sequence[Rule] = RULES
) -> dict[date, dict[str, int]]:
    """Return the dates that fail the gate, each mapped to its failure counts per blocking rule."""
    summary = summarize_rule_results(legs, rules)
    failures = summary.filter(
        (col("failed") > 0) & col("rule").isin(_get_blocking_rule_names(rules))
    )
    rejected: dict[date, dict[str, int]] = {}
    for row in failures.collect():
        rejected.setdefault(row.ingest_date, {})[row.rule] = row.failed
    return rejected


def _get_blocking_rule_names(rules: Sequence[Rule]) -> list[str]:
    return [*(rule.name for rule in rules if not rule.warning), UNIQUE_KEY]


def find_duplicate_keys(legs: DataFrame) -> DataFrame:
    """Find duplicate keys across all ingest dates. A ``version_count`` of 1 means exact duplicates.

    Non-key columns are hashed and duplicates are combined map-side before the shuffle. Hashes are
    compared only within a key, so 64 bits are sufficient.
    """
    # xxhash64 skips nulls, so include null indicators to capture which columns are null.
    row_hash = xxhash64(*DETAIL_COLUMNS, *map(isnull, DETAIL_COLUMNS))
    return (
        legs.groupBy(*LEG_KEY)
        .agg(
            count("*").alias("row_count"),
            count_distinct(row_hash).alias("version_count"),
            size(collect_set("ingest_date")).cast("bigint").alias("landing_count"),
        )
        .filter("row_count > 1")
    )
