"""The contract's row-level validation rules, and reports of rows and values that violate them."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, expr, inline, struct, when

from legwork.contract import (
    CANCELLATION_REASONS,
    FIELDS,
    COLUMN_TYPES,
    LEG_KEY,
    FieldType,
)
from legwork.functions import all_not_null
from legwork.functions.text import anchored, join_matching_names, quoted_text


@dataclass(frozen=True)
class Rule:
    """A named check. ``faults`` maps each column to a SQL condition that is true on a violation.

    A condition that evaluates to null passes. A ``warning`` is reported but never blocks a load.
    """

    name: str
    faults: Mapping[str, str]
    warning: bool = False

    def broken(self) -> Column:
        """Return whether a row violates the rule; never null."""
        return violates_any([self])


def violates_any(rules: Sequence[Rule]) -> Column:
    """Return whether a row violates at least one of ``rules``; never null."""
    conditions = [
        f"({condition})" for rule in rules for condition in rule.faults.values()
    ]
    return expr(f"({' OR '.join(conditions) or 'false'}) IS TRUE")


def _null_if_empty_sql(column: str) -> str:
    """Return SQL that treats empty strings as null, since CSV cannot distinguish the two."""
    return f"nullif({column}, '')" if COLUMN_TYPES[column] is FieldType.TEXT else column


def build_format_rule(name: str, columns: Sequence[str], pattern: str) -> Rule:
    """Build a rule requiring values in ``columns`` to fully match a regular expression."""
    mismatch = f"NOT RLIKE {quoted_text(anchored(pattern))}"
    return Rule(
        name, {column: f"{_null_if_empty_sql(column)} {mismatch}" for column in columns}
    )


def build_cancellation_reason_rule(reasons: Sequence[str]) -> Rule:
    """Build a rule requiring one of ``reasons`` on cancelled legs and no reason on other legs."""
    code = _null_if_empty_sql("cancellation_code")
    allowed = ", ".join(map(quoted_text, reasons))
    condition = f"""
        CASE WHEN cancelled THEN ({code} IN ({allowed})) IS NOT TRUE
             WHEN NOT cancelled THEN {code} IS NOT NULL END"""
    return Rule("cancellation_code", {"cancellation_code": condition})


def expected_delay_sql(side: str) -> str:
    """Return SQL for actual minus scheduled time in minutes, rounded half away from zero."""
    elapsed = f"({side}_time - scheduled_{side})"
    return f"({elapsed} DIV INTERVAL '30' SECOND - {elapsed} DIV INTERVAL '60' SECOND)"


def _build_delay_rule(side: str) -> Rule:
    has_times = f"{side}_time IS NOT NULL AND scheduled_{side} IS NOT NULL"
    condition = f"{has_times} AND {side}_delay_minutes IS DISTINCT FROM {expected_delay_sql(side)}"
    return Rule(f"{side}_delay", {f"{side}_delay_minutes": condition})


NOT_NULL = Rule(
    "not_null",
    {
        field.name: f"{_null_if_empty_sql(field.name)} IS NULL"
        for field in FIELDS
        if field.required
    },
)
AIRLINE_FORMAT = build_format_rule("airline_format", ["airline_code"], "[A-Z]{2,3}")
AIRPORT_FORMAT = build_format_rule("airport_format", ["origin", "dest"], "[A-Z]{3}")
RANGES = Rule(
    "ranges",
    {
        "taxi_out_minutes": "taxi_out_minutes < 0",
        "taxi_in_minutes": "taxi_in_minutes < 0",
        "air_time_minutes": "air_time_minutes < 0",
        "distance_miles": "distance_miles <= 0",
    },
)
DELAY_RULES = {side: _build_delay_rule(side) for side in ("dep", "arr")}
CANCELLATION_CODE = build_cancellation_reason_rule(CANCELLATION_REASONS)
STATUS_NULLS = Rule(
    "status_nulls",
    {
        name: f"cancelled AND {name} IS NOT NULL"
        for name in ("dep_delay_minutes", "arr_time")
    },
    warning=True,
)

RULES = (
    NOT_NULL,
    AIRLINE_FORMAT,
    AIRPORT_FORMAT,
    RANGES,
    *DELAY_RULES.values(),
    CANCELLATION_CODE,
    STATUS_NULLS,
)
VALUE_RULES = (NOT_NULL, AIRLINE_FORMAT, AIRPORT_FORMAT, RANGES, CANCELLATION_CODE)


def has_blocking_violation(rules: Sequence[Rule] = RULES) -> Column:
    """Return whether a row violates any non-warning rule."""
    return violates_any([rule for rule in rules if not rule.warning])


def violated_rule_names(rules: Sequence[Rule] = RULES) -> Column:
    """Return the comma-separated names of the rules that a row violates."""
    return join_matching_names({rule.name: rule.broken() for rule in rules})


def find_violations(legs: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """Return the ingest date, key and violated rules (``broken``) of every invalid row."""
    return legs.filter(violates_any(rules)).select(
        "ingest_date", *LEG_KEY, violated_rule_names(rules).alias("broken")
    )


def summarize_invalid_values(
    legs: DataFrame, rules: Sequence[Rule] = VALUE_RULES
) -> DataFrame:
    """Return each column's invalid values with their counts and first and last ingest dates."""
    column_conditions: dict[str, list[str]] = {}
    for rule in rules:
        for column, condition in rule.faults.items():
            column_conditions.setdefault(column, []).append(f"({condition})")
    stack_args = ", ".join(
        f"'{column}', CAST({_null_if_empty_sql(column)} AS STRING), {' OR '.join(conditions)}"
        for column, conditions in column_conditions.items()
    )
    return (
        legs.filter(violates_any(rules))
        .selectExpr(
            "ingest_date",
            f"stack({len(column_conditions)}, {stack_args}) AS (column_name, bad_value, bad)",
        )
        .filter("bad")
        .groupBy("column_name", "bad_value")
        .agg(
            count("*").alias("row_count"),
            F.min("ingest_date").alias("first_seen"),
            F.max("ingest_date").alias("last_seen"),
        )
    )


def find_delay_mismatches(legs: DataFrame) -> DataFrame:
    """Find departures and arrivals whose reported delay is not actual minus scheduled time."""
    delay_structs = [
        struct(
            when(rule.broken(), side).alias("side"),
            col(f"{side}_delay_minutes").alias("reported_minutes"),
            expr(expected_delay_sql(side)).alias("expected_minutes"),
        )
        for side, rule in DELAY_RULES.items()
    ]
    return (
        legs.filter(violates_any(list(DELAY_RULES.values())))
        .select("ingest_date", *LEG_KEY, inline(array(*delay_structs)))
        .filter(all_not_null("side"))
    )


def count_violations_by_source(
    legs: DataFrame, rules: Sequence[Rule] = RULES
) -> DataFrame:
    """Count ``checked`` and ``failed`` rows per feed, rule and column to show which feed to fix."""
    checks = [(rule.name, *item) for rule in rules for item in rule.faults.items()]
    stack_args = ", ".join(
        f"'{rule}', '{column}', count_if({condition})"
        for rule, column, condition in checks
    )
    return legs.groupBy("data_source").agg(
        count("*").alias("checked"),
        expr(f"stack({len(checks)}, {stack_args})").alias(
            "rule", "column_name", "failed"
        ),
    )
