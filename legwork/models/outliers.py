"""Detect legs that pass validation but are statistical outliers for their route."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_set,
    expr,
    greatest,
    least,
    sort_array,
    struct,
    when,
)

from legwork.contract import LEG_KEY
from legwork.functions.clock import whole_minutes_between
from legwork.functions.delays import flew_as_planned
from legwork.operators.joins import broadcast_if_small
from legwork.operators.percentiles import exact_percentiles
from legwork.quality.rules import has_blocking_violation
from legwork.workspace import materialize

# Minimum spread for each leg metric. Without a floor, a route with mostly identical values would
# flag every deviation of a mile or a minute.
MIN_SPREADS = {
    "distance_miles": 2,
    "air_time_minutes": 6,
    "taxi_out_minutes": 10,
    "taxi_in_minutes": 8,
    "speed_mph": 25,
    "unexplained_minutes": 15,
}

_ROUTE_METRIC_KEYS = ["origin", "dest", "measure"]
# Minimum sample size for the median to be robust to a single outlier.
_MEDIAN_LEGS = 3
_INTERQUARTILE_SIGMAS = 1.349


def find_outlier_legs(
    raw_legs: DataFrame, threshold: float = 6.0, min_sample_size: int = 8
) -> DataFrame:
    """Return valid legs with a metric more than ``threshold`` spreads from the route median.

    Expects raw legs. Each output row lists its outlying metrics in ``unusual`` and details the
    most extreme: its name (``measure``), ``value``, route baseline (``typical``) and robust
    z-score (``score``).

    Every valid leg is scored. Routes with fewer than ``min_sample_size`` legs back off to their
    airport's baseline, and airports below that size back off to the network-wide baseline.
    """
    metrics = _compute_leg_metrics(raw_legs.filter(~has_blocking_violation()))
    baselines = materialize(_compute_route_baselines(metrics, min_sample_size))
    return (
        metrics.join(
            broadcast_if_small(baselines, baselines.count()), _ROUTE_METRIC_KEYS
        )
        .withColumn("score", expr("abs(value - typical) / spread"))
        .filter(col("score") > threshold)
        .groupBy("ingest_date", *LEG_KEY)
        .agg(
            F.max(struct("score", "measure", "value", "typical")).alias("worst"),
            array_join(sort_array(collect_set("measure")), ",").alias("unusual"),
        )
        .select("ingest_date", *LEG_KEY, "worst.*", "unusual")
    )


def _compute_leg_metrics(legs: DataFrame) -> DataFrame:
    """Unpivot to one row per leg and metric, including two cross-field consistency metrics.

    One is speed. The other is gate-to-gate clock time minus taxi-out, air and taxi-in time, which
    leaves only the time zone offset between the airports and so is similar for all legs of a route.
    These two and air time are not meaningful for cancelled or diverted legs and are set to null.
    """
    gate_to_gate = whole_minutes_between(col("dep_time"), col("arr_time"))
    reported_duration = expr(
        "bigint(taxi_out_minutes) + air_time_minutes + taxi_in_minutes"
    )
    stack_args = ", ".join(
        f"'{name}', bigint({name}), {min_spread}"
        for name, min_spread in MIN_SPREADS.items()
    )
    in_flight_metrics = {
        "air_time_minutes": col("air_time_minutes"),
        "speed_mph": expr("60L * distance_miles DIV nullifzero(air_time_minutes)"),
        "unexplained_minutes": gate_to_gate - reported_duration,
    }
    return legs.withColumns(
        {
            name: when(flew_as_planned(), value)
            for name, value in in_flight_metrics.items()
        }
    ).selectExpr(
        "ingest_date",
        *LEG_KEY,
        f"stack({len(MIN_SPREADS)}, {stack_args}) AS (measure, value, min_spread)",
    )


def _compute_route_baselines(metrics: DataFrame, min_sample_size: int) -> DataFrame:
    """Compute outlier-robust medians and IQR-based spreads by network, then airport, then route."""
    airport = expr("if(measure = 'taxi_in_minutes', dest, origin) AS airport")
    histogram = materialize(
        metrics.groupBy(*_ROUTE_METRIC_KEYS, airport, "min_spread", "value").count()
    )

    def compute_baselines(keys: list[str]) -> DataFrame:
        quartiles = exact_percentiles(
            histogram, keys, "value", (25, 50, 75), weight="count"
        )
        spread = greatest(expr("p75 - p25") / _INTERQUARTILE_SIGMAS, "min_spread")
        return quartiles.select(
            *keys, "size", expr("p50 AS typical"), spread.alias("spread")
        )

    weight = col("size") / min_sample_size
    median = expr(f"if(size >= {_MEDIAN_LEGS}, typical, wider.typical)")
    # One outlier can inflate the IQR of a small group, so cap its spread at the parent level's.
    blended_spread = weight * least("spread", "wider.spread") + (1 - weight) * col(
        "wider.spread"
    )
    spread = when(weight >= 1, col("spread")).otherwise(blended_spread)

    keys = ["measure", "min_spread"]
    baselines = compute_baselines(keys)
    for level_keys in ["airport"], ["origin", "dest"]:
        parent_baselines = baselines.select(
            *keys, struct("typical", "spread").alias("wider")
        )
        baselines = compute_baselines(keys + level_keys).join(parent_baselines, keys)
        baselines, keys = (
            baselines.withColumns({"typical": median, "spread": spread}),
            keys + level_keys,
        )
    return baselines.select(*_ROUTE_METRIC_KEYS, "typical", "spread")
