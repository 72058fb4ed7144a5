"""Predefined analytics queries over a directory of Parquet datasets."""

from pyspark.sql import DataFrame, SparkSession

from legwork.analytics import (
    airports,
    disruption,
    network,
    punctuality,
    rotations,
    schedule,
    sketches,
)
from legwork.operators.queries import cleaned_legs, curated_legs, standardized_legs
from legwork.operators.versions import get_latest_versions
from legwork.sources.datasets import (
    publish_new_table,
    read_curated_dataset,
    read_dataset,
)
from legwork.workspace import new_shared_path


def route_delay_buckets(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Curate, store and publish the legs, then query each route's delay buckets with SQL."""
    return punctuality.query_route_delay_buckets(
        spark, publish_new_table(read_curated_dataset(spark, sf_dir))
    )


def delay_bins(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Cross-tabulate departure delay bins and arrival delay buckets."""
    return punctuality.compute_delay_transitions(curated_legs(spark, sf_dir))


def airline_punctuality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rank airlines by late rate for each month."""
    return punctuality.rank_airlines(cleaned_legs(spark, sf_dir))


def delay_rollup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count legs per delay bucket, with subtotals by year, month, day and origin."""
    return punctuality.rollup_delay_buckets(curated_legs(spark, sf_dir))


def worst_routes_per_origin(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each origin's top three destinations by total delay of late arrivals."""
    return punctuality.find_most_delayed_routes(cleaned_legs(spark, sf_dir))


def rolling_punctuality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute each route's rolling 7-day late rate and the rate one week earlier."""
    return punctuality.compute_rolling_late_rate(curated_legs(spark, sf_dir))


def chronic_late_flights(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find flights that were late on three or more consecutive days."""
    return punctuality.find_late_streaks(cleaned_legs(spark, sf_dir))


def airport_daily_traffic(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Aggregate daily departures and arrivals per airport."""
    return airports.compute_daily_traffic(cleaned_legs(spark, sf_dir))


def cancellation_reasons(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count cancellations per origin and reason."""
    return airports.summarize_cancellations_by_reason(cleaned_legs(spark, sf_dir))


def weekday_hour_delays(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Aggregate departure delay by origin, weekday and hour."""
    return airports.compute_weekly_delay_pattern(cleaned_legs(spark, sf_dir))


def taxi_out_percentiles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the exact median and tail percentiles of taxi-out time per origin."""
    return airports.compute_taxi_out_percentiles(cleaned_legs(spark, sf_dir))


def disrupted_airport_days(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compare each origin's daily mean delay with its rolling baseline and flag outliers."""
    return airports.flag_disrupted_days(cleaned_legs(spark, sf_dir))


def taxi_queue_peaks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the peak number of aircraft taxiing out per origin and day."""
    return airports.compute_taxi_queue_peaks(cleaned_legs(spark, sf_dir))


def aircraft_turnarounds(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute each aircraft's turnaround time between consecutive legs."""
    return rotations.compute_turnarounds(cleaned_legs(spark, sf_dir))


def knock_on_chains(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Trace propagated delays back to the originating leg."""
    return rotations.find_delay_propagation_chains(cleaned_legs(spark, sf_dir))


def cancellation_rebooking(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find the next flight on each cancelled leg's route and the resulting arrival delay."""
    return disruption.find_rebookings(get_latest_versions(cleaned_legs(spark, sf_dir)))


def delay_attribution(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Attribute the delay of late arrivals to the gate, taxi and airborne phases."""
    return disruption.attribute_delays(standardized_legs(spark, sf_dir))


def utc_leg_times(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Convert scheduled times to UTC and compute each leg's scheduled block time."""
    return schedule.compute_utc_times(
        cleaned_legs(spark, sf_dir), read_dataset(spark, sf_dir, "airports")
    )


def missed_connections(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count planned and missed connections per airport and airline."""
    return schedule.count_missed_connections(standardized_legs(spark, sf_dir))


def airport_rank(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute each airport's PageRank in the route network."""
    return network.compute_airport_pagerank(standardized_legs(spark, sf_dir))


def fewest_legs_by_airline(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the shortest path length in legs for each airline's reachable airport pairs."""
    return network.compute_shortest_path_lengths(standardized_legs(spark, sf_dir))


def earliest_arrival(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the earliest feasible arrival at each airport from the busiest origin, per day."""
    return network.compute_earliest_arrivals(standardized_legs(spark, sf_dir))


def approx_delay_quantiles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate the median and tail percentiles of arrival delay per route."""
    return sketches.estimate_route_delay_quantiles(curated_legs(spark, sf_dir))


def approx_distinct_aircraft(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Store daily sketches, then estimate weekly and overall distinct aircraft per origin."""
    summary_table = sketches.aircraft_summary_table(
        spark, new_shared_path(spark, "aircraft-summaries")
    )
    summary_table.overwrite_partitions(
        sketches.build_daily_aircraft_summaries(cleaned_legs(spark, sf_dir))
    )
    return sketches.estimate_weekly_distinct_aircraft(summary_table.read())


def approx_frequent_late_routes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate which routes account for at least 0.5% of all late arrivals."""
    return sketches.find_frequent_late_routes(curated_legs(spark, sf_dir))
