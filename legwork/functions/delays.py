"""Delay bucketing and flight status predicates (flown, completed, late)."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, expr, isnotnull, lit, when

from legwork.contract import DELAY_BUCKETS, LATE_AFTER_MINUTES


def delay_bin(
    delay: Column, buckets: Sequence[tuple[str, int | None]] = DELAY_BUCKETS
) -> Column:
    """Return the first bucket where ``delay <= bound``. Larger or null delays go in the last."""
    *bounded_buckets, (overflow_label, _) = buckets
    return coalesce(
        *(when(delay <= bound, label) for label, bound in bounded_buckets),
        lit(overflow_label)
    )


def delay_bucket(delay: Column) -> Column:
    """Return the delay bucket for the curated table, treating a null delay as zero."""
    return delay_bin(coalesce(delay, lit(0)))


def flew_as_planned() -> Column:
    """Check that a leg is known to be neither cancelled nor diverted."""
    return expr("NOT cancelled AND NOT diverted")


def is_completed() -> Column:
    """Check that a leg flew as planned and has a non-null arrival delay."""
    return flew_as_planned() & isnotnull("arr_delay_minutes")


def is_late() -> Column:
    """Check that a leg was completed and arrived more than 15 minutes behind schedule."""
    return flew_as_planned() & (col("arr_delay_minutes") > LATE_AFTER_MINUTES)
