"""Helpers for run date job parameters."""

from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame

# Default run date for predefined queries. Fixed so that results are reproducible.
DEFAULT_RUN_DATE = date(2026, 3, 17)


def parse_date(value: date | str) -> date:
    """Parse a date or ``YYYY-MM-DD`` string; raise ``ValueError`` for any other string."""
    if isinstance(value, datetime):
        return value.date()
    if isinstance(value, date):
        return value
    try:
        return datetime.strptime(value, "%Y-%m-%d").date()
    except ValueError:
        raise ValueError(
            f"{value!r} is not a real date of the form YYYY-MM-DD"
        ) from None


def date_range(start: date | str, end: date | str) -> list[date]:
    """Return every date from ``start`` to ``end``, inclusive."""
    start, end = parse_date(start), parse_date(end)
    return [start + timedelta(days=offset) for offset in range((end - start).days + 1)]


def collect_ingest_dates(df: DataFrame) -> list[date]:
    """Collect the distinct ``ingest_date`` values in ascending order.

    The result size depends on the date range, not the data volume. Filtering on these values
    enables file and partition pruning, which a join on the date would not.
    """
    return sorted(day for (day,) in df.select("ingest_date").distinct().collect())
