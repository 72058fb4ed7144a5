"""Backfills of many ingest dates, tracked in a run ledger so they can be resumed and reconciled."""

import logging
from collections.abc import Callable, Iterable
from contextlib import AbstractContextManager, nullcontext
from datetime import date
from functools import partial
from itertools import groupby

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from legwork.dates import collect_ingest_dates
from legwork.operators.curate import curate
from legwork.sources import raw
from legwork.sources.ledger import RunLedger
from legwork.sources.tables import CuratedTable

log = logging.getLogger(__name__)


def load_and_record(legs: DataFrame, table: CuratedTable, ledger: RunLedger) -> None:
    """Load ``legs`` by ``ingest_date``, even if already loaded, and record counts in the ledger."""
    curated = curate(legs, col("ingest_date"))
    attempt = ledger.begin_attempt()
    table.overwrite_partitions(curated)
    ledger.record(curated, attempt)


def resume_load(
    legs: DataFrame, table: CuratedTable, ledger: RunLedger, days_per_step: int = 7
) -> None:
    """Load the ingest dates in ``legs`` that the ledger does not list as finished.

    Dates are written and then recorded in steps (Monday to Sunday by default), oldest first, so a
    failure loses at most one step's work. A partially written date is not in the ledger, and the
    next attempt overwrites its partitions.
    """

    def read_legs(days: list[date]) -> AbstractContextManager[DataFrame]:
        return nullcontext(legs.filter(col("ingest_date").isin(days)))

    _load_pending_days(
        collect_ingest_dates(legs), read_legs, table, ledger, days_per_step
    )


def resume_from_raw(
    raw_zone: str,
    days: Iterable[date],
    table: CuratedTable,
    ledger: RunLedger,
    days_per_step: int = 7,
) -> None:
    """Like ``resume_load``, but read from the raw zone: only unfinished ``days``, once each."""
    _load_pending_days(
        days,
        partial(raw.typed_days, table.spark, raw_zone),
        table,
        ledger,
        days_per_step,
    )


def _load_pending_days(
    days: Iterable[date],
    read_legs: Callable[[list[date]], AbstractContextManager[DataFrame]],
    table: CuratedTable,
    ledger: RunLedger,
    days_per_step: int,
) -> None:
    attempt = ledger.begin_attempt()
    pending_days = sorted(set(days) - ledger.finished_dates())
    log.info("attempt %d has %d dates to load", attempt, len(pending_days))
    for _, step_days in groupby(
        pending_days, key=lambda day: (day.toordinal() - 1) // days_per_step
    ):
        with read_legs(list(step_days)) as legs:
            curated = curate(legs, col("ingest_date"))
            table.overwrite_partitions(curated)
            ledger.record(curated, attempt)
