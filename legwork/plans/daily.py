"""The daily load: find a date's raw data, validate it, transform it and verify the output.

All dates go through each step together, so a year's backfill takes as many Spark jobs as a single
day. Processing of a date stops at its first failing step without blocking the other dates.
The raw text is read once. A single date is validated during the write. For multiple dates, or when
the quality gate is enabled, typed rows are first staged in the shared folder and validated there.
"""

import logging
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass
from datetime import date
from enum import StrEnum

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, when

from legwork.audit.table import find_missing_output
from legwork.contract import COLUMNS
from legwork.dates import parse_date
from legwork.operators.curate import DEFAULT_CLEANING, Cleaning, curate_by_ingest_date
from legwork.plans import landing, transform
from legwork.quality import gate
from legwork.quality.files import validate_files
from legwork.quality.rules import RULES, Rule
from legwork.session import (
    CODEGEN_SETTINGS,
    build_observation_session,
    session_settings,
)
from legwork.sources import catalog, raw
from legwork.sources.tables import CuratedTable
from legwork.workspace import scratch_tables

log = logging.getLogger(__name__)


class LoadError(Exception):
    """Some of the requested dates were not loaded."""


class RunStatus(StrEnum):
    """The final status of a date's run."""

    NO_DATA = "no_data"
    FAILED = "failed"
    REJECTED = "rejected"
    REHEARSED = "rehearsed"
    LOADED = "loaded"


@dataclass
class DayRun:
    """The load state of one date. ``status`` is ``None`` while the run is in progress."""

    run_date: date
    status: RunStatus | None = None
    raw_rows: int = 0
    detail: str = ""
    rehearsal: transform.Rehearsal | None = None

    @property
    def succeeded(self) -> bool:
        """Whether the date was loaded or passed a dry run."""
        return self.status in (RunStatus.LOADED, RunStatus.REHEARSED)

    def end(self, status: RunStatus, detail: str) -> None:
        """Set and log the final status, which excludes the date from later steps."""
        self.status, self.detail = status, detail
        level = logging.INFO if self.succeeded else logging.WARNING
        log.log(level, "%s %s: %s", self.run_date, status, detail)


def load_days(
    spark: SparkSession,
    raw_zone: str,
    curated_zone: str,
    run_dates: Iterable[date | str],
    *,
    validate: bool = False,
    dry_run: bool = False,
    replace_days: bool = False,
    fractions: bool = False,
    cleaning: Cleaning = DEFAULT_CLEANING,
    rules: Sequence[Rule] = RULES,
) -> list[DayRun]:
    """Load each date's ``.csv`` files into the curated table and return each run's result.

    With ``validate``, a date that violates the ``rules`` or has duplicate keys is rejected before
    anything is written. The other options are the same as for the transform job.
    """
    runs = [DayRun(day) for day in sorted(set(map(parse_date, run_dates)))]
    table = CuratedTable(spark, curated_zone)
    record_format = raw.RecordFormat(fractions=fractions)

    def get_active_runs() -> dict[date, DayRun]:
        return {run.run_date: run for run in runs if run.status is None}

    def write_curated(legs: DataFrame) -> dict[date, transform.Rehearsal]:
        curated = curate_by_ingest_date(legs, cleaning)
        return transform.store(
            curated, table, dry_run=dry_run, replace_days=replace_days
        )

    landed_days = raw.list_landed_days(spark, raw_zone, get_active_runs())
    for run in runs:
        if run.run_date not in landed_days:
            run.end(RunStatus.NO_DATA, "nothing has landed")

    dry_run_results = {}
    if len(landed_days) == 1 and not validate:
        (run,) = get_active_runs().values()
        legs = raw.read_days(
            build_observation_session(spark), raw_zone, landed_days, record_format
        )
        dry_run_results = _write_and_count_strict(legs, run, write_curated)
    elif landed_days:
        with scratch_tables(spark, "typed-lines") as stage, session_settings(
            spark, CODEGEN_SETTINGS
        ):
            raw_lines = raw.read_lines(
                spark, *(raw.ingest_date_path(raw_zone, day) for day in landed_days)
            )
            lines = stage(
                raw.parse_lines(
                    raw.classify_lines(raw_lines, record_format), record_format
                )
            )
            _check_files(lines, get_active_runs())
            if get_active_runs() and validate:
                _check_rules(
                    _select_records(lines, get_active_runs()), get_active_runs(), rules
                )
            if get_active_runs():
                dry_run_results = write_curated(
                    _select_records(lines, get_active_runs())
                )

    for day, run in get_active_runs().items():
        folder = raw.ingest_date_path(raw_zone, day)
        if not run.raw_rows and not raw.read_text(spark, folder).inputFiles():
            run.end(RunStatus.NO_DATA, "no CSV file has landed")
        elif dry_run:
            run.rehearsal = dry_run_results.get(day, transform.Rehearsal())
            run.end(
                RunStatus.REHEARSED, f"{run.rehearsal.row_count} rows would be written"
            )
    if get_active_runs():
        _verify_output(table, get_active_runs())
    return runs


def require_success(runs: Iterable[DayRun]) -> None:
    """Raise ``LoadError`` unless every run succeeded."""
    if failures := [
        f"{run.run_date} ({run.status})" for run in runs if not run.succeeded
    ]:
        raise LoadError(f"not loaded: {', '.join(failures)}")


def _write_and_count_strict(
    legs: DataFrame, run: DayRun, write: Callable[[DataFrame], dict]
) -> dict:
    """Write and count one date's strictly parsed rows, failing its run on malformed input."""
    observation, dry_run_results = Observation(), {}
    try:
        with raw.reporting_malformed_input():
            dry_run_results = write(
                legs.observe(observation, F.count("*").alias("rows"))
            )
        run.raw_rows = observation.get["rows"]
    except raw.MalformedInput as error:
        run.end(RunStatus.FAILED, str(error))
    return dry_run_results


def _select_records(lines: DataFrame, days: Iterable[date]) -> DataFrame:
    condition = (col("role") == "record") & col("ingest_date").isin(list(days))
    return lines.filter(condition).select(*COLUMNS, "ingest_date")


def _check_files(lines: DataFrame, runs: dict[date, DayRun]) -> None:
    """Fail dates with an invalid header or malformed record, and set row counts for the rest."""
    reason = expr("concat_ws(' ', file || ':', status, 'at line ' || first_bad_line)")
    error_message = when(col("status") != "ok", reason)
    daily_results = (
        validate_files(lines)
        .groupBy(raw.extract_ingest_date("file"))
        .agg(F.sum("records"), F.count(error_message), F.min(error_message))
    )
    for day, record_count, bad_file_count, example in daily_results.collect():
        if bad_file_count:
            runs[day].end(
                RunStatus.FAILED, f"{bad_file_count} files refused, such as {example}"
            )
        else:
            runs[day].raw_rows = record_count


def _check_rules(
    legs: DataFrame, runs: dict[date, DayRun], rules: Sequence[Rule]
) -> None:
    for day, failures in gate.get_rejected_dates(legs, rules).items():
        counts = ", ".join(f"{rule} {count}" for rule, count in failures.items())
        runs[day].end(RunStatus.REJECTED, f"rows failing each rule: {counts}")


def _verify_output(table: CuratedTable, runs: dict[date, DayRun]) -> None:
    problems = find_missing_output(table, runs)
    for day, run in runs.items():
        if run.raw_rows == 0:
            run.end(RunStatus.NO_DATA, "the files hold no records")
        elif day in problems:
            run.end(RunStatus.FAILED, problems[day])
        else:
            run.end(RunStatus.LOADED, f"{run.raw_rows} rows")


def load_deliveries(
    spark: SparkSession,
    inbox: str,
    raw_zone: str,
    curated_zone: str,
    table_name: str,
    **options,
) -> list[DayRun]:
    """Land delivered files, run ``load_days`` with ``options``, and publish to the catalog."""
    landed_days, runs = [], []
    for delivery in landing.validate_deliveries(
        landing.land_inbox(spark, inbox, raw_zone)
    ).collect():
        if delivery.status == "landed":
            landed_days.append(delivery.ingest_date)
        else:
            status = (
                RunStatus.NO_DATA if delivery.status == "no_csv" else RunStatus.FAILED
            )
            runs.append(
                DayRun(
                    delivery.ingest_date,
                    status,
                    detail=f"not landed: {delivery.status}",
                )
            )
    runs += load_days(spark, raw_zone, curated_zone, landed_days, **options)
    catalog.publish(CuratedTable(spark, curated_zone), table_name, landed_days)
    return sorted(runs, key=lambda run: run.run_date)
