"""CLI with one subcommand per job. The exit code reports success or failure to the scheduler."""

import argparse
import importlib
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from legwork.audit import storage
from legwork.contract import COLUMNS, NULL_TOKENS
from legwork.dates import date_range, parse_date
from legwork.operators.curate import Cleaning
from legwork.plans import compaction, daily, landing, merges, quarantine
from legwork.plans.backfill import resume_from_raw
from legwork.plans.summaries import DailySummary
from legwork.plans.transform import run_transform
from legwork.quality.files import scan_folder
from legwork.quality.rules import RULES, Rule
from legwork.session import build_session
from legwork.sources import catalog, objects, raw
from legwork.sources.ledger import RunLedger
from legwork.sources.tables import CuratedTable
from legwork.streaming import ingest

log = logging.getLogger(__name__)

_QUERY_PACKAGES = (
    "operators",
    "sources",
    "plans",
    "quality",
    "audit",
    "analytics",
    "models",
)


def _path_option(help_text: str) -> dict:
    return {"required": True, "help": help_text}


def _flag_option(help_text: str) -> dict:
    return {"action": "store_true", "help": help_text}


# Shared argparse settings by option name. A command's options are its function's parameters.
_OPTIONS = {
    "source": _path_option("folder with the delivered CSV files, at any depth"),
    "inbox": _path_option("folder with one ingest_date=YYYY-MM-DD folder per delivery"),
    "raw_zone": _path_option("root of the raw zone"),
    "curated_zone": _path_option("root of the curated table"),
    "quarantine_zone": _path_option("root of the table for records that are set aside"),
    "input_path": _path_option("raw CSV file or folder"),
    "output_path": _path_option("root of the table to write"),
    "ledger": _path_option("folder that records the finished dates"),
    "state": _path_option("folder in which the stream keeps its progress"),
    "root": _path_option("folder that holds raw/legs and processed/legs"),
    "datasets": _path_option("folder of Parquet datasets"),
    "table": {"required": True, "help": "name in the catalog"},
    "name": {"required": True, "help": "query to run; an unknown name lists them all"},
    "report": {
        "required": True,
        "choices": ("census", "output", "fragments", "retention"),
    },
    "run_date": {"required": True, "type": parse_date, "help": "YYYY-MM-DD"},
    "until": {"type": parse_date, "help": "also run every later date up to this one"},
    "ingest_date": {"type": parse_date, "help": "YYYY-MM-DD; today by default"},
    "every": {"help": "keep running at this interval, such as '1 minute'"},
    "output": {
        "help": "write the whole result to this new Parquet folder instead of printing it"
    },
    "dry_run": _flag_option("do everything but write"),
    "validate": _flag_option("reject dates that fail the quality gate"),
    "lenient": _flag_option(
        "repair values that do not fit their type instead of failing"
    ),
    "replace_day": _flag_option(
        "replace whole days, not only the origins present in the input"
    ),
    "fractions": _flag_option("accept and keep fractions of a second"),
    "new_columns": _flag_option(
        "also add the columns that the files have and the catalog lacks"
    ),
    "on": {
        "type": parse_date,
        "help": "the run date or cutoff, for a query that has one",
    },
    "loaded_at": {
        "type": datetime.fromisoformat,
        "help": "load time for records without one, such as 2026-03-17T02:00:00Z",
    },
    "null_tokens": {
        "nargs": "*",
        "default": NULL_TOKENS,
        "help": "texts that mean no value",
    },
    "exempt": {
        "nargs": "+",
        "default": (),
        "choices": COLUMNS,
        "metavar": "COLUMN",
        "help": "columns in which the null tokens are real values",
    },
    "skip_rules": {
        "nargs": "+",
        "default": (),
        "choices": [rule.name for rule in RULES],
        "help": "rules not to apply",
    },
}


def _rules_without(skip_rules: Sequence[str]) -> list[Rule]:
    return [rule for rule in RULES if rule.name not in skip_rules]


# These arguments are created by a builder whose own parameters are exposed as CLI options.
_ARGUMENT_BUILDERS = {"cleaning": Cleaning, "rules": _rules_without}


def land(
    spark: SparkSession,
    source: str,
    raw_zone: str,
    ingest_date: date | None,
    dry_run: bool,
    output: str | None,
):
    """Validate the headers of one delivery and copy its files into the raw zone."""
    files_df = landing.land(spark, source, raw_zone, ingest_date, dry_run=dry_run)
    _write_result(files_df.drop("header").orderBy("file_path"), output)


def transform(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    run_date: date,
    dry_run: bool,
    lenient: bool,
    replace_day: bool,
    fractions: bool,
    cleaning: Cleaning,
):
    """Curate raw CSV into partitioned Parquet for one run date."""
    flags = {"dry_run": dry_run, "lenient": lenient, "replace_day": replace_day}
    read_options = {"fractions": fractions, "cleaning": cleaning}
    run_transform(spark, input_path, output_path, run_date, **flags, **read_options)


def load(
    spark: SparkSession,
    raw_zone: str,
    curated_zone: str,
    run_date: date,
    until: date | None,
    validate: bool,
    dry_run: bool,
    replace_day: bool,
    fractions: bool,
    cleaning: Cleaning,
    rules: Sequence[Rule],
):
    """Find, validate and transform the raw data for one or more dates, then verify the output."""
    days = date_range(run_date, until or run_date)
    flags = {"validate": validate, "dry_run": dry_run, "replace_days": replace_day}
    read_options = {"fractions": fractions, "cleaning": cleaning, "rules": rules}
    runs = daily.load_days(spark, raw_zone, curated_zone, days, **flags, **read_options)
    daily.require_success(runs)


def backfill(
    spark: SparkSession,
    raw_zone: str,
    curated_zone: str,
    ledger: str,
    run_date: date,
    until: date | None,
):
    """Backfill a date range, resuming where the previous attempt stopped."""
    days = _list_landed_dates(spark, raw_zone, run_date, until)
    resume_from_raw(
        raw_zone, days, CuratedTable(spark, curated_zone), RunLedger(spark, ledger)
    )


def load_valid(
    spark: SparkSession,
    raw_zone: str,
    curated_zone: str,
    quarantine_zone: str,
    run_date: date,
    until: date | None,
    cleaning: Cleaning,
    rules: Sequence[Rule],
):
    """Load the rows that pass the quality rules and quarantine the rest."""
    table = CuratedTable(spark, curated_zone)
    with raw.typed_days(
        spark, raw_zone, _list_landed_dates(spark, raw_zone, run_date, until)
    ) as legs_df:
        quarantine.load_valid_rows(legs_df, table, quarantine_zone, rules, cleaning)


def replay(
    spark: SparkSession,
    curated_zone: str,
    quarantine_zone: str,
    cleaning: Cleaning,
    rules: Sequence[Rule],
):
    """Repair quarantined rows and load those that now pass the quality rules."""
    quarantine_table = quarantine.get_quarantine_table(spark, quarantine_zone)
    quarantine.replay_quarantine(
        quarantine_table, CuratedTable(spark, curated_zone), rules, cleaning
    )


def load_by_flight_date(
    spark: SparkSession,
    raw_zone: str,
    output_path: str,
    run_date: date,
    until: date | None,
):
    """Merge raw data into a table partitioned by flight date."""
    with raw.typed_days(
        spark, raw_zone, _list_landed_dates(spark, raw_zone, run_date, until)
    ) as legs_df:
        merges.load_by_flight_date(
            legs_df, merges.get_flight_date_table(spark, output_path)
        )


def upsert(spark: SparkSession, raw_zone: str, output_path: str, run_date: date):
    """Upsert the raw data for one date into a table with one row per leg."""
    with raw.typed_days(
        spark, raw_zone, _list_landed_dates(spark, raw_zone, run_date, None)
    ) as legs_df:
        merges.upsert_legs(
            legs_df,
            merges.get_leg_table(spark, output_path),
            batch=run_date.isoformat(),
        )


def deliveries(
    spark: SparkSession,
    inbox: str,
    raw_zone: str,
    curated_zone: str,
    table: str,
    validate: bool,
    fractions: bool,
    cleaning: Cleaning,
    rules: Sequence[Rule],
):
    """Land and load every delivery in an inbox, and publish the table."""
    options = {
        "validate": validate,
        "fractions": fractions,
        "cleaning": cleaning,
        "rules": rules,
    }
    runs = daily.load_deliveries(spark, inbox, raw_zone, curated_zone, table, **options)
    daily.require_success(runs)


def scan(spark: SparkSession, source: str, output: str | None):
    """Report which CSV files would pass a strict load and why the others would fail."""
    _write_result(scan_folder(spark, source).orderBy("status", "file_path"), output)


def salvage(
    spark: SparkSession,
    raw_zone: str,
    curated_zone: str,
    quarantine_zone: str,
    run_date: date,
):
    """Load the well-formed records from one date's corrupt files and quarantine the rest."""
    raw_path = raw.ingest_date_path(raw_zone, run_date)
    table = CuratedTable(spark, curated_zone)
    quarantine_table = quarantine.salvage_folders(
        spark, [raw_path], table, quarantine_zone
    )
    _write_result(quarantine_table.read([run_date]).groupBy("reason").count())


def publish(spark: SparkSession, curated_zone: str, table: str, new_columns: bool):
    """Register the curated table in the catalog and sync its partitions."""
    (catalog.evolve if new_columns else catalog.publish)(
        CuratedTable(spark, curated_zone), table
    )


def summarize(spark: SparkSession, curated_zone: str, output_path: str):
    """Refresh the stored daily on-time performance summary."""
    changed_dates = DailySummary(
        CuratedTable(spark, curated_zone), output_path
    ).refresh()
    log.info("summarised %d new or changed run dates", len(changed_dates))


def compact(spark: SparkSession, curated_zone: str):
    """Compact the curated partitions that contain too many small files."""
    log.info(
        "compacted %d partitions", compaction.compact(CuratedTable(spark, curated_zone))
    )


def audit(spark: SparkSession, report: str, root: str, output: str | None):
    """List both storage zones and report on landed data, output, small files or retention."""
    reports = {
        "census": storage.landing_census,
        "output": storage.output_audit,
        "fragments": storage.fragmented_days,
        "retention": lambda listing: storage.summarize_retention(listing, date.today()),
    }
    _write_result(reports[report](objects.list_objects(spark, root)), output)


def watch_inbox(
    spark: SparkSession, inbox: str, raw_zone: str, state: str, every: str | None
):
    """Stream files from the inbox into the raw zone."""
    validation_log = ingest.verdict_log(spark, f"{state}/verdicts")
    ingest.start_landing(
        inbox, raw_zone, validation_log, f"{state}/progress", every
    ).awaitTermination()


def watch_raw(
    spark: SparkSession,
    raw_zone: str,
    curated_zone: str,
    state: str,
    every: str | None,
    fractions: bool,
    cleaning: Cleaning,
):
    """Stream files from the raw zone into the curated table."""
    table = CuratedTable(spark, curated_zone)
    read_options = {"fractions": fractions, "cleaning": cleaning}
    ingest.start_curated_load(
        raw_zone, table, state, every, **read_options
    ).awaitTermination()


def query(
    spark: SparkSession, name: str, datasets: str, on: date | None, output: str | None
):
    """Run a predefined report, analysis or model."""
    queries = discover_queries()
    if name not in queries:
        raise SystemExit(
            f"unknown query {name}; choose from: {', '.join(sorted(queries))}"
        )
    parameters = inspect.signature(queries[name]).parameters.values()
    date_kwargs = {
        param.name: on for param in parameters if on and param.annotation is date
    }
    if on and not date_kwargs:
        raise SystemExit(f"{name} does not depend on a date")
    _write_result(queries[name](spark, datasets, **date_kwargs), output)


_COMMANDS = (
    land,
    transform,
    load,
    backfill,
    load_valid,
    replay,
    load_by_flight_date,
    upsert,
    deliveries,
    scan,
    salvage,
    publish,
    summarize,
    compact,
    audit,
    watch_inbox,
    watch_raw,
    query,
)


def discover_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public functions of each package's ``queries`` module, keyed by name."""
    modules = [
        importlib.import_module(f"legwork.{package}.queries")
        for package in _QUERY_PACKAGES
    ]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def _list_landed_dates(
    spark: SparkSession, raw_zone: str, start: date, end: date | None
) -> list[date]:
    days = raw.list_landed_days(spark, raw_zone, date_range(start, end or start))
    if not days:
        raise daily.LoadError(f"nothing has landed from {start} to {end or start}")
    return days


def _write_result(df: DataFrame, output: str | None = None) -> None:
    """Write ``df`` to ``output`` as Parquet, or print it as TSV one partition at a time."""
    if output:
        df.write.parquet(output)
        return
    print(*df.columns, sep="\t")
    for row in df.toLocalIterator():
        print(*("" if value is None else value for value in row), sep="\t")


def _option_names(function: Callable) -> list[str]:
    names = [name for name in inspect.signature(function).parameters if name != "spark"]
    option_groups = (
        (
            _option_names(_ARGUMENT_BUILDERS[name])
            if name in _ARGUMENT_BUILDERS
            else [name]
        )
        for name in names
    )
    return [option for options in option_groups for option in options]


def _call_with_options(function: Callable, options: dict):
    names = inspect.signature(function).parameters
    return function(
        *(
            (
                _call_with_options(_ARGUMENT_BUILDERS[n], options)
                if n in _ARGUMENT_BUILDERS
                else options[n]
            )
            for n in names
        )
    )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="legwork", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for command in _COMMANDS:
        subparser = subparsers.add_parser(
            command.__name__, help=command.__doc__, description=command.__doc__
        )
        subparser.set_defaults(command=command)
        for name in _option_names(command):
            subparser.add_argument(f"--{name}", **_OPTIONS[name])
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command. Return 1 if its input was rejected or a date failed to load."""
    options = vars(_build_parser().parse_args(argv))
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("legwork").setLevel(logging.INFO)
    options["spark"] = SparkSession.getActiveSession() or build_session()
    try:
        with raw.reporting_malformed_input():
            _call_with_options(options["command"], options)
    except (landing.LandingError, daily.LoadError, raw.MalformedInput) as error:
        log.error("%s", error)
        return 1
    return 0
