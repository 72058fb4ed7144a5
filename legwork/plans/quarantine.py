"""Loads that quarantine invalid records with failure reasons instead of rejecting a whole day."""

import logging
from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, expr, struct, upper
from pyspark.sql.types import StructType

from legwork.contract import CODE_COLUMNS, SCHEMA
from legwork.functions import strict
from legwork.functions.text import clean_text
from legwork.operators.curate import DEFAULT_CLEANING, Cleaning, curate_by_ingest_date
from legwork.operators.joins import broadcast_if_small
from legwork.quality.files import summarize_lines
from legwork.quality.findings import report_findings
from legwork.quality.rules import (
    DELAY_RULES,
    RULES,
    Rule,
    violated_rule_names,
    expected_delay_sql,
    has_blocking_violation,
)
from legwork.sources import objects, raw
from legwork.sources.rewrites import Journal
from legwork.sources.tables import CuratedTable, DailyTable
from legwork.workspace import materialize

log = logging.getLogger(__name__)


def get_quarantine_table(spark: SparkSession, path: str) -> DailyTable:
    """Return the table of invalid rows, with original values and violated rules in ``broken``."""
    schema = StructType(list(SCHEMA)).add("ingest_date", "date").add("broken", "string")
    return DailyTable(spark, path, schema, "ingest_date")


def load_valid_rows(
    legs: DataFrame,
    table: CuratedTable,
    quarantine_path: str,
    rules: Sequence[Rule] = RULES,
    cleaning: Cleaning = DEFAULT_CLEANING,
) -> DailyTable:
    """Load valid rows of complete ingest dates; return the quarantine table holding the rest."""
    _get_replay_journal(
        get_quarantine_table(table.spark, quarantine_path), table
    ).finish_interrupted()
    valid = curate_by_ingest_date(legs.filter(~has_blocking_violation(rules)), cleaning)
    invalid = legs.filter(has_blocking_violation(rules)).withColumn(
        "broken", violated_rule_names(rules)
    )
    return _write_valid_and_quarantined(legs, valid, invalid, table, quarantine_path)


def replay_quarantine(
    quarantine: DailyTable,
    table: CuratedTable,
    rules: Sequence[Rule] = RULES,
    cleaning: Cleaning = DEFAULT_CLEANING,
) -> None:
    """Move quarantined rows that pass the rules after ``repair_legs`` into the curated table.

    They are appended to their ingest date's partitions as new files; the other rows stay in
    quarantine with their original values. Both changes are staged before either is applied, so a
    row is released exactly once even if the replay is repeated or interrupted.
    """
    journal = _get_replay_journal(quarantine, table)
    journal.finish_interrupted()
    repaired = repair_legs(quarantine.read().withColumn("delivered", struct("*")))
    released = repaired.filter(~has_blocking_violation(rules)).drop(
        "delivered", "broken"
    )
    if not (days := quarantine.days_of(released)):
        return
    remaining = repaired.filter(has_blocking_violation(rules) & quarantine.is_on(days))

    def stage(staging_dir: str) -> None:
        replace(table, path=f"{staging_dir}/released").append(
            curate_by_ingest_date(released, cleaning)
        )
        replace(quarantine, path=f"{staging_dir}/staying").append(
            remaining.select("delivered.*")
        )

    journal.commit(stage)
    log.info("released rows of %d landing dates into %s", len(days), table.path)


def repair_legs(legs: DataFrame) -> DataFrame:
    """Apply the fixes implied by the contract: trim and uppercase codes, and recompute delays.

    A code that cleaning would set to null is left unchanged.
    """
    codes = {
        name: coalesce(upper(clean_text(name)), name)
        for name in (*CODE_COLUMNS, "cancellation_code")
    }
    delays = {
        f"{side}_delay_minutes": expr(
            f"try_cast(coalesce({expected_delay_sql(side)}, {side}_delay_minutes) AS int)"
        )
        for side in DELAY_RULES
    }
    return legs.withColumns(codes | delays)


def _get_replay_journal(quarantine: DailyTable, table: CuratedTable) -> Journal:
    def publish(staging_dir: str) -> None:
        table.journal().finish_interrupted()
        released = replace(table, path=f"{staging_dir}/released")
        # File names are preserved, so the copy is idempotent.
        objects.copy_folder(table.spark, released.path, table.path, ".parquet")
        remaining = replace(quarantine, path=f"{staging_dir}/staying")
        quarantine.replace_days(remaining.read(), released.days())

    return Journal(table.spark, f"{quarantine.path}/_releases", publish)


def salvage_lines(
    files: DataFrame,
    lines: DataFrame,
    table: CuratedTable,
    quarantine_path: str,
    key: str = "file_id",
) -> DailyTable:
    """Load the well-formed CSV records and return the quarantine table of malformed lines.

    ``files`` has ``key, ingest_date, file_path`` and ``lines`` has ``key, line_no, line_text``. A
    file without the contract's header is skipped entirely, as its columns cannot be trusted.
    """
    file_headers = materialize(
        summarize_lines(files.filter(raw.is_csv("file_path")), lines, key)
        .withColumn("usable", strict.is_contract_header("header"))
        .select(key, "ingest_date", "file_path", "header_line_no", "usable")
    )
    skipped_files = file_headers.filter("NOT usable").select("file_path", "ingest_date")
    report_findings(
        log, skipped_files, "skipped-files", "skipped %s of %s for its header"
    )

    usable_files = file_headers.filter("usable").select(
        key, "ingest_date", "header_line_no"
    )
    records = lines.join(
        broadcast_if_small(usable_files, usable_files.count()), key
    ).filter("line_no > header_line_no AND line_text != ''")
    is_well_formed = strict.is_well_formed("line_text")
    legs = (
        records.filter(is_well_formed)
        .select("ingest_date", raw.STRICT_FORMAT.parse("line_text").alias("leg"))
        .select("leg.*", "ingest_date")
    )
    malformed = records.filter(~is_well_formed).select(
        key,
        "line_no",
        "line_text",
        strict.malformed_reason("line_text").alias("reason"),
        "ingest_date",
    )
    return _write_valid_and_quarantined(
        usable_files, curate_by_ingest_date(legs), malformed, table, quarantine_path
    )


def salvage_folders(
    spark: SparkSession, folders: list[str], table: CuratedTable, quarantine_path: str
) -> DailyTable:
    """Run ``salvage_lines`` on ``ingest_date=`` folders of the raw zone, keyed by ``file`` URI."""
    lines = raw.add_line_numbers(raw.read_lines(spark, *folders))
    files = lines.filter("line_no = 1").select(
        "file",
        raw.extract_ingest_date("file").alias("ingest_date"),
        col("file").alias("file_path"),
    )
    return salvage_lines(files, lines, table, quarantine_path, key="file")


def _write_valid_and_quarantined(
    batch: DataFrame,
    valid: DataFrame,
    invalid: DataFrame,
    table: CuratedTable,
    quarantine_path: str,
) -> DailyTable:
    """Replace the batch's dates in both tables, so a reclassified record appears in only one."""
    quarantine = DailyTable(table.spark, quarantine_path, invalid.schema, "ingest_date")
    days = quarantine.days_of(batch)
    table.replace_days(valid, days)
    quarantine.replace_days(invalid, days)
    return quarantine
