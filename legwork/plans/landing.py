"""Land a delivery's CSV files by copying them into the raw zone under their ingest date.

Landing is an idempotent sync. It lists source and target, copies new or changed files to the same
relative path, and never deletes anything. Spark tasks copy the files byte for byte, in parts of
``part_bytes``. Every job reads and reports the parts as a single logical file.
"""

import logging
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    concat_ws,
    count_if,
    expr,
    isnull,
    lit,
    make_valid_utf8,
    regexp_replace,
    size,
    when,
)

from legwork.contract import COLUMNS
from legwork.dates import parse_date
from legwork.functions import strict
from legwork.quality.findings import report_findings
from legwork.session import session_settings
from legwork.sources import filesystem, layout, objects, raw
from legwork.sources.objects import PART_BYTES
from legwork.workspace import materialize

log = logging.getLogger(__name__)

# Spark underestimates a listing's size, basing it on the single folder name it is generated from.
ADAPTIVE_BROADCAST_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "10m",
}


class LandingError(Exception):
    """A delivery was rejected, and none of its files were landed."""


def land(
    spark: SparkSession,
    source: str,
    raw_zone: str,
    ingest_date: date | str | None = None,
    *,
    dry_run: bool = False,
    part_bytes: int = PART_BYTES,
) -> DataFrame:
    """Land the CSV files under ``source``, by default for today, and return each file's action.

    Raises ``LandingError`` if there is no CSV file or any header has the wrong number of fields.
    """
    day = parse_date(ingest_date or date.today())
    files = list_files(spark, source).withColumns(
        {"ingest_date": lit(day), "file_path": col("object_key")}
    )
    plan = _sync_to_raw_zone(files, raw_zone, dry_run, part_bytes)
    delivery = validate_deliveries(plan).first()
    if delivery is None or delivery.status == "no_csv":
        raise LandingError(f"no CSV files under {source}")
    if delivery.status == "bad_header":
        raise LandingError(
            f"{delivery.bad_files} of the {delivery.csv_files} CSV files under {source} "
            f"do not have {len(COLUMNS)} header fields"
        )
    return plan


def land_inbox(
    spark: SparkSession,
    inbox: str,
    raw_zone: str,
    *,
    dry_run: bool = False,
    part_bytes: int = PART_BYTES,
) -> DataFrame:
    """Land every delivery ``inbox/ingest_date=YYYY-MM-DD/`` in one pass; list each file's fate.

    A refused delivery is reported and does not hold up the others.
    """
    files = parse_inbox_paths(list_files(spark, inbox), col("object_key"))
    return _sync_to_raw_zone(files, raw_zone, dry_run, part_bytes)


def list_files(spark: SparkSession, folder: str) -> DataFrame:
    """List the files in a folder, with each file's full path in ``source``."""
    root = lit(filesystem.qualify_path(spark, folder))
    return objects.list_objects(spark, folder).withColumn(
        "source", concat_ws("/", root, "object_key")
    )


def parse_inbox_paths(files: DataFrame, relative_path: Column) -> DataFrame:
    """Add ``ingest_date`` and ``file_path``, filtering out files outside delivery folders."""
    return (
        files.filter(relative_path.rlike(f"^ingest_date={strict.DATE}/"))
        .withColumn("ingest_date", raw.extract_ingest_date(relative_path))
        .withColumn("file_path", regexp_replace(relative_path, "^[^/]*/", ""))
    )


def with_headers(files: DataFrame) -> DataFrame:
    """Add ``header``: the first line of each CSV ``source``, without its BOM or line ending."""
    first_line = make_valid_utf8(col("first_line").cast("string"))
    header = regexp_replace(first_line, r"\A\x{FEFF}|\r?\n\z", "")
    return (
        objects.with_first_line(files, when(raw.is_csv("file_path"), col("source")))
        .withColumn("header", header)
        .drop("first_line")
    )


def validate_deliveries(files: DataFrame) -> DataFrame:
    """Return each date's status: ``no_csv``, ``bad_header`` (any wrong field count) or ``landed``."""
    is_csv = raw.is_csv("file_path")
    csv_files = count_if(is_csv)
    bad_files = count_if(is_csv & ~strict.has_contract_width("header"))
    status = (
        when(csv_files == 0, "no_csv")
        .when(bad_files > 0, "bad_header")
        .otherwise("landed")
    )
    return files.groupBy("ingest_date").agg(
        status.alias("status"),
        csv_files.alias("csv_files"),
        bad_files.alias("bad_files"),
    )


def object_key(key_prefix: str = "") -> Column:
    """Build the key from ``ingest_date`` and ``file_path``. Stored keys use ``layout.escaped``."""
    day = col("ingest_date").cast("string")
    return concat(lit(f"{key_prefix}ingest_date="), day, lit("/"), "file_path")


def plan_landing(
    files: DataFrame, stored_files: DataFrame, key_prefix: str = ""
) -> DataFrame:
    """Add each file's ``object_key`` and ``action`` by comparing against ``stored_files``.

    The action is ``ignore`` for non-CSV files and ``blocked`` if the delivery is rejected.
    Otherwise it is ``upload`` for new files, ``replace`` for files with a different size or a
    later modification time, and ``keep`` for the rest.
    """
    stored_files = layout.whole_files(stored_files).withColumnsRenamed(
        {"size_bytes": "stored_bytes", "modified_at": "stored_at"}
    )
    action = (
        when(~raw.is_csv("file_path"), "ignore")
        .when(col("status") == "bad_header", "blocked")
        .when(isnull("stored_bytes"), "upload")
        .when(expr("size_bytes != stored_bytes OR modified_at > stored_at"), "replace")
        .otherwise("keep")
    )
    return (
        files.join(
            validate_deliveries(files).select("ingest_date", "status"), "ingest_date"
        )
        .withColumn("object_key", object_key(key_prefix))
        .join(stored_files, "object_key", "left")
        .withColumn("action", action)
        .drop("status", "stored_bytes", "stored_at")
    )


def _sync_to_raw_zone(
    files: DataFrame, raw_zone: str, dry_run: bool, part_bytes: int
) -> DataFrame:
    files = materialize(
        with_headers(files).withColumn("file_path", layout.escaped("file_path"))
    )
    deliveries = validate_deliveries(files).collect()
    if any(delivery.bad_files for delivery in deliveries):
        _report_bad_headers(files)
    valid_days = [
        delivery.ingest_date for delivery in deliveries if delivery.status == "landed"
    ]
    stored_files = objects.list_objects(
        files.sparkSession, raw_zone, map(raw.day_name, valid_days)
    )
    with session_settings(files.sparkSession, ADAPTIVE_BROADCAST_SETTINGS):
        plan = materialize(plan_landing(files, stored_files))
    changed_files = plan.filter("action IN ('upload', 'replace')")
    if not dry_run and not changed_files.isEmpty():
        copy_files(changed_files, raw_zone, part_bytes)
    for delivery in sorted(deliveries):
        level = logging.INFO if delivery.status == "landed" else logging.WARNING
        log.log(level, "delivery for %s: %s (%d CSV files, %d bad)", *delivery)
    return plan.select(
        "ingest_date", "file_path", "object_key", "size_bytes", "header", "action"
    )


def _report_bad_headers(files: DataFrame) -> None:
    bad_files = files.filter(
        raw.is_csv("file_path") & ~strict.has_contract_width("header")
    )
    findings = bad_files.select(
        "source", size(strict.header_fields("header")).alias("field_count")
    )
    message = f"%s has %d header fields instead of {len(COLUMNS)}"
    report_findings(log, findings, "bad-headers", message)


def copy_files(files: DataFrame, raw_zone: str, part_bytes: int = PART_BYTES) -> None:
    """Copy each ``source`` to its raw zone ``object_key``, splitting large files across tasks."""
    # A file that has shrunk keeps its part count; the surplus parts are truncated to zero bytes.
    stored_parts = col("stored_parts") if "stored_parts" in files.columns else None
    path = concat_ws(
        "/", lit(filesystem.qualify_path(files.sparkSession, raw_zone)), "object_key"
    )
    parts = objects.split_into_parts(files, part_bytes, stored_parts)
    objects.copy_parts(parts.withColumn("target", layout.part_path(path, col("part"))))


def with_landed_record_counts(deliveries: DataFrame, raw_zone: str) -> DataFrame:
    """Add ``records``: the count of non-empty, non-header lines landed per ``ingest_date``."""
    spark = deliveries.sparkSession
    if not filesystem.exists(spark, raw_zone):
        return deliveries.withColumn("records", lit(0).cast("bigint"))
    record_counts = (
        raw.read_text(spark, raw_zone)
        .groupBy(col("_metadata.file_path").alias("file"))
        .agg(count_if(col("value") != "").alias("lines"))
        .groupBy(raw.extract_ingest_date("file").alias("ingest_date"))
        .agg((F.sum("lines") - count_if(layout.part_of("file") == 0)).alias("records"))
    )
    return deliveries.join(record_counts, "ingest_date", "left").fillna(0, "records")
