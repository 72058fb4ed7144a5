"""File-level CSV validation: header checks and whether a strict load would accept each file."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_join,
    bool_or,
    col,
    concat_ws,
    count,
    count_if,
    expr,
    lit,
    lower,
    min_by,
    size,
    substr,
    when,
)

from legwork.contract import COLUMNS
from legwork.functions import strict
from legwork.sources import filesystem, layout, objects, raw


def summarize_lines(
    files: DataFrame, lines: DataFrame, key: str = "file_id"
) -> DataFrame:
    """Add each file's header and size in bytes to ``files``, derived from numbered ``lines``."""
    # Aggregating a string column forces a sort-based aggregation. To shrink the sort, pre-aggregate
    # the lines whose line number is too high to be any file's header, dropping their text.
    first_line_numbers = lines.groupBy(key).agg(F.min("line_no").alias("start"))
    is_header_candidate = (
        col("line_no") <= first_line_numbers.agg(F.max("start")).scalar()
    )
    per_file = (
        lines.withColumn("candidate", when(is_header_candidate, col("line_text")))
        .groupBy(key, "candidate")
        .agg(
            F.min("line_no").alias("line_no"),
            expr("sum(octet_length(line_text) + 1) AS bytes"),
        )
        .groupBy(key)
        .agg(
            min_by("candidate", "line_no").alias("header"),
            F.min("line_no").alias("header_line_no"),
            F.sum("bytes").alias("size_bytes"),
        )
    )
    return files.join(per_file, key, "left").fillna(0, "size_bytes")


def build_header_report(files: DataFrame) -> DataFrame:
    """Compare the ``header`` of each CSV file with the contract.

    ``ok`` checks only the field count, which is all that ingestion requires. The other columns
    reveal renamed and reordered fields, which a count cannot detect.
    """
    fields = strict.header_fields(lower("header"))
    return files.filter(raw.is_csv("file_path")).withColumns(
        {
            "field_count": size(fields),
            "ok": strict.has_contract_width("header"),
            "names_match": strict.is_contract_header("header"),
            "missing_names": array_join(array_except(lit(list(COLUMNS)), fields), ","),
        }
    )


def validate_files(classified_lines: DataFrame) -> DataFrame:
    """Return each file's ``status``: ``bad_header``, ``malformed`` or ``ok``.

    Takes the output of ``raw.classify_lines``. Valid files report their number of ``records`` and
    malformed files their ``first_bad_line``. Only per-split aggregates are shuffled, and a file
    stored in multiple parts is reported as one file.
    """
    role = col("role")
    per_split = classified_lines.groupBy("file", "split").agg(
        count("*").alias("lines"),
        count_if(role == "record").alias("records"),
        bool_or(role == "header").alias("has_header"),
        F.min(when(role == "malformed", col("line_index"))).alias("bad_index"),
    )
    status = (
        when(~bool_or("has_header"), "bad_header")
        .when(F.min("bad_line").isNotNull(), "malformed")
        .otherwise("ok")
    )
    return (
        per_split.withColumn(
            "bad_line", raw.split_line_offset("lines") + col("bad_index") + 1
        )
        .groupBy(layout.file_of("file").alias("file"))
        .agg(
            status.alias("status"),
            when(status == "ok", F.sum("records")).alias("records"),
            when(status == "malformed", F.min("bad_line")).alias("first_bad_line"),
        )
    )


def scan_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Validate every CSV file under ``folder``, keyed by its relative ``file_path``.

    ``empty`` files, and files that Spark's reader skips by name, come from the directory listing.
    """
    root = filesystem.qualify_path(spark, folder).rstrip("/")
    is_readable = ~layout.is_unreadable(
        raw.uri_to_relative_path(spark, folder, "_metadata.file_path")
    )
    readable_lines = raw.index_lines(raw.read_text(spark, folder).filter(is_readable))

    listing = layout.whole_files(objects.list_objects(spark, folder)).filter(
        raw.is_csv("object_key")
    )
    skipped_files = listing.filter(layout.is_unreadable("object_key"))
    skipped_file_lines = objects.read_lines(
        skipped_files.withColumn("file", concat_ws("/", lit(root), "object_key"))
    )
    empty_files = listing.filter("size_bytes = 0").select(
        col("object_key").alias("file_path"), lit("empty").alias("status")
    )

    def build_report(lines: DataFrame, path: Column) -> DataFrame:
        files = validate_files(raw.classify_lines(lines))
        return files.select(
            path.alias("file_path"), "status", "records", "first_bad_line"
        )

    return (
        build_report(readable_lines, raw.uri_to_relative_path(spark, folder, "file"))
        .union(build_report(skipped_file_lines, substr("file", lit(len(root) + 2))))
        .unionByName(empty_files, allowMissingColumns=True)
    )
